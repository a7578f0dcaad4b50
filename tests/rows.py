"""Compare result rows exactly, whatever their container types."""

import datetime as dt
import math


def cell(v):
    if v is None:
        return "NULL"
    if isinstance(v, float):
        return "NULL" if math.isnan(v) else repr(v)
    if isinstance(v, dt.datetime):
        return v.strftime("%Y-%m-%d %H:%M:%S.%f")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return str([cell(x) for x in v])
    return str(v)


def rows(records):
    return sorted(tuple(cell(v) for v in r) for r in records)
