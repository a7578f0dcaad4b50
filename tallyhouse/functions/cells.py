"""Column expressions that check and convert landed text cells.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation. A landed cell is valid when:

* text fits its limit in UTF-16 code units (the unit a SQL ``NVARCHAR``
  counts); text is never trimmed or otherwise changed;
* a number is an optional minus, digits, and an optional point followed by
  digits, with surrounding blanks ignored, and is finite as a double;
* a date is ``yyyy-MM-dd`` naming a real calendar date, blanks ignored;
* a timestamp is ``yyyy-MM-dd HH:mm:ss`` naming a real date and time,
  blanks ignored. It is stored without a time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.entities import Cell

# Accepted spellings of landed values, as full-string regular expressions.
DECIMAL_PATTERN = r"^-?[0-9]+([.][0-9]+)?\z"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def utf16_units_over(c: Column, limit: int) -> Column:
    """True when ``c`` holds more than ``limit`` UTF-16 code units.

    ``length`` counts code points, which never exceed UTF-16 units and are at
    least half of them, so the UTF-16 encoding is only computed for text
    whose length lies between ``limit / 2`` and ``limit``.
    """
    n = F.length(c)
    return (
        F.when(c.isNull(), F.lit(False))
        .when(n > limit, F.lit(True))
        .when(n * 2 <= limit, F.lit(False))
        .otherwise(F.octet_length(F.encode(c, "UTF-16LE")) > 2 * limit)
    )


def parse_decimal(c: Column) -> Column:
    """The double a decimal cell denotes, or NULL if it is not a finite decimal."""
    t = F.trim(c)
    d = t.try_cast("double")
    ok = t.rlike(DECIMAL_PATTERN) & ~F.isnan(d) & (F.abs(d) < F.lit(float("inf")))
    return F.when(ok, d)


def parse_date(c: Column) -> Column:
    """The date a ``yyyy-MM-dd`` cell names, or NULL."""
    t = F.trim(c)
    return F.when(t.rlike(DATE_PATTERN), F.try_to_date(t, "yyyy-MM-dd"))


def parse_timestamp(c: Column) -> Column:
    """The zoneless timestamp a ``yyyy-MM-dd HH:mm:ss`` cell names, or NULL.

    The pattern is checked first because a plain cast also accepts other
    spellings (``T`` separators, one-digit months); the cast then rejects
    impossible dates and times such as February 30 or hour 24.
    """
    t = F.trim(c)
    return F.when(t.rlike(TIMESTAMP_PATTERN), t.try_cast("timestamp_ntz"))


def convert(cell: Cell, c: Column) -> Column:
    """The landed cell converted to its stored type; NULL when it fails."""
    if cell.check == "not_number":
        return parse_decimal(c)
    if cell.check == "not_date":
        return parse_date(c)
    if cell.check == "not_timestamp":
        return parse_timestamp(c)
    return c.cast(cell.dtype)


def failure(cell: Cell, c: Column) -> Column:
    """The rule a non-NULL cell breaks (``too_long``, ``not_number`` ...), else NULL.

    A NULL cell never fails: it stands for an empty value.
    """
    if cell.check is None:
        return F.lit(None).cast("string")
    if cell.check == "too_long":
        bad = utf16_units_over(c, cell.max_units)
    else:
        bad = c.isNotNull() & convert(cell, c).isNull()
    return F.when(bad, F.lit(cell.check))
