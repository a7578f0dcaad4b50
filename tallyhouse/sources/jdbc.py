"""Copy tables to and from an external SQL database over JDBC.

The connection URL, user and password always come from the caller; nothing
here names a database or a credential. Reads are split into parallel ranges
of an integer key, so each executor fetches its own slice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str], mode: str = "append") -> None:
    """Write ``df`` to ``table``; ``properties`` carries user, password and driver."""
    df.write.jdbc(url, table, mode=mode, properties=properties)


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    key: str,
    properties: dict[str, str],
    partitions: int = 8,
    bounds: tuple[int, int] | None = None,
) -> DataFrame:
    """Read ``table`` in ``partitions`` parallel ranges of ``key``.

    ``bounds`` are the key's smallest and largest values; when omitted they
    are fetched with one small aggregate query. Rows outside the bounds are
    still read (by the first and last ranges). Timestamps are read without
    a time zone.
    """
    props = dict(properties, preferTimestampNTZ="true")
    if bounds is None:
        q = f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) bounds"
        row = spark.read.jdbc(url, q, properties=props).first()
        bounds = (row[0], row[1])
    lo, hi = bounds
    if lo is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(
        url,
        table,
        column=key,
        lowerBound=int(lo),
        upperBound=int(hi) + 1,
        numPartitions=partitions,
        properties=props,
    )


def copy_round_trip(df: DataFrame, url: str, table: str, key: str, properties: dict[str, str]) -> DataFrame:
    """Write ``df`` to a new table and read it back by key ranges, typed as ``df``."""
    write_jdbc(df, url, table, properties, mode="errorifexists")
    back = read_jdbc(df.sparkSession, url, table, key, properties)
    return back.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in df.schema.fields])
