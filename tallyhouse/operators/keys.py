"""Key-based operators: counting, purging and checking keys.

Everything here groups by the key first, which Spark aggregates partially on
each executor, so a key held by a large share of the rows never lands whole
in one task. Rows are then matched back with semi or anti joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.session import shared_folder


def key_counts(df: DataFrame, key: str, name: str = "copies") -> DataFrame:
    """One row per key value (NULL included) with its number of rows."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(name))


def purge_repeated_keys(df: DataFrame, key: str, repeated: DataFrame | None = None) -> DataFrame:
    """Rows whose key occurs exactly once; every copy of a repeated key goes.

    Identical copies go too: the purge matches on the key, not the row.
    Rows with a NULL key are kept, each as it is. ``repeated`` are the
    :func:`repeated_keys` if the caller has them.
    """
    repeated = (repeated_keys(df, key) if repeated is None else repeated).select(F.col(key).alias("_repeated"))
    return df.join(repeated, F.col(key) == F.col("_repeated"), "left_anti")


def repeated_keys(df: DataFrame, key: str) -> DataFrame:
    """Key values occurring more than once, with their number of rows."""
    return key_counts(df, key).where((F.col("copies") > 1) & F.col(key).isNotNull())


def key_violations(df: DataFrame, key: str, table_name: str) -> DataFrame:
    """Keys a primary key would refuse: repeated values, and NULLs as one row.

    Columns: table_name, key_value, occurrences.
    """
    return (
        key_counts(df, key, "occurrences")
        .where((F.col("occurrences") > 1) | F.col(key).isNull())
        .select(
            F.lit(table_name).alias("table_name"),
            F.col(key).cast("bigint").alias("key_value"),
            F.col("occurrences").cast("bigint"),
        )
    )


def next_id(key: str) -> Column:
    """Aggregate: the largest non-NULL key plus one, or 1 when there is none.

    Gaps below the maximum are never reused.
    """
    return F.coalesce(F.max(F.col(key)) + 1, F.lit(1)).cast("bigint")


def numbered(df: DataFrame, order: list[Column], name: str, start: int = 1) -> DataFrame:
    """``df`` with numbers from ``start`` on, without gaps, in the given order.

    Rows are sorted across all tasks. Each task counts its own, and starts
    after the rows of the tasks before it, so no task ever holds all rows.
    """
    shared_folder(df.sparkSession)  # the order has to stay as it was counted
    placed = df.orderBy(*order).withColumn("_place", F.monotonically_increasing_id()).checkpoint()
    task = F.shiftright("_place", 33)  # the upper bits name the task, the lower ones count its rows
    counts = placed.groupBy(task.alias("_task")).agg(F.count("*").alias("_rows"))
    before = Window.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)  # one row for each task
    starts = counts.select("_task", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))
    number = F.col("_before") + F.col("_place").bitwiseAND((1 << 33) - 1) + start
    return placed.withColumn("_task", task).join(F.broadcast(starts), "_task").withColumn(name, number).drop("_task", "_place", "_before")


def unseen_rows(src: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """Rows of ``src`` whose key the target lacks (reads only the target's key)."""
    return src.join(target.select(key), key, "left_anti")


def key_match_count(keys: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """For every distinct incoming key, how many target rows hold it (0 if none)."""
    counts = key_counts(target, key, "matches")
    return (
        keys.select(key)
        .distinct()
        .join(counts, key, "left")
        .select(key, F.coalesce(F.col("matches"), F.lit(0)).cast("bigint").alias("matches"))
    )


def rows_equal(a: str, b: str, columns: list[str]) -> Column:
    """True when two aliased rows agree in every column (NULL equals NULL)."""
    eq = F.lit(True)
    for c in columns:
        eq = eq & F.col(f"{a}.{c}").eqNullSafe(F.col(f"{b}.{c}"))
    return eq
