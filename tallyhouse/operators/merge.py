"""Warehouse loads: Type 1 dimension merges and first-write-wins fact appends.

A dimension merge overwrites every merged column of a matched key with the
source's value, NULLs included; inserts keys the dimension lacks; and leaves
dimension rows without a source key alone. Nothing is deleted and no history
is kept: validity columns are stamped on insert only.

Both inputs hold one row per key (the source is a purged staging table), so
the full outer join on the key buffers at most one row per side.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.entities import Entity
from tallyhouse.operators.keys import rows_equal


def _matched(dim: DataFrame, src: DataFrame, ent: Entity, carry: tuple[str, ...] = ()) -> DataFrame:
    k = ent.key
    d = dim.withColumn("_in_dim", F.lit(True)).alias("d")
    s = src.select(*ent.columns, *carry).withColumn("_in_src", F.lit(True)).alias("s")
    return d.join(s, F.col(f"d.{k}") == F.col(f"s.{k}"), "full_outer")


def load_date_column(load_date: dt.date | str | Column) -> Column:
    if isinstance(load_date, Column):
        return load_date.cast("date")
    return F.lit(str(load_date)).cast("date")


def merge_dimension(
    dim: DataFrame, src: DataFrame, ent: Entity, load_date: dt.date | str | Column | None = None
) -> DataFrame:
    """The dimension after a Type 1 merge of ``src``.

    For a dimension with validity columns, inserted keys get
    ``valid_from = load_date`` and ``valid_to = NULL``; matched keys keep
    both. ``load_date`` may be a date, or the name of a date column of
    ``src`` holding each key's own load date.
    """
    k = ent.key
    per_key = isinstance(load_date, str) and load_date in src.columns
    j = _matched(dim, src, ent, (load_date,) if per_key else ())
    in_src = F.col("s._in_src").isNotNull()
    in_dim = F.col("d._in_dim").isNotNull()
    cols = [F.coalesce(F.col(f"s.{k}"), F.col(f"d.{k}")).alias(k)]
    for c in ent.cell_names:
        cols.append(F.when(in_src, F.col(f"s.{c}")).otherwise(F.col(f"d.{c}")).alias(c))
    extra = [n for n, _ in ent.target_extra]
    if extra:
        if load_date is None:
            raise ValueError(f"{ent.target} needs a load_date for inserted keys")
        stamp = F.col(f"s.{load_date}").cast("date") if per_key else load_date_column(load_date)
        cols.append(F.when(in_dim, F.col("d.valid_from")).otherwise(stamp).alias("valid_from"))
        cols.append(F.when(in_dim, F.col("d.valid_to")).otherwise(F.lit(None).cast("date")).alias("valid_to"))
    return j.select(*cols).select(*ent.target_schema.fieldNames())


def classify_merge(dim: DataFrame, src: DataFrame, ent: Entity) -> DataFrame:
    """Per key, what a merge would do: insert, update, same or keep.

    Columns: key_value, action. Writes nothing.
    """
    k = ent.key
    j = _matched(dim, src, ent)
    in_src = F.col("s._in_src").isNotNull()
    in_dim = F.col("d._in_dim").isNotNull()
    action = (
        F.when(in_src & ~in_dim, F.lit("insert"))
        .when(in_dim & ~in_src, F.lit("keep"))
        .when(rows_equal("d", "s", ent.cell_names), F.lit("same"))
        .otherwise(F.lit("update"))
    )
    return j.select(
        F.coalesce(F.col(f"s.{k}"), F.col(f"d.{k}")).cast("bigint").alias("key_value"),
        action.alias("action"),
    )


def new_facts(staged: DataFrame, facts: DataFrame, ent: Entity) -> DataFrame:
    """Staged rows whose key is not yet a fact (first write wins).

    Only the fact table's key column is read.
    """
    return staged.select(*ent.columns).join(facts.select(ent.key), ent.key, "left_anti")
