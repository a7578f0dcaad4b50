"""Apply accepted delivery lines to a staging table.

Lines apply in ``(delivery_id, line_no)`` order. Each line sets exactly the
columns its delivery's header lists, on every staging row with its key; a key
not yet staged is inserted once, with unlisted columns NULL. Applying the
lines one by one is the same as taking, for every key and column, the value
of the last line whose header lists that column. That is a grouped
``max_by``, which Spark aggregates partially on each executor before the
shuffle, so a key that holds a large share of the lines costs no more than
any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.entities import Entity
from tallyhouse.functions.cells import convert
from tallyhouse.operators.validate import listed


def line_order() -> Column:
    """Arrival order of a line as one number: its delivery, then its position in the file."""
    return F.col("delivery_id").cast("decimal(19,0)") * F.lit("1" + "0" * 19).cast("decimal(20,0)") + F.coalesce("line_no", F.lit(-1))


def supplied_cells(ent: Entity) -> Column:
    """A number with one bit for each column that the line's header lists."""
    return sum((F.when(listed(c), F.lit(1 << i)).otherwise(F.lit(0)) for i, c in enumerate(ent.cell_names)), F.lit(0))


def _supplied(ent: Entity) -> list[Column]:
    """For each column, ``struct(v)`` of its value if its bit in ``supplied`` is set."""
    return [
        F.when(F.col("supplied").bitwiseAND(F.lit(1 << i)) != 0, F.struct(F.col(c).alias("v"))).alias(c)
        for i, c in enumerate(ent.cell_names)
    ]


def latest_values(lines: DataFrame, ent: Entity, *within: str) -> DataFrame:
    """Per key (and the columns ``within``), the last supplied value of every column.

    ``supplied`` has one bit for each column that any of the lines lists; the
    others are NULL. Cells are converted first and ordered by one number: lines
    of numbers and times are then grouped by hashing, while Spark would sort
    them to group text or structs, and would need more memory for each row.
    """
    typed = lines.select(
        ent.key,
        *within,
        *[convert(cell, F.col(cell.name)).alias(cell.name) for cell in ent.cells],
        supplied_cells(ent).alias("supplied"),
        line_order().alias("order"),
    )
    last = [
        F.max_by(c, F.when(F.col("supplied").bitwiseAND(F.lit(1 << i)) != 0, F.col("order"))).alias(c)
        for i, c in enumerate(ent.cell_names)
    ]
    return typed.groupBy(ent.key, *within).agg(F.bit_or("supplied").alias("supplied"), *last)


def latest_cells(lines: DataFrame, ent: Entity, *within: str) -> DataFrame:
    """The values from :func:`latest_values`, each as ``struct(v)``.

    A column that no line lists is NULL instead, so a supplied NULL differs
    from "not supplied".
    """
    return latest_values(lines, ent, *within).select(ent.key, *within, *_supplied(ent))


def delivered_cells(lines: DataFrame, ent: Entity) -> DataFrame:
    """Per key and delivery, the last supplied value of every column, as :func:`latest_cells` returns them.

    All lines of a delivery list the same columns, so its last line for a key
    has every value, and only that one line is kept and shuffled. Each column
    is converted and kept by itself: numbers and times are then grouped by
    hashing, while Spark would sort the lines to group structs or text.
    """
    last = [F.max_by(convert(cell, F.col(cell.name)), "line_no").alias(cell.name) for cell in ent.cells]
    cells = lines.groupBy(ent.key, "delivery_id").agg(F.max(supplied_cells(ent)).alias("supplied"), *last)
    return cells.select(ent.key, "delivery_id", *_supplied(ent))


def apply_updates(staging: DataFrame, updates: DataFrame, ent: Entity) -> DataFrame:
    """Staging after the updates from :func:`latest_values`.

    Staged rows are streamed through a left join (all copies of a repeated
    key are updated alike; Spark's adaptive skew handling can split a hot
    key on this side). Keys never staged are those that find none among the
    distinct staged keys. Both joins read the updates in the same form, so
    that Spark groups the lines once and uses that shuffle twice; an anti
    join would be moved below the grouping and scan the lines again.
    """
    k = ent.key
    s = staging.alias("s")
    u = updates.where(F.col(k).isNotNull()).alias("u")
    changed = [F.when(F.col("u.supplied").bitwiseAND(F.lit(1 << i)) != 0, F.col(f"u.{c}")) for i, c in enumerate(ent.cell_names)]
    kept = s.join(u, F.col(f"s.{k}") == F.col(f"u.{k}"), "left").select(
        F.col(f"s.{k}").alias(k), *[new.otherwise(F.col(f"s.{c}")).alias(c) for new, c in zip(changed, ent.cell_names)]
    )
    known = staging.select(F.col(k).alias("staged_key")).distinct()
    new = u.join(known, F.col(f"u.{k}") == F.col("staged_key"), "left").where(F.col("staged_key").isNull()).select(
        k, *[new.alias(c) for new, c in zip(changed, ent.cell_names)]
    )
    return kept.unionByName(new)


def apply_lines(staging: DataFrame, lines: DataFrame, ent: Entity) -> DataFrame:
    """Staging after applying accepted lines (with their ``header``)."""
    return apply_updates(staging, latest_values(lines, ent), ent)
