"""Check landed lines and decide which deliveries a staging load accepts.

A delivery is rejected whole when its header names a column the entity does
not have, or when any of its lines has a NULL key or a listed cell that
breaks its rule. Cells of columns the header does not list are not checked:
they were not supplied.

All checks are column expressions over the feed. Lines are first counted by
delivery and failing columns, which Spark aggregates partially before the
shuffle, so a delivery with most of the lines costs no more than others. Only
these few counts meet the headers, which say what failures matter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.entities import Entity
from tallyhouse.functions.cells import convert, failure


def listed(name: str) -> Column:
    """True when the line's delivery header lists column ``name``."""
    return F.array_contains(F.col("header"), F.lit(name))


def with_header(feed: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Feed lines with their delivery's header."""
    return feed.join(deliveries.select("delivery_id", "header"), "delivery_id")


def unknown_columns(ent: Entity) -> Column:
    """Header names that are not columns of the entity, in header order."""
    allowed = ent.columns
    return F.filter(F.col("header"), lambda h: ~h.isin(*allowed))


def cell_failures(ent: Entity) -> Column:
    """An array of (column_name, value, rule) for each failing cell of a line.

    The key is always checked; other cells only when the header lists them.
    """
    key_fail = F.when(
        F.col(ent.key).isNull(),
        F.struct(
            F.lit(ent.key).alias("column_name"),
            F.lit(None).cast("string").alias("value"),
            F.lit("null_key").alias("rule"),
        ),
    )
    items = [key_fail]
    for cell in ent.cells:
        if cell.check is None:
            continue
        rule = failure(cell, F.col(cell.name))
        items.append(
            F.when(
                listed(cell.name) & rule.isNotNull(),
                F.struct(
                    F.lit(cell.name).alias("column_name"),
                    F.col(cell.name).cast("string").alias("value"),
                    rule.alias("rule"),
                ),
            )
        )
    return F.filter(F.array(*items), lambda x: x.isNotNull())


def line_is_bad(ent: Entity) -> Column:
    """True when a line has a NULL key or a listed cell that fails."""
    bad = F.col(ent.key).isNull()
    for cell in ent.cells:
        if cell.check is not None:
            bad = bad | (listed(cell.name) & failure(cell, F.col(cell.name)).isNotNull())
    return bad


def failing_columns(ent: Entity) -> Column:
    """A number with one bit for each cell that fails (in column order), and the next one for a NULL key."""
    bits = F.when(F.col(ent.key).isNull(), F.lit(1 << len(ent.cells))).otherwise(F.lit(0))
    for i, cell in enumerate(ent.cells):
        if cell.check is not None:
            bits = bits + F.when(failure(cell, F.col(cell.name)).isNotNull(), F.lit(1 << i)).otherwise(F.lit(0))
    return bits


def delivery_verdicts(deliveries: DataFrame, feed: DataFrame, ent: Entity) -> DataFrame:
    """One row per delivery of the entity, with why it would be rejected.

    Columns: those of ``deliveries``, lines, unknown_columns, bad_lines,
    accepted. Deliveries without lines are accepted unless their header is.
    """
    counts = feed.groupBy("delivery_id", failing_columns(ent).alias("failing")).agg(F.count(F.lit(1)).alias("n"))
    bad = F.col("failing") >= 1 << len(ent.cells)
    for i, cell in enumerate(ent.cells):
        if cell.check is not None:
            bad = bad | (listed(cell.name) & (F.col("failing").bitwiseAND(F.lit(1 << i)) != 0))
    found = (
        counts.join(deliveries.select("delivery_id", "header"), "delivery_id")
        .groupBy("delivery_id")
        .agg(F.sum("n").alias("lines"), F.sum(F.when(bad, F.col("n"))).alias("bad_lines"))
    )
    return (
        deliveries.join(found, "delivery_id", "left")
        .withColumn("lines", F.coalesce("lines", F.lit(0)).cast("bigint"))
        .withColumn("unknown_columns", unknown_columns(ent))
        .withColumn("bad_lines", F.coalesce("bad_lines", F.lit(0)).cast("bigint"))
        .withColumn(
            "accepted", (F.size("unknown_columns") == 0) & (F.col("bad_lines") == 0)
        )
    )


def accepted_lines(feed: DataFrame, deliveries: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Lines of accepted deliveries, with their header.

    Verdicts are one row per delivered file, so they go to where the lines
    are. Shuffled by delivery, a large file's lines would meet in one task.
    """
    ok = verdicts.where("accepted").select("delivery_id", "header")
    return feed.join(F.broadcast(ok), "delivery_id")


def rejected_lines(feed: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Lines of rejected deliveries, as landed: the quarantine."""
    return feed.join(verdicts.where(~F.col("accepted")).select("delivery_id"), "delivery_id", "left_semi")


def typed_lines(lines: DataFrame, ent: Entity) -> DataFrame:
    """Lines converted to the staging types by their header.

    Listed cells are converted (NULL when they fail), unlisted ones are NULL.
    ``valid`` is false when the key is NULL or a listed cell failed.
    """
    cols = [F.col("delivery_id"), F.col("line_no"), F.col(ent.key)]
    for cell in ent.cells:
        cols.append(F.when(listed(cell.name), convert(cell, F.col(cell.name))).alias(cell.name))
    cols.append((~line_is_bad(ent)).alias("valid"))
    return lines.select(*cols)
