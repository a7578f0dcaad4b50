"""Infer the types of landed columns from their text, before a table is declared or changed.

Each cell is turned into the set of types that it could have, as bits. The
sets of a delivery's cells are intersected while the feed is aggregated, so
one pass over each feed answers for all its columns, and what is left of a
delivery is one small row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.entities import ENTITIES, Entity
from tallyhouse.functions.cells import parse_date, parse_decimal, parse_timestamp
from tallyhouse.sources.landing import Landing

# Narrowest first: a column gets the first type that fits.
TYPES = ["bigint", "double", "date", "timestamp", "string"]
INTEGER_PATTERN = r"^-?[0-9]+\z"


def fitting_types(cell: Column) -> Column:
    """The types that a text could have, bit i standing for ``TYPES[i]``; NULL for NULL."""
    text = F.trim(cell.cast("string"))
    whole = text.rlike(INTEGER_PATTERN) & text.try_cast("bigint").isNotNull()
    fits = [whole, parse_decimal(text).isNotNull(), parse_date(text).isNotNull(), parse_timestamp(text).isNotNull(), F.lit(True)]
    bits = reduce(lambda a, b: a + b, [F.when(fit, 1 << i).otherwise(0) for i, fit in enumerate(fits)])
    return F.when(cell.isNotNull(), bits)


def delivered_types(landing: Landing, ent: Entity) -> DataFrame:
    """column_name, delivery_id and the place in ``TYPES`` of the type, for each column that a delivery has values in."""
    sets = landing.feed(ent).groupBy("delivery_id").agg(*[F.bit_and(fitting_types(F.col(c))).alias(c) for c in ent.columns])
    first = F.bit_count(F.expr("(fits & -fits) - 1")).alias("type")  # bits below the lowest one that is set
    return (
        sets.join(landing.deliveries(ent).select("delivery_id", "header"), "delivery_id")
        .unpivot(["delivery_id", "header"], ent.columns, "column_name", "fits")
        .where("fits is not null and array_contains(header, column_name)")
        .select("column_name", "delivery_id", first)
    )


def covers(wide: Column, narrow: Column) -> Column:
    """Whether a column of type ``wide`` holds all values of type ``narrow``."""
    double, string = TYPES.index("double"), TYPES.index("string")
    return (wide == narrow) | (wide == string) | ((wide == double) & (narrow == TYPES.index("bigint")))


def column_types(landing: Landing, ent: Entity) -> DataFrame:
    """entity, column_name, data_type, and misfits: the deliveries whose values that type does not hold.

    The type is the one that most deliveries have, the narrower of two as
    frequent, and string for a column without values.
    """
    columns = landing.spark.createDataFrame([(c,) for c in ent.columns], "column_name string")
    by_type = delivered_types(landing, ent).groupBy("column_name", "type").agg(
        F.count("*").alias("n"), F.collect_list("delivery_id").alias("ids")
    )
    found = by_type.groupBy("column_name").agg(
        F.max_by("type", F.struct("n", -F.col("type"))).alias("chosen"), F.collect_list(F.struct("type", "ids")).alias("types")
    )
    others = F.filter("types", lambda t: ~covers(F.col("chosen"), t["type"]))
    return columns.join(found, "column_name", "left").select(
        F.lit(ent.name).alias("entity"),
        "column_name",
        F.coalesce(F.get(F.array(*map(F.lit, TYPES)), "chosen"), F.lit("string")).alias("data_type"),
        F.coalesce(F.sort_array(F.flatten(F.transform(others, lambda t: t["ids"]))), F.array().cast("array<bigint>")).alias("misfits"),
    )


def infer_feed_types(spark: SparkSession, source_dir: str) -> DataFrame:
    """The type of every feed column, judged by all deliveries, and the deliveries that do not fit it."""
    landing = Landing(spark, source_dir)
    return reduce(DataFrame.unionByName, [column_types(landing, ent) for ent in ENTITIES])
