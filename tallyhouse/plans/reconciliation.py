"""What became of every landed line in a full refresh."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.entities import ENTITIES, Entity
from tallyhouse.operators.keys import repeated_keys
from tallyhouse.plans.context import DEFAULT_LOAD_DATE, open_run
from tallyhouse.plans.staging import load_all_staging, verdict_table
from tallyhouse.plans.warehouse import load_warehouse

FATES = ["rejected", "superseded", "purged", "matched", "inserted"]


def line_fates(feed: DataFrame, verdicts: DataFrame, staged: DataFrame, target: DataFrame, ent: Entity) -> DataFrame:
    """delivery_id, lines and the number of lines with each fate.

    ``staged`` is the loaded staging table before its purge, ``target`` the
    warehouse table before the refresh. Only a key's last accepted line can
    reach the warehouse, so one row for each key is followed; all other lines
    of accepted deliveries are superseded.
    """
    key = ent.key
    accepted = verdicts.where("accepted").select("delivery_id")
    last = feed.join(accepted, "delivery_id", "left_semi").groupBy(key).agg(F.max("delivery_id").alias("delivery_id"))
    purged = repeated_keys(staged, key).select(key, F.lit(True).alias("repeated"))
    known = target.select(key).distinct().withColumn("known", F.lit(True))
    reached = (
        last.join(purged, key, "left")
        .join(known, key, "left")
        .groupBy("delivery_id")
        .agg(
            F.count("repeated").alias("purged"),
            F.count_if(F.expr("repeated is null and known")).alias("matched"),
            F.count_if(F.expr("repeated is null and known is null")).alias("inserted"),
        )
    )
    rest = F.col("lines") - F.col("purged") - F.col("matched") - F.col("inserted")
    return (
        feed.groupBy("delivery_id")
        .agg(F.count(F.lit(1)).alias("lines"))
        .join(verdicts.select("delivery_id", "accepted"), "delivery_id")
        .join(reached, "delivery_id", "left")
        .na.fill(0, ["purged", "matched", "inserted"])
        .withColumn("rejected", F.when(F.col("accepted"), 0).otherwise(F.col("lines")))
        .withColumn("superseded", F.when(F.col("accepted"), rest).otherwise(0))
        .select("delivery_id", "lines", *FATES)
    )


def delivery_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run a full refresh and say, for each delivery, where its lines went.

    Columns: delivery_id, entity, lines, rejected, superseded, purged,
    matched, inserted. The last five add up to ``lines``.
    """
    landing, store = open_run(spark, source_dir, "reconciliation")
    targets = {ent: store.read(ent.target, ent.target_schema) for ent in ENTITIES}
    load_all_staging(landing, store)
    staged = {ent: store.read(ent.staging, ent.staging_schema) for ent in ENTITIES}
    load_warehouse(store, DEFAULT_LOAD_DATE)
    # Stored versions never change, so the tables read above are still the ones before.
    fates = [
        line_fates(landing.feed(ent), store.read(verdict_table(ent)), staged[ent], targets[ent], ent)
        for ent in ENTITIES
        if store.has(verdict_table(ent))
    ]
    log = landing.log().select("delivery_id", "entity")
    counted = log.join(reduce(DataFrame.unionByName, fates), "delivery_id", "left")
    return counted.na.fill(0, ["lines", *FATES]).select("delivery_id", "entity", "lines", *FATES)
