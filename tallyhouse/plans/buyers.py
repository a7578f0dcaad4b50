"""How many customers bought in a span of months, from one small summary a month.

Distinct customers cannot be added up over months. Each month therefore keeps
a HyperLogLog sketch of its customers. Sketches of any months can be united,
and give the number of distinct customers within about 1 % at the default
size, however many there are. New facts are united into the stored summaries
without reading old ones again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.entities import SALE
from tallyhouse.plans.context import open_run
from tallyhouse.sources.tables import TableStore

SUMMARIES = "buyers_by_month"
SIZE = 14  # a sketch has 2**SIZE registers of a byte


def summarise(facts: DataFrame, size: int = SIZE) -> DataFrame:
    """month and a sketch of its customers; facts without a time are left out."""
    month = F.trunc(F.to_date("timestamp"), "month").alias("month")
    return facts.where("timestamp is not null").groupBy(month).agg(F.hll_sketch_agg("customer_id", size).alias("buyers"))


def add_to_summaries(store: TableStore, facts: DataFrame) -> DataFrame:
    """Unite ``facts`` with the stored summaries. Facts that are in them already change nothing."""
    new = summarise(facts)
    if store.has(SUMMARIES):
        new = store.read(SUMMARIES).unionByName(new).groupBy("month").agg(F.hll_union_agg("buyers").alias("buyers"))
    return store.replace(SUMMARIES, new)


def spans(summaries: DataFrame) -> DataFrame:
    """first_month, last_month and buyers for every span between two months of ``summaries``.

    From each first month on, the sketches are united month by month, so a
    longer span costs one more union.
    """
    until = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)  # a row a month
    begun = summaries.withColumn("begun", F.collect_list("month").over(until)).withColumn("first_month", F.explode("begun"))
    united = F.hll_union_agg("buyers").over(
        Window.partitionBy("first_month").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return begun.select("first_month", F.col("month").alias("last_month"), F.hll_sketch_estimate(united).cast("double").alias("buyers"))


def buyers_by_month_span(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct customers in every span of months with sales, answered from stored summaries."""
    landing, store = open_run(spark, source_dir, "buyers", seeded=False)
    return spans(add_to_summaries(store, landing.table(SALE.target)))
