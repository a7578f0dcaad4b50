"""Months in which a product sold far more or less than usual.

What is usual is a median, and how much months differ is a median too, so one
wrong month does not hide itself. Amounts are summed in whole cents and the
medians are exact. A product has at most one row a month by then.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.entities import SALE
from tallyhouse.sources.landing import Landing

FAR = 5  # times the usual difference


def monthly_revenue(facts: DataFrame) -> DataFrame:
    """product_id, month and revenue in cents for every month between the first and the last of all facts."""
    sold = facts.select(
        "product_id",
        F.trunc(F.to_date("timestamp"), "month").alias("month"),
        F.round(F.nanvl("amount", F.lit(0.0)), 2).cast("decimal(20,2)").alias("amount"),
    )
    revenue = F.coalesce(F.sum("amount") * 100, F.lit(0)).cast("bigint").alias("cents")
    by_month = sold.where("month is not null").groupBy("product_id", "month").agg(revenue)
    day = F.to_date("timestamp")
    ends = facts.agg(F.min(day), F.max(day)).first()
    months = F.sequence(*[F.trunc(F.lit(d).cast("date"), "month") for d in ends], F.expr("interval 1 month"))
    known = by_month.where("product_id is not null").groupBy("product_id").agg(
        F.map_from_entries(F.collect_list(F.struct("month", "cents"))).alias("sold")
    )
    return known.select("product_id", "sold", F.explode(months).alias("month")).select(
        "product_id", "month", F.coalesce(F.try_element_at("sold", "month"), F.lit(0)).alias("cents")
    )


def unusual_months(facts: DataFrame, far: int = FAR) -> DataFrame:
    """Months whose revenue is over ``far`` times the usual difference away from the usual revenue.

    Columns: product_id, month, revenue, usual, deviation. Products whose
    revenue is the same in most months have no usual difference and are left out.
    """
    by_month = monthly_revenue(facts)
    usual = by_month.groupBy("product_id").agg(F.median("cents").alias("usual"), F.collect_list(F.struct("month", "cents")).alias("months"))
    apart = usual.select("product_id", "usual", F.inline("months")).withColumn("apart", F.abs(F.col("cents") - F.col("usual")))
    return (
        apart.groupBy("product_id", "usual")
        .agg(F.median("apart").alias("deviation"), F.collect_list(F.struct("month", "cents", "apart")).alias("months"))
        .where("deviation > 0")
        .select("product_id", "usual", "deviation", F.inline("months"))
        .where(F.col("apart") > far * F.col("deviation"))
        .select("product_id", "month", *[(F.col(c) / 100).alias(n) for c, n in (("cents", "revenue"), ("usual", "usual"), ("deviation", "deviation"))])
    )


def unusual_product_months(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unusual months of every product in the fact table."""
    return unusual_months(Landing(spark, source_dir).table(SALE.target))
