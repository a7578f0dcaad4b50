"""Customer history from the deliveries, and sales seen through it.

The customer dimension holds only today's values. The history keeps one row
for each version a customer went through, with the dates it was valid. Windows
over a customer hold at most one row for each delivery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.entities import CUSTOMER
from tallyhouse.operators.upsert import latest_cells
from tallyhouse.operators.validate import accepted_lines, delivery_verdicts
from tallyhouse.plans.context import open_run
from tallyhouse.plans.loads import deliveries_to_facts


def versions(dimension: DataFrame, feed: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Every version of every customer, numbered from 1, with the delivery that began it.

    The dimension's row comes first and keeps its ``valid_from``. Each accepted
    delivery that leaves the customer with other values, or brings a new one,
    starts a version on the day it arrived. A customer's lines are first
    combined to one row for each delivery, so the window over a customer never
    holds more rows than there are deliveries.
    """
    key, cells = CUSTOMER.key, CUSTOMER.cell_names
    lines = accepted_lines(feed, deliveries, delivery_verdicts(deliveries, feed, CUSTOMER))
    changes = latest_cells(lines, CUSTOMER, "delivery_id").join(
        deliveries.select("delivery_id", F.to_date("arrived_at").alias("valid_from")), "delivery_id"
    )
    start = dimension.select(
        key, *[F.struct(F.col(c).alias("v")).alias(c) for c in cells], F.lit(None).cast("bigint").alias("delivery_id"), "valid_from"
    )
    in_order = Window.partitionBy(key).orderBy(F.col("delivery_id").asc_nulls_first())
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    states = start.unionByName(changes).select(
        key, "delivery_id", "valid_from", F.struct(*[F.last(c, True).over(so_far)["v"].alias(c) for c in cells]).alias("state")
    )
    return (
        states.withColumn("before", F.lag("state").over(in_order))
        .where(~F.col("state").eqNullSafe(F.col("before")))
        .select(
            key,
            F.row_number().over(in_order).alias("version"),
            "state.*",
            "valid_from",
            F.lead("valid_from").over(in_order).alias("valid_to"),
            "delivery_id",
        )
    )


def customer_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """customer_id, version, name, region, signup_date, valid_from, valid_to, as written to the history table."""
    landing, store = open_run(spark, source_dir, "customer-history")
    dimension = store.read(CUSTOMER.target, CUSTOMER.target_schema)
    found = versions(dimension, landing.feed(CUSTOMER), landing.deliveries(CUSTOMER))
    return store.replace("customer_history", found.drop("delivery_id"))


def version_at_sale(facts: DataFrame, history: DataFrame, column: str) -> DataFrame:
    """Facts with ``versions`` of their customer and the one valid on the day, ``then``, each with ``column``.

    The first version also stands for the time before it. A customer's
    versions travel as one array, so a sale meets one row and the join can
    split a customer with very many sales.
    """
    by_customer = history.groupBy("customer_id").agg(
        F.sort_array(F.collect_list(F.struct("version", "valid_from", column))).alias("versions")
    )
    day = F.to_date("timestamp")
    begun = F.filter("versions", lambda v: v["valid_from"] <= day)
    return facts.join(by_customer, "customer_id", "left").withColumn(
        "then", F.coalesce(F.array_max(begun), F.element_at("versions", 1))
    )


def regions_at_sale(facts: DataFrame, history: DataFrame) -> DataFrame:
    """Each fact with its customer's region on the day of the sale, and today's."""
    return version_at_sale(facts, history, "region").select(
        "transaction_id",
        "customer_id",
        "then.version",
        "then.region",
        F.element_at("versions", -1)["region"].alias("current_region"),
        "amount",
    )


def sales_region_at_sale(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every sale after the sales load, by the region its customer had when it was made."""
    return regions_at_sale(deliveries_to_facts(spark, source_dir), customer_history(spark, source_dir))
