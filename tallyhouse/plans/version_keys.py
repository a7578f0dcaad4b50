"""Surrogate keys for customer versions, and facts that refer to them.

A key belongs to the customer and the delivery that began the version, and
never changes. A later run finds the stored keys again and numbers only the
new versions, after the largest key there is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.entities import CUSTOMER, SALE
from tallyhouse.operators.keys import next_id, numbered
from tallyhouse.plans.context import open_run
from tallyhouse.plans.history import version_at_sale, versions
from tallyhouse.plans.staging import load_staging
from tallyhouse.plans.warehouse import load_facts
from tallyhouse.sources.tables import TableStore

KEYED_CUSTOMERS, KEYED_SALES = "customer_versions", "fact_sale_by_version"
KEY = "customer_key"


def key_versions(store: TableStore, history: DataFrame) -> DataFrame:
    """Write and return ``history`` with a key for each version.

    New versions are numbered in the order of the deliveries that began them,
    those from the dimension first, and by customer within one delivery.
    """
    order = [F.col("delivery_id").asc_nulls_first(), F.col("customer_id")]
    if not store.has(KEYED_CUSTOMERS):
        return store.replace(KEYED_CUSTOMERS, numbered(history, order, KEY))
    known = store.read(KEYED_CUSTOMERS).select("customer_id", "delivery_id", KEY).alias("k")
    h = history.alias("h")
    same = (F.col("h.customer_id") == F.col("k.customer_id")) & F.col("h.delivery_id").eqNullSafe(F.col("k.delivery_id"))
    start = known.agg(next_id(KEY)).first()[0]
    new = numbered(h.join(known, same, "left_anti"), order, KEY, start)
    return store.replace(KEYED_CUSTOMERS, h.join(known, same).select("h.*", KEY).unionByName(new))


def key_sales(store: TableStore, facts: DataFrame, keyed: DataFrame) -> DataFrame:
    """Write and return ``facts`` with the key of the version valid when each sale was made, NULL without one."""
    return store.replace(KEYED_SALES, version_at_sale(facts, keyed, KEY).select(*SALE.columns, f"then.{KEY}"))


def customer_version_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every customer version with its key, dates and number of sales, after loading all sales deliveries."""
    landing, store = open_run(spark, source_dir, "version-keys")
    load_staging(landing, store, SALE)
    dimension = store.read(CUSTOMER.target, CUSTOMER.target_schema)
    keyed = key_versions(store, versions(dimension, landing.feed(CUSTOMER), landing.deliveries(CUSTOMER)))
    sales = key_sales(store, load_facts(store), keyed).groupBy(KEY).agg(F.count("*").alias("sales"))
    return keyed.join(sales, KEY, "left").select(
        KEY, "customer_id", "version", "valid_from", "valid_to", F.coalesce("sales", F.lit(0)).cast("bigint").alias("sales")
    )
