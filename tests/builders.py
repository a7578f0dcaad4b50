"""Small landing areas and warehouses built row by row for the tests.

All names, values and deliveries here are made up for the tests.
"""

import datetime as dt

from tallyhouse.entities import ENTITIES

LOG_SCHEMA = "delivery_id bigint, batch_id bigint, entity string, file_name string, header array<string>, arrived_at timestamp_ntz"


def write_tables(spark, folder, log=(), feeds=None, tables=None):
    """Write a delivery log, feeds and warehouse tables as <folder>/<table>.parquet."""
    feeds = feeds or {}
    tables = tables or {}
    spark.createDataFrame(list(log), LOG_SCHEMA).write.parquet(f"{folder}/delivery_log.parquet")
    for ent in ENTITIES:
        spark.createDataFrame(feeds.get(ent.name, []), ent.feed_schema).write.parquet(f"{folder}/{ent.feed}.parquet")
        spark.createDataFrame(tables.get(ent.staging, []), ent.staging_schema).write.parquet(
            f"{folder}/{ent.staging}.parquet"
        )
        spark.createDataFrame(tables.get(ent.target, []), ent.target_schema).write.parquet(
            f"{folder}/{ent.target}.parquet"
        )
    return folder


def delivery(delivery_id, entity, header, day=1):
    return (delivery_id, delivery_id, entity, f"{entity}/{delivery_id}.csv", list(header), dt.datetime(2025, 1, day, 8, 0, 0))


PRODUCT_HEADER = ["product_id", "product_name", "category", "price"]
SALE_HEADER = ["transaction_id", "product_id", "customer_id", "amount", "timestamp"]
CUSTOMER_HEADER = ["customer_id", "name", "region", "signup_date"]
