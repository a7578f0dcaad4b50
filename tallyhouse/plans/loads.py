"""The load jobs over a folder of landed and warehouse tables.

Each function takes a Spark session and the folder holding the tables
(``<folder>/<table>.parquet``), runs one job into a fresh warehouse seeded
from that folder (see :mod:`tallyhouse.plans.context`) and returns the
resulting table, read back from what was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.entities import CUSTOMER, PRODUCT, SALE, Entity
from tallyhouse.plans.context import DEFAULT_LOAD_DATE, open_run
from tallyhouse.plans.staging import load_all_staging, load_staging, staging_report
from tallyhouse.plans.warehouse import (
    load_dimension,
    load_facts,
    load_warehouse,
    purge_staging,
    table_sizes,
)


def _staging_load(spark: SparkSession, source_dir: str, ent: Entity) -> DataFrame:
    landing, store = open_run(spark, source_dir, f"staging-{ent.name}")
    load_staging(landing, store, ent)
    return store.read(ent.staging, ent.staging_schema)


def staging_load_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product staging after applying every product delivery."""
    return _staging_load(spark, source_dir, PRODUCT)


def staging_load_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer staging after applying every customer delivery."""
    return _staging_load(spark, source_dir, CUSTOMER)


def staging_load_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales staging after applying every sales delivery."""
    return _staging_load(spark, source_dir, SALE)


def staging_load_all(spark: SparkSession, source_dir: str) -> DataFrame:
    """entity, staging_rows, applied, rejected after loading all three feeds."""
    landing, store = open_run(spark, source_dir, "staging-all")
    return staging_report(store, load_all_staging(landing, store))


def _purge(spark: SparkSession, source_dir: str, ent: Entity) -> DataFrame:
    _, store = open_run(spark, source_dir, f"purge-{ent.name}")
    return purge_staging(store, ent)


def purge_staging_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product staging without any row of a repeated product_id."""
    return _purge(spark, source_dir, PRODUCT)


def purge_staging_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer staging without any row of a repeated customer_id."""
    return _purge(spark, source_dir, CUSTOMER)


def purge_staging_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales staging without any row of a repeated transaction_id."""
    return _purge(spark, source_dir, SALE)


def warehouse_load_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product dimension after purging staging and merging it."""
    _, store = open_run(spark, source_dir, "warehouse-product")
    return load_dimension(store, PRODUCT)


def warehouse_load_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer dimension after purging staging and merging it (load date 2026-01-05)."""
    _, store = open_run(spark, source_dir, "warehouse-customer")
    return load_dimension(store, CUSTOMER, DEFAULT_LOAD_DATE)


def warehouse_load_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact table after purging sales staging and appending new transactions."""
    _, store = open_run(spark, source_dir, "warehouse-sale")
    return load_facts(store, SALE)


def warehouse_load_all(spark: SparkSession, source_dir: str) -> DataFrame:
    """table_name, row_count of the six tables the warehouse load writes."""
    _, store = open_run(spark, source_dir, "warehouse-all")
    load_warehouse(store, DEFAULT_LOAD_DATE)
    return table_sizes(store)


def warehouse_load_rerun(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer dimension after loading twice, the second time a day later.

    The replay must change nothing: matched keys keep their ``valid_from``.
    """
    _, store = open_run(spark, source_dir, "warehouse-rerun")
    load_warehouse(store, DEFAULT_LOAD_DATE)
    load_warehouse(store, "2026-01-06")
    return store.read(CUSTOMER.target, CUSTOMER.target_schema)


def deliveries_to_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact table after staging every sales delivery, purging and appending."""
    landing, store = open_run(spark, source_dir, "deliveries-sale")
    load_staging(landing, store, SALE)
    return load_facts(store, SALE)


def deliveries_to_dim_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product dimension after staging every product delivery, purging and merging."""
    landing, store = open_run(spark, source_dir, "deliveries-product")
    load_staging(landing, store, PRODUCT)
    return load_dimension(store, PRODUCT)


def deliveries_to_dim_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer dimension after staging every customer delivery, purging and merging."""
    landing, store = open_run(spark, source_dir, "deliveries-customer")
    load_staging(landing, store, CUSTOMER)
    return load_dimension(store, CUSTOMER, DEFAULT_LOAD_DATE)


def full_refresh(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """The scheduled run: all staging loads, then all warehouse chains.

    With the folder ``warehouse``, a run goes on from the tables that the
    last one left there and applies only new deliveries. Returns table_name,
    row_count of the six final tables.
    """
    landing, store = open_run(spark, source_dir, "full-refresh", warehouse=warehouse)
    load_all_staging(landing, store)
    load_warehouse(store, DEFAULT_LOAD_DATE)
    return table_sizes(store)


def rebuild_from_landing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact table rebuilt from the landed deliveries alone, as after losing the database."""
    landing, store = open_run(spark, source_dir, "rebuild", seeded=False)
    load_all_staging(landing, store)
    load_warehouse(store, DEFAULT_LOAD_DATE)
    return store.read(SALE.target, SALE.target_schema)



class InitialLoadError(RuntimeError):
    """A first delivery that a strict insert refuses."""


def strict_insert_first_deliveries(landing, store, entities=(PRODUCT, CUSTOMER, SALE)) -> list[tuple[str, int]]:
    """Insert each entity's first delivery into its empty staging table, in order.

    All or nothing per file: a header with unknown columns, an invalid line,
    a NULL key, a key occurring twice in the file, or a key already staged
    fails the file, leaves that table and every later one as they are, and
    raises. Returns (entity, rows inserted) per entity.
    """
    from pyspark.sql import functions as F

    from tallyhouse.operators.validate import delivery_verdicts, typed_lines, with_header

    for ent in entities:
        if not store.has(ent.staging):
            store.replace(ent.staging, landing.spark.createDataFrame([], ent.staging_schema))
    done = []
    for ent in entities:
        deliveries = landing.deliveries(ent)
        first = deliveries.agg(F.min("delivery_id")).first()[0]
        if first is None:
            done.append((ent.name, 0))
            continue
        one = deliveries.where(F.col("delivery_id") == F.lit(first))
        feed = landing.feed(ent).where(F.col("delivery_id") == F.lit(first))
        verdict = delivery_verdicts(one, feed, ent).first()
        staging = store.read(ent.staging, ent.staging_schema)
        lines = with_header(feed, one)
        stats = lines.agg(
            F.count(F.lit(1)).alias("n"),
            (F.count(ent.key) - F.count_distinct(ent.key)).alias("repeats"),
        ).first()
        existing = lines.join(staging.select(ent.key), ent.key, "left_semi").limit(1).count()
        problems = []
        if verdict["unknown_columns"]:
            problems.append(f"unknown columns {list(verdict['unknown_columns'])}")
        if verdict["bad_lines"]:
            problems.append(f"{verdict['bad_lines']} invalid lines")
        if stats["repeats"]:
            problems.append(f"{stats['repeats']} repeated keys")
        if existing:
            problems.append("keys already staged")
        if problems:
            raise InitialLoadError(f"{ent.name} delivery {first} refused: " + "; ".join(problems))
        typed = typed_lines(lines, ent).select(*ent.columns)
        store.replace(ent.staging, staging.unionByName(typed))
        done.append((ent.name, int(stats["n"])))
    return done


def initial_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """First load into empty staging: entity, rows inserted from its first delivery."""
    landing, store = open_run(spark, source_dir, "initial-load", seeded=False)
    done = strict_insert_first_deliveries(landing, store)
    return spark.createDataFrame(done, "entity string, rows bigint")
