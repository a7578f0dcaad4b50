"""A warehouse database laid out for its loads: facts by id range, all else by key.

Staging and dimension tables are bucketed by their key. Rows with one key then
lie in files of the same number, so a purge or a merge joins them without
moving a row over the network. Facts are partitioned by ranges of ids. Staged
transactions touch few of these, and Spark's dynamic partition pruning keeps
an append from reading any other, however long the history.

Every bucketed table is a view on its current version. A merge writes the next
version beside it and then points the view there, so readers see the old or
the new table and a stopped merge is simply run again. Earlier versions stay
until someone drops them. An append adds only ids that the facts lack, so it
can be run again too, also after it stopped half-way.

The database lasts as long as the session's catalog does: use a metastore to
keep it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.entities import CUSTOMER, ENTITIES, PRODUCT, SALE, Entity
from tallyhouse.operators.keys import purge_repeated_keys
from tallyhouse.operators.merge import merge_dimension
from tallyhouse.plans.context import DEFAULT_LOAD_DATE
from tallyhouse.session import run_folder
from tallyhouse.sources.landing import Landing

RANGE = "id_range"
IDS_PER_RANGE = 1_000_000


def id_range(key: str, ids: int = IDS_PER_RANGE) -> Column:
    """The range that an id lies in; all rows without an id share one."""
    return F.coalesce(F.expr(f"`{key}` div {ids}"), F.lit(-1))


class ClusteredWarehouse:
    """The tables of one database.

    Choose ``buckets`` so that a task can sort one bucket of the largest
    dimension, and ``ids_per_range`` so that a range fills a few files. Both
    stay as they are for the life of a database.
    """

    def __init__(self, spark: SparkSession, database: str, buckets: int | None = None, ids_per_range: int = IDS_PER_RANGE):
        self.spark, self.database = spark, database
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.ids_per_range = ids_per_range

    def table(self, name: str) -> DataFrame:
        return self.spark.table(f"`{self.database}`.{name}")

    def create(self, landing: Landing) -> None:
        """Make the database and fill its tables from those beside the landed deliveries."""
        self.spark.sql(f"CREATE DATABASE `{self.database}` LOCATION '{run_folder(self.spark, 'database')}'")
        for ent in ENTITIES:
            self.replace(ent.staging, landing.table(ent.staging).select(*ent.columns).repartition(self.buckets, ent.key), ent)
            given = landing.table(ent.target).select(*ent.target_schema.fieldNames())
            if ent is SALE:
                self._add_facts(given, ent)
            else:
                self.replace(ent.target, given.repartition(self.buckets, ent.key), ent)

    def replace(self, name: str, rows: DataFrame, ent: Entity) -> None:
        """Make ``rows`` the content of the bucketed table ``name``, which they may come from.

        The fewer tasks hold a bucket's rows, the fewer files it gets.
        """
        version = f"`{self.database}`.{name}_{uuid.uuid4().hex[:12]}"
        rows.write.format("parquet").bucketBy(self.buckets, ent.key).sortBy(ent.key).saveAsTable(version)
        self.spark.sql(f"CREATE OR REPLACE VIEW `{self.database}`.{name} AS SELECT * FROM {version}")

    def _add_facts(self, rows: DataFrame, ent: Entity) -> None:
        # Rebalancing gives each range few files, and splits a range that is too large for one task.
        rows = rows.withColumn(RANGE, id_range(ent.key, self.ids_per_range)).hint("rebalance", RANGE)
        rows.write.format("parquet").partitionBy(RANGE).mode("append").saveAsTable(f"`{self.database}`.{ent.target}")

    def purge(self, ent: Entity) -> DataFrame:
        """Drop repeated keys from staging and return it."""
        self.replace(ent.staging, purge_repeated_keys(self.table(ent.staging), ent.key), ent)
        return self.table(ent.staging).where(F.col(ent.key).isNotNull())

    def merged(self, ent: Entity, load_date: str | None = None) -> DataFrame:
        """The dimension after a merge of staging, which has no repeated keys."""
        staged = self.table(ent.staging).where(F.col(ent.key).isNotNull())
        return merge_dimension(self.table(ent.target), staged, ent, load_date)

    def load_dimension(self, ent: Entity, load_date: str | None = None) -> DataFrame:
        self.purge(ent)
        self.replace(ent.target, self.merged(ent, load_date), ent)
        return self.table(ent.target)

    def new_facts(self, staged: DataFrame, ent: Entity = SALE) -> DataFrame:
        """Staged transactions that the facts lack; reads the keys of only those ranges that ``staged`` touches."""
        touched = staged.groupBy(id_range(ent.key, self.ids_per_range).alias(RANGE)).count()
        # One row for each partition, which the catalog lists as well. The planner prunes only by a side with a condition.
        known = self.table(ent.target).join(F.broadcast(touched.where("count > 0")), RANGE).select(ent.key)
        return staged.select(*ent.columns).join(known, ent.key, "left_anti")

    def load_facts(self, ent: Entity = SALE) -> DataFrame:
        self._add_facts(self.new_facts(self.purge(ent), ent), ent)
        return self.table(ent.target).select(*ent.columns)


def _created(spark: SparkSession, source_dir: str) -> ClusteredWarehouse:
    warehouse = ClusteredWarehouse(spark, f"tallyhouse_{uuid.uuid4().hex[:12]}")
    warehouse.create(Landing(spark, source_dir))
    return warehouse


def append_facts_by_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fact table after purging staged sales and adding the new ones, kept by id range."""
    return _created(spark, source_dir).load_facts()


def merge_bucketed_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """The product dimension after purging and merging staging, both bucketed by key."""
    return _created(spark, source_dir).load_dimension(PRODUCT)


def merge_bucketed_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """The customer dimension after purging and merging staging, both bucketed by key."""
    return _created(spark, source_dir).load_dimension(CUSTOMER, DEFAULT_LOAD_DATE)
