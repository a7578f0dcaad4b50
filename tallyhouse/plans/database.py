"""Set up the warehouse as a database whose tables users query by name."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.entities import ENTITIES
from tallyhouse.session import run_folder
from tallyhouse.sources.landing import Landing


def create_warehouse(spark: SparkSession, source_dir: str, database: str) -> list[str]:
    """Create the six typed tables in ``database`` and fill them from ``source_dir``.

    Creates the database if it is absent, in the cluster's shared folder.
    Raises before it writes anything if one of the tables exists. Returns the
    tables' names.
    """
    schemas = {e.staging: e.staging_schema for e in ENTITIES} | {e.target: e.target_schema for e in ENTITIES}
    if spark.catalog.databaseExists(database):
        taken = [t for t in schemas if spark.catalog.tableExists(f"`{database}`.{t}")]
        if taken:
            raise ValueError(f"{database} already has {', '.join(taken)}")
    else:
        spark.sql(f"CREATE DATABASE `{database}` LOCATION '{run_folder(spark, 'database')}'")
    landing = Landing(spark, source_dir)
    for name, schema in schemas.items():
        typed = landing.table(name).select(*[F.col(f.name).cast(f.dataType) for f in schema])
        typed.write.format("parquet").saveAsTable(f"`{database}`.{name}")
    return list(schemas)


def describe(spark: SparkSession, database: str, tables: list[str]) -> DataFrame:
    """table_name, position, column_name, data_type, row_count as the database has them now."""
    parts = []
    for name in tables:
        table = spark.table(f"`{database}`.{name}")
        columns = [
            F.struct(F.lit(i).alias("position"), F.lit(c).alias("column_name"), F.lit(t).alias("data_type"))
            for i, (c, t) in enumerate(table.dtypes, 1)
        ]
        parts.append(
            table.agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.lit(name).alias("table_name"), "row_count", F.inline(F.array(*columns)))
            .select("table_name", "position", "column_name", "data_type", "row_count")
        )
    return reduce(DataFrame.unionByName, parts)


def create_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Set up a new warehouse database from the tables in ``source_dir`` and describe it."""
    database = f"tallyhouse_{uuid.uuid4().hex[:12]}"
    return describe(spark, database, create_warehouse(spark, source_dir, database))
