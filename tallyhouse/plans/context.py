"""Open the landing area and a warehouse for one run of a job.

A run reads landed and warehouse tables from a folder of Parquet tables
(``<folder>/<table>.parquet``) and writes every table it changes into a new
folder under the cluster's shared folder. The given tables seed the
warehouse and are only read.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from tallyhouse.entities import ENTITIES
from tallyhouse.session import run_folder
from tallyhouse.sources.landing import Landing
from tallyhouse.sources.tables import TableStore, parquet_tables

WAREHOUSE_TABLES = [e.staging for e in ENTITIES] + [e.target for e in ENTITIES]

# Load date the warehouse jobs stamp on newly inserted customers.
DEFAULT_LOAD_DATE = "2026-01-05"


def open_run(
    spark: SparkSession, source_dir: str, label: str, seeded: bool = True, warehouse: str | None = None
) -> tuple[Landing, TableStore]:
    """Landing area and warehouse for one run: a fresh one, or that in the folder ``warehouse``.

    With ``seeded`` the warehouse starts from the staging, dimension and fact
    tables in ``source_dir``; otherwise it starts empty.
    """
    seeds = parquet_tables(source_dir, WAREHOUSE_TABLES) if seeded else {}
    return Landing(spark, source_dir), TableStore(spark, warehouse or run_folder(spark, label), seeds)
