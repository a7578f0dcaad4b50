"""Exports and landing: CSV copies of warehouse tables and landed deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.entities import SALE, Entity
from tallyhouse.plans.context import open_run
from tallyhouse.sources.csv import read_csv, read_deliveries, write_csv, write_deliveries
from tallyhouse.sources.landing import Landing


def export_csv(df: DataFrame, path: str) -> None:
    """Export a table as CSV with a header, replacing any earlier export at ``path``."""
    write_csv(df, path, mode="overwrite")


def csv_write(spark: SparkSession, source_dir: str, path: str | None = None) -> DataFrame:
    """Export the fact table as CSV and read the export back with the fact table's types.

    An earlier export at ``path`` is replaced; without a path it goes to a new folder.
    """
    landing, store = open_run(spark, source_dir, "csv-export")
    facts = landing.table(SALE.target).select(*SALE.columns)
    path = path or f"{store.root}/fact_sale_csv"
    export_csv(facts, path)
    return read_csv(spark, path, SALE.staging_schema)


def land_deliveries_csv(landing: Landing, ent: Entity, folder: str) -> int:
    """Append the entity's deliveries as one CSV file each, all in one pass.

    Each file keeps its delivery's header order and line order; keys are
    not checked, so repeated keys and re-sent deliveries all land. Returns
    the number of deliveries landed.
    """
    deliveries = landing.deliveries(ent)
    write_deliveries(landing.feed(ent), deliveries, ent, folder)
    return deliveries.count()


def csv_append(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land every sales delivery as CSV, one sub-folder each, and read all back by header name."""
    landing, store = open_run(spark, source_dir, "csv-append", seeded=False)
    folder = f"{store.root}/landing_sale_csv"
    land_deliveries_csv(landing, SALE, folder)
    return read_deliveries(spark, folder, SALE)


__all__ = ["csv_append", "csv_write", "export_csv", "land_deliveries_csv"]
