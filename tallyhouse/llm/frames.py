"""Small helpers the operators share: written intermediate tables and checked broadcasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.session import run_folder

# A side of a join is broadcast only when it has at most this many rows of a
# few numbers each (about 50 MB in memory).
BROADCAST_ROWS = 2_000_000


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` in ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def settle(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the cluster's shared folder and read it back.

    Later steps then start from the written table: lineage is cut, and an
    executor lost later costs no recomputation.
    """
    path = run_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_side(df: DataFrame) -> DataFrame:
    """``df`` marked for broadcast if its counted rows prove it small, else as it is.

    Only for narrow tables of ids and numbers.
    """
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df
