"""Groups of things that are linked, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.session import shared_folder


def linked_groups(links: DataFrame) -> DataFrame:
    """node, group: the smallest node that each node of ``links`` (a, b) reaches.

    In every round each node is drawn into the neighbour that comes first in a
    newly shuffled order, or stays if it comes first itself. Nodes drawn into
    one place become one, so the graph shrinks by a constant factor a round,
    long chains included. Neighbours are compared before they are shuffled.
    """
    shared_folder(links.sparkSession)  # checkpoints go there
    edges = links.where("a <> b").select("a", "b")
    edges = edges.union(edges.select("b", "a")).distinct().checkpoint()
    members = edges.select(F.col("a").alias("node"), F.col("a").alias("place")).distinct()
    order = 0
    while not edges.isEmpty():
        order += 1
        first = edges.groupBy("a").agg(F.min(F.struct(F.xxhash64("b", F.lit(order)).alias("at"), "b")).alias("best"))
        own = F.struct(F.xxhash64("a", F.lit(order)).alias("at"), F.col("a").alias("b"))
        drawn = first.select("a", F.least("best", own)["b"].alias("to")).checkpoint()
        moved = edges.join(drawn, "a").select(F.col("to").alias("from"), F.col("b").alias("a")).join(drawn, "a")
        edges = moved.where("`from` <> to").select(F.col("from").alias("a"), F.col("to").alias("b")).distinct().checkpoint()
        members = members.join(drawn.withColumnRenamed("a", "place"), "place", "left").select("node", F.coalesce("to", "place").alias("place"))
        members = members.checkpoint()
    return members.join(members.groupBy("place").agg(F.min("node").alias("group")), "place").select("node", "group")
