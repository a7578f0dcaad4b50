"""SimHash near-duplicates: 64-bit fingerprints compared exactly, tile by tile.

A document's fingerprint has a bit set if over half of its word shingles'
hashes have it set. Distinct fingerprints are laid out in tiles by their
population count. Two fingerprints within ``radius`` bits have counts within
``radius`` of each other, so only such pairs of tiles meet; a task compares
one pair with exclusive-or and bit counts, and passes over stretches whose
counts in the lower half already differ too much. Every pair within the
radius is found.

A task reports a spanning forest of the links it finds, not the links
themselves, so a large group of near copies stays small. Copies share one
fingerprint and are compared once.

Defined results for odd input: a NULL text counts as an empty one; texts
without words have fingerprint zero, linked like any other; a row without an
id starts no component but gets that of its fingerprint; repeated rows are
each reported.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from tallyhouse.llm.components import components
from tallyhouse.llm.frames import settle, table

TILE_ROWS = 100_000  # fingerprints in a tile: 1.6 MB
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)
_PLACES = np.arange(8) * 256


def fingerprint(text: str | None, shingle: int = 4, seed: int = 42) -> int:
    """The 64-bit fingerprint of one whole text, as a signed number."""
    # On bytes, lower() changes only A-Z and split() takes only ASCII white space.
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    last = ends[min(shingle, len(words)) - 1 :].tolist()
    first = [0, *(ends[: len(last) - 1] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], seed) for a, b in zip(first, last)], ">u8")
    counts = np.bincount((hashes.view(np.uint8).reshape(-1, 8) + _PLACES).ravel(), minlength=2048)
    set_in = (counts.reshape(8, 256) @ _BITS).ravel()
    return int(np.packbits(set_in * 2 > len(hashes)).view(">i8")[0])


def fingerprints(text: Column, shingle: int = 4) -> Column:
    @pandas_udf("long")
    def column(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: fingerprint(t, shingle)).astype("int64")

    return column(text)


def forest(
    left: np.ndarray, left_ids: np.ndarray, right: np.ndarray | None, right_ids: np.ndarray | None, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Links (id, smallest id it hangs together with) among two tiles, or within one if ``right`` is None.

    Both tiles are sorted by the population count of their lower half.
    """
    ids = left_ids if right is None else np.concatenate((left_ids, right_ids))
    shift = 0 if right is None else len(left)
    right = left if right is None else right
    root = np.arange(len(ids))
    low = np.uint64(0xFFFFFFFF)
    left_low = np.bitwise_count(left & low).astype(np.int64)
    right_low = np.bitwise_count(right & low).astype(np.int64)
    for start in range(0, len(left), 32):
        block = left[start : start + 32, None]
        begin = np.searchsorted(right_low, left_low[start] - radius)
        end = np.searchsorted(right_low, left_low[min(start + 32, len(left)) - 1] + radius, "right")
        begin = max(begin, start) if shift == 0 else begin
        for at in range(begin, end, 8192):  # a piece stays in the processor's cache
            near = np.bitwise_count(block ^ right[None, at : min(at + 8192, end)]) <= radius
            if near.any():
                a, b = np.nonzero(near)
                _unite(root, a + start, b + at + shift)
    lowest = np.full(len(ids), np.iinfo(np.int64).max)
    np.minimum.at(lowest, root, ids)
    tied = lowest[root] != ids
    return ids[tied], lowest[root][tied]


def _unite(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the sets of each a and b; ``root`` names every element's set directly."""
    a, b = root[a], root[b]
    while (apart := a != b).any():
        a, b = a[apart], b[apart]
        onto = np.arange(len(root))
        onto[np.maximum(a, b)] = np.minimum(a, b)
        while (onto[onto] != onto).any():
            onto = onto[onto]
        root[:] = onto[root]
        a, b = onto[a], onto[b]


def near_links(prints: DataFrame, radius: int = 4, tile_rows: int = TILE_ROWS) -> DataFrame:
    """Links (a, b) that connect every pair of ``prints`` (fingerprint, id) within ``radius`` bits."""
    ones = F.bit_count("fingerprint")
    # At most 65 counts: how many tiles each population count needs.
    tiles = [0] * 65
    for n, rows in prints.groupBy(ones.alias("ones")).count().collect():
        tiles[n] = -(-rows // tile_rows)

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        """One row for a tile, with the names of the tile pairs it belongs to."""
        n, k = int(rows["ones"].iloc[0]), int(rows["part"].iloc[0])
        values = rows["fingerprint"].to_numpy().view(np.uint64)
        order = np.argsort(np.bitwise_count(values & np.uint64(0xFFFFFFFF)), kind="stable")
        partners = [(m, j) for m in range(max(0, n - radius), min(64, n + radius) + 1) for j in range(tiles[m])]
        pairs = [" ".join(map(str, (*min((n, k), p), *max((n, k), p)))) for p in partners]
        return pd.DataFrame(
            {"pairs": [pairs], "n": [n], "k": [k], "prints": [values[order].tobytes()], "ids": [rows["id"].to_numpy()[order].tobytes()]}
        )

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["n", "k"])
        sides = [(np.frombuffer(p, np.uint64), np.frombuffer(i, np.int64)) for p, i in zip(rows["prints"], rows["ids"])]
        a, b = forest(*sides[0], *(sides[1] if len(sides) == 2 else (None, None)), radius)
        return pd.DataFrame({"a": a, "b": b})

    parts = F.element_at(F.array(*map(F.lit, tiles)), (ones + 1).cast("int"))
    packed = (
        prints.withColumn("ones", ones)
        .withColumn("part", F.pmod(F.xxhash64("fingerprint"), parts).cast("int"))
        .groupBy("ones", "part")
        .applyInPandas(pack, "pairs array<string>, n int, k int, prints binary, ids binary")
    )
    return (
        packed.select(F.explode("pairs").alias("pair"), "n", "k", "prints", "ids")
        .groupBy("pair")
        .applyInPandas(compare, "a long, b long")
    )


def near_duplicates(documents: DataFrame, shingle: int = 4, radius: int = 4) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id, the smallest doc_id reachable, for every row."""
    prints = settle(documents.select("doc_id", fingerprints(F.col("text"), shingle).alias("fingerprint")), "fingerprints")
    distinct = settle(
        prints.where("doc_id is not null").groupBy("fingerprint").agg(F.min("doc_id").alias("id")), "distinct-fingerprints"
    )
    found = components(near_links(distinct, radius))
    by_print = distinct.join(found, distinct["id"] == found["node"], "left").select(
        "fingerprint", F.coalesce("component", "id").alias("component_id")
    )
    return prints.join(by_print, "fingerprint", "left").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate components of the documents in ``folder``."""
    return near_duplicates(table(spark, folder, "documents"))


def keep_representatives(documents: DataFrame) -> DataFrame:
    """``documents`` with one row of each near-duplicate component: the one with the smallest id.

    Rows without an id are kept, and so are all rows that repeat the smallest id.
    """
    surplus = near_duplicates(documents).where("component_id != doc_id").select("doc_id")
    return documents.join(surplus, "doc_id", "left_anti").select(documents.columns)
