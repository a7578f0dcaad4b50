"""Exact top-k search by inner product, with Fagin's threshold algorithm.

Vectors are quantised to whole numbers and dealt into blocks. A block keeps,
for each dimension, its vectors sorted by that component. A query reads the
lists from their best ends, scores every vector it meets, and stops once the
best score an unseen vector could have, the *threshold*, cannot beat the k-th
result. The best of each block are merged by query.

Query and vector blocks meet in a grid, one pair in a task, so memory is
bounded and no block is ever gathered whole elsewhere.

Defined results for odd input: vectors that are NULL or empty, or hold a NULL
or non-finite component, take no part, nor do rows without an id; rows that
share an id count once, with the smallest vector; only vectors of the query's
length are compared; scores are exact within 64 bits.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.llm.frames import settle, table

VECTORS = 8_192  # in a block
QUERIES = 32_768
FIRST_DEPTH = 16


class Lists:
    """One block of vectors with its per-dimension sorted lists."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        self.order = np.argsort(self.vectors, axis=0, kind="stable").T.copy()  # a row for each dimension
        self.values = np.take_along_axis(self.vectors, self.order.T, axis=0).T.copy()

    def top(self, query: np.ndarray, own: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best, ties to the smaller id, without the id ``own``."""
        n = len(self.ids)
        rising, falling = np.flatnonzero(query < 0), np.flatnonzero(query > 0)
        seen = np.zeros(n, bool)
        best, scores = np.empty(0, np.int64), np.empty(0, self.vectors.dtype)
        done, depth = 0, FIRST_DEPTH
        while done < n:
            depth = min(depth, n)
            met = np.zeros(n, bool)
            met[self.order[rising, done:depth]] = True
            met[self.order[falling, n - depth : n - done]] = True
            if depth == n:
                met[:] = True
            new = np.flatnonzero(met & ~seen)
            seen |= met
            new = new[self.ids[new] != own]
            best, scores = np.concatenate((best, new)), np.concatenate((scores, self.vectors[new] @ query))
            if len(best) > k:
                kept = np.lexsort((best, -scores))[:k] if len(best) < 4 * k else self._best(best, scores, k)
                best, scores = best[kept], scores[kept]
            threshold = query[rising] @ self.values[rising, depth - 1] + query[falling] @ self.values[falling, n - depth]
            # An unseen vector may still tie at the threshold and have a smaller id.
            if len(best) == k and scores.min() > threshold:
                break
            done, depth = depth, depth * 4
        order = np.lexsort((best, -scores))
        return self.ids[best[order]], scores[order]

    @staticmethod
    def _best(places: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        kept = np.flatnonzero(scores >= least)  # ties included
        return kept[np.lexsort((places[kept], -scores[kept]))[:k]]


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` best of ``vectors`` for each of ``queries`` (both id, vector<long>): query_id, rank, id, score."""
    sides = []
    for side, rows in (("query", QUERIES), ("vector", VECTORS)):
        df = queries if side == "query" else vectors
        # One count for each length that occurs.
        counts = {r[0]: -(-r[1] // rows) for r in df.groupBy(F.size("vector")).count().collect()}
        sides.append((df, counts))

    def dealt(df: DataFrame, own: dict[int, int], other: dict[int, int], is_query: bool) -> DataFrame:
        """Rows with the names of the blocks they belong to: one of their own side, all of the other."""
        sized = {n: m for n, m in own.items() if n in other}
        if not sized:
            sized = {0: 1}
        look = F.create_map(*[F.lit(x) for item in sized.items() for x in item])
        parts = F.create_map(*[F.lit(x) for n in sized for x in (n, other.get(n, 1))])
        length = F.size("vector")
        return (
            df.where(length.isin(list(sized)))
            .select("id", "vector", length.alias("length"), F.pmod(F.xxhash64("id"), look[length]).cast("int").alias("mine"),
                    F.explode(F.sequence(F.lit(0), parts[length].cast("int") - 1)).alias("others"))
            .select("id", "vector", "length", F.lit(is_query).alias("is_query"),
                    F.col("mine" if is_query else "others").alias("q"), F.col("others" if is_query else "mine").alias("v"))
        )

    (q, q_counts), (v, v_counts) = sides
    grid = dealt(q, q_counts, v_counts, True).union(dealt(v, v_counts, q_counts, False))

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        asks = rows["is_query"].to_numpy()
        if asks.all() or not asks.any():
            return pd.DataFrame({"query_id": [], "id": [], "score": []})
        whole = np.stack(rows["vector"].to_numpy()).astype(np.int64)
        largest = float(np.abs(whole).max())
        # Doubles multiply faster and are exact up to 2**53.
        whole = whole.astype(np.float64) if largest * largest * whole.shape[1] < 2.0**53 else whole
        ids = rows["id"].to_numpy()
        lists = Lists(ids[~asks], whole[~asks])
        found = [(own, *lists.top(query, own, k)) for own, query in zip(ids[asks], whole[asks])]
        return pd.DataFrame({
            "query_id": np.repeat([f[0] for f in found], [len(f[1]) for f in found]),
            "id": np.concatenate([f[1] for f in found]), "score": np.concatenate([f[2] for f in found]).astype(np.int64),
        })

    found = grid.groupBy("length", "q", "v").applyInPandas(search, "query_id long, id long, score long")
    by_query = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(by_query)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def quantised(embeddings: DataFrame, scale: int = 64) -> DataFrame:
    """``embeddings`` (vec_id, embedding) as id and vector, each component floor(scale * x)."""
    sound = F.expr("size(embedding) > 0 and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")
    vector = F.expr(f"transform(embedding, x -> floor({scale} * double(x)))")
    return embeddings.where(sound & F.col("vec_id").isNotNull()).groupBy(F.col("vec_id").alias("id")).agg(F.min(vector).alias("vector"))


def search_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest of all embeddings in ``folder`` for every one whose id is divisible by 20."""
    vectors = settle(quantised(table(spark, folder, "embeddings")), "vectors")
    found = top_k(vectors, vectors.where("id % 20 = 0"))
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")
