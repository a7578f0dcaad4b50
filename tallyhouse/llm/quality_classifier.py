"""Quality classifier: naive Bayes support vectors over n-gram indicators.

Every text becomes a set of indicators: hashed byte trigrams, plus one-,
two- and three-grams of word forms (capitals, digits, symbols, repetition of
the word before). Each indicator is scaled by the log-ratio of its smoothed
counts in the two classes, counted over all labelled rows. A linear
hinge-loss model is then fitted to the scaled, length-normalised indicators
by dual coordinate descent, and its margins are turned into probabilities by
a logistic fit on rows kept apart from the descent.

The descent runs on at most ``fit_rows`` labelled rows, picked by a hash of
the id; the class counts and the scores cover every row and whole texts.

Defined results for odd input: a NULL text counts as an empty one; an empty
text has no indicators and scores by the bias alone; labels that are NULL or
belong to no document are ignored; without labels of both classes the score
is the share of label 1 (0.5 without any label).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from tallyhouse.llm.frames import settle, small_side, table

TRIGRAM_BITS = 16
GOOD = 0.7  # the score from which a text is kept
FORM_COUNT = 16  # forms of one word: 8 shapes, each new or repeated
FEATURES = (1 << TRIGRAM_BITS) + FORM_COUNT + FORM_COUNT**2 + FORM_COUNT**3

# Shape bits of each byte: 1 capital letter, 2 digit or ASCII symbol, 4 other letter.
_SHAPE = np.full(256, 4, np.uint8)
_SHAPE[:128] = 2
_SHAPE[ord("A") : ord("Z") + 1] = 1
_SHAPE[ord("a") : ord("z") + 1] = 4
_SPACE = np.zeros(256, bool)
_SPACE[list(b" \t\n\v\f\r")] = True
_MARKS = np.random.default_rng(1).integers(1, 1 << 63, 256, np.uint64)
_PRIME = np.uint64(0x9E3779B97F4A7C15)


def indicators(text: str | None) -> np.ndarray:
    """Sorted distinct indicator numbers of one whole text."""
    data = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
    seen = np.zeros(FEATURES, bool)
    if len(data) >= 3:
        wide = data.astype(np.uint64)
        grams = (wide[:-2] << np.uint64(16)) | (wide[1:-1] << np.uint64(8)) | wide[2:]
        seen[(grams * _PRIME) >> np.uint64(64 - TRIGRAM_BITS)] = True
    inside = ~_SPACE[data]
    edges = np.flatnonzero(np.diff(np.concatenate(([False], inside, [False])).astype(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    if len(starts):
        shape = np.bitwise_or.reduceat(np.where(inside, _SHAPE[data], 0), starts).astype(np.int64)
        # A word's mark: the sum of its bytes' random numbers, from running sums.
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_MARKS[data], dtype=np.uint64)))
        words = (sums[ends] - sums[starts]) ^ (ends - starts).astype(np.uint64)
        same = np.concatenate(([False], words[1:] == words[:-1]))
        form = shape + 8 * same
        base = 1 << TRIGRAM_BITS
        seen[base + form] = True
        pairs = form[:-1] * FORM_COUNT + form[1:]
        seen[base + FORM_COUNT + pairs] = True
        seen[base + FORM_COUNT + FORM_COUNT**2 + pairs[:-1] * FORM_COUNT + form[2:]] = True
    return np.flatnonzero(seen).astype(np.int32)


@dataclass(frozen=True)
class QualityModel:
    """Weights by indicator, the squared scale of each indicator, and the logistic fit."""

    weights: np.ndarray
    squares: np.ndarray
    bias: float
    slope: float
    offset: float

    def margin(self, found: np.ndarray) -> float:
        length = float(np.sqrt(self.squares[found].sum()))
        return (float(self.weights[found].sum()) / length if length else 0.0) + self.bias

    def score(self, text: str | None) -> float:
        z = self.slope * self.margin(indicators(text)) + self.offset
        return float(1.0 / (1.0 + np.exp(-np.clip(z, -500, 500))))


def fit_hinge(
    rows: list[np.ndarray], labels: np.ndarray, ratio: np.ndarray, cost: float = 1.0, epochs: int = 12, seed: int = 7
) -> tuple[np.ndarray, float]:
    """Weights (already times the ratio) and bias of a hinge-loss model, by dual coordinate descent."""
    rng = np.random.default_rng(seed)
    scaled = []
    for found in rows:
        x = ratio[found]
        length = np.sqrt(x @ x)
        scaled.append(x / length if length else x)
    signs = np.where(labels == 1, 1.0, -1.0)
    weights, bias, alpha = np.zeros(len(ratio)), 0.0, np.zeros(len(rows))
    # The rarer class gets a higher cost, so both classes weigh the same.
    costs = cost * np.where(labels == 1, 0.5 / np.mean(labels == 1), 0.5 / np.mean(labels != 1))
    for _ in range(epochs):
        for i in rng.permutation(len(rows)):
            found, x, y = rows[i], scaled[i], signs[i]
            gradient = y * (weights[found] @ x + bias) - 1.0
            new = min(max(alpha[i] - gradient / (x @ x + 1.0), 0.0), costs[i])
            if new != alpha[i]:
                step = (new - alpha[i]) * y
                weights[found] += step * x
                bias += step
                alpha[i] = new
    return weights * ratio, bias


def fit_logistic(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset that turn margins into probabilities, by Newton steps with a weak prior."""
    a, b, prior = 1.0, 0.0, 1e-2
    # Smoothed targets keep separable margins from an infinite slope.
    n1, n0 = (labels == 1).sum(), (labels != 1).sum()
    target = np.where(labels == 1, (n1 + 1.0) / (n1 + 2.0), 1.0 / (n0 + 2.0))
    for _ in range(50):
        p = 1.0 / (1.0 + np.exp(-np.clip(a * margins + b, -500, 500)))
        v = p * (1 - p) + 1e-9
        g = np.array([(p - target) @ margins + prior * a, (p - target).sum()])
        h = np.array([[v @ (margins**2) + prior, v @ margins], [v @ margins, v.sum()]])
        step = np.linalg.solve(h, g)
        a, b = a - step[0], b - step[1]
        if np.abs(step).max() < 1e-8:
            break
    return float(a), float(b)


def train(labelled: DataFrame, fit_rows: int = 8_000, smoothing: float = 1.0) -> QualityModel:
    """Fit a model to ``labelled`` (doc_id, text, quality).

    ``fit_rows`` bounds the rows that reach the descent on the Spark driver;
    class counts come from all rows.
    """

    @pandas_udf("array<int>")
    def found(texts: pd.Series) -> pd.Series:
        return texts.map(indicators)

    rows = settle(
        labelled.where("quality in (0, 1)").select(
            F.xxhash64("doc_id").alias("place"), F.col("quality").cast("int").alias("quality"), found("text").alias("found")
        ),
        "quality-indicators",
    )
    counts = (
        rows.select("quality", F.explode("found").alias("feature"))
        .groupBy("feature")
        .agg(F.sum("quality").alias("good"), F.count("*").alias("n"))
        .toArrow()
        .to_pandas()
    )
    # The rows with the smallest hashes; only those that can be among them travel.
    if (n := rows.count()) > 2 * fit_rows:
        rows = rows.where(F.col("place") < int(2**64 * (2 * fit_rows / n)) - 2**63)
    # As Arrow, a row takes 4 bytes for each of its indicators.
    sample = rows.orderBy("place").limit(fit_rows).select("quality", "found").toArrow().combine_chunks()
    labels = sample["quality"].to_numpy()
    share = labels.mean() if len(labels) else 0.5
    if share in (0.0, 1.0) or not len(labels):
        share = min(max(share, 1e-6), 1 - 1e-6)
        return QualityModel(np.zeros(FEATURES), np.zeros(FEATURES), 0.0, 1.0, float(np.log(share / (1 - share))))
    good, bad = np.full(FEATURES, smoothing), np.full(FEATURES, smoothing)
    good[counts["feature"]] += counts["good"]
    bad[counts["feature"]] += counts["n"] - counts["good"]
    ratio = np.log(good / good.sum()) - np.log(bad / bad.sum())
    ratio[counts.loc[counts["n"] < 3, "feature"]] = 0.0
    sets = [x.values.to_numpy() for x in sample["found"]]
    apart = np.arange(len(sets)) % 4 == 3
    if len(set(labels[~apart])) < 2 or len(set(labels[apart])) < 2:
        apart[:] = False
    weights, bias = fit_hinge([s for s, a in zip(sets, apart) if not a], labels[~apart], ratio)
    model = QualityModel(weights, ratio**2, bias, 1.0, 0.0)
    held = apart if apart.any() else ~apart
    margins = np.array([model.margin(s) for s, h in zip(sets, held) if h])
    return QualityModel(weights, ratio**2, bias, *fit_logistic(margins, labels[held]))


def score(text: Column, model: QualityModel) -> Column:
    """Column of scores between 0 and 1; higher means label 1 is likelier."""
    shared = SparkSession.active().sparkContext.broadcast(model)  # a few arrays of FEATURES numbers

    @pandas_udf("double")
    def scores(texts: pd.Series) -> pd.Series:
        return texts.map(shared.value.score).astype("float64")

    return scores(text)


def labelled_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Labelled documents that may be learnt from (doc_id, text, quality).

    A quarter of all ids, those whose CRC-32 leaves remainder 2 by 4, is
    held out to measure accuracy.
    """
    known = labels.where(F.col("quality").isNotNull() & ~held_out(F.col("doc_id"))).select("doc_id", "quality")
    return documents.select("doc_id", "text").join(small_side(known), "doc_id")


def held_out(doc_id: Column) -> Column:
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document of ``folder``: doc_id, held_out, score, predicted (1 from GOOD)."""
    documents = table(spark, folder, "documents")
    model = train(labelled_documents(documents, table(spark, folder, "labels")))
    return documents.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), score(F.col("text"), model).alias("score")
    ).withColumn("predicted", (F.col("score") >= GOOD).cast("int"))


def keep_good(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``documents`` without those that score under GOOD, by a model learnt from ``labels``."""
    model = train(labelled_documents(documents, labels))
    return documents.where(score(F.col("text"), model) >= GOOD)
