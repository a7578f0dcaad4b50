"""Benchmark decontamination: find documents that hold a benchmark item, word for word or nearly so.

Texts are compared as lower-case words; in scripts that are written without
spaces, every character counts as a word. A random walk over the words (one
step forward or none, by a random bit for each step and word) maps edit
distance to Hamming distance: after an inserted, lost or changed word two
walks soon run alike again. Item-sized windows of the documents are hashed by
a few sampled steps of their walk and looked up among the items. Each of
``repetitions`` walks starts at another place in the items, so that edits
rarely spoil all of them. What is found is then verified by exact edit
distance: an item is held where at most ``1 - similarity`` of its words were
edited.

Items of fewer than ``SHORT`` words give walks too little room. They are cut
into one part more than they may have edits, so one part at least is always
untouched, and these parts are looked up exactly. Items of up to four words
are thereby found word for word only.

The steps of a window are taken one sample at a time, and windows that no
item can match any more drop out, so nearly all cost a single look-up.

Items are handled in groups of at most ``ITEMS``, one pass over the documents
each, so the look-up tables that reach every task have a fixed bound.

Defined results for odd input: NULL texts hold nothing; items without a word
are found nowhere; repeated rows are each reported; rows without an id are
reported with a NULL id.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.frames import table
from tallyhouse.llm.suffix_dedup import Hashed

ITEMS = 20_000
SHORT = 10  # words
SAMPLES = 4  # sampled steps in a key
STEPS = 8  # the steps they are drawn from: four or five words
STRIDE = 16  # starts this many words apart are one candidate
PIECE = 1 << 20  # bytes handled at once

_INSIDE = np.zeros(256, bool)
_INSIDE[128:] = True
_INSIDE[[c for c in range(128) if chr(c).isalnum()]] = True
_MIX = np.uint64(0xBF58476D1CE4E5B9)
# First and second UTF-8 bytes, as one number, of characters in scripts without spaces.
_UNSPACED = np.zeros(1 << 16, bool)
for _first, _last in [("\u0e00", "\u0eff"), ("\u1000", "\u109f"), ("\u1780", "\u17ff"), ("\u3040", "\u9fff"), ("\U00020000", "\U0003ffff")]:
    _UNSPACED[int.from_bytes(_first.encode()[:2]) : int.from_bytes(_last.encode()[:2]) + 1] = True


def repetitions_for(recall: float, edited: float) -> int:
    """Walks needed to find an item with a share ``edited`` of its words changed, with probability ``recall``.

    A key holds if the words under its steps are untouched. Two keys must
    hold, and those of one item overlap, so twice the number for one
    independent key is taken.
    """
    holds = (1 - edited) ** (STEPS / 2 + 1)
    return 2 * math.ceil(math.log(1 - recall) / math.log(1 - holds))


def words_of(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A number for each word of some bytes, and the place of its first byte."""
    inside = np.concatenate(([False], _INSIDE[data], [False]))
    begins, ends = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
    if len(data) and data.max() >= 0xE0:
        alone = np.flatnonzero(_UNSPACED[(data[:-1].astype(np.uint16) << 8) | data[1:]])
        after = np.minimum(alone + np.where(data[alone] < 0xF0, 3, 4), len(data))
        begins[alone] = ends[after] = True
        begins[after] = inside[1:][after]
        ends[alone] |= inside[:-1][alone]
    starts = np.flatnonzero(begins)
    return Hashed(data)(starts, np.flatnonzero(ends) - starts) * _MIX, starts


def _bytes(text: str | None) -> bytes:
    return (text or "").lower().encode("utf-8", "replace")


class Walks:
    """The random walks and sampled steps of every repetition."""

    def __init__(self, repetitions: int, seed: int = 11):
        rng = np.random.default_rng(seed)
        self.turns = rng.integers(1, 1 << 63, (repetitions, STEPS), np.uint64) | np.uint64(1)
        # The first step is always sampled; it is the cheap look-up.
        self.samples = [set(1 + rng.permutation(STEPS - 1)[: SAMPLES - 1]) for _ in range(repetitions)]

    def keys(self, words: np.ndarray, at: np.ndarray, walk: int, known: list[np.ndarray] | None = None):
        """Keys of the walks from each place in ``at`` after each sampled step.

        With ``known``, tables of the items' leading key bits after each sample,
        only places that may still match some item go on; returns those and
        their keys.
        """
        key, step, found = words[at], at, []
        for j in range(STEPS):
            if j:
                step = step + ((words[step] * self.turns[walk, j]) >> np.uint64(63)).astype(np.int64)
                if j not in self.samples[walk]:
                    continue
                key = (key ^ (words[step] >> np.uint64(7))) * _MIX
            found.append(key)
            if known is not None:
                live = known[len(found) - 1][key >> np.uint64(48)]
                at, step, key = at[live], step[live], key[live]
        return found if known is None else (at, key)


def _leading_bits(keys: np.ndarray) -> np.ndarray:
    known = np.zeros(1 << 16, bool)
    known[keys >> np.uint64(48)] = True
    return known


def _sequences(words: np.ndarray, at: np.ndarray, n: int) -> np.ndarray:
    """A number for the ``n`` words from each place in ``at`` on."""
    key = words[at]
    for i in range(1, n):
        key = (key ^ (words[at + i] >> np.uint64(7))) * _MIX
    return key


def _matches(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of equal numbers in ``wanted`` and in the sorted ``keys``."""
    low = np.searchsorted(keys, wanted)
    n = np.searchsorted(keys, wanted, "right") - low
    return np.repeat(np.arange(len(wanted)), n), np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())


class Items:
    """Look-up tables for a bounded group of benchmark items."""

    def __init__(self, ids: list, texts: list[str | None], similarity: float, repetitions: int):
        numbered = [(i, words_of(np.frombuffer(_bytes(t), np.uint8))[0]) for i, t in zip(ids, texts)]
        numbered = [(i, w) for i, w in numbered if len(w)]
        self.ids, self.words = [i for i, _ in numbered], [w for _, w in numbered]
        self.allowed = [int((1 - similarity) * len(w) + 1e-9) for w in self.words]
        self.longest = max((len(_bytes(t)) for t in texts), default=0)
        self.walks = Walks(repetitions)
        self.parts = self._parts()
        self.tables = []
        long = np.array([i for i, w in enumerate(self.words) if len(w) >= SHORT], np.int64)
        if not len(long):
            return
        gap = np.zeros(STEPS, np.uint64)
        joined = np.concatenate([x for i in long for x in (self.words[i], gap)])
        sizes = np.array([len(self.words[i]) for i in long])
        base = np.cumsum(sizes + STEPS) - sizes - STEPS
        for r in range(repetitions):
            # Starts are spread evenly over an item, its last words aside.
            shift = ((sizes - SAMPLES) * (r / max(1, repetitions - 1))).astype(np.int64)
            keys = self.walks.keys(joined, base + shift, r)
            order = np.argsort(keys[-1], kind="stable")
            self.tables.append(([_leading_bits(k) for k in keys], keys[-1][order], long[order], shift[order]))
        self.starters = np.logical_or.reduce([t[0][0] for t in self.tables])

    def _parts(self) -> list[tuple]:
        """For each length of part: its leading bits, keys in order, and their items and places there."""
        by_length: dict[int, list[tuple]] = {}
        for i, words in enumerate(self.words):
            if len(words) < SHORT:
                cuts = np.linspace(0, len(words), self.allowed[i] + 2).astype(int).tolist()
                for a, b in zip(cuts, cuts[1:]):
                    if a < b:
                        by_length.setdefault(b - a, []).append((_sequences(words, np.array([a]), b - a)[0], words[a], i, a))
        found = []
        for n, rows in by_length.items():
            keys, firsts, items, places = map(np.array, zip(*sorted(rows)))
            found.append((n, _leading_bits(firsts), keys, items, places))
        return found

    def held_in(self, texts: list[bytes]) -> Iterator[tuple[int, int, int, int]]:
        """(text, item, edits, first word) for the numbers of texts and items held in them."""
        words, places = words_of(np.frombuffer(b"\n".join(texts), np.uint8))
        if not len(words):
            return
        first = np.searchsorted(places, np.cumsum([0, *(len(t) + 1 for t in texts)]))  # word of each text
        padded = np.concatenate((words, np.zeros(STEPS, np.uint64)))
        candidates = [np.empty(0, np.int64)]
        starts = np.flatnonzero(self.starters[words >> np.uint64(48)]) if self.tables else None
        for walk, (known, keys, items, shift) in enumerate(self.tables):
            at, key = self.walks.keys(padded, starts, walk, known)
            here, there = _matches(keys, key)
            start = np.maximum(at[here] - shift[there], 0)
            candidates.append(np.unique((items[there] << 40) | (start // STRIDE)))
        found, keys_held = np.unique(np.concatenate(candidates), return_counts=True)
        certain = [found[keys_held >= 2]]
        for n, known, keys, items, places in self.parts:
            at = np.flatnonzero(known[words[: len(words) - n + 1] >> np.uint64(48)])
            here, there = _matches(keys, _sequences(words, at, n))
            certain.append((items[there] << 40) | (np.maximum(at[here] - places[there], 0) // STRIDE))
        best: dict[tuple[int, int], tuple[int, int]] = {}
        for candidate in np.unique(np.concatenate(certain)).tolist():
            item, start = candidate >> 40, (candidate & ((1 << 40) - 1)) * STRIDE
            wanted, room = self.words[item], self.allowed[item]
            begin, end = max(0, start - room), start + STRIDE + len(wanted) + room
            # The stretch may touch several texts; each is looked at alone.
            for text in range(np.searchsorted(first, begin, "right") - 1, np.searchsorted(first, min(end, len(words)))):
                a, b = max(begin, first[text]), min(end, first[text + 1])
                window = words[a:b]
                if len(window) < len(wanted) - room or sum(map(set(window.tolist()).__contains__, wanted.tolist())) < len(wanted) - room:
                    continue
                edits, stop = edit_distance(wanted, window)
                if edits <= room and edits < best.get((text, item), (room + 1,))[0]:
                    best[text, item] = edits, int(max(0, a + stop - len(wanted) - first[text]))
        for (text, item), (edits, at) in sorted(best.items()):
            yield text, item, edits, at


def edit_distance(wanted: np.ndarray, window: np.ndarray) -> tuple[int, int]:
    """Fewest words to insert, drop or change to turn ``wanted`` into a stretch of ``window``, and where that ends."""
    place = np.arange(len(window) + 1)
    row = np.zeros(len(window) + 1, np.int64)
    for i, word in enumerate(wanted):
        new = row + 1
        new[1:] = np.minimum(new[1:], row[:-1] + (window != word))
        row = np.minimum.accumulate(new - place) + place
    return int(row.min()), int(row.argmin())


def contaminated(documents: DataFrame, benchmark: DataFrame, similarity: float = 0.8, recall: float = 0.99) -> DataFrame:
    """A row (doc_id, piece, item_id, edits, first_word) for every document and item held in it.

    ``first_word`` counts from ``piece``, the byte at which that part of the
    text begins: 0 but in texts over PIECE bytes, where an item at the seam of
    two parts is reported for both.
    """
    repetitions = repetitions_for(recall, 1 - similarity)
    spark = documents.sparkSession
    groups = max(1, -(-benchmark.count() // ITEMS))
    results = []
    for group in range(groups):
        rows = benchmark.where(F.pmod(F.xxhash64("item_id"), F.lit(groups)) == group).select("item_id", "text").collect()
        shared = spark.sparkContext.broadcast(Items([r[0] for r in rows], [r[1] for r in rows], similarity, repetitions))

        def scan(batches: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            items = shared.value
            for docs, offsets, texts in _pieces(batches, items.longest) if items.ids else ():
                found = [(docs[t], offsets[t], items.ids[i], edits, at) for t, i, edits, at in items.held_in(texts)]
                yield pd.DataFrame(found, columns=["doc_id", "piece", "item_id", "edits", "first_word"])

        schema = f"doc_id long, piece long, item_id {benchmark.schema['item_id'].dataType.simpleString()}, edits int, first_word long"
        results.append(documents.select("doc_id", "text").mapInPandas(scan, schema))
    return reduce(DataFrame.union, results)


def _pieces(batches: Iterator[pd.DataFrame], longest: int) -> Iterator[tuple[list, list[int], list[bytes]]]:
    """Texts in groups of about PIECE bytes, longer ones in pieces that overlap by more than an item."""
    docs, offsets, texts, size = [], [], [], 0
    overlap = 2 * longest + 64
    for batch in batches:
        for doc, text in zip(batch["doc_id"], batch["text"]):
            data = _bytes(text)
            for at in range(0, max(1, len(data) - overlap), PIECE):
                docs.append(None if pd.isna(doc) else doc)
                offsets.append(at)
                texts.append(data[at : at + PIECE + overlap])
                size += len(texts[-1])
                if size >= PIECE:
                    yield docs, offsets, texts
                    docs, offsets, texts, size = [], [], [], 0
    if texts:
        yield docs, offsets, texts


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents in ``folder`` that hold an item of its benchmark."""
    return contaminated(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``documents`` without those that hold a benchmark item."""
    found = contaminated(documents, benchmark).select("doc_id").distinct()
    return documents.join(found, "doc_id", "left_anti").select(documents.columns)
