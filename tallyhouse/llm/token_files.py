"""Token-id files: documents as ids, packed by a context-mixing range coder.

Ids are written in blocks of ``BLOCK``. A block starts from nothing, so any
block can be read alone, and carries a CRC-32 of its ids. Three predictions
share the coder's range at every id: the id that last followed the two before
it, the id that last followed the one before it, and the table of id counts of
the segment. How much range each of the first two gets adapts to how often
such a prediction came true in this block.

The coder runs over all blocks of a segment side by side, one id of each at a
time, as array operations.

A file set is a Parquet table of segments, in ascending doc_id order:
``segment`` (ascending), ``doc_ids``, ``sizes`` (ids of each document), and
``data``, which is, as little-endian numbers: the magic number, the count of
ids, the number of distinct ids; the distinct ids (uint32) and their shares of
2**20 (uint32); for each block its length in bytes (uint32) and CRC-32
(uint32); the blocks.

Defined results for odd input: a NULL text counts as an empty one and holds
the end id alone; rows without an id come first; rows that share an id are
each written.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyhouse.llm.frames import settle, small_side, table

TOKENIZER_FILE = "word_bpe_49k.json"
END = 2  # the id that ends a document
BLOCK = 2048
SEGMENT = 1 << 22  # ids, about; a document is never divided
MAGIC = 0x31444954
SLOTS = 2048  # contexts of each order that a block remembers
SHARE_BITS = 20
SURE = 4  # degrees of trust in a prediction, by how often it came true in a row
_TOP, _BOTTOM = np.uint64(1 << 56), np.uint64(1 << 48)
_8, _56 = np.uint64(8), np.uint64(56)


class _Predictor:
    """What each block expects next. Encoder and decoder keep it alike."""

    def __init__(self, lanes: int):
        self.lane = np.arange(lanes)
        # For each order: the id that last followed a context, and how often in a row it did.
        self.last = [np.full(lanes * SLOTS, -1, np.int32) for _ in range(2)]
        self.streak = [np.zeros(lanes * SLOTS, np.uint8) for _ in range(2)]
        # Chance (of 2**16) that a prediction comes true, by order and trust.
        self.chance = [np.tile(np.array([6000, 24000, 40000, 52000], np.int32), lanes) for _ in range(2)]
        self.before = np.zeros(lanes, np.int64), np.zeros(lanes, np.int64)

    def expect(self, n: int) -> tuple[np.ndarray, ...]:
        """Ids of order 2 and 1 (-1: none) and their shares of the range, for the first ``n`` blocks."""
        one, two = self.before[0][:n], self.before[1][:n]
        base = self.lane[:n] * SLOTS
        self.at = base + ((one * 40503 + two * 30011) ^ (one >> 3)) % SLOTS, base + (one * 7919) % SLOTS
        ids = [last[at] for last, at in zip(self.last, self.at)]
        self.kind = [self.lane[:n] * SURE + streak[at] for streak, at in zip(self.streak, self.at)]
        high = np.where(ids[0] >= 0, self.chance[0][self.kind[0]], 0).astype(np.int64)
        low = np.where((ids[1] >= 0) & (ids[1] != ids[0]), self.chance[1][self.kind[1]], 0)
        return ids[0], ids[1], high, (low * (65536 - high)) >> 16

    def learn(self, ids: np.ndarray) -> None:
        n = len(ids)
        for last, streak, chance, at, kind in zip(self.last, self.streak, self.chance, self.at, self.kind):
            true = last[at] == ids
            old = chance[kind]
            chance[kind] = old + (np.where(true, 64000 - old, 500 - old) >> 4)
            streak[at] = np.where(true, np.minimum(streak[at] + 1, SURE - 1), 0)
            last[at] = ids
        self.before[1][:n] = self.before[0][:n]
        self.before[0][:n] = ids


def _shares(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ids and their shares of 2**SHARE_BITS, each at least 1."""
    distinct, counts = np.unique(ids, return_counts=True)
    room = (1 << SHARE_BITS) - len(distinct)
    shares = 1 + counts * room // max(1, len(ids))
    shares[np.argmax(shares)] += (1 << SHARE_BITS) - shares.sum()
    return distinct.astype(np.uint32), shares.astype(np.uint32)


def _lanes(count: int) -> np.ndarray:
    """How many blocks still have an id at each step: only the last one is shorter."""
    blocks, rest = -(-count // BLOCK), count % BLOCK or BLOCK
    return np.where(np.arange(min(count, BLOCK)) < rest, blocks, blocks - 1)


def pack(ids: np.ndarray) -> bytes:
    """Encode ids (under 2**31) as one segment."""
    ids = np.asarray(ids, np.int64)
    distinct, shares = _shares(ids) if len(ids) else (np.empty(0, np.uint32), np.empty(0, np.uint32))
    head = [np.array([MAGIC, len(ids), len(distinct)], "<u8").tobytes(), distinct.astype("<u4").tobytes(), shares.astype("<u4").tobytes()]
    if not len(ids):
        return b"".join(head)
    begin = np.concatenate(([0], np.cumsum(shares, dtype=np.int64)))
    rank = np.searchsorted(distinct, ids)
    blocks = -(-len(ids) // BLOCK)
    padded = np.zeros((2, blocks * BLOCK), np.int64)
    padded[:, : len(ids)] = ids, rank
    ids_at, rank_at = (np.ascontiguousarray(x.reshape(blocks, BLOCK).T) for x in padded)
    low, range_ = np.zeros(blocks, np.uint64), np.full(blocks, (1 << 64) - 1, np.uint64)
    out, size = np.zeros((blocks, 5 * BLOCK + 16), np.uint8), np.zeros(blocks, np.int64)
    predictor = _Predictor(blocks)
    for step, n in enumerate(_lanes(len(ids))):
        now, r = ids_at[step, :n], rank_at[step, :n]
        two, one, high, next_ = predictor.expect(n)
        rest = 65536 - high - next_
        by_two, by_one = now == two, now == one
        start = np.where(by_two, 0, np.where(by_one, high << SHARE_BITS, ((high + next_) << SHARE_BITS) + begin[r] * rest))
        width = np.where(by_two, high << SHARE_BITS, np.where(by_one, next_ << SHARE_BITS, (begin[r + 1] - begin[r]) * rest))
        unit = range_[:n] >> np.uint64(16 + SHARE_BITS)
        low[:n] += start.astype(np.uint64) * unit
        range_[:n] = width.astype(np.uint64) * unit
        live = np.arange(n)
        while len(live := _ready(low, range_, live)):
            out[live, size[live]] = low[live] >> _56
            size[live] += 1
            low[live] <<= _8
            range_[live] <<= _8
        predictor.learn(now)
    for _ in range(8):
        out[np.arange(blocks), size] = low >> _56
        size += 1
        low <<= _8
    plain = ids.astype("<u4")
    sums = [zlib.crc32(plain[i : i + BLOCK].tobytes()) for i in range(0, len(ids), BLOCK)]
    index = np.stack((size, sums), axis=1).astype("<u4").tobytes()
    return b"".join([*head, index, *(row[:n].tobytes() for row, n in zip(out, size))])


def _ready(low: np.ndarray, range_: np.ndarray, live: np.ndarray) -> np.ndarray:
    """Blocks whose first byte is settled, or made so by giving up a little of a range that ran short."""
    a, r = low[live], range_[live]
    settled = (a ^ (a + r)) < _TOP
    short = ~settled & (r < _BOTTOM)
    if short.any():
        range_[live[short]] = (~a[short] + np.uint64(1)) & (_BOTTOM - np.uint64(1))
    return live[settled | short]


def unpack(data: bytes) -> np.ndarray:
    """The ids of one segment; raises ValueError if a block's checksum fails."""
    magic, count, kinds = np.frombuffer(data, "<u8", 3).tolist()
    if magic != MAGIC:
        raise ValueError("not a token segment")
    if not count:
        return np.empty(0, np.int64)
    distinct = np.frombuffer(data, "<u4", kinds, 24).astype(np.int64)
    begin = np.concatenate(([0], np.cumsum(np.frombuffer(data, "<u4", kinds, 24 + 4 * kinds), dtype=np.int64)))
    blocks = -(-count // BLOCK)
    sizes, sums = np.frombuffer(data, "<u4", 2 * blocks, 24 + 8 * kinds).reshape(blocks, 2).T.astype(np.int64)
    body = np.frombuffer(data + bytes(16), np.uint8, offset=24 + 8 * kinds + 8 * blocks)
    at = np.cumsum(sizes) - sizes
    low, range_, code = np.zeros(blocks, np.uint64), np.full(blocks, (1 << 64) - 1, np.uint64), np.zeros(blocks, np.uint64)
    for _ in range(8):
        code = (code << _8) | body[at]
        at = at + 1
    # Where in the counts' table a share may lie, so that a short search is enough.
    rank_of = np.repeat(np.arange(kinds, dtype=np.int32), np.diff(begin))
    ids_at = np.zeros((BLOCK, blocks), np.int64)
    predictor = _Predictor(blocks)
    for step, n in enumerate(_lanes(count)):
        two, one, high, next_ = predictor.expect(n)
        rest = 65536 - high - next_
        unit = range_[:n] >> np.uint64(16 + SHARE_BITS)
        value = np.minimum((code[:n] - low[:n]) // unit, np.uint64((1 << (16 + SHARE_BITS)) - 1)).astype(np.int64)
        first, second = high << SHARE_BITS, (high + next_) << SHARE_BITS
        by_two, by_one = value < first, (value >= first) & (value < second)
        r = rank_of[np.clip((value - second) // rest, 0, (1 << SHARE_BITS) - 1)]
        now = np.where(by_two, two, np.where(by_one, one, distinct[r]))
        start = np.where(by_two, 0, np.where(by_one, first, second + begin[r] * rest))
        width = np.where(by_two, first, np.where(by_one, second - first, (begin[r + 1] - begin[r]) * rest))
        low[:n] += start.astype(np.uint64) * unit
        range_[:n] = width.astype(np.uint64) * unit
        live = np.arange(n)
        while len(live := _ready(low, range_, live)):
            code[live] = (code[live] << _8) | body[np.minimum(at[live], len(body) - 1)]
            at[live] += 1
            low[live] <<= _8
            range_[live] <<= _8
        ids_at[step, :n] = now
        predictor.learn(now)
    ids = ids_at.T.reshape(-1)[:count]
    plain = ids.astype("<u4")
    for i, wanted in enumerate(sums.tolist()):
        if zlib.crc32(plain[i * BLOCK : (i + 1) * BLOCK].tobytes()) != wanted:
            raise ValueError(f"block {i} is damaged")
    return ids


class WordEncoder:
    """The tokenizer, with the ids of words it has met.

    This tokenizer never joins text across a space, so a text's ids are those
    of its words in a row.
    """

    def __init__(self, model: str, remembered: int = 300_000):
        self.model, self.remembered, self.known, self.tokenizer = model, remembered, {}, None

    def encode(self, texts: list[str]) -> list[list[int]]:
        if self.tokenizer is None:
            self.tokenizer = Tokenizer.from_str(self.model)
        split = [text.replace("\n", " ").split(" ") for text in texts]
        known = self.known
        new = list({w for words in split for w in words if w not in known})
        if len(known) + len(new) > self.remembered:
            known.clear()
            new = list({w for words in split for w in words})
        known.update(zip(new, [e.ids for e in self.tokenizer.encode_batch_fast(new, add_special_tokens=False)]))
        return [list(chain.from_iterable(map(known.__getitem__, words))) for words in split]


def write(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """Encode ``documents`` (doc_id, text), write them as segments, and return the written table."""
    with open(tokenizer_file, encoding="utf-8") as file:
        shared = documents.sparkSession.sparkContext.broadcast(WordEncoder(file.read()))

    def segments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs the tasks side by side already
        number = TaskContext.get().partitionId() << 32
        docs, sizes, held, size = [], [], [], 0

        def row() -> pd.DataFrame:
            data = pack(np.concatenate(held))
            return pd.DataFrame({"segment": [number], "doc_ids": [docs], "sizes": [sizes], "data": [data]})

        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.iloc[at : at + 500]
                for doc, ids in zip(part["doc_id"], shared.value.encode([t or "" for t in part["text"]])):
                    ids.append(END)
                    docs.append(None if pd.isna(doc) else int(doc))
                    sizes.append(len(ids))
                    held.append(np.array(ids, np.int32))
                    size += len(ids)
                    if size >= SEGMENT:
                        yield row()
                        number += 1
                        docs, sizes, held, size = [], [], [], 0
        if held:
            yield row()

    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return settle(ordered.mapInPandas(segments, "segment long, doc_ids array<long>, sizes array<long>, data binary"), "token-files")


def read(files: DataFrame) -> DataFrame:
    """Read segments back: doc_id, start (ids of all documents before it), n_tokens, ids_crc32."""
    counts = files.select("segment", F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b).alias("n"))
    # One row for millions of ids.
    before = counts.select("segment", (F.sum("n").over(Window.orderBy("segment")) - F.col("n")).alias("before"))

    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for docs, sizes, data, first in zip(batch["doc_ids"], batch["sizes"], batch["data"], batch["before"]):
                ids, ends = unpack(data).astype("<u4"), np.cumsum(sizes)
                starts = ends - sizes
                sums = [zlib.crc32(ids[a:b].tobytes()) for a, b in zip(starts.tolist(), ends.tolist())]
                yield pd.DataFrame({"doc_id": pd.array(docs, "Int64"), "start": first + starts, "n_tokens": sizes, "ids_crc32": sums})

    joined = files.join(small_side(before), "segment").select("doc_ids", "sizes", "data", "before")
    return joined.mapInPandas(documents, "doc_id long, start long, n_tokens long, ids_crc32 long")


def store_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write the documents in ``folder`` as token ids and describe what reads back."""
    return read(write(table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)))
