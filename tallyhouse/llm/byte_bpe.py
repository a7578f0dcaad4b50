"""Byte-level BPE: texts to token ids by merge ranks, and ids back to bytes.

A text is split by a pattern; each piece is encoded on its own. A segment
tree over a piece's byte positions keeps the leftmost pair of lowest rank at
its root. A merge changes the pairs at two live neighbours only, so it costs
a logarithmic number of steps, and even a piece of millions of bytes without
a break is encoded in n log n. Each Python worker remembers the pieces it met
lately, up to a bound: when half of the memory is full of newer ones, those
not met since are forgotten.

Defined results for odd input: a NULL text counts as an empty one, with no
ids; repeated rows are each encoded; ids outside the vocabulary are an error.
"""

from __future__ import annotations

import base64
import hashlib
import os
from itertools import chain

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from tallyhouse.llm.frames import table

# The split pattern that belongs to the rank files: English contractions,
# words, numbers, symbols, white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
REMEMBERED = 600_000  # pieces, at about 200 bytes
REMEMBERED_LENGTH = 64  # characters in a remembered piece, at most
_NONE = 1 << 62


def merge(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one piece: the lowest-ranked pair merges first, the leftmost among equals."""
    if piece in ranks:
        return [ranks[piece]]
    n, get = len(piece), ranks.get
    size = 1 << (n - 1).bit_length()
    # A tree node holds rank * size + position, so the smallest is the leftmost of lowest rank.
    tree = [_NONE] * (2 * size)
    for i in range(n - 1):
        rank = get(piece[i : i + 2])
        if rank is not None:
            tree[size + i] = rank * size + i
    for node in range(size - 1, 0, -1):
        a, b = tree[2 * node], tree[2 * node + 1]
        tree[node] = a if a < b else b
    ends = list(range(1, n + 1))  # where the token that starts here ends
    starts = list(range(-1, n))  # where the token that ends here starts
    while tree[1] < _NONE:
        i = tree[1] % size
        middle = ends[i]
        ends[i] = end = ends[middle]
        starts[end] = i
        rank = get(piece[i : ends[end]]) if end < n else None
        changed = [(middle, _NONE), (i, _NONE if rank is None else rank * size + i)]
        if i:
            before = starts[i]
            rank = get(piece[before:end])
            changed.append((before, _NONE if rank is None else rank * size + before))
        for place, low in changed:
            node = size + place
            tree[node] = low
            while node > 1:
                other = tree[node ^ 1]
                node >>= 1
                if other < low:
                    low = other
                if tree[node] == low:
                    break
                tree[node] = low
    ids, i = [], 0
    while i < n:
        ids.append(ranks[piece[i : ends[i]]])
        i = ends[i]
    return ids


class ByteBpe:
    """An encoder and decoder for one rank file."""

    def __init__(self, ranks: dict[bytes, int], split: str = SPLIT):
        self.ranks = ranks
        self.split = regex.compile(split)
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.known: dict[str, tuple[int, ...]] = {}
        self.older: dict[str, tuple[int, ...]] = {}

    @classmethod
    def from_file(cls, path: str) -> ByteBpe:
        """Read lines of a base64 token and its rank."""
        with open(path, "rb") as lines:
            return cls({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})

    def _piece(self, piece: str) -> tuple[int, ...]:
        ids = self.older.get(piece) or tuple(merge(piece.encode("utf-8", "replace"), self.ranks))
        if len(piece) <= REMEMBERED_LENGTH:
            self.known[piece] = ids
        return ids

    def encode(self, text: str | None) -> list[int]:
        if len(self.known) >= REMEMBERED // 2:
            self.known, self.older = {}, self.known
        known, learn = self.known.get, self._piece
        return list(chain.from_iterable([known(p) or learn(p) for p in self.split.findall(text or "")]))

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


def load(spark: SparkSession, folder: str | None = None):
    """The encoder of ``folder`` (by default TOKENIZER_DIR) as a broadcast of fixed size."""
    path = os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS_FILE)
    return spark.sparkContext.broadcast(ByteBpe.from_file(path))


def token_ids(text: Column, encoder) -> Column:
    """The ids of each text."""

    @pandas_udf("array<int>")
    def ids(texts: pd.Series) -> pd.Series:
        return texts.map(encoder.value.encode)

    return ids(text)


def token_bytes(ids: Column, encoder) -> Column:
    """The bytes that each array of ids stands for."""

    @pandas_udf("binary")
    def decoded(rows: pd.Series) -> pd.Series:
        return rows.map(lambda ids: encoder.value.decode(ids if ids is not None else []))

    return decoded(ids)


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document: doc_id, n_tokens and digests of the ids and of the decoded bytes."""
    encoder = load(spark)

    @pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(texts: pd.Series) -> pd.DataFrame:
        bpe, rows = encoder.value, []
        for text in texts:
            ids = bpe.encode(text)
            listed = ",".join(map(str, ids)).encode()
            rows.append((len(ids), hashlib.sha256(listed).hexdigest(), hashlib.sha256(bpe.decode(ids)).hexdigest()))
        return pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return table(spark, folder, "documents").select("doc_id", digests("text").alias("d")).select("doc_id", "d.*")


def tokenized(documents: DataFrame) -> DataFrame:
    """``documents`` as doc_id, lang, source, n_tokens, token_ids, and whether the ids decode to the same text."""
    encoder = load(documents.sparkSession)

    @pandas_udf("token_ids array<int>, exact boolean")
    def coded(texts: pd.Series) -> pd.DataFrame:
        bpe = encoder.value
        ids = [bpe.encode(text) for text in texts]
        exact = [bpe.decode(i) == (t or "").encode("utf-8", "replace") for i, t in zip(ids, texts)]
        return pd.DataFrame({"token_ids": ids, "exact": exact})

    return documents.select("doc_id", "lang", "source", coded("text").alias("c")).select(
        "doc_id", "lang", "source", F.size("c.token_ids").alias("n_tokens"), "c.token_ids", "c.exact"
    )
