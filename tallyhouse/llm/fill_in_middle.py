"""Fill-in-middle: reorder texts so that a model learns to write what is missing between two ends.

A text is kept as independent zstandard frames of about ``FRAME`` bytes, each
with the number of units (words of A-Z, single other characters) and of
characters before it. Every frame begins with a unit. A cut between units is
found by those counts, and only the frame that it falls in is decompressed;
all other frames go into the output as they are. The output is again a row of
frames, which any zstandard reader takes for one file.

Where the cuts fall and which texts stay plain follows from a hash of the
document's id, so repeated runs agree.

Defined results for odd input: a NULL text counts as an empty one and stays
plain, as does a text that holds a mark; a row without an id is cut as if its
id were an empty string; rows that share an id are each transformed.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterator
from io import BytesIO

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from tallyhouse.llm.frames import settle, table

FRAME = 1 << 16
PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
PLAIN, PSM, SPM = "plain", "psm", "spm"  # psm: prefix, suffix, middle; spm: suffix, prefix, middle
LEVEL = 1

STORED = "n_units long, n_chars long, frames binary, offsets array<long>, units array<long>, chars array<long>"
OUTPUT = "prefix_chars long, middle_chars long, output binary"


def unit_starts(text: bytes) -> np.ndarray:
    """Offsets in ``text`` (UTF-8) at which a unit begins."""
    codes = np.frombuffer(text, np.uint8)
    letter = (codes | 32) - np.uint8(97) < 26
    begins = (codes & 0xC0) != 0x80
    begins[1:] &= ~(letter[1:] & letter[:-1])
    return np.flatnonzero(begins)


def characters(text: bytes) -> int:
    """Code points in ``text``, which is UTF-8."""
    return len(text) if text.isascii() else int(np.count_nonzero((np.frombuffer(text, np.uint8) & 0xC0) != 0x80))


def to_frames(text: bytes, size: int = FRAME) -> tuple:
    """A row of ``STORED``: frames, and for each its offset and the units and characters before it."""
    starts = unit_starts(text)
    first = np.unique(np.searchsorted(starts, np.arange(0, len(text), size)))
    first = first[first < len(starts)]
    places = [*starts[first].tolist(), len(text)]
    pack = zstandard.ZstdCompressor(level=LEVEL).compress
    frames, offsets, chars, at, seen = [], [], [], 0, 0
    for a, b in zip(places, places[1:]):
        frames.append(pack(text[a:b]))
        offsets.append(at)
        chars.append(seen)
        at += len(frames[-1])
        seen += characters(text[a:b])
    return len(starts), seen, b"".join(frames), offsets, first.tolist(), chars


class StoredText:
    """Reads a text's frames one by one."""

    def __init__(self, n_units: int, n_chars: int, frames: bytes, offsets, units, chars):
        self.n_units, self.n_chars, self.frames = n_units, n_chars, frames
        self.offsets, self.units, self.chars = [*offsets, len(frames)], list(units), chars

    def frame(self, i: int) -> bytes:
        return zstandard.ZstdDecompressor().decompress(self.frames[self.offsets[i] : self.offsets[i + 1]])

    def cut(self, unit: int) -> tuple[int, int, int]:
        """Frame, byte in the frame, and characters before the start of ``unit`` (or the text's end)."""
        if unit == self.n_units:
            return len(self.units), 0, self.n_chars
        i = bisect_right(self.units, unit) - 1
        text = self.frame(i)
        byte = int(unit_starts(text)[unit - self.units[i]])
        return i, byte, self.chars[i] + characters(text[:byte])

    def between(self, a: tuple, b: tuple) -> bytes:
        """Frames of the text from cut ``a`` to cut ``b``; only frames that hold a cut are made anew."""
        pack = zstandard.ZstdCompressor(level=LEVEL).compress
        (i, start, _), (j, end, _) = a, b
        if i == j:
            return pack(self.frame(i)[start:end]) if start < end else b""
        head = b""
        if start:
            head, i = pack(self.frame(i)[start:]), i + 1
        return head + self.frames[self.offsets[i] : self.offsets[j]] + (pack(self.frame(j)[:end]) if end else b"")


def reordered(text: StoredText, form: str, low: int, high: int) -> tuple:
    """A row of ``OUTPUT``: ``text`` cut before the units ``low`` and ``high``, its parts in the order of ``form``."""
    if form == PLAIN:
        return None, None, text.frames
    start, a, b, end = (0, 0, 0), text.cut(low), text.cut(high), text.cut(text.n_units)
    mark = {m: zstandard.ZstdCompressor(level=LEVEL).compress(m) for m in (PREFIX, SUFFIX, MIDDLE)}
    prefix = mark[PREFIX] + text.between(start, a)
    suffix = mark[SUFFIX] + text.between(b, end)
    ends = prefix + suffix if form == PSM else suffix + prefix
    return a[2], b[2] - a[2], ends + mark[MIDDLE] + text.between(a, b)


def blocks(frames: bytes) -> Iterator[bytes]:
    """The text of ``frames``, in order and in blocks of at most ``FRAME`` bytes."""
    with zstandard.ZstdDecompressor().stream_reader(BytesIO(frames), read_across_frames=True) as reader:
        while block := reader.read(FRAME):
            yield block


def restored(output: bytes, form: str) -> list[bytes]:
    """Parts of the text that ``output`` (uncompressed) was made from, in their first order."""
    if form == PLAIN:
        return [output]
    ends, _, middle = output.partition(MIDDLE)
    if form == PSM:
        prefix, _, suffix = ends.removeprefix(PREFIX).partition(SUFFIX)
    else:
        suffix, _, prefix = ends.removeprefix(SUFFIX).partition(PREFIX)
    return [prefix, middle, suffix]


def stored(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``marked`` (the text holds a mark) and ``STORED`` for every document."""

    @pandas_udf(STORED)
    def framed(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([to_frames(t) for t in texts], columns=[c.split()[0] for c in STORED.split(", ")])

    text = F.coalesce("text", F.lit(""))
    marked = F.lit(False)
    for mark in (PREFIX, SUFFIX, MIDDLE):
        marked = marked | text.contains(mark.decode())
    return documents.select("doc_id", marked.alias("marked"), framed(text.cast("binary")).alias("s")).select("doc_id", "marked", "s.*")


def transformed(store: DataFrame, seed: int = 1, plain_from: int = 90, spm_below: int = 20) -> DataFrame:
    """``doc_id``, ``n_units``, ``form`` and ``OUTPUT`` for every row of :func:`stored`.

    Of all texts, ``plain_from`` in a hundred are reordered, and of those
    ``spm_below`` in a hundred have the suffix first.
    """

    @pandas_udf(OUTPUT)
    def outputs(texts: pd.DataFrame, form: pd.Series, low: pd.Series, high: pd.Series) -> pd.DataFrame:
        rows = [reordered(StoredText(*t), *at) for t, at in zip(texts.itertuples(index=False), zip(form, low, high))]
        return pd.DataFrame(rows, columns=["prefix_chars", "middle_chars", "output"]).astype({"prefix_chars": "Int64", "middle_chars": "Int64"})

    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    h = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    cuts = [h[i] % (F.col("n_units") + 1) for i in (0, 1)]
    plain = (F.col("n_units") == 0) | F.col("marked") | (h[2] % 100 >= plain_from)
    form = F.when(plain, PLAIN).when(h[3] % 100 < spm_below, SPM).otherwise(PSM)
    text = F.struct(*[c.split()[0] for c in STORED.split(", ")])
    return (
        store.withColumn("form", form)
        .withColumn("made", outputs(text, "form", F.least(*cuts), F.greatest(*cuts)))
        .select("doc_id", "n_units", "form", "made.*")
    )


def text_of(frames: Column) -> Column:
    """The text that a column of frames holds."""

    @pandas_udf("string")
    def texts(column: pd.Series) -> pd.Series:
        return column.map(lambda frames: b"".join(blocks(frames)).decode())

    return texts(frames)


def transform_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Transform every document of ``folder``; digests of the output and of the text rebuilt from it."""

    @pandas_udf("output_sha256 string, restored_sha256 string")
    def digests(outputs: pd.Series, forms: pd.Series) -> pd.DataFrame:
        rows = []
        for output, form in zip(outputs, forms):
            whole, text, again = hashlib.sha256(), [], hashlib.sha256()
            for block in blocks(output):
                whole.update(block)
                text.append(block)
            for part in restored(b"".join(text), form):
                again.update(part)
            rows.append((whole.hexdigest(), again.hexdigest()))
        return pd.DataFrame(rows, columns=["output_sha256", "restored_sha256"])

    store = settle(stored(table(spark, folder, "documents")), "text-frames")
    return (
        transformed(store)
        .withColumn("digests", digests("output", "form"))
        .select("doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars", "digests.*")
    )
