"""Suffix-array deduplication: remove text that repeats an earlier stretch of ``LENGTH`` bytes or more.

A *window* is a string of LENGTH bytes inside one document. Every byte of a
window that also starts earlier, in a document of smaller id or further
ahead in the same one, is removed.

1. Every window has an anchor: the place in it whose next GRAM bytes hash
   lowest, the leftmost of equals. Bytes known to be common come after all
   others, so a window at the edge of a much-shared passage is anchored in what
   its own document has there, and unlike surroundings of the passage do not
   meet in one task. Equal windows have equal anchors, so
   neighbouring windows with one anchor, a *run*, travel as one record: hashes
   of the anchor and of the run's bytes. Runs that repeat within a task are
   settled there, so a hot passage leaves at most one record for each task.
2. Runs meet by anchor. One that equals an earlier run is a repeat from end to
   end. Where runs with one anchor differ, as at the edges of a shared
   passage, the first of each form is looked at closely.
3. The bytes of those are fetched and their suffixes from the anchor on are
   merge-sorted. Two suffixes are compared through prefix polynomial hashes: a
   binary search finds their common extension, the next byte decides. The
   extensions of neighbours and the hash of what stands left of the anchor
   then tell which windows are equal, and the bytes themselves confirm it.

Common bytes are found in a sample of the documents. Which ones it finds
decides how evenly the work spreads, never what is a repeat.

Step 2 takes runs for equal if two 64-bit hashes agree; where bytes
contradict a hash in step 3, that group is compared by its bytes alone.

Defined results for odd input: a NULL text counts as an empty one; texts
under LENGTH bytes stay whole; a row without an id stays whole and makes
nothing else a repeat; rows that share an id count as one place, so neither
is a repeat of the other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from tallyhouse.llm.frames import settle, table

LENGTH = 100
GRAM = 32
SPREAD = LENGTH - GRAM + 1  # places an anchor can have in a window
PIECE = 1 << 20  # bytes hashed at once; longer texts are cut with an overlap
BUCKET = 16 << 20  # bytes of text whose runs meet in one task, on average
HELD = 1 << 20  # runs a task gathers before it settles and passes them on
SAMPLED = 512  # one document in so many is searched for common bytes
SEEN = 8  # times that common bytes stand in the sample, at least
MOST = 1 << 22  # common places known at most; above that, they must be seen more often

_MARKS = np.random.default_rng(20).integers(1, 1 << 63, 256, np.uint64)
_BASE = 0x5851F42D4C957F2D
_MIX = np.uint64(0xBF58476D1CE4E5B9)
_RUN = {"gram": np.uint64, "whole": np.uint64, "doc": np.int64, "start": np.uint32, "n": np.uint8, "back": np.uint8}


@lru_cache(maxsize=1)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base, and of its inverse, modulo 2**64."""
    n = (1 << bits) + 1
    up, down = np.full(n, _BASE, np.uint64), np.full(n, pow(_BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


class Hashed:
    """Bytes with prefix polynomial hashes: the hash of any stretch takes constant time."""

    def __init__(self, data: np.ndarray):
        self.data = data
        up, self.down = _powers(max(10, int(len(data)).bit_length()))
        self.prefix = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_MARKS[data] * up[: len(data)], dtype=np.uint64)))

    def __call__(self, start: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        return (self.prefix[start + length] - self.prefix[start]) * self.down[start]


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(29))) * _MIX
    return x ^ (x >> np.uint64(32))


def _grams(hashed: Hashed) -> np.ndarray:
    """Hashes of the GRAM bytes from each place on."""
    return _mixed((hashed.prefix[GRAM:] - hashed.prefix[:-GRAM]) * hashed.down[: len(hashed.data) - GRAM + 1])


def _among(grams: np.ndarray, common: np.ndarray) -> np.ndarray:
    """Places of the grams that are in ``common``, which is sorted."""
    low_bits = np.uint64(2 * MOST - 1)
    marks = np.zeros(2 * MOST, bool)
    marks[common & low_bits] = True
    likely = np.flatnonzero(marks[grams & low_bits])
    at = np.searchsorted(common, grams[likely])
    return likely[common[np.minimum(at, len(common) - 1)] == grams[likely]]


def common_grams(texts: DataFrame, size: int) -> np.ndarray:
    """Sorted hashes of GRAM bytes that stand in very many places of ``texts``, which have ``size`` bytes."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for _, _, pieces in _pieces(batches):
            lengths = np.array([len(t) for t in pieces], np.int64)
            data = np.frombuffer(b"".join(pieces), np.uint8)
            if len(data) >= GRAM:
                left = np.repeat(np.cumsum(lengths), lengths) - np.arange(len(data))
                grams, n = np.unique(_grams(Hashed(data))[left[: len(data) - GRAM + 1] >= GRAM], return_counts=True)
                yield pd.DataFrame({"gram": grams.view(np.int64), "n": n})

    seen = max(SEEN, size // SAMPLED // MOST)
    found = (
        texts.where(F.pmod(F.xxhash64("doc_id"), F.lit(SAMPLED)) == 0)
        .mapInPandas(counted, "gram long, n long")
        .groupBy("gram").agg(F.sum("n").alias("n")).where(F.col("n") >= seen)
        .select("gram").toArrow()
    )
    return np.sort(found["gram"].to_numpy().view(np.uint64))


def runs(docs: np.ndarray, offsets: np.ndarray, texts: list[bytes], common: np.ndarray = np.empty(0, np.uint64)) -> dict[str, np.ndarray]:
    """The runs of some texts (or parts of them that begin at ``offsets``), by column; ``common`` grams are anchors of last resort."""
    lengths = np.array([len(t) for t in texts], np.int64)
    data = np.frombuffer(b"".join(texts), np.uint8)
    windows = len(data) - LENGTH + 1
    if windows < 1:
        return {k: np.empty(0, t) for k, t in _RUN.items()}
    hashed = Hashed(data)
    grams = _grams(hashed)
    low, at, width = grams >> np.uint64(1), np.arange(len(grams), dtype=np.int32), 1
    if len(common):
        low[_among(grams, common)] |= np.uint64(1 << 63)
    while width < SPREAD:  # minima over 2, 4, 8... places, up to SPREAD
        step = min(width, SPREAD - width)
        first = low[:-step] <= low[step:]
        low, at, width = np.minimum(low[:-step], low[step:]), np.where(first, at[:-step], at[step:]), width + step
    text = np.repeat(np.arange(len(texts), dtype=np.int32), lengths)
    inside = text[:windows] == text[LENGTH - 1 :]
    turn = (at[1:] != at[:-1]) | (inside[1:] != inside[:-1]) | (text[1:windows] != text[: windows - 1])
    begin = np.concatenate(([0], np.flatnonzero(turn) + 1))
    n = np.diff(np.append(begin, windows))
    begin, n = begin[inside[begin]], n[inside[begin]]
    anchor, owner = at[begin].astype(np.int64), text[begin]
    whole = _mixed(hashed(begin, n + LENGTH - 1) + (n * 256 + anchor - begin).astype(np.uint64))
    origin = offsets - np.concatenate(([0], np.cumsum(lengths)[:-1]))
    columns = (grams[anchor], whole, docs[owner], begin + origin[owner], n, anchor - begin)
    return {k: v.astype(t) for (k, t), v in zip(_RUN.items(), columns)}


def _pieces(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[np.ndarray, np.ndarray, list[bytes]]]:
    """Texts in groups of about PIECE bytes."""
    held, size = [], 0
    for batch in batches:
        for doc, text in zip(batch["doc_id"], batch["text"]):
            data = (text or "").encode("utf-8", "replace")
            for at in range(0, max(1, len(data) - LENGTH + 1), PIECE):
                held.append((doc, at, data[at : at + PIECE + LENGTH - 1]))
                size += len(held[-1][2])
                if size >= PIECE:
                    yield _columns(held)
                    held, size = [], 0
    if held:
        yield _columns(held)


def _columns(held: list) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    docs, offsets, texts = zip(*held)
    return np.array(docs, np.int64), np.array(offsets, np.int64), list(texts)


def _firsts(run: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Order by anchor, form and place; and which runs are no repeats, in that order."""
    order = np.lexsort((run["start"], run["doc"], run["whole"], run["gram"]))
    gram, whole, doc, start = (run[k][order] for k in ("gram", "whole", "doc", "start"))
    fresh = np.concatenate(([True], (gram[1:] != gram[:-1]) | (whole[1:] != whole[:-1])))
    head = np.maximum.accumulate(np.where(fresh, np.arange(len(order)), 0))
    return order, (doc == doc[head]) & (start == start[head])


def merged(docs: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Overlapping or touching spans of each document as one."""
    order = np.lexsort((starts, docs))
    docs, starts, ends = docs[order], starts[order].astype(np.int64), ends[order].astype(np.int64)
    if not len(docs):
        return docs, starts, ends
    # Each document gets a stretch of its own, so one running maximum serves all.
    lift = np.cumsum(np.concatenate(([0], docs[1:] != docs[:-1]))) * (int(ends.max()) + 2)
    reach = np.maximum.accumulate(ends + lift)
    fresh = np.concatenate(([True], (starts + lift)[1:] > reach[:-1]))
    last = np.append(np.flatnonzero(fresh)[1:] - 1, len(docs) - 1)
    return docs[fresh], starts[fresh], (reach - lift)[last]


def suffix_order(hashed: Hashed, group: np.ndarray, at: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge-sort suffixes within each group; ``group`` is sorted.

    Suffix i has ``length[i]`` bytes from ``at[i]`` on. Returns the order and
    the bytes each suffix has in common with the one before it, -1 at a
    group's start.
    """

    def common(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        low, high = np.zeros(len(a), np.int64), np.minimum(length[a], length[b])
        while (low < high).any():
            middle = (low + high + 1) // 2
            same = hashed(at[a], middle) == hashed(at[b], middle)
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low

    def follows(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """-1, 0 or 1 as suffix a stands before, with or after b."""
        shared = common(a, b)
        def byte(x):
            over = shared >= length[x]
            return np.where(over, -1, hashed.data[np.where(over, 0, at[x] + shared)].astype(np.int64))
        return np.sign(byte(a) - byte(b))

    n = len(group)
    order = np.arange(n)
    edge = np.flatnonzero(np.concatenate(([True], group[1:] != group[:-1], [True])))
    begin, end = np.repeat(edge[:-1], np.diff(edge)), np.repeat(edge[1:], np.diff(edge))
    width = 1
    while width < (np.diff(edge).max() if n else 0):
        place = np.arange(n) - begin
        own = place // width
        low = begin + (own ^ 1) * width
        live = np.flatnonzero(low < end)  # those with a neighbouring stretch to merge with
        low, high = low[live], np.minimum(low + width, end)[live]
        first, base, right = low.copy(), order[live], own[live] % 2 == 1
        while (open_ := np.flatnonzero(low < high)).size:
            middle = (low[open_] + high[open_]) // 2
            side = follows(order[middle], base[open_])
            before = (side < 0) | ((side == 0) & right[open_])
            low[open_[before]] = middle[before] + 1
            high[open_[~before]] = middle[~before]
        target = begin[live] + (own[live] // 2) * 2 * width + place[live] % width + low - first
        order[target] = base
        width *= 2
    shared = np.full(n, -1, np.int64)
    inner = np.flatnonzero(np.concatenate(([False], group[1:] == group[:-1])))
    shared[inner] = common(order[inner - 1], order[inner])
    return order, shared


def repeats(gram: np.ndarray, doc: np.ndarray, start: np.ndarray, back: np.ndarray, texts: list[bytes]):
    """Spans (doc, start, end) of the windows in some runs that equal an earlier one with the same anchor."""
    order = np.lexsort((start + back, doc, gram))
    gram, doc, start, back = gram[order], doc[order], start[order].astype(np.int64), back[order].astype(np.int64)
    texts = [texts[i] for i in order]
    size = np.array([len(t) for t in texts], np.int64)
    buffer = b"".join(texts)
    hashed = Hashed(np.frombuffer(buffer, np.uint8))
    anchor = np.cumsum(size) - size + back
    sorted_, shared = suffix_order(hashed, gram, anchor, size - back)
    # source[i, o]: the earliest run with the window that begins o bytes before i's anchor.
    source = np.full((len(texts), SPREAD), -1, np.int64)
    family = np.empty(len(texts), np.int64)
    for o in range(SPREAD):
        family[sorted_] = np.cumsum(shared < LENGTH - o)
        has = np.flatnonzero((o <= back) & (back - o < size - LENGTH + 1))
        key = _mixed(hashed(anchor[has] - o, o) + family[has].astype(np.uint64) * _MIX)
        by_key = np.argsort(key, kind="stable")  # in order of place within a key
        fresh = np.concatenate(([True], key[by_key][1:] != key[by_key][:-1])) if len(has) else np.empty(0, bool)
        source[has[by_key], o] = has[by_key][np.maximum.accumulate(np.where(fresh, np.arange(len(has)), 0))]
    own = np.arange(len(texts))[:, None]
    earlier = (doc[source] != doc[own]) | ((start + back)[source] != (start + back)[own])
    found = np.where((source >= 0) & earlier, source, -1)
    rows, cuts = np.nonzero(np.diff(found, axis=1, prepend=-1, append=-1))
    follow = np.append(cuts[1:], 0)
    real = (cuts < SPREAD) & (found[rows, np.minimum(cuts, SPREAD - 1)] >= 0)
    rows, near, far = rows[real], cuts[real], follow[real] - 1  # offsets before the anchor, from near to far
    origin = found[rows, near]
    for i, j, a, b in zip(anchor[rows].tolist(), anchor[origin].tolist(), near.tolist(), far.tolist()):
        if buffer[i - b : i - a + LENGTH] != buffer[j - b : j - a + LENGTH]:
            return _by_bytes(doc, start, texts)
    begin = start[rows] + back[rows]
    return doc[rows], begin - far, begin - near + LENGTH


def _by_bytes(doc: np.ndarray, start: np.ndarray, texts: list[bytes]):
    """As ``repeats``, from the bytes alone."""
    first: dict[bytes, tuple[int, int]] = {}
    windows = sorted((int(d), int(s) + i, t[i : i + LENGTH]) for d, s, t in zip(doc, start, texts) for i in range(len(t) - LENGTH + 1))
    found = [(d, s) for d, s, w in windows if first.setdefault(w, (d, s)) != (d, s)]
    docs, starts = (np.array(x, np.int64) for x in (zip(*found) if found else ((), ())))
    return docs, starts, starts + LENGTH


def repeated_spans(documents: DataFrame) -> DataFrame:
    """Spans (doc_id, start, end) of bytes to remove from ``documents``; they may overlap."""
    texts = documents.select("doc_id", "text").where("doc_id is not null")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(1, -(-size // BUCKET))
    common = documents.sparkSession.sparkContext.broadcast(common_grams(texts, size))

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        for piece in _pieces(batches):
            held.append(runs(*piece, common.value))
            size += len(held[-1]["n"])
            if size >= HELD:
                yield from settled(held)
                held, size = [], 0
        if held:
            yield from settled(held)

    def settled(held: list[dict]) -> Iterator[pd.DataFrame]:
        """The first runs among some, by bucket, and the spans that are repeats already here."""
        run = {k: np.concatenate([h[k] for h in held]) for k in _RUN}
        order, first = _firsts(run)
        rest = order[~first]
        done = merged(run["doc"][rest], run["start"][rest], run["start"][rest].astype(np.int64) + run["n"][rest] + LENGTH - 1)
        yield pd.DataFrame({"bucket": -1, "runs": None, "doc_id": done[0], "start": done[1], "end": done[2]})
        keep = order[first]
        bucket = (run["gram"][keep] % np.uint64(buckets)).astype(np.int64)
        keep, bucket = keep[np.argsort(bucket, kind="stable")], np.sort(bucket)
        for part in np.split(np.arange(len(keep)), np.flatnonzero(np.diff(bucket)) + 1):
            if len(part):
                columns = b"".join(run[k][keep[part]].tobytes() for k in _RUN)
                yield pd.DataFrame({"bucket": bucket[part[:1]], "runs": [columns], "doc_id": 0, "start": 0, "end": 0})

    def meet(rows: pd.DataFrame) -> pd.DataFrame:
        """Full repeats as spans (back is -1); the first of each form, where an anchor has several, as a run to look at."""
        run = _unpacked(rows["runs"])
        order, first = _firsts(run)
        run = {k: v[order] for k, v in run.items()}
        fresh = np.concatenate(([True], run["gram"][1:] != run["gram"][:-1]))
        group = np.cumsum(fresh) - 1
        several = np.bincount(group, weights=first)[group] > 1
        take = ~first | several
        run = {k: v[take] for k, v in run.items()}
        start = run["start"].astype(np.int64)
        look = first[take]
        return pd.DataFrame({
            "doc_id": run["doc"], "start": start, "end": start + run["n"] + LENGTH - 1,
            "gram": run["gram"].view(np.int64), "back": np.where(look, run["back"].astype(np.int32), -1),
        })

    first_pass = settle(texts.mapInPandas(packed, "bucket long, runs binary, doc_id long, start long, end long"), "runs")
    met = settle(
        first_pass.where("bucket >= 0").select("bucket", "runs").groupBy("bucket")
        .applyInPandas(meet, "doc_id long, start long, end long, gram long, back int"),
        "repeats",
    )

    def contexts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc, text, wanted in zip(batch["doc_id"], batch["text"], batch["wanted"]):
                data = (text or "").encode("utf-8", "replace")
                rows += [(w["gram"], doc, w["start"], w["back"], data[w["start"] : w["end"]]) for w in wanted]
            yield pd.DataFrame(rows, columns=["gram", "doc_id", "start", "back", "bytes"])

    def closely(rows: pd.DataFrame) -> pd.DataFrame:
        whole = rows["bytes"].map(len) >= LENGTH
        rows = rows[whole]
        columns = (rows[k].to_numpy() for k in ("gram", "doc_id", "start", "back"))
        spans = merged(*repeats(*columns, list(rows["bytes"]))) if len(rows) else ([], [], [])
        return pd.DataFrame(dict(zip(("doc_id", "start", "end"), spans)))

    wanted = met.where("back >= 0").groupBy("doc_id").agg(F.collect_list(F.struct("gram", "start", "end", "back")).alias("wanted"))
    partial = (
        texts.join(wanted.hint("shuffle_hash"), "doc_id")
        .mapInPandas(contexts, "gram long, doc_id long, start long, back int, bytes binary")
        .groupBy(F.pmod("gram", F.lit(buckets)).alias("bucket"))
        .applyInPandas(closely, "doc_id long, start long, end long")
    )
    return (
        first_pass.where("bucket < 0").select("doc_id", "start", "end")
        .union(met.where("back < 0").select("doc_id", "start", "end"))
        .union(partial)
    )


def _unpacked(blocks: pd.Series) -> dict[str, np.ndarray]:
    width = sum(np.dtype(t).itemsize for t in _RUN.values())
    columns: dict[str, list] = {k: [] for k in _RUN}
    for block in blocks:
        n, at = len(block) // width, 0
        for k, t in _RUN.items():
            columns[k].append(np.frombuffer(block, t, n, at))
            at += n * np.dtype(t).itemsize
    return {k: np.concatenate(v) for k, v in columns.items()}


def _kept(data: bytes, spans) -> tuple[bytes, int]:
    """The bytes outside ``spans``, and how many stretches were cut out."""
    if spans is None or not len(spans):
        return data, 0
    starts, ends = (np.array([s[k] for s in spans], np.int64) for k in ("start", "end"))
    _, starts, ends = merged(np.zeros(len(starts), np.int64), starts, np.minimum(ends, len(data)))
    inside = starts < ends
    starts, ends = starts[inside].tolist(), ends[inside].tolist()
    return b"".join(data[a:b] for a, b in zip([0, *ends], [*starts, len(data)])), len(starts)


def _with_spans(documents: DataFrame) -> tuple[DataFrame, str]:
    """``documents`` with one more column, and its name: the spans to remove from each row."""
    name = "spans"
    while name in documents.columns:
        name += "_"
    by_doc = repeated_spans(documents).groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias(name))
    return documents.join(by_doc.hint("shuffle_hash"), "doc_id", "left"), name


def removal_report(documents: DataFrame) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans and kept_sha256, the digest of the bytes that stay, for every row."""

    @pandas_udf("n_bytes long, n_removed long, n_spans long, kept_sha256 string")
    def report(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        rows = []
        for text, cut in zip(texts, spans):
            data = (text or "").encode("utf-8", "replace")
            kept, n = _kept(data, cut)
            rows.append((len(data), len(data) - len(kept), n, hashlib.sha256(kept).hexdigest()))
        return pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept_sha256"])

    found, spans = _with_spans(documents.select("doc_id", "text"))
    return found.select("doc_id", report("text", spans).alias("r")).select("doc_id", "r.*")


def trimmed(documents: DataFrame) -> DataFrame:
    """``documents`` without repeated text; ``n_chars``, if there, is counted anew.

    A character that loses a part of its bytes goes with them.
    """

    @pandas_udf("string")
    def keep(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([
            t if s is None or t is None else _kept(t.encode("utf-8", "replace"), s)[0].decode("utf-8", "ignore")
            for t, s in zip(texts, spans)
        ], dtype=object)

    cut, name = _with_spans(documents)
    cut = cut.withColumn("text", keep("text", name))
    if "n_chars" in documents.columns:
        counted = F.when(F.col(name).isNull(), F.col("n_chars")).otherwise(F.length("text"))
        cut = cut.withColumn("n_chars", counted.cast(documents.schema["n_chars"].dataType))
    return cut.select(documents.columns)


def report_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What repeats across the documents in ``folder``."""
    return removal_report(table(spark, folder, "documents"))
