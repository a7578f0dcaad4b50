"""Exact dedup: group equal texts with radix tries.

Every scanning task inserts its texts, byte by byte, into a compressed radix
trie (Patricia trie). Where a text ends, the trie keeps its owner, so far the
smallest or largest document id, and the documents seen with it. A trie that
outgrows its memory hands on its heaviest subtrees and continues without them.
What comes out is one row per text and task.

A text whose length and 64-bit content hash occur in one row only has no copy
elsewhere. The others are dealt by length and hash, and further tries bring
the rows of each text together. Rows that such a trie hands on early are dealt
again, over more partitions. So bytes decide, not hashes, and a text is
shuffled at most once for each task that met it, however many copies it has.

Defined results for odd input: a NULL text counts as an empty one; a row
without an id stays only if its whole group has none; of repeated rows with
the id that stays, one is kept; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.frames import BROADCAST_ROWS, settle, table

TRIE_BYTES = 96 << 20  # memory of one trie, about
PART_BYTES = 32 << 20  # text in each partition of possible copies
BATCH_BYTES = 8 << 20  # text in one batch that leaves a task
NODE_BYTES, MEMBER_BYTES = 400, 40

# A text, its owner, how many documents have it, and the rows it came from, the owner's first.
FOLDED = "text binary, owner long, n long, members array<long>, whole boolean"
ARROW = pa.schema(
    [("text", pa.binary()), ("owner", pa.int64()), ("n", pa.int64()), ("members", pa.list_(pa.int64())), ("whole", pa.bool_())]
)


class End:
    """What is known of a text where it ends in the trie."""

    __slots__ = ("owner", "n", "members")

    def __init__(self):
        self.owner, self.n, self.members = None, 0, []


class Node:
    """Bytes that lead here from the node above, the nodes below by first byte, and the text that ends here."""

    __slots__ = ("label", "below", "end")

    def __init__(self, label: bytes, below: dict[int, Node] | None = None):
        self.label, self.below, self.end = label, below or {}, None

    def texts(self, above: bytes) -> Iterator[tuple[bytes, End]]:
        """All texts from here on, which begin with ``above``."""
        waiting = [(self, above)]
        while waiting:
            node, above = waiting.pop()
            text = above + node.label
            if node.end:
                yield text, node.end
            waiting.extend((n, text) for n in node.below.values())

    def size(self) -> int:
        total, waiting = 0, [self]
        while waiting:
            node = waiting.pop()
            total += len(node.label) + NODE_BYTES + (MEMBER_BYTES * len(node.end.members) if node.end else 0)
            waiting.extend(node.below.values())
        return total


class Trie:
    """A compressed radix trie of texts that gives up its heaviest subtrees when it grows over ``limit`` bytes."""

    def __init__(self, limit: int):
        self.root, self.limit, self.size = Node(b""), limit, 0
        self.gone: tuple[bytes, ...] = ()  # beginnings of the texts that were given up

    def end(self, text: bytes) -> End:
        """Where ``text`` ends; the way there is made as far as it is missing."""
        node, at = self.root, 0
        while at < len(text):
            after = node.below.get(text[at])
            if after is None:
                after = node.below[text[at]] = Node(text[at:])
                self.size += len(after.label) + NODE_BYTES
            elif not text.startswith(after.label, at):
                same = shared(after.label, text, at)
                upper = node.below[text[at]] = Node(after.label[:same], {after.label[same]: after})
                after.label, after = after.label[same:], upper
                self.size += NODE_BYTES
            node, at = after, at + len(after.label)
        node.end = node.end or End()
        return node.end

    def spill(self) -> Iterator[tuple[bytes, End]]:
        """Give up the heaviest subtrees of the first fork until half of the memory is free."""
        node, above = self.root, b""
        while len(node.below) == 1 and not node.end:
            (node,) = node.below.values()
            above += node.label
        members = len(node.end.members) if node.end else 0
        # The only text goes just to bring its rows together, which leaves fewer for the next pass.
        if members and node.below or members > 1 and MEMBER_BYTES * members > self.limit // 2:
            self.gone += (above,)
            self.size -= MEMBER_BYTES * members
            yield above, node.end
            node.end = None
        heavy = sorted((n.size(), byte) for byte, n in node.below.items())
        while heavy and self.size > self.limit // 2:
            size, byte = heavy.pop()
            self.gone += (above + bytes([byte]),)
            self.size -= size
            yield from node.below.pop(byte).texts(above)


def shared(label: bytes, text: bytes, at: int) -> int:
    """How many bytes ``label`` has in common with ``text`` from ``at`` on; one at least."""
    low, high = 1, min(len(label), len(text) - at)
    while low < high:
        middle = (low + high + 1) // 2
        if text.startswith(label[:middle], at):
            low = middle
        else:
            high = middle - 1
    return low


def fold(largest: bool, limit: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A task that brings its rows (text, owner, n, member) with one text together, as rows of ``FOLDED``.

    A row is ``whole`` if no other row of the task has its text.
    """

    def better(a: int | None, b: int | None) -> bool:
        return a is not None and (b is None or (a > b if largest else a < b))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = Trie(limit)
        for batch in batches:
            for text, owner, n, member in zip(*(c.to_pylist() for c in batch.columns)):
                end = trie.end(text)
                end.n += n
                end.members.append(member)
                if len(end.members) == 1 or better(owner, end.owner):
                    end.owner = owner
                    end.members[0], end.members[-1] = member, end.members[0]
                trie.size += MEMBER_BYTES
                if trie.size > limit:
                    yield from _batches((text, end, False) for text, end in trie.spill())
        yield from _batches((text, end, not text.startswith(trie.gone)) for text, end in trie.root.texts(b""))

    return run


def _batches(found: Iterable[tuple[bytes, End, bool]]) -> Iterator[pa.RecordBatch]:
    rows, size = [], 0
    for text, end, whole in found:
        rows.append((text, end.owner, end.n, end.members, whole))
        size += len(text) + MEMBER_BYTES * len(end.members)
        if size > BATCH_BYTES:
            yield _batch(rows)
            rows, size = [], 0
    if rows:
        yield _batch(rows)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), ARROW.types)], schema=ARROW)


def _folded(rows: DataFrame, largest: bool, limit: int) -> DataFrame:
    """``FOLDED`` for every partition of ``rows``, written, with a number for each row and a key for its text."""
    found = rows.mapInArrow(fold(largest, limit), FOLDED)
    keys = {"row": F.monotonically_increasing_id(), "n_bytes": F.octet_length("text"), "hash": F.xxhash64("text")}
    return settle(found.withColumns(keys | {"text_sha256": F.sha2("text", 256)}), "equal-texts")


def _possible_copies(rows: DataFrame) -> DataFrame:
    """Rows whose text may be in another row too."""
    keys = rows.groupBy("n_bytes", "hash").count().where("count > 1").drop("count")
    n = keys.count()
    if n > BROADCAST_ROWS:
        return rows  # the others cost no more than a join that sorts them out
    return rows.join(F.broadcast(keys), ["n_bytes", "hash"], "left_semi") if n else rows.limit(0)


def equal_texts(documents: DataFrame, text: Column | None = None, largest: bool = False, limit: int = TRIE_BYTES) -> DataFrame:
    """Every document with the one that stays of all with its text.

    ``text`` is what has to be equal, by default the column of that name; the
    smallest ``doc_id`` stays, or with ``largest`` the largest. Returns
    ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``, one
    row per document.
    """
    text = F.coalesce(F.col("text") if text is None else text, F.lit("")).cast("binary")
    rows = documents.select(text.alias("text"), F.col("doc_id").alias("owner"), F.lit(1).cast("long").alias("n"), F.col("doc_id").alias("member"))
    passes = [_folded(rows, largest, limit)]
    more = _possible_copies(passes[0])
    while size := more.agg(F.sum(F.col("n_bytes") + MEMBER_BYTES)).first()[0]:
        parts = (size // PART_BYTES + 1) << len(passes) - 1
        dealt = more.select("text", "owner", "n", F.col("row").alias("member"), "n_bytes", "hash").repartition(parts, "n_bytes", "hash")
        passes.append(_folded(dealt.drop("n_bytes", "hash"), largest, limit))
        more = passes[-1].where("not whole")
    found = None
    for folded in reversed(passes):
        own = folded.select("row", "members", "text_sha256", F.col("owner").alias("keep_id"), F.col("n").alias("group_size"), F.lit(True).alias("leads"))
        if found is not None:
            later = _members(found, "row").select("row", F.struct("keep_id", "group_size", "leads").alias("later"))
            own = own.join(later, "row", "left").withColumns({c: F.coalesce(f"later.{c}", c) for c in ("keep_id", "group_size", "leads")})
        found = own
    return _members(found, "doc_id").select("doc_id", "keep_id", "group_size", F.col("leads").alias("kept"), "text_sha256")


def _members(found: DataFrame, name: str) -> DataFrame:
    """One row for each member of ``found``; only the first member of a row that leads its group does so too."""
    members = found.select("*", F.posexplode("members").alias("place", "member")).drop("row", "members")
    return members.withColumn("leads", F.expr("leads and place = 0")).withColumnRenamed("member", name)


def group_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group the documents of ``folder`` by their whole texts; the largest id of each group stays."""
    return equal_texts(table(spark, folder, "documents"), largest=True)
