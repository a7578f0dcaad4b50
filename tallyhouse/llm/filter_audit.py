"""How document filters interact: what each removes in every order in which they can be applied.

Every document has a mask of the filters that it fails. Documents are counted
by part and mask, which leaves a small table, and each part's counts become a
decision diagram: a node asks for one filter, has a branch for documents that
pass it and one for those that fail, and holds the counts below it; equal
nodes are one. Exchanging two neighbouring levels turns the diagram into that
of another order, and a row of such exchanges visits all orders. The branch
that passes every filter then tells step by step what is kept and removed.

Equal texts fail the same filters on text, so copies are found while counting:
of each text, all rows but the one with the smallest id are copies. Only the
SHA-256 of a text is shuffled, never the text, and copies are combined first.

Defined results for odd input: a NULL text counts as an empty one, a NULL
part as the part with an empty name; a row without an id has the largest id;
of rows that share text and smallest id one is no copy; documents without a
label count as neither good nor toxic; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.frames import table

COPY = "E"
COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
SCHEMA = "part string, filter_order string, step int, " + ", ".join(f"{c} long" for c in COUNTS)


def text_filters(text: Column) -> dict[str, Column]:
    """Conditions under which a text fails each filter.

    A: under 200 words. B: under half of its words are distinct. C: over 2 %
    capital letters. D: signs that prose rarely has.
    """
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    return {
        "A": F.size(words) < 200,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > 2 * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }


class Node(NamedTuple):
    """Documents that reach a point: those that pass its filter, those that fail it, and counts of both.

    ``counts`` are documents, good ones and toxic ones.
    """

    passed: Node | None
    failed: Node | None
    counts: tuple[int, int, int]


NOTHING = (0, 0, 0)


class Diagram:
    """A decision diagram over ``levels`` filters, in which equal nodes are one."""

    def __init__(self, masks: dict[int, tuple[int, int, int]], levels: int):
        self.nodes: dict[tuple, Node] = {}
        self.root = self._build(masks, levels, 0, 0)

    def _build(self, masks: dict, levels: int, level: int, mask: int) -> Node | None:
        if level == levels:
            return self.nodes.setdefault(masks[mask], Node(None, None, masks[mask])) if mask in masks else None
        return self.node(self._build(masks, levels, level + 1, mask), self._build(masks, levels, level + 1, mask | 1 << level))

    def node(self, passed: Node | None, failed: Node | None) -> Node | None:
        if passed is None and failed is None:
            return None
        key = id(passed), id(failed)
        if key not in self.nodes:
            counts = tuple(a + b for a, b in zip(counts_of(passed), counts_of(failed)))
            self.nodes[key] = Node(passed, failed, counts)
        return self.nodes[key]

    def exchange(self, level: int) -> None:
        """Exchange the filters of ``level`` and the next one."""
        done: dict[int, Node | None] = {}

        def below(node: Node | None, depth: int) -> Node | None:
            if node is None:
                return None
            if id(node) not in done:
                passed, failed = node.passed, node.failed
                if depth < level:
                    done[id(node)] = self.node(below(passed, depth + 1), below(failed, depth + 1))
                else:
                    (pp, pf), (fp, ff) = [(n.passed, n.failed) if n else (None, None) for n in (passed, failed)]
                    done[id(node)] = self.node(self.node(pp, fp), self.node(pf, ff))
            return done[id(node)]

        self.root = below(self.root, 0)

    def steps(self, levels: int) -> list[tuple[tuple, tuple]]:
        """For each filter in order: counts of what it lets through and of what it removes."""
        found, node = [], self.root
        for _ in range(levels):
            passed, failed = (node.passed, node.failed) if node else (None, None)
            found.append((counts_of(passed), counts_of(failed)))
            node = passed
        return found


def counts_of(node: Node | None) -> tuple[int, int, int]:
    return node.counts if node else NOTHING


def exchanges(n: int) -> Iterator[int]:
    """Places of neighbours to exchange, one after another, so that all orders of ``n`` things occur once."""
    if n < 2:
        return
    others = exchanges(n - 1)
    while True:
        yield from range(n - 2, -1, -1)  # the last thing moves to the front
        if (place := next(others, None)) is None:
            return
        yield place + 1
        yield from range(n - 1)  # and back
        if (place := next(others, None)) is None:
            return
        yield place


def audit_part(part: str, masks: dict[int, tuple[int, int, int]], filters: str) -> pd.DataFrame:
    """Rows of ``SCHEMA`` for one part; bit i of a mask is set if the i-th filter fails."""
    n, order = len(filters), list(filters)
    diagram = Diagram(masks, n)
    found = {filters: diagram.steps(n)}
    for place in exchanges(n):
        diagram.exchange(place)
        order[place], order[place + 1] = order[place + 1], order[place]
        found["".join(order)] = diagram.steps(n)
    failing, alone, total = {}, {}, dict.fromkeys(filters, 0)
    for order, steps in found.items():
        failing[order[0]], alone[order[-1]] = steps[0][1][0], steps[-1][1][0]
        for name, (_, removed) in zip(order, steps):
            total[name] += removed[0]
    rows = [
        (part, order, i + 1, kept[0], lost[0], failing[f] - lost[0], alone[f], lost[1], lost[2], total[f])
        for order, steps in found.items()
        for i, (f, (kept, lost)) in enumerate(zip(order, steps))
    ]
    return pd.DataFrame(rows, columns=["part", "filter_order", "step", *COUNTS])


def failure_masks(documents: DataFrame, labels: DataFrame, part: str = "source") -> DataFrame:
    """Documents, good ones and toxic ones by part and mask: ``part``, ``mask``, ``n``, ``good``, ``toxic``."""
    text = F.coalesce("text", F.lit(""))
    fails = text_filters(text)
    bits = reduce(lambda a, b: a + b, [F.when(f, 1 << i).otherwise(0) for i, f in enumerate(fails.values())])
    known = labels.groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")
    )
    marked = (
        documents.select("doc_id", F.coalesce(part, F.lit("")).alias("part"), bits.alias("mask"), F.unhex(F.sha2(text, 256)).alias("text_hash"))
        .join(known, "doc_id", "left")
        .fillna(0, ["good", "toxic"])
    )
    counts = [F.sum(c).alias(c) for c in ("n", "good", "toxic")]
    place = F.struct(F.isnull("doc_id"), "doc_id", "part", "good", "toxic")
    texts = marked.groupBy("text_hash", "part", "mask").agg(
        F.count("*").alias("n"), F.sum("good").alias("good"), F.sum("toxic").alias("toxic"), F.min(place).alias("first")
    )
    firsts = texts.groupBy("text_hash", "mask").agg(F.min("first").alias("first"))
    once = firsts.select("first.part", "mask", F.lit(1).alias("n"), "first.good", "first.toxic")
    copy = F.lit(1 << len(fails))
    copies = texts.select("part", F.col("mask") + copy, "n", "good", "toxic").union(
        once.select("part", F.col("mask") + copy, -F.col("n"), -F.col("good"), -F.col("toxic"))
    )
    return once.union(copies).groupBy("part", "mask").agg(*counts).where("n > 0")


def audit(masks: DataFrame, filters: str) -> DataFrame:
    """One row of ``SCHEMA`` per part, order of ``filters`` (a letter each) and step, from :func:`failure_masks`."""

    def of_part(key: tuple, counts: pd.DataFrame) -> pd.DataFrame:
        rows = counts[["mask", "n", "good", "toxic"]].itertuples(index=False)
        return audit_part(key[0], {int(m): (int(n), int(g), int(t)) for m, n, g, t in rows}, filters)

    return masks.groupBy("part").applyInPandas(of_part, SCHEMA)  # at most one row for each mask


def audit_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Audit the text filters and removal of exact copies over all documents of ``folder``, by source."""
    masks = failure_masks(table(spark, folder, "documents"), table(spark, folder, "labels"))
    return audit(masks, "".join(text_filters(F.lit(""))) + COPY)
