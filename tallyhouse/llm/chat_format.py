"""Chat formatting: reply trees to training conversations.

Every path from a root message to a leaf is a branch. Branches are enumerated
by iterated self-joins: each round joins the paths found so far with a table
of ancestors twice as far up as the round before, so a thread of n messages
takes log n rounds. Only ids travel through the rounds. Branches are then
ranked by the mean score of their messages, and each chosen one is written as
one conversation.

The template marks a user's turn ``[INST] text [/INST]``, an assistant's
``text</s>`` and any other ``[TURN role] text [/TURN]``. Inside texts a
backslash breaks up whatever looks like a mark, and backslashes are doubled,
so that every conversation reads back exactly. Training loss falls on the
assistants' texts alone, given as spans of the formatted string.

Defined results for odd input: messages without a tree id belong to no tree and
are left out; a NULL text or role counts as an empty one; a
message whose parent is missing is a root; messages that only lead round in a
circle belong to no branch; equal scores rank by the leaf's id; rows that
share their turn are put in order of role and text, and none is lost.
"""

from __future__ import annotations

import hashlib
import re

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from tallyhouse.llm.frames import settle

_MARK = re.compile(r"([\[<])(?=/?(?:INST|TURN|s>))")


def escape(text: str) -> str:
    return _MARK.sub(r"\1\\", text.replace("\\", "\\\\"))


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL) if "\\" in text else text


def read_role(role: str) -> str:
    """A role as it was before escaping; in roles, an escaped ``)`` stands for ``]``."""
    return re.sub(r"\\(.)", lambda m: "]" if m[1] == ")" else m[1], role, flags=re.DOTALL)


def write_turns(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The formatted conversation of (role, text) turns, and the spans that bear loss."""
    parts, loss, size = [], [], 0
    for role, text in turns:
        text = escape(text)
        if role == "assistant":
            loss.append((size, size + len(text)))
            part = f"{text}</s>"
        elif role == "user":
            part = f"[INST] {text} [/INST]"
        else:
            part = f"[TURN {escape(role).replace(']', chr(92) + ')')}] {text} [/TURN]"
        parts.append(part)
        size += len(part)
    return "".join(parts), loss


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a formatted conversation."""
    turns, at = [], 0
    while at < len(formatted):
        if formatted.startswith("[INST] ", at):
            role, begin, close = "user", at + 7, " [/INST]"
        elif formatted.startswith("[TURN ", at):
            named = formatted.index("] ", at)
            role, begin, close = read_role(formatted[at + 6 : named]), named + 2, " [/TURN]"
        else:
            role, begin, close = "assistant", at, "</s>"
        end = formatted.index(close, begin)
        turns.append((role, unescape(formatted[begin:end])))
        at = end + len(close)
    return turns


def branches(messages: DataFrame) -> DataFrame:
    """Every root-to-leaf path of ``messages`` (tree_id, message_id, parent_id): tree_id, leaf_id, message_id, up.

    ``up`` is the number of steps from the leaf to the message.
    """
    nodes = messages.select("tree_id", "message_id", "parent_id")
    known = nodes.select("tree_id", F.col("message_id").alias("parent_id"))
    jumps = settle(nodes.join(known, ["tree_id", "parent_id"]).select("tree_id", F.col("message_id").alias("low"), F.col("parent_id").alias("high")), "replies")
    parents = jumps.select("tree_id", F.col("high").alias("message_id")).distinct()
    roots = nodes.join(jumps.select("tree_id", F.col("low").alias("message_id")), ["tree_id", "message_id"], "left_anti")
    leaves = nodes.join(parents, ["tree_id", "message_id"], "left_anti")
    paths = settle(leaves.select("tree_id", F.col("message_id").alias("leaf_id"), "message_id", F.lit(0).cast("long").alias("up")), "branches")
    # No path is longer than there are links, which ends the rounds even in a circle.
    step, links = 1, jumps.count()
    while step <= links:
        further = paths.join(jumps, (paths["tree_id"] == jumps["tree_id"]) & (paths["message_id"] == jumps["low"])).select(
            paths["tree_id"], "leaf_id", F.col("high").alias("message_id"), (F.col("up") + step).alias("up")
        )
        further = settle(further, "branches")
        if further.isEmpty():
            break
        paths = paths.union(further)
        upper = jumps.select("tree_id", F.col("low").alias("high"), F.col("high").alias("top"))
        jumps = settle(jumps.join(upper, ["tree_id", "high"]).select("tree_id", "low", F.col("top").alias("high")), "replies")
        step *= 2
    rooted = paths.join(roots.select("tree_id", "message_id"), ["tree_id", "message_id"]).select("tree_id", "leaf_id")
    return paths.join(rooted, ["tree_id", "leaf_id"], "left_semi")


def format_trees(messages: DataFrame, keep: int | None = 1) -> DataFrame:
    """The ``keep`` best branches (None: all) of each tree, formatted.

    ``messages`` has tree_id, message_id (unique in its tree), parent_id,
    role, text and score. Returns tree_id, rank, leaf_id, formatted, and loss,
    the spans (start, end) of characters that bear loss.
    """
    paths = settle(branches(messages), "paths")
    scored = paths.join(messages.select("tree_id", "message_id", "score"), ["tree_id", "message_id"])
    ranked = scored.groupBy("tree_id", "leaf_id").agg(F.coalesce(F.avg("score"), F.lit(0.0)).alias("score")).withColumn(
        "rank", F.row_number().over(Window.partitionBy("tree_id").orderBy(F.desc("score"), "leaf_id"))
    )
    if keep is not None:
        ranked = ranked.where(F.col("rank") <= keep)
    turn = F.struct((-F.col("up")).alias("place"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    chosen = (
        paths.join(ranked.select("tree_id", "leaf_id", "rank"), ["tree_id", "leaf_id"])
        .join(messages.select("tree_id", "message_id", "role", "text"), ["tree_id", "message_id"])
        .groupBy("tree_id", "leaf_id", "rank")
        .agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    )

    @pandas_udf("formatted string, loss array<struct<start: int, end: int>>")
    def formatted(turns: pd.Series) -> pd.DataFrame:
        rows = []
        for turn in turns:
            text, loss = write_turns([(t["role"], t["text"]) for t in turn])
            rows.append((text, [{"start": a, "end": b} for a, b in loss]))
        return pd.DataFrame(rows, columns=["formatted", "loss"])

    return chosen.withColumn("f", formatted("turns")).select("tree_id", "rank", "leaf_id", "f.formatted", "f.loss")


def threads(conversations: DataFrame) -> DataFrame:
    """``conversations`` (conv_id, turn, role, text) as reply trees: each turn answers the one before."""
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text")).cast("long")
    return conversations.select(
        F.col("conv_id").alias("tree_id"), place.alias("message_id"), (place - 1).alias("parent_id"), "role", "text", F.lit(0.0).alias("score")
    )


def formatted_digests(conversations: DataFrame) -> DataFrame:
    """Format all ``conversations``, write them, and describe what reads back, one row for each conv_id."""
    written = settle(format_trees(settle(threads(conversations), "threads")), "formatted")

    @pandas_udf("n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
    def digests(texts: pd.Series, losses: pd.Series) -> pd.DataFrame:
        rows = []
        for text, spans in zip(texts, losses):
            turns = read_turns(text)
            said = "".join(f"{role}\n{said}\n" for role, said in turns)
            loss = "".join(unescape(text[s["start"] : s["end"]]) for s in spans)
            digest = [hashlib.sha256(x.encode("utf-8", "replace")).hexdigest() for x in (said, loss)]
            rows.append((len(turns), digest[0], len(loss), digest[1], len(text)))
        return pd.DataFrame(rows, columns=["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    return written.select(F.col("tree_id").alias("conv_id"), digests("formatted", "loss").alias("d")).select("conv_id", "d.*")
