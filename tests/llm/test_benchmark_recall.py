"""How many edited benchmark items are found again, by length. All texts are made up for the tests."""

import random

import numpy as np
import pytest

from tallyhouse.llm.decontamination import Items, contaminated, repetitions_for, words_of


def word(rng):
    return "".join(rng.choices("abcdefghijklmnop", k=rng.randint(3, 9)))


def edited(words, n, rng):
    words = list(words)
    for _ in range(n):
        i = rng.randrange(len(words))
        kind = rng.choice(["drop", "change", "insert"])
        words[i : i + (kind != "insert")] = [] if kind == "drop" else [word(rng)]
    return words


@pytest.mark.parametrize("length", [5, 6, 8, 9, 10, 12, 20, 50])
def test_edited_items_are_found(length):
    rng = random.Random(length)
    items = [[word(rng) for _ in range(length)] for _ in range(200)]
    found = Items(list(range(200)), [" ".join(i) for i in items], 0.8, repetitions_for(0.99, 0.2))
    texts = []
    for item in items:
        around = [[word(rng) for _ in range(40)] for _ in range(2)]
        texts.append(" ".join(around[0] + edited(item, length // 5, rng) + around[1]).encode())
    held = {(t, i) for t, i, _, _ in found.held_in(texts)}
    assert all(t == i for t, i in held)
    assert len(held) >= (200 if length < 10 else 180)


def test_short_and_unspaced_items_are_found(spark):
    items = [(1, "三つの青い鳥が朝の空を飛んだ"), (2, "quick brown fox"), (3, "unique"), (4, "!?"), (5, None), (6, "นกสีฟ้าบินไป")]
    texts = [(10, "昨日、三つの青い鳥が朝の海を飛んだ。"), (11, "a Quick, brown fox"), (12, "quick red brown fox"), (13, "so unique!"),
             (14, None), (15, "xนกสีฟ้าบินไปy"), (16, "三つの赤い魚が昼の海を泳いだ")]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    found = contaminated(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id, r.edits) for r in found} == {(10, 1, 1), (11, 2, 0), (13, 3, 0), (15, 6, 0)}


def test_words_are_cut_as_python_would():
    text = "ab c漢字d é. x𠀀y ไท"
    data = np.frombuffer(text.encode(), np.uint8)
    words, starts = words_of(data)
    ends = [*starts[1:], len(data)]
    got = ["".join(c for c in bytes(data[a:b]).decode() if c.isalnum()) for a, b in zip(starts, ends)]
    assert got == ["ab", "c", "漢", "字", "d", "é", "x", "𠀀", "y", "ไ", "ท"] and len(words) == len(starts)
