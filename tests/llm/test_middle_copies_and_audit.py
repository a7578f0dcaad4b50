"""Fill-in-middle, exact dedup and the filter audit against brute force, on small rows made up for these tests."""

import hashlib
import itertools
import random
import re

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import exact_dedup, fill_in_middle, filter_audit

DOCS = "doc_id long, text string, source string, n long, row long, members string, part string"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("aeioulmnrstéÉ漢", k=rng.randint(1, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    texts = [None, "", " \n", "one", "é", "a" * 300, prose(1, 400), prose(1, 400), prose(1, 400) + "x", prose(2, 3000), "Odd <S> text",
             "<", "UP & up " * 150, "", prose(3, 250), prose(3, 250), prose(3, 250)]
    rows = [(i, t, "ab"[i % 2] if i % 5 else None, 1, 2, "m", "p") for i, t in enumerate(texts)]
    return [*rows, rows[7], (None, prose(3, 250), "b", None, None, None, None), (None, "no id", "b", None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(3).cache()


UNIT = re.compile("[A-Za-z]+|[^A-Za-z]", re.S)


@pytest.mark.parametrize("size", [7, 64, 1 << 16])
def test_frames_are_cut_at_any_unit(rows, size):
    for text in {r[1] or "" for r in rows}:
        units = UNIT.findall(text)
        kept = fill_in_middle.StoredText(*fill_in_middle.to_frames(text.encode(), size))
        assert kept.n_units == len(units) and kept.n_chars == len(text)
        for low, high in [(0, 0), (0, len(units)), (len(units) // 3, len(units) // 2), (len(units), len(units))]:
            a, b = kept.cut(low), kept.cut(high)
            assert b"".join(fill_in_middle.blocks(kept.between(a, b))).decode() == "".join(units[low:high])
            assert b[2] - a[2] == len("".join(units[low:high]))


def test_texts_are_reordered_and_restored(docs):
    store = fill_in_middle.stored(docs)
    made = fill_in_middle.transformed(store).withColumn("text", fill_in_middle.text_of(F.col("output"))).collect()
    texts = {}
    for r in docs.collect():
        texts.setdefault(r["doc_id"], []).append(r["text"] or "")
    assert len(made) == docs.count()
    for r in made:
        parts = fill_in_middle.restored(r["text"].encode(), r["form"])
        assert b"".join(parts).decode() in texts[r["doc_id"]]
        if r["form"] == "plain":
            assert r["prefix_chars"] is None
        else:
            prefix, middle, suffix = (p.decode() for p in parts)
            ends = f"<P>{prefix}<S>{suffix}" if r["form"] == "psm" else f"<S>{suffix}<P>{prefix}"
            assert r["text"] == f"{ends}<M>{middle}" and (r["prefix_chars"], r["middle_chars"]) == (len(prefix), len(middle))
    forms = {r["doc_id"]: r["form"] for r in made}
    assert forms[0] == forms[1] == forms[10] == "plain" and {"psm", "spm"} <= set(forms.values())


@pytest.mark.parametrize("limit", [4000, exact_dedup.TRIE_BYTES])
@pytest.mark.parametrize("largest", [True, False])
def test_equal_texts_are_grouped_whatever_the_memory(docs, rows, limit, largest):
    groups = {}
    for r in rows:
        groups.setdefault(r[1] or "", []).append(r[0])
    best = {t: (max if largest else min)((i for i in ids if i is not None), default=None) for t, ids in groups.items()}
    want = sorted((str(i), str(best[t]), len(ids), sha(t)) for t, ids in groups.items() for i in ids)
    got = exact_dedup.equal_texts(docs, largest=largest, limit=limit).collect()
    assert sorted((str(r["doc_id"]), str(r["keep_id"]), r["group_size"], r["text_sha256"]) for r in got) == want
    kept = [r for r in got if r["kept"]]
    assert len(kept) == len(groups) and all(r["doc_id"] == r["keep_id"] for r in kept)


def test_texts_can_be_normalised_first(spark):
    docs = spark.createDataFrame([(1, "A  b"), (2, "a b"), (3, "ab")], "doc_id long, text string")
    found = exact_dedup.equal_texts(docs, F.lower(F.regexp_replace("text", " +", " "))).collect()
    assert {r["doc_id"]: r["keep_id"] for r in found} == {1: 1, 2: 1, 3: 3}


def test_trie_keeps_texts_apart():
    rng = random.Random(4)
    texts = ["".join(rng.choices("ab", k=rng.randint(0, 12))).encode() for _ in range(3000)]
    trie = exact_dedup.Trie(1 << 30)
    for text in texts:
        trie.end(text).n += 1
    assert {text: end.n for text, end in trie.root.texts(b"")} == {text: texts.count(text) for text in set(texts)}


def test_exchanges_reach_every_order():
    for n in range(1, 6):
        order, seen = list(range(n)), {tuple(range(n))}
        for place in filter_audit.exchanges(n):
            order[place], order[place + 1] = order[place + 1], order[place]
            assert tuple(order) not in seen
            seen.add(tuple(order))
        assert len(seen) == len(list(itertools.permutations(range(n))))


def plain_audit(rows, labels):
    """Every order applied to every document, one after another."""
    first, parts = {}, {}
    for place, r in enumerate(rows):
        key = (r[0] is None, r[0] or 0, r[2] or "", place)
        first[r[1] or ""] = min(first.get(r[1] or "", key), key)
    for place, r in enumerate(rows):
        text = r[1] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = dict(
            A=len(words) < 200, B=100 * len(set(words)) < 50 * len(words), C=100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
            D=bool(re.search("[#$%&*|]", text)), E=first[text][-1] != place,
        )
        parts.setdefault(r[2] or "", []).append((fails, *labels.get(r[0], (0, 0))))
    found = {}
    for part, docs in parts.items():
        shapley = dict.fromkeys("ABCDE", 0)
        for order in itertools.permutations("ABCDE"):
            left = docs
            for step, f in enumerate(order, 1):
                lost, left = [d for d in left if d[0][f]], [d for d in left if not d[0][f]]
                shapley[f] += len(lost)
                alone = sum(d[0][f] and sum(d[0].values()) == 1 for d in docs)
                before = sum(d[0][f] for d in docs) - len(lost)
                found[part, "".join(order), step] = [len(left), len(lost), before, alone, sum(d[1] for d in lost), sum(d[2] for d in lost)]
        for key, counts in found.items():
            if key[0] == part:
                counts.append(shapley[key[1][key[2] - 1]])
    return found


def test_filter_audit_equals_every_order_applied(spark, docs, rows):
    labels = {6: (1, 0), 7: (1, 1), 12: (0, 1), 14: (1, 0), 16: (1, 0)}
    given = spark.createDataFrame([(i, *v, "x") for i, v in labels.items()] + [(9, None, None, "x")], "doc_id long, quality int, toxic int, part string")
    got = filter_audit.audit(filter_audit.failure_masks(docs, given), "ABCDE").collect()
    assert {tuple(r)[:3]: list(r)[3:] for r in got} == plain_audit(rows, labels) and len(got) == 3 * 600


def test_empty_tables(docs, spark):
    none = docs.limit(0)
    assert fill_in_middle.transformed(fill_in_middle.stored(none)).count() == 0
    assert exact_dedup.equal_texts(none).count() == 0
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit(filter_audit.failure_masks(none, labels), "ABCDE").count() == 0
