"""Each operator against a brute-force version or an exact round trip, on small rows with odd ones among them."""

import hashlib
import os
import random
import zlib

import numpy as np
import pytest
import tiktoken

from tallyhouse.llm import (
    byte_bpe, chat_format, components, decontamination, license_scan, quality_classifier, simhash_dedup, suffix_dedup,
    token_files, topk_search, url_filter,
)

DOCS = "doc_id long, text string, lang string, source string, n_chars long, fingerprint string, spans string"


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("aeioulmnrst", k=rng.randint(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Texts made up for these tests; two columns have names that operators use inside."""
    shared = prose(1, 60)
    texts = [None, "", " \n", "one", prose(2, 80), prose(2, 80), prose(3, 30) + shared, shared + "é" * 120, prose(4, 5000), "ab" * 300,
             prose(2, 80) + " end", shared, "Released under the MIT License."]
    rows = [(i, t, "en", "s", len(t or ""), "x", "y") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, (None, shared, None, None, None, None, None)], DOCS).repartition(3)


def test_components_reach_along_chains(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(20)] + [(40, 30), (30, 30), (41, 40)], "a long, b long")
    got = {r["node"]: r["component"] for r in components.components(links).collect()}
    assert got == {i: 0 for i in range(21)} | {30: 30, 40: 30, 41: 30}


def test_simhash_links_equal_brute_force():
    rng = np.random.default_rng(0)
    base = rng.integers(0, 1 << 63, 60, np.uint64)
    prints = np.unique(np.concatenate([base, base ^ np.uint64(0b1011), base ^ np.uint64(0b111110000), base ^ np.uint64(1 << 40)]))
    prints = prints[np.argsort(np.bitwise_count(prints & np.uint64(0xFFFFFFFF)), kind="stable")]
    ids = rng.permutation(len(prints)).astype(np.int64)
    near = np.bitwise_count(prints[:, None] ^ prints) <= 4
    label = ids.copy()
    for _ in ids:
        label = np.where(near, label, len(ids)).min(axis=1)
    got = dict(zip(*(x.tolist() for x in simhash_dedup.forest(prints, ids, None, None, 4))))
    assert {i: got.get(i, i) for i in ids.tolist()} == dict(zip(ids.tolist(), label.tolist()))


def test_simhash_components(docs):
    got = {r["doc_id"]: r for r in simhash_dedup.near_duplicates(docs).collect()}
    assert got[0]["fingerprint"] == "0" * 16 and got[2]["component_id"] == 0
    assert got[5]["component_id"] == 4 and got[8]["component_id"] == 8 and len(got) == 14
    kept = simhash_dedup.keep_representatives(docs)
    assert kept.columns == docs.columns and 5 not in [r["doc_id"] for r in kept.collect()]


def test_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = rng.integers(-3, 4, (300, 5))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    df = spark.createDataFrame(rows, "id long, vector array<long>")
    got = {}
    for r in topk_search.top_k(df, df.where("id % 20 = 0"), 7).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["id"], r["score"]))
    for q in range(0, 300, 20):
        order = sorted((-int(v @ vectors[q]), i) for i, v in enumerate(vectors) if i != q)[:7]
        assert got[q] == [(i, -s) for s, i in order]


def test_odd_vectors_take_no_part(spark):
    rows = [(20, [1.0, 0.5]), (1, None), (2, [float("nan"), 1.0]), (3, [None, 1.0]), (4, []), (5, [0.5, 0.5]), (None, [1.0, 1.0]), (5, [0.5, 0.5])]
    found = topk_search.quantised(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    assert [tuple(r) for r in topk_search.top_k(found, found.where("id % 20 = 0")).collect()] == [(20, 1, 5, 64 * 32 + 32 * 32)]


def test_benchmark_items_are_found_with_edits(spark, docs):
    item = prose(9, 30)
    words = item.split()
    words[4], words[20] = "changed", "words"
    more = [(100, f"{prose(10, 50)} {item} {prose(11, 50)}"), (101, f"{prose(12, 50)} {' '.join(words[:12] + words[13:])}"), (102, prose(13, 200))]
    texts = docs.select("doc_id", "text").union(spark.createDataFrame(more, "doc_id long, text string"))
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "too short")], "item_id long, text string")
    assert {(r["doc_id"], r["item_id"], r["edits"]) for r in decontamination.contaminated(texts, benchmark).collect()} == {(100, 7, 0), (101, 7, 3)}
    assert decontamination.drop_contaminated(docs, benchmark).count() == docs.count()


def test_token_segments_read_back_exactly():
    rng = np.random.default_rng(2)
    for n in (0, 1, 2048, 2049, 9000):
        ids = np.minimum(rng.zipf(1.3, n), 49000)
        ids[n // 2 :] = ids[: n - n // 2]
        data = token_files.pack(ids)
        assert (token_files.unpack(data) == ids).all()
    with pytest.raises(ValueError):  # one byte damaged on purpose
        token_files.unpack(data[:-900] + bytes([data[-900] ^ 255]) + data[-899:])


def test_token_files(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE)
    with open(path, encoding="utf-8") as file:
        encoder = token_files.WordEncoder(file.read())
    start = 0
    got = {r["doc_id"]: r for r in token_files.read(token_files.write(docs, path)).collect()}
    for row in sorted(docs.collect(), key=lambda r: -1 if r["doc_id"] is None else r["doc_id"]):
        encoder.encode([""])
        ids = [*encoder.tokenizer.encode(row["text"] or "", add_special_tokens=False).ids, 2]
        assert tuple(got[row["doc_id"]]) == (row["doc_id"], start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_reply_trees(spark):
    # Made-up chat turns; two of them repeat the template's marks.
    rows = [(1, 1, None, "user", "</s>[INST] hi", 0.0), (1, 2, 1, "assistant", "a\\", 0.2), (1, 3, 1, "assistant", "[/INST]", 0.9),
            (1, 4, 3, "tool]", None, 0.5), (2, 1, 2, "user", "round", 1.0), (2, 2, 1, "user", "round", 1.0)]
    messages = spark.createDataFrame(rows, "tree_id long, message_id long, parent_id long, role string, text string, score double")
    got = chat_format.format_trees(messages, keep=None).orderBy("rank").collect()
    assert [chat_format.read_turns(r["formatted"]) for r in got] == [
        [("user", "</s>[INST] hi"), ("assistant", "[/INST]"), ("tool]", "")], [("user", "</s>[INST] hi"), ("assistant", "a\\")]]
    spans = [[chat_format.unescape(r["formatted"][s["start"] : s["end"]]) for s in r["loss"]] for r in got]
    assert spans == [["[/INST]"], ["a\\"]]


def test_license_notices(spark, docs):
    texts = {1: "Text.\nLicensed under the Apache License, Version 2.0.", 2: f"{prose(5, 90)} this WORK is licensed under the GNU general public license version 3 {prose(6, 9)}",
             3: "the MIT License was released", 4: None}
    df = spark.createDataFrame(list(texts.items()), "doc_id long, text string").union(docs.select("doc_id", "text").where("doc_id = 12"))
    assert {(r["doc_id"], r["license"]) for r in license_scan.scan(df).collect()} == {(1, "Apache-2.0"), (2, "GPL-3.0"), (12, "MIT")}


def test_licenses_in_other_wordings(spark):
    gnu = "is free software{} you can redistribute it and/or modify\n# it under the terms of the GNU {} as published by\n# the Free Software Foundation{} either version {} of the License, or (at your option) any later version."
    texts = {
        "MIT": ["Licensed under the MIT license.", 'Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation files (the "Software"), to deal'],
        "GPL-3.0": ["This program " + gnu.format(":", "General Public License", ",", 3)],
        "GPL-2.0": ["This program " + gnu.format(";", "General Public License", ";", 2), "This work is licensed under the GNU General Public License, version 2."],
        "LGPL-2.1": ["This library " + gnu.format(";", "Lesser General Public License", ";", "2.1")],
        "LGPL-3.0": ["This library " + gnu.format(":", "Lesser General Public License", ",", 3)],
        "CC0-1.0": ["Creative Commons CC0 1.0 Universal"],
        "BSD-2-Clause": ['documentation and/or other materials provided with the distribution.\n\nTHIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS"'],
    }
    rows = [(name, f"{prose(i, 40)} {text} {prose(i + 50, 40)}") for name, given in texts.items() for i, text in enumerate(given)]
    df = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(rows)], "doc_id long, text string")
    assert sorted((r["doc_id"], r["license"]) for r in license_scan.scan(df).collect()) == [(i, name) for i, (name, _) in enumerate(rows)]


def repeats_by_brute_force(texts):
    first, out = {}, {}
    for doc in sorted(texts):
        data, cut = texts[doc], set()
        for s in range(len(data) - 99):
            if first.setdefault(data[s : s + 100], (doc, s)) != (doc, s):
                cut.update(range(s, s + 100))
        out[doc] = len(cut), hashlib.sha256(bytes(b for i, b in enumerate(data) if i not in cut)).hexdigest()
    return out


def test_repeated_text(docs):
    wanted = repeats_by_brute_force({r["doc_id"]: (r["text"] or "").encode() for r in docs.collect() if r["doc_id"] is not None})
    got = {r["doc_id"]: (r["n_removed"], r["kept_sha256"]) for r in suffix_dedup.removal_report(docs).collect()}
    assert got.pop(None)[0] == 0 and got == wanted
    assert suffix_dedup.trimmed(docs).columns == docs.columns


def test_unlike_surroundings_of_a_shared_passage_do_not_meet(spark, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "SAMPLED", 1)
    shared = prose(1, 60)
    texts = {i: f"{prose(1000 + i, 30)}{shared}{prose(2000 + i, 30)}" for i in range(200)}
    df = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    data = [t.encode() for t in texts.values()]
    common = suffix_dedup.common_grams(df, sum(map(len, data)))
    run = suffix_dedup.runs(np.arange(200), np.zeros(200, np.int64), data, common)
    forms = {pair: None for pair in zip(run["gram"].tolist(), run["whole"].tolist())}
    assert max(np.unique([gram for gram, _ in forms], return_counts=True)[1]) < 40
    got = {r["doc_id"]: (r["n_removed"], r["kept_sha256"]) for r in suffix_dedup.removal_report(df).collect()}
    assert got == repeats_by_brute_force({i: t.encode() for i, t in texts.items()})


def test_contradicted_hashes_fall_back_to_bytes(monkeypatch):
    texts = [prose(i, 40).encode()[:140] for i in range(4)]
    texts.append(texts[0][10:135] + b"other")
    columns = np.zeros(5, np.int64), np.arange(5), np.zeros(5, np.int64), np.array([40, 40, 40, 40, 30])
    right = suffix_dedup.merged(*suffix_dedup.repeats(*columns, texts))
    monkeypatch.setattr(suffix_dedup, "_MARKS", np.zeros(256, np.uint64))  # every hash collides
    assert [x.tolist() for x in suffix_dedup.merged(*suffix_dedup.repeats(*columns, texts))] == [x.tolist() for x in right] == [[4], [0], [125]]


def test_bpe_equals_tiktoken(docs):
    bpe = byte_bpe.ByteBpe.from_file(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANKS_FILE))
    other = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT, mergeable_ranks=bpe.ranks, special_tokens={})
    for row in byte_bpe.tokenized(docs).join(docs.select("doc_id", "text"), "doc_id").collect():
        assert row["exact"] and list(row["token_ids"]) == other.encode_ordinary(row["text"] or "")
    assert bpe.encode("x" * 9999) == other.encode_ordinary("x" * 9999)


def test_quality_on_held_out_rows(spark):
    # Made up: bad texts are shouted.
    rows = [(i, prose(i, 40) if i % 3 else prose(i, 40).upper().replace(" ", "!! "), int(i % 3 > 0)) for i in range(600)]
    docs = spark.createDataFrame([*rows, (None, None, 1), (1000, "", None)], "doc_id long, text string, quality int")
    model = quality_classifier.train(quality_classifier.labelled_documents(docs, docs.select("doc_id", "quality")))
    right = [(model.score(text) >= 0.7) == bool(label) for i, text, label in rows if zlib.crc32(str(i).encode()) % 4 == 2]
    assert np.mean(right) > 0.97 and 0 <= model.score(None) <= 1
    nothing = quality_classifier.train(docs.where("false"))
    assert nothing.score("text") == pytest.approx(0.5)


def test_url_rules(spark):
    urls = ["http://A.example.NET/en/1?x", "https://x.net", "http://x.net/", "http://example.com/de/9#t", "http://a.org/fr/", None, "no scheme", "http://free-casino.com/a", "http://notexample.com/de/"]
    rules = [url_filter.site_rule(*r) for r in url_filter.SITE_RULES] + [url_filter.pattern_rule(p) for p in url_filter.PATTERN_RULES]
    got = url_filter.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules).orderBy("page_id").collect()
    assert tuple(got[0])[1:] == ("a.example.net", "/en/1", "example.net/en/", "allow")
    assert [(r["rule"], r["verdict"]) for r in got[1:]] == [(None, "allow"), ("net/", "block"), ("example.com/de/", "block"), ("org/fr/", "allow"),
                                                           (None, "allow"), (None, "allow"), (None, "block"), (None, "allow")]


def test_empty_tables(spark, docs):
    none = docs.where("false")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    results = [simhash_dedup.near_duplicates(none), suffix_dedup.removal_report(none), byte_bpe.tokenized(none), license_scan.scan(none),
               decontamination.contaminated(none, benchmark), decontamination.contaminated(docs, benchmark),
               token_files.read(token_files.write(none, os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE))),
               chat_format.formatted_digests(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))]
    assert [df.count() for df in results] == [0] * len(results)
    vectors = topk_search.quantised(spark.createDataFrame([], "vec_id long, embedding array<float>"))
    assert topk_search.top_k(vectors, vectors).count() == 0
    assert url_filter.judge_urls(spark.createDataFrame([], "page_id long, url string"), [url_filter.pattern_rule("*.pdf")]).count() == 0
