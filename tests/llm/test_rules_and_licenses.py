"""URL rule lists against running every rule, whole license texts, and roles that look like marks."""

import random

from tallyhouse.llm import chat_format, license_scan, url_filter

# The common part of the BSD licenses, as it stands in source files.
BSD_HEAD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this
list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."""
BSD_THIRD = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products
derived from this software without specific prior written permission."""
BSD_END = 'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES'


def test_whole_texts_name_one_license(spark):
    texts = {
        "BSD": BSD_HEAD[:200],
        "BSD-2-Clause": f"{BSD_HEAD}\n\n{BSD_END}",
        "BSD-3-Clause": f"{BSD_HEAD} {BSD_THIRD}\n\n{BSD_END}",
        "BSL-1.0": "// Distributed under the Boost Software License, Version 1.0. (See accompanying file)",
        "CC-BY-3.0": "This work is available under a Creative Commons Attribution 3.0 Unported License.",
        "EPL-1.0": "are made available under the terms of the Eclipse Public License v1.0 which accompanies this distribution",
        "EPL-2.0": "are made available under the terms of the Eclipse Public License 2.0 which is available at",
        "MIT": "The above copyright notice and this permission notice shall be included in all\ncopies or substantial portions of the Software.",
        "Unlicense": "This is free and unencumbered software released into the public domain.",
    }
    df = spark.createDataFrame([(i, text) for i, text in enumerate(texts.values())], "doc_id long, text string")
    assert sorted((r["doc_id"], r["license"]) for r in license_scan.scan(df).collect()) == list(enumerate(texts))


def test_the_index_judges_as_all_rules_do(spark, scratch):
    rng = random.Random(5)
    words = ["".join(rng.choices("abcXY1", k=rng.randint(1, 4))) for _ in range(300)]
    forms = ["*^{}^*", "*/{}^*", "*.{}", "*{}*", "{}.com/*", "*/{}/{}.html", "*_{}^*"]
    patterns = sorted({rng.choice(forms).format(rng.choice(words), rng.choice(words)) for _ in range(3000)} - {"*a*", "*b*", "*c*", "*X*", "*Y*", "*1*"})
    spark.createDataFrame([(p,) for p in ["! a comment", "", *patterns]], "value string").write.text(f"{scratch}/rules")
    blocking = url_filter.read_patterns(spark, f"{scratch}/rules")
    assert sorted(r.name for r in blocking) == patterns
    # Few enough short patterns that many URLs pass.
    rules = [r for r in blocking if r.tokens or len(r.name) > 5] + [url_filter.site_rule("com", f"/{w}", "allow") for w in words[:40]]
    urls = [f"http://{rng.choice(words)}.{rng.choice(['com', 'ORG'])}/{rng.choice(words)}{rng.choice('/_-.')}{rng.choice(words)}{rng.choice(['', '.PDF', '.html'])}" for _ in range(800)]
    every = url_filter.RuleIndex([url_filter.Rule(r.name, r.verdict, r.pattern, (), r.site) for r in rules], {})
    got = url_filter.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules).collect()
    assert len(got) == len(urls) and {r["verdict"] for r in got} == {"allow", "block"}
    assert [(r["rule"], r["verdict"]) for r in got] == [every.judge(r["host"], r["path"]) for r in got]


def test_patterns_ignore_case():
    index = url_filter.RuleIndex([url_filter.pattern_rule("*.Pdf")], {})
    assert [index.judge("a.org", path)[1] for path in ("/file.PDF", "/file.pdf", "/pdf")] == ["block", "block", "allow"]


def test_roles_read_back_exactly():
    # Roles and texts made up to look like marks and escapes.
    turns = [(role, "[/TURN] x") for role in ("a\\)", "b]", "\\", "c] d", "[TURN e", "\\\\)]")]
    assert chat_format.read_turns(chat_format.write_turns(turns)[0]) == turns


def test_messages_without_a_tree_are_left_out(spark):
    rows = [(1, 1, "user", "made up"), (None, 1, "user", "no conversation")]
    df = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    assert [r["conv_id"] for r in chat_format.formatted_digests(df).collect()] == [1]
