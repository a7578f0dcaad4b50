"""Linked registrations equal a comparison of all pairs. All people here are made up for the tests."""

import datetime as dt
import random

import pytest

from tallyhouse.operators.groups import linked_groups
from tallyhouse.operators.linkage import link_people, period_links

SCHEMA = "registration_id long, name string, region string, signup_date date, n long"


def one_edit(a, b):
    if a == b:
        return True
    if len(a) > len(b):
        a, b = b, a
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return len(b) - len(a) <= 1 and a[i + (len(a) == len(b)) :] == b[i + 1 :]


def smallest_reached(ids, linked):
    group = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(group[a], group[b])
            changed |= (group[a], group[b]) != (low, low)
            group[a] = group[b] = low
    return group


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_people_equal_all_pairs_compared(spark, seed):
    rng = random.Random(seed)
    start = dt.date(2024, 1, 1)
    letters = "aé" if seed == 3 else "abcdÉé"
    rows = []
    for i in rng.sample(range(1000), 160):
        name = "".join(rng.choices(letters, k=rng.randint(0, 5)))
        date = start + dt.timedelta(days=rng.randint(0, 900))
        rows.append((i, rng.choice([name, name, f" {name} ", name.upper()]), rng.choice("xy"), date, 1))
    rows += [(2000, None, "x", start, 1), (2001, None, "x", start, 1), (2002, "ab", None, start, 1), (2003, "ab", "x", None, 1), (2004, "漢字", "x", start, 1), (2005, "漢", "x", start, 1)]
    key = {r[0]: (r[1].strip().lower(), *r[2:4]) for r in rows if None not in r}
    linked = [
        (a, b) for a, (n, r, d) in key.items() for b, (m, s, e) in key.items()
        if a < b and r == s and abs((d - e).days) <= 30 and one_edit(n, m)
    ]
    person = smallest_reached([r[0] for r in rows], linked)
    sizes = list(person.values())
    got = {r[0]: (r[1], r[2]) for r in link_people(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {i: (p, sizes.count(p)) for i, p in person.items()}
    assert len(set(sizes)) < len(rows)


def test_long_chains_and_stars_are_one_group(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(5, i) for i in range(200, 260)]
    links = spark.createDataFrame([*chain, *star, (7, 7), (300, 260), (260, 300)], "a long, b long")
    got = {r["node"]: r["group"] for r in linked_groups(links).collect()}
    assert got == {i: 100 for i in range(100, 161)} | {i: 5 for i in (5, *range(200, 260))} | {260: 260, 300: 260}


def test_shortened_names_are_not_broadcast(spark, capsys):
    day = "date'2024-01-01'"
    period_links(spark.range(9).selectExpr("id", "string(id) name", "'x' region", f"{day} start", f"{day} end")).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
