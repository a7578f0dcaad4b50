"""Monthly summaries of the facts against exact counts and medians."""

import datetime as dt
import os
import statistics
from collections import defaultdict

import pytest

from tallyhouse.plans.buyers import add_to_summaries, buyers_by_month_span, spans
from tallyhouse.plans.context import open_run
from tallyhouse.plans.outliers import unusual_months, unusual_product_months

SCHEMA = "transaction_id long, product_id long, customer_id long, amount double, timestamp timestamp_ntz"


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


def by_month(facts):
    months = defaultdict(set)
    for f in facts:
        if f.timestamp:
            months[f.timestamp.date().replace(day=1)] |= {f.customer_id} - {None}
    return months


def test_buyers_of_every_span_are_within_five_percent(spark, folder):
    months = by_month(spark.read.parquet(f"{folder}/fact_sale.parquet").collect())
    got = {(r.first_month, r.last_month): r.buyers for r in buyers_by_month_span(spark, folder).collect()}
    assert set(got) == {(a, b) for a in months for b in months if a <= b}
    for (a, b), buyers in got.items():
        exact = len(set().union(*(months[m] for m in months if a <= m <= b)))
        assert abs(buyers - exact) <= 0.05 * exact


def test_later_facts_join_the_stored_summaries(spark, scratch):
    _, store = open_run(spark, scratch, "buyers", seeded=False)
    jan, feb = dt.datetime(2024, 1, 31, 23, 59), dt.datetime(2024, 2, 1)
    first = [(1, 1, 5, 1.0, jan), (2, 1, None, 1.0, feb), (3, 1, 9, 1.0, None)]
    later = [(1, 1, 5, 1.0, jan), (4, 1, 6, 1.0, jan), (5, 1, 6, 1.0, dt.datetime(2024, 4, 1))]
    add_to_summaries(store, spark.createDataFrame(first, SCHEMA))
    found = spans(add_to_summaries(store, spark.createDataFrame(later, SCHEMA))).collect()
    j, f, a = dt.date(2024, 1, 1), dt.date(2024, 2, 1), dt.date(2024, 4, 1)
    assert {tuple(r) for r in found} == {(j, j, 2.0), (j, f, 2.0), (j, a, 2.0), (f, f, 0.0), (f, a, 1.0), (a, a, 1.0)}


def modelled_outliers(facts):
    revenue, months = defaultdict(lambda: defaultdict(int)), set()
    for f in facts:
        if f.timestamp:
            month = f.timestamp.year * 12 + f.timestamp.month - 1
            months.add(month)
            if f.product_id is not None:
                cents = round(f.amount * 100) if f.amount is not None and f.amount == f.amount else 0
                revenue[f.product_id][month] += cents
    found = set()
    for product, sold in revenue.items():
        cents = {m: sold.get(m, 0) for m in range(min(months), max(months) + 1)}
        usual = statistics.median(cents.values())
        deviation = statistics.median(abs(c - usual) for c in cents.values())
        found |= {
            (product, dt.date(m // 12, m % 12 + 1, 1), c / 100, usual / 100, deviation / 100)
            for m, c in cents.items() if deviation and abs(c - usual) > 5 * deviation
        }
    return found


def test_unusual_months_equal_exact_medians(spark, folder):
    facts = spark.read.parquet(f"{folder}/fact_sale.parquet").collect()
    assert {tuple(r) for r in unusual_product_months(spark, folder).collect()} == modelled_outliers(facts)


def test_one_wrong_month_stands_out(spark):
    # Made up: a steady product with one month a hundred times as large, and gaps.
    amounts = [1.25, 2.5, float("nan"), 3.75, None, 300.0, 1.0, 2.0]
    rows = [(i, 7, None, a, dt.datetime(2023, i + 1, 28)) for i, a in enumerate(amounts)]
    rows += [(90, None, 1, 1e6, dt.datetime(2023, 12, 1)), (91, 8, 1, 5.0, None), (92, 9, 1, 5.0, dt.datetime(2023, 1, 1))]
    facts = spark.createDataFrame(rows, SCHEMA)
    got = {tuple(r) for r in unusual_months(facts).collect()}
    assert got == modelled_outliers(facts.collect()) and (dt.date(2023, 6, 1), 300.0) in {r[1:3] for r in got}
    assert unusual_months(facts.limit(0)).count() == 0
