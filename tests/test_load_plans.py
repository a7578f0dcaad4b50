"""What the staging loads read, and how they judge deliveries."""

import datetime as dt

from tallyhouse.entities import PRODUCT, SALE
from tallyhouse.operators.upsert import apply_lines
from tallyhouse.operators.validate import accepted_lines, delivery_verdicts
from tallyhouse.plans import staging
from tallyhouse.plans.context import open_run
from tallyhouse.sources.landing import Landing

from .builders import LOG_SCHEMA, PRODUCT_HEADER, SALE_HEADER, delivery, write_tables


def test_one_scan_of_the_lines_serves_the_upsert(spark, scratch):
    log = [delivery(1, "product", PRODUCT_HEADER)]
    landing = Landing(spark, write_tables(spark, scratch, log, {"product": [(1, 1, 5, "mug", "kitchen", "2")]}, {"stage_product": [(1, "pen", "office", 1.0)]}))
    deliveries, feed = landing.deliveries(PRODUCT), landing.feed(PRODUCT)
    lines = accepted_lines(feed, deliveries, deliveries.selectExpr("delivery_id", "header", "true AS accepted"))
    out = apply_lines(spark.read.parquet(f"{scratch}/stage_product.parquet"), lines, PRODUCT)
    assert out.count() == 2 and sorted(r[0] for r in out.collect()) == [1, 5]
    final = out._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert "ReusedExchange" in final


def test_only_listed_cells_count_against_a_delivery(spark, scratch):
    log = [delivery(1, "product", ["product_id", "category"]), delivery(2, "product", PRODUCT_HEADER), delivery(3, "product", PRODUCT_HEADER)]
    # Made-up lines: the same wrong price, listed and not listed, and one line that fails twice.
    lines = [(1, 1, 1, None, "office", "abc"), (2, 1, 1, "pen", "office", "abc"), (2, 2, None, "x" * 101, "office", "1"), (2, 3, 2, "mug", "kitchen", "1")]
    landing = Landing(spark, write_tables(spark, scratch, log, {"product": lines}))
    found = delivery_verdicts(landing.deliveries(PRODUCT), landing.feed(PRODUCT), PRODUCT).orderBy("delivery_id")
    assert [(r["lines"], r["bad_lines"], r["accepted"]) for r in found.collect()] == [(1, 0, True), (3, 2, False), (0, 0, True)]


def test_each_load_checks_only_the_lines_it_applies(spark, scratch, monkeypatch):
    checked = []

    def noted(deliveries, feed, ent):
        checked.append(sorted(r[0] for r in feed.select("delivery_id").collect()))
        return delivery_verdicts(deliveries, feed, ent)

    monkeypatch.setattr(staging, "delivery_verdicts", noted)
    log = [delivery(i, "product", PRODUCT_HEADER) for i in (1, 2, 3)]
    landing, store = open_run(spark, write_tables(spark, scratch, log, {"product": [(i, 1, i, "pen", "office", "1") for i in (1, 2, 3)]}), "test")
    staging.load_staging(landing, store, PRODUCT, max_deliveries=1)
    staging.load_staging(landing, store, PRODUCT)
    assert checked == [[1], [2, 3]]


def test_lines_are_not_shuffled_by_delivery(spark, capsys):
    feed = spark.createDataFrame([(1, 1, 5, "pen", "office", "1")], PRODUCT.feed_schema)
    deliveries = spark.createDataFrame([delivery(1, "product", PRODUCT_HEADER)], LOG_SCHEMA)
    accepted_lines(feed, deliveries, delivery_verdicts(deliveries, feed, PRODUCT)).explain()
    joins = [line for line in capsys.readouterr().out.splitlines() if "Join " in line]
    assert "BroadcastHashJoin" in joins[0]


def test_pending_deliveries_are_found_once(spark, scratch, monkeypatch):
    read_again = []

    def noted(deliveries, feed, ent):
        read_again.extend(deliveries.inputFiles())
        return delivery_verdicts(deliveries, feed, ent)

    monkeypatch.setattr(staging, "delivery_verdicts", noted)
    log = [delivery(1, "product", PRODUCT_HEADER)]
    landing, store = open_run(spark, write_tables(spark, scratch, log, {"product": [(1, 1, 1, "pen", "office", "1")]}), "test")
    assert staging.load_staging(landing, store, PRODUCT).applied == 1
    assert read_again == []


def test_sales_are_grouped_by_hashing(spark):
    late = 2**63 - 1
    headers = [(1, SALE_HEADER), (late, ["transaction_id", "amount"])]
    # Made-up sales: ids and line numbers as large as they can be, and a supplied NULL.
    feed = [(1, late, 5, 7, 8, "1", "2025-01-01 00:00:00"), (1, 3, 5, 6, 6, "9", None), (late, 2, 5, 1, 1, None, None), (late, None, 5, 1, 1, "4", None)]
    lines = spark.createDataFrame(feed, SALE.feed_schema).join(spark.createDataFrame(headers, "delivery_id bigint, header array<string>"), "delivery_id")
    out = apply_lines(spark.createDataFrame([(5, 1, 1, 1.0, None)], SALE.staging_schema), lines, SALE)
    assert [tuple(r) for r in out.collect()] == [(5, 7, 8, None, dt.datetime(2025, 1, 1))]
    assert "SortAggregate" not in out._jdf.queryExecution().executedPlan().toString()
