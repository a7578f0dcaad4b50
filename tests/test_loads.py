"""Worked cases for the loads, on rows built by the tests."""

import datetime as dt

import pytest

from tallyhouse.entities import CUSTOMER, PRODUCT, SALE
from tallyhouse.operators.keys import purge_repeated_keys
from tallyhouse.plans import loads
from tallyhouse.plans.context import open_run
from tallyhouse.plans.staging import load_staging
from tallyhouse.plans.warehouse import load_dimension, load_facts, load_warehouse

from .builders import CUSTOMER_HEADER, PRODUCT_HEADER, SALE_HEADER, delivery, write_tables
from .rows import rows

T = [(1, "pen", "office", 2.5), (2, "mug", "kitchen", 8.0)]


def staged_products(spark, scratch, log, lines, staging=T):
    folder = write_tables(spark, scratch, log, {"product": lines}, {"stage_product": staging})
    landing, store = open_run(spark, folder, "test")
    result = load_staging(landing, store, PRODUCT)
    return rows(store.read(PRODUCT.staging, PRODUCT.staging_schema).collect()), result, landing, store


def test_last_line_wins(spark, scratch):
    lines = [(1, 1, 2, "mug", "kitchen", "9.0"), (1, 2, 3, "lamp", "home", "21.0"), (1, 3, 3, "lamp", "home", "20.0")]
    got, result, _, _ = staged_products(spark, scratch, [delivery(1, "product", PRODUCT_HEADER)], lines)
    assert got == rows([(1, "pen", "office", 2.5), (2, "mug", "kitchen", 9.0), (3, "lamp", "home", 20.0)])
    assert (result.applied, result.rejected) == (1, 0)


def test_partial_reordered_header_sets_only_its_columns(spark, scratch):
    lines = [(1, 1, 1, None, None, "3.0"), (1, 2, 4, None, None, " 5.0 ")]
    got, _, _, _ = staged_products(spark, scratch, [delivery(1, "product", ["price", "product_id"])], lines)
    assert got == rows([(1, "pen", "office", 3.0), (2, "mug", "kitchen", 8.0), (4, None, None, 5.0)])


def test_invalid_delivery_is_rejected_whole(spark, scratch):
    log = [delivery(1, "product", PRODUCT_HEADER), delivery(2, "product", PRODUCT_HEADER + ["discount"])]
    lines = [
        (1, 1, 1, "pen", "office", "3.0"),
        (1, 2, 2, "mug", "kitchen", "abc"),  # invalid price rejects delivery 1
        (2, 1, 1, "pen", "office", "4.0"),  # delivery 2 names an unknown column
    ]
    got, result, _, _ = staged_products(spark, scratch, log, lines)
    assert got == rows(T)
    assert (result.applied, result.rejected) == (0, 2)


def test_text_limits_count_utf16_units(spark, scratch):
    emoji_name = "\U0001F600" * 50  # 50 code points, 100 UTF-16 units: allowed
    long_name = "\U0001F600" * 51  # 102 units: too long
    log = [delivery(1, "product", PRODUCT_HEADER), delivery(2, "product", PRODUCT_HEADER)]
    lines = [(1, 1, 5, emoji_name, "c", "1"), (2, 1, 6, long_name, "c", "1")]
    got, result, _, _ = staged_products(spark, scratch, log, lines)
    assert (5, emoji_name) in [(int(r[0]), r[1]) for r in got]
    assert result.rejected == 1


def test_replay_changes_nothing(spark, scratch):
    lines = [(1, 1, 2, "mug", "kitchen", "9.0"), (1, 2, 3, "lamp", "home", "20.0")]
    first, _, landing, store = staged_products(spark, scratch, [delivery(1, "product", PRODUCT_HEADER)], lines)
    again = load_staging(landing, store, PRODUCT)
    assert again.applied == 0
    assert rows(store.read(PRODUCT.staging, PRODUCT.staging_schema).collect()) == first


def test_repeated_staging_keys_are_all_updated(spark, scratch):
    staging = T + [(2, "mug", "kitchen", 8.0)]
    lines = [(1, 1, 2, "cup", "kitchen", "7.5")]
    got, _, _, _ = staged_products(spark, scratch, [delivery(1, "product", PRODUCT_HEADER)], lines, staging)
    assert got == rows([T[0], (2, "cup", "kitchen", 7.5), (2, "cup", "kitchen", 7.5)])


def test_purge_removes_every_copy(spark):
    df = spark.createDataFrame(
        [(1, "a"), (2, "b"), (2, "c"), (3, "d"), (3, "d"), (None, "e"), (None, "f")], "k bigint, v string"
    )
    assert rows(purge_repeated_keys(df, "k").collect()) == rows([(1, "a"), (None, "e"), (None, "f")])


def test_merge_overwrites_with_nulls_and_keeps_the_rest(spark, scratch):
    folder = write_tables(
        spark, scratch, tables={"stage_product": [(2, "mug", None, 9.0), (3, "lamp", "home", 20.0)], "dim_product": T}
    )
    _, store = open_run(spark, folder, "test")
    got = rows(load_dimension(store, PRODUCT).collect())
    assert got == rows([(1, "pen", "office", 2.5), (2, "mug", None, 9.0), (3, "lamp", "home", 20.0)])


def test_customer_merge_keeps_no_history(spark, scratch):
    d = dt.date
    folder = write_tables(
        spark,
        scratch,
        tables={
            "stage_customer": [(1, "Ari", "Utah", d(2022, 1, 1)), (2, "Sam", "Iowa", d(2023, 5, 5))],
            "dim_customer": [(1, "Ari", "Ohio", d(2022, 1, 1), d(2024, 1, 1), None)],
        },
    )
    _, store = open_run(spark, folder, "test")
    load_dimension(store, CUSTOMER, "2024-06-01")
    got = load_dimension(store, CUSTOMER, "2024-07-01")  # a replay a month later changes nothing
    assert rows(got.collect()) == rows(
        [(1, "Ari", "Utah", d(2022, 1, 1), d(2024, 1, 1), None), (2, "Sam", "Iowa", d(2023, 5, 5), d(2024, 6, 1), None)]
    )


def test_first_fact_wins_and_orphans_load(spark, scratch):
    ts = dt.datetime
    folder = write_tables(
        spark,
        scratch,
        tables={
            "stage_sale": [(1, 1, 1, 99.0, ts(2024, 2, 1, 9)), (2, 400, 800, 20.0, ts(2019, 1, 1))],
            "fact_sale": [(1, 1, 1, 10.0, ts(2024, 1, 1, 9))],
        },
    )
    _, store = open_run(spark, folder, "test")
    load_facts(store, SALE)
    got = load_facts(store, SALE)  # rerun appends nothing
    assert rows(got.collect()) == rows([(1, 1, 1, 10.0, ts(2024, 1, 1, 9)), (2, 400, 800, 20.0, ts(2019, 1, 1))])


def test_warehouse_chains_report_failures(spark, scratch):
    folder = write_tables(spark, scratch)
    _, store = open_run(spark, folder, "test")
    with pytest.raises(ValueError):
        from tallyhouse.plans.warehouse import load_dimension as ld

        ld(store, CUSTOMER, None)
    load_warehouse(store, "2026-01-05")


def test_initial_load_is_strict(spark, scratch):
    log = [delivery(1, "product", PRODUCT_HEADER), delivery(2, "customer", CUSTOMER_HEADER), delivery(3, "sale", SALE_HEADER)]
    feeds = {
        "product": [(1, 1, 1, "pen", "office", "1.0")],
        "customer": [(2, 1, 7, "Ari", "Utah", "2022-01-01"), (2, 2, 7, "Ari", "Utah", "2022-01-01")],
        "sale": [(3, 1, 1, 1, 7, "5.0", "2024-01-01 10:00:00")],
    }
    folder = write_tables(spark, scratch, log, feeds)
    landing, store = open_run(spark, folder, "test", seeded=False)
    with pytest.raises(loads.InitialLoadError):
        loads.strict_insert_first_deliveries(landing, store)
    assert store.read(PRODUCT.staging).count() == 1
    assert store.read(CUSTOMER.staging).count() == 0
    assert store.read(SALE.staging).count() == 0
