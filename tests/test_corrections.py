"""Late, withdrawn and erased rows, against loads that never saw them wrong. All rows are made up for the tests."""

import datetime as dt
import os

import pytest

from tallyhouse.entities import CUSTOMER, SALE
from tallyhouse.plans import corrections, loads
from tallyhouse.plans.context import open_run
from tallyhouse.session import run_folder
from tallyhouse.sources.tables import TableStore, parquet_tables

from .builders import SALE_HEADER, delivery, write_tables
from .rows import rows

DAY = "2025-01-01 00:00:00"
MOMENT = dt.datetime(2025, 1, 1)


def test_a_late_delivery_fills_in_and_undoes_nothing(spark, scratch):
    log = [delivery(1, "sale", SALE_HEADER, 9), delivery(2, "sale", SALE_HEADER, 2), delivery(3, "sale", ["transaction_id", "amount"], 3)]
    lines = [(1, 1, 10, 1, 1, "1", DAY), (1, 2, 11, 1, 1, "1", DAY), (1, 3, 12, 1, 1, "1", DAY),
             (2, 1, 10, 2, 2, "2", DAY), (3, 1, 11, None, None, "3", None), (3, 2, 13, None, None, "4", None)]
    write_tables(spark, f"{scratch}/in", log, {"sale": lines}, {"stage_sale": [(12, 5, 5, 5.0, None), (12, 5, 5, 5.0, None)]})
    landing, store = open_run(spark, f"{scratch}/in", "late")
    facts = corrections.load_as_they_arrive(landing, store)
    # The facts keep what was first written; staging has all values in their place.
    assert rows(facts.collect()) == rows([(10, 2, 2, 2.0, MOMENT), (11, None, None, 3.0, None), (13, None, None, 4.0, None)])
    assert rows(store.read(SALE.staging).collect()) == rows(loads.staging_load_sales(spark, f"{scratch}/in").collect())
    assert corrections.load_as_they_arrive(landing, store).count() == 3


def test_erased_customers_are_gone_and_their_sales_count(spark, scratch):
    customers = [(1, 1, 5, "Ann", "north", None), (1, 2, None, "Bo", None, None), (1, 3, 6, "Cy", None, None), (2, 1, 5, "Ann", None, None)]
    sales = [(1, 1, 10, 1, 5, "1", DAY), (1, 2, 10, 1, 6, "1", DAY), (1, 3, None, 1, None, None, None)]
    tables = {"stage_customer": [(5, "Ann", None, None)] * 2, "dim_customer": [(5, "Ann", None, None, None, None), (6, "Cy", None, None, None, None)], "fact_sale": [(10, 1, 5, 1.0, None)]}
    write_tables(spark, f"{scratch}/in", feeds={"customer": customers, "sale": sales}, tables=tables)
    seeds = parquet_tables(f"{scratch}/in", corrections.CUSTOMER_TABLES + corrections.SALE_TABLES)
    store = TableStore(spark, run_folder(spark, "erase"), seeds)
    gone = spark.createDataFrame([(5,), (5,), (None,), (77,)], "customer_id long")
    first = {r[0]: tuple(r)[1:] for r in corrections.erase_customers(store, gone).collect()}
    assert first == {"customer_feed": (2, 0, 2), "stage_customer": (2, 0, 0), "dim_customer": (1, 0, 1), "sale_feed": (0, 1, 3), "stage_sale": (0, 0, 0), "fact_sale": (0, 1, 1)}
    assert rows(store.read(SALE.feed).select("line_no", "customer_id").collect()) == rows([(1, None), (2, 6), (3, None)])
    again = {r[0]: tuple(r)[1:] for r in corrections.erase_customers(store, gone).collect()}
    assert again == {n: (0, 0, v[2]) for n, v in first.items()}
    assert len(os.listdir(f"{store.root.removeprefix('file:')}/{CUSTOMER.target}")) == 1  # no older version is left


def test_many_arrivals_share_a_pass(spark, scratch):
    # Delivery 1 arrives last. Each transaction keeps the values of its first arrival.
    log = [delivery(i, "sale", SALE_HEADER, i if i > 1 else 9) for i in range(1, 6)]
    lines = [(i, n, key, i, i, str(i), DAY) for i in range(1, 6) for n, key in enumerate((10, 10 + i), 1)]
    write_tables(spark, f"{scratch}/in", log, {"sale": lines})
    landing, store = open_run(spark, f"{scratch}/in", "arrivals")
    facts = corrections.load_as_they_arrive(landing, store)
    assert sorted((r.transaction_id, r.amount) for r in facts.collect()) == [(10, 2.0), (11, 1.0), (12, 2.0), (13, 3.0), (14, 4.0), (15, 5.0)]
    assert len(store.generations(SALE.staging)) == 2
