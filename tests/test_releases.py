"""Streamed sales wait for their customer. All deliveries here are made up for the tests."""

import datetime as dt

import pytest

from tallyhouse.entities import SALE
from tallyhouse.plans.context import open_run
from tallyhouse.streaming import releases

from .builders import CUSTOMER_HEADER, SALE_HEADER, write_tables
from .rows import rows


def arriving(delivery_id, entity, header, month, day=1):
    return (delivery_id, delivery_id, entity, f"{entity}/{delivery_id}.csv", list(header), dt.datetime(2025, month, day, 8))


def test_each_sale_is_released_once_also_after_a_stop(spark, scratch):
    log = [
        arriving(1, "sale", SALE_HEADER, 1),
        arriving(2, "customer", CUSTOMER_HEADER, 1, 20),
        arriving(3, "sale", ["nonsense"], 3),  # refused, but time passes
        arriving(4, "customer", CUSTOMER_HEADER, 2),  # came late: the clock stays in March
        arriving(5, "sale", SALE_HEADER, 3, 2),
        arriving(6, "customer", CUSTOMER_HEADER, 6),  # brings customer 7, whose first sale has waited too long
        arriving(7, "product", ["product_id"], 12),  # no part of this stream
        arriving(8, "customer", CUSTOMER_HEADER, 6, 2),
    ]
    day = "2025-01-01 00:00:00"
    sales = [(1, 1, 10, 1, 5, "1", day), (1, 2, 11, 1, None, "2", day), (1, 3, 12, 1, 6, "3", day), (1, 4, 13, 1, 7, None, day),
             (3, 1, 14, 1, 5, "4", day), (5, 1, 15, 1, 7, "5", day), (5, 2, 16, 1, 6, "6", day), (5, 3, 17, 1, 99, "7", day), (5, 4, 10, 1, 99, "8", day)]
    customers = [(2, 1, 6, "Ann", "north", None), (4, 1, 6, "Ann", "south", None), (6, 1, 7, "Bo", None, None)]
    tables = {"dim_customer": [(5, "Cy", "east", None, None, None)], "fact_sale": [(1, 1, 99, 1.0, None)], "stage_sale": [(18, 1, 5, 1.5, None), (1, 1, 5, 1.0, None)]}
    write_tables(spark, f"{scratch}/in", log, {"sale": sales, "customer": customers}, tables)
    landing, store = open_run(spark, f"{scratch}/in", "releases")
    for row in log:
        spark.createDataFrame([(row[0], row[2], row[5])], releases.LOG_ROWS).coalesce(1).write.parquet(f"{scratch}/log/d-{row[0]}")

    append, stops = store.append, {releases.RELEASES: 3, SALE.target: 3}

    def stopping(name, *args, **kwargs):
        """Stop once before the third release is written, and once after the third facts are."""
        stops[name] = stops.get(name, 0) - 1
        if name == releases.RELEASES and stops[name] == 0:
            raise RuntimeError("stopped on purpose")
        found = append(name, *args, **kwargs)
        if name == SALE.target and stops[name] == 0:
            raise RuntimeError("stopped on purpose")
        return found

    store.append = stopping
    for _ in range(2):
        with pytest.raises(Exception, match="stopped on purpose"):
            releases.start_release_stream(landing, store, f"{scratch}/log", f"{scratch}/state").awaitTermination()
    releases.start_release_stream(landing, store, f"{scratch}/log", f"{scratch}/state").awaitTermination()
    releases.start_release_stream(landing, store, f"{scratch}/log", f"{scratch}/new-state").awaitTermination()
    assert rows(releases.all_sales(store).collect()) == rows([
        (10, 5, 1.0, "direct", "east", 1), (11, None, 2.0, "orphan", None, 1), (18, 5, 1.5, "direct", "east", 1),
        (12, 6, 3.0, "late", "north", 2), (13, 7, None, "orphan", None, 6), (16, 6, 6.0, "direct", "south", 5),
        (15, 7, 5.0, "orphan", None, 6), (17, 99, 7.0, "orphan", None, 6),
    ])
