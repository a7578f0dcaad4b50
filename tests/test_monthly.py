"""Refreshes of one warehouse apply each delivery once, whatever its id."""

import datetime as dt

from tallyhouse.entities import PRODUCT
from tallyhouse.plans.context import open_run
from tallyhouse.plans.staging import load_staging

from .builders import PRODUCT_HEADER, delivery, write_tables
from .rows import rows


def arriving(month, *args):
    return (*delivery(*args)[:-1], dt.datetime(2025, month, 28, 23, 0, 0))


def test_lines_that_land_after_their_log_row_are_applied(spark, scratch):
    log = [delivery(i, "product", PRODUCT_HEADER if i != 3 else ["product_id", "price"]) for i in (1, 2, 3)]
    lines = [(1, 1, 1, "cup", "a", "1"), (3, 1, 2, None, None, "9")]
    late = [(2, 1, 2, "pan", "b", "2"), (2, 2, 3, "pot", "b", "3")]
    write_tables(spark, f"{scratch}/early", log, {"product": lines})
    write_tables(spark, f"{scratch}/late", log, {"product": lines + late})
    landing, store = open_run(spark, f"{scratch}/early", "late-lines")
    assert load_staging(landing, store, PRODUCT).applied == 3
    assert load_staging(landing, store, PRODUCT).applied == 0
    landing, _ = open_run(spark, f"{scratch}/late", "late-lines")
    assert load_staging(landing, store, PRODUCT).applied == 1
    products = [(1, "cup", "a", 1.0), (2, "pan", "b", 9.0), (3, "pot", "b", 3.0)]
    assert rows(store.read(PRODUCT.staging).collect()) == rows(products)
