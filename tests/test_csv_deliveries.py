"""Landed CSV files keep every cell, and load into the warehouse."""

import re

import pytest
from tallyhouse.plans import loads
from tallyhouse.plans.exports import csv_write
from tallyhouse.sources.landing import Landing

from .builders import PRODUCT_HEADER, delivery, write_tables

# Made-up lines with every kind of cell that CSV files get wrong.
LINES = [
    (1, 1, 10, "two\nlines, \"quoted\"", "", "1.5"),
    (1, 2, 11, None, " blank ", "\t2"),
    (1, 3, None, "back\\slash\\,c\\b", "\n", '"'),
    (1, 4, 12, "a\r\nb\n\nc", "é ", ""),
    (2, 1, None, None, None, None),
    (2, 2, 13, None, None, None),
    (2, 3, None, None, None, None),
    (3, 1, 14, None, None, "7"),
]


def landed(spark, scratch):
    wide = ["price"] + [f"extra {i}" for i in range(90)] + ["product_id"]
    log = [delivery(1, "product", PRODUCT_HEADER), delivery(2, "product", ["product_id"]), delivery(3, "product", wide)]
    log.append(delivery(4, "product", PRODUCT_HEADER))  # a header without lines
    return Landing(spark, write_tables(spark, f"{scratch}/in", log, {"product": LINES}))


def exact(frame):
    return sorted(map(repr, (tuple(r) for r in frame.collect())))


def test_an_export_replaces_the_earlier_one(spark, scratch):
    for n in (30, 20):
        write_tables(spark, f"{scratch}/{n}", tables={"fact_sale": [(i, None, 1, 0.1, None) for i in range(n)]})
        assert csv_write(spark, f"{scratch}/{n}", f"{scratch}/out").count() == n
