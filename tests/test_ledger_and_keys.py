"""The sales ledger and customer version keys against row-by-row models, and after restarts."""

import os
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tallyhouse.entities import CUSTOMER
from tallyhouse.operators.keys import numbered
from tallyhouse.plans import history, ledger, version_keys
from tallyhouse.plans.context import open_run
from tallyhouse.sources.landing import Landing


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_version_keys_follow_deliveries(spark, folder):
    got = version_keys.customer_version_keys(spark, folder).orderBy("customer_key").collect()
    assert [r.customer_key for r in got] == list(range(1, len(got) + 1))
    landing = Landing(spark, folder)
    known = history.versions(landing.table(CUSTOMER.target), landing.feed(CUSTOMER), landing.deliveries(CUSTOMER)).collect()
    known.sort(key=lambda r: (r.delivery_id or 0, r.customer_id))
    sales = Counter((r.customer_id, r.version) for r in history.sales_region_at_sale(spark, folder).collect())
    assert [tuple(r)[1:] for r in got] == [(r.customer_id, r.version, r.valid_from, r.valid_to, sales[r.customer_id, r.version]) for r in known]


def test_keys_last_when_deliveries_are_added(spark, data_dir):
    landing, store = open_run(spark, os.path.join(data_dir, "sf0.001"), "keys")
    dimension, feed, deliveries = landing.table(CUSTOMER.target), landing.feed(CUSTOMER), landing.deliveries(CUSTOMER)
    ids = [r[0] for r in deliveries.orderBy("delivery_id").select("delivery_id").collect()]
    some = F.col("delivery_id") <= ids[2]
    first = version_keys.key_versions(store, history.versions(dimension, feed.where(some), deliveries.where(some))).collect()
    both = version_keys.key_versions(store, history.versions(dimension, feed, deliveries)).collect()
    keys = {(r.customer_id, r.delivery_id): r.customer_key for r in both}
    assert all(keys[r.customer_id, r.delivery_id] == r.customer_key for r in first)
    assert sorted(keys.values()) == list(range(1, len(both) + 1)) and len(both) > len(first)


def test_numbers_have_no_gaps(spark):
    df = spark.range(1000, numPartitions=7).withColumn("x", F.col("id") % 10)
    got = numbered(df, [F.col("x"), F.col("id").desc()], "n", 5).orderBy("n").collect()
    assert [r.n for r in got] == list(range(5, 1005)) and [r.id for r in got[:2]] == [990, 980]
    assert numbered(df.limit(0), [F.col("x")], "n").count() == 0
