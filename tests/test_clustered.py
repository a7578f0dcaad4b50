"""The clustered warehouse: loads that read and move only what they need, and can be run again."""

import re
import uuid

from pyspark.sql import functions as F

from tallyhouse.entities import PRODUCT, SALE
from tallyhouse.plans.clustered import ClusteredWarehouse
from tallyhouse.sources.landing import Landing

from .builders import write_tables
from .rows import rows


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_merges_shuffle_nothing_and_appends_read_touched_ranges(spark, scratch):
    facts = [(i * 10, 1, 1, 1.0, None) for i in range(50)]
    staged = [(490, 1, 1, 9.0, None), (491, 2, None, 2.0, None), (492, 1, 1, 1.0, None), (492, 1, 1, 1.0, None), (7000, 1, 1, None, None)]
    products = [(i, f"cup {i}", "a", 1.0) for i in range(20)]
    tables = {"fact_sale": facts, "stage_sale": staged, "dim_product": products[:15], "stage_product": products[10:]}
    write_tables(spark, f"{scratch}/in", tables=tables)
    warehouse = ClusteredWarehouse(spark, f"test_{uuid.uuid4().hex[:12]}", buckets=4, ids_per_range=100)
    warehouse.create(Landing(spark, f"{scratch}/in"))

    assert warehouse.purge(PRODUCT).count() == 10
    assert "Exchange" not in plan(warehouse.merged(PRODUCT))
    assert rows(warehouse.load_dimension(PRODUCT).collect()) == rows(products)

    new = warehouse.new_facts(warehouse.purge(SALE))
    assert "dynamicpruning" in plan(new)
    assert sorted(r[0] for r in new.collect()) == [491, 7000]
    # Of the facts, only the range from 400 to 499 was read.
    read = re.search(r"number of partitions read: (\d+)", metrics(new))
    assert read and int(read[1]) == 1

    for _ in range(2):
        assert warehouse.load_facts().count() == 52
    assert warehouse.table("fact_sale").select(F.countDistinct("id_range")).first()[0] == 6


def metrics(df):
    """The figures that scans of partitioned tables report after the plan has run."""
    found, waiting = [], [df._jdf.queryExecution().executedPlan()]
    while waiting:
        node = waiting.pop()
        kind = node.getClass().getSimpleName()
        if kind == "AdaptiveSparkPlanExec":
            waiting.append(node.executedPlan())
            continue
        if kind.endswith("QueryStageExec"):
            waiting.append(node.plan())
            continue
        if kind == "FileSourceScanExec" and node.metrics().contains("numPartitions"):
            found.append(f"{node.metrics().apply('numPartitions').name().get()}: {node.metrics().apply('numPartitions').value()}")
        waiting.extend(node.children().apply(i) for i in range(node.children().size()))
    return "\n".join(found)
