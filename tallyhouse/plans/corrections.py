"""Jobs that put a warehouse right: late deliveries, wrong deliveries, and customers to forget."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.entities import CUSTOMER, SALE
from tallyhouse.operators.keys import purge_repeated_keys, rows_equal
from tallyhouse.operators.merge import new_facts
from tallyhouse.operators.upsert import latest_cells
from tallyhouse.operators.validate import accepted_lines, delivery_verdicts
from tallyhouse.plans.staging import applied_deliveries, load_staging, pending_deliveries
from tallyhouse.plans.stepwise import FACTS, run_schedule
from tallyhouse.session import run_folder
from tallyhouse.sources.landing import Landing
from tallyhouse.sources.tables import TableStore

WITHDRAWN = "withdrawn_deliveries"


def first_arrived(landing: Landing, store: TableStore) -> DataFrame:
    """Transactions that staging lacks, as the first arrival to bring each one would stage them."""
    pending = pending_deliveries(landing, store, applied_deliveries(store, SALE), SALE)
    feed = landing.feed(SALE)
    lines = accepted_lines(feed, pending, delivery_verdicts(pending, feed, SALE)).join(pending.select("delivery_id", "arrived_at"), "delivery_id")
    staged = store.read(SALE.staging, SALE.staging_schema).select(SALE.key)
    arrived = latest_cells(lines, SALE, "arrived_at").join(staged, SALE.key, "left_anti")
    first = arrived.groupBy(SALE.key).agg(F.min_by(F.struct(*SALE.cell_names), "arrived_at").alias("row"))
    return first.select(SALE.key, *[F.col(f"row.{c}.v").alias(c) for c in SALE.cell_names])


def load_as_they_arrive(landing: Landing, store: TableStore) -> DataFrame:
    """Run the sales load as if after each arrival, whatever the order of ids; return the facts.

    A delivery that arrives after one with a higher id takes its place by id:
    it fills in what is missing and does not undo later corrections. Staging
    keeps its repeated keys for later runs; only keys that it has once become
    facts, and these stay as they were first written. So after the first
    arrival only transactions new to staging can become facts, with the values
    of the arrival that brings them. All later arrivals share one pass.
    """

    def append(staged: DataFrame) -> None:
        store.append(SALE.target, new_facts(staged, store.read(SALE.target, SALE.target_schema), SALE))

    if applied_deliveries(store, SALE) is None:
        times = landing.deliveries(SALE).select("arrived_at").distinct().orderBy("arrived_at").limit(2).collect()
        load_staging(replace(landing, arrived_before=str(times[1][0])) if times[1:] else landing, store, SALE)
    append(purge_repeated_keys(store.read(SALE.staging, SALE.staging_schema), SALE.key).where(F.col(SALE.key).isNotNull()))
    append(first_arrived(landing, store))
    load_staging(landing, store, SALE)
    return store.read(SALE.target, SALE.target_schema)


def without_withdrawn(landing: Landing, store: TableStore) -> Landing:
    """The landing area without the deliveries that were withdrawn from ``store``."""
    if not store.has(WITHDRAWN):
        return landing
    gone = tuple(r[0] for r in store.read(WITHDRAWN).distinct().collect())  # named by hand, one by one
    return replace(landing, without=landing.without + gone)


def withdraw(landing: Landing, store: TableStore, delivery_id: int) -> DataFrame:
    """Leave staging and facts as if a sales delivery had never arrived; return the facts that differ.

    The given tables are brought up again to where ``store`` is, in one pass
    over the other deliveries, and then replace its staging and facts.
    :func:`without_withdrawn` keeps later loads from taking the delivery up
    again. Columns: transaction_id, change (removed or changed), old_amount,
    new_amount.
    """
    before = store.read(SALE.target, SALE.target_schema)
    store.append(WITHDRAWN, store.spark.createDataFrame([(delivery_id,)], "delivery_id bigint"))
    done = (store.meta(SALE.staging) or {}).get("last_delivery_id")
    again = TableStore(store.spark, run_folder(store.spark, "without-delivery"), store.seeds)
    run_schedule(replace(without_withdrawn(landing, store), last_id=done), again, SALE, FACTS, deliveries_per_commit=None)
    after = store.replace(SALE.target, again.read(SALE.target, SALE.target_schema))
    state = {**(again.meta(SALE.staging) or {}), "last_delivery_id": done}
    store.replace(SALE.staging, again.read(SALE.staging, SALE.staging_schema), meta=state)
    old, new = before.alias("old"), after.alias("new")
    kept = F.col(f"new.{SALE.key}").isNotNull()
    return (
        old.join(new, F.col(f"old.{SALE.key}") == F.col(f"new.{SALE.key}"), "left")
        .where(~kept | ~rows_equal("old", "new", SALE.cell_names))
        .select(
            f"old.{SALE.key}",
            F.when(kept, "changed").otherwise("removed").alias("change"),
            F.col("old.amount").alias("old_amount"),
            F.col("new.amount").alias("new_amount"),
        )
    )


CUSTOMER_TABLES = [CUSTOMER.feed, CUSTOMER.staging, CUSTOMER.target]
SALE_TABLES = [SALE.feed, SALE.staging, SALE.target]


def erase_customers(store: TableStore, customers: DataFrame) -> DataFrame:
    """Forget ``customers`` (customer_id) in the landing, staging and warehouse tables of ``store``.

    Their own rows are deleted. Their sales stay and count, without a
    customer. Versions of a table that ``store`` wrote before are deleted as
    well, as they still hold the customers; tables that it was only given to
    read are left alone. Returns table_name, deleted, blanked and row_count.
    """
    gone = customers.select("customer_id").where("customer_id is not null").distinct().withColumn("gone", F.lit(True))
    log = []
    for name in CUSTOMER_TABLES + SALE_TABLES:
        table = store.read(name)
        columns = table.columns
        marked = table.join(gone, "customer_id", "left")
        if name in CUSTOMER_TABLES:
            kept = marked.where("gone is null")
        else:
            kept = marked.withColumn("customer_id", F.when(F.col("gone").isNull(), F.col("customer_id")))
        hit = marked.where("gone").count()
        rows = store.replace(name, kept.select(*columns)).count()
        log.append((name, hit, 0, rows) if name in CUSTOMER_TABLES else (name, 0, hit, rows))
    store.drop_superseded()
    return store.spark.createDataFrame(log, "table_name string, deleted bigint, blanked bigint, row_count bigint")
