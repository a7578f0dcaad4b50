"""Hold streamed sales until their customer is known, and release each exactly once.

The stream follows the delivery log: one small file of log rows lands for each
delivery of customers or sales. Deliveries count as taken one at a time, in
delivery_id order. Each first moves the clock, which is the latest arrival so
far, and sales that have waited over ``PATIENCE`` are released as orphans.
Then the delivery is applied to the warehouse. A new sale leaves at once if its
customer is in the dimension or missing from the sale itself; the others wait
for a delivery that brings the customer.

A micro-batch may hold many deliveries. The schedule keeps every version of a
staged row (see :mod:`tallyhouse.plans.stepwise`), so for each sale one join
tells which delivery brought it, which one brought its customer, and what the
customer's region was at that time.

The sales still waiting are a table of their own. The commit that adds a
micro-batch's releases also names that table, the clock and the last delivery,
so all of it counts or none does. A restarted stream takes up the state of the
last commit, and passes over deliveries that it holds.
"""

from __future__ import annotations

from bisect import bisect_right
from datetime import datetime, timedelta
from itertools import accumulate

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.entities import CUSTOMER, SALE, Entity
from tallyhouse.operators.merge import new_facts
from tallyhouse.operators.stepwise import first_staged
from tallyhouse.plans.stepwise import ARRIVAL, DIMENSION, FACTS, process_run, runs_since
from tallyhouse.sources.landing import Landing
from tallyhouse.sources.tables import TableStore

RELEASES, WAITING = "sale_releases", "waiting_sales"
PATIENCE = timedelta(days=90)
DIRECT, LATE, ORPHAN = "direct", "late", "orphan"
LOG_ROWS = "delivery_id bigint, entity string, arrived_at timestamp_ntz"
RELEASED = "transaction_id bigint, customer_id bigint, amount double, status string, region string, released_by bigint"
RELEASE_COLUMNS = [c.split()[0] for c in RELEASED.split(", ")]


def _apply(landing: Landing, store: TableStore, ent: Entity, ids: list[int]) -> None:
    """Apply the deliveries ``ids`` that the warehouse does not hold yet."""
    applied = (store.meta(ent.staging) or {}).get("last_delivery_id")
    ids = [i for i in ids if applied is None or i > applied]
    if ids:
        these = F.col("delivery_id").between(ids[0], ids[-1])
        target, load_date = (DIMENSION, ARRIVAL) if ent is CUSTOMER else (FACTS, None)
        process_run(store, ent, landing.deliveries(ent).where(these), landing.feed(ent).where(these), target, load_date)


def _new_sales(store: TableStore, first: int) -> DataFrame:
    """The facts that deliveries from ``first`` on added, with the delivery that did."""
    found = store.spark.createDataFrame([], "transaction_id bigint, customer_id bigint, amount double, came bigint")
    for versions, before in runs_since(store, SALE, first):
        by = versions.where("delivery_id = since").select(SALE.key, F.col("since").alias("came"))
        new = new_facts(first_staged(versions, SALE), before, SALE)
        found = found.unionByName(new.join(by, SALE.key).select(*found.columns))
    return found


def _regions(store: TableStore, first: int) -> DataFrame:
    """customer_id and regions: (delivery_id, region) in order, those known before ``first`` with the id before it."""
    runs = runs_since(store, CUSTOMER, first)
    before = runs[0][1] if runs else store.read(CUSTOMER.target, CUSTOMER.target_schema)
    found = before.select("customer_id", F.lit(first - 1).cast("bigint").alias("delivery_id"), "region")
    for versions, _ in runs:
        found = found.unionByName(versions.select(*found.columns))
    # At most one for each delivery.
    return found.groupBy("customer_id").agg(F.array_sort(F.collect_list(F.struct("delivery_id", "region"))).alias("regions"))


def take_deliveries(landing: Landing, store: TableStore, arrived: list[Row]) -> None:
    """Apply deliveries (log rows in id order) and release the sales that they, or the time that passes, set free."""
    state = store.meta(RELEASES) or {}
    arrived = [r for r in arrived if "delivery" not in state or r.delivery_id > state["delivery"]]
    if not arrived:
        return
    # A stopped run may have applied more deliveries than the stream hands over now.
    ahead = max((store.meta(ent.staging) or {}).get("last_delivery_id", 0) for ent in (CUSTOMER, SALE))
    if ahead > arrived[-1].delivery_id:
        more = landing.log().where(F.col("entity").isin(CUSTOMER.name, SALE.name)).where(F.col("delivery_id").between(arrived[-1].delivery_id + 1, ahead))
        arrived = arrived + more.select("delivery_id", "entity", "arrived_at").orderBy("delivery_id").collect()
    for ent in (CUSTOMER, SALE):
        _apply(landing, store, ent, [r.delivery_id for r in arrived if r.entity == ent.name])

    spark, ids = store.spark, [r.delivery_id for r in arrived]
    start = datetime.fromisoformat(state["clock"]) if state else datetime.min
    clock = [max(start, at) for at in accumulate((r.arrived_at for r in arrived), max)]
    ticks = spark.createDataFrame(list(zip(ids, clock)), "came bigint, since timestamp_ntz")
    sales = _new_sales(store, ids[0]).join(F.broadcast(ticks), "came")
    times = set(clock)
    if state:
        waiting = waiting_sales(store)
        times |= {r[0] for r in waiting.select("since").distinct().collect()}  # one for each delivery at most
        sales = sales.unionByName(waiting.select("transaction_id", "customer_id", "amount", "since", F.lit(None).cast("bigint").alias("came")))
    late = [(t, bisect_right(clock, t + PATIENCE)) for t in times]
    expiry = spark.createDataFrame([(t, ids[i] if i < len(ids) else None) for t, i in late], "since timestamp_ntz, expires bigint")

    asked = sales.join(F.broadcast(expiry), "since").join(_regions(store, ids[0]), "customer_id", "left")
    known = F.col("regions")[0]["delivery_id"]
    in_time = F.col("expires").isNull() | (known < F.col("expires"))
    status = (
        F.when(F.col("customer_id").isNull(), ORPHAN)
        .when(known <= F.col("came"), DIRECT)
        .when(known.isNotNull() & in_time, LATE)
        .when(F.col("expires").isNotNull(), ORPHAN)
    )
    by = F.when((F.col("status") == DIRECT) | F.col("customer_id").isNull(), F.col("came")).when(F.col("status") == LATE, known)
    then = F.element_at(F.filter("regions", lambda r: r["delivery_id"] <= F.col("released_by")), -1)["region"]
    outcome = (
        asked.withColumn("status", status)
        .withColumn("released_by", F.coalesce(by, "expires"))
        .withColumn("region", F.when(F.col("status") != ORPHAN, then))
    )
    outcome = store.replace(WAITING, outcome.select(*RELEASE_COLUMNS, "since"))
    meta = {"delivery": ids[-1], "clock": clock[-1].isoformat(), "waiting": store.paths(WAITING)[0]}
    store.append(RELEASES, outcome.where("status is not null").select(*RELEASE_COLUMNS), meta=meta)


def waiting_sales(store: TableStore) -> DataFrame:
    """The sales that the last commit left waiting."""
    return store.spark.read.schema(f"{RELEASED}, since timestamp_ntz").parquet(store.meta(RELEASES)["waiting"]).where("status is null")


def start_release_stream(
    landing: Landing, store: TableStore, log_folder: str, checkpoint: str, max_files_per_trigger: int = 1
) -> StreamingQuery:
    """Follow the log rows that land in ``log_folder``, until all that have landed are taken."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        # One row for each delivered file.
        take_deliveries(landing, store, batch.where(F.col("entity").isin(CUSTOMER.name, SALE.name)).orderBy("delivery_id").collect())

    return (
        landing.spark.readStream.schema(LOG_ROWS)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("maxFileAge", "36500d")
        .parquet(f"{log_folder}/*")
        .writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .queryName("tallyhouse_releases")
        .trigger(availableNow=True)
        .start()
    )


def all_sales(store: TableStore) -> DataFrame:
    """Every new sale once: those released, and those still waiting as orphans that no delivery released."""
    return store.read(RELEASES).unionByName(waiting_sales(store).select(*RELEASE_COLUMNS[:3], F.lit(ORPHAN).alias("status"), "region", "released_by"))
