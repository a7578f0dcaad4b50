"""A sales ledger: corrections reach the books without changing an entry.

Facts keep the first version of a transaction. The ledger starts from them and
adds, for each correction that staging takes over, a reversal of the latest
entry and a corrected one, so each transaction's amounts add up to what is
staged. Deliveries count as applied one at a time, with repeated keys purged
after each.

What a delivery changes depends on the transaction's own lines only. So any
number of deliveries is posted in one pass over the versions of each staged
row (see :mod:`tallyhouse.operators.stepwise`), which are written once and give
both the entries and the new staging. Entries are
committed together with the last delivery they come from. A run that stopped
before staging was written finds that out, and catches up without posting anything twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.entities import SALE
from tallyhouse.operators.stepwise import staged_after, staged_versions
from tallyhouse.operators.validate import accepted_lines, delivery_verdicts
from tallyhouse.plans.context import open_run
from tallyhouse.sources.landing import Landing
from tallyhouse.sources.tables import TableStore

LEDGER = "sales_ledger"
KEY, CELLS = SALE.key, SALE.cell_names
COLUMNS = [KEY, "entry", "kind", "delivery_id", *CELLS]
DONE = "last_delivery_id"


def opening_entries(facts: DataFrame) -> DataFrame:
    """The first entry of every fact."""
    no_delivery = F.lit(None).cast("bigint").alias("delivery_id")
    return facts.select(KEY, F.lit(1).alias("entry"), F.lit("sale").alias("kind"), no_delivery, *CELLS)


def new_entries(ledger: DataFrame, versions: DataFrame) -> DataFrame:
    """Entries that bring ``ledger`` to the last of the staged ``versions``, by way of each of them."""
    state = F.struct(*CELLS).alias("state")
    entered = ledger.select(KEY, F.lit(None).cast("bigint").alias("delivery_id"), "entry", state)
    by_key = Window.partitionBy(KEY)
    # A transaction's entries come first, and the last of them is a sale.
    in_order = by_key.orderBy(F.col("entry").asc_nulls_last(), "delivery_id")
    moves = (
        entered.unionByName(versions.select(KEY, "delivery_id", F.lit(None).cast("int").alias("entry"), state))
        .select(
            KEY, "delivery_id", "entry", "state",
            F.max("entry").over(in_order).alias("entries"),
            F.lag("state").over(in_order).alias("last"),
        )
        .where("entry is null and not (state <=> last)")
    )
    posted = moves.select(
        KEY, "delivery_id", "entries", F.inline(F.array_compact(F.array(_posting("reversal", F.col("last")), _posting("sale", F.col("state")))))
    )
    place = F.row_number().over(by_key.orderBy("delivery_id", "kind"))  # reversals come before sales
    return posted.withColumn("entry", (F.coalesce("entries", F.lit(0)) + place).cast("int")).select(*COLUMNS)


def _posting(kind: str, state: Column) -> Column:
    amount = 0 - state["amount"] if kind == "reversal" else state["amount"]
    values = [amount.alias(c) if c == "amount" else state[c].alias(c) for c in CELLS]
    return F.when(state.isNotNull(), F.struct(F.lit(kind).alias("kind"), *values))


def _versions(store: TableStore, lines: DataFrame, first: int) -> DataFrame:
    return store.replace("_ledger_versions", staged_versions(store.read(SALE.staging, SALE.staging_schema), lines, first, SALE))


def _pending(landing: Landing, done: int | None, last: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Deliveries after ``done`` and up to ``last``, and the lines of the accepted ones."""
    ids = F.lit(True)
    if done is not None:
        ids = ids & (F.col("delivery_id") > done)
    if last is not None:
        ids = ids & (F.col("delivery_id") <= last)
    deliveries, feed = landing.deliveries(SALE).where(ids), landing.feed(SALE).where(ids)
    return deliveries, accepted_lines(feed, deliveries, delivery_verdicts(deliveries, feed, SALE))


def post_deliveries(landing: Landing, store: TableStore) -> DataFrame:
    """Post all deliveries that the ledger does not know yet; return the ledger.

    Deliveries must land in the order of their ids.
    """
    if not store.has(LEDGER):
        store.replace(LEDGER, opening_entries(store.read(SALE.target, SALE.target_schema)))
    done = (store.meta(LEDGER) or {}).get(DONE)
    staged = (store.meta(SALE.staging) or {}).get(DONE)
    if done is not None and staged != done:  # a run stopped after its entries were written
        deliveries, lines = _pending(landing, staged, done)
        first = deliveries.agg(F.min("delivery_id")).first()[0]
        if first is not None:
            store.replace(SALE.staging, staged_after(_versions(store, lines, first), SALE), meta={DONE: done})
    deliveries, lines = _pending(landing, done)
    first, last = deliveries.agg(F.min("delivery_id"), F.max("delivery_id")).first()
    if last is not None:
        versions = _versions(store, lines, first)
        store.append(LEDGER, new_entries(store.read(LEDGER), versions), meta={DONE: last})
        store.replace(SALE.staging, staged_after(versions, SALE), meta={DONE: last})
    return store.read(LEDGER)


def sales_ledger(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ledger after posting every sales delivery to the facts in ``source_dir``."""
    landing, store = open_run(spark, source_dir, "sales-ledger")
    return post_deliveries(landing, store).select(*COLUMNS)
