"""Staging loads: apply landed deliveries to the staging tables.

Deliveries apply in ``delivery_id`` order and their lines in ``line_no``
order; the last line per key wins, only the columns a delivery's header
lists change, and an invalid delivery is rejected whole (see
:mod:`tallyhouse.operators.validate`). Re-sent deliveries apply again.

A load is incremental: the staging table's commit names a list of the
deliveries whose lines were applied so far, and the next run applies all
others at once. A delivery in the log without lines is looked at again in each
run, as its lines may land later. When a delivery arrives after one with a
higher id, the later ones' lines for its keys are applied again after its own,
so newer values stay. A stopped run commits nothing, so a rerun resumes from
the recorded point and the result equals one uninterrupted run. Applying the pending deliveries
together gives the same table as applying them one by one, because "the last
line listing a column" does not depend on how the lines are grouped.

Verdicts for every delivery a run sees are appended to
``delivery_verdicts_<entity>`` and the lines of rejected deliveries to
``quarantine_<feed>``.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.entities import ENTITIES, Entity, entity
from tallyhouse.operators.upsert import apply_lines
from tallyhouse.operators.validate import accepted_lines, delivery_verdicts, rejected_lines
from tallyhouse.plans.chains import run_chains
from tallyhouse.session import shared_folder
from tallyhouse.sources.landing import Landing
from tallyhouse.sources.tables import TableStore

log = logging.getLogger(__name__)

VERDICT_COLUMNS = ["delivery_id", "header", "arrived_at", "lines", "unknown_columns", "bad_lines", "accepted"]


def verdict_table(ent: Entity) -> str:
    return f"delivery_verdicts_{ent.name}"


def quarantine_table(ent: Entity) -> str:
    return f"quarantine_{ent.feed}"


def applied_table(ent: Entity) -> str:
    return f"applied_{ent.feed}"


@dataclass(frozen=True)
class StagingLoad:
    entity: str
    applied: int
    rejected: int
    last_delivery_id: int | None


def applied_deliveries(store: TableStore, ent: Entity) -> DataFrame | None:
    """Ids of the deliveries that the staging table holds, or None before the first load."""
    meta = store.meta(ent.staging) or {}
    if "applied" in meta:
        return store.spark.read.parquet(meta["applied"])
    if "last_delivery_id" in meta:  # left by a stream or a delivery-by-delivery schedule, which keep id order
        ids = store.read(verdict_table(ent)).select("delivery_id").where(F.col("delivery_id") <= F.lit(meta["last_delivery_id"]))
        unread = store.spark.createDataFrame([(i,) for i in meta.get("unread", [])], "delivery_id bigint")
        return ids.join(unread, "delivery_id", "left_anti")
    return None


def unread_deliveries(store: TableStore, ent: Entity) -> list[int]:
    """Ids up to the last applied delivery that were seen in the log, but without any lines."""
    meta = store.meta(ent.staging) or {}
    if "applied" not in meta:
        return meta.get("unread", [])
    seen = store.read(verdict_table(ent)).select("delivery_id").where(F.col("delivery_id") <= F.lit(meta["last_delivery_id"]))
    return [r[0] for r in seen.join(applied_deliveries(store, ent), "delivery_id", "left_anti").collect()]


def pending_deliveries(
    landing: Landing, store: TableStore, applied: DataFrame | None, ent: Entity, max_deliveries: int | None = None
) -> DataFrame:
    """Deliveries not applied to staging yet, or the first ``max_deliveries`` of them.

    Those seen by an earlier run that still have no lines are left out.
    """
    deliveries = landing.deliveries(ent)
    if store.has(verdict_table(ent)):
        waiting = store.read(verdict_table(ent)).join(landing.feed(ent).select("delivery_id").distinct(), "delivery_id", "left_anti")
        deliveries = deliveries.join(waiting.select("delivery_id"), "delivery_id", "left_anti")
    if applied is not None:
        deliveries = deliveries.join(applied, "delivery_id", "left_anti")
    if max_deliveries is not None:
        cut = (
            deliveries.select("delivery_id")
            .orderBy("delivery_id")
            .limit(max_deliveries)
            .agg(F.max("delivery_id"))
            .first()[0]
        )
        deliveries = deliveries.where(F.col("delivery_id") <= F.lit(cut)) if cut is not None else deliveries.limit(0)
    return deliveries


def renew_verdicts(store: TableStore, ent: Entity, verdicts: DataFrame) -> DataFrame:
    """Record verdicts in place of earlier ones on the same deliveries; return all recorded."""
    name = verdict_table(ent)
    if store.has(name):
        others = store.read(name).join(verdicts.select("delivery_id"), "delivery_id", "left_anti")
        verdicts = others.select(*VERDICT_COLUMNS).unionByName(verdicts)
    return store.replace(name, verdicts)


def lines_to_apply(feed: DataFrame, recorded: DataFrame, ids: DataFrame, applied: DataFrame, ent: Entity) -> DataFrame:
    """Accepted lines of the deliveries ``ids``, and those of applied later ones for the same keys."""
    lines = accepted_lines(feed, ids, recorded.join(ids, "delivery_id", "left_semi"))
    later = accepted_lines(feed, applied, recorded.join(applied, "delivery_id", "left_semi"))
    return lines.unionByName(later.join(lines.select(ent.key), ent.key, "left_semi").select(lines.columns))


def record_verdicts(store: TableStore, ent: Entity, verdicts: DataFrame) -> DataFrame:
    """Append verdicts of deliveries not yet recorded; return all recorded."""
    name = verdict_table(ent)
    if store.has(name):
        verdicts = verdicts.join(store.read(name).select("delivery_id"), "delivery_id", "left_anti")
    return store.append(name, verdicts.select(*VERDICT_COLUMNS))


def load_staging(
    landing: Landing, store: TableStore, ent: Entity, max_deliveries: int | None = None, by_id: bool = True
) -> StagingLoad:
    """Apply pending deliveries of ``ent`` to its staging table.

    Validates every pending delivery before writing, records the verdicts,
    quarantines the lines of rejected deliveries, then replaces the staging
    table in one commit that also records which deliveries are applied.
    ``max_deliveries`` bounds the deliveries one run applies. Without
    ``by_id``, deliveries that come late are applied over those of earlier
    runs, whatever their ids, and no delivery is applied again.
    """
    applied = applied_deliveries(store, ent)
    done = (store.meta(ent.staging) or {}).get("last_delivery_id")
    shared_folder(landing.spark)
    # Finding these few rows reads the feed's ids, so it is done once.
    deliveries = pending_deliveries(landing, store, applied, ent, max_deliveries).checkpoint()
    first, last = deliveries.agg(F.min("delivery_id"), F.max("delivery_id")).first()
    if last is None:
        return StagingLoad(ent.name, 0, 0, done)
    feed = landing.feed(ent)
    # A pending delivery that already has a verdict has got lines since, or a run stopped before applying it.
    again = store.has(verdict_table(ent)) and not deliveries.join(store.read(verdict_table(ent)), "delivery_id", "left_semi").isEmpty()
    # Only these lines are checked, however many are landed before or after them.
    pending = feed.where(F.col("delivery_id").between(first, last))
    # Verdicts are one row per delivery: persist them once, then use them
    # for the report, the quarantine and the load.
    verdicts = delivery_verdicts(deliveries, pending, ent).select(*VERDICT_COLUMNS)
    recorded = (renew_verdicts if again else record_verdicts)(store, ent, verdicts)
    verdicts = recorded.join(deliveries.select("delivery_id"), "delivery_id", "left_semi")
    ids = verdicts.where("lines > 0").select("delivery_id")
    summary = verdicts.agg(
        F.count_if("accepted").alias("applied"),
        F.count_if(~F.col("accepted")).alias("rejected"),
    ).first()
    if summary["rejected"]:
        log.warning("%s: %d deliveries rejected", ent.name, summary["rejected"])
        quarantined = rejected_lines(pending, verdicts)
        if store.has(quarantine_table(ent)):
            # A rerun after a stop does not quarantine the same delivery twice.
            seen = store.read(quarantine_table(ent)).select("delivery_id").distinct()
            quarantined = quarantined.join(seen, "delivery_id", "left_anti")
        store.append(quarantine_table(ent), quarantined)
    if by_id and applied is not None and first < done:
        lines = lines_to_apply(feed.where(F.col("delivery_id") >= F.lit(first)), recorded, ids, applied, ent)
    else:
        lines = accepted_lines(pending, deliveries, verdicts)
    staging = store.read(ent.staging, ent.staging_schema)
    last = max(last, done or last)
    store.replace(applied_table(ent), ids if applied is None else ids.unionByName(applied.select("delivery_id")))
    store.replace(
        ent.staging,
        apply_lines(staging, lines, ent),
        meta={"last_delivery_id": last, "applied": store.paths(applied_table(ent))[0]},
    )
    return StagingLoad(ent.name, int(summary["applied"]), int(summary["rejected"]), last)


def load_all_staging(landing: Landing, store: TableStore, entities=ENTITIES, by_id: bool = True) -> list[StagingLoad]:
    """Load every entity independently, side by side; raise after all ran if any failed."""
    return run_chains(landing.spark, "staging load", lambda ent: load_staging(landing, store, ent, by_id=by_id), entities)


def staging_report(store: TableStore, results: list[StagingLoad]) -> DataFrame:
    """entity, staging_rows, applied, rejected: one row per loaded entity.

    ``applied`` and ``rejected`` count every delivery recorded so far.
    """
    none = F.lit(0).cast("bigint")
    parts = []
    for ent in map(entity, [r.entity for r in results]):
        name = F.lit(ent.name).alias("entity")
        staged = store.read(ent.staging, ent.staging_schema)
        parts.append(staged.agg(name, F.count(F.lit(1)).alias("staging_rows"), none.alias("applied"), none.alias("rejected")))
        if store.has(verdict_table(ent)):
            parts.append(
                store.read(verdict_table(ent)).agg(
                    name,
                    none.alias("staging_rows"),
                    F.count_if("accepted").alias("applied"),
                    F.count_if(~F.col("accepted")).alias("rejected"),
                )
            )
    counts = reduce(DataFrame.unionByName, parts).groupBy("entity")
    return counts.agg(*[F.sum(c).alias(c) for c in ("staging_rows", "applied", "rejected")])
