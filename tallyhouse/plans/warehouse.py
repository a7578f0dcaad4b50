"""Warehouse loads: purge staging, then merge dimensions and append facts.

Each chain first deletes every staging row whose key occurs more than once
(all copies) and writes the purged staging back, then loads its target:

* products: Type 1 merge into ``dim_product``;
* customers: Type 1 merge into ``dim_customer``, stamping ``valid_from`` with
  the load date on inserted keys only;
* sales: append staged transactions the fact table lacks (first write wins).

Dimensions are replaced atomically next to the version being read; facts
are appended as one atomic segment holding only ids still missing, so a
rerun after a stop completes the load without duplicates, and a replay on
the job's own output changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.entities import CUSTOMER, ENTITIES, SALE, Entity
from tallyhouse.operators.keys import purge_repeated_keys, repeated_keys
from tallyhouse.operators.merge import merge_dimension, new_facts
from tallyhouse.plans.chains import run_chains
from tallyhouse.sources.tables import TableStore


def purge_staging(store: TableStore, ent: Entity) -> DataFrame:
    """Delete repeated staging keys, write the staging back, return it."""
    staging = store.read(ent.staging, ent.staging_schema)
    meta = store.meta(ent.staging)
    # Written first, these keys have a known size: if they are few, Spark sends them to the staged rows instead of shuffling those.
    repeated = store.replace(f"repeated_{ent.staging}", repeated_keys(staging, ent.key))
    return store.replace(ent.staging, purge_repeated_keys(staging, ent.key, repeated), meta=meta)


def load_dimension(store: TableStore, ent: Entity, load_date: str | None = None) -> DataFrame:
    """Purge staging, then Type 1 merge it into the entity's dimension."""
    purged = purge_staging(store, ent).where(F.col(ent.key).isNotNull())
    dim = store.read(ent.target, ent.target_schema)
    return store.replace(ent.target, merge_dimension(dim, purged, ent, load_date))


def load_facts(store: TableStore, ent: Entity = SALE) -> DataFrame:
    """Purge staging, then append staged transactions not yet in the facts."""
    purged = purge_staging(store, ent).where(F.col(ent.key).isNotNull())
    facts = store.read(ent.target, ent.target_schema)
    return store.append(ent.target, new_facts(purged, facts, ent))


def load_warehouse(store: TableStore, load_date: str, entities=ENTITIES) -> None:
    """Run the chains independently, side by side; raise after all ran if any failed."""

    def chain(ent: Entity) -> None:
        if ent is SALE:
            load_facts(store, ent)
        else:
            load_dimension(store, ent, load_date if ent is CUSTOMER else None)

    run_chains(store.spark, "warehouse load", chain, entities)


def table_sizes(store: TableStore, entities=ENTITIES) -> DataFrame:
    """table_name, row_count for the staging tables and targets of ``entities``."""
    parts = []
    for ent in entities:
        for name, schema in ((ent.staging, ent.staging_schema), (ent.target, ent.target_schema)):
            parts.append(
                store.read(name, schema).agg(
                    F.lit(name).alias("table_name"), F.count(F.lit(1)).cast("bigint").alias("row_count")
                )
            )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
