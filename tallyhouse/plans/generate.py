"""The rows of a generated batch: 100 products, 200 customers and 10,000 sales.

:func:`tallyhouse.plans.files.land_batch` lands them as deliveries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import generate as gen

BATCH_SIZES = {"product": 100, "customer": 200, "sale": 10_000}
AS_OF = "2026-01-05 00:00:00"


def batch_rows(
    spark: SparkSession, starts: dict[str, int], seed: int, as_of: str = AS_OF, sold: tuple[str, str] | None = None
) -> dict[str, DataFrame]:
    """The rows of one batch per entity, with ids from ``starts`` on.

    ``sold`` gives the time range of the sales, if not the five years before ``as_of``.
    """
    n = BATCH_SIZES
    p0, c0, s0 = starts["product"], starts["customer"], starts["sale"]
    since, until = sold or (None, as_of)
    return {
        "product": gen.products(spark, p0, n["product"], seed),
        "customer": gen.customers(spark, c0, n["customer"], seed, as_of),
        "sale": gen.sales(
            spark, s0, n["sale"], (p0, p0 + n["product"] - 1), (c0, c0 + n["customer"] - 1), seed, until, since
        ),
    }
