"""Repeatable generation of product, customer and sales batches.

Every value is drawn from a hash of ``(seed, column, id)`` over
``spark.range``, so a batch is the same at any partition count and on any
cluster, and no Python runs per row. Columns are drawn independently (an
amount ignores the product's price; a sale may precede its customer's
signup), and each sale refers only to products and customers of its own
batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Our own vocabulary for generated text (any one-word values would do).
PRODUCT_WORDS = [
    "anchor", "basket", "candle", "drawer", "easel", "funnel", "goblet", "hammock",
    "ink", "jar", "kettle", "ladle", "mirror", "napkin", "oven", "pillow",
    "quilt", "ribbon", "saucer", "teapot", "umbrella", "vase", "whistle", "yarn",
]
CATEGORY_WORDS = [
    "kitchen", "garden", "office", "toys", "bath", "outdoor", "crafts", "lighting",
    "storage", "textiles", "tools", "decor",
]
FIRST_NAMES = [
    "Ada", "Bo", "Cyra", "Dev", "Elin", "Femi", "Gus", "Hana", "Ivo", "Jun",
    "Kai", "Lena", "Milo", "Nia", "Oren", "Pia", "Quinn", "Rosa", "Sami", "Tove",
]
LAST_NAMES = [
    "Abara", "Brandt", "Castillo", "Dune", "Eriksen", "Farah", "Gallo", "Holt",
    "Ito", "Jovanovic", "Kaur", "Lindqvist", "Moreau", "Novak", "Okafor", "Park",
]
# The fifty U.S. states, used as customer regions.
REGIONS = [
    "Alabama", "Alaska", "Arizona", "Arkansas", "California", "Colorado", "Connecticut",
    "Delaware", "Florida", "Georgia", "Hawaii", "Idaho", "Illinois", "Indiana", "Iowa",
    "Kansas", "Kentucky", "Louisiana", "Maine", "Maryland", "Massachusetts", "Michigan",
    "Minnesota", "Mississippi", "Missouri", "Montana", "Nebraska", "Nevada",
    "New Hampshire", "New Jersey", "New Mexico", "New York", "North Carolina",
    "North Dakota", "Ohio", "Oklahoma", "Oregon", "Pennsylvania", "Rhode Island",
    "South Carolina", "South Dakota", "Tennessee", "Texas", "Utah", "Vermont",
    "Virginia", "Washington", "West Virginia", "Wisconsin", "Wyoming",
]


def draw(seed: int, column: str) -> Column:
    """A non-negative 60-bit hash of (seed, column, id), stable everywhere."""
    text = F.concat_ws(":", F.lit(str(seed)), F.lit(column), F.col("id").cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("bigint")


def uniform_int(seed: int, column: str, lo: int, hi: int) -> Column:
    """An integer uniform in [lo, hi], both ends included."""
    return (F.lit(lo) + F.pmod(draw(seed, column), F.lit(hi - lo + 1))).cast("bigint")


def pick(seed: int, column: str, words: list[str]) -> Column:
    return F.element_at(F.array(*[F.lit(w) for w in words]), uniform_int(seed, column, 1, len(words)).cast("int"))


def money(seed: int, column: str, lo: float, hi: float) -> Column:
    """A uniform amount in [lo, hi], in whole cents."""
    return (uniform_int(seed, column, round(lo * 100), round(hi * 100)) / 100).cast("double")


def _span(as_of: str) -> tuple[Column, Column]:
    """Start of the five years before ``as_of``, and the span in seconds."""
    end = F.lit(as_of).cast("timestamp_ntz")
    start = end - F.make_ym_interval(F.lit(5))  # 29 February goes back to the 28th
    return start, F.timestamp_diff("SECOND", start, end)


def products(spark: SparkSession, start_id: int, n: int = 100, seed: int = 0) -> DataFrame:
    """``n`` products with consecutive ids from ``start_id``; price in [5, 100]."""
    return spark.range(start_id, start_id + n).select(
        F.col("id").alias("product_id"),
        pick(seed, "product_name", PRODUCT_WORDS).alias("product_name"),
        pick(seed, "category", CATEGORY_WORDS).alias("category"),
        money(seed, "price", 5, 100).alias("price"),
    )


def customers(spark: SparkSession, start_id: int, n: int = 200, seed: int = 0, as_of: str = "2026-01-05 00:00:00") -> DataFrame:
    """``n`` customers; signup uniform over the five years before ``as_of``."""
    start, _ = _span(as_of)
    days = F.datediff(F.lit(as_of).cast("timestamp_ntz").cast("date"), start.cast("date"))
    offset = F.pmod(draw(seed, "signup_date"), days.cast("bigint")).cast("int")
    return spark.range(start_id, start_id + n).select(
        F.col("id").alias("customer_id"),
        F.concat_ws(" ", pick(seed, "first_name", FIRST_NAMES), pick(seed, "last_name", LAST_NAMES)).alias("name"),
        pick(seed, "region", REGIONS).alias("region"),
        F.date_add(start.cast("date"), offset).alias("signup_date"),
    )


def sales(
    spark: SparkSession,
    start_id: int,
    n: int,
    product_ids: tuple[int, int],
    customer_ids: tuple[int, int],
    seed: int = 0,
    as_of: str = "2026-01-05 00:00:00",
    since: str | None = None,
) -> DataFrame:
    """``n`` sales over the given id ranges; amount in [10, 500].

    Times are whole seconds from ``since`` (five years earlier, if not given)
    until ``as_of``.
    """
    start, seconds = _span(as_of)
    if since is not None:
        start = F.lit(since).cast("timestamp_ntz")
        seconds = F.timestamp_diff("SECOND", start, F.lit(as_of).cast("timestamp_ntz"))
    offset = F.pmod(draw(seed, "timestamp"), seconds)
    return spark.range(start_id, start_id + n).select(
        F.col("id").alias("transaction_id"),
        uniform_int(seed, "product_id", *product_ids).alias("product_id"),
        uniform_int(seed, "customer_id", *customer_ids).alias("customer_id"),
        money(seed, "amount", 10, 500).alias("amount"),
        F.timestamp_add("SECOND", offset, start).alias("timestamp"),
    )
