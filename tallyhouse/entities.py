"""The three landed entities and the tables they feed.

Each entity names its feed, staging table and warehouse target, its key and
the cells a delivery may supply. A cell carries the Spark type it is stored
as and the rule a landed value must pass (see :mod:`tallyhouse.functions.cells`).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


@dataclass(frozen=True)
class Cell:
    """A non-key column of an entity.

    ``check`` is one of ``None`` (stored as landed), ``"too_long"`` (text
    limited to ``max_units`` UTF-16 code units), ``"not_number"``,
    ``"not_date"`` or ``"not_timestamp"``.
    """

    name: str
    dtype: DataType
    check: str | None = None
    max_units: int | None = None


@dataclass(frozen=True)
class Entity:
    name: str
    feed: str
    staging: str
    target: str
    key: str
    cells: tuple[Cell, ...]
    # Columns the warehouse target adds to the staging columns.
    target_extra: tuple[tuple[str, DataType], ...] = ()

    @property
    def columns(self) -> list[str]:
        return [self.key] + [c.name for c in self.cells]

    @property
    def cell_names(self) -> list[str]:
        return [c.name for c in self.cells]

    @property
    def staging_schema(self) -> StructType:
        return StructType(
            [StructField(self.key, LongType())]
            + [StructField(c.name, c.dtype) for c in self.cells]
        )

    @property
    def target_schema(self) -> StructType:
        return StructType(
            self.staging_schema.fields
            + [StructField(n, t) for n, t in self.target_extra]
        )

    @property
    def feed_schema(self) -> StructType:
        """Feed lines: ids are landed as integers, every other cell as text."""
        fields = [
            StructField("delivery_id", LongType()),
            StructField("line_no", LongType()),
            StructField(self.key, LongType()),
        ]
        for c in self.cells:
            landed = LongType() if isinstance(c.dtype, LongType) else StringType()
            fields.append(StructField(c.name, landed))
        return StructType(fields)


PRODUCT = Entity(
    name="product",
    feed="product_feed",
    staging="stage_product",
    target="dim_product",
    key="product_id",
    cells=(
        Cell("product_name", StringType(), "too_long", 100),
        Cell("category", StringType(), "too_long", 50),
        Cell("price", DoubleType(), "not_number"),
    ),
)

CUSTOMER = Entity(
    name="customer",
    feed="customer_feed",
    staging="stage_customer",
    target="dim_customer",
    key="customer_id",
    cells=(
        Cell("name", StringType(), "too_long", 100),
        Cell("region", StringType(), "too_long", 50),
        Cell("signup_date", DateType(), "not_date"),
    ),
    target_extra=(("valid_from", DateType()), ("valid_to", DateType())),
)

SALE = Entity(
    name="sale",
    feed="sale_feed",
    staging="stage_sale",
    target="fact_sale",
    key="transaction_id",
    cells=(
        Cell("product_id", LongType()),
        Cell("customer_id", LongType()),
        Cell("amount", DoubleType(), "not_number"),
        Cell("timestamp", TimestampNTZType(), "not_timestamp"),
    ),
)

ENTITIES: tuple[Entity, ...] = (PRODUCT, CUSTOMER, SALE)


def entity(name: str) -> Entity:
    for e in ENTITIES:
        if name in (e.name, e.feed, e.staging, e.target):
            return e
    raise KeyError(f"unknown entity or table: {name}")
