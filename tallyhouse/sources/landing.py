"""The landing area: the delivery log and the three feeds of landed lines.

``delivery_log`` has one row per delivered file: ``delivery_id`` (ascending
is arrival order), ``batch_id``, ``entity``, ``file_name``, ``header`` (the
file's header row, in file order) and ``arrived_at``. Each feed has one row
per data line, ``(delivery_id, line_no)`` identifying it, with ids as
integers and every other cell as the landed text.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.entities import Entity

LOG = "delivery_log"


@dataclass(frozen=True)
class Landing:
    """Landed tables stored as ``<folder>/<table>.parquet``.

    ``paths`` names other Parquet paths for some tables. ``arrived_before``
    leaves out deliveries that arrived at or after a time, ``last_id`` those
    with a higher id, and ``without`` the ones it names.
    """

    spark: SparkSession
    folder: str
    paths: dict[str, list[str]] = field(default_factory=dict)
    arrived_before: str | None = None
    last_id: int | None = None
    without: tuple[int, ...] = ()

    def given(self, name: str) -> str:
        return f"{self.folder.rstrip('/')}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(*self.paths.get(name, [self.given(name)]))

    def log(self) -> DataFrame:
        return self.table(LOG)

    def deliveries(self, ent: Entity) -> DataFrame:
        """The entity's deliveries: delivery_id, header, arrived_at, file_name."""
        found = self.log().where(F.col("entity") == ent.name)
        if self.arrived_before is not None:
            found = found.where(F.col("arrived_at") < F.lit(self.arrived_before).cast("timestamp_ntz"))
        if self.last_id is not None:
            found = found.where(F.col("delivery_id") <= self.last_id)
        if self.without:
            found = found.where(~F.col("delivery_id").isin(*self.without))
        return found.select("delivery_id", "header", "arrived_at", "file_name")

    def feed(self, ent: Entity) -> DataFrame:
        return self.table(ent.feed).select(*ent.feed_schema.fieldNames())
