"""The stored per-drone work summary, kept so that merges never rewrite old data.

The summary is rebuilt from mergeable state: per-drone sums (processed
events, work rows, battery sum and count), a table with one row per drone
that a merge re-adds, and the distinct (drone, work zone) pairs, which are
append-only parts de-duplicated when read. A merge writes its zone part to
a fresh folder, then commits the merged sums, the list of part folders and
the last part number together.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from swarmlens.functions.columns import efficiency_class, nan_to_null
from swarmlens.operators.enrich import is_priority_work
from swarmlens.plans.storage import VersionedTable, fresh_part_folder, read_parts, with_part
from swarmlens.schema import PROCESSED

SUM_COLUMNS = ("processed", "work_rows", "battery_sum", "battery_n")
ZONE_SCHEMA = T.StructType([T.StructField("drone_id", T.IntegerType()), T.StructField("zone_id", T.LongType())])


def drone_partials(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Mergeable per-drone state: totals and the distinct high-priority work zones.

    totals: drone_id, processed, work_rows, battery_sum, battery_n (sums merge by
    adding); zones: distinct (drone_id, zone_id) of work rows (merge by union).
    """
    work = is_priority_work()
    b = nan_to_null("battery")
    totals = events.groupBy("drone_id").agg(
        F.count_if(F.col("event_type") == PROCESSED).alias("processed"),
        F.count_if(work).alias("work_rows"),
        F.sum(F.when(work, b)).alias("battery_sum"),
        F.count(F.when(work, b)).alias("battery_n"),
    )
    zones = events.where(work & F.col("zone_id").isNotNull()).select("drone_id", "zone_id").distinct()
    return totals, zones


def summary_from_partials(totals: DataFrame, zones: DataFrame) -> DataFrame:
    """The drone summary from stored partial state."""
    zone_counts = zones.groupBy("drone_id").agg(F.count("*").alias("_zones"))
    joined = totals.join(zone_counts, totals["drone_id"].eqNullSafe(zone_counts["drone_id"]), "left").drop(
        zone_counts["drone_id"]
    )
    return joined.where(F.col("work_rows") > 0).select(
        "drone_id",
        efficiency_class("processed").alias("drone_efficiency"),
        F.col("processed").cast("long").alias("processed_zones"),
        F.try_divide(F.col("battery_sum"), F.col("battery_n")).alias("avg_battery_during_mission"),
        F.coalesce("_zones", F.lit(0)).cast("long").alias("unique_zones_handled"),
    )


class DroneSummaryStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.state = VersionedTable(spark, posixpath.join(self.root, "state"))

    def last_part(self) -> int:
        meta = self.state.read("meta")
        return -1 if meta is None else int(meta.first()["last_part"])

    def read_state(self, name: str) -> DataFrame | None:
        return self.state.read(name)

    def append(self, events: DataFrame, part: int | None = None, extra: dict[str, DataFrame] | None = None) -> int:
        """Merge the ten-column rows `events` as part `part` (default: the next) and commit."""
        last = self.last_part()
        part = last + 1 if part is None else part
        totals, zones = drone_partials(events)
        # A fresh folder per attempt; only folders named in a commit are read.
        folder = fresh_part_folder(self.root, "work_zones", part)
        zones.write.mode("errorifexists").parquet(folder)
        old = self.state.read("totals")
        if old is not None:
            totals = old.unionByName(totals).groupBy("drone_id").agg(*[F.sum(c).alias(c) for c in SUM_COLUMNS])
        meta = self.spark.range(1).select(F.lit(part).cast("long").alias("last_part"))
        parts = with_part(self.state.read("parts"), self.spark, folder, ZONE_SCHEMA)
        self.state.commit({"totals": totals, "meta": meta, "parts": parts, **(extra or {})})
        return part

    def zones(self) -> DataFrame:
        rows = read_parts(self.spark, self.state.read("parts"), ZONE_SCHEMA)
        return rows.select("drone_id", "zone_id").distinct()

    def summary(self) -> DataFrame | None:
        """The drone summary as of the last commit."""
        if self.last_part() < 0:
            return None
        return summary_from_partials(self.state.read("totals"), self.zones())
