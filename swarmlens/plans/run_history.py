"""Reports of every day's batch run, as they stood after that day.

The run of a day covers all files landed up to it. Instead of running the batch again
for each day, every file is parsed once: figures per drone and day are added up over the days,
and a drone without new rows keeps its figures.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from swarmlens.functions.columns import efficiency_class, nan_to_null
from swarmlens.operators.drones import leaderboard_order
from swarmlens.operators.enrich import is_priority_work
from swarmlens.plans.storage import VersionedTable, checkpointed
from swarmlens.schema import PROCESSED
from swarmlens.sources.landed import parse_landed

_SUMS = ("processed", "work_rows", "battery_sum", "battery_n", "new_zones")


def _daily_figures(rows: DataFrame) -> DataFrame:
    """What each drone (null included) adds on each day: run_date, drone_id and the columns _SUMS."""
    work, battery = is_priority_work(), nan_to_null("battery")
    by_zone = rows.groupBy("run_date", "drone_id", F.when(work, F.col("zone_id")).alias("zone")).agg(
        F.count_if(F.col("event_type") == PROCESSED).alias("processed"),
        F.count_if(work).alias("work_rows"),
        F.sum(F.when(work, battery)).alias("battery_sum"),
        F.count(F.when(work, battery)).alias("battery_n"),
    )
    # A zone is new to a drone on the first day only.
    first = F.min("run_date").over(Window.partitionBy("drone_id", "zone"))
    is_new = F.col("zone").isNotNull() & (first == F.col("run_date"))
    return by_zone.withColumn("new_zones", is_new.cast("long")).groupBy("run_date", "drone_id").agg(*[F.sum(c).alias(c) for c in _SUMS])


def batch_run_history(files: DataFrame, k: int = 10) -> DataFrame:
    """For each date on which a file landed: row counts and the top `k` drones of all files landed up to it.

    Columns: run_date, place, event_rows, enriched_rows and the leaderboard's. A day without a
    leaderboard has one row with null places. Enriching keeps every row, so both counts agree.
    """
    dated = files.select("path", F.to_date("modification_time").alias("run_date"))
    rows = parse_landed(files).join(dated, "path")
    daily = checkpointed(_daily_figures(rows))
    so_far = Window.partitionBy("drone_id").orderBy("run_date")
    totals = daily.select("run_date", "drone_id", *[F.sum(c).over(so_far).alias(c) for c in _SUMS], F.lead("run_date").over(so_far).alias("until"))
    # One entry per day on which files landed.
    days = [r[0] for r in dated.select("run_date").distinct().orderBy("run_date").collect()]
    standing = F.filter(F.array(*map(F.lit, days)), lambda d: (d >= F.col("run_date")) & (F.col("until").isNull() | (d < F.col("until")))) if days else F.array().cast("array<date>")
    summaries = totals.where("work_rows > 0").select(
        F.explode(standing).alias("run_date"),
        "drone_id",
        efficiency_class("processed").alias("drone_efficiency"),
        F.col("processed").alias("processed_zones"),
        F.try_divide("battery_sum", "battery_n").alias("avg_battery_during_mission"),
        F.col("new_zones").alias("unique_zones_handled"),
    )
    place = F.row_number().over(Window.partitionBy("run_date").orderBy(*leaderboard_order()))
    top = summaries.withColumn("place", place).where(F.col("place") <= k)
    new_rows = rows.groupBy("run_date").agg(F.count("*").alias("n"))
    # One row per day.
    event_rows = F.coalesce(F.sum("n").over(Window.orderBy("run_date")), F.lit(0)).cast("long").alias("event_rows")
    counts = dated.select("run_date").distinct().join(new_rows, "run_date", "left").select("run_date", event_rows)
    return counts.join(top, "run_date", "left").select(
        "run_date", "place", "event_rows", F.col("event_rows").alias("enriched_rows"), "drone_id", "drone_efficiency", "processed_zones", "avg_battery_during_mission", "unique_zones_handled"
    )


def store_run_history(spark: SparkSession, files: DataFrame, root: str) -> DataFrame:
    """Store the reports of all runs, replacing the history, and read it back."""
    table = VersionedTable(spark, posixpath.join(root, "run_history"))
    table.commit({"data": batch_run_history(files)})
    return table.read()
