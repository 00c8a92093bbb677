"""Approximate figures for very large event tables, from mergeable sketches.

Distinct counts use HyperLogLog++ (`approx_count_distinct`), quantiles the
Greenwald-Khanna summary behind `percentile_approx`, and heavy hitters the
frequent-items sketch behind `approx_top_k`. Each combines partial sketches
map-side, so memory per group is bounded by the sketch size, not the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swarmlens.operators.drones import drone_battery_tiers, valid_readings
from swarmlens.operators.zones import zone_processing_times
from swarmlens.schema import PROCESSED

# Relative standard deviation of the distinct-count sketches.
DISTINCT_RSD = 0.01
# percentile_approx accuracy: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# Items tracked by the heavy-hitter sketch.
TOP_K_TRACKED = 10_000


def approx_event_kpis(events: DataFrame) -> DataFrame:
    """Exact row count with estimated distinct drones and zones."""
    return events.agg(
        F.count("*").alias("total_events"),
        F.approx_count_distinct("drone_id", DISTINCT_RSD).alias("approx_drones"),
        F.approx_count_distinct("zone_id", DISTINCT_RSD).alias("approx_zones"),
    )


def _approx_quartiles(v):
    qs = F.percentile_approx(v, [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    return [qs[0].alias("q1"), qs[1].alias("median"), qs[2].alias("q3")]


def approx_battery_box_by_tier(events: DataFrame) -> DataFrame:
    """Per battery tier: exact n, min and max, approximate quartiles of drone mean batteries."""
    v = F.col("avg_battery")
    return drone_battery_tiers(events).groupBy("battery_tier").agg(
        F.count(v).alias("n"), F.min(v).alias("min"), *_approx_quartiles(v), F.max(v).alias("max")
    )


def approx_zone_duration_quantiles(events: DataFrame) -> DataFrame:
    """Exact number of claim-to-completion pairs and approximate p50, p90 and p99 durations."""
    d = F.col("processing_duration_sec")
    qs = F.percentile_approx(d, [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return zone_processing_times(events).agg(
        F.count("*").alias("pairs"), qs[0].alias("p50"), qs[1].alias("p90"), qs[2].alias("p99")
    )


def approx_drone_battery_median(events: DataFrame) -> DataFrame:
    """Per drone: exact number of valid readings and an approximate median battery."""
    return valid_readings(events).groupBy("drone_id").agg(
        F.count("*").alias("readings"),
        F.percentile_approx("battery", 0.5, QUANTILE_ACCURACY).alias("approx_median"),
    )


def approx_top_drones(events: DataFrame, k: int = 10) -> DataFrame:
    """Estimated `k` drones with most processed-zone events, from a frequent-items sketch."""
    counted = events.where((F.col("event_type") == PROCESSED) & F.col("drone_id").isNotNull())
    top = counted.agg(F.expr(f"approx_top_k(drone_id, {int(k)}, {TOP_K_TRACKED})").alias("_top"))
    return top.select(F.explode("_top").alias("_t")).select(
        F.col("_t.item").cast("int").alias("drone_id"), F.col("_t.count").cast("long").alias("est_count")
    )
