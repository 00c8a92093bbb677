"""Forecast of the battery that a drone has left when it completes the zone it claimed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swarmlens.operators.enrich import complete_rows
from swarmlens.plans.storage import checkpointed
from swarmlens.schema import CLAIMED, PROCESSED


def claim_battery_forecast(events: DataFrame) -> DataFrame:
    """Per claimed zone: its first claim, the battery forecast for its completion, and the actual one.

    The forecast is the claim's battery less what other zones of the same mode used on average.
    A claim reading outside 0 to 100 percent tells nothing: there, and for a mode without other
    finished zones, it is the average battery at completion. A zone's own figures are taken out
    of each average, so that a forecast never sees the result it is compared with.
    """
    rows = complete_rows(events).where(F.col("zone_id") >= 0)
    claim = F.struct("timestamp", "drone_id", "battery", "mode")
    first = rows.where(F.col("event_type") == CLAIMED).groupBy("zone_id").agg(F.min(claim).alias("claim"))
    # Only a zone's claim time is needed to find its completion; each time of completion is kept once.
    done = rows.where(F.col("event_type") == PROCESSED).groupBy("zone_id", "timestamp").agg(F.min("battery").alias("battery"))
    after = done.join(first, "zone_id").where(F.col("timestamp") > F.col("claim.timestamp"))
    actual = after.groupBy("zone_id").agg(F.min(F.struct("timestamp", "battery")).alias("end")).select("zone_id", F.col("end.battery").alias("actual_battery"))
    zones = first.join(actual, "zone_id", "left").select(
        "zone_id",
        F.col("claim.drone_id").alias("drone_id"),
        F.col("claim.timestamp").alias("claimed_at"),
        F.col("claim.battery").alias("claim_battery"),
        F.when(F.col("claim.battery").between(0, 100), F.col("claim.mode")).alias("mode"),
        "actual_battery",
    )
    used = F.col("claim_battery") - F.col("actual_battery")
    modes = checkpointed(zones.groupBy("mode").agg(F.count("actual_battery").alias("n"), F.sum(used).alias("used"), F.sum("actual_battery").alias("left")))
    n_all, left_all = (modes.select(F.sum(c)).scalar() for c in ("n", "left"))
    own = F.col("actual_battery").isNotNull().cast("int")
    own_left = F.coalesce("actual_battery", F.lit(0.0))
    by_mode = F.col("claim_battery") - F.try_divide(F.col("used") - F.coalesce(used, F.lit(0.0)), F.col("n") - own)
    forecast = F.coalesce(by_mode, F.try_divide(left_all - own_left, n_all - own))
    known = modes.where("mode is not null").select("mode", "n", "used")
    return zones.join(known, "mode", "left").select("zone_id", "drone_id", "claimed_at", "claim_battery", forecast.alias("forecast_battery"), "actual_battery")
