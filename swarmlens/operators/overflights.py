"""Flights over no-fly areas, from the straight legs between a drone's work stops."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swarmlens.functions.geometry import bounding_box, polygon_edges, share_inside
from swarmlens.operators.geofence import usable_fences
from swarmlens.operators.missions import work_stops

#: Length in field units that a leg must fly inside an area to count.
LEAST_INSIDE = 0.001

#: Most strips into which the field is cut to bring legs and areas together.
MAX_STRIPS = 1024


def no_fly_overflights(events: DataFrame, fences: DataFrame) -> DataFrame:
    """Per run, drone and no-fly area: legs that cross the area, and their length inside it.

    Legs and areas meet by strips across the field, as many as there are areas, so that no leg
    is tested against areas far away. Legs with an end that is not finite count for nothing.
    """
    x_lo, x_hi, y_lo, y_hi = bounding_box(F.col("vertices"))
    areas = usable_fences(fences.where(F.col("kind") == "no_fly")).select(
        "fence_id", polygon_edges(F.col("vertices")).alias("edges"), x_lo.alias("x_lo"), x_hi.alias("x_hi"), y_lo.alias("y_lo"), y_hi.alias("y_hi")
    )
    n, low, high = areas.agg(F.count("*"), F.min("x_lo"), F.max("x_hi")).first()
    low, high = (low, high) if n else (0.0, 1.0)
    width = (high - low) / min(n or 1, MAX_STRIPS) or 1.0
    strip = lambda x: F.floor((F.greatest(F.least(x, F.lit(high)), F.lit(low)) - low) / width)
    ends = ("from_x", "from_y", "x", "y")
    finite = [F.col(c).isNotNull() & (F.abs(c) < float("inf")) for c in ends]
    left, right = F.least("from_x", "x"), F.greatest("from_x", "x")
    legs = work_stops(events).where(finite[0] & finite[1] & finite[2] & finite[3] & (right > low) & (left < high))
    legs = legs.select("run_id", "drone_id", *ends, strip(left).alias("leg_first"), F.explode(F.sequence(strip(left), strip(right))).alias("strip"))
    areas = areas.select("*", strip(F.col("x_lo")).alias("area_first"), F.explode(F.sequence(strip(F.col("x_lo")), strip(F.col("x_hi")))).alias("strip"))
    # A leg and an area that share several strips meet in the first of them.
    meet = F.col("strip") == F.greatest("leg_first", "area_first")

    def overlap(a: str, b: str, lo: str, hi: str) -> Column:
        return (F.greatest(a, b) > F.col(lo)) & (F.least(a, b) < F.col(hi))

    near = legs.join(areas, "strip").where(meet & overlap("from_x", "x", "x_lo", "x_hi") & overlap("from_y", "y", "y_lo", "y_hi"))
    length = F.hypot(F.col("x") - F.col("from_x"), F.col("y") - F.col("from_y"))
    inside = near.select("run_id", "drone_id", "fence_id", (length * share_inside(*[F.col(c) for c in ends], F.col("edges"))).alias("inside"))
    return inside.where(F.col("inside") > LEAST_INSIDE).groupBy("run_id", "drone_id", "fence_id").agg(F.count("*").alias("crossings"), F.sum("inside").alias("distance_inside"))
