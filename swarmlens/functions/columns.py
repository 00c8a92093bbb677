"""Scalar column expressions.

Each function maps Columns to a Column, so every rule compiles into Spark's
generated code; thresholds are keyword arguments with the fleet's defaults.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from swarmlens.schema import DOUBLE_COLUMNS, EVENT_COLUMNS, PRIORITY_CENTER


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def nan_to_null(col: Column | str) -> Column:
    """The value, with NaN replaced by NULL (Spark orders NaN above every number)."""
    c = _c(col)
    return F.when(~F.isnan(c), c)


def is_present(col: Column | str, double: bool = False) -> Column:
    """True when the value is neither NULL nor, for doubles, NaN."""
    c = _c(col)
    if double:
        return c.isNotNull() & ~F.isnan(c)
    return c.isNotNull()


def all_present(columns: Iterable[str] = EVENT_COLUMNS, doubles: Iterable[str] = DOUBLE_COLUMNS) -> Column:
    """True when no listed column is NULL and no double column is NaN."""
    doubles = set(doubles)
    cond = F.lit(True)
    for name in columns:
        cond = cond & is_present(name, name in doubles)
    return cond


def dist_to_center(x: Column | str = "x", y: Column | str = "y", center=PRIORITY_CENTER) -> Column:
    """Euclidean distance of (x, y) to the priority centre; NULL if a coordinate is NULL."""
    cx, cy = center
    return F.sqrt(F.pow(_c(x) - F.lit(cx), 2) + F.pow(_c(y) - F.lit(cy), 2))


def zone_priority(dist: Column | str, near: float = 200.0, far: float = 400.0) -> Column:
    """'High' under `near`, 'Medium' from `near` to `far` inclusive, else 'Low' (NULL too)."""
    d = _c(dist)
    return (
        F.when(d < near, "High")
        .when(d.between(near, far), "Medium")
        .otherwise("Low")
    )


def battery_status(battery: Column | str, low: float = 30.0, high: float = 70.0) -> Column:
    """'High' above `high`, 'Medium' from `low` to `high` inclusive, else 'Critical'.

    NULL and NaN readings are 'Critical'; NaN is first turned into NULL because
    Spark treats NaN as larger than any number.
    """
    b = nan_to_null(battery)
    return F.when(b > high, "High").when(b.between(low, high), "Medium").otherwise("Critical")


def efficiency_class(processed: Column | str, effective: int = 2, high: int = 5) -> Column:
    """Efficiency class of a drone from its processed-event count."""
    n = _c(processed)
    return (
        F.when(n >= high, "Highly Effective")
        .when(n >= effective, "Effective")
        .otherwise("Needs Optimization")
    )


def battery_tier(mean_battery: Column | str, medium: float = 50.0, high: float = 80.0) -> Column:
    """Battery tier of a drone from its mean battery."""
    m = _c(mean_battery)
    return F.when(m >= high, "High").when(m >= medium, "Medium").otherwise("Low")


def report_decimal(col: Column | str, precision: int = 5, scale: int = 2) -> Column:
    """Round half up to `scale` decimals as DECIMAL(precision, scale); NULL on NaN or overflow."""
    return _c(col).try_cast(f"decimal({precision},{scale})")


def percent_label(col: Column | str) -> Column:
    """Value rounded half to even to one decimal, written with one decimal and a '%'."""
    return F.concat(F.format_string("%.1f", F.bround(_c(col), 1)), F.lit("%"))


def count_label(col: Column | str) -> Column:
    """Whole number with a comma between groups of three digits, e.g. '1,234,567'."""
    return F.format_number(_c(col), 0)


def mean_label(col: Column | str) -> Column:
    """Mean rounded half to even to one decimal, or 'N/A' unless it is positive."""
    c = _c(col)
    return F.when(c > 0, F.format_string("%.1f", F.bround(c, 1))).otherwise(F.lit("N/A"))


# Largest magnitude of seconds that still lands inside the timestamp range.
_MAX_EPOCH_SECONDS = 9.0e12


def event_time(seconds: Column | str) -> Column:
    """Seconds after 1970-01-01 00:00:00 as TIMESTAMP_NTZ, to the nearest microsecond.

    NULL for NULL, NaN or out-of-range input.
    """
    s = nan_to_null(seconds)
    micros = F.when(F.abs(s) < _MAX_EPOCH_SECONDS, F.round(s * F.lit(1_000_000.0)).cast("long"))
    # An interval added to the NTZ epoch keeps the result free of any time zone. Its
    # seconds part holds under 1e12 s, so whole days go by themselves.
    day = F.lit(86_400_000_000)
    rest = F.pmod(micros, day)
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(
        days=F.round((micros - rest) / day).cast("int"), secs=(rest.cast("decimal(24,0)") / F.lit(1_000_000)).cast("decimal(18,6)")
    )


def grid_bin(value: Column | str, lo: Column, hi: Column, bins: int = 60) -> Column:
    """Equal-width bin in 0..bins-1 over [lo, hi]; the maximum falls into the last bin.

    A zero-width extent puts every value into bin 0.
    """
    v = _c(value)
    raw = F.floor((v - lo) * F.lit(float(bins)) / (hi - lo))
    return F.when(hi == lo, F.lit(0)).otherwise(F.least(raw, F.lit(bins - 1)).cast("int"))
