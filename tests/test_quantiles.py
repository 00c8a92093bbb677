"""Exact quantiles by radix selection equal quantiles of the sorted values."""

import math
import random

import numpy as np
import pytest

from table_rows import duckdb_rows, rows_of
from swarmlens.functions.columns import efficiency_class
from swarmlens.operators import drones, enrich, panels, stats, zones
from swarmlens.sources import tables


@pytest.fixture(params=[stats.STEPS, 3])
def steps(request, monkeypatch):
    """Few steps take many turns to part the values."""
    monkeypatch.setattr(stats, "STEPS", request.param)


@pytest.mark.usefixtures("steps")
def test_box_by_tier(spark, sf001):
    values = drones.drone_battery_tiers(tables.events(spark, sf001))
    got = stats.box_stats(values, "battery_tier", "avg_battery")
    assert rows_of(got.collect()) == rows_of(duckdb_rows(sf001, panels.BATTERY_BOX_BY_TIER_SQL))


@pytest.mark.usefixtures("steps")
def test_box_by_efficiency(spark, sf001):
    rows = enrich.enrich(tables.events(spark, sf001)).select(
        efficiency_class("processed_zones").alias("drone_efficiency"), "battery"
    )
    got = stats.box_stats(rows, "drone_efficiency", "battery")
    assert rows_of(got.collect()) == rows_of(duckdb_rows(sf001, panels.BATTERY_BOX_BY_EFFICIENCY_SQL))


def test_duration_summary(spark, sf001):
    pairs = zones.zone_processing_times(tables.events(spark, sf001))
    got = stats.quantile_summary(pairs, "processing_duration_sec", "pairs").select(
        "pairs", "mean", "min", "q1", "median", "q3", "max"
    )
    assert rows_of(got.collect()) == rows_of(duckdb_rows(sf001, zones.ZONE_DURATION_STATS_SQL))


def test_groups_of_all_shapes(spark):
    chosen = random.Random(4)
    groups = {
        "one": [7.0],
        "two": [1.0, 2.0],
        "equal": [3.0] * 9,
        "neighbours": [1.0, math.nextafter(1.0, 2.0), math.nextafter(1.0, 0.0)] * 3,
        "wide": [10.0**k * sign for k in range(-300, 300, 7) for sign in (1, -1)] + [0.0],
        "largest": [-1.7e308, 1.7e308, 1.0, 2.0, 3.0],
        "normal": [round(chosen.gauss(0, 5), 2) for _ in range(500)],
    }
    values = spark.createDataFrame([(g, v) for g, own in groups.items() for v in own] + [("none", None)], "g string, v double")
    found = {r.g: (r.q1, r.median, r.q3) for r in stats.exact_quantiles(stats.value_counts(values, ["g"], "v"), ["g"], "v", stats.QUARTILES, stats.QUARTILE_NAMES).collect()}
    assert set(found) == set(groups)
    for g, own in groups.items():
        assert found[g] == pytest.approx([np.quantile(own, p) for p in stats.QUARTILES], rel=1e-12), g


def test_infinite_ends_are_values(spark):
    values = spark.createDataFrame([(v,) for v in (-math.inf, 1.0, 2.0, 3.0, math.inf)], "v double")
    row = stats.quantile_summary(values, "v").first()
    assert (row.q1, row.median, row.q3) == (1.0, 2.0, 3.0)


def test_quantiles_of_nothing_are_null(spark):
    empty = spark.createDataFrame([], "v double")
    row = stats.quantile_summary(empty, "v", "n").first()
    assert row.n == 0 and row.q1 is None and row.median is None and row.max is None
