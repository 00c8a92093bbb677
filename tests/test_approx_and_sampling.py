"""Approximate figures stay within their error bounds; samples obey their laws."""

import math

import duckdb
from swarmlens import jobs
from swarmlens.operators.zones import ZONE_PROCESSING_TIMES_SQL


def _con(data_dir):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW drone_events AS SELECT * FROM '{data_dir}/drone_events.parquet'")
    return con


def test_approx_event_kpis_within_five_percent(spark, sf001):
    row = jobs.approx_event_kpis(spark, sf001).first()
    total, drones, zones = _con(sf001).execute(
        "SELECT count(*), count(DISTINCT drone_id), count(DISTINCT zone_id) FROM drone_events"
    ).fetchone()
    assert row.total_events == total
    assert abs(row.approx_drones - drones) <= 0.05 * drones
    assert abs(row.approx_zones - zones) <= 0.05 * zones


def _rank_ok(estimate, values, p, slack):
    values = sorted(values)
    n = len(values)
    target = math.ceil(p * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == estimate]
    return any(abs(r - target) <= slack for r in ranks)


def test_approx_zone_duration_quantiles_rank_bound(spark, sf001):
    durations = [r[4] for r in _con(sf001).execute(ZONE_PROCESSING_TIMES_SQL).fetchall()]
    row = jobs.approx_zone_duration_quantiles(spark, sf001).first()
    assert row.pairs == len(durations)
    for p, est in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
        assert _rank_ok(est, durations, p, 0.01 * len(durations))


def test_approx_drone_battery_median_rank_bound(spark, sf001):
    got = {r.drone_id: r for r in jobs.approx_drone_battery_median(spark, sf001).collect()}
    rows = _con(sf001).execute(
        "SELECT drone_id, battery FROM drone_events WHERE drone_id IS NOT NULL "
        "AND battery IS NOT NULL AND NOT isnan(battery)"
    ).fetchall()
    by_drone = {}
    for d, b in rows:
        by_drone.setdefault(d, []).append(b)
    assert set(got) == set(by_drone)
    for d, values in by_drone.items():
        assert got[d].readings == len(values)
        assert _rank_ok(got[d].approx_median, values, 0.5, max(1, 0.01 * len(values)))


def test_approx_top_drones_error_bound(spark, sf001):
    counts = dict(
        _con(sf001).execute(
            "SELECT drone_id, count(*) FROM drone_events "
            "WHERE event_type = 'zone_processed' AND drone_id IS NOT NULL GROUP BY 1"
        ).fetchall()
    )
    n = sum(counts.values())
    got = jobs.approx_top_drones(spark, sf001).collect()
    assert len(got) == min(10, len(counts))
    assert len({r.drone_id for r in got}) == len(got)
    for r in got:
        assert abs(r.est_count - counts[r.drone_id]) <= 0.001 * n
    tenth = sorted(counts.values(), reverse=True)[min(10, len(counts)) - 1]
    must = {d for d, c in counts.items() if c > tenth + 0.002 * n}
    assert must <= {r.drone_id for r in got}


def test_sample_of_small_input_is_everything(spark, sf001):
    rows = jobs.event_sample(spark, sf001).count()
    located = _con(sf001).execute(
        "SELECT count(*) FROM drone_events WHERE x IS NOT NULL AND y IS NOT NULL"
    ).fetchone()[0]
    assert rows == min(30_000, located)


def test_sampled_density_laws(spark, sf001):
    sampled = {(r.x_bin, r.y_bin): r["count"] for r in jobs.sampled_spatial_density(spark, sf001).collect()}
    full = {(r.x_bin, r.y_bin): r["count"] for r in jobs.spatial_density(spark, sf001).collect()}
    m = sum(full.values())
    assert sum(sampled.values()) == min(30_000, m)
    assert all(c <= full[k] for k, c in sampled.items())
    if m <= 30_000:
        assert sampled == full


def test_approx_box_by_tier_rank_bound(spark, sf001):
    rows = _con(sf001).execute(
        "SELECT avg(battery) FROM drone_events WHERE drone_id IS NOT NULL AND battery IS NOT NULL "
        "AND NOT isnan(battery) GROUP BY drone_id"
    ).fetchall()
    tiers = {}
    for (mean,) in rows:
        tier = "High" if mean >= 80 else "Medium" if mean >= 50 else "Low"
        tiers.setdefault(tier, []).append(mean)
    got = {r.battery_tier: r for r in jobs.approx_battery_box_by_tier(spark, sf001).collect()}
    assert set(got) == set(tiers)
    for tier, values in tiers.items():
        r = got[tier]
        assert (r.n, r.min, r.max) == (len(values), min(values), max(values))
        for p, est in ((0.25, r.q1), (0.5, r.median), (0.75, r.q3)):
            assert any(abs(est - v) < 1e-9 for v in values)
            close = [v for v in values if abs(est - v) < 1e-9][0]
            assert _rank_ok(close, values, p, 0.01 * len(values))
