"""Plan shapes: no Python UDFs, no windows in the summaries, pruned scans."""

import pytest

from swarmlens import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    ["drone_leaderboard", "drone_summary", "enriched_events", "zone_processing_times", "zone_funnel",
     "spatial_density", "geofence_event_counts", "landed_file_checks", "event_quality_report"],
)
def test_no_python_udf(spark, sf001, name):
    df = getattr(jobs, name)(spark, sf001)
    plan = _plan(df)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_leaderboard_has_no_window_and_prunes_columns(spark, sf001):
    plan = _plan(jobs.drone_leaderboard(spark, sf001))
    assert "Window" not in plan
    assert "TakeOrderedAndProject" in plan
    assert "state:" not in plan and "mission_time:" not in plan


def test_enrichment_uses_no_window(spark, sf001):
    assert "Window" not in _plan(jobs.enriched_events(spark, sf001))
