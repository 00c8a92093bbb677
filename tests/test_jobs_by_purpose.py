"""Jobs whose output is not fixed row for row, checked against their purpose."""

from pyspark.sql import functions as F

from swarmlens import jobs
from swarmlens.schema import EVENT_COLUMNS
from swarmlens.sources import landed, tables


def test_classifier_scores_landed_rows(spark, sf001):
    scored = jobs.event_classifier_scoring(spark, sf001)
    labels = {r[0] for r in jobs.category_index(spark, sf001).where("column = 'event_type'").select("value").collect()}
    rows = scored.collect()
    assert rows
    assert {r.predicted_event_type for r in rows} <= labels
    known = [r for r in rows if r.event_type in labels]
    assert sum(r.event_type == r.predicted_event_type for r in known) >= 0.98 * len(known)
    assert scored.select("path", "line_no").distinct().count() == len(rows)


def test_dashboard_refresh_stores_every_panel(spark, sf001):
    panels = {r.panel: r.rows for r in jobs.dashboard_refresh(spark, sf001).collect()}
    assert panels["event_kpis"] == 1
    assert panels["battery_by_priority"] == 3
    assert panels["spatial_density"] == jobs.spatial_density(spark, sf001).count()
    assert panels["zones_vs_battery"] == jobs.drone_report_export(spark, sf001).count()
    assert len(panels) == 12


def test_inferred_load_keeps_every_data_line(spark, sf001):
    inferred = jobs.inferred_csv_load(spark, sf001)
    assert inferred.columns == list(EVENT_COLUMNS)
    parsed = landed.parse_landed(tables.landed_files(spark, sf001))
    assert inferred.count() == parsed.count()
    assert inferred.where(F.col("event_type") == "zone_claimed").count() == parsed.where(
        F.col("event_type") == "zone_claimed"
    ).count()
