"""Each job equals its DuckDB statement over the same tables."""

import pytest

from table_rows import duckdb_rows, rows_of
from swarmlens import jobs
from swarmlens.operators import classifier, drones, enrich, geofence, missions, panels, zones

# job, SQL stating its result, whether row order is part of the result
CASES = {
    "drone_leaderboard": (jobs.drone_leaderboard, drones.DRONE_LEADERBOARD_SQL, True),
    "drone_summary": (jobs.drone_summary, drones.DRONE_SUMMARY_SQL, False),
    "enriched_events": (jobs.enriched_events, enrich.ENRICHED_EVENTS_SQL, False),
    "processed_zone_counts": (jobs.processed_zone_counts, enrich.PROCESSED_ZONE_COUNTS_SQL, False),
    "priority_work_events": (jobs.priority_work_events, enrich.PRIORITY_WORK_EVENTS_SQL, False),
    "complete_events": (jobs.complete_events, enrich.COMPLETE_EVENTS_SQL, False),
    "event_row_counts": (jobs.event_row_counts, panels.EVENT_ROW_COUNTS_SQL, False),
    "event_report_export": (jobs.event_report_export, drones.EVENT_REPORT_SQL, True),
    "drone_report_export": (jobs.drone_report_export, drones.DRONE_REPORT_SQL, True),
    "event_kpis": (jobs.event_kpis, panels.EVENT_KPIS_SQL, False),
    "event_type_distribution": (jobs.event_type_distribution, panels.EVENT_TYPE_DISTRIBUTION_SQL, True),
    "drone_battery_stats": (jobs.drone_battery_stats, drones.DRONE_BATTERY_STATS_SQL, False),
    "most_active_drones": (jobs.most_active_drones, drones.MOST_ACTIVE_DRONES_SQL, True),
    "drone_battery_tiers": (jobs.drone_battery_tiers, drones.DRONE_BATTERY_TIERS_SQL, False),
    "battery_box_by_tier": (jobs.battery_box_by_tier, panels.BATTERY_BOX_BY_TIER_SQL, False),
    "battery_box_by_efficiency": (jobs.battery_box_by_efficiency, panels.BATTERY_BOX_BY_EFFICIENCY_SQL, False),
    "spatial_density": (jobs.spatial_density, panels.SPATIAL_DENSITY_SQL, False),
    "spatial_density_by_type": (jobs.spatial_density_by_type, panels.SPATIAL_DENSITY_BY_TYPE_SQL, False),
    "battery_by_priority": (jobs.battery_by_priority, panels.BATTERY_BY_PRIORITY_SQL, False),
    "priority_battery_matrix": (jobs.priority_battery_matrix, panels.PRIORITY_BATTERY_MATRIX_SQL, False),
    "disabled_drones": (jobs.disabled_drones, drones.DISABLED_DRONES_SQL, False),
    "double_claimed_zones": (jobs.double_claimed_zones, zones.DOUBLE_CLAIMED_ZONES_SQL, False),
    "event_quality_report": (jobs.event_quality_report, panels.EVENT_QUALITY_REPORT_SQL, False),
    "event_time_histogram": (jobs.event_time_histogram, panels.EVENT_TIME_HISTOGRAM_SQL, False),
    "repeated_event_rows": (jobs.repeated_event_rows, panels.REPEATED_EVENT_ROWS_SQL, False),
    "event_preview": (jobs.event_preview, panels.EVENT_PREVIEW_SQL, True),
    "geofence_events": (jobs.geofence_events, geofence.GEOFENCE_EVENTS_SQL, False),
    "geofence_event_counts": (jobs.geofence_event_counts, geofence.GEOFENCE_EVENT_COUNTS_SQL, False),
    "zone_processing_times": (jobs.zone_processing_times, zones.ZONE_PROCESSING_TIMES_SQL, False),
    "mean_zone_processing_time": (jobs.mean_zone_processing_time, zones.MEAN_ZONE_PROCESSING_TIME_SQL, False),
    "zone_funnel": (jobs.zone_funnel, zones.ZONE_FUNNEL_SQL, False),
    "zone_lifecycle": (jobs.zone_lifecycle, zones.ZONE_LIFECYCLE_SQL, False),
    "zone_duration_stats": (jobs.zone_duration_stats, zones.ZONE_DURATION_STATS_SQL, False),
    "drone_zone_durations": (jobs.drone_zone_durations, zones.DRONE_ZONE_DURATIONS_SQL, False),
    "zone_time_and_drain_by_mode": (jobs.zone_time_and_drain_by_mode, zones.ZONE_TIME_AND_DRAIN_BY_MODE_SQL, False),
    "category_index": (jobs.category_index, classifier.CATEGORY_INDEX_SQL, False),
    "zone_claim_latency": (jobs.zone_claim_latency, zones.ZONE_CLAIM_LATENCY_SQL, False),
    "drone_reliability": (jobs.drone_reliability, drones.DRONE_RELIABILITY_SQL, False),
    "report_kpis": (jobs.report_kpis, panels.REPORT_KPIS_SQL, False),
    "efficiency_distribution": (jobs.efficiency_distribution, panels.EFFICIENCY_DISTRIBUTION_SQL, True),
    "zones_vs_battery": (jobs.zones_vs_battery, panels.ZONES_VS_BATTERY_SQL, False),
    "report_readback": (jobs.report_readback, panels.REPORT_READBACK_SQL, True),
    "feature_vectors": (jobs.feature_vectors, classifier.FEATURE_VECTORS_SQL, False),
    "zone_claim_latency_stats": (jobs.zone_claim_latency_stats, zones.ZONE_CLAIM_LATENCY_STATS_SQL, False),
    "drone_battery_drain_rate": (jobs.drone_battery_drain_rate, zones.DRONE_BATTERY_DRAIN_RATE_SQL, False),
    "zone_rework": (jobs.zone_rework, zones.ZONE_REWORK_SQL, False),
    "fence_dwell": (jobs.fence_dwell, geofence.FENCE_DWELL_SQL, False),
    "mission_run_report": (jobs.mission_run_report, missions.MISSION_RUN_REPORT_SQL, False),
    "drone_flight_routes": (jobs.drone_flight_routes, missions.DRONE_FLIGHT_ROUTES_SQL, False),
    "unfinished_zone_dispatch": (jobs.unfinished_zone_dispatch, missions.UNFINISHED_ZONE_DISPATCH_SQL, False),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_equals_sql(spark, sf001, name):
    job, sql, ordered = CASES[name]
    got = rows_of(job(spark, sf001).collect(), ordered)
    expected = rows_of(duckdb_rows(sf001, sql), ordered)
    assert got == expected


@pytest.mark.parametrize(
    "name",
    ["drone_leaderboard", "enriched_events", "repeated_event_rows", "event_quality_report",
     "geofence_event_counts", "zone_lifecycle", "event_preview", "battery_box_by_efficiency"],
)
def test_job_equals_sql_on_odd_rows(spark, odd_dir, name):
    job, sql, ordered = CASES[name]
    assert rows_of(job(spark, odd_dir).collect(), ordered) == rows_of(duckdb_rows(odd_dir, sql), ordered)
