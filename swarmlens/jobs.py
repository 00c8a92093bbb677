"""Runnable jobs over a data folder.

Each job takes a SparkSession and a folder holding the telemetry tables
(`drone_events.parquet`, `landed_files.parquet`, `geofences.parquet`) and
returns a DataFrame. Jobs that store tables or files put them under the
session's shared storage folder (see `swarmlens.plans.storage`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from swarmlens.operators import approx, battery_forecast, classifier, drones, enrich, geofence, missions, overflights, panels, sampling, zones
from swarmlens.plans import batch, classifier_run, clean_events, dashboard, ingest, run_history, training_set
from swarmlens.plans.storage import dataset_root
from swarmlens.schema import EVENT_COLUMNS
from swarmlens.sources import csv_files, landed, tables


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.events(spark, data_dir)


# --- enrichment and drone work -------------------------------------------------------


def processed_zone_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.processed_counts(_events(spark, data_dir))


def priority_work_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.priority_work(_events(spark, data_dir))


def complete_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.complete_rows(_events(spark, data_dir))


def drone_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return drones.drone_summary(_events(spark, data_dir))


def drone_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    return drones.leaderboard(_events(spark, data_dir))


def drone_battery_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return drones.drone_battery_stats(_events(spark, data_dir))


def most_active_drones(spark: SparkSession, data_dir: str) -> DataFrame:
    return drones.most_active_drones(_events(spark, data_dir))


def drone_battery_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    return drones.drone_battery_tiers(_events(spark, data_dir))


def disabled_drones(spark: SparkSession, data_dir: str) -> DataFrame:
    return drones.disabled_drones(_events(spark, data_dir))


# --- zone lifecycle -------------------------------------------------------------------


def zone_processing_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return zones.zone_processing_times(_events(spark, data_dir))


def mean_zone_processing_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return zones.mean_zone_processing_time(_events(spark, data_dir))


def zone_duration_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return zones.zone_duration_stats(_events(spark, data_dir))


def drone_zone_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    return zones.drone_zone_durations(_events(spark, data_dir))


def zone_time_and_drain_by_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    return zones.zone_time_and_drain_by_mode(_events(spark, data_dir))


def zone_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return zones.zone_funnel(_events(spark, data_dir))


def zone_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    return zones.zone_lifecycle(_events(spark, data_dir))


def double_claimed_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return zones.double_claimed_zones(_events(spark, data_dir))


# --- dashboard panels -----------------------------------------------------------------


def event_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return panels.event_kpis(_events(spark, data_dir))


def event_type_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return panels.event_type_distribution(_events(spark, data_dir))


def spatial_density(spark: SparkSession, data_dir: str) -> DataFrame:
    return panels.spatial_density(_events(spark, data_dir))


def spatial_density_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return panels.spatial_density_by_type(_events(spark, data_dir))


def battery_by_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    return panels.battery_by_priority(_events(spark, data_dir))


def priority_battery_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return panels.priority_battery_matrix(_events(spark, data_dir))


def battery_box_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    return panels.battery_box_by_tier(_events(spark, data_dir))


def battery_box_by_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    return panels.battery_box_by_efficiency(_events(spark, data_dir))


def event_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return panels.event_quality_report(_events(spark, data_dir))


def event_time_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return panels.event_time_histogram(_events(spark, data_dir))


def repeated_event_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return panels.repeated_event_rows(_events(spark, data_dir))


def event_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    return panels.event_preview(_events(spark, data_dir))


# --- geofences ------------------------------------------------------------------------


def geofence_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return geofence.within_fence(_events(spark, data_dir), tables.geofences(spark, data_dir), 1)


def geofence_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return geofence.fence_event_counts(_events(spark, data_dir), tables.geofences(spark, data_dir))


def fence_dwell(spark: SparkSession, data_dir: str) -> DataFrame:
    return geofence.fence_dwell(_events(spark, data_dir), tables.geofences(spark, data_dir))


# --- mission runs ---------------------------------------------------------------------


def mission_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return missions.mission_run_report(_events(spark, data_dir))


def drone_flight_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    return missions.drone_flight_routes(_events(spark, data_dir))


def no_fly_overflights(spark: SparkSession, data_dir: str) -> DataFrame:
    return overflights.no_fly_overflights(_events(spark, data_dir), tables.geofences(spark, data_dir))


def claim_battery_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return battery_forecast.claim_battery_forecast(_events(spark, data_dir))


def unfinished_zone_dispatch(spark: SparkSession, data_dir: str) -> DataFrame:
    return missions.unfinished_zone_dispatch(_events(spark, data_dir))


# --- stored tables, exports and landed files ------------------------------------------


def _root(spark: SparkSession, data_dir: str) -> str:
    return dataset_root(spark, data_dir)


def enriched_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return batch.store_enriched(spark, _events(spark, data_dir), _root(spark, data_dir))


def event_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    events = _events(spark, data_dir)
    stored = batch.store_enriched(spark, events, _root(spark, data_dir))
    return panels.row_counts(events, stored)


def event_report_export(spark: SparkSession, data_dir: str) -> DataFrame:
    return batch.export_event_report(spark, _events(spark, data_dir), _root(spark, data_dir))


def drone_report_export(spark: SparkSession, data_dir: str) -> DataFrame:
    return batch.export_drone_report(spark, _events(spark, data_dir), _root(spark, data_dir))


def report_readback(spark: SparkSession, data_dir: str) -> DataFrame:
    root = _root(spark, data_dir)
    batch.export_drone_report(spark, _events(spark, data_dir), root)
    return csv_files.read_drone_report(spark, batch.report_file(spark, root, "drone_report"))


def report_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return panels.report_kpis(drones.drone_report(_events(spark, data_dir)))


def efficiency_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return panels.efficiency_distribution(drones.drone_report(_events(spark, data_dir)))


def zones_vs_battery(spark: SparkSession, data_dir: str) -> DataFrame:
    return panels.zones_vs_battery(drones.drone_report(_events(spark, data_dir)))


def landed_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.ingest_landed(spark, tables.landed_files(spark, data_dir), _root(spark, data_dir))


def ingest_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.quarantine_rejects(spark, tables.landed_files(spark, data_dir), _root(spark, data_dir))


def landed_file_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    return landed.file_checks(tables.landed_files(spark, data_dir))


def daily_fleet_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return landed.daily_fleet_report(tables.landed_files(spark, data_dir))


def clean_event_table(spark: SparkSession, data_dir: str) -> DataFrame:
    stored = _events(spark, data_dir).select(*EVENT_COLUMNS)
    new = landed.parse_landed(tables.landed_files(spark, data_dir)).select(*EVENT_COLUMNS)
    return clean_events.store_clean_events(spark, stored.union(new), _root(spark, data_dir))


def inferred_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.load_inferred(spark, tables.landed_files(spark, data_dir), _root(spark, data_dir))


def fleet_batch_run(spark: SparkSession, data_dir: str) -> DataFrame:
    return batch.run_fleet_batch(spark, tables.landed_files(spark, data_dir), _root(spark, data_dir))


def enriched_events_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    return batch.refresh_enriched(
        spark, _events(spark, data_dir), tables.landed_files(spark, data_dir), _root(spark, data_dir)
    )


def drone_summary_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    return batch.upsert_drone_summary(
        spark, _events(spark, data_dir), tables.landed_files(spark, data_dir), _root(spark, data_dir)
    )


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.refresh_dashboard(spark, _events(spark, data_dir), _root(spark, data_dir))


def dashboard_panel_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.file_panel_check(tables.landed_files(spark, data_dir))


def batch_run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_history.store_run_history(spark, tables.landed_files(spark, data_dir), _root(spark, data_dir))


# --- event classifier -----------------------------------------------------------------


def category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return classifier.category_index(enrich.complete_rows(_events(spark, data_dir)))


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return classifier.feature_vectors(_events(spark, data_dir))


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return classifier.split(enrich.complete_rows(_events(spark, data_dir)))


def event_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    new = landed.parse_landed(tables.landed_files(spark, data_dir)).select(*EVENT_COLUMNS)
    return training_set.store_training_set(spark, _events(spark, data_dir).select(*EVENT_COLUMNS).union(new), _root(spark, data_dir))


def event_classifier_training(spark: SparkSession, data_dir: str) -> DataFrame:
    return classifier_run.run_training(spark, _events(spark, data_dir), _root(spark, data_dir))


def event_classifier_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    model = classifier.EventClassifier(_events(spark, data_dir))
    return model.predict(model.test).select(
        "event_type", "predicted_event_type", "drone_id", "zone_id", "battery", "state"
    )


def event_classifier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return classifier.EventClassifier(_events(spark, data_dir)).report()


def event_classifier_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    model = classifier.EventClassifier(_events(spark, data_dir))
    landed_rows = landed.parse_landed(tables.landed_files(spark, data_dir))
    return model.score(landed_rows).select("path", "line_no", "event_type", "predicted_event_type")


# --- approximate figures and samples --------------------------------------------------


def approx_event_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_event_kpis(_events(spark, data_dir))


def approx_battery_box_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_battery_box_by_tier(_events(spark, data_dir))


def approx_zone_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_zone_duration_quantiles(_events(spark, data_dir))


def approx_drone_battery_median(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_drone_battery_median(_events(spark, data_dir))


def approx_top_drones(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_top_drones(_events(spark, data_dir))


def event_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    return sampling.event_sample(_events(spark, data_dir))


def sampled_spatial_density(spark: SparkSession, data_dir: str) -> DataFrame:
    return sampling.sampled_spatial_density(_events(spark, data_dir))


# --- further fleet figures ------------------------------------------------------------


def zone_claim_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    return zones.zone_claim_latency(_events(spark, data_dir))


def drone_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    return drones.drone_reliability(_events(spark, data_dir))


def zone_claim_latency_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return zones.zone_claim_latency_stats(_events(spark, data_dir))


def drone_battery_drain_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return zones.drone_battery_drain_rate(_events(spark, data_dir))


def zone_rework(spark: SparkSession, data_dir: str) -> DataFrame:
    return zones.zone_rework(_events(spark, data_dir))
