"""A backlog of landed files is taken in one batch, and gives the same rows as file by file."""

import datetime as dt
import os

import pytest

from swarmlens.schema import EVENT_COLUMNS
from swarmlens.streaming import landed_stream

# Made-up files of three events each.
FILES = range(5)

# Job: the columns looked at and their rows.
EXPECTED = {
    "stream_drone_leaderboard": (["drone_id", "processed_zones", "avg_battery_during_mission", "unique_zones_handled"], [(1, 5, 80.0, 5)]),
    "stream_event_ingest": (["line_no", "zone_id"], [(line, i) for line in (2, 3, 4) for i in FILES]),
    "stream_enriched_events": (["drone_id", "zone_id", "processed_zones"], [(d, i, n) for d, n in ((-1, 0), (1, 5), (1, 5)) for i in FILES]),
    "stream_event_type_counts": (["event_type", "count"], [("zone_claimed", 5), ("zone_discovered", 5), ("zone_processed", 5)]),
    "stream_spatial_density": (["x_bin", "y_bin", "count"], [(0, 0, 3), (15, 15, 3), (30, 30, 3), (45, 45, 3), (59, 59, 3)]),
    "stream_zone_funnel": (["discovered_zones", "claimed_zones", "processed_zones", "claim_rate"], [(5, 5, 5, 1.0)]),
    "stream_zone_processing_times": (["zone_id", "drone_id", "processing_duration_sec"], [(i, 1, 1.0) for i in FILES]),
}


def land(folder, name, day, *lines):
    path = folder / name
    path.write_text("\n".join([",".join(EVENT_COLUMNS), *lines]))
    at = dt.datetime(2026, 3, day).timestamp()
    os.utime(path, (at, at))


def land_backlog(landing, folder_of=lambda i: "."):
    for i in FILES:
        at = f"{i},{800 + i},{350 + i}"
        (landing / folder_of(i)).mkdir(parents=True, exist_ok=True)
        land(landing / folder_of(i), f"{i}.csv", i + 1, f"{i},zone_discovered,-1,{at},100,SCOUT,0,{i}", f"{i + 1},zone_claimed,1,{at},80,CLAIMING,0,{i}", f"{i + 2},zone_processed,1,{at},80,WORKING,0,{i}")


@pytest.mark.parametrize("job", EXPECTED)
def test_backlog_takes_one_batch(spark, tmp_path, job):
    landing = tmp_path / "landing"
    land_backlog(landing)
    stream = landed_stream.landed_file_stream(spark, str(landing))
    rows = getattr(landed_stream, job)(spark, stream, str(tmp_path / "out"), str(tmp_path / "checkpoint"))
    columns, expected = EXPECTED[job]
    assert sorted(map(tuple, rows.select(*columns).collect())) == sorted(expected)
    for commits in (tmp_path / "checkpoint").rglob("commits"):
        assert [f.name for f in commits.iterdir() if f.name.isdigit()] == ["0"]


@pytest.mark.parametrize("job", ["stream_drone_leaderboard", "stream_event_type_counts", "stream_spatial_density", "stream_zone_funnel", "stream_zone_processing_times"])
def test_files_in_folders_by_day_are_taken(spark, tmp_path, job):
    landing = tmp_path / "landing"
    land_backlog(landing, lambda i: f"2026/03/{i + 1:02d}")
    land(landing, "5.csv.part", 9, "5,zone_discovered,-1,5,805,355,100,SCOUT,0,5")  # still being written
    stream = landed_stream.landed_file_stream(spark, str(landing))
    rows = getattr(landed_stream, job)(spark, stream, str(tmp_path / "out"), str(tmp_path / "checkpoint"))
    columns, expected = EXPECTED[job]
    assert sorted(map(tuple, rows.select(*columns).collect())) == sorted(expected)


def test_fleet_status_takes_the_earliest_of_equal_files_in_a_batch(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    old = "9,zone_claimed,3,10,1,2,80,CLAIMING,0,9"
    land(landing, "z.csv", 1, old)
    land(landing, "b.csv", 2, "1,zone_processed,3,10,5,6,70,WORKED,0,1")
    for name in "acdefg":
        land(landing, f"{name}.csv", 3, old)
    stream = landed_stream.landed_file_stream(spark, str(landing))
    rows = landed_stream.stream_fleet_status(spark, stream, str(tmp_path / "out"), str(tmp_path / "checkpoint")).collect()
    assert [(r.path.rsplit("/", 1)[1], *r[2:]) for r in rows] == [("b.csv", 2, "zone_processed", 5.0, 6.0, 70.0, "Medium", "WORKED")]
