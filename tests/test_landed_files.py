"""Landed CSV files: decoding, line splitting, typed parsing, rejects, checks, round trips."""

import datetime as dt
import os
import re
import tempfile

import pytest
from pyspark.sql import Row

from table_rows import rows_of
from swarmlens.operators.drones import drone_report
from swarmlens.plans import batch
from swarmlens.sources import csv_files, landed
from swarmlens.sources.csv_files import REPORT_SCHEMA

HEADER = "timestamp,event_type,drone_id,zone_id,x,y,battery,state,mode,mission_time"

# Made-up landed files. Line 3 of a.csv has a Cyrillic state, line 4 a non-numeric x,
# line 5 too few fields, line 6 an extra trailing field with Cyrillic text, line 7 a NaN
# battery, \N and an empty field; the last line lacks its line end.
A_LINES = [
    HEADER,
    "1.5,zone_claimed,3,10,800.0,350.0,90.5,CLAIMING,0,1.5",
    "2.0,zone_processed,3,10,800.0,350.0,70.0,ЗАХВАТ,0,2.0",
    "3.0,zone_claimed,4,11,n/a,350.0,50.0,CLAIMING,1,3.0",
    "4.0,zone_discovered,-1,12",
    "5.0,zone_processed,4,11,900.0,360.0,40.0,\"WORKED\",1,5.0,примечание",
    "6.0,zone_claimed,\\N,13,1e2,+2.5,NaN,,0,6.0",
    "7.0,drone_disabled,5,-1,800.0,650.0,10.0,DISABLED,1,7.0",
]


def _file(path, lines, crlf=True, final_newline=True, day=1):
    end = "\r\n" if crlf else "\n"
    text = end.join(lines) + (end if final_newline else "")
    content = text.encode("cp1251")
    return Row(
        path=path,
        modification_time=dt.datetime(2026, 3, day, 12, 0, 0),
        length=len(content),
        content=bytearray(content),
    )


@pytest.fixture(scope="module")
def files(spark):
    rows = [
        _file("/landing/a.csv", A_LINES, crlf=True, final_newline=False, day=1),
        _file("/landing/b.csv", [HEADER, A_LINES[1]], crlf=False, day=2),
        _file("/landing/header_only.csv", [HEADER], day=3),
        Row(path="/landing/empty.csv", modification_time=dt.datetime(2026, 3, 4), length=0, content=bytearray()),
        _file("/landing/a_again.csv", A_LINES, crlf=True, final_newline=False, day=5),
    ]
    return spark.createDataFrame(rows, "path string, modification_time timestamp, length bigint, content binary")


def test_lines_and_header_dropped_once(files):
    parsed = landed.parse_landed(files).where("path = '/landing/a.csv'").orderBy("line_no").collect()
    assert [r.line_no for r in parsed] == [2, 3, 4, 5, 6, 7, 8]
    assert parsed[1].state == "ЗАХВАТ"
    assert parsed[2].x is None and parsed[2].y == 350.0
    short = parsed[3]
    assert (short.timestamp, short.zone_id, short.x, short.mission_time) == (4.0, 12, None, None)
    assert parsed[4].state == '"WORKED"' and parsed[4].mission_time == 5.0
    odd = parsed[5]
    assert (odd.drone_id, odd.x, odd.y, odd.battery, odd.state) == (None, 100.0, 2.5, None, None)
    assert parsed[6].event_type == "drone_disabled"
    assert landed.parse_landed(files).where("path = '/landing/header_only.csv'").count() == 0
    assert landed.parse_landed(files).where("path = '/landing/empty.csv'").count() == 0


def test_rejects(files):
    rejects = {
        r.line_no: (r.n_fields, list(r.bad_columns), r.raw_line)
        for r in landed.rejected_lines(files).where("path = '/landing/a.csv'").collect()
    }
    assert rejects == {
        4: (10, ["x"], A_LINES[3]),
        5: (4, [], A_LINES[4]),
        6: (11, [], A_LINES[5]),
        7: (10, ["battery"], A_LINES[6]),
    }


def test_file_checks(files):
    checks = {r.path: r for r in landed.file_checks(files).collect()}
    assert checks["/landing/a.csv"].data_lines == 7
    assert checks["/landing/a.csv"].rejected_lines == 4
    assert checks["/landing/a.csv"].header_ok
    assert checks["/landing/empty.csv"].header_ok is False
    assert checks["/landing/empty.csv"].data_lines == 0
    assert checks["/landing/header_only.csv"].data_lines == 0
    assert checks["/landing/a_again.csv"].resent_of == "/landing/a.csv"
    assert checks["/landing/a.csv"].resent_of is None
    assert checks["/landing/empty.csv"].resent_of is None


def test_landing_text_round_trip(spark, files):
    parsed = landed.parse_landed(files).drop("path", "line_no")
    folder = os.path.join(tempfile.mkdtemp(prefix="landing-"), "events")
    csv_files.write_events_csv(parsed, folder)
    back = csv_files.read_events_csv(spark, folder)
    assert rows_of(back.collect()) == rows_of(parsed.collect())


def test_report_with_bom_reads_back(spark, files):
    report = drone_report(landed.parse_landed(files).drop("path", "line_no"))
    folder = os.path.join(tempfile.mkdtemp(prefix="report-"), "r")
    path = csv_files.write_report(report, folder)
    with open(path, "rb") as fh:
        assert fh.read(3) == b"\xef\xbb\xbf"
    back = csv_files.read_report(spark, path)
    assert back.columns == list(report.columns)
    assert rows_of(back.collect()) == rows_of(report.collect())


def test_empty_report_and_missing_file(spark):
    empty = spark.createDataFrame([], REPORT_SCHEMA)
    folder = os.path.join(tempfile.mkdtemp(prefix="report-"), "r")
    path = csv_files.write_report(empty, folder)
    assert csv_files.read_report(spark, path).count() == 0
    with pytest.raises(FileNotFoundError):
        csv_files.read_report(spark, os.path.join(folder, "missing.csv"))
    assert csv_files.read_csv_inferred(spark, os.path.join(folder, "missing.csv")) is None


def test_fleet_batch_run_matches_direct_report_and_reruns(spark, files):
    root = tempfile.mkdtemp(prefix="fleet-")
    expected = rows_of(drone_report(landed.parse_landed(files).drop("path", "line_no")).collect())
    first = rows_of(batch.run_fleet_batch(spark, files, root).collect())
    again = rows_of(batch.run_fleet_batch(spark, files, root).collect())
    assert first == expected == again


def test_lines_do_not_carry_their_file_along(spark):
    files = spark.createDataFrame([("a", bytearray(b"h\n1,x\n"))], "path string, content binary")
    plan = landed.parse_landed(files)._jdf.queryExecution().executedPlan().toString()
    carried = re.search(r"Generate posexplode\(.*\), \[([^\[\]]*)\], true", plan).group(1)
    assert "path" in carried and "_parts" not in carried
