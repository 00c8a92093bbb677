"""Landed-file parsing equals a plain Python parser written from the same rules."""

import math
import os
import re

import pyarrow.parquet as pq
import pytest

from table_rows import data_root, rows_of
from swarmlens.schema import EVENT_HEADER, EVENT_SCHEMA
from swarmlens.sources import landed, tables

# Windows-1251 decoding byte by byte; 0x98 has no character and stays as U+0098.
DECODE = [chr(0x98) if b == 0x98 else bytes([b]).decode("cp1251") for b in range(256)]
INT = re.compile(r"[+-]?[0-9]+")
DOUBLE = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
INT_RANGE = {"int": (-(2**31), 2**31 - 1), "bigint": (-(2**63), 2**63 - 1)}


def lines_of(content: bytes) -> list[str]:
    parts = "".join(DECODE[b] for b in content).split("\n")
    if parts[-1] == "":
        parts = parts[:-1]
    return [p[:-1] if p.endswith("\r") else p for p in parts]


def parse_field(text, kind):
    if text is None or text == "" or text == "\\N":
        return None, False
    if kind == "string":
        return text, False
    if kind == "double":
        if DOUBLE.fullmatch(text):
            return float(text), False
        return None, True
    lo, hi = INT_RANGE[kind]
    if INT.fullmatch(text) and lo <= int(text) <= hi:
        return int(text), False
    return None, True


def brute_force(files):
    parsed, rejects, checks = [], [], []
    ordered = sorted(files, key=lambda f: (f["modification_time"], f["path"]))
    for f in files:
        lines = lines_of(f["content"])
        rejected = 0
        for i, line in enumerate(lines[1:], start=2):
            fields = line.split(",")
            values, bad = [], []
            for j, field in enumerate(EVENT_SCHEMA):
                text = fields[j] if j < len(fields) else None
                value, is_bad = parse_field(text, field.dataType.simpleString())
                values.append(value)
                if is_bad:
                    bad.append(field.name)
            parsed.append((f["path"], i, *values))
            if len(fields) != 10 or bad:
                rejected += 1
                rejects.append((f["path"], i, len(fields), tuple(bad), line))
        same = [g for g in ordered if g["content"] == f["content"]]
        resent = same[0]["path"] if f["length"] > 0 and same[0]["path"] != f["path"] else None
        header_ok = bool(lines) and lines[0] == EVENT_HEADER
        checks.append((f["path"], f["length"], max(len(lines) - 1, 0), header_ok, rejected, resent))
    return parsed, rejects, checks


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_parsing_equals_brute_force(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    files = pq.read_table(os.path.join(data_dir, "landed_files.parquet")).to_pylist()
    parsed, rejects, checks = brute_force(files)
    df = tables.landed_files(spark, data_dir)
    assert rows_of(landed.parse_landed(df).collect()) == rows_of(parsed)
    got_rejects = [(r.path, r.line_no, r.n_fields, tuple(r.bad_columns), r.raw_line) for r in landed.rejected_lines(df).collect()]
    assert sorted(got_rejects) == sorted(rejects)
    assert rows_of(landed.file_checks(df).collect()) == rows_of(checks)
    assert not any(isinstance(v, float) and math.isnan(v) for row in parsed for v in row)
