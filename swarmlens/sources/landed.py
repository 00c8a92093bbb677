"""Parsing landed raw CSV files into typed event rows.

Landed files arrive as rows of (path, modification_time, length, content), the
shape of Spark's `binaryFile` source, with Windows-1251 bytes in `content`.
Everything here is column expressions over those rows: the bytes are decoded,
split into lines with `posexplode`, and each line into fields, so one file's
lines are parsed where its row is read and no file passes through the driver.

Spark's `decode` accepts Windows-1251 only behind a legacy session switch, so
the bytes are decoded as ISO-8859-1 (one char per byte) and the upper half is
mapped to Windows-1251 characters with `translate`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from swarmlens.schema import EVENT_COLUMNS, EVENT_HEADER, EVENT_SCHEMA


def _cp1251_map() -> tuple[str, str]:
    """Latin-1 stand-ins for bytes 0x80-0xFF and their Windows-1251 characters.

    Byte 0x98 has no character in Windows-1251 and is left as it is.
    """
    src, dst = [], []
    for b in range(0x80, 0x100):
        try:
            ch = bytes([b]).decode("cp1251")
        except UnicodeDecodeError:
            continue
        src.append(chr(b))
        dst.append(ch)
    return "".join(src), "".join(dst)


_CP1251_SRC, _CP1251_DST = _cp1251_map()

# Numeric text accepted for integer columns and for double columns. `$` would also allow a final line end.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
DOUBLE_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def decode_cp1251(content: Column | str) -> Column:
    """Windows-1251 bytes as a string."""
    c = F.col(content) if isinstance(content, str) else content
    return F.translate(F.decode(c, "ISO-8859-1"), _CP1251_SRC, _CP1251_DST)


def _lines(files: DataFrame, with_fields: bool, of_file: dict[str, Column] | None = None) -> DataFrame:
    """Lines of all files; `of_file` adds columns worked out once per file from its parts, the array `_parts`."""

    def entry(raw):
        line = F.when(raw.endswith("\r"), F.substring(raw, F.lit(1), F.length(raw) - 1)).otherwise(raw)
        fields = [line.alias("line"), (raw == "").alias("empty")]
        if with_fields:
            # Splitting into fields inside the generator lets later filters read the
            # fields instead of re-splitting the line for every reference.
            fields.append(F.split(line, ",", -1).alias("fields"))
        return F.struct(*fields)

    parts = files.select("path", F.split(decode_cp1251("content"), "\n", -1).alias("_parts"))
    # Worked out before the lines are dealt out, or each line would carry its whole file along.
    parts = parts.select("path", "_parts", F.size("_parts").alias("_n"), *[value.alias(name) for name, value in (of_file or {}).items()])
    # The outer form keeps Spark from inferring a filter that decodes every file again.
    exploded = parts.select(
        "path",
        "_n",
        *(of_file or {}),
        F.posexplode_outer(F.transform("_parts", entry)).alias("_pos", "_e"),
    )
    # The last piece is a line only when the file does not end with LF.
    kept = exploded.where(
        F.col("_pos").isNotNull() & ((F.col("_pos") < F.col("_n") - 1) | ~F.col("_e.empty"))
    )
    cols = ["path", (F.col("_pos") + 1).cast("long").alias("line_no"), F.col("_e.line").alias("line")]
    if with_fields:
        cols.append(F.col("_e.fields").alias("_f"))
    return kept.select(*cols, *(of_file or {}))


def file_lines(files: DataFrame) -> DataFrame:
    """One row per line of every file: path, line_no (1-based), line without its end.

    Lines end at LF, minus one CR before it; text after the last LF is a last
    line, and an empty file has no lines.
    """
    return _lines(files, with_fields=False)


def _field(fields: Column, i: int) -> Column:
    return F.try_element_at(fields, F.lit(i + 1))


def _is_null_text(text: Column) -> Column:
    return text.isNull() | (text == "") | (text == "\\N")


def _parse(text: Column, dtype: T.DataType) -> Column:
    """Typed value of one field: NULL when empty, \\N, or not a valid number of the type."""
    if isinstance(dtype, T.StringType):
        return F.when(~_is_null_text(text), text)
    pattern = DOUBLE_PATTERN if isinstance(dtype, T.DoubleType) else INTEGER_PATTERN
    return F.when(text.rlike(pattern), text.try_cast(dtype))


def parsed_fields(files: DataFrame, include_header: bool = False) -> DataFrame:
    """Data lines (after each file's header) with their typed fields and validity flags.

    Gives path, line_no, line, the ten event columns, `n_fields`, and
    `bad_columns`: names of present numeric fields among the first ten that are
    not valid numbers of their type. With `include_header` the header lines are
    kept too (their fields parsed like any other line).
    """
    data = _lines(files, with_fields=True)
    if not include_header:
        data = data.where(F.col("line_no") > 1)
    fields = F.col("_f")
    typed, bad = [], []
    for i, field in enumerate(EVENT_SCHEMA):
        text = _field(fields, i)
        value = _parse(text, field.dataType)
        typed.append(value.alias(field.name))
        if not isinstance(field.dataType, T.StringType):
            bad.append(F.when(~_is_null_text(text) & value.isNull(), F.lit(field.name)))
    # Joined names, then split: stays inside generated code, unlike an array filter.
    joined = F.concat_ws(",", *bad)
    bad_columns = F.when(joined == "", F.array().cast("array<string>")).otherwise(F.split(joined, ","))
    return data.select(
        "path",
        "line_no",
        "line",
        *typed,
        F.size("_f").alias("n_fields"),
        bad_columns.alias("bad_columns"),
    )


def parse_landed(files: DataFrame) -> DataFrame:
    """Typed event rows of landed files: path, line_no and the ten event columns."""
    return parsed_fields(files).select("path", "line_no", *EVENT_COLUMNS)


def fields_by_header(files: DataFrame, columns: list[str]) -> DataFrame:
    """Every line with the typed values of `columns`, found by the names in its own file's first line.

    Gives path, line_no, `_missing` (the columns that the first line does not name) and the columns.
    Names are compared exactly, and of equal names the first counts. Header lines are kept.
    """
    head = F.get("_parts", F.lit(0))
    names = F.split(F.when(head.endswith("\r"), F.substring(head, F.lit(1), F.length(head) - 1)).otherwise(head), ",", -1)
    lines = _lines(files, with_fields=True, of_file={"_at": F.array(*[F.array_position(names, c).cast("int") - 1 for c in columns])})
    place = lambda k: F.get("_at", F.lit(k))
    missing = F.filter(F.array(*[F.when(place(k) < 0, c) for k, c in enumerate(columns)]), lambda c: c.isNotNull())
    values = [_parse(F.get("_f", place(k)), EVENT_SCHEMA[c].dataType).alias(c) for k, c in enumerate(columns)]
    return lines.select("path", "line_no", missing.alias("_missing"), *values)


def is_rejected() -> Column:
    """A data line is malformed when it has not ten fields or has a bad numeric field."""
    return (F.col("n_fields") != len(EVENT_COLUMNS)) | (F.size("bad_columns") > 0)


def rejected_lines(files: DataFrame) -> DataFrame:
    """Malformed data lines: path, line_no, n_fields, bad_columns and the decoded raw line."""
    return (
        parsed_fields(files)
        .where(is_rejected())
        .select("path", "line_no", F.col("n_fields").cast("int"), "bad_columns", F.col("line").alias("raw_line"))
    )


def file_checks(files: DataFrame) -> DataFrame:
    """Per landed file: data lines, header check, rejected lines and the file it re-sends.

    A file re-sends the earliest other file (by modification time, then path)
    with identical content — compared by SHA-256 digest and length — when that
    file comes first; empty files are never re-sends.
    """
    meta = files.select(
        "path", "modification_time", "length", F.sha2("content", 256).alias("_digest")
    )
    first = _resent_of(meta)
    # Header check and line counts from one decoding pass over each file.
    is_data = F.col("line_no") > 1
    per_file = parsed_fields(files, include_header=True).groupBy("path").agg(
        F.bool_or((F.col("line_no") == 1) & (F.col("line") == EVENT_HEADER)).alias("_header_ok"),
        F.count_if(is_data).alias("_data_lines"),
        F.count_if(is_data & is_rejected()).alias("_rejected"),
    )
    out = first.join(per_file, "path", "left")
    return out.select(
        "path",
        "length",
        F.coalesce("_data_lines", F.lit(0)).cast("long").alias("data_lines"),
        F.coalesce("_header_ok", F.lit(False)).alias("header_ok"),
        F.coalesce("_rejected", F.lit(0)).cast("long").alias("rejected_lines"),
        "resent_of",
    )


def _resent_of(meta: DataFrame) -> DataFrame:
    """The rows of `meta` and resent_of: the earliest other path with the same digest and length.

    The earliest path per digest is a minimum, combined before the shuffle, and
    empty files take no part, so no task gathers a group of equal files.
    """
    earliest = F.min(F.struct("modification_time", "path"))
    firsts = (
        meta.where(F.col("length") > 0)
        .groupBy("_digest", "length")
        .agg(earliest.alias("_first"), F.count("*").alias("_n"))
        .where(F.col("_n") > 1)
        .select("_digest", "length", F.col("_first.path").alias("_first_path"))
    )
    return meta.join(firsts, ["_digest", "length"], "left").select(
        *meta.columns, F.when(F.col("_first_path") != F.col("path"), F.col("_first_path")).alias("resent_of")
    )


def daily_fleet_report(files: DataFrame) -> DataFrame:
    """Per landing date: files, re-sent files, and the fleet's figures from files that came first.

    zones_to_date counts each processed zone once, from the first date it was reported on.
    """
    meta = files.select("path", "modification_time", "length", F.sha2("content", 256).alias("_digest"))
    dated = _resent_of(meta).select("path", F.to_date("modification_time").alias("landing_date"), F.col("resent_of").isNotNull().alias("_again"))
    by_date = dated.groupBy("landing_date").agg(F.count("*").alias("files"), F.count_if("_again").alias("resent_files"))
    rows = parse_landed(files).join(dated.where("not _again"), "path")
    worker = F.col("drone_id") >= 0
    battery = F.when(worker & ~F.isnan("battery"), F.col("battery"))
    figures = rows.groupBy("landing_date").agg(
        F.count("*").alias("events"),
        F.count_if(F.col("event_type") == "drone_disabled").alias("failures"),
        F.avg(battery).alias("avg_battery"),
    )
    # Distinct drones and zones are reduced before they are counted, so no task gathers a day's.
    drones = rows.where(worker).select("landing_date", "drone_id").distinct().groupBy("landing_date").agg(F.count("*").alias("active_drones"))
    done = rows.where((F.col("event_type") == "zone_processed") & (F.col("zone_id") >= 0)).select("landing_date", "zone_id").distinct()
    zones = done.groupBy("landing_date").agg(F.count("*").alias("processed_zones"))
    new = done.groupBy("zone_id").agg(F.min("landing_date").alias("landing_date")).groupBy("landing_date").agg(F.count("*").alias("_new"))
    out = by_date
    for table in (figures, drones, zones, new):
        out = out.join(table, "landing_date", "left")
    counts = ["events", "active_drones", "failures", "processed_zones", "_new"]
    # One row per date from here on.
    to_date = F.sum("_new").over(Window.orderBy("landing_date")).alias("zones_to_date")
    return out.na.fill(0, counts).select(
        "landing_date", "files", "resent_files", "events", "active_drones", "failures", "avg_battery", "processed_zones", to_date
    )
