"""Legacy self-describing CSV exports.

A file holds seven ``key,value`` preamble lines (the value is everything after
the first comma, so names may hold commas), a blank line, a row of column names,
a row of units, and then one reading per line. Body columns are bound by header
name because files differ in column order and may carry extra columns.

The CSV reader cannot skip a preamble, so each file is read whole (a file is
one device and date range, small next to a task) and split into lines with
array expressions. Everything per file, including its reporting cadence, is
computed inside that file's row before the readings are exploded, so parsing
needs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airq import schema as S
from airq.sources.tables import file_base_name, landed_before
from airq.functions.parsing import (parse_bool_text, parse_int,
                                    parse_legacy_timestamp, parse_number,
                                    parse_serial, trim_space)
from airq.functions.stats import gaps_of_sorted, modal_value

# 1-based line numbers of the fixed parts of an export.
PREAMBLE_LINES = 7
NAME_ROW = 9
UNIT_ROW = 10
FIRST_READING_ROW = 11
EXPORTS_PER_TASK = 16

TIMESTAMP_HEADER = "Timestamp"
STATUS_HEADER = "Device Status"


def read_export_files(spark: SparkSession, path: str,
                      pattern: str | None = "*.csv", before: str | None = None) -> DataFrame:
    """Landed export files under ``path`` as ``(file_name, content)`` rows."""
    df = landed_before(spark.read, pattern, before).text(path, wholetext=True)
    return df.select(
        file_base_name(F.input_file_name()).alias("file_name"),
        F.col("value").alias("content"))


def spread_exports(files: DataFrame) -> DataFrame:
    """Export files dealt to tasks of about :data:`EXPORTS_PER_TASK`.

    A file holds thousands of readings, so what one task stores of many files is far more
    than what it reads.
    """
    return files.repartition(max(1, -(-files.count() // EXPORTS_PER_TASK)), "file_name")


def _line(lines: Column, n: int) -> Column:
    return F.try_element_at(lines, F.lit(n))


def _preamble_value(lines: Column, key: str) -> Column:
    """Text after the first comma of the preamble line whose key matches."""
    pre = F.slice(lines, 1, PREAMBLE_LINES)
    hit = F.try_element_at(
        F.filter(pre, lambda l: F.substring_index(l, ",", 1) == F.lit(key)), F.lit(1))
    comma = F.instr(hit, ",")
    return F.when(comma > 0, F.substring(hit, comma + 1, F.length(hit)))


def split_export(files: DataFrame) -> DataFrame:
    """Per file: lines (CR dropped), preamble values, header names and units.

    Adds ``lines``, ``names``, ``units``, ``readings`` (non-empty body lines)
    and one ``pre_<key>`` column per preamble key.
    """
    # Splitting on an optional CR before each LF drops every line-end CR; a
    # final CR without LF is removed from the text first.
    lines = F.split(F.regexp_replace(F.col("content"), "\r$", ""), r"\r?\n")
    df = files.withColumn("lines", lines)
    ln = F.col("lines")
    body = F.slice(ln, FIRST_READING_ROW, F.greatest(F.size(ln) - (FIRST_READING_ROW - 1), F.lit(0)))
    df = df.select(
        "*",
        *[_preamble_value(ln, k).alias("pre_" + k) for k in S.EXPORT_PREAMBLE_KEYS],
        F.transform(F.split(F.coalesce(_line(ln, NAME_ROW), F.lit("")), ","), lambda x: trim_space(x)).alias("names"),
        F.transform(F.split(F.coalesce(_line(ln, UNIT_ROW), F.lit("")), ","), lambda x: trim_space(x)).alias("units"),
        F.array_remove(body, F.lit("")).alias("readings"),
    )
    return df


def _cell(cells: Column, idx: Column) -> Column:
    return F.when(idx > 0, F.try_element_at(cells, idx))


def _timed_seconds(readings: Column, ts_idx: Column) -> Column:
    """Ascending epoch seconds of the readings whose time parses."""
    secs = F.transform(
        readings,
        lambda l: F.unix_seconds(parse_legacy_timestamp(_cell(F.split(l, ","), ts_idx))))
    return F.array_sort(F.filter(secs, lambda s: s.isNotNull()))


def file_cadence_minutes(sorted_seconds: Column) -> Column:
    """Most frequent gap in minutes, ties to the smaller; NULL under two readings."""
    gaps = F.array_sort(gaps_of_sorted(sorted_seconds))
    return modal_value(gaps) / F.lit(60.0)


def export_readings(files: DataFrame) -> DataFrame:
    """Canonical typed readings of every export, stamped with file metadata.

    One row per non-empty reading line; ``source_pos`` is the 0-based index
    among a file's readings and ``cadence_min`` the file's modal gap.
    """
    df = split_export(files)
    idx = {h: F.array_position("names", h).cast("int") for h in S.EXPORT_HEADER_NAMES}
    df = df.select(
        "file_name", "readings",
        *[i.alias("i_" + str(n)) for n, i in enumerate(idx.values())],
        F.coalesce(parse_serial(F.col("pre_serial")), F.lit(0).cast("long")).alias("serial"),
        F.col("pre_device_id").alias("device_id"),
        F.col("pre_model").alias("model"),
        F.col("pre_friendlyName").alias("site_name"),
        F.lit(None).cast("string").alias("country"),
        parse_bool_text("pre_is_indoor").alias("is_indoor"),
        parse_number("pre_latitude").alias("latitude"),
        parse_number("pre_longitude").alias("longitude"),
    )
    pos = {h: F.col("i_" + str(n)) for n, h in enumerate(S.EXPORT_HEADER_NAMES)}
    df = df.withColumn("cadence_min",
                       file_cadence_minutes(_timed_seconds(F.col("readings"), pos[TIMESTAMP_HEADER])))
    exploded = df.select("*", F.posexplode("readings").alias("source_pos", "line")).drop("readings")
    cells = F.split(F.col("line"), ",")
    out = exploded.select(
        "file_name",
        F.col("source_pos").cast("long"),
        "serial", "device_id", "model", "site_name", "country", "is_indoor",
        "latitude", "longitude",
        parse_legacy_timestamp(_cell(cells, pos[TIMESTAMP_HEADER])).alias("ts"),
        *[parse_number(_cell(cells, pos[h])).alias(c) for h, c in S.EXPORT_BODY_COLUMNS.items()],
        parse_int(_cell(cells, pos[STATUS_HEADER])).alias("status"),
        "cadence_min",
    )
    return out


def export_metadata(files: DataFrame) -> DataFrame:
    """One row of device metadata per export file, from its preamble."""
    df = split_export(files)
    return df.select(
        "file_name",
        F.col("pre_device_id").alias("device_id"),
        F.col("pre_model").alias("model"),
        parse_serial(F.col("pre_serial")).alias("serial"),
        F.col("pre_friendlyName").alias("friendly_name"),
        parse_bool_text("pre_is_indoor").alias("is_indoor"),
        parse_number("pre_latitude").alias("latitude"),
        parse_number("pre_longitude").alias("longitude"),
        F.size("readings").cast("long").alias("n_readings"),
    )


def export_header_names(files: DataFrame) -> DataFrame:
    """One row per file and name cell, with the unit and the display name."""
    df = split_export(files).select("file_name", "names", "units")
    df = df.select("file_name", "units", F.posexplode("names").alias("position", "name"))
    unit = F.coalesce(F.try_element_at("units", F.col("position") + 1), F.lit(""))
    return df.select(
        "file_name",
        F.col("position").cast("int"),
        "name",
        unit.alias("unit"),
        F.when(unit == F.lit(""), F.col("name"))
        .otherwise(F.concat("name", F.lit(" ("), unit, F.lit(")"))).alias("display_name"),
    )


def export_file_summary(files: DataFrame) -> DataFrame:
    """Per file: readings, timed readings, cadence, span, bad cells, line ends."""
    df = split_export(files)
    idx = {h: F.array_position("names", h).cast("int") for h in S.EXPORT_HEADER_NAMES}
    secs = _timed_seconds(F.col("readings"), idx[TIMESTAMP_HEADER])
    measure_idx = F.array(*[idx[h] for h in S.EXPORT_BODY_COLUMNS])

    def bad_cells(line: Column) -> Column:
        cells = F.split(line, ",")
        return F.size(F.filter(
            F.transform(measure_idx, lambda i: trim_space(_cell(cells, i))),
            lambda c: ~F.lower(c).isin("", "nan") & parse_number(c).isNull()))

    known = F.array(*[F.lit(h) for h in S.EXPORT_HEADER_NAMES])
    return df.select(
        "file_name",
        F.size("readings").cast("long").alias("n_readings"),
        F.size(secs).cast("long").alias("n_timed"),
        file_cadence_minutes(secs).alias("cadence_min"),
        F.timestamp_seconds(F.try_element_at(secs, F.lit(1))).alias("first_ts"),
        F.timestamp_seconds(F.try_element_at(secs, F.lit(-1))).alias("last_ts"),
        F.aggregate(F.transform("readings", bad_cells), F.lit(0).cast("long"),
                    lambda acc, x: acc + x.cast("long")).alias("n_bad_cells"),
        F.contains(F.col("content"), F.lit("\r\n")).alias("crlf"),
        F.filter("names", lambda n: ~F.array_contains(known, n)).alias("extra_columns"),
    )


def parse_export_file_name(file_name: Column | str) -> dict[str, Column]:
    """Serial and date range from ``<serial>_<start day>_<end day>.csv``."""
    fn = F.col(file_name) if isinstance(file_name, str) else file_name
    m = r"^([^_]*)_([^_]*)_([^_.]*)"
    return {
        "serial": F.regexp_extract(fn, m, 1).try_cast("bigint"),
        "start_day": F.try_to_date(F.regexp_extract(fn, m, 2), "yyyy-MM-dd"),
        "end_day": F.try_to_date(F.regexp_extract(fn, m, 3), "yyyy-MM-dd"),
    }


# ---------------------------------------------------------------- writing exports

def _text(c: Column) -> Column:
    return F.coalesce(c.cast("string"), F.lit(""))


def export_lines(readings: DataFrame, names: DataFrame) -> DataFrame:
    """Lines of one self-describing export per serial, with their order keys.

    ``readings`` are timed Level 0 readings; ``names`` maps ``device_id`` to
    ``friendly_name`` (the registry). Each file holds the seven preamble lines
    (device id, model and serial, registry name or empty, indoor flag and
    position of the first reading), a blank line, the name and unit rows, and
    one line per reading in (ts, source_file, source_pos) order. Returns
    ``file_name``, ``serial``, ``k_section``, ``k_line``, ``k_ts``,
    ``k_file``, ``k_pos`` and ``text``.
    """
    from airq.functions.parsing import bool_text
    from airq.functions.timefns import format_export_timestamp
    from airq.operators.hourly import first_reading

    meta_cols = ["device_id", "model", "is_indoor", "latitude", "longitude"]
    first = first_reading(readings, meta_cols)
    span = readings.groupBy("serial").agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    files = (first.join(span, "serial")
             .join(names.select("device_id", "friendly_name"), "device_id", "left")
             .withColumn("file_name", F.concat(
                 F.col("serial").cast("string"), F.lit("_"),
                 F.date_format("first_ts", "yyyy-MM-dd"), F.lit("_"),
                 F.date_format("last_ts", "yyyy-MM-dd"), F.lit(".csv"))))
    head_values = [F.col("device_id"), F.col("model"), F.col("serial").cast("string"),
                   F.col("friendly_name"), bool_text("is_indoor"), F.col("latitude"),
                   F.col("longitude")]
    head = [F.concat(F.lit(k + ","), _text(v)) for k, v in zip(S.EXPORT_PREAMBLE_KEYS, head_values)]
    head += [F.lit(""), F.lit(",".join(S.EXPORT_HEADER_NAMES)), F.lit(",".join(S.EXPORT_UNITS))]
    preamble = files.select(
        "file_name", "serial",
        F.posexplode(F.array(*head)).alias("k_line", "text")).select(
        "file_name", "serial", F.lit(0).alias("k_section"), "k_line",
        F.lit(None).cast("timestamp").alias("k_ts"), F.lit(None).cast("string").alias("k_file"),
        F.lit(None).cast("long").alias("k_pos"), "text")
    cells = [format_export_timestamp("ts")] + [_text(F.col(c)) for c in S.EXPORT_BODY_COLUMNS.values()]
    body = readings.join(files.select("serial", "file_name"), "serial").select(
        "file_name", "serial", F.lit(1).alias("k_section"), F.lit(0).alias("k_line"),
        F.col("ts").alias("k_ts"), F.col("source_file").alias("k_file"),
        F.col("source_pos").alias("k_pos"),
        F.concat_ws(",", *cells, F.lit("")).alias("text"))
    return preamble.unionByName(body)


EXPORT_LINE_ORDER = ("k_section", "k_line", "k_ts", "k_file", "k_pos")


def write_exports(readings: DataFrame, names: DataFrame, path: str) -> list[str]:
    """Write one legacy export file per serial under ``path``."""
    from airq.sources.text_files import write_text_files
    return write_text_files(export_lines(readings, names), path, "file_name", EXPORT_LINE_ORDER)
