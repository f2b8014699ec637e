"""Hourly products: coverage, the completeness rules and hourly means.

The live hour rule keeps a (serial, hour) group when its reading count times
its most frequent gap (in minutes, ties to the smaller gap) reaches 45.

Everything a group needs is gathered by one aggregation per (serial, hour):
the row count, exact sums and counts of every measure, and the sorted set of
distinct reading seconds (at most 3,600 in an hour, since timestamps are whole
seconds). Gaps between repeated readings are all 0, so they are counted as
``n - distinct seconds`` instead of being stored. The aggregation is partial on
the map side, so a sensor holding a large share of all rows is split over many
tasks by hour and repeated copies collapse before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airq import schema as S
from airq.functions.stats import (exact_count, exact_sum, gaps_of_sorted,
                                  mean_of, merged_sum, modal_value, round_half_even)
from airq.functions.timefns import hour_start
from airq.operators.copies import expand_copies

MIN_COMPLETE_MINUTES = 45


def _sum_cols(measures: list[str]) -> list[Column]:
    return ([exact_sum(m).alias("s_" + m) for m in measures]
            + [exact_count(m).alias("c_" + m) for m in measures])


def rounded_means(measures: list[str], places: dict[str, int] | int = 2) -> list[Column]:
    """Rounded means from the ``s_``/``c_`` columns of :func:`_sum_cols`."""
    def p(m):
        return places if isinstance(places, int) else places.get(m, 2)
    return [round_half_even(mean_of("s_" + m, "c_" + m), p(m)).alias(m) for m in measures]


def first_of(columns: list[str], order: tuple[str, ...] = ("ts", "source_file", "source_pos")) -> Column:
    """Aggregate: the listed fields of the group's first row by ``order``.

    The result is a struct ``(k, m)`` of the ordering key and the fields; the
    minimum of such structs over groups is the first row over their union, so
    per-hour firsts reduce to per-sensor firsts without another scan.
    """
    return F.min(F.struct(F.struct(*order).alias("k"), F.struct(*columns).alias("m")))


def hourly_groups(readings: DataFrame, measures: list[str] | None = None,
                  hour_col: str = "hour", first_cols: list[str] | None = None) -> DataFrame:
    """One row per (serial, hour) with count, gap statistics and measure sums.

    ``readings`` holds non-NULL ``serial`` and ``ts``. Adds ``n``,
    ``secs`` (sorted distinct epoch seconds), ``modal_gap_min``,
    ``covered_min`` and ``complete``, plus ``s_<m>``/``c_<m>`` per measure,
    and ``first`` (see :func:`first_of`) when ``first_cols`` are given.
    """
    measures = measures or []
    df = readings if hour_col in readings.columns else readings.withColumn(hour_col, hour_start("ts"))
    extra = [first_of(first_cols).alias("first")] if first_cols else []
    g = df.groupBy("serial", hour_col).agg(
        F.count(F.lit(1)).alias("n"),
        F.array_sort(F.collect_set(F.unix_seconds("ts"))).alias("secs"),
        *_sum_cols(measures),
        *extra,
    )
    zeros = F.col("n") - F.size("secs")
    modal = modal_value(F.array_sort(gaps_of_sorted("secs")), zeros) / F.lit(60.0)
    g = g.withColumn("modal_gap_min", modal)
    g = g.withColumn("covered_min", F.col("n").cast("double") * F.col("modal_gap_min"))
    return g.withColumn(
        "complete", F.coalesce(F.col("covered_min") >= F.lit(float(MIN_COMPLETE_MINUTES)), F.lit(False)))


def hourly_coverage(readings: DataFrame) -> DataFrame:
    """Per (serial, hour): readings, modal in-hour gap, covered minutes, rule."""
    return hourly_groups(readings).select(
        "serial", "hour", F.col("n").cast("long").alias("n"),
        "modal_gap_min", "covered_min", "complete")


def first_reading(readings: DataFrame, columns: list[str],
                  order: tuple[str, ...] = ("ts", "source_file", "source_pos")) -> DataFrame:
    """Per serial, the listed fields of its first reading by ``order``.

    The smallest first key is found alone, by a hash aggregate over numbers; only the few
    rows that have it are compared by the rest of ``order``. Aggregating text and structs
    over all readings would sort them. Exact repeats tie and carry equal values.
    """
    earliest = readings.groupBy(F.col("serial").alias("_serial")).agg(F.min(order[0]).alias("_first"))
    rows = readings.select("serial", *dict.fromkeys([*order, *columns])).join(
        earliest, (F.col("serial") == F.col("_serial")) & (F.col(order[0]) == F.col("_first")))
    return (rows.groupBy("serial")
            .agg(F.min_by(F.struct(*columns), F.struct(*order)).alias("m"))
            .select("serial", *[F.col("m." + c).alias(c) for c in columns]))


def first_reading_metadata(readings: DataFrame) -> DataFrame:
    """Per serial: its first reading's time and metadata, and its positions."""
    cols = ["ts"] + S.LIVE_METADATA
    first = first_reading(readings, cols)
    positions = (readings.groupBy("serial")
                 .agg(F.count_distinct("latitude", "longitude").alias("n_positions")))
    return (first.join(positions, "serial")
            .select("serial", F.col("ts").alias("first_ts"), *S.LIVE_METADATA,
                    F.col("n_positions").cast("long")))


def hourly_means(readings: DataFrame, measures: list[str] = S.LIVE_HOURLY_MEASURES,
                 metadata: list[str] = S.LIVE_METADATA, places: int = 2) -> DataFrame:
    """Live Level 0 hourly means over complete hours, with first-reading metadata.

    One row per kept (serial, hour): the rounded mean of each measure over its
    non-NULL values, then the metadata of the serial's first reading (even when
    that reading's hour was dropped). Hourly rows are aggregated before the
    metadata join, which is keyed by serial and sized by the number of sensors.
    """
    groups = hourly_groups(readings, measures).where("complete")
    means = groups.select("serial", "hour", *rounded_means(measures, places))
    if not metadata:
        return means
    # A second, column-pruned pass for the metadata is cheaper than comparing
    # (ts, file, position) keys per row inside the hourly aggregate.
    meta = first_reading(readings, metadata)
    return means.join(meta, "serial", "left")


def hourly_means_by_site(readings: DataFrame,
                         measures: tuple[str, ...] = ("pm2_5", "pm10", "temperature", "rh"),
                         site_keys: tuple[str, ...] = ("latitude", "longitude", "is_indoor", "is_public"),
                         ) -> DataFrame:
    """Hourly means split by reported position and flags within kept hours.

    The hour rule still looks at the whole (serial, hour) group; NULL keys
    form their own groups.
    """
    # One aggregate per (serial, hour, position and flags) also collects the
    # group's distinct seconds; a window over the few groups of each hour
    # merges them to apply the hour rule to the whole (serial, hour).
    split = (readings.withColumn("hour", hour_start("ts"))
             .groupBy("serial", "hour", *site_keys)
             .agg(F.count(F.lit(1)).alias("n"),
                  F.collect_set(F.unix_seconds("ts")).alias("secs"),
                  *_sum_cols(list(measures))))
    hour = Window.partitionBy("serial", "hour")
    split = (split.withColumn("hour_n", F.sum("n").over(hour))
             .withColumn("hour_secs", F.array_sort(F.array_distinct(
                 F.flatten(F.collect_list("secs").over(hour))))))
    zeros = F.col("hour_n") - F.size("hour_secs")
    modal = modal_value(F.array_sort(gaps_of_sorted("hour_secs")), zeros) / F.lit(60.0)
    kept = split.where(F.col("hour_n").cast("double") * modal >= F.lit(float(MIN_COMPLETE_MINUTES)))
    return kept.select("serial", "hour", *site_keys, F.col("n").cast("long"),
                       *rounded_means(list(measures)))


# ---------------------------------------------------------------- gaps and cadence

def hour_bounds(readings: DataFrame) -> DataFrame:
    """Per (serial, hour): first and last second, and the previous hour's last.

    The window runs over one row per sensor-hour, so its size per sensor is the
    number of hours it reported, however many readings those hours hold.
    """
    df = readings if "hour" in readings.columns else readings.withColumn("hour", hour_start("ts"))
    g = (df.groupBy("serial", "hour")
         .agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")))
    w = Window.partitionBy("serial").orderBy("hour")
    return g.withColumn("prev_last_ts", F.lag("last_ts").over(w))


def reading_gaps(readings: DataFrame) -> DataFrame:
    """Seconds since the same sensor's previous reading, for every reading.

    Readings are ordered by (ts, source_file, source_pos); the first reading
    of a sensor has a NULL gap and repeats give 0. Copies that tie on all
    three keys are identical, so they are first collapsed into one keyed row
    with a count (a partial aggregate). The ordering window then runs over
    keyed rows partitioned by (serial, hour), so a busy sensor spreads over
    many tasks, and the first key of each hour takes its predecessor from
    :func:`hour_bounds`. Finally every key is expanded back into its copies:
    the first gets the gap, the others 0, and large copy groups are expanded
    in chunks spread over tasks.
    """
    keys = (readings.withColumn("hour", hour_start("ts"))
            .groupBy("serial", "hour", "ts", "source_file", "source_pos")
            .agg(F.count(F.lit(1)).alias("copies")))
    w = Window.partitionBy("serial", "hour").orderBy("ts", "source_file", "source_pos")
    bounds = hour_bounds(keys).select("serial", "hour", "prev_last_ts")
    keys = keys.withColumn("prev_ts", F.lag("ts").over(w))
    keys = keys.join(bounds, ["serial", "hour"], "left")
    prev = F.coalesce(F.col("prev_ts"), F.col("prev_last_ts"))
    keys = keys.withColumn("first_gap", F.unix_seconds("ts") - F.unix_seconds(prev))
    rows = expand_copies(keys.select("serial", "ts", "source_file", "source_pos", "copies", "first_gap"))
    gap = F.when(F.col("copy") == 0, F.col("first_gap")).otherwise(F.lit(0).cast("long"))
    return rows.select("serial", "ts", "source_file", "source_pos", gap.alias("gap_s"))


def _series_items(readings: DataFrame) -> DataFrame:
    """Per sensor-hour, one exploded row per gap item, count marker and hour edge.

    ``kind`` is ``gap`` (an in-hour gap ``gap_s`` seen ``k`` times, repeats
    included as gap 0), ``count`` (``k`` readings) or ``edge`` (the hour's
    first and last second in ``t``, for the gaps between hours). Everything
    downstream forks from this one aggregate and explode, so the per-hour
    aggregation and its shuffle run once.
    """
    g = (readings.withColumn("hour", hour_start("ts"))
         .groupBy("serial", "hour")
         .agg(F.count(F.lit(1)).alias("n"),
              F.array_sort(F.collect_set(F.unix_seconds("ts"))).alias("secs")))
    item = "struct<kind:string,gap_s:bigint,k:bigint,t:bigint,first:boolean>"

    def mk(kind, gap, k, t, first):
        return F.struct(F.lit(kind).alias("kind"), gap.cast("bigint").alias("gap_s"),
                        k.cast("bigint").alias("k"), t.cast("bigint").alias("t"),
                        F.lit(first).alias("first"))
    none = F.lit(None)
    zeros = F.col("n") - F.size("secs")
    items = F.concat(
        F.transform(gaps_of_sorted("secs"), lambda x: mk("gap", x, F.lit(1), none, False)),
        F.when(zeros > 0, F.array(mk("gap", F.lit(0), zeros, none, False)))
         .otherwise(F.array().cast(f"array<{item}>")),
        F.array(mk("count", none, F.col("n"), none, False),
                mk("edge", none, F.lit(0), F.col("secs")[0], True),
                mk("edge", none, F.lit(0), F.element_at("secs", -1), False)))
    return g.select("serial", "hour", F.explode(items).alias("i")).select("serial", "hour", "i.*")


def serial_gap_histogram(readings: DataFrame) -> DataFrame:
    """Per (serial, gap seconds): how often that gap occurs in the sensor's series."""
    items = _series_items(readings)
    within = items.where(F.col("kind") == "gap").select("serial", "gap_s", "k")
    edges = items.where(F.col("kind") == "edge").select("serial", "hour", "t", "first")
    w = Window.partitionBy("serial").orderBy("hour", F.col("first").desc())
    cross = (edges.withColumn("prev_t", F.lag("t").over(w))
             .where(F.col("first") & F.col("prev_t").isNotNull())
             .select("serial", (F.col("t") - F.col("prev_t")).alias("gap_s"),
                     F.lit(1).cast("long").alias("k")))
    return (within.unionByName(cross)
            .groupBy("serial", "gap_s").agg(F.sum("k").alias("k")))


def device_cadence(readings: DataFrame) -> DataFrame:
    """Per serial: modal gap in minutes (ties to the smaller), counts, share."""
    hist = serial_gap_histogram(readings)
    best = (hist.groupBy("serial")
            .agg(F.max(F.struct("k", (-F.col("gap_s")).alias("neg_gap"))).alias("b"),
                 F.sum("k").alias("n_gaps")))
    counts = (_series_items(readings).where(F.col("kind") == "count")
              .groupBy("serial").agg(F.sum("k").alias("n_readings")))
    out = counts.join(best, "serial", "left")
    n_gaps = F.coalesce(F.col("n_gaps"), F.lit(0)).cast("long")
    return out.select(
        "serial",
        (-F.col("b.neg_gap") / F.lit(60.0)).alias("cadence_min"),
        F.col("n_readings").cast("long"),
        n_gaps.alias("n_gaps"),
        F.try_divide(F.col("b.k").cast("double"), n_gaps.cast("double")).alias("share"),
    )


def completeness_rules(readings: DataFrame) -> DataFrame:
    """Hour-scope rule next to the device-cadence rule for every sensor hour."""
    cov = hourly_coverage(readings)
    cad = device_cadence(readings).select("serial", "cadence_min")
    df = cov.join(cad, "serial", "left")
    cadence_rule = F.coalesce(
        F.col("n").cast("double") * F.col("cadence_min") >= F.lit(float(MIN_COMPLETE_MINUTES)),
        F.lit(False))
    return df.select("serial", "hour", "n", F.col("complete").alias("hour_rule"),
                     cadence_rule.alias("cadence_rule"),
                     (F.col("complete") != cadence_rule).alias("disagree"))


# ---------------------------------------------------------------- legacy (file cadence)

def legacy_hourly_means(readings: DataFrame,
                        measures: list[str] = S.LEGACY_MEASURES,
                        metadata: list[str] = S.LEGACY_METADATA) -> DataFrame:
    """Legacy hourly table under the file-cadence rule.

    A reading is kept when its (serial, hour) row count times its file's
    cadence reaches 45 minutes (NULL cadence fails). Rows are first reduced to
    one per (serial, hour, file) with exact sums, so the rule and the means
    need no per-row window. Metadata is that of a file, so it can be part of the
    key, which spares comparing it for every reading. Mass and particle size round to 2 places; number
    concentrations, temperature, humidity and cadence to 1; calibration-factor
    placeholders are NULL.
    """
    df = readings.where(F.col("ts").isNotNull()).withColumn("hour", hour_start("ts"))
    by_file = df.groupBy("serial", "hour", "cadence_min", "file_name", *metadata).agg(
        F.count(F.lit(1)).alias("k"), *_sum_cols(measures), F.min("ts").alias("first_ts"))
    # Both windows run over one row per (serial, hour, file); the per-serial
    # one carries the sensor's first reading to every hour, the per-hour one
    # the hour's row count. One exchange on serial serves both.
    first = F.min(F.struct("first_ts", "file_name", F.struct(*metadata).alias("m")))
    by_file = (by_file.withColumn("f", first.over(Window.partitionBy("serial")))
              .withColumn("entry_count", F.sum("k").over(Window.partitionBy("serial", "hour"))))
    kept = by_file.where(F.col("entry_count").cast("double") * F.col("cadence_min")
                        >= F.lit(float(MIN_COMPLETE_MINUTES)))
    agg = kept.groupBy("serial", "hour").agg(
        *[merged_sum("s_" + m).alias("s_" + m) for m in measures],
        *[F.sum("c_" + m).alias("c_" + m) for m in measures],
        exact_sum("cadence_min", F.col("k")).alias("s_cadence_min"),
        F.sum("k").alias("c_cadence_min"),
        F.first("entry_count").alias("entry_count"),
        F.first("f").alias("f"),
    )
    one_place = set(S.COUNT + S.MET + ["cadence_min"])
    places = {m: (1 if m in one_place else 2) for m in measures + ["cadence_min"]}
    return agg.select(
        "serial", "hour", *rounded_means(measures + ["cadence_min"], places),
        F.col("entry_count").cast("double").alias("entry_count"),
        F.lit(None).cast("double").alias("pm2_5_cf"),
        F.lit(None).cast("double").alias("pm10_cf"),
        *[F.col("f.m." + c).alias(c) for c in metadata],
    )
