"""Time handling: parsed sample times, the per-site clock, cadence, gaps and time weights.

Each site's samples, across all its files and days, form one clock that never
resets. Ordering a site's instants with one window would put a whole site (one
site may hold a third of the fleet's rows) into one task, so the clock is cut
into fixed time buckets: the previous instant is found inside the bucket, and for
a bucket's first instant it is the latest instant of the previous non-empty
bucket, taken from a small per-bucket table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storagewatt.functions.timeparse import local_midnight_micros, with_sample_time

DEFAULT_BUCKET_SECONDS = 3600
# Interval assumed when a site has no intervals at all (one sample), in seconds.
FALLBACK_CADENCE_S = 60.0
# Gap threshold: max(floor, multiplier x median).
GAP_FLOOR_S = 300.0
GAP_MULTIPLIER = 3.0
US = 1_000_000


def parsed_samples(
    telemetry: DataFrame,
    sites: DataFrame,
    extra_cols: list[str] | None = None,
    place_ambiguous: bool = False,
) -> DataFrame:
    """Telemetry rows with their parsed time (see ``with_sample_time``) in the site's zone."""
    cols = ["file_id", "row_no", "site_id", "ts_text"] + list(extra_cols or [])
    site_zones = sites.select("site_id", "timezone")
    return with_sample_time(
        telemetry.select(*cols).join(site_zones, "site_id", "left"), "ts_text", "timezone", place_ambiguous
    )


def sample_times(telemetry: DataFrame, sites: DataFrame) -> DataFrame:
    """Every telemetry row with its instant, site wall time and local day (nulls when not placed)."""
    return parsed_samples(telemetry, sites).select(
        "file_id", "row_no", "site_id", F.col("ts_text").alias("timestamp_text"), "ts", "local_time", "day"
    )


def unparsable_timestamps(telemetry: DataFrame, sites: DataFrame) -> DataFrame:
    """Rows whose time text is null or not valid time text: file_id, row_no, site_id, timestamp_text."""
    return (
        parsed_samples(telemetry, sites)
        .filter(~F.col("time_valid"))
        .select("file_id", "row_no", "site_id", F.col("ts_text").alias("timestamp_text"))
    )


def ambiguous_local_times(telemetry: DataFrame, sites: DataFrame) -> DataFrame:
    """Naive wall times the site zone repeats or skips: site_id, timestamp_text, kind, n_rows."""
    # A site's rows with one text share one verdict, so the verdict is taken per
    # (site, text) group and the groups without one are dropped after the
    # aggregation; a filter on the verdict before it would be pushed into the time
    # parsing and copy its zone expressions into the predicate.
    # Only valid naive text can be ambiguous; that test reads the text alone, so it
    # is cheap to push down and trims the rows sent to the aggregation.
    return (
        parsed_samples(telemetry, sites)
        .filter(F.col("time_valid") & ~F.col("zoned"))
        .groupBy("site_id", F.col("ts_text").alias("timestamp_text"))
        .agg(F.max("ambiguity").alias("kind"), F.count_if(F.col("ambiguity").isNotNull()).alias("n_rows"))
        .filter(F.col("kind").isNotNull())
    )


def with_raw_intervals(instants: DataFrame) -> DataFrame:
    """Add prev_us and raw_interval_us: time since the site's previous distinct instant."""
    in_bucket = Window.partitionBy("site_id", "bucket").orderBy("ts_us")
    edges = instants.groupBy("site_id", "bucket").agg(F.max("ts_us").alias("bucket_last_us"))
    site_buckets = Window.partitionBy("site_id").orderBy("bucket")
    edges = edges.select(
        "site_id", "bucket", F.lag("bucket_last_us").over(site_buckets).alias("prev_bucket_last_us")
    )
    with_prev = instants.withColumn("__prev_in_bucket", F.lag("ts_us").over(in_bucket)).join(
        edges, ["site_id", "bucket"], "left"
    )
    prev = F.coalesce(F.col("__prev_in_bucket"), F.col("prev_bucket_last_us"))
    return with_prev.withColumn("prev_us", prev).withColumn(
        "raw_interval_us", F.col("ts_us") - F.col("prev_us")
    ).drop("__prev_in_bucket", "prev_bucket_last_us")


def sample_intervals(intervals: DataFrame) -> DataFrame:
    """Public form: site_id, ts, n_rows, raw_interval_us."""
    return intervals.select("site_id", F.timestamp_micros("ts_us").alias("ts"), "n_rows", "raw_interval_us")


def interval_multiset(intervals: DataFrame) -> DataFrame:
    """Per site, the distinct row intervals and their multiplicity: site_id, v_us, cnt.

    Each distinct instant but the first contributes its raw interval; every instant
    contributes n_rows - 1 zeros (repeated rows are 0 apart). One pass emits both
    and the aggregate combines map-side.
    """
    raw = F.when(F.col("raw_interval_us").isNotNull(), F.struct(F.col("raw_interval_us").alias("v_us"), F.lit(1).cast("long").alias("cnt")))
    zeros = F.when(F.col("n_rows") > 1, F.struct(F.lit(0).cast("long").alias("v_us"), (F.col("n_rows") - 1).cast("long").alias("cnt")))
    return (
        intervals.select("site_id", F.explode(F.filter(F.array(raw, zeros), lambda x: x.isNotNull())).alias("__v"))
        .groupBy("site_id", F.col("__v.v_us").alias("v_us"))
        .agg(F.sum("__v.cnt").alias("cnt"))
    )


def exact_median_us(multiset: DataFrame, coarse_us: int = US) -> DataFrame:
    """Exact weighted median per site of (v_us, cnt): site_id, median_us, n_intervals.

    Two passes keep every group bounded: counts per coarse bucket (one second by
    default) locate the bucket(s) holding the middle ranks, then only values inside
    those buckets are ranked. An even count averages the two middle values.
    """
    coarse = multiset.withColumn("c", F.floor(F.col("v_us") / F.lit(coarse_us)))
    per_c = coarse.groupBy("site_id", "c").agg(F.sum("cnt").alias("c_cnt"))
    site = Window.partitionBy("site_id")
    run = site.orderBy("c").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    per_c = per_c.select(
        "site_id",
        "c",
        "c_cnt",
        (F.sum("c_cnt").over(run) - F.col("c_cnt")).alias("c_start"),
        F.sum("c_cnt").over(site).alias("n"),
    ).withColumns({"k_lo": F.floor((F.col("n") - 1) / 2), "k_hi": F.floor(F.col("n") / 2)})

    def holds(k: str):
        return (F.col(k) >= F.col("c_start")) & (F.col(k) < F.col("c_start") + F.col("c_cnt"))

    targets = per_c.filter(holds("k_lo") | holds("k_hi")).select("site_id", "c", "c_start", "n", "k_lo", "k_hi")
    fine_w = Window.partitionBy("site_id", "c").orderBy("v_us").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    fine = (
        coarse.join(targets, ["site_id", "c"])
        .withColumn("end", F.col("c_start") + F.sum("cnt").over(fine_w))
        .withColumn("start", F.col("end") - F.col("cnt"))
    )

    def at(k: str):
        return F.min(F.when((F.col(k) >= F.col("start")) & (F.col(k) < F.col("end")), F.col("v_us")))

    return fine.groupBy("site_id").agg(
        ((at("k_lo") + at("k_hi")) / F.lit(2.0)).alias("median_us"),
        F.first("n").alias("n_intervals"),
    )


def median_cadence(multiset: DataFrame) -> DataFrame:
    """Exact median interval of each site in an ``interval_multiset`` and the gap threshold it sets.

    Columns: site_id, median_s, threshold_s, n_intervals.
    """
    med = exact_median_us(multiset)
    return with_threshold(
        med.select(
            "site_id",
            (F.col("median_us") / F.lit(float(US))).alias("median_s"),
            F.col("n_intervals").cast("long").alias("n_intervals"),
        )
    )


def with_threshold(cadence: DataFrame) -> DataFrame:
    return cadence.withColumn(
        "threshold_s", F.greatest(F.lit(GAP_FLOOR_S), F.lit(GAP_MULTIPLIER) * F.col("median_s"))
    ).select("site_id", "median_s", "threshold_s", "n_intervals")


def with_fallback_cadence(sites: DataFrame, cadence: DataFrame) -> DataFrame:
    """One row per site of ``sites``: its cadence, or the fallback cadence when it has no intervals."""
    return with_threshold(
        sites.select("site_id")
        .join(cadence, "site_id", "left")
        .select(
            "site_id",
            F.coalesce(F.col("median_s"), F.lit(FALLBACK_CADENCE_S)).alias("median_s"),
            F.coalesce(F.col("n_intervals"), F.lit(0)).cast("long").alias("n_intervals"),
        )
    )


def approx_median_cadence(intervals: DataFrame, sites_ok: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median interval per site from a mergeable quantile sketch.

    The rank error is at most 1 / ``accuracy`` of the multiset size. Columns:
    site_id, approx_median_s, n_intervals.
    """
    raw = intervals.filter(F.col("raw_interval_us").isNotNull()).select("site_id", F.col("raw_interval_us").alias("v_us"))
    zeros = intervals.filter(F.col("n_rows") > 1).select(
        "site_id", F.explode(F.array_repeat(F.lit(0).cast("long"), (F.col("n_rows") - 1).cast("int"))).alias("v_us")
    )
    sketch = raw.unionByName(zeros).groupBy("site_id").agg(
        F.percentile_approx("v_us", 0.5, accuracy).alias("approx_us"), F.count("*").alias("n_intervals")
    )
    return (
        sites_ok.select("site_id")
        .join(sketch, "site_id", "left")
        .select(
            "site_id",
            F.coalesce(F.col("approx_us") / F.lit(float(US)), F.lit(FALLBACK_CADENCE_S)).alias("approx_median_s"),
            F.coalesce(F.col("n_intervals"), F.lit(0)).cast("long").alias("n_intervals"),
        )
    )


def with_effective_intervals(intervals: DataFrame, cadence: DataFrame) -> DataFrame:
    """Add dt_us, the time weight of one row of each instant, and is_gap.

    The site's first instant weighs one median; an interval strictly above the
    threshold is a gap and weighs 0 (not capped); otherwise the raw interval.
    """
    median_s = F.coalesce(F.col("median_s"), F.lit(FALLBACK_CADENCE_S))

    def exact_us(seconds: str) -> Column:
        """Back to whole or half microseconds, which the division to seconds may have missed by a little."""
        return F.round(F.col(seconds) * F.lit(2.0 * US)) / F.lit(2.0)

    thresholds = with_threshold(cadence.select("site_id", median_s.alias("median_s"), "n_intervals")).select(
        "site_id",
        exact_us("median_s").alias("__median_us"),
        exact_us("threshold_s").alias("__threshold_us"),
        "threshold_s",
    )
    raw = F.col("raw_interval_us")
    is_gap = raw.isNotNull() & (raw > F.col("__threshold_us"))
    dt = F.when(raw.isNull(), F.col("__median_us")).when(is_gap, F.lit(0.0)).otherwise(raw.cast("double"))
    return (
        intervals.join(thresholds, "site_id", "left")
        .withColumns({"is_gap": is_gap, "dt_us": dt})
        .drop("__median_us", "__threshold_us")
    )


def effective_intervals(effective: DataFrame) -> DataFrame:
    """Public form: site_id, ts, day, n_rows, dt_s."""
    return effective.select(
        "site_id",
        F.timestamp_micros("ts_us").alias("ts"),
        "day",
        "n_rows",
        (F.col("dt_us") / F.lit(float(US))).alias("dt_s"),
    )


def gap_report(effective: DataFrame) -> DataFrame:
    """Outages: site_id, ts, prev_ts, gap_s, threshold_s."""
    return effective.filter("is_gap").select(
        "site_id",
        F.timestamp_micros("ts_us").alias("ts"),
        F.timestamp_micros("prev_us").alias("prev_ts"),
        (F.col("raw_interval_us") / F.lit(float(US))).alias("gap_s"),
        "threshold_s",
    )


def daily_integrated_hours(effective: DataFrame) -> DataFrame:
    """Sampled hours per site local day: site_id, day, hours, n_samples, n_gaps, n_repeated.

    ``n_repeated`` counts the samples beyond the first at each instant.
    """
    return effective.groupBy("site_id", "day").agg(
        (F.sum("dt_us") / F.lit(3600.0 * US)).alias("hours"),
        F.sum("n_rows").alias("n_samples"),
        F.count_if(F.col("is_gap")).alias("n_gaps"),
        F.sum(F.col("n_rows") - 1).alias("n_repeated"),
    )


def daily_coverage(hours: DataFrame, sites: DataFrame) -> DataFrame:
    """Share of each local day covered by sampled time: site_id, day, day_hours, hours, coverage."""
    tz = F.col("timezone")
    length_us = local_midnight_micros(F.date_add(F.col("day"), 1), tz) - local_midnight_micros(F.col("day"), tz)
    return (
        hours.join(sites.select("site_id", "timezone"), "site_id")
        .withColumn("day_hours", length_us / F.lit(3600.0 * US))
        .select("site_id", "day", "day_hours", "hours", (F.col("hours") / F.col("day_hours")).alias("coverage"))
    )
