"""File-level reports: suffix validation, pattern selection, load summaries and data quality."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storagewatt.functions.patterns import glob_to_regex
from storagewatt.session import stored

# Lower-cased final suffixes the loader reads, and the format each names.
SUPPORTED_SUFFIXES = {".csv": "csv", ".parquet": "parquet", ".pq": "parquet"}


def file_name(path: Column) -> Column:
    """Last component of a path."""
    return F.regexp_extract(path, r"([^/\\]*)\z", 1)


def file_suffix(path: Column) -> Column:
    """Lower-cased text from the last '.' of the file name ('' when it has none)."""
    name = file_name(path)
    return F.lower(F.regexp_extract(name, r"(\.[^.]*)\z", 1))


def suffix_format(suffix: Column) -> Column:
    fmt = F.lit(None).cast("string")
    for sfx, name in SUPPORTED_SUFFIXES.items():
        fmt = F.when(suffix == sfx, F.lit(name)).otherwise(fmt)
    return fmt


def classify_files(export_files: DataFrame) -> DataFrame:
    """Listed files with suffix, format (csv, parquet or null) and accepted."""
    return (
        export_files.withColumn("suffix", file_suffix(F.col("path")))
        .withColumn("format", suffix_format(F.col("suffix")))
        .withColumn("accepted", F.col("format").isNotNull())
    )


def rows_per_file(telemetry: DataFrame) -> DataFrame:
    return telemetry.groupBy("file_id").agg(F.count("*").alias("n_rows"))


def resolve_export_files(export_files: DataFrame, telemetry: DataFrame) -> DataFrame:
    """Every listed file classified by suffix, with its delivered row count."""
    return (
        classify_files(export_files)
        .join(rows_per_file(telemetry), "file_id", "left")
        .select(
            "file_id",
            "site_id",
            "suffix",
            "format",
            "accepted",
            F.coalesce(F.col("n_rows"), F.lit(0)).cast("long").alias("n_rows"),
        )
    )


def select_files_by_pattern(export_files: DataFrame, patterns: list[str]) -> DataFrame:
    """Files whose name matches each pattern, in load order: pattern_no, pos, file_id, path.

    Patterns are numbered from 1 and keep their order; matches of one pattern are
    ordered by path text, then file_id. A file matched twice appears twice. The matches of a
    pattern are numbered part by part, since one pattern may match most of the files.
    """
    name = file_name(F.col("path"))
    matches = None
    for no, pattern in enumerate(patterns, start=1):
        hit = export_files.filter(name.rlike(glob_to_regex(pattern))).select(
            F.lit(no).alias("pattern_no"), "file_id", "path"
        )
        matches = hit if matches is None else matches.unionByName(hit)
    order = ["pattern_no", "path", "file_id"]
    parts = stored(matches.repartitionByRange(*order).withColumn("part", F.spark_partition_id()), "pattern-matches")
    earlier = Window.partitionBy("pattern_no").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = parts.groupBy("pattern_no", "part").count()
    before = counts.select("pattern_no", "part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    in_part = Window.partitionBy("pattern_no", "part").orderBy("path", "file_id")
    numbered = parts.withColumn("n", F.row_number().over(in_part)).join(before, ["pattern_no", "part"])
    return numbered.select("pattern_no", (F.col("n") + F.col("before")).cast("int").alias("pos"), "file_id", "path")


def repeated_file_listings(export_files: DataFrame) -> DataFrame:
    """Paths listed more than once: path, site_id, n_listings, first_file_id, last_file_id."""
    return (
        export_files.groupBy("path")
        .agg(
            F.min("site_id").alias("site_id"),
            F.count("*").alias("n_listings"),
            F.min("file_id").alias("first_file_id"),
            F.max("file_id").alias("last_file_id"),
        )
        .filter(F.col("n_listings") > 1)
        .select("path", "site_id", "n_listings", "first_file_id", "last_file_id")
    )


def file_summary(export_files: DataFrame, samples: DataFrame) -> DataFrame:
    """Per listed file: rows, repeated rows, valid samples and the covered time range.

    ``samples`` are parsed telemetry rows (file_id, row_no, time_valid, ts).
    """
    per_file = samples.groupBy("file_id").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("row_no").alias("n_distinct"),
        F.count_if(F.col("ts").isNotNull()).alias("n_valid"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    zero = F.lit(0).cast("long")
    return export_files.select("file_id", "site_id").join(per_file, "file_id", "left").select(
        "file_id",
        "site_id",
        F.coalesce("n_rows", zero).alias("n_rows"),
        F.coalesce(F.col("n_rows") - F.col("n_distinct"), zero).alias("n_repeated"),
        F.coalesce("n_valid", zero).alias("n_valid"),
        "first_ts",
        "last_ts",
    )


def file_latency(export_files: DataFrame, summary: DataFrame) -> DataFrame:
    """Hours from each file's last valid sample to its arrival, flagged backfill / resend."""
    name = file_name(F.col("path"))
    return (
        export_files.select("file_id", "site_id", "path", "received_at")
        .join(summary.select("file_id", "last_ts"), "file_id")
        .filter(F.col("last_ts").isNotNull())
        .select(
            "file_id",
            "site_id",
            ((F.unix_micros("received_at") - F.unix_micros("last_ts")) / F.lit(3_600_000_000.0)).alias("latency_h"),
            F.col("path").contains("/backfill/").alias("backfill"),
            name.contains("_resend").alias("resend"),
        )
    )


def duplicate_samples(samples: DataFrame) -> DataFrame:
    """Instants held by more than one valid row at a site: site_id, ts, n_rows, n_files."""
    # Unplaced rows form the null-instant group, dropped by its zero count of
    # instants; a filter on the parsed instant before grouping would be pushed into
    # the time parsing and copy its zone expressions into the predicate.
    return (
        samples.groupBy("site_id", "ts")
        .agg(F.count("*").alias("n_rows"), F.count_distinct("file_id").alias("n_files"), F.count("ts").alias("n_placed"))
        .filter((F.col("n_rows") > 1) & (F.col("n_placed") > 0))
        .drop("n_placed")
    )


def out_of_order_rows(samples: DataFrame, block_rows: int = 100_000) -> DataFrame:
    """Per file, how many rows arrive after a row with a later time, and by how much.

    The running maximum of earlier times is computed per block of ``block_rows``
    row numbers and carried across blocks through a small per-block table, so one
    very large file is still spread over many tasks.
    """
    # Hash-partitioning on (file_id, block) once serves the collapse of repeated
    # rows, the in-block window and the join below. Unplaced rows are dropped after
    # the collapse: a filter on the parsed instant itself would be pushed into the
    # time parsing and copy its zone expressions into the predicate.
    rows = (
        samples.select("file_id", "row_no", "ts_us", F.floor(F.col("row_no") / F.lit(block_rows)).alias("block"))
        .repartition("file_id", "block")
        .groupBy("file_id", "block", "row_no")
        .agg(F.max("ts_us").alias("us"))
        .filter(F.col("us").isNotNull())
    )
    in_block = Window.partitionBy("file_id", "block").orderBy("row_no").rowsBetween(Window.unboundedPreceding, -1)
    blocks = rows.groupBy("file_id", "block").agg(F.max("us").alias("block_max"))
    earlier_blocks = Window.partitionBy("file_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("file_id", "block", F.max("block_max").over(earlier_blocks).alias("before_block"))
    prior = F.greatest(F.col("__in_block"), F.col("before_block"))
    flagged = (
        rows.withColumn("__in_block", F.max("us").over(in_block))
        .join(blocks, ["file_id", "block"])
        .withColumn("__lateness", F.when(prior > F.col("us"), prior - F.col("us")))
    )
    return flagged.groupBy("file_id").agg(
        F.count("*").alias("n_valid"),
        F.count("__lateness").alias("n_late"),
        F.coalesce(F.max("__lateness") / F.lit(1_000_000.0), F.lit(0.0)).alias("max_lateness_s"),
    )


def channel_quality(telemetry: DataFrame, file_power_fields: DataFrame, power_fields: list[str]) -> DataFrame:
    """Null and NaN counts per file and power tag of its header.

    Counts are aggregated per file over the wide rows first (one pass, map-side
    combined), then reshaped to one row per (file, tag). ``file_power_fields`` has
    file_id, tag, field. Columns: file_id, tag, n_rows, n_null, n_nan.
    """
    aggs = [F.count("*").alias("n_rows")]
    for f in power_fields:
        aggs.append(F.count_if(F.col(f).isNull()).alias(f"{f}__null"))
        aggs.append(F.count_if(F.isnan(F.col(f))).alias(f"{f}__nan"))
    per_file = telemetry.groupBy("file_id").agg(*aggs)
    stacked = per_file.select(
        "file_id",
        "n_rows",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(f).alias("field"), F.col(f"{f}__null").alias("n_null"), F.col(f"{f}__nan").alias("n_nan"))
                    for f in power_fields
                ]
            )
        ).alias("__c"),
    ).select("file_id", "n_rows", "__c.field", "__c.n_null", "__c.n_nan")
    zero = F.lit(0).cast("long")
    return (
        file_power_fields.select("file_id", "tag", "field")
        .distinct()
        .join(stacked, ["file_id", "field"], "left")
        .select(
            "file_id",
            "tag",
            F.coalesce("n_rows", zero).alias("n_rows"),
            F.coalesce("n_null", zero).alias("n_null"),
            F.coalesce("n_nan", zero).alias("n_nan"),
        )
    )
