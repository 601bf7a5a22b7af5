"""Fleet reports run straight from a folder holding the four fleet tables.

Each function takes a SparkSession and the folder with ``sites``, ``export_files``,
``export_columns`` and ``telemetry`` Parquet tables, and returns a DataFrame. Reports on
telemetry run and store their first stages when called; what they return is lazy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storagewatt.operators import catalog, files, readings, reports, timeline, topology
from storagewatt.plans.fleet import FleetEnergy
from storagewatt.session import state_folder
from storagewatt.sources.tables import read_fleet_tables

# File-name patterns used by the pattern-selection report.
REPORT_FILE_PATTERNS = ["*.csv", "*_resend*", "*.p?"]


def fleet(spark: SparkSession, tables_dir: str) -> FleetEnergy:
    return FleetEnergy(read_fleet_tables(spark, tables_dir))


def fleet_times(spark: SparkSession, tables_dir: str) -> FleetEnergy:
    """The plan without power readings, for reports on sample times alone."""
    return FleetEnergy(read_fleet_tables(spark, tables_dir), readings=False)


# ---- topology ----------------------------------------------------------------------
def power_channels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fleet(spark, tables_dir).power_channels


def discover_enclosures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fleet(spark, tables_dir).enclosures


def enclosure_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fleet(spark, tables_dir).enclosure_positions


def enclosure_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fleet(spark, tables_dir).enclosure_map


def rejected_enclosure_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return topology.rejected_enclosure_ids(fleet(spark, tables_dir).tags)


def near_miss_power_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.near_miss_power_tags(fleet(spark, tables_dir).tags)


def site_tag_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    f = fleet(spark, tables_dir)
    return catalog.site_tag_catalog(f.tags, f.tables.export_files)


def export_schema_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.export_schema_groups(read_fleet_tables(spark, tables_dir).export_columns)


def unpowered_enclosures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fleet(spark, tables_dir).unpowered_enclosures()


# ---- files -----------------------------------------------------------------------------
def resolve_export_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_fleet_tables(spark, tables_dir)
    return files.resolve_export_files(t.export_files, t.telemetry)


def select_files_by_pattern(spark: SparkSession, tables_dir: str) -> DataFrame:
    return files.select_files_by_pattern(read_fleet_tables(spark, tables_dir).export_files, REPORT_FILE_PATTERNS)


def repeated_file_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return files.repeated_file_listings(read_fleet_tables(spark, tables_dir).export_files)


def file_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    f = fleet(spark, tables_dir)
    samples = f.parsed()
    return files.file_summary(f.tables.export_files, samples)


def file_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    f = fleet(spark, tables_dir)
    samples = f.parsed()
    return files.file_latency(f.tables.export_files, files.file_summary(f.tables.export_files, samples))


def out_of_order_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    f = fleet(spark, tables_dir)
    return files.out_of_order_rows(f.parsed())


def duplicate_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    f = fleet(spark, tables_dir)
    return files.duplicate_samples(f.parsed())


def channel_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    f = fleet(spark, tables_dir)
    tags = f.tags.filter(f.grammar.is_power_tag(F.col("tag")))
    return files.channel_quality(f.tables.telemetry, tags, f.power_fields)


# ---- time --------------------------------------------------------------------------------
def sample_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    f = fleet(spark, tables_dir)
    return timeline.sample_times(f.tables.telemetry, f.per_site(f.tables.sites))


def unparsable_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    f = fleet(spark, tables_dir)
    return timeline.unparsable_timestamps(f.tables.telemetry, f.per_site(f.tables.sites))


def ambiguous_local_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    f = fleet(spark, tables_dir)
    return timeline.ambiguous_local_times(f.tables.telemetry, f.per_site(f.tables.sites))


def site_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fleet_times(spark, tables_dir).site_validation


def sample_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    f = fleet_times(spark, tables_dir)
    return f.only_ok(timeline.sample_intervals(f.intervals))


def median_cadence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fleet_times(spark, tables_dir).cadence


def approx_median_cadence(spark: SparkSession, tables_dir: str) -> DataFrame:
    f = fleet_times(spark, tables_dir)
    return timeline.approx_median_cadence(f.intervals, f.ok_sites)


def gap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    f = fleet_times(spark, tables_dir)
    return f.only_ok(timeline.gap_report(f.effective))


def effective_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    f = fleet_times(spark, tables_dir)
    return f.only_ok(timeline.effective_intervals(f.effective))


def daily_integrated_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fleet_times(spark, tables_dir).daily_hours.drop("n_repeated")


def daily_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    f = fleet_times(spark, tables_dir)
    return timeline.daily_coverage(f.daily_hours, f.per_site(f.tables.sites))


# ---- single readings -------------------------------------------------------------------------
def clean_power_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    from storagewatt.plans.jobs import run_clean_readings_job

    return run_clean_readings_job(spark, read_fleet_tables(spark, tables_dir), state_folder(spark, "clean_readings", tables_dir))


def missing_reading_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    f = FleetEnergy(read_fleet_tables(spark, tables_dir), first_rows=True)
    return readings.missing_reading_hours(f.only_ok(f.effective), f.channel_slots, f.power_fields, f.tags)


def frozen_power_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    f = FleetEnergy(read_fleet_tables(spark, tables_dir), first_rows=True)
    return readings.frozen_power_readings(f.only_ok(f.effective), f.channel_slots, f.power_fields)


# ---- energy --------------------------------------------------------------------------------
def unpivot_power_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    from storagewatt.operators.energy import unpivot_power_readings as unpivot

    f = fleet(spark, tables_dir)
    return unpivot(f.tables.telemetry, f.channel_slots, f.power_fields)


def daily_channel_energy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fleet(spark, tables_dir).daily_channel_energy


def daily_input_energy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fleet(spark, tables_dir).daily_input_energy


def enclosure_energy_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fleet(spark, tables_dir).enclosure_energy_shares


def daily_enclosure_energy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fleet(spark, tables_dir).daily_enclosure_energy


def unmapped_power_channels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fleet(spark, tables_dir).unmapped_power_channels()


def allocation_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    f = fleet(spark, tables_dir)
    return reports.allocation_balance(f.daily_channel_energy, f.daily_input_energy, f.daily_enclosure_energy, f.ok_sites)


# ---- reports ---------------------------------------------------------------------------------
def enclosure_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fleet(spark, tables_dir).enclosure_totals


def outlier_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Written in order (the charged list first, each by rank) and read back."""
    from storagewatt.plans.jobs import write_outliers

    path = state_folder(spark, "outlier_report", tables_dir)
    write_outliers(fleet(spark, tables_dir).daily_enclosure_energy, path)
    return spark.read.parquet(path)


def lowest_charged_enclosures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.lowest_charged_enclosures(fleet(spark, tables_dir).enclosure_totals, n=4)


def lowest_discharged_enclosures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.lowest_discharged_enclosures(fleet(spark, tables_dir).enclosure_totals, n=4)


def fleet_lowest_enclosures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.fleet_lowest_enclosures(fleet(spark, tables_dir).enclosure_totals, n=20)


def discharge_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.discharge_matrix(fleet(spark, tables_dir).daily_enclosure_energy)


def fleet_daily_energy(spark: SparkSession, tables_dir: str) -> DataFrame:
    f = fleet(spark, tables_dir)
    return reports.fleet_daily_energy(f.daily_channel_energy, f.daily_enclosure_energy)


def inverter_group_daily_energy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.inverter_group_daily_energy(fleet(spark, tables_dir).daily_enclosure_energy)


def round_trip_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.round_trip_ratio(fleet(spark, tables_dir).enclosure_totals)


def weekly_enclosure_energy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.weekly_enclosure_energy(fleet(spark, tables_dir).daily_enclosure_energy)


def late_data_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    from storagewatt.plans.jobs import late_data_impact as impact

    return impact(read_fleet_tables(spark, tables_dir))


def daily_enclosure_energy_lenient(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FleetEnergy(read_fleet_tables(spark, tables_dir), lenient_local_times=True).daily_enclosure_energy


def daily_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    from storagewatt.plans.jobs import run_daily_job

    out_dir = state_folder(spark, "daily_job", tables_dir)
    return run_daily_job(spark, read_fleet_tables(spark, tables_dir), out_dir).daily


def incremental_daily_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    from storagewatt.plans.incremental import run_incremental_daily_job

    state = state_folder(spark, "incremental_daily_job", tables_dir)
    return run_incremental_daily_job(spark, read_fleet_tables(spark, tables_dir), state)


def merge_daily_energy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily table as it stood before the backfill files, with the sites they touch merged in."""
    from storagewatt.plans.fleet import FleetFacts
    from storagewatt.plans.incremental import daily_energy_of, merge_site_rows, recompute_sites

    t = read_fleet_tables(spark, tables_dir)
    facts = FleetFacts.of(t)
    is_backfill = F.col("path").contains("/backfill/")
    before = FleetEnergy(t.without_files(is_backfill), facts=facts).daily_enclosure_energy
    changed = t.export_files.filter(is_backfill).select("site_id").distinct()
    return merge_site_rows(before, recompute_sites(t, changed, daily_energy_of, facts), changed)


def site_day_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    f = fleet(spark, tables_dir)
    coverage = timeline.daily_coverage(f.daily_hours, f.per_site(f.tables.sites))
    return reports.site_day_status(f.daily_hours.drop("hours"), coverage, f.daily_enclosure_energy)


def enclosure_energy_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.enclosure_energy_trend(fleet(spark, tables_dir).daily_enclosure_energy)


def input_imbalance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.input_imbalance(fleet(spark, tables_dir).daily_input_energy)


def split_setting_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    f = fleet(spark, tables_dir)
    return reports.split_setting_impact(f.enclosure_totals, f.totals_with_splits((3, 3), (2, 2)))
