"""The fleet energy plan: one lazily built DataFrame per stage, shared by every report.

Stages, in the order a run meets them:

1. topology from headers (power channels, enclosures, enclosure map);
2. one scan of telemetry (keys, time text and power fields only), parsed in the
   site zone and collapsed to one row per site and instant, hash-partitioned by
   (site_id, time bucket);
3. the per-site clock, exact median cadence and time weights;
4. per-channel daily kWh, shared among enclosures and added per enclosure and day;
5. site validation, from the same collapsed table plus topology and file list,
   applied last: only sites that pass keep their rows.

Per-site tables of a few numbers are broadcast when the site count is under
``broadcast_site_limit``, and the sites' channel lists when their text is under
``CHANNEL_BROADCAST_BYTES``; above that they join by shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storagewatt.functions.tags import TagGrammar
from storagewatt.operators import energy, files, reports, timeline, topology
from storagewatt.session import stored, task_count
from storagewatt.sources.tables import FleetTables

# Most bytes of channel lists that are sent to every executor.
CHANNEL_BROADCAST_BYTES = 64 << 20
# Telemetry rows that one task collapses and stores. A batch of few rows then takes few tasks.
ROWS_PER_TASK = 50_000
# Rows without a placed instant are dealt over this many groups per site.
UNPLACED_GROUPS = 1024

# Status values of site validation, in the order they are checked.
STATUS_NO_FILES = "no_files"
STATUS_NO_POWER = "no_power_columns"
STATUS_NO_VALID_TIME = "no_valid_timestamp"
STATUS_AMBIGUOUS = "ambiguous_local_time"
STATUS_OK = "ok"


@dataclass(frozen=True)
class FleetFacts:
    """What the plan needs to know before it runs: sizes and names, not data.

    * ``site_count`` decides whether per-site tables are broadcast;
    * ``power_fields`` are the telemetry columns holding any power tag, so the
      scan reads only those (bounded by the telemetry width);
    * ``channel_bytes`` is about the size of all sites' channel lists.

    Facts of a whole fleet stay valid for any part of it, so incremental runs
    compute them once.
    """

    site_count: int
    power_fields: list[str]
    channel_bytes: int

    @staticmethod
    def of(tables: FleetTables, grammar: TagGrammar = TagGrammar()) -> "FleetFacts":
        sites = tables.sites.count()
        known = set(tables.signal_fields())
        tags = topology.site_tags(tables.export_columns, tables.export_files)
        # Each channel takes its tag, its group and some 40 bytes of numbers and offsets.
        power = tags.filter(grammar.is_power_tag(F.col("tag"))).agg(
            F.collect_set("field").alias("fields"), F.sum(2 * F.octet_length("tag") + 40).alias("bytes")
        ).first()
        return FleetFacts(
            sites, sorted(f for f in power["fields"] if f in known), int(power["bytes"] or 0)
        )


class FleetEnergy:
    def __init__(
        self,
        tables: FleetTables,
        grammar: TagGrammar = TagGrammar(),
        bucket_seconds: int = timeline.DEFAULT_BUCKET_SECONDS,
        broadcast_site_limit: int = 200_000,
        lenient_local_times: bool = False,
        materialize: bool = True,
        facts: "FleetFacts | None" = None,
        readings: bool = True,
        first_rows: bool = False,
    ):
        """``readings=False`` leaves the power columns out, for reports on sample times alone.

        Several rows may share an instant. Its readings are then the largest present ones or,
        with ``first_rows``, those of the row with the least file id, then least row number,
        whose file is kept as ``file_id``.
        """
        self.tables = tables
        self.grammar = grammar
        self.bucket_seconds = bucket_seconds
        self.broadcast_site_limit = broadcast_site_limit
        self.lenient_local_times = lenient_local_times
        self.materialize = materialize
        self._facts = facts
        self.readings = readings
        self.first_rows = first_rows

    # ---- sizing -------------------------------------------------------------
    @cached_property
    def facts(self) -> "FleetFacts":
        """Plan-time facts; given by the caller when this plan covers part of a known fleet."""
        return self._facts or FleetFacts.of(self.tables, self.grammar)

    @property
    def site_count(self) -> int:
        return self.facts.site_count

    def parsed(self, extra_cols: list[str] | None = None) -> DataFrame:
        """Telemetry rows parsed in their site's zone, carrying ``extra_cols``."""
        return timeline.parsed_samples(
            self.tables.telemetry, self.per_site(self.tables.sites), extra_cols, self.lenient_local_times
        )

    def per_site(self, df: DataFrame) -> DataFrame:
        """Broadcast a table holding at most one row per site when the fleet is small enough."""
        return F.broadcast(df) if self.site_count <= self.broadcast_site_limit else df

    # ---- topology -------------------------------------------------------------
    @cached_property
    def tags(self) -> DataFrame:
        return topology.site_tags(self.tables.export_columns, self.tables.export_files)

    @cached_property
    def channel_fields(self) -> DataFrame:
        return topology.power_channel_fields(self.tags, self.grammar)

    @cached_property
    def power_channels(self) -> DataFrame:
        return topology.power_channels(self.tags, self.grammar)

    @property
    def power_fields(self) -> list[str]:
        return self.facts.power_fields

    @cached_property
    def channel_slots(self) -> DataFrame:
        slots = energy.site_channel_slots(self.channel_fields, self.power_fields)
        return F.broadcast(slots) if self.facts.channel_bytes <= CHANNEL_BROADCAST_BYTES else slots

    @cached_property
    def enclosures(self) -> DataFrame:
        return topology.discover_enclosures(self.tags, self.grammar)

    @cached_property
    def enclosure_positions(self) -> DataFrame:
        return topology.enclosure_positions(self.enclosures)

    @cached_property
    def enclosure_map(self) -> DataFrame:
        return topology.enclosure_map(self.enclosure_positions, self.tables.sites)

    # ---- samples and validation ---------------------------------------------------
    @cached_property
    def samples(self) -> DataFrame:
        """Parsed telemetry rows with the power fields (keys, time text, readings)."""
        return self.parsed(self.power_fields if self.readings else None)

    @cached_property
    def instant_rows(self) -> DataFrame:
        """All rows collapsed per site and instant; unplaced rows collapse into null-instant groups.

        A site's unplaced rows are dealt over many groups, so a logger that writes only
        junk times does not fill one task.

        Each power field holds the instant's reading, null when it is missing or NaN.
        """
        bucket_us = int(self.bucket_seconds) * timeline.US
        fields = self.power_fields if self.readings else []
        if self.first_rows:
            row = F.struct("file_id", *[energy.clean_kw(F.col(c)).alias(c) for c in fields])
            values = [F.min_by(row, F.struct("file_id", "row_no")).alias("first_row")]
        else:
            # Rows repeated at one instant carry equal readings; where one of them lacks
            # the reading (null or NaN) the present reading is kept.
            values = [F.max(energy.clean_kw(F.col(c))).alias(c) for c in fields]
        unplaced = F.pmod(F.xxhash64("file_id", "row_no"), F.lit(UNPLACED_GROUPS))
        parts = task_count(self.tables.telemetry.sparkSession, self.tables.telemetry.count(), ROWS_PER_TASK) if self.materialize else None
        collapsed = (
            self.samples.withColumn("bucket", F.coalesce(F.floor(F.col("ts_us") / F.lit(bucket_us)), unplaced))
            .repartition(*([parts] if parts else []), "site_id", "bucket")
            .groupBy("site_id", "bucket", "ts_us", "day")
            .agg(
                F.count("*").alias("n_rows"),
                F.count_if("time_valid").alias("n_valid"),
                F.count("ts_us").alias("n_placed"),
                F.max(F.col("ambiguity").isNotNull()).alias("has_ambiguous"),
                *values,
            )
        )
        if self.first_rows:
            collapsed = collapsed.select("*", "first_row.*").drop("first_row")
        # The one pass over telemetry: every later stage (validation, clock, cadence,
        # energy) reads the columns it needs from these buckets.
        return stored(collapsed, "instants", by=["site_id", "bucket"], buckets=parts) if self.materialize else collapsed

    @cached_property
    def site_validation(self) -> DataFrame:
        """One row per site: status (first failing check, else 'ok'), n_rows, n_valid."""
        t = self.tables
        supported = (
            files.classify_files(t.export_files).groupBy("site_id").agg(F.max("accepted").alias("has_files"))
        )
        powered = self.power_channels.select("site_id").distinct().withColumn("has_power", F.lit(True))
        counts = self.instant_rows.groupBy("site_id").agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum("n_valid").alias("n_valid"),
            F.max("has_ambiguous").alias("has_ambiguous"),
        )
        n_rows = F.coalesce(F.col("n_rows"), F.lit(0)).cast("long")
        n_valid = F.coalesce(F.col("n_valid"), F.lit(0)).cast("long")
        status = (
            F.when(~F.coalesce(F.col("has_files"), F.lit(False)), STATUS_NO_FILES)
            .when(F.col("has_power").isNull(), STATUS_NO_POWER)
            .when(n_valid == 0, STATUS_NO_VALID_TIME)
            .when(F.coalesce(F.col("has_ambiguous"), F.lit(False)) & F.lit(not self.lenient_local_times), STATUS_AMBIGUOUS)
            .otherwise(STATUS_OK)
        )
        return (
            t.sites.select("site_id")
            .join(supported, "site_id", "left")
            .join(powered, "site_id", "left")
            .join(counts, "site_id", "left")
            .select("site_id", status.alias("status"), n_rows.alias("n_rows"), n_valid.alias("n_valid"))
        )

    @cached_property
    def ok_sites(self) -> DataFrame:
        return self.per_site(self.site_validation.filter(F.col("status") == STATUS_OK).select("site_id"))

    # ---- clock and cadence ------------------------------------------------------
    # Every per-site figure depends on that site's rows alone, so the clock, cadence
    # and energy are computed for every site with placed instants and the
    # validation verdict is applied last, as a broadcast semi-join on a table of at
    # most one row per site. The telemetry pipeline thus never waits on validation.
    def only_ok(self, df: DataFrame) -> DataFrame:
        """Rows of sites whose validation status is ok."""
        return df.join(self.ok_sites, "site_id", "left_semi")

    @cached_property
    def instants(self) -> DataFrame:
        """Placed instants of every site, one row per site and instant."""
        # The placed groups are told by their count, an aggregate: a filter on the
        # instant itself, a grouping key, would be pushed into the time parsing when
        # the collapsed rows are not checkpointed.
        return self.instant_rows.filter(F.col("n_placed") > 0)

    @cached_property
    def intervals(self) -> DataFrame:
        """The per-site clock: each instant with the time since the site's previous one.

        Cadence and time weights both read it. The collapsed rows are already partitioned
        for its window, so computing it twice costs less than storing all readings again.
        """
        return timeline.with_raw_intervals(self.instants)

    @cached_property
    def site_cadence(self) -> DataFrame:
        """Median cadence of every site with placed instants.

        The median reads the counted intervals twice, so they are stored; the clock is walked once for them.
        """
        counted = timeline.interval_multiset(self.intervals)
        return timeline.median_cadence(stored(counted, "interval-counts") if self.materialize else counted)

    @cached_property
    def cadence(self) -> DataFrame:
        """Median cadence of every ok site (the fallback cadence when it has no intervals)."""
        return timeline.with_fallback_cadence(self.ok_sites, self.site_cadence)

    @cached_property
    def effective(self) -> DataFrame:
        return timeline.with_effective_intervals(self.intervals, self.per_site(self.site_cadence))

    @cached_property
    def daily_hours(self) -> DataFrame:
        return self.only_ok(timeline.daily_integrated_hours(self.effective))

    # ---- energy -------------------------------------------------------------------
    @cached_property
    def all_daily_channel_energy(self) -> DataFrame:
        """Channel energy of every site, before the validation verdict.

        Readings are integrated once. The result is small next to them, so it is stored for
        all figures that build on it.
        """
        daily = energy.daily_channel_energy(self.effective, self.channel_slots, self.power_fields)
        return stored(daily, "channel-energy") if self.materialize else daily

    @cached_property
    def daily_channel_energy(self) -> DataFrame:
        return self.only_ok(self.all_daily_channel_energy)

    @cached_property
    def daily_input_energy(self) -> DataFrame:
        return energy.daily_input_energy(self.daily_channel_energy, self.enclosure_map)

    @cached_property
    def enclosure_energy_shares(self) -> DataFrame:
        return energy.enclosure_energy_shares(self.daily_channel_energy, self.enclosure_map)

    @cached_property
    def daily_enclosure_energy(self) -> DataFrame:
        return energy.daily_enclosure_energy(self.enclosure_energy_shares)

    def totals_with_splits(self, split_6: tuple[int, int], split_4: tuple[int, int]) -> DataFrame:
        """Enclosure totals as if every site had these splits; the readings are not integrated again."""
        splits = {"split_6": F.array(*map(F.lit, split_6)), "split_4": F.array(*map(F.lit, split_4))}
        wiring = topology.enclosure_map(self.enclosure_positions, self.tables.sites.withColumns(splits))
        shares = energy.enclosure_energy_shares(self.daily_channel_energy, wiring)
        return reports.enclosure_totals(energy.daily_enclosure_energy(shares))

    @cached_property
    def enclosure_totals(self) -> DataFrame:
        return reports.enclosure_totals(self.daily_enclosure_energy)

    def unmapped_power_channels(self) -> DataFrame:
        mapped = self.enclosure_map.select("site_id", "inv_group", "dc_input").distinct()
        channels = self.power_channels.join(self.ok_sites, "site_id", "left_semi").join(
            mapped, ["site_id", "inv_group", "dc_input"], "left_anti"
        )
        sums = self.daily_channel_energy.groupBy("site_id", "tag").agg(
            F.sum("charged_kwh").alias("charged_kwh"), F.sum("discharged_kwh").alias("discharged_kwh")
        )
        return channels.join(sums, ["site_id", "tag"], "left").select(
            "site_id",
            "tag",
            "inv_group",
            "dc_input",
            F.coalesce("charged_kwh", F.lit(0.0)).alias("charged_kwh"),
            F.coalesce("discharged_kwh", F.lit(0.0)).alias("discharged_kwh"),
        )

    def unpowered_enclosures(self) -> DataFrame:
        metered = self.power_channels.select("site_id", "inv_group", "dc_input").distinct()
        wired = self.enclosure_map.join(metered, ["site_id", "inv_group", "dc_input"], "left_anti").select(
            "site_id", "enclosure_id", "inv_group", "dc_input"
        )
        unassigned = self.enclosures.join(self.enclosure_map.select("site_id", "enclosure_id"), ["site_id", "enclosure_id"], "left_anti").select(
            "site_id", "enclosure_id", "inv_group", F.lit(None).cast("int").alias("dc_input")
        )
        return wired.unionByName(unassigned)
