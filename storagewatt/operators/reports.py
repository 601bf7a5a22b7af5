"""Reports over daily enclosure energy: totals, lowest performers, matrix and rollups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Totals are compared after rounding to this many decimals, so last-bit noise of
# floating-point sums cannot break the ties that equal shares produce.
RANK_DECIMALS = 6


def enclosure_totals(daily: DataFrame) -> DataFrame:
    """Totals over all days: site_id, enclosure_id, total_charged_kwh, total_discharged_kwh, n_days."""
    return daily.groupBy("site_id", "enclosure_id").agg(
        F.sum("charged_kwh").alias("total_charged_kwh"),
        F.sum("discharged_kwh").alias("total_discharged_kwh"),
        F.count("*").alias("n_days"),
    )


def lowest_per_site(totals: DataFrame, measure: str, n: int) -> DataFrame:
    """The ``n`` enclosures of each site with the lowest ``measure``; adds ``rank``.

    Ties on the rounded total go to the smaller enclosure id as text. A site has a
    few hundred enclosures at most, so each window partition is small.
    """
    order = Window.partitionBy("site_id").orderBy(F.round(F.col(measure), RANK_DECIMALS), F.col("enclosure_id"))
    return totals.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= n)


def lowest_charged_enclosures(totals: DataFrame, n: int = 4) -> DataFrame:
    return lowest_per_site(totals, "total_charged_kwh", n).select("site_id", "rank", "enclosure_id", "total_charged_kwh")


def lowest_discharged_enclosures(totals: DataFrame, n: int = 4) -> DataFrame:
    return lowest_per_site(totals, "total_discharged_kwh", n).select(
        "site_id", "rank", "enclosure_id", "total_discharged_kwh"
    )


def outlier_report(totals: DataFrame, n: int = 5) -> DataFrame:
    """Per site, the lowest ``n`` on charged energy, then the lowest ``n`` on discharged energy.

    Columns: site_id, metric, rank, enclosure_id, total_charged_kwh, total_discharged_kwh.
    """
    cols = ["site_id", "metric", "rank", "enclosure_id", "total_charged_kwh", "total_discharged_kwh"]
    charged = lowest_per_site(totals, "total_charged_kwh", n).withColumn("metric", F.lit("lowest_charged"))
    discharged = lowest_per_site(totals, "total_discharged_kwh", n).withColumn("metric", F.lit("lowest_discharged"))
    return charged.select(*cols).unionByName(discharged.select(*cols))


def fleet_lowest_enclosures(totals: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` (site, enclosure) pairs with the lowest total discharged energy fleet-wide.

    A top-k report: ``orderBy().limit()`` plans as a per-partition top-k and a
    final merge of at most ``n`` rows per partition.
    """
    top = totals.orderBy(
        F.round(F.col("total_discharged_kwh"), RANK_DECIMALS), F.col("site_id"), F.col("enclosure_id")
    ).limit(n)
    order = Window.orderBy(F.round(F.col("total_discharged_kwh"), RANK_DECIMALS), F.col("site_id"), F.col("enclosure_id"))
    return top.select(F.row_number().over(order).alias("rank"), "site_id", "enclosure_id", "total_discharged_kwh")


def discharge_matrix(daily: DataFrame) -> DataFrame:
    """Enclosure x day cells of discharged kWh per site in long form, holes filled with 0.0.

    The axes are the enclosures and days of the site; the cell count is the size of
    the requested matrix. Columns: site_id, enclosure_id, day, discharged_kwh.
    """
    days = daily.select("site_id", "day").distinct()
    enclosures = daily.select("site_id", "enclosure_id").distinct()
    cells = enclosures.join(days, "site_id")
    values = daily.groupBy("site_id", "enclosure_id", "day").agg(F.sum("discharged_kwh").alias("discharged_kwh"))
    return cells.join(values, ["site_id", "enclosure_id", "day"], "left").select(
        "site_id", "enclosure_id", "day", F.coalesce(F.col("discharged_kwh"), F.lit(0.0)).alias("discharged_kwh")
    )


def fleet_daily_energy(channel_energy: DataFrame, daily: DataFrame) -> DataFrame:
    """Metered and allocated kWh per site and day, with the count of enclosures that day."""
    metered = channel_energy.groupBy("site_id", "day").agg(
        F.sum("charged_kwh").alias("metered_charged_kwh"), F.sum("discharged_kwh").alias("metered_discharged_kwh")
    )
    allocated = daily.groupBy("site_id", "day").agg(
        F.sum("charged_kwh").alias("allocated_charged_kwh"),
        F.sum("discharged_kwh").alias("allocated_discharged_kwh"),
        F.count("*").alias("n_enclosures"),
    )
    return metered.join(allocated, ["site_id", "day"], "left").select(
        "site_id",
        "day",
        "metered_charged_kwh",
        "metered_discharged_kwh",
        F.coalesce("allocated_charged_kwh", F.lit(0.0)).alias("allocated_charged_kwh"),
        F.coalesce("allocated_discharged_kwh", F.lit(0.0)).alias("allocated_discharged_kwh"),
        F.coalesce("n_enclosures", F.lit(0)).cast("long").alias("n_enclosures"),
    )


def inverter_group_daily_energy(daily: DataFrame) -> DataFrame:
    """Allocated kWh per site, day and inverter group (first three characters of the id)."""
    return daily.groupBy("site_id", "day", F.substring("enclosure_id", 1, 3).alias("inv_group")).agg(
        F.sum("charged_kwh").alias("charged_kwh"),
        F.sum("discharged_kwh").alias("discharged_kwh"),
        F.count("*").alias("n_enclosures"),
    )


def round_trip_ratio(totals: DataFrame) -> DataFrame:
    """Discharged over charged energy per enclosure; null when nothing was charged."""
    return totals.select(
        "site_id",
        "enclosure_id",
        "total_charged_kwh",
        "total_discharged_kwh",
        F.when(F.col("total_charged_kwh") != 0, F.col("total_discharged_kwh") / F.col("total_charged_kwh")).alias("ratio"),
    )


def week_start(day_col: str = "day"):
    """Monday on or before the date."""
    day = F.col(day_col)
    return F.date_sub(day, (F.dayofweek(day) + 5) % 7)


def weekly_enclosure_energy(daily: DataFrame) -> DataFrame:
    """kWh per site, enclosure and ISO week (week_start is the Monday)."""
    return daily.groupBy("site_id", "enclosure_id", week_start().alias("week_start")).agg(
        F.sum("charged_kwh").alias("charged_kwh"),
        F.sum("discharged_kwh").alias("discharged_kwh"),
        F.count("*").alias("n_days"),
    )


def allocation_balance(channel_energy: DataFrame, daily_inputs: DataFrame, daily: DataFrame, sites_ok: DataFrame) -> DataFrame:
    """Per ok site: metered, mapped (inputs with enclosures) and allocated kWh."""
    metered = daily_inputs.groupBy("site_id").agg(
        F.sum("charged_kwh").alias("metered_charged_kwh"),
        F.sum("discharged_kwh").alias("metered_discharged_kwh"),
        F.sum(F.when(F.col("has_enclosures"), F.col("charged_kwh")).otherwise(0.0)).alias("mapped_charged_kwh"),
        F.sum(F.when(F.col("has_enclosures"), F.col("discharged_kwh")).otherwise(0.0)).alias("mapped_discharged_kwh"),
    )
    allocated = daily.groupBy("site_id").agg(
        F.sum("charged_kwh").alias("allocated_charged_kwh"), F.sum("discharged_kwh").alias("allocated_discharged_kwh")
    )
    cols = [
        "metered_charged_kwh",
        "metered_discharged_kwh",
        "mapped_charged_kwh",
        "mapped_discharged_kwh",
        "allocated_charged_kwh",
        "allocated_discharged_kwh",
    ]
    return (
        sites_ok.select("site_id")
        .join(metered, "site_id", "left")
        .join(allocated, "site_id", "left")
        .select("site_id", *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in cols])
    )


def site_day_status(hours: DataFrame, coverage: DataFrame, daily: DataFrame) -> DataFrame:
    """One row per site and calendar day from its first to its last day with a sample.

    ``hours`` has n_samples, n_repeated and n_gaps per site and day with a sample, ``coverage``
    the day's covered share. Columns: site_id, day, coverage, n_samples, n_gaps, n_repeated,
    charged_kwh, discharged_kwh. A day without a sample has zeros and null energy; a day
    with samples but without enclosure rows has energy 0.0.
    """
    span = hours.groupBy("site_id").agg(F.min("day").alias("first"), F.max("day").alias("last"))
    calendar = span.select("site_id", F.explode(F.sequence("first", "last")).alias("day"))
    energy = daily.groupBy("site_id", "day").agg(F.sum("charged_kwh").alias("charged_kwh"), F.sum("discharged_kwh").alias("discharged_kwh"))
    zero = F.lit(0).cast("long")
    sampled = F.col("n_samples").isNotNull()
    key = ["site_id", "day"]
    return (
        calendar.join(hours, key, "left")
        .join(coverage.select(*key, "coverage"), key, "left")
        .join(energy, key, "left")
        .select(
            *key,
            F.coalesce("coverage", F.lit(0.0)).alias("coverage"),
            *[F.coalesce(c, zero).alias(c) for c in ("n_samples", "n_gaps", "n_repeated")],
            *[F.when(sampled, F.coalesce(c, F.lit(0.0))).alias(c) for c in ("charged_kwh", "discharged_kwh")],
        )
    )


def enclosure_energy_trend(daily: DataFrame, short_days: int = 7, long_days: int = 28) -> DataFrame:
    """Discharged kWh per enclosure over the last ``short_days`` and ``long_days`` calendar days, and their ratio.

    ``change_ratio`` compares the means per day with a row, so days without data do not look
    like a loss; it is null when the long window discharged nothing. Days are counted by
    date, not by rows.
    """
    date = F.unix_date("day")

    def last(days: int) -> Window:
        return Window.partitionBy("site_id", "enclosure_id").orderBy(date).rangeBetween(1 - days, 0)

    spans = {f"{short_days}d": last(short_days), f"{long_days}d": last(long_days)}
    sums = {name: F.sum("discharged_kwh").over(window) for name, window in spans.items()}
    counts = {name: F.count("*").over(window) for name, window in spans.items()}
    short, long = (F.col(f"discharged_kwh_{n}") / F.col(f"n_days_{n}") for n in spans)
    columns = [c for n in spans for c in (sums[n].alias(f"discharged_kwh_{n}"), counts[n].alias(f"n_days_{n}"))]
    return daily.select("site_id", "day", "enclosure_id", *columns).withColumn(
        "change_ratio", F.when(F.col(f"discharged_kwh_{long_days}d") != 0, short / long)
    )


def input_imbalance(input_energy: DataFrame) -> DataFrame:
    """Energy of the two DC inputs of each inverter group per site day, and the smaller over the larger.

    An input without a power channel is null. A ratio is null when a value is, or both are 0.
    """
    measures = ("charged", "discharged")
    sides = {(m, i): F.sum(F.when(F.col("dc_input") == i, F.col(f"{m}_kwh"))).alias(f"{m}_kwh_{i}") for m in measures for i in (1, 2)}

    def ratio(measure: str):
        one, two = F.col(f"{measure}_kwh_1"), F.col(f"{measure}_kwh_2")
        both = one.isNotNull() & two.isNotNull() & (F.greatest(one, two) > 0)
        return F.when(both, F.least(one, two) / F.greatest(one, two)).alias(f"{measure}_ratio")

    sums = input_energy.groupBy("site_id", "day", "inv_group").agg(*sides.values())
    return sums.select("*", *[ratio(m) for m in measures])


def split_setting_impact(own: DataFrame, standard: DataFrame) -> DataFrame:
    """Enclosure totals under each site's own wiring splits beside those under the standard ones.

    A side is null where the enclosure gets no energy rows under those splits.
    """

    def side(totals: DataFrame, name: str) -> DataFrame:
        return totals.select(
            "site_id", "enclosure_id", F.col("total_charged_kwh").alias(f"charged_kwh_{name}"), F.col("total_discharged_kwh").alias(f"discharged_kwh_{name}")
        )

    both = side(own, "own").join(side(standard, "standard"), ["site_id", "enclosure_id"], "full")
    return both.select("site_id", "enclosure_id", "charged_kwh_own", "charged_kwh_standard", "discharged_kwh_own", "discharged_kwh_standard")
