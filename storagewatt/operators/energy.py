"""Power readings to energy: per-channel daily integration and sharing among enclosures.

Positive kW on a DC input is discharge and negative kW is charge; they are never
netted. A row's energy is its power times the time weight of its instant and goes
wholly to the row's local day. Missing power (null or NaN) adds nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Microsecond-kW to kWh.
US_KW_PER_KWH = 3_600.0 * 1_000_000


def clean_kw(reading: Column) -> Column:
    """A power reading as a double with NaN turned into null."""
    value = reading.cast("double")
    return F.nanvl(value, F.lit(None).cast("double"))


def discharge_kw(kw: Column) -> Column:
    """The non-negative discharge part of a signed reading; 0.0 when missing."""
    return F.when(kw > 0, kw).otherwise(F.lit(0.0))


def charge_kw(kw: Column) -> Column:
    """The non-negative charge part (magnitude of negative power); 0.0 when missing."""
    return F.when(kw < 0, -kw).otherwise(F.lit(0.0))


def site_channel_slots(channel_fields: DataFrame, power_fields: list[str]) -> DataFrame:
    """One row per site with its power channels as an array of (tag, inv_group, dc_input, slot).

    ``slot`` is the 1-based position of the channel's telemetry field in ``power_fields``, or null.
    The table has one row per site, so it stays small next to the telemetry.
    """
    slot = F.nullif(F.array_position(F.array(*[F.lit(f) for f in power_fields]), F.col("field")), F.lit(0)).cast("int")
    return (
        channel_fields.withColumn("slot", slot)
        .groupBy("site_id")
        .agg(F.collect_list(F.struct("tag", "inv_group", "dc_input", "slot")).alias("channels"))
    )


def explode_channels(rows: DataFrame, slots: DataFrame, power_fields: list[str], keep: list[str]) -> DataFrame:
    """One row per input row and power channel of its site, with the cleaned reading ``kw``.

    ``keep`` are the columns of ``rows`` carried along. The reading is the channel's
    field of the row; a site's channel whose field the row's file lacked is null.
    """
    readings = F.array(*[F.col(f).cast("double") for f in power_fields]) if power_fields else F.array().cast("array<double>")
    exploded = rows.join(slots, "site_id").select(
        *keep, readings.alias("__readings"), F.explode("channels").alias("__ch")
    )
    return exploded.select(
        *keep,
        F.col("__ch.tag").alias("tag"),
        F.col("__ch.inv_group").alias("inv_group"),
        F.col("__ch.dc_input").alias("dc_input"),
        clean_kw(F.try_element_at(F.col("__readings"), F.col("__ch.slot"))).alias("kw"),
    )


def unpivot_power_readings(telemetry: DataFrame, slots: DataFrame, power_fields: list[str]) -> DataFrame:
    """Every telemetry row once per power channel of its site, the reading split by sign.

    Columns: file_id, row_no, site_id, tag, inv_group, dc_input, kw, discharge_kw, charge_kw.
    """
    keep = ["file_id", "row_no", "site_id"]
    long = explode_channels(telemetry.select(*keep, *power_fields), slots, power_fields, keep)
    kw = F.col("kw")
    return long.withColumns({"discharge_kw": discharge_kw(kw), "charge_kw": charge_kw(kw)})


def daily_channel_energy(effective: DataFrame, slots: DataFrame, power_fields: list[str]) -> DataFrame:
    """Charged and discharged kWh per site, local day and power channel.

    ``effective`` holds one row per site instant with day, dt_us and the instant's
    readings. Every channel gets a row for every day with a valid sample (0.0 when
    nothing flowed). Columns: site_id, day, tag, inv_group, dc_input, charged_kwh,
    discharged_kwh.
    """

    def kwh(part: Column) -> Column:
        return F.sum(part * F.col("dt_us")) / F.lit(US_KW_PER_KWH)

    # Readings are added up by field first, so that a site day and not each instant is
    # repeated for every channel.
    sums = [F.struct(kwh(charge_kw(clean_kw(F.col(f)))).alias("charged"), kwh(discharge_kw(clean_kw(F.col(f)))).alias("discharged")) for f in power_fields]
    # A channel without a field of its own has no readings; it takes the last entry.
    none = kwh(F.lit(0.0))
    days = effective.groupBy("site_id", "day").agg(F.array(*sums, F.struct(none.alias("charged"), none.alias("discharged"))).alias("__sums"))
    long = days.join(slots, "site_id").select("site_id", "day", "__sums", F.explode("channels").alias("__ch"))
    energy = F.element_at("__sums", F.coalesce(F.col("__ch.slot"), F.lit(-1)))
    return long.select(
        "site_id",
        "day",
        F.col("__ch.tag").alias("tag"),
        F.col("__ch.inv_group").alias("inv_group"),
        F.col("__ch.dc_input").alias("dc_input"),
        energy["charged"].alias("charged_kwh"),
        energy["discharged"].alias("discharged_kwh"),
    ).groupBy("site_id", "day", "tag", "inv_group", "dc_input").agg(F.sum("charged_kwh").alias("charged_kwh"), F.sum("discharged_kwh").alias("discharged_kwh"))


def daily_input_energy(channel_energy: DataFrame, enclosure_map: DataFrame) -> DataFrame:
    """Metered kWh per site, day, inverter group and DC input, flagged when enclosures sit behind it."""
    mapped = enclosure_map.select("site_id", "inv_group", "dc_input").distinct().withColumn("has_enclosures", F.lit(True))
    return (
        channel_energy.groupBy("site_id", "day", "inv_group", "dc_input")
        .agg(F.sum("charged_kwh").alias("charged_kwh"), F.sum("discharged_kwh").alias("discharged_kwh"))
        .join(mapped, ["site_id", "inv_group", "dc_input"], "left")
        .select(
            "site_id",
            "day",
            "inv_group",
            "dc_input",
            "charged_kwh",
            "discharged_kwh",
            F.coalesce(F.col("has_enclosures"), F.lit(False)).alias("has_enclosures"),
        )
    )


def enclosure_energy_shares(channel_energy: DataFrame, enclosure_map: DataFrame) -> DataFrame:
    """Each enclosure's weighted share of each channel-day: site_id, day, tag, enclosure_id, weight, kWh."""
    return channel_energy.join(enclosure_map, ["site_id", "inv_group", "dc_input"]).select(
        "site_id",
        "day",
        "tag",
        "enclosure_id",
        "weight",
        (F.col("weight") * F.col("charged_kwh")).alias("charged_kwh"),
        (F.col("weight") * F.col("discharged_kwh")).alias("discharged_kwh"),
    )


def daily_enclosure_energy(shares: DataFrame) -> DataFrame:
    """Shares added per site, day and enclosure: site_id, day, enclosure_id, charged_kwh, discharged_kwh."""
    return shares.groupBy("site_id", "day", "enclosure_id").agg(
        F.sum("charged_kwh").alias("charged_kwh"), F.sum("discharged_kwh").alias("discharged_kwh")
    )
