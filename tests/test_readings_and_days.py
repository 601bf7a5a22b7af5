"""Reports on single readings and on site days, with expected values worked out by hand. All readings are made up."""

from __future__ import annotations

import datetime as dt

import pytest
from fleetbuilder import FleetBuilder, power_tag, soc_tag

from storagewatt.operators import reports, timeline
from storagewatt.plans.fleet import FleetEnergy

ONE, TWO = power_tag("1A1PCS", 1), power_tag("1A1PCS", 2)
DAY = dt.date(2024, 4, 1)


def minutes(day: str, values: list, start: int = 0) -> list[tuple]:
    """One row a minute; each value is a number, None, or a tuple for several tags."""
    return [(f"{day} {(start + m) // 60:02d}:{(start + m) % 60:02d}:00", *(v if isinstance(v, tuple) else (v,))) for m, v in enumerate(values)]


def plan(tables) -> tuple:
    f = FleetEnergy(tables, first_rows=True)
    return f, f.only_ok(f.effective), f.channel_slots, f.power_fields


def test_day_status_fills_days_without_samples(spark):
    rows = minutes("2024-04-01", [60.0] * 4) + minutes("2024-04-03", [60.0] * 3) + minutes("2024-04-03", [60.0], 2)
    tables = FleetBuilder().site(1, "UTC").file(1, 1, [ONE, soc_tag("1A1BAT1"), soc_tag("1A1BAT2")], [(t, v, 1.0, 1.0) for t, v in rows]).build(spark)
    f = FleetEnergy(tables)
    coverage = timeline.daily_coverage(f.daily_hours, tables.sites)
    got = {r["day"].day: tuple(r)[2:] for r in reports.site_day_status(f.daily_hours, coverage, f.daily_enclosure_energy).collect()}
    assert got[1] == (pytest.approx(4 / 1440), 4, 0, 0, 0.0, pytest.approx(4.0))
    assert got[2] == (0.0, 0, 0, 0, None, None)
    assert got[3] == (pytest.approx(2 / 1440), 4, 1, 1, 0.0, pytest.approx(2.0))


def test_trend_counts_calendar_days_not_rows(spark):
    days = {0: 10.0, 1: 20.0, 6: 30.0, 8: 40.0, 40: 0.0}
    daily = spark.createDataFrame([(1, DAY + dt.timedelta(days=d), "1A1BAT1", 0.0, kwh) for d, kwh in days.items()], "site_id long, day date, enclosure_id string, charged_kwh double, discharged_kwh double")
    got = {(r["day"] - DAY).days: tuple(r)[3:] for r in reports.enclosure_energy_trend(daily).collect()}
    assert got[6] == (60.0, 3, 60.0, 3, 1.0)
    assert got[8] == (70.0, 2, 100.0, 4, pytest.approx(35 / 25))
    assert got[40] == (0.0, 1, 0.0, 1, None)


def test_imbalance_needs_two_metered_inputs(spark):
    rows = [("a", 1, 4.0, 0.0), ("a", 2, 1.0, 0.0), ("b", 2, 5.0, 5.0), ("c", 1, 0.0, 2.0), ("c", 2, 3.0, 2.0)]
    df = spark.createDataFrame([(1, DAY, *r) for r in rows], "site_id long, day date, inv_group string, dc_input int, charged_kwh double, discharged_kwh double")
    got = {r["inv_group"]: tuple(r)[3:] for r in reports.input_imbalance(df).collect()}
    assert got == {"a": (4.0, 1.0, 0.0, 0.0, 0.25, None), "b": (None, 5.0, None, 5.0, None, None), "c": (0.0, 3.0, 2.0, 2.0, 0.0, 1.0)}


def test_own_splits_can_lose_enclosures(spark):
    tags = [ONE, TWO, *[soc_tag(f"1A1BAT{n}") for n in range(1, 7)]]
    tables = FleetBuilder().site(1, "UTC", split_6=(2, 2)).file(1, 1, tags, [(t, *v, *[1.0] * 6) for t, *v in minutes("2024-04-01", [(60.0, -120.0)] * 2)]).build(spark)
    f = FleetEnergy(tables)
    got = {r["enclosure_id"][-1]: tuple(r)[2:] for r in reports.split_setting_impact(f.enclosure_totals, f.totals_with_splits((3, 3), (2, 2))).collect()}
    assert got["1"] == (0.0, 0.0, pytest.approx(1.0), pytest.approx(2 / 3))
    assert got["3"] == (pytest.approx(2.0), 0.0, 0.0, pytest.approx(2 / 3))
    assert got["5"] == (None, pytest.approx(4 / 3), None, 0.0)


def test_totals_add_up_all_days(spark):
    rows = [(1, DAY, "x", 1.0, 2.0), (1, DAY + dt.timedelta(days=1), "x", 0.5, 0.0), (2, DAY, "x", 9.0, 9.0)]
    daily = spark.createDataFrame(rows, "site_id long, day date, enclosure_id string, charged_kwh double, discharged_kwh double")
    assert sorted(map(tuple, reports.enclosure_totals(daily).collect())) == [(1, "x", 1.5, 2.0, 2), (2, "x", 9.0, 9.0, 1)]


def test_the_median_pass_reads_no_power_column(spark):
    tables = FleetBuilder().site(1).file(1, 1, [ONE], minutes("2024-04-01", [1.0] * 5)).build(spark)
    cadence = FleetEnergy(tables).site_cadence
    scans = [line for line in cadence._jdf.queryExecution().toString().split("\n") if "ReadSchema" in line]
    assert scans and not any("sig_" in s for s in scans)
