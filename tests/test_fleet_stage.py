"""How the stage shared by all telemetry reports deals its rows and which columns it carries."""

from __future__ import annotations

from fleetbuilder import FleetBuilder, power_tag
from pyspark.sql import functions as F
from storagewatt.plans.fleet import STATUS_NO_VALID_TIME, FleetEnergy


def test_rows_without_a_time_are_dealt_over_many_groups(spark):
    # A made-up logger that writes only junk as its sample time.
    tables = FleetBuilder().site(1).file(1, 1, [power_tag("1APCS1", 1)], [("#VALUE!", 1.0)] * 200).build(spark)
    fleet = FleetEnergy(tables, readings=False)
    assert fleet.instant_rows.select("bucket").distinct().count() > 50
    assert [tuple(r) for r in fleet.site_validation.collect()] == [(1, STATUS_NO_VALID_TIME, 200, 0)]


def test_time_reports_carry_no_power_readings(spark):
    rows = [(f"2024-04-01 00:{m:02d}:00", 1.0) for m in (0, 1, 2, 3, 30)]
    tables = FleetBuilder().site(1).file(1, 1, [power_tag("1APCS1", 1)], rows).build(spark)
    times, energy = FleetEnergy(tables, readings=False), FleetEnergy(tables)
    assert not [c for c in times.effective.columns if c.startswith("sig_")]
    assert [c for c in energy.effective.columns if c.startswith("sig_")] == ["sig_00"]
    kept = ["ts_us", "dt_us", "is_gap"]
    assert sorted(times.effective.select(kept).collect()) == sorted(energy.effective.select(kept).collect())
    assert times.effective.agg(F.count_if("is_gap")).first()[0] == 1
