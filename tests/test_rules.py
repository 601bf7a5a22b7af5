"""Tag grammar, wiring, integration and report rules on small hand-built fleets (all data made up)."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from fleetbuilder import FleetBuilder, power_tag, soc_tag
from storagewatt.functions.patterns import glob_to_regex
from storagewatt.operators import catalog, files, reports, timeline, topology
from storagewatt.plans.fleet import FleetEnergy


def minutes(start: str, n: int, step_s: int = 60) -> list[str]:
    t0 = dt.datetime.fromisoformat(start)
    return [(t0 + dt.timedelta(seconds=i * step_s)).strftime("%Y-%m-%dT%H:%M:%SZ") for i in range(n)]


def group_fleet(values=(100.0, -50.0), extra_rows=()):
    """Site 1: group 1A1 with six enclosures split [4, 2]; both inputs metered; ten 1-minute samples."""
    tags = [power_tag("1APCS1", 1), power_tag("1A1PCS", 2)] + [soc_tag(f"1A1BAT{i}") for i in (1, 2, 3, 4, 5, 10)]
    rows = [(ts, values[0], values[1]) + (50.0,) * 6 for ts in minutes("2024-04-01T00:00:00", 10)]
    b = FleetBuilder().site(1, split_6=(4, 2)).file(10, 1, tags, rows + list(extra_rows))
    return b


def test_power_tag_grammar(spark):
    tags = [power_tag("1APCS1", 1), power_tag("1A1PCS", 2), power_tag("1APCS1", 3), power_tag("1APCS1", 1) + " ",
            " " + power_tag("2BPCS1", 1), "BESS1 DC Input Power (kW) [Battery Inverter ]"]
    b = FleetBuilder().site(1).file(1, 1, tags, [])
    t = b.build(spark)
    found = topology.power_channels(topology.site_tags(t.export_columns, t.export_files)).collect()
    assert sorted((r["inv_group"], r["dc_input"]) for r in found) == [("1A1", 1), ("1A1", 2)]
    near = catalog.near_miss_power_tags(topology.site_tags(t.export_columns, t.export_files)).collect()
    assert len(near) == 4


def test_enclosure_ids_and_numeric_order(spark):
    tags = [soc_tag(e) for e in ("1B1BAT1", "1B1BAT2", "1B1BAT10", "1B1BAT3", "1B1BAT4", "1C1BAT1", "10A1BAT1")]
    tags.append("Cell Temp (C) [Battery system 1B1BAT01] [Battery system 2A1BAT1]")
    t = FleetBuilder().site(1).file(1, 1, tags, []).build(spark)
    st = topology.site_tags(t.export_columns, t.export_files)
    pos = {r["enclosure_id"]: (r["pos"], r["group_size"]) for r in topology.enclosure_positions(topology.discover_enclosures(st)).collect()}
    assert pos["1B1BAT01"] == (1, 6) or pos["1B1BAT1"] == (1, 6)
    assert pos["1B1BAT10"] == (6, 6)
    assert "2A1BAT1" not in pos
    rejected = {r["enclosure_id"] for r in topology.rejected_enclosure_ids(st).collect()}
    assert rejected == {"1C1BAT1", "10A1BAT1"}


@pytest.mark.parametrize(
    "n,split,expected",
    [
        (6, (4, 2), [1, 1, 1, 1, 2, 2]),
        (6, (3, 2), [1, 1, 1, 2, 2, None]),
        (6, (4, 4), [1, 1, 1, 1, 2, 2]),
        (5, (3, 3), [1, 1, 2, 2, 2]),
        (1, (3, 3), [2]),
        (2, (3, 3), [1, 2]),
    ],
)
def test_split_rules(spark, n, split, expected):
    tags = [soc_tag(f"2A1BAT{i}") for i in range(1, n + 1)]
    t = FleetBuilder().site(1, split_6=split).file(1, 1, tags, []).build(spark)
    st = topology.site_tags(t.export_columns, t.export_files)
    mapped = {r["enclosure_id"]: r for r in topology.enclosure_map(topology.enclosure_positions(topology.discover_enclosures(st)), t.sites).collect()}
    got = [mapped[f"2A1BAT{i}"]["dc_input"] if f"2A1BAT{i}" in mapped else None for i in range(1, n + 1)]
    assert got == expected
    for inp in (1, 2):
        weights = [r["weight"] for r in mapped.values() if r["dc_input"] == inp]
        if weights:
            assert math.isclose(sum(weights), 1.0)


def test_integration_by_hand(spark):
    fleet = FleetEnergy(group_fleet().build(spark))
    daily = {r["enclosure_id"]: r for r in fleet.daily_enclosure_energy.collect()}
    # Ten samples one minute apart, the first weighted by the median (60 s): 10 minutes in all.
    # Input 1 discharges 100 kW over 4 enclosures, input 2 charges 50 kW over 2.
    assert math.isclose(daily["1A1BAT1"]["discharged_kwh"], 100 * 10 / 60 / 4)
    assert daily["1A1BAT1"]["charged_kwh"] == 0.0
    assert math.isclose(daily["1A1BAT10"]["charged_kwh"], 50 * 10 / 60 / 2)
    assert set(daily) == {"1A1BAT1", "1A1BAT2", "1A1BAT3", "1A1BAT4", "1A1BAT5", "1A1BAT10"}


def test_gaps_repeats_and_missing_readings(spark):
    extra = [
        ("2024-04-01T00:09:00Z", 100.0, -50.0) + (50.0,) * 6,  # repeated instant: adds no time
        ("2024-04-01T00:30:00Z", 100.0, float("nan")) + (50.0,) * 6,  # after a 21-minute gap: weight 0
        ("2024-04-01T00:31:00Z", None, float("nan")) + (50.0,) * 6,  # missing readings add nothing
        ("2024-04-01T00:32:00Z", 100.0, -50.0) + (50.0,) * 6,
    ]
    fleet = FleetEnergy(group_fleet(extra_rows=extra).build(spark))
    cad = fleet.cadence.first()
    assert cad["median_s"] == 60.0 and cad["threshold_s"] == 300.0
    gaps = fleet.only_ok(fleet.effective).filter("is_gap").count()
    assert gaps == 1
    daily = {r["enclosure_id"]: r for r in fleet.daily_enclosure_energy.collect()}
    assert math.isclose(daily["1A1BAT1"]["discharged_kwh"], 100 * 11 / 60 / 4)
    assert math.isclose(daily["1A1BAT5"]["charged_kwh"], 50 * 11 / 60 / 2)


def test_negated_power_swaps_columns(spark):
    a = {r["enclosure_id"]: r for r in FleetEnergy(group_fleet((100.0, -50.0)).build(spark)).daily_enclosure_energy.collect()}
    b = {r["enclosure_id"]: r for r in FleetEnergy(group_fleet((-100.0, 50.0)).build(spark)).daily_enclosure_energy.collect()}
    for e in a:
        assert math.isclose(a[e]["charged_kwh"], b[e]["discharged_kwh"])
        assert math.isclose(a[e]["discharged_kwh"], b[e]["charged_kwh"])


def test_site_rejections(spark):
    ok_tags = [power_tag("1APCS1", 2), soc_tag("1A1BAT1")]  # a group of one sits on input 2
    rows = [(ts, 1.0, 1.0) for ts in minutes("2024-04-01T00:00:00", 3)]
    b = (
        FleetBuilder()
        .site(1).file(1, 1, ok_tags, rows, path="/x/a.json")
        .site(2).file(2, 2, [soc_tag("1A1BAT1")], [(ts, 1.0) for ts in minutes("2024-04-01T00:00:00", 3)])
        .site(3).file(3, 3, ok_tags, [("n/a", 1.0, 1.0)])
        .site(4, timezone="Australia/Sydney").file(4, 4, ok_tags, [("2024-04-07 02:30:00", 1.0, 1.0), ("2024-04-07 04:00:00", 1.0, 1.0)])
        .site(5).file(5, 5, ok_tags, rows)
        .site(6)
    )
    status = {r["site_id"]: r["status"] for r in FleetEnergy(b.build(spark)).site_validation.collect()}
    assert status == {1: "no_files", 2: "no_power_columns", 3: "no_valid_timestamp", 4: "ambiguous_local_time",
                      5: "ok", 6: "no_files"}
    lenient = FleetEnergy(b.build(spark), lenient_local_times=True)
    assert {r["site_id"] for r in lenient.daily_enclosure_energy.select("site_id").distinct().collect()} == {4, 5}


def totals_df(spark, rows):
    return spark.createDataFrame(rows, "site_id long, enclosure_id string, total_charged_kwh double, total_discharged_kwh double, n_days long")


def test_lowest_with_ties(spark):
    rows = [(1, f"1A1BAT{i}", 5.0, 3.0 + 1e-9 * i, 1) for i in (1, 2, 3, 10, 11)] + [(1, "1B1BAT1", 4.0, 9.0, 1), (2, "1A1BAT1", 1.0, 1.0, 1)]
    t = totals_df(spark, rows)
    low = reports.lowest_charged_enclosures(t, 4).orderBy("site_id", "rank").collect()
    assert [(r["site_id"], r["enclosure_id"]) for r in low] == [(1, "1B1BAT1"), (1, "1A1BAT1"), (1, "1A1BAT10"), (1, "1A1BAT11"), (2, "1A1BAT1")]
    out = reports.outlier_report(t, 5).collect()
    assert sum(1 for r in out if r["site_id"] == 1 and r["metric"] == "lowest_discharged") == 5
    assert sum(1 for r in out if r["site_id"] == 2) == 2
    fleet = reports.fleet_lowest_enclosures(t, 3).orderBy("rank").collect()
    assert [(r["site_id"], r["enclosure_id"]) for r in fleet] == [(2, "1A1BAT1"), (1, "1A1BAT1"), (1, "1A1BAT10")]


def test_discharge_matrix_fills_holes(spark):
    daily = spark.createDataFrame(
        [(1, dt.date(2024, 4, 1), "A", 0.0, 2.0), (1, dt.date(2024, 4, 2), "B", 0.0, 3.0), (2, dt.date(2024, 4, 5), "A", 0.0, 1.0)],
        "site_id long, day date, enclosure_id string, charged_kwh double, discharged_kwh double",
    )
    cells = {(r["site_id"], r["enclosure_id"], r["day"]): r["discharged_kwh"] for r in reports.discharge_matrix(daily).collect()}
    assert cells == {
        (1, "A", dt.date(2024, 4, 1)): 2.0, (1, "A", dt.date(2024, 4, 2)): 0.0,
        (1, "B", dt.date(2024, 4, 1)): 0.0, (1, "B", dt.date(2024, 4, 2)): 3.0,
        (2, "A", dt.date(2024, 4, 5)): 1.0,
    }


def test_weekly_buckets_start_on_monday(spark):
    daily = spark.createDataFrame(
        [(1, dt.date(2024, 4, d), "A", 1.0, 2.0) for d in (6, 7, 8)],
        "site_id long, day date, enclosure_id string, charged_kwh double, discharged_kwh double",
    )
    weeks = {r["week_start"]: r["n_days"] for r in reports.weekly_enclosure_energy(daily).collect()}
    assert weeks == {dt.date(2024, 4, 1): 2, dt.date(2024, 4, 8): 1}


def test_suffixes_and_globs(spark):
    paths = ["/a/b.CSV", "/a/b.parquet", "/a/b.Pq", "/a/b.csv.gz", "/a/b.parquet.tmp", "/a.d/noext", "/a/b.xlsx"]
    df = spark.createDataFrame([(i, 1, p) for i, p in enumerate(paths)], "file_id long, site_id long, path string")
    got = [(r["suffix"], r["format"]) for r in files.classify_files(df).orderBy("file_id").collect()]
    assert got == [(".csv", "csv"), (".parquet", "parquet"), (".pq", "parquet"), (".gz", None), (".tmp", None), ("", None), (".xlsx", None)]
    import re

    assert re.match(glob_to_regex("*.p?").replace("\\z", "$"), "x.pq")
    assert not re.match(glob_to_regex("*.p?").replace("\\z", "$"), "x.parquet")
    assert re.match(glob_to_regex("[ab]_*").replace("\\z", "$"), "a_1")
    assert re.match(glob_to_regex("[^a]_*").replace("\\z", "$"), "^_1")
    assert not re.match(glob_to_regex("[^a]_*").replace("\\z", "$"), "b_1")


def test_interval_of_three_medians_is_no_gap(spark):
    """170.672 s is a median whose value in seconds does not convert back exactly."""
    median_us = 170_672_000
    rows = [(1, None), (1, median_us), (1, 3 * median_us), (1, 3 * median_us + 1)]
    intervals = spark.createDataFrame(rows, "site_id long, raw_interval_us long")
    cadence = spark.createDataFrame([(1, median_us / 1e6, 3)], "site_id long, median_s double, n_intervals long")
    found = timeline.with_effective_intervals(intervals, cadence).orderBy(F.col("raw_interval_us").asc_nulls_first()).collect()
    assert [r["is_gap"] for r in found] == [False, False, False, True]
