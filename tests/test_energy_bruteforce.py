"""The Spark energy plan against a slow, direct pandas version of the same rules."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

import bruteforce
from storagewatt.plans.fleet import FleetEnergy
from storagewatt.sources.tables import read_fleet_tables


def compare(want: pd.DataFrame, got: pd.DataFrame, keys: list[str], values: list[str]) -> None:
    want = want.copy()
    got = got.copy()
    if "day" in keys:
        want["day"] = pd.to_datetime(want["day"])
        got["day"] = pd.to_datetime(got["day"])
    m = want.merge(got, on=keys, how="outer", indicator=True, suffixes=("_want", "_got"))
    assert (m["_merge"] == "both").all(), m[m["_merge"] != "both"].head()
    for v in values:
        a, b = m[f"{v}_want"], m[f"{v}_got"]
        if pd.api.types.is_numeric_dtype(a) and not pd.api.types.is_bool_dtype(a):
            assert np.allclose(a.astype(float), b.astype(float), rtol=1e-9, atol=1e-9), v
        else:
            assert (a == b).all(), v


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def both(request, spark, tables_dir):
    folder = tables_dir(request.param)
    return bruteforce.energy(folder), FleetEnergy(read_fleet_tables(spark, folder))


def test_site_validation(both):
    want, fleet = both
    compare(want["site_validation"], fleet.site_validation.toPandas(), ["site_id"], ["status", "n_rows", "n_valid"])


def test_enclosure_map(both):
    want, fleet = both
    compare(want["enclosure_map"], fleet.enclosure_map.toPandas(), ["site_id", "enclosure_id"], ["inv_group", "dc_input", "weight"])


def test_median_cadence(both):
    want, fleet = both
    compare(want["cadence"], fleet.cadence.toPandas(), ["site_id"], ["median_s", "threshold_s", "n_intervals"])


def test_time_weights_sum_to_median_plus_covered_time(both):
    want, fleet = both
    got = fleet.only_ok(fleet.effective).groupBy("site_id").sum("dt_us").toPandas()
    got["total_dt_s"] = got["sum(dt_us)"] / 1e6
    compare(want["cadence"], got, ["site_id"], ["total_dt_s"])


def test_daily_channel_energy(both):
    want, fleet = both
    compare(
        want["daily_channel_energy"],
        fleet.daily_channel_energy.toPandas(),
        ["site_id", "day", "tag"],
        ["inv_group", "dc_input", "charged_kwh", "discharged_kwh"],
    )


def test_daily_enclosure_energy(both):
    want, fleet = both
    compare(
        want["daily_enclosure_energy"],
        fleet.daily_enclosure_energy.toPandas(),
        ["site_id", "day", "enclosure_id"],
        ["charged_kwh", "discharged_kwh"],
    )


def test_rejected_sites_have_no_energy(both):
    want, fleet = both
    rejected = set(want["site_validation"].query("status != 'ok'").site_id)
    got = set(fleet.daily_enclosure_energy.select("site_id").distinct().toPandas().site_id)
    assert not (rejected & got)
