"""Header- and file-level queries against their reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import duckdb
import numpy as np
import pandas as pd
import pytest

from storagewatt.operators.sql import NAMES

KEYS = {
    "power_channels": ["site_id", "tag"],
    "discover_enclosures": ["site_id", "enclosure_id"],
    "enclosure_positions": ["site_id", "enclosure_id"],
    "enclosure_map": ["site_id", "enclosure_id"],
    "rejected_enclosure_ids": ["site_id", "enclosure_id"],
    "near_miss_power_tags": ["site_id", "tag"],
    "site_tag_catalog": ["site_id", "tag"],
    "unpowered_enclosures": ["site_id", "enclosure_id"],
    "resolve_export_files": ["file_id"],
    "repeated_file_listings": ["path"],
    "export_schema_groups": ["first_file_id"],
    "select_files_by_pattern": ["pattern_no", "file_id"],
    "channel_quality": ["file_id", "tag"],
}


def duck(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for name in ("sites", "export_files", "export_columns", "telemetry"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con.execute(sql).df()


def assert_same(spark_df: pd.DataFrame, duck_df: pd.DataFrame, keys: list[str]) -> None:
    assert sorted(spark_df.columns) == sorted(duck_df.columns)
    a = spark_df[sorted(spark_df.columns)].sort_values(keys).reset_index(drop=True)
    b = duck_df[sorted(duck_df.columns)].sort_values(keys).reset_index(drop=True)
    assert len(a) == len(b)
    for col in a.columns:
        x, y = a[col], b[col]
        if pd.api.types.is_float_dtype(x) or pd.api.types.is_float_dtype(y):
            assert np.allclose(x.astype(float), y.astype(float), rtol=1e-12, equal_nan=True), col
        elif pd.api.types.is_datetime64_any_dtype(x) or pd.api.types.is_datetime64_any_dtype(y):
            assert (pd.to_datetime(x).dt.tz_localize(None) == pd.to_datetime(y).dt.tz_localize(None)).all(), col
        else:
            assert [None if pd.isna(v) else v for v in x] == [None if pd.isna(v) else v for v in y], col


def test_every_reference_has_keys():
    assert set(KEYS) == set(NAMES)
