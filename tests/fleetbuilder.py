"""Small hand-built fleets for tests: a few sites, files, headers and rows (all made up for the tests)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession
from pyspark.sql.types import (
    ArrayType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from storagewatt.sources.tables import FleetTables

N_SIGNALS = 12
SITE_SCHEMA = StructType(
    [
        StructField("site_id", LongType()),
        StructField("site_code", StringType()),
        StructField("site_name", StringType()),
        StructField("timezone", StringType()),
        StructField("split_6", ArrayType(IntegerType())),
        StructField("split_4", ArrayType(IntegerType())),
        StructField("commissioned_on", DateType()),
        StructField("capacity_mwh", DoubleType()),
    ]
)
FILE_SCHEMA = StructType(
    [
        StructField("file_id", LongType()),
        StructField("site_id", LongType()),
        StructField("path", StringType()),
        StructField("received_at", TimestampType()),
        StructField("size_bytes", LongType()),
    ]
)
COLUMN_SCHEMA = StructType(
    [
        StructField("file_id", LongType()),
        StructField("col_pos", IntegerType()),
        StructField("tag", StringType()),
        StructField("field", StringType()),
    ]
)
TELEMETRY_SCHEMA = StructType(
    [
        StructField("file_id", LongType()),
        StructField("site_id", LongType()),
        StructField("row_no", IntegerType()),
        StructField("ts_text", StringType()),
    ]
    + [StructField(f"sig_{i:02d}", DoubleType()) for i in range(N_SIGNALS)]
)


def power_tag(group_code: str, dc_input: int) -> str:
    return f"BESS{dc_input} DC Input Power (kW) [Battery Inverter {group_code}]"


def soc_tag(enclosure: str) -> str:
    return f"SOC (%) [Battery system {enclosure}]"


class FleetBuilder:
    def __init__(self):
        self.sites, self.files, self.columns, self.rows = [], [], [], []
        self.fields: dict[str, str] = {}

    def field(self, tag: str) -> str:
        if tag == "Timestamp":
            return "ts_text"
        if tag not in self.fields:
            self.fields[tag] = f"sig_{len(self.fields):02d}"
        return self.fields[tag]

    def site(self, site_id: int, timezone: str = "Australia/Brisbane", split_6=(3, 3), split_4=(2, 2)) -> "FleetBuilder":
        self.sites.append((site_id, f"S-{site_id}", None, timezone, list(split_6), list(split_4), None, None))
        return self

    def file(self, file_id: int, site_id: int, tags: list[str], rows: list[tuple], path: str | None = None,
             received_at: dt.datetime = dt.datetime(2024, 4, 1)) -> "FleetBuilder":
        """``rows`` are (ts_text, value for each tag after Timestamp)."""
        header = ["Timestamp"] + tags
        self.files.append((file_id, site_id, path or f"/landing/s{site_id}/export_{file_id}.csv", received_at, 100))
        for pos, tag in enumerate(header):
            self.columns.append((file_id, pos, tag, self.field(tag)))
        for row_no, (ts, *values) in enumerate(rows):
            signals = [None] * N_SIGNALS
            for tag, v in zip(tags, values):
                signals[int(self.field(tag)[4:])] = v
            self.rows.append((file_id, site_id, row_no, ts, *signals))
        return self

    def build(self, spark: SparkSession) -> FleetTables:
        return FleetTables(
            sites=spark.createDataFrame(self.sites, SITE_SCHEMA),
            export_files=spark.createDataFrame(self.files, FILE_SCHEMA),
            export_columns=spark.createDataFrame(self.columns, COLUMN_SCHEMA),
            telemetry=spark.createDataFrame(self.rows, TELEMETRY_SCHEMA),
        )
