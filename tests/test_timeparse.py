"""Time text grammar, zone placement and clock changes on hand-written rows."""

from __future__ import annotations

import datetime as dt

import pytest

from storagewatt.functions.timeparse import with_sample_time

CASES = [
    # text, zone, expected UTC instant (None = not placed), kind
    ("2024-04-07T02:30:00Z", "Australia/Sydney", dt.datetime(2024, 4, 7, 2, 30), None),
    ("2024-04-07T02:30:00+10:00", "Australia/Sydney", dt.datetime(2024, 4, 6, 16, 30), None),
    ("2024-04-07T02:30:00.250-01:30", "Australia/Sydney", dt.datetime(2024, 4, 7, 4, 0, 0, 250000), None),
    ("2024-03-30 12:00:00", "Australia/Sydney", dt.datetime(2024, 3, 30, 1, 0), None),
    ("2024-04-07 02:30:00", "Australia/Sydney", None, "repeated"),
    ("2024-04-07 03:00:00", "Australia/Sydney", dt.datetime(2024, 4, 6, 17, 0), None),
    ("2024-04-07 01:59:59", "Australia/Sydney", dt.datetime(2024, 4, 6, 14, 59, 59), None),
    ("2024-10-06 02:30:00", "Australia/Sydney", None, "skipped"),
    ("2024-04-07 01:45:00", "Australia/Lord_Howe", None, "repeated"),
    ("2024-04-07 02:15:00", "Australia/Lord_Howe", dt.datetime(2024, 4, 6, 15, 45), None),
    ("2024-04-07 02:30:00", "Australia/Brisbane", dt.datetime(2024, 4, 6, 16, 30), None),
    ("2024-04-07 02:30:00.123456", "UTC", dt.datetime(2024, 4, 7, 2, 30, 0, 123456), None),
]
INVALID = ["#VALUE!", "n/a", "NaT", "", " 2024-04-07 02:30:00", "2024-04-07 02:30:00 ", "24/03/2024 13:00",
           "2024-13-01 00:00:00", "2024-02-30 00:00:00", "2024-04-07t02:30:00", "2024-04-07T02:30:00z",
           "2024-04-07T02:30:00.1234567", "2024-04-07  02:30:00", "2024-04-07T25:00:00", None]


def parse(spark, rows):
    df = spark.createDataFrame(rows, "ts_text string, timezone string")
    return with_sample_time(df).collect()


@pytest.mark.parametrize("text,zone,utc,kind", CASES)
def test_valid_text(spark, text, zone, utc, kind):
    (row,) = parse(spark, [(text, zone)])
    assert row["time_valid"]
    assert row["ambiguity"] == kind
    if utc is None:
        assert row["ts_us"] is None and row["day"] is None
    else:
        epoch = dt.datetime(1970, 1, 1)
        assert row["ts_us"] == (utc - epoch) // dt.timedelta(microseconds=1)


@pytest.mark.parametrize("text", INVALID)
def test_invalid_text(spark, text):
    (row,) = parse(spark, [(text, "Australia/Sydney")])
    assert not row["time_valid"]
    assert row["ts_us"] is None and row["local_time"] is None and row["ambiguity"] is None


def test_local_day_and_wall_time(spark):
    (row,) = parse(spark, [("2024-04-06T14:30:00Z", "Australia/Sydney")])
    assert row["local_time"] == dt.datetime(2024, 4, 7, 1, 30)
    assert row["day"] == dt.date(2024, 4, 7)


def test_independent_of_session_zone(spark):
    rows = [(t, z) for t, z, _, _ in CASES]
    before = parse(spark, rows)
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        after = parse(spark, rows)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert [r["ts_us"] for r in before] == [r["ts_us"] for r in after]
    assert [r["local_time"] for r in before] == [r["local_time"] for r in after]


def test_lenient_placement(spark):
    df = spark.createDataFrame([("2024-04-07 02:30:00", "Australia/Sydney"), ("2024-10-06 02:30:00", "Australia/Sydney")],
                               "ts_text string, timezone string")
    rows = with_sample_time(df, place_ambiguous=True).orderBy("ts_text").select("ts_us", "local_time").collect()
    epoch = dt.datetime(1970, 1, 1)
    # Repeated: the earlier instant (daylight time, +11:00); skipped: moved forward by the hour skipped.
    assert rows[0]["local_time"] == dt.datetime(2024, 4, 7, 2, 30)
    assert rows[0]["ts_us"] == (dt.datetime(2024, 4, 6, 15, 30) - epoch) // dt.timedelta(microseconds=1)
    assert rows[1]["local_time"] == dt.datetime(2024, 10, 6, 3, 30)


def test_parsing_does_not_depend_on_the_session_zone(spark):
    df = spark.createDataFrame([(t, z) for t, z, _, _ in CASES], "ts_text string, timezone string")
    before = spark.conf.get("spark.sql.session.timeZone")

    def parsed(zone: str) -> list:
        spark.conf.set("spark.sql.session.timeZone", zone)
        return with_sample_time(df).select("ts_us", "local_time", "day", "ambiguity").collect()

    try:
        assert parsed("UTC") == parsed("Australia/Lord_Howe") == parsed("America/St_Johns")
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
