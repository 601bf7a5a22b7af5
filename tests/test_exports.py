"""Loading of raw export files (all readings are made up)."""

from __future__ import annotations

import os

import pandas as pd
import pytest

from storagewatt.sources import exports
from storagewatt.sources.exports import SOURCE_COLUMN, load_export_files, read_header, read_headers, resolve_paths

TAG = "BESS1 DC Input Power (kW) [Battery Inverter 1APCS1]"


def write(folder: str, name: str, text: str = "Timestamp,kW\n2024-04-01 00:00:00,5\n") -> str:
    path = os.path.join(folder, name)
    with open(path, "w") as file:
        file.write(text)
    return path


def names(spark, paths) -> list[list[str]]:
    return [[uri.rsplit("/", 1)[-1] for uri in found] for found in resolve_paths(spark, paths)]


def test_folders_patterns_and_paths_name_their_files(spark, scratch):
    for name in ("a1.csv", "a2.CSV", "b1.csv", "c1.csv"):
        write(scratch, name)
    got = names(spark, [scratch, f"{scratch}/a*", f"{scratch}/[ab]*", f"{scratch}/?1.csv", f"{scratch}/c1.csv", f"{scratch}/z*"])
    assert got == [["a1.csv", "a2.CSV", "b1.csv", "c1.csv"], ["a1.csv", "a2.CSV"], ["a1.csv", "a2.CSV", "b1.csv"], ["a1.csv", "b1.csv", "c1.csv"], ["c1.csv"], []]
    assert load_export_files(spark, [f"{scratch}/[ab]*"]).count() == 3
    assert load_export_files(spark, [scratch]).count() == 4


def test_wrong_inputs_are_errors(spark, scratch):
    with pytest.raises(FileNotFoundError):
        load_export_files(spark, [f"{scratch}/missing.csv"])
    with pytest.raises(FileNotFoundError):
        load_export_files(spark, [f"{scratch}/*.csv"])
    write(scratch, "notes.json")
    with pytest.raises(ValueError, match="json"):
        load_export_files(spark, [f"{scratch}/n*"])
    write(scratch, "untimed.csv", "time,kW\n1,2\n")
    with pytest.raises(KeyError):
        load_export_files(spark, [f"{scratch}/u*"])


def test_csv_headers_may_differ_in_order_and_columns(spark, scratch):
    write(scratch, "site a.csv", f'﻿Timestamp,"{TAG}",kW.x\n2024-04-01 00:00:00,-1.5,7\nn/a,,bad\n')
    write(scratch, "b.csv", f'Extra,"{TAG}",Timestamp\n3,NaN,2024-04-01T00:00:00Z\n')
    write(scratch, "empty.csv", "Timestamp,Only\n")
    df = load_export_files(spark, [scratch])
    assert df.columns == [SOURCE_COLUMN, "Timestamp", TAG, "Extra", "Only", "kW.x"]
    rows = {r["Timestamp"]: tuple(r)[2:] for r in df.collect()}
    assert rows["2024-04-01 00:00:00"] == (-1.5, None, None, 7.0)
    assert rows["n/a"] == (None, None, None, None)
    assert str(rows["2024-04-01T00:00:00Z"]) == "(nan, 3.0, None, None)"


def test_number_types_of_parquet_files_combine(spark, scratch):
    times = ["2024-04-01 00:00:00"]
    for n, values in enumerate([pd.Series([5]), pd.Series([5.5]), pd.Series([5], dtype="int32"), pd.Series([5.5], dtype="float32"), pd.Series(["5"]), pd.Series([True]), pd.Series([5], dtype="uint16"), pd.Series([5], dtype="uint64"), pd.Series([5], dtype="int8")]):
        pd.DataFrame({"Timestamp": times, TAG: values, "Other (kW)": 1.0}).to_parquet(f"{scratch}/{n}.{'pq' if n % 2 else 'parquet'}")
    df = load_export_files(spark, [scratch])
    assert df.schema[TAG].dataType.simpleString() == "double"
    assert sorted(r[TAG] for r in df.collect()) == [1.0, 5.0, 5.0, 5.0, 5.0, 5.0, 5.0, 5.5, 5.5]
    assert {r["Other (kW)"] for r in df.collect()} == {1.0}


@pytest.mark.parametrize("session_zone", ["UTC", "Australia/Sydney"])
@pytest.mark.parametrize("unit", ["ns", "us", "ms"])
def test_stored_time_indexes_keep_their_instants(spark, scratch, unit, session_zone):
    # Sydney repeats 02:30 on this day; a stored wall time must not move with the session's zone.
    wall = pd.DatetimeIndex(["2024-04-07 02:30:00.123", "2024-10-06 02:30:00"], name="Timestamp").as_unit(unit)
    pd.DataFrame({"kW": [1, 2]}, index=wall).to_parquet(f"{scratch}/wall.parquet")
    pd.DataFrame({"kW": [3.0, 4.0]}, index=wall.tz_localize("UTC").tz_convert("Asia/Tokyo")).to_parquet(f"{scratch}/zoned.parquet")
    pd.DataFrame({"Timestamp": ["2024-01-01 00:00:00"], "kW": [5]}, index=wall[:1].rename(None)).to_parquet(f"{scratch}/unnamed.parquet")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", session_zone)
    try:
        df = load_export_files(spark, [scratch])
        assert df.columns == [SOURCE_COLUMN, "Timestamp", "kW"]
        rows = {r["kW"]: r["Timestamp"] for r in df.collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert rows == {1: "2024-04-07 02:30:00.123", 2: "2024-10-06 02:30:00", 3: "2024-04-07 02:30:00.123Z", 4: "2024-10-06 02:30:00Z", 5: "2024-01-01 00:00:00"}


def test_header_names_keep_their_brackets(spark, scratch):
    pd.DataFrame({"Timestamp": ["x"], TAG: [1.0], "Level (DATE)": ["a"], "count": [1]}).to_parquet(f"{scratch}/f.parquet")
    header = read_header(spark, resolve_paths(spark, [f"{scratch}/f.parquet"])[0][0])
    assert header.names == ("Timestamp", TAG, "Level (DATE)", "count")
    assert header.types == ("string", "double", "string", "long")


def test_many_files_take_few_tasks(spark, scratch):
    for n in range(100):
        write(scratch, f"{n}.csv")
    jobs = spark.sparkContext.statusTracker()
    before = set(jobs.getJobIdsForGroup())
    assert len(resolve_paths(spark, [f"{scratch}/*"])[0]) == 100
    assert set(jobs.getJobIdsForGroup()) == before
    assert load_export_files(spark, [scratch]).count() == 100
    started = [jobs.getStageInfo(s) for j in set(jobs.getJobIdsForGroup()) - before for s in jobs.getJobInfo(j).stageIds]
    assert started and max(s.numTasks for s in started if s) <= 4 * spark.sparkContext.defaultParallelism


def test_paths_are_written_as_spark_gives_them(spark, scratch):
    os.makedirs(f"{scratch}/in, out/_hidden")
    os.makedirs(f"{scratch}/empty.csv")
    wanted = [write(f"{scratch}/in, out", name) for name in ("a b.csv", "c,d%20.csv", "é€+&#'~;=@.csv", "x\u00a0{y}|^`.csv")]
    write(f"{scratch}/in, out/_hidden", "h.csv")
    found = resolve_paths(spark, [scratch])[0]
    rows = spark.read.text(f"{scratch}/in*").select("_metadata.file_path").distinct().collect()
    assert found == sorted(r[0] for r in rows) and len(found) == len(wanted)


def test_large_files_have_the_same_headers(spark, scratch, monkeypatch):
    write(scratch, "a.csv", f'\ufeffTimestamp,"{TAG}"\r\nx,1\r\n')
    write(scratch, "none.csv", "")
    pd.DataFrame({"Timestamp": pd.to_datetime(["2024-04-01"]), TAG: [1], "Both": [{"a": 1}]}).to_parquet(f"{scratch}/b.pq")
    uris = resolve_paths(spark, [scratch])[0]
    headers = read_headers(spark, uris)
    assert [h.names for h in headers.values()] == [("Timestamp", TAG), ("Timestamp", TAG), ()]
    monkeypatch.setattr(exports, "WHOLE_BYTES", -1)
    assert read_headers(spark, uris) == headers
