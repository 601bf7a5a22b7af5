"""A slow, direct pandas version of the fleet energy rules, used only to check the Spark plans.

It walks the sites one by one with plain Python parsing and ``zoneinfo``, so it
shares no code with the library.
"""

from __future__ import annotations

import math
import re
from datetime import datetime, timedelta, timezone
from zoneinfo import ZoneInfo

import numpy as np
import pandas as pd

POWER_RE = re.compile(r"BESS([12]) DC Input Power \(kW\) \[Battery Inverter ([^\]]+)\]")
BATTERY_RE = re.compile(r"\[Battery system ([^\]]*)\]")
ENCLOSURE_RE = re.compile(r"[0-9][AB][0-9]BAT[0-9]+")
TIME_RE = re.compile(
    r"([0-9]{4})-([0-9]{2})-([0-9]{2})[T ]([0-9]{2}):([0-9]{2}):([0-9]{2})(?:\.([0-9]{1,6}))?(Z|[+-][0-9]{2}:[0-9]{2})?"
)
EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def read_tables(folder: str) -> dict[str, pd.DataFrame]:
    return {n: pd.read_parquet(f"{folder}/{n}.parquet") for n in ("sites", "export_files", "export_columns", "telemetry")}


def parse_time(text, zone: str):
    """(status, utc_micros, local wall datetime) with status 'ok', 'invalid', 'repeated' or 'skipped'."""
    if text is None or (isinstance(text, float) and math.isnan(text)):
        return "invalid", None, None
    m = TIME_RE.fullmatch(text)
    if not m:
        return "invalid", None, None
    y, mo, d, hh, mi, ss, frac, mark = m.groups()
    try:
        wall = datetime(int(y), int(mo), int(d), int(hh), int(mi), int(ss), int((frac or "0").ljust(6, "0")))
    except ValueError:
        return "invalid", None, None
    tz = ZoneInfo(zone)
    if mark:
        if mark == "Z":
            off = timedelta(0)
        else:
            oh, om = int(mark[1:3]), int(mark[4:6])
            if oh > 18 or om > 59:
                return "invalid", None, None
            off = (1 if mark[0] == "+" else -1) * timedelta(hours=oh, minutes=om)
        inst = wall.replace(tzinfo=timezone(off)) if abs(off) < timedelta(hours=24) else None
        if inst is None:
            return "invalid", None, None
        utc = inst.astimezone(timezone.utc)
    else:
        a = wall.replace(tzinfo=tz, fold=0)
        b = wall.replace(tzinfo=tz, fold=1)
        ua, ub = a.astimezone(timezone.utc), b.astimezone(timezone.utc)
        back = ua.astimezone(tz).replace(tzinfo=None)
        if back != wall:
            return "skipped", None, None
        if ua != ub:
            return "repeated", None, None
        utc = ua
    micros = (utc - EPOCH) // timedelta(microseconds=1)
    local = utc.astimezone(tz).replace(tzinfo=None)
    return "ok", micros, local


def energy(folder: str) -> dict[str, pd.DataFrame]:
    t = read_tables(folder)
    sites, files, cols, tele = t["sites"], t["export_files"], t["export_columns"], t["telemetry"]
    cols = cols.drop_duplicates(["file_id", "col_pos"]).merge(files[["file_id", "site_id"]], on="file_id")
    status_rows, channel_rows, map_rows, daily_rows, interval_rows = [], [], [], [], []
    for site in sites.itertuples():
        sid = site.site_id
        stags = cols[cols.site_id == sid]
        supported = files[(files.site_id == sid)].path.map(
            lambda p: re.search(r"(\.[^./\\]*)$", p.split("/")[-1]) is not None
            and re.search(r"(\.[^./\\]*)$", p.split("/")[-1]).group(1).lower() in (".csv", ".parquet", ".pq")
        )
        channels = {}
        for tag, field in stags[["tag", "field"]].drop_duplicates().itertuples(index=False):
            m = POWER_RE.fullmatch(tag)
            if m:
                channels[tag] = (m.group(2).replace("PCS", ""), int(m.group(1)), field)
        enclosures = set()
        for tag in stags.tag.unique():
            m = BATTERY_RE.search(tag)
            if m and ENCLOSURE_RE.fullmatch(m.group(1)):
                enclosures.add(m.group(1))
        groups: dict[str, list] = {}
        for e in enclosures:
            groups.setdefault(e[:3], []).append((int(e.split("BAT")[-1]), e))
        wiring = {}
        for g, members in groups.items():
            members.sort()
            n = len(members)
            split = list(site.split_6) if n == 6 else list(site.split_4) if n == 4 else None
            for pos, (_, e) in enumerate(members, start=1):
                if split is not None:
                    a, b = split
                    inp = 1 if pos <= a else 2 if pos <= a + b else None
                else:
                    inp = 1 if pos <= n // 2 else 2
                if inp is not None:
                    wiring[e] = (g, inp)
        per_input: dict[tuple, list] = {}
        for e, key in wiring.items():
            per_input.setdefault(key, []).append(e)
        for (g, inp), es in per_input.items():
            for e in es:
                map_rows.append((sid, g, inp, e, 1.0 / len(es)))

        rows = tele[tele.site_id == sid]
        parsed = [parse_time(x, site.timezone) for x in rows.ts_text]
        kinds = [p[0] for p in parsed]
        n_rows = len(rows)
        n_valid = sum(k != "invalid" for k in kinds)
        if not supported.any():
            status = "no_files"
        elif not channels:
            status = "no_power_columns"
        elif n_valid == 0:
            status = "no_valid_timestamp"
        elif any(k in ("repeated", "skipped") for k in kinds):
            status = "ambiguous_local_time"
        else:
            status = "ok"
        status_rows.append((sid, status, n_rows, n_valid))
        if status != "ok":
            continue
        frame = rows.assign(us=[p[1] for p in parsed], day=[p[2].date() if p[2] else None for p in parsed])
        frame = frame[frame.us.notna()]
        frame["us"] = frame.us.astype("int64")
        inst = frame.groupby("us").agg(n_rows=("us", "size"), day=("day", "first")).sort_index()
        raw = np.diff(inst.index.values)
        multiset = list(raw) + [0] * int((inst.n_rows - 1).sum())
        median_s = float(np.median(multiset)) / 1e6 if multiset else 60.0
        threshold_s = max(300.0, 3 * median_s)
        raw_s = np.concatenate([[np.nan], raw / 1e6])
        dt = np.where(np.isnan(raw_s), median_s, np.where(raw_s > threshold_s, 0.0, raw_s))
        inst = inst.assign(dt=dt, raw_s=raw_s)
        interval_rows.append((sid, median_s, threshold_s, len(multiset), float(dt.sum()), int((raw_s > threshold_s).sum())))
        fields = [f for _, _, f in channels.values() if f in frame]
        first = frame.groupby("us")[fields].max() if fields else pd.DataFrame(index=inst.index)
        days = sorted(inst.day.unique())
        ch_energy = {}
        for tag, (g, inp, field) in channels.items():
            kw = first[field].reindex(inst.index).astype(float).values if field in first else np.full(len(inst), np.nan)
            kw = np.where(np.isnan(kw), 0.0, kw)
            dis = np.maximum(kw, 0) * inst.dt.values / 3600
            chg = np.maximum(-kw, 0) * inst.dt.values / 3600
            df = pd.DataFrame({"day": inst.day.values, "c": chg, "d": dis}).groupby("day").sum()
            for day in days:
                c, d = (df.loc[day, "c"], df.loc[day, "d"]) if day in df.index else (0.0, 0.0)
                channel_rows.append((sid, day, tag, g, inp, c, d))
                ch_energy.setdefault((g, inp), []).append((day, c, d))
        acc: dict[tuple, list] = {}
        for (g, inp), es in per_input.items():
            for day, c, d in ch_energy.get((g, inp), []):
                for e in es:
                    cell = acc.setdefault((day, e), [0.0, 0.0])
                    cell[0] += c / len(es)
                    cell[1] += d / len(es)
        for (day, e), (c, d) in acc.items():
            daily_rows.append((sid, day, e, c, d))
    return {
        "site_validation": pd.DataFrame(status_rows, columns=["site_id", "status", "n_rows", "n_valid"]),
        "enclosure_map": pd.DataFrame(map_rows, columns=["site_id", "inv_group", "dc_input", "enclosure_id", "weight"]),
        "daily_channel_energy": pd.DataFrame(
            channel_rows, columns=["site_id", "day", "tag", "inv_group", "dc_input", "charged_kwh", "discharged_kwh"]
        ),
        "daily_enclosure_energy": pd.DataFrame(
            daily_rows, columns=["site_id", "day", "enclosure_id", "charged_kwh", "discharged_kwh"]
        ),
        "cadence": pd.DataFrame(
            interval_rows, columns=["site_id", "median_s", "threshold_s", "n_intervals", "total_dt_s", "n_gaps"]
        ),
    }
