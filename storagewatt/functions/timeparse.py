"""Parsing of logger time text into instants, site wall time and local day.

Accepted text is ISO-like: ``YYYY-MM-DD``, ``T`` or one space, ``hh:mm:ss``, an
optional fraction of 1 to 6 digits and an optional ``Z`` or ``+hh:mm`` / ``-hh:mm``.
Text with a zone mark names that instant; text without one is wall time in the
site's IANA zone. Wall times that the zone repeats (clocks go back) or skips
(clocks go forward) cannot be placed and are flagged instead.

Every expression here is independent of ``spark.sql.session.timeZone``: wall
times stay ``timestamp_ntz`` and instants are built from epoch microseconds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Whole-text grammar of valid time text.
TIME_TEXT_REGEX = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}"
    r"(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?\z"
)
# How far ahead (minutes) the offset is compared to find wall times that occur twice.
REPEAT_HORIZON_MINUTES = 180
_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


DAY_US = 86_400_000_000


def _later(instant: Column, minutes: Column) -> Column:
    return F.timestamp_micros(F.unix_micros(instant) + minutes.cast("long") * 60_000_000)


def micros_to_ntz(micros: Column) -> Column:
    """The UTC wall time, as ``timestamp_ntz``, of microseconds since the epoch."""
    return F.timestamp_add("MICROSECOND", micros, F.expr(_EPOCH_NTZ))


def with_sample_time(
    df: DataFrame,
    text_col: str = "ts_text",
    tz_col: str = "timezone",
    place_ambiguous: bool = False,
) -> DataFrame:
    """Add the parsed time of ``text_col`` read in the zone named by ``tz_col``.

    With ``place_ambiguous`` a repeated wall time takes its earlier instant (the
    offset before clocks go back) and a skipped one is moved forward by the length
    of the skip; otherwise such times are left unplaced.

    Adds ``time_valid`` (the text fits the grammar and names a real date and time),
    ``zoned`` (the text carries a zone mark), ``ambiguity`` ('repeated', 'skipped' or
    null), ``ts_us`` (epoch microseconds, null when invalid or ambiguous), ``ts``
    (the instant), ``local_time`` (wall time in the site zone) and ``day``.
    """
    text = F.col(text_col)
    tz = F.col(tz_col)
    # The zone mark of text that fits the grammar: Z, +hh:mm, -hh:mm or none ('').
    mark = F.when(text.endswith("Z"), "Z").when(F.substring(text, -6, 1).isin("+", "-"), F.substring(text, -6, 6)).otherwise("")
    staged = df.withColumn("__mark", F.when(text.rlike(TIME_TEXT_REGEX), mark))
    mark = F.col("__mark")
    # Only marks with digits are cast: each failed cast would cost more than all the rest.
    off_h = F.when(F.length(mark) == 6, F.substring(mark, 2, 2).try_cast("int"))
    off_m = F.when(F.length(mark) == 6, F.substring(mark, 5, 2).try_cast("int"))
    sign = F.when(F.substring(mark, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    clock = F.substring(text, F.lit(12), F.length(text) - 11 - F.length(mark))
    # Wall times are held as if they were UTC, so that they stay clear of the session's zone.
    staged = staged.withColumns(
        {
            "__wall": F.when(mark.isNotNull(), F.concat(F.substring(text, 1, 10), F.lit(" "), clock, F.lit("Z")).try_cast("timestamp")),
            "__zoned": F.coalesce(mark != "", F.lit(False)),
            "__offset_min": F.when(mark == "Z", F.lit(0)).otherwise(sign * (off_h * 60 + off_m)),
            "__offset_ok": (mark == "Z") | ((off_h <= 18) & (off_m <= 59)),
        }
    )
    wall = F.col("__wall")
    zoned = F.col("__zoned")
    naive = wall.isNotNull() & ~zoned
    # Zone rules are looked up per row, so the number of lookups is kept small: one
    # for zoned text (its wall time in the site zone), three for naive text.
    # Naive text first takes the earlier of its instants (java.time's choice in an
    # overlap; a time in a gap is moved forward by the gap).
    staged = staged.withColumn(
        "__utc",
        F.when(zoned & F.col("__offset_ok"), _later(wall, -F.col("__offset_min"))).when(naive, F.to_utc_timestamp(wall, tz)),
    )
    utc_c = F.col("__utc")
    staged = staged.withColumn("__local", F.from_utc_timestamp(utc_c, tz))
    local_c = F.col("__local")
    # Offsets at the instant and three hours later. A wall time is repeated when the
    # offset then is smaller by d and the instant d later shows the same wall time; no
    # zone changes its clock twice within three hours.
    later = _later(utc_c, F.lit(REPEAT_HORIZON_MINUTES))
    offset_now = F.unix_micros(local_c) - F.unix_micros(utc_c)
    offset_later = F.unix_micros(F.from_utc_timestamp(later, tz)) - F.unix_micros(later)
    staged = staged.withColumn("__drop_us", F.when(naive & (local_c == wall), offset_now - offset_later))
    drop = F.col("__drop_us")
    repeated = (drop > 0) & (F.from_utc_timestamp(F.timestamp_micros(F.unix_micros(utc_c) + drop), tz) == wall)
    skipped = local_c != wall
    ambiguity = F.when(naive & utc_c.isNotNull(), F.when(skipped, "skipped").when(repeated, "repeated"))

    valid = wall.isNotNull() & (~zoned | F.col("__offset_ok"))
    staged = staged.withColumns({"time_valid": F.coalesce(valid, F.lit(False)), "zoned": zoned, "ambiguity": ambiguity})
    # One column holds the instant if it is placed, so that the verdict is not copied into
    # each output; a longer generated method would no longer be compiled to machine code.
    placed = F.col("time_valid") & (F.col("ambiguity").isNull() | F.lit(place_ambiguous))
    staged = staged.withColumn("ts", F.when(placed, utc_c))
    local_us = F.when(F.col("ts").isNotNull(), F.unix_micros(local_c))
    out = staged.withColumn("__local_us", local_us).withColumns(
        {
            "ts_us": F.unix_micros("ts"),
            "local_time": micros_to_ntz(F.col("__local_us")),
            "day": F.date_from_unix_date(F.floor(F.col("__local_us") / F.lit(DAY_US)).cast("int")),
        }
    )
    return out.drop("__mark", "__wall", "__zoned", "__offset_min", "__offset_ok", "__utc", "__local", "__drop_us", "__local_us")


def utc_date(ts: Column) -> Column:
    """Calendar date in UTC of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(DAY_US)).cast("int"))


def local_midnight_micros(day: Column, tz: Column) -> Column:
    """Epoch microseconds of the first instant of ``day`` in zone ``tz``."""
    local = F.to_timestamp_ntz(F.date_format(day, "yyyy-MM-dd"))
    return F.timestamp_diff("MICROSECOND", F.expr(_EPOCH_NTZ), F.convert_timezone(tz, F.lit("UTC"), local))
