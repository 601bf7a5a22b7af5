"""Reading raw logger exports: CSV and Parquet files whose headers and number types drift.

Every export is one wide table: a time column and one column per signal tag. Files
differ in column order, in which columns they carry and in how numbers are stored.

Paths, folders and patterns are resolved first. Then one job cuts the header out of each
file, its first line (CSV) or its footer (Parquet), and the driver gets each distinct header
once. The headers decide how few scans suffice for the data:

* CSV: one scan reads all files by column position, and each row picks its values by
  the positions in its own file's header;
* Parquet: one scan per set of files whose column types agree.

Signals become doubles. The time column becomes text in the form the energy jobs parse:
a stored instant is written in UTC with a ``Z``, a stored wall time without a zone mark.
"""

from __future__ import annotations

import csv
import hashlib
import json
import re
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce
from urllib.parse import quote, unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from storagewatt.functions.timeparse import micros_to_ntz
from storagewatt.operators.files import SUPPORTED_SUFFIXES

TIME_COLUMN = "Timestamp"
SOURCE_COLUMN = "source_path"
# What pandas calls a stored index that has no name.
UNNAMED_INDEX = "__index_level_0__"
# Files whose paths or headers are looked up at the same time.
LOOKUPS = 32
# Up to this many files, their paths and ids (some 200 bytes each) are sent to every executor.
BROADCAST_FILES = 500_000
# Up to this many distinct headers, the positions of their columns are sent to every executor.
BROADCAST_HEADERS = 50_000
# Files up to this size are read whole, in tasks, to get at their headers.
WHOLE_BYTES = 16 << 20
LISTING_CONF = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
NANOS_CONF = "spark.sql.legacy.parquet.nanosAsLong"


@dataclass(frozen=True)
class Header:
    """Column names of one export in order, and for Parquet the type to read each with.

    A type is a Spark type name, ``nanos_utc`` or ``nanos_wall`` for time in nanoseconds, or
    None for a column that holds no single value.
    """

    format: str
    names: tuple[str, ...]
    types: tuple[str | None, ...] = ()


def path_suffix(path: str) -> str:
    """Lower-cased text from the last '.' of the last path component ('' if none)."""
    name = path.rstrip("/").rsplit("/", 1)[-1]
    return name[name.rfind(".") :].lower() if "." in name else ""


# Characters that Hadoop writes as %XX where a path becomes a URI.
_ESCAPED = re.compile(r"""[\x00-\x20"#%<>?\[\\\]^`{|}\x7f-\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]""")


def resolve_paths(spark: SparkSession, paths: Iterable[str]) -> list[list[str]]:
    """The files that each path, folder or pattern (``*``, ``?``, ``[ab]``) names, as sorted URIs.

    A folder names all files under it. A pattern may match nothing; any other path must exist.
    """
    jvm, conf = spark._jvm, spark._jsc.hadoopConfiguration()
    # Looking up a class takes several calls to the JVM, so each is looked up once.
    hadoop_path, to_paths = jvm.org.apache.hadoop.fs.Path, jvm.org.apache.hadoop.fs.FileUtil.stat2Paths
    new_job, inputs = jvm.org.apache.hadoop.mapreduce.Job.getInstance, jvm.org.apache.hadoop.mapreduce.lib.input.FileInputFormat
    visible = jvm.org.apache.parquet.hadoop.util.HiddenFileFilter.INSTANCE

    def files(path: str) -> list[str]:
        place = hadoop_path(path)
        system = place.getFileSystem(conf)
        found = system.globStatus(place)
        if not found:
            if not any(c in path for c in "*?["):
                raise FileNotFoundError(path)
            return []
        job = new_job(conf)

        def text(found) -> str:
            """All paths in one call: a job's input setting joins them by commas, with commas inside them escaped."""
            inputs.setInputPaths(job, found)
            return job.getConfiguration().get(inputs.INPUT_DIR)

        # Listing a file gives the file itself and listing a folder what is in it, until only files are left.
        found, before, now = to_paths(found), None, ""
        while now != before and len(found):
            found = to_paths(system.listStatus(found, visible))
            before, now = now, text(found) if len(found) else ""
        plain = (re.sub(r"\\(.)", r"\1", p) for p in re.findall(r"(?:[^,\\]|\\.)+", now))
        # Written like the file_path that Spark gives with each row.
        return sorted(_ESCAPED.sub(lambda c: quote(c[0]), p) for p in plain)

    with ThreadPoolExecutor(LOOKUPS) as pool:
        return list(pool.map(files, paths))


_PLAIN_TYPES = {"DOUBLE": "double", "FLOAT": "double", "INT32": "integer", "INT64": "long", "BOOLEAN": "boolean", "INT96": "timestamp", "BYTE_ARRAY": "binary"}


def _parquet_type(column: pq.ColumnSchema) -> str | None:
    kind = column.logical_type.type
    if kind == "NONE":
        return _PLAIN_TYPES.get(column.physical_type)
    logical = json.loads(column.logical_type.to_json())
    if kind == "TIMESTAMP":
        utc = logical["isAdjustedToUTC"]
        return ("nanos_utc" if utc else "nanos_wall") if logical["timeUnit"] == "nanoseconds" else ("timestamp" if utc else "timestamp_ntz")
    if kind == "DECIMAL":
        return f"decimal({logical['precision']},{logical['scale']})"
    if kind == "INT":
        return _PLAIN_TYPES[column.physical_type] if logical["isSigned"] else "decimal(20,0)" if logical["bitWidth"] == 64 else "long"
    return {"STRING": "string", "ENUM": "string", "DATE": "date"}.get(kind)


def parse_header(format: str, part: bytes) -> Header:
    """The header in the first line of a CSV file, or in the footer that ends a Parquet file."""
    if format == "csv":
        line = re.split("[\r\n]", part.decode("utf-8", "replace").removeprefix("\ufeff"), maxsplit=1)[0]
        return Header("csv", tuple(next(csv.reader([line]), [])))
    schema = pq.read_metadata(pa.BufferReader(b"PAR1" + part)).schema
    # A part of a nested column has a path longer than its name.
    columns = [c for c in map(schema.column, range(len(schema))) if c.path == c.name != UNNAMED_INDEX]
    return Header("parquet", tuple(c.name for c in columns), tuple(map(_parquet_type, columns)))


def _format(uri: str) -> str:
    return SUPPORTED_SUFFIXES[path_suffix(unquote(uri))]


def read_header(spark: SparkSession, uri: str) -> Header:
    """The header of one CSV or Parquet file, without reading its rows."""
    jvm, conf = spark._jvm, spark._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(uri))
    system = path.getFileSystem(conf)
    file = system.open(path)
    try:
        if _format(uri) == "csv":
            line = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(file, "UTF-8")).readLine()
            return parse_header("csv", (line or "").encode())
        read, end = jvm.org.apache.commons.io.IOUtils.toByteArray, system.getFileStatus(path).getLen()
        file.seek(end - 8)
        size = int.from_bytes(read(file, 8)[:4], "little") + 8
        file.seek(end - size)
        return parse_header("parquet", bytes(read(file, size)))
    finally:
        file.close()


@contextmanager
def _listing(spark: SparkSession) -> Iterator[None]:
    """Has Spark list the files it is given in a few tasks. By itself it starts a task for each of up to 10,000 files."""
    before = spark.conf.get(LISTING_CONF)
    spark.conf.set(LISTING_CONF, min(int(before), 4 * spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        spark.conf.set(LISTING_CONF, before)


def read_headers(spark: SparkSession, uris: Iterable[str]) -> dict[str, Header]:
    """Header by file, for files with a supported suffix. Equal headers are held once.

    Tasks cut the headers out of files of usual size, many files each. The driver looks
    into files over ``WHOLE_BYTES``, of which even a large fleet has few.
    """
    uris = sorted(set(uris))
    if not uris:
        return {}
    with _listing(spark):
        files = spark.read.format("binaryFile").load([unquote(u) for u in uris])
    content, is_csv = F.col("content"), F.lower("path").endswith(".csv")
    # The last eight bytes of a Parquet file are its footer's size, lowest byte first, and a mark.
    size = F.hex(F.substring(content, -8, 4))
    size = F.conv(F.concat(*[F.substring(size, at, 2) for at in (7, 5, 3, 1)]), 16, 10).cast("int") + 8
    part = F.when(is_csv, F.substring_index(content.cast("string"), "\n", 1).cast("binary")).otherwise(F.substring(content, -size, size))
    parts = files.where(F.col("length") <= WHOLE_BYTES).select(F.col("_metadata.file_path").alias("uri"), is_csv.alias("is_csv"), part.alias("part"))

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [parse_header("csv" if c else "parquet", p) for c, p in zip(batch["is_csv"].to_pylist(), batch["part"].to_pylist(), strict=True)]
            headers = [json.dumps([h.format, h.names, h.types]) for h in found]
            keys = [hashlib.sha256(h.encode()).digest() for h in headers]
            yield pa.RecordBatch.from_arrays([batch["uri"], pa.array(keys, pa.binary()), pa.array(headers, pa.string())], ["uri", "key", "header"])

    parsed = parts.mapInArrow(parse, "uri string, key binary, header string").persist()
    try:
        keys = {r["uri"]: bytes(r["key"]) for r in parsed.select("uri", "key").collect()}
        texts = parsed.groupBy("key").agg(F.first("header").alias("header")).collect()
    finally:
        parsed.unpersist()
    held = {bytes(r["key"]): Header(f, tuple(names), tuple(types)) for r in texts for f, names, types in [json.loads(r["header"])]}
    large = [u for u in uris if u not in keys]
    with ThreadPoolExecutor(LOOKUPS) as pool:
        looked_up = dict(zip(large, pool.map(lambda u: read_header(spark, u), large), strict=True))
    same = {h: h for h in held.values()}
    return {u: held[keys[u]] if u in keys else same.setdefault(looked_up[u], looked_up[u]) for u in uris}


def _time_text(value: Column, kind: str) -> Column:
    """A stored time as text, whatever the session's time zone."""
    if kind in ("nanos_utc", "nanos_wall"):
        micros = (value - F.pmod(value, F.lit(1000))) / F.lit(1000)
        text = micros_to_ntz(micros.cast("long")).cast("string")
        return F.concat(text, F.lit("Z")) if kind == "nanos_utc" else text
    if kind == "timestamp":
        return F.concat(micros_to_ntz(F.unix_micros(value)).cast("string"), F.lit("Z"))
    return F.concat(value.cast("string"), F.lit(" 00:00:00")) if kind == "date" else value.cast("string")


def _number(value: Column, kind: str) -> Column:
    """A stored signal as a double; text that is no number gives null, and so does a time."""
    if kind in ("string", "binary"):
        return value.cast("string").try_cast("double")
    return F.lit(None).cast("double") if kind.startswith(("time", "nanos", "date")) else value.cast("double")


def _read_csv(spark: SparkSession, headers: dict[str, Header], fields: dict[str, str], time_column: str) -> DataFrame:
    """All CSV files in one scan by position; a list per header says where each wanted column lies."""
    wanted = [time_column, *fields]
    places = {h: [h.names.index(n) if n in h.names else None for n in wanted] for h in set(headers.values())}
    used = sorted({p for at in places.values() for p in at if p is not None})
    slot = {p: n + 1 for n, p in enumerate(used)}
    numbers = {h: n for n, h in enumerate(places)}
    files = spark.createDataFrame([(uri, numbers[h]) for uri, h in headers.items()], "__uri string, __header int")
    positions = spark.createDataFrame([(numbers[h], [slot.get(p) for p in at]) for h, at in places.items()], "__header int, __at array<int>")
    width = max(len(h.names) for h in headers.values())
    schema = StructType([StructField(f"_{n}", StringType()) for n in range(max(1, width))])
    rows = spark.read.schema(schema).csv([unquote(u) for u in headers], header=True, escape='"')
    values = F.array(*[F.col(f"_{p}") for p in used]) if used else F.array().cast("array<string>")
    rows = rows.select(F.col("_metadata.file_path").alias("__uri"), values.alias("__values"))
    rows = rows.join(F.broadcast(files) if len(headers) <= BROADCAST_FILES else files, "__uri")
    rows = rows.join(F.broadcast(positions) if len(places) <= BROADCAST_HEADERS else positions, "__header")

    # One loop over the positions keeps the code that Spark compiles for a row short, however many columns there are.
    values = F.transform(F.slice("__at", 2, len(fields)), lambda at: F.try_element_at("__values", at).try_cast("double"))
    rows = rows.select("__uri", F.try_element_at("__values", F.element_at("__at", 1)).alias("__time"), values.alias("__numbers"))
    return rows.select(
        F.col("__uri").alias(SOURCE_COLUMN),
        F.col("__time").alias(TIME_COLUMN),
        *[F.col("__numbers")[n].alias(field) for n, field in enumerate(fields.values())],
    )


def _read_parquet(spark: SparkSession, headers: dict[str, Header], fields: dict[str, str], time_column: str) -> list[DataFrame]:
    """One scan per set of files that agree on the types of the wanted columns."""
    scans: list[tuple[dict[str, str], list[str]]] = []
    files: dict[Header, list[str]] = {}
    for uri, header in headers.items():
        files.setdefault(header, []).append(uri)
    for header, uris in files.items():
        types = {n: t for n, t in zip(header.names, header.types, strict=True) if t and (n in fields or n == time_column)}
        found = next((s for s in scans if all(s[0].get(n, t) == t for n, t in types.items())), None)
        if found is None:
            found = ({}, [])
            scans.append(found)
        found[0].update(types)
        found[1].extend(uris)
    if any(t.startswith("nanos") for types, _ in scans for t in types.values()):
        spark.conf.set(NANOS_CONF, True)
    parts = []
    for types, uris in scans:
        schema = StructType()
        for name, kind in types.items():
            schema = schema.add(name, "long" if kind.startswith("nanos") else kind)
        rows = spark.read.schema(schema).parquet(*[unquote(u) for u in uris])

        def column(name: str, convert, empty: str, types: dict[str, str] = types, rows: DataFrame = rows) -> Column:
            return convert(rows[f"`{name}`"], types[name]) if name in types else F.lit(None).cast(empty)

        parts.append(
            rows.select(
                F.col("_metadata.file_path").alias(SOURCE_COLUMN),
                column(time_column, _time_text, "string").alias(TIME_COLUMN),
                *[column(name, _number, "double").alias(field) for name, field in fields.items()],
            )
        )
    return parts


def read_exports(spark: SparkSession, headers: dict[str, Header], fields: dict[str, str], time_column: str = TIME_COLUMN) -> DataFrame:
    """Rows of all files in ``headers``: source_path (URI), Timestamp (text) and one double per field.

    ``fields`` maps the tags to read to the names their columns get. A column that a file
    lacks is null in its rows. For files with time in nanoseconds the session is set to read
    such columns as whole numbers (``spark.sql.legacy.parquet.nanosAsLong``).
    """
    by_format = {f: {u: h for u, h in headers.items() if h.format == f} for f in ("csv", "parquet")}
    with _listing(spark):
        parts = _read_parquet(spark, by_format["parquet"], fields, time_column)
        if by_format["csv"]:
            parts.append(_read_csv(spark, by_format["csv"], fields, time_column))
    return reduce(DataFrame.unionByName, parts)


def load_export_files(spark: SparkSession, paths: list[str], time_column: str = TIME_COLUMN) -> DataFrame:
    """Read export files (paths, folders or patterns) into one wide table by column name.

    Columns: ``source_path`` (the file a row came from), ``Timestamp`` (text) and one
    double column per signal tag seen in any file. Unsupported suffixes, no files at all
    and files that all lack the time column are errors.
    """
    uris = [uri for found in resolve_paths(spark, paths) for uri in found]
    if not uris:
        raise FileNotFoundError("no export files to load")
    for uri in uris:
        if path_suffix(unquote(uri)) not in SUPPORTED_SUFFIXES:
            raise ValueError(f"unsupported export file suffix {path_suffix(unquote(uri))!r}: {unquote(uri)}")
    headers = read_headers(spark, uris)
    names = {n for h in set(headers.values()) for n in h.names}
    if time_column not in names:
        raise KeyError(f"no export has a {time_column!r} column")
    return read_exports(spark, headers, {n: n for n in sorted(names - {time_column})}, time_column)
