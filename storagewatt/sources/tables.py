"""The four fleet tables every job reads.

* ``sites``: one row per site (zone, split sizes).
* ``export_files``: one row per listed export file (path, arrival time).
* ``export_columns``: the header of each file, one row per column; ``field`` names
  the telemetry column that holds the tag's values.
* ``telemetry``: one wide row per delivered sample row.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TABLE_NAMES = ("sites", "export_files", "export_columns", "telemetry")


@dataclass(frozen=True)
class FleetTables:
    sites: DataFrame
    export_files: DataFrame
    export_columns: DataFrame
    telemetry: DataFrame

    def signal_fields(self) -> list[str]:
        """Telemetry columns that hold signal values (everything but the keys and time text)."""
        keys = {"file_id", "site_id", "row_no", "ts_text"}
        return [c for c in self.telemetry.columns if c not in keys]

    def without_files(self, file_filter) -> "FleetTables":
        """The same fleet with the files matching ``file_filter`` (a Column on export_files) left out."""
        return self.with_files(self.export_files.filter(~F.coalesce(file_filter, F.lit(False))))

    def with_files(self, files: DataFrame) -> "FleetTables":
        """The same fleet with only the files whose ``file_id`` is in ``files``."""
        ids = files.select("file_id").distinct()
        return replace(
            self,
            export_files=self.export_files.join(ids, "file_id", "left_semi"),
            export_columns=self.export_columns.join(ids, "file_id", "left_semi"),
            telemetry=self.telemetry.join(ids, "file_id", "left_semi"),
        )


def read_fleet_tables(spark: SparkSession, tables_dir: str) -> FleetTables:
    """Read ``<tables_dir>/<name>.parquet`` for the four fleet tables."""
    base = tables_dir.rstrip("/")
    frames = {name: spark.read.parquet(f"{base}/{name}.parquet") for name in TABLE_NAMES}
    return FleetTables(**frames)


def restrict_to_sites(tables: FleetTables, site_ids: DataFrame) -> FleetTables:
    """The fleet limited to the sites listed in ``site_ids`` (a one-column site_id table)."""
    ids = site_ids.select("site_id").distinct()
    return FleetTables(
        sites=tables.sites.join(ids, "site_id", "left_semi"),
        export_files=tables.export_files.join(ids, "site_id", "left_semi"),
        export_columns=tables.export_columns.join(
            tables.export_files.join(ids, "site_id", "left_semi").select("file_id"), "file_id", "left_semi"
        ),
        telemetry=tables.telemetry.join(ids, "site_id", "left_semi"),
    )


def _located(spark: SparkSession, path: str) -> tuple:
    """``path`` and its file system, of any Hadoop-supported scheme."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place, place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    place, system = _located(spark, path)
    return system.exists(place)


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder. Call it only for folders that the same run has written."""
    place, system = _located(spark, path)
    system.delete(place, True)
