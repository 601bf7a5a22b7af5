"""Tables the text jobs read, and a way to cut a job into restartable steps."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from storagewatt.session import checkpoint_root

#: Spark's setting to remove an execution's shuffle files as soon as it ends.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` is called that."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def finished(spark: SparkSession, folder: str) -> str | None:
    """A table that was written whole below ``folder``, if there is one."""
    marks = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder, "*/_SUCCESS")
    found = marks.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(marks)
    return found[0].getPath().getParent().toString() if found else None


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to a new folder under the shared checkpoint folder, and read back.

    Later steps restart from the written rows when executors are lost, and Spark knows
    the table's real size when it chooses joins. The shuffle files behind the rows go at
    once, since nothing reads them again.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/storagewatt-{label}-{uuid.uuid4().hex}"
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)
