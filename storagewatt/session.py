"""Session-level settings the jobs rely on: the shared checkpoint folder, and tables stored in it between steps."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid
from math import ceil

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``, also made the context's checkpoint folder.

    On a cluster the setting must name a folder every executor can reach. A local
    session that names none gets a fresh local folder, so that single-machine runs
    and tests have a home for checkpoints and job state. The setting cannot change
    once the context runs, so that folder is kept as the context's checkpoint folder.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    sc = spark.sparkContext
    if not root:
        current = sc.getCheckpointDir()
        if current:
            return current.rstrip("/")
        if not sc.master.startswith("local"):
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder shared by the cluster")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="storagewatt-checkpoint-"))
        return sc.getCheckpointDir().rstrip("/")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def state_folder(spark: SparkSession, job: str, *keys: str) -> str:
    """A folder for ``job``'s durable state under the checkpoint root, keyed by ``keys``."""
    digest = hashlib.sha1("\x1f".join(keys).encode()).hexdigest()[:16]
    return os.path.join(checkpoint_root(spark), job, digest)


def task_count(spark: SparkSession, rows: int, rows_per_task: int) -> int:
    """How many tasks suit ``rows``: one per core at least, and no more than there are shuffle partitions."""
    most = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return min(most, max(spark.sparkContext.defaultParallelism, ceil(rows / rows_per_task)))


def stored(df: DataFrame, label: str, by: list[str] | None = None, buckets: int | None = None) -> DataFrame:
    """``df`` written to a new folder under the checkpoint root and read back.

    Later steps read only the columns they need, and restart from the written rows when
    executors are lost. With ``by`` the rows are dealt over ``buckets`` by those columns, so
    windows, groupings and joins on them need no further shuffle. ``df`` should be partitioned
    by the same columns into as many parts already, or each task adds to each bucket.
    """
    spark = df.sparkSession
    path = os.path.join(checkpoint_root(spark), f"{label}-{uuid.uuid4().hex}")
    if by is None:
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)
    # Spark reads buckets only through a table name. The name goes at once, the files stay.
    name = f"{label.replace("-", "_")}_{uuid.uuid4().hex}"
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    df.write.option("path", path).bucketBy(buckets, *by).saveAsTable(name)
    table = spark.table(name)
    spark.sql(f"DROP TABLE {name}")
    return table
