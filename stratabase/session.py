"""Session settings and the shared work folder.

The jobs are plain DataFrame code, so they run on any session. ``build_session``
collects the settings they are tuned for: adaptive execution (runtime join
choice, partition coalescing and skew-join splitting), ANSI arithmetic, UTC.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

TUNED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "stratabase", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs are tuned for."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**TUNED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Checkpoints and intermediate tables go here so that a lost executor never
    takes a job's only copy with it. The setting is read from the session; a
    session without one is refused rather than silently using a local folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder name under the shared folder for one job's own output."""
    return f"{shared_dir(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to the shared folder and read back, so that later steps don't compute it again."""
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def briefly_stored(df: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Like ``stored``, for rows that must not outlive their use: the copy is removed at the end of the block."""
    spark = df.sparkSession
    path = scratch_path(spark, purpose)
    try:
        df.write.parquet(path)
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def spread(df, like=None, partitions: int | None = None):
    """Round-robin ``df`` over at least the cluster's default parallelism before storing it.

    A table read from a few large files arrives in few partitions; every
    reader of its stored copy would inherit that. Round-robin placement is
    even whatever the keys, so a hot key cannot skew the stored copy. The
    decision is taken on ``like`` (default ``df``), which should be the plain
    source scan ``df`` derives from: counting a scan's splits is cheap, while
    asking a plan with shuffles for its partition count would run it. Tables
    whose source already has enough splits are returned unchanged.
    """
    target = partitions or df.sparkSession.sparkContext.defaultParallelism
    source = df if like is None else like
    return df if source.rdd.getNumPartitions() >= target else df.repartition(target)
