"""Session settings, shared storage and size-checked broadcasts."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest row count for which a join side is broadcast; above it Spark shuffles.
BROADCAST_ROW_LIMIT = 200_000

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, app_name: str = "tablescope", shared_folder: str | None = None, **conf: str
) -> SparkSession:
    """A session with adaptive execution on; extra settings override the defaults.

    `shared_folder` is where jobs write intermediate tables: any folder in local
    mode, one that every executor reaches on a cluster. It may be left out where
    the site's configuration sets `spark.checkpoint.dir`.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    if shared_folder:
        conf = {"spark.checkpoint.dir": shared_folder, **conf}
    for k, v in {**DEFAULT_CONF, **conf}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The folder that all executors share: `spark.checkpoint.dir`, set when the session is built."""
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("build the session with spark.checkpoint.dir set to a folder shared by all executors")
    return path.rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    return os.path.join(shared_dir(spark), "tablescope", *parts)


def output_root(spark: SparkSession) -> str:
    """Where jobs write their published tables: `tablescope.output.dir`, else under the shared folder."""
    return spark.conf.get("tablescope.output.dir", None) or work_path(spark, "output")


class Scratch:
    """Intermediate tables of one job, in a new folder under the shared one.

    A table written once is read back as columnar files, so later passes prune
    columns instead of recomputing a shuffle, and a lost executor does not make
    the upstream stages run again. `drop` removes tables that nothing reads any
    more; what is left goes when the application ends.
    """

    def __init__(self, spark: SparkSession, label: str):
        self.spark = spark
        self.folder = work_path(spark, "stage", f"{label}-{uuid.uuid4().hex}")
        path = spark._jvm.org.apache.hadoop.fs.Path(self.folder)
        self._fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._fs.mkdirs(path)
        self._fs.deleteOnExit(path)

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{self.folder}/{name}")
        return self.read(name)

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}")

    def drop(self, *names: str) -> None:
        for name in names:
            self._fs.delete(self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{name}"), True)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write an intermediate result once to the shared folder and read it back (see `Scratch`)."""
    return Scratch(df.sparkSession, label).keep(df, "rows")


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast hint only after counting the rows; larger inputs are left to a shuffle join."""
    n = df.count()
    return F.broadcast(df) if n <= limit else df


def small_side(df: DataFrame, label: str, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Write a join side once, then broadcast it if its row count allows.

    The count then reads the written copy instead of recomputing the side, and
    the join reads the same rows the count saw.
    """
    return broadcast_if_small(materialize(df, label), limit)
