"""Access to the landed input tables of one data folder, each read under its declared schema."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.sources.schemas import INPUTS


def prepare_session(spark: SparkSession) -> SparkSession:
    """Business days are computed in a fixed offset from UTC instants; pin the session to UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


class Tables:
    """Lazily reads `<path>/<name>.parquet` for each input with its declared schema."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = prepare_session(spark)
        self.path = path.rstrip("/")
        self._cache: dict[str, DataFrame] = {}

    def location(self, name: str) -> str:
        return f"{self.path}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = self.spark.read.schema(INPUTS[name]).parquet(self.location(name))
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name in INPUTS:
            return self.read(name)
        raise AttributeError(name)


def checkpoint_base(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    It comes from `spark.checkpoint.dir` (or the context's checkpoint directory). Only a
    local-mode session without one gets a new temporary folder, since every task then runs
    on this machine; on a cluster a missing setting is an error.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before writing tables")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="leadlens-"))
        base = spark.sparkContext.getCheckpointDir()
    elif not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(base)
    return base


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for tables a job writes, under the session's shared checkpoint folder."""
    base = checkpoint_base(spark).rstrip("/")
    if base.startswith("file:"):
        base = base[len("file:"):]
    folder = f"{base}/leadlens/{name}-{uuid.uuid4().hex[:12]}"
    # Made through Spark's file system: a plain path may stand for a folder of the cluster's store.
    jvm = spark.sparkContext._jvm
    made = jvm.org.apache.hadoop.fs.Path(folder)
    made.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(made)
    return folder


def materialize(df: DataFrame, label: str, by: str | None = None) -> DataFrame:
    """Write a reused intermediate once as Parquet under the session's shared checkpoint
    folder and read it back: later stages restart from it, every reader sees the same rows,
    and the planner sees its real size. Readers that want one value of the column `by` read
    only that value's files."""
    spark = df.sparkSession
    folder = scratch_dir(spark, f"stage-{label}")
    df.write.mode("overwrite").partitionBy(*([by] if by else [])).parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)
