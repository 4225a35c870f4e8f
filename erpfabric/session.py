"""Session helpers: a tuned session for command-line runs and the shared work folder.

Jobs that write (staged copies, warehouse tables, stream checkpoints, table versions) and
operators that cut lineage put their files under the folder named by the session's
``spark.checkpoint.dir``. On a cluster that setting must name shared storage (HDFS, S3,
ABFS, ...). Only a local-mode session without the setting gets a fresh local folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(master: str | None = None, shuffle_partitions: int | None = None) -> SparkSession:
    """Session with the settings these jobs rely on: UTC, AQE and skew-join handling."""
    builder = SparkSession.builder.appName("erpfabric")
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Read from ``spark.checkpoint.dir``. A local-mode session without it gets a new local
    folder; any other session without it is an error, since a machine-local folder is not
    visible to all executors.
    """
    path = spark.conf.get(_CHECKPOINT_KEY, None)
    if not path:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        if jdir.isDefined():
            path = jdir.get()
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"{_CHECKPOINT_KEY} is not set; name a shared folder for checkpoints and tables"
            )
        path = tempfile.mkdtemp(prefix="erpfabric-")
    if not spark.sparkContext._jsc.sc().getCheckpointDir().isDefined():
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def run_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/{label}/{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Writes ``df`` once to the shared folder and returns a frame that reads it back.

    For small intermediates that a plan refers to many times (a fitted model, per-series
    statistics): later steps read the written copy instead of recomputing it from the raw
    tables, and the cut lineage means a lost executor recomputes nothing before it.
    """
    spark = df.sparkSession
    path = run_dir(spark, "materialized")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
