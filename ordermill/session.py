"""Session helpers: shared working folder and recommended settings."""

from __future__ import annotations

import tempfile
import uuid

import pyarrow.fs
from pyspark.sql import SparkSession

#: Settings the jobs rely on: UTC timestamps, adaptive execution with skew
#: handling, and Arrow for the few Python steps.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Text cleaning and scoring are CPU-bound but small in bytes: keep enough
    # partitions after coalescing to use every core.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64KB",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

#: Most bytes of an Arrow batch: long texts come in small batches, so a worker's memory stays bounded.
BATCH_BYTES = 8 << 20


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "ordermill") -> SparkSession:
    """Create a session with the recommended settings (for local runs and tests)."""
    builder = SparkSession.builder.master(master).appName(app)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def bound_batches(spark: SparkSession) -> None:
    """Limit Arrow batches by bytes; the row limit alone lets long texts fill a worker's memory."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    The cluster names it in ``spark.checkpoint.dir``.  Only a local session
    without that setting gets a fresh folder of its own; a cluster session
    without it is an error, since a machine-local folder would not be shared.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="ordermill-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing output path ``name-<id>`` under the shared checkpoint folder."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/ordermill/{name}-{uuid.uuid4().hex[:12]}"


def filesystem(folder: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """The file system of a folder and the folder's path there, for workers that read or write files themselves."""
    if folder.startswith("file:"):
        folder = "/" + folder.removeprefix("file:").lstrip("/")
    return pyarrow.fs.FileSystem.from_uri(folder)


def materialize(df, name: str):
    """Write ``df`` to a fresh table in the shared folder and read it back.

    Cuts the lineage where a plan branches: later branches read the stored
    rows instead of recomputing the upstream stages, and a lost executor
    costs a re-read, not a recomputation.
    """
    spark = df.sparkSession
    path = work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)
