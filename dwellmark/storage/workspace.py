"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names."""

import atexit
import shutil
import tempfile
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession

from dwellmark.storage.tables import Zone

_SETUP_LOCK = threading.Lock()


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors.

    It may be unset only in local mode, which falls back to a temporary directory removed at process exit.
    """
    sc = spark.sparkContext
    with _SETUP_LOCK:
        checkpoint_dir = (
            spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        )
        if not checkpoint_dir:
            if sc.master.partition("[")[0] != "local":
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="dwellmark-")
            atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage so that it survives executor loss."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def staged(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame as Parquet, which is far smaller than a checkpoint and supports column pruning."""
    folder = scratch_folder(df.sparkSession)
    df.write.parquet(folder, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def scratch_folder(spark: SparkSession) -> str:
    """Return a new, unique path in the shared folder."""
    return f"{shared_folder(spark)}/dwellmark-{uuid.uuid4().hex}"


def scratch_zone(spark: SparkSession) -> Zone:
    """Return an empty scratch zone for a job that runs without a permanent one."""
    return Zone(spark, scratch_folder(spark))
