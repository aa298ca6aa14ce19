"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from scoremill.session import session_settings
from scoremill.storage.files import ManagedFolder


def shared_folder(spark: SparkSession) -> str:
    """Return the shared checkpoint directory. Only local mode falls back to a temp directory."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="scoremill-"))
    return context.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create a shared folder that is not cleaned up, so lazy DataFrames can keep reading it."""
    return ManagedFolder(spark, shared_folder(spark), prefix).path


@contextmanager
def temporary_folder(spark: SparkSession, prefix: str) -> Iterator[str]:
    """Yield a new shared folder and delete it when the ``with`` block exits."""
    folder = ManagedFolder(spark, shared_folder(spark), prefix)
    try:
        yield folder.path
    finally:
        folder.remove()


def materialize(df: DataFrame, parent_path: str | None = None) -> DataFrame:
    """Write a DataFrame to shared storage and read it back.

    The result has no lineage, survives executor loss, and has size statistics that Spark uses
    to decide whether to broadcast it.
    """
    spark = df.sparkSession
    path = ManagedFolder(spark, parent_path or shared_folder(spark), "rows").path
    df.write.mode("append").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within a ``with`` block. Lost partitions are recomputed from lineage."""
    # Without this setting, a cached result keeps every shuffle partition and writes a file for each.
    coalesce_conf = {
        "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
    }
    with session_settings(df.sparkSession, coalesce_conf):
        df.persist()
    try:
        yield df
    finally:
        df.unpersist()
