"""Storage for intermediate results, kept in the shared `spark.checkpoint.dir` so that they survive executor loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from eventspans.session import is_local

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. Only local mode falls back to a temporary directory."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="eventspans-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under this application's subdirectory of the shared directory."""
    return f"{get_shared_dir(spark)}/eventspans-{spark.sparkContext.applicationId}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, compact: bool = False) -> DataFrame:
    """Compute `df` once and truncate its lineage.

    The result is written as Parquet, so downstream steps get column pruning and accurate sizes for join planning.
    `compact` uses zstd compression, which is slightly slower but worthwhile for hash digests stored as strings.
    """
    path = new_scratch_path(df.sparkSession, "rows")
    df.write.parquet(path, compression="zstd" if compact else None)
    return df.sparkSession.read.schema(df.schema).parquet(path)
