"""SparkSession setup and default configuration tuned for this project's jobs."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Let AQE split skewed join partitions and choose broadcast joins from runtime statistics.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Reduce per-query overhead, since a load runs many short queries for each snapshot.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    # No job adds classes to its session, so generated code need not be compiled through a per-session class loader.
    "spark.sql.artifact.isolation.enabled": "false",
    # Use RocksDB because the streams accept arbitrarily late data, so their state outgrows the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None, extra_conf: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If `master` is omitted, the one set by spark-submit is used."""
    builder = SparkSession.builder.appName("eventspans").config(
        map=DEFAULT_SPARK_CONF | (extra_conf or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count to use where AQE does not apply. Defaults to the core count in local mode."""
    if spark.conf.get(_SHUFFLE_PARTITIONS_KEY, None) is None and is_local(spark):
        return spark.sparkContext.defaultParallelism
    return int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY))


@contextmanager
def state_partitions(spark: SparkSession) -> Iterator[None]:
    """Use `get_shuffle_partitions` as the state store partition count for stateful streams started in this context."""
    if spark.conf.get(_SHUFFLE_PARTITIONS_KEY, None) is not None:
        yield
        return
    spark.conf.set(_SHUFFLE_PARTITIONS_KEY, get_shuffle_partitions(spark))
    try:
        yield
    finally:
        spark.conf.unset(_SHUFFLE_PARTITIONS_KEY)
