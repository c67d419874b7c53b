"""SparkSession configuration for the CLI. The library itself works with any session."""

from pyspark import SparkConf, SparkContext
from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Serialize checkpoints with Kryo and clean them up once they are no longer referenced.
    "spark.serializer": "org.apache.spark.serializer.KryoSerializer",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Use RocksDB because streams accept arbitrarily late data, so their state outgrows the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Each application runs a single job, so its micro-batches can share the codegen cache.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every column expression slows down query plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the recommended settings.

    If ``master`` is omitted, it comes from ``spark-submit``, whose configuration overrides the defaults.
    """
    builder = SparkSession.builder.appName("fitwright")
    defaults = SETTINGS
    if master:
        builder = builder.master(master)
    else:
        SparkContext._ensure_initialized()  # Reading the spark-submit configuration requires a running JVM.
        submit_conf = SparkConf()
        defaults = {
            key: value
            for key, value in SETTINGS.items()
            if not submit_conf.contains(key)
        }
    return builder.config(map={**defaults, **(settings or {})}).getOrCreate()
