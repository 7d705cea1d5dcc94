"""Build a Spark session tuned for these jobs. The jobs also work with any other session."""

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    # The default INT96 encoding has no statistics, so time range filters cannot skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Exports have one directory per tenant, and by default each would be listed in a separate task.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
    # Streaming queries retain per-lead state indefinitely, which is too large for the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(conf: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session. Caller and cluster settings override `RECOMMENDED_CONF`."""
    startup_conf = {
        "spark.ui.enabled": "false",
        # Recording a call site for every column operator triples the time to build a plan.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # One sync generates more classes than the default codegen cache holds.
        "spark.sql.codegen.cache.maxEntries": "1000",
        **(conf or {}),
    }
    spark = (
        SparkSession.builder.appName("funnelhouse")
        .config(map=startup_conf)
        .getOrCreate()
    )
    for key, value in RECOMMENDED_CONF.items():
        set_default(spark, key, value)
    return spark


def set_default(spark: SparkSession, key: str, value: str) -> None:
    """Set a session config value unless it is already set."""
    if spark.conf.get(key, None) is None:
        spark.conf.set(key, value)
