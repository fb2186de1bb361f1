"""Recommended Spark session settings for these jobs. None of them affects results."""

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    # Joins on skewed keys rely on adaptive query execution to split their partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Sketches and documents are aggregated per attribute or company; the default falls back to a sort at 128 groups.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "1024",
    # Jobs rerun the same wide plans every batch, which overflows the default codegen cache of 100 classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Streams retain state for every id or run to handle late data, so store it on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Capturing the Python call site of every expression accounts for a third of plan construction time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def session_builder() -> SparkSession.Builder:
    """Return a builder with ``RECOMMENDED_SETTINGS`` applied. The caller configures master, memory and directories."""
    return SparkSession.builder.appName("firmfold").config(map=RECOMMENDED_SETTINGS)
