"""Exactly-once delivery from a stream to a stored table.

A refresh processes all available stream data and appends it to a Parquet journal through Spark's
file sink. Each row is tagged with its target table version, and a batch step then merges the rows,
which commits that version. If a refresh is interrupted at any point, the next one targets the same
version, appends any new data and merges all of it exactly once.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from notecast.session import default_settings
from notecast.sources.keyed_table import KeyedTable

STREAM_CONF = {
    # Late data is never dropped, so state grows without bound and must be kept off the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Allow a batch of a few megabytes, which holds many pages, to be split across several cores.
    "spark.sql.files.openCostInBytes": "256KB",
}


def write_available_now(
    stream: DataFrame, path: str, checkpoint: str, *partition_by: str
) -> DataFrame:
    """Append all available stream data to ``path`` exactly once and return the full dataset."""
    spark = stream.sparkSession
    writer = stream.writeStream.trigger(availableNow=True).option(
        "checkpointLocation", checkpoint
    )
    with default_settings(spark, STREAM_CONF):
        query = writer.start(path, "parquet", "append", list(partition_by) or None)
    try:
        query.awaitTermination()
    finally:
        query.stop()
    return spark.read.schema(stream.schema).parquet(path)


def read_pending_rows(table: KeyedTable, stream: DataFrame) -> DataFrame:
    """Process all available data in ``stream`` and return the rows not yet merged into ``table``.

    The caller must then commit exactly one change to ``table``. The journal and the stream's
    checkpoint are stored next to the table and named after it.
    """
    target_version = table.version() + 1
    versioned = stream.withColumn("for_version", lit(target_version))
    journal = write_available_now(
        versioned, f"{table.path}_journal", f"{table.path}_checkpoint", "for_version"
    )
    return journal.filter(col("for_version") == target_version).drop("for_version")
