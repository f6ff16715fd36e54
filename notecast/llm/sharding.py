"""Split a DataFrame into contiguous shards of roughly equal byte size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    greatest,
    lit,
    monotonically_increasing_id,
    octet_length,
    spark_partition_id,
    zeroifnull,
)

from notecast.llm.prefix_sums import with_prefix_sums
from notecast.llm.steps import pack_columns, materialize_and_sum, unpack_columns


def text_size() -> Column:
    """Return the UTF-8 byte length of ``text`` (0 if null), plus one for a separator."""
    return zeroifnull(octet_length("text")).cast("long") + 1


def assign_shards(
    docs: DataFrame, shards: int, size: Column | None = None, order_by: str = "doc_id"
) -> DataFrame:
    """Add ``size``, ``shard`` and ``slot``, the consecutive zero-based row index within the shard.

    Rows are sorted by ``order_by`` and their cumulative size is split into equal ranges. Each row
    is assigned to the shard containing its midpoint, so every shard is within one row's size of the
    mean. ``size`` defaults to ``text_size``; nulls and sizes below 1 count as 1.

    Null keys sort first. Rows with equal keys, including duplicates, are adjacent and sorted by
    ascending size, and each gets its own slot. Some shards may be empty if rows are too few or too
    large. Empty input returns no rows. Other columns are preserved unless an output column replaces
    them.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    packed = pack_columns(
        docs,
        col(order_by).alias("key"),
        greatest((text_size() if size is None else size).cast("long"), lit(1)).alias(
            "size"
        ),
        # Tiebreaker that lets a large group of equal rows span several range partitions.
        spark_partition_id().alias("origin"),
    )
    # Range partition bounds are sampled, so materialize once to keep the assignments stable.
    partitioned, total_size = materialize_and_sum(
        packed.orderBy("key", "size", "origin").select(
            "row",
            "size",
            lit(1).alias("rows"),
            spark_partition_id().alias("part"),
            monotonically_increasing_id().alias("serial"),
        ),
        col("size"),
    )
    twice_midpoint = "CAST(2 * size_before + size AS DECIMAL(20))"
    sharded = with_prefix_sums(
        partitioned, col("part"), ["serial"], ["size", "rows"]
    ).withColumn(
        "shard",
        expr(f"CAST({twice_midpoint} * {shards} DIV {2 * max(total_size, 1)} AS INT)"),
    )
    # Safe to broadcast: at most one row per shard.
    shard_starts = broadcast(
        sharded.groupBy("shard").agg(F.min("rows_before").alias("first_row"))
    )
    return unpack_columns(
        sharded.join(shard_starts, "shard"),
        size=col("size"),
        shard=col("shard"),
        slot=col("rows_before") - col("first_row"),
    )


def write_shards(docs: DataFrame, shards: int, output_dir: str) -> None:
    """Shard ``docs`` and write Parquet, partitioned by ``shard``, to a new ``output_dir``."""
    sharded = assign_shards(docs, shards).sortWithinPartitions("shard", "slot")
    sharded.write.partitionBy("shard").parquet(output_dir)
