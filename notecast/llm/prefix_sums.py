"""Distributed prefix sums for datasets too large to sort in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor


def with_prefix_sums(
    df: DataFrame,
    block: Column,
    order_cols: Sequence[str],
    value_cols: Sequence[str],
    within: Sequence[str] = (),
    blocks_per_group: int | None = None,
) -> DataFrame:
    """Add ``<col>_before`` (exclusive prefix sum) and ``<col>_total`` for each of ``value_cols``.

    Rows are ordered by ``block``, which must not be null, and then by ``order_cols``. Sums are
    partitioned by ``within``. Blocks are summed in parallel, and only their totals are shuffled to
    a single task. If there are too many totals for one task, set ``blocks_per_group`` to first sum
    groups of that many consecutive integer blocks in parallel.
    """

    def exclusive_sum(
        col_name: str, partition_by: Sequence[str], order_by: Sequence[str]
    ) -> Column:
        window = (
            Window.partitionBy(*partition_by)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum(col_name).over(window) - col(col_name)

    keys = [*within, "block"]
    blocked_df = df.withColumn("block", block)
    block_totals = blocked_df.groupBy(*keys).agg(
        *(F.sum(c).alias(c) for c in value_cols)
    )
    if blocks_per_group:
        inner_totals = block_totals.withColumnRenamed("block", "inner_block")
        outer_block = floor(col("inner_block") / blocks_per_group)
        prefix_sums = with_prefix_sums(
            inner_totals, outer_block, ["inner_block"], value_cols, within
        )
        renames = {f"{c}_before": f"{c}_start" for c in value_cols}
        block_offsets = prefix_sums.drop(*value_cols).withColumnsRenamed(
            renames | {"inner_block": "block"}
        )
    else:
        block_offsets = block_totals.select(
            *keys,
            *(
                exclusive_sum(c, within, ["block"]).alias(f"{c}_start")
                for c in value_cols
            ),
            *(
                F.sum(c).over(Window.partitionBy(*within)).alias(f"{c}_total")
                for c in value_cols
            ),
        )
    local_sums = blocked_df.withColumns(
        {f"{c}_inside": exclusive_sum(c, keys, order_cols) for c in value_cols}
    )
    return local_sums.join(block_offsets, keys).select(
        *df.columns,
        *(
            (col(f"{c}_start") + col(f"{c}_inside")).alias(f"{c}_before")
            for c in value_cols
        ),
        *(f"{c}_total" for c in value_cols),
    )
