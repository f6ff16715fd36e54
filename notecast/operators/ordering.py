"""Row numbers and running aggregates for inputs too large for a single window partition."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    desc,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    zeroifnull,
)

from notecast.functions.dates import hour_start
from notecast.sources.files import materialize


def number_rows(rows: DataFrame, *order_by: Column) -> DataFrame:
    """Prepend a zero-based ``position`` column in the given order, without a single-task sort.

    Range partitions are sorted in parallel and materialized, because their bounds are sampled and
    would change on recomputation. Each partition is then offset by the number of preceding rows.
    """
    sorted_rows = materialize(
        # Breaking ties by input partition spreads a large group of equal rows over several ranges.
        rows.withColumn("_origin", spark_partition_id())
        .orderBy(*order_by, "_origin")
        .select(
            *rows.columns,
            spark_partition_id().alias("_range"),
            monotonically_increasing_id().alias("_serial"),
        )
    )
    # Collects only one row per shuffle partition, regardless of input size.
    partition_stats = (
        sorted_rows.groupBy("_range").agg(count("*"), F.min("_serial")).collect()
    )
    offsets = [0] * (max((stats[0] for stats in partition_stats), default=0) + 1)
    start = 0
    for partition_id, row_count, first_row_id in sorted(partition_stats):
        offsets[partition_id] = start - first_row_id
        start += row_count
    position = expr(f"_serial + array({', '.join(map(str, offsets))})[_range]")
    return sorted_rows.select(position.alias("position"), *rows.columns)


class RunningAggregate(NamedTuple):
    """An aggregate of ``value`` over the preceding rows, or the following rows if ``ahead``.

    The current row is excluded. ``combine`` merges two partial aggregates, either of which may be
    null. ``ties`` is the tie-breaker column for rows with the same timestamp.
    """

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    ties: str
    ahead: bool

    def frame(self, keys: Sequence[str], *order_by: str) -> WindowSpec:
        """Return an expanding window frame, since a shrinking frame would take quadratic time."""
        direction = desc if self.ahead else asc
        window = Window.partitionBy(*keys).orderBy(*map(direction, order_by))
        return window.rowsBetween(Window.unboundedPreceding, -1)


def max_before(value: Column, ties: str) -> RunningAggregate:
    """Build a running maximum of ``value`` over the preceding rows (null if there are none)."""
    return RunningAggregate(value, F.max, greatest, ties, ahead=False)


def min_after(value: Column, ties: str) -> RunningAggregate:
    """Build a running minimum of ``value`` over the following rows (null if there are none)."""
    return RunningAggregate(value, F.min, least, ties, ahead=True)


def _null_safe_add(one: Column, other: Column) -> Column:
    return zeroifnull(one) + zeroifnull(other)


def count_after(ties: str) -> RunningAggregate:
    """Build a running count of the following rows."""
    return RunningAggregate(lit(1), F.sum, _null_safe_add, ties, ahead=True)


def sum_before(value_col: str, ties: str) -> RunningAggregate:
    """Build a running sum of ``value_col`` over the preceding rows."""
    return RunningAggregate(col(value_col), F.sum, _null_safe_add, ties, ahead=False)


def with_running_aggregates(
    rows: DataFrame, keys: Sequence[str], time_col: str, **aggregates: RunningAggregate
) -> DataFrame:
    """Add skew-tolerant running aggregates per key, ordered by ``time_col``.

    Each key's rows are bucketed by hour. One window runs within each hour and another over the
    hourly aggregates, whose number is bounded by the time range. ``rows`` is scanned twice.
    """
    bucketed = rows.withColumn("_hour", hour_start(col(time_col)))
    bucket_keys = [*keys, "_hour"]
    hourly_aggs = []
    intra_hour_cols = {}
    cross_hour_cols = []
    combined_cols = []
    for name, spec in aggregates.items():
        intra_hour_name = f"_near_{name}"
        cross_hour_name = f"_far_{name}"
        hourly_aggs.append(spec.aggregate(spec.value).alias(name))
        intra_hour_cols[intra_hour_name] = spec.aggregate(spec.value).over(
            spec.frame(bucket_keys, time_col, spec.ties)
        )
        cross_hour_cols.append(
            spec.aggregate(col(name))
            .over(spec.frame(keys, "_hour"))
            .alias(cross_hour_name)
        )
        combined_cols.append(
            spec.combine(col(intra_hour_name), col(cross_hour_name)).alias(name)
        )
    cross_hour_totals = (
        bucketed.groupBy(*bucket_keys)
        .agg(*hourly_aggs)
        .select(*bucket_keys, *cross_hour_cols)
    )
    return (
        bucketed.withColumns(intra_hour_cols)
        .join(cross_hour_totals, bucket_keys)
        .select(*rows.columns, *combined_cols)
    )
