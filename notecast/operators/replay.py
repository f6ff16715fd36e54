"""Point-in-time replay of runs against the snapshots received by each run time.

Run times are indexed chronologically. A snapshot is its page's latest for one contiguous range of
indexes, so a sweep over the range boundaries yields every run's metrics without joining runs to
the pages they read.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    lit,
    posexplode,
    when,
)

from notecast.operators.extraction import valid_blocks, parse_page_outlines
from notecast.operators.ordering import min_after, sum_before, with_running_aggregates
from notecast.operators.snapshots import PAGE_KEYS, select_fetches_by_id, with_page_url
from notecast.sources.files import materialize

COUNT_COLUMNS = ("pages", "notes", "products")


def _compute_validity_intervals(snapshots: DataFrame) -> DataFrame:
    """Return each fetch that was its page's latest on arrival, and when it was ``replaced``."""
    fetches = materialize(
        with_page_url(snapshots)
        .filter(col("html").isNotNull())
        .select(*PAGE_KEYS, "snapshot_id", "fetched_at", "received_at")
        .distinct()
    )
    replaced_at = min_after(col("received_at"), "snapshot_id")
    intervals = with_running_aggregates(
        fetches, PAGE_KEYS, "fetched_at", replaced=replaced_at
    )
    return intervals.filter("replaced IS NULL OR received_at < replaced")


def _number_events(run_times: DataFrame, intervals: DataFrame) -> DataFrame:
    """Union run times with interval boundaries and add ``number``, the count of earlier runs."""
    boundaries = intervals.select(
        "snapshot_id",
        posexplode(array("received_at", "replaced")).alias("is_end", "at"),
        lit(0).alias("is_moment"),
    )
    run_events = run_times.withColumn("is_moment", lit(1))
    events = materialize(
        boundaries.dropna(subset="at").unionByName(run_events, allowMissingColumns=True)
    )
    return materialize(
        with_running_aggregates(
            events, [], "at", number=sum_before("is_moment", "is_moment")
        )
    )


def _compute_snapshot_spans(
    snapshots: DataFrame, boundaries: DataFrame, num_runs: int
) -> DataFrame:
    """Return each used snapshot's run range ``[first, past)``, note count and latest note date."""
    start_index = F.min("number").alias("first")
    end_index = coalesce(F.max(when(col("is_end") == 1, col("number"))), lit(num_runs))
    ranges = boundaries.groupBy("snapshot_id").agg(start_index, end_index.alias("past"))
    non_empty_ranges = materialize(ranges.filter("first < past"))
    pages = select_fetches_by_id(
        snapshots.select("snapshot_id", "product", "html"), non_empty_ranges
    )
    return materialize(
        parse_page_outlines(pages)
        .withColumn("dates", valid_blocks()["date"])
        .selectExpr(
            "snapshot_id",
            "product",
            "size(dates) AS notes",
            "array_max(dates) AS newest",
        )
        .join(non_empty_ranges, "snapshot_id")
    )


def _compute_count_deltas(spans: DataFrame) -> DataFrame:
    """Compute the change in each of ``COUNT_COLUMNS`` at each run ``number``."""
    signed_events = spans.selectExpr(
        "product", "notes", "stack(2, first, 1, past, -1) AS (number, sign)"
    )
    deltas_by_product = signed_events.groupBy("product", "number").agg(
        F.sum("sign").alias("pages"),
        F.sum(col("sign") * col("notes")).alias("notes"),
    )
    running_note_count = F.sum("notes").over(
        Window.partitionBy("product").orderBy("number")
    )
    product_count_delta = (running_note_count > 0).cast("int") - (
        running_note_count > col("notes")
    ).cast("int")
    totals = [F.sum(name).alias(name) for name in COUNT_COLUMNS]
    return (
        deltas_by_product.withColumn("products", product_count_delta)
        .groupBy("number")
        .agg(*totals)
    )


def _compute_latest_dates(
    spans: DataFrame, run_indexes: DataFrame, num_runs: int
) -> DataFrame:
    """Compute the ``newest_date`` at each run ``number``.

    Unlike a sum, a maximum is not invertible, so deltas cannot be used. As in a segment tree, each
    range is covered by aligned blocks of 1, 2, 4, ... runs, at most two of each size, and each run
    is joined to the blocks that contain it.
    """
    block_sizes = explode(
        lit([1 << level for level in range(max(num_runs.bit_length(), 1))])
    )
    blocks = (
        spans.groupBy("first", "past")
        .agg(F.max("newest").alias("newest"))
        .withColumn("size", block_sizes)
        .selectExpr(
            "*", "(first + size - 1) DIV size AS low", "past DIV size - 1 AS high"
        )
        .filter("low <= high")
        .withColumn("block", explode(array("low", "high")))
        .groupBy("size", "block")
        .agg(F.max("newest").alias("newest"))
    )
    return (
        run_indexes.withColumn("size", block_sizes)
        .withColumn("block", expr("number DIV size"))
        .join(blocks, ["size", "block"])
        .groupBy("number")
        .agg(F.max("newest").alias("newest_date"))
    )


def replay_runs(messages: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Add run metrics to each message, using the pages received as of its ``published_at``.

    Each snapshot is parsed once, however many runs use it. Unused snapshots are not parsed.
    """
    run_times = messages.select(col("published_at").alias("at")).distinct()
    events = _number_events(run_times, _compute_validity_intervals(snapshots))
    run_indexes = events.filter("is_moment = 1").select("at", "number")
    num_runs = run_indexes.count()
    spans = _compute_snapshot_spans(snapshots, events.filter("is_moment = 0"), num_runs)
    deltas = run_indexes.join(_compute_count_deltas(spans), "number", "left").fillna(0)
    prior_totals = {
        f"earlier_{name}": sum_before(name, "number") for name in COUNT_COLUMNS
    }
    runs = (
        with_running_aggregates(materialize(deltas), [], "at", **prior_totals)
        .join(_compute_latest_dates(spans, run_indexes, num_runs), "number", "left")
        .select(
            col("at").alias("published_at"),
            *(
                (col(f"earlier_{name}") + col(name)).alias(name)
                for name in COUNT_COLUMNS
            ),
            "newest_date",
        )
    )
    return messages.join(runs, "published_at").select(
        *messages.columns, *COUNT_COLUMNS, "newest_date"
    )
