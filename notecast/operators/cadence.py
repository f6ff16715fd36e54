"""Derive release days and the gaps between them from release notes.

Notes are pre-aggregated by product and day before the shuffle. This leaves each product with at
most one row per calendar day regardless of its note count, so window partitions stay small.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql.functions import col, count, expr, lead

from notecast.functions.dates import days_between
from notecast.operators.ordering import number_rows
from notecast.session import estimate_partition_count


def product_date_window() -> WindowSpec:
    """Return a window partitioned by product and ordered by ascending date."""
    return Window.partitionBy("product").orderBy("date")


def filter_dated_notes(notes: DataFrame) -> DataFrame:
    """Return the notes with a non-null date."""
    return notes.filter(col("date").isNotNull())


def count_daily_releases(notes: DataFrame, *group_cols: str) -> DataFrame:
    """Count notes as ``releases``, grouped by date, product and any extra ``group_cols``."""
    return (
        filter_dated_notes(notes)
        .groupBy("date", "product", *group_cols)
        .agg(count("*").alias("releases"))
    )


def release_days(notes: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """Return distinct ``(product, date)`` pairs, partitioned by product for compute-heavy stages.

    Counts are not needed here, so dates are shuffled as bitmaps of 64 days per row. The partition
    count is explicit because AQE would coalesce such a small shuffle into too few tasks. It is
    estimated from the stored size of the notes unless ``num_partitions`` is given.
    """
    return (
        filter_dated_notes(notes)
        .groupBy("product", expr("shiftright(unix_date(date), 6) AS block"))
        .agg(expr("bit_or(shiftleft(1L, unix_date(date) & 63)) AS days"))
        .repartition(num_partitions or estimate_partition_count(notes), "product")
        .withColumn("day", expr("explode(sequence(0, 63))"))
        .filter("bit_get(days, day) = 1")
        .selectExpr("product", "date_from_unix_date(64 * block + day) AS date")
    )


def with_release_gaps(daily_releases: DataFrame) -> DataFrame:
    """Add ``days_until_next_release``, which is null on each product's last release day."""
    next_date = lead("date").over(product_date_window())
    return daily_releases.withColumn(
        "days_until_next_release", days_between(next_date, "date")
    )


def compute_release_cadence(notes: DataFrame) -> DataFrame:
    """Return the note count and days until the next release for each product and release day."""
    return with_release_gaps(count_daily_releases(notes))


def number_release_days(daily_releases: DataFrame) -> DataFrame:
    """Number the release days of all products chronologically."""
    return number_rows(daily_releases, col("date"), col("product"))
