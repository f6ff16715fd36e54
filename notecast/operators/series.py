"""Resample irregular ``(product, date, value)`` points into regular time series.

A product has at most one point and one grid row per calendar day, so a whole series always fits
in one task. The points are shuffled by product once; every later window and aggregate, including
model fitting, reuses that partitioning.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from notecast.functions.frequencies import (
    FREQUENCY_NAMES,
    add_steps,
    frequency_for,
    steps_between,
)
from notecast.functions.vectors import collect_in_order
from notecast.operators.cadence import release_days, with_release_gaps
from notecast.operators.formulas import derive_columns, to_aliased_columns

MIN_POINTS = 3

# Window clauses over one product's points or grid rows, for use in SQL expressions.
SERIES_WINDOW = "OVER (PARTITION BY product)"
DATE_WINDOW = "OVER (PARTITION BY product ORDER BY date)"
BUCKET_WINDOW = "OVER (PARTITION BY product ORDER BY bucket)"
SPACING_SQL = f"datediff(date, lag(date) {DATE_WINDOW})"


def buckets(start_offset: int | None, end_offset: int | None) -> str:
    """Return a window clause between two bucket offsets from the current row; None is unbounded."""
    start = (
        "UNBOUNDED PRECEDING" if start_offset is None else f"{start_offset} FOLLOWING"
    )
    end = "UNBOUNDED FOLLOWING" if end_offset is None else f"{end_offset} FOLLOWING"
    return f"OVER (PARTITION BY product ORDER BY bucket ROWS BETWEEN {start} AND {end})"


def select_training_points(
    cadence: DataFrame,
    id_col: str = "product",
    time_col: str = "date",
    value_col: str = "days_until_next_release",
) -> DataFrame:
    """Select non-null training points. A product's last release day has no gap and is dropped."""
    points = cadence.select(id_col, time_col, col(value_col).cast("double"))
    return points.toDF("product", "date", "value").dropna()


def build_gap_points(notes: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """Return each product's release days, with the days until the next release as ``value``."""
    return select_training_points(
        with_release_gaps(release_days(notes, num_partitions))
    )


def infer_frequency(points: DataFrame, products: DataFrame) -> DataFrame:
    """Infer the frequency of each of ``products`` from its median spacing, given enough points."""
    median_sql = f"if(count(*) < {MIN_POINTS}, NULL, median(spacing))"
    spacings = (
        derive_columns(points, {"spacing": SPACING_SQL})
        .groupBy("product")
        .agg(*to_aliased_columns(points="count(*)", spacing=median_sql))
    )
    return products.join(spacings, "product", "left").selectExpr(
        "product",
        "if(spacing IS NULL, 'too_short', 'ok') AS status",
        "nvl(points, 0) AS points",
        "spacing AS median_spacing",
        f"{frequency_for('spacing')} AS frequency",
    )


def aggregate_buckets(points: DataFrame, frequency: str | None = None) -> DataFrame:
    """Average the points in each time bucket, without filling empty buckets."""
    if frequency is not None and frequency not in FREQUENCY_NAMES:
        raise ValueError(
            f"frequency must be one of {FREQUENCY_NAMES}, not {frequency!r}"
        )
    bucketed = derive_columns(
        points,
        {"_spacing": SPACING_SQL},
        {
            "points": f"count(*) {SERIES_WINDOW}",
            "origin": f"min(date) {SERIES_WINDOW}",
            "_spacing": f"median(_spacing) {SERIES_WINDOW}",
        },
        {
            "frequency": (
                frequency_for("_spacing") if frequency is None else f"'{frequency}'"
            )
        },
        {"bucket": steps_between("origin", "date")},
    )
    return (
        bucketed.filter(f"points >= {MIN_POINTS}")
        .groupBy("product", "frequency", "origin", "bucket")
        .agg(*to_aliased_columns(value="avg(value)"))
    )


def regularize_series(points: DataFrame, frequency: str | None = None) -> DataFrame:
    """Resample each series to a regular grid, filling empty buckets by linear interpolation.

    The grid starts at the series' first point. ``frequency`` is inferred per product unless
    specified. Series with fewer than three points are dropped.
    """
    expanded = derive_columns(
        aggregate_buckets(points, frequency),
        {
            "span": f"nvl(lead(bucket) {BUCKET_WINDOW} - bucket, 1)",
            "rise": f"nvl(lead(value) {BUCKET_WINDOW} - value, 0D)",
        },
        {"ahead": "explode(sequence(0, span - 1))"},
    )
    return expanded.selectExpr(
        "product",
        "bucket + ahead AS bucket",
        "frequency",
        f"{add_steps('origin', 'bucket + ahead')} AS step_date",
        "value + rise * ahead / span AS value",
        "ahead > 0 AS interpolated",
    )


def build_gap_series(notes: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """Build a regular series of release gaps for each product with enough points."""
    return regularize_series(build_gap_points(notes, num_partitions))


def pack_series(grid: DataFrame, value: str = "value", **aggregates: str) -> DataFrame:
    """Collect each product's values into an ordered ``series`` array, one row per product.

    Each row also has ``frequency``, ``origin``, ``n`` and any extra ``aggregates``.
    """
    series_sql = collect_in_order(value, "bucket")
    return grid.groupBy("product", "frequency").agg(
        *to_aliased_columns(
            origin="min(step_date)", n="int(count(*))", series=series_sql, **aggregates
        )
    )
