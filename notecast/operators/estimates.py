"""Approximate cross-product metrics in a single pass. Only mergeable sketches are shuffled."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    call_function,
    col,
    count,
    date_format,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    trunc,
    when,
    xxhash64,
    year,
    zeroifnull,
)

from notecast.operators.cadence import filter_dated_notes

# The relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
# 2^14 registers give distinct counts a standard error of 0.8%.
HLL_PRECISION = 14
# Tracking this many products keeps the count error within 0.03% of the month's notes.
MAX_TRACKED_PRODUCTS = 10_000


def estimate_gap_quantiles(
    cadence: DataFrame, percentiles: Sequence[int] = (10, 50, 90, 99)
) -> DataFrame:
    """Estimate release gap percentiles across all products, grouped by the gap's start year."""
    gap = col("days_until_next_release")
    estimates = percentile_approx(
        gap, [p / 100 for p in percentiles], QUANTILE_ACCURACY
    )
    return (
        cadence.filter(gap.isNotNull())
        .groupBy(year("date").alias("year"))
        .agg(count("*").alias("gaps"), estimates.alias("gap_days"))
        .withColumn("percent", lit(list(percentiles)))
        .select("year", "gaps", inline(arrays_zip("percent", "gap_days")))
        .select("year", "percent", "gaps", "gap_days")
    )


def _distinct_sketch(column: str) -> Column:
    # Hash the values first, because the sketch ignores empty strings.
    return hll_sketch_agg(when(isnotnull(column), xxhash64(column)), HLL_PRECISION)


def estimate_active_products(notes: DataFrame) -> DataFrame:
    """Estimate distinct products and links by month, year and overall from monthly HLL sketches."""
    metric_columns = {"products": "product", "links": "hyperlink"}
    sketches = [
        _distinct_sketch(column).alias(name) for name, column in metric_columns.items()
    ]
    by_month = filter_dated_notes(notes).groupBy(trunc("date", "month").alias("month"))
    periods = [
        date_format("month", "yyyy-MM"),
        date_format("month", "yyyy"),
        lit("all"),
    ]
    # The overall period is reported even when there are no notes.
    overall = notes.sparkSession.range(1, numPartitions=1).select(
        lit("all").alias("period")
    )
    return (
        by_month.agg(count("*").alias("notes"), *sketches)
        .withColumn("period", explode(array(*periods)))
        .unionByName(overall, allowMissingColumns=True)
        .groupBy("period")
        .agg(
            zeroifnull(F.sum("notes")).alias("notes"),
            *[
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in metric_columns
            ],
        )
    )


def estimate_frequent_products(
    notes: DataFrame, min_share: float = 0.0015
) -> DataFrame:
    """Return the products whose estimated share of a month's notes exceeds ``min_share``."""
    max_products = int(1 / min_share) + 1
    top_products = call_function(
        "approx_top_k",
        col("product"),
        lit(2 * max_products),
        lit(max(MAX_TRACKED_PRODUCTS, 2 * max_products)),
    )
    return (
        filter_dated_notes(notes)
        .groupBy(trunc("date", "month").alias("month"))
        .agg(count("*").alias("month_notes"), top_products.alias("leaders"))
        .select("month", "month_notes", inline("leaders").alias("product", "notes"))
        .filter(col("notes") > min_share * col("month_notes"))
        .select("month", "product", "month_notes", "notes")
    )
