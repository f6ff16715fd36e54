"""Queries about release days and the gaps between them."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from notecast.operators import estimates, rhythm
from notecast.operators.cadence import (
    count_daily_releases,
    number_release_days,
    compute_release_cadence,
    release_days,
    with_release_gaps,
)
from notecast.plans.notes import NOTES_TABLE
from notecast.plans.training import ensure_cadence_view
from notecast.queries.context import TODAY
from notecast.sources.tables import scan_notes
from notecast.sources.warehouse import Warehouse


def _load_cadence(spark: SparkSession, folder: str) -> DataFrame:
    return compute_release_cadence(scan_notes(spark, folder))


def cadence_view(spark: SparkSession, folder: str) -> DataFrame:
    """Return note counts and gaps per product and release day from the persistent view."""
    warehouse = Warehouse.scratch(spark)
    warehouse.replace(NOTES_TABLE, scan_notes(spark, folder))
    return ensure_cadence_view(warehouse, warehouse.name(NOTES_TABLE))


def ordered_daily_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily release counts for all products, numbered in chronological order."""
    return number_release_days(count_daily_releases(scan_notes(spark, folder)))


def cadence_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize release frequency and regularity for each product."""
    return rhythm.compute_cadence_profile(_load_cadence(spark, folder))


def overdue_products(
    spark: SparkSession, folder: str, today: datetime.date = TODAY
) -> DataFrame:
    """Find products that are overdue for a release based on their historical gaps."""
    return rhythm.overdue_products(scan_notes(spark, folder), today)


def type_cadence(spark: SparkSession, folder: str) -> DataFrame:
    """Compute gaps per product and release type, such as the days between fixes."""
    return rhythm.compute_type_cadence(scan_notes(spark, folder))


def rolling_release_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each product's release rate over a rolling window."""
    return rhythm.compute_rolling_release_rate(_load_cadence(spark, folder))


def release_bursts(spark: SparkSession, folder: str, max_gap: int = 3) -> DataFrame:
    """Sessionize release days into bursts and compute the gaps between them."""
    return rhythm.find_release_bursts(_load_cadence(spark, folder), max_gap)


def weekday_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute release counts and the mean gap to the next release by product and weekday."""
    return rhythm.compute_weekday_profile(_load_cadence(spark, folder))


def release_wait_curve(
    spark: SparkSession, folder: str, today: datetime.date = TODAY
) -> DataFrame:
    """Compute each product's survival curve: the probability of no new release within N days."""
    return rhythm.compute_release_survival_curve(scan_notes(spark, folder), today)


def issue_to_fix_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the days from each announced issue to the product's next fix."""
    return rhythm.compute_issue_to_fix_lag(scan_notes(spark, folder))


def approx_gap_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate release gap quantiles per year across all products."""
    return estimates.estimate_gap_quantiles(
        with_release_gaps(release_days(scan_notes(spark, folder)))
    )


def approx_active_products(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct counts of active products and links per month, per year and overall."""
    return estimates.estimate_active_products(scan_notes(spark, folder))


def approx_busiest_products(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the most frequent products in each month's notes."""
    return estimates.estimate_frequent_products(scan_notes(spark, folder))
