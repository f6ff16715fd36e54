"""Release cadence reports. All start from daily aggregates, which avoids skew by product."""

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    get,
    last,
    lead,
    lit,
    map_from_entries,
    median,
    product,
    sequence,
    sort_array,
    stddev_pop,
    struct,
    try_element_at,
    unix_date,
    weekday,
    when,
    zeroifnull,
)

from notecast.functions.dates import as_of_date, days_between
from notecast.operators.cadence import (
    count_daily_releases,
    filter_dated_notes,
    product_date_window,
    release_days,
    with_release_gaps,
)

GAP_COLUMN = "days_until_next_release"


def compute_cadence_profile(cadence: DataFrame) -> DataFrame:
    """Compute release counts and gap statistics for each product."""
    return cadence.groupBy("product").agg(
        F.sum("releases").alias("notes"),
        count("*").alias("release_days"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.min(GAP_COLUMN).alias("min_gap"),
        median(GAP_COLUMN).alias("median_gap"),
        avg(GAP_COLUMN).alias("mean_gap"),
        F.max(GAP_COLUMN).alias("max_gap"),
        stddev_pop(GAP_COLUMN).alias("stddev_gap"),
    )


def _compute_gaps_as_of(notes: DataFrame, today: datetime.date | None) -> DataFrame:
    return with_release_gaps(
        release_days(notes.filter(col("date") <= as_of_date(today)))
    )


def overdue_products(
    notes: DataFrame,
    today: datetime.date | None = None,
    percentile: int = 90,
    min_gaps: int = 3,
) -> DataFrame:
    """Return products whose time since the last release exceeds the ``percentile`` of past gaps."""
    gap_count = col("gaps")
    days_since_release = col("waited")
    gap_threshold = col("usual_max")
    return (
        _compute_gaps_as_of(notes, today)
        .groupBy("product")
        .agg(
            F.max("date").alias("last_release"),
            days_between(as_of_date(today), F.max("date")).alias("waited"),
            count(GAP_COLUMN).alias("gaps"),
            sort_array(collect_list(GAP_COLUMN)).alias("ranked"),
        )
        .withColumn(
            "usual_max",
            get("ranked", ceil(gap_count * percentile / 100).cast("int") - 1),
        )
        .filter((gap_count >= min_gaps) & (days_since_release > gap_threshold))
        .withColumn("days_over", days_since_release - gap_threshold)
        .drop("ranked")
    )


def compute_type_cadence(notes: DataFrame) -> DataFrame:
    """Compute days to the next note of the same type and of any type, per product, type and day."""
    type_window = Window.partitionBy("product", "release_type").orderBy("date")
    daily_counts = count_daily_releases(
        notes.filter(col("release_type").isNotNull()), "release_type"
    )
    later_days_window = (
        Window.partitionBy("product")
        .orderBy(unix_date("date").desc())
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    return daily_counts.repartition("product").select(
        "product",
        "release_type",
        "date",
        "releases",
        days_between(lead("date").over(type_window), "date").alias(GAP_COLUMN),
        days_between(F.min("date").over(later_days_window), "date").alias(
            "days_until_any_release"
        ),
    )


def compute_rolling_release_rate(cadence: DataFrame) -> DataFrame:
    """Compute release counts for the trailing and prior 28 days, per product and release day."""
    day_window = Window.partitionBy("product").orderBy("day_no")
    trailing_window = day_window.rangeBetween(-27, 0)
    prior_window = day_window.rangeBetween(-55, -28)
    return cadence.withColumn("day_no", unix_date("date")).select(
        "product",
        "date",
        F.sum("releases").over(trailing_window).alias("notes_28d"),
        count("*").over(trailing_window).alias("release_days_28d"),
        zeroifnull(F.sum("releases").over(prior_window)).alias("notes_prior_28d"),
        avg(GAP_COLUMN).over(day_window.rowsBetween(-7, -1)).alias("recent_mean_gap"),
    )


def find_release_bursts(cadence: DataFrame, max_gap: int = 3) -> DataFrame:
    """Group release days at most ``max_gap`` days apart into bursts, with the gap after each."""
    preceding_window = product_date_window().rowsBetween(Window.unboundedPreceding, -1)
    is_burst_end = col(GAP_COLUMN) > max_gap
    return (
        cadence.withColumn(
            "burst_no", (count_if(is_burst_end).over(preceding_window) + 1).cast("int")
        )
        .groupBy("product", "burst_no")
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            count("*").alias("release_days"),
            F.sum("releases").alias("notes"),
            F.max(when(is_burst_end, col(GAP_COLUMN))).alias("quiet_days"),
        )
    )


def compute_weekday_profile(cadence: DataFrame) -> DataFrame:
    """Compute each product's release counts and mean next gap for all seven weekdays (Monday=1)."""
    weekday_stats = cadence.groupBy(
        "product", (weekday("date") + 1).alias("weekday")
    ).agg(
        struct(
            count("*").alias("release_days"),
            F.sum("releases").alias("notes"),
            avg(GAP_COLUMN).alias("mean_gap"),
        ).alias("figures")
    )
    product_stats = weekday_stats.groupBy("product").agg(
        map_from_entries(collect_list(struct("weekday", "figures"))).alias("week"),
        F.sum("figures.release_days").alias("all_days"),
    )
    metrics = try_element_at("week", "weekday")
    release_day_count = zeroifnull(metrics["release_days"])
    return product_stats.withColumn(
        "weekday", explode(sequence(lit(1), lit(7)))
    ).select(
        "product",
        "weekday",
        release_day_count.alias("release_days"),
        zeroifnull(metrics["notes"]).alias("notes"),
        (release_day_count / col("all_days")).alias("share"),
        metrics["mean_gap"].alias("mean_gap"),
    )


def compute_release_survival_curve(
    notes: DataFrame, today: datetime.date | None = None
) -> DataFrame:
    """Compute each product's Kaplan-Meier survival curve for the days until the next release.

    The interval since the last release is right-censored: it counts as at risk but has no event.
    """
    duration_window = Window.partitionBy("product").orderBy("days")
    preceding_window = duration_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = duration_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    at_risk = F.sum("waits").over(full_window) - zeroifnull(
        F.sum("waits").over(preceding_window)
    )
    survival = product(1 - col("released") / col("at_risk")).over(duration_window)
    return (
        _compute_gaps_as_of(notes, today)
        .groupBy(
            "product",
            coalesce(GAP_COLUMN, days_between(as_of_date(today), "date")).alias("days"),
        )
        .agg(count(GAP_COLUMN).alias("released"), count("*").alias("waits"))
        .withColumn("at_risk", at_risk)
        .filter(col("released") > 0)
        .select(
            "product", "days", "released", "at_risk", survival.alias("still_waiting")
        )
    )


def compute_issue_to_fix_lag(notes: DataFrame) -> DataFrame:
    """Compute the days from each issue date to the product's first fix on or after that date."""

    def count_by_type(release_type: str) -> Column:
        return count_if(col("release_type") == release_type)

    date_desc_window = Window.partitionBy("product").orderBy(desc("date"))
    fix_day = when(col("fixes") > 0, struct("date", "fixes"))
    return (
        filter_dated_notes(notes)
        .filter(col("release_type").isin("Issue", "Fix"))
        .groupBy("product", "date")
        .agg(
            count_by_type("Issue").alias("issues"), count_by_type("Fix").alias("fixes")
        )
        .withColumn("fix", last(fix_day, True).over(date_desc_window))
        .filter(col("issues") > 0)
        .select(
            "product",
            col("date").alias("issue_date"),
            "issues",
            col("fix.date").alias("fix_date"),
            zeroifnull("fix.fixes").alias("fixes"),
            days_between("fix.date", "date").alias("days_to_fix"),
        )
    )
