"""Transformations on archived forecast runs, which have one row per run, product and time step."""

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    explode,
    greatest,
    lag,
    lead,
    least,
    sequence,
    when,
    year,
    zeroifnull,
)

from notecast.functions.dates import (
    LOOKAHEAD_DAYS,
    add_fractional_days,
    as_of_date,
    cutoff_date,
    days_between,
    fractional_days,
    step_date,
    valid_days_or_null,
)
from notecast.operators.cadence import filter_dated_notes

RUN_KEYS = ["run_date", "product"]
# Maps each target timestamp column to the column holding its predicted offset in days.
TARGET_SOURCE_COLUMNS = {
    "target": "time_series_data",
    "target_lower": "prediction_interval_lower_bound",
    "target_upper": "prediction_interval_upper_bound",
}


def _is_type(series_type: str) -> Column:
    return col("time_series_type").eqNullSafe(series_type)


def _is_before_cutoff(lookahead_days: int = LOOKAHEAD_DAYS) -> Column:
    return step_date("time_series_timestamp") < cutoff_date(
        col("run_date"), lookahead_days
    )


def is_usable() -> Column:
    """Check that a step's value and both bounds are valid day offsets for a timestamp."""
    return least(
        *[
            valid_days_or_null(col(name)).isNotNull()
            for name in TARGET_SOURCE_COLUMNS.values()
        ]
    )


def with_run_date(
    steps: DataFrame, today: Column | datetime.date | None = None
) -> DataFrame:
    """Set ``run_date`` to ``today`` on steps such as the output of ``explain_forecast``."""
    return steps.withColumn("run_date", as_of_date(today))


def get_latest_run(steps: DataFrame) -> DataFrame:
    """Return the rows with the latest ``run_date``."""
    return steps.filter(col("run_date") == steps.agg(F.max("run_date")).scalar())


def forecast_rows(steps: DataFrame) -> DataFrame:
    """Return the steps that are forecasts rather than history."""
    return steps.filter(_is_type("forecast"))


def filter_before_cutoff(
    steps: DataFrame, lookahead_days: int = LOOKAHEAD_DAYS
) -> DataFrame:
    """Keep the steps dated less than ``lookahead_days`` days after their run date."""
    return steps.filter(_is_before_cutoff(lookahead_days))


def get_latest_forecast_date(steps: DataFrame) -> DataFrame:
    """Return the latest step date per run and product as ``match_date``."""
    return steps.groupBy(*RUN_KEYS).agg(
        F.max(step_date("time_series_timestamp")).alias("match_date")
    )


def match_forecast(latest_dates: DataFrame, steps: DataFrame) -> DataFrame:
    """Return all steps on each ``match_date``.

    Uses a join because, unlike a ranking window, it can split a skewed product across tasks.
    """
    steps = steps.withColumn("match_date", step_date("time_series_timestamp"))
    return steps.join(latest_dates, [*RUN_KEYS, "match_date"], "left_semi")


def with_targets(steps: DataFrame) -> DataFrame:
    """Add the three target timestamps, unclamped; each is null if its day offset is invalid."""
    start = col("time_series_timestamp")
    return steps.withColumns(
        {
            target: add_fractional_days(start, valid_days_or_null(col(source)))
            for target, source in TARGET_SOURCE_COLUMNS.items()
        }
    )


def choose_steps(steps: DataFrame) -> DataFrame:
    """Select the latest forecast steps before the cutoff per run and product, and add targets."""
    candidates = filter_before_cutoff(forecast_rows(steps))
    return with_targets(
        match_forecast(get_latest_forecast_date(candidates), candidates)
    )


def compute_forecast_revisions(steps: DataFrame) -> DataFrame:
    """Compute the change in each product's target since the previous run that had one."""
    product_window = Window.partitionBy("product").orderBy("run_date")
    return (
        choose_steps(steps)
        .groupBy(*RUN_KEYS)
        .agg(F.max("target").alias("target"))
        .filter(col("target").isNotNull())
        .withColumns(
            {
                "previous_run": lag("run_date").over(product_window),
                "previous_target": lag("target").over(product_window),
            }
        )
        .withColumn(
            "shift_days", fractional_days(col("target"), col("previous_target"))
        )
    )


def get_predicted_dates(targets: DataFrame) -> DataFrame:
    """Return ``target_date`` and the widest interval per run and product.

    Rows with a null target or bound are ignored.
    """
    return (
        targets.dropna(subset=list(TARGET_SOURCE_COLUMNS))
        .groupBy(*RUN_KEYS)
        .agg(
            step_date(F.max("target")).alias("target_date"),
            step_date(F.min("target_lower")).alias("lower_date"),
            step_date(F.max("target_upper")).alias("upper_date"),
        )
    )


def compare_targets(own_targets: DataFrame, service_targets: DataFrame) -> DataFrame:
    """Compare two sources' predicted dates per run and product; either side may be missing."""
    own_dates, service_dates = [
        get_predicted_dates(targets).toDF(
            *RUN_KEYS, f"{name}_target", f"{name}_lower", f"{name}_upper"
        )
        for name, targets in {"own": own_targets, "service": service_targets}.items()
    ]
    return own_dates.join(service_dates, RUN_KEYS, "full").selectExpr(
        "*",
        "bigint(datediff(own_target, service_target)) AS days_apart",
        "own_lower <= service_upper AND service_lower <= own_upper AS intervals_overlap",
    )


def compute_forecast_accuracy(targets: DataFrame, notes: DataFrame) -> DataFrame:
    """Compare each run's predicted dates with the product's first release after the run.

    Runs and release days are unioned into one timeline per product, which avoids a range join.
    """
    runs = get_predicted_dates(targets)
    release_days = filter_dated_notes(notes).select("product", "date").distinct()
    # Sort newest first. A run sorts before a same-day release, excluding it from the run's frame.
    timeline_window = Window.partitionBy("product").orderBy(
        coalesce("run_date", "date").desc(), col("date").asc_nulls_first()
    )
    actual_date = col("actual_date")
    return (
        runs.unionByName(release_days, allowMissingColumns=True)
        .withColumn(
            "actual_date",
            F.min("date").over(
                timeline_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .filter(col("run_date").isNotNull())
        .select(
            *runs.columns,
            actual_date,
            days_between("target_date", actual_date).alias("error_days"),
            actual_date.between(col("lower_date"), col("upper_date")).alias("covered"),
        )
    )


def _merge_overlapping_intervals(targets: DataFrame) -> DataFrame:
    """Convert each product's intervals to non-overlapping date ranges covering the same days."""
    first, last = col("first"), col("last")
    product_window = Window.partitionBy("product").orderBy(first)
    previous_max_end = F.max(last).over(
        product_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        targets.groupBy("product", step_date("target_lower").alias("first"))
        .agg(step_date(F.max("target_upper")).alias("last"))
        .withColumn("first", greatest(first, date_add(previous_max_end, 1)))
        .filter(first <= last)
    )


def _compute_coverage_deltas(intervals: DataFrame) -> DataFrame:
    """Split intervals by ``year``; emit a ``change`` of +1 at each start and -1 after each end."""
    deltas_sql = """stack(
        2, 1, greatest(first, make_date(year, 1, 1)), -1, least(last, make_date(year, 12, 31)) + 1
    ) AS (change, day)"""
    yearly_intervals = intervals.withColumn(
        "year", explode(sequence(year("first"), year("last")))
    )
    return yearly_intervals.selectExpr("year", deltas_sql)


def build_release_calendar(targets: DataFrame) -> DataFrame:
    """Count the products with an ``expected`` release and a ``possible`` release on each day.

    Individual intervals are never exploded into days. Coverage is a running sum over interval
    starts and ends within each year, and only that result is expanded to daily rows.
    """
    complete_targets = targets.dropna(subset=list(TARGET_SOURCE_COLUMNS))
    expected = complete_targets.select(
        "product", step_date("target").alias("day")
    ).distinct()
    year_window = Window.partitionBy("year").orderBy("day")
    end_date = coalesce(date_sub(lead("day").over(year_window), 1), "day")
    return (
        expected.withColumn("year", year("day"))
        .unionByName(
            _compute_coverage_deltas(_merge_overlapping_intervals(complete_targets)),
            allowMissingColumns=True,
        )
        .groupBy("year", "day")
        .agg(
            count("product").alias("expected"),
            zeroifnull(F.sum("change")).alias("change"),
        )
        .withColumns({"possible": F.sum("change").over(year_window), "until": end_date})
        .selectExpr(
            "posexplode(sequence(day, until)) AS (since, day)", "expected", "possible"
        )
        .selectExpr("day", "if(since = 0, expected, 0) AS expected", "possible")
        .filter("expected > 0 OR possible > 0")
    )


def _step_error_conditions() -> dict[str, Column]:
    value, lower, upper = map(col, TARGET_SOURCE_COLUMNS.values())
    return {
        "other_type": ~_is_type("history") & ~_is_type("forecast"),
        "undated": _is_type("forecast") & col("time_series_timestamp").isNull(),
        "unusable": _is_type("forecast") & ~is_usable(),
        "disordered": _is_type("forecast") & is_usable() & ~value.between(lower, upper),
    }


def find_invalid_steps(steps: DataFrame) -> DataFrame:
    """Return the rows that should not be published, with all failed checks in ``reasons``."""
    error_conditions = _step_error_conditions()
    reasons = array_compact(
        array(*[when(condition, name) for name, condition in error_conditions.items()])
    )
    return steps.filter(greatest(*error_conditions.values())).withColumn(
        "reasons", reasons
    )


def build_step_report(steps: DataFrame) -> DataFrame:
    """Report row counts, error counts and the step selection outcome per run and product."""

    def count_rows(condition: Column) -> Column:
        return F.sum(when(condition, col("copies")).otherwise(0))

    error_conditions = _step_error_conditions()
    any_before_cutoff = F.max(when(_is_type("forecast"), _is_before_cutoff()))
    outcome = (
        when(any_before_cutoff, "chosen")
        .when(~any_before_cutoff, "after_cutoff")
        .otherwise("no_forecast")
    )
    return (
        steps.groupBy(*steps.columns)
        .agg(count("*").alias("copies"))
        .groupBy(*RUN_KEYS)
        .agg(
            count_rows(_is_type("history")).alias("history_rows"),
            count_rows(_is_type("forecast")).alias("forecast_rows"),
            count_rows(error_conditions.pop("other_type")).alias("other_rows"),
            F.sum(col("copies") - 1).alias("repeated"),
            *[
                count_rows(condition).alias(name)
                for name, condition in error_conditions.items()
            ],
            outcome.alias("outcome"),
        )
    )
