"""Backtest forecasts on historical data to measure their accuracy."""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from notecast.operators.forecast_steps import with_run_date, compute_forecast_accuracy
from notecast.operators.forecasting import forecast, forecast_next_release
from notecast.operators.formulas import derive_columns, to_aliased_columns
from notecast.operators.models import (
    DEFAULT_MODEL_OPTIONS,
    FORECAST_HORIZON,
    ModelOptions,
    fit_models,
)
from notecast.operators.series import DATE_WINDOW, buckets


def _preceding_window_sql(num_rows: int | str) -> str:
    frame = f"ROWS BETWEEN {num_rows} PRECEDING AND 1 PRECEDING"
    return f"OVER (PARTITION BY product ORDER BY date {frame})"


BASELINES = {
    "last": f"lag(value) {DATE_WINDOW}",
    "mean": f"avg(value) {_preceding_window_sql('UNBOUNDED')}",
    "median7": f"percentile(value, 0.5) {_preceding_window_sql(7)}",
}


def backtest_models(
    grid: DataFrame,
    steps: int = FORECAST_HORIZON,
    min_length: int = 30,
    options: ModelOptions = DEFAULT_MODEL_OPTIONS,
) -> DataFrame:
    """Hold out the last ``steps`` values of each series and forecast them from the earlier ones.

    Series shorter than ``min_length`` are skipped. ``naive``, the last training value, is the
    baseline forecast. It is passed through the fit along with the held-out values in ``truth``,
    an array on the last training row that is not used for training.
    """
    full_window = buckets(None, None)
    split_df = derive_columns(
        grid,
        {"length": f"count(*) {full_window}"},
        {"ahead": f"bucket - (length - {steps} - 1)"},
        {
            "truth": f"if(ahead = 0, collect_list(if(ahead >= 0, value, NULL)) {full_window}, NULL)"
        },
    )
    train_df = split_df.filter(f"length >= {min_length} AND ahead <= 0")
    models = fit_models(train_df, options, truth="any_value(truth, true)")
    return forecast(models, steps).selectExpr(
        "product",
        "h",
        "truth[h] AS actual",
        "truth[0] AS naive",
        "gap AS predicted",
        "gap_lower",
        "gap_upper",
    )


def backtest_next_release(
    notes: DataFrame,
    run_date: datetime.date,
    options: ModelOptions = DEFAULT_MODEL_OPTIONS,
) -> DataFrame:
    """Evaluate a forecast made as of ``run_date``, trained only on notes dated on or before it."""
    targets = forecast_next_release(
        notes.filter(col("date") <= run_date), run_date, options
    )
    return compute_forecast_accuracy(with_run_date(targets, run_date), notes)


def backtest_baselines(points: DataFrame, warm_up: int = 3) -> DataFrame:
    """Compute per-product error metrics for baselines that predict each gap from earlier gaps."""
    error_entries = ", ".join(
        f"'{method}', {prediction} - value" for method, prediction in BASELINES.items()
    )
    return (
        derive_columns(
            points,
            {
                "errors": f"map({error_entries})",
                "gap_no": f"row_number() {DATE_WINDOW}",
            },
        )
        .filter(f"gap_no > {warm_up}")
        # Use explode rather than unpivot to preserve the partitioning by product.
        .selectExpr("product", "explode_outer(errors) AS (method, error)")
        .groupBy("product", "method")
        .agg(
            *to_aliased_columns(
                trials="count(*)",
                mae="avg(abs(error))",
                rmse="sqrt(avg(error * error))",
                bias="avg(error)",
            )
        )
    )
