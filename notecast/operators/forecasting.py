"""Forecast from fitted models. Recurrences are array expressions: no Python UDFs or shuffles."""

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from notecast.functions.dates import add_fractional_days, cutoff_date, day_start
from notecast.functions.frequencies import add_steps
from notecast.functions.statistics import interval_quantile
from notecast.functions.vectors import (
    EMPTY_DOUBLE_ARRAY,
    dot,
    let,
    linear_recurrence,
    drop_first,
)
from notecast.operators.formulas import derive_columns
from notecast.operators.models import (
    DEFAULT_MODEL_OPTIONS,
    FORECAST_HORIZON,
    TRAINING_HORIZON,
    ModelOptions,
    fit_models,
)
from notecast.operators.series import build_gap_series

CONFIDENCE_LEVEL = 0.8
# Maps each target timestamp column to the column holding its predicted offset in days.
TARGET_GAP_COLUMNS = {
    "target": "gap",
    "target_lower": "gap_lower",
    "target_upper": "gap_upper",
}


def _with_unit_root(coefficients: str) -> str:
    """Convert the AR coefficients of a differenced series to those of the undifferenced series."""
    return f"zip_with({coefficients}, array_prepend({coefficients}, -1D), (_a, _b) -> nvl(_a, 0D) - _b)"


def _forecast_steps_sql(horizon: int) -> str:
    """Build SQL for a model's forecast steps: ``h``, non-seasonal ``level``, ``standard_error``."""
    integrated_ar = _with_unit_root("ar")
    step_indices = f"sequence(0, {horizon - 1})"
    variance_factor = dot("slice(_responses, 1, _k + 1)", "_responses")
    return let(
        _weights=f"CASE d WHEN 0 THEN ar WHEN 1 THEN {integrated_ar} ELSE {_with_unit_root(integrated_ar)} END",
        _errors="reverse(tail_residuals)",
        _known=f"transform({step_indices}, _k -> constant + {dot(drop_first('ma', '_k'), '_errors')})",
        _shock=f"transform({step_indices}, _k -> if(_k = 0, 1D, nvl(get(ma, _k - 1), 0D)))",
        _levels=linear_recurrence("_weights", "tail_values", "_known"),
        _responses=linear_recurrence("_weights", EMPTY_DOUBLE_ARRAY, "_shock"),
        then=f"""transform(_levels, (_level, _k) -> struct(
            _k + 1 AS h, _level AS level, sqrt(sigma2 * {variance_factor}) AS standard_error
        ))""",
    )


def forecast(
    models: DataFrame,
    horizon: int = FORECAST_HORIZON,
    confidence_level: float = CONFIDENCE_LEVEL,
) -> DataFrame:
    """Return one row per fitted model and step ``h``, with the predicted ``gap`` and its interval.

    Models must be complete; pass imported ones through ``filter_usable_models``. A model trained
    for a shorter horizon fails the job. Bounds are not clamped.
    """
    if horizon < 1:
        raise ValueError("horizon must be positive")
    quantile = interval_quantile(confidence_level)
    error_message = (
        f"'{horizon} steps exceed the horizon of ' || horizon || ' set for ' || product"
    )
    return derive_columns(
        models.filter("status = 'ok'").selectExpr(
            "*",
            f"inline(if(horizon < {horizon}, raise_error({error_message}), {_forecast_steps_sql(horizon)}))",
        ),
        {
            "step_date": add_steps("origin", "n - 1 + h"),
            "season": "if(size(seasonal) = 0, 0D, seasonal[pmod(n - 1 + h, size(seasonal))])",
        },
        {
            "gap": "level + season",
            "gap_lower": f"level + season - {quantile} * standard_error",
            "gap_upper": f"level + season + {quantile} * standard_error",
        },
    )


def select_current_steps(
    steps: DataFrame,
    today: Column | datetime.date | None = None,
    horizon: int = FORECAST_HORIZON,
) -> DataFrame:
    """Select each product's current step, with its date as ``match_date`` and its targets.

    The current step is the latest of the ``horizon`` steps before the cutoff, regardless of age.
    Products with no step before the cutoff are omitted. A target adds a gap to that step's
    timestamp, not to the time of the last release.
    """
    is_last = f"h = {horizon} OR {add_steps('origin', 'n + h')} >= cutoff"
    start = day_start(col("match_date"))
    targets = {
        name: add_fractional_days(start, col(gap))
        for name, gap in TARGET_GAP_COLUMNS.items()
    }
    return (
        steps.withColumn("cutoff", cutoff_date(today))
        .filter(f"step_date < cutoff AND ({is_last})")
        .selectExpr(
            "product", "h", "step_date AS match_date", *TARGET_GAP_COLUMNS.values()
        )
        .withColumns(targets)
    )


def next_releases(
    models: DataFrame,
    today: Column | datetime.date | None = None,
    horizon: int = FORECAST_HORIZON,
    confidence_level: float = CONFIDENCE_LEVEL,
) -> DataFrame:
    """Forecast from each model and apply ``select_current_steps`` to the result."""
    return select_current_steps(
        forecast(models, horizon, confidence_level), today, horizon
    )


def forecast_next_release(
    notes: DataFrame,
    today: Column | datetime.date | None = None,
    options: ModelOptions = DEFAULT_MODEL_OPTIONS,
    num_partitions: int | None = None,
) -> DataFrame:
    """Forecast each product's next release from its notes in a single query plan."""
    return next_releases(
        fit_models(build_gap_series(notes, num_partitions), options), today
    )


def fit_explainable_models(
    grid: DataFrame, horizon: int = TRAINING_HORIZON
) -> DataFrame:
    """Fit automatically selected models, keeping each series' decomposition in ``history``."""
    history_sql = """collect_list(struct(
        step_date,
        value,
        nvl(trend, adjusted) AS trend,
        seasonal,
        spike AS spikes_and_dips,
        cleaned - levelled AS step_changes,
        adjusted - nvl(trend, adjusted) AS residual
    ))"""
    return fit_models(grid, ModelOptions(horizon), history=history_sql)


def explain_forecast(
    models: DataFrame,
    horizon: int = FORECAST_HORIZON,
    confidence_level: float = CONFIDENCE_LEVEL,
) -> DataFrame:
    """Return ``history`` rows, decomposed into five additive components, and ``forecast`` rows.

    ``models`` come from ``fit_explainable_models``. They are read twice, so persist them first.
    """
    timestamp_sql = "CAST(step_date AS TIMESTAMP_NTZ) AS time_series_timestamp"
    history = models.selectExpr("product", "inline(history)").selectExpr(
        "product",
        timestamp_sql,
        "'history' AS time_series_type",
        "value AS time_series_data",
        "trend",
        "seasonal",
        "spikes_and_dips",
        "step_changes",
        "residual",
    )
    forecasts = forecast(models, horizon, confidence_level).selectExpr(
        "product",
        timestamp_sql,
        "'forecast' AS time_series_type",
        "gap AS time_series_data",
        "level AS trend",
        "season AS seasonal",
        "standard_error",
        "gap_lower AS prediction_interval_lower_bound",
        "gap_upper AS prediction_interval_upper_bound",
    )
    return history.unionByName(forecasts, allowMissingColumns=True)
