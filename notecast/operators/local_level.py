"""A local-level model (random walk plus observation noise) for series with missing values.

Interpolated values would be treated as observations, overstating smoothness and certainty. A Kalman
filter needs no interpolation: its variance simply grows over missing buckets. The filter is a fold
over one array per product, so it needs no Python UDFs and only the shuffle by product.

Variances are relative to the noise variance ``sigma2``. The level variance grows by ``ratio`` per
bucket.
"""

from pyspark.sql import DataFrame

from notecast.functions.frequencies import add_steps
from notecast.functions.statistics import CONSTANT_VARIANCE_THRESHOLD, interval_quantile
from notecast.functions.vectors import collect_in_order, let, drop_first
from notecast.operators.forecasting import CONFIDENCE_LEVEL
from notecast.operators.formulas import derive_columns, to_aliased_columns
from notecast.operators.models import FORECAST_HORIZON

# Log-spaced search grid of variance ratios: ten per power of ten, from 0.0001 to 10,000.
VARIANCE_RATIOS_SQL = "transform(sequence(-40, 40), _tenths -> pow(10, _tenths / 10))"
# Log-likelihoods within this tolerance are tied. Ties favour the smaller ratio (a steadier level).
LIKELIHOOD_TIE_TOLERANCE = 1e-6


def _start(observations: str) -> str:
    """Build SQL for the initial filter state, taken from the first of the ``observations``."""
    initial_fields = (
        f"{observations}[0].bucket AS bucket, {observations}[0].value AS level"
    )
    return f"struct({initial_fields}, 1D AS variance, 0D AS squares, 0D AS logs)"


def _kalman_update_sql(state: str, observation: str, ratio: str) -> str:
    """Build SQL that updates the state with one observation, forward or backward in time."""
    innovation_variance = (
        f"({state}.variance + abs({observation}.bucket - {state}.bucket) * {ratio} + 1)"
    )
    innovation = f"({observation}.value - {state}.level)"
    return f"""struct(
        {observation}.bucket AS bucket,
        {state}.level + (1 - 1 / {innovation_variance}) * {innovation} AS level,
        1 - 1 / {innovation_variance} AS variance,
        {state}.squares + {innovation} * {innovation} / {innovation_variance} AS squares,
        {state}.logs + ln({innovation_variance}) AS logs
    )"""


def _fit_sql(ratio: str) -> str:
    """Build SQL for the final state, maximum-likelihood ``sigma2`` and ``loglik`` at ``ratio``."""
    sigma2 = "try_divide(_state.squares, observed - 1)"
    return f"""aggregate(
        {drop_first("seen", 1)},
        {_start("seen")},
        (_state, _point) -> {_kalman_update_sql("_state", "_point", ratio)},
        _state -> struct(
            {ratio} AS ratio,
            _state.level AS level,
            _state.variance AS variance,
            {sigma2} AS sigma2,
            -((observed - 1) * (ln(2 * pi() * {sigma2}) + 1) + _state.logs) / 2 AS loglik
        )
    )"""


def _loglik_sql(differences: str, ratio: str) -> str:
    """Build SQL for only the ``loglik`` of ``_fit_sql``, using a third of the operations.

    The filter is rewritten in terms of the ``differences`` between observations: each innovation
    and its variance follow from the previous ones, without the level. The sums lag by one step.
    """
    sum_squares = "_last.squares + _last.surprise * _last.surprise / _last.spread"
    sum_logs = "_last.logs + ln(_last.spread)"
    return f"""aggregate(
        {drop_first(differences, 1)},
        struct(
            2D + {differences}[0].span * {ratio} AS spread,
            {differences}[0].rise AS surprise,
            0D AS squares,
            0D AS logs
        ),
        (_last, _move) -> struct(
            2D + _move.span * {ratio} - 1D / _last.spread AS spread,
            _move.rise + _last.surprise / _last.spread AS surprise,
            {sum_squares} AS squares,
            {sum_logs} AS logs
        ),
        _last -> -((observed - 1) * (ln(2 * pi() * ({sum_squares}) / (observed - 1)) + 1) + {sum_logs}) / 2
    )"""


def _filtered_states_sql(observations: str) -> str:
    """Build SQL for the filter state after each of the ``observations``, in reverse order."""
    update_sql = (
        f"concat(array({_kalman_update_sql('_states[0]', '_point', 'ratio')}), _states)"
    )
    states_sql = f"aggregate({drop_first('_seen', 1)}, array({_start('_seen')}), (_states, _point) -> {update_sql})"
    return let(_seen=observations, then=states_sql)


def fit_local_levels(buckets: DataFrame) -> DataFrame:
    """Fit a maximum-likelihood model to each series from ``aggregate_buckets``.

    ``seen`` holds the observations; ``level`` and ``variance`` are the estimates at the last one.
    A constant series has a null ``loglik``, a ``ratio`` of 1 and a ``sigma2`` of 0.
    """
    series = buckets.groupBy("product", "frequency", "origin").agg(
        *to_aliased_columns(
            n="max(bucket) + 1",
            observed="int(count(*))",
            is_flat=f"var_pop(value) < {CONSTANT_VARIANCE_THRESHOLD}",
            seen=collect_in_order("struct(bucket, value)", "bucket"),
        )
    )
    difference = """struct(
        double(_point.bucket - seen[_at].bucket) AS span, _point.value - seen[_at].value AS rise
    )"""
    best_ratio = let(
        _moves=f"transform({drop_first('seen', 1)}, (_point, _at) -> {difference})",
        _ratios=VARIANCE_RATIOS_SQL,
        _logliks=f"transform(_ratios, _tried -> {_loglik_sql('_moves', '_tried')})",
        _bar=f"array_max(_logliks) - {LIKELIHOOD_TIE_TOLERANCE}",
        then="slice(filter(_ratios, (_tried, _at) -> _logliks[_at] >= _bar), 1, 1)",
    )
    best_fit = f"transform(if(is_flat, array(1D), {best_ratio}), _ratio -> {_fit_sql('_ratio')})"
    fitted = derive_columns(
        series.selectExpr("*", f"inline({best_fit})"),
        {"sigma2": "if(is_flat, 0D, sigma2)", "loglik": "if(is_flat, NULL, loglik)"},
    )
    return fitted.drop("is_flat")


def forecast_local_levels(
    models: DataFrame,
    horizon: int = FORECAST_HORIZON,
    confidence_level: float = CONFIDENCE_LEVEL,
) -> DataFrame:
    """Return one row per model and step ``h``, with the predicted ``gap`` and unclamped bounds."""
    if horizon < 1:
        raise ValueError("horizon must be positive")
    quantile = interval_quantile(confidence_level)
    return derive_columns(
        models.drop("seen"),
        {"h": f"explode(sequence(1, {horizon}))"},
        {"_reach": f"{quantile} * sqrt(sigma2 * (variance + h * ratio + 1))"},
        {
            "step_date": add_steps("origin", "n - 1 + h"),
            "gap": "level",
            "gap_lower": "level - _reach",
            "gap_upper": "level + _reach",
        },
    )


def smooth_local_levels(models: DataFrame) -> DataFrame:
    """Estimate each bucket's smoothed ``level`` and ``standard_error`` from the whole series.

    ``value`` is null for buckets with no observation. The estimates from a forward and a backward
    filter are combined by inverse-variance weighting.
    """
    backward_states = drop_first("_backwards", 1)
    zipped_states = let(
        _backwards=_filtered_states_sql("reverse(seen)"),
        then=f"arrays_zip(seen, reverse({_filtered_states_sql('seen')}), {backward_states})",
    )
    smoothed = derive_columns(
        models.selectExpr("*", f"inline({zipped_states}) AS (point, past, future)"),
        {
            "bucket": "explode(sequence(past.bucket, nvl(future.bucket - 1, past.bucket)))"
        },
        {
            "_past": "1 / (past.variance + (bucket - past.bucket) * ratio)",
            "_future": "nvl(1 / (future.variance + (future.bucket - bucket) * ratio), 0D)",
        },
        {
            "step_date": add_steps("origin", "bucket"),
            "value": "if(bucket = point.bucket, point.value, NULL)",
            "level": "(_past * past.level + _future * nvl(future.level, 0D)) / (_past + _future)",
            "standard_error": "sqrt(sigma2 / (_past + _future))",
        },
    )
    return smoothed.select(
        "product", "bucket", "step_date", "value", "level", "standard_error"
    )
