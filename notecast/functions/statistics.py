"""SQL expressions for statistics of a time series stored as an array in chronological order."""

from statistics import NormalDist

from notecast.functions.vectors import (
    EMPTY_DOUBLE_ARRAY,
    subtract_mean,
    dot,
    let,
    drop_first,
    total,
)

# A series whose variance is below this counts as constant.
CONSTANT_VARIANCE_THRESHOLD = 1e-9
# The 5% critical value of the KPSS test for level stationarity (Kwiatkowski et al., 1992).
KPSS_CRITICAL_VALUE = 0.463


def interval_quantile(confidence_level: float) -> float:
    """Return the z-score for a two-sided interval at ``confidence_level``."""
    if not 0 < confidence_level < 1:
        raise ValueError("confidence_level must be between 0 and 1")
    return round(NormalDist().inv_cdf((1 + confidence_level) / 2), 10)


def _autocovariances(deviations: str, max_lag: str) -> str:
    """Compute autocovariances at lags 0 to ``max_lag``, which must be below the series length."""
    return f"""transform(sequence(0, {max_lag}), _lag -> aggregate(
        sequence(_lag, size({deviations}) - 1),
        0D,
        (_sum, _t) -> _sum + {deviations}[_t] * {deviations}[_t - _lag]
    ) / size({deviations}))"""


def kpss(values: str) -> str:
    """Compute the KPSS statistic with Bartlett weights; 0 if constant or under three values."""
    sum_squared_partial_sums = """aggregate(
        _deviations,
        struct(0D AS running, 0D AS squares),
        (_s, _e) -> struct(_s.running + _e, _s.squares + (_s.running + _e) * (_s.running + _e))
    ).squares"""
    weighted_sum = total(
        "transform(_covariances, (_c, _lag) -> (1 - _lag / size(_covariances)) * _c)"
    )
    statistic = let(
        _deviations=subtract_mean("_values"),
        _covariances=_autocovariances(
            "_deviations", "int(3 * sqrt(size(_values)) / 13)"
        ),
        _long_run_variance=f"2 * {weighted_sum} - _covariances[0]",
        then=f"""if(
            _covariances[0] < {CONSTANT_VARIANCE_THRESHOLD},
            0D,
            {sum_squared_partial_sums} / (pow(size(_values), 2) * _long_run_variance)
        )""",
    )
    return let(_values=values, then=f"if(size(_values) < 3, 0D, {statistic})")


def differences_needed(kpss_level: str, kpss_differenced: str) -> str:
    """Return the differencing order, capped at 2, needed to pass the KPSS stationarity test."""
    return f"""CASE WHEN {kpss_level} <= {KPSS_CRITICAL_VALUE} THEN 0
                    WHEN {kpss_differenced} <= {KPSS_CRITICAL_VALUE} THEN 1
                    ELSE 2 END"""


def autocorrelations(values: str, max_lag: int) -> str:
    """Compute the ACF from lag 1 to ``max_lag`` or the last available lag; null if constant."""
    normalized = (
        f"transform({drop_first('_covariances', 1)}, _c -> _c / _covariances[0])"
    )
    return let(
        _values=values,
        _deviations=subtract_mean("_values"),
        _covariances=_autocovariances(
            "_deviations", f"least({max_lag}, size(_values) - 1)"
        ),
        then=f"CASE WHEN _covariances[0] >= {CONSTANT_VARIANCE_THRESHOLD} THEN {normalized} END",
    )


def partial_autocorrelations(acf: str) -> str:
    """Compute partial autocorrelations from the ACF using the Durbin-Levinson recursion."""
    predicted_acf = dot("reverse(_s.weights)", "_acf")
    explained_variance = dot("_s.weights", "_acf")
    updated_weights = (
        "zip_with(_s.weights, reverse(_s.weights), (_a, _b) -> _a - _partial * _b)"
    )
    next_state = let(
        _partial=f"(_correlation - {predicted_acf}) / (1 - {explained_variance})",
        then=f"struct(array_append({updated_weights}, _partial), array_append(_s.partials, _partial))",
    )
    initial_state = (
        f"struct({EMPTY_DOUBLE_ARRAY} AS weights, {EMPTY_DOUBLE_ARRAY} AS partials)"
    )
    return let(
        _acf=acf,
        then=f"aggregate(_acf, {initial_state}, (_s, _correlation) -> {next_state}).partials",
    )
