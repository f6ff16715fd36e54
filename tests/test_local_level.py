"""Test the Kalman filter and smoother against an equivalent dense multivariate Gaussian model."""

import numpy as np
import pytest

from notecast.operators.local_level import (
    VARIANCE_RATIOS_SQL,
    _loglik_sql,
    fit_local_levels,
    forecast_local_levels,
    smooth_local_levels,
)
from notecast.queries import series
from tests.support.compare import assert_same_rows
from tests.support.series import daily_buckets, drop_random_buckets


def wandering(seed: int, length: int, ratio: float) -> np.ndarray:
    rng = np.random.default_rng(seed)
    return (
        50 + np.cumsum(rng.normal(0, 2 * ratio**0.5, length)) + rng.normal(0, 2, length)
    )


SERIES = {
    "wandering": drop_random_buckets(wandering(1, 120, 0.3), 0.5, 1),
    "steady": drop_random_buckets(wandering(2, 60, 0), 0.2, 2),
    "whole": drop_random_buckets(wandering(3, 30, 50), 0, 3),
    "long hole": {0: 3.0, 1: 5.0, 2: 4.0, 400: 9.0, 401: 8.0},
    "two": {0: 1.0, 4: 2.0},
}


def dense_likelihood(values: dict[int, float], ratio: float) -> tuple[float, float]:
    """Return ``loglik`` and ``sigma2`` for the differences from the first observation."""
    times = np.array(list(values))[1:]
    observations = np.array(list(values.values()))
    covariance = ratio * np.minimum.outer(times, times) + 1 + np.eye(len(times))
    diffs = observations[1:] - observations[0]
    sigma2 = diffs @ np.linalg.solve(covariance, diffs) / len(times)
    deviance = (
        len(times) * (np.log(2 * np.pi * sigma2) + 1) + np.linalg.slogdet(covariance)[1]
    )
    return -deviance / 2, sigma2


def dense_levels(values: dict[int, float], ratio: float, length: int):
    """Return the posterior mean and variance of the level in each of ``length`` buckets."""
    diff_matrix = np.diff(np.eye(length), axis=0)
    is_observed = np.isin(np.arange(length), list(values))
    precision = diff_matrix.T @ diff_matrix / ratio + np.diag(is_observed)
    # With OpenBLAS 0.3.30, ``inv`` of a large matrix deadlocks after the fork that starts Spark.
    covariance = np.linalg.pinv(precision, rcond=0, hermitian=True)
    return covariance @ [values.get(bucket, 0) for bucket in range(length)], np.diag(
        covariance
    )


@pytest.fixture(scope="module")
def models(spark):
    return fit_local_levels(daily_buckets(spark, **SERIES)).cache()


def test_fit_maximizes_dense_model_likelihood(models):
    for model in models.collect():
        values = SERIES[model.product]
        assert (model.loglik, model.sigma2) == pytest.approx(
            dense_likelihood(values, model.ratio)
        )
        max_loglik = max(
            dense_likelihood(values, ratio)[0] for ratio in np.logspace(-4, 4, 81)
        )
        assert model.loglik >= max_loglik - 1e-5 and model.observed == len(values)


def test_sql_log_likelihood_matches_dense_model_at_every_ratio(spark):
    rows = [
        (name, np.diff([*values.items()], axis=0).tolist())
        for name, values in SERIES.items()
    ]
    schema = "product string, moves array<struct<span: double, rise: double>>"
    diffs_df = spark.createDataFrame(rows, schema).selectExpr(
        "*", "size(moves) + 1 AS observed"
    )
    logliks_expr = (
        f"transform({VARIANCE_RATIOS_SQL}, _tried -> {_loglik_sql('moves', '_tried')})"
    )
    for name, actual in diffs_df.selectExpr("product", logliks_expr).collect():
        expected = [
            dense_likelihood(SERIES[name], ratio)[0] for ratio in np.logspace(-4, 4, 81)
        ]
        assert actual == pytest.approx(expected)


def test_forecasts_and_smoothed_levels_match_dense_model(models):
    expected_forecasts, expected_levels = [], []
    for model in models.collect():
        values = SERIES[model.product]
        length = max(SERIES[model.product]) + 1
        for bucket, (mean, variance) in enumerate(
            zip(*dense_levels(values, model.ratio, length + 3))
        ):
            if bucket < length:
                std_error = (model.sigma2 * variance) ** 0.5
                expected_levels.append(
                    (model.product, bucket, values.get(bucket), mean, std_error)
                )
            else:
                margin = 1.959963984540 * (model.sigma2 * (variance + 1)) ** 0.5
                expected_forecasts.append(
                    (
                        model.product,
                        bucket - length + 1,
                        mean,
                        mean - margin,
                        mean + margin,
                    )
                )
    forecast_df = forecast_local_levels(models, 3, 0.95)
    assert_same_rows(
        forecast_df.select("product", "h", "gap", "gap_lower", "gap_upper"),
        expected_forecasts,
    )
    assert_same_rows(smooth_local_levels(models).drop("step_date"), expected_levels)


def test_prediction_intervals_cover_80_percent_of_holdout_values(spark):
    full_series = {f"p{seed}": wandering(seed, 210, 0.5) for seed in range(200)}
    train_series = {
        name: drop_random_buckets(values[:200], 0.6, int(name[1:]))
        for name, values in full_series.items()
    }
    forecasts = forecast_local_levels(
        fit_local_levels(daily_buckets(spark, **train_series))
    ).collect()
    covered = [
        row.gap_lower <= full_series[row.product][199 + row.h] <= row.gap_upper
        for row in forecasts
    ]
    assert 0.75 < np.mean(covered) < 0.85
    assert 0.35 < np.median([row.ratio for row in forecasts]) < 0.7


def test_constant_series_has_zero_forecast_variance(spark):
    models_df = fit_local_levels(
        daily_buckets(spark, flat={0: 7, 1: 7, 9: 7}, single={0: 7})
    )
    forecast_df = forecast_local_levels(models_df, 1).select(
        "ratio", "sigma2", "loglik", "gap_upper"
    )
    assert_same_rows(forecast_df, [(1.0, 0.0, None, 7.0)] * 2)


def test_smoothing_covers_the_regular_grid(spark, folder):
    smoothed_df = series.smooth_sparse_series(spark, folder)
    grid_df = series.regularize_series(spark, folder).selectExpr(
        "product", "bucket", "step_date", "if(interpolated, NULL, value)"
    )
    valid_df = smoothed_df.filter("level > 0.999 AND standard_error BETWEEN 0 AND 1e6")
    assert_same_rows(valid_df.drop("level", "standard_error"), grid_df)
