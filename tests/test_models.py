"""Tests for fitted models against synthetic series, brute-force results and holdout data."""

import math
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col
from notecast.operators import backtests, pooled_model
from notecast.operators.cadence import compute_release_cadence
from notecast.operators.decomposition import (
    adjust_level_shifts,
    clean_spikes,
    decompose,
    with_trend,
)
from notecast.operators.forecasting import forecast
from notecast.operators.models import ModelOptions, fit_models
from notecast.operators.series import build_gap_series, regularize_series
from notecast.queries import models, series
from notecast.sources.tables import scan_notes
from tests.support import by_hand
from tests.support.compare import assert_same_rows, collect_tuples
from tests.support.series import (
    find_model_error,
    max_root_modulus,
    series_of,
    forecast_step_date,
)

START = date(2021, 1, 1)
SERIES_GENERATORS = {
    "constant": lambda t: 7.0,
    "line": lambda t: 2 + 0.5 * t,
    "spike": lambda t: 50.0 if t == 15 else 5.0,
    "step": lambda t: 5.0 if t < 20 else 15.0,
    "season": lambda t: 10 + 3 * math.sin(2 * math.pi * t / 7),
}
SERIES_LENGTH = 66


def daily_grid(spark, values_by_product: dict):
    rows = [
        (product, START + timedelta(t), float(value))
        for product, points in values_by_product.items()
        for t, value in enumerate(points)
        if value is not None
    ]
    return regularize_series(
        spark.createDataFrame(rows, "product string, date date, value double")
    )


@pytest.fixture(scope="module")
def known_grid(spark):
    return daily_grid(
        spark,
        {
            name: map(func, range(SERIES_LENGTH))
            for name, func in SERIES_GENERATORS.items()
        },
    )


def test_regularize_interpolates_missing_values_and_drops_short_series(spark):
    grid = daily_grid(spark, {"hole": [1, 2, 3, None, None, 9], "short": [1, 2]})
    assert collect_tuples(grid.orderBy("bucket").select("value", "interpolated")) == [
        (value, value in (5, 7)) for value in (1, 2, 3, 5, 7, 9)
    ]


def test_regularize_with_explicit_frequency(spark):
    daily_df = daily_grid(spark, {"a": range(14)}).withColumnRenamed(
        "step_date", "date"
    )
    weekly_df = regularize_series(daily_df.select("product", "date", "value"), "week")
    assert_same_rows(weekly_df.select("bucket", "value"), [(0, 3.0), (1, 10.0)])
    with pytest.raises(ValueError, match="frequency"):
        regularize_series(daily_df, "hour")


def test_detects_spikes_and_level_shifts_without_false_positives(known_grid):
    spikes_df = (
        clean_spikes(known_grid)
        .where("spike != 0")
        .select("product", "bucket", "spike")
    )
    shifts_df = (
        adjust_level_shifts(known_grid)
        .where("step_change != 0")
        .select("product", "bucket", "step_change")
    )
    assert collect_tuples(spikes_df) == [("spike", 15, 45.0)]
    assert collect_tuples(shifts_df) == [("step", 20, 10.0)]


def test_decompose_skips_level_shift_adjustment_for_sawtooth(spark):
    grid = daily_grid(spark, {"bursts": [40 - t % 40 for t in range(200)]})
    assert adjust_level_shifts(grid).where("step_change != 0").count() == 4
    assert decompose(grid).where("levelled != cleaned").isEmpty()


def test_old_outlier_date_does_not_reduce_recent_trend_precision(spark):
    grid = daily_grid(spark, {"stray": [200_000, *[None] * 199_999, *[1 / 3] * 50]})
    recent = with_trend(grid).where("bucket BETWEEN 200010 AND 200040").collect()
    assert [row.trend for row in recent] == pytest.approx([1 / 3] * 31, abs=1e-12)


def test_forecast_is_exact_for_deterministic_series(known_grid):
    forecast_df = forecast(fit_models(known_grid)).select(
        "product", "h", "gap", "gap_lower", "gap_upper"
    )
    for product, h, *predicted in forecast_df.collect():
        assert predicted == pytest.approx(
            [SERIES_GENERATORS[product](SERIES_LENGTH - 1 + h)] * 3, abs=1e-6
        ), product


def test_forecast_rejects_steps_beyond_horizon(known_grid):
    models_df = fit_models(known_grid, ModelOptions(clean=False))
    assert forecast(models_df, 20).count() == 20 * len(SERIES_GENERATORS)
    with pytest.raises(
        SparkRuntimeException, match="21 steps exceed the horizon of 20"
    ):
        forecast(models_df, 21).count()


def test_random_walk_prediction_intervals_have_nominal_coverage(spark):
    walks = np.random.default_rng(2).normal(size=(1000, 70)).cumsum(axis=1)
    options = ModelOptions(order=(0, 1, 0), constant=False, clean=False)
    grid = daily_grid(spark, {str(i): walk for i, walk in enumerate(walks)})
    result = backtests.backtest_models(grid, options=options).toPandas()
    assert np.allclose(result.predicted, result.naive)
    assert (
        0.75 < result.actual.between(result.gap_lower, result.gap_upper).mean() < 0.85
    )


def test_holdout_values_do_not_leak_into_training(spark):
    train_values = np.random.default_rng(3).normal(10, 2, size=60).tolist()
    result = backtests.backtest_models(
        daily_grid(
            spark, {"a": train_values + [0] * 10, "b": train_values + [999] * 10}
        )
    )
    a, b = (
        result.where(col("product") == name).drop("product", "actual") for name in "ab"
    )
    assert_same_rows(a, b)


def test_fit_models(spark, folder):
    grids = series_of(folder)
    fitted = models.fit_models(spark, folder).collect()
    products = {row["product"] for row in by_hand.table(folder, "release_notes")}
    assert sorted(row.product for row in fitted) == sorted(products)
    variance_reduced = []
    for row in fitted:
        if row.product not in grids:
            assert [value for value in row if value is not None] == [
                row.product,
                "too_short",
                20,
            ]
            continue
        frequency, dates, values = grids[row.product]
        assert row[1:6] == ("ok", frequency, dates[0], 20, len(values))
        assert (len(row.ar), len(row.ma)) == (row.p, row.q) and row.p + row.q <= 5
        assert (
            max_root_modulus(row.ar) < 1
            and max_root_modulus([-coef for coef in row.ma]) < 1
        )
        assert row.d in (0, 1) or (row.d, row.constant) == (2, 0)
        assert 0 <= row.sigma2 < (math.inf if values.var() > 1e-12 else 1e-9)
        centered = values - values.mean()
        if (
            len(values) >= 30
            and values.var() > 1e-9
            and centered[1:] @ centered[:-1] > 0.7 * (centered @ centered)
        ):
            variance_reduced.append(row.sigma2 < 0.7 * values.var())
    assert sum(variance_reduced) >= 0.8 * len(variance_reduced)


def test_fit_is_independent_of_other_products_duplicates_and_partitioning(
    spark, sample_folder
):
    notes_df = scan_notes(spark, sample_folder)
    in_subset = col("product") < "k"
    expected_df = fit_models(build_gap_series(notes_df)).where(in_subset)
    actual_df = fit_models(
        build_gap_series(notes_df.union(notes_df).where(in_subset).repartition(5))
    )
    assert sorted(actual_df.collect()) == sorted(expected_df.collect())


def test_order_search_reports_how_each_model_was_chosen(spark, folder):
    candidates = models.arima_order_search(spark, folder).toPandas()
    columns = ["product", "p", "d", "q", "sigma2"]
    chosen = candidates[candidates.verdict == "chosen"][columns].itertuples(index=False)
    assert_same_rows(
        chosen, models.fit_models(spark, folder).where("status = 'ok'").select(columns)
    )
    assert (candidates[candidates.verdict == "outscored"].aicc_above_best >= 0).all()
    assert (
        candidates[~candidates.verdict.isin(["chosen", "outscored"])].aicc.isna().all()
    )
    assert not candidates.duplicated(["product", "p", "q", "has_constant"]).any()


def test_retrain_changed_products(spark, folder):
    result = models.retrain_changed_products(spark, folder)
    stored = {row["product"]: row for row in by_hand.table(folder, "gap_models")}
    fitted = {
        row.product: row.asDict() for row in models.fit_models(spark, folder).collect()
    }
    expected = {product: row | {"action": "kept"} for product, row in stored.items()}
    for product, (_, dates, _) in series_of(folder).items():
        old = stored.get(product, {"status": None})
        trained_through = (
            old["status"] == "ok" and old["n"] and forecast_step_date(old, old["n"] - 1)
        )
        if not trained_through or trained_through < dates[-1]:
            action = "refitted" if old["status"] else "inserted"
            expected[product] = fitted[product] | {"action": action}
    assert_same_rows(
        result, [[row[name] for name in result.columns] for row in expected.values()]
    )


def test_validate_stored_models(spark, folder):
    expected = []
    for row in by_hand.table(folder, "gap_models"):
        if find_model_error(row):
            expected.append((row["product"], find_model_error(row), None, None))
            continue
        root_moduli = max_root_modulus(row["ar"]), max_root_modulus(
            [-coef for coef in row["ma"]]
        )
        checks = {
            "short_horizon": row["horizon"] < 10,
            "not_stationary": root_moduli[0] >= 0.999999,
            "not_invertible": root_moduli[1] >= 0.999999,
            "ok": True,
        }
        expected.append((row["product"], max(checks, key=checks.get), *root_moduli))
    assert_same_rows(models.validate_stored_models(spark, folder), expected)


def test_gap_autocorrelation(spark, folder):
    expected = []
    for product, (_, _, values) in series_of(folder).items():
        if values.var() >= 1e-9:
            centered = values - values.mean()
            acf = np.correlate(centered, centered, "full")[len(centered) - 1 :][:11] / (
                centered @ centered
            )
            for lag in range(1, len(acf)):
                toeplitz = acf[np.abs(np.subtract.outer(range(lag), range(lag)))]
                pacf = np.linalg.solve(toeplitz, acf[1 : lag + 1])[-1]
                expected.append((product, lag, acf[lag], pacf))
    assert_same_rows(series.gap_autocorrelation(spark, folder), expected)


def test_fit_moving_average(spark, folder):
    def compute_residuals(theta: float, values: np.ndarray) -> np.ndarray:
        return np.convolve(np.diff(values), (-theta) ** np.arange(len(values)))[
            : len(values) - 1
        ]

    grids = {
        product: grid[2]
        for product, grid in series_of(folder).items()
        if len(grid[2]) >= 5
    }
    fitted = models.fit_moving_average(spark, folder).collect()
    assert sorted(row.product for row in fitted) == sorted(grids)
    for product, n, theta, sse, next_gap in fitted:
        values = grids[product]
        residuals = compute_residuals(theta, values)
        assert abs(theta) <= 0.99
        assert (n, sse, next_gap) == pytest.approx(
            (len(values), residuals @ residuals, values[-1] + theta * residuals[-1])
        )
        min_sse = min(
            (compute_residuals(t / 100, values) ** 2).sum() for t in range(-99, 100)
        )
        assert sse <= min_sse * 1.000001


def test_backtest_models(spark, sample_folder):
    result = models.backtest_models(spark, sample_folder).toPandas()
    expected = [
        (product, h, values[h - 11], values[-11])
        for product, (_, _, values) in series_of(sample_folder).items()
        if len(values) >= 30
        for h in range(1, 11)
    ]
    assert_same_rows(
        result[["product", "h", "actual", "naive"]].itertuples(index=False), expected
    )
    assert result.predicted.between(result.gap_lower, result.gap_upper).all()
    covered = result.actual.between(result.gap_lower - 1e-6, result.gap_upper + 1e-6)
    model_errors, naive_errors = (
        (result[name] - result.actual).abs() for name in ("predicted", "naive")
    )
    assert 0.7 < covered.mean() < 0.9
    assert model_errors.mean() < naive_errors.mean()


def test_pooled_gap_model_scores_every_release_day_from_cutoff(spark, folder):
    dates_by_product = {}
    for row in by_hand.table(folder, "release_notes"):
        dates_by_product.setdefault(row["product"], set()).add(row["date"])
    expected = []
    for product, dates in dates_by_product.items():
        dates = sorted(dates - {None})
        for prev_day, day, next_day in zip(dates, dates[1:], dates[2:] + [None]):
            if day >= START:
                expected.append(
                    (
                        product,
                        day,
                        (day - prev_day).days,
                        next_day and (next_day - day).days,
                    )
                )
    rows = collect_tuples(models.pooled_gap_model(spark, folder))
    assert_same_rows([row[:-1] for row in rows], expected)
    assert all(1 <= row[-1] < math.inf for row in rows)


def test_pooled_gap_model_outperforms_naive_baseline(spark, sample_folder):
    result = models.pooled_gap_model(spark, sample_folder).toPandas().dropna()
    model_errors, naive_errors = (
        np.log(result[name] / result.actual) for name in ("predicted", "previous_gap")
    )
    assert np.linalg.norm(model_errors) < 0.85 * np.linalg.norm(naive_errors)


def test_pooled_gap_model_has_no_lookahead_bias(spark, sample_folder):
    notes_df = scan_notes(spark, sample_folder)
    before_cutoff = col("date") < START
    all_features_df = pooled_model.build_gap_features(compute_release_cadence(notes_df))
    past_features_df = pooled_model.build_gap_features(
        compute_release_cadence(notes_df.where(before_cutoff))
    )
    assert_same_rows(
        all_features_df.where(before_cutoff).drop("actual"),
        past_features_df.drop("actual"),
    )
    assert_same_rows(
        pooled_model.train(all_features_df, START),
        pooled_model.train(past_features_df, START),
    )
