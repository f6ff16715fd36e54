"""Queries that fit, validate and backtest release gap models."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from notecast.operators import (
    backtests,
    diagnostics,
    model_checks,
    models,
    pooled_model,
)
from notecast.operators.cadence import release_days, with_release_gaps
from notecast.operators.forecasting import TARGET_GAP_COLUMNS, forecast
from notecast.operators.series import build_gap_points, build_gap_series
from notecast.plans import training
from notecast.sources.files import new_temp_dir
from notecast.sources.tables import read_table, scan_notes
from notecast.sources.warehouse import Warehouse

POOLED_TRAINING_END = datetime.date(2021, 1, 1)


def fit_models(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and store one automatically selected model per product, then read them back."""
    notes_df = scan_notes(spark, folder)
    models_df = training.train_models(
        build_gap_series(notes_df), notes_df, Warehouse.scratch(spark)
    )
    return models_df.drop("aicc", "seasonal", "tail_values", "tail_residuals")


def retrain_changed_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return the imported models after retraining any that are missing or stale."""
    table = training.model_table(spark, new_temp_dir(spark))
    table.replace(read_table(spark, folder, "gap_models"))
    return training.retrain_changed_products(scan_notes(spark, folder), table).select(
        "product",
        "action",
        "status",
        "frequency",
        "origin",
        "n",
        "p",
        "d",
        "q",
        "sigma2",
    )


def arima_order_search(spark: SparkSession, folder: str) -> DataFrame:
    """List each product's candidate ARIMA orders, with scores and selection or rejection reasons."""
    return models.search_arima_orders(build_gap_series(scan_notes(spark, folder)))


def fit_autoregression(spark: SparkSession, folder: str) -> DataFrame:
    """Fit an AR(1) model per product and forecast ten steps ahead."""
    models_df = diagnostics.fit_autoregression(
        build_gap_series(scan_notes(spark, folder))
    )
    phi = col("ar")[0].alias("phi")
    return forecast(models_df).select(
        "product", "h", phi, "constant", "sigma2", *TARGET_GAP_COLUMNS.values()
    )


def fit_moving_average(spark: SparkSession, folder: str) -> DataFrame:
    """Tune an ARIMA(0, 1, 1) smoothing model per product and forecast the next gap."""
    return diagnostics.fit_moving_average(build_gap_series(scan_notes(spark, folder)))


def validate_stored_models(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether each imported model is complete, stationary and invertible."""
    return model_checks.validate_models(read_table(spark, folder, "gap_models"))


def backtest_models(spark: SparkSession, folder: str) -> DataFrame:
    """Compare auto-selected models' forecasts with actuals over each product's last ten steps."""
    return backtests.backtest_models(build_gap_series(scan_notes(spark, folder)))


def backtest_baselines(spark: SparkSession, folder: str) -> DataFrame:
    """Compute error metrics for the naive next-gap baselines that a model must outperform."""
    return backtests.backtest_baselines(build_gap_points(scan_notes(spark, folder)))


def pooled_gap_model(
    spark: SparkSession, folder: str, training_end: datetime.date = POOLED_TRAINING_END
) -> DataFrame:
    """Train and store one model for all products, then predict gaps from ``training_end`` on."""
    features_df = pooled_model.build_gap_features(
        with_release_gaps(release_days(scan_notes(spark, folder)))
    )
    weights_df = pooled_model.train(features_df, training_end)
    model_df = Warehouse.scratch(spark).replace("pooled_model", weights_df)
    return pooled_model.predict(
        features_df.filter(col("date") >= training_end), model_df
    )
