"""Queries for each stage of preparing release gaps for time series modelling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from notecast.operators import (
    cycles,
    decomposition,
    diagnostics,
    eras,
    local_level,
    series,
)
from notecast.operators.cadence import release_days
from notecast.sources.tables import scan_notes

GRID_COLUMNS = ["product", "bucket", "value"]


def _read_observed_buckets(spark: SparkSession, folder: str) -> DataFrame:
    return series.aggregate_buckets(series.build_gap_points(scan_notes(spark, folder)))


def infer_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Infer the frequency of each product's series, flagging series that are too short."""
    notes_df = scan_notes(spark, folder)
    return series.infer_frequency(
        series.build_gap_points(notes_df), notes_df.select("product").distinct()
    )


def regularize_series(spark: SparkSession, folder: str) -> DataFrame:
    """Resample each product's release gaps to a regular grid, interpolating missing values."""
    return series.build_gap_series(scan_notes(spark, folder))


def clean_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Split each series into isolated outliers (spikes and dips) and cleaned values."""
    cleaned_df = decomposition.clean_spikes(regularize_series(spark, folder))
    return cleaned_df.select(*GRID_COLUMNS, "spike", "cleaned")


def adjust_steps(spark: SparkSession, folder: str) -> DataFrame:
    """Detect level shifts and adjust each series to its latest level."""
    adjusted_df = decomposition.adjust_level_shifts(regularize_series(spark, folder))
    return adjusted_df.select(
        *GRID_COLUMNS, "step_change", col("levelled").alias("adjusted")
    )


def decompose_seasonal(spark: SparkSession, folder: str) -> DataFrame:
    """Decompose each series into trend and weekly or yearly seasonality."""
    decomposed_df = decomposition.decompose_seasonal(regularize_series(spark, folder))
    return decomposed_df.select(
        *GRID_COLUMNS, "trend", "seasonal", "adjusted", "strength"
    )


def differencing_order(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the differencing order needed to make each series stationary."""
    return diagnostics.estimate_differencing_order(regularize_series(spark, folder))


def gap_autocorrelation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the autocorrelation (ACF) and partial autocorrelation (PACF) of each series."""
    return diagnostics.compute_autocorrelation(regularize_series(spark, folder))


def pace_eras(spark: SparkSession, folder: str) -> DataFrame:
    """Segment each product's history into eras of stable cadence, with change point dates."""
    return eras.detect_cadence_eras(release_days(scan_notes(spark, folder)))


def level_pace_eras(spark: SparkSession, folder: str) -> DataFrame:
    """Label each release gap with its era and rescale it to the product's latest-era cadence."""
    return eras.rescale_gaps_to_latest_era(release_days(scan_notes(spark, folder)))


def find_release_cycles(spark: SparkSession, folder: str) -> DataFrame:
    """Find the period of each series' dominant cycle and test its significance against noise."""
    return cycles.find_dominant_cycles(
        cycles.compute_periodogram(_read_observed_buckets(spark, folder))
    )


def separate_release_cycles(spark: SparkSession, folder: str) -> DataFrame:
    """Return each observed bucket with its linear trend and detected cyclical component."""
    decomposed_df = cycles.decompose_cycles(_read_observed_buckets(spark, folder))
    return decomposed_df.select(*GRID_COLUMNS, "line", "period", "cycle", "adjusted")


def forecast_sparse_series(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast ten steps per series with a local-level model, treating empty buckets as missing."""
    models_df = local_level.fit_local_levels(_read_observed_buckets(spark, folder))
    forecast_df = local_level.forecast_local_levels(models_df)
    fit_columns = "observed", "ratio", "sigma2", "loglik"
    return forecast_df.select(
        "product", "h", *fit_columns, "gap", "gap_lower", "gap_upper"
    )


def smooth_sparse_series(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each series' smoothed level and uncertainty per bucket, including empty buckets."""
    return local_level.smooth_local_levels(
        local_level.fit_local_levels(_read_observed_buckets(spark, folder))
    )
