"""Extract spikes, level shifts and seasonality from regular series using only window functions."""

import math

from pyspark.sql import DataFrame

from notecast.functions.frequencies import FREQUENCIES, case_by_frequency
from notecast.functions.statistics import CONSTANT_VARIANCE_THRESHOLD
from notecast.operators.formulas import derive_columns
from notecast.operators.series import BUCKET_WINDOW, SERIES_WINDOW, buckets

# Differences below this are floating-point noise.
TOLERANCE = 1e-6
MIN_CYCLES = 3


def clean_spikes(
    grid: DataFrame, value_col: str = "value", radius: int = 3, num_stddevs: float = 3.0
) -> DataFrame:
    """Split ``value_col`` into ``spike`` and ``cleaned`` components.

    Residuals are measured against the rolling median over ``radius`` buckets on either side. A
    residual is a spike or dip if its magnitude exceeds ``num_stddevs`` standard deviations of all
    residuals in the series.
    """
    threshold = f"{num_stddevs} * stddev_pop(_distance) {SERIES_WINDOW} + {TOLERANCE}"
    return derive_columns(
        grid,
        {
            "_ranked": f"sort_array(collect_list({value_col}) {buckets(-radius, radius)})"
        },
        {
            "_distance": f"if(size(_ranked) = {2 * radius + 1}, {value_col} - _ranked[{radius}], 0D)"
        },
        {"spike": f"if(abs(_distance) > {threshold}, _distance, 0D)"},
        {"cleaned": f"{value_col} - spike"},
    )


def adjust_level_shifts(
    grid: DataFrame,
    value_col: str = "value",
    window_size: int = 7,
    num_stddevs: float = 5.0,
) -> DataFrame:
    """Add ``step_change`` at level shifts and ``levelled``, the series aligned to its final level.

    A level shift is a difference between the means of the ``window_size`` buckets before and after
    a point that exceeds ``num_stddevs`` pooled standard deviations and is a local maximum in
    magnitude. Ties resolve to the earliest bucket.
    """
    forward_window = buckets(0, window_size - 1)
    is_level_shift = f"""abs(_delta) > {num_stddevs} * _noise + {TOLERANCE}
        AND (max(abs(_delta)) {buckets(1 - window_size, -1)} >= abs(_delta) - {TOLERANCE}) IS NOT TRUE
        AND (max(abs(_delta)) {buckets(1, window_size - 1)} > abs(_delta) + {TOLERANCE}) IS NOT TRUE"""
    later_shifts = (
        f"sum(step_change) {buckets(None, None)} - sum(step_change) {buckets(None, 0)}"
    )
    return derive_columns(
        grid,
        {
            "_mean": f"if(count(*) {forward_window} = {window_size}, sum({value_col}) {forward_window} / {window_size}, NULL)",
            "_variance": f"var_pop({value_col}) {forward_window}",
        },
        {
            "_delta": f"_mean - lag(_mean, {window_size}) {BUCKET_WINDOW}",
            "_noise": f"sqrt((_variance + lag(_variance, {window_size}) {BUCKET_WINDOW}) / 2)",
        },
        {"step_change": f"if({is_level_shift}, _delta, 0D)"},
        {"levelled": f"{value_col} + ({later_shifts})"},
    )


def with_trend(grid: DataFrame, value_col: str = "value") -> DataFrame:
    """Add ``period`` and ``trend``, the centred moving average over one period.

    Both are null if the series is too short to estimate seasonality. ``trend`` is also null within
    half a period of either end of the series.
    """
    # Frame bounds must be constant, so scale bucket indices to give every half-period the same range.
    radius = math.lcm(*[freq.period // 2 for freq in FREQUENCIES if freq.period])
    scaled_spec = "PARTITION BY product ORDER BY _place"
    period_window = (
        f"OVER ({scaled_spec} RANGE BETWEEN {radius} PRECEDING AND {radius} FOLLOWING)"
    )
    full_window = (
        f"OVER ({scaled_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
    )
    # An even period has no centre, so the window spans one extra value and half-weights both ends.
    endpoint_correction = f"if(period % 2 = 0, (first({value_col}) {period_window} + last({value_col}) {period_window}) / 2, 0D)"
    is_window_complete = "bucket BETWEEN period div 2 AND _length - 1 - period div 2"
    return derive_columns(
        grid,
        {"period": case_by_frequency(lambda freq: freq.period)},
        {"_place": f"bucket * ({radius} div (period div 2))"},
        {
            "_length": f"count(*) {full_window}",
            "_sum": f"sum({value_col}) {period_window} - {endpoint_correction}",
        },
        {"period": f"if(_length >= {MIN_CYCLES} * period, period, NULL)"},
        {"trend": f"if({is_window_complete}, _sum / period, NULL)"},
    )


def decompose_seasonal(
    grid: DataFrame, value_col: str = "value", min_strength: float = 0.64
) -> DataFrame:
    """Classical additive decomposition: add ``trend``, ``seasonal``, ``adjusted``, ``strength``.

    ``strength`` is the fraction of detrended variance explained by the seasonal phase (Wang, Smith
    and Hyndman, 2006). Series below ``min_strength`` are treated as non-seasonal.
    """
    phase_window = "OVER (PARTITION BY product, bucket % period)"
    strength = f"""CASE WHEN _spread < {CONSTANT_VARIANCE_THRESHOLD} THEN 0D
                        WHEN _spread IS NOT NULL THEN greatest(0D, 1 - _noise / _spread) END"""
    return derive_columns(
        with_trend(grid, value_col),
        {"_detrended": f"{value_col} - trend"},
        {
            "_phase_mean": f"avg(_detrended) {phase_window}",
            "_phase_size": f"count(_detrended) {phase_window}",
        },
        {
            "_mean_of_phases": f"sum(_detrended / nullif(_phase_size, 0)) {SERIES_WINDOW} / period",
            "_spread": f"var_pop(_detrended) {SERIES_WINDOW}",
            "_noise": f"var_pop(_detrended - _phase_mean) {SERIES_WINDOW}",
        },
        {"strength": strength},
        {
            "seasonal": f"if(strength >= {min_strength}, _phase_mean - _mean_of_phases, 0D)"
        },
        {"adjusted": f"{value_col} - seasonal"},
    )


def decompose(grid: DataFrame, all_shifts: bool = False) -> DataFrame:
    """Remove spikes, level shifts and seasonality in that order, leaving ``adjusted`` to model.

    Unless ``all_shifts`` is set, level shifts are removed only if that reduces the series' variance.
    For a product that releases in bursts, gaps rise abruptly and decline gradually, so removing
    only the rises would introduce a steep trend.
    """
    reduces_variance = (
        f"var_pop(levelled) {SERIES_WINDOW} < var_pop(cleaned) {SERIES_WINDOW}"
    )
    level_adjusted_df = derive_columns(
        adjust_level_shifts(clean_spikes(grid), "cleaned").drop("step_change"),
        {
            "levelled": (
                "levelled"
                if all_shifts
                else f"if({reduces_variance}, levelled, cleaned)"
            )
        },
    )
    return decompose_seasonal(level_adjusted_df, "levelled")
