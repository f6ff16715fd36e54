"""Time series diagnostics for each product's release gaps: statistical tests and fixed-order models."""

from pyspark.sql import DataFrame

from notecast import schemas
from notecast.functions.statistics import (
    CONSTANT_VARIANCE_THRESHOLD,
    autocorrelations,
    differences_needed,
    kpss,
    partial_autocorrelations,
)
from notecast.functions.vectors import EMPTY_DOUBLE_ARRAY, differences, let
from notecast.kernels.arma import tune_smoothing
from notecast.operators.formulas import derive_columns, to_aliased_columns
from notecast.operators.model_checks import UNIT_ROOT_THRESHOLD
from notecast.operators.models import TRAINING_HORIZON, apply_per_series
from notecast.operators.series import BUCKET_WINDOW, SERIES_WINDOW, pack_series
from notecast.schemas import DOUBLE, struct

MIN_FIXED_ORDER_VALUES = 5


def estimate_differencing_order(grid: DataFrame) -> DataFrame:
    """Estimate ``d`` per series from the KPSS statistics of its values and first differences."""
    return derive_columns(
        pack_series(grid),
        {"kpss_level": kpss("series"), "kpss_diff": kpss(differences("series"))},
        {"d": differences_needed("kpss_level", "kpss_diff")},
    ).select("product", "n", "kpss_level", "kpss_diff", "d")


def compute_autocorrelation(grid: DataFrame, max_lag: int = 10) -> DataFrame:
    """Compute ``acf`` and ``pacf`` per series and lag. Both are undefined for constant series."""
    lag_structs = let(
        acf=autocorrelations("series", max_lag),
        pacf=partial_autocorrelations("acf"),
        then="transform(acf, (r, at) -> struct(at + 1 AS lag, r AS acf, pacf[at] AS pacf))",
    )
    return pack_series(grid).selectExpr("product", f"inline({lag_structs})")


def fit_autoregression(grid: DataFrame) -> DataFrame:
    """Fit an AR(1) model by least squares, returning one model row per series.

    Falls back to a mean-only model if the slope is undefined or reaches the unit root threshold.
    """
    coefficients_df = derive_columns(
        grid,
        {"previous": f"lag(value) {BUCKET_WINDOW}"},
        {
            "_spread": f"var_pop(previous) {SERIES_WINDOW}",
            "_covariance": f"covar_pop(previous, value) {SERIES_WINDOW}",
        },
        {
            "_slope": f"if(_spread < {CONSTANT_VARIANCE_THRESHOLD}, 0D, _covariance / _spread)"
        },
        {"phi": f"if(abs(_slope) < {UNIT_ROOT_THRESHOLD}, _slope, 0D)"},
    )
    models = coefficients_df.groupBy("product", "frequency", "phi").agg(
        *to_aliased_columns(
            status="'ok'",
            origin="min(step_date)",
            horizon=str(TRAINING_HORIZON),
            n="int(count(*))",
            p="1",
            d="0",
            q="0",
            ar="array(phi)",
            ma=EMPTY_DOUBLE_ARRAY,
            constant="avg(value - phi * previous)",
            sigma2="var_pop(value - phi * previous)",
            aicc="double(NULL)",
            seasonal=EMPTY_DOUBLE_ARRAY,
            tail_values="array(max_by(value, bucket))",
            tail_residuals=EMPTY_DOUBLE_ARRAY,
        )
    )
    return models.filter(f"n >= {MIN_FIXED_ORDER_VALUES}").selectExpr(
        *schemas.MODELS.names
    )


def fit_moving_average(grid: DataFrame) -> DataFrame:
    """Fit an ARIMA(0, 1, 1) coefficient per series by minimizing squared one-step-ahead errors."""
    fit_col = apply_per_series(
        tune_smoothing, struct(theta=DOUBLE, sse=DOUBLE, next_gap=DOUBLE), "series"
    )
    eligible_series = pack_series(grid).filter(f"n >= {MIN_FIXED_ORDER_VALUES}")
    return eligible_series.withColumn("fit", fit_col).select("product", "n", "fit.*")
