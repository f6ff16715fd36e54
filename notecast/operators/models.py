"""Fit one ARIMA model per product.

Cleaning, stationarity testing and differencing run in Spark. Only coefficient estimation runs in
NumPy, on Arrow batches with one row per product.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, DataType

from notecast import schemas
from notecast.functions.frequencies import add_steps
from notecast.functions.statistics import differences_needed, kpss
from notecast.functions.vectors import (
    EMPTY_DOUBLE_ARRAY,
    collect_in_order,
    differences,
    drop_first,
)
from notecast.kernels import arma
from notecast.operators.decomposition import decompose
from notecast.operators.formulas import derive_columns, to_aliased_columns
from notecast.operators.series import BUCKET_WINDOW, SERIES_WINDOW, pack_series
from notecast.schemas import BOOLEAN, DOUBLE, DOUBLE_ARRAY, INT, STRING, struct

# The maximum number of steps a model can forecast, and the number that a run requests.
TRAINING_HORIZON = 20
FORECAST_HORIZON = 10

FIT_SCHEMA = struct(
    p=INT,
    q=INT,
    has_constant=BOOLEAN,
    flaw=STRING,
    ar=DOUBLE_ARRAY,
    ma=DOUBLE_ARRAY,
    constant=DOUBLE,
    sigma2=DOUBLE,
    aicc=DOUBLE,
    tail_residuals=DOUBLE_ARRAY,
)


@dataclass(frozen=True)
class ModelOptions:
    """Options for model fitting.

    ``order`` fixes ``(p, d, q)`` and skips the order search. ``constant`` allows a mean term, or a
    drift term when ``d`` is 1. ``clean`` removes spikes, level shifts and seasonality first.
    ``all_shifts`` removes every level shift, not only those whose removal stabilises the series.
    """

    horizon: int = TRAINING_HORIZON
    order: tuple[int, int, int] | None = None
    constant: bool = True
    clean: bool = True
    all_shifts: bool = False

    def __post_init__(self):
        p, d, q = self.order or (0, 0, 0)
        if min(p, d, q) < 0 or d > 2 or p + q > arma.MAX_TERMS:
            raise ValueError(
                f"order needs d <= 2 and p + q <= {arma.MAX_TERMS}: {self.order}"
            )


DEFAULT_MODEL_OPTIONS = ModelOptions()


def apply_per_series(
    func: Callable, return_type: DataType, values: Column | str, *extra_cols: str
) -> Column:
    """Apply ``func(values, *extra_cols)`` to each row with an Arrow UDF.

    ``values`` is passed as a NumPy array. The result is null where ``values`` is null.
    """
    arrow_type = to_arrow_type(return_type)

    def apply(series: pa.Array, *columns: pa.Array) -> pa.Array:
        rows = zip(
            series.to_numpy(zero_copy_only=False), *[c.to_pylist() for c in columns]
        )
        return pa.array(
            [None if row[0] is None else func(*row) for row in rows], arrow_type
        )

    # Marked non-deterministic only to stop the optimiser from duplicating the UDF call in a filter.
    return arrow_udf(apply, return_type).asNondeterministic()(values, *extra_cols)


def _prepare_series(
    grid: DataFrame, options: ModelOptions, **extra_aggs: str
) -> DataFrame:
    """Return one row per product with ``series``, ``seasonal``, ``d`` and ``differenced``."""
    if options.clean:
        first_cycle = collect_in_order("seasonal", "bucket", where="bucket < period")
        seasonal_sql = f"if(any(seasonal != 0), {first_cycle}, {EMPTY_DOUBLE_ARRAY})"
        components = decompose(grid, options.all_shifts)
        packed = pack_series(
            components, "adjusted", **extra_aggs, seasonal=seasonal_sql
        )
    else:
        packed = pack_series(grid, **extra_aggs, seasonal=EMPTY_DOUBLE_ARRAY)
    inferred_d = differences_needed(kpss("series"), kpss("_once"))
    second_diff = differences("_once")
    return derive_columns(
        packed,
        {"_once": differences("series")},
        {"d": inferred_d if options.order is None else str(options.order[1])},
        {
            "differenced": f"CASE d WHEN 0 THEN series WHEN 1 THEN _once ELSE {second_diff} END"
        },
    )


def _constant_choices(d: int, allow_constant: bool) -> tuple[bool, ...]:
    """Return the ``has_constant`` values to try for differencing order ``d``.

    If allowed, the constant is required for d=0 (mean), optional for d=1 (drift) and omitted
    for d=2.
    """
    return ((True,), (False, True), (False,))[d] if allow_constant else (False,)


def fit_models(
    grid: DataFrame, options: ModelOptions = DEFAULT_MODEL_OPTIONS, **extra_aggs: str
) -> DataFrame:
    """Fit each series in ``grid`` and return one model row with all the state needed to forecast.

    ``extra_aggs`` maps extra output columns to SQL aggregates over each series' rows and
    components. This avoids a second pass when a caller needs both models and aggregates.
    """
    order = options.order
    allow_constant = options.constant

    def fit_series(values: np.ndarray, d: int) -> arma.Fit:
        constant_choices = _constant_choices(d, allow_constant)
        if order is None:
            return arma.best_fit(arma.search_orders(values, constant_choices))
        return arma.fit_order(values, order[0], order[2], any(constant_choices))

    prepared = _prepare_series(grid, options, **extra_aggs)
    fitted = prepared.withColumn(
        "fit", apply_per_series(fit_series, FIT_SCHEMA, "differenced", "d")
    ).selectExpr(
        "*",
        "fit.*",
        "'ok' AS status",
        f"{options.horizon} AS horizon",
        f"{drop_first('series', 'n - fit.p - d')} AS tail_values",
    )
    return fitted.selectExpr(*schemas.MODELS.names, *extra_aggs)


def fit_random_walks(grid: DataFrame, horizon: int = TRAINING_HORIZON) -> DataFrame:
    """Fit ARIMA(0, 1, 0) with no constant to each uncleaned series, without a Python UDF."""
    differenced = derive_columns(
        grid, {"change": f"value - lag(value) {BUCKET_WINDOW}"}
    )
    fitted = differenced.groupBy("product", "frequency").agg(
        *to_aliased_columns(
            origin="min(step_date)",
            n="int(count(*))",
            sigma2="avg(change * change)",
            tail_values="array(max_by(value, bucket))",
        )
    )
    literal_cols = dict(
        status="'ok'", horizon=str(horizon), p="0", d="1", q="0", constant="0D"
    )
    empty_cols = dict(
        ar=EMPTY_DOUBLE_ARRAY,
        ma=EMPTY_DOUBLE_ARRAY,
        seasonal=EMPTY_DOUBLE_ARRAY,
        tail_residuals=EMPTY_DOUBLE_ARRAY,
        aicc="double(NULL)",
    )
    return derive_columns(fitted, literal_cols | empty_cols).select(
        *schemas.MODELS.names
    )


def with_short_series(
    models: DataFrame, products: DataFrame, horizon: int = TRAINING_HORIZON
) -> DataFrame:
    """Left-join distinct ``products`` to ``models``, marking unmatched products ``too_short``."""
    # Both sides are already partitioned by product, and a broadcast would time out on a long fit.
    all_products = (
        products.select("product")
        .distinct()
        .join(models.hint("merge"), "product", "left")
    )
    return all_products.fillna({"status": "too_short", "horizon": horizon})


def search_arima_orders(grid: DataFrame) -> DataFrame:
    """Return every candidate that ``fit_models`` tries, in order, with its AICc and ``verdict``.

    The verdict is ``chosen``, ``outscored``, or the reason the candidate was rejected:
    ``too_few_values``, ``not_stationary`` or ``not_invertible``.
    """

    def fit_candidates(values: np.ndarray, d: int) -> tuple[list[arma.Fit], int]:
        fits = arma.search_orders(values, _constant_choices(d, True))
        return fits, fits.index(arma.best_fit(fits))

    search_result = apply_per_series(
        fit_candidates, struct(fits=ArrayType(FIT_SCHEMA), best=INT), "differenced", "d"
    )
    return (
        _prepare_series(grid, DEFAULT_MODEL_OPTIONS)
        .withColumn("found", search_result)
        .selectExpr(
            "product", "n", "d", "found.*", "found.fits[found.best].aicc AS best_aicc"
        )
        .selectExpr("*", "posexplode(fits) AS (index, fit)")
        .selectExpr(
            "product",
            "index + 1 AS candidate_no",
            "n",
            "fit.p",
            "d",
            "fit.q",
            "fit.has_constant",
            "fit.sigma2",
            "fit.aicc",
            "fit.aicc - best_aicc AS aicc_above_best",
            "if(index = best, 'chosen', nvl(fit.flaw, 'outscored')) AS verdict",
        )
    )


def find_stale_series(grid: DataFrame, models: DataFrame) -> DataFrame:
    """Return the series that have no model fitted up to their last step."""
    training_end = add_steps("origin", "n - 1")
    fitted = models.where("status = 'ok'").selectExpr(
        "product", f"{training_end} AS reach"
    )
    return (
        derive_columns(grid, {"last_step": f"max(step_date) {SERIES_WINDOW}"})
        .join(fitted, "product", "left")
        .where("reach IS NULL OR reach < last_step")
        .drop("last_step", "reach")
    )
