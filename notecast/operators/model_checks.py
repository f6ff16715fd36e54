"""Validation of pre-fitted model rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from notecast.functions.frequencies import FREQUENCY_NAMES
from notecast.functions.vectors import is_finite
from notecast.kernels.arma import root_radius
from notecast.operators.models import FORECAST_HORIZON, apply_per_series
from notecast.schemas import DOUBLE, DOUBLE_ARRAY, MODELS

# Roots this close to the unit circle are treated as unit roots.
UNIT_ROOT_THRESHOLD = 0.999999


def _is_populated_sql(field: StructField) -> str:
    if field.dataType == DOUBLE_ARRAY:
        return f"forall({field.name}, element -> {is_finite('element')}) IS TRUE"
    return (
        is_finite(field.name)
        if field.dataType == DOUBLE
        else f"{field.name} IS NOT NULL"
    )


def _model_error_sql() -> str:
    """Return a SQL expression for a model row's validation error, which is null for valid rows."""
    is_complete = " AND ".join(
        _is_populated_sql(field) for field in MODELS if field.name != "aicc"
    )
    is_well_formed = f"""frequency IN {FREQUENCY_NAMES} AND d BETWEEN 0 AND 2 AND sigma2 >= 0
        AND size(ar) = p AND size(ma) = q
        AND size(tail_values) >= size(ar) + d AND size(tail_residuals) >= q"""
    return f"""CASE WHEN status != 'ok' THEN 'not_fitted'
                    WHEN NOT ({is_complete}) THEN 'incomplete'
                    WHEN NOT ({is_well_formed}) THEN 'malformed' END"""


def filter_usable_models(
    models: DataFrame, horizon: int = FORECAST_HORIZON
) -> DataFrame:
    """Keep the fitted, complete, well-formed models that can forecast ``horizon`` steps."""
    return models.filter(f"{_model_error_sql()} IS NULL AND horizon >= {horizon}")


def validate_models(models: DataFrame, horizon: int = FORECAST_HORIZON) -> DataFrame:
    """Return each model's ``verdict`` and the largest moduli of its AR and MA roots."""
    coefficient_exprs = {
        "ar_radius": "ar",
        "ma_radius": "transform(ma, weight -> -weight)",
    }
    radius_cols = {
        name: apply_per_series(
            root_radius, DOUBLE, F.expr(f"if(defect IS NULL, {expr}, NULL)")
        )
        for name, expr in coefficient_exprs.items()
    }
    verdict_sql = f"""CASE WHEN defect IS NOT NULL THEN defect
                       WHEN horizon < {horizon} THEN 'short_horizon'
                       WHEN ar_radius >= {UNIT_ROOT_THRESHOLD} THEN 'not_stationary'
                       WHEN ma_radius >= {UNIT_ROOT_THRESHOLD} THEN 'not_invertible'
                       ELSE 'ok' END"""
    validated = models.withColumn("defect", F.expr(_model_error_sql())).withColumns(
        radius_cols
    )
    return validated.selectExpr("product", f"{verdict_sql} AS verdict", *radius_cols)
