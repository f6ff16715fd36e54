"""Non-Spark reference implementations of the time series and model validation logic."""

import math
from datetime import date
from functools import cache

import numpy as np
import pandas as pd

from notecast.queries.series_sql import REGULARIZE_SERIES
from tests.support.compare import run_sql

STEPS = {
    "day": ("days", 1),
    "week": ("days", 7),
    "month": ("months", 1),
    "quarter": ("months", 3),
    "year": ("months", 12),
}


@cache
def series_of(folder: str) -> dict[str, tuple[str, list[date], np.ndarray]]:
    """Return the frequency, step dates and values of each product's regularized series."""
    rows_by_product = {}
    for product, _, *row in sorted(run_sql(REGULARIZE_SERIES, folder)[1]):
        rows_by_product.setdefault(product, []).append(row)
    return {
        product: (
            rows[0][0],
            [row[1] for row in rows],
            np.array([row[2] for row in rows]),
        )
        for product, rows in rows_by_product.items()
    }


def daily_buckets(spark, **series: dict[int, float]):
    """Build a DataFrame like ``aggregate_buckets`` output from each product's values by bucket."""
    rows = [
        (product, "day", date(2020, 1, 1), int(bucket), float(value))
        for product, values in series.items()
        for bucket, value in values.items()
    ]
    schema = "product string, frequency string, origin date, bucket int, value double"
    return spark.createDataFrame(rows, schema)


def drop_random_buckets(
    values: np.ndarray, fraction: float, seed: int
) -> dict[int, float]:
    """Return values by bucket, dropping about ``fraction`` of them but never the first or last."""
    keep_mask = np.random.default_rng(seed).random(len(values)) >= fraction
    keep_mask[[0, -1]] = True
    return dict(zip(np.flatnonzero(keep_mask).tolist(), values[keep_mask].tolist()))


def forecast_step_date(model: dict, steps: int) -> date | None:
    if model["origin"] is None or model["frequency"] not in STEPS:
        return None
    unit, step_size = STEPS[model["frequency"]]
    return (model["origin"] + pd.DateOffset(**{unit: step_size * steps})).date()


def max_root_modulus(coefficients: list[float]) -> float:
    return float(
        max(np.abs(np.roots([1, *[-coef for coef in coefficients]])), default=0)
    )


def find_model_error(model: dict) -> str | None:
    if model["status"] != "ok":
        return "not_fitted"
    columns = [value for name, value in model.items() if name != "aicc"]
    values = [
        v
        for column in columns
        for v in (column if isinstance(column, list) else [column])
    ]
    if any(
        v is None or (isinstance(v, float) and not math.isfinite(v)) for v in values
    ):
        return "incomplete"
    is_valid = (
        model["frequency"] in STEPS
        and model["d"] in (0, 1, 2)
        and model["sigma2"] >= 0
        and (len(model["ar"]), len(model["ma"])) == (model["p"], model["q"])
        and len(model["tail_values"]) >= model["p"] + model["d"]
        and len(model["tail_residuals"]) >= model["q"]
    )
    return None if is_valid else "malformed"
