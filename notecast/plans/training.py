"""Create the cadence view, and train and store models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from notecast import schemas
from notecast.operators.models import (
    DEFAULT_MODEL_OPTIONS,
    ModelOptions,
    fit_models,
    find_stale_series,
    with_short_series,
)
from notecast.operators.series import build_gap_series
from notecast.session import default_settings
from notecast.sources.files import materialize
from notecast.sources.keyed_table import KeyedTable
from notecast.sources.warehouse import Warehouse

# Equivalent to operators.cadence.compute_release_cadence; a persistent view must be defined in SQL.
CADENCE_VIEW_SQL = """
    SELECT date, product, count(*) AS releases,
           CAST(datediff(lead(date) OVER (PARTITION BY product ORDER BY date), date) AS BIGINT)
               AS days_until_next_release
    FROM {notes_table}
    WHERE date IS NOT NULL
    GROUP BY date, product
"""
# Series are small but CPU-intensive to fit, so limit AQE coalescing to preserve parallelism.
FITTING_SETTINGS = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "16KB"}


def ensure_cadence_view(warehouse: Warehouse, notes_table: str) -> DataFrame:
    """Create the ``cadence`` view over a notes table if it does not exist, and return its rows."""
    return warehouse.ensure_view(
        "cadence", CADENCE_VIEW_SQL.format(notes_table=notes_table)
    )


def train_models(
    series: DataFrame,
    products: DataFrame,
    warehouse: Warehouse,
    options: ModelOptions = DEFAULT_MODEL_OPTIONS,
) -> DataFrame:
    """Overwrite ``models`` with one model per series, marking other products as ``too_short``."""
    models = with_short_series(fit_models(series, options), products, options.horizon)
    with default_settings(warehouse.spark, FITTING_SETTINGS):
        return warehouse.replace("models", models)


def model_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return a models table that supports upserts by product."""
    return KeyedTable(spark, path, schemas.MODELS, ("product",))


def retrain_changed_products(
    notes: DataFrame, table: KeyedTable, options: ModelOptions = DEFAULT_MODEL_OPTIONS
) -> DataFrame:
    """Fit and upsert models only for products whose model is missing or stale.

    Returns the updated table with each product's ``action``: inserted, refitted or kept.
    """
    existing = table.read()
    refit_actions = existing.select("product", lit("refitted").alias("action"))
    fitted = fit_models(find_stale_series(build_gap_series(notes), existing), options)
    updates = materialize(
        fitted.join(refit_actions, "product", "left").fillna({"action": "inserted"})
    )
    table.upsert(updates.drop("action"))
    actions = updates.select("product", "action")
    return table.read().join(actions, "product", "left").fillna({"action": "kept"})
