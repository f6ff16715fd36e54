"""Rebuild the notes, models and timeline points together, and summarize their contents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from notecast import schemas
from notecast.operators.series import build_gap_series
from notecast.plans.notes import NOTES_TABLE
from notecast.plans.publishing import export_timeline
from notecast.plans.training import FITTING_SETTINGS, train_models
from notecast.session import default_settings, run_concurrently, small_arrow_batches
from notecast.sources.exports import Export
from notecast.sources.warehouse import Warehouse


def rebuild_outputs(
    notes: DataFrame, catalog: DataFrame, warehouse: Warehouse, export: Export
) -> dict[str, DataFrame]:
    """Overwrite the ``notes`` and ``models`` tables and the ``points`` export from ``notes``.

    All three writes are attempted. A failed write leaves its target unchanged and propagates its
    error to the caller. Rerun the job to recover.
    """
    with default_settings(warehouse.spark, FITTING_SETTINGS), small_arrow_batches(
        warehouse.spark
    ):
        return run_concurrently(
            warehouse.spark,
            notes=lambda: warehouse.replace(NOTES_TABLE, notes),
            models=lambda: train_models(build_gap_series(notes), notes, warehouse),
            points=lambda: export_timeline(notes, catalog, warehouse, export),
        )


def summarize_outputs(warehouse: Warehouse, export: Export) -> DataFrame:
    """Summarize the current contents of the three ``rebuild_outputs`` targets by product."""
    spark = warehouse.spark
    notes = spark.table(warehouse.finished(NOTES_TABLE, schemas.NOTES)).groupBy(
        "product"
    )
    models = spark.table(warehouse.finished("models", schemas.MODELS))
    points = export.read(
        spark, "points", schemas.struct(product=schemas.STRING)
    ).groupBy("product")
    return (
        notes.agg(count("*").alias("notes"), F.max("date").alias("newest_date"))
        .join(points.agg(count("*").alias("points")), "product", "full")
        .join(models, "product", "full")
        .fillna(0, ["notes", "points"])
        .selectExpr(
            "product",
            "notes",
            "points",
            "newest_date",
            "status AS model_status",
            "n AS model_n",
        )
    )
