"""Forecast job: train and store models from the notes table, then publish forecast chart data."""

import datetime

from pyspark.sql import DataFrame

from notecast import schemas
from notecast.operators import charts
from notecast.operators.forecast_steps import find_invalid_steps, build_step_report
from notecast.operators.series import regularize_series, select_training_points
from notecast.plans.notes import NOTES_TABLE
from notecast.plans.publishing import Charts
from notecast.plans.timeline import run_timeline, is_timeline_finished
from notecast.plans.training import ensure_cadence_view, train_models
from notecast.session import estimate_fit_partition_count
from notecast.sources.exports import Export
from notecast.sources.files import intermediates
from notecast.sources.tables import read_parquet
from notecast.sources.warehouse import Warehouse


@intermediates()
def run_forecast(
    notes_table: str,
    catalog_path: str,
    warehouse: Warehouse,
    export: Export,
    today: datetime.date | None = None,
    link: str = charts.HELP_LINK,
    strict: bool = False,
) -> dict[str, DataFrame]:
    """Retrain on a notes table, publish each product's next-release forecast and return the outputs.

    Creates the ``cadence`` view and the ``models``, ``next_releases`` and ``unknown_products``
    tables. Exports ``points``, ``forecast_points``, ``type_order``, ``product_order`` and
    ``ranges``. With ``strict``, an unknown product raises DataFault before training starts.
    """
    spark = warehouse.spark
    catalog = read_parquet(spark, catalog_path, schemas.CATALOG)
    chart_data = Charts.of(spark.table(notes_table), catalog, warehouse, strict)

    def train() -> DataFrame:
        cadence = ensure_cadence_view(warehouse, notes_table)
        # Size from ``tally``: it is already materialized and has at least one row per release day.
        num_partitions = estimate_fit_partition_count(spark, chart_data.tally.count())
        points = select_training_points(cadence).repartition(num_partitions, "product")
        return train_models(regularize_series(points), chart_data.tally, warehouse)

    return chart_data.publish_forecast(export, train, today, link)


def run_timeline_then_forecast(
    pages_path: str,
    catalog_path: str,
    warehouse: Warehouse,
    timeline_export: Export,
    forecast_export: Export,
    run_id: str,
    today: datetime.date | None = None,
    link: str = charts.HELP_LINK,
    strict: bool = False,
) -> dict[str, DataFrame]:
    """Run the timeline job, then the forecast job, and return the forecast outputs.

    ``run_id`` identifies the crawl. A restart with the same ID skips a completed timeline stage
    and reruns an incomplete one, so the forecast never reads a partially written table.
    """
    if not is_timeline_finished(warehouse, run_id):
        run_timeline(
            pages_path, catalog_path, warehouse, timeline_export, strict, run_id
        )
    notes_table = warehouse.finished(NOTES_TABLE, schemas.NOTES)
    return run_forecast(
        notes_table, catalog_path, warehouse, forecast_export, today, link, strict
    )


def validate_forecast_steps(steps: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Copy a forecasting service's invalid rows to ``step_quarantine`` and return a report."""
    warehouse.replace("step_quarantine", find_invalid_steps(steps))
    return build_step_report(steps)
