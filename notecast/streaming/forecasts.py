"""Update next-release forecasts from streams of snapshots or forecasting service output."""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, collect_list, explode, sort_array, struct

from notecast import schemas
from notecast.functions.text import fingerprint
from notecast.operators.cadence import release_days
from notecast.operators.charts import HELP_LINK
from notecast.operators.forecast_steps import (
    TARGET_SOURCE_COLUMNS,
    filter_before_cutoff,
    forecast_rows,
    is_usable,
    with_targets,
)
from notecast.operators.forecasting import next_releases
from notecast.operators.models import fit_models, with_short_series
from notecast.operators.series import build_gap_series
from notecast.plans.publishing import Charts
from notecast.session import small_arrow_batches
from notecast.sources.exports import Export
from notecast.sources.files import intermediates, materialize
from notecast.sources.keyed_table import KeyedTable
from notecast.sources.warehouse import Warehouse
from notecast.streaming.journal import read_pending_rows
from notecast.streaming.pages import refresh_notes

# A model, a fingerprint of the release days it was trained on, and the latest release date.
FITS = schemas.struct(
    schemas.MODELS, fitted_to=schemas.BINARY, last_release=schemas.DATE
)

# Columns that determine the most current forecast step, in order of precedence.
PRECEDENCE_COLUMNS = [
    "run_date",
    "time_series_timestamp",
    *TARGET_SOURCE_COLUMNS.values(),
]
CURRENT_STEPS = schemas.struct(
    **{
        name: schemas.FORECAST_STEPS[name].dataType
        for name in ["product", *PRECEDENCE_COLUMNS]
    },
    **dict.fromkeys(TARGET_SOURCE_COLUMNS, schemas.TIMESTAMP),
)


def refit_changed_products(notes: DataFrame, fits: KeyedTable) -> DataFrame:
    """Sync ``fits`` with ``notes`` and return the products whose release days changed.

    A model depends only on its product's release days, so the other models remain valid.
    """
    current = (
        release_days(notes)
        .groupBy("product")
        .agg(sort_array(collect_list("date")).alias("days"))
        .withColumns(
            {"fitted_to": fingerprint("days"), "last_release": array_max("days")}
        )
    )
    changed = materialize(
        current.join(
            fits.read().selectExpr("product", "fitted_to AS known"), "product", "full"
        )
        .filter("fitted_to IS DISTINCT FROM known")
        .drop("known")
    )
    to_refit = changed.dropna(subset="fitted_to").drop("days")
    gap_series = build_gap_series(
        changed.select("product", explode("days").alias("date"))
    )
    models = with_short_series(fit_models(gap_series), to_refit)
    with small_arrow_batches(notes.sparkSession):
        fits.upsert(models.join(to_refit, "product", "left"), changed)
    return changed.select("product")


def _fits_table(warehouse: Warehouse, folder: str) -> KeyedTable:
    return KeyedTable(warehouse.spark, f"{folder}/fits", FITS, ("product",))


@intermediates()
def _retrain(notes: DataFrame, fits: KeyedTable, warehouse: Warehouse) -> DataFrame:
    refit_changed_products(notes, fits)
    return warehouse.replace("models", fits.read().select(*schemas.MODELS.names))


def refresh_forecast(
    snapshots: DataFrame,
    folder: str,
    warehouse: Warehouse,
    export: Export,
    today: datetime.date | None = None,
) -> DataFrame:
    """Refresh the notes in ``folder``, then overwrite the models and the ``next_releases`` export.

    Only products whose release days changed are refitted. Changes are detected from the notes
    themselves, so the next refresh recovers from an interrupted one.
    """
    fits = _fits_table(warehouse, folder)
    models = _retrain(refresh_notes(snapshots, folder), fits, warehouse)
    targets = next_releases(models, today).join(fits.read(), "product")
    return export.publish(
        "next_releases",
        targets.select("product", "last_release", "match_date", *TARGET_SOURCE_COLUMNS),
    )


@intermediates()
def republish_charts(
    notes: DataFrame,
    catalog: DataFrame,
    folder: str,
    warehouse: Warehouse,
    timeline_export: Export,
    forecast_export: Export,
    today: datetime.date | None = None,
    link: str = HELP_LINK,
    strict: bool = False,
) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    """Publish the same outputs as the two batch jobs, from notes updated incrementally per page.

    ``notes`` comes from ``refresh_notes`` or ``merge_page_updates``. Fitted models are persisted in
    ``folder``, so only changed products are retrained. Returns the timeline and forecast outputs.
    """
    charts = Charts.of(notes, catalog, warehouse, strict)
    timeline = charts.publish_timeline(timeline_export)
    fits = _fits_table(warehouse, folder)
    forecast = charts.publish_forecast(
        forecast_export, lambda: _retrain(charts.tally, fits, warehouse), today, link
    )
    return timeline, forecast


def refresh_charts(
    snapshots: DataFrame, catalog: DataFrame, folder: str, *destinations, **options
) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    """Refresh the notes in ``folder``, then call ``republish_charts`` with the remaining arguments."""
    notes = refresh_notes(snapshots, folder)
    return republish_charts(notes, catalog, folder, *destinations, **options)


def _select_current_steps(steps: DataFrame) -> DataFrame:
    latest = steps.groupBy("product").agg(
        F.max(struct(*PRECEDENCE_COLUMNS)).alias("step")
    )
    return with_targets(latest.select("product", "step.*"))


def refresh_next_release(steps: DataFrame, folder: str) -> DataFrame:
    """Upsert each product's latest usable forecast step and its targets into a table in ``folder``.

    A product missing from the latest run keeps its previous forecast.
    """
    table = KeyedTable(
        steps.sparkSession, f"{folder}/next_release", CURRENT_STEPS, ("product",)
    )
    usable_steps = filter_before_cutoff(forecast_rows(steps)).filter(is_usable())
    pending = read_pending_rows(
        table, usable_steps.select("product", *PRECEDENCE_COLUMNS)
    )
    table.merge(pending, _select_current_steps)
    return table.read()
