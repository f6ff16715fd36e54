"""Queries that produce chart data."""

from pyspark.sql import DataFrame, SparkSession

from notecast.operators import charts
from notecast.operators.forecast_steps import (
    filter_before_cutoff,
    choose_steps,
    forecast_rows,
    get_latest_run,
)
from notecast.plans import publishing
from notecast.plans.bucketing import BucketedNotes, bucket_notes
from notecast.plans.timeline import run_timeline
from notecast.queries.context import scratch_export
from notecast.sources.tables import read_table, scan_notes, table_path
from notecast.sources.warehouse import Warehouse


def _read_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "product_catalog")


def _read_latest_run(spark: SparkSession, folder: str) -> DataFrame:
    return get_latest_run(read_table(spark, folder, "forecast_steps"))


def _build_bucketed_notes(spark: SparkSession, folder: str) -> BucketedNotes:
    notes = scan_notes(spark, folder)
    catalog = _read_catalog(spark, folder)
    return bucket_notes(notes, catalog, Warehouse.scratch(spark))


def timeline_job(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    """Run the full timeline job on the crawled pages and return the published points."""
    outputs = run_timeline(
        table_path(folder, "release_pages"),
        table_path(folder, "product_catalog"),
        Warehouse.scratch(spark),
        scratch_export(spark),
        strict,
    )
    return outputs["points"]


def export_timeline(
    spark: SparkSession, folder: str, strict: bool = False
) -> DataFrame:
    """Export the stored notes as JSON chart points and read them back."""
    notes = scan_notes(spark, folder)
    catalog = _read_catalog(spark, folder)
    return publishing.export_timeline(
        notes, catalog, Warehouse.scratch(spark), scratch_export(spark, "json"), strict
    )


def bucketed_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Build all chart points by joining the co-bucketed notes and catalog without an exchange."""
    return _build_bucketed_notes(spark, folder).timeline_points()


def bucketed_product_points(
    spark: SparkSession, folder: str, product: str | None = None
) -> DataFrame:
    """Return one product's chart points using bucket pruning. Defaults to the most active one."""
    bucketed = _build_bucketed_notes(spark, folder)
    if product is None:
        product = (
            spark.range(1)
            .select(charts.most_active_product(bucketed.scan()))
            .first()[0]
        )
    return bucketed.only(product).timeline_points()


def export_forecast_points(
    spark: SparkSession, folder: str, link: str = charts.HELP_LINK, strict: bool = False
) -> DataFrame:
    """Export the latest run's forecasts as JSON chart points and read them back."""
    targets = choose_steps(_read_latest_run(spark, folder))
    catalog = _read_catalog(spark, folder)
    return publishing.export_forecast_points(
        targets,
        catalog,
        Warehouse.scratch(spark),
        scratch_export(spark, "json"),
        link,
        strict,
    )


def newest_first(spark: SparkSession, folder: str) -> DataFrame:
    """Number all notes from newest to oldest for timeline pagination."""
    return charts.number_newest_first(scan_notes(spark, folder))


def type_axis(spark: SparkSession, folder: str) -> DataFrame:
    """Rank release types by most recent use, with the forecast category last."""
    forecasts = filter_before_cutoff(forecast_rows(_read_latest_run(spark, folder)))
    return charts.build_type_domain(scan_notes(spark, folder), forecasts)


def product_legend(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    """Rank products by most recent release, with their display names and colours."""
    notes = scan_notes(spark, folder)
    catalog = _read_catalog(spark, folder)
    return publishing.build_legend(notes, catalog, Warehouse.scratch(spark), strict)


def chart_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the initial time ranges of the timeline and forecast charts."""
    return charts.compute_chart_ranges(
        scan_notes(spark, folder), choose_steps(_read_latest_run(spark, folder))
    )


def product_timeline(
    spark: SparkSession, folder: str, product: str | None = None
) -> DataFrame:
    """Return one product's history and forecast points. Defaults to the one with the most notes."""
    notes = scan_notes(spark, folder)
    selected = charts.most_active_product(notes) if product is None else product
    return charts.build_product_layer(
        notes, choose_steps(_read_latest_run(spark, folder)), selected
    )


def product_recent_notes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the notes in the initial time range of each product's timeline."""
    return charts.recent_notes_by_product(scan_notes(spark, folder))


def timeline_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Count notes by month and type, for overviews with too many points to plot individually."""
    return charts.build_monthly_overview(scan_notes(spark, folder))
