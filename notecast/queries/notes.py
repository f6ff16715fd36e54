"""Queries that load, update and audit the stored notes."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from notecast.operators import audits
from notecast.operators.changes import count_row_changes
from notecast.operators.extraction import extract_notes
from notecast.plans import notes as loads
from notecast.queries.context import TODAY
from notecast.session import small_arrow_batches
from notecast.sources.files import new_temp_dir
from notecast.sources.page_notes import with_page_url, page_notes_table
from notecast.sources.tables import read_pages, read_table, scan_notes, table_path
from notecast.sources.warehouse import Warehouse


def replace_notes_table(spark: SparkSession, folder: str) -> DataFrame:
    """Return the notes table after a full load that quarantines incomplete rows."""
    # Infer the schema from the files so the load can validate it against the declared schema.
    source_df = spark.read.parquet(table_path(folder, "release_notes"))
    return loads.replace_notes(source_df, Warehouse.scratch(spark))


def edition_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Count notes added and removed per product when crawled notes replace the stored ones."""
    warehouse = Warehouse.scratch(spark)
    table_name = loads.NOTES_TABLE
    warehouse.replace(table_name, scan_notes(spark, folder))
    with small_arrow_batches(spark):
        warehouse.replace(
            table_name, extract_notes(read_pages(spark, folder), on_error="drop")
        )
    return count_row_changes(
        warehouse.read(table_name, 1), warehouse.read(table_name), "product"
    )


def merge_page_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the notes of newly fetched pages and return the updated table."""
    table = page_notes_table(spark, new_temp_dir(spark))
    table.replace(with_page_url(scan_notes(spark, folder)))
    return loads.merge_page_updates(read_table(spark, folder, "page_snapshots"), table)


def audit_stored_notes(
    spark: SparkSession, folder: str, today: datetime.date = TODAY
) -> DataFrame:
    """Count undated, unmapped, blank, unlinked and duplicate notes per product."""
    return audits.audit_notes(scan_notes(spark, folder), today)


def cross_posted_notes(spark: SparkSession, folder: str) -> DataFrame:
    """Find notes posted under multiple products on the same day."""
    return audits.find_cross_posted_notes(scan_notes(spark, folder))


def check_permalinks(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether each stored permalink still resolves to a heading."""
    return audits.check_permalinks(scan_notes(spark, folder), read_pages(spark, folder))


def product_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile product keys across the catalog, crawl list, notes, models and forecasts."""
    return audits.compute_product_coverage(
        catalog=read_table(spark, folder, "product_catalog"),
        sources=read_table(spark, folder, "release_sources"),
        notes=scan_notes(spark, folder),
        models=read_table(spark, folder, "gap_models"),
        steps=read_table(spark, folder, "forecast_steps"),
    )
