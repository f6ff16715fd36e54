"""Queries over crawled pages and their snapshots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from notecast.operators import elements, extraction, snapshots
from notecast.plans import crawl
from notecast.plans.notes import NOTES_TABLE, record_note_history
from notecast.session import small_arrow_batches, repartition_small_input
from notecast.sources.tables import read_pages, read_table
from notecast.sources.warehouse import Warehouse


def extract_notes(spark: SparkSession, folder: str) -> DataFrame:
    """Load the valid notes from all pages into a notes table and read them back."""
    notes_df = extraction.extract_notes(read_pages(spark, folder), on_error="drop")
    with small_arrow_batches(spark):
        return Warehouse.scratch(spark).replace(NOTES_TABLE, notes_df)


def validate_pages(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    """Report each page's status and error counts to show what would fail a strict load."""
    return crawl.validate_pages(
        read_pages(spark, folder), Warehouse.scratch(spark), strict
    )


def extract_elements(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each page's headings, blocks and paragraphs in document order."""
    pages_df = read_pages(spark, folder).select("page_id", "html")
    return elements.extract_elements(pages_df).drop("closed_by")


def element_context(spark: SparkSession, folder: str) -> DataFrame:
    """Return each element with its heading and next paragraph, for custom extraction rules."""
    return elements.with_next_paragraph(
        elements.forward_fill_heading(extract_elements(spark, folder))
    )


def repair_broken_markup(spark: SparkSession, folder: str) -> DataFrame:
    """Extract elements from release pages and arbitrary web pages, recording any markup repairs."""
    source_dfs = [
        read_table(spark, folder, table_name).select(
            lit(table_name).alias("source"), "page_id", "html"
        )
        for table_name in ("release_pages", "pages")
    ]
    elements_df = elements.extract_elements(
        repartition_small_input(extraction.union_feeds(*source_dfs))
    )
    return elements_df.withColumn("repaired", col("closed_by") != "end_tag")


def salvage_broken_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Recover notes from malformed pages, reporting an ``error`` for each unrecoverable note."""
    return extraction.extract_notes(
        read_pages(spark, folder, "broken_pages"), on_error="keep"
    )


def note_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each raw note block with any error and whether it has its own description."""
    pages_df = read_pages(spark, folder).select("page_id", "html")
    return extraction.note_blocks(extraction.parse_page_outlines(pages_df)).drop("date")


def heading_index(spark: SparkSession, folder: str) -> DataFrame:
    """List dated headings with permalinks, flagging duplicate anchors and out-of-order dates."""
    pages_df = read_pages(spark, folder).select("page_id", "url", "html")
    return extraction.heading_index(extraction.parse_page_outlines(pages_df))


def note_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the notes added to and removed from each page between consecutive versions."""
    return snapshots.note_changes(read_table(spark, folder, "page_snapshots"))


def note_history(spark: SparkSession, folder: str) -> DataFrame:
    """Record when each note was added to and removed from its page."""
    return record_note_history(
        read_table(spark, folder, "page_snapshots"), Warehouse.scratch(spark)
    )


def publication_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the lag between notes' stated dates and their first appearance, per product."""
    return snapshots.compute_publication_lag(
        read_table(spark, folder, "page_snapshots")
    )


def crawl_health(spark: SparkSession, folder: str) -> DataFrame:
    """Count failed, unchanged and out-of-order fetches per monitored page."""
    return snapshots.compute_crawl_health(read_table(spark, folder, "page_snapshots"))
