"""Jobs that load the notes table without a full timeline run."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_min,
    array_size,
    greatest,
    isnull,
    when,
    zeroifnull,
)

from notecast import schemas
from notecast.errors import require_empty
from notecast.operators.extraction import (
    valid_blocks,
    extract_outline_notes,
    parse_page_outlines,
)
from notecast.operators.snapshots import get_latest_outlines, note_history
from notecast.session import default_settings, run_concurrently, small_arrow_batches
from notecast.sources.files import intermediates, materialize
from notecast.sources.keyed_table import KeyedTable
from notecast.sources.saved_pages import (
    SMALL_FILE_CONF,
    read_manifest,
    read_saved_pages,
)
from notecast.sources.warehouse import Warehouse

NOTES_TABLE = "notes"


def replace_notes(notes: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite ``notes`` with complete rows and ``note_quarantine`` with rows containing nulls.

    The load is idempotent and ignores existing table contents, so rerun it if interrupted.
    """
    notes = schemas.enforce_schema(notes, schemas.NOTES)
    null_checks = {name: isnull(name) for name in notes.columns}
    null_cols = array_compact(
        array(*[when(is_null, name) for name, is_null in null_checks.items()])
    )
    incomplete = notes.filter(greatest(*null_checks.values())).withColumn(
        "missing", null_cols
    )
    outputs = run_concurrently(
        warehouse.spark,
        notes=lambda: warehouse.replace(NOTES_TABLE, notes.dropna()),
        quarantine=lambda: warehouse.replace("note_quarantine", incomplete),
    )
    return outputs["notes"]


def load_saved_pages(
    folder: str, manifest_path: str, warehouse: Warehouse
) -> DataFrame:
    """Overwrite the notes table from the saved pages in a manifest and return a per-page report.

    Missing or empty files are reported with a null size. If all listed files are missing or
    empty, or the manifest is invalid, raise DataFault and leave the table unchanged.
    """
    spark = warehouse.spark
    parsed = parse_page_outlines(read_saved_pages(spark, folder))
    with default_settings(spark, SMALL_FILE_CONF), small_arrow_batches(spark):
        outlines = materialize(
            read_manifest(spark, manifest_path).join(parsed, "file", "left")
        )
    if outlines.dropna(subset="n_bytes").isEmpty():
        require_empty(outlines.select("file"), f"no listed file lies in {folder}")
    warehouse.replace(NOTES_TABLE, extract_outline_notes(outlines))
    return outlines.withColumn("dates", valid_blocks()["date"]).select(
        "page_id",
        "product",
        "n_bytes",
        zeroifnull(array_size("dates")).cast("long").alias("notes"),
        array_min("dates").alias("oldest_date"),
        array_max("dates").alias("newest_date"),
    )


@intermediates()
def merge_page_updates(snapshots: DataFrame, table: KeyedTable) -> DataFrame:
    """Replace each fetched page's notes in a ``page_notes_table`` and return the table's notes.

    Failed fetches and responses without a releases section leave the page's notes unchanged.
    """
    updates = get_latest_outlines(snapshots)
    table.upsert(extract_outline_notes(updates, "url"), changed=updates)
    return table.read().select(*schemas.NOTES.names)


@intermediates()
def record_note_history(snapshots: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite the ``note_history`` table, which records when each note was present on its page."""
    return warehouse.replace("note_history", note_history(snapshots))
