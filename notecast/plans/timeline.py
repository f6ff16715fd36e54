"""Timeline job: build the notes table and timeline chart data from crawled pages."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from notecast import schemas
from notecast.errors import require_empty
from notecast.operators.extraction import (
    note_blocks,
    extract_outline_notes,
    parse_page_outlines,
    with_page_status,
)
from notecast.plans.notes import NOTES_TABLE
from notecast.plans.publishing import Charts, require_known_products
from notecast.session import (
    run_concurrently,
    small_arrow_batches,
    repartition_small_input,
)
from notecast.sources.exports import Export
from notecast.sources.files import intermediates, materialize
from notecast.sources.tables import read_parquet
from notecast.sources.warehouse import Warehouse


def is_timeline_finished(warehouse: Warehouse, run_id: str | None = None) -> bool:
    """Return whether the latest timeline run completed and matches ``run_id``, if given."""
    _, signal = warehouse.signals.latest()
    is_finished = signal.get("timeline") == "finished" and run_id in (
        None,
        signal["run_id"],
    )
    return is_finished and warehouse.is_whole(NOTES_TABLE)


@intermediates()
def run_timeline(
    pages_path: str,
    catalog_path: str,
    warehouse: Warehouse,
    export: Export,
    strict: bool = False,
    run_id: str | None = None,
) -> dict[str, DataFrame]:
    """Overwrite the notes table and chart data from a crawl, and return the outputs by name.

    Exports ``points``, ``type_order``, ``product_order`` and ``ranges``. Validation failures are
    written to the ``faulty_pages``, ``faulty_notes`` and ``unknown_products`` tables. With
    ``strict``, they raise DataFault instead, before the previous run's outputs are modified. The
    completion signal that allows the forecast to start is written last.
    """
    spark = warehouse.spark
    pages = repartition_small_input(read_parquet(spark, pages_path, schemas.PAGES))
    catalog = read_parquet(spark, catalog_path, schemas.CATALOG)

    with small_arrow_batches(spark):
        outlines = materialize(with_page_status(parse_page_outlines(pages)))
    invalid_pages = outlines.filter(col("status") != "ok")
    blocks = note_blocks(invalid_pages.select("page_id", "product", "url", "outline"))
    if strict:
        require_empty(invalid_pages.drop("outline"), "faulty page")
        require_known_products(outlines.filter(col("good_notes") > 0), catalog)

    warehouse.signals.append({"timeline": "started", "run_id": run_id})
    notes = warehouse.replace(NOTES_TABLE, extract_outline_notes(outlines))
    outputs = run_concurrently(
        spark,
        chart=lambda: Charts.of(notes, catalog, warehouse).publish_timeline(export),
        faulty_pages=lambda: warehouse.replace(
            "faulty_pages", invalid_pages.drop("outline")
        ),
        faulty_notes=lambda: warehouse.replace(
            "faulty_notes", blocks.dropna(subset="error")
        ),
    )
    warehouse.signals.append({"timeline": "finished", "run_id": run_id})
    return outputs.pop("chart") | outputs | {NOTES_TABLE: notes}
