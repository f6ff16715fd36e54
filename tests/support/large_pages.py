"""Input tables with large pages, and a check on the batch size sent to Python workers."""

import contextlib
import tempfile
from pathlib import Path
from unittest.mock import patch

from notecast.operators import extraction
from notecast.sources.tables import INPUT_SCHEMAS, table_path

PAGE_BYTES = 100_000
MAX_BATCH_BYTES = (2 << 20) + 2 * PAGE_BYTES
# Synthetic page with one valid note.
PAGE = """<section class="releases"><h2 id="a">May 3, 2021</h2>
<div class="release-feature"><p>Note %d</p></div></section>"""


def page_count(spark) -> int:
    """Return a page count large enough to give every core more than one batch."""
    return 32 * spark.sparkContext.defaultParallelism


def write_tables(spark, output_dir: Path) -> str:
    """Write input tables with one row for each of ``page_count`` products."""
    df = spark.range(page_count(spark), numPartitions=1).selectExpr(
        *(f"id AS {name}_id" for name in ("page", "snapshot", "source")),
        *(f"'p' || id AS {name}" for name in ("product", "productname", "description")),
        *(f"'https://docs.example/' || id AS {name}" for name in ("url", "hyperlink")),
        *(
            f"timestamp_ntz'2021-06-01 00:00:00' AS {name}_at"
            for name in ("fetched", "received")
        ),
        f"format_string('{PAGE}', id) || repeat(' ', {PAGE_BYTES}) AS html",
        "200 AS http_status",
        "'#000000' AS colors",
        "date'2021-05-01' AS date",
        "'Fix' AS release_type",
    )
    crawl_tables = "release_sources", "release_pages", "page_snapshots"
    for table in (*crawl_tables, "release_notes", "product_catalog"):
        df.select(*INPUT_SCHEMAS[table].names).write.parquet(
            table_path(str(output_dir), table)
        )
    return str(output_dir)


@contextlib.contextmanager
def only_small_batches():
    """Assert that the block parses pages, with at most ``MAX_BATCH_BYTES`` of HTML per batch."""
    original_portions = extraction._portions
    with tempfile.TemporaryDirectory() as sizes_dir:

        def record_batch_size(batch):
            Path(sizes_dir, str(batch["html"].nbytes)).touch()
            return original_portions(batch)

        with patch.object(extraction, "_portions", record_batch_size):
            yield
        peak_bytes = max(int(marker.name) for marker in Path(sizes_dir).iterdir())
    assert peak_bytes <= MAX_BATCH_BYTES, f"a batch held {peak_bytes} bytes of html"
