"""Jobs that fetch pages and validate them before loading."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, sha2, when

from notecast.errors import require_empty
from notecast.functions.text import strip
from notecast.operators.extraction import (
    extract_outline_notes,
    parse_page_outlines,
    tag_product,
    union_feeds,
    with_page_status,
)
from notecast.plans.notes import NOTES_TABLE
from notecast.session import run_concurrently, small_arrow_batches
from notecast.sources.files import intermediates, materialize
from notecast.sources.requests import (
    Manners,
    Transport,
    summarize_by_host,
    get_final_responses,
)
from notecast.sources.warehouse import Warehouse
from notecast.sources.web import decode_pages, request_pages, with_responses


@intermediates()
def run_crawl(
    sources: DataFrame,
    warehouse: Warehouse,
    manners: Manners | None = None,
    mirror: str | Transport | None = None,
    state: str | None = None,
) -> dict[str, DataFrame]:
    """Fetch every source with per-host rate limiting, retrying transient failures.

    Returns the written tables by name. ``pages`` has one row per source, with the columns the
    timeline job reads; ``page_id`` is the source ID. ``requests`` logs every request with its
    timings, and ``hosts`` aggregates that log by host. Pass a new ``state`` directory for each
    crawl so it can be resumed if interrupted.
    """
    request_log = request_pages(sources, manners, mirror, state)
    pages = with_responses(sources, request_log).withColumnRenamed(
        "source_id", "page_id"
    )
    return run_concurrently(
        warehouse.spark,
        pages=lambda: warehouse.replace("pages", pages),
        requests=lambda: warehouse.replace("requests", request_log.drop("html")),
        hosts=lambda: warehouse.replace("hosts", summarize_by_host(request_log)),
    )


def crawl(sources: DataFrame, warehouse: Warehouse, **options) -> DataFrame:
    """Call ``run_crawl`` and return only the fetch outcome for each source."""
    pages = run_crawl(sources, warehouse, **options)["pages"]
    return pages.withColumnRenamed("page_id", "source_id").drop("html")


@intermediates()
def load_sources(
    crawl_lists: Sequence[DataFrame],
    warehouse: Warehouse,
    strict: bool = False,
    manners: Manners | None = None,
    mirror: str | Transport | None = None,
) -> dict[str, DataFrame]:
    """Fetch every feed in the crawl lists and overwrite the ``notes`` and ``faulty_feeds`` tables.

    Each URL is fetched and parsed once, and its notes are emitted for every feed that lists it,
    under that feed's product. Failed fetches and invalid pages are quarantined with a ``reason``,
    but any valid notes are still loaded. With ``strict``, such failures raise DataFault instead
    and nothing is overwritten.
    """
    feeds = union_feeds(*crawl_lists).select(
        "source_id", col("product").alias("listed_under"), strip("url").alias("url")
    )
    responses = get_final_responses(request_pages(feeds, manners, mirror))
    with small_arrow_batches(warehouse.spark):
        pages = materialize(
            with_page_status(
                parse_page_outlines(responses.select("url", "error", "html"))
            )
        )
    tagged = tag_product(feeds.join(pages, "url", "left"), col("listed_under"))
    reason = coalesce("error", "status", lit("bad_url")).alias("reason")
    invalid_feeds = tagged.select("source_id", "product", "url", reason).filter(
        "reason != 'ok'"
    )
    if strict:
        require_empty(invalid_feeds, "faulty feed")
    return run_concurrently(
        warehouse.spark,
        notes=lambda: warehouse.replace(NOTES_TABLE, extract_outline_notes(tagged)),
        faulty_feeds=lambda: warehouse.replace("faulty_feeds", invalid_feeds),
    )


def decode_raw_pages(raw_pages: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Decode ``(page_id, product, url, body)`` rows into ``pages`` and return a per-page report."""
    pages = warehouse.replace("pages", decode_pages(raw_pages))
    digest = sha2("html", 256).alias("sha256")
    return pages.select("page_id", "n_bytes", "found_by", "encoding", digest)


@intermediates()
def validate_pages(
    pages: DataFrame, warehouse: Warehouse, strict: bool = False
) -> DataFrame:
    """Write and return ``page_report``, and copy invalid pages to ``page_quarantine``.

    With ``strict``, raise DataFault after writing if any page is invalid.
    """
    is_invalid = col("status") != "ok"
    # Keep the HTML of invalid pages to avoid rereading and joining the crawl data.
    with small_arrow_batches(warehouse.spark):
        validated = materialize(
            with_page_status(parse_page_outlines(pages, keep_html=True))
            .withColumn("html", when(is_invalid, col("html")))
            .drop("outline")
        )
    invalid_pages = validated.filter(is_invalid).select(*pages.columns, "status")
    outputs = run_concurrently(
        warehouse.spark,
        report=lambda: warehouse.replace("page_report", validated.drop("url", "html")),
        quarantine=lambda: warehouse.replace("page_quarantine", invalid_pages),
    )
    if strict:
        require_empty(invalid_pages.drop("html"), "faulty page")
    return outputs["report"]
