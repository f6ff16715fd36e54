"""Extract release notes from HTML pages.

Python only parses a page's tags. Spark matches each block to its heading and paragraph and
validates the result within the page's own row, so extraction needs no shuffle.
"""

from collections.abc import Callable, Iterator, Mapping
from functools import partial, reduce
from itertools import chain, groupby
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    assert_true,
    coalesce,
    col,
    concat,
    explode,
    explode_outer,
    expr,
    format_string,
    get,
    last,
    lead,
    lit,
    posexplode,
    row_number,
    transform,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, DataType

from notecast.functions.dates import parse_heading_date
from notecast.functions.text import (
    TYPE_LABELS,
    class_tokens,
    first_class,
    permalink,
    recode_type,
)
from notecast.kernels.groups import batch_by_size
from notecast.kernels.markup import outline
from notecast.operators.formulas import derive_columns
from notecast.schemas import BOOLEAN, INT, STRING, struct

# The CSS class of the section that contains a page's release notes.
SECTION_CLASS = "releases"
# Spark caps an Arrow batch at 10,000 rows. At this many bytes per row, that is 2 MB of HTML.
HTML_BYTES_PER_ROW = 200
# As Python objects, parsed pages use several times the memory of their HTML.
HTML_BYTES_PER_BATCH = 1 << 20
# Nested elements each repeat their inner text, so the output can be far larger than the HTML.
PARSED_CHARS_PER_BATCH = 2 << 20

OUTLINE_SCHEMA = struct(
    has_section=BOOLEAN,
    headings=ArrayType(struct(id=STRING, text=STRING, blocks_before=INT)),
    blocks=ArrayType(
        struct(
            classes=STRING,
            nested=BOOLEAN,
            end=INT,
            headings_before=INT,
            paragraphs_before=INT,
        )
    ),
    paragraphs=ArrayType(struct(pos=INT, text=STRING)),
)

# Maps each required note field to the error code used when it is null, in order of precedence.
BLOCK_ERROR_CODES = {
    "heading_text": "no_heading",
    "heading_id": "no_id",
    "raw_type": "no_class",
    "description": "no_paragraph",
    "date": "bad_date",
}
# Page validation checks, as (array column, predicate matching invalid items).
PAGE_ERROR_CHECKS = {
    "headings_without_id": ("outline.headings", "item.id IS NULL"),
    "no_heading": ("_blocks", "item.heading_text IS NULL"),
    "no_class": ("_blocks", "item.raw_type IS NULL"),
    "no_paragraph": ("_blocks", "item.description IS NULL"),
    "bad_date": ("_blocks", "item.heading_text IS NOT NULL AND item.date IS NULL"),
}


def _pad_pages(pages: DataFrame) -> DataFrame:
    """Wrap each row in a ``page`` struct, followed by a null row per ``HTML_BYTES_PER_ROW`` bytes.

    Spark's own batch byte limit is a session setting, so it cannot be attached to a lazy DataFrame.
    """
    padding = expr(
        f"array_repeat(NULL, int(nvl(octet_length(html), 0) DIV {HTML_BYTES_PER_ROW}))"
    )
    return pages.select(explode(concat(array(F.struct("*")), padding)).alias("page"))


def _unpad_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
    return pa.RecordBatch.from_struct_array(batch["page"].drop_null())


def _portions(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Split a batch into chunks of at most ``HTML_BYTES_PER_BATCH`` plus one page.

    Rows are reordered so that duplicate bodies are adjacent.
    """
    bodies = batch["html"].cast(pa.large_binary())
    rank_by_hash = {}
    ranks = [
        rank_by_hash.setdefault(hash(body.as_py()), len(rank_by_hash))
        for body in bodies
    ]
    order = np.argsort(ranks, kind="stable")
    sizes = pc.binary_length(bodies).fill_null(0).to_numpy()[order]
    chunk_ids = (np.cumsum(sizes) - sizes) // HTML_BYTES_PER_BATCH
    return map(batch.take, np.split(order, np.flatnonzero(np.diff(chunk_ids)) + 1))


def _parse_bodies(bodies: pa.Array, parse: Callable) -> Iterator:
    """Yield each body's ``parse`` result, or None if null. Adjacent duplicates are parsed once."""
    for body, duplicates in groupby(bodies.cast(pa.large_binary()).to_pylist()):
        parsed = None if body is None else parse(body.decode("utf-8", "replace"))
        yield from (parsed for _ in duplicates)


def parse_html(
    pages: DataFrame,
    output_column: str,
    kind: DataType,
    parse: Callable,
    keep_html: bool = False,
    chars: Callable = lambda parsed: 0,
) -> DataFrame:
    """Replace ``html`` with its ``parse`` result in ``output_column``.

    Duplicates within a chunk are parsed once. A worker receives about 2 MB of HTML plus one page
    at a time, regardless of task size. If a result can be far larger than its HTML, ``chars`` must
    return its character count.
    """
    arrow_type = to_arrow_type(kind)
    columns_to_drop = [] if keep_html else ["html"]

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chain.from_iterable(map(_portions, map(_unpad_batch, batches))):
            results = _parse_bodies(batch["html"], parse)
            remaining = batch
            for group in batch_by_size(results, chars, PARSED_CHARS_PER_BATCH):
                rows = remaining[: len(group)]
                remaining = remaining[len(group) :]
                yield rows.append_column(
                    output_column, pa.array(group, arrow_type)
                ).drop_columns(columns_to_drop)
                # Free the results now, or they stay in memory while the next group is built.
                group.clear()

    schema = struct(pages.drop(*columns_to_drop).schema, **{output_column: kind})
    return _pad_pages(pages).mapInArrow(parse_batches, schema)


def parse_page_outlines(
    pages: DataFrame, section_class: str = SECTION_CLASS, keep_html: bool = False
) -> DataFrame:
    """Replace ``html`` with the ``outline`` used by the rest of this module, preserving nulls."""
    parse = partial(outline, section_class=section_class)
    return parse_html(pages, "outline", OUTLINE_SCHEMA, parse, keep_html)


def _headings_with_dates() -> Column:
    return transform(
        "outline.headings", lambda h: h.withField("date", parse_heading_date(h["text"]))
    )


def _blocks() -> Column:
    """Return the page's blocks, each with the nearest preceding heading and the next paragraph."""

    def enrich_block(block: Column, headings: Column) -> Column:
        heading = get(headings, block["headings_before"] - 1)
        paragraph = get("outline.paragraphs", block["paragraphs_before"])
        return F.struct(
            heading["text"].alias("heading_text"),
            heading["id"].alias("heading_id"),
            heading["date"].alias("date"),
            first_class(class_tokens(block["classes"])).alias("raw_type"),
            paragraph["text"].alias("description"),
            block["nested"].alias("nested"),
            (paragraph["pos"] >= block["end"]).eqNullSafe(True).alias("borrowed"),
        )

    def enrich_all_blocks(headings: Column) -> Column:
        return transform("outline.blocks", lambda block: enrich_block(block, headings))

    # Bind the headings to a lambda argument so they are parsed once per page, not once per block.
    return transform(array(_headings_with_dates()), enrich_all_blocks)[0]


def _block_error(block: Column) -> Column:
    errors = [
        when(block[field].isNull(), code) for field, code in BLOCK_ERROR_CODES.items()
    ]
    return coalesce(*errors)


def valid_blocks() -> Column:
    """Return the blocks of a page's ``outline`` that pass validation, or null if it has no HTML."""
    return F.filter(_blocks(), lambda block: _block_error(block).isNull())


def explode_notes(
    pages: DataFrame,
    blocks: Column,
    *passthrough_columns: str,
    labels: Mapping[str, str] = TYPE_LABELS,
) -> DataFrame:
    """Explode each page's ``blocks`` into one note per block, keeping ``passthrough_columns``."""
    pages_with_link = pages.withColumn("link", permalink("url", lit("")))
    return pages_with_link.withColumn("block", explode(blocks)).select(
        "block.date",
        recode_type(col("block.raw_type"), labels).alias("release_type"),
        "block.description",
        concat("link", "block.heading_id").alias("hyperlink"),
        "product",
        *passthrough_columns,
    )


def extract_outline_notes(
    outlines: DataFrame,
    *passthrough_columns: str,
    labels: Mapping[str, str] = TYPE_LABELS,
) -> DataFrame:
    """Return one note per valid block, followed by the page's ``passthrough_columns``."""
    return explode_notes(outlines, valid_blocks(), *passthrough_columns, labels=labels)


def note_blocks(outlines: DataFrame) -> DataFrame:
    """Return every block, numbered from 1 per page, with its raw type and its ``error`` if any.

    ``borrowed`` marks a description that was taken from outside the block.
    """
    return outlines.select("*", posexplode(_blocks()).alias("index", "block")).select(
        *outlines.drop("outline").columns,
        (col("index") + 1).alias("block_no"),
        "block.*",
        _block_error(col("block")).alias("error"),
    )


def _count_matching_sql(items: str, condition: str) -> str:
    return f"nvl(array_size(filter({items}, item -> {condition})), 0L)"


def with_page_status(outlines: DataFrame) -> DataFrame:
    """Add each page's ``status`` and its counts of blocks, valid notes and errors by type."""
    is_valid = " AND ".join(f"item.{field} IS NOT NULL" for field in BLOCK_ERROR_CODES)
    counts = {
        "blocks": _count_matching_sql("_blocks", "true"),
        "good_notes": _count_matching_sql("_blocks", is_valid),
        **{
            name: _count_matching_sql(*check)
            for name, check in PAGE_ERROR_CHECKS.items()
        },
    }
    status = f"""CASE WHEN outline IS NULL THEN 'no_html'
                      WHEN NOT outline.has_section THEN 'no_section'
                      WHEN {" + ".join(PAGE_ERROR_CHECKS)} > 0 THEN 'faulty'
                      ELSE 'ok' END"""
    with_counts = derive_columns(
        outlines.withColumn("_blocks", _blocks()), counts, {"status": status}
    )
    return with_counts.select(*outlines.columns, "status", *counts)


def _explode_notes_and_errors(
    pages_with_status: DataFrame, labels: Mapping[str, str]
) -> DataFrame:
    block, status = col("block"), col("status")
    page_error = when(status.isin("no_html", "no_section"), status)
    exploded = (
        pages_with_status.withColumn("block", explode_outer(_blocks()))
        .where(block.isNotNull() | page_error.isNotNull())
        .withColumn("error", coalesce(page_error, _block_error(block)))
    )
    return explode_notes(exploded, array(block), "error", labels=labels)


def extract_notes(
    pages: DataFrame,
    on_error: Literal["raise", "drop", "keep"] = "raise",
    labels: Mapping[str, str] = TYPE_LABELS,
    section_class: str = SECTION_CLASS,
) -> DataFrame:
    """Extract notes with a date, type and link from ``(product, url, html)`` pages.

    With ``"raise"``, an invalid page fails the job. ``"drop"`` returns only the valid notes.
    ``"keep"`` also returns invalid blocks and pages missing the section, with an ``error``.
    Notes are not deduplicated.
    """
    outlines = parse_page_outlines(
        pages.select("product", "url", "html"), section_class
    )
    if on_error == "drop":
        return extract_outline_notes(outlines, labels=labels)
    pages_with_status = with_page_status(outlines)
    status = col("status")
    if on_error == "raise":
        # The check is a filter because an unused column would be optimised away.
        error_message = format_string("cannot load page %s: %s", "url", status)
        return extract_outline_notes(
            pages_with_status.where(
                assert_true(status == "ok", error_message).isNull()
            ),
            labels=labels,
        )
    if on_error == "keep":
        return _explode_notes_and_errors(pages_with_status, labels)
    raise ValueError(f"on_error must be 'raise', 'drop' or 'keep', not {on_error!r}")


def heading_index(outlines: DataFrame) -> DataFrame:
    """List section headings by ``page_id``, flagging duplicate anchors and out-of-order dates."""
    index = col("index")
    date = col("heading.date")
    anchor = col("heading.id")
    page_window = Window.partitionBy("page_id").orderBy(index)
    anchor_window = Window.partitionBy("page_id", anchor).orderBy(index)
    previous_date = last(date, True).over(
        page_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    blocks_before = col("heading.blocks_before")
    blocks_before_next = coalesce(
        lead(blocks_before).over(page_window), col("page_blocks")
    )
    headings = outlines.select(
        "page_id",
        "url",
        array_size("outline.blocks").alias("page_blocks"),
        posexplode(_headings_with_dates()).alias("index", "heading"),
    )
    return headings.repartition("page_id").select(
        "page_id",
        (index + 1).alias("heading_no"),
        date.alias("date"),
        permalink("url", anchor).alias("permalink"),
        (blocks_before_next - blocks_before).cast("long").alias("blocks"),
        (anchor.isNotNull() & (row_number().over(anchor_window) > 1)).alias(
            "repeated_id"
        ),
        (date > previous_date).eqNullSafe(True).alias("out_of_order"),
    )


def tag_product(feed: DataFrame, product: Column | str) -> DataFrame:
    """Set a feed's ``product`` column from a literal name or a column expression."""
    return feed.withColumn("product", lit(product))


def union_feeds(*feeds: DataFrame) -> DataFrame:
    """Union feeds by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, feeds)
