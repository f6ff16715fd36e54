"""Flatten HTML pages into element tables, with window helpers for custom extraction rules."""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, inline, last, when
from pyspark.sql.types import ArrayType

from notecast.functions.text import class_tokens
from notecast.kernels.markup import list_elements
from notecast.operators.extraction import SECTION_CLASS, parse_html
from notecast.schemas import BOOLEAN, INT, STRING, struct

ELEMENTS_SCHEMA = ArrayType(
    struct(
        pos=INT,
        tag=STRING,
        id=STRING,
        classes=STRING,
        text=STRING,
        in_section=BOOLEAN,
        closed_by=STRING,
    )
)


def _text_chars(elements: list[tuple] | None) -> int:
    text_index = ELEMENTS_SCHEMA.elementType.names.index("text")
    return sum(len(element[text_index]) for element in elements or ())


def extract_elements(pages: DataFrame, section_class: str = SECTION_CLASS) -> DataFrame:
    """Return one row per ``h2``, ``div`` and ``p`` element, preceded by all page columns but ``html``.

    ``closed_by`` is ``end_tag`` for well-formed markup. Otherwise it records what implicitly closed
    the element: ``next_block``, ``other_heading``, ``parent_end`` or ``page_end``.
    """
    parse = partial(list_elements, section_class=section_class)
    parsed_pages = parse_html(
        pages, "elements", ELEMENTS_SCHEMA, parse, chars=_text_chars
    )
    elements = parsed_pages.select(*pages.drop("html").columns, inline("elements"))
    return elements.withColumn("classes", class_tokens("classes"))


def forward_fill_heading(elements: DataFrame, page: str = "page_id") -> DataFrame:
    """Forward-fill ``heading_text`` and ``heading_id`` from the most recent in-section ``h2``."""
    running_window = (
        Window.partitionBy(page)
        .orderBy("pos")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    # Fill text and id as one struct so a null id is not filled from an earlier heading.
    heading = when(col("in_section") & (col("tag") == "h2"), F.struct("text", "id"))
    filled_df = elements.withColumn(
        "_heading", last(heading, True).over(running_window)
    )
    return filled_df.withColumns(
        {"heading_text": col("_heading.text"), "heading_id": col("_heading.id")}
    ).drop("_heading")


def with_next_paragraph(elements: DataFrame, page: str = "page_id") -> DataFrame:
    """Add ``description``, the text of the page's first ``p`` after each element's start tag."""
    # A running frame in reverse order is linear; an UNBOUNDED FOLLOWING frame would be quadratic.
    reverse_window = Window.partitionBy(page).orderBy(desc("pos"))
    paragraph = when(col("tag") == "p", col("text"))
    next_paragraph = last(paragraph, True).over(
        reverse_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return elements.withColumn("description", next_paragraph)


def filter_section_blocks(elements: DataFrame) -> DataFrame:
    """Return the ``div`` elements inside the section.

    Apply this after the window transformations, which depend on the other elements.
    """
    return elements.filter(col("in_section") & (col("tag") == "div"))
