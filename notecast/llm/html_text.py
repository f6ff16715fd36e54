"""Extract visible text from HTML pages."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from notecast.llm.kernels.html_layout import render
from notecast.llm.kernels.html_tree import parse


def extract_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Render each page's visible content as plain text in the ``text`` column, without a shuffle.

    Block elements get their own lines, and blank lines surround paragraphs, headings, lists and
    tables. List items get markers and indentation, table cells are aligned in columns, and ``pre``
    preserves whitespace. Comments, scripts, styles, titles, templates, closed dialogs and details,
    and content hidden by the ``hidden`` attribute or an inline style are excluded. Stylesheets are
    not evaluated.

    To prevent malicious markup from inflating the output with padding, indentation is capped at 16
    levels, and alignment is limited to cells 60 characters wide, 40 columns and 8 levels of table
    nesting. Beyond these limits, cells are still separated and no text is lost.

    Missing end tags are inferred and unmatched ones are ignored, so any string can be parsed. A null
    page returns null, and a page with no visible text returns "". Each row is rendered independently
    and in full. Empty input returns no rows, and other columns are preserved.
    """

    @arrow_udf("string")
    def render_visible_text(bodies: pa.Array) -> pa.Array:
        texts = (
            render(parse(body.as_py())) if body.is_valid else None for body in bodies
        )
        return pa.array(texts, pa.string(), size=len(bodies))

    return pages.withColumn("text", render_visible_text(make_valid_utf8(html_col)))
