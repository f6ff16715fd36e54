from collections import Counter
from datetime import date

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import lit
from pyspark.sql.types import ArrayType

from notecast import schemas
from notecast.operators import elements, extraction
from notecast.queries import notes as note_queries
from notecast.queries import pages
from tests.support import by_hand
from tests.support.compare import assert_same_rows, collect_tuples
from tests.support.odd_tables import INVALID_PAGES, SAMPLE_PAGE, section


def make_single_page_df(spark, html):
    return spark.createDataFrame(
        [(1, "a", " https://example.com/a\n", html)], schemas.PAGES
    )


def test_extracts_notes_in_document_order(spark):
    june, may = date(2021, 6, 7), date(2021, 5, 5)
    assert collect_tuples(
        extraction.extract_notes(make_single_page_df(spark, SAMPLE_PAGE))
    ) == [
        (june, "Feature", "Adds PIVOT & more.", "https://example.com/a#jun7", "a"),
        (june, "Fix", "Old API retired.", "https://example.com/a#jun7", "a"),
        (
            may,
            "release-deprecated",
            "Old API retired.",
            "https://example.com/a#may5",
            "a",
        ),
        (may, "note", "Nested.", "https://example.com/a#may5", "a"),
        (may, "Issue", "Footer.", "https://example.com/a#may5", "a"),
    ]


@pytest.mark.parametrize("fault", INVALID_PAGES)
def test_error_modes_raise_drop_or_keep_invalid_rows(spark, fault):
    page_df = make_single_page_df(spark, INVALID_PAGES[fault])
    with pytest.raises(SparkRuntimeException, match="example.com/a"):
        extraction.extract_notes(page_df).count()
    assert extraction.extract_notes(page_df, "drop").isEmpty()
    assert [
        row.error for row in extraction.extract_notes(page_df, "keep").collect()
    ] == [fault]


def test_strict_mode_rejects_heading_without_id_even_without_notes(spark):
    with pytest.raises(SparkRuntimeException, match="faulty"):
        extraction.extract_notes(
            make_single_page_df(spark, section("<h2>June 7, 2021</h2>"))
        ).collect()


def test_extraction_replaces_invalid_utf8_bytes(spark):
    # The invalid byte is synthetic test data.
    html = lit(SAMPLE_PAGE.encode().replace(b"Nested", b"Nest\xffd")).cast("string")
    notes_df = extraction.extract_notes(
        make_single_page_df(spark, None).withColumn("html", html)
    )
    assert "Nest\ufffdd." in [row.description for row in notes_df.collect()]


def test_section_class_and_labels_are_configurable(spark):
    page_df = make_single_page_df(spark, SAMPLE_PAGE)
    notes_df = extraction.extract_notes(
        page_df, labels={"note": "Aside"}, section_class="docs"
    )
    assert [row.release_type for row in notes_df.collect()][2:] == [
        "release-deprecated",
        "Aside",
        "release-issue",
    ]


def test_union_of_tagged_feeds_preserves_duplicates(spark):
    feed_df = make_single_page_df(spark, SAMPLE_PAGE).select("url", "html")
    tagged_feeds = [
        extraction.tag_product(feed_df, product) for product in ("x", "y", "y")
    ]
    notes_df = extraction.extract_notes(extraction.union_feeds(*tagged_feeds))
    assert Counter(row.product for row in notes_df.collect()) == {"x": 5, "y": 10}


def test_extract_notes(spark, folder):
    expected = by_hand.extract_all_notes(by_hand.table(folder, "release_pages"))
    assert_same_rows(pages.extract_notes(spark, folder), expected)


def test_extract_elements(spark, folder):
    rows = by_hand.table(folder, "release_pages")
    expected = [
        (row["page_id"], *elem)
        for row in rows
        for elem in by_hand.elements(row["html"])
    ]
    assert_same_rows(pages.extract_elements(spark, folder), expected)


def test_repair_broken_markup(spark, folder):
    expected = [
        (source, row["page_id"], *elem)
        for source in ("release_pages", "pages")
        for row in by_hand.table(folder, source)
        for elem in by_hand.elements(row["html"])
    ]
    assert_same_rows(
        pages.repair_broken_markup(spark, folder).drop("closed_by", "repaired"),
        expected,
    )


def test_salvage_broken_pages(spark, folder):
    valid_df = (
        pages.salvage_broken_pages(spark, folder).filter("error IS NULL").drop("error")
    )
    assert_same_rows(
        valid_df, by_hand.extract_all_notes(by_hand.table(folder, "broken_pages"))
    )


def test_note_blocks(spark, folder):
    expected = [
        (
            row["page_id"],
            block_number,
            block.heading and block.heading.text,
            block.heading and block.heading.id,
            next(iter(block.classes), None),
            block.paragraph and block.paragraph.text,
            any(
                outer in block.ancestors for outer in by_hand.parse(row["html"]).blocks
            ),
            block.paragraph is not None and block not in block.paragraph.ancestors,
            next(iter(by_hand.find_block_errors(block)), None),
        )
        for row in by_hand.table(folder, "release_pages")
        for block_number, block in enumerate(by_hand.parse(row["html"]).blocks, 1)
    ]
    assert_same_rows(pages.note_blocks(spark, folder), expected)


def test_window_based_extraction_matches_note_blocks(spark, folder):
    columns = ["page_id", "heading_text", "heading_id", "description"]
    blocks_df = elements.filter_section_blocks(pages.element_context(spark, folder))
    assert_same_rows(
        blocks_df.select(columns), pages.note_blocks(spark, folder).select(columns)
    )


def test_validate_pages(spark, folder):
    expected = []
    for row in by_hand.table(folder, "release_pages"):
        page = by_hand.parse(row["html"])
        errors = Counter(
            error for block in page.blocks for error in by_hand.find_block_errors(block)
        )
        counts = [sum(heading.id is None for heading in page.headings)]
        counts += [
            errors[name]
            for name in ("no_heading", "no_class", "no_paragraph", "bad_date")
        ]
        status = "faulty" if any(counts) else "ok"
        if page.section is None:
            status = "no_html" if row["html"] is None else "no_section"
        totals = len(page.blocks), len(by_hand.notes(row))
        expected.append((row["page_id"], row["product"], status, *totals, *counts))
    assert_same_rows(pages.validate_pages(spark, folder), expected)


def test_heading_index(spark, folder):
    expected = []
    for row in by_hand.table(folder, "release_pages"):
        page = by_hand.parse(row["html"])
        for index, heading in enumerate(page.headings):
            prev_dates = [prev.date for prev in page.headings[:index] if prev.date]
            prev_anchors = {prev.id for prev in page.headings[:index]} - {None}
            expected.append(
                (
                    row["page_id"],
                    index + 1,
                    heading.date,
                    (
                        None
                        if heading.id is None
                        else f"{row['url'].strip()}#{heading.id}"
                    ),
                    sum(block.heading is heading for block in page.blocks),
                    heading.id in prev_anchors,
                    bool(prev_dates and heading.date and heading.date > prev_dates[-1]),
                )
            )
    assert_same_rows(pages.heading_index(spark, folder), expected)


def test_check_permalinks(spark, folder):
    anchors_by_url = {}
    for row in by_hand.table(folder, "release_pages"):
        if row["html"] is not None:
            headings = by_hand.parse(row["html"]).headings
            anchors_by_url.setdefault(row["url"].strip(), set()).update(
                h.id for h in headings
            )

    def get_status(link: str) -> str:
        base_url, separator, anchor = link.rpartition("#")
        if not separator or base_url not in anchors_by_url:
            return "no_page" if separator else "no_anchor"
        return "ok" if anchor in anchors_by_url[base_url] else "no_heading"

    link_counts = Counter(
        row["hyperlink"] for row in by_hand.table(folder, "release_notes")
    )
    expected = [
        (link, count, get_status(link))
        for link, count in link_counts.items()
        if link is not None
    ]
    assert_same_rows(note_queries.check_permalinks(spark, folder), expected)


def test_parse_html_limits_parsed_pages_in_memory(spark):
    class TrackedPage(list):
        held = 0

        def __init__(self, html: str):
            TrackedPage.held += 1
            super().__init__([int(html), TrackedPage.held])

        def __del__(self):
            TrackedPage.held -= 1

    html_expr = "if(id % 7 = 0, NULL, rpad(string(id % 150), 100000, ' ')) AS html"
    pages_df = spark.range(200, numPartitions=1).selectExpr("id", html_expr)
    rows = extraction.parse_html(
        pages_df, "parsed", ArrayType(schemas.INT), TrackedPage
    ).collect()
    actual = sorted((row.id, row.parsed and row.parsed[0]) for row in rows)
    assert actual == [(n, n % 150 if n % 7 else None) for n in range(200)]
    assert max(row.parsed[1] for row in rows if row.parsed) <= 12
