"""Tests that Python worker memory usage stays bounded regardless of task input size."""

from collections import Counter

import pytest

from notecast.kernels.download import Response
from notecast.kernels.markup import list_elements
from notecast.operators import elements
from notecast.operators.extraction import parse_html
from notecast.queries.index import QUERIES
from notecast.schemas import INT
from notecast.sources.requests import Manners, crawl_urls
from tests.support.large_pages import only_small_batches, page_count


@pytest.mark.parametrize(
    "name, rows_per_page",
    [
        ("extract_notes", 1),
        ("edition_changes", 1),
        ("validate_pages", 1),
        ("note_changes", 0),
        ("note_history", 1),
        ("merge_page_updates", 2),
        ("stream_new_notes", 1),
        ("timeline_job", 1),
        ("refresh_notes_stream", 1),
        ("refresh_forecast_stream", 0),
    ],
)
def test_jobs_process_pages_in_small_batches(spark, large_folder, name, rows_per_page):
    with only_small_batches():
        assert QUERIES[name](spark, large_folder).count() == rows_per_page * page_count(
            spark
        )


@pytest.mark.parametrize(
    "name, rows_per_page",
    [
        ("element_context", 3),
        ("extract_elements", 3),
        ("note_blocks", 1),
        ("heading_index", 1),
        ("check_permalinks", 1),
    ],
)
def test_reports_process_pages_in_small_batches(
    spark, large_folder, name, rows_per_page
):
    original_conf = spark.conf.getAll
    with only_small_batches():
        rows = QUERIES[name](spark, large_folder).collect()
    assert len(rows) == rows_per_page * page_count(spark)
    assert spark.conf.getAll == original_conf


def test_parse_html_returns_one_row_per_empty_duplicate_or_large_page(spark):
    large_html = "é" * (3 << 20)
    rows = [
        (None, None),
        (None, None),
        (1, ""),
        (2, large_html),
        (3, "x" * 999),
        (3, "x" * 999),
    ]
    pages_df = spark.createDataFrame(rows, "page int, html string").coalesce(1)
    parsed_df = parse_html(pages_df, "chars", INT, len, keep_html=True)
    assert parsed_df.columns == ["page", "html", "chars"]
    expected = [
        (page, html, None if html is None else len(html)) for page, html in rows
    ]
    assert Counter(map(tuple, parsed_df.collect())) == Counter(expected)


def test_crawl_limits_large_response_bodies_in_memory(spark):
    class TrackedBody(str):
        held = 0

        def __init__(self, text: str):
            TrackedBody.held += 1

        def __del__(self):
            TrackedBody.held -= 1

    def transport(request):
        # The fake response uses http_status to report how many bodies are in worker memory.
        return Response(None)._replace(
            html=TrackedBody("x" * (1 << 20)), http_status=TrackedBody.held
        )

    urls_df = spark.range(20).selectExpr("'https://docs.example/' || id AS url")
    log = crawl_urls(urls_df, transport, Manners(pause=0, tasks=1))
    rows = log.selectExpr("length(html) AS size", "http_status AS held").collect()
    assert [row.size for row in rows] == [1 << 20] * 20
    assert max(row.held for row in rows) <= 8


@pytest.mark.parametrize(
    "name, tables", [("repair_broken_markup", 2), ("element_context", 1)]
)
def test_parsing_limits_deeply_nested_pages_in_memory(
    spark, tmp_path, monkeypatch, name, tables
):
    class TrackedElements(list):
        held = 0

        def __init__(self, html: str, section_class: str):
            TrackedElements.held += 1
            parsed = list_elements(html, section_class)
            super().__init__(
                (pos, tag, str(TrackedElements.held), *rest)
                for pos, tag, _, *rest in parsed
            )

        def __del__(self):
            TrackedElements.held -= 1

    # Synthetic malformed markup: 9 kB of HTML that expands to 1.2 MB of element text.
    html_expr = "repeat('<div>', 200) || rpad(string(id), 6000, '.') AS html"
    num_pages = 6 * spark.sparkContext.defaultParallelism
    for i, table in enumerate(["release_pages", "pages"]):
        ids_df = spark.range(i * num_pages, (i + 1) * num_pages, numPartitions=1)
        ids_df.selectExpr("id AS page_id", html_expr).write.parquet(
            f"{tmp_path}/{table}.parquet"
        )
    monkeypatch.setattr(elements, "list_elements", TrackedElements)
    result = QUERIES[name](spark, str(tmp_path))
    has_full_text = "text = rpad(string(page_id), 6000, '.')"
    [(full_text_count, peak_pages)] = result.selectExpr(
        f"count_if({has_full_text})", "max(int(id))"
    ).collect()
    assert full_text_count == 200 * num_pages * tables
    assert peak_pages <= 4
