"""Tests for fetching and loading pages, using synthetic responses and no network access."""

import hashlib
import io
import json
import time
from datetime import date
from email import message_from_string
from unittest.mock import patch
from urllib.error import HTTPError, URLError
from urllib.parse import quote
from urllib.request import HTTPHandler
from urllib.response import addinfourl

import pytest

from notecast import schemas
from notecast.errors import DataFault
from notecast.kernels import download
from notecast.kernels.encodings import decode_page
from notecast.plans.crawl import crawl, decode_raw_pages, load_sources
from notecast.plans.notes import load_saved_pages
from notecast.sources.tables import read_parquet
from notecast.sources.web import fetch_pages
from tests.support.compare import assert_same_rows
from tests.support.odd_tables import make_page


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def response(body: bytes, charset: str = "utf-8") -> io.BytesIO:
    stream = io.BytesIO(body)
    stream.headers = message_from_string(f"Content-Type: text/html; charset={charset}")
    return stream


def test_crawl_stores_bodies_and_reports_failures(spark, warehouse, tmp_path):
    site = {"https://a.example": "Grüße\r\n", "https://empty.example": ""}
    for url, body in site.items():
        (tmp_path / sha256(url)).write_bytes(body.encode())
    urls = [
        " https://a.example\n",
        "https://a.example/",
        "https://empty.example",
        "https://A.example",
    ]
    sources = [(source_id, "a", url) for source_id, url in enumerate(urls * 200)]

    report_df = crawl(
        spark.createDataFrame(sources, schemas.SOURCES),
        warehouse,
        mirror=tmp_path.as_uri(),
    )

    outcomes = {
        url: (None, len(body.encode()), sha256(body)) for url, body in site.items()
    }
    not_found = ("not_found", None, None)
    assert_same_rows(
        report_df,
        [
            (n, "a", u.strip(), *outcomes.get(u.strip(), not_found))
            for n, _, u in sources
        ],
    )
    stored_df = read_parquet(spark, warehouse.path("pages"), schemas.PAGES)
    assert_same_rows(
        stored_df, [(n, "a", u.strip(), site.get(u.strip())) for n, _, u in sources]
    )


def test_fetch_pages_rejects_local_file_and_empty_urls(spark, tmp_path):
    (tmp_path / "private").write_text("Not a page.")
    sources_df = spark.createDataFrame(
        [((tmp_path / "private").as_uri(),), ("",), (None,)], "url string"
    )
    assert_same_rows(
        fetch_pages(sources_df).select("error", "html"), [("bad_url", None)] * 3
    )


@pytest.mark.parametrize(
    ("failure", "error"),
    [
        (HTTPError("", 404, "", None, None), "not_found"),
        (HTTPError("", 503, "", None, None), "http_503"),
        (URLError(TimeoutError()), "timeout"),
        (URLError(ConnectionRefusedError()), "unreachable"),
        (ValueError(), "bad_url"),
    ],
)
def test_download_maps_exceptions_to_error_codes(failure, error):
    expected = download.Response(error, http_status=getattr(failure, "code", None))
    with patch.object(download, "urlopen", side_effect=failure) as mock_urlopen:
        assert download.download("https://a.example", 2.5) == expected
    assert mock_urlopen.call_args.kwargs["timeout"] == 2.5


@pytest.mark.parametrize(
    ("value", "seconds"),
    [
        ("120", 120),
        ("Thu, 01 Jan 1970 00:10:00 GMT", 540),
        ("Thu, 01 Jan 1970 00:00:00 GMT", 0),
        *[
            (invalid, None)
            for invalid in ("", "-1", "soon", "Thu, 01 Jan 99999 00:00:00 GMT")
        ],
    ],
)
def test_download_parses_retry_after_header(value, seconds):
    http_error = HTTPError(
        "", 429, "", message_from_string(f"Retry-After: {value}"), None
    )
    with patch.object(download, "urlopen", side_effect=http_error), patch(
        "time.time", lambda: 60
    ):
        assert download.download("https://a.example", 1).retry_after == seconds


def test_download_reports_redirect_without_following_it():
    redirect = addinfourl(
        io.BytesIO(), message_from_string("Location: ../new page"), "", 301
    )
    redirect.msg = "Moved"
    with patch.object(HTTPHandler, "do_open", return_value=redirect) as mock_do_open:
        result = download.download("http://a.example/x/y", 1)
    assert (result.location, mock_do_open.call_count) == (
        "http://a.example/new%20page",
        1,
    )


def test_download_times_out_on_unbounded_body():
    unbounded_response = response(b"")
    unbounded_response.read1 = lambda size: time.sleep(0.01) or b"."
    with patch.object(download, "urlopen", return_value=unbounded_response):
        assert download.download("https://a.example", 0.05).error == "timeout"


def test_download_reports_truncated_body():
    truncated_response = response(b"<p>Half")
    truncated_response.length = 100
    with patch.object(download, "urlopen", return_value=truncated_response):
        assert download.download("https://a.example", 1).error == "cut_off"


@pytest.mark.parametrize(
    ("charset", "body", "html"),
    [
        (";charset=latin-1", b"\xe9", "é"),
        (";charset=utf-8", b"<meta charset=koi8-r>\xe9", "<meta charset=koi8-r>\ufffd"),
        (";charset=latin-1", "\ufeffé".encode("utf-16be"), "é"),
        ("", b"<meta charset=windows-1252>caf\xe9", "<meta charset=windows-1252>café"),
        *[
            (f";charset={name}", "é".encode(), "é")
            for name in ("undefined", "idna", "unheard-of")
        ],
    ],
)
def test_download_decodes_body_with_declared_charset(charset, body, html):
    result = download.download(f"data:text/html{charset},{quote(body)}", 1)
    assert result[:3] == (None, html, len(body))


@pytest.mark.parametrize(
    ("body", "found_by", "encoding", "last"),
    [
        (b"\xef\xbb\xbf<meta charset=big5>\xff", "bom", "utf-8", "\ufffd"),
        (b"<META content='text/html; Charset=GBK'>\xca\xc0", "meta", "gb18030", "世"),
        (
            b"<!-- <meta charset=big5> --><meta charset='koi8-r'>\xd6",
            "meta",
            "koi8-r",
            "ж",
        ),
        (b"<meta charset=utf-16>\xc3\xa9", "meta", "utf-8", "é"),
        (b"<meta charset=rot13><meta charset=koi8-r>\xc3\xa9", "default", "utf-8", "é"),
        (b"<meta charset=\x00\xff>charset=koi8-r\x80", "default", "windows-1252", "€"),
        (b"", "default", "utf-8", ""),
    ],
)
def test_detects_encoding_from_bom_meta_tag_or_default(body, found_by, encoding, last):
    page = decode_page(body)
    assert (page.found_by, page.encoding, page.html[-1:]) == (found_by, encoding, last)


@pytest.mark.parametrize(
    ("label", "body", "text"),
    [
        ("windows-874", b"\xe4\xb7\xc2\x85", "ไทย…"),
        *[
            (label, b"\x93\xfa\x87\x40", "日①")
            for label in ("Windows-31J", "x-sjis", "shift_jis")
        ],
        ("x-gbk", b"\xca\xc0", "世"),
        *[(label, b"\xa4\xa4\x9d\xef", "中嘅") for label in ("big5-hkscs", "x-x-big5")],
        ("iso-8859-8-i", b"\xe0", "א"),
        ("x-mac-cyrillic", b"\x86", "Ж"),
        *[
            (label, b"\x8c\x63", "똠")
            for label in ("euc-kr", "ks_c_5601-1987", "windows-949")
        ],
    ],
)
def test_charset_aliases_match_browser_behavior(label, body, text):
    meta_tag = f"<meta charset={label}>"
    page = decode_page(meta_tag.encode() + body)
    assert (page.found_by, page.html) == ("meta", meta_tag + text)


def test_decoded_pages_are_stored_for_extraction(spark, warehouse):
    raw_rows = [(1, "a", "u", b"caf\xe9"), (2, "a", "v", None)]
    report_df = decode_raw_pages(
        spark.createDataFrame(raw_rows, schemas.RAW_PAGES), warehouse
    )
    assert_same_rows(
        report_df, [(1, 4, "default", "windows-1252", sha256("café")), (2, *[None] * 4)]
    )
    stored_df = spark.table(warehouse.name("pages")).select(*schemas.PAGES.names)
    assert_same_rows(stored_df, [(1, "a", "u", "café"), (2, "a", "v", None)])


def test_load_sources_extracts_notes_per_feed_and_reports_failures(
    spark, warehouse, tmp_path
):
    day = date(2021, 1, 1)
    site = {
        "good": "<meta charset=koi8-r>" + make_page((day, "Grüße")),
        "bare": "<p>Nothing.",
    }
    for url, body in site.items():
        (tmp_path / sha256(url)).write_bytes(body.encode())
    feeds = [(1, "a", "good"), (2, "a", " good")], [(3, "b", "good"), (4, "b", "bare")]
    source_dfs = [
        spark.createDataFrame(rows, schemas.SOURCES)
        for rows in (*feeds, [(5, "c", "dead")])
    ]
    outputs = load_sources(source_dfs, warehouse, mirror=tmp_path.as_uri())
    with pytest.raises(DataFault, match="not_found"):
        load_sources(source_dfs[2:], warehouse, strict=True, mirror=tmp_path.as_uri())
    assert_same_rows(
        outputs["notes"], [(day, "Fix", "Grüße", f"good#{day}", p) for p in "aab"]
    )
    assert_same_rows(
        outputs["faulty_feeds"],
        [(4, "b", "bare", "no_section"), (5, "c", "dead", "not_found")],
    )


def test_load_saved_pages_reads_whole_files_and_reports_stats(
    spark, warehouse, tmp_path
):
    old_date = date(2021, 1, 1)
    new_date = date(2021, 2, 2)
    files = {
        "a b+c%41.html": make_page((new_date, "two\r\nlines"), (old_date, "Grüße")),
        "plain.html": "Nothing.",
    }
    (tmp_path / "saved" / "deeper").mkdir(parents=True)
    for name, html in (
        files | {"unlisted.html": make_page((old_date, "Ignored."))}
    ).items():
        (tmp_path / "saved" / "deeper" / name).write_bytes(html.encode())
    manifest_lines = [
        json.dumps(
            {"file": f"deeper/{name}", "page_id": page_id, "product": "a", "url": "u"}
        )
        for page_id, name in enumerate([*files, "missing.html"])
    ]
    (tmp_path / "manifest.json").write_text("\n".join(manifest_lines))

    report_df = load_saved_pages(
        str(tmp_path / "saved"), str(tmp_path / "manifest.json"), warehouse
    )

    sizes = [len(html.encode()) for html in files.values()]
    assert_same_rows(
        report_df,
        [
            (0, "a", sizes[0], 2, old_date, new_date),
            (1, "a", sizes[1], 0, None, None),
            (2, "a", None, 0, None, None),
        ],
    )
    assert_same_rows(
        spark.table(warehouse.name("notes")),
        [
            (new_date, "Fix", "two\r\nlines", f"u#{new_date}", "a"),
            (old_date, "Fix", "Grüße", f"u#{old_date}", "a"),
        ],
    )


def test_saved_pages_are_keyed_by_path_and_invalid_manifest_leaves_table_unchanged(
    spark, warehouse, tmp_path
):
    def load_files(*files: str) -> None:
        entries = [
            {
                "file": file,
                "page_id": page_id,
                "product": file.lstrip("./")[0],
                "url": "u",
            }
            for page_id, file in enumerate(files)
        ]
        (tmp_path / "manifest.json").write_text("\n".join(map(json.dumps, entries)))
        load_saved_pages(
            f"{tmp_path}/100% saved/", str(tmp_path / "manifest.json"), warehouse
        )

    for file in ("a/index.html", "b/index.html", "b/_c.html"):
        path = tmp_path / "100% saved" / file
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(make_page((date(2021, 1, 1), file)))
    load_files("a/index.html", "./b/index.html")
    invalid_manifests = {
        "no listed file": ["index.html"],
        "listed twice": ["a/index.html", "./a/index.html"],
        "hidden name": ["a/index.html", "b/_c.html"],
    }
    for expected_error, files in invalid_manifests.items():
        with pytest.raises(DataFault, match=expected_error):
            load_files(*files)
    stored_df = spark.table(warehouse.name("notes")).select("product", "description")
    assert_same_rows(stored_df, [("a", "a/index.html"), ("b", "b/index.html")])
