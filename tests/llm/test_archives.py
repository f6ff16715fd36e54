"""Tests for ARC and WARC handling. All archives, including corrupt ones, are synthetic."""

import base64
import gzip
import hashlib
import uuid
import zlib

import pytest
from pyspark.sql.functions import col, lit

from notecast.llm.archives import (
    convert_to_warc,
    read_arc,
    read_conversion_errors,
    resolve_revisits,
)
from notecast.llm.kernels.archives import (
    MAX_MEMBER_BYTES,
    arc_records,
    compress_gzip_members,
    warc_records,
)
from tests.llm import support

HTTP_HEADER = b"HTTP/1.0 200 OK\r\nServer: test\r\n\r\n"
# Invalid UTF-8, plus lines that look like the start of another record.
ADVERSARIAL_BODY = (
    bytes(range(256))
    + b"\n\nhttp://x/ 1.1.1.1 20000101000000 text/html 3\nWARC/1.1\r\n\r\n"
)
LARGE_BODY = b"z" * 10**7


def record(header: str, block: bytes) -> bytes:
    return f"{header} {len(block)}\n".encode() + block + b"\n"


ARC_V1_RECORDS = [
    record(
        "filedesc://one.arc 0.0.0.0 19960923142103 text/plain",
        b"1 0 test\nURL and so on\n",
    ),
    record(
        "http://a.example/x y 10.0.0.1 19961104142103 text/html; charset=x",
        HTTP_HEADER + ADVERSARIAL_BODY,
    ),
    record("ftp://b.example/f 10.0.0.2 199611041421 no-type", b"file\r\n\r\nbody"),
    record("http://c.example/ - 19961399000000 text/html", HTTP_HEADER),
]
ARC_V2_RECORDS = [
    record(
        "filedesc://two.arc 0.0.0.0 19970101000000 text/plain 200 - - 0 two.arc",
        b"2 0 test\n",
    ),
    record(
        "http://d.example/ 10.0.0.4 19970102030405 text/html 200 ab - 9 2.arc",
        HTTP_HEADER + ADVERSARIAL_BODY,
    ),
    record(
        "http://e.example/ 10.0.0.5 19970102030406 text/html 200 - - 200 two.arc",
        HTTP_HEADER,
    ),
    record(
        "http://f.example/ 10.0.0.6 19970102030407 text/html 200 - - 300 2.arc",
        HTTP_HEADER + LARGE_BODY,
    ),
]


def sha1(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


@pytest.fixture
def captures(spark, tmp_path):
    (tmp_path / "arc").mkdir()
    truncated = record(
        "http://g.example/ 10.0.0.7 19961104142103 text/html", HTTP_HEADER + b"lost"
    )[:-5]
    (tmp_path / "arc/one.arc").write_bytes(
        b"".join(ARC_V1_RECORDS) + b"noise\nmore noise\n" + truncated
    )
    (tmp_path / "arc/two.arc.gz").write_bytes(
        b"".join(map(gzip.compress, ARC_V2_RECORDS))
    )
    return read_arc(spark, str(tmp_path / "arc"))


def test_converts_arc_v1_and_v2_to_equivalent_warc_records(captures, tmp_path):
    written = convert_to_warc(
        support.with_conflicting_columns(captures), str(tmp_path / "warc")
    )
    rows = {row.fields["warc-target-uri"]: row for row in written.collect()}
    assert {
        uri: (r.record_type, r.fields["warc-date"], r.payload)
        for uri, r in rows.items()
    } == {
        "http://a.example/x%20y": (
            "response",
            "1996-11-04T14:21:03Z",
            ADVERSARIAL_BODY,
        ),
        "ftp://b.example/f": ("resource", "1996-11-04T14:21:00Z", b"file\r\n\r\nbody"),
        "http://c.example/": ("response", "1970-01-01T00:00:00Z", b""),
        "http://d.example/": ("revisit", "1997-01-02T03:04:05Z", b""),
        "http://e.example/": ("revisit", "1997-01-02T03:04:06Z", b""),
        "http://f.example/": ("response", "1997-01-02T03:04:07Z", LARGE_BODY),
        "http://g.example/": ("response", "1996-11-04T14:21:03Z", b""),
    }
    revisit = rows["http://d.example/"]
    assert revisit.refers_to == rows["http://a.example/x%20y"].record_id
    assert (revisit.head, revisit.fields["warc-payload-digest"]) == (
        HTTP_HEADER,
        f"sha1:{sha1(ADVERSARIAL_BODY)}",
    )
    truncated = [uri for uri, row in rows.items() if "warc-truncated" in row.fields]
    assert truncated == ["http://g.example/"]
    assert all(row.intact and row.fault is None for row in rows.values())
    ids = {uuid.UUID(row.record_id.strip("<>")) for row in rows.values()}
    assert len(ids) == len(rows) and {record_id.version for record_id in ids} == {5}


def test_files_have_one_gzip_member_per_record_and_are_reproducible(captures, tmp_path):
    def convert_and_read_members(folder) -> list[bytes]:
        convert_to_warc(captures, str(folder))
        members = []
        for remaining in (path.read_bytes() for path in folder.glob("*.warc.gz")):
            while remaining:
                decompressor = zlib.decompressobj(31)
                members.append(decompressor.decompress(remaining))
                remaining = decompressor.unused_data
        return sorted(members)

    first_run = convert_and_read_members(tmp_path / "first")
    assert len(first_run) == 7 and first_run == convert_and_read_members(
        tmp_path / "second"
    )
    assert all(
        member.startswith(b"WARC/1.1\r\n") and member.endswith(b"\r\n\r\n")
        for member in first_run
    )


def test_revisits_respect_precedence_and_min_size(captures, tmp_path):
    written = convert_to_warc(
        captures, str(tmp_path / "warc"), 1, -col("date").cast("long")
    )
    resolved = resolve_revisits(written, col("fields")["warc-target-uri"])
    assert [
        tuple(row) for row in resolved.filter("record_type = 'revisit'").collect()
    ] == [
        (
            "http://a.example/x%20y",
            len(ADVERSARIAL_BODY),
            sha1(ADVERSARIAL_BODY),
            "revisit",
            "http://d.example/",
            True,
        )
    ]


def test_handles_null_header_fields_and_duplicate_rows(captures, tmp_path):
    nulls = dict.fromkeys(
        ["url", "ip", "date", "content_type"], lit(None).cast("string")
    )
    capture = captures.filter("url LIKE 'ftp%'").withColumns(nulls)
    rows = convert_to_warc(capture.union(capture), str(tmp_path / "warc")).collect()
    assert [
        (row.record_type, row.fields["warc-target-uri"], row.intact) for row in rows
    ] == [("resource", "about:blank", True)] * 2


def test_empty_input_produces_no_records(captures, tmp_path):
    assert convert_to_warc(captures.limit(0), str(tmp_path / "warc")).collect() == []


def test_reports_corrupt_records_and_continues_reading():
    def get_faults(records) -> list:
        return [parsed["fault"] for parsed in records]

    corrupt_arc = (
        ARC_V1_RECORDS[0] + b"junk\njunk\n" + ARC_V1_RECORDS[2] + ARC_V1_RECORDS[1][:-9]
    )
    assert get_faults(arc_records(corrupt_arc)) == ["bad_header", None, "truncated"]
    truncated_gzip = b"".join(map(gzip.compress, ARC_V2_RECORDS[:3]))[:-20]
    assert get_faults(arc_records(truncated_gzip)) == [None, "bad_gzip"]
    warc = b"junk\nWARC/1.0\r\nContent-Length: 2\r\n\r\nok\r\n\r\n"
    warc += b"WARC/1.0\r\nContent-Length: 9\r\n\r\nx"
    assert get_faults(warc_records(warc)) == ["bad_header", None, "truncated"]


def test_corrupt_gzip_member_does_not_affect_other_captures(spark, tmp_path):
    header = "http://a.example/{} 10.0.0.4 19970102030405 text/html 200 - - 9 2.arc"
    members = [
        gzip.compress(record(header.format(n), HTTP_HEADER + b"%d" % n))
        for n in range(100)
    ]
    expected = [b"%d" % n for n in range(100) if n != 3]
    for offset in (0, *range(10, len(members[3]) - 9), len(members[3]) - 1):
        corrupted = (
            members[3][:offset]
            + bytes([members[3][offset] ^ 0x55])
            + members[3][offset + 1 :]
        )
        content = b"".join(
            [gzip.compress(ARC_V2_RECORDS[0]), *members[:3], corrupted, *members[4:]]
        )
        assert [
            parsed["payload"] for parsed in arc_records(content) if not parsed["fault"]
        ] == expected

    (tmp_path / "damaged.arc.gz").write_bytes(content + bytes(9))
    folder = str(tmp_path / "warc")
    assert (
        convert_to_warc(read_arc(spark, f"{tmp_path}/damaged.arc.gz"), folder).count()
        == 99
    )
    assert [row.fault for row in read_conversion_errors(spark, folder).collect()] == [
        "bad_gzip"
    ]


@pytest.mark.parametrize("size", [0, 1, MAX_MEMBER_BYTES, MAX_MEMBER_BYTES + 1])
def test_gzip_members_end_with_zero_byte(size):
    compressed = compress_gzip_members(b"x" * size)
    assert compressed[-1] == 0 and gzip.decompress(compressed) == b"x" * size
