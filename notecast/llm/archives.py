"""Convert legacy ARC crawl archives to WARC 1.1 and read WARC files.

I/O uses Spark's built-in readers and writers, so any Spark-supported storage works and a failed
task leaves no partial file. Each task holds one compressed file in memory at a time.
"""

import base64
import hashlib
import posixpath
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    format_string,
    length,
    lit,
    regexp_replace,
    rpad,
    sha1,
    struct,
    translate,
    unhex,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from notecast.llm.kernels.archives import (
    arc_records,
    compress_gzip_members,
    warc_records,
)
from notecast.llm.steps import store
from notecast.sources.files import intermediates

RECORD_SCHEMA = """file string, offset long, fault string, head binary, payload binary,
    payload_digest string, head_digest string, block_digest string"""
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# The namespace of name-based UUIDs for URLs (RFC 4122).
URL_NAMESPACE = "6ba7b8119dad11d180b400c04fd430c8"
BATCH_BYTES = 4 << 20
RECORDS_PER_FILE = 10_000
MAX_CONCURRENT_RENAMES = 32


def _base32_sha1(*parts: bytes) -> str:
    return base64.b32encode(hashlib.sha1(b"".join(parts)).digest()).decode()


def _read_records(
    spark: SparkSession,
    path: str,
    parse_records: Callable[[bytes], Iterator[dict]],
    extra_ddl: str,
) -> DataFrame:
    schema = StructType.fromDDL(f"{RECORD_SCHEMA}, {extra_ddl}")
    arrow_schema = to_arrow_schema(schema)

    def parse_file(file: str, content: bytes) -> Iterator[pa.RecordBatch]:
        rows, batch_offset = [], 0
        for record in parse_records(content):
            if "payload" in record:
                head, payload = record["head"], record["payload"]
                record["payload_digest"] = _base32_sha1(payload)
                record["head_digest"] = _base32_sha1(head)
                record["block_digest"] = _base32_sha1(head, payload)
            if record["offset"] - batch_offset > BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                rows, batch_offset = [], record["offset"]
            rows.append(record | {"file": file})
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch["path"], batch["content"]):
                yield from parse_file(file.as_py(), content.as_py())

    files = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    return files.select("path", "content").mapInArrow(parse_partition, schema)


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read ARC v1 and v2 files from ``path``, returning one row per capture.

    Columns are ``file``, ``offset``, the header's ``url``, ``ip``, ``date`` and ``content_type``,
    the HTTP ``head``, the ``payload`` and their Base32 SHA-1 digests. Corrupt records are reported
    in ``fault`` instead of failing the read; their payload is null unless partially readable.
    """
    header_ddl = "url string, ip string, date string, content_type string"
    return _read_records(spark, path, arc_records, header_ddl)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read WARC files from ``path``, returning one row per record.

    The schema matches ``read_arc``, with the ARC header columns replaced by ``fields`` (all headers,
    keyed by lowercase name), ``record_type``, ``record_id`` and ``refers_to``. ``intact`` indicates
    whether the block matches its declared SHA-1 digest, and is null if none is declared.
    """
    fields = col("fields")
    declared_digest = fields["warc-block-digest"]
    actual_digest = concat(lit("sha1:"), "block_digest")
    return _read_records(
        spark, path, warc_records, "fields map<string, string>"
    ).withColumns(
        {
            "record_type": fields["warc-type"],
            "record_id": fields["warc-record-id"],
            "refers_to": fields["warc-refers-to"],
            "intact": when(
                declared_digest.startswith("sha1:"), declared_digest == actual_digest
            ),
        }
    )


def resolve_revisits(records: DataFrame, label: Column) -> DataFrame:
    """Summarize each ``read_warc`` record under its ``label``, resolving revisits to originals.

    The result includes ``record_type``, ``intact``, ``payload_bytes`` and ``payload_digest``. For a
    revisit, the two payload columns describe the original record and ``refers_to`` is that record's
    label; all three are null if the original is missing.
    """
    is_revisit = col("record_type").eqNullSafe("revisit")
    metadata = store(
        records.select(
            label.alias("label"),
            when(is_revisit, col("refers_to"))
            .otherwise(col("record_id"))
            .alias("holder"),
            struct(
                label.alias("label"),
                length("payload").cast("long").alias("payload_bytes"),
                "payload_digest",
            ).alias("own"),
            "record_type",
            "intact",
        )
    )
    originals = store(
        metadata.where(~is_revisit).groupBy("holder").agg(F.min("own").alias("held"))
    )
    resolved = when(is_revisit, col("held")).otherwise(col("own"))
    return metadata.join(originals, "holder", "left").select(
        "label",
        *(resolved[name].alias(name) for name in ("payload_bytes", "payload_digest")),
        "record_type",
        when(is_revisit, col("held.label")).alias("refers_to"),
        "intact",
    )


def write_gzip_records(records: DataFrame, folder: str, extension: str) -> None:
    """Write a DataFrame with one binary column to a new ``folder``, one gzip member per row.

    The text writer passes bytes through but always appends a line separator. Each member ends with
    a zero byte, so that byte is stripped and used as the separator.
    """

    @arrow_udf("binary")
    def compress(values: pa.Array) -> pa.Array:
        return pa.array(
            [compress_gzip_members(value.as_py())[:-1] for value in values], pa.binary()
        )

    compressed = records.select(compress(records[0]).cast("string"))
    writer = compressed.write.option("maxRecordsPerFile", RECORDS_PER_FILE)
    writer.text(folder, compression="none", lineSep="\0")
    spark = records.sparkSession
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
    fs = hadoop_path(folder).getFileSystem(spark._jsc.hadoopConfiguration())

    def rename_part_file(status) -> None:
        stem, suffix = posixpath.splitext(status.getPath().toString())
        if suffix == ".txt" and not fs.rename(
            status.getPath(), hadoop_path(stem + extension)
        ):
            raise OSError(f"could not rename {stem}{suffix}")

    with ThreadPoolExecutor(MAX_CONCURRENT_RENAMES) as pool:
        list(pool.map(rename_part_file, fs.listStatus(hadoop_path(folder))))


def _record_id(name: Column) -> Column:
    """Build a version 5 UUID from ``name``, so record IDs are deterministic across reruns."""
    sha = sha1(concat(unhex(lit(URL_NAMESPACE)), name.cast("binary")))
    variant = translate(sha.substr(17, 1), "0123456789abcdef", "89ab" * 4)
    parts = [
        sha.substr(1, 8),
        sha.substr(9, 4),
        sha.substr(14, 3),
        variant,
        sha.substr(18, 3),
    ]
    return format_string("<urn:uuid:%s-%s-5%s-%s%s-%s>", *parts, sha.substr(21, 12))


def _add_warc_identifiers(captures: DataFrame, precedence: Column) -> DataFrame:
    """Add the WARC ``record_id``, ``warc_date`` and ``uri`` to each capture."""
    padded_date = rpad("date", 14, "0")
    iso_date = regexp_replace(
        padded_date, r"^(\d{4})(..)(..)(..)(..)(..)$", "$1-$2-$3T$4:$5:$6"
    )
    valid_date = when(
        iso_date.try_cast("timestamp_ntz").isNotNull(), iso_date
    ).otherwise("1970-01-01T00:00:00")
    record_key = concat_ws(" ", "file", "offset", "url", "date", "block_digest")
    return captures.select(
        *("file", "offset", "ip", "content_type", "fault", "head", "payload"),
        *("payload_digest", "head_digest", "block_digest"),
        precedence.alias("precedence"),
        _record_id(record_key).alias("record_id"),
        concat(valid_date, lit("Z")).alias("warc_date"),
        regexp_replace(coalesce("url", lit("about:blank")), r"\s", "%20").alias("uri"),
    )


def _find_revisits(metadata: DataFrame, min_bytes: int) -> DataFrame:
    """Map each ``record_id`` with a duplicate payload to its ``original`` capture."""
    candidates = metadata.where(col("fault").isNull() & (col("size") >= min_bytes))
    original = F.min(struct("precedence", "record_id", "uri", "warc_date"))
    groups = candidates.groupBy("payload_digest").agg(
        original.alias("original"), count("*").alias("n")
    )
    return (
        candidates.join(store(groups.where("n > 1")), "payload_digest")
        .where("record_id != original.record_id")
        .select("record_id", col("original").dropFields("precedence").alias("original"))
        .distinct()
    )


def _build_warc_record() -> Column:
    """Serialize a capture as a WARC record. Revisits keep the HTTP headers but omit the payload."""
    is_revisit = col("original").isNotNull()
    is_http = length("head") > 0
    is_response = is_http | col("uri").startswith("dns:")
    block = when(is_revisit, col("head")).otherwise(concat("head", "payload"))
    block_digest = when(is_revisit, col("head_digest")).otherwise(col("block_digest"))
    record_type = (
        when(is_revisit, "revisit").when(is_response, "response").otherwise("resource")
    )
    fields = {
        "WARC-Type": record_type,
        "WARC-Record-ID": col("record_id"),
        "WARC-Date": col("warc_date"),
        "WARC-Target-URI": col("uri"),
        "WARC-IP-Address": when(~col("ip").isin("-", "0", "0.0.0.0"), col("ip")),
        "WARC-Profile": when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": col("original.record_id"),
        "WARC-Refers-To-Target-URI": col("original.uri"),
        "WARC-Refers-To-Date": col("original.warc_date"),
        "WARC-Truncated": when(col("fault") == "truncated", "unspecified"),
        "WARC-Payload-Digest": concat(lit("sha1:"), "payload_digest"),
        "WARC-Block-Digest": concat(lit("sha1:"), block_digest),
        "Content-Type": when(is_http, "application/http; msgtype=response")
        .when(col("content_type").rlike(r"^[\w.+-]+/[ -~]+\z"), col("content_type"))
        .otherwise("application/octet-stream"),
        "Content-Length": length(block).cast("string"),
    }
    lines = [concat(lit(f"{name}: "), value) for name, value in fields.items()]
    blank_line = lit(b"\r\n\r\n")
    header = concat_ws("\r\n", lit("WARC/1.1"), *lines).cast("binary")
    return concat(header, blank_line, block, blank_line)


@intermediates()
def convert_to_warc(
    captures: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    precedence: Column | None = None,
) -> DataFrame:
    """Write ``read_arc`` captures to a new ``folder`` as WARC and read them back with ``read_warc``.

    HTTP and DNS captures become response records; all others become resource records. Payloads of
    at least ``min_revisit_bytes`` are deduplicated by digest alone: the capture with the lowest
    ``precedence`` (by default the earliest) keeps its payload and the others become revisits of it.
    Null precedence sorts first, and ties are broken by the lowest record ID.

    Empty payloads get no special handling. Truncated captures are flagged and excluded from
    deduplication. Rows with a null payload only report errors, which ``read_conversion_errors``
    returns afterwards. Very large payloads are written in full across multiple gzip members. A null
    or invalid date defaults to the Unix epoch and a null URL to about:blank; a null IP address or
    content type is left unspecified. Duplicate input rows are each written. Empty input produces no
    records, and extra columns are ignored.
    """
    sort_key = rpad("date", 14, "0") if precedence is None else precedence
    records = _add_warc_identifiers(captures, sort_key)
    metadata = store(
        records.select(
            *("file", "offset", "fault", length("payload").alias("size")),
            *("payload_digest", "precedence", "record_id", "uri", "warc_date"),
        )
    )
    revisits = store(_find_revisits(metadata, min_revisit_bytes))
    joined = records.where(col("payload").isNotNull()).join(
        revisits, "record_id", "left"
    )
    write_gzip_records(
        joined.select(_build_warc_record().alias("record")), folder, ".warc.gz"
    )
    errors = metadata.select("file", "offset", "fault").dropna(subset="fault")
    errors.write.parquet(f"{folder}/_faults/rows")
    return read_warc(captures.sparkSession, folder)


def read_conversion_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``file``, ``offset`` and ``fault`` of each error from a conversion to ``folder``."""
    return spark.read.parquet(f"{folder}/_faults/rows")
