"""Fetch web pages on the executors."""

import hashlib
import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, length, sha2
from pyspark.sql.pandas.types import to_arrow_type

from notecast.functions.text import strip
from notecast.kernels.download import Response, download
from notecast.kernels.encodings import decode_page
from notecast.schemas import STRING, struct
from notecast.sources.requests import (
    RESPONSE,
    Manners,
    Request,
    Transport,
    get_final_responses,
    crawl_urls,
)

DECODED = struct(found_by=STRING, encoding=STRING, html=STRING)


def mirror_name(url: Column) -> Column:
    """Return the mirror file name for ``url``: its SHA-256 hex digest."""
    return sha2(url, 256)


def from_the_web(request: Request) -> Response:
    """Fetch an HTTP(S) URL. Other schemes are rejected so input URLs cannot read executor files."""
    is_allowed = re.match("(?i)https?://", request.url or "")
    return download(request.url if is_allowed else None, request.seconds)


def make_mirror_transport(mirror: str) -> Transport:
    """Return a transport that fetches ``<mirror>/<mirror_name(url)>``, always decoding as UTF-8."""

    def fetch(request: Request) -> Response:
        if request.url is None:
            return Response("bad_url")
        name = hashlib.sha256(request.url.encode()).hexdigest()
        response = download(f"{mirror}/{name}", request.seconds, "utf-8")
        return (
            response._replace(http_status=404)
            if response.error == "not_found"
            else response
        )

    return fetch


def request_pages(
    sources: DataFrame,
    policy: Manners | None = None,
    mirror: str | Transport | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Run ``crawl_urls`` on the whitespace-stripped URLs in ``sources``.

    ``mirror`` is a base URL or custom transport to use instead of the web. It bypasses the
    original hosts, so there is no delay between requests unless ``policy`` sets one.
    """
    transport = (
        make_mirror_transport(mirror)
        if isinstance(mirror, str)
        else mirror or from_the_web
    )
    policy = policy or (Manners() if mirror is None else Manners(pause=0))
    return crawl_urls(
        sources.select(strip("url").alias("url")), transport, policy, folder
    )


def with_responses(sources: DataFrame, request_log: DataFrame) -> DataFrame:
    """Strip each ``url`` and join its final ``error``, ``html``, ``n_bytes`` and ``sha256``."""
    responses = get_final_responses(request_log).withColumnRenamed("url", "_requested")
    normalized = sources.drop(*RESPONSE.names).withColumn("url", strip("url"))
    return normalized.join(responses, col("url").eqNullSafe(col("_requested"))).drop(
        "_requested"
    )


def fetch_pages(
    sources: DataFrame,
    policy: Manners | None = None,
    mirror: str | Transport | None = None,
) -> DataFrame:
    """Fetch each distinct URL once and join the pages to ``sources``. Failures only set ``error``."""
    return with_responses(sources, request_pages(sources, policy, mirror))


def decode_pages(raw_pages: DataFrame) -> DataFrame:
    """Replace the binary ``body`` with ``n_bytes``, ``found_by``, ``encoding`` and ``html``.

    The encoding is detected from the byte-order mark or ``meta`` tag. Decoding never fails, and a
    null body yields nulls.
    """
    decoded_type = to_arrow_type(DECODED)

    @arrow_udf(DECODED)
    def decode(bodies: pa.Array) -> pa.Array:
        pages = [
            decode_page(body.as_py()) if body.is_valid else None for body in bodies
        ]
        return pa.array(pages, decoded_type)

    size = length("body").cast("long").alias("n_bytes")
    return raw_pages.withColumn("page", decode("body")).select(
        *raw_pages.drop("body").columns, size, "page.*"
    )
