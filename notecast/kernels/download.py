"""Download a single URL."""

import hashlib
import string
import time
from email.utils import mktime_tz, parsedate_tz
from http.client import HTTPException, IncompleteRead
from typing import NamedTuple
from urllib.error import HTTPError
from urllib.parse import quote, urljoin
from urllib.request import HTTPRedirectHandler, OpenerDirector, build_opener

from notecast.kernels.encodings import decode_page

REDIRECT_STATUS_CODES = (301, 302, 303, 307, 308)


class _NoRedirectHandler(HTTPRedirectHandler):
    """Disable automatic redirects: each is a new request subject to its own host's rate limit."""

    def redirect_request(self, *args) -> None:
        return None


class _Opener:
    """Send one request per call. The opener is cached but excluded from pickling.

    Its TLS settings are slow to load and cannot be pickled.
    """

    director: OpenerDirector | None = None

    def __call__(self, address: str, timeout: float):
        self.director = self.director or build_opener(_NoRedirectHandler)
        return self.director.open(address, timeout=timeout)

    def __getstate__(self) -> None:
        return None


urlopen = _Opener()


class Response(NamedTuple):
    """A download result: the decoded body with its raw size and digest, or an ``error`` code."""

    error: str | None = None
    html: str | None = None
    n_bytes: int | None = None
    sha256: str | None = None
    http_status: int | None = None
    retry_after: float | None = None
    location: str | None = None


def _fetch_body(address: str, seconds: float) -> tuple[bytes, str | None, int]:
    """Return the response body, charset and status. The deadline also aborts slow body reads."""
    deadline = time.monotonic() + seconds
    with urlopen(address, timeout=seconds) as response:
        chunks = []
        while chunk := response.read1(1 << 16):
            if time.monotonic() > deadline:
                raise TimeoutError(address)
            chunks.append(chunk)
        if getattr(response, "length", None):
            raise IncompleteRead(b"".join(chunks), response.length)
        status = getattr(response, "status", None) or 200
        return b"".join(chunks), response.headers.get_content_charset(), status


def _classify_error(exc: Exception) -> str:
    if isinstance(exc, HTTPError):
        return "not_found" if exc.code in (404, 410) else f"http_{exc.code}"
    if isinstance(exc, IncompleteRead):
        return "cut_off"
    cause = getattr(exc, "reason", exc)
    if isinstance(cause, FileNotFoundError):
        return "not_found"
    if isinstance(cause, TimeoutError):
        return "timeout"
    return "bad_url" if isinstance(exc, ValueError) else "unreachable"


def _parse_retry_after(http_error: HTTPError) -> float | None:
    """Parse the ``Retry-After`` header, given as seconds or an HTTP date, into a delay in seconds."""
    value = (http_error.headers or {}).get("Retry-After", "").strip()
    if value.isdecimal():
        return float(value)
    try:
        return max(mktime_tz(parsedate_tz(value)) - time.time(), 0)
    except (TypeError, ValueError, OverflowError):
        return None


def _resolve_redirect_url(address: str, http_error: HTTPError) -> str | None:
    """Resolve a redirect's ``Location`` header to an absolute URL."""
    location = (
        (http_error.headers or {}).get("Location")
        if http_error.code in REDIRECT_STATUS_CODES
        else None
    )
    try:
        return (
            urljoin(address, quote(location, string.punctuation, "latin-1"))
            if location
            else None
        )
    except ValueError:
        return None


def download(
    address: str | None, seconds: float, charset: str | None = None
) -> Response:
    """Fetch ``address`` with an approximate timeout of ``seconds``. Errors are returned, not raised.

    If given, ``charset`` overrides the charset declared by the response.
    """
    if address is None:
        return Response("bad_url")
    try:
        body, header_charset, status = _fetch_body(address, seconds)
    except HTTPError as http_error:
        header_fields = dict(
            retry_after=_parse_retry_after(http_error),
            location=_resolve_redirect_url(address, http_error),
        )
        return Response(
            _classify_error(http_error), http_status=http_error.code, **header_fields
        )
    except (OSError, ValueError, HTTPException) as exc:
        return Response(_classify_error(exc))
    html = decode_page(body, charset or header_charset).html
    return Response(None, html, len(body), hashlib.sha256(body).hexdigest(), status)
