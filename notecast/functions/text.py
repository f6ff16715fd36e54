"""Column expressions for URLs, HTML class attributes and message payloads."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    concat,
    create_map,
    get,
    left,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sha2,
    struct,
    substring_index,
    to_json,
    try_element_at,
    try_to_binary,
    try_validate_utf8,
    unhex,
    when,
)

# Maps each note's CSS class to its stored type label.
TYPE_LABELS = {
    "release-fixed": "Fix",
    "release-issue": "Issue",
    "release-changed": "Change",
    "release-feature": "Feature",
    "release-announcement": "Announcement",
}


def strip(text: Column | str) -> Column:
    """Strip leading and trailing whitespace. Spark's ``trim`` would leave tabs and line breaks."""
    return regexp_replace(text, r"(?U)\A\s+|(?<!\s)\s++\z", "")


def is_blank(text: Column | str) -> Column:
    """Check whether ``text`` is null or contains only spaces, tabs and line breaks."""
    return coalesce(btrim(text, lit(" \t\r\n")) == "", lit(True))


def class_tokens(attribute: Column | str) -> Column:
    """Split a class attribute into tokens, preserving order. Null yields an empty array."""
    tokens = regexp_extract_all(attribute, lit(r"(?U)\S+"), 0)
    return coalesce(tokens, array())


def first_class(classes: Column | str) -> Column:
    """Return the first class token (the note's raw type), or null if there is none."""
    return get(classes, 0)


def recode_type(raw_type: Column, labels: Mapping[str, str] = TYPE_LABELS) -> Column:
    """Map a raw type to its label, leaving unmapped types unchanged."""
    if not labels:
        return raw_type
    lookup = create_map(*[lit(text) for pair in labels.items() for text in pair])
    return coalesce(try_element_at(lookup, raw_type), raw_type)


def permalink(url: Column | str, anchor: Column | str) -> Column:
    """Build a link to a heading, or return null if the heading has no id."""
    return concat(strip(url), lit("#"), anchor)


def url_host(url: Column | str) -> Column:
    """Extract the lowercased host between the first ``://`` and the next slash; empty if absent."""
    return lower(regexp_extract(coalesce(url, lit("")), "://([^/]*)", 1))


def link_anchor(hyperlink: Column) -> Column:
    """Return the fragment after the last ``#``, or null if there is no ``#``."""
    return when(hyperlink.contains("#"), substring_index(hyperlink, "#", -1))


def link_base_url(hyperlink: Column) -> Column:
    """Return the URL before the last ``#``, or null if there is no ``#``."""
    return left(hyperlink, length(hyperlink) - length(link_anchor(hyperlink)) - 1)


def fingerprint(*columns: str) -> Column:
    """Hash ``columns`` to a 32-byte SHA-256 key, for use when the full text is too wide a key."""
    return unhex(sha2(to_json(struct(*columns)), 256))


def decode_message(payload: Column) -> Column:
    """Decode a Base64 payload as UTF-8 text, returning null if either encoding is invalid."""
    is_valid_base64 = payload.rlike(r"\A[A-Za-z0-9+/]*={0,2}\z") & (
        length(payload) % 4 == 0
    )
    decoded = try_to_binary(payload, lit("base64")).cast("string")
    return when(is_valid_base64, try_validate_utf8(decoded))
