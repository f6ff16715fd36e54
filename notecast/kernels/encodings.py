"""Detect a page's declared character encoding and decode its bytes."""

import codecs
import re
from typing import NamedTuple

BYTE_ORDER_MARKS = {
    codecs.BOM_UTF8: "utf-8",
    codecs.BOM_UTF16_LE: "utf-16le",
    codecs.BOM_UTF16_BE: "utf-16be",
}
# Allowlist of web encodings. Some Python codecs, such as "undefined", are not valid for web pages.
WEB_ENCODINGS = [
    *"utf-8 utf-16le utf-16be gb18030 big5 euc-jp iso-2022-jp shift_jis euc-kr".split(),
    *"koi8-r koi8-u ibm866 macintosh mac-cyrillic tis-620".split(),
    *(f"windows-{code_page}" for code_page in range(1250, 1259)),
    *(f"iso-8859-{part}" for part in range(2, 17) if part != 12),
]
# Maps Python codec names to web encodings, including the supersets that browsers substitute.
CODEC_TO_WEB_ENCODING = {
    codecs.lookup(encoding).name: encoding for encoding in WEB_ENCODINGS
} | {
    "ascii": "windows-1252",
    "iso8859-1": "windows-1252",
    "gb2312": "gb18030",
    "gbk": "gb18030",
    "utf-16": "utf-16le",
    "big5hkscs": "big5",
    "cp950": "big5",
    "cp932": "shift_jis",
    "cp949": "euc-kr",
    "cp874": "tis-620",
}
# WHATWG Encoding Standard labels that Python does not recognize, even without a leading "x-".
ENCODING_ALIASES = {
    "unicode-1-1-utf-8": "utf-8",
    "csgb2312": "gb18030",
    "gb_2312": "gb18030",
    "gb_2312-80": "gb18030",
    "cn-big5": "big5",
    "x-big5": "big5",
    "cseucpkdfmtjapanese": "euc-jp",
    "windows-31j": "shift_jis",
    "cseuckr": "euc-kr",
    "ks_c_5601-1989": "euc-kr",
    "ksc_5601": "euc-kr",
    "windows-949": "euc-kr",
    "koi8": "koi8-r",
    "koi8-ru": "koi8-u",
    "mac": "macintosh",
    "mac-ukrainian": "mac-cyrillic",
    "dos-874": "tis-620",
    "windows-874": "tis-620",
    "iso-8859-6-i": "iso-8859-6",
    "iso-8859-8-i": "iso-8859-8",
}
# Pages in these encodings use characters that exist only in vendor extensions.
SUPERSET_CODECS = {
    "big5": "big5hkscs",
    "shift_jis": "cp932",
    "euc-kr": "cp949",
    "tis-620": "cp874",
    "iso-8859-9": "cp1254",
    "iso-8859-11": "cp874",
}
COMMENT_OR_META_PATTERN = re.compile(
    rb"<!--.*?(?:-->|\Z)|<meta[\s/]([^>]*)", re.DOTALL | re.IGNORECASE
)
CHARSET_PATTERN = re.compile(
    rb"""(?<![\w-])charset\s*=\s*["']?\s*([^\s"';/]*)""", re.IGNORECASE
)


class DecodedPage(NamedTuple):
    """A page's decoded text, encoding and encoding source (bom, header, meta or default)."""

    found_by: str
    encoding: str
    html: str


def _resolve_encoding(label: str | None) -> str | None:
    label = (label or "").lower().removeprefix("x-")
    try:
        return ENCODING_ALIASES.get(label) or CODEC_TO_WEB_ENCODING.get(
            codecs.lookup(label).name
        )
    except (LookupError, ValueError):
        return None


def _decode(body: bytes, encoding_source: str, encoding: str) -> DecodedPage:
    return DecodedPage(
        encoding_source,
        encoding,
        body.decode(SUPERSET_CODECS.get(encoding, encoding), "replace"),
    )


def _find_meta_encoding(body: bytes) -> str | None:
    for tag_match in COMMENT_OR_META_PATTERN.finditer(body):
        if charset_match := CHARSET_PATTERN.search(tag_match[1] or b""):
            encoding = _resolve_encoding(charset_match[1].decode("latin-1"))
            # If the declaration is readable as ASCII, the page cannot be UTF-16.
            return "utf-8" if encoding in BYTE_ORDER_MARKS.values() else encoding
    return None


def decode_page(body: bytes, header_charset: str | None = None) -> DecodedPage:
    """Decode using the byte-order mark, HTTP header or first ``meta`` charset, in that order.

    Unrecognized encodings are ignored. Falls back to UTF-8 if the bytes are valid UTF-8, and to
    windows-1252 otherwise. Undecodable bytes become U+FFFD, so this never fails.
    """
    for bom, encoding in BYTE_ORDER_MARKS.items():
        if body.startswith(bom):
            return _decode(body[len(bom) :], "bom", encoding)
    if encoding := _resolve_encoding(header_charset):
        return _decode(body, "header", encoding)
    if encoding := _find_meta_encoding(body):
        return _decode(body, "meta", encoding)
    try:
        return DecodedPage("default", "utf-8", body.decode())
    except UnicodeDecodeError:
        return _decode(body, "default", "windows-1252")
