"""Lenient, linear-time HTML parser that extracts a page's ``h2``, ``div`` and ``p`` elements."""

import re
from collections import defaultdict
from dataclasses import dataclass
from html import unescape

# Elements that never have content.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Start tags that implicitly close an open paragraph, per the HTML standard.
BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption
    figure footer form header hgroup hr li listing main menu nav ol p pre search section summary
    table tbody td tfoot th thead tr ul""".split()
)
# Only these end tags may close a div or section that was left open inside their element.
CONTAINER_TAGS = BLOCK_TAGS | {"body", "html"}
EXTRACTED_TAGS = frozenset(["h2", "div", "p"])

TAG_BODY_PATTERN = r"""[^>=]*+(?:=\s*+(?:"[^"]*+"?|'[^']*+'?|[^\s>]*+)[^>=]*+)*+"""
# A trailing slash in an unquoted attribute value is part of the value, not a self-closing marker.
SELF_CLOSING_PATTERN = (
    r"""[^>=]*+(?:=\s*+(?>"[^"]*+"?|'[^']*+'?|[^\s>]*+(?!>))[^>=]*+)*+(?<=/)>"""
)
# Splitting on this yields text, RCDATA, tag, text, ... RCDATA is a title or textarea, which has
# text-only content. Both groups are None for skipped markup. Unterminated markup consumes the
# rest of the page, so no input is scanned more than a few times.
MARKUP_PATTERN = re.compile(
    rf"""<(?:
        (?:script|style|textarea|title)(?=[\s/]){SELF_CLOSING_PATTERN}
      | script(?=[\s/>]).*?(?:</script(?=[\s/>])[^>]*+>?|\Z)
      | style(?=[\s/>]).*?(?:</style(?=[\s/>])[^>]*+>?|\Z)
      | (textarea(?=[\s/>]).*?(?=</textarea[\s/>]|\Z) | title(?=[\s/>]).*?(?=</title[\s/>]|\Z))
      | (/?[a-z]{TAG_BODY_PATTERN})>
      | /?[a-z].*
      | !--(?:-?>|.*?(?:--!?>|\Z))
      | [!?/][^>]*+>?
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
START_TAG_PATTERN = re.compile(rf"{TAG_BODY_PATTERN}>?", re.ASCII)
TAG_NAME_PATTERN = re.compile(r"(/?)([^\s/]+)", re.ASCII)
ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
# Python's int() rejects thousands of digits. Eight significant digits already exceed Unicode.
LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
TAG_CACHE_SIZE = 10_000


@dataclass(slots=True)
class Element:
    """A parsed HTML element. Its descendants are at indices strictly between ``pos`` and ``end``."""

    pos: int
    tag: str
    id: str | None
    classes: str | None
    in_section: bool
    first_text: int
    last_text: int = 0
    end: int = 0
    closed_by: str = ""

    def text(self, texts: list[str]) -> str:
        """Return the text of the element and its descendants."""
        return "".join(texts[self.first_text : self.last_text])


def _decode_entities(text: str) -> str:
    return unescape(LONG_CHAR_REF_PATTERN.sub(r"&#\1", text))


class _TagCache(dict):
    """Cache of raw tag text to ``(name, is_end, id, classes)``, since pages repeat tags."""

    def __missing__(self, text: str) -> tuple[str, bool, str | None, str | None]:
        match, attrs = TAG_NAME_PATTERN.match(text), {}
        for name, double_quoted, single_quoted, unquoted in ATTRIBUTE_PATTERN.findall(
            text, match.end()
        ):
            attrs.setdefault(
                name.lower(),
                _decode_entities(double_quoted or single_quoted or unquoted),
            )
        if len(self) >= TAG_CACHE_SIZE:
            self.clear()
        tag = self[text] = (
            match[2].lower(),
            bool(match[1]),
            attrs.get("id"),
            attrs.get("class"),
        )
        return tag


_TAG_CACHE = _TagCache()


def scan(html: str, section_class: str) -> tuple[bool, list[Element], list[str]]:
    """Parse a page into ``(has_section, elements, texts)``, with both lists in document order.

    An end tag closes the nearest open element of the same name and its descendants. It is ignored
    if there is no such element, or if it is inline and would close a div or section. A block tag
    closes an open paragraph, and a heading closes a directly enclosing heading.
    """
    parts = MARKUP_PATTERN.split(html)
    texts = [_decode_entities(text) if "&" in text else text for text in parts[::3]]
    for text_idx, rcdata in enumerate(parts[1::3], 1):
        if rcdata:
            texts[text_idx] = (
                _decode_entities(rcdata[START_TAG_PATTERN.match(rcdata).end() :])
                + texts[text_idx]
            )
    elements: list[Element] = []
    stack: list[tuple[str, Element | None]] = []
    depths: dict[str, list[int]] = defaultdict(list)
    has_section = False
    section_depth = None

    def contains_open_block(name: str) -> bool:
        return max(depths["div"][-1:], depths["section"][-1:]) > depths[name][-1:]

    def close_elements(name: str | None, text_idx: int, reason: str) -> None:
        nonlocal section_depth
        popped = ""
        while stack and popped != name:
            popped, element = stack.pop()
            depths[popped].pop()
            if element is not None:
                element.last_text, element.end = text_idx, len(elements)
                element.closed_by = (
                    reason if name is None or popped == name else "parent_end"
                )
            elif len(stack) == section_depth:
                section_depth = None

    for text_idx, tag in enumerate(parts[2::3], 1):
        if tag is None:
            continue
        name, is_end, element_id, classes = _TAG_CACHE[tag]
        if is_end and depths[name]:
            if (
                name in CONTAINER_TAGS
                or stack[-1][0] == name
                or not contains_open_block(name)
            ):
                close_elements(name, text_idx, "end_tag")
            continue
        if depths["p"] and name in BLOCK_TAGS and not is_end:
            close_elements("p", text_idx, "next_block")
        if name in HEADING_TAGS and stack and stack[-1][0] in HEADING_TAGS:
            close_elements(stack[-1][0], text_idx, "other_heading")
        if is_end or name in VOID_TAGS:
            continue
        element = None
        if name in EXTRACTED_TAGS:
            element = Element(
                len(elements),
                name,
                element_id,
                classes,
                section_depth is not None,
                text_idx,
            )
            elements.append(element)
        elif (
            name == "section"
            and not has_section
            and section_class in (classes or "").split()
        ):
            has_section, section_depth = True, len(stack)
        depths[name].append(len(stack))
        stack.append((name, element))
    close_elements(None, len(texts), "page_end")
    return has_section, elements, texts


def list_elements(html: str, section_class: str) -> list[tuple]:
    """Return ``(pos, tag, id, classes, text, in_section, closed_by)`` for each extracted element."""
    _, elements, texts = scan(html, section_class)
    return [
        (e.pos, e.tag, e.id, e.classes, e.text(texts), e.in_section, e.closed_by)
        for e in elements
    ]


def outline(html: str, section_class: str) -> tuple[bool, list, list, list]:
    """Return ``(has_section, headings, blocks, paragraphs)`` for a page.

    Headings and blocks are the section's h2 and div elements; paragraphs are all p elements on the
    page. Each block stores the number of preceding headings and paragraphs, which serve as offsets
    for looking up its own.
    """
    has_section, elements, texts = scan(html, section_class)
    headings, blocks, paragraphs = [], [], []
    outer_end = 0
    for e in elements if has_section else ():
        if e.tag == "p":
            paragraphs.append((e.pos, e.text(texts)))
        elif e.in_section and e.tag == "h2":
            headings.append((e.id, e.text(texts), len(blocks)))
        elif e.in_section:
            blocks.append(
                (e.classes, e.pos < outer_end, e.end, len(headings), len(paragraphs))
            )
            outer_end = max(outer_end, e.end)
    return has_section, headings, blocks, paragraphs
