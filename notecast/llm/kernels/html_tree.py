"""Parse HTML into an element tree, inferring omitted optional tags."""

import re
from collections import defaultdict
from collections.abc import Iterable
from html import unescape

MARKUP_PATTERN = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)(?:>|\Z)"""
    r"|<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?/][^>]*+>?",
    re.DOTALL,
)
ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")

# Element categories from the HTML standard.
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = set(
    "iframe noembed noframes noscript script style textarea title xmp".split()
)
HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
LIST_TAGS = set("dir menu ol ul".split())
CELL_TAGS = {"td", "th"}
ROW_GROUP_TAGS = {"tbody", "tfoot", "thead"}
TABLE_PART_TAGS = {"caption", "col", "colgroup", "tr"} | CELL_TAGS | ROW_GROUP_TAGS
BLOCK_TAGS = (
    HEADING_TAGS
    | LIST_TAGS
    | set(
        """address article aside blockquote center dd details dialog div dl dt fieldset figcaption
    figure footer form header hgroup hr legend li main nav p pre section summary table
    xmp""".split()
    )
)
FORMATTING_TAGS = set("a b big code em font i s small strike strong tt u".split())
# An unmatched or implied end tag inside one of these cannot close elements outside it.
SCOPE_BOUNDARY_TAGS = {"button", "caption", "object", "table", "td", "template", "th"}
# Maps a start tag to pairs of (tags it implicitly closes, scope boundary tags).
IMPLIED_END_TAGS = {
    "li": [({"li"}, SCOPE_BOUNDARY_TAGS | LIST_TAGS)],
    "table": [({"table"}, CELL_TAGS | {"caption", "template"})],
    "option": [({"option"}, {"select"})],
    **dict.fromkeys(("dd", "dt"), [({"dd", "dt"}, SCOPE_BOUNDARY_TAGS | {"dl"})]),
    **dict.fromkeys(("rp", "rt"), [({"rp", "rt"}, {"ruby"})]),
    **dict.fromkeys(CELL_TAGS, [(CELL_TAGS | {"caption"}, {"table"})]),
    "tr": [({"caption", "tr"}, {"table"})],
    **dict.fromkeys(
        ROW_GROUP_TAGS, [({"caption", "tr"}, {"table"}), (ROW_GROUP_TAGS, {"table"})]
    ),
}
# These are only containers. The visibility of each child depends on its own tag.
IGNORED_TAGS = {"colgroup", "head", "html"}
RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>?|\Z", re.I) for tag in RAW_TEXT_TAGS
}


class Element:
    """An HTML element with a tag, attributes and children (elements or text)."""

    __slots__ = ("tag", "attributes", "children")

    def __init__(self, tag: str, attributes: dict[str, str]):
        self.tag = tag
        self.attributes = attributes
        self.children = []


def _decode_entities(text: str) -> str:
    # Truncate references to eight digits (already beyond Unicode) to avoid Python's int limit.
    return unescape(LONG_CHAR_REF_PATTERN.sub(r"&#\1", text)) if "&" in text else text


def _is_self_closing(raw_attrs: str) -> bool:
    """Return whether a tag ends with a slash that is not part of an unquoted attribute value."""
    return raw_attrs.endswith("/") and all(
        match.end() < len(raw_attrs) for match in ATTRIBUTE_PATTERN.finditer(raw_attrs)
    )


class _TreeBuilder:
    """Builds a tree using a stack of open elements, indexed by tag in ``depths`` to avoid scans."""

    def __init__(self):
        self.open = [Element("html", {})]
        self.depths = defaultdict(list)

    def _innermost(self, tags: Iterable[str]) -> int:
        return max(
            (self.depths[tag][-1] for tag in self.depths.keys() & tags), default=0
        )

    def _pop_to(self, depth: int) -> None:
        while len(self.open) > depth:
            tag = self.open.pop().tag
            self.depths[tag].pop()
            if not self.depths[tag]:
                del self.depths[tag]

    def _close(self, tags: Iterable[str], boundary_tags: Iterable[str]) -> bool:
        depth = self._innermost(tags)
        in_scope = depth > 0 and depth >= self._innermost(boundary_tags)
        if in_scope:
            self._pop_to(depth)
        return in_scope

    def _push(self, element: Element) -> None:
        self.add(element)
        if element.tag not in VOID_TAGS:
            self.depths[element.tag].append(len(self.open))
            self.open.append(element)

    def _end_link(self) -> None:
        """Close the link and reopen its open descendants, wrapping their content in link copies."""
        depth = self._innermost({"a"})
        if depth <= self._innermost(SCOPE_BOUNDARY_TAGS):
            return
        link, *descendants = self.open[depth:]
        for parent in self.open[depth:-1]:
            parent.children.pop()
        self._pop_to(depth)
        for element in descendants:
            link_copy = Element("a", link.attributes)
            link_copy.children, element.children = element.children, [link_copy]
            self._push(element)

    def add(self, child: Element | str) -> None:
        self.open[-1].children.append(child)

    def start(self, tag: str, attributes: dict[str, str]) -> None:
        for tags, boundary_tags in IMPLIED_END_TAGS.get(tag, ()):
            self._close(tags, boundary_tags)
        if tag == "a" and "a" in self.depths:
            self._end_link()
        if tag in BLOCK_TAGS and "p" in self.depths:
            self._close({"p"}, SCOPE_BOUNDARY_TAGS)
        if tag in HEADING_TAGS and self.open[-1].tag in HEADING_TAGS:
            self._close(HEADING_TAGS, ())
        if tag in TABLE_PART_TAGS:
            if "table" not in self.depths:
                return
            self._pop_to(self._innermost({"table", "tr"} | ROW_GROUP_TAGS) + 1)
            if tag in CELL_TAGS and self.open[-1].tag != "tr":
                self.start("tr", {})
        self._push(Element(tag, attributes))

    def end(self, tag: str) -> None:
        if tag == "body":
            return
        if tag == self.open[-1].tag:
            self._pop_to(len(self.open) - 1)
        elif tag == "br":
            self.start(tag, {})
        elif tag == "table" or tag in TABLE_PART_TAGS:
            self._close({tag}, {"table"})
        elif tag in FORMATTING_TAGS and self._innermost(BLOCK_TAGS) > self._innermost(
            {tag}
        ):
            # Misnested tags, e.g. "<b><p>x</b>y": both stay open unless <b> is hidden or styled.
            if self.open[self._innermost({tag})].attributes.keys() & {
                "hidden",
                "style",
            }:
                self._close({tag}, SCOPE_BOUNDARY_TAGS)
        elif (
            not self._close(
                HEADING_TAGS if tag in HEADING_TAGS else {tag}, SCOPE_BOUNDARY_TAGS
            )
            and tag == "p"
        ):
            self.add(Element("p", {}))


def parse(html: str) -> Element:
    """Parse any string as HTML and return the root. Open elements are closed at end of input."""
    html = (
        html.removeprefix("\ufeff")
        .replace("\r\n", "\n")
        .replace("\r", "\n")
        .replace("\0", "")
    )
    builder, pos = _TreeBuilder(), 0
    while match := MARKUP_PATTERN.search(html, pos):
        if match.start() > pos:
            builder.add(_decode_entities(html[pos : match.start()]))
        pos = match.end()
        closing_slash, name, raw_attrs = match.groups()
        tag = (name or "html").lower()
        if tag in IGNORED_TAGS:
            continue
        if closing_slash:
            builder.end(tag)
            continue
        attr_matches = (
            reversed(ATTRIBUTE_PATTERN.findall(raw_attrs)) if raw_attrs else ()
        )
        builder.start(
            tag,
            {
                key.lower(): _decode_entities(a or b or c)
                for key, a, b, c in attr_matches
            },
        )
        if _is_self_closing(raw_attrs) and (
            tag in RAW_TEXT_TAGS or builder.depths.keys() & {"math", "svg"}
        ):
            builder.end(tag)
        elif tag in RAW_TEXT_TAGS:
            end_match = RAW_TEXT_END_PATTERNS[tag].search(html, pos)
            content = html[pos : end_match.start()]
            pos = end_match.end()
            builder.add(_decode_entities(content) if tag == "textarea" else content)
            builder.end(tag)
    builder.add(_decode_entities(html[pos:]))
    return builder.open[0]
