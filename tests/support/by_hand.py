"""Naive reference implementation of the page parsing rules, built on ``html.parser``."""

import base64
import re
from collections import Counter, defaultdict
from dataclasses import dataclass, field
from datetime import date, datetime
from functools import cache
from html import unescape
from html.parser import HTMLParser

import pyarrow.parquet as pq

from notecast.functions.text import TYPE_LABELS

# From the HTML standard: void elements, and start tags that implicitly close an open paragraph.
VOID_TAGS = set(
    "area base br col embed hr img input link meta source track wbr".split()
)
HEADING_TAGS = {f"h{level}" for level in range(1, 7)}
BLOCK_TAGS = HEADING_TAGS.union(
    "address article aside blockquote center details dialog dir div dl fieldset figcaption".split(),
    "figure footer header hgroup main menu nav ol p search section summary ul".split(),
    "pre listing form li dd dt hr table tbody thead tfoot tr td th".split(),
)
CONTAINER_TAGS = BLOCK_TAGS | {"body", "html"}


def table(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


@dataclass(eq=False)
class Node:
    tag: str
    attributes: dict
    ancestors: list["Node"]
    text: str = ""
    heading: "Node | None" = None
    paragraph: "Node | None" = None

    @property
    def id(self) -> str | None:
        return self.attributes.get("id")

    @property
    def classes(self) -> list[str]:
        return self.attributes.get("class", "").split()

    @property
    def date(self) -> date | None:
        try:
            return datetime.strptime(self.text, "%B %d, %Y").date()
        except ValueError:
            return None


class _TreeBuilder(HTMLParser):
    CDATA_CONTENT_ELEMENTS = ("script", "style", "textarea", "title")

    def __init__(self):
        super().__init__()
        self.nodes, self.path = [], []

    def handle_starttag(self, tag, attributes):
        if tag in BLOCK_TAGS:
            self.handle_endtag("p")
        if tag in HEADING_TAGS and self.path and self.path[-1].tag in HEADING_TAGS:
            self.path.pop()
        self.nodes.append(
            Node(tag, {k: v or "" for k, v in reversed(attributes)}, self.path[:])
        )
        if tag not in VOID_TAGS:
            self.path.append(self.nodes[-1])

    def handle_startendtag(self, tag, attributes):
        if tag not in self.CDATA_CONTENT_ELEMENTS:
            self.handle_starttag(tag, attributes)

    def handle_endtag(self, tag):
        depths = [depth for depth, node in enumerate(self.path) if node.tag == tag]
        if depths:
            open_tags = {node.tag for node in self.path[depths[-1] :]}
            if tag in CONTAINER_TAGS or not open_tags & {"div", "section"}:
                del self.path[depths[-1] :]
        elif tag in HEADING_TAGS and self.path and self.path[-1].tag in HEADING_TAGS:
            self.path.pop()

    def handle_data(self, data):
        parent_tag = self.path[-1].tag if self.path else None
        if parent_tag not in ("script", "style"):
            for node in self.path:
                node.text += (
                    unescape(data) if parent_tag in ("textarea", "title") else data
                )

    def close(self):
        # Do not emit a truncated tag or comment at the end of the page as text.
        if not re.match("<[a-zA-Z/!?]", self.rawdata):
            super().close()


@dataclass
class Page:
    section: Node | None
    elements: list[Node]
    headings: list[Node] = field(default_factory=list)
    blocks: list[Node] = field(default_factory=list)


@cache
def parse(html: str | None) -> Page:
    tree = _TreeBuilder()
    tree.feed(html or "")
    tree.close()
    sections = [n for n in tree.nodes if n.tag == "section" and "releases" in n.classes]
    page = Page(
        next(iter(sections), None),
        [n for n in tree.nodes if n.tag in ("h2", "div", "p")],
    )
    for pos, node in enumerate(page.elements):
        if page.section in node.ancestors and node.tag == "h2":
            page.headings.append(node)
        if page.section in node.ancestors and node.tag == "div":
            node.heading = page.headings[-1] if page.headings else None
            node.paragraph = next(
                (n for n in page.elements[pos:] if n.tag == "p"), None
            )
            page.blocks.append(node)
    return page


def elements(html: str | None) -> list[tuple]:
    page = parse(html)
    return [
        (
            pos,
            node.tag,
            node.id,
            node.classes,
            node.text,
            page.section in node.ancestors,
        )
        for pos, node in enumerate(page.elements)
    ]


def find_block_errors(block: Node) -> list[str]:
    checks = {
        "no_heading": block.heading is None,
        "no_id": block.heading and block.heading.id is None,
        "no_class": not block.classes,
        "no_paragraph": block.paragraph is None,
        "bad_date": block.heading and block.heading.date is None,
    }
    return [error for error, failed in checks.items() if failed]


def notes(row: dict) -> list[tuple]:
    """Extract the valid release notes from a page or snapshot row."""
    return [
        (
            block.heading.date,
            TYPE_LABELS.get(block.classes[0], block.classes[0]),
            block.paragraph.text,
            f"{row['url'].strip()}#{block.heading.id}",
            row["product"],
        )
        for block in parse(row["html"]).blocks
        if not find_block_errors(block)
    ]


def extract_all_notes(rows) -> list[tuple]:
    return [note for row in rows for note in notes(row)]


def fetches_by_page(
    snapshots: list[dict], need_section: bool = False
) -> dict[tuple, list[dict]]:
    """Group deduplicated successful fetches by page, oldest first."""
    pages = defaultdict(list)
    deduped_rows = {row["snapshot_id"]: row for row in snapshots}.values()
    for row in sorted(
        deduped_rows, key=lambda row: (row["fetched_at"], row["snapshot_id"])
    ):
        if row["html"] is not None and (not need_section or parse(row["html"]).section):
            pages[row["product"], row["url"].strip()].append(
                row | {"notes": Counter(notes(row))}
            )
    return pages


def get_latest_fetches(snapshots: list[dict]) -> list[dict]:
    return [fetches[-1] for fetches in fetches_by_page(snapshots).values()]


def decode_payload(payload: str | None) -> str | None:
    try:
        return base64.b64decode(payload, validate=True).decode()
    except (TypeError, ValueError):
        return None
