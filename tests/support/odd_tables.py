"""Edge-case input tables. All data, including the malformed HTML, is synthetic."""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from notecast.sources.tables import INPUT_SCHEMAS

NAN, INF = float("nan"), float("inf")


def write_rows(path: Path, table: str, rows: list[tuple]) -> str:
    schema = to_arrow_schema(INPUT_SCHEMAS[table])
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema), path
    )
    return str(path)


def write_tables(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    for table, rows in tables.items():
        write_rows(output_dir / f"{table}.parquet", table, rows)
    return str(output_dir)


def section(content: str) -> str:
    return f'<html><body><section class="releases">{content}</section></body></html>'


def make_page(*notes: tuple[date, str]) -> str:
    """Build a well-formed page with one fix note per (date, text) pair."""
    return section(
        "".join(
            f'<h2 id="{day}">{day:%B %d, %Y}</h2><div class="release-fixed"><p>{text}</p></div>'
            for day, text in notes
        )
    )


def dates_from_gaps(start: date, gaps: list[int]) -> list[date]:
    return [start + timedelta(sum(gaps[:count])) for count in range(len(gaps) + 1)]


def make_notes(product: str, dates: list[date], kind: str = "Fix") -> list[tuple]:
    return [
        (day, kind, f"Note of {day}.", f"https://{product}.example#{day}", product)
        for day in dates
    ]


SAMPLE_PAGE = """<html><body>
<h2 id="nav">Contents</h2><div class="banner"><p>Outside.</p></div>
<section class="docs releases">
  <h2 id="jun7">June 07, 2021</h2>
  <div class="release-feature new"><b>NEW</b><p>Adds <code>PIVOT</code> &amp; more.</p>
    <p>Second.</p></div>
  <div class="release-fixed"><ul><li>List only.</li></ul></div>
  <h2 id="may5">May 5, 2021</h2>
  <div class="release-deprecated"><p>Old API retired.</p>
    <div class="note"><p>Nested.</p></div></div>
  <div class="release-issue"></div>
</section>
<p>Footer.</p>
<section class="releases">
  <h2 id="x">January 1, 2020</h2><div class="release-changed"><p>Ignored.</p></div>
</section>
</body></html>"""

HEADING = '<h2 id="a">June 7, 2021</h2>'
NOTE = '<div class="release-fixed"><p>Text.</p></div>'
INVALID_PAGES = {
    "no_html": None,
    "no_section": f'<section class="Releases">{HEADING}{NOTE}</section>',
    "no_heading": section(NOTE),
    "no_id": section(f"{HEADING}<h2>June 6, 2021</h2>{NOTE}"),
    "no_class": section(f'{HEADING}<div class=" "><p>Text.</p></div>'),
    "no_paragraph": section(f'{HEADING}<div class="release-fixed"></div>'),
    "bad_date": section(f'<h2 id="a">February 30, 2021</h2>{NOTE}'),
}
EDGE_CASE_PAGES = [
    "",
    section(""),
    section("<h2>No id and no notes</h2>"),
    section(f'<h2 id="older">Not a date</h2>{HEADING}{NOTE}{HEADING}{NOTE}'),
    section(
        f'<h2 id="">MAY&nbsp;1,\n2021</h2>{NOTE}<h2 id="x">?</h2>'
        f'<h2 id="a#b">May 2, 2021</h2>{NOTE}'
    ),
    f"<SECTION CLASS=releases>{HEADING}<DIV title='a > b' CLASS=x><P>Open<ul><li>item</ul></DIV>",
    f'<section class="releases"><section></section>{HEADING}<div class="x"><p>Cut <b>o',
    section(
        f'{HEADING}<!-- {NOTE} --><script>"{NOTE}"</script><div class="x"><p></p></div>'
    ),
    section(
        f'{HEADING}<div class="x"><p> two\r\nlines &amp;lt; &#x1F680; "\\"  </p></div>'
    ),
]

WEEKLY_DATES = dates_from_gaps(date(2020, 11, 5), [7] * 30)
_random = random.Random(7)
IRREGULAR_DATES = dates_from_gaps(
    date(2019, 1, 1), [_random.randint(1, 25) for _ in range(70)]
)

PAGES = [
    (1, "a", " https://a.example\n", SAMPLE_PAGE),
    (
        2,
        "weekly",
        "https://weekly.example",
        make_page(*[(day, "Weekly.") for day in WEEKLY_DATES[:20]]),
    ),
    (
        3,
        "weekly",
        "\xa0https://weekly.example",
        make_page(*[(day, "Weekly.") for day in WEEKLY_DATES[15:]]),
    ),
    (
        4,
        "unlisted",
        "https://uneven.example",
        make_page(*[(day, "Uneven.") for day in IRREGULAR_DATES]),
    ),
] + [
    (10 + index, "a", f"https://a.example/{index}", html)
    for index, html in enumerate([*INVALID_PAGES.values(), *EDGE_CASE_PAGES])
]

NOTES = [
    *make_notes("weekly", WEEKLY_DATES),
    *make_notes("weekly", WEEKLY_DATES[:5] + WEEKLY_DATES[-1:], "Issue"),
    *make_notes("uneven", IRREGULAR_DATES * 2),
    *make_notes(
        "uneven",
        [IRREGULAR_DATES[3] + timedelta(1), IRREGULAR_DATES[-1] + timedelta(2)],
        "Issue",
    ),
    *make_notes("workdays", dates_from_gaps(date(2021, 1, 4), [1, 1, 1, 1, 3] * 24)),
    *make_notes("slowing", dates_from_gaps(date(2020, 9, 1), [2] * 40 + [6] * 30)),
    *make_notes("stray", [date(1969, 12, 25), *WEEKLY_DATES]),
    *make_notes(
        "month-end", dates_from_gaps(date(2020, 1, 31), [29, 31, 30, 61, 31, 31])
    ),
    *make_notes("two-buckets", dates_from_gaps(date(2021, 1, 1), [28, 28, 5])),
    *make_notes("quarterly", dates_from_gaps(date(2016, 11, 30), [85, 95, 91, 94] * 4)),
    *make_notes("leap", dates_from_gaps(date(2016, 2, 29), [365, 366, 365, 365, 400])),
    *make_notes("future", dates_from_gaps(date(2021, 6, 20), [1, 2, 3, 4])),
    *make_notes("three-days", WEEKLY_DATES[:3]),
    *make_notes("", WEEKLY_DATES[:1]),
    *make_notes("\U0001f680", WEEKLY_DATES[-1:]),
    *make_notes("\uff21", WEEKLY_DATES[-1:]),
    *make_notes("Weekly", WEEKLY_DATES[-1:], "fix"),
    (None, None, None, None, "undated"),
    (None, None, None, None, "undated"),
    (WEEKLY_DATES[0], None, " \t\r\n", "https://a.example", "a"),
    (WEEKLY_DATES[0], "", "", "", "a"),
    (WEEKLY_DATES[0], "Fix", "\xa0", "#", "a"),
    (
        WEEKLY_DATES[1],
        "aside",
        ' "quoted" \\ \x00\r\n é\U0001f680 ',
        "https://a.example#jun7",
        "a",
    ),
    (WEEKLY_DATES[1], "Fix", None, "https://a.example#nav", "a"),
    (WEEKLY_DATES[2], "Fix", "Split at the last.", "https://a.example#jun7#jun7", "a"),
    (WEEKLY_DATES[2], "Fix", "No page.", "https://a.example/0#a", "a"),
    (WEEKLY_DATES[2], "Fix", "Empty anchor.", "https://a.example/11#", "a"),
    (WEEKLY_DATES[2], "Fix", "Emptied.", "https://b.example#a", "b"),
]

CATALOG = [
    ("a", "Product A", "#112233"),
    ("weekly", None, "#445566"),
    ("uneven", "Product A", None),
    ("stray", 'Quote " and \\', ""),
    ("", "Nameless", "#000000"),
    ("\U0001f680", "Rocket", "#ffffff"),
    ("\uff21", "Wide", "#ffffff"),
    ("unused", "Unused", "#778899"),
]

# Falls in New York's daylight saving gap (02:00 to 03:00).
START = datetime(2021, 3, 14, 2, 30)


def snapshot(
    snapshot_id: int, page: str, hours: float, html: str | None, delay: float = 0.5
) -> tuple:
    """Build a snapshot row for ``page`` (also the product), fetched ``hours`` after START."""
    fetched_at = START + timedelta(hours=hours)
    url = f"https://{page}.example" + " \n" * (snapshot_id % 2)
    return (
        snapshot_id,
        page,
        url,
        html,
        fetched_at,
        fetched_at + timedelta(hours=delay),
        200,
    )


FIRST_NOTE = date(2021, 3, 1), "One."
SECOND_NOTE = date(2021, 3, 15), "Two."
FUTURE_NOTE = date(2021, 7, 1), "Soon."
SNAPSHOTS = [
    snapshot(1, "a", 0, make_page(FIRST_NOTE)),
    snapshot(2, "a", 0.1, make_page(FIRST_NOTE)),
    snapshot(3, "a", 48, make_page(FIRST_NOTE, SECOND_NOTE, SECOND_NOTE), delay=1),
    snapshot(
        4, "a", 48, make_page(SECOND_NOTE, FIRST_NOTE), delay=1 + 1 / 3_600_000_000
    ),
    snapshot(5, "a", 50, None),
    snapshot(6, "a", 96, make_page(FIRST_NOTE, SECOND_NOTE)),
    snapshot(7, "a", 200, make_page(FIRST_NOTE, FUTURE_NOTE)),
    snapshot(8, "a", 300, "<p>Down for maintenance.</p>"),
    snapshot(9, "a", 72, make_page(SECOND_NOTE), delay=400),
    snapshot(10, "b", 0, make_page(FIRST_NOTE)),
    snapshot(11, "b", 24, section("")),
    snapshot(12, "b", 25, None),
    snapshot(13, "b", 25, None, delay=0.1),
    snapshot(14, "dead", 1, None),
    snapshot(15, "blank", 1, ""),
    snapshot(
        16, "weekly", 2, make_page(*[(day, "Wöchentlich.") for day in WEEKLY_DATES])
    ),
    snapshot(3, "a", 48, make_page(FIRST_NOTE, SECOND_NOTE, SECOND_NOTE), delay=1),
]

TRIGGERS = [
    (1, "timeline", START - timedelta(30), "YmVmb3Jl"),
    (4, "timeline", START + timedelta(60), "/w=="),
    (2, "timeline", START + timedelta(hours=0.5), "c2Now7Zu"),
    (2, "timeline", START + timedelta(hours=0.5), "c2Now7Zu"),
    (3, "timeline", START + timedelta(hours=49), "not base64!"),
    (5, "timeline", START + timedelta(hours=49), None),
    (6, "timeline", START + timedelta(10), ""),
    (7, "forecast", START + timedelta(10), "YmVmb3Jl"),
    (8, "Timeline", START + timedelta(10), "YmVmb3Jl"),
]


def step(
    product, run_day, days_ahead, value=2.5, lower=-0.25, upper=5.25, kind="forecast"
) -> tuple:
    """Build a forecast step row ``days_ahead`` days after a run on ``run_day`` of June 2021."""
    timestamp = (
        None
        if days_ahead is None
        else datetime(2021, 6, run_day) + timedelta(days_ahead)
    )
    return product, date(2021, 6, run_day), timestamp, kind, value, lower, upper


STEPS = [
    step("a", 10, 4, 3.0, None, None, "history"),
    step("a", 10, 5),
    step("a", 10, 6),
    step("a", 10, 6),
    step("a", 10, 6.999, 1 / 3, 3.0, 400.0),
    step("a", 10, 6.5, 900.0, 402.0, 403.0),
    step("a", 10, 7),
    step("a", 5, 1, NAN),
    step("a", 5, 1, NAN),
    step("a", 5, 0),
    step("a", 1, -79 + 2.5 / 24, 0.0, -0.0, 0.0),
    step("uneven", 10, -300, 10.0, 12.0, 8.0),
    step("uneven", 10, -300, None, 1.0, INF),
    step("weekly", 3, 1, 36500.0, -36500.0, 36500.0),
    step("weekly", 2, 1),
    step("weekly", 10, 1, 1.0, 0.0, 36500.1),
    step("unlisted", 10, 0),
    step("late", 10, 7),
    step("late", 10, None),
    step("other", 10, 1, kind="FORECAST"),
    step("other", 10, 1, kind=None),
]


def model(product: str, **overrides) -> tuple:
    """Build a valid ARIMA(1, 1, 1) model row and apply ``overrides``."""
    defaults = dict(
        product=product,
        status="ok",
        frequency="month",
        origin=date(2020, 1, 31),
        horizon=20,
    )
    defaults |= dict(
        n=13, p=1, d=1, q=1, ar=[0.5], ma=[0.3], constant=0.1, sigma2=2.0, aicc=None
    )
    defaults |= dict(
        seasonal=[1.0, -2.0, 1.0],
        tail_values=[9.0, 5.0, 7.0],
        tail_residuals=[4.0, 1.0],
    )
    return tuple((defaults | overrides).values())


MODELS = [
    model("a"),
    model("twice", d=2, q=2, ma=[0.3, -0.2], frequency="day"),
    model(
        "mean",
        p=0,
        d=0,
        q=0,
        ar=[],
        ma=[],
        seasonal=[],
        tail_values=[],
        tail_residuals=[],
    ),
    model("weekly", frequency="week", origin=WEEKLY_DATES[0], n=30),
    model("uneven", frequency="year", origin=date(2016, 2, 29), n=2),
    model("workdays", frequency="hour", n=10**9),
    model("slowing", status="failed", n=100),
    model("leap", origin=None),
    model("unit-root", ar=[1.0]),
    model("circling", p=2, ar=[0.0, -1.21]),
    model("not-invertible", q=2, ma=[-0.5, -0.6]),
    model("short", horizon=9),
    model("negative", sigma2=-1.0),
    model("nan", sigma2=NAN),
    model("infinite", constant=INF),
    model("null-element", ar=[None]),
    model("nan-element", seasonal=[NAN]),
    model("no-list", tail_residuals=None),
    model("wrong-length", p=2),
    model("huge-order", p=2**31 - 1),
    model("short-tail", tail_values=[1.0]),
    model("thrice", d=3),
]

TABLES = {
    "release_sources": [
        (1, "a", " https://a.example"),
        (2, "listed", "https://a.example/"),
    ],
    "release_pages": PAGES,
    "page_snapshots": SNAPSHOTS,
    "release_notes": NOTES,
    "product_catalog": CATALOG,
    "forecast_steps": STEPS,
    "gap_models": MODELS,
    "run_triggers": TRIGGERS,
    "broken_pages": PAGES,
    "pages": [
        (1, "https://web.example", "</p><div><p>One<p><b>two</div><h2>Three</h3>"),
        (2, None, None),
    ],
}
