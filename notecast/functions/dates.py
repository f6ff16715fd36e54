"""Date and TIMESTAMP_NTZ expressions. Only the current date depends on the session time zone."""

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    current_date,
    date_add,
    date_format,
    datediff,
    expr,
    hour,
    lit,
    make_dt_interval,
    regexp_replace,
    to_date,
    try_to_date,
    when,
)

MONTHS = "January|February|March|April|May|June|July|August|September|October|November|December"
HEADING_DATE_PATTERN = rf"(?i)\A({MONTHS}) [0-9]{{1,2}}, (?!0000)[0-9]{{4}}\z"

# A forecast step is current if it is dated less than this many days after today.
LOOKAHEAD_DAYS = 7
# A predicted gap of more than a century indicates a model error.
MAX_GAP_DAYS = 36500


def parse_heading_date(text: Column | str) -> Column:
    """Parse a date heading such as ``June 07, 2021``, returning null for anything else.

    Matching is case-insensitive and collapses internal whitespace. Leading or trailing whitespace
    is not allowed.
    """
    normalized = regexp_replace(text, r"(?U)\s+", " ")
    return when(
        normalized.rlike(HEADING_DATE_PATTERN), try_to_date(normalized, "MMMM d, yyyy")
    )


def step_date(timestamp: Column | str) -> Column:
    """Return the date part of a timestamp."""
    return to_date(timestamp)


def day_start(date: Column) -> Column:
    """Convert a date to a timestamp at midnight."""
    return date.cast("timestamp_ntz")


def hour_start(timestamp: Column) -> Column:
    """Truncate a timestamp to the hour. Avoids ``date_trunc``, which uses the session time zone."""
    return day_start(step_date(timestamp)) + make_dt_interval(hours=hour(timestamp))


def format_chart_date(timestamp: Column | str) -> Column:
    """Format a date or timestamp as a chart date, such as ``06/07/2021``."""
    return date_format(step_date(timestamp), "MM/dd/yyyy")


def days_between(end: Column | str, start: Column | str) -> Column:
    """Return the number of whole days from ``start`` to ``end``."""
    return datediff(end, start).cast("long")


def seconds_between(end: Column, start: Column) -> Column:
    """Return the seconds from ``start`` to ``end``, with microsecond precision."""
    return (end - start).cast("decimal(20, 6)").cast("double")


def fractional_days(end: Column, start: Column) -> Column:
    """Return the fractional days from ``start`` to ``end``, with microsecond precision."""
    return seconds_between(end, start) / 86400


def as_of_date(today: Column | datetime.date | None = None) -> Column:
    """Return ``today`` as a column, defaulting to the current date."""
    return current_date() if today is None else lit(today)


def cutoff_date(
    today: Column | datetime.date | None = None, days: int = LOOKAHEAD_DAYS
) -> Column:
    """Return the exclusive upper bound on the date of a current forecast step."""
    return date_add(as_of_date(today), days)


def valid_days_or_null(days: Column) -> Column:
    """Return ``days``, or null if it is NaN, infinite or exceeds ``MAX_GAP_DAYS`` in magnitude."""
    return when(F.abs(days) <= MAX_GAP_DAYS, days)


def add_fractional_days(timestamp: Column, days: Column) -> Column:
    """Add fractional days, rounded to the nearest microsecond, to ``timestamp``."""
    return timestamp + expr("INTERVAL '1' DAY") * days


def add_days_rounded_to_seconds(timestamp: Column, days: Column) -> Column:
    """Add fractional days, rounded to whole seconds, to ``timestamp``."""
    return timestamp + expr("INTERVAL '1' SECOND") * F.round(days * 86400)
