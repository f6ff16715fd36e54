"""Supported time-series frequencies and their calendar arithmetic.

Expressions are SQL strings that read the row's ``frequency`` column. They evaluate to null for an
unknown frequency.
"""

from collections.abc import Callable
from typing import NamedTuple


class Frequency(NamedTuple):
    """A step of ``days`` days or ``months`` calendar months, with ``period`` steps per season."""

    name: str
    shortest_days: int
    days: int | None = None
    months: int | None = None
    period: int | None = None


FREQUENCIES = (
    Frequency("day", shortest_days=1, days=1, period=7),
    Frequency("week", shortest_days=7, days=7, period=52),
    Frequency("month", shortest_days=28, months=1, period=12),
    Frequency("quarter", shortest_days=89, months=3, period=4),
    Frequency("year", shortest_days=365, months=12),
)
FREQUENCY_NAMES = tuple(freq.name for freq in FREQUENCIES)


def case_by_frequency(build_expr: Callable[[Frequency], str | int | None]) -> str:
    """Build a CASE on ``frequency`` from ``build_expr``, yielding null where it returns None."""
    cases = [
        f"WHEN '{freq.name}' THEN {build_expr(freq)}"
        for freq in FREQUENCIES
        if build_expr(freq)
    ]
    return f"CASE frequency {' '.join(cases)} END"


def frequency_for(spacing_days: str) -> str:
    """Return the name of the coarsest frequency whose step fits within ``spacing_days``."""
    cases = [
        f"WHEN {spacing_days} >= {freq.shortest_days} THEN '{freq.name}'"
        for freq in FREQUENCIES
    ]
    return f"CASE {' '.join(reversed(cases))} END"


def steps_between(origin: str, date: str) -> str:
    """Count whole steps from ``origin`` to a later ``date``. Month-based steps ignore the day."""
    days = f"datediff({date}, {origin})"
    months = f"(12 * (year({date}) - year({origin})) + month({date}) - month({origin}))"
    steps = case_by_frequency(
        lambda freq: (
            f"{days} div {freq.days}" if freq.days else f"{months} div {freq.months}"
        )
    )
    return f"int({steps})"


def add_steps(origin: str, steps: str) -> str:
    """Add ``steps`` steps to ``origin``, clamping to the last day of a shorter month."""

    def build_offset_expr(freq: Frequency) -> str:
        if freq.days:
            return f"date_add({origin}, ({steps}) * {freq.days})"
        return f"add_months({origin}, ({steps}) * {freq.months})"

    return case_by_frequency(build_offset_expr)
