"""Detect eras of steady release cadence by penalised binary segmentation of a product's gaps.

The release days are the prefix sums of the gaps, so the gain of any split takes three lookups. The
number of days per product is bounded by the calendar, so they are collected into one array and the
search is a fold over it: no Python UDFs, no iterative jobs and only the shuffle by product.
"""

from pyspark.sql import DataFrame

from notecast.functions.vectors import collect_in_order, let
from notecast.operators.cadence import with_release_gaps
from notecast.operators.formulas import derive_columns, to_aliased_columns

MIN_GAPS = 3
# A split's gain must exceed PENALTY_WEIGHT * ln(n) * the variance of the product's n gaps.
PENALTY_WEIGHT = 3.0
# Gains within this tolerance are tied. Ties favour the earlier split, or no split.
GAIN_TIE_TOLERANCE = 1e-6


def _mean_gap_sql(first: str, last: str) -> str:
    return f"(days[{last}] - days[{first}]) / ({last} - {first})"


def _stretch(first: str, last: str, is_open: bool) -> str:
    """Build SQL for a segment between two indices of ``days``, open until searched for a split."""
    return f"struct({first} AS first, {last} AS last, {is_open} AS is_open)"


def _split_segment_sql(segment: str, min_gaps: int) -> str:
    """Build SQL that splits an open segment if the gain exceeds ``penalty``, or else closes it."""
    first = f"{segment}.first"
    last = f"{segment}.last"
    squared_diff = (
        f"pow({_mean_gap_sql(first, '_at')} - {_mean_gap_sql('_at', last)}, 2)"
    )
    gain = f"{squared_diff} * (_at - {first}) * ({last} - _at) / ({last} - {first})"
    unsplit = f"array({_stretch(first, last, False)})"
    is_best = f"transform(_gains, _gain -> _gain >= _greatest - {GAIN_TIE_TOLERANCE})"
    subsegments = (
        f"array({_stretch(first, '_cut', True)}, {_stretch('_cut', last, True)})"
    )
    best_split = let(
        _gains=f"transform(sequence({first} + {min_gaps}, {last} - {min_gaps}), _at -> {gain})",
        _greatest="array_max(_gains)",
        _cut=f"{first} + {min_gaps} + int(array_position({is_best}, true)) - 1",
        then=f"if(_greatest > penalty + {GAIN_TIE_TOLERANCE}, {subsegments}, {unsplit})",
    )
    return f"if({segment}.is_open AND {last} - {first} >= {2 * min_gaps}, {best_split}, {unsplit})"


def _segment(days: DataFrame, penalty_weight: float, min_gaps: int) -> DataFrame:
    """Return each product's ``days`` and final segments (``stretches``) as ordered arrays."""
    if min_gaps < 1 or penalty_weight < 0:
        raise ValueError("min_gaps must be at least 1, and penalty_weight not negative")
    days_by_product = (
        with_release_gaps(days)
        .groupBy("product")
        .agg(
            *to_aliased_columns(
                days=collect_in_order("unix_date(date)", "date"),
                penalty=f"{penalty_weight} * ln(count(*) - 1) * var_pop(days_until_next_release)",
            )
        )
    )
    split_once = f"flatten(transform(_stretches, _stretch -> {_split_segment_sql('_stretch', min_gaps)}))"
    # Each split shortens a segment by at least min_gaps, which bounds the search depth.
    segments = f"""aggregate(
        sequence(0, size(days) DIV {min_gaps}),
        array({_stretch("0", "size(days) - 1", True)}),
        (_stretches, _depth) -> if(exists(_stretches, _s -> _s.is_open), {split_once}, _stretches)
    )"""
    return derive_columns(
        days_by_product.filter("size(days) > 1"), {"stretches": segments}
    )


def detect_cadence_eras(
    days: DataFrame, penalty_weight: float = PENALTY_WEIGHT, min_gaps: int = MIN_GAPS
) -> DataFrame:
    """Segment each product's distinct release ``days`` into eras, numbered from 1.

    Segments are split recursively at the point that most reduces the gaps' squared deviations from
    the mean, provided the reduction exceeds the penalty and both parts have at least ``min_gaps``
    gaps. Products with no gaps produce no rows.
    """
    return (
        _segment(days, penalty_weight, min_gaps)
        .selectExpr("product", "days", "posexplode(stretches) AS (number, stretch)")
        .selectExpr(
            "product",
            "number + 1 AS era",
            "date_from_unix_date(days[stretch.first]) AS from_date",
            "date_from_unix_date(days[stretch.last]) AS to_date",
            "bigint(stretch.last - stretch.first) AS gaps",
            f"{_mean_gap_sql('stretch.first', 'stretch.last')} AS mean_gap",
        )
    )


def rescale_gaps_to_latest_era(
    days: DataFrame, penalty_weight: float = PENALTY_WEIGHT, min_gaps: int = MIN_GAPS
) -> DataFrame:
    """Return each ``gap`` with its start ``date``, ``era`` and value ``adjusted`` to the last era.

    Gaps are scaled rather than shifted, so they stay positive and their spread matches the latest
    cadence.
    """
    return derive_columns(
        _segment(days, penalty_weight, min_gaps).selectExpr(
            "product",
            "days",
            "element_at(stretches, -1) AS latest",
            "posexplode(stretches) AS (number, stretch)",
        ),
        {"_at": "explode(sequence(stretch.first, stretch.last - 1))"},
        {
            "date": "date_from_unix_date(days[_at])",
            "gap": "bigint(days[_at + 1] - days[_at])",
            "era": "number + 1",
            "mean_gap": _mean_gap_sql("stretch.first", "stretch.last"),
        },
        {
            "adjusted": f"gap / mean_gap * {_mean_gap_sql('latest.first', 'latest.last')}"
        },
    ).select("product", "date", "gap", "era", "mean_gap", "adjusted")
