"""Tests comparing sketch-based approximate aggregates with exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

from notecast.queries import cadence
from notecast.queries.cadence_sql import CADENCE_VIEW
from tests.support import by_hand
from tests.support.compare import run_sql


def read_dated_notes(folder):
    return [row for row in by_hand.table(folder, "release_notes") if row["date"]]


def test_gap_quantiles(spark, folder):
    gaps_by_year = defaultdict(list)
    for day, _, _, gap in run_sql(CADENCE_VIEW, folder)[1]:
        if gap:
            gaps_by_year[day.year].append(gap)
    rows = cadence.approx_gap_quantiles(spark, folder).collect()
    assert sorted(row[:2] for row in rows) == [
        (y, p) for y in sorted(gaps_by_year) for p in (10, 50, 90, 99)
    ]
    for year, percentile, count, estimate in rows:
        sorted_gaps = sorted(gaps_by_year[year])
        min_rank = bisect_left(sorted_gaps, estimate) + 1
        max_rank = bisect_right(sorted_gaps, estimate)
        tolerance = 0.005 * count + 1
        assert count == len(sorted_gaps) and min_rank <= max_rank
        assert min_rank - tolerance <= count * percentile / 100 <= max_rank + tolerance


def test_active_products(spark, folder):
    notes_by_period = defaultdict(list, all=[])
    for row in read_dated_notes(folder):
        for period in (f"{row['date']:%Y-%m}", f"{row['date']:%Y}", "all"):
            notes_by_period[period].append(row)
    rows = cadence.approx_active_products(spark, folder).collect()
    assert sorted(row[:2] for row in rows) == sorted(
        (p, len(notes)) for p, notes in notes_by_period.items()
    )
    for row in rows:
        for estimate, column in ((row.products, "product"), (row.links, "hyperlink")):
            exact = len({note[column] for note in notes_by_period[row.period]} - {None})
            assert abs(estimate - exact) <= max(0.03 * exact, 1)


def test_busiest_products(spark, folder):
    counts = Counter(
        (row["date"].replace(day=1), row["product"]) for row in read_dated_notes(folder)
    )
    totals = Counter(month for month, _ in counts.elements())
    rows = cadence.approx_busiest_products(spark, folder).collect()
    actual_keys = [row[:2] for row in rows]
    assert len(set(actual_keys)) == len(actual_keys)
    assert set(actual_keys) >= {
        key for key, count in counts.items() if count > 0.002 * totals[key[0]]
    }
    for month, product, month_total, estimate in rows:
        assert month_total == totals[month]
        assert counts[month, product] >= 0.001 * month_total
        assert abs(estimate - counts[month, product]) <= 0.001 * month_total
