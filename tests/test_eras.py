import math
import random
from datetime import date
from statistics import fmean, pvariance

import pytest

from notecast.operators.eras import rescale_gaps_to_latest_era, detect_cadence_eras
from tests.support.compare import assert_same_rows
from tests.support.odd_tables import dates_from_gaps

START = date(2015, 1, 1)


def release_days(spark, **product_gaps: list[int]):
    rows = [
        (product, day)
        for product, gaps in product_gaps.items()
        for day in dates_from_gaps(START, gaps)
    ]
    return spark.createDataFrame(rows, "product string, date date")


def reference_binary_segmentation(
    gaps: list[int], penalty: float, min_size: int
) -> list[list[int]]:
    def cost(segment: list[int]) -> float:
        return len(segment) * pvariance(segment)

    splits = range(min_size, len(gaps) - min_size + 1)
    gains = {
        split: cost(gaps) - cost(gaps[:split]) - cost(gaps[split:]) for split in splits
    }
    max_gain = max(gains.values(), default=0)
    if max_gain <= penalty + 1e-6:
        return [gaps]
    split = min(split for split, gain in gains.items() if gain >= max_gain - 1e-6)
    return reference_binary_segmentation(
        gaps[:split], penalty, min_size
    ) + reference_binary_segmentation(gaps[split:], penalty, min_size)


@pytest.mark.parametrize(("weight", "least"), [(3, 3), (0.5, 2), (0, 1)])
def test_eras_match_reference_binary_segmentation(spark, weight, least):
    rng = random.Random(least)
    product_gaps = {}
    expected = []
    for index in range(150):
        base_gaps = [rng.choice([1, 4, 9]) for _ in range(rng.randint(1, 5))]
        lengths = [rng.randint(1, 9) for _ in base_gaps]
        gaps = [
            gap + rng.randint(0, index % 3)
            for gap, n in zip(base_gaps, lengths)
            for _ in range(n)
        ]
        product_gaps[f"p{index}"], end_date = gaps, START
        penalty = weight * math.log(len(gaps)) * pvariance(gaps)
        for era, segment in enumerate(
            reference_binary_segmentation(gaps, penalty, least), 1
        ):
            start_date = end_date
            end_date = dates_from_gaps(end_date, segment)[-1]
            expected.append(
                (f"p{index}", era, start_date, end_date, len(segment), fmean(segment))
            )
    assert_same_rows(
        detect_cadence_eras(release_days(spark, **product_gaps), weight, least),
        expected,
    )


def test_detects_change_points_three_gaps_apart(spark):
    eras = detect_cadence_eras(release_days(spark, a=[7] * 6 + [60] * 3 + [1] * 200))
    expected = [(1, 6, 7.0), (2, 3, 60.0), (3, 200, 1.0)]
    assert_same_rows(eras.select("era", "gaps", "mean_gap"), expected)


def test_era_count_is_unbounded(spark):
    eras = detect_cadence_eras(
        release_days(spark, a=([1] * 3 + [9] * 3) * 200), penalty_weight=0
    )
    assert_same_rows(eras.select("era", "gaps"), [(era + 1, 3) for era in range(400)])


def test_era_requires_at_least_one_gap(spark):
    eras = detect_cadence_eras(release_days(spark, lone=[], pair=[5]))
    assert_same_rows(eras, [("pair", 1, START, date(2015, 1, 6), 1, 5.0)])


def test_earlier_gaps_are_rescaled_to_latest_era(spark):
    rescaled = (
        rescale_gaps_to_latest_era(release_days(spark, a=[25, 35] * 10 + [6] * 20))
        .orderBy("date")
        .collect()
    )
    assert [row.adjusted for row in rescaled] == pytest.approx([5, 7] * 10 + [6] * 20)
    assert [row.era for row in rescaled] == [1] * 20 + [2] * 20
