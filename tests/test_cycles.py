import numpy as np
import pytest

from notecast.operators.cycles import (
    compute_periodogram,
    decompose_cycles,
    find_dominant_cycles,
)
from tests.support.compare import assert_same_rows
from tests.support.series import daily_buckets, drop_random_buckets

TIMES = np.arange(420)


def wave(period: float) -> np.ndarray:
    return 2 * np.sin(2 * np.pi * TIMES / period + 1)


def noisy_line(seed: int) -> np.ndarray:
    return 20 + TIMES / 50 + np.random.default_rng(seed).normal(0, 1, len(TIMES))


CYCLIC_SERIES = {
    str(p): drop_random_buckets(noisy_line(p) + wave(p), 0.4, p) for p in (2, 5, 14, 30)
}


def test_periodogram_matches_numpy_fft(spark):
    expected = []
    for product, values in CYCLIC_SERIES.items():
        times = np.array(list(values))
        observed = np.array(list(values.values()))
        residuals = np.zeros(len(TIMES))
        residuals[times] = observed - np.polyval(np.polyfit(times, observed, 1), times)
        powers = np.abs(np.fft.rfft(residuals)) ** 2 / (residuals @ residuals)
        expected += [
            (product, cycles, power)
            for cycles, power in enumerate(powers)
            if cycles >= 3
        ]
    actual = compute_periodogram(daily_buckets(spark, **CYCLIC_SERIES))
    assert_same_rows(actual.select("product", "cycles", "power"), expected)


def test_detects_known_periods_despite_missing_buckets(spark):
    actual = find_dominant_cycles(
        compute_periodogram(daily_buckets(spark, **CYCLIC_SERIES))
    )
    expected = [(product, float(product), True) for product in CYCLIC_SERIES]
    assert_same_rows(actual.select("product", "period", "periodic"), expected)


def test_false_positive_rate_on_noise_is_bounded(spark):
    noise = {
        f"p{seed}": drop_random_buckets(noisy_line(seed)[:100], 0.3, seed)
        for seed in range(300)
    }
    spectrum = compute_periodogram(daily_buckets(spark, **noise)).cache()
    assert find_dominant_cycles(spectrum).filter("periodic").count() <= 6
    assert 20 <= find_dominant_cycles(spectrum, 0.2).filter("periodic").count() <= 80


def test_short_and_linear_series_have_no_cycle(spark):
    short = dict(enumerate([1, 9, 1, 9, 1]))
    linear = {n: n / 3 for n in (0, 5, 6, 70)}
    buckets = daily_buckets(spark, short=short, straight=linear, single={0: 1})
    actual = find_dominant_cycles(compute_periodogram(buckets)).drop(
        "product", "frequency"
    )
    sizes = [(5, 5), (71, 4), (1, 1)]
    assert_same_rows(actual, [(*size, None, None, None, False) for size in sizes])


def test_ties_are_broken_by_longest_period(spark):
    impulse = {bucket: float(bucket == 10) for bucket in range(21)}
    assert (
        find_dominant_cycles(compute_periodogram(daily_buckets(spark, a=impulse)))
        .first()
        .cycles
        == 3
    )


def test_decomposition_recovers_injected_sine_wave(spark):
    buckets = daily_buckets(
        spark, **CYCLIC_SERIES, noise=drop_random_buckets(noisy_line(0), 0.4, 0)
    )
    for row in decompose_cycles(buckets).collect():
        if row.product == "noise":
            assert (row.period, row.cycle, row.adjusted) == (None, 0, row.value)
        else:
            assert row.cycle == pytest.approx(
                wave(int(row.product))[row.bucket], abs=0.25
            )
            assert row.adjusted + row.cycle == pytest.approx(row.value)
