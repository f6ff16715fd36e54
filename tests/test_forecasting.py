from datetime import date, datetime, time, timedelta

import numpy as np
import pytest

from notecast.operators import decomposition, forecasting
from notecast.operators.models import ModelOptions, fit_models
from notecast.operators.series import build_gap_series
from notecast.queries import streams
from notecast.queries.series import clean_spikes
from notecast.sources.tables import scan_notes
from tests.support import by_hand
from tests.support.compare import assert_same_rows
from tests.support.odd_tables import write_tables
from tests.support.series import series_of, forecast_step_date

Z = 1.2815515655
TODAY = date(2021, 6, 10)
CUTOFF = date(2021, 6, 17)
PERIODS = {"day": 7, "week": 52, "month": 12, "quarter": 4}


def reference_forecast(model: dict) -> list[tuple]:
    """Compute a reference ARIMA forecast: difference, apply the ARMA recursion, then integrate."""
    ar = model["ar"]
    ma = model["ma"]
    tail = model["tail_values"]
    d = model["d"]
    diffs, residuals, psi = list(np.diff(tail, d)), list(model["tail_residuals"]), []
    for h in range(10):
        diffs.append(
            model["constant"]
            + sum(a * x for a, x in [*zip(ar, diffs[::-1]), *zip(ma, residuals[::-1])])
        )
        residuals.append(0.0)
        psi.append(
            [1.0, *ma, *[0.0] * 10][h] + sum(a * x for a, x in zip(ar, psi[::-1]))
        )
    gaps = np.array(diffs[-10:])
    for diff_order in reversed(range(d)):
        gaps, psi = np.diff(tail, diff_order)[-1] + gaps.cumsum(), np.cumsum(psi)
    std_errors = np.sqrt(model["sigma2"] * np.cumsum(np.square(psi)))
    seasonal = model["seasonal"] or [0.0]
    gaps += [seasonal[(model["n"] + h) % len(seasonal)] for h in range(10)]
    return [
        (
            model["product"],
            h,
            forecast_step_date(model, model["n"] - 1 + h),
            gap,
            se,
            gap - Z * se,
            gap + Z * se,
        )
        for h, (gap, se) in enumerate(zip(gaps, std_errors), 1)
    ]


def test_all_shifts_option_matches_level_shift_adjustment(spark, sample_folder):
    series_df = build_gap_series(scan_notes(spark, sample_folder))
    adjusted_df = decomposition.adjust_level_shifts(
        decomposition.clean_spikes(series_df), "cleaned"
    )
    models_df = fit_models(
        series_df, ModelOptions(all_shifts=True), shifted="any(levelled != cleaned)"
    )
    expected_df = adjusted_df.filter("levelled != cleaned").select("product").distinct()
    assert_same_rows(models_df.filter("shifted").select("product"), expected_df)


def check_next_releases(
    rows: list, notes_folder: str, known_products: set | None = None
) -> None:
    """Assert that each expected product uses its last forecast step before the cutoff.

    Targets must lie within their prediction intervals, and at least 80% of the forecast gaps
    must be within one day of their series' range.
    """
    series_by_product = series_of(notes_folder)
    expected = []
    for product, (frequency, dates, _) in series_by_product.items():
        series = {"origin": dates[0], "frequency": frequency}
        step_dates = [forecast_step_date(series, len(dates) + h) for h in range(10)]
        if step_dates[0] < CUTOFF and (
            known_products is None or product in known_products
        ):
            expected.append(
                (product, max(step for step in step_dates if step < CUTOFF))
            )
    assert_same_rows([(row.product, row.match_date) for row in rows], expected)
    in_range = []
    for row in rows:
        values = series_by_product[row.product][2]
        lower, gap, upper = (
            (target - datetime.combine(row.match_date, time())) / timedelta(1)
            for target in (row.target_lower, row.target, row.target_upper)
        )
        assert lower <= gap <= upper
        if values.var() < 1e-12:
            assert [lower, upper] == pytest.approx([values[0]] * 2, abs=1e-6)
        in_range.append(values.min() - 1 <= gap <= values.max() + 1)
    assert sum(in_range) >= 0.8 * len(in_range)


def read_catalog_products(folder: str) -> set:
    return {row["product"] for row in by_hand.table(folder, "product_catalog")}


def test_refresh_forecast_stream(spark, folder, tmp_path):
    notes = by_hand.extract_all_notes(
        by_hand.get_latest_fetches(by_hand.table(folder, "page_snapshots"))
    )
    rows = streams.refresh_forecast_stream(spark, folder).collect()
    check_next_releases(rows, write_tables(tmp_path, {"release_notes": notes}))
    for row in rows:
        assert row.last_release == max(
            note[0] for note in notes if note[-1] == row.product
        )


def get_target_dates(spark, notes_folder: str, today: date) -> dict[str, list[date]]:
    """Return each product's forecast release date with its lower and upper bounds."""
    rows = forecasting.forecast_next_release(
        scan_notes(spark, notes_folder), today
    ).collect()
    return {row.product: [target.date() for target in row[-3:]] for row in rows}
