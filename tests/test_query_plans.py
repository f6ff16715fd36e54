"""Tests for the physical plan properties that jobs need in order to scale to a large cluster."""

import re

import pytest
from pyspark.sql.functions import col

from notecast import session
from notecast.operators import charts
from notecast.operators.extraction import extract_notes
from notecast.operators.forecast_steps import choose_steps
from notecast.operators.forecasting import forecast, forecast_next_release
from notecast.operators.model_checks import filter_usable_models
from notecast.operators.models import fit_models, with_short_series
from notecast.operators.series import build_gap_series
from notecast.operators.snapshots import get_latest_per_page, filter_successful_fetches
from notecast.queries import cadence, models, series
from notecast.sources.tables import read_table, scan_notes
from tests.support.plans import (
    get_plan_operators,
    get_formatted_plan,
    with_skewed_product,
)

# Thresholds low enough that Spark treats the sample tables as large and their largest partition as skewed.
LARGE_CLUSTER_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4KB",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4KB",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


def test_extraction_does_not_shuffle(spark, sample_folder):
    operators = get_plan_operators(
        extract_notes(read_table(spark, sample_folder, "release_pages"))
    )
    assert operators.count("MapInArrow") == 1 and "Exchange" not in operators


def test_only_small_inputs_are_repartitioned(spark, sample_folder, monkeypatch):
    pages_df = read_table(spark, sample_folder, "release_pages")
    assert "Exchange" in get_plan_operators(session.repartition_small_input(pages_df))
    monkeypatch.setattr(session, "HEAVY_SHARE_BYTES", 100)
    assert "Exchange" not in get_plan_operators(
        session.repartition_small_input(pages_df)
    )


def test_forecast_prunes_columns_and_aggregates_before_shuffle(spark, sample_folder):
    df = forecast_next_release(scan_notes(spark, sample_folder))
    operators = get_plan_operators(df)
    assert "ReadSchema: struct<date:date,product:string>" in get_formatted_plan(df)
    assert [
        operators.count(name) for name in ("Scan", "Exchange", "ArrowEvalPython")
    ] == [1, 2, 1]
    assert operators.index("HashAggregate") < operators.index("Exchange")


def test_fitted_models_are_never_broadcast(spark, sample_folder):
    notes_df = scan_notes(spark, sample_folder)
    assert "Broadcast" not in get_formatted_plan(
        with_short_series(fit_models(build_gap_series(notes_df)), notes_df)
    )


def test_backtest_runs_in_single_pass(spark, sample_folder):
    operators = get_plan_operators(models.backtest_models(spark, sample_folder))
    assert [
        operators.count(name) for name in ("Scan", "Exchange", "ArrowEvalPython")
    ] == [1, 2, 1]


def test_stored_models_forecast_without_python_udf_or_shuffle(spark, sample_folder):
    operators = set(
        get_plan_operators(
            forecast(
                filter_usable_models(read_table(spark, sample_folder, "gap_models"))
            )
        )
    )
    assert operators <= {"Scan", "ColumnarToRow", "Filter", "Generate", "Project"}


def test_get_latest_per_page_does_not_sort(spark, sample_folder):
    fetches_df = filter_successful_fetches(
        read_table(spark, sample_folder, "page_snapshots")
    )
    assert "Sort" not in get_formatted_plan(get_latest_per_page(fetches_df))


def test_find_unchartable_notes_does_not_shuffle(spark, sample_folder, configure):
    catalog_df = read_table(spark, sample_folder, "product_catalog")
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": str(
                session.estimate_size_bytes(catalog_df) // 3
            )
        }
    )
    assert "Exchange" not in get_plan_operators(
        charts.find_unchartable_notes(scan_notes(spark, sample_folder), catalog_df)
    )


def test_filters_are_pushed_down_to_scan(spark, sample_folder):
    assert "LessThanOrEqual(date,2021-06-10)" in get_formatted_plan(
        cadence.overdue_products(spark, sample_folder)
    )
    assert "In(release_type, [Fix,Issue])" in get_formatted_plan(
        cadence.issue_to_fix_lag(spark, sample_folder)
    )


def test_get_recent_range_avoids_full_sort(spark, sample_folder):
    operators = get_plan_operators(
        charts.get_recent_range(scan_notes(spark, sample_folder))
    )
    assert "TakeOrderedAndProject" in operators and "Sort" not in operators


@pytest.mark.parametrize("name", ["points", "recent_notes", "steps"])
def test_joins_split_skewed_partitions_when_broadcast_is_disabled(
    spark, sample_folder, configure, name
):
    catalog_df = read_table(spark, sample_folder, "product_catalog")
    table, operator = {
        "points": (
            "release_notes",
            lambda notes_df: charts.timeline_points(notes_df, catalog_df),
        ),
        "recent_notes": ("release_notes", charts.recent_notes_by_product),
        "steps": ("forecast_steps", choose_steps),
    }[name]
    input_df = read_table(spark, sample_folder, table)
    if table == "forecast_steps":
        input_df = input_df.withColumn(
            "time_series_timestamp", col("run_date").cast("timestamp_ntz")
        )
    input_df = with_skewed_product(input_df)
    configure(LARGE_CLUSTER_CONF)
    result = operator(input_df)
    result.collect()
    assert "skew=true" in get_formatted_plan(
        result
    ) and "Broadcast" not in get_formatted_plan(result)


@pytest.mark.parametrize(
    "query",
    [
        series.pace_eras,
        series.level_pace_eras,
        series.find_release_cycles,
        series.forecast_sparse_series,
        series.smooth_sparse_series,
    ],
)
def test_series_queries_shuffle_only_release_days(spark, sample_folder, query):
    operators = get_plan_operators(query(spark, sample_folder))
    assert operators.count("Scan") == 1 and operators.count("Exchange") == 2
    assert not [name for name in operators if re.search("Python|Arrow|Pandas", name)]
