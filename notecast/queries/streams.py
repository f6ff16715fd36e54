"""Queries that read a table as a stream and return the incremental job's final output."""

import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from notecast.operators.forecast_steps import TARGET_SOURCE_COLUMNS
from notecast.operators.handoffs import (
    RESPONSE_TIMEOUT,
    match_run_responses,
    classify_handoffs,
)
from notecast.operators.snapshots import digest
from notecast.queries.context import TODAY, scratch_export
from notecast.sources.files import new_temp_dir
from notecast.sources.tables import read_table, stream_table
from notecast.sources.warehouse import Warehouse
from notecast.streaming import cadence, forecasts, handoffs, pages, triggers

CHART_COLUMNS = [
    *("part", "position", "product", "productname", "colors"),
    *("date", "release", "tip", "url", "date_pretty", *TARGET_SOURCE_COLUMNS),
    *("date_pretty_target", "date_pretty_lower", "date_pretty_upper"),
]


def _read_snapshot_stream(spark: SparkSession, folder: str) -> DataFrame:
    return stream_table(spark, folder, "page_snapshots")


def stream_latest_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest successful snapshot of each page, with a digest in place of the HTML."""
    latest_df = pages.refresh_latest_pages(
        _read_snapshot_stream(spark, folder), new_temp_dir(spark)
    )
    return latest_df.withColumn("sha256", digest()).drop("html")


def refresh_notes_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Return the notes from each page's latest successful snapshot."""
    return pages.refresh_notes(
        _read_snapshot_stream(spark, folder), new_temp_dir(spark)
    )


def refresh_forecast_stream(
    spark: SparkSession, folder: str, today: datetime.date = TODAY
) -> DataFrame:
    """Refresh the notes and return the published next-release forecasts."""
    return forecasts.refresh_forecast(
        _read_snapshot_stream(spark, folder),
        new_temp_dir(spark),
        Warehouse.scratch(spark),
        scratch_export(spark),
        today,
    )


def refresh_charts_stream(
    spark: SparkSession, folder: str, today: datetime.date = TODAY, strict: bool = False
) -> DataFrame:
    """Refresh the notes and union both charts' data into one table, labelled by ``part``."""
    timeline, forecast = forecasts.refresh_charts(
        _read_snapshot_stream(spark, folder),
        read_table(spark, folder, "product_catalog"),
        new_temp_dir(spark),
        Warehouse.scratch(spark),
        scratch_export(spark, "json"),
        scratch_export(spark, "json"),
        today=today,
        strict=strict,
    )
    timeline_range_df = timeline["ranges"]
    forecast_range_df = forecast["ranges"].filter("chart = 'forecast'")
    parts = {
        "note": timeline["points"],
        "forecast": forecast["forecast_points"].withColumnRenamed("match_date", "date"),
        "type": forecast["type_order"].withColumnRenamed("release_type", "release"),
        "product": timeline["product_order"],
        "range_start": timeline_range_df.selectExpr("date(range_start) AS date"),
        "timeline_end": timeline_range_df.selectExpr("date(range_end) AS date"),
        "forecast_end": forecast_range_df.selectExpr("range_end AS target_upper"),
    }
    labelled_dfs = (df.withColumn("part", lit(part)) for part, df in parts.items())
    combined_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labelled_dfs
    )
    return combined_df.select(*CHART_COLUMNS)


def stream_new_notes(spark: SparkSession, folder: str) -> DataFrame:
    """Return a deduplicated feed of the notes from all snapshots."""
    return pages.refresh_note_feed(
        _read_snapshot_stream(spark, folder), new_temp_dir(spark)
    )


def stream_fetch_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate crawler fetches, failures, late arrivals and bytes into hourly windows."""
    return pages.refresh_fetch_windows(
        _read_snapshot_stream(spark, folder), new_temp_dir(spark)
    )


def stream_release_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Compute note counts and gaps per product and release day."""
    return cadence.refresh_cadence(
        stream_table(spark, folder, "release_notes"), new_temp_dir(spark)
    )


def stream_next_release(spark: SparkSession, folder: str) -> DataFrame:
    """Return each product's latest release prediction from the forecasting service."""
    steps_df = stream_table(spark, folder, "forecast_steps")
    return forecasts.refresh_next_release(steps_df, new_temp_dir(spark)).drop(
        *TARGET_SOURCE_COLUMNS.values()
    )


def replay_triggered_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Replay one timeline run per trigger, using pages as of that time, and return the run log."""
    return triggers.refresh_run_log(
        stream_table(spark, folder, "run_triggers"),
        read_table(spark, folder, "page_snapshots"),
        new_temp_dir(spark),
    )


def stream_run_handoffs(
    spark: SparkSession, folder: str, limit: datetime.timedelta = RESPONSE_TIMEOUT
) -> DataFrame:
    """Match timeline runs to forecast runs started within ``limit``, flagging unmatched runs."""
    messages_df = stream_table(spark, folder, "run_triggers")
    return handoffs.refresh_handoffs(messages_df, new_temp_dir(spark), limit)


def audit_run_handoffs(
    spark: SparkSession, folder: str, limit: datetime.timedelta = RESPONSE_TIMEOUT
) -> DataFrame:
    """Run the stateless batch equivalent of ``stream_run_handoffs`` over archived messages."""
    return classify_handoffs(
        match_run_responses(read_table(spark, folder, "run_triggers"), limit)
    )
