"""Tests for batch job outputs, strict validation, idempotency and failure recovery."""

from datetime import date, datetime, timedelta
from unittest.mock import patch

import pytest
from pyspark.sql.functions import col, explode, lit

from notecast import schemas
from notecast.errors import DataFault
from notecast.operators.cadence import compute_release_cadence
from notecast.plans import crawl, forecast, notes, training
from notecast.sources.files import CommitLog
from notecast.sources.page_notes import with_page_url, page_notes_table
from notecast.sources.tables import read_table, scan_notes, table_path
from tests.support import odd_tables
from tests.support.compare import assert_same_rows, collect_tuples
from tests.support.odd_tables import WEEKLY_DATES, make_page, write_rows
from tests.support.stops import stopped_at

TODAY = date(2021, 6, 10)


@pytest.fixture
def catalog_path(odd_folder) -> str:
    return table_path(odd_folder, "product_catalog")


@pytest.fixture
def stored(spark, warehouse):
    return lambda table: spark.table(warehouse.name(table))


def write_crawl(tmp_path, product: str, release_dates: list[date]) -> str:
    page = (
        1,
        product,
        "https://a.example",
        make_page(*[(day, "Text.") for day in release_dates]),
    )
    return write_rows(
        tmp_path / f"{product}-{len(release_dates)}.parquet", "release_pages", [page]
    )


def test_cadence_view_keeps_definition_and_reflects_source_updates(
    spark, odd_folder, warehouse
):
    notes_df = scan_notes(spark, odd_folder)
    warehouse.replace("notes", notes_df.limit(3))
    assert training.ensure_cadence_view(warehouse, warehouse.name("notes")).count() == 3
    warehouse.replace("notes", notes_df)
    warehouse.replace("other", notes_df.limit(0))
    view_df = training.ensure_cadence_view(warehouse, warehouse.name("other"))
    assert_same_rows(view_df, compute_release_cadence(notes_df))


def test_replace_notes_quarantines_invalid_rows(spark, odd_folder, warehouse, stored):
    input_df = scan_notes(spark, odd_folder)
    notes.replace_notes(input_df.withColumn("product", lit("earlier")), warehouse)
    valid_df = notes.replace_notes(
        input_df.select(*reversed(input_df.columns)), warehouse
    )
    quarantine_df = stored("note_quarantine")
    assert_same_rows(valid_df.union(quarantine_df.drop("missing")), odd_tables.NOTES)
    assert ["description"] in [row.missing for row in quarantine_df.collect()]
    with pytest.raises(DataFault, match="schema mismatch"):
        notes.replace_notes(
            input_df.withColumn("date", col("date").cast("string")), warehouse
        )
    assert valid_df.count() + quarantine_df.count() == len(odd_tables.NOTES)


def test_invalid_pages_are_quarantined_with_all_columns(
    spark, odd_folder, warehouse, stored
):
    pages_df = read_table(spark, odd_folder, "release_pages")
    with pytest.raises(DataFault, match="page_id"):
        crawl.validate_pages(pages_df, warehouse, strict=True)
    statuses = {row.page_id: row.status for row in stored("page_report").collect()}
    expected = [
        (*page, statuses[page[0]])
        for page in odd_tables.PAGES
        if statuses[page[0]] != "ok"
    ]
    assert_same_rows(stored("page_quarantine"), expected)


def test_invalid_forecast_steps_are_quarantined_with_reasons(
    spark, odd_folder, warehouse, stored
):
    forecast.validate_forecast_steps(
        read_table(spark, odd_folder, "forecast_steps"), warehouse
    )
    reason_counts_df = (
        stored("step_quarantine").select(explode("reasons")).groupBy("col").count()
    )
    assert dict(reason_counts_df.collect()) == {
        "other_type": 2,
        "undated": 1,
        "unusable": 4,
        "disordered": 3,
    }


def test_merge_page_updates_is_atomic_and_idempotent(spark, odd_folder, tmp_path):
    edge_case_snapshot = odd_tables.snapshot(99, "c", 0, odd_tables.EDGE_CASE_PAGES[4])
    snapshots_df = spark.createDataFrame(
        [*odd_tables.SNAPSHOTS, edge_case_snapshot], schemas.SNAPSHOTS
    )
    table = page_notes_table(spark, str(tmp_path))
    table.replace(with_page_url(scan_notes(spark, odd_folder)))
    with stopped_at(CommitLog, "write"):
        notes.merge_page_updates(snapshots_df, table)
    assert_same_rows(table.read().drop("url"), odd_tables.NOTES)
    first_merge_rows = collect_tuples(notes.merge_page_updates(snapshots_df, table))
    assert_same_rows(notes.merge_page_updates(snapshots_df, table), first_merge_rows)


def test_only_products_with_new_notes_are_retrained(spark, odd_folder, tmp_path):
    def retrain_and_get_changes(notes_df):
        result_df = training.retrain_changed_products(
            notes_df, training.model_table(spark, str(tmp_path))
        )
        return dict(
            result_df.filter("action != 'kept'").select("product", "action").collect()
        )

    existing_df = scan_notes(spark, odd_folder)
    new_df = spark.createDataFrame(
        odd_tables.make_notes("weekly", [WEEKLY_DATES[-1] + timedelta(7)]),
        schemas.NOTES,
    )
    assert set(retrain_and_get_changes(existing_df).values()) == {"inserted"}
    assert retrain_and_get_changes(existing_df) == {}
    assert retrain_and_get_changes(existing_df.union(new_df)) == {"weekly": "refitted"}
