"""Tests for bucketed notes: shuffle-free joins, bucket pruning by product and skew handling."""

from datetime import date

import pytest
from pyspark.sql.functions import (
    array_repeat,
    col,
    count,
    count_if,
    explode,
    input_file_name,
    lit,
)

from notecast import schemas
from notecast.operators.charts import timeline_points
from notecast.plans import bucketing
from notecast.plans.bucketing import BucketedNotes, bucket_catalog, bucket_notes
from notecast.sources.tables import read_table, scan_notes
from notecast.sources.warehouse import Warehouse
from tests.support.compare import assert_same_rows
from tests.support.odd_tables import make_notes
from tests.support.plans import get_plan_operators, get_formatted_plan
from tests.support.stops import stopped_at

BUCKETS = 32


@pytest.fixture(scope="module")
def tables(spark, sample_folder):
    """Return the sample notes and catalog, adding a ``hot`` product with a third of all notes."""
    notes = scan_notes(spark, sample_folder)
    hot_note = spark.createDataFrame(
        make_notes("hot", [date(2021, 1, 1)]), schemas.NOTES
    )
    copies = hot_note.withColumn(
        "product", explode(array_repeat("product", notes.count() // 2))
    )
    hot_entry = spark.createDataFrame([("hot", "Hot", "#FF0000")], schemas.CATALOG)
    return notes.union(copies), read_table(
        spark, sample_folder, "product_catalog"
    ).union(hot_entry)


@pytest.fixture(scope="module")
def stored(spark, tables) -> BucketedNotes:
    """Bucket the notes and reopen them in a new namespace to simulate a fresh Spark catalog."""
    warehouse = Warehouse.scratch(spark)
    bucket_notes(*tables, warehouse, BUCKETS)
    return BucketedNotes.open(
        Warehouse(spark, f"{warehouse.namespace}_again", warehouse.folder)
    )


def test_join_avoids_shuffle_with_broadcast_disabled(stored, tables, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    points = stored.timeline_points()
    assert "SortMergeJoin" in get_plan_operators(
        points
    ) and "Exchange" not in get_formatted_plan(points)
    assert_same_rows(points, timeline_points(*tables))


def test_hot_product_does_not_skew_buckets(stored, tables):
    file_stats = stored.notes.groupBy(input_file_name()).agg(
        count("*").alias("notes"), count_if(col("product") == "hot").alias("hot")
    )
    row_counts, hot_counts = zip(*file_stats.select("notes", "hot").collect())
    assert (
        len(row_counts) == BUCKETS and max(row_counts) < 4 * sum(row_counts) / BUCKETS
    )
    assert sum(map(bool, hot_counts)) > BUCKETS / 3
    assert_same_rows(stored.scan(), tables[0])


def test_product_filter_prunes_buckets(stored, tables, configure):
    # A high open cost forces one task per scanned file.
    configure({"spark.sql.files.openCostInBytes": "1GB"})
    notes = tables[0]
    smallest_product = (
        notes.groupBy("product").count().orderBy("count", "product").first().product
    )
    for product, max_buckets in [
        (smallest_product, 1),
        ("hot", stored.shares["hot"]),
        ("0:hot", 1),
    ]:
        pruned = stored.only(product).scan()
        assert (
            1
            <= pruned.rdd.getNumPartitions()
            <= max_buckets
            < stored.scan().rdd.getNumPartitions()
        )
        assert_same_rows(pruned, notes.filter(col("product") == product))


def test_catalog_update_does_not_rewrite_notes(warehouse, tables):
    notes, catalog = tables
    before = bucket_notes(notes, catalog, warehouse, 4)
    after = bucket_catalog(catalog.withColumn("colors", lit("grey")), warehouse)
    assert sorted(after.notes.inputFiles()) == sorted(before.notes.inputFiles())
    expected = before.timeline_points().withColumn("colors", lit("grey"))
    assert_same_rows(after.timeline_points(), expected)


def test_interrupted_rebucketing_keeps_previous_notes_and_layout(warehouse, tables):
    notes, catalog = tables
    unskewed_notes = notes.filter("product != 'hot'")
    bucket_notes(unskewed_notes, catalog, warehouse, 4)
    with stopped_at(bucketing, "bucket_catalog"):
        bucket_notes(notes, catalog, warehouse, 8)
    points = BucketedNotes.open(warehouse).timeline_points()
    assert_same_rows(points, timeline_points(unskewed_notes, catalog))
