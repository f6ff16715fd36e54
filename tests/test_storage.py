import os
from datetime import datetime
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, col

from notecast import schemas
from notecast.errors import NotReady
from notecast.session import default_settings, run_concurrently
from notecast.sources import keyed_table
from notecast.sources.files import CommitLog, intermediates, materialize, new_temp_dir
from notecast.sources.keyed_table import KeyedTable
from notecast.sources.warehouse import Warehouse
from tests.support.compare import assert_same_rows
from tests.support.stops import SimulatedCrash, stopped_at

KEY_VALUE_SCHEMA = schemas.struct(key=schemas.STRING, value=schemas.LONG)


@pytest.fixture
def pairs(spark):
    return lambda *rows: spark.createDataFrame(list(rows), KEY_VALUE_SCHEMA)


@pytest.fixture
def table(spark, tmp_path, pairs) -> KeyedTable:
    table = KeyedTable(
        spark, str(tmp_path / "table"), KEY_VALUE_SCHEMA, ("key",), buckets=64
    )
    table.replace(pairs(("a", 1), ("a", 1), ("b", 2), (None, 3)))
    return table


def test_upserts_replace_insert_and_delete_by_key(table, pairs):
    table.upsert(pairs(("a", 5), ("c", 6)))
    assert_same_rows(table.read(), [("a", 5), ("b", 2), ("c", 6), (None, 3)])
    table.upsert(pairs(), changed=pairs(("a", 0), ("b", 0)))
    assert_same_rows(table.read(), [("c", 6), (None, 3)])
    table.upsert(pairs(("b", 7)))
    assert_same_rows(table.read(), [("b", 7), ("c", 6), (None, 3)])
    assert table.version() == 4


def test_merge_rewrites_only_affected_buckets(table, pairs):
    files_before = set(table.read().inputFiles())
    table.merge(
        pairs(("a", 5)), lambda df: df.groupBy("key").agg(F.sum("value").alias("value"))
    )
    assert_same_rows(table.read(), [("a", 7), ("b", 2), (None, 3)])
    assert len(files_before - set(table.read().inputFiles())) == 1


def test_crash_before_commit_leaves_table_unchanged(table, pairs):
    with stopped_at(CommitLog, "write"):
        table.upsert(pairs(("a", 5), ("c", 6)))
    assert_same_rows(table.read(), [("a", 1), ("a", 1), ("b", 2), (None, 3)])
    table.upsert(pairs(), changed=pairs(("a", 0)))
    assert_same_rows(table.read(), [("b", 2), (None, 3)])


def test_upsert_rejects_rows_outside_changed_keys(table, pairs):
    with pytest.raises(ValueError, match="not among the changed"):
        table.upsert(pairs(("b", 9)), changed=pairs(("a", 0)))
    assert table.version() == 1


def test_bucket_count_changes_only_on_full_rewrite(spark, table, pairs):
    reopened = KeyedTable(spark, table.path, KEY_VALUE_SCHEMA, ("key",), buckets=1)
    reopened.upsert(pairs(("a", 5), ("b", 6)))
    assert_same_rows(reopened.read(), [("a", 5), ("b", 6), (None, 3)])
    assert len(reopened.read().inputFiles()) == 3
    reopened.merge(pairs(("a", 5), ("b", 6), (None, 4)), lambda df: df.distinct())
    assert_same_rows(reopened.read(), [("a", 5), ("b", 6), (None, 3), (None, 4)])
    assert len(reopened.read().inputFiles()) == 1


def test_bucket_count_scales_with_table_size_not_shuffle_partitions(
    spark, tmp_path, monkeypatch
):
    def make_df(start: int, end: int):
        return spark.range(start, end).selectExpr(
            "sha2(string(id), 256) AS key", "id AS value"
        )

    monkeypatch.setattr(keyed_table, "BUCKET_BYTES", 10_000)
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ("key",))
    table.replace(make_df(0, 100))
    assert len(table.read().inputFiles()) == keyed_table.MIN_BUCKETS
    table.upsert(make_df(100, 6000))
    files_before = set(table.read().inputFiles())
    assert len(files_before) > 30
    table.upsert(make_df(0, 3))
    assert len(files_before - set(table.read().inputFiles())) <= 3
    assert len(table.read(near=make_df(0, 1)).inputFiles()) == 1
    assert_same_rows(table.read(), make_df(0, 6000))


def test_commit_log_entries_cannot_be_overwritten(spark, tmp_path):
    commit_log = CommitLog(spark, str(tmp_path / "ledger"))
    assert commit_log.latest() == (0, {})
    for number in range(11):
        commit_log.append({"number": number})
    with pytest.raises(FileExistsError):
        commit_log.write(11, {})
    assert commit_log.latest() == (11, {"number": 10})


def test_existing_tables_are_readable_from_new_namespace(spark, warehouse, pairs):
    warehouse.replace("pairs", pairs(("a", 1)))
    warehouse.replace("pairs", pairs(("b", 2)))
    reopened = Warehouse(spark, f"{warehouse.namespace}_again", warehouse.folder)
    assert_same_rows(
        spark.table(reopened.finished("pairs", KEY_VALUE_SCHEMA)), [("b", 2)]
    )


def test_relative_path_resolves_against_working_directory(
    spark, warehouse, pairs, tmp_path
):
    warehouse_dir = tmp_path / "it's 100% mine"
    relative_warehouse = Warehouse(
        spark, warehouse.namespace, os.path.relpath(warehouse_dir)
    )
    relative_warehouse.replace("pairs", pairs(("a", 1)))
    assert list((warehouse_dir / "pairs").rglob("*.parquet"))
    assert_same_rows(
        spark.table(
            relative_warehouse.attach(
                "same", relative_warehouse.path("pairs"), KEY_VALUE_SCHEMA
            )
        ),
        [("a", 1)],
    )


@pytest.fixture
def doomed(spark):
    """Return a DataFrame whose evaluation fails only in the last partition."""
    df = spark.range(100, numPartitions=12).selectExpr(
        "string(id) AS key", "id AS value"
    )
    return df.filter(assert_true(col("value") < 99).isNull())


def test_partially_written_table_raises_not_ready(warehouse, doomed):
    with pytest.raises(SparkRuntimeException):
        warehouse.replace("pairs", doomed)
    with pytest.raises(NotReady):
        warehouse.finished("pairs", KEY_VALUE_SCHEMA)


def test_warehouse_rejects_path_traversal_in_table_name(warehouse, pairs):
    with pytest.raises(ValueError, match="plain name"):
        warehouse.replace("../pairs", pairs())


def test_temp_dirs_are_created_under_checkpoint_dir(spark):
    temp_dir = Path(new_temp_dir(spark).removeprefix("file:"))
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert temp_dir.is_dir() and temp_dir.parent == Path(
        checkpoint_dir.removeprefix("file:")
    )


def test_job_cleans_up_only_its_own_intermediates(spark):
    def exists_on_disk(df) -> bool:
        return Path(df.inputFiles()[0].removeprefix("file:")).exists()

    outer_df = materialize(spark.range(3))
    with intermediates():
        scoped_df = run_concurrently(spark, rows=lambda: materialize(spark.range(3)))[
            "rows"
        ]
        assert exists_on_disk(scoped_df)
    assert exists_on_disk(outer_df) and not exists_on_disk(scoped_df)


def test_checkpoint_dir_is_required_on_cluster():
    mock_spark = Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        new_temp_dir(mock_spark)


def test_default_settings_preserve_explicit_config_and_reset_on_exit(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.minPartitionNum"
    with default_settings(spark, {configured_key: "3", unset_key: "3"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == ("8", "3")
    assert spark.conf.get(unset_key, None) is None


def test_run_concurrently_propagates_action_failure(spark):
    def fail():
        raise SimulatedCrash

    with pytest.raises(SimulatedCrash):
        run_concurrently(spark, fine=spark.range(3).count, failing=fail)
