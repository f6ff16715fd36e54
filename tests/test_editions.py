"""Tests that tables and exports are replaced atomically and retain their previous versions."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from threading import Event

import pytest
from pyspark.errors import AnalysisException, SparkRuntimeException

from notecast import schemas
from notecast.errors import DataFault, NotReady
from notecast.operators.changes import make_row_loss_audit, count_row_changes
from notecast.queries import notes
from notecast.sources.editions import VersionedDataset
from notecast.sources.files import materialize
from notecast.sources.tables import read_parquet
from notecast.sources.warehouse import LISTED_VERSIONS, BucketSpec, Warehouse
from tests.support import by_hand
from tests.support.compare import assert_same_rows
from tests.support.stops import stopped_at

RUNS = schemas.struct(run=schemas.INT)


@pytest.fixture
def rows_of_run(spark):
    """Return a factory for DataFrames of 12 rows in four partitions, tagged with a run ID."""
    return lambda run_id: spark.range(12, numPartitions=4).selectExpr(
        f"{run_id} AS run", "id"
    )


def collect_run_ids(df) -> list[int]:
    return [row.run for row in df.select("run").collect()]


def assert_reads_atomic_and_monotonic(read, write) -> None:
    def write_versions() -> None:
        for run_id in range(1, 7):
            write(run_id)
            polled.clear()
            polled.wait(10)

    write(0)
    polls, polled = [], Event()
    with ThreadPoolExecutor(1) as pool:
        write_future = pool.submit(write_versions)
        while not write_future.done():
            polls.append(collect_run_ids(read()))
            polled.set()
    write_future.result()
    polls.append(collect_run_ids(read()))
    assert all(poll == poll[:1] * 12 and poll for poll in polls)
    assert (
        polls == sorted(polls) and polls[-1][0] == 6 and len(set(map(tuple, polls))) > 2
    )


@pytest.mark.parametrize("same_session", [True, False])
def test_replace_is_atomic_for_concurrent_readers(
    spark, warehouse, rows_of_run, same_session
):
    def write(run_id: int) -> None:
        renamed_df = rows_of_run(run_id).withColumnRenamed("id", f"id_{run_id // 2}")
        warehouse.replace(
            "runs", renamed_df, BucketSpec("run", 2) if run_id == 3 else None
        )

    reader_session = spark if same_session else spark.newSession()
    assert_reads_atomic_and_monotonic(
        lambda: reader_session.table(warehouse.name("runs")), write
    )


def test_query_stays_pinned_to_its_initial_version(spark, warehouse, rows_of_run):
    warehouse.replace("runs", rows_of_run(1))
    pinned_df = spark.table(warehouse.name("runs"))
    warehouse.replace("runs", pinned_df.selectExpr("run + 1 AS run"))
    assert collect_run_ids(pinned_df) == [1] * 12
    assert (
        collect_run_ids(read_parquet(spark, warehouse.path("runs"), RUNS)) == [2] * 12
    )


def test_view_reads_latest_table_version(spark, warehouse, rows_of_run):
    warehouse.replace("runs", rows_of_run(1))
    warehouse.ensure_view(
        "newest", f"SELECT max(run) AS run FROM {warehouse.name('runs')}"
    )
    warehouse.replace("runs", rows_of_run(2))
    assert collect_run_ids(spark.table(warehouse.name("newest"))) == [2]


def test_previous_versions_can_be_read_and_restored(spark, warehouse, rows_of_run):
    for run_id in range(1, 7):
        warehouse.replace("runs", rows_of_run(run_id))
    assert (
        len(spark.catalog.listTables(warehouse.namespace, "runs_*")) == LISTED_VERSIONS
    )
    assert collect_run_ids(warehouse.read("runs", 2)) == [2] * 12
    warehouse.restore("runs", 1)
    assert collect_run_ids(spark.table(warehouse.name("runs"))) == [1] * 12
    history = warehouse.editions("runs").history()
    assert [version.number for version in history] == [7, 6, 5, 4, 3, 2, 1]
    assert history[0].path == history[-1].path
    with pytest.raises(NotReady):
        warehouse.restore("runs", 9)


@pytest.mark.parametrize(
    ("owner", "step", "run"),
    [(VersionedDataset, "publish", 1), (Warehouse, "_switch", 2)],
)
def test_crash_during_replace_leaves_table_consistent(
    spark, warehouse, rows_of_run, owner, step, run
):
    warehouse.replace("runs", rows_of_run(1))
    with stopped_at(owner, step):
        warehouse.replace("runs", rows_of_run(2))
    assert collect_run_ids(spark.table(warehouse.name("runs"))) == [1] * 12
    assert collect_run_ids(spark.table(warehouse.finished("runs", RUNS))) == [run] * 12


def test_version_failing_audit_is_not_published(spark, warehouse):
    audited = Warehouse(
        spark, warehouse.namespace, warehouse.folder, {"ids": make_row_loss_audit(0.2)}
    )
    audited.replace("ids", spark.range(10))
    with pytest.raises(DataFault, match="over 20%"):
        audited.replace("ids", spark.range(3, 50))
    assert spark.table(audited.finished("ids", schemas.struct())).count() == 10
    assert audited.replace("ids", spark.range(2, 50)).count() == 48


def test_only_superseded_and_failed_versions_are_deletable(warehouse, rows_of_run):
    dataset = warehouse.editions("runs")
    assert dataset.expendable() == []
    for run_id in (1, 2):
        warehouse.replace("runs", rows_of_run(run_id))
    with pytest.raises(SparkRuntimeException):
        warehouse.replace("runs", rows_of_run(0).filter("assert_true(id < 11) IS NULL"))
    warehouse.replace("runs", rows_of_run(3))
    warehouse.restore("runs", 1)
    for folder in (dataset.draft(), "by hand"):
        Path(dataset.path(folder).removeprefix("file:")).mkdir()

    superseded_path, failed_path = dataset.expendable(keep=2)
    assert superseded_path == dataset.get(2).path
    assert failed_path not in {version.path for version in dataset.history()}


def test_replace_preserves_files_of_externally_created_tables(
    spark, warehouse, rows_of_run, tmp_path
):
    attached = materialize(rows_of_run(1), str(tmp_path / "attached"))
    warehouse.attach("runs", str(tmp_path / "attached"), RUNS)
    assert (
        collect_run_ids(warehouse.replace("runs", rows_of_run(2)).union(attached))
        == [2] * 12 + [1] * 12
    )
    rows_of_run(3).write.saveAsTable(warehouse.name("managed"))
    with pytest.raises(AnalysisException):
        warehouse.replace("managed", rows_of_run(4))
    assert collect_run_ids(spark.table(warehouse.name("managed"))) == [3] * 12


def test_table_missing_required_columns_is_rejected(warehouse, rows_of_run):
    warehouse.replace("notes", rows_of_run(1))
    with pytest.raises(DataFault, match="lacks the columns"):
        warehouse.finished("notes", schemas.NOTES)


def test_row_changes_count_duplicates_and_are_null_safe(spark):
    before = [("a", None, "x")] * 3 + [("a", "", "x"), (None, None, None)]
    after = [("a", None, "x"), ("a", "x", None), (None, None, None), ("b", "", "")]
    dfs = [
        spark.createDataFrame(r, "k string, u string, v string")
        for r in (before, after)
    ]
    expected = [("a", 4, 2, 1, 3), ("b", 0, 1, 1, 0), (None, 1, 1, 0, 0)]
    assert_same_rows(count_row_changes(*dfs, "k"), expected)
    assert_same_rows(count_row_changes(*dfs), [(5, 4, 2, 3)])


def test_edition_changes(spark, folder):
    old = Counter(
        tuple(note.values()) for note in by_hand.table(folder, "release_notes")
    )
    new = Counter(by_hand.extract_all_notes(by_hand.table(folder, "release_pages")))
    counts = [
        Counter(note[-1] for note in c.elements())
        for c in (old, new, new - old, old - new)
    ]
    expected = [
        (product, *(c[product] for c in counts)) for product in counts[0] | counts[1]
    ]
    assert_same_rows(notes.edition_changes(spark, folder), expected)
