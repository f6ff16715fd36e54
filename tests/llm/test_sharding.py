import zlib
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, expr, lit

from notecast.llm import queries, queries_sql
from notecast.llm.prefix_sums import with_prefix_sums
from notecast.llm.sharding import assign_shards, write_shards
from tests.llm import support
from tests.llm.support import documents
from tests.support import by_hand
from tests.support.compare import assert_matches_sql, assert_same_rows


@pytest.fixture(autouse=True)
def many_ranges(configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


def assert_balanced(rows: list, num_shards: int) -> None:
    sorted_rows = sorted(rows, key=lambda row: (row.shard, row.slot))
    ids = [-1 if row.doc_id is None else row.doc_id for row in sorted_rows]
    assert ids == sorted(ids)
    sizes_by_shard = defaultdict(list)
    for row in sorted_rows:
        assert row["size"] == len((row.text or "").encode()) + 1
        assert row.slot == len(sizes_by_shard[row.shard])
        sizes_by_shard[row.shard].append(row["size"])
    sizes = [row["size"] for row in rows]
    assert set(sizes_by_shard) <= set(range(num_shards))
    assert all(
        abs(sum(sizes_by_shard[n]) - sum(sizes) / num_shards) <= max(sizes)
        for n in range(num_shards)
    )


def test_skewed_duplicate_rows_span_multiple_shards(spark):
    rows = [(n, "é" * (n % 17)) for n in range(600)] + [(300, "the same")] * 300
    assert_balanced(assign_shards(documents(spark, rows), 7).collect(), 7)


def test_handles_edge_case_rows(spark):
    docs = support.with_conflicting_columns(
        documents(spark, [*support.EDGE_CASE_TEXTS, (None, "no id")])
    )
    result = assign_shards(docs.withColumn("shard", lit("mine")), 20).collect()
    support.assert_conflicting_columns_preserved(result)
    assert_balanced(result, 20)


def test_handles_empty_input(spark):
    assert assign_shards(documents(spark, []), 3).collect() == []


def test_written_shards_contain_all_rows(spark, tmp_path):
    write_shards(documents(spark, ["text"] * 90), 3, str(tmp_path / "shards"))
    shards_df = spark.read.parquet(str(tmp_path / "shards")).select(
        "doc_id", "shard", "slot"
    )
    assert_same_rows(shards_df, [(n, *divmod(n, 30)) for n in range(90)])


def test_prefix_sums_reset_per_group(spark):
    df = spark.range(100).withColumn("odd", col("id") % 2)
    result = with_prefix_sums(df, expr("id DIV 7"), ["id"], ["id"], within=["odd"])
    expected = [
        (n, n % 2, sum(range(n % 2, n, 2)), sum(range(n % 2, 100, 2)))
        for n in range(100)
    ]
    assert_same_rows(result, expected)


def test_query_matches_sql(spark, sample_folder, native):
    result = native(queries.balanced_shards(spark, sample_folder))
    assignments_df = result.select("doc_id", "size", "shard", "slot")
    assert_matches_sql(assignments_df, queries_sql.BALANCED_SHARDS, sample_folder)
    docs = by_hand.table(sample_folder, "documents")
    checksums = [(doc["doc_id"], zlib.crc32(doc["text"].encode())) for doc in docs]
    assert_same_rows(result.select("doc_id", "text_crc32"), checksums)


def test_query_matches_reference_running_sum(spark, sample_folder):
    docs = sorted(
        by_hand.table(sample_folder, "documents"), key=lambda doc: doc["doc_id"]
    )
    sizes = [len(doc["text"].encode()) + 1 for doc in docs]
    expected = []
    next_slot = defaultdict(int)
    offset = 0
    for doc, size in zip(docs, sizes):
        shard = int((offset + size / 2) / (sum(sizes) / 8))
        expected.append((doc["doc_id"], shard, next_slot[shard]))
        next_slot[shard] += 1
        offset += size
    result = queries.balanced_shards(spark, sample_folder)
    assert_same_rows(result.select("doc_id", "shard", "slot"), expected)
