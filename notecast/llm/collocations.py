"""Find collocations: phrases whose words co-occur far more often than their frequencies predict.

All counts are exact, the texts are read once, and no vocabulary is broadcast:

1. Each block of texts is dictionary-encoded into a local word dictionary and a stream of codes.
2. Word counts are aggregated across blocks. Frequent words get their frequency rank as an ID.
3. Each block looks up the IDs of its words and counts its n-grams in pair tiles. This
   pre-aggregation means a phrase is shuffled once per block, however frequent it is.
4. The partial counts are hash-partitioned on the whole phrase into buckets of bounded size, which
   splits up skewed tiles. Each bucket is counted in tiles again, pruning rare pairs before the
   frequent ones are ranked and extended by the next word.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    desc,
    expr,
    floor,
    isnull,
    lit,
    log2,
    make_valid_utf8,
    posexplode,
    row_number,
    sort_array,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema

from notecast.llm.blocks import BLOCK_BYTES, build_block_batch, iter_numbered_blocks
from notecast.llm.kernels.arrays import (
    to_binary_array,
    flatten_bytes,
    mix64,
    sizes_to_offsets,
    run_start_mask,
)
from notecast.llm.kernels.tiles import count_tuples
from notecast.llm.kernels.word_codes import encode_words
from notecast.llm.steps import (
    hint_shuffle_hash,
    store,
    materialize_and_sum,
    stored_step,
)
from notecast.operators.ordering import number_rows
from notecast.schemas import BINARY, INT, LONG, STRING, struct
from notecast.session import default_settings, get_shuffle_partitions

UNKNOWN_LANGUAGE = "und"
# A block contains rows of both schemas, each with nulls in the other's columns.
WORD_SCHEMA = struct(code=INT, lang=STRING, word=STRING, count=LONG)
STREAM_SCHEMA = struct(part=INT, codes=BINARY)
CODES_PER_ROW = 1 << 12
RUNS_AT_ONCE = 1 << 21
NGRAMS_PER_BUCKET = 1 << 21
SCORE_BINS_PER_DOUBLING = 64


def _encode_blocks(docs: DataFrame, block_bytes: int) -> DataFrame:
    """Dictionary-encode each ``block`` of texts into ``WORD_SCHEMA`` and ``STREAM_SCHEMA`` rows."""
    schema = struct(WORD_SCHEMA, STREAM_SCHEMA, block=LONG)
    arrow_schema = to_arrow_schema(schema)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_id, rows in iter_numbered_blocks(batches, block_bytes):
            dictionary, stream = encode_words(rows["text"], rows["lang"])
            parts = to_binary_array(
                stream, np.r_[: len(stream) : CODES_PER_ROW, len(stream)]
            )
            yield build_block_batch(arrow_schema, block_id, **dictionary)
            yield build_block_batch(
                arrow_schema, block_id, part=np.arange(len(parts)), codes=parts
            )

    lang = coalesce(col("lang").cast("string"), lit(UNKNOWN_LANGUAGE))
    utf8_columns = make_valid_utf8("text").alias("text"), make_valid_utf8(lang).alias(
        "lang"
    )
    return docs.select(*utf8_columns).mapInArrow(encode_partition, schema)


def _bucket_ngrams(
    ngrams: np.ndarray, counts: np.ndarray, buckets: int
) -> pa.RecordBatch:
    """Hash-partition ``ngrams`` into one row of packed IDs and counts per non-empty ``bucket``."""
    hashes = np.zeros(len(ngrams), np.uint64)
    for column in ngrams.T:
        hashes = mix64(hashes + column.astype(np.uint64))
    bucket_ids = ((hashes >> 32) % buckets).astype(np.min_scalar_type(buckets))
    order = np.argsort(bucket_ids, kind="stable")
    bucket_starts = np.flatnonzero(run_start_mask(bucket_ids[order]))
    offsets = np.append(bucket_starts, len(order))
    length = ngrams.shape[1]
    return pa.record_batch(
        {
            "length": np.full(len(bucket_starts), length, np.int32),
            "bucket": bucket_ids[order[bucket_starts]].astype(np.int64),
            "ids": to_binary_array(ngrams[order].ravel(), offsets * length),
            "counts": to_binary_array(counts[order].astype(np.int32), offsets),
        }
    )


def _count_ngrams(
    blocks: DataFrame, words: DataFrame, buckets: int, max_words: int, min_count: int
) -> DataFrame:
    """Return the word ``ids`` and ``count`` of each n-gram seen at least ``min_count`` times."""

    def count_block(stream: pa.Table, block_vocab: pa.Table) -> pa.Table:
        codes = flatten_bytes(stream.sort_by("part")["codes"].combine_chunks())[0].view(
            np.int32
        )
        # Phrase boundaries and rare words have no ID; neither can appear in a frequent phrase.
        code_to_id = np.full(codes.max() + 1, -1, np.int32)
        code_to_id[block_vocab["code"].to_numpy()] = block_vocab["id"].to_numpy()
        batches = []
        for length in range(2, max_words + 1):
            for start in range(0, len(codes), RUNS_AT_ONCE):
                ids = code_to_id[
                    np.pad(
                        codes[start : start + RUNS_AT_ONCE + length - 1], (0, length)
                    )
                ]
                missing_cumsum = sizes_to_offsets(ids < 0)
                ngrams = sliding_window_view(ids, length)[
                    missing_cumsum[length:] == missing_cumsum[:-length]
                ]
                batches.append(
                    _bucket_ngrams(
                        *count_tuples(ngrams, np.ones(len(ngrams), np.int32)), buckets
                    )
                )
        return pa.Table.from_batches(batches)

    def count_bucket(bucket: pa.Table) -> pa.Table:
        length = bucket["length"][0].as_py()
        ids, counts = (
            flatten_bytes(bucket[c].combine_chunks())[0] for c in ("ids", "counts")
        )
        ngrams = ids.view(np.int32).reshape(-1, length)
        ngrams, totals = count_tuples(ngrams, counts.view(np.int32), min_count)
        id_lists = pa.ListArray.from_arrays(
            np.arange(0, ngrams.size + 1, length), ngrams.ravel()
        )
        return pa.table({"ids": id_lists, "count": totals})

    # Materialize so the word shuffle is cleaned up before the n-gram shuffle is written.
    id_lookup = store(
        blocks.selectExpr("block AS asked_by", "code", "lang", "word")
        .join(hint_shuffle_hash(words.select("lang", "word", "id")), ["lang", "word"])
        .select("asked_by", "code", "id")
    )
    return (
        blocks.where(col("part").isNotNull())
        .select("block", *STREAM_SCHEMA.names)
        .groupBy("block")
        .cogroup(id_lookup.groupBy("asked_by"))
        .applyInArrow(count_block, "length int, bucket long, ids binary, counts binary")
        .groupBy("length", "bucket")
        .applyInArrow(count_bucket, "ids array<int>, count long")
    )


def _decode_ngrams(ngrams: DataFrame, words: DataFrame) -> DataFrame:
    """Replace each n-gram's ``ids`` with its ``lang`` and ``words``."""
    exploded = ngrams.select("*", posexplode("ids").alias("place", "id"))
    ordered_words = sort_array(collect_list(F.struct("place", "word")))["word"]
    return (
        exploded.join(hint_shuffle_hash(words.select("id", "lang", "word")), "id")
        .groupBy("ids", "lang", "count")
        .agg(ordered_words.alias("words"))
        .select("lang", "words", "count")
    )


@stored_step
def count_phrases(
    docs: DataFrame,
    max_words: int = 3,
    min_count: int = 10,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``lang``, ``words`` and ``count`` for frequent n-grams of up to ``max_words`` words.

    ASCII letters are lowercased. Words are split on spaces and tabs, and n-grams never span a line
    break or any of ``.,;:!?``. Overlapping occurrences are counted. Each language with at least one
    word also gets a row with empty ``words``, whose ``count`` is its total word count.

    Null ``text`` is treated as empty and null ``lang`` as ``und``. Long texts are not truncated, and
    duplicate rows are each counted. Empty input returns no rows, extra columns are ignored, and
    ``block_bytes`` does not affect the result. At most 2 ** 31 words may reach ``min_count``.
    """
    if max_words < 2 or min_count < 1:
        raise ValueError("max_words must be at least 2, and min_count at least 1")
    with default_settings(
        docs.sparkSession, {"spark.sql.parquet.compression.codec": "zstd"}
    ):
        blocks, total_words = materialize_and_sum(
            _encode_blocks(docs, block_bytes), col("count")
        )
    word_rows = blocks.where(col("code").isNotNull())
    count_sum = F.sum("count").alias("count")
    frequent_words = store(
        word_rows.groupBy("lang", "word")
        .agg(count_sum)
        .where(col("count") >= min_count)
    )
    words = number_rows(frequent_words, desc("count"), xxhash64("lang", "word"))
    words = words.withColumn("id", col("position").cast("int"))
    num_buckets = max(
        total_words // NGRAMS_PER_BUCKET, 2 * get_shuffle_partitions(docs.sparkSession)
    )
    ngrams = store(_count_ngrams(blocks, words, num_buckets, max_words, min_count))
    lang_totals = word_rows.groupBy("lang").agg(array().alias("words"), count_sum)
    return (
        _decode_ngrams(ngrams, words)
        .union(frequent_words.select("lang", array("word"), "count"))
        .union(lang_totals)
    )


def _score_weakest_splits(phrases: DataFrame) -> DataFrame:
    """Score each multi-word phrase by its lowest-scoring split.

    Returns the phrase count ``a``, plus that split's ``score`` and part counts ``l`` and ``r``.
    """
    splits = phrases.where("size(words) > 1").selectExpr(
        "lang", "words", "count AS a", "explode(sequence(1, size(words) - 1)) AS cut"
    )
    part_exprs = {
        "l": "slice(words, 1, cut)",
        "r": "slice(words, cut + 1, size(words))",
    }
    for name, part_expr in part_exprs.items():
        counts = hint_shuffle_hash(phrases.toDF("lang", "part", name))
        splits = (
            splits.withColumn("part", expr(part_expr))
            .join(counts, ["lang", "part"])
            .drop("part")
        )
    joint, left, right = (f"CAST({name} AS DECIMAL(19))" for name in "alr")
    scored = splits.withColumn(
        "score", expr(f"{joint} * {joint} * 1000000 DIV ({left} * {right})")
    )
    weakest_split = F.min(F.struct("score", "cut", "l", "r")).alias("weakest")
    return (
        scored.groupBy("lang", "words", "a").agg(weakest_split).select("*", "weakest.*")
    )


def _max_superphrase_counts(phrases: DataFrame) -> DataFrame:
    """For each subphrase, return the maximum count of any longer phrase containing it as ``host``."""
    return (
        phrases.where("size(words) > 2")
        .selectExpr("*", "explode(sequence(2, size(words) - 1)) AS length")
        .selectExpr("*", "explode(sequence(1, size(words) - length + 1)) AS first")
        .groupBy("lang", expr("slice(words, first, length) AS words"))
        .agg(F.max("count").alias("host"))
    )


def _select_top_candidates(scored: DataFrame, top: int) -> DataFrame:
    """Keep phrases whose language has fewer than ``top`` phrases in higher score bins."""
    binned = scored.withColumn(
        "class", floor(SCORE_BINS_PER_DOUBLING * log2(col("score") + 1))
    )
    cumulative_count = F.sum("count").over(
        Window.partitionBy("lang").orderBy(desc("class"))
    )
    thresholds = (
        binned.groupBy("lang", "class")
        .count()
        .withColumn("better", cumulative_count - col("count"))
        .where(col("better") < top)
        .groupBy("lang")
        .agg(F.min("class").alias("bar"))
    )
    return binned.join(store(thresholds), "lang").where("class >= bar")


def rank_collocations(
    phrases: DataFrame, top: int = 2000, superphrase_percent: int = 50
) -> DataFrame:
    """Return the ``top`` multi-word phrases per language from the output of ``count_phrases``.

    ``a`` is the phrase count and ``n`` is the language's total word count. A two-way split whose
    parts occur ``l`` and ``r`` times scores ``1000000 * a * a / (l * r)``, rounded down using exact
    arithmetic. ``score`` is the minimum over all splits, with ties going to the earliest split. A
    phrase is dropped if a longer phrase accounts for at least ``superphrase_percent`` percent of
    its occurrences. ``rank`` starts at 1 and orders by descending score, then descending ``a``, then
    ``phrase`` in byte order.
    """
    is_standalone = 100 * col("host") < superphrase_percent * col("a")
    rank_window = Window.partitionBy("lang").orderBy(desc("score"), desc("a"), "phrase")
    scored = store(
        _score_weakest_splits(phrases)
        .join(
            hint_shuffle_hash(_max_superphrase_counts(phrases)),
            ["lang", "words"],
            "left",
        )
        .where(isnull("host") | is_standalone)
        .select("lang", "words", "a", "l", "r", "score")
    )
    ranked = (
        _select_top_candidates(scored, top)
        .withColumn("phrase", array_join("words", " "))
        .withColumn("rank", row_number().over(rank_window))
        .where(col("rank") <= top)
        .join(phrases.where("size(words) = 0").selectExpr("lang", "count AS n"), "lang")
        .select("lang", col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")
    )
    # Push down the limit so each task shuffles at most ``top`` rows per language, even with ties.
    group_limit_conf = {"spark.sql.optimizer.windowGroupLimitThreshold": str(top)}
    with default_settings(phrases.sparkSession, group_limit_conf):
        return store(ranked)


def mine_collocations(
    docs: DataFrame,
    max_words: int = 3,
    min_count: int = 10,
    top: int = 2000,
    superphrase_percent: int = 50,
) -> DataFrame:
    """Run ``count_phrases``, then ``rank_collocations``. See both for tie-breaking and edge cases."""
    return rank_collocations(
        count_phrases(docs, max_words, min_count), top, superphrase_percent
    )
