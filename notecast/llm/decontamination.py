"""Detect benchmark items in documents by exact match or bounded edit distance.

Pattern pieces of about ten characters match almost anywhere in natural text, so their hits are
never shuffled. Instead, the benchmark is broadcast in compressed blocks. Each task normalizes a
batch of texts once, then decompresses and indexes one block at a time to search that batch.
"""

import json
import zlib
from collections.abc import Iterator
from functools import lru_cache, reduce
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    length,
    make_valid_utf8,
    octet_length,
    pmod,
    sort_array,
    struct,
    trim,
    xxhash64,
    zeroifnull,
)

from notecast.llm.kernels.edit_search import (
    PieceIndex,
    add_word_boundaries,
    normalize,
    word_windows,
)
from notecast.llm.prefix_sums import with_prefix_sums
from notecast.llm.steps import digest, pack_columns, store, stored_step, unpack_columns
from notecast.session import get_shuffle_partitions

# A block's index uses about 100 bytes per character.
BLOCK_CHARS = 1 << 20
# Limits the broadcast size: this many compressed blocks of English take about 60 MB.
BLOCKS_PER_PASS = 128
# Large enough to amortize the cost of indexing each block once per batch.
TEXT_CHARS_PER_BATCH = 32 << 20
# Windows of very short words would match by chance, so they are extended to at least this size.
WINDOW_BYTES = 40
HITS_PER_BATCH = 10_000
HITS_SCHEMA = pa.schema(
    {"key": pa.binary(), "pattern_id": pa.int64(), "distance": pa.int32()}
)
HITS_DDL = "key binary, pattern_id long, distance int"


def _build_patterns(
    benchmark: DataFrame, window_words: int | None, window_bytes: int
) -> DataFrame:
    """Return distinct pairs of ``item_id`` and normalized ``pattern``, with a ``pattern_key``."""

    def build_item_patterns(item: str) -> list[str]:
        windows = word_windows(item, window_words, window_bytes) if window_words else ()
        return [add_word_boundaries(pattern) for pattern in (item, *windows) if pattern]

    @arrow_udf("array<string>")
    def extract_patterns(texts: pa.Array) -> pa.Array:
        pattern_lists = [
            build_item_patterns(normalize(text or "")) for text in texts.to_pylist()
        ]
        return pa.array(pattern_lists, pa.list_(pa.string()))

    pattern_col = explode(extract_patterns(make_valid_utf8("text"))).alias("pattern")
    item_patterns = benchmark.select("item_id", pattern_col).distinct()
    return item_patterns.withColumn("pattern_key", digest("pattern"))


def _pack_pattern_blocks(patterns: DataFrame, block_chars: int) -> DataFrame:
    """Group patterns by block ``number`` and compress each block's patterns and IDs as ``packed``."""

    def compress(block: pa.Table) -> pa.Table:
        columns = [block[name].to_pylist() for name in ("pattern_id", "pattern")]
        packed = zlib.compress(json.dumps(columns, ensure_ascii=False).encode())
        return pa.table({"number": block["number"][:1], "packed": [packed]})

    return (
        patterns.selectExpr(
            f"pattern_id DIV {block_chars} AS number", "pattern_id", "pattern"
        )
        .groupBy("number")
        .applyInArrow(compress, "number long, packed binary")
    )


def _iter_normalized_batches(
    batches: Iterator[pa.RecordBatch], min_chars: int
) -> Iterator[dict[bytes, str]]:
    """Yield distinct normalized texts by key, in batches of ``min_chars`` plus at most one text."""
    texts, num_chars = {}, 0
    for batch in batches:
        for key, text in zip(batch["key"].to_pylist(), batch["text"]):
            if key not in texts:
                texts[key] = f" {normalize(text.as_py())} "
                num_chars += len(key) + len(texts[key])
            if num_chars >= min_chars:
                yield texts
                texts, num_chars = {}, 0
    if texts:
        yield texts


def _search_blocks(texts: DataFrame, blocks: DataFrame, error_rate: float) -> DataFrame:
    """Return ``HITS_SCHEMA`` rows for all ``blocks`` in one shuffle-free pass over the texts."""
    broadcast_blocks = texts.sparkSession.sparkContext.broadcast(
        [row.packed for row in blocks.collect()]
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        @lru_cache(maxsize=1)
        def build_index(block_idx: int) -> tuple[list[int], PieceIndex]:
            pattern_ids, patterns = json.loads(
                zlib.decompress(broadcast_blocks.value[block_idx])
            )
            return pattern_ids, PieceIndex(patterns, error_rate)

        # With a single block the index stays cached, so there is no need to buffer large batches.
        num_blocks = len(broadcast_blocks.value)
        for text_batch in _iter_normalized_batches(
            batches, TEXT_CHARS_PER_BATCH if num_blocks > 1 else BLOCK_CHARS
        ):
            for pattern_ids, index in map(build_index, range(num_blocks)):
                hits = (
                    {
                        "key": key,
                        "pattern_id": pattern_ids[pattern_idx],
                        "distance": distance,
                    }
                    for key, text in text_batch.items()
                    for pattern_idx, distance in index.search(text)
                )
                while hit_batch := list(islice(hits, HITS_PER_BATCH)):
                    yield pa.RecordBatch.from_pylist(hit_batch, HITS_SCHEMA)

    hits = store(texts.mapInArrow(search_partition, HITS_DDL))
    broadcast_blocks.unpersist()
    return hits


@stored_step
def _find_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    error_rate: float,
    block_chars: int,
    window_words: int | None,
    window_bytes: int,
    blocks_per_pass: int,
) -> DataFrame:
    """Return the ``key`` and ``matches`` of each distinct text with at least one match."""
    spark = docs.sparkSession
    item_patterns = store(_build_patterns(benchmark, window_words, window_bytes))
    patterns = (
        item_patterns.drop("item_id").distinct().withColumn("chars", length("pattern"))
    )
    partition_key = pmod(xxhash64("pattern_key"), get_shuffle_partitions(spark))
    with_offsets = with_prefix_sums(patterns, partition_key, ["pattern_key"], ["chars"])
    patterns = store(
        with_offsets.selectExpr("pattern_key", "pattern", "chars_before AS pattern_id")
    )
    blocks = store(_pack_pattern_blocks(patterns, block_chars))
    pass_col = expr(f"number DIV {blocks_per_pass}")
    texts = docs.filter(col("text").isNotNull()).select(
        digest("text").alias("key"), make_valid_utf8("text").alias("text")
    )
    hits = [
        _search_blocks(texts, blocks.filter(pass_col == pass_id), error_rate)
        for pass_id in blocks.agg(collect_set(pass_col)).first()[0]
    ]
    pattern_bytes = octet_length(trim("pattern"))
    return (
        reduce(DataFrame.union, hits or [spark.createDataFrame([], HITS_DDL)])
        .join(patterns.drop("pattern"), "pattern_id")
        .join(item_patterns, "pattern_key")
        .groupBy("key", "item_id")
        .agg(F.min("distance").alias("distance"), F.max(pattern_bytes).alias("size"))
        .groupBy("key")
        .agg(
            sort_array(collect_list(struct("item_id", "distance"))).alias("matches"),
            F.max("size").alias("matched_bytes"),
        )
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    error_rate: float = 0.1,
    block_chars: int = BLOCK_CHARS,
    window_words: int | None = None,
    window_bytes: int = WINDOW_BYTES,
    blocks_per_pass: int = BLOCKS_PER_PASS,
) -> DataFrame:
    """Add ``contaminated`` and ``matches`` (``item_id`` and ``distance`` of each item in ``text``).

    Texts and items are case-folded, with ASCII punctuation and whitespace collapsed to single
    spaces. An item of ``n`` characters matches if its Levenshtein distance to a substring of the
    text is at most ``error_rate * n``. The benchmark is indexed in blocks of ``block_chars``
    characters plus at most one item. Up to ``blocks_per_pass`` blocks are broadcast together and
    searched in one pass over the texts. Neither setting affects the result.

    Setting ``window_words`` also matches sliding windows of that many words from each item, at the
    same ``error_rate``. Windows shorter than ``window_bytes`` bytes are extended with more words.
    ``distance`` is then the minimum over the item and its windows.

    Every item with at least one word is searched. Items under 20 bytes must match together with
    their surrounding spaces; the start and end of a text count as spaces. ``matched_bytes`` is the
    UTF-8 size of the longest matched item or window, so callers can ignore trivial matches such as
    "Yes".

    Null or empty texts never match, and long texts are not truncated. An ID shared by several items
    is listed once with its minimum distance; null IDs are treated as a single ID. Duplicate rows
    get the same result. An empty benchmark produces no matches, and empty ``docs`` produces no
    rows. Other columns are preserved unless an output column overwrites them.
    """
    if not 0 <= error_rate <= 0.5:
        raise ValueError("error_rate must be between 0 and 0.5")
    if window_words is not None and window_words < 1:
        raise ValueError("window_words must be at least 1")
    if block_chars < 1 or blocks_per_pass < 1:
        raise ValueError("block_chars and blocks_per_pass must be at least 1")
    matches = _find_matches(
        docs,
        benchmark,
        error_rate,
        block_chars,
        window_words,
        window_bytes,
        blocks_per_pass,
    )
    return unpack_columns(
        pack_columns(docs, digest("text").alias("key")).join(matches, "key", "left"),
        contaminated=col("matches").isNotNull(),
        matches=coalesce("matches", array()),
        matched_bytes=zeroifnull("matched_bytes"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, min_bytes: int = 1, **options
) -> DataFrame:
    """Drop rows with a ``find_contamination`` match of at least ``min_bytes``, keeping the schema."""
    flagged = find_contamination(pack_columns(docs, "text"), benchmark, **options)
    return unpack_columns(
        flagged.filter(~col("contaminated") | (col("matched_bytes") < min_bytes))
    )
