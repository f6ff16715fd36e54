"""Remove long duplicate substrings, found by merging Burrows-Wheeler transforms (BWTs).

The BWT of a corpus does not fit in one task, so texts are first split into overlapping pieces such
that identical windows share a partition key, the *route*. Routes are packed into size-bounded
buckets, and each bucket is hash-partitioned into shards. One stage computes the BWT of each shard.
The next merges the BWTs of each bucket and finds duplicates from their common prefixes.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    inline,
    isnotnull,
    length,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from notecast.functions.vectors import let
from notecast.llm.kernels import bwt
from notecast.llm.kernels.anchors import cut_pieces
from notecast.llm.kernels.arrays import slices_by_bytes, flatten_bytes
from notecast.llm.prefix_sums import with_prefix_sums
from notecast.llm.steps import (
    hint_shuffle_hash,
    digest,
    pack_columns,
    store,
    materialize_and_sum,
    stored_step,
    unpack_columns,
)
from notecast.session import get_shuffle_partitions

# Adjacent pieces with the same route are merged up to roughly this size.
PIECE_BYTES = 4096
# A BWT merge needs about 100 bytes of memory per byte in the bucket.
BUCKET_BYTES = 512 << 10
SHARDS_PER_BUCKET = 4
# Small enough for the hashes to fit in the CPU cache.
SCAN_BYTES = 64 << 10
DIGEST_BYTES = 20


def _chunk_texts(docs: DataFrame, window: int) -> DataFrame:
    """Split texts into overlapping, size-bounded chunks so each window is in exactly one chunk.

    A chunk's ``key`` is the digest of its source text followed by its offset in decimal digits.
    """
    chunks_sql = let(
        data="binary(text)",
        then=f"""transform(sequence(0, length(data) - {window}, {SCAN_BYTES}), at -> struct(
            text_key || binary(string(at)) AS key,
            substring(data, at + 1, {SCAN_BYTES + window - 1}) AS data,
            1L AS copies))""",
    )
    texts = docs.filter(octet_length("text") >= window)
    return texts.select("text", digest("text").alias("text_key")).selectExpr(
        f"inline({chunks_sql})"
    )


def _find_piece_boundaries(
    strings: DataFrame, window: int, anchor_bytes: int
) -> DataFrame:
    """Return the ``key``, ``start``, ``size`` and ``anchor`` of each piece.

    ``alone`` flags pieces that may contain a duplicate even if no other piece shares their anchor.
    """
    column_names = ["key", "start", "size", "anchor", "alone"]

    def split_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        pieces = cut_pieces(*flatten_bytes(batch["data"]), window, anchor_bytes)
        may_self_match = pieces.recurs | (batch["copies"].to_numpy()[pieces.string] > 1)
        span_arrays = [pieces.start.astype(np.int32), pieces.size.astype(np.int32)]
        keys = batch["key"].take(pieces.string)
        return pa.record_batch(
            [keys, *span_arrays, pieces.anchor, may_self_match], column_names
        )

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slices = slices_by_bytes(batch["data"], SCAN_BYTES)
            yield pa.concat_batches([split_batch(batch[s]) for s in slices])

    return strings.mapInArrow(
        scan, "key binary, start int, size int, anchor long, alone boolean"
    )


def _assign_anchor_routes(boundaries: DataFrame, bucket_bytes: int) -> DataFrame:
    """Assign a ``route`` to each repeated ``anchor``. Only their pieces can contain duplicates.

    An anchor's ``leader`` is the minimum key hash of the strings containing it. Anchors with the
    same leader share a route, so a duplicate passage is shuffled as one piece instead of many
    overlapping ones. If a leader exceeds twice ``bucket_bytes`` (``crowded``), each of its anchors
    gets its own route and their pieces are not merged.
    """
    repeated = store(
        boundaries.groupBy("anchor")
        .agg(
            F.min(xxhash64("key")).alias("leader"),
            F.sum("size").alias("load"),
            ((count("*") > 1) | bool_or("alone")).alias("shared"),
        )
        .filter("shared")
    )
    leaders = repeated.groupBy("leader").agg(
        (F.sum("load") > 2 * bucket_bytes).alias("crowded")
    )
    route = when(col("crowded"), col("anchor")).otherwise(col("leader")).alias("route")
    flagged = repeated.join(store(leaders.filter("crowded")), "leader", "left")
    return flagged.select("anchor", route, isnotnull("crowded").alias("crowded"))


@stored_step
def _find_candidate_pieces(
    strings: DataFrame, window: int, anchor_bytes: int, bucket_bytes: int
) -> DataFrame:
    """Return the pieces that may contain a duplicate, with their ``route`` and ``data``."""
    boundaries = store(_find_piece_boundaries(strings, window, anchor_bytes))

    def can_merge(left: str, right: str) -> str:
        return f"""({left}.route = {right}.route AND NOT {right}.crowded
            AND {right}.start <= {left}.start + {left}.size
            AND {left}.start DIV {PIECE_BYTES} = {right}.start DIV {PIECE_BYTES})"""

    merge_sql = let(
        opening=f"filter(cuts, (c, i) -> {can_merge('get(cuts, i - 1)', 'c')} IS NOT TRUE)",
        closing=f"filter(cuts, (c, i) -> {can_merge('c', 'get(cuts, i + 1)')} IS NOT TRUE)",
        then="""zip_with(opening, closing, (a, b) ->
            struct(a.start AS start, b.start + b.size - a.start AS size, a.route AS route))""",
    )
    candidate_spans = (
        boundaries.join(_assign_anchor_routes(boundaries, bucket_bytes), "anchor")
        .groupBy("key")
        .agg(
            expr("sort_array(collect_set(struct(start, size, route, crowded))) AS cuts")
        )
        .select("key", expr(merge_sql).alias("cuts"))
    )
    distinct_strings = strings.groupBy("key").agg(
        any_value("data").alias("data"), F.sum("copies").alias("copies")
    )
    return (
        distinct_strings.join(candidate_spans, "key")
        .select("key", "copies", "data", inline("cuts"))
        .selectExpr(
            "key",
            "copies",
            "start",
            "route",
            "substring(data, start + 1, size) AS data",
        )
        .withColumn("piece", digest("data"))
    )


def _transform_shard(pieces: pa.Table) -> pa.Table:
    shard = bwt.compute_bwt(*flatten_bytes(pieces["data"].combine_chunks()))
    row = {
        "bucket": pieces["bucket"][0].as_py(),
        "symbols": shard.symbols.tobytes(),
        "whole_rows": shard.whole_rows,
        "keys": pieces["key"].to_pylist(),
        "copies": pieces["copies"].to_numpy(),
    }
    return pa.Table.from_pylist([row])


def _merge_buckets(pieces: DataFrame, window: int) -> DataFrame:
    """Return the ``key``, ``start`` and ``end`` of duplicate byte ranges within each ``bucket``."""

    def merge_shards(shards: pa.Table) -> pa.Table:
        transforms = [
            bwt.BwtShard(
                np.frombuffer(symbols.as_buffer(), np.uint8), rows.values.to_numpy()
            )
            for symbols, rows in zip(shards["symbols"], shards["whole_rows"])
        ]
        copies = pc.list_flatten(shards["copies"]).to_numpy()
        piece, start, end = bwt.find_repeated_ranges(
            bwt.merge(transforms, window), copies, window
        )
        keys = pc.list_flatten(shards["keys"]).take(piece)
        return pa.table({"key": keys, "start": start, "end": end})

    # Both stages are CPU-heavy on small inputs, so their partitions must not be coalesced.
    num_partitions = get_shuffle_partitions(pieces.sparkSession)
    shard_schema = """bucket long, symbols binary, whole_rows array<long>,
        keys array<binary>, copies array<long>"""
    return (
        pieces.withColumn("shard", pmod(xxhash64("key"), SHARDS_PER_BUCKET))
        .repartition(num_partitions, "bucket", "shard")
        .groupBy("bucket", "shard")
        .applyInArrow(_transform_shard, shard_schema)
        .repartition(num_partitions, "bucket")
        .groupBy("bucket")
        .applyInArrow(merge_shards, "key binary, start long, end long")
    )


def _assign_buckets(pieces: DataFrame, bucket_bytes: int) -> DataFrame:
    """Assign each ``route`` a ``bucket``, or null if its pieces exceed twice ``bucket_bytes``."""
    route_sizes = pieces.groupBy("route").agg(F.sum("size").alias("load"))
    within_limit = col("load") <= 2 * bucket_bytes
    route_sizes = route_sizes.withColumn(
        "bytes", when(within_limit, col("load")).otherwise(0)
    )
    block = pmod(xxhash64("route"), 8 * get_shuffle_partitions(pieces.sparkSession))
    return with_prefix_sums(route_sizes, block, ["route"], ["bytes"]).select(
        "route",
        when(within_limit, expr(f"bytes_before DIV {bucket_bytes}")).alias("bucket"),
    )


@stored_step
def _find_duplicate_ranges(
    strings: DataFrame, window: int, anchor_bytes: int, bucket_bytes: int
) -> DataFrame:
    """Return the byte range (``key``, ``start``, ``end``) of each run of duplicate windows.

    Rows with the same ``key`` have the same ``data``, and each represents ``copies`` occurrences.
    Identical pieces are deduplicated and counted before the BWT. Pieces of routes too large for a
    bucket are split recursively with longer anchors, up to the full window length.
    """
    candidates = _find_candidate_pieces(strings, window, anchor_bytes, bucket_bytes)
    pieces = store(
        candidates.groupBy("route", col("piece").alias("key"), "data")
        .agg(F.sum("copies").alias("copies"))
        .withColumn("size", length("data"))
    )
    is_hot = col("bucket").isNull()
    buckets, num_hot_routes = materialize_and_sum(
        _assign_buckets(pieces, bucket_bytes), is_hot
    )
    bucketed = pieces.join(buckets, "route").select("bucket", "key", "data", "copies")
    ranges = _merge_buckets(bucketed.filter(~is_hot), window)
    if num_hot_routes:
        next_anchor_bytes = window - (window - anchor_bytes) // 8
        hot_pieces = store(
            bucketed.filter(is_hot).drop("bucket").hint("rebalance", "key")
        )
        ranges = ranges.unionByName(
            _find_duplicate_ranges(hot_pieces, window, next_anchor_bytes, bucket_bytes)
        )
    ranges = ranges.selectExpr("key AS piece", "start AS first", "end AS past")
    return candidates.join(ranges, "piece").selectExpr(
        "key", "start + first AS start", "start + past AS end"
    )


def dedup_substrings(
    docs: DataFrame, min_bytes: int = 400, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Remove all duplicate substrings of at least ``min_bytes`` UTF-8 bytes from ``text``.

    A substring is a duplicate if it also occurs at another position in any row. Every occurrence is
    removed, and matches never span texts. Adds ``n_bytes`` (the original length), the maximal
    removed ``spans`` (``start`` and exclusive ``end`` in bytes) and the remaining ``kept_bytes``.
    ``text`` is set to the remaining bytes, with U+FFFD wherever a character was split.

    Null texts stay null and have 0 bytes; texts shorter than ``min_bytes`` are unchanged. Long
    texts are searched in full, in overlapping chunks. Duplicate rows match each other, and ids are
    ignored. Empty input returns no rows. Other columns are preserved unless an output column
    replaces them. ``bucket_bytes`` does not affect the result.
    """
    if not 1 <= min_bytes <= bucket_bytes:
        raise ValueError("min_bytes must be between 1 and bucket_bytes")
    chunks = _chunk_texts(docs, min_bytes)
    chunk_offset = f"bigint(string(substring(key, {DIGEST_BYTES + 1})))"
    ranges = _find_duplicate_ranges(
        chunks, min_bytes, (min_bytes + 1) // 2, bucket_bytes
    ).selectExpr(
        f"substring(key, 1, {DIGEST_BYTES}) AS key",
        f"start + {chunk_offset} AS start",
        f"end + {chunk_offset} AS end",
    )
    # Ranges never nest, so once sorted they can be merged by comparing adjacent ranges only.
    spans_sql = let(
        opening="filter(found, (r, i) -> i = 0 OR get(found, i - 1).end < r.start)",
        closing="filter(found, (r, i) -> i = size(found) - 1 OR r.end < get(found, i + 1).start)",
        then="zip_with(opening, closing, (a, b) -> struct(a.start AS start, b.end AS end))",
    )
    duplicate_spans = (
        ranges.groupBy("key")
        .agg(sort_array(collect_list(struct("start", "end"))).alias("found"))
        .select("key", expr(spans_sql).alias("spans"))
    )
    remaining_text_sql = let(
        whole="data",
        then="""array_join(zip_with(
            array(0L) || spans.end, spans.start || array(bigint(length(whole))),
            (a, b) -> string(substring(whole, int(a) + 1, int(b - a)))), '')""",
    )
    deduplicated = (
        pack_columns(docs, digest(coalesce("text", lit(""))).alias("key"))
        .join(hint_shuffle_hash(store(duplicate_spans)), "key", "left")
        .withColumn("data", coalesce("row.text", lit("")).cast("binary"))
        .withColumn("rest", expr(f"if(spans IS NULL, row.text, {remaining_text_sql})"))
    )
    return unpack_columns(
        deduplicated,
        text=make_valid_utf8("rest"),
        n_bytes=length("data").cast("long"),
        spans=coalesce("spans", array()),
        kept_bytes=coalesce("rest", lit("")).cast("binary"),
    )
