"""Align the tokens of two tokenizers and compute the document frequency of each aligned pair.

These counts map one vocabulary onto another, for example when distilling a model into one with a
different tokenizer. The corpus is read once:

1. Align each block of documents and build an inverted index. Every linked id pair gets a *posting*:
   compressed bitmaps over the block's documents, with one bit plane per bit of its link count.
2. A posting's document count is the popcount of the OR of its planes, and its link count is the
   weighted sum of the planes' popcounts. Only these two counts are aggregated over the corpus.
3. Join the totals back to each block and use its postings to score its documents.

A pair has one row per block regardless of its frequency, and the bitmaps are shuffled once.
"""

import json
from collections.abc import Callable, Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, make_valid_utf8, zeroifnull
from pyspark.sql.pandas.types import to_arrow_schema
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from notecast.llm.blocks import BLOCK_BYTES, build_block_batch, iter_numbered_blocks
from notecast.llm.kernels.arrays import (
    to_binary_array,
    flatten_bytes,
    sizes_to_offsets,
    slices_by_size,
)
from notecast.llm.kernels.bitmaps import Postings, plane_cells
from notecast.llm.kernels.token_links import (
    Tokens,
    align_words,
    join_strings,
    split_words,
)
from notecast.llm.steps import hint_shuffle_hash, store
from notecast.llm.vocabularies import (
    decode_byte_level_vocabulary,
    decode_sentencepiece_vocabulary,
)
from notecast.schemas import BINARY, INT, LONG, STRING, struct

COUNT_COLUMNS = ["n_a", "n_b", "n_groups", "n_links"]
# The index holds both document and posting rows, each with nulls in the other's columns.
DOCUMENT_SCHEMA = struct(slot=INT, **dict.fromkeys(COUNT_COLUMNS, LONG), groups=STRING)
POSTING_SCHEMA = struct(pair=LONG, documents=LONG, links=LONG, cells=BINARY)
WORDS_PER_BATCH = 1 << 14
LINKS_PER_BATCH = 1 << 18


class Alignment(NamedTuple):
    """The results of ``align_tokenizers``, per document and per linked id pair."""

    documents: DataFrame
    pairs: DataFrame


def _read_tokenizers(a_path: str, b_path: str) -> tuple[str, pa.Array, bytes, pa.Array]:
    """Return each tokenizer's serialized model and vocabulary (token bytes indexed by id).

    Raises ValueError if A is not a plain byte-level BPE or if a token can span two words.
    """
    a_json = Path(a_path).read_text("utf-8")
    b_proto = Path(b_path).read_bytes()
    config = json.loads(a_json)
    pre_tokenizer = config["pre_tokenizer"] or {}
    splits_words = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    if config["normalizer"] or not splits_words:
        raise ValueError(f"{a_path} must be a plain byte-level BPE")
    a_vocab = decode_byte_level_vocabulary(Tokenizer.from_str(a_json).get_vocab())
    b_vocab = decode_sentencepiece_vocabulary(
        SentencePieceProcessor(model_proto=b_proto)
    )
    if any(b" " in piece.lstrip(b" ") for piece in b_vocab):
        raise ValueError(f"{b_path} has pieces that span words")
    arrow_type = pa.large_binary()
    return a_json, pa.array(a_vocab, arrow_type), b_proto, pa.array(b_vocab, arrow_type)


def _make_word_aligner(
    a_json: str, a_vocab: pa.Array, b_proto: bytes, b_vocab: pa.Array
) -> Callable[[pa.Array], pa.RecordBatch]:
    """Return a function that encodes space-prefixed words with both tokenizers and aligns them."""
    a_model = Tokenizer.from_str(a_json)
    b_model = SentencePieceProcessor(model_proto=b_proto)
    a_model.encode_special_tokens = True
    a_model.no_truncation()
    a_model.no_padding()
    # SentencePiece adds the leading space itself, but not to an empty string.
    space_ids = b_model.encode("a ")[len(b_model.encode("a")) :]

    def align(words: pa.Array) -> pa.RecordBatch:
        word_list = words.to_numpy(False).tolist()
        a = Tokens.of(
            [a_model.encode(word, add_special_tokens=False).ids for word in word_list]
        )
        b_ids = b_model.encode([word[1:] for word in word_list], num_threads=1)
        b = Tokens.of([ids or space_ids for ids in b_ids])
        return align_words(words, a, a_vocab, b, b_vocab)

    return align


def _build_postings(links: pa.Array, codes: np.ndarray, slots: np.ndarray) -> dict:
    """Build the ``POSTING_SCHEMA`` columns for a sequence of words.

    For each word, ``codes`` holds its index into ``links`` and ``slots`` its document. Links are
    processed in size-bounded batches. Documents spanning several batches are merged by bitwise OR.
    """
    encoded_pairs = links.flatten().dictionary_encode()
    pair_codes = pa.LargeListArray.from_arrays(links.offsets, encoded_pairs.indices)
    sizes = links.value_lengths().to_numpy()[codes]
    cell_batches = [
        plane_cells(
            pair_codes.take(codes[s]).flatten().to_numpy(), slots[s].repeat(sizes[s])
        )
        for s in slices_by_size(sizes, LINKS_PER_BATCH)
    ]
    keys, postings = Postings.merge(cell_batches)
    return {
        "pair": encoded_pairs.dictionary.take(keys),
        "documents": postings.row_counts(),
        "links": postings.occurrences(),
        "cells": to_binary_array(*postings),
    }


def _index_block(texts: pa.Array, align: Callable) -> tuple[dict, dict]:
    """Build the ``DOCUMENT_SCHEMA`` and ``POSTING_SCHEMA`` columns for a block.

    Each distinct word is aligned only once.
    """
    words, starts = split_words(texts)
    encoded = words.dictionary_encode()
    batch_starts, codes = (
        range(0, len(encoded.dictionary) + 1, WORDS_PER_BATCH),
        encoded.indices.to_numpy(),
    )
    aligned = pa.concat_batches(
        [align(encoded.dictionary.slice(i, WORDS_PER_BATCH)) for i in batch_starts]
    )
    round_trips = (
        np.diff(sizes_to_offsets(~aligned["intact"].to_numpy(False)[codes])[starts])
        == 0
    )
    codes, sizes = (
        codes[round_trips.repeat(np.diff(starts))],
        np.diff(starts) * round_trips,
    )
    starts, slots = sizes_to_offsets(sizes), np.arange(len(texts))
    counts = {
        name: np.diff(sizes_to_offsets(aligned[name].to_numpy()[codes])[starts])
        for name in COUNT_COLUMNS
    }
    postings = _build_postings(aligned["links"], codes, slots.repeat(sizes))
    groups = join_strings(aligned["groups"].take(codes), starts, ";")
    return {"slot": slots, **counts, "groups": groups}, postings


def _build_index(
    docs: DataFrame, a_path: str, b_path: str, block_bytes: int
) -> DataFrame:
    """Build the document and posting rows for every ``block``."""
    # Safe to broadcast: the models are a few megabytes regardless of table size.
    models = docs.sparkSession.sparkContext.broadcast(_read_tokenizers(a_path, b_path))
    texts = docs.select("doc_id", make_valid_utf8("text").alias("text"))
    schema = struct(
        DOCUMENT_SCHEMA, POSTING_SCHEMA, block=LONG, doc_id=texts.schema[0].dataType
    )
    arrow_schema = to_arrow_schema(schema)

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        align = _make_word_aligner(*models.value)
        for block_id, rows in iter_numbered_blocks(batches, block_bytes):
            documents, postings = _index_block(rows["text"], align)
            yield build_block_batch(arrow_schema, block_id, doc_id=rows[0], **documents)
            yield build_block_batch(arrow_schema, block_id, **postings)

    return texts.mapInArrow(index_partition, schema)


def _aggregate_pair_totals(postings: DataFrame) -> DataFrame:
    """Return the token ids, corpus totals and ``is_best`` flag of each ``pair``.

    Window partitions are bounded because an A id has at most one row per B id.
    """
    totals = postings.groupBy("pair").agg(
        F.sum("documents").alias("n_documents"), F.sum("links").alias("n_links")
    )
    with_ids = totals.selectExpr(
        "*", "int(pair >> 32) AS a_id", "int(pair & 4294967295) AS b_id"
    )
    max_doc_count = F.max("n_documents").over(Window.partitionBy("a_id"))
    return with_ids.withColumn("is_best", col("n_documents") == max_doc_count)


def _score_documents(postings: DataFrame, totals: DataFrame) -> DataFrame:
    """Compute ``n_best`` and ``count_sum`` for each document, keyed by ``block`` and ``slot``."""

    def score_block(bitmaps: pa.Table, scores: pa.Table) -> pa.Table:
        bitmaps, scores = bitmaps.sort_by("pair"), scores.sort_by("key")
        block_index = Postings.read(*flatten_bytes(bitmaps["cells"].combine_chunks()))
        n_best, count_sum = (
            block_index.row_sums(scores[c].to_numpy()) for c in ("is_best", "n")
        )
        slots = np.flatnonzero(count_sum).astype(np.int32)
        doc_keys = {"block": pa.repeat(bitmaps["block"][0], len(slots)), "slot": slots}
        return pa.table(
            doc_keys | {"n_best": n_best[slots], "count_sum": count_sum[slots]}
        )

    block_pairs = postings.select("block", "pair").join(
        hint_shuffle_hash(totals), "pair"
    )
    scores = block_pairs.selectExpr(
        "block AS asked_by", "pair AS key", "is_best", "n_documents AS n"
    )
    return (
        postings.select("block", "pair", "cells")
        .groupBy("block")
        .cogroup(scores.groupBy("asked_by"))
        .applyInArrow(score_block, "block long, slot int, n_best long, count_sum long")
    )


def align_tokenizers(
    docs: DataFrame,
    a_path: str,
    b_path: str,
    keep_groups: Callable[[Column], Column] = lambda groups: groups,
    block_bytes: int = BLOCK_BYTES,
) -> Alignment:
    """Align a byte-level BPE in a ``tokenizers`` file (A) with a SentencePiece model (B).

    Both encode ``text`` with a leading space and treat special token strings as plain text. A
    *group* ends at each shared token boundary. A *link* is a pair of tokens whose byte ranges
    overlap, and its count is the number of documents in which those two ids are linked.

    ``documents`` has ``doc_id``, ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``n_best`` (links
    with the highest count for their A id, including ties), ``count_sum`` and ``groups``, such as
    ``1,2|7;3|8,9``. ``groups`` is about three times the size of the text, so ``keep_groups`` can
    reduce it before it is materialized. ``pairs`` has ``a_id``, ``b_id``, ``n_documents``,
    ``n_links`` and ``is_best``.

    Texts that are null, empty or fail to round-trip through either tokenizer (B decodes U+2581 as a
    space) get zero counts and empty groups. Long texts are not truncated. Every row is a document,
    so duplicate rows are counted separately and null ids are preserved. Empty input returns no
    rows, other columns are ignored, and ``block_bytes`` does not affect the result.
    """
    index = _build_index(docs, a_path, b_path, block_bytes)
    index = store(index.withColumn("groups", keep_groups(col("groups"))))
    postings = index.where(col("pair").isNotNull())
    totals = store(_aggregate_pair_totals(postings))
    scores = hint_shuffle_hash(_score_documents(postings, totals))
    documents = index.where(col("slot").isNotNull()).join(
        scores, ["block", "slot"], "left"
    )
    score_cols = [zeroifnull(name).alias(name) for name in ("n_best", "count_sum")]
    return Alignment(
        documents.select("doc_id", *COUNT_COLUMNS, *score_cols, "groups"),
        totals.select("a_id", "b_id", "n_documents", "n_links", "is_best"),
    )
