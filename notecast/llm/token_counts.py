"""Incremental token counting: update counts after edits without re-tokenizing whole documents.

``count_tokens`` builds a tree of partial counts for each document, as a regular column that can be
persisted with it. ``apply_edits`` edits the text and updates the tree. Neither causes a shuffle.
"""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    make_valid_utf8,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from notecast.llm.kernels.arrays import slices_by_bytes
from notecast.llm.kernels.token_tree import TokenCounter, TokenTree
from notecast.llm.steps import pack_columns, unpack_columns
from notecast.llm.vocabularies import read_ranks

TOKEN_COUNT_SCHEMA = "n_tokens long, chars array<int>, tokens array<int>"
TEXT_BYTES_PER_BATCH = 1 << 20


def _map_documents(
    df: DataFrame,
    ranks_path: str,
    row_fn: Callable[..., dict],
    inputs: Column,
    result_ddl: str,
) -> DataFrame:
    """Add a ``result`` struct by calling ``row_fn`` with a token counter and the ``inputs`` fields."""
    broadcast_ranks = df.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))
    schema = StructType.fromDDL(result_ddl)
    result_type = to_arrow_type(schema)

    @arrow_udf(schema)
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        count = TokenCounter(broadcast_ranks.value)
        for batch in batches:
            chunks = (
                batch[span]
                for span in slices_by_bytes(batch.field("text"), TEXT_BYTES_PER_BATCH)
            )
            results = (
                [row_fn(count, **row) for row in chunk.to_pylist()] for chunk in chunks
            )
            yield pa.concat_arrays([pa.array(chunk, result_type) for chunk in results])

    return df.withColumn("result", process_batches(inputs))


def _get_tree_sums(tree: TokenTree) -> dict:
    return {"n_tokens": tree.tokens[1], "chars": tree.chars, "tokens": tree.tokens}


def _build_token_tree(count: TokenCounter, text: str | None) -> dict:
    return _get_tree_sums(TokenTree.build(text or "", count))


def _edit_token_tree(
    count: TokenCounter, text: str | None, sums: dict | None, edits: list | None
) -> dict:
    original_text = text or ""
    if sums:
        tree = TokenTree.restore(original_text, sums["chars"], sums["tokens"])
        encoded_chars = 0
    else:
        tree = TokenTree.build(original_text, count)
        encoded_chars = len(original_text)
    edits = [edit for edit in edits or () if edit and edit["start"] is not None]
    for edit in edits:
        start = min(max(edit["start"], 0), tree.chars[1])
        end = min(max(edit["end"] or 0, start), tree.chars[1])
        encoded_chars += tree.replace(start, end, edit["text"] or "", count)
    edited_text = "".join(tree.leaves) if edits else text
    return _get_tree_sums(tree) | {"text": edited_text, "encoded_chars": encoded_chars}


def _token_tree_struct(text: Column) -> Column:
    """Build the ``token_tree`` struct: the partial sums and a hash of the corresponding text."""
    return struct("result.chars", "result.tokens", xxhash64(text).alias("text_hash"))


def count_tokens(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Tokenize ``text`` with a byte-level BPE vocabulary and add ``n_tokens`` and ``token_tree``.

    Special tokens are treated as plain text. Null or empty text has 0 tokens. Each row is counted
    independently and in full, regardless of its id or length. Empty input returns no rows. Other
    columns are preserved unless an output column has the same name.
    """
    inputs = struct(make_valid_utf8("row.text").alias("text"))
    counted_docs = _map_documents(
        pack_columns(docs), ranks_path, _build_token_tree, inputs, TOKEN_COUNT_SCHEMA
    )
    return unpack_columns(
        counted_docs,
        n_tokens=col("result.n_tokens"),
        token_tree=_token_tree_struct(col("row.text")),
    )


def apply_edits(counted_docs: DataFrame, edits: Column, ranks_path: str) -> DataFrame:
    """Apply ``edits`` to ``text`` and incrementally update ``n_tokens`` and ``token_tree``.

    Also adds ``encoded_chars``, the number of characters that had to be tokenized.

    ``counted_docs`` must come from ``count_tokens`` or this function, using the same vocabulary.
    ``edits`` is an array of ``(start, end, text)`` structs, each replacing the zero-based character
    range ``[start, end)`` with ``text``. Each edit applies to the result of the previous one.

    Out-of-range positions are clamped to the text bounds. An edit inserts if ``end`` is null or
    before ``start``, and deletes if ``text`` is null. A null array, edit or ``start`` is a no-op.
    A null document is edited as an empty string. A null or stale tree is rebuilt. Rows are
    processed independently, empty input returns no rows, and other columns are preserved unless an
    output column has the same name.
    """
    hash_matches = col("row.token_tree.text_hash") == xxhash64("row.text")
    inputs = struct(
        make_valid_utf8("row.text").alias("text"),
        when(hash_matches, col("row.token_tree")).alias("sums"),
        "edits",
    )
    result_ddl = f"{TOKEN_COUNT_SCHEMA}, text string, encoded_chars long"
    return unpack_columns(
        _map_documents(
            pack_columns(counted_docs, edits.alias("edits")),
            ranks_path,
            _edit_token_tree,
            inputs,
            result_ddl,
        ),
        text=col("result.text"),
        n_tokens=col("result.n_tokens"),
        token_tree=_token_tree_struct(col("result.text")),
        encoded_chars=col("result.encoded_chars"),
    )
