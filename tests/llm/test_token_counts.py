import base64
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit
from tokenizers import Tokenizer

from notecast.llm.kernels.token_tree import (
    LEAF_CHARS,
    TokenCounter,
    TokenTree,
    split_leaves,
)
from notecast.llm.queries import BYTE_BPE_RANKS_FILE
from notecast.llm.token_counts import apply_edits, count_tokens
from notecast.llm.vocabularies import read_ranks, vocabulary_path
from tests.llm import support
from tests.llm.support import documents

EDITS_SCHEMA = (
    "doc_id long, text string, changes array<struct<start int, end int, text string>>"
)
TEXT_FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0\u2003'.,;_+。世é1²",
    "  ",
    "'s",
    "'ll",
    "the",
    "<|endoftext|>",
]
texts = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join)
long_texts = st.tuples(texts, st.sampled_from([1, 1, 9, 60])).map(
    lambda pair: pair[0] * pair[1]
)


@pytest.fixture(scope="module")
def ranks_path() -> str:
    return vocabulary_path(BYTE_BPE_RANKS_FILE)


@pytest.fixture(scope="module")
def count(ranks_path) -> TokenCounter:
    return TokenCounter(read_ranks(ranks_path))


@pytest.fixture(scope="module")
def encode_whole():
    """Return a reference full-text token counter using ``tokenizers`` with the same vocabulary."""
    tokenizer = Tokenizer.from_file(vocabulary_path("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@given(text=texts)
@settings(max_examples=1000, deadline=None)
def test_tokens_do_not_span_leaf_boundaries(count, encode_whole, text):
    assert sum(map(count, split_leaves(text, 1))) == count(text) == encode_whole(text)


@given(
    text=long_texts,
    edits=st.lists(st.tuples(st.integers(0), st.integers(0, 700), long_texts)),
)
@settings(max_examples=150, deadline=None)
def test_incremental_counts_match_full_tokenization(count, encode_whole, text, edits):
    tree = TokenTree.build(text, count)
    for offset, size, replacement in edits:
        start = offset % (len(text) + 1)
        tree.replace(start, min(start + size, len(text)), replacement, count)
        text = text[:start] + replacement + text[start + size :]
        assert ("".join(tree.leaves), tree.tokens[1]) == (text, encode_whole(text))
        tree = TokenTree.restore(text, tree.chars, tree.tokens)


def test_handles_edits_near_leaf_boundary(count, encode_whole):
    text = support.generate_text(1, 100)
    for start in range(LEAF_CHARS - 5, LEAF_CHARS + 15):
        for size, replacement in [(0, " "), (0, "s"), (1, ""), (2, "\n\n")]:
            tree = TokenTree.build(text, count)
            tree.replace(start, start + size, replacement, count)
            edited_text = text[:start] + replacement + text[start + size :]
            assert tree.tokens[1] == encode_whole(edited_text)


def test_edit_in_base64_retokenizes_few_leaves(count, encode_whole):
    text = base64.b64encode(random.Random(1).randbytes(30_000)).decode()
    tree = TokenTree.build(text, count)
    assert tree.replace(20_000, 20_001, "x", count) < 3 * LEAF_CHARS
    assert tree.tokens[1] == encode_whole(f"{text[:20_000]}x{text[20_001:]}")


def test_handles_very_long_whitespace_run(count):
    assert TokenTree.build(" " * 1_200_000 + "a", count).tokens[1] == 1_200_000


def test_edit_reuses_persisted_tree(spark, ranks_path, encode_whole, tmp_path):
    docs = support.table(
        spark, [(1, support.LONG_TEXT, [(200_000, 200_010, "new words")])], EDITS_SCHEMA
    )
    count_tokens(docs, ranks_path).write.parquet(str(tmp_path / "trees"))
    edited_df = apply_edits(
        spark.read.parquet(str(tmp_path / "trees")), col("changes"), ranks_path
    )
    assert "Exchange" not in support.get_executed_plan(edited_df)
    row = edited_df.first()
    assert (
        row.text
        == support.LONG_TEXT[:200_000] + "new words" + support.LONG_TEXT[200_010:]
    )
    assert row.n_tokens == encode_whole(row.text)
    assert row.encoded_chars < 3 * LEAF_CHARS


def test_handles_edge_case_rows(spark, ranks_path, encode_whole):
    docs = documents(
        spark, [*support.EDGE_CASE_TEXTS, (None, "twice"), (None, "twice")]
    )
    rows = count_tokens(support.with_conflicting_columns(docs), ranks_path).collect()
    support.assert_conflicting_columns_preserved(rows)
    assert [row.n_tokens for row in rows] == [
        encode_whole(row.text) for row in docs.collect()
    ]


def test_handles_edge_case_edits(spark, ranks_path, encode_whole):
    cases = [
        (None, None, None),
        (None, [(0, 0, "new")], "new"),
        ("one two", [None, (None, 3, "x")], "one two"),
        ("one two", [(-5, 3, None), (99, 200, "!")], " two!"),
        ("one two", [(3, None, ","), (1, 0, "-")], "o-ne, two"),
        ("one two", [(0, 7, ""), (0, 0, "")], ""),
    ]
    docs = support.table(
        spark, [(n, *case[:2]) for n, case in enumerate(cases)], EDITS_SCHEMA
    )
    counts_df = support.with_conflicting_columns(count_tokens(docs, ranks_path))
    rows = apply_edits(counts_df, col("changes"), ranks_path).collect()
    support.assert_conflicting_columns_preserved(rows)
    assert [(r.text, r.n_tokens) for r in rows] == [
        (c[2], encode_whole(c[2])) for c in cases
    ]


def test_stale_tree_is_not_reused(spark, ranks_path, encode_whole):
    counts_df = count_tokens(
        support.table(spark, [(1, "the the", None)], EDITS_SCHEMA), ranks_path
    )
    stale_df = counts_df.withColumn("text", lit("q,z;x.j"))
    edited_df = apply_edits(stale_df, col("changes"), ranks_path)
    assert edited_df.first().n_tokens == encode_whole("q,z;x.j")


def test_handles_empty_input(spark, ranks_path):
    counts_df = count_tokens(support.table(spark, [], EDITS_SCHEMA), ranks_path)
    assert apply_edits(counts_df, col("changes"), ranks_path).collect() == []
