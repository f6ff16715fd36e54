import hashlib
import random
import re
from collections import Counter
from itertools import pairwise
from os.path import commonprefix

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from notecast.llm import queries, substring_dedup
from notecast.llm.kernels import bwt
from notecast.llm.kernels.anchors import cut_pieces
from notecast.llm.kernels.arrays import flatten_bytes
from notecast.llm.substring_dedup import dedup_substrings
from tests.llm import support
from tests.llm.support import documents, generate_text
from tests.support import by_hand
from tests.support.compare import assert_same_rows

strings = st.lists(st.sampled_from([b"\x00", b"a", b"ab", b"\xff"]), max_size=30).map(
    b"".join
)
string_sets = st.lists(strings, min_size=1, max_size=4)


def reference_substring_dedup(
    texts: list[str | None], window: int
) -> list[tuple[list, bytes]]:
    """Return the removed spans and remaining bytes for each text."""
    encoded_texts = [(text or "").encode() for text in texts]
    window_hashes = [
        [hash(d[i : i + window]) for i in range(len(d) - window + 1)]
        for d in encoded_texts
    ]
    counts = Counter(key for keys in window_hashes for key in keys)
    results = []
    for data, keys in zip(encoded_texts, window_hashes):
        mask = bytearray(len(data))
        for offset, key in enumerate(keys):
            if counts[key] > 1:
                mask[offset : offset + window] = b"\1" * window
        spans = [run.span() for run in re.finditer(b"\1+", mask)]
        results.append(
            (
                spans,
                bytes(byte for byte, is_removed in zip(data, mask) if not is_removed),
            )
        )
    return results


def assert_matches_reference(rows: list, texts: list, window: int) -> None:
    actual = [
        ([tuple(span) for span in row.spans], bytes(row.kept_bytes)) for row in rows
    ]
    assert sorted(actual) == sorted(reference_substring_dedup(texts, window))


@given(st.lists(string_sets, min_size=1, max_size=4), st.integers(1, 70))
@settings(deadline=None, max_examples=300)
def test_bwt_merge_sorts_suffixes_and_computes_lcp(shards, depth):
    merged = bwt.merge(
        [bwt.compute_bwt(*flatten_bytes(pa.array(shard))) for shard in shards], depth
    )
    texts = [text for shard in shards for text in shard]
    suffixes = zip(merged.string, merged.length)
    actual = [texts[n][len(texts[n]) - size :][:depth] for n, size in suffixes]
    assert actual == sorted(
        text[i:][:depth] for text in texts for i in range(len(text) + 1)
    )
    assert merged.common.tolist() == [
        0,
        *(len(commonprefix(pair)) for pair in pairwise(actual)),
    ]
    if depth > max(map(len, texts)):
        unsharded_bwt = bwt.compute_bwt(*flatten_bytes(pa.array(texts)))
        assert merged.symbols.tolist() == unsharded_bwt.symbols.tolist()


@given(string_sets, st.integers(1, 14), st.integers(1, 14))
@settings(deadline=None, max_examples=300)
def test_equal_windows_get_equal_anchors(texts, window, anchor_bytes):
    texts = [text.ljust(window, b"a") for text in texts]
    pieces = cut_pieces(
        *flatten_bytes(pa.array(texts)), window, min(anchor_bytes, window)
    )
    positions, anchors = [], {}
    for text_index, start, size, anchor, may_repeat in zip(*pieces):
        starts = range(start, start + size - window + 1)
        windows = [texts[text_index][offset : offset + window] for offset in starts]
        assert all(anchors.setdefault(text, anchor) == anchor for text in windows)
        assert may_repeat or len(set(windows)) == len(windows)
        positions += [(text_index, offset) for offset in starts]
    counts = [len(text) - window + 1 for text in texts]
    assert positions == [
        (n, offset) for n, count in enumerate(counts) for offset in range(count)
    ]


def test_skewed_buckets_are_split_until_within_size_limit(spark, monkeypatch):
    original_merge = substring_dedup._merge_buckets
    bucket_sizes = []

    def spy_merge_buckets(pieces, window):
        bucket_sizes.append(Counter())
        for row in pieces.collect():
            bucket_sizes[-1][row.bucket] += len(row.data)
        return original_merge(pieces, window)

    monkeypatch.setattr(substring_dedup, "_merge_buckets", spy_merge_buckets)
    rng = random.Random(3)
    passage = generate_text(0, 9)
    contexts = [generate_text(n, 6) for n in range(1, 150)]
    texts = [
        context + passage[: rng.randint(20, 60)] + context[::-1] for context in contexts
    ]
    rows = dedup_substrings(documents(spark, texts), 40, bucket_bytes=400).collect()
    assert_matches_reference(rows, texts, 40)
    assert (
        len(bucket_sizes) > 1
        and max(size for sizes in bucket_sizes for size in sizes.values()) <= 3 * 400
    )


def test_handles_edge_case_rows(spark):
    boundary = 3 * substring_dedup.SCAN_BYTES
    boundary_text = support.LONG_TEXT.encode()[boundary - 200 : boundary + 500].decode(
        errors="ignore"
    )
    shared_text = generate_text(1, 50)
    texts = [*support.EDGE_CASE_TEXTS, f"<{boundary_text}>", "b" * 400, "c" * 401]
    # The UTF-8 encodings of these two characters end in the same byte.
    texts += ["é" + shared_text * 2, "ũ" + shared_text * 2]
    rows = [*enumerate(texts), *[(None, generate_text(2, 100))] * 2]
    result = dedup_substrings(
        support.with_conflicting_columns(documents(spark, rows))
    ).collect()
    support.assert_conflicting_columns_preserved(result)
    assert_matches_reference(result, [text for _, text in rows], 400)
    text_by_id = {row.doc_id: row.text for row in result}
    expected = {0: None, 1: "", 7: "<>", 8: "b" * 400, 9: "", 10: "\ufffd", None: ""}
    assert expected.items() <= text_by_id.items()


def test_handles_empty_input(spark):
    assert dedup_substrings(documents(spark, [])).collect() == []


def test_rejects_window_larger_than_bucket(spark):
    with pytest.raises(ValueError):
        dedup_substrings(documents(spark, []), 400, bucket_bytes=100)


def test_query_matches_brute_force(spark, sample_folder):
    docs = by_hand.table(sample_folder, "documents")
    expected = []
    for doc, (spans, kept_bytes) in zip(
        docs, reference_substring_dedup([doc["text"] for doc in docs], 400)
    ):
        size = len(doc["text"].encode())
        digest = hashlib.sha256(kept_bytes).hexdigest()
        trailing_fields = bool(spans), kept_bytes.decode(errors="replace")
        expected.append(
            (
                doc["doc_id"],
                size,
                size - len(kept_bytes),
                len(spans),
                digest,
                *trailing_fields,
            )
        )
    assert_same_rows(queries.deduplicated_substrings(spark, sample_folder), expected)
