import random
import re
from collections import Counter

import numpy as np
import pytest

from notecast.llm import collocations, queries, queries_sql, steps
from notecast.llm.collocations import (
    count_phrases,
    mine_collocations,
    rank_collocations,
)
from notecast.llm.kernels.tiles import count_tuples
from tests.llm import support
from tests.support.compare import assert_matches_sql, assert_same_rows

DOCS_SCHEMA = "text string, lang string"
PHRASES_SCHEMA = "lang string, words array<string>, count long"


def reference_ngram_counts(rows: list[tuple], max_words: int) -> Counter:
    counts = Counter()
    for text, lang in rows:
        for segment in re.split(
            "[.,;:!?\n-\r]", (text or "").encode().lower().decode()
        ):
            words = re.findall("[^ \t]+", segment)
            for length in range(1, max_words + 1):
                ngrams = zip(*(words[shift:] for shift in range(length)))
                counts.update(
                    ("und" if lang is None else lang, ngram) for ngram in ngrams
                )
    return counts


def reference_collocations(
    rows: list[tuple], max_words=3, min_count=10, top=2000
) -> list[tuple]:
    counts = reference_ngram_counts(rows, max_words)
    result = []
    for lang in {lang for lang, _ in counts}:
        freqs = {
            words: count
            for (ngram_lang, words), count in counts.items()
            if ngram_lang == lang
        }
        n_words = sum(count for words, count in freqs.items() if len(words) == 1)
        candidates = {
            w: f" {' '.join(w)} "
            for w, freq in freqs.items()
            if len(w) > 1 and freq >= min_count
        }
        scored = []
        for words, padded in candidates.items():
            freq = freqs[words]
            splits = [
                (freqs[words[:k]], freqs[words[k:]]) for k in range(1, len(words))
            ]
            left, right = min(
                splits, key=lambda split: 10**6 * freq * freq // (split[0] * split[1])
            )
            containing_freqs = [
                freqs[w]
                for w, phrase in candidates.items()
                if w != words and padded in phrase
            ]
            if 2 * max(containing_freqs, default=0) < freq:
                scored.append(
                    (
                        padded[1:-1],
                        freq,
                        left,
                        right,
                        n_words,
                        10**6 * freq * freq // (left * right),
                    )
                )
        scored.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
        result += [(lang, rank, *row) for rank, row in enumerate(scored[:top], 1)]
    return result


def generate_documents(seed: int, n_documents: int) -> list[tuple]:
    rng = random.Random(seed)
    words = [
        "a",
        "A",
        "b",
        "É",
        "é",
        "🙂",
        "\uffff",
        "x\xa0y",
        "new york",
        "c d e f",
        "ad hoc",
    ]
    separators = [*" " * 12, "\t", "  ", ". ", ",", "\n", "\x0b", "?!"]

    def generate_text() -> str:
        return "".join(
            rng.choice(words) + rng.choice(separators) for _ in range(40)
        ).rstrip()

    return [
        (generate_text(), rng.choice(["en", "de", None, "und"]))
        for _ in range(n_documents)
    ]


@pytest.mark.parametrize(("length", "least"), [(2, 1), (3, 1), (3, 9), (4, 4)])
def test_dense_and_sparse_tile_counts_match_reference(length, least):
    rng = np.random.default_rng(length)
    ids = np.minimum(rng.zipf(1.15, (60_000, length)) - 1, 2**31 - 1).astype(np.int32)
    weights = rng.integers(1, 4, len(ids))
    expected = Counter()
    for row, weight in zip(ids.tolist(), weights.tolist()):
        expected[tuple(row)] += weight
    rows, totals = count_tuples(ids, weights, least)
    actual = sorted(zip(map(tuple, rows.tolist()), totals.tolist()))
    assert actual == sorted(item for item in expected.items() if item[1] >= least)


def test_counts_are_independent_of_block_and_batch_sizes(spark, monkeypatch):
    monkeypatch.setattr(collocations, "RUNS_AT_ONCE", 50)
    monkeypatch.setattr(collocations, "CODES_PER_ROW", 16)
    rows = generate_documents(1, 60)
    phrases = count_phrases(
        support.table(spark, rows, DOCS_SCHEMA), 4, 2, block_bytes=700
    )
    counts = reference_ngram_counts(rows, 4)
    expected = [(lang, list(words), n) for (lang, words), n in counts.items() if n >= 2]
    assert_same_rows(phrases.filter("size(words) > 0"), expected)


def test_splits_nested_phrases_and_ties_match_brute_force(spark):
    rows = generate_documents(2, 80)
    options = dict(max_words=4, min_count=3, top=60)
    actual = mine_collocations(support.table(spark, rows, DOCS_SCHEMA), **options)
    assert_same_rows(actual, reference_collocations(rows, **options))


def test_scores_are_exact_beyond_64_bits(spark):
    freq, left, right = 10**15 - 1, 10**15, 10**15
    rows = [([], 2 * 10**15), (["x"], left), (["y"], right), (["x", "y"], freq)]
    actual = rank_collocations(
        support.table(spark, [("en", *row) for row in rows], PHRASES_SCHEMA)
    )
    assert_same_rows(actual, [("en", 1, "x y", freq, left, right, 2 * 10**15, 999_999)])


def test_ranking_applies_partial_top_k_before_shuffle(spark, monkeypatch):
    def materialize_spy(rows, path):
        plans.append(support.get_executed_plan(rows))
        return materialize(rows, path)

    plans, materialize = [], steps.materialize
    monkeypatch.setattr(steps, "materialize", materialize_spy)
    rank_collocations(support.table(spark, [("en", ["x"], 1)], PHRASES_SCHEMA))
    assert re.search("WindowGroupLimit.*2000, Partial", plans[-1])


def test_handles_edge_case_rows(spark):
    rows = [(text, "en") for text in support.EDGE_CASE_TEXTS] + [
        ("tie b. tie a", None)
    ] * 10
    rows += [("la " * 20_000, ""), (None, None), (f"{'x' * 50_000} y, " * 10, "en")]
    docs = support.with_conflicting_columns(support.table(spark, rows, DOCS_SCHEMA))
    assert_same_rows(mine_collocations(docs), reference_collocations(rows))


@pytest.mark.parametrize(
    "rows", [[], [(None, None), ("", "en")], [("all of them rare", "en")]]
)
def test_returns_no_rows_without_frequent_phrases(spark, rows):
    assert mine_collocations(support.table(spark, rows, DOCS_SCHEMA)).collect() == []


def test_query_matches_reference_sql(spark, sample_folder):
    actual = queries.top_collocations(spark, sample_folder)
    assert actual.count() > 1000
    assert_matches_sql(actual, queries_sql.TOP_COLLOCATIONS, sample_folder)
