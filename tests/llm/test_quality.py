import random
import re
from collections import Counter
from statistics import fmean, variance

import pytest
from pyspark.sql.functions import col, lit

from notecast.llm import queries, queries_sql
from notecast.llm.quality import (
    METRIC_COLUMNS,
    extract_domain,
    drop_low_quality,
    fit_beta_prior,
    evaluate_quality,
)
from tests.llm import support
from tests.llm.support import generate_text
from tests.support.compare import assert_matches_sql, assert_same_rows

SCHEMA = "doc_id long, text string, source string"


def measures(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\r\f\v")]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + n for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for n in range(8)
    }
    symbol_count = sum(char in "#*$%&|<>" for char in text)
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_reference_on_random_and_edge_case_texts(spark):
    rng = random.Random(1)
    fragments = ["a ", "a ", "a\n", "b\t", "🙂# ", "\x0b"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 90))) for _ in range(200)]
    texts += [
        *support.EDGE_CASE_TEXTS,
        "w " * 8,
        "w " * 9,
        support.LONG_TEXT + "\n" + support.LONG_TEXT,
    ]
    docs = support.table(spark, [(None, text, None) for text in texts], SCHEMA)
    docs = support.with_conflicting_columns(docs).withColumn("kept", lit("mine"))
    result = evaluate_quality(docs).collect()
    support.assert_conflicting_columns_preserved(result)
    assert len(result) == len(texts)
    for row in result:
        num_words, *_, num_repeated = expected = measures(row.text)
        assert tuple(row[name] for name in METRIC_COLUMNS) == expected
        assert (
            row.base_failed
            == (num_words < 20 or 100 * num_repeated > 30 * num_words)
            == (not row.kept)
        )
        assert row.host_failure_rate is None


def test_drops_failing_host_only_with_sufficient_sample_size(spark):
    hosts = {f"good{n}": (60, 3 + n) for n in range(12)} | {
        "spam": (8, 50),
        "unlucky": (1, 2),
    }
    rows = []
    for host, (passed, failed) in hosts.items():
        rows += [(generate_text(len(rows) + n, 30), host) for n in range(passed)] + [
            ("buy", host)
        ] * failed
    docs = support.table(spark, [(n, *row) for n, row in enumerate(rows)], SCHEMA)
    filtered_df = drop_low_quality(docs)
    assert filtered_df.columns == docs.columns
    assert_same_rows(filtered_df, docs.filter("text != 'buy' AND source != 'spam'"))


def test_beta_prior_recovers_host_failure_rate_distribution(spark):
    rng = random.Random(2)
    sizes = [rng.randint(2, 80) for _ in range(4000)]
    rates = [rng.betavariate(2, 8) for _ in sizes]
    hosts = [
        (n, sum(rng.random() < rate for _ in range(n))) for n, rate in zip(sizes, rates)
    ]
    hosts.append((1_000_000, 900_000))
    prior = fit_beta_prior(
        support.table(spark, hosts, "documents long, failures long"), 1000
    )
    assert prior == pytest.approx((2, 8), rel=0.12)


@pytest.mark.parametrize(
    "hosts, prior",
    [
        ([], (1, 1)),
        ([(9, 3)], (1, 1)),
        ([(1, 0), (1, 1)], (1, 1)),
        ([(4, 0), (5, 0)], (0, 100)),
        ([(4, 1), (8, 2)], (25, 75)),
    ],
)
def test_beta_prior_handles_degenerate_host_counts(spark, hosts, prior):
    host_counts_df = support.table(spark, hosts, "documents long, failures long")
    assert fit_beta_prior(host_counts_df, 100) == prior


def test_extracts_domain_from_url(spark):
    urls = [("https://WWW.Example.org:80/a",), ("no url",), (None,)]
    result = support.table(spark, urls, "url string").select(extract_domain(col("url")))
    assert_same_rows(result, [("example.org",), (None,), (None,)])


def test_handles_empty_input(spark):
    assert evaluate_quality(support.table(spark, [], SCHEMA)).collect() == []


def test_query_matches_sql(spark, sample_folder, native):
    result = native(queries.quality_verdicts(spark, sample_folder))
    metrics_df = result.select("doc_id", *METRIC_COLUMNS, "base_failed")
    assert_matches_sql(metrics_df, queries_sql.QUALITY_MEASURES, sample_folder)


def test_query_verdicts_match_reference_calculation(spark, tmp_path):
    hosts = {
        "a": (1, 40),
        "b": (9, 30),
        "c": (45, 50),
        "d": (2, 3),
        "e": (0, 20),
        "f": (1, 2),
    }
    rows = [
        (host, n < failed)
        for host, (failed, size) in hosts.items()
        for n in range(size)
    ]
    docs = [
        (n, generate_text(n, 5 if fails else 30), host)
        for n, (host, fails) in enumerate(rows)
    ]
    support.table(spark, docs, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")

    raw_rates = [failed / size for failed, size in hosts.values()]
    mean = fmean(raw_rates)
    sampling_noise = fmean(1 / size for _, size in hosts.values())
    prior_weight = (1 - sampling_noise) / (
        variance(raw_rates) / (mean * (1 - mean)) - sampling_noise
    ) - 1
    rates = {
        h: (failed + mean * prior_weight) / (size + prior_weight)
        for h, (failed, size) in hosts.items()
    }
    expected = [
        (n, not fails and rates[h] <= 0.5, rates[h])
        for n, (h, fails) in enumerate(rows)
    ]
    result = queries.quality_verdicts(spark, str(tmp_path))
    assert prior_weight > 1 and rates["c"] > 0.5
    assert_same_rows(result.select("doc_id", "kept", "host_failure_rate"), expected)
