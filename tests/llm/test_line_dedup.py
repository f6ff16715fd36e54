import random
from collections import Counter
from itertools import pairwise
from math import inf
from os.path import commonprefix

import pytest

from notecast.llm import queries
from notecast.llm.line_dedup import dedup_lines, line_suffix_array
from tests.llm import support
from tests.llm.support import documents
from tests.support import by_hand
from tests.support.compare import assert_same_rows


def reference_line_dedup(
    rows: list[tuple], min_lines: int = 2, long_chars: int = 200, frequent: float = inf
) -> list[tuple]:
    seen, results = set(), []
    line_counts = Counter(
        line.strip(" \t\r\f\v") for row in rows for line in (row[1] or "").split("\n")
    )
    for doc_id, text in sorted(rows):
        lines = (text or "").split("\n")
        nonblank_lines = [
            line.strip(" \t\r\f\v") for line in lines if line.strip(" \t\r\f\v")
        ]
        removed = set()
        for start, line in enumerate(nonblank_lines):
            is_long_or_frequent = (
                len(line) >= long_chars or line_counts[line] >= frequent
            )
            for size in {min_lines, 1 if is_long_or_frequent else min_lines}:
                run = tuple(nonblank_lines[start : start + size])
                if len(run) == size:
                    removed |= set(range(start, start + size)) if run in seen else set()
                    seen.add(run)
        kept_lines, position = [], -1
        for line in lines:
            position += bool(line.strip(" \t\r\f\v"))
            if position not in removed:
                kept_lines.append(line)
        deduped_text = (
            text
            if not removed
            else "" if len(removed) == len(nonblank_lines) else "\n".join(kept_lines)
        )
        results.append(
            (
                doc_id,
                deduped_text,
                len(removed),
                sum(p - 1 not in removed for p in removed),
            )
        )
    return results


def random_texts(seed: int) -> list[str]:
    rng = random.Random(seed)
    lines = ["a", "b", " a\r", "c", "", "a long line"]
    texts = [rng.choices(lines, k=rng.randint(0, 14)) for _ in range(40)]
    for index, text in enumerate(texts[:15]):
        text.insert(rng.randint(0, len(text)), f"once {index}")
    return [
        "\n".join(text)
        for text in texts + texts[10:20] + [["a"] * 11, ["a"] * 10 + ["b"]]
    ]


@pytest.mark.parametrize("min_lines, long_chars", [(1, 200), (5, 10)])
def test_dedup_matches_brute_force_on_random_texts(spark, min_lines, long_chars):
    rows = list(enumerate(random_texts(min_lines)))
    result = dedup_lines(documents(spark, rows), min_lines, long_chars)
    assert_same_rows(result, reference_line_dedup(rows, min_lines, long_chars))


def test_rank_and_lcp_match_reference_suffix_array(spark):
    texts = random_texts(7)
    lines = [
        [line.strip() for line in text.split("\n") if line.strip()] for text in texts
    ]
    rows = line_suffix_array(documents(spark, texts)).collect()
    line_counts = Counter(line for text in lines for line in text)
    assert len(rows) == sum(count for count in line_counts.values() if count > 1)

    line_ids = {}
    for row in sorted(rows, key=lambda row: row.rank):
        line_ids.setdefault(lines[row.doc][row.position], len(line_ids))
    suffixes = [
        [line_ids[line] for line in lines[r.doc][r.position :][: r.length]]
        for r in rows
    ]
    sorted_suffixes = sorted(suffixes)
    lcp = [0] + [len(commonprefix(pair)) for pair in pairwise(sorted_suffixes)]
    for row, suffix in zip(rows, suffixes):
        assert (row.rank, row.lcp) == (
            sorted_suffixes.index(suffix),
            lcp[sorted_suffixes.index(suffix)],
        )


def test_handles_edge_case_rows(spark):
    head = "\n".join(support.LONG_TEXT.split("\n")[:3])
    rows = [
        *enumerate(support.EDGE_CASE_TEXTS),
        (20, support.LONG_TEXT),
        (21, f"new\n{head}\n\nend"),
    ]
    duplicate_row = (30, "p\nq")
    null_id_row = (None, "p\nq\nr")
    same_id_row = (30, "s\nt")
    docs = documents(
        spark, [*rows, duplicate_row, duplicate_row, null_id_row, same_id_row]
    )
    docs = support.with_conflicting_columns(docs)
    result = dedup_lines(docs.withColumn("removed_runs", docs.text)).collect()
    support.assert_conflicting_columns_preserved(result)
    expected = [
        *reference_line_dedup(rows),
        *[(*duplicate_row, 0, 0)] * 2,
        (None, "r", 2, 1),
        (*same_id_row, 0, 0),
    ]
    actual = [
        (row.doc_id, row.text, row.removed_lines, row.removed_runs) for row in result
    ]
    assert_same_rows(actual, expected)


def test_handles_empty_input(spark):
    assert dedup_lines(documents(spark, [])).collect() == []


def test_query_matches_brute_force(spark, sample_folder, native):
    rows = [
        (row["doc_id"], row["text"])
        for row in by_hand.table(sample_folder, "documents")
    ]
    result = native(queries.deduplicated_lines(spark, sample_folder))
    assert_same_rows(result, reference_line_dedup(rows, frequent=10))


def test_query_removes_single_line_only_if_frequent(spark, tmp_path):
    texts = [
        f"top {n}\n{'Share this' if n < 10 else 'Yes.'}\nend {n}" for n in range(19)
    ]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    expected = [(n, text, 0, 0) for n, text in enumerate(texts)]
    expected[1:10] = [(n, f"top {n}\nend {n}", 1, 1) for n in range(1, 10)]
    assert_same_rows(queries.deduplicated_lines(spark, str(tmp_path)), expected)
