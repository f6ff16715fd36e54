import random
from fractions import Fraction
from itertools import combinations

import pytest

from notecast.llm import jaccard, queries
from notecast.llm.components import connected_components
from notecast.llm.jaccard import drop_near_duplicates, jaccard_join
from tests.llm import support
from tests.llm.support import documents, generate_text
from tests.support import by_hand
from tests.support.compare import assert_same_rows


def reference_jaccard(rows: list[tuple], width: int, threshold: str) -> list[tuple]:
    shingle_sets = []
    min_similarity = Fraction(threshold)
    for _, text in rows:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - width + 1, bool(words)))
        shingle_sets.append(
            {b" ".join(words[start : start + width]) for start in starts}
        )
    components = [{n} for n in range(len(rows))]
    link_counts = [0] * len(rows)
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        overlap = len(left & right)
        if (
            overlap
            and Fraction(overlap, len(left) + len(right) - overlap) >= min_similarity
        ):
            link_counts[i], link_counts[j] = link_counts[i] + 1, link_counts[j] + 1
            merged = components[i] | components[j]
            for member in merged:
                components[member] = merged
    component_ids = [
        min({rows[n][0] for n in members} - {None}, default=None)
        for members in components
    ]
    return [
        (row[0], len(shingles), *rest)
        for row, shingles, *rest in zip(rows, shingle_sets, component_ids, link_counts)
    ]


def generate_near_duplicates(seed: int) -> list[str]:
    """Generate lightly edited copies of random texts, using a small vocabulary for chance overlaps."""
    rng = random.Random(seed)
    vocabulary = [f"w{n}" for n in range(25)] + ["W1", "É", "é"]
    texts = [rng.choices(vocabulary, k=rng.randint(1, 60)) for _ in range(12)]
    for _ in range(200):
        text = list(rng.choice(texts))
        for _ in range(rng.randint(0, 2)):
            pos = rng.randint(0, len(text))
            text[pos : pos + rng.randint(0, 1)] = rng.choices(
                vocabulary, k=rng.randint(0, 2)
            )
        texts.append(text)
    rng.shuffle(texts)
    return [rng.choice(" \n\t").join(text) for text in texts]


@pytest.mark.parametrize(
    "width, threshold, tile_rows", [(4, "0.85", 3), (2, "0.5", 100)]
)
def test_near_duplicate_links_match_brute_force(spark, width, threshold, tile_rows):
    rows = list(enumerate(generate_near_duplicates(width)))
    result = jaccard_join(documents(spark, rows), width, float(threshold), tile_rows)
    assert_same_rows(result, reference_jaccard(rows, width, threshold))


@pytest.mark.parametrize("width, threshold, tile_rows", [(4, "0.85", 1), (3, "0.8", 3)])
def test_skipping_connected_blocks_preserves_components(
    spark, width, threshold, tile_rows
):
    # Each long text occupies several slots, which leaves some tiles empty.
    words = generate_text(7, 1800).split()
    long_texts = [" ".join(words[start : start + 1300]) for start in range(0, 500, 80)]
    rows = list(enumerate(generate_near_duplicates(width) + long_texts))
    result = jaccard_join(
        documents(spark, rows), width, float(threshold), tile_rows, False
    )
    assert_same_rows(
        result, [row[:3] for row in reference_jaccard(rows, width, threshold)]
    )


def test_cost_scales_linearly_with_near_duplicate_group_size(spark, monkeypatch):
    original_multiply = jaccard._multiply
    input_row_counts = []

    def spy_multiply(pairs, threshold):
        row_count_df = pairs.selectExpr(
            "sum(array_size(left) + zeroifnull(array_size(right)))"
        )
        input_row_counts[-1] += row_count_df.first()[0]
        return original_multiply(pairs, threshold)

    monkeypatch.setattr(jaccard, "_multiply", spy_multiply)
    # The two outliers share a candidate group with the copies but match only each other.
    words = generate_text(1, 100).split()
    outliers = [
        f"{' '.join(words[14:])} {generate_text(2, 14)} {suffix}" for suffix in "ab"
    ]
    for num_copies in (2000, 8000):
        input_row_counts.append(0)
        texts = outliers + [f"{' '.join(words)} {n}" for n in range(num_copies)]
        result = jaccard_join(documents(spark, texts), tile_rows=256, count_links=False)
        assert_same_rows(
            result.groupBy("component_id").count(), [(0, 2), (2, num_copies)]
        )
        assert 2 * num_copies < input_row_counts[-1] < 4 * num_copies


def test_shared_phrases_and_boilerplate_do_not_merge_blocks(spark, monkeypatch):
    original_multiply, blocks = jaccard._multiply, []

    def spy_multiply(pairs, threshold):
        blocks.extend(pairs.selectExpr("size(left)", "right IS NULL").collect())
        return original_multiply(pairs, threshold)

    monkeypatch.setattr(jaccard, "_multiply", spy_multiply)
    # Each group of three shares a phrase with the next group and a long footer with all groups.
    texts = [
        f"{generate_text(group, 150)} {generate_text(100, 80)} {suffix}"
        for group in range(20)
        for suffix in ("", generate_text(200 + group, 6), generate_text(201 + group, 6))
    ]
    assert_same_rows(
        jaccard_join(documents(spark, texts)).select("n_links"), [(2,)] * 60
    )
    assert_same_rows(blocks, [(3, True)] * 20)


def make_edge_case_rows() -> list[tuple]:
    words = generate_text(1, 14).split()
    threshold_texts = [" ".join(words[:size]) for size in (14, 12, 10)]
    texts = [
        *support.EDGE_CASE_TEXTS,
        *support.EDGE_CASE_TEXTS,
        support.LONG_TEXT[9000:],
        *threshold_texts,
    ]
    duplicate_row = (50, generate_text(2, 9))
    null_id_row = (None, generate_text(3, 9))
    return [
        *enumerate(texts),
        duplicate_row,
        duplicate_row,
        (50, generate_text(4, 9)),
        null_id_row,
        null_id_row,
        (None, " X "),
    ]


def test_handles_edge_case_rows(spark):
    result = jaccard_join(
        support.with_conflicting_columns(documents(spark, make_edge_case_rows()))
    )
    assert_same_rows(result, reference_jaccard(make_edge_case_rows(), 5, "0.8"))


def test_drop_near_duplicates_keeps_one_row_per_component(spark):
    docs = support.with_conflicting_columns(documents(spark, make_edge_case_rows()))
    deduped_rows = drop_near_duplicates(docs).collect()
    support.assert_conflicting_columns_preserved(deduped_rows)
    assert_same_rows(
        [(row.doc_id,) for row in deduped_rows], zip([*range(10), 15, 17, 50, 50, None])
    )


def test_handles_empty_input(spark):
    assert jaccard_join(documents(spark, [])).collect() == []
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_connected_components_handles_long_chains(spark):
    nodes = list(range(120))
    random.Random(1).shuffle(nodes)
    chains = nodes[:100], nodes[100:]
    edges = [pair for chain in chains for pair in zip(chain, chain[1:])] + [(500, 500)]
    roots = connected_components(support.table(spark, edges, "a long, b long"))
    assert_same_rows(
        roots, [(n, min(chain)) for chain in chains for n in chain if n != min(chain)]
    )


def test_query_matches_brute_force(spark, sample_folder):
    rows = [
        (row["doc_id"], row["text"])
        for row in by_hand.table(sample_folder, "documents")
    ]
    expected = reference_jaccard(rows, 4, "0.85")
    result = queries.near_duplicate_classes(spark, sample_folder)
    assert_same_rows(result, [row[:3] for row in expected])
    docs = queries.read_corpus_table(spark, sample_folder)
    assert_same_rows(jaccard_join(docs, 4, 0.85), expected)
