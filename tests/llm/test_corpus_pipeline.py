from pyspark.sql.functions import col, lit

import corpus_pipeline
from notecast.llm.queries import SENTENCEPIECE_MODEL_FILE
from notecast.llm.sentence_pieces import decode_pieces
from notecast.llm.steps import store
from notecast.llm.vocabularies import vocabulary_path
from tests.llm import support
from tests.llm.support import generate_text
from tests.support.compare import assert_same_rows

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
QUESTION = generate_text(100, 25)


def write_tables(
    spark, folder, rows: list[tuple], benchmark_text: str = QUESTION
) -> str:
    doc_rows = [
        (doc_id, text, None, "site", text and len(text) or None)
        for doc_id, text in rows
    ]
    docs = support.with_conflicting_columns(support.table(spark, doc_rows, SCHEMA))
    docs.write.parquet(f"{folder}/documents.parquet")
    benchmark = support.table(spark, [(1, benchmark_text)], "item_id long, text string")
    benchmark.write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def test_pipeline_applies_every_stage(spark, tmp_path):
    footer = f"{generate_text(1, 6)}\n{generate_text(2, 6)}"
    clean = [
        (1, f"{generate_text(3, 40)}\n{footer}"),
        (2, generate_text(4, 200)),
        (3, support.LONG_TEXT),
    ]
    clean += [(None, generate_text(5, 40)), (4, generate_text(6, 40))]
    dropped = [
        *[(10, None), (11, ""), (12, "too short"), (13, "again and " * 40)],
        *[(14, clean[0][1]), (15, clean[1][1] + " more"), clean[-1]],
        (16, f"{generate_text(7, 40)} {QUESTION.upper()}"),
    ]
    folder = write_tables(
        spark, tmp_path, [*clean, *dropped, (20, f"{generate_text(8, 40)}\n{footer}")]
    )
    result = corpus_pipeline.run(spark, folder)
    support.assert_conflicting_columns_preserved(result.collect())
    decoded = decode_pieces(result, vocabulary_path(SENTENCEPIECE_MODEL_FILE))
    expected = [
        (doc_id, text, len(text))
        for doc_id, text in [*clean, (20, generate_text(8, 40))]
    ]
    assert_same_rows(decoded.select("doc_id", "text", "n_chars"), expected)


def test_line_dedup_does_not_hide_benchmark_contamination(spark, tmp_path):
    # The four-line benchmark item is synthetic. Line dedup removes its two inner lines from later copies.
    item = "\n".join(generate_text(200 + line, 10) for line in range(4))
    contaminated = [
        (n, f"{generate_text(10 + n, 40)} {item} {generate_text(20 + n, 40)}")
        for n in range(3)
    ]
    folder = write_tables(
        spark, tmp_path, [*contaminated, (9, generate_text(30, 40))], item
    )
    assert [row.doc_id for row in corpus_pipeline.run(spark, folder).collect()] == [9]


def test_drops_documents_too_short_after_line_dedup(spark, tmp_path):
    shared = f"{generate_text(1, 10)}\n{generate_text(2, 10)}"
    docs = support.documents(
        spark, [f"{generate_text(n + 3, 21 - n)}\n{shared}" for n in range(3)]
    )
    result = corpus_pipeline.remove_repeated_lines(spark, docs, str(tmp_path))
    assert_same_rows(
        result, [(0, f"{generate_text(3, 21)}\n{shared}"), (1, generate_text(4, 20))]
    )


def test_encode_overwrites_existing_token_columns(spark, tmp_path):
    token_columns = ["token_ids", "n_tokens", "round_trips"]
    docs = support.documents(spark, [""]).withColumns(
        dict.fromkeys(token_columns, lit("mine"))
    )
    assert_same_rows(
        corpus_pipeline.encode(spark, docs, str(tmp_path)), [(0, [], 0, True)]
    )


def test_keeps_only_first_occurrence_of_frequent_single_line(spark, tmp_path):
    docs = support.documents(spark, [f"page {n}\nShare this" for n in range(10)])
    result = corpus_pipeline.remove_repeated_lines(spark, docs, str(tmp_path))
    assert_same_rows(
        result, [(0, "page 0\nShare this"), *((n, f"page {n}") for n in range(1, 10))]
    )


def test_each_stage_handles_edge_case_rows_and_preserves_schema(spark, tmp_path):
    folder = write_tables(
        spark, tmp_path, [(1, None), (2, ""), (None, None), (3, generate_text(1, 30))]
    )
    output_columns = [
        "kept",
        "n_words",
        "removed_lines",
        "component_id",
        "contaminated",
        "matches",
    ]
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    docs = docs.withColumns(
        dict.fromkeys(output_columns, lit("mine")) | {"source": col("lang")}
    )
    for (_, stage), expected_count in zip(
        corpus_pipeline.STAGES[:-1], [1, 4, 4, 4], strict=True
    ):
        result = store(stage(spark, docs, folder))
        assert result.dtypes == docs.dtypes
        assert result.count() == expected_count and set(result.collect()) <= set(
            docs.collect()
        )
    assert (
        corpus_pipeline.encode(spark, docs, folder).filter("round_trips").count() == 4
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path, [])).collect() == []
