"""Preprocess raw documents into training tokens: filter, deduplicate, decontaminate, tokenize.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. All
stages except the last preserve their input columns, regardless of name. No stage truncates long
texts, and an empty input produces an empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, when

from notecast.llm.decontamination import drop_contaminated
from notecast.llm.jaccard import drop_near_duplicates
from notecast.llm.line_dedup import BOILERPLATE_MIN_COPIES, dedup_lines
from notecast.llm.quality import QualityRules, drop_low_quality
from notecast.llm.queries import SENTENCEPIECE_MODEL_FILE, read_corpus_table
from notecast.llm.sentence_pieces import encode_pieces
from notecast.llm.steps import pack_columns, store, unpack_columns
from notecast.llm.vocabularies import vocabulary_path
from notecast.sources.files import new_intermediate_path, intermediates

# Benchmark items shorter than this, such as "Yes", cause false positives in clean documents.
MIN_CONTAMINATION_BYTES = 10


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, short and repetitive texts, and any ``source`` whose documents mostly fail.

    Empty texts count as short. Duplicate rows are kept or dropped together, and values exactly at
    a threshold pass.
    """
    return drop_low_quality(docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate repeated line sequences and boilerplate, keeping the first occurrence.

    A document is dropped if this empties it or takes it below the quality rules' minimum word
    count. ``n_chars`` is recomputed for modified texts. Null and empty texts pass through unchanged.
    Occurrences are ordered by id, then line. Rows with the same id and text get the same result.
    """
    has_min_words = col("text").rlike(rf"\A(?:\s*+\S++){{{QualityRules.min_words}}}")
    packed_df = pack_columns(docs, "doc_id", "text", has_min_words.alias("was_long"))
    # The text is already a top-level column, so blank it in the struct to avoid carrying it twice.
    packed_df = packed_df.withColumn("row", col("row").withField("text", lit("")))
    deduped_df = dedup_lines(packed_df, frequent_copies=BOILERPLATE_MIN_COPIES)
    is_modified = col("removed_lines") > 0
    updated_columns = {"text": col("text")}
    if "n_chars" in docs.columns:
        updated_columns["n_chars"] = when(is_modified, length("text")).otherwise(
            col("row.n_chars")
        )
    has_enough_text = when(col("was_long"), has_min_words).otherwise(col("text") != "")
    return unpack_columns(
        deduped_df.filter(~is_modified | has_enough_text), **updated_columns
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id per near-duplicate cluster (Jaccard threshold 0.8 on 5-word shingles).

    Texts with no words are not clustered and are kept. Duplicate rows are reduced to one.
    """
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table, or a passage from one.

    Passages of at least 8 words and 40 bytes are matched because line deduplication may have split
    an item. Null and empty texts are kept, and duplicate rows are kept or dropped together.
    """
    benchmark_df = read_corpus_table(spark, sf_dir, "benchmark")
    return drop_contaminated(
        docs, benchmark_df, MIN_CONTAMINATION_BYTES, window_words=8, window_bytes=40
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize ``text`` and replace it with ``token_ids``, ``n_tokens`` and ``round_trips``.

    Existing columns with those names are overwritten. Null text yields null ids, and empty text
    yields an empty array. Duplicate rows are each encoded.
    """
    return encode_pieces(docs, vocabulary_path(SENTENCEPIECE_MODEL_FILE)).drop("text")


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", remove_repeated_lines),
    ("jaccard_join", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run ``STAGES`` on the ``documents`` table, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir)
    output_path = new_intermediate_path(spark)
    with intermediates():
        for name, stage in STAGES:
            path = (
                output_path if name == STAGES[-1][0] else new_intermediate_path(spark)
            )
            with intermediates():
                docs = store(stage(spark, docs, sf_dir), path)
    return docs
