"""Queries that run the corpus operators with production settings on a directory of Parquet tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_min,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    transform,
    when,
)

from notecast.llm.collocations import mine_collocations
from notecast.llm.decontamination import find_contamination
from notecast.llm.html_text import extract_text
from notecast.llm.jaccard import jaccard_join
from notecast.llm.line_dedup import BOILERPLATE_MIN_COPIES, dedup_lines
from notecast.llm.quality import evaluate_quality
from notecast.llm.secrets import RANDOM_KIND, RULES, find_secrets
from notecast.llm.sentence_pieces import encode_pieces
from notecast.llm.sharding import assign_shards, text_size
from notecast.llm.steps import store
from notecast.llm.substring_dedup import dedup_substrings
from notecast.llm.token_alignment import align_tokenizers
from notecast.llm.vocabularies import vocabulary_path
from notecast.sources.tables import table_path

SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"
BYTE_BPE_RANKS_FILE = "byte_bpe_50k.tiktoken"
BYTE_BPE_MODEL_FILE = "byte_bpe_50k.json"


def read_corpus_table(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read all columns of the ``documents``, ``pages`` or ``benchmark`` table."""
    return spark.read.parquet(table_path(data_dir, table))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate line runs and boilerplate, returning each cleaned text with removal counts."""
    docs = read_corpus_table(spark, data_dir).select("doc_id", "text")
    cleaned = dedup_lines(docs, frequent_copies=BOILERPLATE_MIN_COPIES)
    return cleaned.select("doc_id", "text", "removed_lines", "removed_runs")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, failed rules, host failure rate and ``kept`` flag."""
    docs = read_corpus_table(spark, data_dir).select("doc_id", "text", "source")
    return evaluate_quality(docs, keep_text=False).drop("source")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the benchmark items in each document, within an edit distance of 10% of their length."""
    docs = read_corpus_table(spark, data_dir).select("doc_id", "text")
    return find_contamination(
        docs, read_corpus_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "contaminated",
        size("matches").cast("long").alias("n_items"),
        col("matches.item_id").alias("item_ids"),
        array_min("matches.distance").alias("least_distance"),
        "matched_bytes",
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight contiguous shards of nearly equal byte size."""
    doc_sizes = read_corpus_table(spark, data_dir).select(
        "doc_id",
        text_size().alias("size"),
        crc32(coalesce("text", lit("")).cast("binary")).alias("text_crc32"),
        lit("bytes").alias("law"),
    )
    # Materialize first so that sampling the range bounds does not read the texts a second time.
    assignments = assign_shards(store(doc_sizes), 8, size=col("size"))
    return assignments.withColumn("grown_shard", lit(None).cast("int"))


def piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece IDs and whether they round-trip to its text."""
    docs = read_corpus_table(spark, data_dir).select("doc_id", "text")
    return encode_pieces(docs, vocabulary_path(SENTENCEPIECE_MODEL_FILE)).drop("text")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the visible text of each web page."""
    return extract_text(read_corpus_table(spark, data_dir, "pages")).select(
        "page_id", "url", "text"
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component at Jaccard similarity 0.85 on 4-word shingles."""
    docs = read_corpus_table(spark, data_dir)
    return jaccard_join(docs, width=4, threshold=0.85, count_links=False)


def deduplicated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 400-byte substrings, returning each cleaned text with removal statistics."""
    cleaned = dedup_substrings(
        read_corpus_table(spark, data_dir).select("doc_id", "text"), 400
    )
    return cleaned.select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept_bytes")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
        (size("spans") > 0).alias("has_repeats"),
        "text",
    )


def tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens and score how typical that is."""
    alignment = align_tokenizers(
        read_corpus_table(spark, data_dir),
        vocabulary_path(BYTE_BPE_MODEL_FILE),
        vocabulary_path(SENTENCEPIECE_MODEL_FILE),
        keep_groups=lambda groups: when(groups == "", "").otherwise(sha2(groups, 256)),
    )
    return alignment.documents.withColumnRenamed("groups", "groups_sha256")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, counts by kind and a digest of the rule-matched spans."""

    def format_spans(secrets: Column | str) -> Column:
        spans = transform(
            secrets, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(spans, ",")

    def count_secrets(kind: str) -> Column:
        matches = F.filter("secrets", lambda secret: secret["kind"] == kind)
        return size(matches).cast("long").alias(f"n_{kind}")

    docs = read_corpus_table(spark, data_dir).select("doc_id", "text")
    rule_matches = F.filter("secrets", lambda secret: secret["kind"] != RANDOM_KIND)
    return find_secrets(docs, keep_text=False, whole_matches=True).select(
        "doc_id",
        *(count_secrets(rule.kind) for rule in RULES),
        sha2(format_spans(rule_matches), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
        count_secrets(RANDOM_KIND),
    )


def top_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each language's top 2,000 bigram and trigram collocations with 10+ occurrences."""
    return mine_collocations(read_corpus_table(spark, data_dir))
