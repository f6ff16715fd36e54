"""Rule-based quality filtering of documents and their source hosts."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    coalesce,
    col,
    count_if,
    expr,
    lit,
    lower,
    monotonically_increasing_id,
    pmod,
    regexp_replace,
    size,
    trim,
    try_parse_url,
    var_samp,
    when,
    zeroifnull,
)

from notecast.functions.vectors import let
from notecast.llm.steps import pack_columns, store, unpack_columns
from notecast.session import get_shuffle_partitions

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 8
METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds for documents and hosts.

    A document that fails either base rule is rejected. Failing any rule counts against its host,
    and all documents from a host are rejected once its estimated failure rate exceeds
    ``max_host_failure_rate``.
    """

    # Base rules
    min_words: int = 20
    max_repeat_percent: int = 30
    # Host-level quality signals
    max_symbols_per_word: float = 0.1
    min_word_length: float = 2.0
    max_word_length: float = 15.0
    max_dup_line_share: float = 0.3
    max_host_failure_rate: float = 0.5
    # Cap on the prior's weight, in documents, so that enough observations always outweigh it.
    max_prior_documents: float = 1000.0


def extract_domain(url: Column) -> Column:
    """Return the lowercase host of a URL without a leading ``www.``, or null if it has no host."""
    return regexp_replace(lower(try_parse_url(trim(url), lit("HOST"))), r"^www\.", "")


def _count_repeated_words(words: str) -> str:
    """Return a SQL expression that counts the ``words`` covered by a repeated 8-gram."""

    def combine_hashes(hashes: str, width: int) -> str:
        count = f"size({hashes}) - {width}"
        slices = f"slice({hashes}, 1, {count}), slice({hashes}, {width + 1}, {count})"
        return f"zip_with({slices}, (a, b) -> xxhash64(a, b))"

    coverage_sql = let(
        ordered="sort_array(transform(eights, (h, i) -> struct(h AS h, i AS at)))",
        starts="""sort_array(filter(ordered,
            (w, i) -> w.h = get(ordered, i - 1).h OR w.h = get(ordered, i + 1).h).at)""",
        then=f"""aggregate(
            transform(starts, (at, i) -> least({WINDOW_WORDS}, get(starts, i + 1) - at)),
            0, (total, fresh) -> total + fresh)""",
    )
    repeat_count_sql = let(
        twos=combine_hashes(words, 1),
        fours=combine_hashes("twos", 2),
        eights=combine_hashes("fours", 4),
        then=f"if(size(array_distinct(eights)) = size(eights), 0, {coverage_sql})",
    )
    return f"if(size({words}) <= {WINDOW_WORDS}, 0, {repeat_count_sql})"


def _compute_metrics() -> Column:
    """Return a struct of ``METRIC_COLUMNS`` and ``n_lines``, computed from ``text``."""
    without_symbols = "text"
    for symbol in SYMBOLS:
        without_symbols = f"replace({without_symbols}, '{symbol}')"
    return expr(
        let(
            words=f"regexp_extract_all(text, r'{WORD_PATTERN}', 0)",
            lines=f"filter(split(text, '\\n'), line -> line RLIKE r'{WORD_PATTERN[:-1]}')",
            then=f"""struct(
                bigint(size(words)) AS n_words,
                bigint(length(array_join(words, ''))) AS word_chars,
                bigint(octet_length(text) - octet_length({without_symbols})) AS n_symbols,
                bigint(size(lines) - size(array_distinct(lines))) AS n_dup_lines,
                bigint({_count_repeated_words("words")}) AS n_repeat_words,
                size(lines) AS n_lines)""",
        )
    )


def _apply_rules(metrics_df: DataFrame, rules: QualityRules) -> DataFrame:
    """Add the ``base_failed`` flag and a ``failed_rules`` array of rule names."""
    word_count = col("n_words")
    char_count = col("word_chars")
    violations = {
        "too_short": word_count < rules.min_words,
        "repetitive": 100 * col("n_repeat_words")
        > rules.max_repeat_percent * word_count,
        "symbols": col("n_symbols") > rules.max_symbols_per_word * word_count,
        "word_length": ~char_count.between(
            rules.min_word_length * word_count, rules.max_word_length * word_count
        ),
        "dup_lines": col("n_dup_lines") > rules.max_dup_line_share * col("n_lines"),
    }
    failed_rules = array_compact(
        array(*(when(condition, name) for name, condition in violations.items()))
    )
    return metrics_df.withColumns(
        {
            "base_failed": violations["too_short"] | violations["repetitive"],
            "failed_rules": failed_rules,
        }
    )


def fit_beta_prior(host_counts: DataFrame, max_weight: float) -> tuple[float, float]:
    """Fit a beta prior to per-host ``documents`` and ``failures`` and return ``(alpha, beta)``.

    Uses the beta-binomial method of moments (Kleinman, 1973) with equal weights, so that one very
    large host cannot dominate the prior. If sampling noise explains all variance between hosts, the
    prior gets ``max_weight``. With fewer than two hosts, or only single-document hosts, the prior
    is uniform.
    """
    rate = col("failures") / col("documents")
    mean, variance, mean_inv_size = host_counts.agg(
        avg(rate), var_samp(rate), avg(1 / col("documents"))
    ).first()
    if variance is None or mean_inv_size == 1:
        return 1.0, 1.0
    correlation = (
        (variance / (mean * (1 - mean)) - mean_inv_size) / (1 - mean_inv_size)
        if variance
        else 0.0
    )
    weight = (
        min(max(1 / correlation - 1, 1.0), max_weight)
        if correlation > 0
        else max_weight
    )
    return mean * weight, (1 - mean) * weight


def _estimate_host_failure_rates(
    evaluated_df: DataFrame, rules: QualityRules
) -> DataFrame:
    """Return the smoothed ``host_failure_rate``, with one row per observed ``host`` and ``salt``."""
    salted_counts = store(
        evaluated_df.filter(col("host").isNotNull())
        .groupBy("host", "salt")
        .agg(
            F.count("*").alias("documents"),
            count_if(size("failed_rules") > 0).alias("failures"),
        )
    )
    documents = F.sum("documents")
    failures = F.sum("failures")
    host_counts = salted_counts.groupBy("host").agg(
        documents.alias("documents"), failures.alias("failures")
    )
    alpha, beta = fit_beta_prior(host_counts, rules.max_prior_documents)
    host_window = Window.partitionBy("host")
    rate = (failures.over(host_window) + alpha) / (
        documents.over(host_window) + alpha + beta
    )
    return salted_counts.select("host", "salt", rate.alias("host_failure_rate"))


def evaluate_quality(
    docs: DataFrame,
    host: Column | str = "source",
    rules: QualityRules = QualityRules(),
    keep_text: bool = True,
) -> DataFrame:
    """Add ``METRIC_COLUMNS``, ``base_failed``, ``kept``, ``failed_rules`` and ``host_failure_rate``.

    Words are delimited by ASCII whitespace. ``n_dup_lines`` counts non-blank lines that duplicate
    an earlier line, and ``n_repeat_words`` counts words covered by 8-grams that repeat within the
    text. Each host's failure rate is shrunk towards a beta prior fitted to all hosts, so a small
    host is not rejected because of one bad page. ``keep_text=False`` drops the text from the
    result, and therefore from all materialized and shuffled rows.

    Null text is treated as empty and fails as too short. Long texts are not truncated. A document
    with a null host has no failure rate and is evaluated on its own. Duplicate rows are counted
    separately, values exactly at a threshold pass, and empty input returns no rows. Other columns,
    null or not, are preserved unless an output column replaces them.
    """
    packed_df = pack_columns(
        docs,
        coalesce("text", lit("")).alias("text"),
        (col(host) if isinstance(host, str) else host).cast("string").alias("host"),
    )
    row = col("row") if keep_text else col("row").dropFields("text").alias("row")
    # Salt the host key to avoid skew. The salt is materialized so every consumer sees the same value.
    salt = pmod(
        F.hash(monotonically_increasing_id()), get_shuffle_partitions(docs.sparkSession)
    )
    metrics_df = store(
        packed_df.select(
            row, "host", salt.alias("salt"), _compute_metrics().alias("measures")
        )
    )
    evaluated_df = _apply_rules(
        metrics_df.select("row", "host", "salt", "measures.*"), rules
    )
    host_failed = zeroifnull("host_failure_rate") > rules.max_host_failure_rate
    return unpack_columns(
        evaluated_df.join(
            _estimate_host_failure_rates(evaluated_df, rules), ["host", "salt"], "left"
        ),
        **{name: col(name) for name in (*METRIC_COLUMNS, "base_failed")},
        kept=~col("base_failed") & ~host_failed,
        failed_rules=col("failed_rules"),
        host_failure_rate=col("host_failure_rate"),
    )


def drop_low_quality(
    docs: DataFrame, host: Column | str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows of ``docs`` that pass ``evaluate_quality``, with their original columns."""
    packed_df = pack_columns(
        docs, "text", (col(host) if isinstance(host, str) else host).alias("host")
    )
    return unpack_columns(
        evaluate_quality(packed_df, "host", rules, keep_text=False).filter("kept")
    )
