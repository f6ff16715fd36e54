"""Deduplicate repeated runs of lines using a suffix array over line IDs.

Each document is a sequence of line IDs. A unique line cannot be part of a repeat, so it ends a
*segment* (the ``stretch`` column holds its size), as does the end of a document. Only suffixes of
segments are sorted. The *rank* of a suffix is the number of smaller suffixes, i.e. its index in the
suffix array. Equal suffixes share a rank.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_size,
    btrim,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    flatten,
    isnotnull,
    isnull,
    lead,
    length,
    lit,
    pmod,
    posexplode,
    row_number,
    shiftright,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from notecast.functions.vectors import let
from notecast.llm.prefix_sums import with_prefix_sums
from notecast.llm.steps import (
    hint_shuffle_hash,
    digest,
    pack_columns,
    store,
    materialize_and_sum,
    stored_step,
    unpack_columns,
)
from notecast.session import get_shuffle_partitions

WHITESPACE_CHARS = " \t\r\f\v"
DOCUMENT_KEY_COLUMNS = ["doc", "version"]
MAX_ID = (1 << 63) - 1
# Sentinel rank for positions past the end of a segment.
END = -1
# Prefix sums over ranks are partitioned into blocks of 2 ** BLOCK_BITS.
BLOCK_BITS = 12
# Query planning time grows superlinearly with the number of joins in a plan.
STEPS_PER_PLAN = 3
# A line that occurs at least this often is treated as boilerplate, regardless of its length.
BOILERPLATE_MIN_COPIES = 10


def _document_key() -> list[Column]:
    """Build ``DOCUMENT_KEY_COLUMNS``, which order documents and distinguish texts sharing an ID."""
    return [
        coalesce(col("doc_id").cast("long"), lit(MAX_ID)).alias("doc"),
        xxhash64("text", isnull("doc_id")).alias("version"),
    ]


def _non_blank_indexes(lines: str) -> str:
    """Return a SQL expression for the indexes of the non-blank elements of ``lines``."""
    return f"filter(sequence(0, size({lines}) - 1), i -> {lines}[i] RLIKE r'\\S')"


def _find_repeated_lines(docs: DataFrame) -> DataFrame:
    """Return the non-blank lines that occur more than once, with their line ID as ``rank``.

    ``position`` is the index among the document's non-blank lines. ``stretch`` is the number of
    lines in the line's segment, and ``length`` the number in the suffix starting at that line.
    ``copies`` is the line's occurrence count.
    """
    non_blank_lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"\S"))
    trimmed = btrim("line", lit(WHITESPACE_CHARS))
    lines = store(
        docs.select(*_document_key(), "text")
        .select(
            *DOCUMENT_KEY_COLUMNS, posexplode(non_blank_lines).alias("position", "line")
        )
        .select(
            *DOCUMENT_KEY_COLUMNS,
            "position",
            digest(trimmed).alias("line"),
            length(trimmed).alias("chars"),
        )
        .distinct()
    )
    counts = lines.groupBy("line").agg(count("*").alias("size")).filter("size > 1")
    block = pmod(xxhash64("line"), 8 * get_shuffle_partitions(docs.sparkSession))
    line_ids = with_prefix_sums(counts, block, ["line"], ["size"])
    line_ids = line_ids.select(
        "line", col("size_before").alias("rank"), col("size").alias("copies")
    )

    position = col("position")
    segment_id = position - row_number().over(
        Window.partitionBy(*DOCUMENT_KEY_COLUMNS).orderBy(position)
    )
    segment_window = Window.partitionBy(*DOCUMENT_KEY_COLUMNS, "skipped")
    return (
        lines.join(line_ids, "line")
        .withColumn("skipped", segment_id)
        .select(
            *DOCUMENT_KEY_COLUMNS,
            position,
            "chars",
            "copies",
            "rank",
            count("*").over(segment_window).alias("stretch"),
            (F.max(position).over(segment_window) - position + 1).alias("length"),
        )
    )


def _add_lookahead_rank(suffixes: DataFrame, step: int) -> DataFrame:
    """Set ``ahead`` to the rank of the suffix starting ``step`` lines later."""
    lookahead_rank = lead("rank", step).over(
        Window.partitionBy(*DOCUMENT_KEY_COLUMNS).orderBy("position")
    )
    return suffixes.withColumn(
        "ahead", when(col("length") > step, lookahead_rank).otherwise(END)
    )


def _refine_ranks(suffixes: DataFrame, step: int) -> DataFrame:
    """Rank suffixes by their first ``2 * step`` lines, given ``step``-line ``rank`` and ``ahead``.

    When a rank splits, one representative suffix per new rank records the details in ``split``.
    """
    suffix_hash = xxhash64(*DOCUMENT_KEY_COLUMNS, "position")
    pairs = (
        suffixes.filter(col("length") >= step)
        .groupBy("rank", "ahead")
        .agg(count("*").alias("size"), F.min(suffix_hash).alias("recorder"))
    )
    block = shiftright("ahead", BLOCK_BITS)
    pair_offsets = with_prefix_sums(pairs, block, ["ahead"], ["size"], within=["rank"])
    refined_rank = col("rank") + zeroifnull("size_before")
    has_successor = col("size_before") + col("size") < col("size_total")
    successor = when(has_successor, refined_rank + col("size"))
    split = struct(
        "rank", "ahead", refined_rank.alias("refined"), successor.alias("successor")
    )
    return suffixes.join(
        pair_offsets.filter("size < size_total"), ["rank", "ahead"], "left"
    ).select(
        *suffixes.drop("rank", "split").columns,
        when(suffix_hash == col("recorder"), split).alias("split"),
        refined_rank.alias("rank"),
    )


def _sort_suffixes(suffixes: DataFrame) -> tuple[DataFrame, dict[int, DataFrame]]:
    """Run prefix doubling until no rank splits. Return the ranked suffixes and the splits by step.

    A rank that does not split remains valid, so segments shorter than the step skip later rounds.
    """
    finished, splits_by_step, step = [], {}, 1
    suffixes = store(_add_lookahead_rank(suffixes, step))
    while True:
        reranked = _add_lookahead_rank(_refine_ranks(suffixes, step), 2 * step)
        suffixes, num_splits = materialize_and_sum(reranked, isnotnull("split"))
        if not num_splits:
            return reduce(DataFrame.unionByName, finished, suffixes), splits_by_step
        splits_by_step[step] = suffixes.filter(isnotnull("split")).select("split.*")
        step *= 2
        finished.append(suffixes.filter(col("stretch") < step))
        suffixes = suffixes.filter(col("stretch") >= step)


def _compute_lcp(splits_by_step: dict[int, DataFrame]) -> DataFrame:
    """Compute ``lcp`` for each ``rank`` created by a split.

    ``lcp`` is the length, in lines, of the longest common prefix with the preceding suffix.
    Adjacent suffixes are traced back through the doubling steps. If their first halves match, the
    step is added and their second halves are compared; otherwise their first halves are compared.
    """
    pairs = None
    for iteration, (step, splits) in enumerate(reversed(splits_by_step.items())):
        if iteration and iteration % STEPS_PER_PLAN == 0:
            pairs = store(pairs)
        new_pairs = splits.filter("successor IS NOT NULL").selectExpr(
            "successor AS slot", "refined AS low", "successor AS high", "0 AS lcp"
        )
        pairs = new_pairs if pairs is None else pairs.unionByName(new_pairs)
        for side in ("low", "high"):
            half_ranks = splits.selectExpr(
                f"refined AS {side}", f"rank AS {side}_first", f"ahead AS {side}_second"
            )
            pairs = pairs.join(half_ranks, side, "left")
        pairs = pairs.selectExpr(
            "slot",
            "if(low_first = high_first, low_second, coalesce(low_first, low)) AS low",
            "if(low_first = high_first, high_second, coalesce(high_first, high)) AS high",
            f"if(low_first = high_first, lcp + {step}, lcp) AS lcp",
        )
    return pairs.select(col("slot").alias("rank"), "lcp")


@stored_step
def line_suffix_array(docs: DataFrame) -> DataFrame:
    """Return one row per repeated line, with the ``rank`` and ``lcp`` of the suffix it starts.

    ``doc``, ``version`` and ``position`` identify the line, ``chars`` is its length and ``length``
    is the suffix length. ``lcp`` is the number of leading lines shared with the next smaller
    suffix, and ``copies`` is the line's occurrence count.
    """
    suffixes, splits_by_step = _sort_suffixes(_find_repeated_lines(docs))
    suffixes = suffixes.drop("ahead", "stretch", "split")
    if not splits_by_step:
        return suffixes.withColumn("lcp", lit(0))
    return suffixes.join(_compute_lcp(splits_by_step), "rank", "left").fillna(
        {"lcp": 0}
    )


@stored_step
def _find_duplicate_positions(
    docs: DataFrame, min_lines: int, long_line_chars: int, frequent_copies: int | None
) -> DataFrame:
    """Return the sorted line positions to remove, as ``deleted``, for each affected document.

    Suffixes that start with the same ``depth`` lines form a suffix array interval in which ``lcp``
    never falls below ``depth``. All but the earliest are duplicates, and together the duplicates
    cover the maximal repeated runs.
    """
    suffixes = line_suffix_array(docs).withColumn(
        "place", struct(*DOCUMENT_KEY_COLUMNS, "position")
    )
    is_single_line_run = col("chars") >= long_line_chars
    if frequent_copies is not None:
        is_single_line_run |= col("copies") >= frequent_copies
    ranks = suffixes.groupBy(
        "rank", "lcp", "length", is_single_line_run.alias("alone")
    ).agg(F.min("place").alias("place"))
    depths = array_compact(array(lit(min_lines), when(col("alone"), 1)))
    ranks = ranks.withColumn("depth", explode(array_distinct(depths))).withColumn(
        "opens", (col("lcp") < col("depth")).cast("int")
    )
    block = shiftright("rank", BLOCK_BITS)
    intervals = store(
        with_prefix_sums(ranks, block, ["rank"], ["opens"], within=["depth"])
        .filter("length >= depth")
        .selectExpr("rank", "depth", "opens_before + opens AS number", "place")
    )
    earliest = store(
        intervals.groupBy("depth", "number").agg(F.min("place").alias("earliest"))
    )
    occurrences = suffixes.join(
        intervals.drop("place").join(earliest, ["depth", "number"]), "rank"
    )
    covered_positions = collect_list(expr("sequence(position, position + depth - 1)"))
    return (
        occurrences.filter("place > earliest")
        .groupBy(*DOCUMENT_KEY_COLUMNS)
        .agg(sort_array(array_distinct(flatten(covered_positions))).alias("deleted"))
    )


def dedup_lines(
    docs: DataFrame,
    min_lines: int = 2,
    long_line_chars: int = 200,
    frequent_copies: int | None = None,
) -> DataFrame:
    """Remove duplicate line runs from ``text`` and add ``removed_lines`` and ``removed_runs``.

    A run is ``min_lines`` or more consecutive lines of one document, or a single line of at least
    ``long_line_chars`` characters. The first occurrence, by ``doc_id`` and then by line, is the
    original; occurrences may overlap and may be in the same document. Lines are trimmed before
    comparison. Blank lines neither count towards nor break a run, and are removed along with the
    preceding line. If ``frequent_copies`` is set, a single line that occurs at least that often is
    also a run.

    Null and empty texts are unchanged, and a text with every line removed becomes empty. Null IDs
    sort last. Rows with the same ID and text are treated as one document and get the same result;
    other rows that share an ID are ordered by a hash of their text. Long texts are not truncated.
    Empty input returns no rows. Other columns are preserved unless an output column replaces them.
    """
    if min_lines < 1:
        raise ValueError("min_lines must be at least 1")
    deletions = _find_duplicate_positions(
        docs, min_lines, long_line_chars, frequent_copies
    )
    deduplicated_text = let(
        lines="split(text, '\\n')",
        filled=_non_blank_indexes("lines"),
        gone="""flatten(transform(deleted,
            p -> sequence(filled[p], coalesce(get(filled, p + 1), size(lines)) - 1)))""",
        then="""if(size(deleted) = size(filled), '', array_join(
            transform(array_except(sequence(0, size(lines) - 1), gone), i -> lines[i]), '\\n'))""",
    )
    run_starts = "filter(deleted, (p, i) -> i = 0 OR get(deleted, i - 1) < p - 1)"
    return unpack_columns(
        pack_columns(docs, *_document_key())
        .join(hint_shuffle_hash(deletions), DOCUMENT_KEY_COLUMNS, "left")
        .withColumn("text", col("row.text")),
        text=expr(f"if(deleted IS NULL, text, {deduplicated_text})"),
        removed_lines=zeroifnull(array_size("deleted")).cast("long"),
        removed_runs=zeroifnull(array_size(expr(run_starts))).cast("long"),
    )
