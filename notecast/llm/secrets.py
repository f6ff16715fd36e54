"""Detect credentials in text using regex rules and randomness tests.

Every long run of key characters is a *candidate* and is scored by a suite of randomness tests. A
corpus contains so many identifiers that some pass by chance, especially short ones. Thresholds are
therefore computed over the whole corpus for each *stratum* (encoding and length class) to control
the false discovery rate (Benjamini and Hochberg, 1995). Texts are scanned once, and only a
histogram is shuffled.
"""

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    desc,
    get,
    inline,
    lit,
    make_valid_utf8,
    sort_array,
    struct,
    transform,
)

from notecast.llm.kernels.arrays import slices_by_bytes, flatten_bytes, ranges
from notecast.llm.kernels.randomness import (
    ENCODINGS,
    BYTE_ENCODING_MASKS,
    score_randomness,
)
from notecast.llm.steps import pack_columns, store, unpack_columns


class SecretRule(NamedTuple):
    """A regex rule. The secret is the last capture group, which needs at least ``min_chars``."""

    kind: str
    pattern: str
    min_chars: int


RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        6,
    ),
    SecretRule("access", r"(AKIA[A-Z0-9]+)", 20),
    SecretRule("hex", r"([0-9a-f]{24,})", 24),
)
RANDOM_KIND = "random"
MIN_CANDIDATE_CHARS = 16
LENGTH_CLASSES_PER_DOUBLING = 3
# P-values are rounded up to 2 ** (-level / LEVELS_PER_BIT) to bound the histogram size.
LEVELS_PER_BIT = 8
MIN_P_VALUE = 2.0**-80
TEXT_BYTES_PER_BATCH = 4 << 20
IS_KEY_CHAR = BYTE_ENCODING_MASKS > 0
IS_ALPHANUMERIC = np.array([bytes([byte]).isalnum() for byte in range(256)])
FINDINGS_SCHEMA = """
    shaped array<struct<start: int, rule: int, end: int>>,
    suspects array<struct<start: int, stratum: int, level: int, end: int>>
"""


def _find_long_runs(mask: np.ndarray) -> np.ndarray:
    """Return the start and end offsets of True runs at least ``MIN_CANDIDATE_CHARS`` long."""
    edges = np.flatnonzero(np.diff(mask, prepend=False)).reshape(-1, 2)
    return edges[edges[:, 1] - edges[:, 0] >= MIN_CANDIDATE_CHARS].T


def _score_runs(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    encodings, p_values = score_randomness(data, starts, ends)
    length_classes = np.floor(LENGTH_CLASSES_PER_DOUBLING * np.log2(ends - starts))
    strata = length_classes * (len(ENCODINGS) + 1) + encodings
    levels = -LEVELS_PER_BIT * np.log2(np.maximum(p_values, MIN_P_VALUE))
    return np.stack([starts, strata, levels, ends]).astype(np.int64)


def _find_candidates(data: np.ndarray) -> np.ndarray:
    """Return the start, stratum, level and end of each candidate, sorted by start.

    If a whole run fails the randomness tests, such as a path ending in a key, its alphanumeric
    segments are also scored separately.
    """
    starts, _, levels, ends = full_runs = _score_runs(
        data, *_find_long_runs(IS_KEY_CHAR[data])
    )
    failed_offsets = ranges(starts[levels == 0], (ends - starts)[levels == 0])
    in_segment = np.zeros(len(data), bool)
    in_segment[failed_offsets] = IS_ALPHANUMERIC[data[failed_offsets]]
    segments = _find_long_runs(in_segment)
    segments = segments[:, ~(np.isin(segments[0], starts) & np.isin(segments[1], ends))]
    candidates = np.hstack([full_runs, _score_runs(data, *segments)])
    return candidates[:, np.argsort(candidates[0], kind="stable")]


def _find_rule_matches(
    texts: pa.Array,
    offsets: np.ndarray,
    rules: Sequence[SecretRule],
    whole_matches: bool,
) -> np.ndarray:
    """Return the start, rule index and end of each match, sorted by start.

    Texts are prefiltered in Arrow, so Python only searches those that contain a match.
    """
    matches = []
    for rule_index, rule in enumerate(rules):
        pattern = re.compile(rule.pattern.encode())
        group = 0 if whole_matches else pattern.groups
        has_match = pc.match_substring_regex(texts, rule.pattern).fill_null(False)
        for row in np.flatnonzero(has_match.to_numpy(False)):
            spans = (
                match.span(group)
                for match in pattern.finditer(texts[row].as_py())
                if match.end(pattern.groups) - match.start(pattern.groups)
                >= rule.min_chars
            )
            offset = offsets[row]
            matches += [
                (offset + start, rule_index, offset + end) for start, end in spans
            ]
    return np.array(sorted(matches), np.int64).reshape(-1, 3).T


def _scan(
    texts: pa.Array, rules: Sequence[SecretRule], whole_matches: bool
) -> pa.StructArray:
    """Return a ``FINDINGS_SCHEMA`` struct per text, omitting candidates inside a rule match."""
    data, offsets = flatten_bytes(texts)
    data, offsets = np.insert(data, offsets[1:], 0), offsets + np.arange(len(offsets))
    matches = _find_rule_matches(
        texts.cast(pa.large_binary()), offsets, rules, whole_matches
    )
    candidates = _find_candidates(data)
    max_ends = np.maximum.accumulate(np.append(0, matches[2]))
    candidates = candidates[
        :,
        max_ends[np.searchsorted(matches[0], candidates[0], "right")] < candidates[-1],
    ]
    continuation_offsets = np.flatnonzero(data >> 6 == 2)

    def to_char_offsets(byte_offsets: np.ndarray) -> np.ndarray:
        return byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)

    def group_by_text(spans: np.ndarray, *fields: str) -> pa.ListArray:
        list_offsets = np.searchsorted(spans[0], offsets)
        text_starts = to_char_offsets(offsets[:-1]).repeat(np.diff(list_offsets))
        spans[[0, -1]] = to_char_offsets(spans[[0, -1]]) - text_starts
        rows = pa.StructArray.from_arrays(
            list(spans.astype(np.int32)), ["start", *fields, "end"]
        )
        return pa.ListArray.from_arrays(list_offsets, rows)

    findings = [
        group_by_text(matches, "rule"),
        group_by_text(candidates, "stratum", "level"),
    ]
    return pa.StructArray.from_arrays(findings, ["shaped", "suspects"])


def compute_fdr_thresholds(
    candidates: DataFrame, false_discovery_rate: float
) -> dict[int, int]:
    """Return the minimum significant ``level`` for each ``stratum`` that has a discovery.

    Uses the Benjamini-Hochberg procedure: for a stratum of ``m`` candidates, the threshold is the
    largest p-value ``p <= false_discovery_rate * k / m``, where ``k`` candidates have a p-value of
    at most ``p``.
    """
    stratum_window = Window.partitionBy("stratum")
    rank = F.sum("count").over(stratum_window.orderBy(desc("level")))
    significant = (
        candidates.groupBy("stratum", "level")
        .count()
        .withColumn(
            "bar", false_discovery_rate * rank / F.sum("count").over(stratum_window)
        )
        .filter(F.pow(2, -col("level") / LEVELS_PER_BIT) <= col("bar"))
    )
    # Safe to collect: there are fewer than 1,000 strata regardless of corpus size.
    return dict(significant.groupBy("stratum").min("level").collect())


def find_secrets(
    docs: DataFrame,
    false_discovery_rate: float = 0.01,
    rules: Sequence[SecretRule] = RULES,
    keep_text: bool = True,
    whole_matches: bool = False,
) -> DataFrame:
    """Add a ``secrets`` column with the ``kind``, ``start`` and ``end`` of each secret in ``text``.

    Each rule yields its leftmost non-overlapping matches. Patterns run against UTF-8 bytes and must
    be compatible with both Python and RE2. The randomness tests add secrets of kind ``random``, of
    which at most about ``false_discovery_rate`` are expected to be ordinary strings. These tests
    cannot distinguish a key from other random data, such as a digest. Offsets are zero-based,
    end-exclusive and measured in code points. Secrets are sorted by start, then by rule order. With
    ``whole_matches``, a rule's span covers the full match, such as a password and its label.

    Null or empty texts have no secrets, and long texts are not truncated. Duplicate rows get the
    same result, and each counts towards the thresholds. Empty input returns no rows. Other columns
    are preserved unless the output column replaces them. If ``keep_text`` is false, ``text`` is
    dropped and never written to intermediate storage.
    """
    if not 0 < false_discovery_rate < 1:
        raise ValueError("false_discovery_rate must be between 0 and 1")

    @arrow_udf(FINDINGS_SCHEMA)
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            slices = slices_by_bytes(texts, TEXT_BYTES_PER_BATCH)
            yield pa.concat_arrays(
                [_scan(texts[s], rules, whole_matches) for s in slices]
            )

    packed = pack_columns(docs, scan(make_valid_utf8("text")).alias("found"))
    row = col("row") if keep_text else col("row").withField("text", lit(""))
    scanned = store(packed.select(row.alias("row"), "found.*"))
    levels = compute_fdr_thresholds(
        scanned.select(inline("suspects")), false_discovery_rate
    )
    thresholds = lit([levels.get(n) for n in range(max(levels, default=0) + 1)]).cast(
        "array<int>"
    )
    discoveries = transform(
        F.filter("suspects", lambda s: s["level"] >= get(thresholds, s["stratum"])),
        lambda s: struct(s["start"], lit(len(rules)).alias("rule"), s["end"]),
    )
    kinds = lit([*(rule.kind for rule in rules), RANDOM_KIND])
    secrets = transform(
        sort_array(concat("shaped", discoveries)),
        lambda s: struct(kinds[s["rule"]].alias("kind"), s["start"], s["end"]),
    )
    result = unpack_columns(scanned, secrets=secrets)
    return result if keep_text else result.drop("text")


def redact_secrets(docs: DataFrame, mask: str = "*", **options) -> DataFrame:
    """Run ``find_secrets`` and replace each character of a secret in ``text`` with ``mask``."""

    @arrow_udf("string")
    def redact(texts: pa.Array, findings: pa.Array) -> pa.Array:
        has_secrets = pc.greater(findings.value_lengths(), 0)
        redacted = []
        for text, secrets in zip(
            texts.filter(has_secrets), findings.filter(has_secrets)
        ):
            chars = list(text.as_py())
            for secret in secrets.as_py():
                chars[secret["start"] : secret["end"]] = [mask] * (
                    secret["end"] - secret["start"]
                )
            redacted.append("".join(chars))
        return pc.replace_with_mask(texts, has_secrets, pa.array(redacted, texts.type))

    scanned = find_secrets(docs, **options)
    return scanned.withColumn("text", redact(make_valid_utf8("text"), "secrets"))
