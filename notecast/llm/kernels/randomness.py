"""Vectorized statistical randomness tests for batches of short strings.

The characters of a generated key are independent and uniform over its encoding's alphabet. Words,
identifiers and paths have skewed character frequencies, long runs of one character class and
serial correlation.
"""

import math
import string
from typing import NamedTuple

import numpy as np

from notecast.llm.kernels.arrays import sizes_to_offsets, slices_by_size, ranges

DIGITS = string.digits
UPPER = string.ascii_uppercase
LOWER = string.ascii_lowercase
# Key alphabets. A string is assigned the first encoding that contains all of its characters.
ENCODINGS = {
    "base16": DIGITS + "abcdef",
    "base16_upper": DIGITS + "ABCDEF",
    "base32": UPPER + "234567",
    "base32_lower": LOWER + "234567",
    "base36": DIGITS + LOWER,
    "base36_upper": DIGITS + UPPER,
    "base62": DIGITS + UPPER + LOWER,
    "base64": UPPER + LOWER + DIGITS + "+/",
    "base64url": UPPER + LOWER + DIGITS + "-_",
}
# These letters make up three quarters of the text in most Latin-script languages.
COMMON_LETTERS = "etaoinsrlc"
# Character classes: coarse for the runs test, fine for the chi-squared test.
CHAR_CLASSES = [DIGITS, UPPER, LOWER, "+/-_"]
FINE_CHAR_CLASSES = [COMMON_LETTERS, COMMON_LETTERS.upper(), *CHAR_CLASSES]
# Per-character contribution of a non-random string to the combined statistic, for single-case and
# mixed-case alphabets. These are the largest values for which the p-values remained valid on
# 35,000 distinct identifiers and paths from open-source code.
NONRANDOM_EFFECT_SIZES = 1.25, 1.75
# Reject a string as non-random if its p-value under the random-key hypothesis is below this.
REJECTION_P_VALUE = 1e-6
CHARS_PER_BATCH = 1 << 19


def _build_byte_lookup(groups: list[str]) -> np.ndarray:
    """Build a table mapping each byte to the index of the first group that contains it."""
    table = np.zeros(256, np.int64)
    for group_id, group in reversed(list(enumerate(groups))):
        table[list(group.encode())] = group_id
    return table


def _char_class_proportions(char_classes: list[str]) -> np.ndarray:
    """Return the proportion of each encoding's alphabet in each character class."""
    class_ids = [
        _build_byte_lookup(char_classes)[list(alphabet.encode())]
        for alphabet in ENCODINGS.values()
    ]
    return np.array(
        [np.bincount(ids, minlength=len(char_classes)) / len(ids) for ids in class_ids]
    )


ALPHABET_SIZES = np.array([len(alphabet) for alphabet in ENCODINGS.values()])
SYMBOL_INDEXES = np.array(
    [_build_byte_lookup(list(alphabet)) for alphabet in ENCODINGS.values()]
)
# For each byte, a bitmask of the encodings that contain it.
BYTE_ENCODING_MASKS = np.array(
    [
        sum((chr(byte) in a) << n for n, a in enumerate(ENCODINGS.values()))
        for byte in range(256)
    ],
    np.uint16,
)
EFFECT_SIZES = np.array(
    [NONRANDOM_EFFECT_SIZES["a" in a and "A" in a] for a in ENCODINGS.values()]
)
KIND_OF = _build_byte_lookup(CHAR_CLASSES)
KIND_SHARES = _char_class_proportions(CHAR_CLASSES)
FINE_KIND_OF = _build_byte_lookup(FINE_CHAR_CLASSES)
FINE_SHARES = _char_class_proportions(FINE_CHAR_CLASSES)


def infer_encodings(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return each string's encoding index, or ``len(ENCODINGS)`` if no encoding matches."""
    masks = np.bitwise_and.reduceat(BYTE_ENCODING_MASKS[data], offsets[:-1]) | 1 << len(
        ENCODINGS
    )
    return np.bitwise_count(~masks & masks - 1).astype(np.int64)


def normal_tail(z_scores: np.ndarray) -> np.ndarray:
    """Return the standard normal upper-tail probability of each z-score."""
    return np.array([math.erfc(z / math.sqrt(2)) / 2 for z in z_scores.tolist()])


def chi_squared_deviates(statistics: np.ndarray, dof: np.ndarray) -> np.ndarray:
    """Convert chi-squared statistics to approximate z-scores (Wilson and Hilferty, 1931)."""
    variance = 2 / (9 * dof)
    return (np.cbrt(statistics / dof) - 1 + variance) / np.sqrt(variance)


def noncentral_deviates(
    statistics: np.ndarray, dof: np.ndarray, noncentrality: np.ndarray
) -> np.ndarray:
    """Convert noncentral chi-squared values to approximate z-scores (Fraser, Wong and Wu, 1998)."""
    sqrt_nc = np.sqrt(noncentrality)
    excess = np.sqrt(np.maximum(statistics, 1e-12)) / sqrt_nc - 1
    slope = np.divide(
        np.log1p(excess), excess, out=np.ones_like(excess), where=excess != 0
    )
    return sqrt_nc * excess - (dof - 1) / 2 * slope / sqrt_nc


class StringBatch(NamedTuple):
    """Concatenated strings with their offsets and encodings. Each needs at least 3 characters."""

    data: np.ndarray
    offsets: np.ndarray
    encodings: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def _values(self) -> np.ndarray:
        return SYMBOL_INDEXES[self.encodings.repeat(self.lengths), self.data]

    def _tally(self, bin_ids: np.ndarray, num_bins: int) -> np.ndarray:
        string_ids = np.arange(len(self.encodings)).repeat(self.lengths)
        counts = np.bincount(
            string_ids * num_bins + bin_ids, minlength=len(self.encodings) * num_bins
        )
        return counts.reshape(-1, num_bins)

    def _sum_of_neighbours(self, terms: np.ndarray) -> np.ndarray:
        """Sum ``terms``, one per pair of adjacent characters, within each string."""
        terms = np.append(terms, 0.0)
        terms[self.offsets[1:] - 1] = 0
        return np.add.reduceat(terms, self.offsets[:-1])

    def kind_uniformity(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the chi-squared statistic and degrees of freedom for character class counts."""
        expected = FINE_SHARES[self.encodings] * self.lengths[:, None]
        residuals = (
            self._tally(FINE_KIND_OF[self.data], len(FINE_CHAR_CLASSES)) - expected
        )
        terms = np.divide(
            residuals**2, expected, out=np.zeros_like(residuals), where=expected > 0
        )
        return terms.sum(axis=1), (expected > 0).sum(axis=1) - 1

    def symbol_uniformity(self) -> np.ndarray:
        """Return the z-score of a chi-squared test on individual character counts.

        Most counts are 0 for a short string, which skews the statistic. It is therefore compared
        with a chi-squared distribution matched to its exact first three moments.
        """
        n = self.lengths
        k = ALPHABET_SIZES[self.encodings]
        statistic = (
            k
            / n
            * (self._tally(self._values(), ALPHABET_SIZES.max()) ** 2.0).sum(axis=1)
            - n
        )
        variance = 2 * (k - 1) * (1 - 1 / n)
        dof = 8 * variance / (4 + 2 * (k - 6) / n) ** 2
        scaled = dof + (statistic - (k - 1)) * np.sqrt(2 * dof / variance)
        return chi_squared_deviates(np.maximum(scaled, 0), dof)

    def runs(self) -> np.ndarray:
        """Return the z-score of a runs test on character classes."""
        n = self.lengths
        proportions = KIND_SHARES[self.encodings]
        class_ids = KIND_OF[self.data]
        p_pair = (proportions**2).sum(axis=1)
        p_triple = (proportions**3).sum(axis=1)
        variance = (n - 1) * p_pair * (1 - p_pair) + 2 * (n - 2) * (
            p_triple - p_pair**2
        )
        transitions = self._sum_of_neighbours(class_ids[1:] != class_ids[:-1])
        return (transitions - (n - 1) * (1 - p_pair)) / np.sqrt(variance)

    def serial_correlation(self) -> np.ndarray:
        """Return the z-score of the lag-1 autocorrelation of character values."""
        k = ALPHABET_SIZES[self.encodings].repeat(self.lengths)
        standardized = (self._values() - (k - 1) / 2) / np.sqrt((k**2 - 1) / 12)
        return self._sum_of_neighbours(standardized[1:] * standardized[:-1]) / np.sqrt(
            self.lengths - 1
        )

    def battery(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the combined statistic of all tests and its degrees of freedom.

        The statistic is approximately chi-squared distributed for random keys.
        """
        class_statistics, dof = self.kind_uniformity()
        z_scores = self.symbol_uniformity(), self.runs(), self.serial_correlation()
        return class_statistics + sum(z**2 for z in z_scores), dof + len(z_scores)


def score_randomness(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the encoding index and p-value for each range of ``data``.

    The p-value is the probability that a non-random string looks at least this random. Such a
    string's statistic is noncentral chi-squared, with noncentrality proportional to its length.
    The p-value is 1 for ranges that are rejected as non-random or match no encoding.
    """
    encodings = np.empty(len(starts), np.int64)
    p_values = np.ones(len(starts))
    for batch in slices_by_size(ends - starts, CHARS_PER_BATCH):
        sizes = ends[batch] - starts[batch]
        chars = data[ranges(starts[batch], sizes)]
        inferred = encodings[batch] = infer_encodings(chars, sizes_to_offsets(sizes))
        has_encoding = inferred < len(ENCODINGS)
        strings = StringBatch(
            chars[has_encoding.repeat(sizes)],
            sizes_to_offsets(sizes[has_encoding]),
            inferred[has_encoding],
        )
        statistics, dof = strings.battery()
        passes_tests = (
            normal_tail(chi_squared_deviates(statistics, dof)) >= REJECTION_P_VALUE
        )
        noncentrality = EFFECT_SIZES[strings.encodings] * strings.lengths
        batch_p_values = normal_tail(
            -noncentral_deviates(statistics, dof, noncentrality)
        )
        p_values[batch][has_encoding] = np.where(passes_tests, batch_p_values, 1)
    return encodings, p_values
