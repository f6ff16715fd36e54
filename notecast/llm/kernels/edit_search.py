"""Approximate multi-pattern string matching with a maximum edit distance per pattern."""

import re
import string
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import chain, islice, pairwise

import ahocorasick
import numpy as np

PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
PIECES_PER_GROUP = 2
HITS_PER_BATCH = 1024
# Thai, Lao, Burmese, Khmer, Japanese and Chinese use no spaces, so each character is a word.
UNSPACED_SCRIPT_RANGES = (
    "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff"
)
WORD_PATTERN = re.compile(f"[{UNSPACED_SCRIPT_RANGES}]|[^ {UNSPACED_SCRIPT_RANGES}]+")
# Patterns shorter than this could accidentally match inside other words.
SHORT_PATTERN_BYTES = 20


def normalize(text: str) -> str:
    """Casefold the text and collapse runs of ASCII punctuation and whitespace to one space."""
    return b" ".join(
        text.casefold().encode().translate(PUNCTUATION_TO_SPACE).split()
    ).decode()


def add_word_boundaries(pattern: str) -> str:
    """Pad each end of a short pattern with a space, unless that end is in an unspaced script."""
    if len(pattern.encode()) >= SHORT_PATTERN_BYTES:
        return pattern
    return re.sub(
        f"^(?![{UNSPACED_SCRIPT_RANGES}])|(?<![{UNSPACED_SCRIPT_RANGES}])$",
        " ",
        pattern,
    )


def word_windows(text: str, min_words: int, min_bytes: int) -> Iterator[str]:
    """Yield the shortest window meeting both minimums from each word of a normalized text."""
    spans = [match.span() for match in WORD_PATTERN.finditer(text)]
    for first_word, (start, _) in enumerate(spans):
        for last_word in range(first_word + min_words - 1, len(spans)):
            window = text[start : spans[last_word][1]]
            if len(window.encode()) >= min_bytes:
                yield window
                break


def least_distance(pattern: str, text: str) -> int:
    """Return the minimum edit distance between ``pattern`` and any substring of ``text``.

    Uses the bit-parallel algorithm of Myers (1999). Each column of the edit distance matrix is
    stored as bit vectors of its positive and negative vertical deltas, ``vp`` and ``vn``.
    ``hp`` and ``hn`` are the horizontal deltas.
    """
    char_masks = {}
    for i, char in enumerate(pattern):
        char_masks[char] = char_masks.get(char, 0) | 1 << i
    full_mask = (1 << len(pattern)) - 1
    high_bit = 1 << len(pattern) - 1
    vp, vn = full_mask, 0
    min_distance = distance = len(pattern)
    for char in text:
        match_mask = char_masks.get(char, 0)
        diagonal = (((match_mask & vp) + vp) ^ vp) | match_mask | vn
        hp, hn = vn | ~(diagonal | vp), vp & diagonal
        if hp & high_bit:
            distance += 1
        elif hn & high_bit:
            distance -= 1
            min_distance = min(min_distance, distance)
        hp <<= 1
        vp = (hn << 1 | ~(diagonal | hp)) & full_mask
        vn = hp & diagonal & full_mask
    return min_distance


def _even_split_offsets(length: int, num_parts: int) -> list[int]:
    return [length * i // num_parts for i in range(num_parts + 1)]


def _low_bytes(text: str) -> bytes:
    """Return the low byte of each code point. Equal strings produce equal bytes."""
    return text.encode("utf-32-le")[::4]


class PieceIndex:
    """Pattern index for approximate matching using pigeonhole filtering.

    A pattern that allows ``k`` edits is split into ``k + 1`` pieces, so any match contains at
    least one piece exactly. Likewise, some group of ``n`` adjacent pieces has fewer than ``n``
    edits, so one of any ``n`` disjoint fragments of that group matches exactly. Each hit is checked
    against its adjacent fragments and then its group, which rejects nearly all false positives.
    """

    def __init__(self, patterns: Sequence[str], error_rate: float):
        self.patterns = patterns
        self.budgets = [
            int(len(pattern.strip(" ")) * error_rate + 1e-9) for pattern in patterns
        ]
        postings = defaultdict(list)
        for pattern_id, (pattern, max_edits) in enumerate(zip(patterns, self.budgets)):
            bounds, low_bytes = _even_split_offsets(
                len(pattern), max_edits + 1
            ), _low_bytes(pattern)
            group_bounds = _even_split_offsets(
                max_edits + 1, max((max_edits + 1) // PIECES_PER_GROUP, 1)
            )
            for lo, hi in pairwise(group_bounds):
                group, max_group_edits = pattern[bounds[lo] : bounds[hi]], hi - lo - 1
                for start, end in pairwise(bounds[lo : hi + 1]):
                    length, pos = max(
                        (start - bounds[lo], bounds[lo]), (bounds[hi] - end, end)
                    )
                    location = (pattern_id, end, group, bounds[lo], max_group_edits)
                    postings[pattern[start:end]] += [
                        (location, pos + a + 1 - end, low_bytes[pos + a : pos + b])
                        for a, b in pairwise(
                            _even_split_offsets(length, max_group_edits + 1)
                        )
                    ]
        self.automaton = ahocorasick.Automaton()
        for piece_id, piece in enumerate(postings):
            self.automaton.add_word(piece, piece_id)
        self.automaton.make_automaton()
        self.counts = np.array([len(entries) for entries in postings.values()])
        self.ends = self.counts.cumsum()
        self.places, offsets, fragments = zip(*chain.from_iterable(postings.values()))
        self.offsets = np.array(offsets)
        # Pack the first eight characters of each fragment to compare them as one integer.
        self.codes = np.array(fragments, "S8").view("u8")
        self.masks = np.array(
            [b"\xff" * len(fragment) for fragment in fragments], "S8"
        ).view("u8")
        max_shift = max(location[-1] for location in self.places)
        self.shifts = np.arange(-max_shift, max_shift + 1)[:, None]

    def _hits(self, text: str) -> Iterator[tuple[int, tuple]]:
        """Yield (last character index, pattern location) for hits that pass the fragment check."""
        codes = np.ndarray(
            len(text), "u8", _low_bytes(text) + bytes(8), strides=1
        ).copy()
        raw_hits = chain.from_iterable(self.automaton.iter(text))
        while (
            hits := np.fromiter(islice(raw_hits, 2 * HITS_PER_BATCH), np.int64)
        ).size:
            counts = self.counts[hits[1::2]]
            hit_ends = hits[::2].repeat(counts)
            posting_ids = (self.ends[hits[1::2]] - counts.cumsum()).repeat(
                counts
            ) + np.arange(len(hit_ends))
            adjacent_codes = codes.take(
                hit_ends + self.offsets[posting_ids] + self.shifts, mode="clip"
            )
            is_match = (
                (adjacent_codes & self.masks[posting_ids]) == self.codes[posting_ids]
            ).any(axis=0)
            locations = (
                self.places[posting_id] for posting_id in posting_ids[is_match].tolist()
            )
            yield from dict.fromkeys(zip(hit_ends[is_match].tolist(), locations))

    def _regions(self, text: str) -> dict[int, list[list[int]]]:
        """Return merged candidate ranges of ``text``, keyed by pattern index."""
        starts_by_pattern = defaultdict(set)
        for hit_end, (
            pattern_id,
            end,
            group,
            group_start,
            max_group_edits,
        ) in self._hits(text):
            match_start = hit_end + 1 - end
            pos = match_start + group_start
            window = text[
                max(pos - max_group_edits, 0) : pos + len(group) + max_group_edits
            ]
            if group in window or least_distance(group, window) <= max_group_edits:
                starts_by_pattern[pattern_id].add(match_start)
        regions = defaultdict(list)
        for pattern_id, match_starts in starts_by_pattern.items():
            max_edits = self.budgets[pattern_id]
            merged = regions[pattern_id]
            for match_start in sorted(match_starts):
                start = max(match_start - max_edits, 0)
                end = match_start + len(self.patterns[pattern_id]) + max_edits
                if merged and start <= merged[-1][1]:
                    merged[-1][1] = end
                else:
                    merged.append([start, end])
        return regions

    def search(self, text: str) -> list[tuple[int, int]]:
        """Return (index, minimum edit distance) for each pattern found within its edit limit."""
        matches = []
        for pattern_id, regions in self._regions(text).items():
            pattern = self.patterns[pattern_id]
            candidates = (text[start:end] for start, end in regions)
            distance = min(
                0 if pattern in s else least_distance(pattern, s) for s in candidates
            )
            if distance <= self.budgets[pattern_id]:
                matches.append((pattern_id, distance))
        return matches
