"""Compressed, bit-sliced bitmaps that store the count of each key in each row of a block.

Bit plane ``k`` of a key marks the rows whose count has bit ``k`` set. Only nonzero 16-bit words are
stored, each in a 32-bit *cell*: 11 bits for the word index, 5 for the plane and 16 for the word.
Cells are additive, so a row can be counted in several chunks and their cells concatenated.
"""

from typing import NamedTuple

import numpy as np

from notecast.llm.kernels.arrays import run_start_mask

ROW_BITS = 15
PLACE_SHIFT = 21
PLANE_SHIFT = 16
PLANE_MASK = 31
WORD_MASK = 0xFFFF


def plane_cells(keys: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Encode occurrences of ``keys`` in ``rows`` as cells, with the key in the upper 32 bits."""
    key_rows, counts = np.unique(
        keys.astype(np.int64) << ROW_BITS | rows, return_counts=True
    )
    planes = [np.empty(0, np.int64)]
    for plane in range(int(counts.max(initial=0)).bit_length()):
        set_bits = key_rows[counts >> plane & 1 == 1]
        word_starts = np.flatnonzero(run_start_mask(set_bits >> 4))
        words = np.bitwise_or.reduceat(1 << (set_bits & 15), word_starts)
        planes.append(
            set_bits[word_starts] >> 4 << PLACE_SHIFT | plane << PLANE_SHIFT | words
        )
    return np.concatenate(planes)


class Postings(NamedTuple):
    """Sorted cells concatenated in key order, with the start offset of each key."""

    cells: np.ndarray
    offsets: np.ndarray

    @classmethod
    def merge(cls, chunks: list[np.ndarray]) -> tuple[np.ndarray, "Postings"]:
        """Merge ``plane_cells`` outputs and return the distinct keys and their postings."""
        keyed_cells = np.sort(np.concatenate([np.empty(0, np.int64), *chunks]))
        key_starts = np.flatnonzero(run_start_mask(keyed_cells >> 32))
        return keyed_cells[key_starts] >> 32, cls(
            keyed_cells.astype(np.uint32), np.append(key_starts, len(keyed_cells))
        )

    @classmethod
    def read(cls, data: np.ndarray, offsets: np.ndarray) -> "Postings":
        """Deserialize postings from raw bytes and byte offsets."""
        return cls(data.view(np.uint32), offsets // 4)

    def row_counts(self) -> np.ndarray:
        """Count the rows containing each key, as the popcount of the OR of all its planes."""
        is_word_start = run_start_mask(self.cells >> PLACE_SHIFT)
        is_word_start[self.offsets[:-1]] = True
        word_starts = np.flatnonzero(is_word_start)
        merged_words = np.bitwise_or.reduceat(self.cells & WORD_MASK, word_starts)
        key_starts = np.searchsorted(word_starts, self.offsets[:-1])
        return np.add.reduceat(
            np.bitwise_count(merged_words), key_starts, dtype=np.int64
        )

    def occurrences(self) -> np.ndarray:
        """Count the occurrences of each key, as the weighted sum of its planes' popcounts."""
        popcounts = np.bitwise_count(self.cells & WORD_MASK).astype(np.int64)
        return np.add.reduceat(popcounts << self._planes(), self.offsets[:-1])

    def row_sums(self, scores: np.ndarray) -> np.ndarray:
        """Return the exact sum of key ``scores`` for each row, weighted by occurrence count."""
        weights = (
            np.repeat(scores.astype(np.int64), np.diff(self.offsets)) << self._planes()
        )
        words = (self.cells & WORD_MASK) * (weights != 0)
        base_rows = self.cells >> PLACE_SHIFT << 4
        sums = np.zeros(1 << ROW_BITS, np.int64)
        while (active := np.flatnonzero(words)).size:
            words = words[active]
            weights = weights[active]
            base_rows = base_rows[active]
            np.add.at(sums, base_rows + np.bitwise_count(~words & words - 1), weights)
            words &= words - 1
        return sums

    def _planes(self) -> np.ndarray:
        return self.cells >> PLANE_SHIFT & PLANE_MASK
