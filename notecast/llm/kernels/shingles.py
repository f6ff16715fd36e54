"""Build sets of hashed word n-grams (shingles) and count pairwise overlaps between blocks."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from notecast.llm.kernels.arrays import (
    mix64,
    sizes_to_offsets,
    slices_by_size,
    ranges,
    run_start_mask,
)

# Dense multiplication is cheaper for columns that affect more than this fraction of the output.
DENSITY_THRESHOLD = 1 / 512
DENSE_COLUMNS = 1024
PRODUCTS_PER_BATCH = 1 << 20


class ShingleSets(NamedTuple):
    """Sparse text-by-shingle incidence matrix in CSR layout: flat shingles and row offsets."""

    shingles: np.ndarray
    offsets: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def by_column(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the CSC layout: sorted distinct shingles, row indices and column offsets."""
        order = np.argsort(self.shingles)
        sorted_shingles = self.shingles[order]
        run_starts = np.flatnonzero(run_start_mask(sorted_shingles))
        rows = np.repeat(np.arange(len(self.sizes), dtype=np.int32), self.sizes)[order]
        return sorted_shingles[run_starts], rows, np.append(run_starts, len(order))


def _word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of word hashes and each text's offset into it."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    words = word_lists.flatten().cast(pa.binary())
    is_nonempty = pc.binary_length(words).to_numpy() > 0
    encoded = words.dictionary_encode()
    hashes = np.fromiter(
        map(xxh3_64_intdigest, encoded.dictionary.to_numpy(False)), np.uint64
    )
    return (
        hashes[encoded.indices.to_numpy()[is_nonempty]],
        sizes_to_offsets(is_nonempty)[word_lists.offsets.to_numpy()],
    )


def shingle_sets(texts: pa.Array, ngram_size: int) -> ShingleSets:
    """Return the sorted 64-bit hashes of each text's distinct word n-grams.

    A text with fewer than ``ngram_size`` words produces one shingle, or none if it has no words.
    """
    word_hashes, word_offsets = _word_hashes(texts)
    word_counts = np.diff(word_offsets)
    # Zero-pad the end of each text so that short texts still form a full shingle.
    padded = np.insert(word_hashes, np.repeat(word_offsets[1:], ngram_size - 1), 0)
    hashes = np.zeros(len(padded) - ngram_size + 1, np.uint64)
    for i in range(ngram_size):
        hashes = mix64(hashes + padded[i : i + len(hashes)])
    padded_starts = word_offsets[:-1] + (ngram_size - 1) * np.arange(len(word_counts))
    sizes = np.maximum(word_counts - ngram_size + 1, word_counts > 0)
    hashes = hashes[ranges(padded_starts, sizes)].view(np.int64)
    offsets = sizes_to_offsets(sizes)
    for start, stop in zip(offsets.tolist(), offsets[1:].tolist()):
        hashes[start:stop].sort()
    is_distinct = run_start_mask(hashes)
    is_distinct[offsets[:-1][sizes > 0]] = True
    return ShingleSets(hashes[is_distinct], sizes_to_offsets(is_distinct)[offsets])


def _to_dense_matrix(
    rows: np.ndarray, starts: np.ndarray, counts: np.ndarray, num_rows: int
) -> np.ndarray:
    matrix = np.zeros((num_rows, len(starts)), np.float32)
    matrix[rows[ranges(starts, counts)], np.repeat(np.arange(len(starts)), counts)] = 1
    return matrix


def count_shared_shingles(left: ShingleSets, right: ShingleSets) -> np.ndarray:
    """Count the shingles shared by each pair of rows, equivalent to ``left @ right.T``."""
    num_left = len(left.sizes)
    num_right = len(right.sizes)
    columns_a, rows_a, offsets_a = left_csc = left.by_column()
    columns_b, rows_b, offsets_b = left_csc if right is left else right.by_column()
    _, indices_a, indices_b = np.intersect1d(
        columns_a, columns_b, assume_unique=True, return_indices=True
    )
    starts_a = offsets_a[indices_a]
    counts_a = np.diff(offsets_a)[indices_a]
    starts_b = offsets_b[indices_b]
    counts_b = np.diff(offsets_b)[indices_b]
    pair_counts = counts_a * counts_b
    is_dense = pair_counts > DENSITY_THRESHOLD * num_left * num_right
    dense_cols = np.flatnonzero(is_dense)
    sparse_cols = np.flatnonzero(~is_dense)

    shared_counts = np.zeros((num_left, num_right), np.int64)
    for start in range(0, len(dense_cols), DENSE_COLUMNS):
        batch_cols = dense_cols[start : start + DENSE_COLUMNS]
        a = _to_dense_matrix(
            rows_a, starts_a[batch_cols], counts_a[batch_cols], num_left
        )
        b = _to_dense_matrix(
            rows_b, starts_b[batch_cols], counts_b[batch_cols], num_right
        )
        shared_counts += (a @ b.T).astype(np.int64)
    for batch in slices_by_size(pair_counts[sparse_cols], PRODUCTS_PER_BATCH):
        batch_cols = sparse_cols[batch]
        entry_cols = np.repeat(batch_cols, counts_a[batch_cols])
        a = np.repeat(
            rows_a[ranges(starts_a[batch_cols], counts_a[batch_cols])],
            counts_b[entry_cols],
        )
        b = rows_b[ranges(starts_b[entry_cols], counts_b[entry_cols])]
        shared_counts += np.bincount(
            a * num_right + b, minlength=shared_counts.size
        ).reshape(shared_counts.shape)
    return shared_counts


def find_component_roots(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest id in each node's connected component, given edges ``(src, dst)``."""
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        src, dst = roots[src], roots[dst]
        src, dst = src[src != dst], dst[src != dst]
    return roots
