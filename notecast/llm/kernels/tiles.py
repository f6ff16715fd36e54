"""Count tuples of frequency-ranked ids using direct addressing.

The space of id pairs is partitioned into square tiles. Because ids are frequency ranks, most pairs
fall into a few tiles near the origin, where counting is one increment in an array that fits in the
CPU cache.
"""

import numpy as np

from notecast.llm.kernels.arrays import run_start_mask

SIDE_BITS = 8
CELL_BITS = 2 * SIDE_BITS
TILE_CELLS = 1 << CELL_BITS
# A tile with fewer entries than this is cheaper to sort than to clear and scan.
DENSE_ENTRIES = TILE_CELLS // 16


def _dense_counts(
    cells: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the totals of one tile's non-empty cells and each entry's index into those totals."""
    totals = np.bincount(cells, weights, TILE_CELLS)
    nonzero_cells = np.flatnonzero(totals)
    cell_to_index = np.empty(TILE_CELLS, np.int64)
    cell_to_index[nonzero_cells] = np.arange(len(nonzero_cells))
    return totals[nonzero_cells].astype(np.int64), cell_to_index[cells]


def _sparse_counts(
    keys: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the total weight per distinct key and each entry's index into those totals.

    Uses sort-based aggregation, so ``keys`` may hold coordinates from any number of tiles.
    """
    order = np.argsort(keys)
    is_run_start = run_start_mask(keys[order])
    inverse = np.empty(len(keys), np.int64)
    inverse[order] = np.cumsum(is_run_start) - 1
    return (
        np.add.reduceat(weights[order], np.flatnonzero(is_run_start), dtype=np.int64),
        inverse,
    )


def count_pairs(
    left: np.ndarray, right: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the total weight per distinct id pair and each entry's index into those totals.

    Weights must be positive, ids below 2 ** 31, and totals below 2 ** 53.
    """
    left = left.astype(np.int64)
    right = right.astype(np.int64)
    side_mask = (1 << SIDE_BITS) - 1
    tiles = left >> SIDE_BITS << 31 - SIDE_BITS | right >> SIDE_BITS
    cells = (left & side_mask) << SIDE_BITS | right & side_mask
    unique_tiles, sizes = np.unique(tiles, return_counts=True)
    # Append a sentinel tile id whose bucket collects the entries of all sparse tiles.
    dense_tiles = np.append(
        unique_tiles[sizes >= DENSE_ENTRIES], np.iinfo(np.int64).max
    )
    buckets = np.searchsorted(dense_tiles, tiles)
    buckets[dense_tiles[buckets] != tiles] = len(dense_tiles) - 1
    order = np.argsort(
        buckets.astype(np.min_scalar_type(len(dense_tiles))), kind="stable"
    )
    *dense_indices, sparse_indices = np.split(
        order, np.cumsum(sizes[sizes >= DENSE_ENTRIES])
    )

    bucket_results = [
        _dense_counts(cells[indices], weights[indices]) for indices in dense_indices
    ]
    keys = tiles[sparse_indices] << CELL_BITS | cells[sparse_indices]
    bucket_results.append(_sparse_counts(keys, weights[sparse_indices]))
    inverse = np.empty(len(tiles), np.int64)
    offset = 0
    for indices, (totals, bucket_inverse) in zip(
        [*dense_indices, sparse_indices], bucket_results
    ):
        inverse[indices] = offset + bucket_inverse
        offset += len(totals)
    return np.concatenate([totals for totals, _ in bucket_results]), inverse


def count_tuples(
    ids: np.ndarray, weights: np.ndarray, min_count: int = 1
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct rows of ``ids`` with total weight >= ``min_count``, and their totals.

    The first two columns are counted as pairs. The frequent pairs are ranked by their counts, and
    these ranks are paired with the next column in the same way.
    """
    rows, ranks = np.arange(len(ids)), ids[:, 0]
    for column in range(1, ids.shape[1]):
        totals, inverse = count_pairs(ranks, ids[rows, column], weights[rows])
        frequent_pairs = np.flatnonzero(totals >= min_count)
        frequent_pairs = frequent_pairs[
            np.argsort(-totals[frequent_pairs], kind="stable")
        ]
        pair_ranks = np.full(len(totals), -1)
        pair_ranks[frequent_pairs] = np.arange(len(frequent_pairs))
        ranks = pair_ranks[inverse]
        rows, ranks = rows[ranks >= 0], ranks[ranks >= 0]
    representative_rows = np.empty(len(frequent_pairs), np.int64)
    representative_rows[ranks] = rows
    return ids[representative_rows], totals[frequent_pairs]
