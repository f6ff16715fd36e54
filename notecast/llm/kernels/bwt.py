"""Build and merge multi-string Burrows-Wheeler transforms (Holt and McMillan, 2014).

A BWT has one *row* per suffix, in sorted order, storing the byte that precedes the suffix. The
empty suffixes come first, one per string.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from notecast.llm.kernels.arrays import sizes_to_offsets, ranges, run_start_mask


class BwtShard(NamedTuple):
    """The BWT symbol of each row, and the row of each full string (its symbol is a placeholder)."""

    symbols: np.ndarray
    whole_rows: np.ndarray


class MergedBwt(NamedTuple):
    """The BWT symbol, string index and length of each suffix across all shards, in sorted order.

    ``common`` is the length of the longest common prefix (LCP) with the previous suffix, capped at
    the merge depth.
    """

    symbols: np.ndarray
    string: np.ndarray
    length: np.ndarray
    common: np.ndarray


def _forward_fill(mask: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Forward-fill from the positions set in ``mask``. ``values`` must be non-decreasing."""
    return np.maximum.accumulate(values * mask)


def _build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling. ``text`` must end with a unique integer."""
    symbol_bits = max(int(text.max()).bit_length(), 1)
    depth = 63 // symbol_bits
    padded = np.append(text, np.zeros(depth, np.int64))
    keys = text.copy()
    for offset in range(1, depth):
        keys <<= symbol_bits
        keys |= padded[offset : offset + len(text)]
    suffix_array = np.empty_like(text)
    rank = np.empty_like(text)
    positions = tied = np.arange(len(text))
    while len(tied):
        by_key = np.argsort(keys)
        tied = tied[by_key]
        is_run_start = run_start_mask(keys[by_key])
        suffix_array[positions] = tied
        rank[tied] = _forward_fill(is_run_start, positions)
        unresolved = np.flatnonzero(~(is_run_start & np.append(is_run_start[1:], True)))
        tied = tied[unresolved]
        positions = positions[unresolved]
        keys = rank[tied] * len(text) + rank[tied + depth]
        depth *= 2
    return suffix_array


def compute_bwt(data: np.ndarray, offsets: np.ndarray) -> BwtShard:
    """Compute the BWT of the strings in one shard."""
    num_strings = len(offsets) - 1
    text = np.insert(
        data.astype(np.int64) + num_strings, offsets[1:], np.arange(num_strings)
    )
    symbols = text[_build_suffix_array(text) - 1]
    sentinel_rows = np.flatnonzero(symbols < num_strings)
    whole_rows = sentinel_rows[np.argsort((symbols[sentinel_rows] + 1) % num_strings)]
    return BwtShard(np.maximum(symbols - num_strings, 0).astype(np.uint8), whole_rows)


def _lf_mapping(shard: BwtShard, first_row: int) -> np.ndarray:
    """Return the LF mapping from each row to that of the suffix one byte longer, or -1 if none."""
    lf = np.zeros(len(shard.symbols), np.int64)
    lf[shard.whole_rows] = -1
    rows = np.flatnonzero(lf == 0)
    by_symbol = rows[np.argsort(shard.symbols[rows], kind="stable")]
    lf[by_symbol] = first_row + np.arange(len(shard.whole_rows), len(lf))
    return lf


def _refine_interleave(
    symbols: np.ndarray, lf: np.ndarray, empty_suffix_rows: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the rows of all shards interleaved by their first ``depth`` bytes, and the LCP array.

    Rows with the same prefix so far form a block. Each pass prepends every row's symbol, sorting
    the extended suffixes one byte deeper; the pass in which two adjacent rows diverge gives their
    LCP length. Only blocks that have just split can split others, so the rest are skipped.
    """

    def argsort_extendable(rows: np.ndarray) -> np.ndarray:
        extendable = np.flatnonzero(lf[rows] >= 0)
        return extendable[np.argsort(symbols[rows[extendable]], kind="stable")]

    positions = np.arange(len(symbols))
    order = argsort_extendable(positions)
    rows = np.concatenate([empty_suffix_rows, lf[order]])
    is_block_start = np.concatenate(
        [positions[: len(empty_suffix_rows)] == 0, run_start_mask(symbols[order])]
    )
    interleave = rows.copy()
    lcp = np.where(is_block_start, 0, depth).astype(np.int32)
    block_by_row = np.empty_like(positions)
    for prefix_length in range(1, depth):
        blocks = block_by_row[rows] = _forward_fill(is_block_start, positions)
        order = argsort_extendable(rows)
        rows = lf[rows[order]]
        is_block_start = run_start_mask(blocks[order])
        old_blocks = block_by_row[rows]
        was_block_start = run_start_mask(old_blocks)
        split_points = np.flatnonzero(is_block_start & ~was_block_start)
        if not len(split_points):
            break
        bounds = np.append(np.flatnonzero(was_block_start), len(rows))
        split_blocks = np.cumsum(was_block_start)[split_points] - 1
        lcp[old_blocks[split_points] + split_points - bounds[split_blocks]] = (
            prefix_length
        )
        split_blocks = split_blocks[run_start_mask(split_blocks)]
        starts = bounds[split_blocks]
        sizes = bounds[split_blocks + 1] - bounds[split_blocks]
        active = ranges(starts, sizes)
        positions = active + np.repeat(old_blocks[starts] - starts, sizes)
        rows, is_block_start = rows[active], (is_block_start | was_block_start)[active]
        interleave[positions] = rows
    return interleave, lcp


def _locate_suffixes(
    lf: np.ndarray, empty_suffix_rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's string index and suffix length by traversing all strings backwards."""
    string_ids = np.empty(len(lf), np.int32)
    lengths = np.empty(len(lf), np.int32)
    rows = empty_suffix_rows
    active_ids = np.arange(len(empty_suffix_rows))
    suffix_length = 0
    while len(rows):
        string_ids[rows], lengths[rows] = active_ids, suffix_length
        rows = lf[rows]
        rows, active_ids, suffix_length = (
            rows[rows >= 0],
            active_ids[rows >= 0],
            suffix_length + 1,
        )
    return string_ids, lengths


def merge(shards: Sequence[BwtShard], depth: int) -> MergedBwt:
    """Merge BWTs to ``depth`` bytes without the source text. Strings are numbered across shards."""
    shard_offsets = sizes_to_offsets([len(shard.symbols) for shard in shards])[:-1]
    symbols = np.concatenate([shard.symbols for shard in shards])
    lf = np.concatenate(list(map(_lf_mapping, shards, shard_offsets)))
    empty_suffix_rows = ranges(
        shard_offsets, np.array([len(shard.whole_rows) for shard in shards])
    )
    interleave, lcp = _refine_interleave(symbols, lf, empty_suffix_rows, depth)
    string_ids, lengths = (
        values[interleave] for values in _locate_suffixes(lf, empty_suffix_rows)
    )
    # Identical suffixes never diverge, however short, so cap the LCP at the suffix length.
    return MergedBwt(symbols[interleave], string_ids, lengths, np.minimum(lcp, lengths))


def find_repeated_ranges(
    merged: MergedBwt, copies: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the string index, start and end offset of each run of repeated ``depth``-byte windows.

    Suffixes that start with the same window form an interval. The window is repeated if the
    ``copies`` counts of their strings sum to at least two.
    """
    interval_ids = np.cumsum(merged.common < depth)
    occurrences = np.bincount(interval_ids, copies[merged.string])
    repeated_rows = np.flatnonzero(
        (occurrences[interval_ids] > 1) & (merged.length >= depth)
    )
    offsets = sizes_to_offsets(np.bincount(merged.string))
    is_repeated = np.zeros(len(interval_ids), bool)
    is_repeated[
        offsets[merged.string[repeated_rows] + 1] - 1 - merged.length[repeated_rows]
    ] = True
    starts, stops = np.flatnonzero(np.diff(is_repeated, prepend=False)).reshape(-1, 2).T
    string_ids = np.searchsorted(offsets, starts, "right") - 1
    return (
        string_ids,
        starts - offsets[string_ids],
        stops - offsets[string_ids] + depth - 1,
    )
