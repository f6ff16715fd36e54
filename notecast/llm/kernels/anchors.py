"""Split strings into pieces so that identical windows fall in pieces with the same anchor.

The *anchor* of a window is its minimizer (Roberts et al., 2004): the minimum hash of its
fixed-length substrings. A *piece* covers consecutive windows that have the same anchor.
"""

from typing import NamedTuple

import numpy as np

from notecast.llm.kernels.arrays import mix64, ranges, run_start_mask


class Pieces(NamedTuple):
    """The string index, start offset, byte length and anchor of each piece.

    ``recurs`` flags pieces whose anchor occurs twice in a way that allows duplicate windows within
    the piece.
    """

    string: np.ndarray
    start: np.ndarray
    size: np.ndarray
    anchor: np.ndarray
    recurs: np.ndarray


def _rolling_reduce(values: np.ndarray, span: int, width: int, combine) -> np.ndarray:
    """Extend a rolling aggregate from windows of ``span`` positions to ``width`` by doubling."""
    while span < width:
        step = min(span, width - span)
        values = combine(values[:-step], values[step:])
        span += step
    return values


def _substring_hashes(data: np.ndarray, width: int) -> np.ndarray:
    word_bytes = 8 if width >= 8 else 1
    words = np.ndarray(
        len(data) - word_bytes + 1, f"<u{word_bytes}", data, strides=(1,)
    )
    return mix64(
        _rolling_reduce(
            words.astype(np.uint64), word_bytes, width, lambda a, b: mix64(a) + b
        )
    )


def cut_pieces(
    data: np.ndarray, offsets: np.ndarray, window: int, anchor_bytes: int
) -> Pieces:
    """Split strings into pieces that cover each window exactly once.

    Every string must be at least ``window`` bytes long.
    """
    hashes_per_window = window - anchor_bytes + 1
    hashes = _substring_hashes(data, anchor_bytes)
    anchors = _rolling_reduce(hashes, 1, hashes_per_window, np.minimum)
    start_limits = offsets[1:] - window + 1
    is_run_start = np.append(run_start_mask(anchors), True)
    is_run_start[offsets[:-1]] = is_run_start[start_limits] = True
    run_bounds = np.flatnonzero(is_run_start)
    string_ids = np.searchsorted(offsets, run_bounds[:-1], "right") - 1

    # Skip runs that cross a string boundary. Split long runs, as in "ababab", into several pieces.
    piece_counts = np.where(
        run_bounds[:-1] < start_limits[string_ids],
        -(-np.diff(run_bounds) // hashes_per_window),
        0,
    )
    run_ids = np.repeat(np.arange(len(piece_counts)), piece_counts)
    starts = run_bounds[run_ids] + hashes_per_window * ranges(
        np.zeros_like(piece_counts), piece_counts
    )
    stops = np.minimum(starts + hashes_per_window, run_bounds[run_ids + 1])

    # Between two identical windows, the minimizer slides out without the anchor value changing.
    recurrences = np.flatnonzero(
        (hashes[: len(anchors)] == anchors) & ~is_run_start[1:]
    )
    return Pieces(
        string_ids[run_ids],
        starts - offsets[string_ids[run_ids]],
        stops - starts + window - 1,
        anchors[starts].view(np.int64),
        np.searchsorted(recurrences, stops) > np.searchsorted(recurrences, starts),
    )
