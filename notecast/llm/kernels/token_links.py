"""Align the tokens that two tokenizers produce for the same words."""

from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from notecast.llm.kernels.arrays import (
    flatten_bytes,
    sizes_to_offsets,
    ranges,
    run_start_mask,
    to_string_array,
)

# Code points with the Unicode White_Space property.
WHITESPACE_CODE_POINTS = [
    *(*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680),
    *(*range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000),
]
SPACE_BYTE = ord(" ")


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of words and each text's offset into it.

    Each non-empty text is prefixed with a space, then split before every space that follows a
    non-whitespace character. Both tokenizer types end a token there regardless of context.
    """
    data, offsets = flatten_bytes(texts)
    is_nonempty = np.diff(offsets) > 0
    data = np.insert(data, offsets[:-1][is_nonempty], SPACE_BYTE)
    offsets = offsets + sizes_to_offsets(is_nonempty)
    space_indices = np.flatnonzero(data == SPACE_BYTE)
    prev_bytes = np.zeros(len(space_indices), np.int64)
    whitespace_bytes = [chr(code).encode() for code in WHITESPACE_CODE_POINTS]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[space_indices] = True
    for size in (1, 2, 3):
        prev_bytes |= data.take(space_indices - size, mode="clip").astype(
            np.int64
        ) << 8 * (size - 1)
        codes = [
            int.from_bytes(space) for space in whitespace_bytes if len(space) == size
        ]
        is_boundary[space_indices[np.isin(prev_bytes, codes)]] = False
    is_boundary[offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    return to_string_array(data, word_offsets), np.searchsorted(word_offsets, offsets)


class Tokens(NamedTuple):
    """A flat array of token ids for consecutive words, with each word's offset into it."""

    ids: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, id_lists: list[list[int]]) -> "Tokens":
        offsets = sizes_to_offsets(
            np.fromiter(map(len, id_lists), np.int64, len(id_lists))
        )
        return cls(
            np.fromiter(chain.from_iterable(id_lists), np.int32, offsets[-1]), offsets
        )

    def spell(self, vocabulary: pa.Array) -> pa.Array:
        """Decode each word's tokens to bytes."""
        token_bytes = pa.LargeListArray.from_arrays(
            self.offsets, vocabulary.take(self.ids)
        )
        return pc.binary_join(token_bytes, pa.scalar(b"", vocabulary.type))

    def only(self, mask: np.ndarray) -> "Tokens":
        """Return a copy with empty token lists for the words where ``mask`` is false."""
        sizes = np.diff(self.offsets) * mask
        return Tokens(
            self.ids[ranges(self.offsets[:-1], sizes)], sizes_to_offsets(sizes)
        )

    def ends(self, vocabulary: pa.Array) -> np.ndarray:
        """Return the end byte offset of each token."""
        return np.cumsum(
            pc.binary_length(vocabulary).to_numpy()[self.ids], dtype=np.int64
        )


def join_strings(values: pa.Array, offsets: np.ndarray, separator: str) -> pa.Array:
    """Join the ``values`` between each pair of consecutive ``offsets`` into one string."""
    lists = pa.LargeListArray.from_arrays(offsets, values.cast(pa.large_string()))
    return pc.binary_join(lists, pa.scalar(separator, pa.large_string()))


def align_words(
    words: pa.Array, a: Tokens, a_vocab: pa.Array, b: Tokens, b_vocab: pa.Array
) -> pa.RecordBatch:
    """Align two tokenizations and return one row per word.

    Each row has an ``intact`` flag, token, group and link counts, ``groups`` and ``links``. A link
    packs the A token id into the high 32 bits and the B token id into the low 32 bits. If either
    tokenization does not decode back to the word, ``intact`` is false and the word has no tokens.
    """
    word_bytes = words.cast(pa.large_binary())
    round_trips = pc.and_(
        pc.equal(a.spell(a_vocab), word_bytes), pc.equal(b.spell(b_vocab), word_bytes)
    )
    a, b = (tokens.only(round_trips.to_numpy(False)) for tokens in (a, b))
    a_ends, b_ends = a.ends(a_vocab), b.ends(b_vocab)
    # Each span between consecutive merged end offsets is the overlap of exactly one token pair.
    ends = np.sort(np.concatenate([a_ends, b_ends]), kind="stable")
    ends = ends[run_start_mask(ends)]
    a_indices = np.searchsorted(a_ends, ends)
    b_indices = np.searchsorted(b_ends, ends)
    links = a.ids[a_indices].astype(np.int64) << 32 | b.ids[b_indices]
    link_offsets = np.searchsorted(a_indices, a.offsets)
    group_ends = np.flatnonzero(a_ends[a_indices] == b_ends[b_indices])
    group_offsets = np.searchsorted(group_ends, link_offsets)
    joined_ids = [
        join_strings(pa.array(tokens.ids), np.append(0, indices[group_ends] + 1), ",")
        for tokens, indices in ((a, a_indices), (b, b_indices))
    ]
    groups = pc.binary_join_element_wise(*joined_ids, pa.scalar("|", pa.large_string()))
    return pa.record_batch(
        {
            "intact": round_trips,
            "n_a": np.diff(a.offsets),
            "n_b": np.diff(b.offsets),
            "n_groups": np.diff(group_offsets),
            "n_links": np.diff(link_offsets),
            "groups": join_strings(groups, group_offsets, ";"),
            "links": pa.LargeListArray.from_arrays(link_offsets, links),
        }
    )
