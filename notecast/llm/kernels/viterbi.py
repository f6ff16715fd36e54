"""Vectorized SentencePiece segmentation over the UTF-8 bytes of a batch of words."""

from array import array
from collections.abc import Iterator, Sequence
from functools import cached_property
from itertools import pairwise
from math import inf

import numpy as np
import pyarrow as pa

from notecast.llm.kernels.arrays import (
    to_binary_array,
    flatten_bytes,
    sizes_to_offsets,
    slices_by_size,
    run_start_mask,
)

HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
FILTER_SHIFT = np.uint64(44)
# Subtracted from the lowest piece score to get the score of an unknown character.
UNKNOWN_PENALTY = 10.0
LATTICE_CELLS = 1 << 17
# Longer words rarely share a length, so batching them would not amortize the NumPy call overhead.
BATCHED_WORD_BYTES = 256
PAIR_CACHE_SIZE = 500_009


def _hash(piece: bytes) -> int:
    value = 0
    for byte in piece:
        value = (value + byte + 1) * int(HASH_BASE) % (1 << 64)
    return value


class MergeRule(dict):
    """Caches whether BPE preserves two adjacent pieces, keyed by ``left * len(surfaces) + right``.

    A piece sequence is the BPE encoding of its text if and only if every adjacent pair is preserved.
    """

    def __init__(self, surfaces: Sequence[str], scores: dict[str, float]):
        self.surfaces, self.scores = surfaces, scores

    def _merge(self, text: str) -> list[str]:
        parts, get_score = list(text), self.scores.get
        while len(parts) > 1:
            merge_scores = [get_score(a + b, -inf) for a, b in zip(parts, parts[1:])]
            best_score = max(merge_scores)
            if best_score == -inf:
                break
            index = merge_scores.index(best_score)
            parts[index : index + 2] = [parts[index] + parts[index + 1]]
        return parts

    def __missing__(self, pair: int) -> bool:
        parts = [
            self.surfaces[piece_id] for piece_id in divmod(pair, len(self.surfaces))
        ]
        if len(self) >= PAIR_CACHE_SIZE:
            self.clear()
        is_allowed = self[pair] = self._merge("".join(parts)) == [
            part for part in parts if part
        ]
        return is_allowed

    @cached_property
    def _recent(self) -> np.ndarray:
        """Direct-mapped cache whose slots hold ``2 * pair + is_allowed``, or -1 if empty."""
        return np.full(PAIR_CACHE_SIZE, -1)

    def allows(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the ``(left, right)`` ID pairs that BPE preserves."""
        pairs = left * len(self.surfaces) + right
        entries = self._recent[pairs % PAIR_CACHE_SIZE]
        misses = np.flatnonzero(entries >> 1 != pairs)
        if len(misses):
            new_pairs, inverse = np.unique(pairs[misses], return_inverse=True)
            new_entries = 2 * new_pairs + np.fromiter(
                map(self.__getitem__, new_pairs.tolist()), bool
            )
            self._recent[new_pairs % PAIR_CACHE_SIZE], entries[misses] = (
                new_entries,
                new_entries[inverse],
            )
        return entries & 1 == 1


class PieceCodec:
    """Encodes and decodes text with a SentencePiece vocabulary.

    ``pieces`` holds the text of each ID, with literal spaces, and "" for control and byte IDs.
    A unigram model takes the highest-scoring path. BPE scores only define merge priority, so a
    BPE path is restricted to the adjacent pairs that ``MergeRule`` allows.
    """

    def __init__(
        self,
        pieces: Sequence[str],
        scores: Sequence[float],
        byte_ids: Sequence[int],
        is_bpe: bool,
        leading_space: bool,
    ):
        surfaces = [piece.encode() for piece in pieces]
        text_piece_ids = np.flatnonzero([bool(piece) for piece in pieces])
        keys = np.array(
            [_hash(surfaces[piece_id]) for piece_id in text_piece_ids], np.uint64
        )
        order = np.argsort(keys)
        self.keys = keys[order]
        self.key_ids = text_piece_ids[order]
        self.may_be_key = np.zeros(1 << 64 - int(FILTER_SHIFT), bool)
        self.may_be_key[keys >> FILTER_SHIFT] = True
        self.longest = max(map(len, surfaces))
        # No piece spans an unmarked byte pair, so it is safe to split words between those bytes.
        self.joined = np.zeros((256, 256), bool)
        self.joined[:, 0x80:0xC0] = True
        for pair in {
            pair for surface in surfaces for pair in zip(surface, surface[1:])
        }:
            self.joined[pair] = True

        scores_by_text = {
            pieces[piece_id]: scores[piece_id] for piece_id in text_piece_ids
        }
        self.rule = MergeRule(pieces, scores_by_text) if is_bpe else None
        self.scores = np.zeros(len(pieces)) if is_bpe else np.array(scores, float)
        self.byte_ids = np.array(byte_ids)
        self.byte_scores = np.full(
            256, self.scores[text_piece_ids].min() - UNKNOWN_PENALTY
        )
        self.byte_scores[0x80:0xC0] = 0
        for byte, piece_id in enumerate(byte_ids):
            surfaces[piece_id] = bytes([byte])
        self.surfaces = pa.array(surfaces, pa.binary())
        self.sizes = np.array(list(map(len, surfaces)))
        self.leading_space = leading_space

    def _probe(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the size, column and ID of each piece in ``hashes``. Row n covers n + 1 bytes."""
        candidates = np.flatnonzero(
            self.may_be_key.take((hashes >> FILTER_SHIFT).view(np.int64))
        )
        lookup_keys, (rows, columns) = hashes.take(candidates), np.divmod(
            candidates, hashes.shape[1]
        )
        indexes = np.minimum(
            np.searchsorted(self.keys, lookup_keys), len(self.keys) - 1
        )
        found = (self.keys[indexes] == lookup_keys) & (
            self.sizes[self.key_ids[indexes]] == rows + 1
        )
        return rows[found] + 1, columns[found], self.key_ids[indexes[found]]

    def _viterbi(self, byte_matrix: np.ndarray) -> np.ndarray:
        """Segment equal-length words, one per column. Return each ID at its last byte, else -1."""
        length, num_words = byte_matrix.shape
        word_indexes = np.arange(num_words)
        best_scores = np.zeros((length + 1, num_words))
        # The last piece on the best path to each position. Its size serves as the backpointer.
        last_ids = np.full((length + 1, num_words), self.byte_ids[0])
        hashes = np.zeros((min(length, self.longest) + 1, num_words), np.uint64)
        for end, byte in enumerate(byte_matrix, 1):
            max_size = min(end, self.longest)
            hashes[1 : max_size + 1] = (
                hashes[:max_size] + (byte + np.uint64(1))
            ) * HASH_BASE
            sizes, words, ids = self._probe(hashes[1 : max_size + 1])
            if self.rule is not None:
                allowed = self.rule.allows(last_ids[end - sizes, words], ids)
                sizes = sizes[allowed]
                words = words[allowed]
                ids = ids[allowed]
            # Longer pieces come first so that they win ties; the last row is the byte fallback.
            path_scores = np.full((max_size + 1, num_words), -inf)
            candidate_ids = np.empty((max_size + 1, num_words), np.int32)
            path_scores[max_size - sizes, words] = (
                best_scores[end - sizes, words] + self.scores[ids]
            )
            candidate_ids[max_size - sizes, words] = ids
            path_scores[max_size] = best_scores[end - 1] + self.byte_scores[byte]
            candidate_ids[max_size] = self.byte_ids[byte]
            best_rows = path_scores.argmax(axis=0)
            best_scores[end], last_ids[end] = (
                path_scores[best_rows, word_indexes],
                candidate_ids[best_rows, word_indexes],
            )

        path = np.full((length, num_words), -1, np.int32)
        ends = np.full(num_words, length)
        words = word_indexes
        while len(words):
            ids = path[ends - 1, words] = last_ids[ends, words]
            ends = ends - self.sizes[ids]
            ends, words = ends[ends > 0], words[ends > 0]
        return path

    def _pieces_ending(
        self, word: np.ndarray
    ) -> Iterator[list[tuple[int, int, float]]]:
        """Yield the size, ID and score of the pieces ending at each byte, shortest first."""
        chunk_size = LATTICE_CELLS // self.longest
        for chunk_start in range(0, len(word), chunk_size):
            overlap = min(chunk_start, self.longest)
            data = word[chunk_start - overlap : chunk_start + chunk_size].astype(
                np.uint64
            ) + np.uint64(1)
            hashes = np.zeros((self.longest + 1, len(data) + 1), np.uint64)
            for size in range(self.longest):
                hashes[size + 1, size + 1 :] = (
                    hashes[size, size:-1] + data[size:]
                ) * HASH_BASE
            sizes, positions, ids = self._probe(hashes[1:, overlap + 1 :])
            order = np.argsort(positions, kind="stable")
            pieces = list(
                zip(
                    *(
                        values[order].tolist()
                        for values in (sizes, ids, self.scores[ids])
                    )
                )
            )
            bounds = sizes_to_offsets(
                np.bincount(positions, minlength=len(data) - overlap)
            )
            yield from (pieces[start:stop] for start, stop in pairwise(bounds.tolist()))

    def _viterbi_alone(self, word: np.ndarray) -> np.ndarray:
        """Segment one long word like ``_viterbi``, vectorizing lookups across byte positions."""
        byte_ids = self.byte_ids.tolist()
        byte_scores = self.byte_scores.tolist()
        best_scores = array("d", [0])
        last_ids = array("i", byte_ids[:1])
        rule, vocab_size = self.rule, len(self.sizes)
        for byte, pieces in zip(word.tobytes(), self._pieces_ending(word)):
            best_score = best_scores[-1] + byte_scores[byte]
            best_id = byte_ids[byte]
            for size, piece_id, score in pieces:
                path_score = best_scores[-size] + score
                if path_score >= best_score and (
                    rule is None or rule[last_ids[-size] * vocab_size + piece_id]
                ):
                    best_score, best_id = path_score, piece_id
            best_scores.append(best_score)
            last_ids.append(best_id)

        path = np.full(len(word), -1, np.int32)
        end = len(word)
        while end:
            path[end - 1] = last_ids[end]
            end -= self.sizes[last_ids[end]]
        return path

    def _segment(self, words: pa.Array) -> pa.ListArray:
        """Return the piece IDs of each word, batching words of equal length."""
        data, offsets = flatten_bytes(words)
        lengths = np.diff(offsets)
        order = np.argsort(lengths)
        ids = np.empty(len(data), np.int32)
        for bucket in np.split(
            order, np.flatnonzero(run_start_mask(lengths[order]))[1:]
        ):
            if len(bucket) and lengths[bucket[0]] > BATCHED_WORD_BYTES:
                for start, stop in zip(offsets[bucket], offsets[bucket + 1]):
                    ids[start:stop] = self._viterbi_alone(data[start:stop])
                continue
            for batch in slices_by_size(lengths[bucket], LATTICE_CELLS):
                positions = (
                    np.arange(lengths[bucket[0]])[:, None] + offsets[bucket[batch]]
                )
                ids[positions] = self._viterbi(data[positions])
        return pa.ListArray.from_arrays(
            sizes_to_offsets(ids >= 0)[offsets], ids[ids >= 0]
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode texts as piece IDs, preserving nulls. Each distinct word is segmented once."""
        data, offsets = flatten_bytes(texts)
        if self.leading_space:
            non_empty = np.diff(offsets) > 0
            data = np.insert(data, offsets[:-1][non_empty], ord(" "))
            offsets = offsets + sizes_to_offsets(non_empty)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self.joined.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[offsets] = True
        bounds = np.flatnonzero(is_boundary)
        words = to_binary_array(data, bounds).dictionary_encode()
        ids = self._segment(words.dictionary).take(words.indices)
        starts = ids.offsets.take(np.searchsorted(bounds, offsets))
        return pa.ListArray.from_arrays(starts, ids.values, mask=texts.is_null())

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each ID list to bytes, preserving null lists. Null and unknown IDs are skipped."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        valid_ids = pa.array(ids, mask=(ids < 0) | (ids >= len(self.sizes)))
        data, piece_offsets = flatten_bytes(self.surfaces.take(valid_ids))
        offsets = piece_offsets[
            sizes_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        ]
        if self.leading_space:
            first_bytes = np.append(data, np.uint8(0))[offsets[:-1]]
            has_space = (np.diff(offsets) > 0) & (first_bytes == ord(" "))
            data = np.delete(data, offsets[:-1][has_space])
            offsets = offsets - sizes_to_offsets(has_space)
        row_indexes = pa.array(
            np.arange(len(id_lists)), mask=id_lists.is_null().to_numpy(False)
        )
        return to_binary_array(data, offsets).take(row_indexes)
