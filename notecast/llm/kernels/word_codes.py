"""Dictionary encoding of a batch of texts into distinct words and a stream of integer codes."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from notecast.llm.kernels.arrays import (
    flatten_bytes,
    sizes_to_offsets,
    run_start_mask,
    to_string_array,
)

# Phrases never span a delimiter; spaces and tabs only separate the words within a phrase.
PHRASE_DELIMITERS = b".,;:!?\n\v\f\r"
WORD_SEPARATORS = b" \t"
IS_PHRASE_DELIMITER = np.isin(np.arange(256), list(PHRASE_DELIMITERS))
IS_WORD_BYTE = ~np.isin(np.arange(256), list(PHRASE_DELIMITERS + WORD_SEPARATORS))
BOUNDARY_CODE = 0


def encode_words(texts: pa.Array, groups: pa.Array) -> tuple[dict, np.ndarray]:
    """Return each group's distinct words with their ``code`` and ``count``, and the code stream.

    ASCII letters are lowercased. Codes start at 1, and ``BOUNDARY_CODE`` marks a phrase delimiter
    or the end of a text.
    """
    data, offsets = flatten_bytes(pc.ascii_lower(texts))
    data = np.insert(data, offsets[1:], PHRASE_DELIMITERS[0])
    offsets = offsets + np.arange(len(offsets))
    is_word_byte = IS_WORD_BYTE[data]
    edges = np.flatnonzero(np.diff(is_word_byte, prepend=False))
    starts, ends = edges[::2], edges[1::2]
    words = to_string_array(
        data[is_word_byte], sizes_to_offsets(ends - starts)
    ).dictionary_encode()
    groups = groups.dictionary_encode()
    group_ids = groups.indices.to_numpy().repeat(
        np.diff(np.searchsorted(starts, offsets))
    )
    composite_keys = pa.array(
        group_ids.astype(np.int64) << 32 | words.indices.to_numpy()
    ).dictionary_encode()
    keys = composite_keys.dictionary.to_numpy()
    codes = composite_keys.indices.to_numpy()
    dictionary = {
        "code": np.arange(1, len(keys) + 1),
        "lang": groups.dictionary.take(keys >> 32),
        "word": words.dictionary.take(keys & 0xFFFFFFFF),
        "count": np.bincount(codes, minlength=len(keys)),
    }
    boundary_indexes = np.searchsorted(
        starts, np.flatnonzero(IS_PHRASE_DELIMITER[data])
    )
    return dictionary, np.insert(
        codes + 1, boundary_indexes[run_start_mask(boundary_indexes)], BOUNDARY_CODE
    )
