"""Locate and load tokenizer files. Files are read once, on the driver."""

import base64
import os
from pathlib import Path

from sentencepiece import SentencePieceProcessor


def vocabulary_path(name: str) -> str:
    """Return the path of a file in the directory set by the TOKENIZER_DIR environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a byte-level BPE vocabulary file with one Base64 token and its rank per line."""
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}


def decode_byte_level_vocabulary(vocabulary: dict[str, int]) -> list[bytes]:
    """Decode a byte-level vocabulary into a list of token bytes indexed by token id.

    The vocabulary represents visible Latin-1 characters as themselves and maps the remaining bytes
    to consecutive code points starting at U+0100.
    """
    escaped_bytes = [
        byte for byte in range(256) if not chr(byte).isprintable() or chr(byte) == " "
    ]
    codepoint_to_byte = dict(enumerate(escaped_bytes, 256))
    token_bytes = [b""] * (max(vocabulary.values()) + 1)
    for token, token_id in vocabulary.items():
        token_bytes[token_id] = token.translate(codepoint_to_byte).encode(
            "latin-1", "replace"
        )
    return token_bytes


def decode_sentencepiece_vocabulary(model: SentencePieceProcessor) -> list[bytes]:
    """Decode a SentencePiece vocabulary into a list of token bytes indexed by token id.

    U+2581 decodes to a space and ``<0xHH>`` to a single byte.
    """
    ids = list(range(model.get_piece_size()))
    return [
        bytes.fromhex(piece[3:5]) if is_byte else piece.replace("\u2581", " ").encode()
        for piece, is_byte in zip(model.id_to_piece(ids), model.is_byte(ids))
    ]
