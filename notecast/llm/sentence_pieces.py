"""Encode and decode DataFrames with SentencePiece, without a shuffle."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_size,
    arrow_udf,
    col,
    make_valid_utf8,
    zeroifnull,
)
from sentencepiece import SentencePieceProcessor

from notecast.llm.kernels.arrays import slices_by_bytes, slices_by_size
from notecast.llm.kernels.viterbi import PieceCodec
from notecast.llm.steps import pack_columns, unpack_columns

SPACE_MARK = "▁"
TEXT_BYTES_PER_BATCH = 4 << 20
IDS_PER_BATCH = 1 << 20


def read_codec(model_path: str) -> PieceCodec:
    """Load a codec from the pieces and scores of a unigram or BPE model file.

    Raises ValueError if the model is lossy, i.e. it normalizes text or has no byte fallback.
    """
    model = SentencePieceProcessor(model_file=model_path)
    ids = list(range(model.get_piece_size()))
    byte_ids = model.piece_to_id([f"<0x{byte:02X}>" for byte in range(256)])
    sample = "Ａ\tB  c"
    normalized = model.normalize(sample).replace(SPACE_MARK, " ")
    if not all(model.is_byte(byte_ids)) or normalized.removeprefix(" ") != sample:
        raise ValueError(f"{model_path} needs byte fallback and no normalization")
    predicates = model.is_byte, model.is_control, model.is_unknown, model.is_unused
    special_flags = zip(*(predicate(ids) for predicate in predicates))
    pieces = [
        "" if any(flags) else piece.replace(SPACE_MARK, " ")
        for piece, flags in zip(model.id_to_piece(ids), special_flags)
    ]
    scores = model.get_score(ids)
    # BPE models store merge ranks as scores, whereas unigram models store log probabilities.
    is_bpe = all(score.is_integer() for score in scores)
    return PieceCodec(
        pieces, scores, byte_ids, is_bpe, leading_space=normalized != sample
    )


def encode_pieces(docs: DataFrame, model_path: str) -> DataFrame:
    """Tokenize ``text``, adding ``token_ids``, ``n_tokens`` and a ``round_trips`` flag.

    The ids match the SentencePiece library's, without BOS or EOS tokens. The only exception is a
    literal U+2581, which is encoded as byte tokens so that it does not decode to a space. Ties
    between paths are broken in favour of the longer final piece.

    A null text gets null ids and an empty text gets an empty array; both have 0 tokens and
    round-trip. Rows are encoded independently and without truncation. Empty input returns no rows.
    Other columns are preserved unless an output column replaces them.
    """
    # Safe to broadcast: the codec is a few megabytes regardless of table size.
    codec = docs.sparkSession.sparkContext.broadcast(read_codec(model_path))

    def encode_batch(texts: pa.Array) -> pa.StructArray:
        ids = codec.value.encode(texts)
        round_trips = pc.equal(
            codec.value.decode(ids), texts.cast(pa.binary())
        ).fill_null(True)
        return pa.StructArray.from_arrays([ids, round_trips], ["ids", "intact"])

    @arrow_udf("ids array<int>, intact boolean")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            slices = slices_by_bytes(texts, TEXT_BYTES_PER_BATCH)
            yield pa.concat_arrays([encode_batch(texts[s]) for s in slices])

    return unpack_columns(
        pack_columns(docs, encode("text").alias("result")),
        token_ids=col("result.ids"),
        n_tokens=zeroifnull(array_size("result.ids")).cast("long"),
        round_trips=col("result.intact"),
    )


def decode_pieces(encoded: DataFrame, model_path: str) -> DataFrame:
    """Decode ``token_ids`` into the ``text`` column.

    A null array decodes to null. Control, null and out-of-vocabulary ids are skipped, and invalid
    UTF-8 is replaced with U+FFFD. Rows are decoded independently and without truncation. Empty
    input returns no rows. Other columns are preserved.
    """
    codec = encoded.sparkSession.sparkContext.broadcast(read_codec(model_path))

    @arrow_udf("binary")
    def decode(token_ids: pa.Array) -> pa.Array:
        slices = slices_by_size(
            token_ids.value_lengths().fill_null(0).to_numpy(), IDS_PER_BATCH
        )
        return pa.concat_arrays([codec.value.decode(token_ids[s]) for s in slices])

    return encoded.withColumn(
        "text", make_valid_utf8(decode("token_ids").cast("string"))
    )
