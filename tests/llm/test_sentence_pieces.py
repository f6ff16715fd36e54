import random
from functools import cache
from unittest import mock

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from notecast.llm import queries
from notecast.llm.kernels import viterbi
from notecast.llm.kernels.viterbi import PieceCodec
from notecast.llm.sentence_pieces import decode_pieces, encode_pieces, read_codec
from notecast.llm.vocabularies import vocabulary_path
from tests.llm import support
from tests.llm.support import documents
from tests.support import by_hand

TEXT_FRAGMENTS = [
    *" \n\t-=.aeé世🙂𓀀1",
    "   ",
    " " * 9,
    "the",
    "tion",
    "----",
    "<s>",
    "<0x41>",
    "привет",
]
texts = st.lists(
    st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=3), max_size=25
).map("".join)


@pytest.fixture(scope="module")
def model_path() -> str:
    return vocabulary_path(queries.SENTENCEPIECE_MODEL_FILE)


@pytest.fixture(scope="module")
def codec(model_path) -> PieceCodec:
    return read_codec(model_path)


@pytest.fixture(scope="module")
def library(model_path) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=model_path)


def encode_as_long_words(codec: PieceCodec, batch: list[str]) -> pa.ListArray:
    """Encode every word through the long-word code path, scanning five bytes at a time."""
    with mock.patch.multiple(
        viterbi, BATCHED_WORD_BYTES=0, LATTICE_CELLS=5 * codec.longest
    ):
        return codec.encode(pa.array(batch))


@given(batch=st.lists(texts, min_size=1, max_size=8))
@settings(deadline=None, max_examples=200)
def test_token_ids_match_sentencepiece_and_round_trip(codec, library, batch):
    ids = codec.encode(pa.array(batch))
    assert codec.decode(ids).to_pylist() == [text.encode() for text in batch]
    for text, actual in zip(batch, ids.to_pylist()):
        assert "▁" in text or actual == library.encode(text)
    assert encode_as_long_words(codec, batch) == ids


@pytest.mark.parametrize("letters", ["a", " ", "-", "acgt", "ант"])
def test_very_long_words_match_sentencepiece(codec, library, letters):
    word = "".join(random.Random(1).choices(letters, k=100_003))
    batch = [word, "short words", word[:255], word[:256], word[1:257]]
    assert codec.encode(pa.array(batch)).to_pylist() == library.encode(batch)


@given(
    st.dictionaries(
        st.text("aé ", min_size=2, max_size=4), st.floats(-9, -1), max_size=15
    ),
    st.lists(st.text("aé ", max_size=14), min_size=1, max_size=6),
)
@settings(deadline=None)
def test_unigram_segmentation_maximizes_score(multi_char_scores, batch):
    scores = multi_char_scores | {"a": -4.5, "é": -5.5, " ": -3.5}
    pieces = [""] * 256 + list(scores)
    piece_scores = [0] * 256 + list(scores.values())
    unigram = PieceCodec(
        pieces, piece_scores, range(256), is_bpe=False, leading_space=False
    )

    @cache
    def best_score(text: str) -> float:
        candidates = (
            s + best_score(text[len(p) :])
            for p, s in scores.items()
            if text.startswith(p)
        )
        return max(candidates, default=0)

    for text, ids in zip(batch, unigram.encode(pa.array(batch)).to_pylist()):
        assert "".join(pieces[piece_id] for piece_id in ids) == text
        assert sum(piece_scores[piece_id] for piece_id in ids) == pytest.approx(
            best_score(text)
        )
    assert encode_as_long_words(unigram, batch) == unigram.encode(pa.array(batch))


def test_tie_break_prefers_longer_last_piece():
    pieces = [""] * 256 + ["a", "aa"]
    scores = [0] * 256 + [-1, -2]
    unigram = PieceCodec(pieces, scores, range(256), is_bpe=False, leading_space=False)
    assert unigram.encode(pa.array(["aaa"])).to_pylist() == [[256, 257]]
    assert encode_as_long_words(unigram, ["aaa"]).to_pylist() == [[256, 257]]


def test_handles_edge_case_rows(spark, model_path, library):
    docs = documents(
        spark, [*support.EDGE_CASE_TEXTS, (None, " a ▁b"), (None, " a ▁b")]
    )
    encoded = encode_pieces(support.with_conflicting_columns(docs), model_path)
    rows = encoded.collect()
    support.assert_conflicting_columns_preserved(rows)
    assert all(
        row.round_trips and row.n_tokens == len(row.token_ids or []) for row in rows
    )
    assert [row.token_ids for row in rows[:7]] == [
        None,
        *library.encode(support.EDGE_CASE_TEXTS[1:]),
    ]
    decoded = decode_pieces(encoded.drop("text"), model_path)
    assert decoded.select(*docs.columns).collect() == docs.collect()


def test_decode_handles_edge_case_ids(spark, model_path, library):
    word_id = library.encode("the")[0]
    lead_byte_id = library.piece_to_id("<0xC3>")
    rows = [
        ([1, word_id, None, -4, 10**6, word_id, 2],),
        ([lead_byte_id],),
        ([],),
        (None,),
    ]
    decoded = decode_pieces(
        support.table(spark, rows, "token_ids array<int>"), model_path
    )
    assert [row.text for row in decoded.collect()] == ["the the", "\ufffd", "", None]


def test_handles_empty_input(spark, model_path):
    encoded = encode_pieces(documents(spark, []), model_path)
    assert decode_pieces(encoded, model_path).collect() == []


def test_query_matches_sentencepiece(spark, sample_folder, library):
    result = queries.piece_ids(spark, sample_folder)
    plan = support.get_executed_plan(result)
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
    docs = by_hand.table(sample_folder, "documents")
    expected = {doc["doc_id"]: library.encode(doc["text"]) for doc in docs}
    assert {row.doc_id: row.token_ids for row in result.collect()} == expected
