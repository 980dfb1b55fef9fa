"""Tests for SentencePiece parity, encode/decode round trips and streaming Viterbi segmentation."""

import random
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.llm.corpus import (
    CLASHING_NAMES,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_clashing_columns,
)
from tillhouse.llm.chunked import get_tokenizer_path
from tillhouse.llm.queries import SENTENCE_PIECE_FILE
from tillhouse.llm.sentence_pieces import PieceDecoder, PieceEncoder, decode, encode
from tillhouse.llm.viterbi import StreamingViterbi, unigram_transition

MODEL_PATH = get_tokenizer_path(SENTENCE_PIECE_FILE)
MODEL_BYTES = Path(MODEL_PATH).read_bytes()

# Appending a trainer spec overrides the model type, so the same vocabulary loads as a unigram model.
UNIGRAM_OVERRIDE = bytes([0x12, 2, 0x18, 1])


def test_bpe_ids_match_sentencepiece():
    rng = random.Random(10)
    fragments = [
        *"aeinrst.,=-\n\t1é漢😀𓀀▁",
        " ",
        " ",
        "    ",
        "the",
        "tion",
        "<s>",
        "<0x41>",
        "======",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 60))) for _ in range(1500)]
    texts += [*EDGE_CASE_TEXTS[1:], *(char * n for char in " a=" for n in range(70))]
    texts.append(generate_text(1, 3000).replace(" ", ""))
    expected = SentencePieceProcessor(model_proto=MODEL_BYTES).encode(texts)
    assert PieceEncoder(MODEL_BYTES)(pa.array(texts)).to_pylist() == expected


def test_unigram_ids_match_sentencepiece():
    texts = [generate_text(seed, 8) for seed in range(300)]
    expected = SentencePieceProcessor(
        model_proto=MODEL_BYTES + UNIGRAM_OVERRIDE
    ).encode(texts)
    assert expected != SentencePieceProcessor(model_proto=MODEL_BYTES).encode(texts)
    assert (
        PieceEncoder(MODEL_BYTES + UNIGRAM_OVERRIDE)(pa.array(texts)).to_pylist()
        == expected
    )


@settings(deadline=None, database=None)
@given(
    st.dictionaries(st.text("ab", min_size=2, max_size=4), st.integers(-9, -1)),
    st.text("ab", max_size=80),
)
def test_streaming_viterbi_finds_optimal_segmentation(multi_char_scores, text):
    scores = {"a": -4, "b": -4, **multi_char_scores}
    best_scores = [0]
    for end in range(1, len(text) + 1):
        candidates = [(best_scores[start], text[start:end]) for start in range(end)]
        best_scores.append(
            max(
                prefix_score + scores[piece]
                for prefix_score, piece in candidates
                if piece in scores
            )
        )
    pieces = list(StreamingViterbi(scores, unigram_transition(scores)).segment(text))
    assert "".join(pieces) == text and sum(map(scores.get, pieces)) == best_scores[-1]


def test_streaming_viterbi_emits_pieces_before_end_of_input():
    scores = {"a": -2, "b": -2, "c": -2, "abc": -1}
    scored_pieces = []

    def score_transition(_: str, piece: str) -> float:
        scored_pieces.append(piece)
        return scores[piece]

    assert (
        next(StreamingViterbi(scores, score_transition).segment("abc" * 10_000))
        == "abc"
    )
    assert len(scored_pieces) < 20


def test_round_trip_preserves_text_and_extra_columns(spark):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(2, 30_000)]),
        (None, "no id"),
        (5, "one"),
    ]
    encoded_df = encode(with_clashing_columns(documents(spark, rows)), MODEL_PATH)
    decoded_rows = decode(encoded_df, MODEL_PATH).collect()
    processor = SentencePieceProcessor(model_proto=MODEL_BYTES)
    assert "text" not in encoded_df.columns
    assert [(row.doc_id, row.text) for row in decoded_rows] == rows
    assert [row.ids for row in decoded_rows] == [
        None,
        *processor.encode([text for _, text in rows[1:]]),
    ]
    assert all(row[name] == name for row in decoded_rows for name in CLASHING_NAMES)


def test_text_only_dataframe_round_trips(spark):
    text_df = documents(spark, [(1, "only text")]).select("text")
    assert decode(encode(text_df, MODEL_PATH), MODEL_PATH).first().text == "only text"


def test_decoder_handles_special_and_invalid_ids():
    (token_id,) = SentencePieceProcessor(model_proto=MODEL_BYTES).encode("the")
    id_lists = [
        [1, token_id, token_id, 2],
        [],
        None,
        [token_id, None, -7, 10**6, 0],
        [3 + 0xC3],
    ]
    decoded = PieceDecoder(MODEL_BYTES)(pa.array(id_lists, pa.list_(pa.int32())))
    assert decoded.to_pylist() == ["the the", "", None, "the" + "\ufffd" * 4, "\ufffd"]


def test_unsupported_model_type_raises():
    with pytest.raises(ValueError):
        PieceEncoder(MODEL_BYTES + UNIGRAM_OVERRIDE[:-1] + bytes([3]))


def test_empty_input_returns_no_rows(spark):
    assert decode(encode(documents(spark, []), MODEL_PATH), MODEL_PATH).collect() == []
