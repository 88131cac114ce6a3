"""Tests for the shared-prefix encoder, using the sentencepiece package as the reference."""

from __future__ import annotations

import random
import struct
from itertools import product
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from runlens.llm.corpus import PIECE_MODEL, resolve_tokenizer_path
from runlens.llm.pieces import PieceModel, decode_pieces, encode_pieces
from runlens.llm.word_cache import WordCache
from tests.llm.samples import EDGE_CASE_TEXTS, documents, generate_prose, table


@pytest.fixture(scope="module")
def path() -> str:
    return resolve_tokenizer_path(PIECE_MODEL)


@pytest.fixture(scope="module")
def library(path) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=path)


@pytest.fixture(scope="module")
def model(path) -> PieceModel:
    return PieceModel(Path(path).read_bytes())


def encode(model: PieceModel, text: str) -> list[int]:
    (packed,) = WordCache(model.encode_sorted).encode([model.marked(text)])
    return np.frombuffer(packed, "<i4").tolist()


def serialize_unigram_model(pieces: dict[str, float]) -> bytes:
    """Serialize a synthetic unigram model in the SentencePiece protobuf format."""

    def encode_field(field_number: int, value: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(value)]) + value

    def encode_entry(text: str, score: float, piece_type: int) -> bytes:
        return encode_field(
            1,
            encode_field(1, text.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
        )

    entries = [
        encode_entry("<unk>", 0, 2),
        *(encode_entry(text, score, 1) for text, score in pieces.items()),
    ]
    return b"".join(
        [
            *entries,
            encode_field(2, b"\x18\x01"),
            encode_field(3, encode_field(1, b"identity")),
        ]
    )


def test_edge_case_rows_match_sentencepiece_ids_and_round_trip(spark, path, library):
    texts = [*EDGE_CASE_TEXTS, " " * 70, "the \u2581 mark", generate_prose(1, 50_000)]
    rows = [*enumerate(texts), (3, texts[3]), (None, "no id")]
    encoded_df = encode_pieces(documents(spark, rows), path)
    expected = [(doc_id, library.encode(text or "")) for doc_id, text in rows]
    assert encoded_df.collect() == [
        (doc_id, ids, len(ids), doc_id != 12) for doc_id, ids in expected
    ]
    assert decode_pieces(encoded_df, path).collect() == [
        (doc_id, (text or "").replace("\u2581", " ")) for doc_id, text in rows
    ]
    assert encode_pieces(documents(spark, []), path).count() == 0


@settings(max_examples=300, deadline=None)
@given(text=st.text() | st.text("aeinrst  -=\n", max_size=80))
def test_bpe_model_matches_sentencepiece_on_arbitrary_text(model, library, text):
    ids = encode(model, text)
    assert ids == library.encode(text)
    assert model.decode(np.array(ids, int)) == library.decode(ids)


def test_unigram_segmentation_matches_sentencepiece():
    rng = random.Random(1)
    ngrams = [
        "".join(chars) for size in (1, 2, 3) for chars in product("abc", repeat=size)
    ]
    vocabulary = [
        "\u2581",
        *ngrams[:3],
        *rng.sample(ngrams[3:], 20),
        *(f"\u2581{ngram}" for ngram in ngrams[::3]),
    ]
    model_proto = serialize_unigram_model(
        {piece: -rng.randrange(1, 12) / 2 for piece in vocabulary}
    )
    model = PieceModel(model_proto)
    reference = SentencePieceProcessor(model_proto=model_proto)
    for _ in range(300):
        text = "".join(rng.choices("aabbcc z", k=rng.randrange(60)))
        assert encode(model, text) == reference.encode(text)


def test_scores_each_trie_node_once(model, monkeypatch):
    words = [" inter", " internal", " internet", " into"]
    scored_prefixes = []
    original_best_step = model._best_step

    def spy_best_step(word: str, end: int, *path: list) -> tuple:
        scored_prefixes.append(word[:end])
        return original_best_step(word, end, *path)

    monkeypatch.setattr(model, "_best_step", spy_best_step)
    list(model.encode_sorted(words))
    assert scored_prefixes == sorted(
        {word[: end + 1] for word in words for end in range(len(word))}
    )


def test_decodes_null_special_and_invalid_token_ids(spark, path, library):
    hello_ids = library.encode("hello")
    rows = enumerate(
        [None, [], [1, *hello_ids, 2], [*hello_ids, None, -5, 10**6], [3 + 0xFF]]
    )
    decoded_df = decode_pieces(
        table(spark, rows, "doc_id long, token_ids array<int>"), path
    )
    expected = ["", "", "hello", "hello" + " ⁇ " * 3, "\ufffd"]
    assert [row.text for row in decoded_df.collect()] == expected


def test_rejects_model_with_pieces_crossing_word_boundaries(spark, tmp_path):
    (tmp_path / "model").write_bytes(
        serialize_unigram_model({"a": -1.0, "a\u2581a": -1.0})
    )
    with pytest.raises(ValueError, match="across words"):
        encode_pieces(documents(spark, []), str(tmp_path / "model"))
