"""SentencePiece encoding and decoding, using a shared-prefix Viterbi search to encode.

Each task sorts its distinct uncached words, including their leading space markers. Sorted order is
a depth-first traversal of their trie: the forward scores on the path to the current node are kept
on a stack, so each word only computes scores beyond its common prefix with the previous word.

For a unigram model, a path's score is the sum of its piece scores. BPE scores are merge ranks and
cannot be summed meaningfully, so a transition is valid only if BPE merging would reproduce its two
pieces. Exactly one path has only valid transitions: the one BPE produces (Berglund and van der
Merwe, "Formalizing BPE tokenization", 2023). In both cases the ids match the model's own encoding.

The sentencepiece package is only used to read the vocabulary and normalize text. No shuffle is
required.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import pairwise
from sys import intern

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from runlens.llm.files import read_model
from runlens.llm.frames import encode_utf8
from runlens.llm.tasks import map_rows, chunk_rows
from runlens.llm.word_cache import WordCache

SPACE_MARK = "\u2581"

# In memory the marker is stored as a plain space, which keeps most words at one byte per character.
_MARKED_WORD_PATTERN = re.compile(" +[^ ]*|[^ ]+")
_CHUNK_BYTES = 1 << 22
_STEP_CACHE_SIZE = 1 << 19
_TAIL_CACHE_SIZE = 1 << 17
_UNKNOWN_PENALTY = 10.0
_UNKNOWN_SURFACE = " \u2047 "

# Protobuf field numbers and enum values used in the model file.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_PIECE_TYPE, _MODEL_TYPE, _ADDS_PREFIX, _TRIMS_SPACES = 3, 3, 3, 4
_UNIGRAM, _BPE = 1, 2
_USER_DEFINED, _UNUSED = 4, 5

# Viterbi state of a prefix: best score, last piece on that path, longest suffix starting a piece.
_Node = tuple[float, str, str]


def encode_pieces(docs: DataFrame, model_path: str) -> DataFrame:
    """Tokenize the ``text`` of every row and check that it round-trips through decoding.

    Returns ``doc_id``, ``token_ids``, ``n_tokens`` and ``round_trip``, which is false when the
    encoding is lossy, for example when the text contains the space marker itself.

    A null or empty text has no tokens. Texts and words are never truncated. Ties go to the path
    with the longest last piece. Every row gets a result, including duplicates and rows with a null
    id. Other columns are ignored, and empty input returns no rows.
    """
    model_file = _broadcast_model(docs.sparkSession, model_path)

    def encode_partition(rows: Iterator[tuple[int, bytes]]) -> Iterator[tuple]:
        model = PieceModel(model_file.value)
        cache = WordCache(model.encode_sorted)
        for chunk in chunk_rows(rows, _CHUNK_BYTES):
            texts = [text.decode(errors="replace") for _, text in chunk]
            packed_ids = cache.encode([model.marked(text) for text in texts])
            for (doc_id, _), text, ids in zip(chunk, texts, packed_ids):
                ids = np.frombuffer(ids, "<i4")
                yield doc_id, ids, len(ids), model.decode(ids) == text
        model.forget()

    texts_df = docs.select(F.col("doc_id").cast("long"), encode_utf8("text"))
    schema = "doc_id long, token_ids array<int>, n_tokens long, round_trip boolean"
    return map_rows(texts_df, encode_partition, schema)


def decode_pieces(encoded: DataFrame, model_path: str) -> DataFrame:
    """Decode each row's ``token_ids``, returning ``doc_id`` and ``text``.

    A null array decodes to an empty string. Control ids are skipped. Null or out-of-vocabulary ids
    decode as the unknown piece, and invalid UTF-8 bytes become replacement characters.
    """
    model_file = _broadcast_model(encoded.sparkSession, model_path)

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = PieceModel(model_file.value)
        for batch in batches:
            texts = (
                model.decode(ids.values.fill_null(-1).to_numpy()) for ids in batch[1]
            )
            yield pa.record_batch(
                [batch[0], pa.array(texts, pa.string())], ["doc_id", "text"]
            )

    ids = F.coalesce(F.col("token_ids").cast("array<int>"), F.array())
    tokens_df = encoded.select(F.col("doc_id").cast("long"), ids.alias("token_ids"))
    return tokens_df.mapInArrow(decode_partition, "doc_id long, text string")


class PieceModel:
    """A unigram or BPE model whose pieces do not cross word boundaries."""

    def __init__(self, model_file: bytes) -> None:
        self._library = processor = SentencePieceProcessor(model_proto=model_file)
        all_ids = list(range(processor.get_piece_size()))
        pieces = [
            piece.replace(SPACE_MARK, " ") for piece in processor.id_to_piece(all_ids)
        ]
        scores = processor.get_score(all_ids)
        is_byte = processor.is_byte(all_ids)
        is_control = processor.is_control(all_ids)
        self._unknown = processor.unk_id()
        normal_ids = [
            n
            for n in all_ids
            if not (is_byte[n] or is_control[n] or n == self._unknown)
        ]
        self._scores = {pieces[n]: scores[n] for n in normal_ids}
        self._ids = {pieces[n]: _pack_uint32(n) for n in normal_ids}
        self._byte_ids = {int(pieces[n][3:5], 16): n for n in all_ids if is_byte[n]}
        self._unknown_score = min(self._scores.values(), default=0.0) - _UNKNOWN_PENALTY
        self._openings = {
            piece[: i + 1] for piece in self._scores for i in range(len(piece))
        }

        self._surfaces = np.full(len(pieces), b"", object)
        self._surfaces[self._unknown] = _UNKNOWN_SURFACE.encode()
        for token_id in normal_ids:
            self._surfaces[token_id] = pieces[token_id].encode()
        for byte, token_id in self._byte_ids.items():
            self._surfaces[token_id] = bytes([byte])
        self._marked = {n for n in normal_ids if pieces[n].startswith(" ")}

        model_fields = dict(_iter_protobuf_fields(model_file))
        self._is_bpe = (
            dict(_iter_protobuf_fields(model_fields.get(_TRAINER, b""))).get(
                _MODEL_TYPE
            )
            == _BPE
        )
        normalizer_spec = dict(
            _iter_protobuf_fields(model_fields.get(_NORMALIZER, b""))
        )
        self._drops_first_mark = normalizer_spec.get(
            _ADDS_PREFIX, 1
        ) or normalizer_spec.get(_TRIMS_SPACES, 1)

        self._arrivals = lru_cache(_TAIL_CACHE_SIZE)(self._pieces_ending)
        self._merges = lru_cache(_TAIL_CACHE_SIZE)(self._merge_alone)
        self._is_open = lru_cache(_STEP_CACHE_SIZE)(self._stay_apart)

    def marked(self, text: str) -> str:
        """Normalize a text, writing space markers as spaces. Each run of them starts a word."""
        return self._library.normalize(text).replace(SPACE_MARK, " ")

    def encode_sorted(self, words: Sequence[str]) -> Iterator[bytes]:
        """Yield each word's ids as little-endian int32 bytes. Sort words for best prefix reuse."""
        path, prev_word = [(0.0, "", "")], ""
        for word in words:
            prefix_len = 0
            for char, prev_char in zip(word, prev_word):
                if char != prev_char:
                    break
                prefix_len += 1
            del path[prefix_len + 1 :]
            for end in range(prefix_len + 1, len(word) + 1):
                path.append(self._best_step(word, end, path))
            ids, end, prev_word = [], len(word), word
            while end:
                _, piece, _ = path[end]
                ids.append(self._ids.get(piece) or self._spell(piece, ids))
                end -= len(piece)
            yield b"".join(reversed(ids))

    def decode(self, ids: np.ndarray) -> str:
        """Decode token ids to text."""
        ids = np.where((ids >= 0) & (ids < len(self._surfaces)), ids, self._unknown)
        text = b"".join(self._surfaces[ids].tolist()).decode(errors="replace")
        first_id = next(
            (token_id for token_id in ids if self._surfaces[token_id]), None
        )
        return text[1:] if self._drops_first_mark and first_id in self._marked else text

    def forget(self) -> None:
        """Clear the LRU caches now, as the garbage collector would free them much later."""
        for cached_fn in (self._arrivals, self._merges, self._is_open):
            cached_fn.cache_clear()

    def _best_step(self, word: str, end: int, path: list[_Node]) -> _Node:
        """Select the best piece ending at ``end``, given the nodes of all shorter prefixes."""
        suffix, pieces = self._arrivals(path[-1][2] + word[end - 1])
        best = -math.inf, word[end - 1], suffix
        for piece, score in pieces:
            forward_score, prev_piece, _ = path[end - len(piece)]
            if self._is_bpe:
                if self._is_open(prev_piece, piece):
                    return forward_score + score, piece, suffix
            elif forward_score + score > best[0]:
                best = forward_score + score, piece, suffix
        return best

    def _pieces_ending(self, text: str) -> tuple[str, list[tuple[str, float]]]:
        """Return the longest suffix that starts a piece, and the pieces that ``text`` ends with.

        Pieces are listed longest first, with their scores. The last character is always included.
        """
        suffixes = [text[i:] for i in range(len(text)) if text[i:] in self._openings]
        pieces = [
            (intern(suffix), self._scores[suffix])
            for suffix in suffixes
            if suffix in self._scores
        ]
        if text[-1] not in self._scores:
            pieces.append((text[-1], self._unknown_score))
        return suffixes[0] if suffixes else "", pieces

    def _merge_alone(self, piece: str) -> list[tuple[float, str, str]]:
        """Return the BPE merge stages of a piece, or an empty list if merging never produces it.

        Each stage holds the rank of the next merge and the current first and last symbols.
        """
        symbols, stages = list(piece), []
        while ranks := [
            self._scores.get(a + b, -math.inf) for a, b in pairwise(symbols)
        ]:
            if (best_rank := max(ranks)) == -math.inf:
                return []
            stages.append((best_rank, symbols[0], symbols[-1]))
            merge_idx = ranks.index(best_rank)
            symbols[merge_idx] += symbols.pop(merge_idx + 1)
        return [*stages, (-math.inf, piece, piece)]

    def _stay_apart(self, left: str, right: str) -> bool:
        """Check whether BPE splits ``left + right`` into those two pieces. ``left`` may be empty.

        Each side merges independently unless a merge across the boundary takes priority.
        """
        left_stages = self._merges(left)
        right_stages = self._merges(right)
        if not (left_stages and right_stages):
            return False
        left_idx = right_idx = 0
        while left and left_idx < len(left_stages):
            (left_rank, _, last), (right_rank, first, _) = (
                left_stages[left_idx],
                right_stages[right_idx],
            )
            boundary_rank = self._scores.get(last + first, -math.inf)
            if boundary_rank > left_rank and boundary_rank >= right_rank:
                return False
            if left_rank >= right_rank:
                left_idx += 1
            else:
                right_idx += 1
        return True

    def _spell(self, character: str, following_ids: list[bytes]) -> bytes:
        """Encode an out-of-vocabulary character by byte fallback, or as one unknown id per run."""
        if self._byte_ids:
            return b"".join(
                _pack_uint32(self._byte_ids[byte]) for byte in character.encode()
            )
        unknown_id = _pack_uint32(self._unknown)
        return (
            b""
            if following_ids and following_ids[-1] in (unknown_id, b"")
            else unknown_id
        )


def _broadcast_model(spark: SparkSession, path: str) -> Broadcast:
    """Read a model file, validate that it supports word-by-word encoding, and broadcast it."""
    model_file = read_model(spark, path)
    for field_number, payload in _iter_protobuf_fields(model_file):
        if field_number == _TRAINER:
            if dict(_iter_protobuf_fields(payload)).get(_MODEL_TYPE, _UNIGRAM) not in (
                _UNIGRAM,
                _BPE,
            ):
                raise ValueError("only unigram and BPE models are supported")
        elif field_number == _PIECES:
            piece = dict(_iter_protobuf_fields(payload))
            if piece.get(_PIECE_TYPE) in (_USER_DEFINED, _UNUSED):
                raise ValueError(
                    "models with user-defined or unused pieces are not supported"
                )
            if not _MARKED_WORD_PATTERN.fullmatch(
                piece[1].decode().replace(SPACE_MARK, " ")
            ):
                raise ValueError(
                    "models with pieces that reach across words are not supported"
                )
    return spark.sparkContext.broadcast(model_file)


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the number and value of each field in a protobuf message."""
    offset = 0

    def read_varint() -> int:
        nonlocal offset
        value = shift = 0
        while True:
            byte, offset = message[offset], offset + 1
            value, shift = value | (byte & 0x7F) << shift, shift + 7
            if byte < 0x80:
                return value

    while offset < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = read_varint() if wire_type == 2 else 8 if wire_type == 1 else 4
            offset += size
            yield field_number, message[offset - size : offset]


def _pack_uint32(value: int) -> bytes:
    return value.to_bytes(4, "little")
