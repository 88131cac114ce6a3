"""Text encoding with a Hugging Face ``tokenizers`` tokenizer."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, chain, compress, pairwise

import numpy as np
from tokenizers import Tokenizer

from runlens.llm.word_cache import WordCache

# A byte-level token never spans a non-whitespace character and the space that follows it.
_WHITESPACE_CHARS = "".join(filter(str.isspace, map(chr, range(1 << 16))))
_WORDS_PER_CALL = 4096
_WORDS_PER_TEXT = 128


@dataclass(frozen=True)
class Vocabulary:
    """Tokenizer metadata needed to store token ids and to encode text word by word.

    ``token_bytes`` maps each token id to its length in bytes. It is None unless the tokenizer is
    plain byte-level BPE, the only kind for which per-word encoding is guaranteed to be equivalent.
    """

    id_type: str
    token_bytes: np.ndarray | None

    @classmethod
    def of(cls, tokenizer: Tokenizer, end_id: int) -> Vocabulary:
        """Build the metadata for a tokenizer, choosing an id dtype that also fits ``end_id``."""
        config = json.loads(tokenizer.to_str())
        vocab = tokenizer.get_vocab()
        max_id = max(end_id, *vocab.values())
        pre_tokenizer = config["pre_tokenizer"] or {}
        model = config["model"]
        added_tokens = config["added_tokens"]
        unsupported_options = (
            "dropout",
            "continuing_subword_prefix",
            "end_of_word_suffix",
        )
        is_plain_bpe = (
            config["normalizer"] is None
            and pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer["use_regex"]
            and not pre_tokenizer["add_prefix_space"]
            and model["type"] == "BPE"
            and not any(model[option] for option in unsupported_options)
            and all(
                character in vocab for character in tokenizer.pre_tokenizer.alphabet()
            )
            and not any(re.search(r"\s", token["content"]) for token in added_tokens)
            and not any(token["lstrip"] or token["rstrip"] for token in added_tokens)
        )
        token_bytes = np.zeros(max_id + 1, np.uint16)
        token_bytes[list(vocab.values())] = list(map(len, vocab))
        for token in added_tokens:
            token_bytes[token["id"]] = len(token["content"].encode())
        return cls(
            "<u2" if max_id < 1 << 16 else "<u4", token_bytes if is_plain_bpe else None
        )


class CachingEncoder:
    """Produces the same ids as the tokenizer, caching them so each distinct word is encoded once."""

    def __init__(self, tokenizer: Tokenizer, vocabulary: Vocabulary) -> None:
        self._tokenizer = tokenizer
        self._vocabulary = vocabulary
        self._cache = WordCache(self._encode_words, _WHITESPACE_CHARS)

    def encode(self, texts: Sequence[str]) -> list[bytes]:
        """Return the packed token ids of each text, with no special tokens added."""
        if self._vocabulary.token_bytes is None:
            return [self._ids([text]).tobytes() for text in texts]
        return self._cache.encode(texts)

    def _encode_words(self, words: Sequence[str]) -> Iterator[bytes]:
        """Encode words, concatenating those with a leading space and no trailing whitespace."""
        for batch in batched(words, _WORDS_PER_CALL):
            joinable_mask = [
                word[0] == " " and not word[-1].isspace() for word in batch
            ]
            joinable_words = list(compress(batch, joinable_mask))
            ids = self._ids(
                ["".join(chunk) for chunk in batched(joinable_words, _WORDS_PER_TEXT)]
            )
            token_ends = np.cumsum(self._vocabulary.token_bytes[ids], dtype=np.int64)
            word_ends = np.cumsum([0, *(len(word.encode()) for word in joinable_words)])
            offsets = np.searchsorted(token_ends, word_ends, "right") * ids.itemsize
            packed = ids.tobytes()
            encoded_words = (
                packed[start:end] for start, end in pairwise(offsets.tolist())
            )
            for word, is_joinable in zip(batch, joinable_mask):
                yield (
                    next(encoded_words) if is_joinable else self._ids([word]).tobytes()
                )

    def _ids(self, texts: list[str]) -> np.ndarray:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = chain.from_iterable(encoding.ids for encoding in encodings)
        return np.fromiter(ids, self._vocabulary.id_type)
