"""Per-task word encoding cache for tokenizers whose tokens never cross word boundaries."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

import numpy as np
import pyarrow as pa
from pyarrow import compute


class WordCache:
    """Cache of packed token ids by word, cleared when it exceeds ``capacity`` bytes.

    A word starts at the beginning of a text and at each space not preceded by a character in
    ``whitespace_chars``. ``encode_words`` receives distinct words in sorted order and returns
    the token ids of each. Only those words become Python objects; the rest stay in Arrow arrays.
    """

    def __init__(
        self,
        encode_words: Callable[[list[str]], Iterable[bytes]],
        whitespace_chars: str = " ",
        capacity: int = 32 << 20,
    ) -> None:
        self._encode_words = encode_words
        self._blanks = [char.encode() for char in whitespace_chars]
        self._capacity = capacity
        self._forget()

    def encode(self, texts: Sequence[str]) -> list[bytes]:
        """Return the packed token ids of each text."""
        words = self.split(texts)
        dict_encoded = words.values.dictionary_encode()
        ids = self._look_up(dict_encoded.dictionary).take(dict_encoded.indices)
        if self._words.nbytes + self._ids.nbytes > self._capacity:
            self._forget()
        return compute.binary_join(
            pa.ListArray.from_arrays(words.offsets, ids), b""
        ).to_pylist()

    def split(self, texts: Sequence[str]) -> pa.ListArray:
        """Split each text into words that concatenate back to the original text."""
        encoded = [text.encode() for text in texts]
        text_offsets = np.cumsum([0, *map(len, encoded)])
        data = pa.py_buffer(b"".join([*encoded, b" "]))
        byte_values = np.frombuffer(data, np.uint8)
        is_start = byte_values == ord(" ")
        space_indices = np.flatnonzero(is_start)
        prev_bytes = np.zeros(len(space_indices), np.uint32)
        for i in range(max(map(len, self._blanks), default=0)):
            prev_bytes |= (
                byte_values.take(space_indices - i - 1, mode="clip").astype(np.uint32)
                << 8 * i
            )
            whitespace_codes = [
                int.from_bytes(char) for char in self._blanks if len(char) == i + 1
            ]
            is_start[space_indices[np.isin(prev_bytes, whitespace_codes)]] = False
        is_start[text_offsets] = True
        starts = np.flatnonzero(is_start)
        word_offsets = pa.array(starts, pa.int32()).buffers()[1]
        words = pa.StringArray.from_buffers(len(starts) - 1, word_offsets, data)
        return pa.ListArray.from_arrays(
            starts.searchsorted(text_offsets).astype(np.int32), words
        )

    def _look_up(self, distinct_words: pa.StringArray) -> pa.BinaryArray:
        """Return the token ids of distinct words, encoding and caching any misses.

        The cached words probe a hash table of the requested words, which are the smaller side.
        """
        match_indices = (
            compute.index_in(self._words, distinct_words).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(match_indices >= 0)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[match_indices[hits]] = hits

        misses = np.flatnonzero(cache_indices < 0)
        misses = misses[compute.sort_indices(distinct_words.take(misses)).to_numpy()]
        new_words = distinct_words.take(misses)
        new_ids = pa.array(
            self._encode_words(np.asarray(new_words).tolist()), pa.binary()
        )
        cache_indices[misses] = len(self._words) + np.arange(len(new_words))
        self._words = pa.concat_arrays([self._words, new_words])
        self._ids = pa.concat_arrays([self._ids, new_ids])
        return self._ids.take(cache_indices)

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.string()), pa.array([], pa.binary())
