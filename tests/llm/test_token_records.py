"""Tests for token record files: tokenizer parity, binary framing, shuffled reads and corruption."""

from __future__ import annotations

import random
import re
import struct
import zlib
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from runlens.llm.byte_pairs import CachingEncoder, Vocabulary
from runlens.llm.checksums import Crc32c
from runlens.llm.corpus import BYTE_PAIR_TOKENIZER, resolve_tokenizer_path
from runlens.llm.files import create
from runlens.llm.token_records import (
    read_index,
    read_shuffled,
    scan_token_records,
    write_token_records,
)
from runlens.llm.word_cache import WordCache
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_edge_case_ids,
)

FRAGMENTS = [
    *" \n\t\u00a0\u3000\x1c\x85\u180ea1.é",
    "  ",
    "'s",
    "'",
    "the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def path() -> str:
    return resolve_tokenizer_path(BYTE_PAIR_TOKENIZER)


@pytest.fixture(scope="module", params=[BYTE_PAIR_TOKENIZER, "word_bpe_49k.json"])
def tokenizer_and_vocabulary(request) -> tuple[Tokenizer, Vocabulary]:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(request.param))
    return tokenizer, Vocabulary.of(tokenizer, end_id=70_000)


def bitwise_crc(data: bytes) -> int:
    crc = 0xFFFFFFFF
    for byte in data:
        crc ^= byte
        for _ in range(8):
            crc = crc >> 1 ^ (0x82F63B78 if crc & 1 else 0)
    return crc ^ 0xFFFFFFFF


def masked_crc(data: bytes) -> bytes:
    crc = bitwise_crc(data)
    return struct.pack("<I", ((crc >> 15 | crc << 17) + 0xA282EAD8) % 2**32)


def test_documents_round_trip_with_sequential_and_shuffled_reads(spark, tmp_path, path):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_prose(seed, 30) for seed in range(60)),
        *[generate_prose(0, 6000)] * 60,
    ]
    output_dir = tmp_path / "data set"
    tokenizer = Tokenizer.from_file(path)
    write_token_records(
        documents(spark, with_edge_case_ids(texts)[::-1]), str(output_dir), path
    )
    ids_by_text = {
        text: tokenizer.encode(text or "", add_special_tokens=False).ids
        for text in {*texts}
    }
    expected = [[*ids_by_text[text], 0] for text in texts]
    token_offsets = accumulate(map(len, expected), initial=0)
    assert sorted(scan_token_records(spark, str(output_dir)).collect()) == [
        (doc_id, offset, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)), ids)
        for doc_id, (offset, ids) in enumerate(zip(token_offsets, expected))
    ]

    index = read_index(spark, str(output_dir)).orderBy("file", "offset").collect()
    assert [entry.doc_id for entry in index] == list(range(len(texts)))
    assert len({entry.file for entry in index}) > 1
    payload = struct.pack("<qB2H", 3, 2, *expected[3])
    length_prefix = struct.pack("<Q", len(payload))
    record_bytes = (output_dir / "records" / index[3].file).read_bytes()[
        index[3].offset : index[4].offset
    ]
    assert record_bytes == length_prefix + masked_crc(
        length_prefix
    ) + payload + masked_crc(payload)

    shuffled, same_seed, other_seed = (
        read_shuffled(spark, str(output_dir), seed).collect() for seed in (1, 1, 2)
    )
    assert shuffled == same_seed != other_seed
    assert sorted(shuffled) == sorted(other_seed) == list(enumerate(expected))


def test_scan_raises_on_corrupt_file(spark, tmp_path, path):
    write_token_records(
        documents(spark, [(1, "a b"), (2, "c")]), f"{tmp_path}/set", path
    )
    (file,) = (tmp_path / "set" / "records").iterdir()
    data = file.read_bytes()
    # Simulate a corrupt id, a corrupt length, and truncation mid-record and at a record boundary.
    for corrupted in (
        data[:21] + b"\xff" + data[22:],
        b"\xff" + data[1:],
        data[:-2],
        data[:31],
    ):
        file.write_bytes(corrupted)
        with pytest.raises(PythonException, match=file.name):
            scan_token_records(spark, f"{tmp_path}/set").collect()


def test_empty_input_writes_empty_dataset_and_rejects_overwrite(spark, tmp_path, path):
    write_token_records(documents(spark, []), f"{tmp_path}/set", path)
    assert scan_token_records(spark, f"{tmp_path}/set").count() == 0
    with pytest.raises(FileExistsError):
        write_token_records(documents(spark, []), f"{tmp_path}/set", path)


def test_failed_write_leaves_no_visible_file(tmp_path):
    with pytest.raises(ConnectionError), create(f"file:{tmp_path}/part") as stream:
        stream.write(b"half")
        raise ConnectionError
    assert not list(tmp_path.glob("[!.]*"))
    with create(f"file:{tmp_path}/part") as stream:
        stream.write(b"whole")
    assert [file.read_bytes() for file in tmp_path.glob("[!.]*")] == [b"whole"]


@settings(max_examples=300, deadline=None)
@given(texts=st.lists(st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join)))
def test_caching_encoder_matches_tokenizer(tokenizer_and_vocabulary, texts):
    tokenizer, vocabulary = tokenizer_and_vocabulary
    packed = CachingEncoder(tokenizer, vocabulary).encode(texts)
    actual = [np.frombuffer(ids, "<u4").tolist() for ids in packed]
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_word_cache_resets_when_full():
    cache_misses, long_word = [], " " + "c" * 100
    cache = WordCache(
        lambda words: cache_misses.append(words) or map(str.encode, words), capacity=100
    )
    for text in (" b a b", f" a{long_word}", " a"):
        assert cache.encode([text]) == [text.encode()]
    assert cache_misses == [[" a", " b"], [long_word], [" a"]]


@given(texts=st.lists(st.text("a\x00é\u0420\u3001 \n\xa0\u3000")))
def test_splits_words_at_spaces_not_preceded_by_whitespace(texts):
    whitespace = " \n\xa0\u3000"
    expected = [
        list(filter(None, re.split(f"(?<![{whitespace}])(?= )", text)))
        for text in texts
    ]
    assert WordCache(list, whitespace).split(texts).to_pylist() == expected


def test_crc32c_matches_bitwise_reference():
    messages = [
        random.Random(size).randbytes(size)
        for size in (0, 1, 3, 8, 251, 252, 253, 2000)
    ]
    assert Crc32c().plain([b"123456789"]) == [0xE3069283]
    assert Crc32c().plain(messages) == list(map(bitwise_crc, messages))
