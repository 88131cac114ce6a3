"""Score documents with a fully distributed stupid-backoff n-gram model.

The model is a table of n-gram counts, partitioned by hash into shards (Brants et al., "Large
language models in machine translation", 2007). The plan is relational:

1. Explode each block of documents into its distinct n-grams and their counts.
2. Group by shard and sum the counts to build the count table.
3. Join the exploded n-grams to the count table, shard by shard.
4. Regroup the counts by block and sum the word scores of each document.

Each row stores all n-grams of one (block, shard) pair in packed columns, so an n-gram costs a few
bytes. Even the most frequent n-gram appears at most once per block, which avoids shard skew. Shards
are processed in a few passes, each releasing its shuffle files before the next. Nothing is pruned
or sampled. N-grams are compared by 64-bit hashes.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlens.llm.frames import deduplicate_by_key, eager_shuffle_cleanup, encode_utf8
from runlens.llm.hashing import hash_words, lower_words, ngram_hashes
from runlens.llm.tasks import map_rows, chunk_rows
from runlens.operators.frames import union_by_name
from runlens.scratch import ScratchDir, materialize

_BLOCK_SCHEMA = "block long, n_words long, ids binary, lengths binary, vocabulary binary, words binary"
_SCORE_SCHEMA = (
    "doc_id long, n_words long, n_unknown long, n_backed_off long, log10_score double"
)


def score_documents(
    docs: DataFrame,
    corpus: DataFrame | None = None,
    order: int = 3,
    backoff: float = 0.4,
    block_bytes: int = 1 << 22,
    shard_ngrams: int = 1 << 21,
    passes: int = 6,
) -> DataFrame:
    """Score each ``text`` using n-gram counts from ``corpus``, or by default all other documents.

    Texts are split on ASCII whitespace, with A to Z lowercased. A word's score is the count of its
    n-gram divided by the count of its context of up to ``order`` - 1 preceding words. An unseen
    n-gram scores ``backoff`` times the score with one less word of context. An unknown word backs
    off once more, to a count of one. Without a ``corpus``, counts are leave-one-out, since a
    document would otherwise never back off. The last three parameters only affect performance.

    Returns ``doc_id``, ``n_words``, ``n_unknown``, ``n_backed_off`` (words that did not match with
    their full context), ``log10_score`` (summed over the words) and ``perplexity``.

    A null or blank text scores 0 and has null perplexity. Texts are never truncated. Rows with a
    null id are dropped, and the rest are deduplicated by id (see :func:`deduplicate_by_key`). Other
    columns are ignored, and an empty input returns no rows.
    """
    if order < 1 or not 0 < backoff <= 1:
        raise ValueError(
            "the order must be at least 1, and the backoff factor lie in (0, 1]"
        )
    spark = docs.sparkSession
    with eager_shuffle_cleanup(spark), ScratchDir(spark) as scratch:
        blocks = scratch.keep(_tokenize_into_blocks(docs, block_bytes))
        corpus_blocks = (
            blocks
            if corpus is None
            else scratch.keep(_tokenize_into_blocks(corpus, block_bytes))
        )
        scored_words, corpus_words = (
            df.agg(F.sum("n_words")).first()[0] or 0 for df in (blocks, corpus_blocks)
        )
        num_shards = order * max(scored_words, corpus_words) // shard_ngrams + 1
        model = _BackoffModel(
            order, backoff, corpus_words, num_shards, leaves_self_out=corpus is None
        )

        shards_per_pass = max(
            math.ceil(num_shards / passes), spark.sparkContext.defaultParallelism
        )
        count_dfs = []
        for first_shard in range(0, num_shards, shards_per_pass):
            shard_range = range(
                first_shard, min(first_shard + shards_per_pass, num_shards)
            )
            ngrams = model.explode(blocks, shard_range)
            count_table = _aggregate_ngram_counts(
                ngrams if corpus is None else model.explode(corpus_blocks, shard_range)
            )
            count_dfs.append(scratch.keep(_lookup_ngram_counts(ngrams, count_table)))

        by_block = blocks.groupBy("block").cogroup(
            union_by_name(count_dfs).groupBy("block")
        )
        scores = materialize(
            by_block.applyInArrow(
                lambda block, counts: model.score(block, counts), _SCORE_SCHEMA
            )
        )
    log10_perplexity = F.try_divide(-F.col("log10_score"), F.col("n_words"))
    return scores.withColumn("perplexity", F.pow(10.0, log10_perplexity))


@dataclass(frozen=True)
class _BackoffModel:
    order: int
    backoff: float
    corpus_words: int
    shards: int
    leaves_self_out: bool

    def explode(self, blocks: DataFrame, shard_range: range) -> DataFrame:
        """Return each block's distinct n-grams and counts in ``shard_range``, sorted by hash.

        Shards are hash ranges, so concatenating a block's shards in order keeps its n-grams sorted.
        """
        lower_bounds = np.array(
            [(shard << 64) // self.shards for shard in shard_range], np.uint64
        )
        upper_bound = np.uint64((shard_range.stop << 64) // self.shards - 1)

        def split_by_shard(rows: Iterator[tuple]) -> Iterator[tuple]:
            for block, *packed in rows:
                selected_hashes = [
                    hashes[
                        (hashes >= lower_bounds[0])
                        & (hashes <= upper_bound)
                        & is_within_doc
                    ]
                    for hashes, is_within_doc in self._ngrams(*packed)
                ]
                hashes, counts = np.unique(
                    np.concatenate(selected_hashes), return_counts=True
                )
                slice_bounds = pairwise(
                    [*np.searchsorted(hashes, lower_bounds).tolist(), len(hashes)]
                )
                for shard, (start, end) in zip(shard_range, slice_bounds):
                    if end > start:
                        shard_slice = slice(start, end)
                        yield shard, block, _pack_sorted(hashes[shard_slice]), _pack(
                            counts[shard_slice]
                        )

        rows = blocks.select("block", "lengths", "vocabulary", "words")
        return map_rows(
            rows, split_by_shard, "shard long, block long, ngrams binary, counts binary"
        )

    def score(self, block: pa.Table, corpus_counts: pa.Table) -> pa.Table:
        """Score each document in a block, given the corpus counts of the block's n-grams."""
        row = block.to_pylist()[0]
        lengths = _unpack(row["lengths"]).view(np.int64)
        doc_indices = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)
        ngrams = list(self._ngrams(row["lengths"], row["vocabulary"], row["words"]))
        end_positions = [
            np.flatnonzero(is_within_doc) + context_len
            for context_len, (_, is_within_doc) in enumerate(ngrams)
        ]
        counts = self._counts_in_place(
            np.concatenate([hashes[is_within_doc] for hashes, is_within_doc in ngrams]),
            np.concatenate([doc_indices[positions] for positions in end_positions]),
            _unpack_all(corpus_counts.sort_by("shard")["counts"]).view(np.int64),
        )
        lower_order_counts, *higher_order_counts = np.split(
            counts, np.cumsum([len(positions) for positions in end_positions])[:-1]
        )

        total_words = np.maximum(self.corpus_words - lengths * self.leaves_self_out, 1)
        is_unknown = lower_order_counts == 0
        scores = (
            np.where(is_unknown, self.backoff, lower_order_counts)
            / total_words[doc_indices]
        )
        backed_off = is_unknown.copy()
        for positions, counts in zip(end_positions[1:], higher_order_counts):
            frequency = counts / np.maximum(lower_order_counts[positions - 1], 1)
            scores[positions] = np.where(
                counts > 0, frequency, self.backoff * scores[positions]
            )
            backed_off[positions] = counts == 0
            lower_order_counts[positions] = counts

        n_unknown, n_backed_off, log10_score = (
            np.bincount(doc_indices, values, len(lengths)).astype(np.float64)
            for values in (is_unknown, backed_off, np.log10(scores))
        )
        return pa.table(
            {
                "doc_id": _unpack(row["ids"]).view(np.int64),
                "n_words": lengths,
                "n_unknown": n_unknown.astype(np.int64),
                "n_backed_off": n_backed_off.astype(np.int64),
                "log10_score": log10_score,
            }
        )

    def _ngrams(
        self, lengths: bytes, vocabulary: bytes, words: bytes
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield a block's n-gram hashes per order, with a mask of those within one document."""
        word_hashes = _unpack(vocabulary)[_unpack(words).view(np.int64)]
        continues_doc = np.ones(len(word_hashes) + 1, bool)
        continues_doc[np.cumsum(_unpack(lengths).view(np.int64))] = False
        is_within_doc = np.ones(len(word_hashes), bool)
        for context_len, hashes in enumerate(ngram_hashes(word_hashes, self.order)):
            if context_len:
                is_within_doc = is_within_doc[:-1] & continues_doc[context_len:-1]
            yield hashes, is_within_doc

    def _counts_in_place(
        self, hashes: np.ndarray, doc_indices: np.ndarray, distinct_counts: np.ndarray
    ) -> np.ndarray:
        """Return the corpus count of each n-gram occurrence, in input order.

        In leave-one-out mode, occurrences in the same document are subtracted.
        """
        sort_indices = _stable_argsort(hashes)
        is_new_ngram = _changes(hashes[sort_indices])
        counts = distinct_counts[np.cumsum(is_new_ngram) - 1]
        if self.leaves_self_out:
            in_doc_counts = np.diff(
                np.flatnonzero(is_new_ngram | _changes(doc_indices[sort_indices])),
                append=len(sort_indices),
            )
            counts -= np.repeat(in_doc_counts, in_doc_counts)
        aligned_counts = np.empty_like(counts)
        aligned_counts[sort_indices] = counts
        return aligned_counts


def _tokenize_into_blocks(docs: DataFrame, block_bytes: int) -> DataFrame:
    """Tokenize texts once into blocks, each keyed by its first doc id, with a local vocabulary."""

    def build_blocks(rows: Iterator[tuple[int, bytes]]) -> Iterator[tuple]:
        for chunk in chunk_rows(rows, block_bytes):
            vocabulary: dict[bytes, int] = defaultdict(count().__next__)
            encoded_texts = [
                np.fromiter(map(vocabulary.__getitem__, lower_words(text)), np.int64)
                for _, text in chunk
            ]
            word_ids = np.concatenate(encoded_texts)
            doc_ids = np.array([doc_id for doc_id, _ in chunk], np.int64)
            lengths = np.array([len(text) for text in encoded_texts], np.int64)
            columns = doc_ids, lengths, hash_words(list(vocabulary)), word_ids
            yield chunk[0][0], len(word_ids), *map(_pack, columns)

    docs = deduplicate_by_key(docs.select("doc_id", "text"), "doc_id")
    return map_rows(
        docs.select(F.col("doc_id").cast("long"), encode_utf8("text")),
        build_blocks,
        _BLOCK_SCHEMA,
    )


def _aggregate_ngram_counts(ngrams: DataFrame) -> DataFrame:
    """Sum the counts of each n-gram, returning one row per shard."""

    def sum_counts(shard: pa.Table) -> pa.Table:
        hashes = _unpack_sorted(shard["ngrams"])
        sort_indices = _stable_argsort(hashes)
        hashes = hashes[sort_indices]
        counts = _unpack_all(shard["counts"])[sort_indices]
        group_starts = np.flatnonzero(_changes(hashes))
        return pa.table(
            {
                "shard": shard["shard"][:1],
                "ngrams": [_pack_sorted(hashes[group_starts])],
                "counts": [_pack(np.add.reduceat(counts, group_starts))],
            }
        )

    return ngrams.groupBy("shard").applyInArrow(
        sum_counts, "shard long, ngrams binary, counts binary"
    )


def _lookup_ngram_counts(ngrams: DataFrame, count_table: DataFrame) -> DataFrame:
    """Replace each row's n-grams with their counts from ``count_table``, or 0 if missing."""

    def join_shard(query_shard: pa.Table, count_shard: pa.Table) -> pa.Table:
        hashes_per_row = [
            np.cumsum(_unpack(packed)) for packed in query_shard["ngrams"].to_pylist()
        ]
        query_hashes = np.concatenate([np.zeros(0, np.uint64), *hashes_per_row])
        counts = np.zeros(len(query_hashes), np.uint64)
        if count_shard.num_rows:
            corpus_hashes = _unpack_sorted(count_shard["ngrams"])
            sort_indices = _stable_argsort(query_hashes)
            query_hashes = query_hashes[sort_indices]
            positions = np.searchsorted(corpus_hashes, query_hashes).clip(
                max=len(corpus_hashes) - 1
            )
            counts[sort_indices] = _unpack_all(count_shard["counts"])[positions] * (
                corpus_hashes[positions] == query_hashes
            )
        counts_per_row = np.split(
            counts,
            np.cumsum([len(hashes) for hashes in hashes_per_row], dtype=np.int64),
        )[:-1]
        packed = pa.array(map(_pack, counts_per_row), pa.binary())
        return query_shard.select(["block", "shard"]).append_column("counts", packed)

    by_shard = ngrams.groupBy("shard").cogroup(count_table.groupBy("shard"))
    return by_shard.applyInArrow(join_shard, "block long, shard long, counts binary")


def _stable_argsort(hashes: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort ``hashes``, several times faster than a plain argsort.

    Presorting the hashes with their indices in the low bits leaves them almost fully sorted.
    """
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    sort_keys = (hashes & ~index_mask) | np.arange(len(hashes), dtype=np.uint64)
    sort_keys.sort()
    presort_indices = (sort_keys & index_mask).view(np.int64)
    return presort_indices[np.argsort(hashes[presort_indices], kind="stable")]


def _changes(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the start of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def _pack(values: np.ndarray) -> bytes:
    """Compress 64-bit integers by byte plane, dropping high-order planes that are all zero."""
    values = values.view("<u8")
    width = max((int(values.max(initial=0)).bit_length() + 7) // 8, 1)
    planes = values.view(np.uint8).reshape(-1, 8)[:, :width].T
    return bytes([width]) + zstandard.compress(
        np.ascontiguousarray(planes).tobytes(), 1
    )


def _unpack(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed[1:]), np.uint8).reshape(
        packed[0], -1
    )
    values = np.zeros((planes.shape[1], 8), np.uint8)
    for byte_index, plane in enumerate(planes):
        values[:, byte_index] = plane
    return values.view("<u8").ravel()


def _unpack_all(column: pa.ChunkedArray) -> np.ndarray:
    return np.concatenate([np.zeros(0, np.uint64), *map(_unpack, column.to_pylist())])


def _pack_sorted(hashes: np.ndarray) -> bytes:
    return _pack(np.diff(hashes, prepend=np.uint64(0)))


def _unpack_sorted(column: pa.ChunkedArray) -> np.ndarray:
    return np.concatenate([np.cumsum(_unpack(packed)) for packed in column.to_pylist()])
