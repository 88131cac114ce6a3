"""Query plans that run each operator on a full corpus table, given a session and data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.llm import token_records, warc
from runlens.llm.corpus import (
    BYTE_PAIR_TOKENIZER,
    DOMAIN_WEIGHTS,
    PIECE_MODEL,
    Corpus,
    resolve_tokenizer_path,
)
from runlens.llm.language_model import score_documents
from runlens.llm.license_rules import PHRASE
from runlens.llm.licenses import scan_licenses
from runlens.llm.mixing import compute_mixing_rates
from runlens.llm.near_duplicates import Similarity, cluster_near_duplicates
from runlens.llm.neighbours import find_nearest_neighbours
from runlens.llm.pieces import encode_pieces
from runlens.llm.quality import score_quality
from runlens.scratch import ScratchDir, materialize


def domain_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's domain posteriors, sampling rate and copy count in the default mix."""
    corpus = Corpus(spark, data_dir)
    return compute_mixing_rates(
        corpus.documents, corpus.domain_classifier(), DOMAIN_WEIGHTS
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base signals, filter decision and probability of being good."""
    signal_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    scored = score_quality(Corpus(spark, data_dir).documents)
    return scored.select("doc_id", *signal_cols, "base_failed", "kept", "p_good")


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document's licence phrase matches and the labels from all matching rules."""

    def format_labels(labels: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(labels)), ",")

    phrase_matches = F.filter("detections", lambda detection: detection.kind == PHRASE)
    scanned = scan_licenses(Corpus(spark, data_dir).documents).withColumn(
        "base", phrase_matches
    )
    return scanned.select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.first_word").alias("first_word"),
        F.array_max("base.first_word").alias("last_word"),
        format_labels(F.col("base.label")).alias("base_labels"),
        format_labels(F.concat("base.label", "labels")).alias("labels"),
        "score",
    )


def inner_product_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 nearest neighbours of each vector whose id is divisible by 20."""
    vectors = Corpus(spark, data_dir).table("embeddings")
    return find_nearest_neighbours(
        vectors, vectors.filter(F.col("vec_id") % 20 == 0), k=20
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents, linking pairs with a word-bigram Jaccard similarity of at least 0.8."""
    similarity = Similarity(shingle_words=2, threshold=0.8)
    return cluster_near_duplicates(Corpus(spark, data_dir).documents, similarity)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back and return each page's record."""
    page_id = F.col("headers")[warc.PAGE_ID_FIELD.lower()].cast("long")
    page_id = F.when(F.col("error").isNull(), page_id).otherwise(
        F.raise_error(F.col("error"))
    )
    digest = F.substring_index(F.col("headers")["warc-payload-digest"], ":", -1)
    refers_to_header = F.map_filter("headers", lambda name, _: name == "warc-refers-to")
    with ScratchDir(spark) as scratch:
        archive_dir = scratch.path("archives")
        warc.write_warc(
            Corpus(spark, data_dir).table("pages"), archive_dir, min_revisit_bytes=0
        )
        records = warc.read_warc(spark, archive_dir, with_payloads=False).select(
            page_id.alias("page_id"),
            "payload_bytes",
            digest.alias("payload_digest"),
            "record_type",
            "record_id",
            refers_to_header.alias("headers"),
        )
        records = materialize(records)
    return warc.resolve_revisits(records, "page_id", "payload_bytes").select(
        "page_id",
        F.coalesce("original.payload_bytes", "payload_bytes").alias("payload_bytes"),
        "payload_digest",
        "record_type",
        F.col("original.page_id").alias("refers_to"),
    )


def backoff_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a trigram backoff model built from all other documents."""
    return score_documents(Corpus(spark, data_dir).documents)


def encoded_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    return encode_pieces(
        Corpus(spark, data_dir).documents, resolve_tokenizer_path(PIECE_MODEL)
    )


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token records, then read back each document's token offset, count and checksum."""
    docs = Corpus(spark, data_dir).table("documents")
    with ScratchDir(spark) as scratch:
        dataset_dir = scratch.path("tokens")
        token_records.write_token_records(
            docs, dataset_dir, resolve_tokenizer_path(BYTE_PAIR_TOKENIZER)
        )
        records = token_records.scan_token_records(spark, dataset_dir, with_ids=False)
        return materialize(records.drop("token_ids"))
