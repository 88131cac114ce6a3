"""Build a tokenized training mix from raw documents.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <corpus> <output>

Each stage reads the previous stage's output from a Parquet table in the shared checkpoint
directory, so losing an executor requires recomputing at most part of one stage.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from runlens.llm.corpus import (
    DOMAIN_WEIGHTS,
    PIECE_MODEL,
    Corpus,
    resolve_tokenizer_path,
)
from runlens.llm.mixing import mix_documents
from runlens.llm.near_duplicates import drop_near_duplicates
from runlens.llm.pieces import encode_pieces
from runlens.llm.quality import filter_quality
from runlens.scratch import ScratchDir, scratch_scope
from runlens.session import build_session


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents rejected by the accuracy-weighted quality rules."""
    return filter_quality(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (80% five-word shingle overlap), keeping the lowest id per group."""
    return drop_near_duplicates(docs)


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to each domain's target token share, preserving the total token count.

    The domain classifier is trained on the corpus labels. Upsampled documents keep their ids.
    """
    return mix_documents(
        docs, Corpus(spark, sf_dir).domain_classifier(), DOMAIN_WEIGHTS
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as SentencePiece token ids, validated by a round-trip decode."""
    return encode_pieces(docs, resolve_tokenizer_path(PIECE_MODEL))


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_one_of_each),
    ("mixing", mix_domains),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all pipeline stages on the corpus documents in ``sf_dir``.

    The first stage drops null and empty texts; the second drops null ids and deduplicates by id.
    Other columns pass through until the last stage. Empty input produces an empty result.
    """
    docs = Corpus(spark, sf_dir).documents
    result_dir = ScratchDir(spark)
    with ScratchDir(spark) as intermediate_dir:
        for stage_number, (_, stage) in enumerate(STAGES, 1):
            stage_dir = result_dir if stage_number == len(STAGES) else intermediate_dir
            with scratch_scope():
                docs = stage_dir.keep(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the token ids")
    args = parser.parse_args()
    run(build_session("corpus-pipeline"), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
