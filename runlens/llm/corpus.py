"""Read a corpus: a folder of Parquet tables for documents, labels, pages, vectors and chats."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens import filesystem
from runlens.llm.domains import DomainClassifier, fit_domain_classifier

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_PAIR_TOKENIZER = "byte_bpe_50k.json"
LOW_QUALITY = "low_quality"
# Default data mix: upweight lower-resource languages relative to a crawl and drop low-quality text.
DOMAIN_WEIGHTS = {"en": 0.4, "de": 0.2, "fr": 0.2, "es": 0.2, LOW_QUALITY: 0.0}

# Text operators are CPU-intensive, so even this little input justifies a separate task.
_BYTES_PER_TASK = 512 << 10
_MIN_SPLIT_BYTES = 4 << 20


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return f"{folder or os.environ['TOKENIZER_DIR']}/{name}"


@dataclass(frozen=True)
class Corpus:
    """Reads the tables in ``folder``."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        """Read a table without transforming it."""
        return self.spark.read.parquet(self._path(name))

    @property
    def documents(self) -> DataFrame:
        """The documents table, repartitioned if it is too small to give each core an input split."""
        num_cores = self.spark.sparkContext.defaultParallelism
        size_bytes = filesystem.size(self.spark, self._path("documents"))
        num_partitions = min(num_cores, size_bytes // _BYTES_PER_TASK)
        docs = self.table("documents")
        should_repartition = (
            num_partitions > 1 and size_bytes < num_cores * _MIN_SPLIT_BYTES
        )
        return (
            docs.repartition(num_partitions, "doc_id") if should_repartition else docs
        )

    def domain_classifier(self) -> DomainClassifier:
        """Fit a classifier on the labelled documents to predict either low quality or a language."""
        docs = self.table("documents")
        quality = F.col("quality")
        domain = F.when(quality == 0, LOW_QUALITY).when(quality == 1, F.col("lang"))
        labelled = self.table("labels").select("doc_id", "quality")
        labelled = labelled.join(docs.select("doc_id", "lang"), "doc_id")
        return fit_domain_classifier(
            docs, labelled.select("doc_id", domain.alias("domain"))
        )

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"
