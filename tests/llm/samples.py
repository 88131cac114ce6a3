"""Sample data and helpers for the corpus tests. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Column names that the operators use internally, plus one that needs quoting.
COLLIDING_COLUMN_NAMES = "row _row key count kept votes carried rate copies n_words payload first a.b".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "Two WORDS",
    "  leading and  doubled   spaces \n and a trailing one ",
    "İstanbul ÉCOLE straße ΣΟΦΟΣ\u00a0no-break\u2003em\x1cseparator\x85next",
    "😀 𝒜𝓁𝓅𝒽𝒶 日本語のテキスト。 e\u0301 \x00 nul",
    "it's we'll 'quoted' 12345 3.14 <|endoftext|> a  <|endoftext|>b <s> </s> <0x41>",
    "a\r\nb\r\na\r\n\n \n \na",
    "x" * 20_000,
]


def generate_prose(seed: int, num_words: int) -> str:
    """Generate random sentences that mix pseudo-words with English stop words."""
    rng = random.Random(seed)
    syllables = "ka lo mi ter shun vo ra pel din qua bro zet".split()
    parts = []
    for pos in range(1, num_words + 1):
        pseudo_word = "".join(rng.choices(syllables, k=rng.randint(2, 3)))
        word = (
            rng.choice(["the", "of", "and", "to"])
            if rng.random() < 0.2
            else pseudo_word
        )
        separator = (
            ".\n"
            if pos % 48 == 0 or pos == num_words
            else ". " if pos % 12 == 0 else " "
        )
        parts.append(word + separator)
    return "".join(parts).rstrip()


def words_of(text: str | None) -> list[str]:
    """Split text on ASCII whitespace, lowercasing ASCII letters only."""
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lowercased)


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Build a DataFrame of up to three partitions, with extra columns to expose name collisions."""
    df = spark.createDataFrame(_make_arrow_table(list(rows), schema), schema).coalesce(
        3
    )
    return df.select("*", *(F.lit(name).alias(name) for name in COLLIDING_COLUMN_NAMES))


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a DataFrame of ``doc_id`` and ``text`` using :func:`table`."""
    return table(spark, rows, "doc_id long, text string")


def with_edge_case_ids(texts: list[str | None]) -> list[tuple[int | None, str | None]]:
    """Assign IDs from 0, then add duplicate- and null-ID rows that ID-keyed operators must skip."""
    rows = list(enumerate(texts))
    return [
        *rows,
        rows[-1],
        (len(texts) - 1, "~ sorts after the other text"),
        (None, "no id"),
    ]


def uses_python(df: DataFrame) -> bool:
    """Return whether the DataFrame's physical plan runs Python on the executors."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return bool(re.search("Python|Pandas|Arrow", plan))


def _make_arrow_table(rows: list[tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
