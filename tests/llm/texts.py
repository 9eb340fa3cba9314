"""Small synthetic text corpora for tests."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

Row = tuple[int | None, str | None]

_SYLLABLES = "ka lo mi nu ré sa ti vo we zu ön ña".split()
# Column names that the operators use internally, included to test for name collisions.
CONFLICTING_COLUMN_NAMES = "score spans label result sketch digest text_hash kept found start ids notices".split()


def random_words(num_words: int, seed: object) -> list[str]:
    rng = random.Random(repr(seed))
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    ]


def prose(num_words: int, seed: object) -> str:
    """Generate ``num_words`` random words grouped into sentences and lines."""
    words = random_words(num_words, seed)
    sentences = [
        " ".join(words[i : i + 9]).capitalize() + "." for i in range(0, num_words, 9)
    ]
    return "\n".join(
        " ".join(sentences[i : i + 4]) for i in range(0, len(sentences), 4)
    )


LONG_TEXT = prose(120_000, "long")

EDGE_CASE_ROWS: list[Row] = [
    (901, None),
    (902, ""),
    (903, " \t\r\n "),
    (904, "x"),
    (905, "Ünï 😀 çode\x00 İ\u00a0two"),
    (906, LONG_TEXT),
    (907, "a" * 70_000),
    (908, prose(30, "twice")),
    (908, prose(30, "twice")),
    (None, prose(30, "no id")),
]


def make_documents_df(
    spark: SparkSession, rows: Iterable[Row], partitions: int = 3
) -> DataFrame:
    """Build a ``doc_id``/``text`` DataFrame with extra columns that must not affect results."""
    table = pa.Table.from_pylist(
        [{"doc_id": doc_id, "text": text} for doc_id, text in rows],
        pa.schema({"doc_id": pa.int64(), "text": pa.string()}),
    )
    extra_columns = {name: lit("extra") for name in CONFLICTING_COLUMN_NAMES}
    return (
        spark.createDataFrame(table)
        .withColumns(extra_columns)
        .repartition(partitions, "text")
    )
