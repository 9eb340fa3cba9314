"""Preprocess raw documents into packed training sequences.

The pipeline filters out toxic documents, removes near duplicates, and drops documents that overlap
with the benchmark. It then redacts PII, tokenizes the text and packs the tokens into sequences.

``sf_dir`` is the corpus directory containing the ``documents``, ``labels`` and ``benchmark``
tables. Every stage except the last preserves its input columns, and only ``doc_id`` and ``text``
are required. Null and empty texts pass every filter unchanged and are packed as a single end token.
Long texts are not truncated, null ids are kept, and empty input produces empty output.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, length

from gridlake.llm import pii
from gridlake.llm.corpus import read_table, read_training_labels
from gridlake.llm.decontamination import drop_contaminated
from gridlake.llm.near_duplicates import drop_near_duplicates
from gridlake.llm.packing import pack_documents
from gridlake.llm.runs import run_stages
from gridlake.llm.toxicity import drop_toxic, train_toxicity_model
from gridlake.session import build_session
from gridlake.storage import IterationState


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled corpus and drop the documents it flags.

    Duplicate rows are either all kept or all dropped.
    """
    corpus = read_table(spark, sf_dir, "documents")
    return drop_toxic(
        docs, train_toxicity_model(corpus, read_training_labels(spark, sf_dir))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest id in each cluster."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item.

    Duplicate rows are either all kept or all dropped.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with its entity type and update ``n_chars`` if present. No rows are dropped."""
    redacted = pii.redact_personal_data(
        docs, pii.train_tagger(pii.starter_table(spark))
    )
    if "n_chars" not in docs.columns:
        return redacted
    return redacted.withColumn("n_chars", coalesce(length("text"), col("n_chars")))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack all rows into 1,024-token sequences, adding a checksum of the token ids."""
    return pack_documents(docs).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("personal_data", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all pipeline stages on the corpus documents.

    Each stage's output is checkpointed as Parquet in the shared scratch directory and read back by
    the next stage, so losing an executor never recomputes an earlier stage.
    """
    docs = read_table(spark, sf_dir, "documents")
    checkpoint = IterationState("stage")
    for _, stage in STAGES:
        docs = checkpoint.store(stage(spark, docs, sf_dir))
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Write each stage's output to a directory, resuming where a previous run stopped."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "corpus", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("output", help="the folder for the results")
    options = parser.parse_args(argv)
    spark = build_session()
    for name, path in run_stages(spark, STAGES, options.corpus, options.output).items():
        print(f"{name}: {spark.read.parquet(path).count()} rows in {path}")


if __name__ == "__main__":
    main()
