"""Read corpus tables and draw bounded samples for model training."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    crc32,
    lit,
    pmod,
    xxhash64,
)

_HASH_RANGE = 1 << 62


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read a corpus table: ``documents``, ``labels``, ``pages`` or ``benchmark``."""
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def is_held_out(key: str = "doc_id") -> Column:
    """Check whether a row is in the deterministic one-third holdout set. Null keys never are."""
    return (crc32(col(key).cast("string")) % 3).eqNullSafe(1)


def read_training_labels(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read the labels, excluding the holdout set."""
    return read_table(spark, corpus_dir, "labels").filter(~is_held_out())


def bounded_sample(df: DataFrame, limit: int) -> DataFrame:
    """Sample at most ``limit`` distinct rows by hash, independent of input order.

    The threshold is estimated from the hashes alone, and only rows below it are shuffled.
    """
    row_hash = pmod(xxhash64(*df.columns), lit(_HASH_RANGE))
    distinct_count = df.agg(approx_count_distinct(row_hash)).first()[0]
    fraction = min(1.0, (1.5 * limit + 100) / max(distinct_count, 1))
    return (
        df.filter(row_hash < int(fraction * _HASH_RANGE))
        .distinct()
        .orderBy(row_hash)
        .limit(limit)
    )


def sample_labelled_texts(
    documents: DataFrame, labels: DataFrame, column: str, limit: int
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``label`` (0 or 1) for at most ``limit`` labelled IDs.

    Null IDs and labels are dropped, and conflicting labels resolve to 1. The ID sample is bounded,
    so it is broadcast to avoid shuffling the text.
    """
    binary_labels = labels.select(
        "doc_id", (col(column).cast("int") > 0).cast("int").alias("label")
    )
    deduped_labels = (
        binary_labels.dropna().groupBy("doc_id").agg(F.max("label").alias("label"))
    )
    sampled_labels = broadcast(bounded_sample(deduped_labels, limit))
    return documents.select("doc_id", "text").join(sampled_labels, "doc_id")


def flatten_document_result(documents: DataFrame, result: Column) -> DataFrame:
    """Select ``doc_id`` and flatten the ``result`` struct into top-level columns."""
    return documents.select("doc_id", result.alias("result")).select(
        "doc_id", "result.*"
    )
