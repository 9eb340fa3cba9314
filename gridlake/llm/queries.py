"""Reports that run each operator with its default settings on the tables in a corpus directory.

Large outputs, such as token ids, are reported as checksums so that runs are easy to compare.
Models are trained on two thirds of the labels; the remaining rows are flagged as ``held_out``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from gridlake.llm import licenses, pii, toxicity
from gridlake.llm.corpus import is_held_out, read_table, read_training_labels
from gridlake.llm.decontamination import find_contamination
from gridlake.llm.near_duplicates import find_near_duplicate_groups
from gridlake.llm.packing import pack_documents
from gridlake.llm.pii_patterns import KINDS
from gridlake.llm.quality import score_quality, train_quality_model
from gridlake.llm.token_store import read_token_store, write_token_store
from gridlake.storage import make_scratch_path


def _with_prediction(
    scored_df: DataFrame, threshold: float, *extra_cols: Column
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted, *extra_cols
    )


def _format_spans(spans: Column | str, *fields: str) -> Column:
    """Format spans as a comma-separated string, joining each span's ``fields`` with colons."""
    return array_join(
        transform(spans, lambda s: concat_ws(":", *(s[f] for f in fields))), ","
    )


def personal_data_report(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report each document's PII spans, with counts and a checksum of the pattern matches."""
    tagger = pii.train_tagger(pii.starter_table(spark))
    pattern_spans = F.filter("spans", lambda span: span["by_pattern"])

    def count_spans(kind: str) -> Column:
        return size(F.filter(pattern_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    return pii.find_personal_data(
        read_table(spark, corpus_dir, "documents"), tagger
    ).select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in KINDS),
        sha2(_format_spans(pattern_spans, "kind", "start", "end"), 256).alias(
            "base_sha256"
        ),
        _format_spans("spans", "kind", "start", "end").alias("spans"),
    )


def near_duplicate_report(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report each document's near-duplicate group and whether deduplication keeps it."""
    return find_near_duplicate_groups(read_table(spark, corpus_dir, "documents"))


def license_report(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report each document's confirmed license families and all candidate notice paragraphs."""
    model = licenses.train_license_model(licenses.build_synthetic_training_data(spark))
    return licenses.scan_licenses(
        read_table(spark, corpus_dir, "documents"), model
    ).select(
        "doc_id",
        "family",
        array_join("families", ",").alias("families"),
        array_max("notices.probability").alias("probability"),
        array_max("notices.similarity").alias("similarity"),
        _format_spans("notices", "family", "start", "end").alias("notices"),
    )


def quality_report(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report each document's probability of being high-quality text."""
    documents = read_table(spark, corpus_dir, "documents")
    model = train_quality_model(documents, read_training_labels(spark, corpus_dir))
    return _with_prediction(score_quality(documents, model), 0.5)


def toxicity_report(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report each document's toxicity probability and toxic passages."""
    documents = read_table(spark, corpus_dir, "documents")
    model = toxicity.train_toxicity_model(
        documents, read_training_labels(spark, corpus_dir)
    )
    passages = _format_spans("passages", "start", "end").alias("passages")
    return _with_prediction(
        toxicity.score_toxicity(documents, model), toxicity.THRESHOLD, passages
    )


def token_store_report(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Write a token store to scratch space, read it back and summarize each document."""
    root = make_scratch_path(spark, "tokens")
    write_token_store(read_table(spark, corpus_dir, "documents"), root)
    return read_token_store(spark, root).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"), "stored_bytes"
    )


def packing_report(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report the position of each document chunk in the packed training sequences."""
    return pack_documents(read_table(spark, corpus_dir, "documents")).select(
        *("doc_id", "start", "length", crc32("ids").alias("ids_crc32")),
        *("doc_tokens", "sequence_id", "offset"),
    )


def contamination_report(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report how much of each document overlaps the benchmark, and which items it matches."""
    contamination_df = find_contamination(
        read_table(spark, corpus_dir, "documents"),
        read_table(spark, corpus_dir, "benchmark"),
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        size("hit_words").cast("long").alias("n_hit"),
        size("items").cast("long").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        (size("hit_words") > 0).alias("contaminated"),
    )
