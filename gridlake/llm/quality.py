"""Score text quality with an additive model over simple character, word and line features.

The model has one lookup table per feature and per selected feature pair, so scoring takes only a
few array additions and the model can be interpreted directly from its tables.
"""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gridlake.llm.additive_model import AdditiveModel, fit_additive_model
from gridlake.llm.arrays import hash_spans, is_run_start, matrix_array, runs
from gridlake.llm.batches import apply_text_udf
from gridlake.llm.corpus import sample_labelled_texts
from gridlake.llm.words import SPLIT_ON_WHITESPACE, Words, byte_counts, entropy
from gridlake.operators.reduce import first_per_key

_PUNCTUATION = b".,;:?'\"()-"
_BYTE_CLASSES = {
    "upper_case": string.ascii_uppercase.encode(),
    "letters": string.ascii_letters.encode() + bytes(range(128, 256)),
    "digits": string.digits.encode(),
    "punctuation": _PUNCTUATION,
    "symbols": string.punctuation.encode().translate(None, _PUNCTUATION),
}
FEATURE_NAMES = (
    *_BYTE_CLASSES,
    "byte_entropy",
    "words",
    "word_length",
    "distinct_words",
    "commonest_word",
    "doubled_words",
    "distinct_trigrams",
    "words_per_line",
    "distinct_lines",
    "closed_lines",
)


def _compute_diversity(
    hashes: np.ndarray, text_indices: np.ndarray, n_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct hash ratio and the relative frequency of its most common hash."""
    keys = np.sort(text_indices << 48 | (hashes >> 16).view(np.int64))
    run_starts = np.flatnonzero(is_run_start(keys))
    max_counts = np.zeros(n_texts, np.int64)
    np.maximum.at(
        max_counts, keys[run_starts] >> 48, np.diff(run_starts, append=len(keys))
    )
    totals = np.maximum(np.bincount(text_indices, minlength=n_texts), 1)
    return (
        np.bincount(keys[run_starts] >> 48, minlength=n_texts) / totals,
        max_counts / totals,
    )


def extract_features(texts: pa.StringArray) -> np.ndarray:
    """Compute ``FEATURE_NAMES`` over each full text. Most are ratios; all are 0 for empty text."""
    n_texts = len(texts)
    counts = byte_counts(texts)
    words = Words.of(texts, SPLIT_ON_WHITESPACE)
    n_bytes = np.maximum(counts.sum(axis=1), 1)
    n_words = np.maximum(words.counts, 1)
    features = {
        name: counts[:, list(byte_class)].sum(axis=1) / n_bytes
        for name, byte_class in _BYTE_CLASSES.items()
    }
    features["byte_entropy"] = entropy(counts)

    features["words"] = words.counts
    features["word_length"] = (
        np.bincount(words.owners, words.ends - words.starts, n_texts) / n_words
    )
    features["distinct_words"], features["commonest_word"] = _compute_diversity(
        words.hashes, words.owners, n_texts
    )
    repeats_previous = ~(is_run_start(words.hashes) | is_run_start(words.owners))
    features["doubled_words"] = (
        np.bincount(words.owners[repeats_previous], minlength=n_texts) / n_words
    )
    features["distinct_trigrams"], _ = _compute_diversity(*words.ngrams(3), n_texts)

    byte_values = np.frombuffer(words.raw, np.uint8)
    starts, ends = runs((byte_values != ord("\n")) & (byte_values != ord("\r")))
    text_indices = np.searchsorted(words.text_bounds, starts, "right") - 1
    n_lines = np.maximum(np.bincount(text_indices, minlength=n_texts), 1)
    features["words_per_line"] = words.counts / n_lines
    features["distinct_lines"], _ = _compute_diversity(
        hash_spans(words.raw, starts, ends - starts), text_indices, n_texts
    )
    features["closed_lines"] = (
        np.bincount(text_indices, np.isin(byte_values[ends - 1], list(b'.?"')), n_texts)
        / n_lines
    )
    return np.column_stack([features[name] for name in FEATURE_NAMES])


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    n_pairs: int = 6,
) -> AdditiveModel:
    """Train on at most ``max_examples`` documents whose ``quality`` in ``labels`` is 0 or 1.

    The model's lookup tables are keyed by index into ``FEATURE_NAMES``. Only the sampled examples'
    features are collected to the driver. Rows with a null id or label are ignored, and with no
    examples every text scores 0.5.
    """
    features = apply_text_udf(
        lambda texts: matrix_array(extract_features(texts)), "array<double>"
    )
    examples = sample_labelled_texts(documents, labels, "quality", max_examples)
    featurized = examples.select("doc_id", "label", features.alias("measures"))
    table = first_per_key(featurized, ["doc_id"]).toArrow().sort_by("doc_id")
    feature_matrix = (
        table["measures"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURE_NAMES))
    )
    return fit_additive_model(feature_matrix, table["label"].to_numpy(), n_pairs)


def score_quality(documents: DataFrame, model: AdditiveModel) -> DataFrame:
    """Return each row's ``doc_id`` and ``score``, the probability that its text is high quality.

    Null texts are scored as empty strings, and long texts are not truncated. Duplicate rows and
    null ids are scored normally, and empty input returns no rows.
    """
    score = apply_text_udf(
        lambda texts: pa.array(model.predict(extract_features(texts))), "double"
    )
    return documents.select("doc_id", score.alias("score"))
