"""Detect license notices with a paragraph classifier and confirm them against templates.

A multinomial logistic regression on word unigrams and bigrams predicts each paragraph's license
family, or ``unknown``. The temperature and the ``unknown`` bias are calibrated on a holdout set.
Each prediction is then compared with that family's templates, so that merely mentioning a license
does not count as a grant.
"""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    coalesce,
    lit,
    sort_array,
    struct,
    transform,
)

from gridlake.llm.arrays import (
    HashIndex,
    is_run_start,
    list_array,
    counts_to_row_indices,
)
from gridlake.llm.batches import apply_text_udf, sanitize_text
from gridlake.llm.corpus import bounded_sample
from gridlake.llm.fitting import dot, log_softmax, minimize
from gridlake.llm.license_notices import (
    TEMPLATES,
    UNKNOWN,
    Template,
    generate_synthetic_paragraphs,
)
from gridlake.llm.words import SPLIT_ON_PUNCTUATION, Words, ngram_hashes

# Minimum fraction of a template's bigrams that a paragraph must contain to be confirmed.
CONFIRMATION_THRESHOLD = 0.8

_NGRAM_WIDTHS = (1, 2)
_RIDGE = 0.1
_CALIBRATION_STRIDE = 5

_NOTICE_ARROW_TYPE = pa.struct(
    {
        "start": pa.int64(),
        "end": pa.int64(),
        "family": pa.string(),
        "probability": pa.float64(),
        "template": pa.string(),
        "similarity": pa.float64(),
    }
)
_NOTICES_DDL = (
    "array<struct<start: long, end: long, family: string, probability: double, "
    "template: string, similarity: double>>"
)


def _split_paragraphs(words: Words) -> Words:
    """Regroup words by paragraph, splitting at blank lines and newlines that follow a sentence."""
    raw_bytes = np.frombuffer(words.raw, np.uint8)
    newlines = np.flatnonzero(raw_bytes == ord("\n"))
    prev_bytes = raw_bytes.take(
        newlines - 1 - (raw_bytes[newlines - 1] == ord("\r")), mode="clip"
    )
    ends = newlines[np.isin(prev_bytes, list(b".!?\n"))] + 1
    return Words(
        words.raw,
        words.folded,
        np.union1d(words.text_bounds, ends),
        words.starts,
        words.ends,
    )


class _NgramPresenceMatrix:
    """A sparse binary matrix indicating which vocabulary n-grams occur in each paragraph."""

    def __init__(self, paragraphs: Words, vocabulary: HashIndex):
        self.shape = len(paragraphs.counts), len(vocabulary)
        coords = []
        for width in _NGRAM_WIDTHS:
            hashes, row_indices = paragraphs.ngrams(width)
            found, columns = vocabulary.find(hashes)
            coords.append(row_indices[found] << 32 | columns)
        sorted_coords = np.sort(np.concatenate(coords))
        self._rows, self._columns = np.divmod(
            sorted_coords[is_run_start(sorted_coords)], 1 << 32
        )

    @staticmethod
    def _product(
        targets: np.ndarray, sources: np.ndarray, dense: np.ndarray, size: int
    ) -> np.ndarray:
        return np.column_stack(
            [np.bincount(targets, column[sources], size) for column in dense.T]
        )

    def times(self, dense: np.ndarray) -> np.ndarray:
        return self._product(self._rows, self._columns, dense, self.shape[0])

    def transposed_times(self, dense: np.ndarray) -> np.ndarray:
        return self._product(self._columns, self._rows, dense, self.shape[1])


class _TemplateIndex:
    """Templates stored as bigram sets and grouped by license family."""

    def __init__(self, templates: Sequence[Template]):
        words = Words.of(
            pa.array([text for _, text in templates], pa.string()), SPLIT_ON_PUNCTUATION
        )
        hashes, row_indices = words.ngrams(2)
        self._by_family = defaultdict(list)
        for i, (family, text) in enumerate(templates):
            if bigrams := frozenset(hashes[row_indices == i].tolist()):
                self._by_family[family].append((bigrams, text))

    def closest(self, family: str, word_hashes: np.ndarray) -> tuple[str | None, float]:
        """Return the family's best-matching template and its containment score.

        Containment is the fraction of the template's bigrams found in the input. Ties go to the
        template with the most bigrams.
        """
        paragraph_bigrams = set(ngram_hashes(word_hashes, 2).tolist())
        scored_templates = (
            (len(bigrams & paragraph_bigrams) / len(bigrams), len(bigrams), text)
            for bigrams, text in self._by_family[family]
        )
        containment, _, text = max(scored_templates, default=(0.0, 0, None))
        return text, containment


@dataclass(frozen=True)
class LicenseModel:
    """Finds the paragraphs classified as notices in each text. ``families[0]`` is ``unknown``."""

    families: list[str]
    vocabulary: HashIndex
    weights: np.ndarray
    biases: np.ndarray
    wordings: _TemplateIndex

    def __call__(self, texts: pa.StringArray) -> pa.ListArray:
        words = Words.of(texts, SPLIT_ON_PUNCTUATION)
        paragraphs = _split_paragraphs(words)
        logits = (
            _NgramPresenceMatrix(paragraphs, self.vocabulary).times(self.weights)
            + self.biases
        )
        flagged = np.flatnonzero((logits.argmax(axis=1) > 0) & (paragraphs.counts > 0))
        start_words = paragraphs.bounds[flagged]
        end_words = paragraphs.bounds[flagged + 1]
        row_indices = counts_to_row_indices(words.counts)[start_words]
        start_chars = words.code_points(words.starts[start_words], row_indices)
        end_chars = words.code_points(words.ends[end_words - 1], row_indices)
        notices = []
        for k, probs in enumerate(np.exp(log_softmax(logits[flagged]))):
            family = self.families[probs.argmax()]
            match = self.wordings.closest(
                family, paragraphs.hashes[start_words[k] : end_words[k]]
            )
            notices.append((start_chars[k], end_chars[k], family, probs.max(), *match))
        return list_array(
            pa.array(notices, _NOTICE_ARROW_TYPE),
            np.searchsorted(row_indices, np.arange(len(texts) + 1)),
        )


def _fit_weights(features: _NgramPresenceMatrix, targets: np.ndarray) -> np.ndarray:
    """Fit the classifier and return one row of weights per n-gram, followed by a row of biases.

    ``targets`` is one-hot encoded; all-zero rows are excluded from the loss.
    """
    shape = features.shape[1] + 1, targets.shape[1]

    def objective(x: np.ndarray) -> tuple[float, np.ndarray]:
        weights = x.reshape(shape)
        log_probs = log_softmax(features.times(weights[:-1]) + weights[-1])
        errors = np.exp(log_probs) * targets.sum(axis=1, keepdims=True) - targets
        gradient = np.vstack(
            [features.transposed_times(errors), errors.sum(axis=0)]
        ).ravel()
        return (
            _RIDGE * dot(x, x) / 2 - (targets * log_probs).sum(),
            gradient + _RIDGE * x,
        )

    return minimize(objective, np.zeros(shape).ravel(), max_steps=80).reshape(shape)


def _fit_calibration(
    logits: np.ndarray, targets: np.ndarray
) -> tuple[float, np.ndarray]:
    """Fit a logit scale (inverse temperature) and an ``unknown`` bias offset to ``targets``."""
    is_unknown = np.arange(logits.shape[1]) == 0
    identity_params = np.array([1.0, 0.0])

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        log_probs = log_softmax(params[0] * logits + params[1] * is_unknown)
        errors = np.exp(log_probs) - targets
        delta = params - identity_params
        gradient = np.array([(errors * logits).sum(), errors[:, 0].sum()])
        return delta @ delta / 2 - (targets * log_probs).sum(), gradient + delta

    scale, offset = minimize(objective, identity_params)
    return scale, offset * is_unknown


def build_synthetic_training_data(spark: SparkSession) -> DataFrame:
    """Return labeled paragraphs for common public licenses. Use ``union`` to add your own."""
    texts, families = zip(*generate_synthetic_paragraphs(), strict=True)
    return spark.createDataFrame(pa.table({"text": texts, "family": families}))


def train_license_model(
    labeled_df: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    max_examples: int = 20_000,
) -> LicenseModel:
    """Train on up to ``max_examples`` distinct paragraphs with ``text`` and ``family`` columns.

    A null family is treated as ``unknown`` and a null text as empty. A model trained on no examples
    detects no notices.
    """
    cleaned_df = labeled_df.select(
        sanitize_text().alias("text"), coalesce("family", lit(UNKNOWN)).alias("family")
    )
    examples = bounded_sample(cleaned_df, max_examples).toArrow()
    labels = examples["family"].to_pylist()
    families = [UNKNOWN, *sorted(set(labels) - {UNKNOWN})]
    targets = np.eye(len(families))[[families.index(label) for label in labels]]

    paragraphs = Words.of(
        examples["text"].combine_chunks().cast(pa.string()), SPLIT_ON_PUNCTUATION
    )
    ngrams = np.concatenate([paragraphs.ngrams(width)[0] for width in _NGRAM_WIDTHS])
    unique_ngrams, counts = np.unique(ngrams, return_counts=True)
    vocabulary = HashIndex(unique_ngrams[counts >= 3])
    features = _NgramPresenceMatrix(paragraphs, vocabulary)

    is_holdout = np.arange(len(labels)) % _CALIBRATION_STRIDE == _CALIBRATION_STRIDE - 1
    params = _fit_weights(features, targets * ~is_holdout[:, None])
    weights, biases = params[:-1], params[-1]
    scale, offsets = _fit_calibration(
        (features.times(weights) + biases)[is_holdout], targets[is_holdout]
    )
    return LicenseModel(
        families,
        vocabulary,
        scale * weights,
        scale * biases + offsets,
        _TemplateIndex(templates),
    )


def scan_licenses(
    documents: DataFrame,
    model: LicenseModel,
    min_similarity: float = CONFIRMATION_THRESHOLD,
) -> DataFrame:
    """Return ``doc_id``, ``family``, ``families`` and ``notices`` for each row.

    A notice is a paragraph that the classifier assigns to a license family. It has ``start`` and
    exclusive ``end`` offsets in code points, a ``probability``, and the closest ``template`` with
    its ``similarity``. A notice is confirmed if its similarity is at least ``min_similarity``.
    ``families`` lists all confirmed families and ``family`` is the most probable one, with ties
    going to the name that sorts last.

    Texts without a confirmed notice, including null and empty texts, get the family ``unknown``.
    Long texts are not truncated. Duplicate rows and null ids are processed normally, and empty
    input produces no rows.
    """
    confirmed = F.filter(
        "notices", lambda notice: notice["similarity"] >= min_similarity
    )
    scored_families = transform(
        confirmed,
        lambda notice: struct(notice["probability"], notice["family"].alias("name")),
    )
    return documents.select(
        "doc_id", apply_text_udf(model, _NOTICES_DDL).alias("notices")
    ).select(
        "doc_id",
        coalesce(array_max(scored_families)["name"], lit(UNKNOWN)).alias("family"),
        sort_array(array_distinct(confirmed["family"])).alias("families"),
        "notices",
    )
