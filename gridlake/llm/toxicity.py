"""Detect toxic passages as maximal-scoring segments of per-word log-odds.

Document-level labels are used to estimate the log-odds of each word and stem occurring in toxic
versus clean text, under a Dirichlet prior (Monroe, Colaresi and Quinn, "Fightin' Words", 2008).
Uninformative terms share a slightly negative default score. Scoring finds every maximal segment,
so a single abusive passage is not diluted by a long document. An extreme-value distribution fitted
to the segments of clean documents converts a segment's score and its text's length to a p-value.
A document's score is derived from the combined p-values of its passages.
"""

from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, explode, lit, log, when

from gridlake.llm.arrays import (
    HashIndex,
    hash_spans,
    is_run_start,
    list_array,
    mix64,
    struct_array,
)
from gridlake.llm.batches import (
    Batches,
    map_batches,
    apply_text_udf,
    iter_text_chunks,
    sanitize_text,
)
from gridlake.llm.corpus import sample_labelled_texts, flatten_document_result
from gridlake.llm.fitting import log_loss, minimize, sigmoid
from gridlake.llm.minhash import MinHash
from gridlake.llm.segments import ExtremeValues, maximal_segments
from gridlake.llm.words import SPLIT_ON_PUNCTUATION, Words
from gridlake.operators.reduce import first_per_key
from gridlake.storage import materialize, short_lived_scratch

THRESHOLD = 0.7
# Maximum p-value for a passage to be flagged as toxic.
SIGNIFICANCE = 0.05

_STEM_BYTES = 6
# Number of LSH bands, each of two MinHash values. Examples matching on any band are near duplicates.
_BANDS = 8
# Strength of the Dirichlet prior, as a pseudo-count per term.
_PRIOR_COUNT = 2.0
# Log-likelihood ratio at which a term is 50% likely to be discriminative; high because few are.
_EVIDENCE_MIDPOINT = 8.0
_MIN_EVIDENCE = 4.0
# Small log-odds tend to reflect the topics, languages and duplicates in the training data. The
# minimum log-odds threshold is selected from these candidates by leave-one-out loss.
_FLOORS = (1.0, 2.0, 3.0, 4.0, 5.0)
_DEFAULT_WORD_SCORE = -0.03
# Number of low bits in a term hash reserved for the text's index within its chunk.
_TEXT_BITS = 13
# Sentinel key for the total counts across all terms.
_ALL_TERMS_KEY = 0

_RESULT_DDL = (
    "score double, "
    "passages array<struct<start: long, end: long, log_odds: double, p_value: double>>"
)


def _split_words(texts: pa.StringArray) -> Words:
    return Words.of(pc.utf8_lower(texts), SPLIT_ON_PUNCTUATION)


def _extract_terms(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all words and of long words' stems, with the word index of each."""
    long_idx = np.flatnonzero(words.ends - words.starts > _STEM_BYTES)
    stems = mix64(
        hash_spans(
            words.folded, words.starts[long_idx], np.full(len(long_idx), _STEM_BYTES)
        )
    )
    hashes = np.concatenate([words.hashes, stems]) >> _TEXT_BITS << _TEXT_BITS
    return hashes, np.concatenate([np.arange(len(words.starts)), long_idx])


def _count_document_frequencies(
    texts: pa.StringArray, labels: np.ndarray
) -> pa.RecordBatch:
    """Count the toxic and clean texts that contain each term."""
    words = _split_words(texts)
    terms, word_idx = _extract_terms(words)
    postings = np.sort(terms.view(np.int64) | words.owners[word_idx])
    postings = postings[is_run_start(postings)]
    text_idx = postings & ((1 << _TEXT_BITS) - 1)
    term_starts = np.flatnonzero(is_run_start(postings - text_idx))
    n_toxic = np.add.reduceat(labels[text_idx].astype(np.int64), term_starts)
    n_clean = np.diff(term_starts, append=len(postings)) - n_toxic
    return pa.record_batch(
        {
            "term": np.append((postings - text_idx)[term_starts], _ALL_TERMS_KEY),
            "toxic": np.append(n_toxic, n_toxic.sum()),
            "clean": np.append(n_clean, n_clean.sum()),
        }
    )


@dataclass(frozen=True)
class Lexicon:
    """Lookup table of log-odds for the discriminative ``terms``."""

    terms: HashIndex
    log_odds: np.ndarray

    def look_up(self, words: Words) -> np.ndarray:
        """Return the higher log-odds of each word and its stem, or 0 if neither is in the lexicon."""
        terms, word_idx = _extract_terms(words)
        found, rows = self.terms.find(terms)
        log_odds = np.zeros(len(words.starts))
        np.maximum.at(log_odds, word_idx[found], self.log_odds[rows])
        return log_odds


def _find_segments(
    words: Words, log_odds: np.ndarray, floor: float
) -> tuple[np.ndarray, ...]:
    """Return the first word index, last word index and score of each text's maximal segments."""
    positive_idx = np.flatnonzero(log_odds > floor)
    segments = []
    for start, end in pairwise(
        [*np.flatnonzero(is_run_start(words.owners[positive_idx])), len(positive_idx)]
    ):
        word_idx = positive_idx[start:end]
        cumsum_after = log_odds[word_idx].cumsum() + _DEFAULT_WORD_SCORE * (
            word_idx - word_idx[0] - np.arange(len(word_idx))
        )
        cumsum_before = cumsum_after - log_odds[word_idx]
        segments += maximal_segments(
            zip(
                word_idx.tolist(),
                cumsum_before.tolist(),
                cumsum_after.tolist(),
                strict=True,
            )
        )
    first_idx, last_idx, segment_scores = np.array(segments).reshape(-1, 3).T
    return first_idx.astype(np.int64), last_idx.astype(np.int64), segment_scores.copy()


def _smoothed_log_odds(
    n_toxic: np.ndarray, n_clean: np.ndarray, base_rate: float
) -> np.ndarray:
    """Return each term's smoothed log-odds, weighted by the probability that it is discriminative.

    ``base_rate`` is the fraction of all term-document pairs that come from toxic texts.
    """
    n_toxic = np.maximum(n_toxic, 1e-9)
    n_clean = np.maximum(n_clean, 1e-9)
    log_odds = np.log(
        (n_toxic / base_rate + _PRIOR_COUNT)
        / (n_clean / (1 - base_rate) + _PRIOR_COUNT)
    )
    total = n_toxic + n_clean
    evidence = n_toxic * np.log(n_toxic / total / base_rate) + n_clean * np.log(
        n_clean / total / (1 - base_rate)
    )
    return log_odds * sigmoid(evidence - _EVIDENCE_MIDPOINT)


def _aggregate_surprisal(
    surprisals: np.ndarray, text_idx: np.ndarray, n_texts: int
) -> np.ndarray:
    """Sum the surprisal of each text's significant segments, falling back to its top segment."""
    sums = np.bincount(
        text_idx, surprisals * (surprisals >= -np.log(SIGNIFICANCE)), n_texts
    )
    text_surprisals = sums.astype(float)
    np.maximum.at(text_surprisals, text_idx, surprisals)
    return text_surprisals


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, log-odds floor, null distribution and logistic calibration of surprisal."""

    lexicon: Lexicon
    floor: float
    chance: ExtremeValues
    slope: float
    intercept: float

    def __call__(self, texts: pa.StringArray) -> pa.StructArray:
        words = _split_words(texts)
        first_idx, last_idx, segment_scores = _find_segments(
            words, self.lexicon.look_up(words), self.floor
        )
        text_idx = words.owners[first_idx]
        surprisals = self.chance.surprise(segment_scores, words.counts[text_idx])
        scores = sigmoid(
            self.slope * _aggregate_surprisal(surprisals, text_idx, len(texts))
            + self.intercept
        )
        is_significant = surprisals >= -np.log(SIGNIFICANCE)
        passages = struct_array(
            start=words.code_points(
                words.starts[first_idx[is_significant]], text_idx[is_significant]
            ),
            end=words.code_points(
                words.ends[last_idx[is_significant]], text_idx[is_significant]
            ),
            log_odds=segment_scores[is_significant],
            p_value=np.exp(-surprisals[is_significant]),
        )
        offsets = np.searchsorted(text_idx[is_significant], np.arange(len(texts) + 1))
        return struct_array(score=scores, passages=list_array(passages, offsets))


def _band_keys(texts: pa.StringArray) -> pa.ListArray:
    minhash = MinHash(coordinates=2 * _BANDS)
    signatures, offsets = minhash.signatures(*minhash.shingle_sets(texts))
    return list_array(signatures[::2] ^ signatures[1::2], offsets // 2)


def _deduplicate_examples(examples_df: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``label`` for examples with no earlier near duplicate of the same label.

    Otherwise, every word in a heavily duplicated text would appear discriminative.
    """
    keys_df = examples_df.select(
        "doc_id", "label", apply_text_udf(_band_keys, "array<long>").alias("keys")
    )
    exploded_df = keys_df.withColumn("key", explode("keys"))
    first_per_bucket_df = exploded_df.groupBy("key", "label").agg(
        F.min("doc_id").alias("doc_id")
    )
    return (
        first_per_bucket_df.groupBy("doc_id", "label")
        .count()
        .filter(col("count") >= _BANDS)
        .drop("count")
    )


def _select_discriminative_terms(
    examples_df: DataFrame, max_terms: int
) -> tuple[pa.Table, float]:
    """Return counts for the terms most strongly associated with toxicity, and the base rate."""

    def count_terms(batches: Batches) -> Batches:
        for batch in batches:
            for rows, texts in iter_text_chunks(batch["text"], size=256 << _TEXT_BITS):
                yield _count_document_frequencies(
                    texts, batch["label"][rows].to_numpy()
                )

    texts_df = examples_df.select(sanitize_text().alias("text"), "label")
    partial_counts_df = map_batches(
        texts_df, count_terms, "term long, toxic long, clean long"
    )
    with short_lived_scratch(examples_df.sparkSession):
        sum_exprs = [F.sum(name).alias(name) for name in ("toxic", "clean")]
        counts_df = materialize(
            partial_counts_df.groupBy("term").agg(*sum_exprs), "terms"
        )
        _, total_toxic, total_clean = counts_df.filter(
            col("term") == _ALL_TERMS_KEY
        ).first() or (0, 0, 0)
        base_rate = (total_toxic + 1) / (total_toxic + total_clean + 2)
        n_toxic, n_clean = col("toxic"), col("clean")
        toxic_rate = n_toxic / (n_toxic + n_clean)
        clean_evidence = coalesce(
            n_clean * log((1 - toxic_rate) / (1 - base_rate)), lit(0.0)
        )
        evidence = when(
            n_toxic > base_rate * (n_toxic + n_clean),
            n_toxic * log(toxic_rate / base_rate) + clean_evidence,
        )
        ranked_df = counts_df.filter(evidence >= _MIN_EVIDENCE).orderBy(
            evidence.desc(), "term"
        )
        return ranked_df.limit(max_terms).toArrow(), base_rate


def _score_segments(lexicon: Lexicon, texts: pa.StringArray) -> pa.StructArray:
    words = _split_words(texts)
    log_odds = lexicon.look_up(words)
    scores_by_floor = {}
    for floor in _FLOORS:
        first_idx, _, segment_scores = _find_segments(words, log_odds, floor)
        scores_by_floor[f"above_{floor:g}"] = list_array(
            segment_scores, np.searchsorted(first_idx, words.bounds)
        )
    return struct_array(n_words=words.counts, **scores_by_floor)


def _fit_calibrated_model(
    lexicon: Lexicon, floor: float, scored_examples: pa.Table
) -> tuple[float, ToxicityModel]:
    """Fit the null distribution and calibration to segment scores; return the loss and model."""
    labels = scored_examples["label"].to_numpy()
    lengths = scored_examples["n_words"].to_numpy()
    scores_per_text = scored_examples[f"above_{floor:g}"].combine_chunks()
    scores = scores_per_text.flatten().to_numpy()
    text_idx = pc.list_parent_indices(scores_per_text).to_numpy()
    clean_scores = scores[labels[text_idx] == 0]
    null_dist = ExtremeValues.fit(
        lengths[labels == 0].sum(), len(clean_scores), clean_scores.sum()
    )
    surprisals = _aggregate_surprisal(
        null_dist.surprise(scores, lengths[text_idx]), text_idx, len(labels)
    )
    design_matrix = np.column_stack([surprisals, np.ones(len(labels))])
    # With no training examples, a text exactly at the significance threshold scores 0.5.
    prior = np.array([1.0, np.log(SIGNIFICANCE)])

    def loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        logits = design_matrix @ weights
        deviation = weights - prior
        return (
            log_loss(logits, labels) + deviation @ deviation / 2,
            (sigmoid(logits) - labels) @ design_matrix + deviation,
        )

    weights = minimize(loss_and_gradient, prior)
    return loss_and_gradient(weights)[0], ToxicityModel(
        lexicon, floor, null_dist, *weights.tolist()
    )


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 100_000,
    max_terms: int = 200_000,
) -> ToxicityModel:
    """Train on at most ``max_examples`` documents, using the ``toxic`` column of ``labels``.

    The lexicon is limited to ``max_terms`` terms. Exact and near duplicates count once, and rows
    with a null id, label or text are ignored. With no toxic examples, every text scores near 0.
    """
    sample_df = sample_labelled_texts(documents, labels, "toxic", max_examples)
    deduplicated_df = broadcast(
        materialize(_deduplicate_examples(sample_df), "examples")
    )
    examples_df = documents.select("doc_id", "text").join(deduplicated_df, "doc_id")
    counts, base_rate = _select_discriminative_terms(examples_df, max_terms)
    terms, n_toxic, n_clean = (
        counts[name].to_numpy() for name in ("term", "toxic", "clean")
    )
    lexicon = Lexicon(
        HashIndex(terms.view(np.uint64)),
        _smoothed_log_odds(n_toxic, n_clean, base_rate),
    )

    def score_leave_one_out(label: int) -> DataFrame:
        loo_lexicon = replace(
            lexicon,
            log_odds=_smoothed_log_odds(
                n_toxic - label, n_clean - 1 + label, base_rate
            ),
        )
        schema = ", ".join(
            ["n_words long", *(f"above_{floor:g} array<double>" for floor in _FLOORS)]
        )
        scores_col = apply_text_udf(partial(_score_segments, loo_lexicon), schema)
        class_df = examples_df.filter(col("label") == label)
        return class_df.select("doc_id", "label", scores_col.alias("scan")).select(
            "doc_id", "label", "scan.*"
        )

    scored_df = score_leave_one_out(0).union(score_leave_one_out(1))
    scored_examples = first_per_key(scored_df, ["doc_id"]).toArrow().sort_by("doc_id")
    return min(
        (_fit_calibrated_model(lexicon, floor, scored_examples) for floor in _FLOORS),
        key=itemgetter(0),
    )[1]


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id``, toxicity ``score`` (0 to 1) and significant ``passages``.

    Each passage has ``start`` and exclusive ``end`` code point offsets, ``log_odds`` and ``p_value``.
    Texts that are null, empty or contain no words get no passages and the minimum score. Long texts
    are not truncated. Duplicate rows and null ids are scored normally; empty input returns no rows.
    """
    return flatten_document_result(documents, apply_text_udf(model, _RESULT_DDL))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep rows that :func:`score_toxicity` scores below ``threshold``, preserving all columns."""
    return documents.filter(apply_text_udf(model, _RESULT_DDL)["score"] < threshold)
