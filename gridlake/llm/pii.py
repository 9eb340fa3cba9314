"""Detect and redact personally identifiable information (PII).

Regex patterns match email addresses, IP addresses, card numbers and international phone numbers in
standard formats. A conditional random field (CRF) over word shapes covers what they miss:
obfuscated addresses, national phone numbers, adjacent numbers that run together, and any other
entity type in its training data, such as names and street addresses.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col

from gridlake.llm.arrays import HashIndex, is_run_start
from gridlake.llm.batches import apply_text_udf, sanitize_text
from gridlake.llm.corpus import bounded_sample
from gridlake.llm.crf import LinearChainCRF, fit_crf
from gridlake.llm.pii_examples import generate_synthetic_sentences
from gridlake.llm.pii_patterns import KINDS, Span, find_pattern_spans, is_plausible
from gridlake.llm.word_shapes import Tokens, feature_count

# Minimum occurrences in the training examples for a word to get its own feature.
_CUE_COUNT = 8

_SPAN_FIELDS = {"kind": pa.string(), "start": pa.int64(), "end": pa.int64()}
_SPANS_ARROW_TYPE = pa.list_(pa.struct({**_SPAN_FIELDS, "by_pattern": pa.bool_()}))
_SPANS_DDL = "array<struct<kind: string, start: long, end: long, by_pattern: boolean>>"


@dataclass(frozen=True)
class Tagger:
    """BIO tagger. State ``2k + 1`` begins a span of ``kinds[k]``, and ``2k + 2`` continues it."""

    kinds: list[str]
    cue_words: HashIndex
    field: LinearChainCRF

    def tag(self, texts: list[str]) -> list[list[Span]]:
        """Return the spans from each text's most likely state sequence."""
        tokens = Tokens.of(texts)
        states = self.field.decode(tokens.chain(self.cue_words))
        kind_ids = (states - 1) // 2
        first_tokens = np.flatnonzero(is_run_start(kind_ids) | (states % 2 == 1))
        is_entity = states[first_tokens] > 0
        first_tokens, last_tokens = (
            first_tokens[is_entity],
            np.roll(first_tokens, -1)[is_entity] - 1,
        )
        text_indices = (
            np.searchsorted(tokens.origins, tokens.starts[first_tokens], "right") - 1
        )
        offsets = tokens.origins[text_indices]
        span_rows = np.column_stack(
            [
                text_indices,
                kind_ids[first_tokens],
                tokens.starts[first_tokens] - offsets,
                tokens.ends[last_tokens] - offsets,
            ]
        )
        spans = [[] for _ in texts]
        for text_index, kind_id, start, end in span_rows.tolist():
            spans[text_index].append(Span(self.kinds[kind_id], start, end))
        return spans

    def find(self, texts: list[str]) -> list[list[tuple[str, int, int, bool]]]:
        """Return each text's spans, sorted by kind and start, with a flag for pattern matches."""
        results = []
        for text, crf_spans in zip(texts, self.tag(texts), strict=True):
            pattern_spans = find_pattern_spans(text)
            spans = [(*span, True) for span in pattern_spans]
            spans += [
                (*span, False)
                for span in _find_additional_spans(text, crf_spans, pattern_spans)
            ]
            results.append(
                sorted(spans, key=lambda span: (self.kinds.index(span[0]), span[1:]))
            )
        return results


def _find_additional_spans(
    text: str, crf_spans: list[Span], pattern_spans: list[Span]
) -> list[Span]:
    """Return the plausible CRF spans that are not fully covered by pattern matches."""
    covered = np.zeros(len(text) if crf_spans else 0, bool)
    for span in pattern_spans:
        covered[span.start : span.end] = True
    candidates = (
        span for span in crf_spans if not covered[span.start : span.end].all()
    )
    return [
        span
        for span in candidates
        if is_plausible(span.kind, text[span.start : span.end])
    ]


def _redact_spans(text: str, spans: list[tuple[str, int, int, bool]]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def starter_table(spark: SparkSession) -> DataFrame:
    """Build synthetic labelled sentences for eight PII kinds. Add your own with ``union``."""
    texts, spans = zip(*generate_synthetic_sentences(), strict=True)
    labelled = pa.table(
        {"text": texts, "spans": pa.array(spans, pa.list_(pa.struct(_SPAN_FIELDS)))}
    )
    return spark.createDataFrame(labelled)


def train_tagger(labelled: DataFrame, max_examples: int = 5000) -> Tagger:
    """Train a tagger on at most ``max_examples`` distinct rows of ``text`` and ``spans``.

    A span has a ``kind``, a ``start`` and an exclusive ``end`` in code points, and labels the
    tokens that start within it. Null span lists are treated as empty, and spans that contain a null
    or overlap an earlier span are ignored. With no examples, the tagger finds only pattern matches.
    """
    sample = bounded_sample(
        labelled.select(sanitize_text().alias("text"), "spans"), max_examples
    )
    examples = sample.collect()
    tokens = Tokens.of([example.text for example in examples])
    spans = [
        Span(
            span.kind,
            offset + max(span.start, 0),
            offset + min(span.end, len(example.text)),
        )
        for example, offset in zip(examples, tokens.origins, strict=True)
        for span in example.spans or []
        if span and None not in span
    ]
    kinds = [*KINDS, *sorted({span.kind for span in spans} - set(KINDS))]
    states = np.zeros(len(tokens.starts), np.int64)
    for kind, start, end in spans:
        span_states = states[slice(*np.searchsorted(tokens.starts, [start, end]))]
        if not span_states.any():
            span_states[:] = 2 * kinds.index(kind) + 2
            span_states[:1] -= 1
    word_hashes, counts = np.unique(
        tokens.hashes[tokens.is_alphabetic], return_counts=True
    )
    cue_words = HashIndex(word_hashes[counts >= _CUE_COUNT])
    from_state, to_state = np.indices((2 * len(kinds) + 1,) * 2)
    allowed_transitions = (
        (to_state == 0)
        | (to_state % 2 == 1)
        | (to_state == from_state)
        | (to_state == from_state + 1)
    )
    crf = fit_crf(
        tokens.chain(cue_words), states, feature_count(cue_words), allowed_transitions
    )
    return Tagger(kinds, cue_words, crf)


def find_personal_data(documents: DataFrame, tagger: Tagger) -> DataFrame:
    """Return each row's ``doc_id`` and PII ``spans``, sorted by the tagger's kinds, then by start.

    A span has a ``kind``, a ``start`` and an exclusive ``end`` in code points, and a ``by_pattern``
    flag. Spans may overlap. Null and empty texts have no spans, and long texts are not truncated.
    Duplicate rows and null ids are processed normally, and empty input returns no rows.
    """
    spans = apply_text_udf(
        lambda texts: pa.array(tagger.find(texts.to_pylist()), _SPANS_ARROW_TYPE),
        _SPANS_DDL,
    )
    return documents.select("doc_id", spans.alias("spans"))


def redact_personal_data(documents: DataFrame, tagger: Tagger) -> DataFrame:
    """Replace each span from :func:`find_personal_data` with ``[KIND]``.

    All rows and columns are preserved. Overlapping spans are merged and take the kind of the first.
    Texts without PII, including nulls, are unchanged.
    """

    def redact(batch: pa.StringArray) -> pa.StringArray:
        texts = batch.to_pylist()
        texts_with_spans = zip(texts, tagger.find(texts), strict=True)
        return pa.array(
            [
                _redact_spans(text, spans) if spans else None
                for text, spans in texts_with_spans
            ],
            pa.string(),
        )

    return documents.withColumn(
        "text", coalesce(apply_text_udf(redact, "string"), col("text"))
    )
