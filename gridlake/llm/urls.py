"""Classify URLs with explicit rules, falling back to boosted trees on lexical features.

The features are lengths, depths, digit ratios, entropies and parameter counts, plus target
encodings of the URL's suffixes and host tokens. No URL is fetched.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    regexp_extract,
    translate,
    when,
)

from gridlake.llm.arrays import HashIndex
from gridlake.llm.batches import apply_text_udf, iter_text_chunks, sanitize_text
from gridlake.llm.boosted_trees import BoostedTrees, fit_boosted_trees
from gridlake.llm.corpus import bounded_sample
from gridlake.llm.words import (
    SPLIT_ON_WHITESPACE,
    SPLIT_ON_PUNCTUATION,
    Words,
    byte_counts,
    entropy,
)

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_FOLDS = 5
# Pseudo-count that smooths each key's block rate towards the global mean.
_PRIOR_COUNT = 2


class Rule(NamedTuple):
    """An allow or block rule matching a host, its subdomains and the path prefix ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


def _extract_part(texts: pa.StringArray, pattern: str) -> pa.StringArray:
    """Extract the named group ``part`` from each text's first match, or an empty string if none."""
    return pc.struct_field(pc.extract_regex(texts, pattern), "part").fill_null("")


class _ParsedUrls:
    """A batch of non-null URLs parsed into hosts and paths."""

    def __init__(self, urls: pa.StringArray):
        self.urls = urls
        self.hosts = pc.ascii_lower(_extract_part(urls, "://(?P<part>[^/?#]*)"))
        self.paths = _extract_part(urls, "://[^/?#]*(?P<part>[^?#]*)")

    def lexical_features(self) -> np.ndarray:
        queries = _extract_part(self.urls, r"^[^?#]*(?P<part>\?[^#]*)")
        columns = [
            pc.binary_length(part)
            for part in (self.urls, self.hosts, self.paths, queries)
        ]
        columns += [
            pc.count_substring(self.paths, "/"),
            pc.count_substring(self.hosts, "."),
            pc.count_substring(self.hosts, "-"),
            pc.count_substring_regex(self.hosts, "[@:]"),
            pc.count_substring_regex(queries, "[?&]"),
            pc.count_substring(self.urls, "%"),
        ]
        for part in (self.urls, self.hosts):
            counts = byte_counts(part)
            digit_counts = counts[:, list(string.digits.encode())].sum(axis=1)
            columns += [
                digit_counts / np.maximum(counts.sum(axis=1), 1),
                entropy(counts),
            ]
        return np.column_stack(columns)

    def keys(self) -> list[Words]:
        """Return the keys to encode: TLDs, two-label suffixes, path extensions and host tokens."""
        suffixes = (
            _extract_part(self.hosts, r"(?P<part>[^.]*)$"),
            _extract_part(self.hosts, r"(?P<part>[^.]*\.[^.]*)$"),
            _extract_part(self.paths, r"(?P<part>\.[^./]*)$"),
        )
        return [
            *(Words.of(part, SPLIT_ON_WHITESPACE) for part in suffixes),
            Words.of(self.hosts, SPLIT_ON_PUNCTUATION),
        ]


class _TargetEncoder:
    """Encodes each key as its smoothed block rate minus the global block rate."""

    def __init__(self, keys: Words, labels: np.ndarray, train_mask: np.ndarray):
        in_train = train_mask[keys.owners]
        unique_hashes, key_ids = np.unique(keys.hashes[in_train], return_inverse=True)
        deltas = labels[keys.owners[in_train]] - labels[train_mask].sum() / max(
            train_mask.sum(), 1
        )
        self._index = HashIndex(unique_hashes)
        self._excess = np.bincount(key_ids, deltas) / (
            np.bincount(key_ids) + _PRIOR_COUNT
        )

    def worst(self, keys: Words) -> np.ndarray:
        """Return the maximum encoding over each URL's keys. Unseen keys encode as 0."""
        found, key_ids = self._index.find(keys.hashes)
        encodings = np.zeros(len(keys.hashes))
        encodings[found] = self._excess[key_ids]
        max_encodings = np.where(keys.counts > 0, -1.0, 0.0)
        np.maximum.at(max_encodings, keys.owners, encodings)
        return max_encodings


@dataclass(frozen=True)
class UrlModel:
    """Predicts the probability that each URL should be blocked."""

    rates: list[_TargetEncoder]
    trees: BoostedTrees

    def __call__(self, urls: pa.StringArray) -> pa.DoubleArray:
        parsed = _ParsedUrls(urls)
        encodings = [
            encoder.worst(keys)
            for encoder, keys in zip(self.rates, parsed.keys(), strict=True)
        ]
        return pa.array(
            self.trees.predict(np.column_stack([parsed.lexical_features(), *encodings]))
        )


def _encode_out_of_fold(keys: Words, labels: np.ndarray) -> np.ndarray:
    """Target-encode each example using only the other folds, to prevent label leakage."""
    folds = np.arange(len(labels)) % _FOLDS
    return np.choose(
        folds,
        [_TargetEncoder(keys, labels, folds != k).worst(keys) for k in range(_FOLDS)],
    )


def train_url_model(labelled_df: DataFrame, max_examples: int = 100_000) -> UrlModel:
    """Train on at most ``max_examples`` distinct rows of ``url`` and ``blocked`` (a boolean).

    Rows with a null are dropped. With no examples, every URL scores 0.5 and is therefore allowed.
    """
    valid_df = labelled_df.select(
        "url", col("blocked").cast("boolean").cast("int")
    ).dropna()
    examples = bounded_sample(
        valid_df.withColumn("url", sanitize_text("url")), max_examples
    ).toArrow()
    urls = examples["url"].combine_chunks().cast(pa.string())
    labels = examples["blocked"].to_numpy()
    chunks = [chunk for _, chunk in iter_text_chunks(urls)] or [urls]
    lexical = np.vstack([_ParsedUrls(chunk).lexical_features() for chunk in chunks])
    all_keys = _ParsedUrls(urls).keys()
    features = np.column_stack(
        [lexical, *(_encode_out_of_fold(keys, labels) for keys in all_keys)]
    )
    encoders = [
        _TargetEncoder(keys, labels, np.ones(len(labels), bool)) for keys in all_keys
    ]
    return UrlModel(encoders, fit_boosted_trees(features, labels))


def _match_rule(rules: Sequence[Rule], host: Column, path: Column) -> Column:
    """Return the longest matching rule's name and verdict. Ties prefer longer hosts, then block."""
    sorted_rules = sorted(
        rules,
        key=lambda r: (len(r.host + r.path), len(r.host), r.verdict),
        reverse=True,
    )
    dotted_host = concat(lit("."), host)
    matches = (
        when(
            dotted_host.endswith(f".{rule.host}") & path.startswith(rule.path),
            lit([rule.host + rule.path, rule.verdict]),
        )
        for rule in sorted_rules
    )
    return coalesce(*matches, lit(None).cast("array<string>"))


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[Rule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``score`` for each ``url``.

    The longest matching rule determines the verdict. If none matches, ``rule`` is null and the URL
    is blocked when the model's ``score`` exceeds ``threshold``. The host follows the first ``://``
    and only its ASCII letters are lowercased.

    A null URL, or one without ``://``, has an empty host and path and falls back to the model. Long
    URLs are not truncated. Duplicate rows and null ids are classified normally, and empty input
    returns no rows.
    """
    host, path = (
        regexp_extract(sanitize_text("url"), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    parsed_df = pages.select(
        "page_id",
        translate(host, string.ascii_uppercase, string.ascii_lowercase).alias("host"),
        path.alias("path"),
        apply_text_udf(model, "double", "url").alias("score"),
    )
    matched_rule = _match_rule(rules, col("host"), col("path"))
    model_verdict = when(col("score") > threshold, "block").otherwise("allow")
    verdict = coalesce(matched_rule[1], model_verdict).alias("verdict")
    return parsed_df.select(
        "page_id", "host", "path", matched_rule[0].alias("rule"), verdict, "score"
    )
