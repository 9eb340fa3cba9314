"""Test near-duplicate grouping against a brute-force pairwise comparison."""

import random
from itertools import combinations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from gridlake.llm import near_duplicates, queries
from gridlake.llm.minhash import MinHash
from gridlake.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.comparison import assert_rows_equal, collect_rows
from tests.llm.texts import EDGE_CASE_ROWS, make_documents_df, prose, random_words


def shingles(text):
    words = (text or "").encode().lower().split()
    return (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def brute_force_groups(rows):
    shingle_sets = [shingles(text) for _, text in rows]
    groups = [{i} for i in range(len(rows))]
    eligible = [
        i
        for i, shingle_set in enumerate(shingle_sets)
        if shingle_set and rows[i][0] is not None
    ]
    for a, b in combinations(eligible, 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if b not in groups[a] and 100 * overlap >= 75 * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            merged = groups[a] | groups[b]
            for i in merged:
                groups[i] = merged
    component_ids = [min(rows[i][0] for i in group) for group in groups]
    return [
        (doc_id, len(shingle_set), component_id, doc_id == component_id)
        for (doc_id, _), shingle_set, component_id in zip(
            rows, shingle_sets, component_ids, strict=True
        )
    ]


def apply_random_edits(words, num_edits, seed):
    rng, edited = random.Random(seed), list(words)
    for _ in range(num_edits):
        edited[rng.randrange(len(edited))] = rng.choice(["one", "two", f"new{seed}"])
    return " ".join(edited)


def make_near_duplicate_corpus():
    base = random_words(200, "base")
    passage = random_words(100, "passage")
    chain_words = random_words(600, "road")
    numbered = [f"w{i}" for i in range(200)]
    texts = [
        *(apply_random_edits(base, seed % 12, seed) for seed in range(250)),
        *(
            " ".join(passage + random_words(extra // 2, extra))
            for extra in range(20, 140)
        ),
        # A chain of sliding windows in which only adjacent documents are near-duplicates.
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 500, 12)),
        # Jaccard similarities exactly at the threshold (75/100) and just below it (59/79).
        *(
            " ".join(part)
            for part in (numbered[:79], numbered[:104], numbered[-63:], numbered[-83:])
        ),
        *["Same words", "same\tWORDS", "words same", "É", "é"],
        *[prose(50, "copy")] * 200,
        *(prose(60, seed) for seed in range(50)),
    ]
    random.Random(1).shuffle(texts)
    return [
        *enumerate(texts),
        *EDGE_CASE_ROWS,
        (908, prose(30, "other text")),
        (None, prose(50, "copy")),
    ]


def test_small_blocks_preserve_groups_and_limit_tile_size(spark, monkeypatch):
    max_tile_sizes = []
    original_merges = near_duplicates._merges

    def merges_spy(tiles, hasher):
        max_tile_sizes.append(
            tiles.groupBy("tile", "visits").count().agg({"count": "max"}).first()[0]
        )
        return original_merges(tiles, hasher)

    monkeypatch.setattr(near_duplicates, "_merges", merges_spy)
    rows = make_near_duplicate_corpus()
    groups = find_near_duplicate_groups(
        make_documents_df(spark, rows), block_weight=3000
    )
    assert_rows_equal(groups, brute_force_groups(rows))
    assert len(max_tile_sizes) == 2 and all(0 < size < 40 for size in max_tile_sizes)


def test_long_chains_stay_connected_across_blocks(spark):
    chains = [random_words(700, ("road", i)) for i in range(40)]
    windows = [
        (chain_id, " ".join(words[start : start + 100]))
        for chain_id, words in enumerate(chains)
        for start in range(0, 600, 12)
    ]
    random.Random(2).shuffle(windows)
    component_ids = {
        chain_id: doc_id for doc_id, (chain_id, _) in reversed(list(enumerate(windows)))
    }
    groups = find_near_duplicate_groups(
        make_documents_df(spark, enumerate(text for _, text in windows))
    )
    expected = [
        (doc_id, component_ids[chain_id])
        for doc_id, (chain_id, _) in enumerate(windows)
    ]
    assert_rows_equal(groups.select("doc_id", "component_id"), expected)


def test_report_matches_brute_force_on_sample_corpus(spark, sample_dir):
    rows = collect_rows(
        pq.read_table(f"{sample_dir}/documents.parquet"), "doc_id", "text"
    )
    assert_rows_equal(
        queries.near_duplicate_report(spark, sample_dir), brute_force_groups(rows)
    )


def test_deduplication_keeps_one_row_per_group_and_all_columns(spark):
    rows = make_near_duplicate_corpus()
    documents = make_documents_df(spark, rows)
    deduplicated = drop_near_duplicates(documents)
    assert deduplicated.columns == documents.columns
    expected = {
        row
        for row, group in zip(rows, brute_force_groups(rows), strict=True)
        if group[-1]
    }
    assert_rows_equal(deduplicated.select("doc_id", "text"), expected)


def test_signature_collision_rate_matches_jaccard_similarity():
    hasher = MinHash()
    texts = [
        " ".join(f"{pair}-{k}" for k in range(size))
        for pair in range(500)
        for size in (79, 104)
    ]
    signatures, _ = hasher.signatures(*hasher.shingle_sets(pa.array(texts)))
    pairs = signatures.reshape(-1, 2, hasher.coordinates)
    collisions = (pairs[:, 0] == pairs[:, 1]).sum(axis=1)
    assert collisions.mean() == pytest.approx(0.75 * hasher.coordinates, abs=1)
    assert collisions.var() == pytest.approx(0.75 * 0.25 * hasher.coordinates, rel=0.25)
    assert collisions.min() >= hasher.match_threshold


def test_rejects_invalid_settings():
    for settings in ({"similarity": 0}, {"shingle_words": 0}, {"coordinates": 4}):
        with pytest.raises(ValueError):
            MinHash(**settings)
