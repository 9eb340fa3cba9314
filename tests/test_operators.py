"""Tests for the generic operators against brute-force results, with skewed keys and edge cases."""

import random
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, desc, greatest, lit

from gridlake.operators import ridge
from gridlake.operators.components import connected_components
from gridlake.operators.edit_distance import edit_distance_join
from gridlake.operators.neighbors import nearest_neighbors
from gridlake.operators.numbering import with_rank, with_row_number
from gridlake.operators.reduce import first_per_key, last_per_key
from gridlake.session import overridden_settings
from tests.brute_force import assert_approximate_neighbors, solve_dense_ridge
from tests.comparison import assert_rows_equal, collect_rows


def test_first_and_last_per_key_select_whole_rows_and_break_ties_by_value(spark):
    df = spark.sql("""
        VALUES (1, 2, 'late'), (1, 1, NULL), (2, 1, 'b'), (2, 1, 'a'), (NULL, 5, 'ball')
        AS rows(key, time, label)
    """)
    first_df, last_df = (
        deduplicate(df, ["key"], ["time"])
        for deduplicate in (first_per_key, last_per_key)
    )
    assert_rows_equal(first_df, [(1, 1, None), (2, 1, "a"), (None, 5, "ball")])
    assert_rows_equal(last_df, [(1, 2, "late"), (2, 1, "b"), (None, 5, "ball")])


def test_row_numbers_are_consecutive_across_partitions(spark):
    df = spark.range(3000).withColumn("score", greatest(col("id") * 37 % 90, lit(30)))
    with overridden_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered_df = with_row_number(df, [desc("score"), "id"], "number")
    assert len(numbered_df.inputFiles()) > 1
    sorted_rows = sorted(numbered_df.collect(), key=lambda row: (-row.score, row.id))
    assert [row.number for row in sorted_rows] == list(range(1, 3001))


def test_rank_orders_nulls_last_and_supports_top_n(spark):
    df = spark.sql(
        "VALUES ('a', NULL), ('c', 5), ('b', 5), ('d', -1) AS rows(name, yards)"
    )
    expected = [("b", 5, 1), ("c", 5, 2), ("d", -1, 3), ("a", None, 4)]
    assert_rows_equal(with_rank(df, "yards", "name"), expected)
    assert_rows_equal(with_rank(df, "yards", "name", top=2), expected[:2])


def test_connected_components_handles_long_chains_stars_and_degenerate_edges(spark):
    chain = random.Random(1).sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((500, leaf) for leaf in range(100, 300)),
        *[(600, 600), (601, 602), (602, 601), (603, None)],
    ]
    edge_table = pa.table(dict(zip("ab", zip(*edges, strict=True), strict=True)))
    expected = [
        *((node, 0) for node in range(1, 40)),
        *((node, 100) for node in [*range(101, 300), 500]),
        (602, 601),
    ]
    assert_rows_equal(connected_components(spark.createDataFrame(edge_table)), expected)


@cache
def levenshtein(a: str, b: str) -> int:
    if not a or not b:
        return len(a + b)
    substitution_cost = levenshtein(a[1:], b[1:]) + (a[0] != b[0])
    return min(substitution_cost, levenshtein(a[1:], b) + 1, levenshtein(a, b[1:]) + 1)


@pytest.mark.parametrize("max_distance", [0, 1, 3])
def test_edit_distance_join_matches_brute_force(spark, max_distance):
    rng = random.Random(max_distance)
    texts = ["".join(rng.choices("abé𝒜", k=rng.randrange(10))) for _ in range(300)]
    rows = [(rng.randrange(2), text) for text in texts]
    left, right = rows[:150], rows[150:]
    joined_df = edit_distance_join(
        spark.createDataFrame([*left, (0, None)], "team int, name string"),
        spark.createDataFrame([*right, (None, "a")], "team int, slug string"),
        "name",
        "slug",
        max_distance,
        within=["team"],
    )
    expected = {
        (team, name, slug, levenshtein(name, slug))
        for team, name in left
        for other_team, slug in right
        if team == other_team and levenshtein(name, slug) <= max_distance
    }
    assert_rows_equal(joined_df, expected)


@pytest.mark.parametrize("block_terms", [100, 2], ids=["one block", "four blocks"])
def test_ridge_effects_match_closed_form_solution(spark, block_terms):
    rng = random.Random(2)
    observations = [
        ([0, *sorted(rng.sample(range(1, 6), rng.randint(0, 3)))], rng.randint(-5, 30))
        for _ in range(200)
    ]
    df = spark.createDataFrame(observations, "terms array<int>, outcome int")
    effects_df = ridge.fit_ridge_effects(df, 3.0, block_terms)
    assert_rows_equal(
        effects_df.select("term", "adjusted"),
        solve_dense_ridge(observations, 3.0).items(),
    )


def create_points_df(spark, vectors):
    return spark.createDataFrame(
        pa.table({"id": range(len(vectors)), "vector": list(vectors)})
    )


def test_nearest_neighbors_handles_multilevel_splits_and_duplicate_points(spark):
    vectors = np.random.default_rng(3).normal(size=(1500, 6))
    vectors[:500] = 0.25
    vectors[-1] = 1000.0
    neighbors_df = nearest_neighbors(
        create_points_df(spark, vectors), 5, max_cell_points=48
    )
    rows = collect_rows(neighbors_df, "id", "neighbor", "neighbor_rank", "distance")
    assert_approximate_neighbors(rows, dict(enumerate(vectors)), 5)


@pytest.mark.parametrize("size", [1, 2, 6])
def test_nearest_neighbors_returns_all_pairs_for_small_inputs(spark, size):
    neighbors_df = nearest_neighbors(create_points_df(spark, np.eye(size)), 5).select(
        "id", "neighbor"
    )
    assert_rows_equal(
        neighbors_df, [(a, b) for a in range(size) for b in range(size) if a != b]
    )
