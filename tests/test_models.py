"""Tests for model accuracy on holdout weeks and behaviour on edge-case data."""

import random

import numpy as np
import pandas as pd
import pytest

from gridlake import models
from gridlake.football import TRACK_KEY
from gridlake.specs import with_shared_ctes
from tests import odd_season
from tests.builders import make_frame, make_game, make_play
from tests.comparison import assert_rows_equal, collect_rows, run_sql

HOLDOUT_PLAYS_SQL = (
    "SELECT game_id, play_id, {} FROM plays JOIN games USING (game_id) WHERE week > 12"
)
POSITION_GROUP_SQL = """
    CASE WHEN position IN ('OLB', 'ILB', 'MLB', 'LB') THEN 'linebacker'
        WHEN position IN ('SS', 'FS') THEN 'safety' WHEN position = 'CB' THEN 'cornerback' END
"""
# Each model's expected output, excluding the prediction column.
EXPECTED_ROWS_SQL = {
    models.predict_completion: HOLDOUT_PLAYS_SQL.format("pass_result = 'C'")
    + " AND pass_result IN ('C', 'I', 'IN')",
    models.predict_completion_yards: HOLDOUT_PLAYS_SQL.format(
        "offense_play_result AS yards"
    )
    + " AND pass_result = 'C' AND yards IS NOT NULL",
    models.classify_routes: """
        SELECT game_id, play_id, nfl_id, route FROM participation
        WHERE week > 12 AND route IS NOT NULL
    """,
    models.infer_position_group: f"""
        SELECT game_id, play_id, nfl_id, {POSITION_GROUP_SQL} AS listed FROM player_plays
        WHERE position IN ('DB', 'S') OR (week > 12 AND listed IS NOT NULL)
    """,
}


def get_validated_predictions(spark, job, data_dir):
    """Return the job's output after checking it has the expected rows and no null predictions."""
    result = job(spark, data_dir).toArrow()
    expected = run_sql(data_dir, with_shared_ctes(EXPECTED_ROWS_SQL[job]))
    assert_rows_equal(result.select(result.column_names[:-1]), collect_rows(expected))
    assert result.columns[-1].null_count == 0
    return result.to_pandas()


def test_completion_probabilities_meet_auc_and_calibration_thresholds(spark, data_root):
    result = get_validated_predictions(
        spark, models.predict_completion, str(data_root / "sf0.1")
    )
    positive_probs, negative_probs = (
        result.probability[result.completed == label].to_numpy() for label in (1, 0)
    )
    assert (positive_probs[:, None] > negative_probs).mean() >= 0.68
    assert result.probability.mean() == pytest.approx(result.completed.mean(), abs=0.07)
    assert result.probability.between(0, 1).all()


def test_expected_yards_outperform_mean_baseline(spark, sample_dir):
    result = get_validated_predictions(
        spark, models.predict_completion_yards, sample_dir
    )
    training_mean_sql = """
        SELECT avg(offense_play_result) FROM plays JOIN games USING (game_id)
        WHERE week <= 12 AND pass_result = 'C'
    """
    [(training_mean,)] = collect_rows(run_sql(sample_dir, training_mean_sql))
    mae = (result.yards - result.expected_yards).abs().mean()
    assert mae <= 0.75 * (result.yards - training_mean).abs().mean()


def test_route_classification_meets_accuracy_threshold(spark, sample_dir):
    result = get_validated_predictions(spark, models.classify_routes, sample_dir)
    labelled = result[result.route != "undefined"]
    assert (labelled.route == labelled.predicted_route).mean() >= 0.75
    assert "undefined" not in set(result.predicted_route)


def test_position_group_inference_meets_accuracy_threshold(spark, sample_dir):
    labelled = get_validated_predictions(
        spark, models.infer_position_group, sample_dir
    ).dropna()
    assert (labelled.listed_group == labelled.predicted_group).mean() >= 0.75


@pytest.mark.parametrize("job", EXPECTED_ROWS_SQL, ids=lambda job: job.__name__)
def test_all_edge_case_rows_have_predictions(spark, odd_dir, job):
    assert len(get_validated_predictions(spark, job, odd_dir)) > 0


@pytest.mark.parametrize("job", EXPECTED_ROWS_SQL, ids=lambda job: job.__name__)
@pytest.mark.parametrize(
    ("weeks", "rows"), [([13], 0), ([1, 13], 1)], ids=["none", "one"]
)
def test_models_handle_zero_or_one_training_example(spark, season_of, job, weeks, rows):
    data_dir = season_of(
        games=[make_game(week, week) for week in weeks],
        plays=[make_play(game_id=week, offense_play_result=4) for week in weeks],
        tracking=[
            make_frame(game_id=week, position="CB", route="GO") for week in weeks
        ],
    )
    assert job(spark, data_dir).dropna().count() == rows


def test_no_leakage_from_holdout_labels_or_post_arrival_frames(
    spark, odd_dir, season_of
):
    tables = odd_season.tables()
    arrivals_sql = with_shared_ctes(
        "SELECT [game_id, play_id], arrival_frame FROM play_events"
    )
    arrival_frames = {
        tuple(key): frame_id
        for key, frame_id in collect_rows(run_sql(odd_dir, arrivals_sql))
    }
    holdout_game_ids = {row["game_id"] for row in tables["games"] if row["week"] > 12}
    tables["tracking"] = [
        row
        for row in tables["tracking"]
        if row["frame_id"]
        <= (arrival_frames.get((row["game_id"], row["play_id"])) or 0)
    ]
    for row in tables["plays"]:
        if row["game_id"] in holdout_game_ids and row["pass_result"] == "C":
            row["pass_result"] = "I"
    original_df, modified_df = (
        models.predict_completion(spark, data_dir).drop("completed")
        for data_dir in (odd_dir, season_of(**tables))
    )
    assert_rows_equal(modified_df, collect_rows(original_df))


@pytest.mark.parametrize("source", ["sample_dir", "odd_dir"])
def test_style_clusters_are_compact_with_exact_centroid_distances(
    spark, request, source
):
    data_dir = request.getfixturevalue(source)
    labelled_runs_sql = with_shared_ctes(
        "SELECT nfl_id, route FROM first_frames WHERE route <> 'undefined'"
    )
    route_runs = run_sql(data_dir, labelled_runs_sql).to_pandas()
    route_counts = pd.crosstab(route_runs.nfl_id, route_runs.route).loc[
        lambda df: df.sum(axis=1) >= 10
    ]
    route_shares = route_counts.div(route_counts.sum(axis=1), axis=0)

    result = (
        models.cluster_receiver_styles(spark, data_dir).toPandas().set_index("nfl_id")
    )
    assert result.runs.to_dict() == route_counts.sum(axis=1).to_dict()
    offsets = route_shares - route_shares.groupby(result["style"]).transform("mean")
    assert np.allclose(
        np.linalg.norm(offsets, axis=1), result.distance[route_shares.index], atol=1e-6
    )
    assert set(result["style"]) == {0, 1, 2, 3}
    assert (result.distance**2).sum() <= 0.6 * (
        (route_shares - route_shares.mean()) ** 2
    ).to_numpy().sum()


def test_identical_route_distributions_share_a_cluster(spark, season_of):
    route_runs = [
        make_frame(nfl_id, play_id=play_id, route="GO")
        for nfl_id in (1, 2)
        for play_id in range(10)
    ]
    styles_df = models.cluster_receiver_styles(spark, season_of(tracking=route_runs))
    assert_rows_equal(styles_df, [(1, 10, 0, 0.0), (2, 10, 0, 0.0)])


def test_rare_routes_separate_clusters_at_high_cardinality(spark, season_of):
    routes_by_player = {
        nfl_id: [f"common {k}" for k in range(64)] for nfl_id in range(70)
    }
    routes_by_player |= {nfl_id: [f"rare {nfl_id}"] * 10 for nfl_id in (70, 71, 72)}
    route_runs = [
        make_frame(nfl_id, play_id=play_id, route=route)
        for nfl_id, routes in routes_by_player.items()
        for play_id, route in enumerate(routes)
    ]
    result = models.cluster_receiver_styles(
        spark, season_of(tracking=route_runs)
    ).toPandas()
    assert sorted(result["style"].value_counts()) == [1, 1, 1, 70]
    assert result.distance.max() < 1e-6


def test_classifier_distinguishes_routes_that_diverge_in_final_frames(spark, season_of):
    tracking = [
        make_frame(
            nfl_id,
            frame_id,
            game_id=week,
            play_id=play_id,
            route=route,
            x=2.0 * frame_id,
            y=10.0 + y_offset,
        )
        for week in (1, 13)
        for play_id in range(10)
        for nfl_id, route in enumerate(["GO", "POST"])
        for frame_id, y_offset in enumerate(
            [0] * 25 + [nfl_id * yards for yards in range(5)], start=1
        )
    ]
    data_dir = season_of(tracking=tracking, games=[make_game(1, 1), make_game(13, 13)])
    confusion_df = (
        models.classify_routes(spark, data_dir)
        .groupBy("route", "predicted_route")
        .count()
    )
    assert_rows_equal(confusion_df, [("GO", "GO", 10), ("POST", "POST", 10)])


def test_coverage_detection_meets_balanced_accuracy_threshold(spark, sample_dir):
    charts_df = spark.read.parquet(f"{sample_dir}/coverage_charts.parquet").distinct()
    labels_df = charts_df.where("scheme IN ('man', 'zone')").withColumnRenamed(
        "scheme", "charted"
    )
    joined_df = models.detect_coverage_scheme(spark, sample_dir).join(
        labels_df, TRACK_KEY
    )
    result = joined_df.select("scheme", "charted").toPandas()
    assert (result.scheme == result.charted).groupby(
        result.charted
    ).mean().mean() >= 0.75


@pytest.mark.parametrize(
    "schemes", [("man", "zone", "unknown"), ("man",), ("zone",)], ids="-".join
)
def test_detects_man_and_zone_coverage_regardless_of_other_defenders(
    spark, season_of, schemes
):
    rng = random.Random(4)
    receiver = 1
    man_defender = 2
    zone_defender = 3
    untracked_defender = 4
    tracking = []
    for play_id in range(30):
        dx = rng.uniform(1.5, 3)
        dy = rng.uniform(-2, 2)
        zone_y = rng.uniform(10, 40)
        for frame_id in range(1, 8):
            event = {1: "ball_snap", 7: "pass_forward"}.get(frame_id)
            x = dx * frame_id
            y = 25 + dy * frame_id
            jitter = rng.uniform(-0.3, 0.3)
            rows = [
                make_frame(receiver, frame_id, position="WR", route="GO", x=x, y=y),
                make_frame(
                    man_defender,
                    frame_id,
                    position="CB",
                    team="away",
                    x=x + 1 + jitter,
                    y=y,
                ),
                make_frame(
                    zone_defender,
                    frame_id,
                    position="FS",
                    team="away",
                    x=8 + jitter,
                    y=zone_y,
                ),
                make_frame(untracked_defender, frame_id, position="DB", team="away"),
            ]
            tracking += [row | {"play_id": play_id, "event": event} for row in rows]
    scheme_by_defender = {
        man_defender: "man",
        zone_defender: "zone",
        untracked_defender: "unknown",
    }
    expected_by_defender = {
        nfl_id: scheme
        for nfl_id, scheme in scheme_by_defender.items()
        if scheme in schemes
    }
    tracking = [
        row for row in tracking if row["nfl_id"] in (receiver, *expected_by_defender)
    ]
    data_dir = season_of(tracking=tracking, plays=[make_play(i) for i in range(30)])
    assert_rows_equal(
        models.detect_coverage_scheme(spark, data_dir)
        .groupBy("nfl_id", "scheme")
        .count(),
        [(nfl_id, scheme, 30) for nfl_id, scheme in expected_by_defender.items()],
    )
