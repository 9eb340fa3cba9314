"""Tests for the physical plan properties that determine performance at scale."""

import re
from concurrent.futures import ThreadPoolExecutor
from contextvars import ContextVar

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, greatest, lit

from gridlake import storage
from gridlake.catalog import JOBS
from gridlake.operators.joins import skew_join_aggregate
from gridlake.operators.ridge import fit_ridge_effects
from gridlake.plans.archive import archive_frames
from gridlake.profiling.browse import lookup
from gridlake.session import overridden_settings
from gridlake.sinks import appends
from gridlake.sinks.appends import AppendOnlyTable
from gridlake.sinks.lake import create_scratch_lake
from gridlake.sources.season import read_season
from gridlake.streaming.feed import FrameLoader
from gridlake.streaming.participation import live_participation
from gridlake.streaming.replay import run_available_now
from gridlake.tables.frames import LABELS
from gridlake.tables.moments import filter_at_event, filter_between_events
from gridlake.tables.participation import participation, get_player_plays
from gridlake.tables.positions import QB_STATS, RECEIVER_TABLES, build_position_rows
from tests.builders import (
    make_arrow_table,
    after_kickoff,
    make_frame,
    make_game,
    write_files,
)

DISALLOWED_OPERATORS = ["EvalPython", "Cartesian", "NestedLoop", "Broadcast"]
BATCH_JOBS = [name for name in JOBS if not name.startswith("stream_")]
# A single-partition shuffle is normally allowed only to merge partial aggregates.
# These jobs may also use one for a window over one row per week.
WEEK_WINDOW_JOBS = ["approx_weekly_reach"]
BROADCAST_DISABLED_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.maxMetadataStringLength": "1000",
}
BROADCAST_ENABLED_CONF = {"spark.sql.autoBroadcastJoinThreshold": "10m"}
LOW_SKEW_THRESHOLD_CONF = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def has_skew_join(joined_df):
    joined_df.collect()
    return "skew=true" in get_executed_plan(joined_df)


@pytest.fixture(autouse=True)
def nothing_is_small(spark):
    with overridden_settings(spark, BROADCAST_DISABLED_CONF):
        yield


@pytest.fixture(scope="module")
def plans_of(spark, small_dir):
    """Return a function listing a batch job's plans: one per scratch table, then its result's."""
    recorded_plans = ContextVar("recorded")
    original_store = storage._store

    def store_spy(df, *args):
        recorded_plans.get([]).append(get_executed_plan(df))
        return original_store(df, *args)

    def collect_plans(name):
        session = spark.newSession()
        for setting in BROADCAST_DISABLED_CONF.items():
            session.conf.set(*setting)
        recorded_plans.set([])
        result_plan = get_executed_plan(JOBS[name](session, small_dir))
        return [*recorded_plans.get(), result_plan]

    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(
        max_workers=5
    ) as pool:
        patch.setattr(storage, "_store", store_spy)
        futures = {name: pool.submit(collect_plans, name) for name in BATCH_JOBS}
    return lambda name: futures[name].result()


@pytest.fixture
def appending_plans(spark, monkeypatch):
    """Record the physical plan of every append, with automatic broadcast joins enabled."""
    recorded_plans = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, path, mode=None, **options):
        if mode == "append":
            recorded_plans.append(get_executed_plan(writer._df))
        original_parquet(writer, path, mode, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    with overridden_settings(spark, BROADCAST_ENABLED_CONF):
        yield recorded_plans


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_batch_jobs_avoid_disallowed_operators_and_single_partition_shuffles(
    plans_of, name
):
    plans = "\n".join(plans_of(name))
    assert [operator for operator in DISALLOWED_OPERATORS if operator in plans] == []
    single_partition_inputs = re.findall(r"Exchange SinglePartition.*\n(.*)", plans)
    assert name in WEEK_WINDOW_JOBS or all(
        "Aggregate(key" in node for node in single_partition_inputs
    )


def test_audit_scans_landing_files_once(plans_of):
    assert "".join(plans_of("audit_landing_files")).count("/landing_files.parquet") == 1


def test_solver_iterations_do_not_rescan_plays(plans_of):
    plans = plans_of("adjusted_player_yards")
    first_iteration = next(i for i, plan in enumerate(plans) if "CoGroups" in plan)
    assert not re.search(
        "/design-|/plays.parquet|/tracking.parquet", "".join(plans[first_iteration:])
    )


def test_event_filters_shuffle_once(spark, small_dir):
    tracking_df = read_season(spark, small_dir).tracking
    for filtered_df in (
        filter_at_event(tracking_df, "a", ["x"]),
        filter_between_events(tracking_df, "a", "b", ["x"]),
    ):
        assert (
            get_executed_plan(filtered_df)
            .partition("/tracking.parquet")[0]
            .count("Exchange")
            == 1
        )


def test_frame_stream_shuffle_keys_include_play_id(spark, small_dir, tmp_path):
    season = read_season(spark, small_dir)
    feed_path = str(tmp_path / "feed")
    season.tracking.write.parquet(feed_path)
    stream_df = spark.readStream.schema(season.tracking.schema).parquet(feed_path)
    query = live_participation(stream_df, str(tmp_path / "live"), season.games).start(
        availableNow=True
    )
    query.awaitTermination()
    shuffle_keys = re.findall(
        r"hashpartitioning\((.*?)\)", query._jsq.explainInternal(False)
    )
    assert shuffle_keys and all("play_id" in key for key in shuffle_keys)


def test_frames_are_pruned_and_aggregated_before_shuffle(spark, small_dir):
    lines = get_executed_plan(
        get_player_plays(read_season(spark, small_dir), "position")
    ).splitlines()
    [scan_index] = [i for i, line in enumerate(lines) if "tracking.parquet" in line]
    assert re.findall(
        r"(\w+):\w+[,>]", lines[scan_index].partition("ReadSchema")[2]
    ) == [
        "game_id",
        "play_id",
        "nfl_id",
        "frame_id",
        "position",
    ]
    assert "IsNotNull(nfl_id)" in lines[scan_index]
    first_operator = next(
        line for line in lines[scan_index::-1] if re.search("Agg|Exchange|Sort", line)
    )
    assert "HashAggregate" in first_operator


def test_receiver_join_pushes_down_completed_pass_filter(spark, small_dir):
    plan = get_executed_plan(
        build_position_rows(read_season(spark, small_dir), RECEIVER_TABLES)
    )
    [scan] = [line for line in plan.splitlines() if "/plays.parquet" in line]
    assert (
        "EqualTo(pass_result,C)" in scan and "EqualTo(play_type,play_type_pass)" in scan
    )


def test_skew_join_aggregate_splits_skewed_key(spark):
    df = spark.range(0, 30_000, 1, 8).withColumn("key", greatest("id", lit(20_000)))
    counts_df = df.groupBy("key").count()
    with overridden_settings(spark, LOW_SKEW_THRESHOLD_CONF):
        assert not has_skew_join(df.join(counts_df, "key"))
        assert has_skew_join(skew_join_aggregate(df, counts_df, ["key"]))


def test_schedule_join_splits_skewed_game(spark):
    df = spark.range(0, 60_000, 1, 8).selectExpr(
        "greatest(id, 50000) AS game_id", "id AS play_id"
    )
    tracking_df = df.withColumns(dict.fromkeys(["nfl_id", "frame_id"], lit(1)))
    tracking_df = tracking_df.withColumns(dict.fromkeys(LABELS, lit("home")))
    games_df = spark.createDataFrame(make_arrow_table("games", [make_game(50_000)]))
    with overridden_settings(spark, LOW_SKEW_THRESHOLD_CONF):
        assert has_skew_join(participation(tracking_df, games_df))


def test_landing_table_files_are_parsed_without_shuffle(spark, small_dir):
    assert "Exchange" not in get_executed_plan(
        JOBS["ingest_tracking_files"](spark, small_dir)
    )


def test_lookups_use_predicate_pushdown_and_partition_pruning(spark, small_dir):
    season = read_season(spark, small_dir)
    lake = create_scratch_lake(spark)
    assert "EqualTo(play_id,75)" in get_executed_plan(
        lookup(season.tracking, play_id=75)
    )

    lake.write("qb_stats", QB_STATS.select(build_position_rows(season)))
    partition_df = lookup(lake.read("qb_stats"), game_id=1).filter(col("team") == "AAA")
    assert re.search(
        r"PartitionFilters: \[[^]]*game_id[^]]*AAA", get_executed_plan(partition_df)
    )


def test_append_does_not_broadcast_existing_keys(spark, tmp_path, appending_plans):
    table = AppendOnlyTable(spark, str(tmp_path), {"id": "bigint"}, ["id"])
    for row_count in (3, 5):
        table.append_new(spark.range(row_count))
    assert table.read().count() == 5
    assert "LeftAnti" in appending_plans[-1] and "Broadcast" not in appending_plans[-1]


def test_solver_iterations_do_not_broadcast(spark, monkeypatch):
    iteration_plans = []
    original_store = storage.IterationState.store

    def store_spy(state, df):
        iteration_plans.append(get_executed_plan(df))
        return original_store(state, df)

    monkeypatch.setattr(storage.IterationState, "store", store_spy)
    plays_df = spark.range(2).selectExpr("array(id, id + 1) AS terms", "id AS outcome")
    with overridden_settings(spark, BROADCAST_ENABLED_CONF):
        effects = (
            fit_ridge_effects(plays_df, 1.0, block_terms=2).orderBy("term").collect()
        )
    assert [row.adjusted for row in effects] == pytest.approx([0.25, 0.5, 0.75])
    assert iteration_plans and "Broadcast" not in "".join(iteration_plans)


def test_frame_loader_deduplicates_with_sort_merge_anti_join(
    spark, tmp_path, appending_plans
):
    loader = FrameLoader(spark, str(tmp_path / "landing"), str(tmp_path / "live"))
    for week in (1, 2):
        csv_text = f"gameId,playId,frameId\n1,1,0\n1,1,{week}\n"
        write_files(tmp_path / "landing", {f"week{week}.csv": csv_text})
        run_available_now(loader)
    assert sorted(row.frame_id for row in loader.read().collect()) == [0, 1, 2]
    assert re.search("SortMergeJoin.*LeftAnti", appending_plans[-1])


def test_append_parallelism_scales_with_row_count(
    spark, tmp_path, appending_plans, monkeypatch
):
    monkeypatch.setattr(appends, "ROWS_PER_TASK", 100, raising=False)
    table = AppendOnlyTable(
        spark, str(tmp_path), {"id": "bigint", "part": "int"}, ["id", "part"]
    )
    for row_count in (1000, 2000):
        table.append_new(
            spark.range(row_count).selectExpr("id", "int(nullif(id % 2, 0)) AS part")
        )
    assert sorted(row.id for row in table.read().collect()) == list(range(2000))
    join_partitions = str(max(30, spark.sparkContext.defaultParallelism))
    shuffles = re.findall(
        r"Exchange (\w+)partitioning\(.*, (\d+)\)", appending_plans[-1]
    )
    assert shuffles == [
        ("range", "20"),
        ("hash", join_partitions),
        ("hash", join_partitions),
    ]


def test_archived_frames_are_shuffled_and_sorted_once(spark, season_of, monkeypatch):
    plans = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, path, **options):
        plans.append(get_executed_plan(writer._df))
        original_parquet(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    tracking = [
        make_frame(1, x=1.0),
        make_frame(1, x=None),
        make_frame(None),
        make_frame(1, 2),
    ] * 2
    season = read_season(spark, season_of(tracking=tracking, games=[make_game()]))
    with overridden_settings(spark, BROADCAST_ENABLED_CONF):
        assert archive_frames(season, create_scratch_lake(spark)).count() == 4
    assert re.findall(r"\b(Sort|Exchange|\w*Aggregate)\b", *plans) == [
        "Sort",
        "Exchange",
    ]


def test_similar_routes_shuffles_frames_once_and_preaggregates_pairs(plans_of):
    shapes_plan, *_, search_plan = plans_of("similar_routes")
    assert shapes_plan.count("Exchange") == 1
    post_search_plan = search_plan.partition("FlatMapGroupsInArrow")[0]
    assert "partial_min(distance" in post_search_plan.rpartition("Exchange")[2]


def test_roster_upsert_aggregates_frames_before_sorting(spark, season_of, plans_of):
    plan_above_scan = plans_of("upsert_current_roster")[0].partition(
        "/tracking.parquet"
    )[0]
    assert (
        re.findall(r"\w*Aggregate|Exchange|Sort", plan_above_scan)[-1]
        == "HashAggregate"
    )

    tracking = [
        make_frame(1, 2**31 - 1, frame_time=after_kickoff(1), jersey_number=1),
        make_frame(1, -2, frame_time=after_kickoff(2), jersey_number=1),
        make_frame(1, -1, frame_time=after_kickoff(2), jersey_number=2),
    ]
    roster_df = JOBS["upsert_current_roster"](
        spark, season_of(tracking=tracking, games=[make_game()])
    )
    assert [row.jersey_number for row in roster_df.collect()] == [2]
