"""Daily incremental load from raw files: parse new files and rewrite only the affected games."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import max_by, regexp_replace, substring_index

from gridlake.football import TRACK_KEY
from gridlake.plans.conversion import SourceStore
from gridlake.plans.quality import (
    QualityError,
    enforce_quality,
    get_publish_tolerances,
    build_quality_report,
)
from gridlake.plans.refresh import rewrite_games
from gridlake.plans.staging import stage_position_tables, stage_roster
from gridlake.plans.summaries import SIZE_COLUMNS, partition_sizes
from gridlake.sinks.lake import (
    POSITION_TABLE_NAMES,
    TABLE_NAMES,
    Lake,
    create_scratch_lake,
)
from gridlake.sources.csv_files import TRACKING_FEED
from gridlake.sources.ingest import BUILD_REQUIRED_COLUMNS, Dialect, read_landing_table
from gridlake.sources.landing import Landing, LandingTable
from gridlake.sources.schemas import LAKE_INPUTS
from gridlake.sources.season import Source
from gridlake.storage import list_names, touch

logger = logging.getLogger(__name__)

_APPLIED_MARKER = "_APPLIED-"


def get_source_store(lake: Lake) -> SourceStore:
    """Return the store of all ingested source records, located alongside the lake's tables."""
    required_columns = {name: BUILD_REQUIRED_COLUMNS[name] for name in LAKE_INPUTS}
    return SourceStore(lake.spark, f"{lake.root}/_sources", required_columns)


def ingest_delivery(
    landing: Landing, lake: Lake, dialect: Dialect = Dialect()
) -> dict[tuple[str, str], int]:
    """Ingest new files into ``lake``, creating it on the first run.

    Quality checks are non-blocking: failures are logged and returned as counts by table and check.
    An interrupted run is completed by the next one, and a run with no new files is a no-op.
    """
    store = get_source_store(lake)
    store.take(landing, dialect)
    markers = list_names(lake.spark, store.folder, f"{_APPLIED_MARKER}*")
    last_applied_run = max(
        (int(marker.removeprefix(_APPLIED_MARKER)) for marker in markers), default=0
    )
    pending_runs = [run for run in store.runs() if run > last_applied_run]
    if not pending_runs and all(map(lake.completion, TABLE_NAMES)):
        return {}

    season = store.season
    if all(map(lake.completion, POSITION_TABLE_NAMES)):
        rewrite_games(season, lake, store.games(pending_runs).select("game_id"))
    else:
        lake.write_all(stage_position_tables(season))
    roster = stage_roster(season)
    lake.write_all(roster)
    position_tables = lake.scan_all(POSITION_TABLE_NAMES, TRACK_KEY)
    failures = {}
    try:
        enforce_quality(
            build_quality_report(roster | position_tables), get_publish_tolerances()
        )
    except QualityError as error:
        logger.warning("%s", error)
        failures = error.failures
    touch(
        lake.spark,
        f"{store.folder}/{_APPLIED_MARKER}{max(pending_runs, default=last_applied_run)}",
    )
    return failures


def refresh_lake_from_files(spark: SparkSession, source: Source) -> DataFrame:
    """Replay two daily runs, deferring each folder's latest weekly file to the second run.

    Returns the final size of each partition and the ``last_run`` that ingested data for its game.
    """
    landing = read_landing_table(spark, source)
    lake = create_scratch_lake(spark)
    folder = regexp_replace("file_path", r"/?[^/]*\z", "")
    file_name = substring_index("file_path", "/", -1)
    weekly_files = landing.files(TRACKING_FEED.pattern)
    latest_files = weekly_files.groupBy(folder).agg(
        max_by("file_path", file_name).alias("file_path")
    )
    ingest_delivery(
        LandingTable(landing.table.join(latest_files, "file_path", "left_anti")), lake
    )
    ingest_delivery(landing, lake)

    store = get_source_store(lake)
    last_runs = (
        store.games(store.runs()).groupBy("game_id").agg(F.max("run").alias("last_run"))
    )
    sizes = partition_sizes(lake.scan_all(columns=SIZE_COLUMNS))
    return sizes.join(last_runs, "game_id", "left").select(*sizes.columns, "last_run")
