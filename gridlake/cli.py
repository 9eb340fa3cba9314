"""Command-line interface to build, refresh and query a lake, or run any job by name."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from math import inf

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from gridlake.catalog import JOBS
from gridlake.plans.build import publish_folder, publish_season
from gridlake.plans.changes import export_changes
from gridlake.plans.compaction import LARGE_FILE_ROWS, compact
from gridlake.plans.conversion import STORE_REQUIRED_COLUMNS, SourceStore
from gridlake.plans.daily import ingest_delivery
from gridlake.plans.leaderboards import LEADERBOARD_QUERIES, build_leaderboards
from gridlake.plans.quality import QualityError
from gridlake.plans.refresh import refresh
from gridlake.plans.resume import resume_build
from gridlake.session import build_session
from gridlake.sinks.lake import Lake, IncompleteTableError
from gridlake.sources.audit import audit_files
from gridlake.sources.ingest import Dialect
from gridlake.sources.landing import LandingFolder
from gridlake.sources.season import read_season

logger = logging.getLogger("gridlake")

Command = Callable[[SparkSession, Namespace], None]


def _write_or_show(df: DataFrame, options: Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(options.show)


def _build(spark: SparkSession, options: Namespace) -> None:
    """Build, validate and publish the seven tables."""
    lake = Lake(spark, options.lake, options.max_rows_per_file)
    publish_args = options.source, lake, options.row_limit, options.max_lost
    if options.raw_files:
        publish_folder(*publish_args, Dialect(options.ignore_case))
    else:
        publish_season(*publish_args)


def _resume(spark: SparkSession, options: Namespace) -> None:
    """Build only the tables that an earlier build did not finish."""
    written = resume_build(
        options.source, Lake(spark, options.lake, options.max_rows_per_file)
    )
    logger.info("wrote %s", ", ".join(written) or "nothing")


def _refresh(spark: SparkSession, options: Namespace) -> None:
    """Rewrite the games that received new rows."""
    lake = Lake(spark, options.lake, options.max_rows_per_file)
    season = read_season(spark, options.source)
    games = refresh(season, lake, cutoff=options.cutoff, game_ids=options.games)
    logger.info("refreshed %d games", games.count())


def _ingest(spark: SparkSession, options: Namespace) -> None:
    """Incrementally ingest new raw files into the lake."""
    lake = Lake(spark, options.lake, options.max_rows_per_file)
    ingest_delivery(
        LandingFolder(spark, options.source), lake, Dialect(options.ignore_case)
    )


def _compact(spark: SparkSession, options: Namespace) -> None:
    """Compact the small files in each partition."""
    _write_or_show(
        compact(
            Lake(spark, options.lake), options.max_rows_per_file or LARGE_FILE_ROWS
        ),
        options,
    )


def _changes(spark: SparkSession, options: Namespace) -> None:
    """Export the rows that differ between two lakes."""
    old_lake = Lake(spark, options.old_lake)
    new_lake = Lake(spark, options.new_lake)
    _write_or_show(export_changes(old_lake, new_lake, options.change_sets), options)


def _rank(spark: SparkSession, options: Namespace) -> None:
    """Rank players and colleges from the lake's tables."""
    _write_or_show(
        build_leaderboards(Lake(spark, options.lake), options.questions), options
    )


def _sql(spark: SparkSession, options: Namespace) -> None:
    """Run SQL over the lake's tables."""
    _write_or_show(Lake(spark, options.lake).sql(options.statement), options)


def _audit(spark: SparkSession, options: Namespace) -> None:
    """Validate raw CSV files and quarantine malformed lines."""
    _write_or_show(
        audit_files(LandingFolder(spark, options.source), options.quarantine), options
    )


def _convert(spark: SparkSession, options: Namespace) -> None:
    """Load new raw files into the Parquet source tables."""
    landing = LandingFolder(spark, options.source)
    dialect = Dialect(options.ignore_case, csv_bios=True)
    SourceStore(spark, options.tables, STORE_REQUIRED_COLUMNS).take(
        landing, dialect, options.delivered_at
    )


def _run(spark: SparkSession, options: Namespace) -> None:
    """Run one job over the source tables."""
    _write_or_show(JOBS[options.job](spark, options.source), options)


def _parse_utc_time(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _build_parser() -> ArgumentParser:
    source_args = ArgumentParser(add_help=False)
    source_args.add_argument("source", help="folder of the input")
    csv_args = ArgumentParser(add_help=False)
    csv_args.add_argument(
        "--ignore-case", action="store_true", help="bind CSV headers in any case"
    )
    lake_args = ArgumentParser(add_help=False)
    lake_args.add_argument("lake", help="root of the lake")
    lake_args.add_argument(
        "--max-rows-per-file", type=int, help="cap on rows per file; 0 for none"
    )
    output_args = ArgumentParser(add_help=False)
    output_args.add_argument(
        "--output", help="new Parquet folder for the result, instead of showing it"
    )
    output_args.add_argument(
        "--show", type=int, default=20, help="number of rows to show"
    )

    parser = ArgumentParser(prog="gridlake", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, command: Command, *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(name, parents=parents, help=command.__doc__)
        subparser.set_defaults(command=command)
        return subparser

    build = add_command("build", _build, source_args, csv_args, lake_args)
    build.add_argument(
        "--raw-files", action="store_true", help="the input is CSV and JSON files"
    )
    build.add_argument("--row-limit", type=int, help="rows per table, for a trial run")
    build.add_argument(
        "--max-lost",
        type=int,
        default=inf,
        help="unreadable heights or birth dates to accept",
    )
    add_command("resume", _resume, source_args, lake_args)
    scope = add_command(
        "refresh", _refresh, source_args, lake_args
    ).add_mutually_exclusive_group(required=True)
    scope.add_argument(
        "--cutoff",
        type=_parse_utc_time,
        help="ISO time of the last run; UTC by default",
    )
    scope.add_argument(
        "--games", type=int, nargs="+", help="ids of the games to rewrite"
    )
    add_command("take", _ingest, source_args, csv_args, lake_args)
    add_command("compact", _compact, lake_args, output_args)
    changes = add_command("changes", _changes, output_args)
    changes.add_argument("old_lake")
    changes.add_argument("new_lake")
    changes.add_argument("change_sets", help="new folder for one change set per table")
    rank = add_command("rank", _rank, output_args)
    rank.add_argument("lake", help="root of the lake")
    rank.add_argument(
        "--questions",
        nargs="+",
        choices=LEADERBOARD_QUERIES,
        default=list(LEADERBOARD_QUERIES),
    )
    sql = add_command("sql", _sql, output_args)
    sql.add_argument("lake", help="root of the lake")
    sql.add_argument("statement")
    add_command("audit", _audit, source_args, output_args).add_argument(
        "quarantine", help="folder for damaged lines"
    )
    convert = add_command("convert", _convert, source_args, csv_args)
    convert.add_argument("tables", help="folder of the tables")
    convert.add_argument(
        "--delivered-at",
        type=_parse_utc_time,
        default=datetime.now(UTC),
        help="ISO time at which the new files arrived; by default now",
    )
    add_command("run", _run, source_args, output_args).add_argument(
        "job", choices=sorted(JOBS)
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Return exit code 1 on an invalid path, invalid SQL or failed validation."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger.setLevel(logging.INFO)
    try:
        options.command(SparkSession.getActiveSession() or build_session(), options)
    except (AnalysisException, QualityError, IncompleteTableError) as error:
        logger.error("%s", error)
        return 1
    return 0
