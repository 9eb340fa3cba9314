"""Data quality checks for the lake's tables, enforced before a build is published."""

from collections.abc import Mapping
from math import inf

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, count_if, lit

from gridlake.football import TRACK_KEY
from gridlake.operators.reduce import union_all
from gridlake.sinks.lake import Tables
from gridlake.tables.roster import ROSTER

# Maximum allowed violations per (table, check). Unlisted checks allow none.
Tolerances = Mapping[tuple[str, str], float]


class QualityError(RuntimeError):
    """Raised when quality checks fail. ``failures`` maps (table, check) to its violation count."""

    def __init__(self, failures: Mapping[tuple[str, str], int]):
        self.failures = dict(failures)
        details = (
            f"{table}.{check} ({count})"
            for (table, check), count in sorted(failures.items())
        )
        super().__init__(f"data quality checks failed: {', '.join(details)}")


def _contains(column_name: str, substring: str) -> Column:
    return col(column_name).cast("string").contains(substring)


def _count_duplicates(*key_columns: str) -> Column:
    return F.count("*") - count_distinct(*key_columns)


def _roster_checks() -> dict[str, Column]:
    return {
        "height_format": count_if(_contains("height", "-")),
        "birth_date_format": count_if(_contains("birth_date", "/")),
        "height_lost": count_if("height_lost"),
        "birth_date_lost": count_if("birth_date_lost"),
        "unique_key": _count_duplicates("nfl_id"),
    }


def _position_table_checks() -> dict[str, Column]:
    return {
        "non_empty": (F.count("*") == 0).cast("bigint"),
        "unique_key": _count_duplicates(*TRACK_KEY),
    }


def build_quality_report(tables: Tables) -> DataFrame:
    """Return one row per table and check, with its ``violations`` count and ``passed`` flag.

    Each table's checks run in a single scan. The roster must still have its ``_lost`` flags.
    """

    def run_checks(table_name: str) -> DataFrame:
        checks = _roster_checks() if table_name == ROSTER else _position_table_checks()
        counts = (
            violations.alias(check_name) for check_name, violations in checks.items()
        )
        return (
            tables[table_name]
            .agg(lit(table_name).alias("table_name"), *counts)
            .unpivot("table_name", list(checks), "check_name", "violations")
        )

    return union_all(map(run_checks, tables)).withColumn(
        "passed", col("violations") == 0
    )


def get_publish_tolerances(max_unparseable: float = inf) -> Tolerances:
    """Return the tolerances for source data issues that leave the published tables usable.

    Duplicate players caused by multiple biographies are allowed. Unparseable heights and
    birth dates are each allowed up to ``max_unparseable``.
    """
    return {
        (ROSTER, "unique_key"): inf,
        (ROSTER, "height_lost"): max_unparseable,
        (ROSTER, "birth_date_lost"): max_unparseable,
    }


def enforce_quality(report: DataFrame, tolerances: Tolerances | None = None) -> None:
    """Raise :class:`QualityError` listing any checks in ``report`` that exceed their tolerance."""
    thresholds = tolerances or {}
    counts = {
        (row.table_name, row.check_name): row.violations for row in report.collect()
    }
    failures = {
        check: count
        for check, count in counts.items()
        if count > thresholds.get(check, 0)
    }
    if failures:
        raise QualityError(failures)
