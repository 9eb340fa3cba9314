"""Registry of jobs by name. A job takes a SparkSession and a source, and returns a DataFrame."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from gridlake import (
    analytics,
    linkage,
    models,
    movement,
    plans,
    profiling,
    sources,
    streaming,
    tables,
)
from gridlake.sources.season import Source

Job = Callable[[SparkSession, Source], DataFrame]

_PACKAGES = (
    sources,
    tables,
    plans,
    analytics,
    movement,
    linkage,
    profiling,
    models,
    streaming,
)

JOBS: dict[str, Job] = {
    name: getattr(package, name) for package in _PACKAGES for name in package.__all__
}
