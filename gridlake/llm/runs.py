"""Run pipeline stages over a corpus, checkpointing each output so an interrupted run can resume.

Each stage writes to ``<output_dir>/<stage>/<version>-<attempt>``. The version is a fingerprint of
the corpus files and the stages so far. An output is committed by a success marker written next to
it. Nothing is overwritten or deleted: output from a failed attempt has no marker and is never read.
"""

import hashlib
from collections.abc import Callable, Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from gridlake.llm.corpus import read_table
from gridlake.sources.season import input_version
from gridlake.storage import list_names, short_lived_scratch, touch

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

STAGE_INPUTS = ("documents", "labels", "benchmark")

_SUCCESS_MARKER_PREFIX = "_FINISHED-"


def run_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    corpus_dir: str,
    output_dir: str,
) -> dict[str, str]:
    """Run the stages in order on the corpus documents and return their Parquet paths by name.

    A stage is skipped if a previous run completed it with the same input files and upstream stages.
    Stages are identified by name only, so rename a stage when its code or settings change.
    """
    documents = read_table(spark, corpus_dir, "documents")
    version = input_version(spark, corpus_dir, STAGE_INPUTS)
    output_paths = {}
    for name, stage in stages:
        stage_dir = f"{output_dir}/{name}"
        version = hashlib.sha256(f"{version}/{name}".encode()).hexdigest()[:16]
        if markers := list_names(
            spark, stage_dir, f"{_SUCCESS_MARKER_PREFIX}{version}-*"
        ):
            attempt_id = markers[0].removeprefix(_SUCCESS_MARKER_PREFIX)
        else:
            attempt_id = f"{version}-{uuid4().hex[:8]}"
            with short_lived_scratch(spark):
                stage(spark, documents, corpus_dir).write.parquet(
                    f"{stage_dir}/{attempt_id}"
                )
            touch(spark, f"{stage_dir}/{_SUCCESS_MARKER_PREFIX}{attempt_id}")
        output_paths[name] = f"{stage_dir}/{attempt_id}"
        documents = spark.read.parquet(output_paths[name])
    return output_paths
