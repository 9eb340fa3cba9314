"""Ridge regression on indicator terms, such as the players who were on the field for a play.

The effects solve ``(X'X + penalty I) b = X'(y - mean)``. The sparse co-occurrence matrix ``X'X``
is aggregated once, so the solver's cost does not depend on the number of plays. The conjugate
gradient method then runs on DataFrames, using the Chronopoulos and Gear (1989) variant that needs
one global reduction per iteration. A block Jacobi preconditioner solves bounded blocks of terms
exactly, leaving only cross-block co-occurrences to iterate on.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    floor,
    get,
    lit,
    sort_array,
    struct,
)

from gridlake.operators.numbering import with_row_number
from gridlake.storage import IterationState, materialize, materialize_result

# A block's dense matrix takes 32 MB.
BLOCK_TERMS = 2048

_MAX_STEPS = 10_000
# The solver has converged once the squared residual falls to this fraction of its initial value.
_TOLERANCE = 1e-22


def fit_ridge_effects(
    observations: DataFrame, penalty: float, block_terms: int = BLOCK_TERMS
) -> DataFrame:
    """Estimate each term's effect on an outcome, controlling for all other terms.

    ``observations`` has a numeric ``outcome`` and ``terms``, a short sorted array of unique values.
    The result has one row per ``term``, with its ``observations`` count, the ``mean`` of all
    outcomes, and ``adjusted``: that mean plus the term's effect.
    """

    def compute_effects() -> DataFrame:
        aggs = F.count("*").alias("weight"), F.sum("outcome").cast("double").alias(
            "total"
        )
        design = materialize(observations.groupBy("terms").agg(*aggs), "design")
        mean = design.agg(F.sum("total") / F.sum("weight")).first()[0] or 0.0
        entries = design.withColumn("term", explode("terms"))
        totals = entries.groupBy("term").agg(
            F.sum("weight").alias("observations"),
            F.sum(col("total") - col("weight") * mean).alias("residual"),
        )
        terms = with_row_number(totals, ["term"], "row")
        matrix = materialize(_build_normal_matrix(entries, terms, penalty), "meetings")
        with _persist_by_block(matrix, block_terms) as blocks:
            effects = _solve_conjugate_gradient(
                blocks, terms.select("row", "residual"), block_terms
            )
        return terms.join(effects, "row").select(
            "term",
            "observations",
            lit(mean).alias("mean"),
            (col("effect") + mean).alias("adjusted"),
        )

    return materialize_result(observations.sparkSession, "effects", compute_effects)


def _build_normal_matrix(
    entries: DataFrame, terms: DataFrame, penalty: float
) -> DataFrame:
    """Build ``X'X + penalty I`` in sparse coordinate format: ``row``, ``column`` and ``value``."""
    on_diagonal = (col("row") == col("column")).cast("double")
    return (
        entries.withColumn("other", explode("terms"))
        .groupBy("term", "other")
        .agg(F.sum("weight").alias("meetings"))
        .join(terms.select("term", "row"), "term")
        .join(terms.select("term", "row").toDF("other", "column"), "other")
        .select(
            "row", "column", (col("meetings") + penalty * on_diagonal).alias("value")
        )
    )


def _block_index(axis: str, block_terms: int) -> Column:
    return floor(col(axis) / block_terms)


@contextmanager
def _persist_by_block(matrix: DataFrame, block_terms: int) -> Iterator[DataFrame]:
    """Persist the matrix partitioned by column ``block``, so iterations shuffle only vectors."""
    num_partitions = max(
        matrix.rdd.getNumPartitions(),
        matrix.sparkSession.sparkContext.defaultParallelism,
    )
    blocks = matrix.withColumn("block", _block_index("column", block_terms))
    persisted = (
        blocks.repartition(num_partitions, "block")
        .sortWithinPartitions("block")
        .persist()
    )
    try:
        yield persisted
    finally:
        persisted.unpersist()


def _apply_preconditioner(
    state: DataFrame, matrix: DataFrame, block_terms: int
) -> DataFrame:
    """Add the preconditioned residual as ``guess`` by solving each diagonal block independently."""

    def solve_block(rows: pa.Table, entries: pa.Table) -> pa.Table:
        rows = rows.sort_by("row")
        dense = np.zeros((rows.num_rows, rows.num_rows))
        indices = (
            entries[axis].to_numpy() - rows["row"][0].as_py()
            for axis in ("row", "column")
        )
        dense[tuple(indices)] = entries["value"].to_numpy()
        return rows.append_column(
            "guess", [np.linalg.solve(dense, rows["residual"].to_numpy())]
        )

    row_block = _block_index("row", block_terms)
    return (
        state.groupBy(row_block)
        .cogroup(matrix.filter(row_block == col("block")).groupBy("block"))
        .applyInArrow(solve_block, state.withColumn("guess", col("residual")).schema)
    )


def _with_matrix_product(
    state: DataFrame, matrix: DataFrame, block_terms: int
) -> DataFrame:
    """Add ``product``, the matrix multiplied by the preconditioned residual ``guess``.

    A shuffle hash join sends each vector block to the partition holding its matrix columns. Without
    the join hints, Spark would collect and broadcast the full vectors on every iteration.
    """
    vector_blocks = state.groupBy(_block_index("row", block_terms).alias("block")).agg(
        F.min("row").alias("first"),
        sort_array(collect_list(struct("row", "guess")))["guess"].alias("guesses"),
    )
    vector_value = get("guesses", (col("column") - col("first")).cast("int"))
    products = (
        matrix.join(vector_blocks.hint("shuffle_hash"), "block")
        .groupBy("row")
        .agg(F.sum(col("value") * vector_value).alias("product"))
    )
    return state.join(products.hint("shuffle_hash"), "row")


def _solve_conjugate_gradient(
    matrix: DataFrame, residuals: DataFrame, block_terms: int
) -> DataFrame:
    """Solve for the ``effect`` of each ``row`` with the preconditioned conjugate gradient method.

    In standard notation, ``z`` is the preconditioned residual (column ``guess``), ``p`` is the
    search ``direction``, and ``az`` and ``ap`` are the matrix times each (``product``, ``pull``).
    """
    z = col("guess")
    az = col("product")
    residual = col("residual")
    checkpoint = IterationState("ridge-step")
    state = residuals.withColumns(
        dict.fromkeys(["effect", "direction", "pull"], residual * 0)
    )
    errors, alpha = [], 1.0
    for step in count():
        state = checkpoint.store(_apply_preconditioner(state, matrix, block_terms))
        state = checkpoint.store(_with_matrix_product(state, matrix, block_terms))
        error, curvature = state.agg(F.sum(residual * z), F.sum(az * z)).first()
        if not error or (errors and error <= _TOLERANCE * errors[0]):
            break
        if step == _MAX_STEPS:
            raise ArithmeticError(
                f"the effects have not settled after {_MAX_STEPS} steps"
            )
        beta = error / errors[-1] if errors else 0.0
        alpha = error / (curvature - beta * error / alpha)
        errors.append(error)
        p = z + beta * col("direction")
        ap = az + beta * col("pull")
        state = state.select(
            "row",
            (residual - alpha * ap).alias("residual"),
            (col("effect") + alpha * p).alias("effect"),
            p.alias("direction"),
            ap.alias("pull"),
        )
    return state.select("row", "effect")
