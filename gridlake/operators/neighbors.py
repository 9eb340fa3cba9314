"""Approximate nearest neighbor search for every row of a DataFrame, in near-linear time.

Points are recursively partitioned into overlapping cells: an oversized cell samples some of its
points as pivots, and each point is assigned to the cells of its nearest few pivots. Once all cells
are small enough, each is searched exactly. Dense regions sample more pivots, so even identical
points are split up. See Gottesbüren et al., "Unleashing Graph Partitioning for Large-Scale Nearest
Neighbor Search" (2024).
"""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from gridlake.operators.reduce import union_all
from gridlake.operators.shares import estimate_task_count
from gridlake.storage import materialize

# Pickle this module's functions by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_CELL_POINTS = 2048

_MAX_PIVOTS = 1024
# Deeper splits do not overlap, which bounds how many times a point is replicated.
_OVERLAPPING_LEVELS = 2
_POINTS_PER_SLICE = 50_000
_POINTS_PER_TASK = 25_000
_ROWS_PER_BLOCK = 256
_TIE_TOLERANCE = 1e-12
# Cell sizes vary, so the target size is the limit divided by this factor.
_SIZE_MARGIN = 4


def _to_vector_matrix(points: pa.Table) -> np.ndarray:
    values = points["vector"].combine_chunks().flatten().to_numpy()
    return np.asarray_chkfinite(values).reshape(points.num_rows, -1)


def _find_nearest_indices(
    points: np.ndarray, targets: np.ndarray, k: int, spread_ties: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel index arrays that pair each point with its ``k`` nearest targets.

    If ``spread_ties`` is set, ties between equidistant targets are broken randomly for each point.
    """
    k = min(k, len(targets))
    half_sq_norms = (targets**2).sum(axis=1) / 2
    rng = np.random.default_rng(len(points))
    nearest_indices = []
    for start in range(0, len(points), _ROWS_PER_BLOCK):
        scores = half_sq_norms - points[start : start + _ROWS_PER_BLOCK] @ targets.T
        if spread_ties:
            scores += rng.random(scores.shape) * _TIE_TOLERANCE * (1 + np.abs(scores))
        nearest_indices.append(np.argpartition(scores, k - 1, axis=1)[:, :k].flatten())
    return np.repeat(np.arange(len(points)), k), np.concatenate(nearest_indices)


def _split_cells(oversized: DataFrame, overlap: int, max_cell_points: int) -> DataFrame:
    """Split cells of known ``size`` one level further, processing large cells in multiple slices.

    A cell that samples no pivots is passed through under a new ID and resampled at the next level.
    """

    def assign_to_pivots(points: pa.Table, pivots: pa.Table) -> pa.Table:
        members = points.select(["id", "vector", "region"])
        if not points.num_rows or not pivots.num_rows:
            return members.append_column("cell", points["next_cell"])
        point_idx, pivot_idx = _find_nearest_indices(
            _to_vector_matrix(points),
            _to_vector_matrix(pivots),
            overlap,
            spread_ties=True,
        )
        return members.take(point_idx).append_column(
            "cell", pivots["next_cell"].take(pivot_idx)
        )

    size = col("size")
    num_slices = ceil(size / _POINTS_PER_SLICE)
    num_pivots = least(
        size * overlap * _SIZE_MARGIN / max_cell_points, lit(_MAX_PIVOTS)
    )
    sample_hash = xxhash64("cell", "id")
    points = oversized.select(
        "cell",
        pmod(xxhash64("id"), num_slices).alias("slice"),
        "id",
        "vector",
        "region",
        xxhash64("cell").alias("next_cell"),
    )
    pivots = (
        oversized.filter(pmod(sample_hash, size) < num_pivots)
        .select(
            "cell", explode(sequence(lit(0), num_slices - 1)), "vector", sample_hash
        )
        .toDF("cell", "slice", "vector", "next_cell")
    )
    return (
        points.groupBy("cell", "slice")
        .cogroup(pivots.groupBy("cell", "slice"))
        .applyInArrow(
            assign_to_pivots, oversized.select("id", "vector", "region", "cell").schema
        )
    )


def _partition_into_cells(
    points: DataFrame, overlap: int, max_cell_points: int
) -> DataFrame:
    """Split cells repeatedly until none has more than ``max_cell_points`` points.

    A cell's ``region`` is its ancestor cell from the first split.
    """
    leaves_by_level = []
    while True:
        if len(leaves_by_level) <= 1:
            points = points.withColumn("region", col("cell"))
        sizes = points.groupBy("cell").agg(count("*").alias("size"))
        oversized = materialize(
            sizes.filter(col("size") > max_cell_points), "crowded-cells"
        )
        leaves_by_level.append(points.join(oversized, "cell", "left_anti"))
        if oversized.isEmpty():
            return union_all(leaves_by_level)
        fanout = overlap if len(leaves_by_level) <= _OVERLAPPING_LEVELS else 1
        points = materialize(
            _split_cells(points.join(oversized, "cell"), fanout, max_cell_points),
            "cells",
        )


def _search(
    cells: DataFrame, k: int, fallback_points: pa.Table, num_partitions: int
) -> DataFrame:
    """Pair each point with its ``k`` nearest neighbors in each of its cells.

    Undersized cells also search ``fallback_points`` so that every point gets enough neighbors.
    Cells in a region share points and produce many duplicate pairs. Partitioning by region lets
    those pairs be deduplicated map-side before the next shuffle.
    """

    def search_cell(cell: pa.Table) -> pa.Table:
        members = candidates = cell.select(fallback_points.column_names)
        num_nearest = k + 1
        if members.num_rows < num_nearest:
            candidates = pa.concat_tables(
                [members, fallback_points.cast(members.schema)]
            )
            num_nearest = candidates.num_rows
        points = _to_vector_matrix(members)
        targets = _to_vector_matrix(candidates)
        point_idx, neighbor_idx = _find_nearest_indices(points, targets, num_nearest)
        return pa.table(
            {
                "id": members["id"].take(point_idx),
                "neighbor": candidates["id"].take(neighbor_idx),
                "distance": np.linalg.norm(
                    points[point_idx] - targets[neighbor_idx], axis=1
                ),
            }
        )

    schema = cells.select(
        "id", col("id").alias("neighbor"), lit(0.0).alias("distance")
    ).schema
    by_cell = cells.repartition(num_partitions, "region").groupBy("region", "cell")
    pairs = by_cell.applyInArrow(search_cell, schema)
    return pairs.filter(col("id") != col("neighbor"))


def nearest_neighbors(
    points: DataFrame, k: int, overlap: int = 3, max_cell_points: int = MAX_CELL_POINTS
) -> DataFrame:
    """Find each point's ``k`` approximate nearest neighbors, or all other points if fewer exist.

    Each row of ``points`` must have a unique ``id`` and a ``vector`` of finite values.
    The result has ``id``, ``neighbor``, their exact Euclidean ``distance`` and ``neighbor_rank``.
    Increasing ``overlap`` (cells per point at each split) or ``max_cell_points`` improves recall.
    """
    root_cell = lit(0).cast("bigint").alias("cell")
    root_points = materialize(points.select("id", "vector", root_cell), "points")
    fallback_points = root_points.drop("cell").orderBy("id").limit(k + 1).toArrow()
    rank_window = Window.partitionBy("id").orderBy("distance", "neighbor")
    num_partitions = estimate_task_count(root_points, _POINTS_PER_TASK)
    return (
        _search(
            _partition_into_cells(root_points, overlap, max_cell_points),
            k,
            fallback_points,
            num_partitions,
        )
        .groupBy("id", "neighbor")
        .agg(F.min("distance").alias("distance"))
        .withColumn("neighbor_rank", row_number().over(rank_window))
        .filter(col("neighbor_rank") <= k)
    )
