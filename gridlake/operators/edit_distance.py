"""An exact similarity join on Levenshtein distance that avoids a cross join.

If a string is split into k + 1 segments, any string within k edits contains at least one of them
unchanged and near its original position. Candidates therefore come from an equi-join on segments.
See Li et al., "Pass-Join: A Partition-based Method for Similarity Joins" (2011).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    floor,
    inline,
    levenshtein,
    lit,
    struct,
    substr,
    when,
)


def _build_probes(max_distance: int) -> Column:
    """Build the array of (length difference, segment, shift) combinations to probe.

    Shifts are bounded because every match has an unchanged segment where, on each side, the number
    of edits is at most the number of segments.
    """
    offsets = range(-max_distance, max_distance + 1)
    return array(
        *(
            struct(
                lit(length_diff).alias("growth"),
                lit(segment).alias("segment"),
                lit(shift).alias("shift"),
            )
            for length_diff in offsets
            for segment in range(max_distance + 1)
            for shift in offsets
            if abs(shift) <= segment
            and abs(length_diff - shift) <= max_distance - segment
        )
    )


def _extract_segment(text_col: str, shift: Column | int, num_segments: int) -> Column:
    """Extract a segment's substring from ``text_col``, offset by ``shift``.

    The segment's boundaries are computed from the ``segment`` and ``length`` columns.
    """
    index, length = col("segment"), col("length")
    start = floor(index * length / num_segments)
    end = floor((index + 1) * length / num_segments)
    return when(start + shift >= 0, substr(text_col, start + shift + 1, end - start))


def edit_distance_join(
    left: DataFrame,
    right: DataFrame,
    left_col: str,
    right_col: str,
    max_distance: int,
    within: Sequence[str] = (),
) -> DataFrame:
    """Return all distinct string pairs within ``max_distance`` edits, with their ``distance``.

    The ``within`` columns are additional equi-join keys and are included in the result.
    """
    num_segments = max_distance + 1
    segment_index = (
        right.select(*within, right_col)
        .distinct()
        .withColumn("segment", explode(lit(list(range(num_segments)))))
        .withColumn("length", F.length(right_col))
        .withColumn("piece", _extract_segment(right_col, 0, num_segments))
    )
    probes = (
        left.select(*within, left_col)
        .distinct()
        .select("*", inline(_build_probes(max_distance)))
        .withColumn("length", F.length(left_col) - col("growth"))
        .withColumn("piece", _extract_segment(left_col, col("shift"), num_segments))
    )
    return (
        probes.join(segment_index, [*within, "length", "segment", "piece"])
        .select(*within, left_col, right_col)
        .withColumn("distance", levenshtein(left_col, right_col))
        .filter(col("distance") <= max_distance)
        .distinct()
    )
