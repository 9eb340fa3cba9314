"""Models trained on tracking data with ``pyspark.ml``."""

from gridlake.models.passes import predict_completion, predict_completion_yards
from gridlake.models.roles import classify_routes, infer_position_group
from gridlake.models.schemes import detect_coverage_scheme
from gridlake.models.styles import cluster_receiver_styles

__all__ = [
    "classify_routes",
    "cluster_receiver_styles",
    "detect_coverage_scheme",
    "infer_position_group",
    "predict_completion",
    "predict_completion_yards",
]
