"""Streaming jobs that update result tables, allowing out-of-order and arbitrarily late tracking."""

from gridlake.streaming.feed import stream_delivery_monitor, stream_tracking_files
from gridlake.streaming.participation import (
    stream_participation,
    stream_position_tables,
)
from gridlake.streaming.throws import stream_time_to_throw
from gridlake.streaming.workload import stream_player_load, stream_player_stints

__all__ = [
    "stream_delivery_monitor",
    "stream_participation",
    "stream_player_load",
    "stream_player_stints",
    "stream_position_tables",
    "stream_time_to_throw",
    "stream_tracking_files",
]
