"""Streaming versions of the count jobs over watched folders."""

from keytally.streaming.change_log import read_counts
from keytally.streaming.closed_days import read_closed_days, read_lines_aside, start_closing_days
from keytally.streaming.day_versions import read_day_counts, start_day_counts
from keytally.streaming.file_counts import (
    read_quarantine,
    start_feed_quarantine,
    start_field_pair_counts,
    start_merged_results,
    watch_lines,
)

__all__ = [
    "read_closed_days",
    "read_lines_aside",
    "start_closing_days",
    "read_day_counts",
    "read_counts",
    "read_quarantine",
    "start_feed_quarantine",
    "start_field_pair_counts",
    "start_day_counts",
    "start_merged_results",
    "watch_lines",
]
