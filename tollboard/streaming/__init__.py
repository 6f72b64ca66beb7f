"""Structured Streaming jobs: report tables kept current, and resent files noticed, as data arrives."""

from tollboard.streaming.refresh import history_stream_refresh, running_summary, stream_refresh
from tollboard.streaming.resent import resent_files

__all__ = ["history_stream_refresh", "resent_files", "running_summary", "stream_refresh"]
