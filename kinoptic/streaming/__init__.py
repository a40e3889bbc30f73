"""Structured Streaming versions of the jobs whose input arrives over time."""

from kinoptic.streaming.jobs import (
    stream_align_sensors,
    stream_channel_statistics,
    stream_confusion_matrix,
    stream_ingest_recordings,
    stream_interval_metrics,
    stream_recognize_activity,
    stream_score_images,
    stream_sliding_windows,
)

__all__ = [
    "stream_align_sensors",
    "stream_channel_statistics",
    "stream_confusion_matrix",
    "stream_ingest_recordings",
    "stream_interval_metrics",
    "stream_recognize_activity",
    "stream_score_images",
    "stream_sliding_windows",
]
