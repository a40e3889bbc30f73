"""Activity recognition jobs for motion sensor recordings."""

from kinoptic.plans.activity.samples import (
    activity_dataset_profile,
    align_sensors,
    annotate_intervals,
    inspect_recordings,
    label_intervals,
    label_runs,
    pack_features,
    referenced_recordings,
    resequence,
    single_activity_windows,
    sliding_windows,
    split_by_key_range,
    tumbling_windows,
    zscore,
)

__all__ = [
    "activity_dataset_profile",
    "align_sensors",
    "annotate_intervals",
    "inspect_recordings",
    "label_intervals",
    "label_runs",
    "pack_features",
    "referenced_recordings",
    "resequence",
    "single_activity_windows",
    "sliding_windows",
    "split_by_key_range",
    "tumbling_windows",
    "zscore",
]
