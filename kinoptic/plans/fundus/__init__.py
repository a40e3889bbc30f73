"""Jobs that grade retinal fundus photos."""

from kinoptic.plans.fundus.lists import (
    binarize_label,
    class_distribution,
    class_log_ratio,
    dataset_profile,
    distinct_rows,
    missing_image_report,
    split_by_position,
)
from kinoptic.plans.fundus.preparation import (
    attach_images,
    fundus_prepare_examples,
    fundus_prepare_from_files,
    fundus_store_photos,
)
from kinoptic.plans.fundus.review import fundus_audit_grades, fundus_screen_photos

__all__ = [
    "attach_images",
    "binarize_label",
    "class_distribution",
    "class_log_ratio",
    "dataset_profile",
    "distinct_rows",
    "fundus_audit_grades",
    "fundus_prepare_examples",
    "fundus_prepare_from_files",
    "fundus_screen_photos",
    "fundus_store_photos",
    "missing_image_report",
    "split_by_position",
]
