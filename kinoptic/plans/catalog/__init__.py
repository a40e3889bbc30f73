"""Jobs for the catalog of decoded, pre-split image datasets."""

from kinoptic.plans.catalog.datasets import first_examples, scan_dataset, union_datasets
from kinoptic.plans.catalog.scoring import (
    extract_features,
    fundus_explain_checkpoint,
    score_examples,
)
from kinoptic.plans.catalog.training import catalog_train_evaluate

__all__ = [
    "catalog_train_evaluate",
    "extract_features",
    "first_examples",
    "fundus_explain_checkpoint",
    "scan_dataset",
    "score_examples",
    "union_datasets",
]
