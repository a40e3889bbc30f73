"""Jobs that sample, batch and fit models on stored feature vectors."""

from kinoptic.plans.features.fitting import (
    fit_balanced_classifier,
    fit_classifier,
    fit_ordinal_regressor,
    resume_training,
    search_parameters,
)
from kinoptic.plans.features.sampling import (
    approx_oversample_classes,
    assign_batches,
    nth_per_class,
    oversample_classes,
    repeat_epochs,
    seeded_shuffle,
)
from kinoptic.plans.features.tracking import track_training_runs

__all__ = [
    "approx_oversample_classes",
    "assign_batches",
    "fit_balanced_classifier",
    "fit_classifier",
    "fit_ordinal_regressor",
    "nth_per_class",
    "oversample_classes",
    "repeat_epochs",
    "resume_training",
    "search_parameters",
    "seeded_shuffle",
    "track_training_runs",
]
