"""Jobs that evaluate the outputs and logs of past runs."""

from kinoptic.plans.evaluation.image_runs import (
    approx_roc_auc,
    balanced_accuracy,
    class_recall_f1,
    confusion_matrix,
    cross_entropy,
    evaluation_report,
    mean_absolute_error,
    model_leaderboard,
    predicted_labels,
    roc_auc,
)
from kinoptic.plans.evaluation.sequence_runs import (
    confusion_rates,
    flatten_windows,
    prediction_spans,
    prediction_timeline,
    sequence_evaluation_report,
)
from kinoptic.plans.evaluation.training_logs import (
    best_trial,
    interval_metrics,
    run_resume_points,
    write_run_metrics,
)
from kinoptic.plans.evaluation.trials import sample_trials

__all__ = [
    "approx_roc_auc",
    "balanced_accuracy",
    "best_trial",
    "class_recall_f1",
    "confusion_matrix",
    "confusion_rates",
    "cross_entropy",
    "evaluation_report",
    "flatten_windows",
    "interval_metrics",
    "mean_absolute_error",
    "model_leaderboard",
    "predicted_labels",
    "prediction_spans",
    "prediction_timeline",
    "roc_auc",
    "run_resume_points",
    "sample_trials",
    "sequence_evaluation_report",
    "write_run_metrics",
]
