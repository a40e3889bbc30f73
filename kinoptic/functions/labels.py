"""Column expressions that derive class labels and losses from grades and model outputs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from kinoptic.functions.values import array_sum, clip

N_GRADES = 5
MAX_HEALTHY_GRADE = 1
OUTPUTS_PER_TASK = {"binary": 2, "grades": N_GRADES, "regression": 1}
MIN_PROBABILITY = 1e-7


def is_valid_grade(value: Column) -> Column:
    """Return whether ``value`` is in the grade range 0 to 4."""
    return value.between(0, N_GRADES - 1)


def binarize_label(grade: Column, threshold: int = MAX_HEALTHY_GRADE) -> Column:
    """Return 1 if the grade is above ``threshold`` (a referable eye), otherwise 0."""
    return (grade > threshold).cast("int")


def argmax_label(scores: Column | str) -> Column:
    """Return the 0-based index of the highest score. Ties resolve to the first."""
    return (F.array_position(scores, F.array_max(scores)) - 1).cast("int")


def ordinal_label(
    estimate: Column, n_classes: int = N_GRADES, half_up: bool = False
) -> Column:
    """Round a regression output to the nearest class, rounding half to even unless ``half_up`` is set."""
    if half_up:
        return F.floor(clip(estimate + 0.5, 0, n_classes - 1)).cast("int")
    return F.rint(clip(estimate, 0, n_classes - 1)).cast("int")


def predicted_label(scores: Column, half_up: bool = False) -> Column:
    """Return the predicted class for finite outputs: the rounded grade for a single output, else the argmax."""
    regression_label = ordinal_label(F.get(scores, 0), half_up=half_up)
    return F.when(F.array_size(scores) == 1, regression_label).otherwise(
        argmax_label(scores)
    )


def task_score(scores: Column) -> Column:
    """Return the ranking score: the positive-class score of a binary model, or the regression estimate."""
    return F.try_element_at(scores, F.lit(-1))


def grade_to_label(task: Column, grade: Column) -> Column:
    """Convert ``grade`` to the ground-truth label for ``task``."""
    return F.when(task == "binary", binarize_label(grade)).otherwise(grade)


def n_classes_for_task(task: Column) -> Column:
    """Return the number of classes for ``task``."""
    return F.when(task == "binary", 2).otherwise(N_GRADES)


def softmax(logits: Column) -> Column:
    """Convert an array of logits to class probabilities."""
    exp_logits = F.transform(logits, lambda logit: F.exp(logit - F.array_max(logits)))
    return F.transform(exp_logits, lambda x: x / array_sum(exp_logits))


def cross_entropy_from_logits(logits: Column, label: Column) -> Column:
    """Compute cross-entropy from an array of logits, using the log-sum-exp trick to avoid overflow."""
    max_logit = F.array_max(logits)
    sum_exp = F.aggregate(
        logits, F.lit(0.0), lambda acc, logit: acc + F.exp(logit - max_logit)
    )
    return max_logit - F.get(logits, label) + F.log(sum_exp)


def cross_entropy_from_probability(p_label: Column) -> Column:
    """Compute cross-entropy from the true-class probability, which is clipped to keep the loss finite."""
    return -F.log(clip(p_label, MIN_PROBABILITY, 1 - MIN_PROBABILITY))


def class_log_ratio(n_first: Column, n_second: Column) -> Column:
    """Return the log ratio of two class counts, used as a network's initial output bias; null if either is 0."""
    return F.log(F.try_divide(n_first, n_second))


def split_by_key_range(
    key: Column, ranges: Mapping[str, tuple[int, int]], default: str
) -> Column:
    """Return the name of the first inclusive range containing ``key``, or ``default`` if none does."""
    matches = [
        F.when(key.between(low, high), name) for name, (low, high) in ranges.items()
    ]
    return F.coalesce(*matches, F.lit(default))
