"""Full-batch training, where each step uses the exact gradient over all rows."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import asdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from kinoptic.models.adam import Adam
from kinoptic.models.checkpoints import CheckpointManager, TrainingState
from kinoptic.models.training import Recipe, judge
from kinoptic.session import get_task_slots
from kinoptic.sources.tables import compute_content_fingerprint, hash_json_values
from kinoptic.tasks import from_ndarray, split_batches, ship_package, to_ndarray


def train_full_batch(
    examples: DataFrame,
    recipe: Recipe,
    checkpoints: CheckpointManager,
    *,
    until_step: int,
    save_every: int,
) -> list[dict]:
    """Train from the latest checkpoint, or from zero weights, and return the loss history from step 1.

    ``examples`` must have ``split`` (``train`` or ``val``), ``features`` and ``label``. Each step makes one
    pass over the data, which computes the losses after the previous update and the gradient for the next.
    """
    fingerprint = hash_json_values(
        *compute_content_fingerprint(examples), asdict(recipe)
    )
    initial_state = TrainingState(
        Adam.starting_at(np.zeros(recipe.network.size)), fingerprint
    )
    state = checkpoints.restore(fingerprint, np.float64) or initial_state
    result = _compute_loss_and_gradient(examples, recipe, state.adam.values)
    while result is not None and state.adam.n_updates < until_step:
        state.adam.update(result["gradient"], recipe.learning_rate)
        result = _compute_loss_and_gradient(examples, recipe, state.adam.values)
        step = state.step = state.adam.n_updates
        state.history.append(
            {
                "step": step,
                "train_loss": result["train_loss"],
                "val_loss": result["val_loss"],
            }
        )
        if step % save_every == 0:
            checkpoints.save(state)
    return state.history


def _compute_loss_and_gradient(
    examples: DataFrame, recipe: Recipe, params: np.ndarray
) -> dict | None:
    """Return the regularised ``train`` loss, its gradient and the ``val`` loss, or None if ``train`` is empty."""
    network = recipe.network

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        train_totals = np.zeros(3)
        val_totals = np.zeros(3)
        gradient = np.zeros_like(params)
        for batch in split_batches(batches, network.pass_rows):
            labels = to_ndarray(batch["label"], np.int32)
            is_train = batch["split"].to_numpy(False) == "train"
            outputs, backward = network.forward(
                network.unpack(params), to_ndarray(batch["features"], np.float64)
            )
            batch_totals, grad_outputs = judge(outputs, np.where(is_train, labels, -1))
            backward(grad_outputs, network.unpack(gradient))
            train_totals += batch_totals
            val_totals += judge(outputs, np.where(is_train, -1, labels))[0]
        yield pa.record_batch(
            [from_ndarray(np.concatenate([train_totals, val_totals, gradient])[None])],
            ["sums"],
        )

    spark = examples.sparkSession
    ship_package(spark)
    # Safe to collect: each task returns one short vector, and there are no more tasks than cores.
    partial_sums = (
        examples.coalesce(get_task_slots(spark))
        .mapInArrow(sum_partition, "sums array<double>")
        .collect()
    )
    sums = sum((np.array(row.sums) for row in partial_sums), np.zeros(6 + len(params)))
    n_train, train_loss, _, n_val, val_loss, _ = sums[:6].tolist()
    if not n_train:
        return None
    penalty = recipe.penalty()
    return {
        "train_loss": train_loss / n_train + float(penalty @ params**2),
        "val_loss": val_loss / n_val if n_val else None,
        "gradient": sums[6:] / n_train + 2 * penalty * params,
    }
