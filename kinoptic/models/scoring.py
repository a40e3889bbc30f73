"""Batch inference on DataFrames. Each operator is a single Arrow stage with no shuffle."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from kinoptic.models.layers import GlobalMax, GlobalMean
from kinoptic.models.network import Model, softmax
from kinoptic.operators import heatmaps
from kinoptic.operators.images import (
    FUNDUS_FRAME,
    Frame,
    block_means,
    map_framed_images,
)
from kinoptic.tasks import from_ndarray, map_batches, to_ndarray

_EXPLANATION_SCHEMA = """
    outputs array<double>, heatmap array<float>, mean_heat double, block_heat array<double>,
    overlay binary, overlay_means array<double>, covered_share double"""


def score_images(
    images: DataFrame, model: Model, frame: Frame = FUNDUS_FRAME
) -> DataFrame:
    """Resize each image to ``frame`` and replace its pixels with the model's raw ``outputs``.

    The resized tensors stay local to the task.
    """

    def score_image(image: np.ndarray, _: dict) -> dict:
        return {"outputs": model.predict(image[None])[0].tolist()}

    return map_framed_images(
        images, frame, score_image, "outputs array<double>", model.dtype
    )


def explain_images(
    images: DataFrame,
    model: Model,
    frame: Frame = FUNDUS_FRAME,
    opacity: float = heatmaps.OPACITY,
) -> DataFrame:
    """Compute a class activation heatmap for each image's ``target`` class from the model's last feature maps.

    Adds the model's ``outputs``, the row-major ``heatmap`` with its ``mean_heat`` and ``block_heat``
    (means over a 4x4 grid), the resized image's ``overlay`` with its per-channel ``overlay_means``, and
    ``covered_share``, the fraction of pixels above the ``threshold`` column. A constant heatmap yields
    nulls and an untinted overlay.
    """
    network = model.network
    pool_index = next(
        i
        for i, layer in enumerate(network.layers)
        if isinstance(layer, GlobalMax | GlobalMean)
    )
    backbone = Model(network[:pool_index], model.tensors)
    head = network[pool_index:]

    def explain_image(image: np.ndarray, row: dict) -> dict:
        activations = backbone.predict(image[None])
        logits, backward = head.forward(model.tensors, activations)
        one_hot_target = np.eye(logits.shape[1], dtype=logits.dtype)[[row["target"]]]
        gradients = backward(one_hot_target, head.unpack(np.zeros(head.size)))
        heatmap = heatmaps.compute_image_heatmap(activations[0], gradients[0])
        if heatmap is None:
            untinted, _ = heatmaps.blend_heatmap(
                255 * image, np.zeros((1, 1)), row["threshold"], opacity=0
            )
            return {"outputs": logits[0].tolist(), "overlay": untinted}
        overlay, n_covered = heatmaps.blend_heatmap(
            255 * image, heatmap, row["threshold"], opacity
        )
        return {
            "outputs": logits[0].tolist(),
            "heatmap": heatmap.astype(np.float32).ravel(),
            "mean_heat": heatmap.mean(),
            "block_heat": block_means(heatmap).ravel().tolist(),
            "overlay": overlay,
            "overlay_means": np.frombuffer(overlay, np.uint8)
            .reshape(-1, 3)
            .mean(axis=0),
            "covered_share": n_covered / frame.size**2,
        }

    return map_framed_images(
        images, frame, explain_image, _EXPLANATION_SCHEMA, model.dtype
    )


def score_vectors(examples: DataFrame, model: Model) -> DataFrame:
    """Replace ``features`` with the model's raw ``outputs``, rounded to six decimal places.

    The low-order bits of a matrix product depend on the row's position in its batch. Rounding removes
    that noise so that identical features get identical outputs.
    """
    return _map_features(
        examples, model, lambda outputs: outputs.round(6), "outputs array<double>"
    )


def score_sequences(windows: DataFrame, model: Model) -> DataFrame:
    """Replace ``features`` with the class ``probabilities`` for each timestep."""
    return _map_features(windows, model, softmax, "probabilities array<array<double>>")


def predict_timestep_labels(windows: DataFrame, model: Model) -> DataFrame:
    """Replace ``features`` with ``predictions``, the most probable class for each timestep."""
    return _map_features(
        windows, model, lambda logits: logits.argmax(axis=-1), "predictions array<int>"
    )


def classify_sequences(windows: DataFrame, model: Model) -> DataFrame:
    """Replace ``features`` with the class ``probabilities`` averaged over the window."""
    return _map_features(
        windows,
        model,
        lambda logits: softmax(logits).mean(axis=1),
        "probabilities array<double>",
    )


def _map_features(
    df: DataFrame,
    model: Model,
    output_fn: Callable[[np.ndarray], np.ndarray],
    schema: str,
) -> DataFrame:
    """Run the model on ``features``, treating missing values as 0, and add the column declared in ``schema``."""

    def score_batch(batch: pa.RecordBatch) -> list[pa.Array]:
        return [
            from_ndarray(
                output_fn(model.predict(to_ndarray(batch["features"], model.dtype)))
            )
        ]

    return map_batches(
        df,
        score_batch,
        consumes=["features"],
        produces=schema,
        batch_rows=model.network.pass_rows,
    )
