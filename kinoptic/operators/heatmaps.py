"""Class activation heatmaps (guided Grad-CAM) and their overlays."""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinoptic.functions.values import array_sum, is_finite
from kinoptic.operators.images import interleave_channels, map_images, resize
from kinoptic.operators.joins import with_group_values
from kinoptic.tasks import repartition_if_small

# Grad-CAM parameters: the offset added to the weighted sum, the overlay opacity, and the heat
# thresholds above which a pixel is coloured for healthy and referable eyes.
CAM_OFFSET = 1.0
OPACITY = 0.6
HEALTHY_THRESHOLD = 0.5
REFERABLE_THRESHOLD = 0.2


def heat_threshold(
    label: Column,
    healthy: float = HEALTHY_THRESHOLD,
    referable: float = REFERABLE_THRESHOLD,
) -> Column:
    """Return the heat threshold for a binary label, treating unknown labels as healthy."""
    return F.when(label == 1, referable).otherwise(healthy)


def compute_activation_heatmaps(
    activations_df: DataFrame, offset: float = CAM_OFFSET
) -> DataFrame:
    """Return ``image_id``, ``y``, ``x`` and ``heat`` from captured activations and gradients.

    A channel's weight is its mean gradient, with the gradient zeroed unless both it and the activation are
    positive. The weighted activations are summed per position and min-max scaled to 0-1 per image. Heat is
    null for an image whose map is constant or contains a non-finite value.
    """
    height, width = activations_df.selectExpr(
        "max(y) + 1L - min(y)", "max(x) + 1L - min(x)"
    ).first()
    with_spatial_aggregates = partial(
        with_group_values,
        spread_by=["y", "x"],
        largest_group=(height or 0) * (width or 0),
    )
    activation = F.col("activation")
    gradient = F.col("gradient")
    guided_gradient = F.when((activation > 0) & (gradient > 0), gradient).otherwise(0.0)
    deduplicated_df = activations_df.dropDuplicates(["image_id", "y", "x", "channel"])
    # Sum in sorted order so that floating-point rounding is deterministic and constant maps are detected.
    weighted_sum = array_sum(F.sort_array(F.collect_list(F.col("weight") * activation)))
    cam_df = (
        with_spatial_aggregates(
            deduplicated_df, ["image_id", "channel"], {"weight": F.avg(guided_gradient)}
        )
        .groupBy("image_id", "y", "x")
        .agg(
            F.greatest(weighted_sum + offset, F.lit(0.0)).alias("cam"),
            F.every(is_finite(activation) & is_finite(gradient)).alias("finite"),
        )
    )
    image_stats = {
        "lowest": F.min("cam"),
        "highest": F.max("cam"),
        "all_finite": F.every("finite"),
    }
    heat = F.expr("if(all_finite, try_divide(cam - lowest, highest - lowest), null)")
    return with_spatial_aggregates(cam_df, ["image_id"], image_stats).select(
        "image_id", "y", "x", heat.alias("heat")
    )


def compute_image_heatmap(
    activations: np.ndarray, gradients: np.ndarray
) -> np.ndarray | None:
    """Compute the heatmap of one in-memory image; the NumPy equivalent of :func:`compute_activation_heatmaps`."""
    weights = np.where((activations > 0) & (gradients > 0), gradients, 0).mean(
        axis=(1, 2), keepdims=True
    )
    cam = np.maximum((weights * activations).sum(axis=0) + CAM_OFFSET, 0)
    return (cam - cam.min()) / np.ptp(cam) if np.ptp(cam) > 0 else None


def blend_heatmap(
    planes: np.ndarray, heatmap: np.ndarray, threshold: float, opacity: float
) -> tuple[bytes, int]:
    """Alpha-blend a heatmap onto a 0-255 image; return the RGB bytes and the number of pixels above ``threshold``."""
    heat = resize(heatmap, *planes.shape[1:], np.float64)
    mask = heat > threshold
    jet_colours = np.clip(
        1.5 - np.abs(4 * heat[mask] - np.array([[3], [2], [1]])), 0, 1
    )
    blended = planes.astype(np.float64)
    blended[:, mask] = (1 - opacity) * blended[:, mask] + opacity * 255 * jet_colours
    return interleave_channels(np.rint(blended).astype(np.uint8)).tobytes(), int(
        mask.sum()
    )


def overlay_heatmaps(
    images: DataFrame, heatmaps: DataFrame, opacity: float = OPACITY
) -> DataFrame:
    """Blend each image with its upsampled heatmap where the heat exceeds the image's ``threshold`` column.

    Adds ``overlay`` and ``n_covered``. Images whose heatmap is null or has missing cells are dropped.
    """
    grids_df = (
        heatmaps.groupBy("image_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("y", "x", "heat")))["heat"].alias(
                "_heat"
            ),
            F.expr("max(x) + 1L").alias("_columns"),
            F.expr(
                "min(y) = 0 and min(x) = 0 and count(heat) = (max(y) + 1L) * (max(x) + 1L)"
            ).alias("_whole"),
        )
        .where("_whole")
    )

    def render_overlay(planes: np.ndarray, row: dict) -> dict:
        overlay, n_covered = blend_heatmap(
            planes,
            np.reshape(row["_heat"], (-1, row["_columns"])),
            row["threshold"],
            opacity,
        )
        return {"n_covered": n_covered, "overlay": overlay}

    blended_df = map_images(
        repartition_if_small(images.join(grids_df, "image_id")),
        render_overlay,
        "n_covered bigint, overlay binary",
    )
    return blended_df.drop("_heat", "_columns", "_whole")
