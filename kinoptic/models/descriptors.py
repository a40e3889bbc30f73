"""Handcrafted image features, on which a small model trains in seconds."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame

from kinoptic.operators.images import FUNDUS_FRAME, map_framed_images

# Minimum contrast of a spot against its local mean, as a fraction of the eye's mean brightness.
_CONTRAST_THRESHOLDS = np.array([0.15, 0.25, 0.35, 0.5], np.float32)
_DOWNSAMPLE_FACTOR = 4
_SURROUND_RADIUS = 6
_RIM_RADIUS = 2
N_PHOTO_DESCRIPTORS = 2 * 3 * len(_CONTRAST_THRESHOLDS)
_SHAPE_GRID, _SHAPE_REACH = 10, 2.2


def describe_photo(image: np.ndarray) -> np.ndarray:
    """Compute features from the fraction of the eye covered by dark and bright spots, such as lesions.

    ``image`` holds the cropped and resized colour channels. Contrast is measured against the local mean and
    normalised by the eye's brightness, so the features are nearly invariant to lighting, rotation and flips.
    """
    red, green, blue = _downsample(image)
    brightness = (red + green + blue) / 3
    is_foreground = brightness > 0.4 * brightness.mean()
    eye_mask = _box_sum(is_foreground, _RIM_RADIUS) == (2 * _RIM_RADIUS + 1) ** 2
    if not eye_mask.any():
        return np.zeros(N_PHOTO_DESCRIPTORS, np.float32)
    planes = np.stack([brightness, green, green - blue])
    baseline = (
        _box_sum(planes * eye_mask, _SURROUND_RADIUS)[:, eye_mask]
        / _box_sum(eye_mask, _SURROUND_RADIUS)[eye_mask]
    )
    contrast = (planes[:, eye_mask] - baseline) / brightness[eye_mask].mean()
    coverage = (
        np.concatenate([contrast, -contrast])[:, None] > _CONTRAST_THRESHOLDS[:, None]
    ).mean(axis=-1)
    return (np.sqrt(100 * coverage) - 1).astype(np.float32).ravel()


def describe_shape(image: np.ndarray) -> np.ndarray:
    """Return a blurred thumbnail of a bright shape, normalised for position, size and brightness."""
    grey = _downsample(image).mean(axis=0)
    foreground = np.maximum(grey / (grey.max() or 1) - 0.4, 0) + 1e-9
    coords, kernels = np.arange(len(foreground)), []
    for profile in (foreground.sum(axis=1), foreground.sum(axis=0)):
        centre = np.average(coords, weights=profile)
        radius = _SHAPE_REACH * max(
            np.average((coords - centre) ** 2, weights=profile) ** 0.5,
            len(foreground) / 10,
        )
        points, spacing = np.linspace(
            centre - radius, centre + radius, _SHAPE_GRID, retstep=True
        )
        kernels.append(np.exp(-(((coords - points[:, None]) / spacing) ** 2)) / spacing)
    thumbnail = (kernels[0] @ foreground @ kernels[1].T).ravel()
    return ((thumbnail - thumbnail.mean()) / (thumbnail.std() + 1e-6)).astype(
        np.float32
    )


def with_descriptors(
    images: DataFrame, feature_fn: Callable[[np.ndarray], np.ndarray] = describe_photo
) -> DataFrame:
    """Crop and resize each decoded image, and replace it with the ``features`` computed by ``feature_fn``."""

    def featurize(image: np.ndarray, _: dict) -> dict:
        return {"features": feature_fn(image)}

    return map_framed_images(
        images, FUNDUS_FRAME, featurize, "features array<float>"
    ).drop("height", "width")


def _downsample(image: np.ndarray) -> np.ndarray:
    rows = sum(
        image[:, offset::_DOWNSAMPLE_FACTOR] for offset in range(_DOWNSAMPLE_FACTOR)
    )
    return sum(
        rows[:, :, offset::_DOWNSAMPLE_FACTOR] for offset in range(_DOWNSAMPLE_FACTOR)
    )


def _box_sum(planes: np.ndarray, radius: int) -> np.ndarray:
    indices = np.arange(planes.shape[-1])
    band = (np.abs(indices[:, None] - indices) <= radius).astype(np.float32)
    return band @ planes @ band
