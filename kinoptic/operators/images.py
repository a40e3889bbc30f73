"""Resizing and preprocessing operators for image DataFrames.

An image DataFrame has ``height``, ``width``, ``channels`` and ``pixels`` (uint8 in height-width-channel,
or HWC, order). Each operator is a single Arrow stage with no shuffle. Within a task an image is a NumPy
array of three colour planes (CHW); output tensors are flattened in HWC order. Large images are subsampled
in the JVM, so only the pixels needed for resizing reach Python. A ``packed`` column marks compressed pixels.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kinoptic.tasks import map_large_rows

PIXEL_COLUMNS = ("channels", "pixels")
IMAGES_PER_BATCH = 16
_SUMMARY_GRID_SIZE = 4
# Subsampling is only worthwhile when an image is downscaled by more than this factor.
_SUBSAMPLE_RATIO_THRESHOLD = 3

ImageIterator = Iterator[tuple[np.ndarray | None, dict[str, Any]]]
ImageFn = Callable[[np.ndarray, dict[str, Any]], Mapping[str, Any]]


@dataclass(frozen=True)
class Frame:
    """A model's square input size and the crop box applied before resizing.

    The crop box (``top``, ``left``, ``height``, ``width``) is defined for an image of ``full_height``
    by ``full_width`` and scales with the actual image size. The default keeps the whole image.
    """

    size: int
    top: int = 0
    left: int = 0
    height: int = 1
    width: int = 1
    full_height: int = 1
    full_width: int = 1

    def box(self, height: int, width: int) -> tuple[int, int, int, int]:
        """Return the top, left, height and width of the crop box in an image of this size."""
        top = self.top * height // self.full_height
        left = self.left * width // self.full_width
        crop_height = self.height * height // self.full_height
        crop_width = self.width * width // self.full_width
        return (
            top,
            left,
            max(min(crop_height, height - top), 0),
            max(min(crop_width, width - left), 0),
        )

    def crop(self, image: np.ndarray) -> np.ndarray:
        """Return the part of ``image`` inside the crop box."""
        top, left, crop_height, crop_width = self.box(*image.shape[1:])
        return image[:, top : top + crop_height, left : left + crop_width]

    def content_shape(self, height: int, width: int) -> tuple[int, int]:
        """Return the height and width of an image after cropping and resizing, excluding padding."""
        _, _, crop_height, crop_width = self.box(height, width)
        long_side = max(crop_height, crop_width, 1)
        return self.size * crop_height // long_side, self.size * crop_width // long_side

    def fit(self, image: np.ndarray, dtype: type = np.float32) -> np.ndarray:
        """Crop, normalise to 0-1, resize preserving the aspect ratio, and zero-pad to a centred square."""
        new_height, new_width = self.content_shape(*image.shape[1:])
        content = (
            resize(self.crop(image), new_height, new_width, dtype)
            if new_height and new_width
            else np.zeros((3, 0, 0), dtype)
        )
        return self._centred(content, *image.shape[1:])

    def fit_picked(
        self, subsampled: np.ndarray, height: int, width: int, dtype: type = np.float32
    ) -> np.ndarray:
        """Compute the result of :meth:`fit` for an image of this size from its :meth:`picked_pixels` subsample."""
        axis_sizes = zip(self.box(height, width)[2:], self.content_shape(height, width))
        y_weights, x_weights = (
            _interpolation_weights(old_size, new_size, dtype)[2]
            for old_size, new_size in axis_sizes
        )
        rows = _lerp(
            subsampled[:, 0::2].astype(dtype),
            subsampled[:, 1::2].astype(dtype),
            y_weights[:, None],
        )
        return self._centred(
            _lerp(rows[..., 0::2], rows[..., 1::2], x_weights), height, width
        )

    def picked_pixels(self) -> Column:
        """Return ``pixels``, with large images subsampled to the 2x2 neighbourhood of each output pixel's centre."""
        top = f"{self.top}L * height div {self.full_height}"
        left = f"{self.left}L * width div {self.full_width}"
        crop_height = (
            f"least({self.height}L * height div {self.full_height}, height - {top})"
        )
        crop_width = (
            f"least({self.width}L * width div {self.full_width}, width - {left})"
        )
        long_side = f"greatest({crop_height}, {crop_width}, 1)"
        new_height, new_width = (
            f"({self.size} * {old_size} div {long_side})"
            for old_size in (crop_height, crop_width)
        )

        def build_indices_sql(offset: str, old_size: str, new_size: str) -> str:
            return f"transform(sequence(0, {new_size} - 1), at -> int({offset} + floor((at + 0.5D) * {old_size} / {new_size} - 0.5D)))"

        # Bind the image to a lambda variable, because a column is copied on every reference. array_join only
        # accepts strings, so the selected bytes are hex-encoded and decoded after concatenation.
        image_binding = f"array(named_struct('bytes', pixels, 'columns', {build_indices_sql(left, crop_width, new_width)}))"
        scanlines = f"""transform(flatten(transform({build_indices_sql(top, crop_height, new_height)}, y -> array(y, y + 1))),
            y -> substring(image.bytes, y * width * channels + 1, width * channels))"""
        pixel_pairs = "array_join(transform(image.columns, x -> hex(substring(line, x * channels + 1, 2 * channels))), '')"
        subsampled = f"transform({image_binding}, image -> unhex(array_join(transform({scanlines}, line -> {pixel_pairs}), '')))[0]"
        is_large = f"{long_side} > {_SUBSAMPLE_RATIO_THRESHOLD * self.size} and least({new_height}, {new_width}) > 0 and pixels is not null"
        return F.expr(f"if({is_large}, {subsampled}, pixels)")

    def _centred(self, content: np.ndarray, height: int, width: int) -> np.ndarray:
        crop_shape = self.box(height, width)[2:]
        top, left = (
            self.size * (max(crop_shape) - side) // (2 * max(*crop_shape, 1))
            for side in crop_shape
        )
        padded = np.zeros((3, self.size, self.size), content.dtype)
        padded[:, top : top + content.shape[1], left : left + content.shape[2]] = (
            content / 255
        )
        return padded


# The bounding box of the eye in a full-resolution fundus photo.
FUNDUS_FRAME = Frame(
    size=256,
    top=0,
    left=270,
    height=2848,
    width=3418,
    full_height=2848,
    full_width=4288,
)
BACKBONE_FRAME = Frame(size=224)


def is_valid_image() -> Column:
    """Return whether a row contains a complete greyscale or RGB image."""
    return F.expr("""height > 0 and width > 0 and channels in (1, 3)
        and length(pixels) <=> cast(height as double) * width * channels""")


def resize(
    planes: np.ndarray, height: int, width: int, dtype: type = np.float32
) -> np.ndarray:
    """Resize the last two axes bilinearly, with half-pixel centres and clamped edges."""
    # The column pass is slower, so run it when the array has the fewest rows.
    if height < planes.shape[-2]:
        return _resize_columns(_resize_rows(planes, height, dtype), width, dtype)
    return _resize_rows(_resize_columns(planes, width, dtype), height, dtype)


def images_of(rows: pa.RecordBatch) -> ImageIterator:
    """Yield each row's uint8 RGB planes (None if ``pixels`` is null) and its other columns."""
    for pixels, row in zip(rows["pixels"], rows.drop_columns("pixels").to_pylist()):
        yield (
            _to_planes(_decompress_pixels(pixels, row), row["height"], row["width"])
            if pixels.is_valid
            else None
        ), row


def iter_framed_images(
    rows: pa.RecordBatch, frame: Frame, dtype: type = np.float32
) -> ImageIterator:
    """Like :func:`images_of`, but fit each image to ``frame``. Accepts both full and subsampled pixels."""
    for pixels, row in zip(rows["pixels"], rows.drop_columns("pixels").to_pylist()):
        buffer = _decompress_pixels(pixels, row)
        height = row["height"]
        width = row["width"]
        if buffer is None:
            yield None, row
        elif len(buffer) == height * width * row["channels"]:
            yield frame.fit(_to_planes(buffer, height, width), dtype), row
        else:
            new_height, new_width = frame.content_shape(height, width)
            yield frame.fit_picked(
                _to_planes(buffer, 2 * new_height, 2 * new_width), height, width, dtype
            ), row


def interleave_channels(planes: np.ndarray) -> np.ndarray:
    """Flatten colour planes in HWC order."""
    return np.stack(list(planes), axis=-1).ravel()


def block_means(planes: np.ndarray) -> np.ndarray:
    """Average-pool the last two axes, which must have equal length, to a 4x4 grid."""
    edges = np.arange(_SUMMARY_GRID_SIZE) * planes.shape[-1] // _SUMMARY_GRID_SIZE
    block_sizes = np.diff(edges, append=planes.shape[-1])
    return np.add.reduceat(
        np.add.reduceat(planes, edges, axis=-1), edges, axis=-2
    ) / np.outer(block_sizes, block_sizes)


def serialize_tensor(planes: np.ndarray) -> bytes:
    """Serialize a tensor to little-endian float32 bytes, which Parquet writes much faster than an array column."""
    return interleave_channels(planes.astype("<f4", copy=False)).tobytes()


def map_images(images: DataFrame, image_fn: ImageFn, output_schema: str) -> DataFrame:
    """Replace ``channels`` and ``pixels`` with the columns declared in ``output_schema``.

    ``image_fn`` receives an image's planes and its other columns, and returns the new values by column name.
    Rows with null pixels get null outputs.
    """
    return _map_with_reader(images, images_of, image_fn, output_schema)


def map_framed_images(
    images: DataFrame,
    frame: Frame,
    image_fn: ImageFn,
    output_schema: str,
    dtype: type = np.float32,
) -> DataFrame:
    """Like :func:`map_images`, but ``image_fn`` receives the image fitted to ``frame`` and normalised to 0-1."""
    subsampled_df = (
        images
        if "packed" in images.columns
        else images.withColumn("pixels", frame.picked_pixels())
    )
    return _map_with_reader(
        subsampled_df,
        lambda rows: iter_framed_images(rows, frame, dtype),
        image_fn,
        output_schema,
    )


def preprocess_images(images: DataFrame, frame: Frame = FUNDUS_FRAME) -> DataFrame:
    """Fit every image to ``frame`` and convert it to a tensor.

    Adds ``content_height`` and ``content_width``, ``block_means`` (the mean colour of each cell of
    a 4x4 grid) and the full ``tensor``, encoded by :func:`serialize_tensor`.
    """

    def build_outputs(tensor: np.ndarray, row: dict) -> dict:
        content_height, content_width = frame.content_shape(row["height"], row["width"])
        return {
            "content_height": content_height,
            "content_width": content_width,
            "block_means": interleave_channels(block_means(tensor)),
            "tensor": serialize_tensor(tensor),
        }

    summary_schema = "content_height int, content_width int, block_means array<double>"
    return map_framed_images(
        images, frame, build_outputs, f"{summary_schema}, tensor binary", np.float64
    )


def resize_images(
    images: DataFrame, frame: Frame = FUNDUS_FRAME, packed: bool = False
) -> DataFrame:
    """Fit every image to ``frame`` and store it as uint8, a quarter of the size of a float32 tensor.

    ``packed`` losslessly compresses each image. Use it before a shuffle or sort: Spark compresses its files,
    but not the rows it buffers in memory. The operators in this module decompress each image on read.
    """

    def encode_image(tensor: np.ndarray, _: dict) -> dict:
        scanlines = interleave_channels(np.rint(tensor * 255).astype(np.uint8)).reshape(
            frame.size, -1
        )
        pixels = _compress_pixels(scanlines) if packed else scanlines.tobytes()
        return {
            "height": frame.size,
            "width": frame.size,
            "channels": 3,
            "pixels": pixels,
        }

    resized_df = map_framed_images(
        images,
        frame,
        encode_image,
        "height int, width int, channels int, pixels binary",
    )
    return resized_df.withColumn("packed", F.lit(True)) if packed else resized_df


def resize_and_compress(images: DataFrame) -> DataFrame:
    """Fit every image to the fundus frame and compress its pixels."""
    return resize_images(images, packed=True)


def with_colour_means(images: DataFrame, with_pixels: bool) -> DataFrame:
    """Add ``mean_r``, ``mean_g`` and ``mean_b`` (0-255). Keep ``pixels``, as RGB, only if ``with_pixels`` is set."""

    def compute_means(planes: np.ndarray, _: dict) -> dict:
        means = {f"mean_{colour}": plane.mean() for colour, plane in zip("rgb", planes)}
        return (
            {**means, "pixels": interleave_channels(planes).tobytes()}
            if with_pixels
            else means
        )

    means_schema = "mean_r double, mean_g double, mean_b double"
    return map_images(
        images,
        compute_means,
        f"{means_schema}, pixels binary" if with_pixels else means_schema,
    )


def _map_with_reader(
    images: DataFrame,
    reader: Callable[[pa.RecordBatch], ImageIterator],
    image_fn: ImageFn,
    output_schema: str,
) -> DataFrame:
    output_columns = StructType.fromDDL(output_schema).names

    def process_batch(rows: pa.RecordBatch) -> Iterator[list]:
        for planes, row in reader(rows):
            result = {} if planes is None else image_fn(planes, row)
            yield [result.get(name) for name in output_columns]

    consumed_columns = [*PIXEL_COLUMNS, "packed", *output_columns]
    return map_large_rows(
        images,
        process_batch,
        consumes=consumed_columns,
        produces=output_schema,
        batch_rows=IMAGES_PER_BATCH,
    )


def _compress_pixels(scanlines: np.ndarray) -> bytes:
    """Delta-encode scanlines and compress with zstd; in photos, the deltas are mostly near zero."""
    return pa.compress(
        np.diff(scanlines, axis=0, prepend=np.uint8(0)), "zstd", asbytes=True
    )


def _decompress_pixels(
    pixels: pa.BinaryScalar, row: dict[str, Any]
) -> pa.Buffer | None:
    if not (pixels.is_valid and row.get("packed")):
        return pixels.as_buffer()
    deltas = pa.decompress(
        pixels.as_buffer(), row["height"] * row["width"] * row["channels"], "zstd"
    )
    return pa.py_buffer(
        np.frombuffer(deltas, np.uint8)
        .reshape(row["height"], -1)
        .cumsum(axis=0, dtype=np.uint8)
    )


def _to_planes(pixels: pa.Buffer, height: int, width: int) -> np.ndarray:
    image = np.frombuffer(pixels, np.uint8).reshape(height, width, -1)
    return np.broadcast_to(image.transpose(2, 0, 1), (3, height, width))


def _resize_rows(planes: np.ndarray, size: int, dtype: type) -> np.ndarray:
    lower_idx, upper_idx, weights = _interpolation_weights(
        planes.shape[-2], size, dtype
    )
    lower_rows, upper_rows = (
        np.ascontiguousarray(planes[..., indices, :], dtype)
        for indices in (lower_idx, upper_idx)
    )
    return _lerp(lower_rows, upper_rows, weights[:, None])


def _resize_columns(planes: np.ndarray, size: int, dtype: type) -> np.ndarray:
    lower_idx, upper_idx, weights = _interpolation_weights(
        planes.shape[-1], size, dtype
    )
    planes = np.ascontiguousarray(planes, dtype)
    return _lerp(
        planes.take(lower_idx, axis=-1), planes.take(upper_idx, axis=-1), weights
    )


def _interpolation_weights(
    old_size: int, new_size: int, dtype: type
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the lower and upper source indices for each output pixel's centre, and the weight of the upper one."""
    centres = np.clip(
        (np.arange(new_size) + 0.5) * old_size / new_size - 0.5, 0, old_size - 1
    )
    lower_idx = centres.astype(np.intp)
    return (
        lower_idx,
        np.minimum(lower_idx + 1, old_size - 1),
        (centres - lower_idx).astype(dtype),
    )


def _lerp(start: np.ndarray, end: np.ndarray, weights: np.ndarray) -> np.ndarray:
    end -= start
    end *= weights
    end += start
    return end
