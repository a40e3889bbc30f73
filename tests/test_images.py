"""Tests for image decoding, resizing, augmentation and overlays against reference implementations."""

import struct

import numpy as np
import pytest
from pyspark.sql import functions as F

from kinoptic.operators.images import (
    BACKBONE_FRAME,
    FUNDUS_FRAME,
    Frame,
    preprocess_images,
    serialize_tensor,
)
from kinoptic.plans import catalog
from kinoptic.plans.outputs import get_latest_output_path
from kinoptic.sources.photos import IMAGE_SCHEMA, decode_photos
from kinoptic.sources.tables import compute_content_fingerprint, create_small_df
from tests import naive
from tests.support import BASE_TIMESTAMP, write_tables


def encode_image(spark, image, image_format="jpeg"):
    """Encode a greyscale or RGB image with the JDK's ImageIO. The width must be a multiple of 4."""
    height, width = image.shape[:2]
    palette = (
        b""
        if image.ndim == 3
        else b"".join(bytes([level] * 3 + [0]) for level in range(256))
    )
    pixels = (
        (image[::-1, :, ::-1] if image.ndim == 3 else image[::-1])
        .astype(np.uint8)
        .tobytes()
    )
    pixel_offset = 54 + len(palette)
    header = struct.pack(
        "<2sI4xIIiiHH24x",
        b"BM",
        pixel_offset + len(pixels),
        pixel_offset,
        40,
        width,
        height,
        1,
        8 if palette else 24,
    )
    io = spark._jvm.java.io
    image_io = spark._jvm.javax.imageio.ImageIO
    output_stream = io.ByteArrayOutputStream()
    assert image_io.write(
        image_io.read(io.ByteArrayInputStream(header + palette + pixels)),
        image_format,
        output_stream,
    )
    return bytes(output_stream.toByteArray())


def gradient(height, width):
    y, x = np.mgrid[:height, :width]
    return np.stack(
        [150 + 100 * y // height, 40 + 100 * x // width, np.full_like(x, 20)], axis=-1
    ).astype(np.uint8)


@pytest.fixture(scope="module")
def pictures():
    return {
        "wide": gradient(64, 96),
        "tall": gradient(90, 40),
        "grey": gradient(32, 48)[..., 1],
        "full": gradient(2848, 4288),
    }


@pytest.fixture(scope="module")
def photo_dir(spark, pictures, tmp_path_factory):
    contents = {name: encode_image(spark, image) for name, image in pictures.items()}
    # Synthetic corrupt files.
    contents |= {"empty": b"", "text": b"not a photo", "cut": contents["wide"][:100]}
    contents["png"] = encode_image(spark, pictures["wide"], "png")
    grade_rows = [
        (i, "train", name, i % 5, None)
        for i, name in enumerate([*contents, "wide", "absent", "tall", "grey"])
    ]
    file_rows = [
        (f"central/images/train/{name}.jpg", BASE_TIMESTAMP, content)
        for name, content in contents.items()
    ]
    return write_tables(
        tmp_path_factory.mktemp("photos"), raw_files=file_rows, fundus_grades=grade_rows
    )


def collect_by_filename(df):
    return {
        row["path"].split("/")[-1].removesuffix(".jpg"): row
        for row in df.toArrow().to_pylist()
    }


def read_and_check_output(result_df, output_dir, name):
    """Return a job's stored rows that have a tensor, asserting that their other columns match ``result_df``."""
    stored_df = result_df.sparkSession.read.parquet(
        f"{get_latest_output_path(result_df.sparkSession, str(output_dir))}/{name}"
    )
    stored_df = stored_df.where("tensor is not null")
    assert stored_df.columns == [*result_df.columns, "tensor"]
    assert compute_content_fingerprint(
        stored_df.drop("tensor")
    ) == compute_content_fingerprint(result_df)
    return stored_df


def to_rgb(image):
    return np.broadcast_to(np.atleast_3d(image), (*image.shape[:2], 3))


def test_truncated_photos_fail_to_decode(spark, pictures):
    jpeg = encode_image(spark, pictures["grey"])
    # Truncate a synthetic photo at every byte offset.
    prefixes_df = spark.createDataFrame(
        [(size, jpeg[:size]) for size in range(len(jpeg) + 1)],
        "size int, content binary",
    )
    assert [
        row.size
        for row in decode_photos(prefixes_df).where("height is not null").collect()
    ] == [len(jpeg)]


@pytest.fixture(params=["data_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize(
    "frame", [FUNDUS_FRAME, BACKBONE_FRAME, Frame(5, 1, 2, 4, 2, 4, 5)]
)
def test_pixel_subsampling_limits_python_transfer_and_preserves_tensors(spark, frame):
    shapes = [
        (2848, 4288, 3),
        (1501, 333, 1),
        (769, 700, 3),
        (673, 2, 1),
        (2, 3000, 3),
        (16, 41, 3),
    ]
    random_images = [
        np.random.default_rng(0).integers(256, size=shape, dtype=np.uint8)
        for shape in shapes
    ]
    rows = [
        dict(zip(("height", "width", "channels"), image.shape), pixels=image.tobytes())
        for image in random_images
    ]
    images_df = create_small_df(spark, rows, IMAGE_SCHEMA).withColumn(
        "n_sent", F.length(frame.picked_pixels())
    )
    for row, image in zip(
        preprocess_images(images_df, frame).collect(), random_images, strict=True
    ):
        assert row.n_sent < 800_000
        assert row.tensor == serialize_tensor(
            frame.fit(to_rgb(image).transpose(2, 0, 1), np.float64)
        )


def test_crop_box_and_size_are_configurable():
    image = np.arange(3 * 8 * 8, dtype=np.uint8).reshape(3, 8, 8)
    letterboxed = Frame(
        size=4, top=1, left=2, height=1, width=2, full_height=4, full_width=4
    ).fit(image)
    np.testing.assert_allclose(letterboxed[:, 1:3] * 255, image[:, 2:4, 4:8], atol=1e-4)
    assert not letterboxed[:, [0, 3]].any()


def load_colour_images(data_dir, split):
    rows = naive.catalog(data_dir).values()
    return {
        row["image_id"]: row["image"]
        for row in rows
        if row["split"] == split
        and row["channels"] == 3
        and min(row["height"], row["width"]) > 1
    }
