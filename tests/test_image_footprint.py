"""Tests for the memory, shuffle and storage footprint of image data."""

import numpy as np
import pyarrow as pa
import pytest
from kinoptic.operators import images
from kinoptic.plans import catalog
from kinoptic.session import with_defaults
from kinoptic.sources.parquet import write_and_read
from kinoptic.sources.photos import IMAGE_SCHEMA
from kinoptic.sources.tables import create_small_df
from tests.support import BASE_TIMESTAMP, write_tables
from tests.test_images import encode_image

ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
FRAME_BYTES = 256 * 256 * 3


@pytest.fixture(scope="module")
def shaded_dir(spark, tmp_path_factory):
    """Write synthetic gradient photos and their grades, and return the data directory."""
    gradient = np.add.outer(np.arange(64), np.arange(96))[..., None] + np.array(
        [0, 20, 40]
    )
    photos = [
        encode_image(spark, (gradient + 5 * i).astype(np.uint8)) for i in range(8)
    ]
    return write_tables(
        tmp_path_factory.mktemp("shaded"),
        raw_files=[
            (f"central/images/train/{i}.jpg", BASE_TIMESTAMP, photo)
            for i, photo in enumerate(photos)
        ],
        fundus_grades=[(i, "train", str(i), i % 5, None) for i in range(8)],
    )


def max_prepared_photo_bytes(spark, output_dir):
    return (
        spark.read.parquet(str(next(output_dir.rglob("photos"))))
        .selectExpr("max(length(pixels))")
        .first()[0]
    )


def test_image_writes_limit_arrow_batch_size(spark, tmp_path):
    def measure_batches(batches):
        for batch in batches:
            yield pa.record_batch([[batch.nbytes], [b""]], ["n_bytes", "tensor"])

    photos_df = spark.range(0, 1500, 1, 1).selectExpr(
        "binary(rpad(string(id), 20000)) as pixels"
    )
    written_df = write_and_read(
        photos_df.mapInArrow(measure_batches, "n_bytes bigint, tensor binary"),
        f"{tmp_path}/images",
    )
    assert max(row.n_bytes for row in written_df.collect()) < 5 << 20
    assert spark.conf.get(ARROW_BATCH_BYTES_KEY, None) is None


def test_with_defaults_supports_overlapping_contexts_and_respects_session_config(
    spark, settings
):
    first_context, second_context = (
        with_defaults(spark, {ARROW_BATCH_BYTES_KEY: "1m"}) for _ in range(2)
    )
    first_context.__enter__()
    with second_context:
        first_context.__exit__(None, None, None)
        assert spark.conf.get(ARROW_BATCH_BYTES_KEY) == "1m"
    assert spark.conf.get(ARROW_BATCH_BYTES_KEY, None) is None
    settings({ARROW_BATCH_BYTES_KEY: "2m"})
    with with_defaults(spark, {ARROW_BATCH_BYTES_KEY: "1m"}):
        assert spark.conf.get(ARROW_BATCH_BYTES_KEY) == "2m"
    assert spark.conf.get(ARROW_BATCH_BYTES_KEY) == "2m"


@pytest.mark.parametrize("frame", [images.Frame(256), images.Frame(16)])
def test_pixel_packing_is_lossless(spark, frame):
    noise = np.random.default_rng(0).bytes(300 * 400 * 3)
    rows = [
        {"height": 300, "width": 400, "channels": 3, "pixels": pixels}
        for pixels in (noise, None)
    ]
    unpacked_df, packed_df = (
        images.resize_images(create_small_df(spark, rows, IMAGE_SCHEMA), packed=packed)
        for packed in (False, True)
    )
    assert (
        images.preprocess_images(packed_df, frame).collect()
        == images.preprocess_images(unpacked_df, frame).collect()
    )
    assert (
        images.with_colour_means(packed_df, True).collect()
        == images.with_colour_means(unpacked_df, True).collect()
    )
