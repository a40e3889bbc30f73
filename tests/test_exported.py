"""Tests for backbones loaded from ONNX files."""

import pytest

from kinoptic.plans import catalog
from tests import naive
from tests.support import assert_same_rows

pytest.importorskip("onnxruntime")


def encode_protobuf_message(*fields):
    """Encode (field number, value) pairs as a short Protocol Buffers message."""
    return b"".join(
        (
            bytes([number << 3, value])
            if isinstance(value, int)
            else bytes([number << 3 | 2, len(value)]) + value
        )
        for number, value in fields
    )


def make_pooling_model(shape):
    """Return an ONNX model that averages over the last two axes of its input."""
    dims = encode_protobuf_message(
        *[
            (1, encode_protobuf_message((1, size) if size else (2, b"n")))
            for size in shape
        ]
    )
    node = encode_protobuf_message((1, b"x"), (2, b"y"), (4, b"GlobalAveragePool"))
    input_info = encode_protobuf_message(
        (1, b"x"),
        (2, encode_protobuf_message((1, encode_protobuf_message((1, 1), (2, dims))))),
    )
    output_info = encode_protobuf_message(
        (1, b"y"), (2, encode_protobuf_message((1, encode_protobuf_message((1, 1)))))
    )
    return encode_protobuf_message(
        (1, 8),
        (
            7,
            encode_protobuf_message(
                (1, node), (2, b"pool"), (11, input_info), (12, output_info)
            ),
        ),
        (8, encode_protobuf_message((2, 13))),
    )


def test_onnx_backbone_uses_its_own_channel_layout_and_feature_store(
    spark, tiny_dir, tmp_path
):
    letterboxed = {
        image_id: naive.letterbox(row["image"], 224)[0]
        for image_id, row in naive.catalog(tiny_dir).items()
    }
    for layout, shape, pooled_axes in (
        ("first", (1, 3, None, None), (0, 1)),
        ("last", (1, None, None, 3), (1, 2)),
    ):
        model_path = tmp_path / f"channels_{layout}.onnx"
        model_path.write_bytes(make_pooling_model(shape))
        features_df = catalog.extract_features(
            spark,
            tiny_dir,
            output_dir=str(tmp_path / "store"),
            backbone_file=str(model_path),
        )
        expected = [
            (image_id, image.mean(axis=pooled_axes).tolist())
            for image_id, image in letterboxed.items()
        ]
        assert_same_rows(
            features_df.select("image_id", "features").collect(),
            expected,
            tolerance=1e-4,
        )
