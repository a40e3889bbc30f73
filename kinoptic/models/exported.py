"""Inference with externally trained image models exported to ONNX, such as a pretrained backbone.

Requires the optional ``onnxruntime`` package on the executors.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kinoptic.functions.values import pushdown_barrier
from kinoptic.operators.images import (
    IMAGES_PER_BATCH,
    PIXEL_COLUMNS,
    Frame,
    iter_framed_images,
)
from kinoptic.sources.storage import read_bytes
from kinoptic.tasks import ship_package


def score_with_onnx(
    images: DataFrame, path: str, frame: Frame, max_bytes: int = 512 << 20
) -> DataFrame:
    """Resize each image to ``frame`` and replace its pixels with the flattened ``outputs`` of the model at ``path``.

    The model must accept a single-image batch with values from 0 to 1, channels first or last. Only its
    first output is used. The file is broadcast once, and rejected if it is larger than ``max_bytes``.
    Each worker loads it once and reuses it across tasks. Rows without pixels get null outputs.
    """
    spark = images.sparkSession
    ship_package(spark)
    broadcast_model = spark.sparkContext.broadcast(read_bytes(spark, path, max_bytes))
    predict_udf = predict_batch_udf(
        lambda: _make_predict_fn(broadcast_model.value, frame),
        return_type=StructType.fromDDL("outputs array<double>"),
        batch_size=IMAGES_PER_BATCH,
    )
    # Fill nulls, since a single one would coerce the dimensions of its whole batch to float.
    dimensions = [
        F.coalesce(name, F.lit(0)) for name in ("height", "width", "channels")
    ]
    outputs = F.when(
        F.col("pixels").isNotNull(), predict_udf(*dimensions, "pixels")["outputs"]
    )
    # Spark cannot pass an expression containing lambdas directly to a Python UDF.
    sampled_df = images.withColumn("pixels", pushdown_barrier(frame.picked_pixels()))
    return sampled_df.withColumn("outputs", outputs).drop(*PIXEL_COLUMNS)


def _make_predict_fn(model_bytes: bytes, frame: Frame) -> Callable[..., list[dict]]:
    import onnxruntime

    options = onnxruntime.SessionOptions()
    options.intra_op_num_threads = 1
    session = onnxruntime.InferenceSession(
        model_bytes, options, providers=["CPUExecutionProvider"]
    )
    [input_spec] = session.get_inputs()

    def run_model(image: np.ndarray | None) -> np.ndarray:
        if image is None:
            return np.zeros(0)
        tensor = image.transpose(1, 2, 0) if input_spec.shape[-1] == 3 else image
        return (
            session.run(None, {input_spec.name: tensor[None]})[0]
            .ravel()
            .astype(np.float64)
        )

    def predict(
        height: np.ndarray, width: np.ndarray, channels: np.ndarray, pixels: np.ndarray
    ) -> list[dict]:
        batch = {
            "height": height,
            "width": width,
            "channels": channels,
            "pixels": pa.array(pixels, pa.large_binary()),
        }
        return [
            {"outputs": run_model(image)}
            for image, _ in iter_framed_images(pa.record_batch(batch), frame)
        ]

    return predict
