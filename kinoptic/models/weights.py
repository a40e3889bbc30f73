"""Loading and saving the ``model_weights`` table, which has one row per tensor, named ``MODEL/LAYER/NAME``."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from kinoptic.models.network import Model, Network, Shapes, Tensors
from kinoptic.sources.storage import write_bytes
from kinoptic.sources.tables import read_table, table_path


def load_model(
    spark: SparkSession, folder: str, network: Network, dtype: type = np.float64
) -> Model:
    """Load and validate the tensors that ``network`` needs; see :func:`load_tensors`."""
    return Model(
        network, load_tensors(spark, folder, network.name, network.shapes(), dtype)
    )


def load_tensors(
    spark: SparkSession,
    folder: str,
    model: str,
    shapes: Shapes,
    dtype: type = np.float64,
) -> Tensors:
    """Load the tensors of ``model`` from ``folder``, raising ``ValueError`` if any is missing or has the wrong shape.

    Only tensors listed in ``shapes`` and no larger than the largest expected one are collected, so the data
    loaded and sent to tasks is bounded by the architecture, regardless of what else the table contains.
    """
    is_required = F.col("tensor_name").isin([f"{model}/{name}" for name in shapes])
    within_size_limit = F.size("weights") <= max(
        math.prod(shape) for shape in shapes.values()
    )
    table = (
        read_table(spark, folder, "model_weights")
        .where(is_required & within_size_limit)
        .toArrow()
    )
    tensors = {}
    for row, weights in zip(
        table.drop_columns("weights").to_pylist(), table["weights"]
    ):
        name, shape = row["tensor_name"].removeprefix(f"{model}/"), row["shape"]
        if tuple(shape) == shapes[name] and len(weights) == math.prod(shape):
            tensors[name] = (
                weights.values.to_numpy(zero_copy_only=False)
                .astype(dtype)
                .reshape(shape)
            )
    invalid = [
        f"{model}/{name} {list(shape)}"
        for name, shape in shapes.items()
        if name not in tensors
    ]
    if invalid:
        raise ValueError(
            f"missing or misshapen tensors in {folder}; expected {', '.join(invalid)}"
        )
    return tensors


def save_tensors(
    spark: SparkSession, folder: str, model: str, tensors: Tensors
) -> None:
    """Write tensors to ``folder`` in the format read by :func:`load_tensors` and the scoring jobs."""
    table = pa.table(
        {
            "tensor_name": [f"{model}/{name}" for name in tensors],
            "shape": pa.array(
                [tensor.shape for tensor in tensors.values()], pa.list_(pa.int32())
            ),
            "weights": [
                tensor.astype(np.float64).ravel() for tensor in tensors.values()
            ],
        }
    )
    sink = pa.BufferOutputStream()
    pq.write_table(table, sink, use_dictionary=False)
    write_bytes(
        spark, table_path(folder, "model_weights"), sink.getvalue().to_pybytes()
    )
