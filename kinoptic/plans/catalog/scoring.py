"""Batch inference on the catalog with saved image networks.

``weights_dir`` is the directory containing the ``model_weights`` table: the data directory by
default, or a checkpoint written by ``train_image_network``.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinoptic.functions import labels
from kinoptic.models import scoring
from kinoptic.models.network import Network
from kinoptic.models.weights import load_model
from kinoptic.operators import images
from kinoptic.operators.heatmaps import heat_threshold
from kinoptic.plans.catalog.datasets import filter_eye_images
from kinoptic.plans.fundus.scoring import (
    BINARY_CNN,
    THREE_HEADED_CNN,
    head_outputs,
    with_backbone_features,
)
from kinoptic.plans.outputs import open_output_version
from kinoptic.session import new_scratch_path
from kinoptic.sources.parquet import read_examples, write_and_read, write_examples
from kinoptic.sources.storage import get_or_create_version
from kinoptic.sources.tables import fingerprint, read_table, table_path
from kinoptic.tasks import repartition_if_small

FEATURE_SCHEMA = (
    "image_id bigint, dataset string, split string, label int, features array<float>"
)


def score_examples(
    spark: SparkSession, data_dir: str, *, weights_dir: str | None = None
) -> DataFrame:
    """Score the catalog's eye images with the saved network and return the predictions of its three heads."""
    model = load_model(spark, weights_dir or data_dir, THREE_HEADED_CNN)
    valid_images = repartition_if_small(
        filter_eye_images(read_table(spark, data_dir, "catalog_images")).where(
            images.is_valid_image()
        )
    )
    return scoring.score_images(valid_images, model).select(
        "image_id",
        labels.softmax(head_outputs(model.network, "binary"))[1].alias("p_referable"),
        labels.softmax(head_outputs(model.network, "grades")).alias(
            "grade_probabilities"
        ),
        head_outputs(model.network, "regression")[0].alias("grade_estimate"),
    )


def extract_features(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    backbone_file: str | None = None,
) -> DataFrame:
    """Extract catalog feature vectors with the frozen backbone, write them by split and read them back.

    A rerun with the same ``output_dir`` and unchanged input files reuses the cached features.
    ``backbone_file`` is the path to an ONNX model to use instead of the saved backbone.
    """

    def write_features(path: str) -> None:
        valid_images = repartition_if_small(
            read_table(spark, data_dir, "catalog_images").where(images.is_valid_image())
        )
        write_examples(
            with_backbone_features(valid_images, data_dir, backbone_file, np.float64),
            path,
        )

    input_paths = [
        table_path(data_dir, "catalog_images"),
        backbone_file or table_path(data_dir, "model_weights"),
    ]
    cache_key = fingerprint(spark, input_paths, {"size": images.BACKBONE_FRAME.size})
    path = get_or_create_version(
        spark,
        f"{output_dir or new_scratch_path(spark, 'features')}/{cache_key}",
        write_features,
    )
    return read_examples(spark, path, FEATURE_SCHEMA)


def fundus_explain_checkpoint(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    weights_dir: str | None = None,
    network: Network = BINARY_CNN,
) -> DataFrame:
    """Compute a class activation heatmap for each test image's true class, using a saved binary network.

    Writes each image's ``heatmap`` and ``overlay`` to ``explanations`` and returns per-image summary statistics.
    """
    model = load_model(spark, weights_dir or data_dir, network)
    test_images = (
        filter_eye_images(read_table(spark, data_dir, "catalog_images"))
        .where(
            (F.col("split") == "test")
            & labels.is_valid_grade(F.col("label"))
            & images.is_valid_image()
        )
        .withColumn("target", labels.binarize_label(F.col("label")))
        .withColumn("threshold", heat_threshold(F.col("target")))
    )
    explanations = scoring.explain_images(
        repartition_if_small(test_images), model
    ).drop("height", "width")
    with open_output_version(spark, output_dir, "explanations") as output_path:
        saved_explanations = write_and_read(explanations, f"{output_path}/explanations")
    return saved_explanations.select("image_id", "target", "mean_heat", "covered_share")
