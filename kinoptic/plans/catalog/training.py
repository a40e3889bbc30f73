"""Train a classifier on each named catalog dataset."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinoptic.functions.labels import N_GRADES, argmax_label
from kinoptic.models import descriptors
from kinoptic.models.checkpoints import MAX_IMAGE_CHECKPOINTS
from kinoptic.models.learners import Perceptron
from kinoptic.models.legs import FitInLegs
from kinoptic.operators import images, metrics
from kinoptic.operators.datasets import separate_splits
from kinoptic.operators.sampling import oversample_classes
from kinoptic.plans.catalog.datasets import DATASETS, EYE_DATASETS, load_dataset
from kinoptic.plans.fundus.dataset import SEED
from kinoptic.plans.outputs import open_output_version
from kinoptic.session import run_concurrently, new_scratch_path
from kinoptic.sources.parquet import write_and_read, write_tables_concurrently
from kinoptic.sources.storage import get_or_create_version
from kinoptic.sources.tables import fingerprint, create_small_df, table_path
from kinoptic.tasks import repartition_if_small

_EXAMPLE_SCHEMA = (
    "image_id bigint, dataset string, split string, label int, features array<float>"
)
_PREDICTION_SCHEMA = "image_id bigint, dataset string, label int, probabilities array<double>, prediction int"


class _DatasetSpec(NamedTuple):
    """The number of classes and the feature extractor for a dataset."""

    n_classes: int
    describe: Callable[[np.ndarray], np.ndarray]


_DATASET_SPECS = dict.fromkeys(
    EYE_DATASETS, _DatasetSpec(N_GRADES, descriptors.describe_photo)
) | {"glyphs": _DatasetSpec(10, descriptors.describe_shape)}


def catalog_train_evaluate(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    names: Sequence[str] = DATASETS,
    train: bool = True,
    rebalance: bool = False,
    learner: Perceptron = Perceptron(),
    legs: int = 2,
    seed: int = SEED,
) -> DataFrame:
    """Train a classifier on each named dataset and return class probabilities for its test images.

    Each dataset gets its own directory under ``output_dir``, containing the ``prepared`` descriptors and ``skipped``
    (invalid or unlabelled) images, the ``checkpoints`` and their parameters, the learning ``curve``, and a
    ``report`` with the test confusion matrix and accuracy. A restarted job resumes from its latest checkpoint. If
    ``train`` is false, the saved models are only evaluated. An unknown dataset name raises an error, and a dataset
    with no training examples produces no rows.
    """
    base_dir = output_dir or new_scratch_path(spark, "catalog-runs")
    datasets = {name: load_dataset(spark, data_dir, name) for name in names}
    input_fingerprint = fingerprint(spark, [table_path(data_dir, "catalog_images")], {})
    empty_df = create_small_df(spark, [], _PREDICTION_SCHEMA)

    def train_and_evaluate(name: str) -> DataFrame:
        spec = _DATASET_SPECS[name]
        trainer = FitInLegs(spark, f"{base_dir}/{name}", MAX_IMAGE_CHECKPOINTS)
        prepared_dir = get_or_create_version(
            spark,
            f"{base_dir}/{name}/prepared/{input_fingerprint}",
            partial(_prepare_examples, datasets[name], spec),
        )
        train_set, val_set, test_set = separate_splits(
            spark.read.schema(_EXAMPLE_SCHEMA).parquet(f"{prepared_dir}/examples")
        )
        if train and rebalance:
            train_set = oversample_classes(
                train_set, "label", spec.n_classes, "image_id", seed
            )
        if train_set.isEmpty():
            return empty_df
        if train:
            trainer.fit(learner, train_set, val_set, spec.n_classes, legs, seed)
        return _write_report(
            trainer.score(test_set), spec.n_classes, f"{base_dir}/{name}/report"
        )

    return reduce(
        DataFrame.union,
        run_concurrently(
            spark, *[partial(train_and_evaluate, name) for name in datasets]
        ),
        empty_df,
    )


def _prepare_examples(stored: DataFrame, subject: _DatasetSpec, path: str) -> None:
    has_valid_label = F.coalesce(
        F.col("label").between(0, subject.n_classes - 1), F.lit(False)
    )
    skip_reason = F.when(~images.is_valid_image(), "unusable").when(
        ~has_valid_label, "unlabelled"
    )
    write_tables_concurrently(
        path,
        examples=descriptors.with_descriptors(
            repartition_if_small(stored.where(skip_reason.isNull())), subject.describe
        ),
        skipped=stored.select(
            "image_id", "split", "label", skip_reason.alias("problem")
        ).where("problem is not null"),
    )


def _write_report(scored: DataFrame, n_classes: int, output_dir: str) -> DataFrame:
    scored = scored.selectExpr(
        "image_id", "dataset", "label", "outputs as probabilities"
    )
    predictions = scored.withColumn("prediction", argmax_label("probabilities"))
    with open_output_version(scored.sparkSession, output_dir, "report") as version_dir:
        predictions = write_and_read(predictions, f"{version_dir}/predictions")
        counts = metrics.compute_confusion_counts(predictions)
        matrix = metrics.confusion_matrix(counts, n_classes=n_classes)
        write_tables_concurrently(
            version_dir,
            confusion_matrix=matrix,
            metrics=metrics.build_accuracy_report(counts),
        )
    return predictions
