"""Tests for distributed training: model quality, stopping and resuming."""

from dataclasses import replace

import numpy as np
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from kinoptic.models import architectures
from kinoptic.models.weights import load_model
from kinoptic.plans import catalog, evaluation, features
from kinoptic.plans.outputs import get_latest_output_path
from kinoptic.sources.storage import VersionedFolder
from kinoptic.sources.tables import compute_content_fingerprint, read_table
from tests import naive
from tests.support import stored_table


def make_xor_points(spark, n_rows):
    """Generate 2D points labeled by quadrant parity (XOR), so the classes are not linearly separable."""
    return spark.range(n_rows).selectExpr(
        "id",
        "array(sin(id), cos(id * 1.7)) as features",
        "int(sin(id) * cos(id * 1.7) > 0) as label",
    )


@pytest.fixture(scope="module")
def points(spark):
    return make_xor_points(spark, 1000)


def read_report_metrics(spark, output_dir):
    return spark.read.parquet(
        f"{get_latest_output_path(spark, f'{output_dir}/report')}/metrics"
    ).first()


def invert_grades(data_dir, folder):
    grades_table = stored_table(data_dir, "fundus_grades")
    inverted_grades = pc.if_else(
        pc.equal(grades_table["folder"], folder),
        pc.subtract(4, grades_table["grade"]),
        grades_table["grade"],
    )
    return grades_table.set_column(3, "grade", inverted_grades.cast("int32"))


def count_versions(spark, path):
    return len(list(VersionedFolder(spark, str(path)).newest_first()))


def test_trains_one_classifier_per_dataset(spark, larger_dir, tmp_path):
    rows = sorted(
        catalog.catalog_train_evaluate(
            spark, larger_dir, output_dir=str(tmp_path)
        ).collect()
    )
    n_classes = {"eye_survey": 5, "eye_mobile": 5, "glyphs": 10}
    valid_rows = naive.catalog(larger_dir).values()
    test_rows = [
        row
        for row in valid_rows
        if row["split"] == "test" and row["label"] in range(n_classes[row["dataset"]])
    ]
    assert [row[:3] for row in rows] == sorted(
        (row["image_id"], row["dataset"], row["label"]) for row in test_rows
    )
    for row in rows:
        assert len(row.probabilities) == n_classes[row.dataset] and sum(
            row.probabilities
        ) == pytest.approx(1)
        assert row.prediction == np.argmax(row.probabilities)
    for name, min_accuracy in (
        ("eye_survey", 0.55),
        ("eye_mobile", 0.55),
        ("glyphs", 0.8),
    ):
        accuracy = np.mean(
            [row.prediction == row.label for row in rows if row.dataset == name]
        )
        assert (
            read_report_metrics(spark, tmp_path / name).accuracy
            == pytest.approx(accuracy)
            and accuracy >= min_accuracy
        )
    rescored_df = catalog.catalog_train_evaluate(
        spark, larger_dir, output_dir=str(tmp_path), names=["glyphs"], train=False
    )
    assert sorted(rescored_df.collect()) == [
        row for row in rows if row.dataset == "glyphs"
    ]
    with pytest.raises(ValueError, match="unknown data set"):
        catalog.catalog_train_evaluate(spark, larger_dir, names=["digits"])


def test_edge_case_images_are_scored_or_reported_and_untrained_dataset_returns_no_rows(
    spark, awkward_dir, tmp_path
):
    [black_image_row] = catalog.catalog_train_evaluate(
        spark, awkward_dir, output_dir=str(tmp_path), legs=1
    ).collect()
    assert black_image_row.dataset == "eye_survey" and sum(
        black_image_row.probabilities
    ) == pytest.approx(1)
    skipped_df = spark.read.parquet(
        str(next(tmp_path.glob("eye_survey/prepared/*/*/skipped")))
    )
    assert {row.problem for row in skipped_df.collect()} == {"unusable", "unlabelled"}


def test_tracked_runs_are_appended_to_history_and_evaluated(spark, data_dir, tmp_path):
    runs = features.track_training_runs(
        spark, data_dir, output_dir=str(tmp_path)
    ).collect()
    output_path = get_latest_output_path(spark, str(tmp_path))
    run_ids = [run.run_id for run in runs]
    split_counts = dict(
        features.fitting.load_valid_examples(spark, data_dir)
        .groupBy("split")
        .count()
        .collect()
    )
    assert sorted(run.task for run in runs) == ["binary", "grades", "regression"]
    for table_name in ("train_runs", "train_steps", "image_scores"):
        history_df = read_table(spark, output_path, table_name).where(
            ~F.col("run_id").isin(run_ids)
        )
        assert compute_content_fingerprint(history_df) == compute_content_fingerprint(
            read_table(spark, data_dir, table_name)
        )
    curves = sorted(evaluation.interval_metrics(spark, output_path).collect())
    reports = evaluation.evaluation_report(spark, output_path).collect()
    for run in runs:
        assert run.n_steps == 5 * np.ceil(split_counts["train"] / 32)
        assert (run.n_trained, run.n_test) == (
            5 * split_counts["train"],
            split_counts["test"],
        )
        curve = [row for row in curves if row.run_id == run.run_id]
        assert (
            len(curve) == 5
            and curve[-1].val_loss < curve[0].val_loss
            and curve[-1].val_acc == run.val_acc
        )
        [val_report] = [
            row for row in reports if (row.run_id, row.split) == (run.run_id, "val")
        ]
        assert 100 * val_report.accuracy == pytest.approx(run.val_acc)
        task_accuracies = [
            row.accuracy
            for row in reports
            if (row.task, row.split) == (run.task, "test")
        ]
        assert run.rank == 1 + sum(
            accuracy > run.accuracy for accuracy in task_accuracies
        )
    assert load_model(
        spark, f"{output_path}/heads/grades", architectures.perceptron(32, 5, 1024)
    )
