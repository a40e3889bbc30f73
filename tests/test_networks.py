"""Tests for saved networks against reference implementations, and layer gradients against finite differences."""

import numpy as np
import pyarrow.compute as pc
import pytest

from kinoptic import streaming
from kinoptic.models import architectures
from kinoptic.models.weights import load_model, save_tensors
from kinoptic.plans import catalog
from kinoptic.plans.activity import sql as activity_sql
from kinoptic.plans.fundus.sql import CENTRAL_EXAMPLES
from kinoptic.plans.outputs import get_latest_output_path
from kinoptic.streaming.sql import COMPLETE_WINDOWS
from tests import naive
from tests.support import assert_same_rows, run_sql, stored_table, write_tables

SMALL_NETWORKS = {
    "cnn": (architectures.cnn(["binary", "grades"], 2, 2, 5), (3, 3, 8, 8)),
    "frozen cnn": (
        architectures.cnn(["regression"], 2, 2, 5, frozen_norms=True),
        (3, 3, 8, 8),
    ),
    "vgg": (architectures.vgg(["grades"], 2, 2, 5), (2, 3, 8, 8)),
    **{
        kind: (architectures.recurrent(kind, 3, 4, 5, 6), (2, 7, 3))
        for kind in architectures.RECURRENT_KINDS
    },
}


@pytest.fixture(scope="module")
def weights(tiny_dir):
    return naive.load_weights(tiny_dir)


@pytest.fixture(params=["tiny_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def load_eye_catalog(data_dir):
    return {
        image_id: row
        for image_id, row in naive.catalog(data_dir).items()
        if row["dataset"] in ("eye_survey", "eye_mobile")
    }


def test_tensors_round_trip_through_save_and_load(spark, tmp_path):
    network = SMALL_NETWORKS["bigru"][0]
    tensors = network.initial_tensors(1)
    save_tensors(spark, str(tmp_path), network.name, tensors)
    np.testing.assert_equal(load_model(spark, str(tmp_path), network).tensors, tensors)


def test_missing_tensor_or_shape_mismatch_raises(spark, tiny_dir, tmp_path):
    with pytest.raises(ValueError, match="gru/forward/recurrent"):
        load_model(spark, tiny_dir, architectures.recurrent("gru", units=100))
    incomplete_weights = stored_table(tiny_dir, "model_weights").filter(
        pc.field("tensor_name") != "cnn/norm2/beta"
    )
    with pytest.raises(ValueError, match="cnn/norm2/beta"):
        catalog.score_examples(
            spark,
            tiny_dir,
            weights_dir=write_tables(tmp_path, model_weights=incomplete_weights),
        )


def test_eye_image_scores_match_reference_for_all_heads(spark, folder, weights):
    expected = []
    for image_id, row in load_eye_catalog(folder).items():
        binary_logits, grade_logits, (estimate,) = naive.cnn_heads(
            weights, naive.preprocess_fundus(row["image"])[0]
        ).values()
        expected.append(
            (
                image_id,
                naive.softmax(binary_logits)[1],
                naive.softmax(grade_logits).tolist(),
                estimate,
            )
        )
    assert_same_rows(catalog.score_examples(spark, folder).collect(), expected)


def test_stream_scores_valid_images_and_quarantines_invalid_ones(
    spark, awkward_dir, tmp_path
):
    scores = {
        row.image_id: row.p_referable
        for row in catalog.score_examples(spark, awkward_dir).collect()
    }
    images_by_id = {
        row["image_id"]: row
        for row in stored_table(awkward_dir, "catalog_images").to_pylist()
    }
    eye_image_ids = [
        image_id
        for image_id, row in images_by_id.items()
        if row["dataset"].startswith("eye_")
    ]
    expected = [
        (image_id, "scored" if image_id in scores else "rejected", scores.get(image_id))
        for image_id in eye_image_ids
    ]
    assert_same_rows(
        streaming.stream_score_images(
            spark, awkward_dir, output_dir=str(tmp_path)
        ).collect(),
        expected,
    )
    rejected_rows = (
        spark.read.parquet(f"{tmp_path}/table").where("status = 'rejected'").collect()
    )
    assert rejected_rows and all(
        row.quarantined.pixels == images_by_id[row.image_id]["pixels"]
        for row in rejected_rows
    )


def test_backbone_features_match_reference_and_are_reused_on_rerun(
    spark, folder, weights, tmp_path
):
    expected = [
        (
            image_id,
            row["dataset"],
            row["split"],
            row["label"],
            naive.backbone(weights, naive.letterbox(row["image"], 224)[0]).tolist(),
        )
        for image_id, row in naive.catalog(folder).items()
    ]
    first_run_df = catalog.extract_features(spark, folder, output_dir=str(tmp_path))
    assert_same_rows(first_run_df.collect(), expected, tolerance=1e-6)
    second_run_df = catalog.extract_features(spark, folder, output_dir=str(tmp_path))
    assert set(second_run_df.inputFiles()) == set(first_run_df.inputFiles())


@pytest.mark.parametrize("source", ["data_dir", "awkward_dir"])
def test_explanations_match_reference_heatmaps_for_true_class(
    spark, request, source, weights, tmp_path
):
    data_dir = request.getfixturevalue(source)
    test_images = {
        image_id: row
        for image_id, row in load_eye_catalog(data_dir).items()
        if row["split"] == "test" and row["label"] in range(5)
    }
    assert collect_image_ids(
        catalog.fundus_explain_checkpoint(spark, data_dir, output_dir=str(tmp_path))
    ) == sorted(test_images)
    for row in spark.read.parquet(
        f"{get_latest_output_path(spark, str(tmp_path))}/explanations"
    ).collect():
        preprocessed = naive.preprocess_fundus(test_images[row.image_id]["image"])[0]
        assert row.target == (test_images[row.image_id]["label"] > 1)
        heatmap = naive.cnn_heatmap(weights, preprocessed, row.target)
        threshold = 0.2 if row.target else 0.5
        if heatmap is None:
            assert row.mean_heat is None and row.covered_share is None
            continue
        overlay, resized_heatmap = naive.overlay(255 * preprocessed, heatmap, threshold)
        np.testing.assert_allclose(row.heatmap, heatmap.ravel(), atol=1e-6)
        assert (row.mean_heat, row.covered_share) == pytest.approx(
            (heatmap.mean(), (resized_heatmap > threshold).mean())
        )
        np.testing.assert_allclose(
            naive.rgb(row.overlay, 256, 256), overlay, atol=0.501
        )


def collect_image_ids(df):
    return sorted(row.image_id for row in df.collect())


def test_streaming_recognition_standardizes_with_precomputed_statistics(
    spark, awkward_dir, weights
):
    samples = run_sql(activity_sql.ALIGNED_SAMPLES, awkward_dir).to_pandas()
    channels = samples.drop(columns="pos").groupby(["exp_id", "user_id"])
    means = channels.mean()
    stddevs = channels.std().where(channels.nunique() > 1)
    expected = []
    for row in run_sql(
        f"FROM ({COMPLETE_WINDOWS}) WHERE win_id % 2 = 0", awkward_dir
    ).to_pylist():
        key = (row["exp_id"], row["user_id"])
        scaled = (
            np.array(row["features"], float) - means.loc[key].to_numpy()
        ) / stddevs.loc[key].to_numpy()
        probabilities = naive.sequence_probabilities(weights, "gru", scaled).mean(
            axis=0
        )
        expected.append(
            (
                *key,
                row["win_id"] // 2,
                probabilities.tolist(),
                int(probabilities.argmax()),
            )
        )
    assert_same_rows(
        streaming.stream_recognize_activity(spark, awkward_dir).collect(), expected
    )
