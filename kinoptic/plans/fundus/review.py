"""Apply trained photo models to grade unlabelled photos and to audit the grades in the manifests.

``output_dir`` is the run directory. Rerunning a job on it reuses the extracted features and the trained models,
unless the data or the settings have changed.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinoptic.functions import labels
from kinoptic.models import folds
from kinoptic.models.checkpoints import MAX_IMAGE_CHECKPOINTS
from kinoptic.models.descriptors import with_descriptors
from kinoptic.models.learners import BoostedTrees, Perceptron
from kinoptic.models.legs import FitInLegs
from kinoptic.operators import metrics
from kinoptic.plans.fundus.dataset import SEED
from kinoptic.plans.fundus.training import described_examples, train_and_test
from kinoptic.plans.outputs import open_output_version
from kinoptic.session import run_concurrently, new_scratch_path
from kinoptic.sources import photos
from kinoptic.sources.parquet import write_and_read
from kinoptic.sources.storage import get_or_create_version

_PHOTO_KEY = ("source", "folder", "image_name")
_PHOTO_FEATURES_SCHEMA = (
    "source string, folder string, image_name string, features array<float>"
)


def fundus_screen_photos(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    train: bool = True,
    rebalance: bool = False,
    classifier: Perceptron = Perceptron(),
    regressor: BoostedTrees = BoostedTrees(),
    legs: int = 2,
    seed: int = SEED,
) -> DataFrame:
    """Grade every clinic's photos, whether or not in a manifest, with models trained on the central manifests.

    A perceptron predicts ``p_referable``, and boosted trees the ``estimate`` and its nearest ``grade``. Each model has a
    directory, ``binary`` or ``regression``, with its checkpoints and test report. With ``train=False`` the models are only
    loaded, so ``data_dir`` needs photos but no manifests. ``status`` is ``graded``, ``undecodable`` or, if there was
    no training data, ``no_model``. The results are written to ``screening``, with a ``summary`` per source.
    """
    run_dir = output_dir or new_scratch_path(spark, "photo-screening")
    learners = {"binary": classifier, "regression": regressor}
    has_models = True
    if train:
        examples = described_examples(spark, data_dir, run_dir)
        has_models = not examples.where("split = 'train'").isEmpty()
        fit = partial(
            train_and_test,
            examples,
            legs=legs,
            train=True,
            rebalance=rebalance,
            seed=seed,
        )
        run_concurrently(
            spark,
            *[
                partial(fit, f"{run_dir}/{task}", task, learner)
                for task, learner in learners.items()
            ],
        )

    features_df = _load_or_extract_features(spark, data_dir, run_dir)
    is_gradable = F.col("features").isNotNull() & F.lit(has_models)
    ungraded_exprs = "nvl2(features, 'no_model', 'undecodable') as status", *(
        f"double(null) as {task}" for task in learners
    )
    screened = features_df.where(~is_gradable).selectExpr(*_PHOTO_KEY, *ungraded_exprs)
    if has_models:
        graded = features_df.where(is_gradable).select(
            *_PHOTO_KEY, F.lit("graded").alias("status"), "features"
        )
        for task in learners:
            graded = _with_score(
                graded,
                FitInLegs(spark, f"{run_dir}/{task}", MAX_IMAGE_CHECKPOINTS),
                task,
            )
        screened = screened.unionByName(graded.drop("features"))
    screened = screened.withColumnsRenamed(
        {"binary": "p_referable", "regression": "estimate"}
    )
    screened = screened.withColumn(
        "grade",
        F.when(F.isnotnull("estimate"), labels.ordinal_label(F.col("estimate"))),
    )

    with open_output_version(spark, f"{run_dir}/screening", "screening") as output:
        screened = write_and_read(screened, f"{output}/photos")
        counts = F.count("*").alias("n_photos"), F.count_if(
            F.col("p_referable") > 0.5
        ).alias("n_referable")
        screened.groupBy("source", "status").agg(*counts).write.parquet(
            f"{output}/summary"
        )
    return screened


def fundus_audit_grades(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    learner: Perceptron = Perceptron(iterations=20),
    n_folds: int = 4,
    legs: int = 1,
    seed: int = SEED,
) -> DataFrame:
    """Flag manifest rows that are likely mislabelled, so that a grader can review them first.

    Each valid central manifest row is scored out of fold, by a model not trained on its photo. ``p_grade`` is the
    probability of the listed grade. ``is_suspect`` is set if the model confidently predicts a different ``suggested_grade``,
    and ``changes_referral`` if only one of the two is referable. The models train on all splits, so use them for
    this audit only. ``audit`` contains the ``outputs`` and the ``confusion_matrix`` of listed against suggested grades.
    """
    run_dir = output_dir or new_scratch_path(spark, "grade-audit")
    examples = described_examples(spark, data_dir, run_dir).withColumn(
        "label", F.col("grade")
    )
    folds_df = folds.with_folds(examples, "path", n_folds, seed)
    scored = folds.out_of_fold(folds_df, learner, labels.N_GRADES, run_dir, legs, seed)
    with open_output_version(spark, f"{run_dir}/audit", "audit") as output:
        audited = folds.with_suggestions(
            write_and_read(scored, f"{output}/outputs"), labels.N_GRADES
        )
        counts = metrics.compute_confusion_counts(
            audited.selectExpr("label", "suggestion as prediction").dropna()
        )
        metrics.confusion_matrix(counts, n_classes=labels.N_GRADES).write.parquet(
            f"{output}/confusion_matrix"
        )
    grade = F.col("grade")
    likely_grade = F.coalesce("suggestion", "grade")
    return audited.select(
        *["row_ord", "path", "split", "fold", "grade"],
        F.col("p_label").alias("p_grade"),
        F.col("suggestion").alias("suggested_grade"),
        (likely_grade != grade).alias("is_suspect"),
        (labels.binarize_label(likely_grade) != labels.binarize_label(grade)).alias(
            "changes_referral"
        ),
    )


def _load_or_extract_features(
    spark: SparkSession, data_dir: str, run_dir: str
) -> DataFrame:
    """Return the ``features`` of all photos, null for undecodable ones. Results are cached by input fingerprint."""

    def extract_features(path: str) -> None:
        files = photos.select_photo_files(
            photos.open_photos(spark, data_dir).table()
        ).drop("path")
        with_descriptors(photos.decode_photos(files)).write.parquet(path)

    features_path = get_or_create_version(
        spark,
        f"{run_dir}/described/{photos.fingerprint_photos(spark, data_dir, '*')}",
        extract_features,
    )
    return spark.read.schema(_PHOTO_FEATURES_SCHEMA).parquet(features_path)


def _with_score(features_df: DataFrame, run: FitInLegs, task: str) -> DataFrame:
    """Add the model's last output as a column named after ``task``, keeping ``features`` for the next model."""
    scored = run.score(
        features_df.withColumn("_features", F.col("features"))
    ).withColumnRenamed("_features", "features")
    return scored.withColumn(
        task, F.col("outputs")[labels.OUTPUTS_PER_TASK[task] - 1]
    ).drop("outputs")
