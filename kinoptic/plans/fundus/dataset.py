"""The fundus dataset: graded manifest rows, their splits, and the photos they reference."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kinoptic.functions.labels import binarize_label, is_valid_grade
from kinoptic.operators.datasets import SPLITS, split_by_position
from kinoptic.operators.joins import fan_out_join, salted_join
from kinoptic.session import BROADCAST_ROWS_KEY, checkpoint, is_within_limit
from kinoptic.sources.buckets import read_bucket_spec, read_bucketed, write_bucketed
from kinoptic.sources.parquet import limit_arrow_batch_size, write_tables_concurrently
from kinoptic.sources.photos import (
    CENTRAL_SOURCE,
    decode_photos,
    open_photos,
    photo_path,
    fingerprint_photos,
)
from kinoptic.sources.storage import get_or_create_version
from kinoptic.sources.tables import fingerprint, read_table, table_path

VAL_FRACTION = 0.142857
SEED = 2023
CENTRAL_PHOTOS_PREFIX = f"{CENTRAL_SOURCE}/images/"
_EXAMPLE_SCHEMA = "row_ord bigint, split string, grade int, label int, path string"


def assign_list_splits(
    df: DataFrame,
    source: Column,
    val_fraction: float,
    partition_cols: Sequence[str] = (),
) -> DataFrame:
    """Add ``split``, the binary ``label`` and the photo's ``path`` to manifest rows.

    The last ``val_fraction`` of each ``train`` manifest becomes ``val``. Invalid rows are filtered out later,
    so that they do not shift the split boundary. ``partition_cols`` and ``folder`` together identify a manifest.
    """
    train_test_df = df.where(F.col("folder").isin("train", "test"))
    split_df = split_by_position(
        train_test_df,
        val_fraction,
        order_by=["row_ord"],
        partition_by=[*partition_cols, "folder"],
    )
    return split_df.withColumns(
        {
            "split": F.when(F.col("folder") == "test", "test").otherwise(
                F.col("split")
            ),
            "label": binarize_label(F.col("grade")),
            "path": photo_path(source, "folder", "image_name"),
        }
    )


def load_central_list(
    spark: SparkSession, data_dir: str, val_fraction: float = VAL_FRACTION
) -> DataFrame:
    """Return the central manifest rows with their splits assigned."""
    manifest_df = read_table(spark, data_dir, "fundus_grades").drop("remark")
    return checkpoint(
        assign_list_splits(manifest_df, F.lit(CENTRAL_SOURCE), val_fraction)
    )


def load_central_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``path`` and ``content`` of every file in the central photo directory."""
    files = open_photos(spark, data_dir, CENTRAL_SOURCE).table()
    return files.where(F.col("path").startswith(CENTRAL_PHOTOS_PREFIX)).select(
        "path", "content"
    )


def join_files(manifest_df: DataFrame, files: DataFrame) -> DataFrame:
    """Left-join manifest rows to their files, and set ``problem`` on rows that are not valid examples."""
    joined = salted_join(
        manifest_df,
        files.withColumn("_found", F.lit(True)),
        ["path"],
        spread_by=["row_ord"],
        how="left",
    )
    problem = (
        F.when(F.col("image_name").isNull(), "no_name")
        .when(F.col("grade").isNull(), "no_grade")
        .when(~is_valid_grade(F.col("grade")), "grade_out_of_range")
        .when(F.col("_found").isNull(), "missing_file")
    )
    return joined.withColumn("problem", problem).drop("_found")


def encode_examples(
    spark: SparkSession,
    data_dir: str,
    encode: Callable[[DataFrame], DataFrame],
    output: str,
    splits: Sequence[str] = SPLITS,
) -> None:
    """Decode each central photo once, apply ``encode`` to it, and write the result.

    ``encode`` replaces the pixels with model inputs. Writes ``photos`` (``path`` and the encoded
    columns), ``examples`` (the valid manifest rows) and ``skipped`` (the invalid rows, with their
    ``problem``). Photos and examples are separate tables, so a photo referenced many times is stored once.
    Photos from a bucketed store keep their bucketing.
    """
    manifest_df = load_central_list(spark, data_dir).where(F.col("split").isin(*splits))
    folder_pattern = "|".join(
        sorted({"test" if split == "test" else "train" for split in splits})
    )
    files = load_central_files(spark, data_dir).where(
        F.col("path").rlike(f"^{CENTRAL_PHOTOS_PREFIX}({folder_pattern})/")
    )
    bucket_spec = read_bucket_spec(spark, table_path(data_dir, "raw_files"))
    # With a large manifest and no bucketing, decoding unreferenced photos is cheaper than shuffling all to filter them out.
    if is_within_limit(spark, BROADCAST_ROWS_KEY, manifest_df.count()):
        path_hashes = F.broadcast(
            manifest_df.select(F.xxhash64("path").alias("listed"))
        )
        files = files.join(
            path_hashes, F.xxhash64("path") == F.col("listed"), "left_semi"
        )
    elif bucket_spec:
        files = files.join(manifest_df.select("path").distinct(), "path", "left_semi")
    decoded = decode_photos(files.where(F.col("path").endswith(".jpg")))
    encoded = encode(decoded.withColumn("decoded", F.col("height").isNotNull()))
    with limit_arrow_batch_size(decoded):
        write_bucketed(encoded, f"{output}/photos", bucket_spec)
    validated = with_validation_errors(
        manifest_df, read_bucketed(spark, f"{output}/photos", encoded.schema)
    )
    write_tables_concurrently(
        output,
        examples=validated.where("problem is null"),
        skipped=validated.where("problem is not null"),
    )


def with_validation_errors(manifest_df: DataFrame, photos: DataFrame) -> DataFrame:
    """Add each manifest row's ``problem``. ``photos`` must have one row per photo, with a ``decoded`` flag."""
    joined = join_files(manifest_df, photos.select("path", "decoded"))
    return joined.withColumn(
        "problem", F.coalesce("problem", F.when(~F.col("decoded"), "undecodable"))
    ).drop("decoded")


def read_encoded(spark: SparkSession, output: str) -> tuple[DataFrame, DataFrame]:
    """Return the ``examples`` and the decodable ``photos`` written by :func:`encode_examples`."""
    photos = read_bucketed(spark, f"{output}/photos").where("decoded").drop("decoded")
    return spark.read.schema(_EXAMPLE_SCHEMA).parquet(f"{output}/examples"), photos


def load_or_encode_examples(
    spark: SparkSession,
    data_dir: str,
    cache_dir: str,
    encode: Callable[[DataFrame], DataFrame],
    splits: Sequence[str] = SPLITS,
) -> tuple[DataFrame, DataFrame]:
    """Return the encoded examples and photos, computing them unless ``cache_dir`` has them for the current input."""
    key_params = {
        "encode": encode.__name__,
        "splits": splits,
        "photos": fingerprint_photos(spark, data_dir, CENTRAL_SOURCE),
    }
    cache_key = fingerprint(spark, [table_path(data_dir, "fundus_grades")], key_params)
    write_encoded = partial(encode_examples, spark, data_dir, encode, splits=splits)
    return read_encoded(
        spark,
        get_or_create_version(
            spark, f"{cache_dir}/prepared/{cache_key}", write_encoded
        ),
    )


def join_photos(
    manifest_df: DataFrame, photos: DataFrame, spread_by: Sequence[str] = ("row_ord",)
) -> DataFrame:
    """Join per-photo columns to manifest rows on ``path``. Photos are shuffled only if unbucketed and the manifest is large."""
    return fan_out_join(manifest_df, photos, ["path"], spread_by=spread_by)
