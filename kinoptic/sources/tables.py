"""The input tables and their declared schemas."""

from __future__ import annotations

import hashlib
import json
from collections.abc import Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kinoptic.sources.parquet import write_tables_concurrently

SCHEMAS = {
    "sensor_samples": """
        exp_id bigint, user_id bigint, sensor string, pos bigint,
        x double, y double, z double, uploaded_at timestamp""",
    "activity_intervals": """
        seg_ord bigint, exp_id bigint, user_id bigint, act_id int,
        start_pos bigint, end_pos bigint""",
    "raw_files": "path string, modified_at timestamp, content binary",
    "fundus_grades": "row_ord bigint, folder string, image_name string, grade int, remark string",
    "catalog_images": """
        image_id bigint, dataset string, split string, label int,
        height int, width int, channels int, pixels binary""",
    "activation_cells": """
        image_id bigint, y int, x int, channel int, activation double, gradient double""",
    "image_features": "example_id bigint, split string, grade int, features array<float>",
    "train_runs": """
        run_id bigint, sweep_id bigint, task string, model string, bindings string,
        total_steps int, log_interval int, ckpt_interval int, started_at timestamp""",
    "train_steps": """
        run_id bigint, launch_no int, step bigint, phase string, batch_no int,
        loss double, n_correct int, n_examples int, logged_at timestamp""",
    "image_scores": """
        run_id bigint, example_id bigint, split string, label int, scores array<double>""",
    "scored_windows": """
        run_id bigint, rec_id bigint, win_id bigint, features array<array<double>>,
        labels array<int>, scores array<array<double>>""",
    "model_weights": "tensor_name string, shape array<int>, weights array<double>",
}
# Deduplication keys for the tables that may contain duplicate rows.
DEDUP_KEYS = {
    "sensor_samples": ["exp_id", "user_id", "sensor", "pos"],
    "activation_cells": ["image_id", "y", "x", "channel"],
    "train_steps": ["run_id", "launch_no", "step", "phase", "batch_no"],
    "image_scores": ["run_id", "example_id"],
    "scored_windows": ["run_id", "rec_id", "win_id"],
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table, which may be a single Parquet file or a directory."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def write_tables(data_dir: str, **tables: DataFrame) -> None:
    """Write new input tables to ``data_dir``."""
    write_tables_concurrently(
        data_dir, **{f"{name}.parquet": df for name, df in tables.items()}
    )


def create_small_df(
    spark: SparkSession, rows: Sequence[dict], schema: str
) -> DataFrame:
    """Create a single-partition DataFrame from a few records, such as a learning curve."""
    table = pa.Table.from_pylist(rows, to_arrow_schema(StructType.fromDDL(schema)))
    return spark.createDataFrame(table).coalesce(1)


def fingerprint(
    spark: SparkSession, paths: Sequence[str], parameters: Mapping[str, Any]
) -> str:
    """Return a hash of ``parameters`` and the metadata of all files at or under ``paths``.

    Only path, size and modification time are hashed, so file contents are never read.
    """
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(paths))
    )
    metadata_hash = files_df.agg(
        F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    ).first()[0]
    return hash_json_values(metadata_hash, parameters)


def compute_content_fingerprint(df: DataFrame) -> tuple[int, str]:
    """Return the row count and a checksum of all values, independent of row order and partitioning."""
    n_rows, checksum = df.agg(
        F.count("*"), F.sum(F.xxhash64(*df.columns).cast("decimal(38, 0)"))
    ).first()
    return n_rows, str(checksum)


def hash_json_values(*values: Any) -> str:
    """Return a truncated SHA-256 digest of JSON-serializable values."""
    return hashlib.sha256(json.dumps(values, sort_keys=True).encode()).hexdigest()[:24]
