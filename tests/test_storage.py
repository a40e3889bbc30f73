"""Tests for fault-tolerant, idempotent output and for reading input from directory trees."""

from dataclasses import replace
from pathlib import Path

import pyarrow.compute as pc
import pytest
from pyspark.sql.types import StructType
from kinoptic.plans import evaluation, files, fundus
from kinoptic.plans.evaluation.sql import LATEST_METRICS
from kinoptic.plans.files.imports import ID_STRIDE
from kinoptic.plans.fundus import sql as fundus_sql
from kinoptic.plans.outputs import get_latest_output_path
from kinoptic.sources.keyed_table import KeyedTable
from kinoptic.sources.raw_files import open_raw_files
from kinoptic.sources.storage import VersionedFolder, read_json, write_json
from kinoptic.streaming.sql import INGESTED_FILES
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    stored_table,
    write_file_tree,
)


def publish_version(folder, value):
    with folder.new_version() as path:
        write_json(folder.spark, f"{path}/value.json", value)


def read_published_values(folder):
    return [
        read_json(folder.spark, f"{path}/value.json") for path in folder.newest_first()
    ]


def test_failed_or_killed_write_preserves_latest_version(spark, tmp_path):
    folder = VersionedFolder(spark, str(tmp_path))
    publish_version(folder, 1)
    with pytest.raises(KeyError), folder.new_version() as path:
        write_json(spark, f"{path}/value.json", 2)
        raise KeyError
    assert not Path(path).exists()
    (tmp_path / "version-00000007-killed").mkdir()
    assert read_published_values(folder) == [1]
    publish_version(folder, 3)
    assert read_published_values(folder) == [3, 1]


def test_prune_keeps_versions_from_other_runs(spark, tmp_path):
    publish_version(VersionedFolder(spark, str(tmp_path)), "earlier run")
    folder = VersionedFolder(spark, str(tmp_path))
    for value in range(4):
        publish_version(folder, value)
    folder.prune(keep=2)
    assert read_published_values(folder) == [3, 2, "earlier run"]


def test_upsert_keeps_latest_value_across_compaction(spark, tmp_path):
    schema = StructType.fromDDL("key int, value string")
    table = KeyedTable(spark, str(tmp_path), schema, ["key"], compact_every=2)
    expected = {}
    assert table.read().isEmpty()
    for updates in ({1: "a", 2: "b"}, {2: None}, {3: "c"}, {1: "d"}, {}):
        table.upsert(spark.createDataFrame(updates.items(), schema))
        expected |= updates
        assert dict(table.read().collect()) == expected


def test_write_run_metrics_is_idempotent(spark, awkward_dir, tmp_path):
    evaluation.write_run_metrics(spark, awkward_dir, output_dir=str(tmp_path))
    assert_matches_sql(
        evaluation.write_run_metrics(spark, awkward_dir, output_dir=str(tmp_path)),
        LATEST_METRICS,
        awkward_dir,
    )


def test_rerun_replaces_examples_and_reports_all_skipped_rows(
    spark, awkward_dir, tmp_path
):
    fundus.fundus_prepare_examples(
        spark, awkward_dir, output_dir=str(tmp_path), val_fraction=0.5
    )
    examples_df = fundus.fundus_prepare_examples(
        spark, awkward_dir, output_dir=str(tmp_path)
    )
    assert_matches_sql(examples_df, fundus_sql.CENTRAL_EXAMPLES, awkward_dir)
    skipped_df = spark.read.parquet(
        f"{get_latest_output_path(spark, str(tmp_path))}/skipped"
    ).select("row_ord", "problem")
    expected_sql = f"""
        SELECT row_ord, problem FROM ({fundus_sql.ATTACHED_PHOTOS}) JOIN fundus_grades USING (row_ord)
        WHERE problem IS NOT NULL AND folder IN ('train', 'test')"""
    assert_matches_sql(skipped_df, expected_sql, awkward_dir)


@pytest.fixture(scope="module")
def tree(awkward_dir, tmp_path_factory):
    return write_file_tree(
        tmp_path_factory.mktemp("tree") / "raw data",
        stored_table(awkward_dir, "raw_files"),
    )


def test_directory_tree_matches_raw_files_table(spark, awkward_dir, tree):
    tree_rows, table_rows = (
        open_raw_files(spark, root).table().select("path", "content").collect()
        for root in (tree, awkward_dir)
    )
    assert_same_rows(tree_rows, table_rows)


def test_import_clinics_preserves_all_examples_and_their_photos(
    spark, awkward_dir, tree, tmp_path
):
    grades_df = files.import_clinics(spark, tree, output_dir=str(tmp_path)).select(
        "row_ord", "remark", "folder"
    )
    examples_df = fundus.fundus_prepare_examples(
        spark, get_latest_output_path(spark, str(tmp_path))
    ).join(grades_df, "row_ord")
    assert grades_df.select("row_ord").distinct().count() == grades_df.count()
    imported_df = examples_df.selectExpr(
        "remark as clinic", "folder", f"row_ord % {ID_STRIDE // 2} as row_ord", "sha256"
    )
    expected_sql = (
        f"SELECT clinic, folder, row_ord, sha256 FROM ({fundus_sql.CLINIC_EXAMPLES})"
    )
    assert_matches_sql(imported_df, expected_sql, awkward_dir)
