"""Tests for the command-line interface."""

import pytest

from kinoptic import cli


def test_runs_job_and_saves_output(spark, tiny_dir, tmp_path):
    cli.main(
        [
            "assign_batches",
            tiny_dir,
            "--batch-size",
            "5",
            "--save",
            str(tmp_path / "batches"),
        ]
    )
    assert (
        spark.read.parquet(str(tmp_path / "batches"))
        .selectExpr("max(n_examples)")
        .first()[0]
        == 5
    )


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in cli.JOBS)
