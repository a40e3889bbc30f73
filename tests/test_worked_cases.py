"""Tests on small inputs with hand-computed expected results. All files and logs are synthetic."""

import math

import pytest

from kinoptic.plans import catalog, files
from kinoptic.plans.outputs import get_latest_output_path
from tests.support import BASE_TIMESTAMP, NAN, write_tables

FILES = {
    "a/RawData/acc_exp01_user02.txt": "1 -2.5e1\t3 extra\r\n \nNaN junk\n",
    "a/RawData/acc_exp001_user02.txt": "9 9 9",
    "a/RawData/labels.txt": "1 2 2 0 5\n1 2 x 0 5\n\n1 2 3 7 6",
    "a/activity_labels.txt": "7 WALK fast\nx SIT\n",
    "b/RawData/gyro_exp03_user04.txt": ".5 0 0",
    "north/labels/train.csv": '﻿Retinopathy grade,Image name\n 2 ,"e,""1"""\n\n3,\nbad,f',
    "central/images/train/p.jpg": "",
    "central/images/test/p.jpg": "",
}
GRADES = [("train", "p", 0)] * 3 + [
    ("train", "p", 3),
    ("train", "p", 9),
    ("train", "lost", 1),
    ("train", "p", 2),
]
STEPS = [
    (1, 1, 1, "train", 0, 1.0, 1, 4),
    (1, 1, 1, "train", 0, 1.0, 1, 4),
    (1, 1, 2, "train", 0, 3.0, 5, 6),
    (1, 1, 2, "val", 0, 0.5, 9, 10),
    (1, 1, 3, "train", 0, 9.0, 0, 1),
    (1, 2, 1, "train", 0, NAN, 1, 2),
    (1, 2, 2, "train", 0, None, 2, 2),
    (1, 2, 2, "val", 0, 0.25, 1, 2),
    (2, 1, 4, "train", 0, 1.0, 1, 1),
    (2, 1, 4, "val", 0, 1.0, 3, 5),
]


@pytest.fixture(scope="module")
def worked_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("worked"),
        raw_files=[
            (path, BASE_TIMESTAMP, content.encode()) for path, content in FILES.items()
        ],
        fundus_grades=[(row_ord, *row, None) for row_ord, row in enumerate(GRADES)],
        train_runs=[
            (run_id, 7, "binary", "cnn", f"rate={run_id}", 4, 2, 3, BASE_TIMESTAMP)
            for run_id in (1, 2, 3)
        ],
        train_steps=[(*row, BASE_TIMESTAMP) for row in STEPS],
        image_scores=[
            (1, 1, "test", 0, [1.0, 1.0]),
            (1, 2, "test", 0, [0.0, 1.0]),
            *[(2, 1, "test", 1, [0.0, 1.0])] * 2,
        ],
        sensor_samples=[
            (62, 1, "acc", pos, 0.0, 0.0, 0.0, BASE_TIMESTAMP) for pos in range(300)
        ],
        activity_intervals=[
            (0, 62, 1, 1, 0, 999),
            (1, 62, 1, 2, 230, 300),
            (2, 62, 1, 13, 0, 10),
        ],
        activation_cells=[
            (1, 0, 0, 0, 1, 3),
            (1, 0, 1, 0, 7, -1),
            (1, 0, 2, 0, -4, 5),
            (2, 0, 0, 0, 1, 1),
        ],
    )


@pytest.mark.parametrize(
    ("job", "report", "expected"),
    [
        (files.import_clinics, "skipped", [("north", "train", 1, None, 3, "no_name")]),
    ],
)
def test_job_reports_skipped_rows(spark, worked_dir, tmp_path, job, report, expected):
    job(spark, worked_dir, output_dir=str(tmp_path))
    assert (
        spark.read.parquet(
            f"{get_latest_output_path(spark, str(tmp_path))}/{report}"
        ).collect()
        == expected
    )
