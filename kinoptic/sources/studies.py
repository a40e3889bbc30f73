"""Parsers for motion study text files: sensor readings, labelled intervals and activity names."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinoptic.functions import text
from kinoptic.operators.alignment import AXES, SENSORS
from kinoptic.sources.lines import lines_with_fields, explode_numbered_lines
from kinoptic.sources.raw_files import RawFileSource, filter_by_path_pattern

# The path layout of a study directory. IDs are zero-padded to two digits; longer IDs have no leading zeros.
_ID_PATTERN = "([0-9]{2}|[1-9][0-9]{2,8})"
SENSOR_FILE_PATTERN = (
    rf"([^/]+)/RawData/(acc|gyro)_exp{_ID_PATTERN}_user{_ID_PATTERN}\.txt"
)
INTERVAL_FILE_PATTERN = r"([^/]+)/RawData/labels\.txt"
DICTIONARY_FILE_PATTERN = r"([^/]+)/activity_labels\.txt"
DATA_GLOB = "*/RawData"
INTERVAL_GLOB = "*/RawData/labels.txt"
DICTIONARY_GLOB = "*/activity_labels.txt"
FILE_KEY = ("study", "exp_id", "user_id", "sensor")
_SENSOR_PATH_GROUPS = ("study", "sensor", "exp_id", "user_id")


def parse_recordings(files: RawFileSource, *passthrough_cols: str) -> DataFrame:
    """Return one reading per line of the sensor files, in batch or streaming mode.

    Keys come from the file name and ``pos`` from the line number. Missing, malformed or non-finite
    values become null, but their lines are still counted so that the two sensors stay aligned.
    ``passthrough_cols`` may name the file's ``path`` and ``modified_at`` to include them in the output.
    """
    return _tokenize_lines(
        files, SENSOR_FILE_PATTERN, _SENSOR_PATH_GROUPS, *passthrough_cols
    ).select(
        *_file_key_columns(),
        F.col("line_no").alias("pos"),
        *[
            text.parse_decimal(F.get("fields", index)).alias(axis)
            for index, axis in enumerate(AXES)
        ],
        *passthrough_cols,
    )


def parse_intervals(files: RawFileSource) -> DataFrame:
    """Return one interval per line of the label files. Parsed values are null unless the line is ``well_formed``.

    A well-formed line has five unsigned integers: experiment, user, activity (1-based), start and end.
    """
    lines = _tokenize_lines(files, INTERVAL_FILE_PATTERN, ["study"])
    all_integers = F.forall(
        "fields", lambda field: text.parse_unsigned_int(field).isNotNull()
    )
    validated = lines.withColumn("well_formed", (F.size("fields") == 5) & all_integers)
    exp_id, user_id, act_id, start_pos, end_pos = (
        F.when(F.col("well_formed"), F.get("fields", index).try_cast("bigint"))
        for index in range(5)
    )
    return validated.select(
        "study",
        F.col("line_no").alias("seg_ord"),
        "well_formed",
        exp_id.alias("exp_id"),
        user_id.alias("user_id"),
        (act_id - 1).cast("int").alias("label"),
        start_pos.alias("start_pos"),
        end_pos.alias("end_pos"),
    )


def parse_class_names(files: RawFileSource) -> DataFrame:
    """Return one class per line of the activity dictionary. ``label`` is the line number, not the activity ID."""
    return _tokenize_lines(files, DICTIONARY_FILE_PATTERN, ["study"], "n_lines").select(
        "study",
        F.col("line_no").cast("int").alias("label"),
        text.parse_unsigned_int(F.get("fields", 0)).alias("act_id"),
        F.get("fields", 1).alias("act_name"),
        F.col("n_lines").cast("int").alias("n_classes"),
    )


def list_sensor_files(files: RawFileSource) -> DataFrame:
    """Return the :data:`FILE_KEY` of every sensor file, including empty files, without opening any."""
    return filter_by_path_pattern(
        files.table(), SENSOR_FILE_PATTERN, *_SENSOR_PATH_GROUPS
    ).select(*_file_key_columns())


def list_expected_sensor_files(intervals: DataFrame) -> DataFrame:
    """Return the :data:`FILE_KEY` and ``path`` of both sensor files for every recording referenced by an interval."""
    recordings = intervals.where("well_formed").select(*FILE_KEY[:3]).distinct()
    path = F.format_string("%s/RawData/%s_exp%02d_user%02d.txt", *_SENSOR_PATH_GROUPS)
    return recordings.withColumn("sensor", F.explode(F.lit(list(SENSORS)))).withColumn(
        "path", path
    )


def _file_key_columns() -> list[Column]:
    return [
        F.col(name).cast("bigint") if name.endswith("_id") else F.col(name)
        for name in FILE_KEY
    ]


def _tokenize_lines(
    files: RawFileSource,
    pattern: str,
    group_names: Sequence[str],
    *passthrough_cols: str,
) -> DataFrame:
    """Return numbered lines split on whitespace into ``fields``. Blank lines are dropped before numbering."""
    lines = explode_numbered_lines(
        files.pieces(lines_with_fields, pattern, *group_names),
        *group_names,
        *passthrough_cols,
    )
    return lines.withColumn("fields", text.split_on_whitespace("line"))
