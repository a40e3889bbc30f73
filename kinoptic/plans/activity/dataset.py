"""The activity dataset: labelled recordings and their windowing and split configuration."""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kinoptic.functions.labels import split_by_key_range
from kinoptic.operators import alignment
from kinoptic.operators.intervals import UNLABELLED, annotate_samples, label_samples
from kinoptic.operators.windows import sliding_windows
from kinoptic.session import checkpoint
from kinoptic.sources.tables import read_table

RECORDING_KEY = ("exp_id", "user_id")
N_ACTIVITIES = 12
SEED = 2024


@dataclass(frozen=True)
class WindowSpec:
    """Windowing and train/val/test split configuration.

    If ``cycle`` is set, experiment IDs are taken modulo ``cycle`` before splitting. IDs in the
    inclusive ranges ``train`` and ``test`` go to those splits, and all others go to ``val``.
    ``show_exp_id`` is the experiment selected for inspection.
    """

    length: int = 250
    shift: int = 125
    train: tuple[int, int] = (1, 43)
    test: tuple[int, int] = (44, 55)
    cycle: int | None = 61
    show_exp_id: int = 50

    def split(self) -> Column:
        """Return the split name for the row's ``exp_id``."""
        split_key = F.pmod("exp_id", self.cycle) if self.cycle else F.col("exp_id")
        return split_by_key_range(
            split_key, {"train": self.train, "test": self.test}, "val"
        )


DEFAULT_WINDOWS = WindowSpec()


@dataclass(frozen=True)
class Recordings:
    """Sensor readings and their labelled intervals. ``keys`` identify a recording in both DataFrames.

    ``blocks`` holds the sensor position bitmaps and is set by :meth:`indexed`.
    """

    TABLES = ("sensor_samples", "activity_intervals")

    readings: DataFrame
    intervals: DataFrame
    keys: tuple[str, ...] = RECORDING_KEY
    blocks: DataFrame | None = None

    @classmethod
    def from_tables(cls, spark: SparkSession, data_dir: str) -> Recordings:
        """Load ``sensor_samples`` and ``activity_intervals``, converting activity IDs to 0-based labels."""
        readings = alignment.motion_readings(
            read_table(spark, data_dir, "sensor_samples")
        )
        intervals = read_table(spark, data_dir, "activity_intervals")
        return cls(
            readings, intervals.withColumn("label", F.col("act_id") - 1).drop("act_id")
        )

    def where(self, condition: Column) -> Recordings:
        """Filter every input table by ``condition`` on the recording keys, before any further processing."""
        tables = {
            name: table
            for name, table in vars(self).items()
            if isinstance(table, DataFrame)
        }
        return replace(
            self, **{name: table.where(condition) for name, table in tables.items()}
        )

    def indexed(self) -> Recordings:
        """Checkpoint the sensor position bitmaps so that labelling and coverage share one scan."""
        return replace(
            self,
            blocks=checkpoint(alignment.build_sensor_bitmaps(self.readings, self.keys)),
        )

    def coverage(self) -> DataFrame:
        """Return the sensor counts and ``status`` of every labelled recording."""
        bitmaps = (
            alignment.build_sensor_bitmaps(self.readings, self.keys)
            if self.blocks is None
            else self.blocks
        )
        return alignment.compute_sensor_coverage(bitmaps, self.intervals, self.keys)

    def samples(self) -> DataFrame:
        """Return all six-channel samples, including unlabelled ones."""
        return alignment.align_sensors(self.readings, self.keys)

    def labelled(self) -> DataFrame:
        """Return the labelled samples with raw channel values, numbered by ``seq``."""
        return self._labelled(standardize=())

    def normalised(self) -> DataFrame:
        """Return the labelled samples with every channel z-score normalised per recording."""
        return self._labelled(standardize=alignment.CHANNELS)

    def whole(self) -> DataFrame:
        """Return every sample exactly once, normalised. Unlike :meth:`normalised`, ``seq`` and scaling ignore labels.

        ``label`` comes from :func:`annotate_samples`: the label of the last interval covering the sample, or -1.
        """
        bounds = F.min("pos").alias("start_pos"), (F.max("pos") + 1).alias("end_pos")
        full_intervals = (
            self.readings.groupBy(*self.keys)
            .agg(*bounds)
            .selectExpr("*", "0 as seg_ord", f"{UNLABELLED} as label")
        )
        scaled = (
            replace(self, intervals=checkpoint(full_intervals))
            .normalised()
            .drop("seg_ord", "label")
        )
        return scaled.join(
            annotate_samples(self.readings, self.intervals, self.keys),
            [*self.keys, "pos"],
        )

    def windows(
        self, spec: WindowSpec = DEFAULT_WINDOWS, range_partition: bool = False
    ) -> DataFrame:
        """Return the keys, ``win_id``, ``split``, normalised ``features`` and per-timestep ``labels``.

        ``range_partition`` co-locates recordings with adjacent keys. Use it when writing the windows to storage.
        """
        values = {"features": alignment.pack_features(), "labels": F.col("label")}
        windows = sliding_windows(
            self.normalised(),
            self.keys,
            values,
            spec.length,
            spec.shift,
            range_partition,
        )
        return windows.select(
            *self.keys, "win_id", spec.split().alias("split"), *values
        )

    def _labelled(self, standardize: tuple[str, ...]) -> DataFrame:
        align_blocks = partial(alignment.align_by_block, self.readings, self.keys)
        return label_samples(
            self.samples(),
            self.intervals,
            self.keys,
            standardize=standardize,
            blocks=self.blocks,
            by_block=align_blocks,
        )


def is_known_activity(label: Column) -> Column:
    """Return whether ``label`` is one of the twelve known activities."""
    return label.between(0, N_ACTIVITIES - 1)
