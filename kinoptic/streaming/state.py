"""Stateful operators for out-of-order, late and duplicate sensor readings.

State is keyed by a bounded span of positions rather than by recording, so a long recording is
distributed across the cluster. A span has one *slot* per position and sensor. Its state holds a
bitmap of filled slots and buffers values only until the windows that need them are complete.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from kinoptic.functions.values import finite_or_null, integer_div
from kinoptic.operators.alignment import AXES, CHANNELS, SENSORS, motion_readings
from kinoptic.tasks import rebatch, ship_package

_POSITIONS_PER_SPAN = 4000
_ARROW_BATCH_ROWS_KEY = "spark.sql.execution.arrow.maxRecordsPerBatch"
# An Arrow batch includes the state of every span with a row in it (up to 260 KB each), but is limited only by row count.
# With sparse input, the default of 10,000 rows can mean 10,000 states. Use this config for window and sample streams.
SMALL_ARROW_BATCH_CONF = {_ARROW_BATCH_ROWS_KEY: "500"}
# A Python worker buffers results and states until it has a full batch of output rows, regardless of their size. Each
# span therefore emits padding rows with no windows, so that this many spans fill a batch and trigger a flush.
_SPANS_PER_OUTPUT_BATCH = 16
_READING_DTYPE = np.dtype(
    [("slot", "<i4"), *[(axis, "<f8") for axis in AXES], ("micros", "<i8")]
)
_READINGS_PER_PACKED_ROW = 128
_PACKING_BATCH_ROWS = 1 << 15
_BUFFER_SCHEMA = "seen binary, values binary, times binary"
_COMPLETED_WINDOWS_SCHEMA = "span bigint, places array<int>, starts array<int>, times array<bigint>, values array<double>"


def deduplicate_readings(readings: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop duplicate readings within and across micro-batches."""
    columns = readings.columns

    def drop_duplicates(
        _: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        seen = np.zeros(_POSITIONS_PER_SPAN * len(SENSORS), bool)
        if state.exists:
            seen[:] = _unpack_bits(state.get[0], len(seen))
        for pdf in batches:
            slots, first_indices = np.unique(pdf["slot"].to_numpy(), return_index=True)
            yield pdf[columns].iloc[first_indices[~seen[slots]]]
            seen[slots] = True
        state.update((np.packbits(seen).tobytes(),))

    slotted_df = _assign_span_slots(readings, _POSITIONS_PER_SPAN, _POSITIONS_PER_SPAN)
    return _apply_with_state(
        slotted_df, keys, drop_duplicates, readings.schema, "seen binary"
    )


def assemble_windows(
    readings: DataFrame, keys: Sequence[str], length: int, shift: int
) -> DataFrame:
    """Emit each window once, as soon as both sensors have reported all of its positions.

    Window ``win_id`` starts at position ``win_id * shift``. Returns the key columns, ``win_id``, ``features``
    indexed by position and channel (null where not finite), and ``ready_at``, the window's latest upload time.
    """

    def get_sample(offset: Column) -> Column:
        return F.slice(
            "values", (F.col("start") + offset) * len(CHANNELS) + 1, len(CHANNELS)
        )

    features = F.transform(F.sequence(F.lit(0), F.lit(length - 1)), get_sample)
    windows = _emit_complete_windows(readings.where("pos >= 0"), keys, length, shift)
    return windows.select(*keys, "win_id", features.alias("features"), "ready_at")


def pair_sensors(readings: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Emit each six-channel sample once, as soon as both of its readings have arrived."""
    offset = F.col("start") * len(CHANNELS)
    channels = [
        F.col("values")[offset + index].alias(name)
        for index, name in enumerate(CHANNELS)
    ]
    samples = _emit_complete_windows(readings, keys, length=1, shift=1)
    return samples.select(*keys, F.col("win_id").alias("pos"), *channels, "ready_at")


class _SpanBuffer:
    """Buffer for the readings of one span. ``window_positions`` lists the positions in each of its windows."""

    def __init__(
        self,
        window_positions: np.ndarray,
        saved_state: tuple[bytes, bytes, bytes] | None,
    ):
        self._members = window_positions
        self._reach = window_positions[-1, -1] + 1
        n_slots = self._reach * len(SENSORS)
        self._seen = np.zeros(n_slots, bool)
        self._values = np.zeros((n_slots, len(AXES)))
        self._times = np.zeros(n_slots, np.int64)
        if saved_state:
            seen, values, times = saved_state
            self._seen[:] = _unpack_bits(seen, n_slots)
            is_pending = self._waiting()
            self._values[is_pending] = np.frombuffer(values).reshape(-1, len(AXES))
            self._times[is_pending] = np.frombuffer(times, np.int64)

    def add(self, readings: np.ndarray) -> None:
        """Store ``readings`` in their slots. A duplicate overwrites its slot with the same values."""
        slots = readings["slot"]
        self._seen[slots] = True
        self._values[slots] = np.column_stack([readings[axis] for axis in AXES])
        self._times[slots] = readings["micros"]

    def complete(self) -> np.ndarray:
        """Return a boolean mask of the windows whose slots are all filled."""
        return self._by_position(self._seen).all(axis=1)[self._members].all(axis=1)

    def cut_out(
        self, window_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the given windows' start offsets, latest upload times and flattened, deduplicated samples."""
        window_positions = self._members[window_indices]
        is_emitted = self._covered(window_positions)
        starts = np.cumsum(is_emitted)[window_positions[:, 0]] - 1
        times = self._by_position(self._times).max(axis=1)[window_positions].max(axis=1)
        return starts, times, self._by_position(self._values)[is_emitted].ravel()

    def to_state(self) -> tuple[bytes, bytes, bytes]:
        """Serialize the slot bitmap and the readings that incomplete windows still need."""
        is_pending = self._waiting()
        return (
            np.packbits(self._seen).tobytes(),
            self._values[is_pending].tobytes(),
            self._times[is_pending].tobytes(),
        )

    def _waiting(self) -> np.ndarray:
        return self._seen & self._covered(self._members[~self.complete()]).repeat(
            len(SENSORS)
        )

    def _covered(self, window_positions: np.ndarray) -> np.ndarray:
        return np.bincount(window_positions.ravel(), minlength=self._reach) > 0

    def _by_position(self, slot_values: np.ndarray) -> np.ndarray:
        return slot_values.reshape(self._reach, -1)


def _emit_complete_windows(
    readings: DataFrame, keys: Sequence[str], length: int, shift: int
) -> DataFrame:
    """Return one row per newly completed window; ``start`` is its sample offset in the flattened ``values``."""
    windows_per_span = max(1, _POSITIONS_PER_SPAN // shift)
    span_length = (windows_per_span - 1) * shift + length
    window_positions = sliding_window_view(np.arange(span_length), length)[::shift]
    schema = StructType(
        [*readings.select(*keys).schema, *StructType.fromDDL(_COMPLETED_WINDOWS_SCHEMA)]
    )
    n_padding_rows = (
        int(
            readings.sparkSession.conf.get(
                _ARROW_BATCH_ROWS_KEY, SMALL_ARROW_BATCH_CONF[_ARROW_BATCH_ROWS_KEY]
            )
        )
        // _SPANS_PER_OUTPUT_BATCH
    )

    def update_span(
        key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        buffer = _SpanBuffer(window_positions, state.getOption)
        was_complete = buffer.complete()
        for pdf in batches:
            buffer.add(np.frombuffer(b"".join(pdf["readings"]), _READING_DTYPE))
        state.update(buffer.to_state())
        window_indices = np.flatnonzero(buffer.complete() & ~was_complete)
        arrays = [
            array.tolist()
            for array in (window_indices, *buffer.cut_out(window_indices))
        ]
        padding_rows = [(*key, *[None] * len(arrays))] * n_padding_rows
        yield pd.DataFrame([(*key, *arrays), *padding_rows], columns=schema.names)

    values = [finite_or_null(F.col(axis)).alias(axis) for axis in AXES]
    micros = F.unix_micros("uploaded_at").alias("micros")
    slotted_df = _assign_span_slots(
        readings, span_length, windows_per_span * shift
    ).select(*keys, "span", "slot", *values, micros)
    exploded_windows = F.inline(F.arrays_zip("places", "starts", "times")).alias(
        "place", "start", "micros"
    )
    return (
        _apply_with_state(
            _pack_readings(slotted_df, [*keys, "span"]),
            keys,
            update_span,
            schema,
            _BUFFER_SCHEMA,
        )
        .select(*keys, "span", "values", exploded_windows)
        .withColumn("win_id", F.col("span") * windows_per_span + F.col("place"))
        .withColumn("ready_at", F.timestamp_micros("micros"))
    )


def _assign_span_slots(readings: DataFrame, span_length: int, stride: int) -> DataFrame:
    """Explode each reading into one row per ``span`` that contains it, with its ``slot`` in that span."""

    def floor_div(value: Column) -> Column:
        return integer_div(value - F.pmod(value, stride), stride)

    pos = F.col("pos")
    first_span = floor_div(pos - span_length) + 1
    last_span = floor_div(pos)
    sensor_index = F.array_position(F.lit(list(SENSORS)), F.col("sensor")) - 1
    return (
        motion_readings(readings)
        .withColumn(
            "span",
            F.explode(
                F.when(first_span <= last_span, F.sequence(first_span, last_span))
            ),
        )
        .withColumn(
            "slot",
            ((pos - F.col("span") * stride) * len(SENSORS) + sensor_index).cast("int"),
        )
    )


def _pack_readings(slotted_df: DataFrame, span_key: list[str]) -> DataFrame:
    """Pack each span's readings into binary rows of up to 128, to reduce the overhead of small Arrow batches."""

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch(batches, _PACKING_BATCH_ROWS):
            indexed_keys = pa.table(batch.select(span_key)).append_column(
                "row", [np.arange(batch.num_rows)]
            )
            spans = indexed_keys.group_by(span_key, use_threads=False).aggregate(
                [("row", "list")]
            )
            row_indices, readings = spans["row_list"].combine_chunks(), np.empty(
                batch.num_rows, _READING_DTYPE
            )
            for name in _READING_DTYPE.names:
                readings[name] = (
                    batch[name]
                    .take(row_indices.flatten())
                    .to_numpy(zero_copy_only=False)
                )
            span_offsets = row_indices.offsets.to_numpy()
            chunk_starts = np.union1d(
                span_offsets[:-1],
                np.arange(0, batch.num_rows, _READINGS_PER_PACKED_ROW),
            )
            packed_chunks = pa.array(
                [chunk.tobytes() for chunk in np.split(readings, chunk_starts[1:])],
                pa.binary(),
            )
            chunk_keys = spans.select(span_key).take(
                np.searchsorted(span_offsets, chunk_starts, side="right") - 1
            )
            yield from chunk_keys.append_column("readings", packed_chunks).to_batches()

    schema = StructType(
        [*slotted_df.select(span_key).schema, *StructType.fromDDL("readings binary")]
    )
    return slotted_df.mapInArrow(pack_batches, schema)


def _apply_with_state(
    df: DataFrame,
    keys: Sequence[str],
    update_fn: Callable,
    output_schema: StructType,
    state_schema: str,
) -> DataFrame:
    ship_package(df.sparkSession)
    spans = df.groupBy(*keys, "span")
    return spans.applyInPandasWithState(
        update_fn, output_schema, state_schema, "append", GroupStateTimeout.NoTimeout
    )


def _unpack_bits(bitmap: bytes, n_slots: int) -> np.ndarray:
    return np.unpackbits(np.frombuffer(bitmap, np.uint8), count=n_slots)
