"""Top-k vector search for many anchors, restricted to given score windows.

Anchors that are adjacent on the space-filling curve form batches of bounded size. A first pass prunes blocks for
each batch using only the zone maps. The remaining blocks are shuffled to the batch's tasks and scored one by one.
As results accumulate, the lower bound of each window rises, and an anchor skips every block whose score range no
longer overlaps any of its windows. A task holds one batch and one block in memory, regardless of the data size.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kinoptic.llm.text import RaggedArray
from kinoptic.llm.vector_blocks import (
    CONTENT_COLUMNS,
    ZONE_MAP_COLUMNS,
    Block,
    VectorBlocks,
    exact_matmul,
    score_bounds,
    unpack_matrix,
)
from kinoptic.operators.ordering import with_position
from kinoptic.session import checkpoint, get_task_slots
from kinoptic.tasks import ship_package

LOWEST, HIGHEST = -(2**62), 2**62
BATCH_BYTES = 32 << 20
_SCORES_PER_STEP = 1 << 18
_SCORES_PER_TASK = 1 << 33
_ANCHOR_COLUMNS = ("anchor", "own_id", "label", "vector", "floors", "ceilings")
_RESULT_SCHEMA = "anchor long, window long, score long, id long"

RowIterator = Iterator[tuple[pa.RecordBatch, int]]


class TopKAccumulator:
    """Tracks the running top ``k`` rows in each score window for a batch of anchors."""

    def __init__(self, anchors: pa.RecordBatch, width: int, k: int, same_label: bool):
        self._anchors, self._own_ids, self._labels = (
            anchors[name].to_numpy() for name in _ANCHOR_COLUMNS[:3]
        )
        self._vectors = unpack_matrix(
            RaggedArray.from_binary(anchors["vector"], np.uint8).values,
            anchors.num_rows,
            width,
        )
        self._same_label = same_label
        n_windows = anchors["floors"].value_lengths().to_numpy()
        has_window = np.arange(n_windows.max()) < n_windows[:, None]
        floors = np.full(has_window.shape, HIGHEST)
        self._ceilings = np.full(has_window.shape, LOWEST)
        floors[has_window], self._ceilings[has_window] = (
            anchors["floors"].flatten(),
            anchors["ceilings"].flatten(),
        )
        # Empty slots hold the window's lower bound and lose every tie, so the last slot is always the entry threshold.
        self._scores = np.repeat(floors[..., None], k, axis=-1)
        self._ids = np.full(self._scores.shape, np.iinfo(np.int64).max)
        self._is_free = np.ones(self._scores.shape, bool)

    def readers(self, rows: pa.RecordBatch, row_idx: int) -> np.ndarray:
        """Return the indices of the anchors whose top k a block could change, based on its zone map."""
        lows, highs = (
            rows[name][row_idx].values.to_numpy() for name in ("lows", "highs")
        )
        low_label, high_label = (
            rows[name][row_idx].as_py() for name in ("low_label", "high_label")
        )
        min_scores, max_scores = score_bounds(self._vectors, lows, highs)
        overlaps = np.maximum(min_scores[:, None], self._scores[..., -1]) <= np.minimum(
            max_scores[:, None], self._ceilings
        )
        if self._same_label:
            has_label = (low_label <= self._labels) & (self._labels <= high_label)
        else:
            has_label = (low_label != self._labels) | (high_label != self._labels)
        return np.flatnonzero(has_label & overlaps.any(axis=1))

    def offer(self, block: Block, anchor_indices: np.ndarray) -> None:
        """Score a block against the given anchors and merge its qualifying rows into their top k."""
        for chunk in np.array_split(
            anchor_indices, len(anchor_indices) * len(block.ids) // _SCORES_PER_STEP + 1
        ):
            scores = exact_matmul(self._vectors[chunk], block.vectors)
            for window in range(self._ceilings.shape[1]):
                # The cast is safe: a bound that the score dtype cannot represent lies beyond all scores, even after rounding.
                thresholds = self._scores[chunk, window, -1:].astype(scores.dtype)
                ceilings = self._ceilings[chunk, window, None].astype(scores.dtype)
                chunk_rows, block_rows = np.divmod(
                    np.flatnonzero((scores >= thresholds) & (scores <= ceilings)),
                    len(block.ids),
                )
                candidates = (
                    chunk[chunk_rows],
                    scores[chunk_rows, block_rows].astype(np.int64),
                    block.ids[block_rows],
                )
                if (
                    qualifies := self._earn_places(
                        window, *candidates, block.labels[block_rows]
                    )
                ).any():
                    self._admit(window, *(values[qualifies] for values in candidates))

    def found(self) -> pa.RecordBatch:
        """Return the current top k as rows of ``anchor``, ``window``, ``score`` and ``id``."""
        filled_slots = np.nonzero(~self._is_free)
        columns = [
            self._anchors[filled_slots[0]],
            filled_slots[1],
            self._scores[filled_slots],
            self._ids[filled_slots],
        ]
        return pa.record_batch(columns, ["anchor", "window", "score", "id"])

    def _earn_places(
        self,
        window: int,
        anchor_indices: np.ndarray,
        scores: np.ndarray,
        ids: np.ndarray,
        labels: np.ndarray,
    ) -> np.ndarray:
        """Return a mask of the in-window candidates that pass the label filter and do not lose a tie with the k-th row."""
        label_matches = labels == self._labels[anchor_indices]
        is_eligible = (
            label_matches & (ids != self._own_ids[anchor_indices])
            if self._same_label
            else ~label_matches
        )
        return is_eligible & (
            (scores > self._scores[anchor_indices, window, -1])
            | (ids <= self._ids[anchor_indices, window, -1])
        )

    def _admit(
        self,
        window: int,
        anchor_indices: np.ndarray,
        scores: np.ndarray,
        ids: np.ndarray,
    ) -> None:
        updated_anchors = np.unique(anchor_indices)
        k = self._scores.shape[-1]
        buffers = self._scores, self._ids, self._is_free
        candidates = scores, ids, np.zeros(len(ids), bool)
        scores, ids, is_free = (
            np.append(buffer[updated_anchors, window], new)
            for buffer, new in zip(buffers, candidates)
        )
        anchor_indices = np.append(np.repeat(updated_anchors, k), anchor_indices)
        order = np.lexsort((is_free, ids, -scores, anchor_indices))
        top_k = order[
            np.searchsorted(anchor_indices[order], updated_anchors)[:, None]
            + np.arange(k)
        ]
        for buffer, values in zip(buffers, (scores, ids, is_free)):
            buffer[updated_anchors, window] = values[top_k]


@dataclass(frozen=True)
class WindowSearch:
    """A top-``k`` search per score window, over either other ids with the anchor's label or rows with other labels.

    Anchors have the columns ``anchor`` (a number that increases along the curve), ``own_id``, ``label``, a packed
    ``vector``, and the arrays ``floors`` and ``ceilings``, which hold the inclusive bounds of their windows.
    """

    store: VectorBlocks
    anchors: DataFrame
    n_batches: int
    n_stripes: int
    k: int
    same_label: bool

    @classmethod
    def of(
        cls,
        store: VectorBlocks,
        anchors: DataFrame,
        k: int,
        *,
        same_label: bool,
        batch_bytes: int = BATCH_BYTES,
    ) -> WindowSearch:
        """Split materialized ``anchors`` into task-sized batches, and the blocks into enough stripes to use all task slots."""
        n_anchors, n_windows = anchors.agg(
            F.count("*"), F.max(F.size("floors"))
        ).first()
        batch_rows = max(
            1,
            min(
                n_anchors, batch_bytes // (8 * store.width + 17 * k * (n_windows or 0))
            ),
        )
        n_batches = max(1, math.ceil(n_anchors / batch_rows))
        n_stripes = max(
            get_task_slots(anchors.sparkSession) / n_batches,
            store.n_rows * batch_rows / _SCORES_PER_TASK,
        )
        ranked = with_position(anchors, order_by=["anchor"], n_rows=n_anchors)
        batched = ranked.selectExpr(
            *_ANCHOR_COLUMNS, f"position div {batch_rows} as batch"
        )
        return cls(
            store, checkpoint(batched), n_batches, math.ceil(n_stripes), k, same_label
        )

    def reads(self) -> DataFrame:
        """Return the (``batch``, ``block``) pairs that remain after zone map pruning."""

        def prune_blocks(
            batch: int, accumulator: TopKAccumulator, blocks: RowIterator
        ) -> pa.RecordBatch:
            block_ids = [
                rows["block"][row_idx].as_py()
                for rows, row_idx in blocks
                if len(accumulator.readers(rows, row_idx))
            ]
            return pa.record_batch(
                {
                    "batch": np.full(len(block_ids), batch),
                    "block": np.array(block_ids, np.int64),
                }
            )

        batch_ids = F.explode(F.expr(f"sequence(0L, {self.n_batches - 1})")).alias(
            "batch"
        )
        return self._stream(
            self.store.blocks.select("block", *ZONE_MAP_COLUMNS, batch_ids),
            prune_blocks,
            "batch long, block long",
        )

    def run(self) -> DataFrame:
        """Return ``anchor``, ``window`` (0-based), ``score``, ``id`` and ``rank``, ranked by descending score, then by id."""

        def search_blocks(
            _: int, accumulator: TopKAccumulator, blocks: RowIterator
        ) -> pa.RecordBatch:
            for rows, row_idx in blocks:
                if len(anchor_indices := accumulator.readers(rows, row_idx)):
                    accumulator.offer(Block.at(rows, row_idx), anchor_indices)
            return accumulator.found()

        candidate_blocks = self.store.blocks.select(
            "block", *ZONE_MAP_COLUMNS, *CONTENT_COLUMNS
        ).join(self.reads().hint("merge"), "block")
        rank = F.row_number().over(
            Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "id")
        )
        return (
            self._stream(candidate_blocks, search_blocks, _RESULT_SCHEMA)
            .withColumn("rank", rank)
            .where(F.col("rank") <= self.k)
        )

    def _stream(
        self, blocks: DataFrame, func: Callable[..., pa.RecordBatch], schema: str
    ) -> DataFrame:
        """Apply ``func`` to partitions that each hold one batch of anchors, followed by one stripe of its ``blocks``."""
        accumulator_args = self.store.width, self.k, self.same_label

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for is_block, parts in groupby(
                _split_at_anchor_boundary(batches),
                lambda rows: rows["block"][0].is_valid,
            ):
                if is_block:
                    block_rows = (
                        (rows, row_idx)
                        for rows in parts
                        for row_idx in range(rows.num_rows)
                    )
                    yield func(
                        anchors["batch"][0].as_py(),
                        TopKAccumulator(anchors, *accumulator_args),
                        block_rows,
                    )
                else:
                    anchors = pa.concat_batches(list(parts))

        ship_package(blocks.sparkSession)
        replicated_anchors = self.anchors.withColumn(
            "stripe", F.explode(F.expr(f"sequence(0L, {self.n_stripes - 1})"))
        )
        striped_blocks = blocks.withColumn(
            "stripe", F.pmod(F.xxhash64("block"), F.lit(self.n_stripes))
        )
        return (
            replicated_anchors.unionByName(striped_blocks, allowMissingColumns=True)
            .repartitionById(
                self.n_batches * self.n_stripes,
                F.expr(f"int(batch * {self.n_stripes} + stripe)"),
            )
            .sortWithinPartitions(F.asc_nulls_first("block"))
            .mapInArrow(process_partition, schema)
        )


def _split_at_anchor_boundary(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split the record batch that holds both anchor rows and block rows, so that each batch holds only one kind."""
    for rows in batches:
        n_anchors = rows["block"].null_count
        yield from (
            part
            for part in (rows.slice(0, n_anchors), rows.slice(n_anchors))
            if part.num_rows
        )
