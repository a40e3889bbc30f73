"""Exact hard negative mining for contrastive training.

A hard negative has a different label from its anchor and scores almost as high as a positive, but not so high that
it is likely a mislabelled positive. Candidates are stored in :mod:`kinoptic.llm.vector_blocks`. Two passes of
:mod:`kinoptic.llm.score_windows` find first the positives and then the negatives in a score window below each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinoptic.llm.score_windows import BATCH_BYTES, HIGHEST, LOWEST, WindowSearch
from kinoptic.llm.vector_blocks import (
    CONTENT_COLUMNS,
    Block,
    VectorBlocks,
    inner_products,
    pack_matrix,
    write_blocks,
)
from kinoptic.session import checkpoint


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    *,
    n_positives: int = 5,
    n_negatives: int = 10,
    percent_of_positive: tuple[int, int] = (30, 90),
    batch_bytes: int = BATCH_BYTES,
    **block_options,
) -> DataFrame:
    """Return ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.

    A score is the inner product of two quantized (scaled and floored) vectors. Rows are ranked by descending score,
    with ties broken by the smaller id. An anchor's positives are its top ``n_positives`` rows with the same label
    and a different id. Each positive gets the top ``n_negatives`` rows with other labels whose score is within the
    inclusive ``percent_of_positive`` range of its own. A positive that scores below 0 gets no negatives.

    ``block_options`` are passed to :func:`write_blocks`, which also excludes rows with nulls or non-finite
    components. A null ``is_anchor`` is treated as false, and an empty vector scores 0. Duplicate rows count
    separately, both as anchors and as candidates. Other columns are ignored, and empty input gives empty output.
    """
    low, high = percent_of_positive
    if not 0 <= low <= high <= 100 or min(n_positives, n_negatives) < 1:
        raise ValueError(
            "the percentages must rise within 0 to 100, and the counts must be positive"
        )
    store = write_blocks(vectors, is_anchor, **block_options)
    anchors = checkpoint(select_anchors(store, n_positives))
    positives = WindowSearch.of(
        store, anchors, n_positives, same_label=True, batch_bytes=batch_bytes
    ).run()

    ranked_positives = F.sort_array(
        F.collect_list(F.struct("rank", "id", "score"))
    ).alias("positives")
    with_windows = checkpoint(
        anchors.join(
            positives.where("score >= 0").groupBy("anchor").agg(ranked_positives),
            "anchor",
        ).withColumns(
            {
                "floors": F.expr(
                    f"transform(positives.score, score -> ({low} * score + 99) div 100)"
                ),
                "ceilings": F.expr(
                    f"transform(positives.score, score -> {high} * score div 100)"
                ),
            }
        )
    )
    negatives = WindowSearch.of(
        store, with_windows, n_negatives, same_label=False, batch_bytes=batch_bytes
    ).run()
    pairs = with_windows.select(
        "anchor", "own_id", F.posexplode("positives").alias("window", "positive")
    )
    return negatives.join(pairs, ["anchor", "window"]).selectExpr(
        "own_id as anchor_id",
        "positive.id as positive_id",
        "rank",
        "id as negative_id",
        "positive.score as positive_score",
        "score as negative_score",
    )


def select_anchors(store: VectorBlocks, n_positives: int) -> DataFrame:
    """Return the anchor rows, each with one score window guaranteed to contain its top ``n_positives``.

    An anchor's own block contains its neighbours on the Hilbert curve. If enough of them share its label, their
    scores give the window a lower bound, so the zone maps can prune distant blocks from the start.
    """

    def extract_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_idx, offsets in enumerate(batch["marked"].to_pylist()):
                ids, labels, vectors = Block.at(batch, row_idx)
                is_positive = (labels[offsets, None] == labels) & (
                    ids[offsets, None] != ids
                )
                scores = np.sort(
                    np.where(
                        is_positive, inner_products(vectors[offsets], vectors), LOWEST
                    )
                )
                min_scores = (
                    scores[:, -n_positives]
                    if len(ids) >= n_positives
                    else np.full(len(offsets), LOWEST)
                )
                anchor_keys = batch["block"][row_idx].as_py() + np.array(offsets)
                columns = [
                    anchor_keys,
                    ids[offsets],
                    labels[offsets],
                    pack_matrix(vectors[offsets]),
                    min_scores,
                ]
                yield pa.record_batch(
                    columns, ["anchor", "own_id", "label", "vector", "floor"]
                )

    anchor_blocks = store.blocks.where("size(marked) > 0").select(
        "block", "lows", "marked", *CONTENT_COLUMNS
    )
    anchors = anchor_blocks.mapInArrow(
        extract_anchors,
        "anchor long, own_id long, label long, vector binary, floor long",
    )
    return anchors.withColumns(
        {"floors": F.array("floor"), "ceilings": F.array(F.lit(HIGHEST))}
    ).drop("floor")
