"""Pack tokenised documents into fixed-capacity sequences, splitting only documents that exceed the capacity.

Spark computes a histogram of piece lengths, :mod:`kinoptic.llm.bin_plan` bin-packs that histogram for the whole
corpus at once, and Spark assigns each piece a slot based on its rank among the pieces of the same length.
"""

from __future__ import annotations

import itertools
import math
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinoptic.llm.bin_plan import plan_bins
from kinoptic.llm.frames import column, pack_row
from kinoptic.llm.subwords import SubwordTokenizer
from kinoptic.llm.text import RaggedArray, flat_map_texts, lengths_to_offsets
from kinoptic.operators.ordering import with_position
from kinoptic.session import new_scratch_path
from kinoptic.sources.parquet import write_and_read

DEFAULT_CAPACITY = 2048
_PIECE_FIELDS = "piece int, start long, length long, ids binary"
_PLAN_COLUMNS = [
    "length",
    "first_rank",
    "last_rank",
    "first_bin",
    "per_bin",
    "first_offset",
    "n_alike",
    "stride",
]


def split_into_pieces(
    docs: DataFrame,
    *,
    capacity: int = DEFAULT_CAPACITY,
    end_id: int = 0,
    tokenizer_file: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenise each text, append ``end_id``, and split it into pieces of ``capacity`` tokens plus any remainder.

    Each piece has its document's id, ``piece`` (zero-based), ``start``, ``length`` and ``ids``, encoded as
    little-endian uint32. A null or empty text yields only ``end_id``. Duplicate rows each produce their own
    pieces, null ids are preserved, other columns are ignored, and empty input gives empty output.
    """
    tokenizer = SubwordTokenizer(docs.sparkSession, tokenizer_file)

    def tokenize_and_split(texts: pa.Array) -> tuple[np.ndarray, list]:
        token_ids = tokenizer.encode(texts.fill_null(""), end_id)
        n_pieces = -(-token_ids.lengths // capacity)
        doc_indices = np.repeat(np.arange(len(token_ids)), n_pieces)
        piece_indices = (
            np.arange(len(doc_indices)) - lengths_to_offsets(n_pieces)[doc_indices]
        )
        lengths = np.minimum(
            token_ids.lengths[doc_indices] - piece_indices * capacity, capacity
        )
        token_bytes = RaggedArray(
            token_ids.values, lengths_to_offsets(lengths)
        ).to_binary()
        return doc_indices, [
            piece_indices.astype(np.int32),
            piece_indices * capacity,
            lengths,
            token_bytes,
        ]

    return flat_map_texts(
        docs.select(column(id_col), column(text_col)),
        tokenize_and_split,
        _PIECE_FIELDS,
        text_col=text_col,
    )


def pack_pieces(
    pieces: DataFrame, *, capacity: int = DEFAULT_CAPACITY, length_col: str = "length"
) -> DataFrame:
    """Add ``sequence_id`` and ``offset``, both contiguous from 0, replacing any existing columns with those names.

    Pieces of equal length are ordered by a hash of their columns, so the result does not depend on
    partitioning. Duplicate pieces each get their own slot, spread far apart among the pieces of that length.
    Raises ``ValueError`` if a length is null, below 1 or above ``capacity``.
    """
    df = pieces.select(
        pack_row(pieces, ["sequence_id", "offset"]),
        column(length_col).cast("long").alias("length"),
    )
    sort_keys = {
        "draw": F.xxhash64(F.col("row").cast("string")),
        "row_no": F.monotonically_increasing_id(),
    }
    # Materialise as Parquet so that column pruning skips the token ids when counting and ranking.
    df = write_and_read(
        df.withColumns(sort_keys), new_scratch_path(pieces.sparkSession, "pieces")
    )
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(df.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces do not have a length from 1 to {capacity}"
        )

    plan_rows, n_assigned = [], Counter()
    for run in plan_bins(histogram, capacity):
        first_rank = n_assigned[run.length]
        n_assigned[run.length] += run.n_bins * run.per_bin
        rank_range = (first_rank, n_assigned[run.length] - 1)
        n_pieces = histogram[run.length]
        plan_rows.append(
            (
                run.length,
                *rank_range,
                run.first_bin,
                run.per_bin,
                run.offset,
                n_pieces,
                _coprime_stride(n_pieces),
            )
        )
    plan = pa.table(
        list(np.array(plan_rows, np.int64).reshape(-1, len(_PLAN_COLUMNS)).T),
        _PLAN_COLUMNS,
    )

    rank_options = {
        "order_by": ["draw", "row_no"],
        "partition_by": ["length"],
        "n_rows": n_assigned.total(),
    }
    ranked_df = with_position(df.drop("row"), **rank_options)
    candidates_df = ranked_df.join(
        F.broadcast(pieces.sparkSession.createDataFrame(plan)), "length"
    )
    permuted_df = candidates_df.withColumn(
        "position", F.expr("bigint(position::decimal(19, 0) * stride % n_alike)")
    )
    assignments_df = permuted_df.where(
        "position between first_rank and last_rank"
    ).selectExpr(
        "row_no",
        "first_bin + (position - first_rank) div per_bin as sequence_id",
        "first_offset + (position - first_rank) % per_bin * length as offset",
    )
    return df.join(assignments_df, "row_no").select("row.*", "sequence_id", "offset")


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Concatenate packed pieces into rows of ``sequence_id``, ``ids`` and the start ``offsets`` of the pieces."""
    parts_df = packed_df.groupBy("sequence_id").agg(
        F.array_sort(F.collect_list(F.struct("offset", "ids"))).alias("parts")
    )
    token_ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    return parts_df.select(
        "sequence_id", token_ids.alias("ids"), F.col("parts.offset").alias("offsets")
    )


def _coprime_stride(n: int) -> int:
    """Return a stride coprime to ``n``, close to ``n`` over the golden ratio so that nearby ranks map far apart."""
    return next(
        stride
        for stride in itertools.count(int(0.618034 * n))
        if math.gcd(stride, n) == 1
    )
