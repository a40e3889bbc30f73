"""Exact corpus word counts, and the add-one smoothed unigram model used as a language model baseline.

The vocabulary is unbounded, so it stays in a table. Only the most frequent words are broadcast.
All other words are looked up with a join, which therefore has no hot keys to cause skew.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinoptic.llm.text import (
    RaggedArray,
    to_numpy_mask,
    slice_batches,
    lookup_indices,
    hash_long_keys,
    split_words,
)
from kinoptic.session import new_scratch_path
from kinoptic.sources.parquet import write_and_read
from kinoptic.tasks import ship_package

WORD_STATS_SCHEMA = (
    "n_tokens long, n_known long, log_counts double, rare_words array<string>"
)
_MAX_PENDING_WORDS = 1 << 20


@dataclass(frozen=True)
class WordCounts:
    """Word frequencies in the training texts. Each text also contributes one end token."""

    frequent: Broadcast[pa.Table]
    rare: DataFrame
    n_texts: int
    n_tokens: int
    n_distinct: int

    def finish(self, stats_df: DataFrame) -> DataFrame:
        """Aggregate stored word stats into ``row_no``, ``n_tokens``, ``n_known`` and ``base_score``.

        ``stats_df`` holds the output of :func:`compute_word_stats`.
        """
        occurrences = stats_df.select(
            "row_no", F.explode("rare_words").alias("word")
        ).join(self.rare, "word")
        rare = occurrences.selectExpr(
            "row_no",
            "0L as n_tokens",
            "1L as n_known",
            "log10(count + 1) as log_counts",
        )
        grouped = rare.unionByName(stats_df.select(*rare.columns)).groupBy("row_no")
        n_tokens = F.sum("n_tokens")
        log_counts = F.sum("log_counts") + math.log10(self.n_texts + 1)
        return grouped.agg(
            n_tokens.alias("n_tokens"),
            (F.sum("n_known") + min(self.n_texts, 1)).alias("n_known"),
            (
                log_counts - n_tokens * math.log10(self.n_tokens + self.n_distinct + 1)
            ).alias("base_score"),
        )


def count_words(texts: DataFrame, max_broadcast_words: int) -> WordCounts:
    """Count the ASCII-lowercased words in ``text`` for rows where ``training`` is true."""
    spark = texts.sparkSession
    ship_package(spark)
    partials = texts.select("text", "training").mapInArrow(
        _count_partition, "word string, count long, uses long"
    )
    # Bucket words by their frequency across all texts, since held-out texts also go through the join.
    band = F.floor(8 * F.log2(F.sum("uses"))).alias("band")
    # Counts are already pre-aggregated per partition, so repartition first to skip a redundant map-side combine.
    counts = (
        partials.repartition("word")
        .groupBy("word")
        .agg(F.sum("count").alias("count"), band)
    )
    counts = write_and_read(counts, new_scratch_path(spark, "word-counts"))

    band_stats = (
        counts.groupBy("band")
        .agg(F.count("*"), F.sum("count"), F.count_if(F.col("count") > 0))
        .collect()
    )
    band_ids, n_words, n_tokens, n_known = (
        np.array(sorted(band_stats, reverse=True), np.int64).reshape(-1, 4).T
    )
    is_rare = F.col("band") <= int(
        band_ids[np.cumsum(n_words) > max_broadcast_words].max(initial=-1)
    )
    frequent = counts.where(~is_rare).select("word", "count").toArrow().combine_chunks()
    n_texts = texts.where("training").count()
    return WordCounts(
        spark.sparkContext.broadcast(frequent),
        counts.where(is_rare & (F.col("count") > 0)).select("word", "count"),
        n_texts,
        int(n_tokens.sum()) + n_texts,
        int(n_known.sum()) + min(n_texts, 1),
    )


def compute_word_stats(
    words: RaggedArray, vocabulary: pa.Array, frequent: pa.Table
) -> list:
    """Return the :data:`WORD_STATS_SCHEMA` columns: token count, sums over frequent words, and remaining words."""
    keys = hash_long_keys(vocabulary)
    indices = lookup_indices(keys, frequent["word"])
    counts = np.append(frequent["count"].to_numpy(), 0)[indices]
    rare = words.where((indices < 0)[words.values])
    return [
        words.lengths + 1,
        words.sums((counts > 0)[words.values]).astype(np.int64),
        words.sums(np.log10(counts + 1)[words.values]),
        pa.ListArray.from_arrays(rare.offsets, keys.take(rare.values)),
    ]


def _count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the words in a partition, flushing partial counts when the buffer exceeds ``_MAX_PENDING_WORDS``."""
    pending = pa.array([], pa.string())
    counts = np.zeros((2, 0), np.int64)
    for batch in slice_batches(batches, "text"):
        words, vocabulary = split_words(pc.ascii_lower(batch["text"].fill_null("")))
        keys = hash_long_keys(vocabulary)
        train_words = words.values[
            np.repeat(to_numpy_mask(batch["training"]), words.lengths)
        ]
        batch_counts = np.stack(
            [
                np.bincount(values, minlength=len(keys))
                for values in (train_words, words.values)
            ]
        )
        indices = lookup_indices(keys, pending)
        counts[:, indices[indices >= 0]] += batch_counts[:, indices >= 0]
        is_new = (indices < 0) & (batch_counts[1] > 0)
        pending = pa.concat_arrays([pending, keys.filter(is_new)])
        counts = np.hstack([counts, batch_counts[:, is_new]])
        if len(pending) > _MAX_PENDING_WORDS:
            yield pa.record_batch([pending, *counts], ["word", "count", "uses"])
            pending, counts = pending[:0], counts[:, :0]
    yield pa.record_batch([pending, *counts], ["word", "count", "uses"])
