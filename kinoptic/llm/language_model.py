"""Language-model scoring: train a causal self-attention model on a corpus and score every text with it.

The corpus is tokenised once into a table of token ids. Training is data-parallel and runs for one epoch:
texts are hash-partitioned into phases and, within a phase, into shards of a fixed target token count.
Each shard runs local SGD from the current weights, and the results are averaged at the end of the phase.
The model therefore depends on the texts and the training config, but not on file layout or cluster size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinoptic.llm.attention import AttentionModel, ModelConfig
from kinoptic.llm.frames import (
    CHUNK_SCHEMA,
    tree_sum_chunks,
    column,
    sum_batches,
    to_chunks,
)
from kinoptic.llm.subwords import SubwordTokenizer
from kinoptic.llm.text import RaggedArray, slice_batches, map_texts, split_words
from kinoptic.llm.word_counts import WORD_STATS_SCHEMA, count_words, compute_word_stats
from kinoptic.session import new_scratch_path, get_shuffle_partitions
from kinoptic.sources.parquet import write_and_read


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. Each phase uses twice the tokens of the previous one, at a lower learning rate."""

    shape: ModelConfig = ModelConfig()
    phases: int = 4
    shard_tokens: int = 1 << 20
    learning_rate: float = 0.03
    rate_decay: float = 0.7
    seed: int = 0


def score_documents(
    docs: DataFrame,
    is_training: Column,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    tokenizer_file: str | None = None,
    config: TrainingConfig = TrainingConfig(),
    max_broadcast_words: int = 1 << 19,
) -> DataFrame:
    """Train on the rows where ``is_training`` is true, and return one scored row for each row of ``docs``.

    ``score`` is the attention model's log10 probability of the text's ``n_subwords`` token ids, including the
    end-of-text token. ``base_score`` is its log10 probability under a unigram model with add-one smoothing, over
    ``n_tokens`` words and end tokens, of which ``n_known`` occur among the ``train_tokens`` training tokens.

    A null or empty text consists of the end token only, and long texts are never truncated. Duplicate rows are
    trained on and scored separately, null ids are passed through, and a null ``is_training`` is treated as false.
    Without training rows, all token ids are equally likely. Other columns are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select(
        column(id_col).alias("id"),
        column(text_col).alias("text"),
        F.coalesce(is_training, F.lit(False)).alias("training"),
    )
    tokenizer = SubwordTokenizer(spark, tokenizer_file)
    counts = count_words(texts, max_broadcast_words)
    frequent_words = counts.frequent
    vocab_size = tokenizer.n_ids + 1

    def encode_batch(batch: pa.Array) -> list:
        words, vocabulary = split_words(pc.ascii_lower(batch))
        ids = tokenizer.encode_words(words, vocabulary, end_id=vocab_size - 1)
        downcast_ids = RaggedArray(
            ids.values.astype(token_id_dtype(vocab_size)), ids.offsets
        )
        return [
            downcast_ids.to_binary(),
            *compute_word_stats(words, vocabulary, frequent_words.value),
        ]

    encoded = map_texts(
        texts, encode_batch, f"ids binary, {WORD_STATS_SCHEMA}", text_col="text"
    )
    shuffle_key = F.xxhash64(F.lit(config.seed), "id", "ids")
    encoded = encoded.withColumns(
        {"draw": shuffle_key, "row_no": F.monotonically_increasing_id()}
    )
    encoded = write_and_read(encoded, new_scratch_path(spark, "subword-ids"))

    model = fit_model(encoded.where("training"), vocab_size, config)
    scored = score_token_ids(
        encoded.select("row_no", "id", "ids"), model, vocab_size
    ).join(counts.finish(encoded), "row_no")
    train_tokens = F.lit(counts.n_tokens).cast("long").alias("train_tokens")
    return scored.select(
        F.col("id").alias(id_col),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "n_subwords",
    )


def token_id_dtype(vocab_size: int) -> str:
    """Return the NumPy dtype used to store token ids for a vocabulary of this size."""
    return "<u2" if vocab_size <= 1 << 16 else "<u4"


def fit_model(
    encoded: DataFrame, vocab_size: int, config: TrainingConfig = TrainingConfig()
) -> AttentionModel:
    """Train on all rows of ``ids`` (packed as :func:`token_id_dtype`), ordered by the shuffle key ``draw``."""

    def count_ids(batch: pa.RecordBatch) -> np.ndarray:
        return sum(
            np.bincount(ids.values, minlength=vocab_size)
            for ids in _iter_id_slices([batch], vocab_size)
        )

    id_counts = sum_batches(encoded.select("ids"), count_ids, (vocab_size,))
    model = AttentionModel(id_counts, config.shape, config.seed)
    n_buckets = 2**config.phases - 1
    for phase in range(config.phases):
        rows = encoded.where(
            F.pmod("draw", F.lit(n_buckets)).between(2**phase - 1, 2 ** (phase + 1) - 2)
        )
        n_shards = (
            int(id_counts.sum() * 2**phase / n_buckets) // config.shard_tokens + 1
        )
        model.weights = _run_local_sgd_round(
            rows,
            model,
            vocab_size,
            n_shards,
            config.learning_rate * config.rate_decay**phase,
        )
    return model


def score_token_ids(
    encoded: DataFrame, model: AttentionModel, vocab_size: int
) -> DataFrame:
    """Replace ``ids`` with their count, ``n_subwords``, and their log10 probability, ``score``."""
    broadcast_model = encoded.sparkSession.sparkContext.broadcast(model)

    def score_batch(batch: pa.Array) -> list:
        ids = RaggedArray.from_binary(batch, token_id_dtype(vocab_size))
        return [ids.lengths, ids.sums(broadcast_model.value.token_scores(ids))]

    return map_texts(
        encoded, score_batch, "n_subwords long, score double", text_col="ids"
    )


def _run_local_sgd_round(
    rows: DataFrame, model: AttentionModel, vocab_size: int, n_shards: int, lr: float
) -> np.ndarray:
    """Train each shard from the model's current weights, and average the results weighted by token count."""
    spark = rows.sparkSession
    broadcast_model = spark.sparkContext.broadcast(model)

    def train_shard(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        weights, n_tokens = broadcast_model.value.descend(
            _iter_id_slices(batches, vocab_size), lr, key[0].as_py()
        )
        yield to_chunks(np.append(weights, 1).astype(np.float64) * n_tokens)

    sharded = rows.select(
        F.pmod(F.xxhash64("draw"), F.lit(n_shards)).cast("int").alias("shard"),
        "draw",
        "ids",
    )
    partitioned = sharded.repartitionById(
        min(n_shards, get_shuffle_partitions(spark)), "shard"
    ).sortWithinPartitions("shard", "draw")
    total = tree_sum_chunks(
        partitioned.groupBy("shard").applyInArrow(train_shard, CHUNK_SCHEMA),
        len(model.weights) + 1,
        n_shards,
    )
    return (total[:-1] / total[-1]).astype(np.float32) if total[-1] else model.weights


def _iter_id_slices(
    batches: Iterator[pa.RecordBatch], vocab_size: int
) -> Iterator[RaggedArray]:
    return (
        RaggedArray.from_binary(batch["ids"], token_id_dtype(vocab_size))
        for batch in slice_batches(batches, "ids")
    )
