"""Toxicity scoring for text normalised by :mod:`kinoptic.llm.deobfuscation`.

The scorer is a noisy-OR model over a lexicon of words and word prefixes, learned from labels: each term in a
text may independently make it toxic. A few insults therefore count as much in a long text as in a short
one, and a harmless word gains no weight from texts whose label an insult already explains.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinoptic.llm.deobfuscation import (
    CharacterModel,
    fit_character_model,
    deobfuscate_texts,
)
from kinoptic.llm.frames import column, deduplicate_labels, sum_batches
from kinoptic.llm.text import (
    RaggedArray,
    slice_batches,
    map_texts,
    lengths_to_offsets,
    hash_long_keys,
    split_words,
)
from kinoptic.session import checkpoint, new_scratch_path
from kinoptic.sources.parquet import write_and_read

MAX_EXAMPLES = 100_000
_STEM_LENGTHS = (4, 5, 6, 7)
_MAX_OCCURRENCES_PER_WORD = 3
# A single task processes this many (text, term) pairs in less time than it takes to launch a job.
_HITS_PER_TASK = 1 << 22
# Prior: every term gets about one pseudo-occurrence in clean texts; significant terms also get a toxic pseudocount.
_WORD_PENALTY, _STEM_PENALTY = 1.0, 1.2
_SIGNIFICANT_LOG_RATIO, _PRIOR_BLAME = 8.0, 0.25
# Typical number of significant terms in a toxic text. Far more indicate repeated wording, as in near-duplicates.
_TYPICAL_SIGNIFICANT_TERMS = 30
_ITERATIONS = 300
_LEAST_STEP = 0.125
_TOLERANCE = 1e-4
_LEAST_WEIGHT = 1e-3


@dataclass(frozen=True)
class ToxicityModel:
    """Noisy-OR model in which a text is non-toxic with probability ``exp(-background - sum of term weights)``.

    A term is a word, or a word prefix followed by ``*``. Each word counts at most three times per text.
    """

    characters: CharacterModel
    terms: pa.Array
    weights: np.ndarray
    background: float

    def __call__(self, texts: pa.Array) -> np.ndarray:
        matches, counts = _match_lexicon(
            *self.characters.restore_words(texts), self.terms
        ).distinct()
        return -np.expm1(
            -self.background - matches.sums(self.weights[matches.values] * counts)
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    most_examples: int = MAX_EXAMPLES,
) -> ToxicityModel:
    """Fit the character model on all texts, and the lexicon on a hash sample of at most ``most_examples`` labels.

    Labels are ignored if they are not 0 or 1, have a null id, or conflict with another label for the same id.
    Deobfuscated texts are deduplicated per label, since a duplicate adds no evidence, and the many words
    shared by near-duplicates get almost no prior pseudocount.
    If there are no toxic examples, the lexicon is empty and every score is 0.
    """
    char_model = fit_character_model(docs, text_col=text_col)
    sampled = F.broadcast(
        _sample_labels(
            checkpoint(deduplicate_labels(labels, id_col, label_col)), most_examples
        )
    )
    labelled = docs.select(
        column(id_col).alias("id"), column(text_col).alias("text")
    ).join(sampled, "id")
    deobfuscated = (
        deobfuscate_texts(labelled, char_model).select("restored", "label").distinct()
    )
    examples = write_and_read(
        deobfuscated, new_scratch_path(docs.sparkSession, "restored-examples")
    )
    n_examples, n_toxic = examples.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    if not n_toxic:
        return ToxicityModel(char_model, pa.array([], pa.string()), np.zeros(0), 0.0)

    toxic_rate = n_toxic / (n_examples + 1)
    terms, toxic, clean = (
        values.combine_chunks()
        for values in _select_candidate_terms(examples, toxic_rate).columns
    )
    matches = _match_toxic_examples(examples, terms)
    penalties = np.where(pc.ends_with(terms, "*"), _STEM_PENALTY, _WORD_PENALTY)
    pseudocounts = _prior_pseudocounts(toxic.to_numpy(), clean.to_numpy(), toxic_rate)
    weights, background = _fit_noisy_or(
        matches, clean.to_numpy() + penalties, pseudocounts, n_examples
    )
    keep_mask = weights > _LEAST_WEIGHT
    return ToxicityModel(
        char_model, terms.filter(keep_mask), weights[keep_mask], background
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, *, text_col: str = "text"
) -> DataFrame:
    """Replace the text column with ``score``, the probability that the text is toxic, without a shuffle.

    A score depends only on the full text, so duplicate texts get the same score. Null or empty texts get
    the background probability. Other columns pass through, except an existing ``score`` column. Empty
    input produces empty output.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(model)
    return map_texts(
        docs, lambda texts: [model_bc.value(texts)], "score double", text_col=text_col
    )


def _sample_labels(labels: DataFrame, most: int) -> DataFrame:
    """Return up to ``most`` labels with the smallest id hashes, prefiltering to keep the final sort small."""
    hashed = labels.withColumn("draw", F.xxhash64("id") / 2.0**64 + 0.5)
    prefiltered = hashed.where(F.col("draw") <= 2 * most / max(labels.count(), 1))
    return prefiltered.orderBy("draw", "id").limit(most).drop("draw")


def _extract_terms(vocabulary: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Return parallel arrays of word indices and terms, covering each word and its prefixes."""
    lengths = pc.utf8_length(vocabulary).to_numpy()
    word_ids = [
        np.arange(len(vocabulary)),
        *(np.flatnonzero(lengths >= n) for n in _STEM_LENGTHS),
    ]
    terms = [hash_long_keys(vocabulary)]
    for length, ids in zip(_STEM_LENGTHS, word_ids[1:]):
        terms.append(
            pc.binary_join_element_wise(
                pc.utf8_slice_codeunits(vocabulary.take(ids), 0, length), "*", ""
            )
        )
    return np.concatenate(word_ids), pa.concat_arrays(terms)


def _match_lexicon(
    words: RaggedArray, vocabulary: pa.Array, lexicon: pa.Array
) -> RaggedArray:
    """Return the ``lexicon`` indices of each text's terms, repeated once per counted occurrence."""
    word_ids, terms = _extract_terms(vocabulary)
    term_ids = pc.index_in(terms, value_set=lexicon).fill_null(-1).to_numpy()
    word_ids = word_ids[term_ids >= 0]
    term_ids = term_ids[term_ids >= 0]
    offsets = lengths_to_offsets(np.bincount(word_ids, minlength=len(vocabulary)))
    by_word = RaggedArray(term_ids[np.argsort(word_ids, kind="stable")], offsets)
    distinct, counts = words.where(by_word.lengths[words.values] > 0).distinct()
    capped = np.minimum(counts, _MAX_OCCURRENCES_PER_WORD)
    return RaggedArray(
        np.repeat(distinct.values, capped), lengths_to_offsets(capped)[distinct.offsets]
    ).expand(by_word)


def _select_candidate_terms(examples: DataFrame, toxic_rate: float) -> pa.Table:
    """Return the terms associated with toxic texts, sorted by term, with their ``toxic`` and ``clean`` counts."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "restored"):
            words, vocabulary = split_words(batch["restored"])
            distinct, counts = words.distinct()
            is_toxic = batch["label"].to_numpy()[distinct.owners]
            word_ids, terms = _extract_terms(vocabulary)
            class_counts = is_toxic, (1 - is_toxic) * np.minimum(
                counts, _MAX_OCCURRENCES_PER_WORD
            )
            toxic, clean = (
                np.bincount(distinct.values, count, len(vocabulary))[word_ids]
                for count in class_counts
            )
            grouped = pa.table(
                {"term": terms, "toxic": toxic, "clean": clean}
            ).group_by("term", use_threads=False)
            yield from grouped.aggregate(
                [("toxic", "sum"), ("clean", "sum")]
            ).to_batches()

    partials = examples.select("restored", "label").mapInArrow(
        count_terms, "term string, toxic_sum double, clean_sum double"
    )
    terms = partials.groupBy("term").agg(
        F.sum("toxic_sum").alias("toxic"), F.sum("clean_sum").alias("clean")
    )
    precision = F.try_divide("toxic", F.col("toxic") + F.col("clean"))
    candidates = terms.where((F.col("toxic") >= 2) & (precision > toxic_rate**0.5))
    return candidates.toArrow().sort_by("term")


def _match_toxic_examples(examples: DataFrame, candidates: pa.Array) -> DataFrame:
    """Materialise each toxic example's candidate term indices (``terms``) and occurrence counts (``uses``)."""
    candidates_bc = examples.sparkSession.sparkContext.broadcast(candidates)

    def match_terms(texts: pa.Array) -> list:
        hits, counts = _match_lexicon(
            *split_words(texts), candidates_bc.value
        ).distinct()
        return [
            pa.ListArray.from_arrays(hits.offsets, values.astype(np.int32))
            for values in (hits.values, counts)
        ]

    toxic = examples.where("label = 1").select("restored")
    matches = map_texts(
        toxic, match_terms, "terms array<int>, uses array<int>", text_col="restored"
    )
    return write_and_read(
        matches, new_scratch_path(examples.sparkSession, "toxic-hits")
    )


def _prior_pseudocounts(
    toxic: np.ndarray, clean: np.ndarray, toxic_rate: float
) -> np.ndarray:
    """Return pseudocounts that keep weight on almost exclusively toxic terms, even if they never occur alone."""
    precision = toxic / (toxic + clean)
    clean_ratio = np.maximum(1 - precision, 1e-9) / (1 - toxic_rate)
    log_likelihood_ratio = toxic * np.log(precision / toxic_rate) + clean * np.log(
        clean_ratio
    )
    return _PRIOR_BLAME * precision**4 * (log_likelihood_ratio > _SIGNIFICANT_LOG_RATIO)


def _fit_noisy_or(
    matches: DataFrame,
    clean_counts: np.ndarray,
    pseudocounts: np.ndarray,
    n_examples: int,
) -> tuple[np.ndarray, float]:
    """Maximise the concave log posterior with multiplicative updates. Clean texts contribute only as totals.

    The updates are expectation-maximisation steps, enlarged for frequent terms that would otherwise barely move.
    ``matches`` stays on the executors, and each iteration sums the gradient by partition. If the data fits in
    one task, the same computation runs there to avoid launching a job per iteration.
    """
    n_terms = len(clean_counts)

    def maximise(aggregate: Callable[[Callable, int], np.ndarray]) -> np.ndarray:
        uses, n_texts, n_effective = aggregate(
            partial(_aggregate_term_stats, pseudocounts > 0), 3 * n_terms
        ).reshape(3, n_terms)
        prior = np.append(pseudocounts * n_effective / np.maximum(n_texts, 1), 0)
        penalties = np.append(clean_counts, n_examples + 1 - n_toxic)
        step_sizes = np.maximum(
            penalties / (penalties + np.append(uses, n_toxic)), _LEAST_STEP
        )
        weights = np.full(n_terms + 1, 0.1)
        for _ in range(_ITERATIONS):
            ratios = (
                aggregate(partial(_log_likelihood_gradient, weights), n_terms + 1)
                + prior / weights
            ) / penalties
            weights, prev_weights = (
                np.maximum(weights * ratios.clip(0.01, 100) ** step_sizes, 1e-9),
                weights,
            )
            if (np.abs(weights - prev_weights) < _TOLERANCE * np.sqrt(weights)).all():
                break
        return weights

    def aggregate_partitions(compute: Callable, size: int) -> np.ndarray:
        return sum_batches(
            matches.coalesce(n_tasks),
            lambda batch: compute(*_unpack_term_counts(batch)),
            (size,),
        )

    def fit_in_single_task(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        unpacked = [_unpack_term_counts(batch) for batch in batches]
        fitted = maximise(
            lambda compute, size: sum(
                (compute(*batch) for batch in unpacked), np.zeros(size)
            )
        )
        yield pa.record_batch({"weight": fitted})

    n_toxic, n_matches = matches.agg(F.count("*"), F.sum(F.size("terms"))).first()
    n_tasks = math.ceil(n_matches / _HITS_PER_TASK)
    if n_tasks > 1:
        fitted = maximise(aggregate_partitions)
    else:
        coalesced = matches.coalesce(1).sortWithinPartitions("terms", "uses")
        fitted = (
            coalesced.mapInArrow(fit_in_single_task, "weight double")
            .toArrow()["weight"]
            .to_numpy()
        )
    return fitted[:-1], float(fitted[-1])


def _unpack_term_counts(batch: pa.RecordBatch) -> tuple[RaggedArray, np.ndarray]:
    offsets = lengths_to_offsets(batch["terms"].value_lengths().to_numpy())
    return (
        RaggedArray(batch["terms"].flatten().to_numpy(), offsets),
        batch["uses"].flatten().to_numpy(),
    )


def _aggregate_term_stats(
    is_significant: np.ndarray, terms: RaggedArray, uses: np.ndarray
) -> np.ndarray:
    """Return each term's occurrence count, text count and effective text count for a batch of toxic texts.

    The effective count scales the term's prior, and down-weights texts with unusually many significant terms.
    """
    excess_ratio = np.maximum(
        terms.sums(is_significant[terms.values]) / _TYPICAL_SIGNIFICANT_TERMS, 1
    )
    summands = uses, None, excess_ratio[terms.owners] ** -2.0
    return np.concatenate(
        [
            np.bincount(terms.values, summand, len(is_significant))
            for summand in summands
        ]
    )


def _log_likelihood_gradient(
    weights: np.ndarray, terms: RaggedArray, uses: np.ndarray
) -> np.ndarray:
    """Return the log-likelihood gradient for a batch of toxic texts. The last entry is for the background weight."""
    activations = weights[-1] + terms.sums(weights[terms.values] * uses)
    text_grads = np.exp(-activations) / -np.expm1(-activations)
    return np.append(
        np.bincount(terms.values, uses * text_grads[terms.owners], len(weights) - 1),
        text_grads.sum(),
    )
