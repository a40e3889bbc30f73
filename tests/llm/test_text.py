import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kinoptic.llm.frames import tree_sum_chunks, deduplicate_labels, to_chunks
from kinoptic.llm.text import (
    RaggedArray,
    ascii_lower,
    first_words,
    slice_batches,
    split_words,
    text_or_empty,
    word_count,
)
from tests.llm.corpus import lowered, words_of


@settings(deadline=None)
@given(st.lists(st.text(" \t\n\x0b\x1c abé", max_size=12), min_size=1, max_size=6))
def test_splits_words_on_ascii_whitespace_only(texts):
    words, vocabulary = split_words(pa.array(["skipped", *texts])[1:])
    decoded = pa.ListArray.from_arrays(words.offsets, vocabulary.take(words.values))
    assert decoded.to_pylist() == list(map(words_of, texts))


def test_column_expressions_match_python_reference(odd_docs):
    text = text_or_empty("text")
    for raw, lower, n_words, prefix in odd_docs.select(
        "text", ascii_lower(text), word_count(text), first_words(text, F.lit(2))
    ).collect():
        assert (lower, n_words) == (lowered(raw), len(words_of(raw)))
        assert (raw or "").startswith(prefix) and words_of(prefix) == words_of(raw)[:2]


def test_ragged_array_round_trips_through_binary():
    rows = RaggedArray(np.arange(7, dtype="<u2"), np.array([0, 2, 2, 7]))
    decoded = RaggedArray.from_binary(rows.to_binary()[1:], "<u2")
    assert decoded.values.tolist() == [2, 3, 4, 5, 6] and decoded.lengths.tolist() == [
        0,
        5,
    ]


def test_slice_batches_does_not_split_texts():
    batch = pa.record_batch({"text": ["a" * 1_000_000, None, "b" * 9_000_000, "c"]})
    assert [batch_slice.num_rows for batch_slice in slice_batches([batch], "text")] == [
        2,
        1,
        1,
    ]


def test_drops_invalid_and_conflicting_labels(spark):
    labels = [(1, 1), (1, 1), (2, 0), (2, None), (3, 0), (3, 1), (4, 7), (None, 1)]
    assert dict(
        deduplicate_labels(
            spark.createDataFrame(labels, "k long, v int"), "k", "v"
        ).collect()
    ) == {1: 1, 2: 0}


def test_tree_sum_is_independent_of_aggregation_depth(spark):
    arrays = np.random.default_rng(0).integers(9, size=(20, 2, 3000)) * (
        np.arange(3000) > 2100
    )
    chunks = spark.createDataFrame(pa.Table.from_batches(map(to_chunks, arrays)))
    for n_arrays in (20, 10**7):
        np.testing.assert_array_equal(
            tree_sum_chunks(chunks, (2, 3000), n_arrays), arrays.sum(axis=0)
        )
