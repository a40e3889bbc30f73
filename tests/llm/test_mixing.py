from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from kinoptic.llm import queries
from kinoptic.llm.mixing import allocate_budget, assign_cyclic_weights, mix_corpus
from kinoptic.llm.sql import DOCUMENT_AND_SOURCE_SIZES
from tests.llm.corpus import sort_rows, make_edge_case_rows, run_corpus_sql, words_of


def compute_redistributed_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, targets = {
        source: 1 + i % 3 for i, source in enumerate(sorted_sources)
    }, {}
    while weights:
        budget_per_weight = (sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped = {
            source: 3 * sizes[source]
            for source in weights
            if budget_per_weight * weights[source] > 3 * sizes[source]
        }
        targets |= capped or {
            source: budget_per_weight * weight for source, weight in weights.items()
        }
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in targets
        }
    return targets


def sum_by_key(pairs):
    totals = Counter()
    for key, value in pairs:
        totals[key] += value
    return totals


def test_query_samples_each_source_to_exact_budget(spark, data_dir):
    mixed_df = queries.mix_sources(spark, data_dir)
    assert "Python" not in mixed_df._jdf.queryExecution().executedPlan().toString()
    sort_key = F.xxhash64(F.lit(0), "doc_id")
    rows = mixed_df.withColumn(
        "through", F.sum("size").over(Window.partitionBy("source").orderBy(sort_key))
    ).collect()
    assert sort_rows(row[:3] for row in rows) == sort_rows(
        run_corpus_sql(DOCUMENT_AND_SOURCE_SIZES, data_dir)
    )
    targets = compute_redistributed_targets(
        sum_by_key((row.source, row.size) for row in rows)
    )
    for row in rows:
        epochs, remainder = divmod(int(row.target + 0.5), row.source_size)
        assert row.target == pytest.approx(targets[row.source])
        assert row.taken == epochs * row.size + min(
            max(remainder - (row.through - row.size), 0), row.size
        )


def test_mixing_edge_case_rows_meets_capped_targets_and_preserves_columns(odd_docs):
    mixed_df = mix_corpus(
        odd_docs, assign_cyclic_weights(odd_docs), length_col="n_chars"
    )
    rows = mixed_df.collect()
    assert mixed_df.dtypes == odd_docs.dtypes and {row.size for row in rows} == {"mine"}
    targets = compute_redistributed_targets(
        sum_by_key((row[3], len(words_of(row[1]))) for row in make_edge_case_rows())
    )
    assert sum_by_key((row.source, len(words_of(row.text))) for row in rows) == Counter(
        targets
    )
    [truncated] = [
        row
        for row in rows
        if row.text not in {original[1] for original in make_edge_case_rows()}
    ]
    assert truncated.doc_id == 23 and truncated.n_chars == len(truncated.text)


def test_duplicate_rows_at_cutoff_are_counted_individually_without_broadcast(
    spark, as_if_large
):
    docs = spark.range(600).selectExpr(
        "cast(null as long) as doc_id", "array('a', 'a', 'b', 'c')[id % 4] as source"
    )
    weights_df = spark.createDataFrame(
        [("a", 2.0), ("b", 5.0), ("unused", 9.0)], "source string, weight double"
    )
    rows = allocate_budget(docs, weights_df, F.lit(10), share=0.5).collect()
    assert sum_by_key((row.row.source, row.taken) for row in rows) == {
        "a": 857,
        "b": 2143,
        "c": 0,
    }
    assert sorted(row.part for row in rows if row.part) == [3, 7]


def test_empty_input_or_blank_text_returns_no_rows(odd_docs, no_docs):
    for docs in (no_docs, odd_docs.where("doc_id in (20, 21, 22)")):
        assert mix_corpus(docs, assign_cyclic_weights(docs)).collect() == []
