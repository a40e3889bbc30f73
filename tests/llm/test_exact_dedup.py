import hashlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from kinoptic.llm import queries
from kinoptic.llm.exact_dedup import (
    drop_duplicates,
    mark_duplicates,
    split_duplicate_candidates,
)
from kinoptic.llm.sql import EXACT_DUPLICATES
from tests.llm.corpus import sort_rows, lowered, make_edge_case_rows, run_corpus_sql


def group_duplicates(rows):
    groups = {}
    for doc_id, text, *_ in rows:
        groups.setdefault(
            hashlib.sha256(lowered(text).encode()).hexdigest(), []
        ).append(doc_id)
    return groups


def max_doc_id(ids):
    return max((doc_id for doc_id in ids if doc_id is not None), default=None)


def test_query_matches_reference_sql(spark, data_dir):
    actual = queries.find_exact_duplicates(spark, data_dir).collect()
    assert sort_rows(actual) == sort_rows(run_corpus_sql(EXACT_DUPLICATES, data_dir))


@pytest.mark.parametrize("most_blocks", [1, 1 << 20])
def test_marks_edge_case_duplicates_regardless_of_filter_size(odd_docs, most_blocks):
    groups = group_duplicates(make_edge_case_rows())
    rows = mark_duplicates(odd_docs, most_blocks=most_blocks).collect()
    expected = [
        (doc_id, max_doc_id(ids), len(ids), digest)
        for digest, ids in groups.items()
        for doc_id in ids
    ]
    assert sort_rows((*row[:3], row.text_sha256) for row in rows) == sort_rows(expected)
    assert Counter((row.text_sha256, row.doc_id) for row in rows if row.kept) == {
        (digest, max_doc_id(ids)): 1 for digest, ids in groups.items()
    }


def test_drop_duplicates_keeps_one_full_row_per_text_without_python_udfs(odd_docs):
    deduped_df = drop_duplicates(odd_docs)
    assert group_duplicates(deduped_df.collect()) == {
        digest: [max_doc_id(ids)]
        for digest, ids in group_duplicates(make_edge_case_rows()).items()
    }
    assert (
        deduped_df.dtypes == odd_docs.dtypes
        and "Python" not in deduped_df._jdf.queryExecution().executedPlan().toString()
    )


def test_all_duplicates_are_candidates_and_most_unique_rows_skip_shuffle(spark):
    value_expr = "case when id < 10000 then -1 when id < 11000 then id div 2 when id < 11300 then id div 3 else id end"
    df = spark.range(30_000).select(
        "id", F.sha2(F.expr(f"string({value_expr})"), 256).alias("digest")
    )
    unique_df, candidates_df = split_duplicate_candidates(df)
    n_unique, min_unique_id = (
        unique_df.where("id != 11000 and id != 11299")
        .agg(F.count("*"), F.min("id"))
        .first()
    )
    assert (
        min_unique_id >= 11_300
        and n_unique > 0.95 * 18_700
        and unique_df.count() + candidates_df.count() == 30_000
    )
    assert (
        "Exchange hashpartitioning"
        not in unique_df._jdf.queryExecution().executedPlan().toString()
    )


def test_empty_input_returns_no_rows(no_docs):
    assert (
        mark_duplicates(no_docs).collect() == drop_duplicates(no_docs).collect() == []
    )
