from collections import Counter

import corpus_pipeline
from kinoptic.llm import queries
from kinoptic.plans.outputs import get_latest_output_path
from tests.llm.corpus import sort_rows, lowered, words_of
from tests.llm.test_mixing import compute_redistributed_targets, sum_by_key
from tests.llm.test_simhash import expected_groups


def count_doc_ids(rows):
    return Counter(row.doc_id for row in rows)


def test_each_stage_processes_full_output_of_previous_stage(spark, data_dir, tmp_path):
    pieces = corpus_pipeline.run(spark, data_dir, output_dir=str(tmp_path)).collect()
    stage_dfs = [
        spark.read.parquet(f"{get_latest_output_path(spark, str(tmp_path))}/{name}")
        for name, _ in corpus_pipeline.STAGES
    ]
    assert [df.dtypes for df in stage_dfs[:-1]] == [
        queries.read_table(spark, data_dir, "documents").dtypes
    ] * 4
    filtered, exact_deduped, near_deduped, mixed = (
        df.collect() for df in stage_dfs[:-1]
    )

    labels = queries.read_table(spark, data_dir, "labels").collect()
    filtered_ids = count_doc_ids(filtered)
    assert sum(
        (row.doc_id in filtered_ids) != row.quality for row in labels
    ) <= 0.01 * len(labels)
    assert count_doc_ids(exact_deduped) == Counter(
        {lowered(row.text): row.doc_id for row in sorted(filtered)}.values()
    )
    assert count_doc_ids(near_deduped) == Counter(
        {group_id for _, _, group_id, _ in expected_groups(exact_deduped)}
    )
    assert len(filtered) > len(exact_deduped) > len(near_deduped)
    targets = compute_redistributed_targets(
        sum_by_key((row.source, len(words_of(row.text))) for row in near_deduped)
    )
    budgets = {source: int(target + 0.5) for source, target in targets.items()}
    assert sum_by_key((row.source, len(words_of(row.text))) for row in mixed) == budgets
    assert count_doc_ids(
        piece for piece in pieces if piece.piece == 0
    ) == count_doc_ids(mixed)
    assert all(
        len(piece.ids) == 4 * piece.length <= 4 * (2048 - piece.offset)
        for piece in pieces
    )


def collect_stage_outputs(spark, docs, data_dir):
    docs.write.parquet(f"{data_dir}/documents.parquet")
    docs.selectExpr("doc_id", "1 as quality").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    corpus_pipeline.run(spark, str(data_dir), output_dir=f"{data_dir}/out")
    output_path = get_latest_output_path(spark, f"{data_dir}/out")
    return [
        spark.read.parquet(f"{output_path}/{name}").collect()
        for name, _ in corpus_pipeline.STAGES
    ]


def test_all_stages_handle_edge_case_rows(spark, odd_docs, tmp_path):
    filtered, exact_deduped, near_deduped, mixed, pieces = collect_stage_outputs(
        spark, odd_docs, tmp_path
    )
    assert sort_rows(filtered) == sort_rows(odd_docs.collect())
    assert sorted(lowered(row.text) for row in exact_deduped) == sorted(
        {lowered(row.text) for row in filtered}
    )
    assert (
        set(map(repr, near_deduped)) < set(map(repr, exact_deduped))
        and sum(not words_of(row.text) for row in near_deduped) == 1
    )
    targets = compute_redistributed_targets(
        sum_by_key((row.source, len(words_of(row.text))) for row in near_deduped)
    )
    words_by_source = sum_by_key((row.source, len(words_of(row.text))) for row in mixed)
    assert all(
        words_by_source.get(source, 0) == int(target + 0.5)
        for source, target in targets.items()
    )
    assert mixed and count_doc_ids(
        piece for piece in pieces if piece.piece == 0
    ) == count_doc_ids(mixed)


def test_all_stages_handle_empty_input(spark, no_docs, tmp_path):
    assert collect_stage_outputs(spark, no_docs, tmp_path) == [[]] * 5
