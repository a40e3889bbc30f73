import os
import zlib
from collections import Counter
from functools import cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from kinoptic.llm import queries
from kinoptic.llm.bin_plan import best_fit_decreasing, plan_bins, reduce_by_dominance
from kinoptic.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from tests.llm.corpus import sort_rows, make_edge_case_rows

LENGTHS = st.lists(st.integers(1, 30), max_size=10) | st.lists(
    st.integers(7, 17), max_size=10
)


def get_tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def fewest_bins(lengths, room=0):
    """Return the minimum number of bins of capacity 30 by trying every ordering of the pieces."""
    remaining = {
        length: lengths[:i] + lengths[i + 1 :] for i, length in enumerate(lengths)
    }
    bin_counts = (
        fewest_bins(rest, room - n) if n <= room else 1 + fewest_bins(rest, 30 - n)
        for n, rest in remaining.items()
    )
    return min(bin_counts, default=0)


def check_bin_fills(placements):
    """Assert that the (bin, offset, length) placements are contiguous and return the sorted bin fill levels."""
    fills = Counter()
    for bin_id, offset, length in sorted(placements):
        assert offset == fills[bin_id]
        fills[bin_id] += length
    assert list(fills) == list(range(len(fills)))
    return sorted(fills.values())


def expand_placements(runs):
    return [
        (run.first_bin + i, run.offset + slot * run.length, run.length)
        for run in runs
        for i in range(run.n_bins)
        for slot in range(run.per_bin)
    ]


def reference_chunks(rows):
    tokenizer = Tokenizer.from_file(get_tokenizer_path("word_bpe_49k.json"))
    for doc_id, text, *_ in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for chunk_index, start in enumerate(range(0, len(token_ids), 2048)):
            yield doc_id, chunk_index, start, len(
                token_ids[start : start + 2048]
            ), token_ids[start : start + 2048].tobytes()


@settings(max_examples=300, deadline=None)
@given(LENGTHS)
def test_dominance_reduction_preserves_optimal_bin_count(lengths):
    fixed_bins, remaining = reduce_by_dominance(Counter(lengths), 30)
    n_fixed = sum(count for _, count in fixed_bins)
    assert n_fixed + fewest_bins(tuple(sorted(remaining.elements()))) == fewest_bins(
        tuple(sorted(lengths))
    )
    placements = expand_placements(plan_bins(Counter(lengths), 30))
    assert (
        sorted(length for *_, length in placements) == sorted(lengths)
        and max(check_bin_fills(placements), default=0) <= 30
    )


def test_dominance_reduction_fixes_singles_pairs_and_triples():
    fixed_bins = [([99], 1), ([70, 30], 2), ([60, 35], 1)]
    assert reduce_by_dominance({99: 1, 70: 2, 30: 2, 60: 1, 35: 1}, 100) == (
        fixed_bins,
        {},
    )
    assert reduce_by_dominance({40: 1, 31: 1, 28: 1}, 100) == ([([40, 31, 28], 1)], {})
    assert reduce_by_dominance({10: 50}, 100) == ([], {10: 50})


@settings(deadline=None)
@given(st.lists(st.integers(1, 30), max_size=200))
def test_grouped_best_fit_matches_naive_best_fit(lengths):
    fills = []
    for length in sorted(lengths, reverse=True):
        best_fill = max((fill for fill in fills if fill + length <= 30), default=0)
        fills = [
            *(Counter(fills) - Counter([best_fill])).elements(),
            best_fill + length,
        ]
    assert check_bin_fills(
        expand_placements(best_fit_decreasing(Counter(lengths), 30))
    ) == sorted(fills)


def test_bin_plan_stays_compact_for_a_trillion_pieces():
    counts = np.random.default_rng(0).integers(1, 10**9, 2048).tolist()
    runs = plan_bins(dict(enumerate(counts, 1)), 2048)
    assert len(runs) < 50_000 and sum(run.n_bins * run.per_bin for run in runs) == sum(
        counts
    )


def test_query_packs_token_ids_with_minimal_padding(spark, data_dir):
    rows = queries.pack_sequences(spark, data_dir).collect()
    chunks = reference_chunks(
        queries.read_table(spark, data_dir, "documents").collect()
    )
    assert sort_rows(row[:5] for row in rows) == sort_rows(
        (*chunk[:4], zlib.crc32(chunk[4])) for chunk in chunks
    )
    fills = check_bin_fills((row.sequence_id, row.offset, row.length) for row in rows)
    assert fills[-1] <= 2048 and len(fills) <= 1.005 * sum(fills) / 2048 + 1


def test_edge_case_rows_round_trip_through_packing(odd_docs, as_if_large):
    packed_df = pack_pieces(
        split_into_pieces(odd_docs).selectExpr(
            "*", "'mine' as offset", "'mine' as position"
        )
    )
    rows = packed_df.collect()
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    unpacked = [
        (
            *row[:4],
            sequences[row.sequence_id][4 * row.offset : 4 * (row.offset + row.length)],
        )
        for row in rows
    ]
    assert sort_rows(unpacked) == sort_rows(reference_chunks(make_edge_case_rows()))
    assert (
        check_bin_fills((row.sequence_id, row.offset, row.length) for row in rows)[-1]
        == 2048
    )


def test_duplicate_documents_are_packed_into_different_sequences(spark):
    rows = pack_pieces(
        spark.range(1200).selectExpr("id % 400 as doc_id", "256 as length")
    ).collect()
    assert len({(row.doc_id, row.sequence_id) for row in rows}) == 1200
    assert (
        check_bin_fills((row.sequence_id, row.offset, row.length) for row in rows)
        == [2048] * 150
    )


def test_empty_input_returns_no_rows_and_invalid_arguments_raise(spark, no_docs):
    assert pack_pieces(split_into_pieces(no_docs)).collect() == []
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(spark.createDataFrame([(None,), (5,), (2049,)], "length int"))
    with pytest.raises(ValueError, match="encodes white space"):
        split_into_pieces(
            no_docs, tokenizer_file=get_tokenizer_path("byte_bpe_50k.json")
        )
