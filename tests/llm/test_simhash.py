from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from kinoptic.llm import queries
from kinoptic.llm.components import connected_components
from kinoptic.llm.hamming_trie import Trie
from kinoptic.llm.simhash import (
    drop_near_duplicates,
    group_near_duplicates,
    link_fingerprints,
)
from tests.llm.corpus import sort_rows, lowered, make_edge_case_rows, words_of


def reference_fingerprint(text):
    words = words_of(lowered(text))
    shingles = (
        [" ".join(words[start : start + 4]) for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def brute_force_components(fingerprints, max_distance=4):
    """Label each fingerprint with the lowest index in its connected component, comparing all pairs."""
    values = np.array(fingerprints, np.uint64)
    adjacency = np.bitwise_count(values[:, None] ^ values) <= max_distance
    labels = np.arange(len(values))
    while not np.array_equal(
        propagated := np.where(adjacency, labels, len(values)).min(axis=1), labels
    ):
        labels = propagated
    return labels.tolist()


def expected_groups(rows):
    fingerprints = [reference_fingerprint(row[1]) for row in rows]
    labels = brute_force_components(fingerprints)
    members = {}
    for label, row in zip(labels, rows):
        members.setdefault(label, []).append(row[0])
    group_ids = {
        label: min(set(ids) - {None}, default=None) for label, ids in members.items()
    }
    labelled_rows = zip(rows, fingerprints, labels)
    return [
        (row[0], f"{value:016x}", group_ids[label], len(members[label]))
        for row, value, label in labelled_rows
    ]


def generate_fingerprint_chains(n_values):
    """Generate fingerprints by flipping up to seven bits of earlier ones, producing many chains and near misses."""
    rng = np.random.default_rng(0)
    values = [0, 2**64 - 1, 0x9E3779B97F4A7C15]
    while len(values) < n_values:
        flipped_bits = rng.choice(64, rng.integers(1, 8), replace=False).tolist()
        values.append(
            values[rng.integers(len(values)) // rng.choice([1, 200])]
            ^ sum(1 << bit for bit in flipped_bits)
        )
    return np.unique(np.array(values, np.uint64))


def test_trie_join_finds_each_close_pair_once():
    paths = generate_fingerprint_chains(1500)
    pairs = [
        sorted(pair)
        for a, b in Trie(paths).close_pairs(np.full(65, 4))
        for pair in zip(a.tolist(), b.tolist())
    ]
    assert (
        sorted(pairs)
        == np.argwhere(
            np.triu(np.bitwise_count(paths[:, None] ^ paths) <= 4, 1)
        ).tolist()
    )


def test_connects_dense_component_without_enumerating_all_pairs():
    class PairCountingTrie(Trie):
        n_pairs = 0

        def close_pairs(self, *args):
            for a, b in super().close_pairs(*args):
                self.n_pairs += len(a)
                yield a, b

    # Each of these paths has 3,213 neighbours within Hamming distance 4.
    trie = PairCountingTrie(np.arange(1 << 17, dtype=np.uint64))
    assert not trie.components(np.full(65, 4)).any() and trie.n_pairs < 20 << 17


@pytest.mark.parametrize(
    ("max_distance", "most_leaves"), [(4, 1 << 19), (4, 200), (2, 100), (0, 100)]
)
def test_splitting_large_subtries_preserves_connectivity(
    spark, max_distance, most_leaves
):
    values = np.sort(generate_fingerprint_chains(1500).view(np.int64))
    edges = link_fingerprints(
        spark.createDataFrame(pa.table({"fingerprint": values})),
        max_distance,
        most_leaves,
    )
    roots = values[brute_force_components(values.view(np.uint64), max_distance)]
    assert dict(connected_components(edges).collect()) == {
        a: b for a, b in zip(values, roots) if a != b
    }


def test_connected_components_maps_long_chain_and_hub_to_minimum_node(spark):
    chain = np.random.default_rng(1).permutation(60).tolist()
    edges = [sorted(pair, reverse=True) for pair in zip(chain, chain[1:])] + [
        (9999, leaf) for leaf in range(100, 900)
    ]
    root_by_node = dict(
        connected_components(
            spark.createDataFrame(edges, "high long, low long")
        ).collect()
    )
    assert root_by_node == dict.fromkeys(range(1, 60), 0) | dict.fromkeys(
        [9999, *range(101, 900)], 100
    )


def test_query_matches_brute_force(spark, data_dir):
    expected = expected_groups(
        queries.read_table(spark, data_dir, "documents").collect()
    )
    assert sort_rows(
        queries.find_near_duplicates(spark, data_dir).collect()
    ) == sort_rows(expected)


def test_groups_edge_case_rows(odd_docs):
    assert sort_rows(group_near_duplicates(odd_docs).collect()) == sort_rows(
        expected_groups(make_edge_case_rows())
    )


def test_keeps_one_full_row_per_group_without_broadcast(odd_docs, as_if_large):
    deduped_df = drop_near_duplicates(odd_docs)
    groups = {
        (fingerprint, group_id)
        for _, fingerprint, group_id, _ in expected_groups(make_edge_case_rows())
    }
    assert Counter(row.doc_id for row in deduped_df.collect()) == Counter(
        group_id for _, group_id in groups
    )
    assert deduped_df.dtypes == odd_docs.dtypes


def test_empty_input_returns_no_rows(no_docs):
    assert (
        group_near_duplicates(no_docs).collect()
        == drop_near_duplicates(no_docs).collect()
        == []
    )
