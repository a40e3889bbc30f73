"""SimHash near-duplicate detection using a self-join of binary tries.

If two fingerprints differ in at most ``k`` bits and are split into ``k + 1`` blocks, there is a rotation in which
the first ``j`` blocks hold fewer than ``j`` differences, for every ``j``. So ``k + 1`` tries, one per
rotation, find every matching pair while their distance budget grows by only one per block. The first block must
match exactly, so each subtrie below it is an independent unit of work that Spark can distribute. A subtrie
too large for a task is split recursively on its remaining bits. Recall is exact at any scale.

Null texts and texts without words have fingerprint zero and are matched normally. Texts are not truncated.
Duplicate rows share a group, null ids are ignored when choosing a group's id, and empty input gives empty output.
"""

from __future__ import annotations

from functools import reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from kinoptic.llm.components import connected_components
from kinoptic.llm.frames import column, with_row_id, pack_row
from kinoptic.llm.hamming_trie import Trie, union_sets
from kinoptic.llm.text import map_texts, text_or_empty
from kinoptic.operators.joins import lookup_join, salted_join
from kinoptic.session import checkpoint, get_shuffle_partitions
from kinoptic.tasks import ship_package

MAX_LEAVES = 1 << 19
_HASH_SEED = 42
_MAX_SHINGLES_PER_BATCH = (1 << 16) - 1


def fingerprint(text: bytes, shingle_words: int = 4) -> int:
    """Return a text's SimHash as a signed integer: the bits that are set in over half of its shingle hashes."""
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(_HASH_SEED)), np.uint64
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _MAX_SHINGLES_PER_BATCH):
        bits = np.unpackbits(
            hashes[start : start + _MAX_SHINGLES_PER_BATCH].view(np.uint8)
        )
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).view(np.int64).item()


def group_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 4,
    max_distance: int = 4,
    id_col: str = "doc_id",
    text_col: str = "text",
    max_leaves: int = MAX_LEAVES,
) -> DataFrame:
    """Return the id, hex ``fingerprint``, ``component_id`` and ``group_size`` of every row.

    ``component_id`` is the smallest id in the row's connected component, where edges join fingerprints within
    Hamming distance ``max_distance``. Other columns of ``docs`` are ignored.
    """
    rows = docs.select(column(id_col).alias("id"), column(text_col).alias("text"))
    members = _with_component_roots(rows, shingle_words, max_distance, max_leaves)
    groups = members.groupBy("root").agg(
        F.min("id").alias("component_id"), F.count("*").alias("group_size")
    )
    hex_fingerprint = F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias(
        "fingerprint"
    )
    labelled = salted_join(members, groups, ["root"], spread_by=["row_no"])
    return labelled.select(
        F.col("id").alias(id_col), hex_fingerprint, "component_id", "group_size"
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 4,
    max_distance: int = 4,
    id_col: str = "doc_id",
    text_col: str = "text",
    max_leaves: int = MAX_LEAVES,
) -> DataFrame:
    """Deduplicate ``docs`` to exactly one row per group, keeping the row with the smallest id and all its columns."""
    row_key = F.struct(
        column(id_col).alias("id"),
        F.xxhash64(text_or_empty(text_col)).alias("text_hash"),
    ).alias("identity")
    texts = docs.select(row_key, column(text_col).alias("text"))
    members = _with_component_roots(texts, shingle_words, max_distance, max_leaves)
    min_key = F.min(F.struct(F.isnull("identity.id"), "identity"))["identity"]
    groups = (
        members.groupBy("root")
        .agg(min_key.alias("first"), F.count("*").alias("n"))
        .where("n > 1")
    )
    grouped = salted_join(members, groups, ["root"], spread_by=["row_no"])
    # Only keys to drop, and retained keys that occur more than once, need to be joined back to the documents.
    decisions = grouped.groupBy(
        "identity", F.expr("identity = first").alias("stays")
    ).count()
    decisions = checkpoint(decisions.where("not stays or count > 1").drop("count"))

    rows = docs.select(
        pack_row(docs), row_key, F.spark_partition_id().alias("partition")
    )
    flagged = lookup_join(
        rows, decisions, ["identity"], spread_by=["partition"], how="left"
    )
    passthrough_rows = flagged.where("stays is null").select("row.*")
    if decisions.where("stays").isEmpty():
        return passthrough_rows
    representative_row = F.min_by("row", F.xxhash64(F.col("row").cast("string"))).alias(
        "row"
    )
    return passthrough_rows.union(
        flagged.where("stays")
        .groupBy("identity")
        .agg(representative_row)
        .select("row.*")
    )


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int, max_leaves: int = MAX_LEAVES
) -> DataFrame:
    """Return edges (``high``, ``low``) with the same connected components as all pairs within ``max_distance``.

    Each task merges its pairs with union-find, and emits at most one edge per fingerprint instead of all pairs.
    """
    if not 0 <= max_distance < 32:
        raise ValueError("max_distance must be between 0 and 31")
    spark = fingerprints.sparkSession
    ship_package(spark)
    distinct = checkpoint(fingerprints.select("fingerprint").distinct())
    n_tasks = max(
        get_shuffle_partitions(spark),
        distinct.count() * (max_distance + 1) // MAX_LEAVES,
    )

    def join_tries(leaves: pa.Table) -> pa.Table:
        unique_fingerprints, nodes = np.unique(
            leaves["fingerprint"].to_numpy(), return_inverse=True
        )
        tries = leaves["trie"].to_numpy()
        paths = leaves["path"].to_numpy().view(np.uint64)
        root = np.arange(len(unique_fingerprints))
        order = np.lexsort([paths, tries])
        for rows in np.split(order, np.flatnonzero(np.diff(tries[order])) + 1):
            budget = _distance_budget(leaves["free"][rows[0]].as_py(), max_distance)
            union_sets(
                root, nodes[rows], nodes[rows][Trie(paths[rows]).components(budget)]
            )
        is_non_root = root != np.arange(len(unique_fingerprints))
        return pa.table(
            {
                "high": unique_fingerprints[is_non_root],
                "low": unique_fingerprints[root[is_non_root]],
            }
        )

    leaves = _assign_subtries(distinct, max_distance + 1, max_leaves)
    task_id = F.pmod(F.xxhash64("trie", "prefix"), F.lit(n_tasks)).cast("int")
    partitioned = (
        leaves.withColumn("task", task_id)
        .drop("prefix")
        .repartitionById(n_tasks, "task")
    )
    return partitioned.groupBy("task").applyInArrow(join_tries, "high long, low long")


def _with_component_roots(
    rows: DataFrame, shingle_words: int, max_distance: int, max_leaves: int
) -> DataFrame:
    """Replace ``text`` with ``row_no``, ``fingerprint`` and ``root``, the smallest fingerprint in the component."""

    def compute_fingerprints(texts: pa.Array) -> list:
        return [
            [
                fingerprint(text, shingle_words)
                for text in texts.cast(pa.large_binary()).to_pylist()
            ]
        ]

    fingerprinted = with_row_id(
        map_texts(rows, compute_fingerprints, "fingerprint long", text_col="text")
    )
    roots = connected_components(
        link_fingerprints(fingerprinted, max_distance, max_leaves)
    ).toDF("fingerprint", "root")
    with_roots = salted_join(
        fingerprinted, roots, ["fingerprint"], spread_by=["row_no"], how="left"
    )
    return checkpoint(with_roots.withColumn("root", F.coalesce("root", "fingerprint")))


def _assign_subtries(
    fingerprints: DataFrame, n_blocks: int, max_leaves: int
) -> DataFrame:
    """Assign each fingerprint to subtries (``trie``, ``prefix``), as a ``path`` whose lowest ``free`` bits are rotated."""
    leaves, free_bits, parts = (
        fingerprints.selectExpr("fingerprint", "0L as trie", "fingerprint as path"),
        64,
        [],
    )
    while True:
        block_bits = free_bits // n_blocks
        rotations = F.array(
            *[
                _rotate_left(F.col("path"), free_bits, rotation * block_bits)
                for rotation in range(n_blocks)
            ]
        )
        leaves = leaves.select(
            "fingerprint", "trie", F.posexplode(rotations).alias("turn", "path")
        ).select(
            "fingerprint",
            F.xxhash64("trie", "turn").alias("trie"),
            "path",
            F.col("path")
            .bitwiseAND(~_low_bits_mask(free_bits - block_bits))
            .alias("prefix"),
            F.lit(free_bits).alias("free"),
        )
        free_bits -= block_bits
        oversized = checkpoint(
            leaves.groupBy("trie", "prefix").count().where(F.col("count") > max_leaves)
        )
        if free_bits < n_blocks or not (n_oversized := oversized.count()):
            return reduce(DataFrame.unionByName, parts, leaves)
        flagged = lookup_join(
            leaves,
            oversized,
            ["trie", "prefix"],
            spread_by=["path"],
            how="left",
            n_lookup_rows=n_oversized,
        )
        parts.append(flagged.where(F.isnull("count")).drop("count"))
        leaves = checkpoint(flagged.where(F.isnotnull("count")))


def _distance_budget(free_bits: int, max_distance: int) -> np.ndarray:
    """Return the Hamming distance allowed at each depth: zero through the first block, then one more per block."""
    depth_below_prefix = np.arange(65) - (64 - free_bits)
    return np.clip(
        (depth_below_prefix - 1) // (free_bits // (max_distance + 1)), 0, max_distance
    )


def _rotate_left(path: Column, n_bits: int, shift: int) -> Column:
    """Rotate the lowest ``n_bits`` of ``path`` left by ``shift`` bits."""
    if shift == 0:
        return path
    mask = _low_bits_mask(n_bits)
    low_bits = path.bitwiseAND(mask)
    rotated = F.shiftleft(low_bits, shift).bitwiseOR(
        F.shiftrightunsigned(low_bits, n_bits - shift)
    )
    return path.bitwiseAND(~mask).bitwiseOR(rotated.bitwiseAND(mask))


def _low_bits_mask(n_bits: int) -> int:
    return -1 if n_bits == 64 else (1 << n_bits) - 1
