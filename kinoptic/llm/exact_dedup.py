"""Exact deduplication with a two-pass Bloom filter, using only DataFrame operations.

The first pass inserts the hash of every text into a blocked Bloom filter and retains the bits that were set more
than once. The second pass probes those bits. A row with any bit missing is unique and passes straight through;
only the remaining candidates are shuffled and compared by SHA-256.

Texts are duplicates if they are identical after ASCII lowercasing, and a null text equals an empty one.
The row with the largest id in each duplicate group is kept. Null ids sort lowest, and if several rows share the
largest id, exactly one is kept. Texts are hashed in full regardless of length, and empty input yields empty output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinoptic.llm.frames import column, with_row_id, pack_row
from kinoptic.llm.text import ascii_lower, text_or_empty
from kinoptic.operators.joins import salted_join
from kinoptic.session import checkpoint

MAX_FILTER_BLOCKS = 1 << 22
_ROWS_PER_BLOCK = 2
_LANES, _LANE_BITS = 4, 16


def text_digest(text_col: str) -> Column:
    """Return the hex SHA-256 digest of the ASCII-lowercased text."""
    return F.sha2(ascii_lower(text_or_empty(text_col)), 256)


def mark_duplicates(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    most_blocks: int = MAX_FILTER_BLOCKS,
) -> DataFrame:
    """Return the id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` of every row.

    Other columns of ``docs`` are ignored.
    """
    digests = checkpoint(
        docs.select(column(id_col).alias("id"), text_digest(text_col).alias("digest"))
    )
    unique, candidates = split_duplicate_candidates(digests, most_blocks)
    candidates = with_row_id(candidates)
    groups = candidates.groupBy("digest").agg(
        F.max(F.struct("id", "row_no")).alias("keeper"), F.count("*").alias("n")
    )
    marked_candidates = salted_join(
        candidates, groups, ["digest"], spread_by=["row_no"]
    ).selectExpr("id", "keeper.id", "n", "keeper.row_no = row_no", "digest")
    marked_unique = unique.selectExpr("id", "id as keep_id", "1L", "true", "digest")
    return marked_unique.union(marked_candidates).toDF(
        id_col, "keep_id", "group_size", "kept", "text_sha256"
    )


def drop_duplicates(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    most_blocks: int = MAX_FILTER_BLOCKS,
) -> DataFrame:
    """Return the deduplicated rows with all their columns. Duplicates are partially aggregated before the shuffle."""
    rows = docs.select(
        pack_row(docs),
        column(id_col).alias("id"),
        text_digest(text_col).alias("digest"),
    )
    unique, candidates = split_duplicate_candidates(rows, most_blocks)
    sort_key = F.struct("id", F.xxhash64(F.col("row").cast("string")))
    deduplicated = candidates.groupBy("digest").agg(
        F.max_by("row", sort_key).alias("row")
    )
    return unique.select("row.*").union(deduplicated.select("row.*"))


def split_duplicate_candidates(
    rows: DataFrame, most_blocks: int = MAX_FILTER_BLOCKS
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those whose ``digest`` is guaranteed to be unique and those that may be duplicates.

    The filter has one 64-bit block per two rows, but only blocks with repeated bits are broadcast, merged into at
    most ``most_blocks`` slots. Merging increases the false positive rate but never causes false negatives.
    """
    n_blocks = rows.count() // _ROWS_PER_BLOCK + 1
    block = F.pmod(F.xxhash64("digest"), F.lit(n_blocks))
    hashed = rows.withColumns(
        {"block": block, "bits": _bloom_mask(F.xxhash64("digest", F.lit("bits")))}
    )

    blocks = hashed.groupBy("block").agg(
        F.bit_or("bits").alias("seen"),
        F.expr("bit_or(bits) & ~bit_xor(bits)").alias("even"),
        (_LANES * F.count("*")).alias("n_set"),
    )
    # A bit set an even number of times is repeated. If those bits do not account for all collisions in the
    # block, some bit was set three or more times. It could be any of them, so treat all set bits as repeated.
    repeated_bits = F.expr("if(n_set - bit_count(seen) = bit_count(even), even, seen)")
    bloom_filter = (
        blocks.where(F.bit_count(repeated_bits) >= _LANES)
        .groupBy((F.col("block") % most_blocks).alias("slot"))
        .agg(F.bit_or(repeated_bits).alias("repeated"))
    )
    probed = hashed.join(
        F.broadcast(checkpoint(bloom_filter)),
        F.col("block") % most_blocks == F.col("slot"),
        "left",
    )
    is_candidate = F.expr("(coalesce(repeated, 0) & bits) = bits")
    return probed.where(~is_candidate).select(*rows.columns), probed.where(
        is_candidate
    ).select(*rows.columns)


def _bloom_mask(hash_value: Column) -> Column:
    """Return a mask with one bit set in each 16-bit lane of a block, so a hash always sets four distinct bits."""
    mask = F.lit(0)
    for lane_offset in range(0, _LANES * _LANE_BITS, _LANE_BITS):
        bit_index = lane_offset + F.shiftrightunsigned(
            hash_value, lane_offset
        ).bitwiseAND(_LANE_BITS - 1)
        mask = mask.bitwiseOR(
            F.call_function("shiftleft", F.lit(1).cast("long"), bit_index.cast("int"))
        )
    return mask
