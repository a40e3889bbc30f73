"""Sets of sample positions encoded as 64-bit bitmaps.

Positions are grouped into blocks of 64, and bit ``pos % 64`` of a block's mask is set if ``pos`` is
in the set. Counting, ranking and intersecting samples then need one row per block, not per sample.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK_BITS = 6
BLOCK_SIZE = 1 << BLOCK_BITS


def _bit_shift(func_name: str, value: int, n_bits: Column) -> Column:
    return F.call_function(func_name, F.lit(value).cast("bigint"), n_bits.cast("int"))


def _offset(pos: Column) -> Column:
    return pos.bitwiseAND(BLOCK_SIZE - 1).cast("int")


def block_index(pos: Column | str) -> Column:
    """Return the index of the block containing ``pos``."""
    return F.shiftright(pos, BLOCK_BITS)


def bit_mask(pos: Column) -> Column:
    """Return a block mask with only the bit for ``pos`` set."""
    return _bit_shift("shiftleft", 1, _offset(pos))


def range_mask(block: Column, first: Column, last: Column) -> Column:
    """Return the block's mask for positions ``first`` to ``last``, inclusive. The range must overlap the block."""
    start = block * BLOCK_SIZE
    lower_bound_mask = _bit_shift("shiftleft", -1, F.greatest(first, start) - start)
    end = start + (BLOCK_SIZE - 1)
    return lower_bound_mask.bitwiseAND(
        _bit_shift("shiftrightunsigned", -1, end - F.least(last, end))
    )


def holds(mask: Column, pos: Column) -> Column:
    """Return whether the bit for ``pos`` is set in its block's mask."""
    return F.bit_get(mask, _offset(pos)) == 1


def rank_in_block(mask: Column, pos: Column) -> Column:
    """Count the set bits before ``pos`` in its block's mask."""
    return F.bit_count(
        mask.bitwiseAND(F.bitwise_not(_bit_shift("shiftleft", -1, _offset(pos))))
    )


def block_positions(block: Column) -> Column:
    """Return all 64 positions of a block in ascending order."""
    return F.sequence(block * BLOCK_SIZE, block * BLOCK_SIZE + (BLOCK_SIZE - 1))


def mask_to_ranges(block: Column, mask: Column) -> Column:
    """Return the runs of consecutive positions in a mask as an array of ``(first, last)`` structs."""

    def run_boundaries(shifted_mask: Column) -> Column:
        boundary_mask = mask.bitwiseAND(F.bitwise_not(shifted_mask))
        return F.filter(block_positions(block), lambda pos: holds(boundary_mask, pos))

    return F.zip_with(
        run_boundaries(F.shiftleft(mask, 1)),
        run_boundaries(F.shiftrightunsigned(mask, 1)),
        lambda first, last: F.struct(first.alias("first"), last.alias("last")),
    )
