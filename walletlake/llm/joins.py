"""Joining rows that grow with the corpus to a far smaller table, which may still be too large to broadcast."""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from walletlake.session import get_shuffle_partitions

MAX_BROADCAST_BYTES = 32 * 2**20

# What a row of a few numbers takes up in a broadcast table.
ROW_BYTES = 64

_SIEVE_BLOCKS = MAX_BROADCAST_BYTES // ROW_BYTES
# Where in a hash, above the part that chooses the block, the numbers of its three bits lie.
_SIEVE_OFFSETS = (24, 30, 36)


def broadcast_if_small(frame: DataFrame, size_in_bytes: int) -> DataFrame:
    """Mark a frame of a measured size for broadcast, or leave it to a shuffle join if it is too large."""
    return F.broadcast(frame) if size_in_bytes <= MAX_BROADCAST_BYTES else frame


def bloom_prefilter(rows: DataFrame, wanted: DataFrame, column: str) -> DataFrame:
    """All rows whose value in `column`, null included, is also in `wanted`, and a few others. `rows` aren't shuffled.

    This is a blocked Bloom filter (Putze, Sanders and Singler, WEA 2007), kept as a table of 64-bit blocks. Their
    number is fixed, so it can be broadcast whatever the size of `wanted`. It lets about one in fifty other values
    through if three million are wanted, and more as it fills up.
    """
    hashed = F.xxhash64(column)
    one = F.lit(1).cast("long")
    block = F.pmod(hashed, F.lit(_SIEVE_BLOCKS))
    places = (
        F.shiftright(hashed, offset).bitwiseAND(63).cast("int")
        for offset in _SIEVE_OFFSETS
    )
    bits = reduce(
        lambda mask, bit: mask.bitwiseOR(bit),
        (F.call_function("shiftleft", one, at) for at in places),
    )
    blocks = wanted.groupBy(block.alias("sieve_block")).agg(
        F.bitwise_not(F.bit_or(bits)).alias("unset")
    )
    passes = (block == blocks["sieve_block"]) & (bits.bitwiseAND(blocks["unset"]) == 0)
    return rows.join(F.broadcast(blocks), passes, "left_semi")


def spread_join(
    rows: DataFrame,
    small: DataFrame,
    size_in_bytes: int,
    on: str,
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join `small`, whose size was measured, so that no task gets all the rows that have one value of `on`.

    If it is too large to broadcast, the rows are salted by their column `spread_by`, and it is copied to every salt.
    """
    if size_in_bytes <= MAX_BROADCAST_BYTES:
        return rows.join(F.broadcast(small), on, how)
    salts = 2 * math.isqrt(get_shuffle_partitions(rows.sparkSession))
    salted = rows.withColumn("salt", F.pmod(F.hash(spread_by), F.lit(salts)))
    copies = small.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    # The planner doesn't count the rows that `explode` adds, and would take the copies for small enough to broadcast.
    return salted.join(copies.hint("merge"), [on, "salt"], how).drop("salt")
