"""Gapless key numbering and fixed-size batching without a single-partition sort."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from walletlake.functions.filters import filled
from walletlake.operators.skew import with_key_range
from walletlake.operators.split_window import split_window, sum_before


def number_keys(df: DataFrame, key: str, within: Sequence[str] = ()) -> DataFrame:
    """Return the distinct values of a numeric `key` with `key_no`, ascending from 1 in each `within` group.

    Rows with a null key or group are dropped. Keys are split into ranges of roughly equal size, which are
    numbered in parallel and then offset by the sizes of the preceding ranges.
    """
    keys_df = df.filter(filled(*within, key)).select(*within, key)
    bucketed_df = with_key_range(keys_df.distinct(), key, like=keys_df)
    # A non-nullable split ID lets the planner reuse one scan for both branches of the split window.
    split_id = F.zeroifnull(F.col("key_range").cast("int"))
    numbered_df = split_window(
        bucketed_df, within, split_id, [key], before=sum_before(F.lit(1))
    )
    return numbered_df.select(*within, key, (F.col("before") + 1).alias("key_no"))


def assign_batches(
    df: DataFrame, key: str, batch_size: int, within: Sequence[str] = ()
) -> DataFrame:
    """Apply `number_keys` and add `batch_no`: 1 for the first `batch_size` keys, 2 for the next, and so on."""
    if batch_size < 1:
        raise ValueError(f"a batch must hold at least one key, got {batch_size}")
    return number_keys(df, key, within).withColumn(
        "batch_no", F.expr(f"(key_no - 1) DIV {batch_size:d} + 1")
    )
