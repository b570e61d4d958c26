"""Deterministic deduplication to one row per key, using a total ordering."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def max_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    *extra_aggs: Column
) -> DataFrame:
    """Return the `order_by` columns of the row that sorts highest for each key. Nulls sort lowest.

    Every selected column is part of the ordering, so ties can't make the result depend on input order.
    Unlike a ranking window, this is an aggregation: each task shuffles at most one row per key,
    and `extra_aggs` are computed in the same pass.
    """
    return _select_row_per_key(df, keys, F.max(F.struct(*order_by)), extra_aggs)


def min_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    *extra_aggs: Column
) -> DataFrame:
    """Like `max_row_per_key`, but select the lowest row. Nulls still sort lowest, so they take precedence."""
    return _select_row_per_key(df, keys, F.min(F.struct(*order_by)), extra_aggs)


def _select_row_per_key(
    df: DataFrame, keys: Sequence[str], row_agg: Column, extra_aggs: Sequence[Column]
) -> DataFrame:
    aggregated_df = df.groupBy(*keys).agg(row_agg.alias("picked"), *extra_aggs)
    return aggregated_df.select(
        *keys, "picked.*", *aggregated_df.columns[len(keys) + 1 :]
    )
