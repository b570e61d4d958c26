"""Detect hot keys and distribute their rows across tasks to mitigate skew.

Hot keys and range boundaries are estimated from a sample up front and embedded in the query plan as literals.
They affect only partitioning, never results, and keep task retries deterministic.
"""

import math
from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from walletlake.functions.times import epoch_seconds, time_slot
from walletlake.session import get_shuffle_partitions

HOT_KEY_SLOT_DURATION = timedelta(minutes=10)

# Splits are hashed to shuffle partitions; using several per partition evens out hash collisions.
_SPLITS_PER_PARTITION = 4
_MAX_SPLITS = 8192

# Values below the minimum sample count are too rare to cause skew.
_SAMPLE_FRACTION = 0.01
_MIN_SAMPLE_COUNT = 20


def get_split_count(df: DataFrame) -> int:
    """Return the number of equal-sized splits needed to keep all tasks busy."""
    return min(
        get_shuffle_partitions(df.sparkSession) * _SPLITS_PER_PARTITION, _MAX_SPLITS
    )


def find_hot_values(df: DataFrame, *columns: Column | str) -> list[list[int]]:
    """Return each integer column's values with more rows than an average split (at most `get_split_count` values)."""
    counts = (
        _sample(df)
        .select(F.posexplode(F.array(*columns)))
        .groupBy("pos", "col")
        .count()
    )
    avg_split_size = (
        counts.agg(F.sum("count")).scalar() / len(columns) / get_split_count(df)
    )
    hot_rows = counts.filter(
        F.col("count") >= F.greatest(avg_split_size, F.lit(_MIN_SAMPLE_COUNT))
    ).collect()
    return [
        [row.col for row in hot_rows if row.pos == index and row.col is not None]
        for index in range(len(columns))
    ]


def build_hot_key_splitter(
    df: DataFrame, key: str, time_col: str
) -> Callable[[Column], Column]:
    """Build a function that maps a timestamp to a `split_window` split ID, or to null if the row's key isn't hot.

    Hot keys are split into short time slots, and slots with a burst of rows are split further by second.
    """
    hot_keys, hot_slots = find_hot_values(
        df, key, time_slot(F.col(time_col), HOT_KEY_SLOT_DURATION)
    )

    def get_split_id(timestamp: Column) -> Column:
        slot = time_slot(timestamp, HOT_KEY_SLOT_DURATION)
        split_start = F.when(slot.isin(hot_slots), epoch_seconds(timestamp)).otherwise(
            slot * HOT_KEY_SLOT_DURATION.seconds
        )
        return F.when(F.col(key).isin(hot_keys), split_start)

    return get_split_id


def with_key_range(df: DataFrame, key: str, like: DataFrame) -> DataFrame:
    """Add `key_range`, the ascending quantile bucket of the numeric `key`, based on the distinct keys of `like`."""
    num_splits = get_split_count(df)
    sampled_keys = _sample(like.select(key)).distinct()
    quantiles = sampled_keys.approxQuantile(
        key, [i / num_splits for i in range(1, num_splits)], 0.5 / num_splits
    )
    boundaries = [-math.inf, *sorted(set(quantiles) or {0.0}), math.inf]
    return Bucketizer(splits=boundaries, inputCol=key, outputCol="key_range").transform(
        df
    )


def salted_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], spread_by: str
) -> DataFrame:
    """Left-join `lookup_df`, which must be unique by `on`, salting hot or null values of the first join key.

    The salt is a hash of the `spread_by` column, and only the lookup rows for salted keys are replicated.
    Adaptive query execution can't handle this skew when the other side is bucketed or comes directly from an aggregate.
    """
    join_key = F.col(on[0])
    [hot_keys] = find_hot_values(df, join_key)
    num_salts = F.when(
        join_key.isNull() | join_key.isin(hot_keys),
        get_split_count(df) // _SPLITS_PER_PARTITION,
    ).otherwise(1)
    salted_df = df.withColumn("_salt", F.pmod(F.hash(spread_by), num_salts))
    replicated_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df, [*on, "_salt"], "left").drop("_salt")


def _sample(df: DataFrame) -> DataFrame:
    return df.sample(_SAMPLE_FRACTION, seed=0)
