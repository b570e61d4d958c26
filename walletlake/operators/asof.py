"""As-of joins: match each row to the latest fact for its key at or before its timestamp.

Rows and facts are unioned and sorted into one timeline, so matching is linear. A join on the key with a time
condition would compare every row of a key with every fact of that key.
"""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from walletlake.functions.filters import filled
from walletlake.operators.split_window import previous_non_null, split_window

_SORT_COLUMNS = ("_time", "_is_row")


def asof_join(
    df: DataFrame,
    facts: DataFrame,
    key: str,
    time_col: str,
    fact_time_col: str,
    splitter: Callable[[Column], Column],
    tolerance: timedelta | None = None,
) -> DataFrame:
    """Add the matching `fact` struct, or null if there is none or it precedes the row by more than `tolerance`.

    `facts` must have one row per key and timestamp. `splitter` maps a timestamp to a split ID for `split_window`.
    """
    timeline = _build_timeline(df, facts, key, time_col, fact_time_col)
    matched_df = split_window(
        timeline,
        [key],
        splitter(F.col("_time")),
        _SORT_COLUMNS,
        fact=previous_non_null(F.col("_fact")),
    )
    fact = F.col("fact")
    if tolerance is not None:
        fact = F.when(fact[fact_time_col] >= F.col("_time") - F.lit(tolerance), fact)
    return matched_df.filter("_is_row").select(*df.columns, fact.alias("fact"))


def _build_timeline(
    df: DataFrame, facts: DataFrame, key: str, time_col: str, fact_time_col: str
) -> DataFrame:
    """Union both sides of the join. Facts sort first on equal timestamps, so exact matches are included."""
    fact = F.struct(*(name for name in facts.columns if name != key))
    right_df = facts.select(
        key,
        F.col(fact_time_col).alias("_time"),
        F.lit(False).alias("_is_row"),
        fact.alias("_fact"),
    )
    left_df = df.withColumns({"_time": F.col(time_col), "_is_row": F.lit(True)})
    return left_df.unionByName(
        right_df.filter(filled(key, "_time")), allowMissingColumns=True
    )
