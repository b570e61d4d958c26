"""Operations on ID sets, represented as non-null arrays of distinct, non-null values in ascending order."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def union_ids(*arrays: Column) -> Column:
    """Return the set union of the ID arrays. A null array is treated as empty."""
    ids = F.concat(*(F.coalesce(array, F.array()) for array in arrays))
    return F.sort_array(F.array_except(ids, F.array(F.lit(None))))


def has_new_ids(existing_ids: Column, ids: Column) -> Column:
    """Return whether the set `ids` has any ID not in `existing_ids`, which is treated as empty if null."""
    return F.size(F.array_except(ids, F.coalesce(existing_ids, F.array()))) > 0


def collect_ids(ids: Column | str) -> Column:
    """Aggregate a column of reference codes, such as app or channel IDs, into a sorted set."""
    return F.sort_array(F.collect_set(ids))
