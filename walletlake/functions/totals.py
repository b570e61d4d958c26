"""Aggregate expressions for monetary amounts and counts."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def total(value: Column | str, condition: Column | None = None) -> Column:
    """Sum `value` over the rows matching the optional `condition`, returning 0 if there is nothing to sum."""
    column = F.col(value) if isinstance(value, str) else value
    return F.coalesce(
        F.sum(column if condition is None else F.when(condition, column)), F.lit(0)
    )
