"""Expressions that control predicate pushdown."""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F


def filled(*names: str) -> Column:
    """Return whether all the columns are non-null. Unlike `dropna`, this is pushed down to Parquet scans."""
    return reduce(and_, (F.col(name).isNotNull() for name in names))


def prevent_inlining(expr: Column) -> Column:
    """Wrap an expensive `withColumn` expression so downstream filters reuse its result instead of inlining it."""
    return F.explode(F.array(expr))
