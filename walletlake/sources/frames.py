"""Helpers for creating and combining DataFrames."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from walletlake.schemas import Table
from walletlake.session import create_scratch_dir


def empty_frame(spark: SparkSession, table: Table) -> DataFrame:
    """Return an empty DataFrame with the table's schema that the optimizer can prune from joins and unions."""
    null_exprs = (
        f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in table.columns.items()
    )
    return spark.range(1).selectExpr(*null_exprs).limit(0)


def listed(spark: SparkSession, values: Column, column_name: str) -> DataFrame:
    """Explode a literal array into one row per element, so that reports can include groups with no data."""
    return spark.range(0, 1, numPartitions=1).select(
        F.explode(values).alias(column_name)
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def count_by(groups_df: DataFrame, **named_dfs: DataFrame) -> DataFrame:
    """Count the rows of each named DataFrame per group in `groups_df`, returning 0 for empty groups.

    All counts share one aggregation, so the inputs are scanned in parallel and no join is needed.
    """
    labelled_dfs = (
        df.select(*groups_df.columns, F.lit(name).alias("counted_as"))
        for name, df in named_dfs.items()
    )
    counts = (F.count_if(F.col("counted_as") == name).alias(name) for name in named_dfs)
    return (
        union_all([groups_df, *labelled_dfs]).groupBy(*groups_df.columns).agg(*counts)
    )


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to a shared scratch directory and read it back.

    This truncates its lineage in a way that survives executor loss, and gives the planner accurate size statistics.
    """
    path = f"{create_scratch_dir(df.sparkSession)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
