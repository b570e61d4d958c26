"""Parquet directories bucketed by a table's first key column, for shuffle-free joins and bucket pruning.

Spark only supports bucketing through its catalog, so each directory is temporarily registered as an
external table with a unique name. Dropping an external table does not delete its files.
"""

from collections.abc import Collection, Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from walletlake.schemas import Table


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    name = f"walletlake_{uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def write_bucketed(df: DataFrame, path: str, table: Table, num_buckets: int) -> None:
    """Write one sorted file per bucket to a new directory."""
    with _temp_table_name(df.sparkSession) as name:
        writer = (
            df.repartition(num_buckets, table.key[0])
            .write.bucketBy(num_buckets, table.key[0])
            .sortBy(*table.key)
        )
        writer.saveAsTable(name, format="parquet", path=path)


def get_bucket_ids(keys_df: DataFrame, table: Table, num_buckets: int) -> list[int]:
    """Return the IDs of the buckets that the keys hash to. Only the IDs are collected to the driver, never the keys."""
    bucket_column = table.key[0]
    bucket_id = F.pmod(
        F.hash(F.col(bucket_column).cast(table.columns[bucket_column])),
        F.lit(num_buckets),
    )
    return keys_df.agg(F.collect_set(bucket_id)).first()[0]


def read_bucketed(
    spark: SparkSession,
    path: str,
    table: Table,
    num_buckets: int,
    bucket_ids: Collection[int] | None = None,
) -> DataFrame:
    """Read a directory written by `write_bucketed` with the same `num_buckets`, optionally pruned to `bucket_ids`."""
    bucket_spec = f"CLUSTERED BY ({table.key[0]}) SORTED BY ({', '.join(table.key)}) INTO {num_buckets:d} BUCKETS"
    with _temp_table_name(spark) as name:
        spark.sql(
            f"CREATE TABLE {name} ({table.ddl}) USING parquet {bucket_spec} LOCATION ?",
            [path],
        )
        df = spark.table(name)
    if bucket_ids is None or len(bucket_ids) == num_buckets:
        return df
    # Spark appends the bucket ID to the file stem, and evaluates file name filters before opening any file.
    return df.filter(
        F.regexp_extract("_metadata.file_name", r"_(\d+)\.", 1)
        .try_cast("int")
        .isin(list(bucket_ids))
    )
