"""Helpers for reading corpus tables and materializing intermediate results."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from walletlake.session import settings
from walletlake.sources.files import Location
from walletlake.sources.frames import materialize

_SMALL_TABLE_BYTES = 64 * 2**20
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table.

    Small tables with fewer files than cores are repartitioned, since text processing costs more than the shuffle.
    """
    path = f"{data_dir}/{name}.parquet"
    df = spark.read.parquet(path)
    location = Location(spark, path)
    parallelism = spark.sparkContext.defaultParallelism
    if len(location.names()) < parallelism and location.size() <= _SMALL_TABLE_BYTES:
        return materialize(df.repartition(parallelism))
    return df


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file in `tokenizer_dir`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def select_clean_texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, replacing null texts with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return docs.select(
        F.col("doc_id").cast("long"),
        F.coalesce(F.make_valid_utf8("text"), F.lit("")).alias("text"),
    )


def document_key() -> Column:
    """Return a composite key of id and text hash, which distinguishes documents even with null or duplicate ids.

    Both fields are nullable to match a written table. A join would otherwise cast the key and add a shuffle.
    """
    return F.struct("doc_id", F.xxhash64("text")).cast(
        "struct<doc_id: long, text_hash: long>"
    )


def materialize_and_clean_shuffle(df: DataFrame) -> DataFrame:
    """Materialize `df` and have Spark delete its shuffle files immediately instead of deferring cleanup."""
    with settings(df.sparkSession, {_SHUFFLE_CLEANUP_CONF: "true"}):
        return materialize(df)
