"""Convert raw documents to training tokens: filter, deduplicate, decontaminate and tokenize.

Each stage consumes the full output of the previous one. All stages except the last preserve the input columns,
regardless of their names. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from walletlake.functions.filters import prevent_inlining
from walletlake.llm import decontamination, pieces, quality, simhash, substrings
from walletlake.llm.jobs import PIECE_MODEL, piece_digests
from walletlake.llm.tables import (
    read_table,
    materialize_and_clean_shuffle,
    get_tokenizer_path,
)
from walletlake.llm.text import WORD_PATTERN


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text."""
    return quality.filter_by_quality(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest ID in each near-duplicate group. Identical rows are also deduplicated."""
    return simhash.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that also occur in a lower-ID document, recompute `n_chars`, and drop rows with no words left."""
    deduped_df = substrings.deduplicate_substrings(docs).withColumn(
        "text", prevent_inlining(F.col("text"))
    )
    non_empty_df = deduped_df.filter(F.col("text").rlike(WORD_PATTERN))
    return (
        non_empty_df.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else non_empty_df
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table. Null and empty texts never match."""
    return decontamination.drop_contaminated(
        docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's `doc_id`, token count, digests and token `ids`. Null or empty text yields only the EOS ID."""
    return pieces.round_trip(docs, get_tokenizer_path(PIECE_MODEL)).select(
        "doc_id", *piece_digests(), "ids"
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("sentencepiece_encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each result in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_and_clean_shuffle(stage(spark, docs, sf_dir))
    return docs
