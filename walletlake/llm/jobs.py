"""Jobs that run each operator over its full input table with production settings.

Long text and array outputs are reported as digests, so that runs are easy to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from walletlake.llm import (
    decontamination,
    html_text,
    licenses,
    pieces,
    quality,
    sharding,
    simhash,
    substrings,
    token_counts,
    toxicity,
    toxicity_training,
)
from walletlake.llm.tables import read_table, get_tokenizer_path
from walletlake.llm.text import spaced, words

PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"

_FOLDS = 5


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics for each document and flag whether it passes the quality rules."""
    report = quality.assess_quality(read_table(spark, data_dir, "documents"))
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return report.select(*leading_cols, *report.drop(*leading_cols).columns)


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the benchmark items contained in each document."""
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return decontamination.flag_contaminated(
        read_table(spark, data_dir, "documents"), benchmark
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licences declared in each document."""
    return licenses.scan_licenses(read_table(spark, data_dir, "documents"))


def piece_report(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document into subword tokens, decode it again, and report the token count and digests."""
    model_path = get_tokenizer_path(PIECE_MODEL, tokenizer_dir)
    return pieces.round_trip(
        read_table(spark, data_dir, "documents"), model_path
    ).select("doc_id", *piece_digests())


def piece_digests() -> list[Column]:
    """Summarise `pieces.round_trip` output: token count, and SHA-256 of the decimal token IDs and the decoded text."""
    return [
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(spaced(F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    ]


def substring_report(
    spark: SparkSession, data_dir: str, window_words: int = substrings.WINDOW_WORDS
) -> DataFrame:
    """Remove substrings that also occur in an earlier document, and count the words removed per document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    deduplicated = substrings.deduplicate_substrings(
        docs, window_words, report_as="removed"
    ).select(
        "doc_id",
        words(F.col("text")).alias("kept"),
        F.aggregate(
            "removed.n_words", F.lit(0).cast("long"), lambda total, count: total + count
        ).alias("n_removed"),
    )
    return deduplicated.select(
        "doc_id",
        (F.size("kept") + F.col("n_removed")).alias("n_words"),
        "n_removed",
        F.sha2(spaced(F.col("kept")), 256).alias("kept_sha256"),
    )


def toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity classifier on an 80% split of the labels and score every document."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % _FOLDS == 0
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select(
        "doc_id", F.col("toxic").alias("label")
    )
    classifier = toxicity_training.fit_documents(docs, labels.filter(~held_out))
    predicted = (F.col("score") >= 0.5).cast("int")
    return toxicity.score(docs, classifier).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "worst_word",
    )


def near_duplicate_report(
    spark: SparkSession, data_dir: str, max_distance: int = simhash.MAX_DISTANCE
) -> DataFrame:
    """Compute each document's SimHash fingerprint and near-duplicate group."""
    groups = simhash.near_duplicate_groups(
        read_table(spark, data_dir, "documents"), max_distance=max_distance
    )
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def token_count_report(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    token_limit: int = 2048,
) -> DataFrame:
    """Count the tokens in each document and flag documents that exceed the model's context length."""
    tokenizer_path = get_tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    counts = token_counts.count_tokens(
        read_table(spark, data_dir, "documents"), tokenizer_path
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > token_limit)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    extracted = html_text.extract_pages(read_table(spark, data_dir, "pages"))
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def shard_plan(
    spark: SparkSession, data_dir: str, shards: int = 40, record_overhead: int = 16
) -> DataFrame:
    """Assign documents to shards balanced by row count, keeping identical texts together.

    A document's `size` is its text size plus `record_overhead` bytes. The plan is only valid for this shard count,
    so `grown_shard`, a document's assignment after adding a shard, is null.
    """
    return sharding.assign_shards(
        read_table(spark, data_dir, "documents"), shards
    ).select(
        "doc_id",
        (F.col("n_bytes") + record_overhead).alias("size"),
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
