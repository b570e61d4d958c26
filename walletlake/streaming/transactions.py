"""Streaming jobs over transactions: hourly payment totals, deduplication and sessionization.

Rows can arrive weeks late and must still be counted, so none of these streams sets a watermark.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from walletlake.functions.filters import filled
from walletlake.functions.times import floor_to_hour
from walletlake.functions.totals import total
from walletlake.operators.merge import set_columns
from walletlake.operators.sessions import sessionize_spans, build_session_fragments
from walletlake.records.transactions import filter_payment_attempts, succeeded
from walletlake.schemas import TRANS_TYPES, TRANSACTIONS, Table
from walletlake.sources.warehouse import Warehouse
from walletlake.streaming.repeats import deduplicate_stream
from walletlake.streaming.runner import (
    TriggerConfig,
    build_store_writer,
    build_table_writer,
)

# The key is a struct because a null app_id forms its own group, and nulls compare as equal only inside structs.
HOURLY_PAYMENTS = Table(
    "hourly_payments",
    {
        "slot": "struct<hour_start: timestamp_ntz, app_id: bigint>",
        "attempts": "bigint",
        "payments": "bigint",
        "amount": "bigint",
    },
    key=("slot",),
)
UNIQUE_TRANSACTIONS = Table("unique_transactions", TRANSACTIONS.cells)
USER_SESSIONS = Table(
    "user_sessions",
    {
        "user_id": "bigint",
        "session_start": "timestamp_ntz",
        "session_end": "timestamp_ntz",
        "attempts": "bigint",
        "successes": "bigint",
    },
    key=("user_id", "session_start"),
)


def hourly_payments(transactions: DataFrame, trans_types: DataFrame) -> DataFrame:
    """Aggregate payment attempts, successes and amount paid by hour and app. Streaming state is one row per group."""
    transaction_time = F.col("transaction_time")
    return (
        filter_payment_attempts(
            transactions.filter(transaction_time.isNotNull()), trans_types
        )
        .groupBy(floor_to_hour(transaction_time).alias("hour_start"), "app_id")
        .agg(
            F.count("*").alias("attempts"),
            F.count_if(succeeded()).alias("payments"),
            total("amount", succeeded()).alias("amount"),
        )
    )


def filter_live_sessions(records: DataFrame) -> DataFrame:
    """Filter out the tombstones of sessions that were merged into another session."""
    return records.filter(F.col("session_end").isNotNull())


def compute_session_upserts(
    batch_df: DataFrame, sessions_df: DataFrame, gap: timedelta
) -> DataFrame:
    """Return the session records to upsert for a micro-batch of transactions.

    New session fragments are merged with each user's stored sessions. If a late row moves a stored session's
    start earlier or merges it into an earlier session, the old record becomes a tombstone with null values.
    """
    sum_columns = ["attempts", "successes"]
    fragments_df = build_session_fragments(
        batch_df.filter(filled("user_id", "transaction_time")),
        "user_id",
        "transaction_time",
        gap,
        F.count("*").alias("attempts"),
        F.count_if(succeeded()).alias("successes"),
    )
    time_bounds_df = fragments_df.groupBy(F.col("user_id").alias("active_user")).agg(
        (F.min("session_start") - F.lit(gap)).alias("since"),
        (F.max("session_end") + F.lit(gap)).alias("until"),
    )
    overlap_condition = (
        (F.col("user_id") == F.col("active_user"))
        & (F.col("session_end") >= F.col("since"))
        & (F.col("session_start") <= F.col("until"))
    )
    spans_df = fragments_df.withColumn("is_stored", F.lit(False)).unionByName(
        sessions_df.join(time_bounds_df, overlap_condition, "left_semi").withColumn(
            "is_stored", F.lit(True)
        )
    )
    is_session_start = F.col("session_start") == F.col("session.session_start")
    value_columns = (
        F.when(is_session_start, F.col("session")[name]).alias(name)
        for name in USER_SESSIONS.values
    )
    return (
        sessionize_spans(spans_df, "user_id", gap, sum_columns)
        .filter(is_session_start | F.col("is_stored"))
        .select(*USER_SESSIONS.key, *value_columns)
        .distinct()
    )


def stream_hourly_payments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain hourly payment attempts, successes and amount paid per app for live campaign monitoring."""
    warehouse = Warehouse(spark, data_dir)
    store = warehouse.output(output_dir).store(HOURLY_PAYMENTS)
    totals_df = hourly_payments(
        pace.read(warehouse, TRANSACTIONS), warehouse.lookup(TRANS_TYPES)
    ).select(F.struct("hour_start", "app_id").alias("slot"), *HOURLY_PAYMENTS.values)
    pace.run(
        spark,
        [
            build_store_writer(
                totals_df, store, set_columns(*HOURLY_PAYMENTS.values), pace
            ).outputMode("update")
        ],
    )
    return store.read().select("slot.*", *HOURLY_PAYMENTS.values)


def stream_drop_repeats(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Deduplicate the transaction stream, regardless of how far apart the duplicates arrive."""
    warehouse = Warehouse(spark, data_dir)
    output = warehouse.output(output_dir)
    transactions_df = pace.read(warehouse, TRANSACTIONS).select(
        *UNIQUE_TRANSACTIONS.columns
    )
    pace.run(
        spark,
        [
            build_table_writer(
                deduplicate_stream(transactions_df), output, UNIQUE_TRANSACTIONS
            )
        ],
    )
    return output.read(UNIQUE_TRANSACTIONS)


def stream_user_sessions(
    spark: SparkSession,
    data_dir: str,
    gap_minutes: int = 30,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Sessionize the transaction stream by user, merging sessions when late rows close the gap between them."""
    warehouse = Warehouse(spark, data_dir)
    store = warehouse.output(output_dir).store(USER_SESSIONS)

    def sessionize_batch(batch_df: DataFrame) -> DataFrame:
        gap = timedelta(minutes=gap_minutes)
        # Read only the buckets for this batch's users; the scan filters out sessions that ended before the cutoff.
        cutoff_time = batch_df.agg(F.min("transaction_time") - F.lit(gap)).scalar()
        return compute_session_upserts(
            batch_df,
            store.read(around=batch_df).filter(F.col("session_end") >= cutoff_time),
            gap,
        )

    merge_rule = set_columns(*USER_SESSIONS.values)
    pace.run(
        spark,
        [
            build_store_writer(
                pace.read(warehouse, TRANSACTIONS),
                store,
                merge_rule,
                pace,
                sessionize_batch,
            )
        ],
    )
    return filter_live_sessions(store.read())
