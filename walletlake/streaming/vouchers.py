"""Stream-stream join of voucher grants and redemptions."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from walletlake.functions.filters import filled
from walletlake.functions.times import seconds_between, time_slot
from walletlake.records.promotion import is_grant, is_used
from walletlake.schemas import PROMOTIONS, Table
from walletlake.sources.warehouse import Warehouse
from walletlake.streaming.repeats import deduplicate_stream
from walletlake.streaming.runner import TriggerConfig, build_table_writer

REDEMPTIONS = Table(
    "voucher_redemptions",
    {
        "voucher_code": "string",
        "customer_id": "bigint",
        "given_time": "timestamp_ntz",
        "used_time": "timestamp_ntz",
        "wait_seconds": "bigint",
    },
)


def match_redemptions(events: DataFrame, within: timedelta, salts: int) -> DataFrame:
    """Join each grant to every redemption with the same code and customer that occurs at most `within` after it.

    Both sides are deduplicated before the join, so each pair is emitted once. The join key includes the customer,
    which distributes a public code across tasks, and the grant's time bucket, so a redemption probes at most two
    buckets rather than the code's full history. Either side may arrive first, with no limit on lateness.

    Salting reduces skew from a hot customer and code pair: each grant is assigned one of `salts` salt values,
    and each redemption is replicated across all of them.
    """
    join_keys = ["voucher_code", "customer_id"]
    valid_df = events.filter(filled(*join_keys, "event_time"))
    grants_df = deduplicate_stream(
        valid_df.filter(is_grant()).select(
            *join_keys, F.col("event_time").alias("given_time")
        )
    )
    redemptions_df = deduplicate_stream(
        valid_df.filter(is_used()).select(
            *join_keys, F.col("event_time").alias("used_time")
        )
    )
    given_time = F.col("given_time")
    used_time = F.col("used_time")
    bucket_width = max(within, timedelta(seconds=1))
    candidate_buckets = F.sequence(
        time_slot(used_time - F.lit(within), bucket_width),
        time_slot(used_time, bucket_width),
    )
    salted_redemptions_df = redemptions_df.withColumn(
        "slot", F.explode(candidate_buckets)
    ).withColumn("salt", F.explode(F.lit(list(range(salts)))))
    return (
        grants_df.withColumns(
            {
                "slot": time_slot(given_time, bucket_width),
                "salt": F.pmod(F.hash(given_time), F.lit(salts)),
            }
        )
        .join(salted_redemptions_df, [*join_keys, "slot", "salt"])
        .filter(used_time.between(given_time, given_time + F.lit(within)))
        .select(
            *join_keys,
            given_time,
            used_time,
            seconds_between(given_time, used_time).alias("wait_seconds")
        )
    )


def stream_voucher_redemptions(
    spark: SparkSession,
    data_dir: str,
    days: int = 30,
    salts: int = 4,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Join voucher grants to redemptions as they arrive, to report how long customers take to redeem.

    Increasing `salts` reduces skew but keeps more copies of each redemption in state. The value must not change
    when resuming from a checkpoint.
    """
    warehouse = Warehouse(spark, data_dir)
    output = warehouse.output(output_dir)
    matched_df = match_redemptions(
        pace.read(warehouse, PROMOTIONS), timedelta(days), salts
    )
    pace.run(spark, [build_table_writer(matched_df, output, REDEMPTIONS)])
    return output.read(REDEMPTIONS)
