"""Streaming upserts into the three stores, with support for out-of-order data.

A micro-batch may contain only part of a date, so ties must be broken across batches. Each record therefore stores
the rank of the streamed row that last updated it, in columns hidden from readers and preserved by batch loads.
A record without a rank didn't come from the stream. The store is the only state, and late data is always accepted.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from walletlake.functions.filters import filled
from walletlake.operators.latest import max_row_per_key, min_row_per_key
from walletlake.operators.merge import Record, MergeAction
from walletlake.plans.loads import (
    ACTIVITY_LOAD,
    DEMOGRAPHIC_LOAD,
    PROMOTION_LOAD,
    LoadSpec,
)
from walletlake.records import activity, demographic, promotion
from walletlake.records.promotion import GIVEN, USED, is_grant, is_used
from walletlake.schemas import (
    ACTIVITY,
    DEMOGRAPHIC,
    PROMOTION,
    PROMOTIONS,
    TRANSACTIONS,
    USERS,
    Table,
)
from walletlake.sources.warehouse import Warehouse
from walletlake.streaming.runner import TriggerConfig, build_store_writer

_PROFILE_RANK = ("updated_time", "batch_date", "gender", "profile_level", "birthdate")
_EVENT_RANK = ("is_grant", "event_time", "campaign_id", "customer_id")


def _rank_type(feed: Table, names: tuple[str, ...]) -> str:
    return f"struct<{', '.join(f'{name}: {feed.columns[name]}' for name in names)}>"


def newest_profiles(updates: DataFrame, genders: DataFrame) -> DataFrame:
    """Return each user's latest valid profile. Unlike the daily load, this drops invalid rows before ranking."""
    valid_df = updates.filter(filled("user_id", "updated_time")).join(genders, "gender")
    return max_row_per_key(
        valid_df, ["user_id"], [*_PROFILE_RANK, "gender_name"]
    ).select(
        "user_id",
        demographic.age_on(F.col("batch_date")).alias("age"),
        "profile_level",
        F.col("gender_name").alias("gender"),
        "updated_time",
        F.struct(*_PROFILE_RANK).alias("rank"),
    )


def higher_profile_wins(stored: Record, incoming: Record) -> MergeAction:
    """Merge as in the daily load, but break `updated_time` ties between streamed profiles by highest rank."""
    is_newer = demographic.supersedes(incoming["updated_time"], stored["updated_time"])
    values = {name: incoming[name] for name in (*DEMOGRAPHIC.values, "rank")}
    wins_tie = (incoming["updated_time"] == stored["updated_time"]) & (
        incoming["rank"] > stored["rank"]
    )
    return MergeAction(values, is_newer | wins_tie)


def accumulate_by_rank(stored: Record, incoming: Record) -> MergeAction:
    """Merge as in the daily load, but break same-date ties by latest transaction rather than load order."""
    values = activity.merge_values(stored, incoming)
    for date_column, rank_column, value_column in (
        ("last_active_date", "newest", "last_trans_type"),
        ("last_pay_date", "newest_payment", "last_pay_app_id"),
    ):
        should_update = activity.is_at_least_stored(
            incoming[date_column], stored[date_column]
        ) & activity.is_at_least_stored(incoming[rank_column], stored[rank_column])
        values |= {
            name: F.when(should_update, incoming[name]).otherwise(stored[name])
            for name in (rank_column, value_column)
        }
    return MergeAction(values, activity.has_record_changed(stored, incoming, values))


def decisive_events(events: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Return each voucher's earliest redemption, or its earliest grant if it has no redemptions."""
    valid_df = promotion.filter_known_events(
        events.filter(F.col("event_time").isNotNull() & (is_grant() | is_used())),
        campaigns,
    )
    earliest_df = min_row_per_key(
        valid_df.withColumn("is_grant", is_grant()),
        ["voucher_code"],
        [*_EVENT_RANK, "status"],
    )
    rank = F.struct(*_EVENT_RANK).alias("rank")
    return promotion.with_valid_date(earliest_df, campaigns).select(
        *PROMOTION.columns, rank
    )


def earliest_use_wins(stored: Record, incoming: Record) -> MergeAction:
    """Merge as in the daily load, but also replace a streamed event with an earlier one of the same status."""
    is_newly_redeemed = (stored["status"] == GIVEN) & (incoming["status"] == USED)
    is_earlier = (stored["status"] == incoming["status"]) & (
        incoming["rank"] < stored["rank"]
    )
    return MergeAction(
        {name: incoming[name] for name in (*PROMOTION.values, "rank")},
        is_newly_redeemed | is_earlier,
    )


_ROW_RANK = _rank_type(TRANSACTIONS, activity.NEWEST)

DEMOGRAPHIC_STREAM = replace(
    DEMOGRAPHIC_LOAD,
    table=DEMOGRAPHIC.with_columns(rank=_rank_type(USERS, _PROFILE_RANK)),
    summarise=newest_profiles,
    rule=higher_profile_wins,
)
ACTIVITY_STREAM = replace(
    ACTIVITY_LOAD,
    table=ACTIVITY.with_columns(newest=_ROW_RANK, newest_payment=_ROW_RANK),
    rule=accumulate_by_rank,
)
PROMOTION_STREAM = replace(
    PROMOTION_LOAD,
    table=PROMOTION.with_columns(
        rank=_rank_type(PROMOTIONS.with_columns(is_grant="boolean"), _EVENT_RANK)
    ),
    summarise=decisive_events,
    rule=earliest_use_wins,
)


def stream_feed_to_store(
    warehouse: Warehouse, output: Warehouse, load_spec: LoadSpec, pace: TriggerConfig
) -> None:
    """Stream the feed defined by `load_spec` into its store, reloading the lookup table for each micro-batch."""

    def summarise_batch(batch_df: DataFrame) -> DataFrame:
        return load_spec.summarise(batch_df, warehouse.lookup(load_spec.lookup))

    stream_df = pace.read(warehouse, load_spec.feed)
    store = output.store(load_spec.table)
    pace.run(
        warehouse.spark,
        [build_store_writer(stream_df, store, load_spec.rule, pace, summarise_batch)],
    )


def stream_demographic_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Upsert a stream of profile updates into the demographic store and return its records."""
    warehouse = Warehouse(spark, data_dir)
    output = warehouse.output(output_dir)
    stream_feed_to_store(warehouse, output, DEMOGRAPHIC_STREAM, pace)
    return output.store(DEMOGRAPHIC).read()


def stream_activity_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Upsert a stream of transactions into the activity store and return its records."""
    warehouse = Warehouse(spark, data_dir)
    output = warehouse.output(output_dir)
    stream_feed_to_store(warehouse, output, ACTIVITY_STREAM, pace)
    return activity.normalize_sets(output.store(ACTIVITY).read())


def stream_promotion_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Upsert a stream of voucher events into the promotion store. A redemption may arrive before its grant."""
    warehouse = Warehouse(spark, data_dir)
    output = warehouse.output(output_dir)
    stream_feed_to_store(warehouse, output, PROMOTION_STREAM, pace)
    return output.store(PROMOTION).read()
