"""Daily loads and backfills of landed feed rows into the three stores.

Date ranges are never replayed one date at a time. Each record type has an aggregation that reduces any number
of dates to one row per key, and merging that summary once is equivalent to running the individual daily loads.
A one-year backfill therefore needs only one scan of the feed and one join with the store.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from walletlake.dates import START_DATE, DateLike, as_date, filter_by_batch_date
from walletlake.operators.merge import KEPT, MergeRule, skip_unchanged, set_columns
from walletlake.records import activity, demographic, promotion
from walletlake.schemas import (
    ACTIVITY,
    CAMPAIGNS,
    DEMOGRAPHIC,
    GENDERS,
    PROMOTION,
    PROMOTIONS,
    TRANS_TYPES,
    TRANSACTIONS,
    USERS,
    Feed,
    Table,
)
from walletlake.sources.frames import union_all
from walletlake.sources.store import KeyedStore, retry_on_conflict
from walletlake.sources.warehouse import Warehouse


@dataclass(frozen=True)
class LoadSpec:
    """Specification for loading a feed into a store.

    `summarise` uses the `lookup` table to aggregate feed rows to one row per key of the target
    `table`. `rule` defines how each aggregated row is merged into the stored record.
    """

    name: str
    feed: Feed
    lookup: Table
    table: Table
    summarise: Callable[[DataFrame, DataFrame], DataFrame]
    rule: MergeRule

    def labels(self) -> list[Column]:
        """Return the `store` and `record_key` columns, which uniquely identify a record across all three stores."""
        return [
            F.lit(self.name).alias("store"),
            F.col(*self.table.key).cast("string").alias("record_key"),
        ]

    def listing(self, records: DataFrame) -> DataFrame:
        """Return `records` with the key column replaced by the `labels` columns."""
        return records.select(*self.labels(), *self.table.values)

    def summary(
        self, warehouse: Warehouse, first: DateLike | None, last: DateLike | None
    ) -> DataFrame:
        """Aggregate the landed rows in a date range to one row per key."""
        feed_df = filter_by_batch_date(warehouse.read(self.feed), first, last)
        return self.summarise(feed_df, warehouse.lookup(self.lookup))

    def run_date(
        self, warehouse: Warehouse, output: Warehouse, run_date: DateLike
    ) -> DataFrame:
        """Upsert one batch date, and return all store records with their merge outcomes."""
        batch_date = as_date(run_date)
        return upsert_and_list(
            output.store(self.table),
            self.summary(warehouse, batch_date, batch_date),
            self.rule,
        )

    def backfill(
        self,
        warehouse: Warehouse,
        output: Warehouse,
        first: DateLike | None = None,
        last: DateLike | None = None,
    ) -> DataFrame:
        """Merge a date range into a new snapshot, and return all store records."""
        store = output.store(self.table)
        summary_df = self.summary(warehouse, first, last)
        retry_on_conflict(lambda: store.rewrite(summary_df, self.rule))
        return store.read()


DEMOGRAPHIC_LOAD = LoadSpec(
    "demographic",
    USERS,
    GENDERS,
    DEMOGRAPHIC,
    demographic.summarise,
    demographic.newer_wins,
)
ACTIVITY_LOAD = LoadSpec(
    "activity",
    TRANSACTIONS,
    TRANS_TYPES,
    ACTIVITY,
    activity.summarise,
    activity.accumulate,
)
PROMOTION_LOAD = LoadSpec(
    "promotion",
    PROMOTIONS,
    CAMPAIGNS,
    PROMOTION,
    promotion.summarise,
    promotion.given_to_used,
)
LOADS = (DEMOGRAPHIC_LOAD, ACTIVITY_LOAD, PROMOTION_LOAD)


def upsert_and_list(
    store: KeyedStore, incoming_df: DataFrame, rule: MergeRule
) -> DataFrame:
    """Upsert `incoming_df`, and return all store records with an `outcome` of 'inserted', 'updated' or 'kept'."""

    def upsert() -> tuple[DataFrame, DataFrame]:
        base_version = store.version()
        return (
            store.read(base_version),
            store.upsert(incoming_df, rule, base=base_version).written,
        )

    before_df, written_df = retry_on_conflict(upsert)
    unchanged_df = before_df.join(
        written_df, list(store.table.key), "left_anti"
    ).withColumn("outcome", F.lit(KEPT))
    return unchanged_df.unionByName(written_df.select(*unchanged_df.columns))


def demographic_daily_load(
    spark: SparkSession,
    data_dir: str,
    run_date: DateLike = START_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Merge one batch date into the demographic store, updating a record only if the incoming profile is newer."""
    warehouse = Warehouse(spark, data_dir)
    return DEMOGRAPHIC_LOAD.run_date(warehouse, warehouse.output(output_dir), run_date)


def activity_daily_load(
    spark: SparkSession,
    data_dir: str,
    run_date: DateLike = START_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Merge one batch date into the activity store, extending date ranges and unioning the app and channel sets."""
    warehouse = Warehouse(spark, data_dir)
    return activity.normalize_sets(
        ACTIVITY_LOAD.run_date(warehouse, warehouse.output(output_dir), run_date)
    )


def promotion_daily_load(
    spark: SparkSession,
    data_dir: str,
    run_date: DateLike = START_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Merge one batch date into the promotion store, inserting new vouchers and applying GIVEN to USED transitions."""
    warehouse = Warehouse(spark, data_dir)
    return PROMOTION_LOAD.run_date(warehouse, warehouse.output(output_dir), run_date)


def demographic_backfill(
    spark: SparkSession,
    data_dir: str,
    first_date: DateLike | None = None,
    last_date: DateLike | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Backfill the demographic store over a range of landed dates (all dates by default)."""
    warehouse = Warehouse(spark, data_dir)
    return DEMOGRAPHIC_LOAD.backfill(
        warehouse, warehouse.output(output_dir), first_date, last_date
    )


def activity_backfill(
    spark: SparkSession,
    data_dir: str,
    first_date: DateLike | None = None,
    last_date: DateLike | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Backfill the activity store over a range of landed dates (all dates by default)."""
    warehouse = Warehouse(spark, data_dir)
    return activity.normalize_sets(
        ACTIVITY_LOAD.backfill(
            warehouse, warehouse.output(output_dir), first_date, last_date
        )
    )


def promotion_backfill(
    spark: SparkSession,
    data_dir: str,
    first_date: DateLike | None = None,
    last_date: DateLike | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Backfill the promotion store over a range of landed dates (all dates by default)."""
    warehouse = Warehouse(spark, data_dir)
    return PROMOTION_LOAD.backfill(
        warehouse, warehouse.output(output_dir), first_date, last_date
    )


def activity_rebuild_any_order(
    spark: SparkSession,
    data_dir: str,
    split_date: DateLike = "2021-12-15",
    output_dir: str | None = None,
) -> DataFrame:
    """Build a new activity store from the feed alone, loading recent dates first so that it is usable sooner.

    Older dates are merged afterwards, and both loads include `split_date`. Neither the load order
    nor the overlap affects the result.
    """
    boundary_date = as_date(split_date)
    warehouse = Warehouse(spark, data_dir)
    store = KeyedStore(warehouse.output(output_dir).store(ACTIVITY).location, ACTIVITY)
    for first, last in ((boundary_date, None), (None, boundary_date)):
        retry_on_conflict(
            partial(
                store.rewrite,
                ACTIVITY_LOAD.summary(warehouse, first, last),
                ACTIVITY_LOAD.rule,
            )
        )
    return store.read()


def partial_upsert_ages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the ages in the demographic store for the current year, leaving all other columns unchanged."""
    warehouse = Warehouse(spark, data_dir)
    store = warehouse.output(output_dir).store(DEMOGRAPHIC)
    return upsert_and_list(
        store,
        demographic.compute_current_ages(warehouse.read(USERS)),
        set_columns("age"),
    )


def pending_changes(
    spark: SparkSession,
    data_dir: str,
    first_date: DateLike | None = None,
    last_date: DateLike | None = None,
) -> DataFrame:
    """Dry-run a load over a range of landed dates, and return the keys it would insert or update.

    Up-to-date stores return no rows, so this also detects changes missed by a skipped or failed run.
    """
    warehouse = Warehouse(spark, data_dir)
    return union_all(
        warehouse.store(spec.table)
        .preview(
            spec.summary(warehouse, first_date, last_date), skip_unchanged(spec.rule)
        )
        .select(*spec.labels(), "outcome")
        for spec in LOADS
    )
