"""Land delivered text files in the date-partitioned Parquet lake, which also serves as the raw archive."""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from walletlake.dates import DateLike, parse_date_range
from walletlake.functions.times import date_array
from walletlake.functions.totals import total
from walletlake.schemas import (
    CAMPAIGNS,
    FEEDS,
    LOOKUPS,
    PROMOTIONS,
    TRANSACTIONS,
    USERS,
    Feed,
    Table,
)
from walletlake.session import run_concurrently
from walletlake.sources.frames import listed, materialize, union_all
from walletlake.sources.inbox import Inbox, read_delimited
from walletlake.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def land_dates(
    inbox: Inbox, output: Warehouse, feed: Feed, dates: Sequence[date]
) -> DataFrame:
    """Land the feed's inbox folders for `dates`, overwriting those partitions, and return the landed rows.

    Each input file contains a single date, so the write needs no shuffle.
    """
    lake = output.lake(feed)
    if dates:
        lake.replace_dates(inbox.read(feed, dates), dates)
        log.info(
            "landed %s of %s to %s in %s",
            feed.label,
            dates[0],
            dates[-1],
            lake.location,
        )
    return lake.read(dates)


def land_range(
    inbox: Inbox,
    output: Warehouse,
    feed: Feed,
    first: DateLike | None = None,
    last: DateLike | None = None,
) -> DataFrame:
    """Land a feed's inbox folders within a date range (all dates by default)."""
    start, end = parse_date_range(first, last)
    return land_dates(
        inbox, output, feed, [day for day in inbox.dates(feed) if start <= day <= end]
    )


def land_users(
    spark: SparkSession,
    data_dir: str,
    first_date: DateLike | None = None,
    last_date: DateLike | None = None,
    inbox_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Land the delivered profile updates in the lake, partitioned by date."""
    warehouse = Warehouse(spark, data_dir)
    return land_range(
        warehouse.inbox(inbox_dir),
        warehouse.output(output_dir),
        USERS,
        first_date,
        last_date,
    )


def land_transactions(
    spark: SparkSession,
    data_dir: str,
    first_date: DateLike | None = None,
    last_date: DateLike | None = None,
    inbox_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Land the delivered transactions in the lake, partitioned by date."""
    warehouse = Warehouse(spark, data_dir)
    return land_range(
        warehouse.inbox(inbox_dir),
        warehouse.output(output_dir),
        TRANSACTIONS,
        first_date,
        last_date,
    )


def land_promotions(
    spark: SparkSession,
    data_dir: str,
    first_date: DateLike | None = None,
    last_date: DateLike | None = None,
    inbox_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Land the delivered voucher events in the lake, partitioned by date."""
    warehouse = Warehouse(spark, data_dir)
    return land_range(
        warehouse.inbox(inbox_dir),
        warehouse.output(output_dir),
        PROMOTIONS,
        first_date,
        last_date,
    )


def load_lookup_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the campaign settings and code names as the jobs parse them from the five TSV lookup files.

    Use this to validate a file after editing it: unparseable values appear as null. Fails if a file is missing.
    """
    warehouse = Warehouse(spark, data_dir)
    if missing_files := [
        str(file) for file in map(warehouse.text_file, LOOKUPS) if not file.exists()
    ]:
        raise FileNotFoundError(f"missing lookup files: {', '.join(missing_files)}")

    def read_lookup(table: Table) -> DataFrame:
        lookup_df = read_delimited(
            spark, str(warehouse.text_file(table)), table.columns
        )
        value_cols = table.values if table == CAMPAIGNS else ["name"]
        return lookup_df.toDF("code", *value_cols).withColumn(
            "lookup", F.lit(table.name)
        )

    return union_all(map(read_lookup, LOOKUPS)).select(
        "lookup", "code", "name", *CAMPAIGNS.values
    )


def initialize_lake(warehouse: Warehouse, output: Warehouse, feed: Feed) -> None:
    """Seed the feed's output lake from its source table, partitioned by date, if the lake is empty."""
    if not output.lake(feed).dates():
        # Rebalance to avoid small files while still splitting skewed dates across tasks.
        output.lake(feed).replace_dates(
            warehouse.read(feed).hint("rebalance", "batch_date")
        )


def reland_feed(inbox: Inbox, output: Warehouse, feed: Feed) -> DataFrame:
    """Land all of the feed's inbox folders, overwriting matching partitions, and return before/after counts by date."""
    lake = output.lake(feed)
    delivered_dates = inbox.dates(feed)
    # Materialize the per-date counts now, because the underlying files are about to be overwritten.
    before_df = materialize(
        lake.read().groupBy("batch_date").agg(F.count("*").alias("rows_before"))
    )
    existing_dates = lake.dates()
    land_dates(inbox, output, feed, delivered_dates)
    after_df = (
        lake.read()
        .groupBy("batch_date")
        .agg(
            F.count("*").alias("rows_after"),
            F.count_distinct(feed.user_column).alias("users_after"),
        )
    )
    dates_df = listed(
        output.spark, date_array([*existing_dates, *delivered_dates]), "batch_date"
    )

    def is_batch_date_in(dates: Sequence[date]) -> Column:
        return F.array_contains(date_array(dates), F.col("batch_date"))

    outcome = (
        F.when(~is_batch_date_in(delivered_dates), "kept")
        .when(is_batch_date_in(existing_dates), "replaced")
        .otherwise("added")
    )
    metric_cols = ("rows_before", "rows_after", "users_after")
    return (
        union_all([dates_df, before_df, after_df])
        .groupBy("batch_date")
        .agg(*(total(name).alias(name) for name in metric_cols))
        .select(
            F.lit(feed.label).alias("feed"),
            "batch_date",
            outcome.alias("outcome"),
            *metric_cols,
        )
    )


def reland_dates(
    spark: SparkSession,
    data_dir: str,
    inbox_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Land new and redelivered folders, overwriting only their partitions, and report the outcome for each date.

    If the output folder has no lake yet, it is initialized from the feed tables in `data_dir`.
    """
    warehouse = Warehouse(spark, data_dir)
    inbox = warehouse.inbox(inbox_dir)
    output = warehouse.output(output_dir)

    def run(feed: Feed) -> DataFrame:
        initialize_lake(warehouse, output, feed)
        return reland_feed(inbox, output, feed)

    return union_all(run_concurrently(spark, run, FEEDS))
