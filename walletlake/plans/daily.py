"""Scheduled job that lands text feeds in the lake and upserts them into the stores, for one date or all due dates."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from walletlake.dates import (
    START_DATE,
    DateLike,
    as_date,
    parse_date_range,
    filter_by_batch_date,
)
from walletlake.functions.times import date_array
from walletlake.operators.merge import INSERTED, UPDATED
from walletlake.plans.landing import land_dates
from walletlake.plans.loads import LOADS, LoadSpec
from walletlake.schemas import FEEDS
from walletlake.session import run_concurrently
from walletlake.sources.frames import count_by, listed, union_all
from walletlake.sources.inbox import Inbox
from walletlake.sources.store import KeyedStore, UpsertResult, retry_on_conflict
from walletlake.sources.warehouse import Warehouse


class MissingFeedError(FileNotFoundError):
    """Raised when a feed hasn't been delivered for the run date."""


@dataclass(frozen=True)
class StoreRunResult:
    """The landed rows and upsert result for one store in a run."""

    name: str
    landed_rows: DataFrame
    store: KeyedStore
    receipt: UpsertResult

    def written(self, outcome: str) -> DataFrame:
        """Return the records written with the given `outcome` (inserted or updated)."""
        return self.receipt.written.filter(F.col("outcome") == outcome)


def run_dates(
    warehouse: Warehouse, inbox: Inbox, output: Warehouse, dates: Sequence[date]
) -> list[StoreRunResult]:
    """Land all three feeds for `dates` and upsert them into the stores. Reruns are idempotent."""
    lookups = {load.name: warehouse.lookup(load.lookup) for load in LOADS}
    first_date = min(dates, default=None)
    last_date = max(dates, default=None)

    def run_load(load: LoadSpec) -> StoreRunResult:
        landed_df = land_dates(inbox, output, load.feed, dates)
        summary_df = load.summarise(
            filter_by_batch_date(landed_df, first_date, last_date), lookups[load.name]
        )
        store = output.store(load.table)
        return StoreRunResult(
            load.name,
            landed_df,
            store,
            retry_on_conflict(lambda: store.upsert(summary_df, load.rule)),
        )

    return run_concurrently(warehouse.spark, run_load, LOADS)


def run_day(
    warehouse: Warehouse, inbox: Inbox, output: Warehouse, run_date: DateLike
) -> DataFrame:
    """Process one date and return row counts per store. Nothing is written if any feed is missing for that date."""
    day = as_date(run_date)
    missing_feeds = [feed.label for feed in FEEDS if day not in inbox.dates(feed)]
    if missing_feeds:
        raise MissingFeedError(f"{day} has no delivery of: {', '.join(missing_feeds)}")
    runs = run_dates(warehouse, inbox, output, [day])

    def union_store_rows(get_rows: Callable[[StoreRunResult], DataFrame]) -> DataFrame:
        return union_all(
            get_rows(run).select(F.lit(run.name).alias("store")) for run in runs
        )

    def build_metric_column(get_metric: Callable[[UpsertResult], int]) -> Column:
        return F.coalesce(
            *(
                F.when(F.col("store") == run.name, get_metric(run.receipt))
                for run in runs
            )
        ).cast("bigint")

    # Upsert metrics were collected during the writes, and row counts for whole Parquet files come from their footers.
    return count_by(
        listed(warehouse.spark, F.lit([run.name for run in runs]), "store"),
        landed_rows=union_store_rows(lambda run: run.landed_rows),
        advanced=union_store_rows(lambda run: run.written(UPDATED).filter("advanced")),
        snapshot_rows=union_store_rows(
            lambda run: run.store.snapshot(run.receipt.version)
        ),
    ).select(
        "store",
        "landed_rows",
        build_metric_column(lambda result: result.keys).alias("day_keys"),
        build_metric_column(lambda result: result.inserted).alias("inserted"),
        "advanced",
        (
            F.col("snapshot_rows")
            + build_metric_column(lambda result: result.version.added)
        ).alias("stored_rows"),
    )


def catch_up(
    warehouse: Warehouse,
    inbox: Inbox,
    output: Warehouse,
    first_date: DateLike,
    last_date: DateLike | None,
) -> DataFrame:
    """Process all fully delivered dates in a range in one pass, and return the status and row counts for every date."""
    start, end = parse_date_range(as_date(first_date), last_date)
    if last_date is None:
        end = inbox.latest_date() or date.min
    delivered_dates = set.intersection(*(set(inbox.dates(feed)) for feed in FEEDS))
    complete_dates = sorted(day for day in delivered_dates if start <= day <= end)
    expected_dates = (
        F.sequence(F.lit(start), F.lit(end)) if start <= end else date_array([])
    )

    runs = run_dates(warehouse, inbox, output, complete_dates)
    metric_dfs = {
        "landed_rows": union_all(
            run.landed_rows.select(F.col("batch_date").alias("run_date"))
            for run in runs
        ),
        **{
            f"new_{run.name}": run.written(INSERTED).select(
                F.col("first_date").alias("run_date")
            )
            for run in runs
        },
    }
    status = F.when(
        F.array_contains(date_array(complete_dates), F.col("run_date")), "done"
    ).otherwise("missing_feed")
    counts = count_by(listed(warehouse.spark, expected_dates, "run_date"), **metric_dfs)
    return counts.select("run_date", status.alias("status"), *metric_dfs)


def daily_run(
    spark: SparkSession,
    data_dir: str,
    run_date: DateLike = START_DATE,
    inbox_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Load one date's three text feeds into the three stores and report row counts per store.

    Nothing is written unless all three feeds have at least a header for the date. `advanced` counts the
    stored records updated to a newer profile, to a later active date, or from granted to used.
    """
    warehouse = Warehouse(spark, data_dir)
    return run_day(
        warehouse, warehouse.inbox(inbox_dir), warehouse.output(output_dir), run_date
    )


def catch_up_run(
    spark: SparkSession,
    data_dir: str,
    first_date: DateLike = START_DATE,
    last_date: DateLike | None = None,
    inbox_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Process a date range, by default up to the latest delivery, and report the rows added per date.

    Dates with a missing feed are reported and skipped without blocking later dates. All other dates are
    landed and merged in one batch, leaving the stores in the same state as daily runs in date order.
    """
    warehouse = Warehouse(spark, data_dir)
    return catch_up(
        warehouse,
        warehouse.inbox(inbox_dir),
        warehouse.output(output_dir),
        first_date,
        last_date,
    )
