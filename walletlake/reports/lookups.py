"""Look up stored records by feed key, and split key sets into batches for external systems."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from walletlake.dates import START_DATE, DateLike, as_date, filter_by_batch_date
from walletlake.operators.lookup import lookup
from walletlake.operators.numbering import assign_batches
from walletlake.plans.loads import LOADS, LoadSpec
from walletlake.records.transactions import succeeded
from walletlake.schemas import (
    ACTIVITY,
    DEMOGRAPHIC,
    PROMOTION,
    PROMOTIONS,
    TRANSACTIONS,
    USERS,
)
from walletlake.session import run_concurrently
from walletlake.sources.frames import union_all
from walletlake.sources.store import retry_on_conflict
from walletlake.sources.warehouse import Warehouse

BATCH_SIZE = 1000


def fetch_day_records(
    spark: SparkSession,
    data_dir: str,
    run_date: DateLike = START_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Return the unmodified records from all three stores that the load for `run_date` has to merge with.

    Reads are pruned to that date in each feed and to the buckets containing its keys in each store. A store that
    isn't bucketed yet is first rewritten with bucketing in `output_dir`.
    """
    batch_date = as_date(run_date)
    warehouse = Warehouse(spark, data_dir)
    output = warehouse.output(output_dir)

    def fetch_records(spec: LoadSpec) -> DataFrame:
        store = output.store(spec.table)
        if not store.version().buckets:
            retry_on_conflict(store.lay_out)
        keys = spec.summary(warehouse, batch_date, batch_date).select(*spec.table.key)
        return spec.listing(lookup(store.read(around=keys), keys, *spec.table.key))

    return union_all(run_concurrently(spark, fetch_records, LOADS))


def lookup_stored_users(
    spark: SparkSession,
    data_dir: str,
    first_date: DateLike | None = None,
    last_date: DateLike | None = None,
) -> DataFrame:
    """Return activity records, as stored, for users with a successful transaction in the optional date range."""
    warehouse = Warehouse(spark, data_dir)
    users = (
        filter_by_batch_date(warehouse.read(TRANSACTIONS), first_date, last_date)
        .filter(succeeded())
        .select("user_id")
    )
    return lookup(warehouse.records(ACTIVITY, around=users), users, "user_id")


def lookup_stored_vouchers(
    spark: SparkSession,
    data_dir: str,
    first_date: DateLike | None = None,
    last_date: DateLike | None = None,
) -> DataFrame:
    """Return the stored records for the voucher codes in each batch date's events, within the optional date range."""
    warehouse = Warehouse(spark, data_dir)
    codes = filter_by_batch_date(
        warehouse.read(PROMOTIONS), first_date, last_date
    ).select("batch_date", "voucher_code")
    stored_vouchers = warehouse.records(PROMOTION, around=codes)
    return lookup(stored_vouchers, codes, "voucher_code").select(
        "batch_date", *PROMOTION.columns
    )


def batched_key_lookup(
    spark: SparkSession,
    data_dir: str,
    batch_size: int = BATCH_SIZE,
    first_date: DateLike | None = None,
    last_date: DateLike | None = None,
) -> DataFrame:
    """Return stored profiles for users in the optional date range, with each key's sequence and batch number.

    A single join covers all batches. Keys with no stored profile still consume a sequence number.
    """
    warehouse = Warehouse(spark, data_dir)
    users = filter_by_batch_date(warehouse.read(USERS), first_date, last_date)
    return assign_batches(users, "user_id", batch_size).join(
        warehouse.records(DEMOGRAPHIC, around=users), "user_id"
    )


def key_batch_lists(
    spark: SparkSession,
    data_dir: str,
    batch_size: int = BATCH_SIZE,
    first_date: DateLike | None = None,
    last_date: DateLike | None = None,
) -> DataFrame:
    """Batch each date's active user IDs into sorted, comma-separated lists, one per request to an external system."""
    transactions = Warehouse(spark, data_dir).read(TRANSACTIONS)
    successful_transactions = filter_by_batch_date(
        transactions, first_date, last_date
    ).filter(succeeded())
    sorted_keys = F.sort_array(F.collect_list("user_id")).cast("array<string>")
    return (
        assign_batches(
            successful_transactions, "user_id", batch_size, within=["batch_date"]
        )
        .groupBy("batch_date", "batch_no")
        .agg(
            F.count("*").alias("key_count"),
            F.min("user_id").alias("first_key"),
            F.max("user_id").alias("last_key"),
            F.array_join(sorted_keys, ",").alias("key_list"),
        )
    )
