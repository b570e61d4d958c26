"""Activity records: each user's first and last activity and payment dates, apps and payment channels."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from walletlake.functions.filters import prevent_inlining, filled
from walletlake.functions.sets import has_new_ids, collect_ids, union_ids
from walletlake.operators.merge import Record, MergeAction, has_changes
from walletlake.records.transactions import counted
from walletlake.schemas import ACTIVITY, TRANS_TYPES, TRANSACTIONS
from walletlake.sources.warehouse import Warehouse

# The latest transaction is chosen by batch date, then time. The other columns are deterministic tie-breakers.
NEWEST = ("batch_date", "transaction_time", "trans_type", "app_id")
SETS = ("pmc_ids", "app_ids")


def _when_payment(value: Column) -> Column:
    return F.when(F.col("is_payment"), value)


def _aggregate_activity(
    transactions: DataFrame, types: DataFrame, keys: list[str], *extra_aggs: Column
) -> DataFrame:
    """Aggregate valid transactions by `keys` into `newest`, `newest_payment`, both ID sets and `extra_aggs`.

    This is a single aggregation, so a hot key is partially aggregated in each task before the shuffle. The sets hold
    catalogue codes and don't grow with the number of transactions.
    """
    sort_key = F.struct(*(name for name in NEWEST if name not in keys))
    return (
        counted(transactions, types)
        .groupBy(*keys)
        .agg(
            F.max(sort_key).alias("newest"),
            F.max(_when_payment(sort_key)).alias("newest_payment"),
            collect_ids(_when_payment(F.col("pmc_id"))).alias("pmc_ids"),
            collect_ids("app_id").alias("app_ids"),
            *extra_aggs,
        )
        .withColumns(
            {
                "last_trans_type": F.col("newest.trans_type"),
                "last_pay_app_id": F.col("newest_payment.app_id"),
            }
        )
    )


def build_daily_records(transactions: DataFrame, types: DataFrame) -> DataFrame:
    """Build one record per user and batch date. Apps come from all valid transactions, channels from payments only."""
    pay_date = F.when(filled("newest_payment"), F.col("batch_date"))
    return _aggregate_activity(transactions, types, ["user_id", "batch_date"]).select(
        "user_id",
        "batch_date",
        pay_date.alias("pay_date"),
        "last_trans_type",
        "last_pay_app_id",
        *SETS,
    )


def summarise(transactions: DataFrame, types: DataFrame) -> DataFrame:
    """Aggregate all input dates into one activity record per user."""
    first_dates = (
        F.min("batch_date").alias("first_active_date"),
        F.min(_when_payment(F.col("batch_date"))).alias("first_pay_date"),
    )
    return _aggregate_activity(
        transactions, types, ["user_id"], *first_dates
    ).withColumns(
        {
            "last_active_date": F.col("newest.batch_date"),
            "last_pay_date": F.col("newest_payment.batch_date"),
        }
    )


def is_at_least_stored(value: Column, stored_value: Column) -> Column:
    """Check whether `value` is at least the stored value. Ties pass, so a corrected rerun of a date takes effect."""
    return value.isNotNull() & (stored_value.isNull() | (value >= stored_value))


def _merge_dated_values(stored: Record, incoming: Record) -> dict[str, Column]:
    """Extend the date ranges, taking the last transaction type and payment app from the side with the later date."""

    def pick_latest(date_col: str, name: str) -> Column:
        return F.when(
            is_at_least_stored(incoming[date_col], stored[date_col]), incoming[name]
        ).otherwise(stored[name])

    return {
        **{
            name: F.least(stored[name], incoming[name])
            for name in ("first_active_date", "first_pay_date")
        },
        **{
            name: F.greatest(stored[name], incoming[name])
            for name in ("last_active_date", "last_pay_date")
        },
        "last_trans_type": pick_latest("last_active_date", "last_trans_type"),
        "last_pay_app_id": pick_latest("last_pay_date", "last_pay_app_id"),
    }


def merge_values(stored: Record, incoming: Record) -> dict[str, Column]:
    """Merge the stored and incoming values into a record that covers both date ranges."""
    return _merge_dated_values(stored, incoming) | {
        name: union_ids(stored[name], incoming[name]) for name in SETS
    }


def has_record_changed(stored: Record, incoming: Record, merged: Record) -> Column:
    """Check whether `merged` differs from `stored`. A set changes only when it gains an ID; order is ignored."""
    scalar_values = {name: value for name, value in merged.items() if name not in SETS}
    return reduce(
        or_,
        (has_new_ids(stored[name], incoming[name]) for name in SETS),
        has_changes(stored, scalar_values),
    )


def accumulate(stored: Record, incoming: Record) -> MergeAction:
    """Apply the activity merge rule, which is idempotent and independent of the order in which dates are loaded."""
    merged = merge_values(stored, incoming)
    notes = {
        "first_date": incoming["first_active_date"],
        "advanced": ~merged["last_active_date"].eqNullSafe(stored["last_active_date"]),
    }
    return MergeAction(merged, has_record_changed(stored, incoming, merged), notes)


def normalize_sets(records: DataFrame) -> DataFrame:
    """Convert all ID sets to canonical form, including those of legacy records that no load has rewritten."""
    return records.withColumns({name: union_ids(F.col(name)) for name in SETS})


def _find_new_id_dates(
    transactions: DataFrame, types: DataFrame, stored: DataFrame
) -> DataFrame:
    """Return the first-seen dates of IDs that are not yet stored, per user and ID set."""
    id_columns = {"pmc_ids": _when_payment(F.col("pmc_id")), "app_ids": F.col("app_id")}
    first_seen = (
        counted(transactions, types)
        .select(
            "user_id",
            "batch_date",
            F.posexplode(F.array(*id_columns.values())).alias("set_no", "id"),
        )
        .filter(filled("id"))
        .groupBy("user_id", "set_no", "id")
        .agg(F.min("batch_date").alias("batch_date"))
    )
    is_stored = F.array_contains(
        F.array(*id_columns)[F.col("set_no")], F.col("id")
    ).eqNullSafe(True)
    date_aggs = (
        F.collect_set(F.when(F.col("set_no") == set_index, F.col("batch_date"))).alias(
            f"new_{name}"
        )
        for set_index, name in enumerate(id_columns)
    )
    return (
        first_seen.join(stored, "user_id", "left")
        .filter(~is_stored)
        .groupBy("user_id")
        .agg(*date_aggs)
    )


def build_change_log(
    transactions: DataFrame, types: DataFrame, stored: DataFrame
) -> DataFrame:
    """Compute which fields each date would change if all dates were loaded in order, without running the loads.

    A window with at most one row per calendar date aggregates each user's prior dates. The merge rule then
    derives the record's state before and after each date. The ID sets aren't rebuilt for every date, since
    they change exactly when an ID is seen for the first time.
    """
    batch_date = F.col("batch_date")
    pay_date = F.col("pay_date")
    daily_values = {
        "first_active_date": batch_date,
        "first_pay_date": pay_date,
        "last_active_date": batch_date,
        "last_pay_date": pay_date,
        "last_trans_type": F.col("day.last_trans_type"),
        "last_pay_app_id": F.col("day.last_pay_app_id"),
    }
    running_aggs = {
        "first_active_date": F.min(batch_date),
        "first_pay_date": F.min(pay_date),
        "last_active_date": F.max(batch_date),
        "last_pay_date": F.max(pay_date),
        "last_trans_type": F.last(daily_values["last_trans_type"]),
        "last_pay_app_id": F.max_by(daily_values["last_pay_app_id"], pay_date),
    }

    def get_record(prefix: str) -> Record:
        return {name: F.col(prefix + name) for name in daily_values}

    prior_dates = (
        Window.partitionBy("user_id")
        .orderBy(batch_date)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    before = _merge_dated_values(get_record("stored."), get_record("earlier_"))
    after = _merge_dated_values(get_record("before_"), daily_values)
    change_flags = {
        name: ~F.col(f"before_{name}").eqNullSafe(value)
        for name, value in after.items()
    }
    change_flags |= {name: F.array_contains(f"new_{name}", batch_date) for name in SETS}
    changed_fields = F.concat_ws(
        ",", *(F.when(change_flags[name], name) for name in sorted(change_flags))
    )
    is_new = F.col("is_stored").isNull() & F.col("earlier_last_active_date").isNull()
    return (
        build_daily_records(transactions, types)
        .alias("day")
        .withColumns(
            {
                f"earlier_{name}": agg.over(prior_dates)
                for name, agg in running_aggs.items()
            }
        )
        .join(
            stored.withColumn("is_stored", F.lit(True)).alias("stored"),
            "user_id",
            "left",
        )
        .join(_find_new_id_dates(transactions, types, stored), "user_id", "left")
        .withColumns({f"before_{name}": value for name, value in before.items()})
        .select(
            "user_id",
            "batch_date",
            is_new.alias("is_new"),
            prevent_inlining(changed_fields).alias("changed"),
        )
        .filter(F.col("changed") != "")
    )


def find_last_pay_app_gaps(transactions: DataFrame, types: DataFrame) -> DataFrame:
    """Find the user-days whose last payment is followed by a non-payment transaction."""
    return (
        _aggregate_activity(transactions, types, ["user_id", "batch_date"])
        .filter(F.col("newest") > F.col("newest_payment"))
        .select(
            "user_id",
            "batch_date",
            "last_pay_app_id",
            F.col("newest_payment.transaction_time").alias("last_pay_time"),
            F.col("newest.trans_type").alias("newest_type"),
            F.col("newest.app_id").alias("newest_app_id"),
        )
    )


def daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one activity record per user and date: payment date, last type, last payment app, channels and apps."""
    warehouse = Warehouse(spark, data_dir)
    return build_daily_records(
        warehouse.read(TRANSACTIONS), warehouse.lookup(TRANS_TYPES)
    )


def activity_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the activity records that change on each date, with the names of the changed fields."""
    warehouse = Warehouse(spark, data_dir)
    return build_change_log(
        warehouse.read(TRANSACTIONS),
        warehouse.lookup(TRANS_TYPES),
        warehouse.records(ACTIVITY),
    )


def last_pay_app_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List user-days where using only the latest transaction loses the payment app, to help repair legacy records."""
    warehouse = Warehouse(spark, data_dir)
    return find_last_pay_app_gaps(
        warehouse.read(TRANSACTIONS), warehouse.lookup(TRANS_TYPES)
    )
