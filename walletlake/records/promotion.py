"""Promotion records: each voucher's owner, status and validity. The only status transition is GIVEN to USED."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from walletlake.functions.filters import filled
from walletlake.functions.times import epoch_seconds, from_epoch_seconds
from walletlake.operators.latest import max_row_per_key
from walletlake.operators.merge import Record, MergeAction
from walletlake.schemas import CAMPAIGNS, PROMOTION, PROMOTIONS
from walletlake.sources.warehouse import Warehouse

# The two voucher statuses (matched exactly) and the campaign type whose vouchers share a fixed expiry date.
GIVEN = "GIVEN"
USED = "USED"
FIXED_END = 1

# The latest event is chosen by timestamp. On a tie, USED takes precedence because it sorts after GIVEN.
NEWEST = ("event_time", "status", "campaign_id", "customer_id")


def is_grant() -> Column:
    """Check whether an event or stored voucher has status GIVEN."""
    return F.col("status") == GIVEN


def is_used() -> Column:
    """Check whether an event or stored voucher has status USED."""
    return F.col("status") == USED


def _end_of_duration(grant_time: Column) -> Column:
    return from_epoch_seconds(epoch_seconds(grant_time) + F.col("expire_time"))


def _ends_with_campaign(duration_end: Column) -> Column:
    return (F.col("campaign_type") == FIXED_END) | (F.col("expire_date") < duration_end)


def deadline(grant_time: Column) -> Column:
    """Compute a voucher's expiry time. The row must include its campaign's columns.

    Expiry is the grant time, truncated to the second, plus the campaign's voucher duration, capped at the
    campaign's end. Fixed-end campaigns always use the campaign's end.
    """
    duration_end = _end_of_duration(grant_time)
    return F.when(_ends_with_campaign(duration_end), F.col("expire_date")).otherwise(
        duration_end
    )


def with_valid_date(events: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Return the events of known campaigns with `valid_date` (time of use, otherwise expiry) and its `basis`."""
    event_time = F.col("event_time")
    basis = (
        F.when(is_used(), "use_time")
        .when(_ends_with_campaign(_end_of_duration(event_time)), "expire_date")
        .otherwise("duration")
    )
    return events.join(campaigns, "campaign_id").select(
        *events.columns,
        F.when(is_used(), event_time)
        .otherwise(deadline(event_time))
        .alias("valid_date"),
        basis.alias("basis")
    )


def filter_known_events(events: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Keep events with a non-null voucher code and a known campaign."""
    return events.filter(F.col("voucher_code").isNotNull()).join(
        campaigns, "campaign_id", "left_semi"
    )


def build_daily_records(events: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Keep the latest event per voucher and batch date, so a voucher given and used on one date counts as used."""
    latest_events = max_row_per_key(
        filter_known_events(events, campaigns), ["voucher_code", "batch_date"], NEWEST
    )
    return with_valid_date(latest_events, campaigns).select(
        "voucher_code", "batch_date", *PROMOTION.values
    )


def summarise(events: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Return each voucher's `first` and `first_use` daily records, the only two that a load can write."""
    record = F.struct("batch_date", *PROMOTION.values)
    return (
        build_daily_records(events, campaigns)
        .groupBy("voucher_code")
        .agg(
            F.min(record).alias("first"),
            F.min(F.when(is_used(), record)).alias("first_use"),
        )
    )


def _transitions_to_used(
    is_new: Column, stored_status: Column, summary: Record
) -> Column:
    """Check whether a voucher with status GIVEN, either stored or newly inserted, has an incoming USED record."""
    initial_status = F.when(is_new, summary["first"]["status"]).otherwise(stored_status)
    return (initial_status == GIVEN) & summary["first_use"].isNotNull()


def given_to_used(stored: Record, incoming: Record) -> MergeAction:
    """Apply the promotion merge rule: insert new vouchers, and update stored ones only from GIVEN to USED."""
    becomes_used = _transitions_to_used(
        stored["voucher_code"].isNull(), stored["status"], incoming
    )
    first = incoming["first"]
    first_use = incoming["first_use"]
    values = {
        name: F.when(becomes_used, first_use[name]).otherwise(first[name])
        for name in PROMOTION.values
    }
    return MergeAction(
        values,
        becomes_used,
        notes={"first_date": first["batch_date"], "advanced": becomes_used},
    )


def build_change_log(summary: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the records that loading all dates in order would write: at most one insert and one update per voucher."""
    existing = stored.select(
        "voucher_code",
        F.lit(True).alias("is_stored"),
        F.col("status").alias("stored_status"),
    )
    is_new = F.col("is_stored").isNull()
    records = {name: F.col(name) for name in ("first", "first_use")}
    becomes_used = _transitions_to_used(is_new, F.col("stored_status"), records)
    changes = F.array(
        F.when(is_new, records["first"].withField("is_new", F.lit(True))),
        F.when(becomes_used, records["first_use"].withField("is_new", F.lit(False))),
    )
    return (
        summary.join(existing, "voucher_code", "left")
        .select("voucher_code", F.inline(changes))
        .filter(filled("is_new"))
        .select("voucher_code", "batch_date", "is_new", *PROMOTION.values)
    )


def find_order_conflicts(daily_records: DataFrame) -> DataFrame:
    """Find vouchers whose final record comes from a different date when dates are loaded in reverse order."""
    record = F.struct("batch_date", "status")

    def get_final_record(agg_fn) -> Column:
        first = agg_fn(record)
        first_use = agg_fn(F.when(is_used(), record))
        return F.coalesce(F.when(first.status == GIVEN, first_use), first)

    return (
        daily_records.groupBy("voucher_code")
        .agg(
            get_final_record(F.min).alias("forward"),
            get_final_record(F.max).alias("reverse"),
        )
        .select(
            "voucher_code",
            F.col("forward.batch_date").alias("forward_date"),
            F.col("forward.status").alias("forward_status"),
            F.col("reverse.batch_date").alias("reverse_date"),
            F.col("reverse.status").alias("reverse_status"),
        )
        .filter(F.col("forward_date") != F.col("reverse_date"))
    )


def voucher_valid_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return voucher events with their validity date and the campaign rule that determined it."""
    warehouse = Warehouse(spark, data_dir)
    return with_valid_date(warehouse.read(PROMOTIONS), warehouse.lookup(CAMPAIGNS))


def promotion_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest event per voucher and date, with its validity date."""
    warehouse = Warehouse(spark, data_dir)
    return build_daily_records(warehouse.read(PROMOTIONS), warehouse.lookup(CAMPAIGNS))


def promotion_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every record that daily loads write to the promotion store: new vouchers and updates to USED."""
    warehouse = Warehouse(spark, data_dir)
    return build_change_log(
        summarise(warehouse.read(PROMOTIONS), warehouse.lookup(CAMPAIGNS)),
        warehouse.records(PROMOTION),
    )


def promotion_order_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List vouchers whose stored record depends on load order. Check these before backfilling out of order."""
    return find_order_conflicts(promotion_day(spark, data_dir))
