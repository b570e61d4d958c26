"""Approximate reports based on fixed-size sketches, for metrics whose exact computation would shuffle every user."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from walletlake.dates import DateLike, parse_date_range, filter_by_batch_date
from walletlake.functions.filters import filled
from walletlake.records.promotion import is_grant
from walletlake.records.transactions import counted, payments
from walletlake.schemas import CAMPAIGNS, PROMOTIONS, TRANS_TYPES, TRANSACTIONS, Table
from walletlake.sources.store import retry_on_conflict
from walletlake.sources.warehouse import Warehouse

USER_SKETCHES = Table(
    "active_user_sketches",
    {"batch_date": "date", "row_count": "bigint", "users": "binary"},
    key=("batch_date",),
)

# Log2 of the sketch sizes. Each gives a standard error under 0.8%, about a sixth of the 5% error tolerance.
HLL_BITS = 15
THETA_BITS = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def build_daily_sketches(transactions: DataFrame, trans_types: DataFrame) -> DataFrame:
    """Return the qualifying transaction count and a HyperLogLog sketch of active users for each batch date."""
    return (
        counted(transactions, trans_types)
        .groupBy("batch_date")
        .agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_agg("user_id", HLL_BITS).alias("users"),
        )
    )


def estimate_active_users(sketches: DataFrame) -> DataFrame:
    """Estimate daily, weekly and monthly active users by merging the daily sketches."""
    period_starts = F.create_map(
        F.lit("day"),
        F.col("batch_date"),
        F.lit("week"),
        F.trunc("batch_date", "week"),
        F.lit("month"),
        F.trunc("batch_date", "month"),
    )
    return (
        sketches.select(
            F.explode(period_starts).alias("grain", "period_start"),
            "row_count",
            "users",
        )
        .groupBy("grain", "period_start")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.hll_sketch_estimate(F.hll_union_agg("users")).alias("users_estimate"),
        )
    )


def find_heavy_users(transactions: DataFrame, share: float) -> DataFrame:
    """Return the heavy hitters: users with at least `share` of all rows that have a non-null user ID.

    A frequent-items pass yields a few hundred candidates with no false negatives. A second scan counts each
    candidate and puts all other users in one group, so no task holds or shuffles a count for every user.
    """
    user_rows = transactions.filter(filled("user_id"))
    candidate_ids = user_rows.freqItems(["user_id"], share / 2).first()[0]
    group_key = F.when(F.col("user_id").isin(candidate_ids), F.col("user_id"))
    return (
        user_rows.groupBy(group_key.alias("user_id"))
        .agg(F.count("*").alias("rows_estimate"))
        .agg(
            F.collect_list(F.struct("user_id", "rows_estimate")).alias("candidates"),
            F.sum("rows_estimate").alias("total_rows"),
        )
        .select(F.inline("candidates"), "total_rows")
        .filter(
            F.col("user_id").isNotNull()
            & (F.col("rows_estimate") / F.col("total_rows") >= share)
        )
    )


def estimate_audience_overlaps(events: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Estimate combined reach and overlap for each pair in `campaigns`, using one theta sketch per campaign.

    Only sketches are compared, so the cost after the scan scales with the number of campaigns, not customers.
    """
    sketches = (
        events.filter(is_grant() & F.col("customer_id").isNotNull())
        .join(campaigns, "campaign_id", "left_semi")
        .groupBy("campaign_id")
        .agg(F.theta_sketch_agg("customer_id", THETA_BITS).alias("audience"))
    )
    campaign_ids = campaigns.agg(F.collect_list("campaign_id")).scalar()
    higher_ids = F.filter(
        "listed", lambda campaign_id: campaign_id > F.col("campaign_a")
    )
    reach = F.theta_sketch_estimate(
        F.theta_union("audience_a", "audience_b", THETA_BITS)
    )
    overlap = F.theta_sketch_estimate(F.theta_intersection("audience_a", "audience_b"))
    return (
        sketches.toDF("campaign_a", "audience_a")
        .withColumn("listed", campaign_ids)
        .select("campaign_a", "audience_a", F.explode(higher_ids).alias("campaign_b"))
        .join(sketches.toDF("campaign_b", "audience_b"), "campaign_b")
        .select(
            "campaign_a",
            "campaign_b",
            reach.alias("reach_estimate"),
            F.least(overlap, reach).alias("overlap_estimate"),
        )
    )


def approx_active_users(
    spark: SparkSession,
    data_dir: str,
    first_date: DateLike | None = None,
    last_date: DateLike | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Estimate daily, weekly and monthly active users from one persisted sketch per date.

    Only the given date range is read and sketched. All stored sketches in that range are overwritten, including
    those for dates that no longer have rows. Sketches that earlier runs stored in `output_dir` for other dates
    are reused.
    """
    warehouse = Warehouse(spark, data_dir)
    transactions = filter_by_batch_date(
        warehouse.read(TRANSACTIONS), first_date, last_date
    )
    store = warehouse.output(output_dir).store(USER_SKETCHES)
    new_sketches = build_daily_sketches(transactions, warehouse.lookup(TRANS_TYPES))
    in_date_range = F.col("batch_date").between(
        *map(str, parse_date_range(first_date, last_date))
    )
    retry_on_conflict(
        lambda: store.revise(
            lambda stored: stored.filter(~in_date_range).unionByName(new_sketches)
        )
    )
    return estimate_active_users(store.read())


def approx_payment_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 payment amounts per app, for setting minimum spends on vouchers."""
    warehouse = Warehouse(spark, data_dir)
    quantiles = F.percentile_approx(
        "amount", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        payments(warehouse.read(TRANSACTIONS), warehouse.lookup(TRANS_TYPES))
        .filter(filled("app_id", "amount"))
        .groupBy("app_id")
        .agg(
            F.count("*").alias("payments"),
            *(quantiles[i].alias(name) for i, name in enumerate(QUANTILES))
        )
    )


def approx_heavy_users(
    spark: SparkSession, data_dir: str, share: float = 0.005
) -> DataFrame:
    """Find accounts with a large share of all transactions, so they can be excluded from consumer audiences."""
    return find_heavy_users(Warehouse(spark, data_dir).read(TRANSACTIONS), share)


def approx_campaign_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate combined reach and overlap for each campaign pair, to avoid targeting customers twice."""
    warehouse = Warehouse(spark, data_dir)
    return estimate_audience_overlaps(
        warehouse.read(PROMOTIONS), warehouse.lookup(CAMPAIGNS)
    )
