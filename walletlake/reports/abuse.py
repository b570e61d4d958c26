"""Detection of voucher abuse, which is not visible in the promotion store because it keeps only the first use."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from walletlake.functions.filters import filled
from walletlake.operators.components import connected_components
from walletlake.operators.skew import salted_join
from walletlake.records.promotion import GIVEN, is_grant, is_used
from walletlake.schemas import CAMPAIGNS, PROMOTION, PROMOTIONS
from walletlake.sources.frames import materialize, union_all
from walletlake.sources.warehouse import Warehouse

# Codes with more distinct customers than this are treated as public and imply no link between those customers.
MAX_PERSONAL_HANDLERS = 20


def flag_voucher_misuse(
    events: DataFrame, campaigns: DataFrame, stored_vouchers: DataFrame
) -> DataFrame:
    """Return used vouchers with at least one misuse flag. A stored record counts as a grant to its customer.

    Grants and uses are matched with a two-stage aggregation instead of a join: by code and customer, then
    by code. This distributes a public code's rows by customer to avoid skew.
    """
    is_late = is_used() & (F.col("event_time") > F.col("expire_date"))
    grants_and_uses = events.filter(filled("voucher_code") & (is_grant() | is_used()))
    stored_grants = stored_vouchers.select(
        "voucher_code", "customer_id", F.lit(GIVEN).alias("status")
    )
    all_events = union_all(
        [grants_and_uses.join(campaigns, "campaign_id", "left"), stored_grants]
    )
    has_grant = F.col("holds")
    has_customer_id = F.col("customer_id").isNotNull()
    flags = {
        "used_twice": F.sum("uses") > 1,
        "no_grant": ~F.bool_or(has_grant),
        "other_customer": F.bool_or(has_customer_id & has_grant)
        & F.bool_or(has_customer_id & ~has_grant),
        "after_expiry": F.bool_or("is_late").eqNullSafe(True),
    }
    return (
        all_events.groupBy(
            "voucher_code",
            "customer_id",
            "status",
            F.when(is_used(), F.col("event_time")),
        )
        .agg(F.bool_or(is_late).alias("is_late"))
        .groupBy("voucher_code", "customer_id")
        .agg(
            F.count_if(is_used()).alias("uses"),
            F.bool_or(is_grant()).alias("holds"),
            F.bool_or("is_late").alias("is_late"),
        )
        .groupBy("voucher_code")
        .agg(
            F.sum("uses").alias("uses"),
            *(flag.alias(name) for name, flag in flags.items())
        )
        .filter((F.col("uses") > 0) & F.greatest(*flags))
    )


def find_sharing_rings(
    events: DataFrame, max_handlers: int = MAX_PERSONAL_HANDLERS
) -> DataFrame:
    """Find connected components of customers who share personal codes. `ring_id` is the lowest customer id.

    Keeping the first `max_handlers + 1` customers per code is enough to detect a public code, and lets each
    task drop the remaining rows before the shuffle. A personal code's customers get an edge to its first
    customer only, which yields the same components as an edge for every pair.
    """
    code_window = Window.partitionBy("voucher_code")
    edges = materialize(
        events.filter(filled("voucher_code", "customer_id"))
        .select("voucher_code", "customer_id")
        .distinct()
        .withColumn("place", F.row_number().over(code_window.orderBy("customer_id")))
        .filter(F.col("place") <= max_handlers + 1)
        .withColumns(
            {
                "handlers": F.count("*").over(code_window),
                "source": F.min("customer_id").over(code_window),
            }
        )
        .filter((F.col("place") > 1) & (F.col("handlers") <= max_handlers))
        .groupBy("source", F.col("customer_id").alias("target"))
        .agg(F.count_if(F.col("place") == 2).alias("codes"))
    )
    code_counts = edges.groupBy(F.col("source").alias("node")).agg(
        F.sum("codes").alias("codes")
    )
    members = materialize(connected_components(edges).join(code_counts, "node", "left"))
    rings = members.groupBy("component").agg(
        F.min("node").alias("ring_id"),
        F.count("*").alias("ring_size"),
        F.sum("codes").alias("ring_codes"),
    )
    return salted_join(members, rings, ["component"], spread_by="node").select(
        F.col("node").alias("customer_id"), "ring_id", "ring_size", "ring_codes"
    )


def voucher_misuse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return vouchers used more than once, without a grant, by another customer or after campaign expiry."""
    warehouse = Warehouse(spark, data_dir)
    return flag_voucher_misuse(
        warehouse.read(PROMOTIONS),
        warehouse.lookup(CAMPAIGNS),
        warehouse.records(PROMOTION),
    )


def voucher_sharing_rings(
    spark: SparkSession, data_dir: str, max_handlers: int = MAX_PERSONAL_HANDLERS
) -> DataFrame:
    """Return groups of customers connected by shared personal vouchers."""
    return find_sharing_rings(Warehouse(spark, data_dir).read(PROMOTIONS), max_handlers)
