"""Named customer segments, persisted in a store so that campaign tools receive only membership changes."""

import json
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from walletlake.dates import START_DATE, DateLike, as_date
from walletlake.operators.merge import Record, MergeAction
from walletlake.reports.audiences import customer_overview
from walletlake.schemas import Table
from walletlake.sources.files import Location
from walletlake.sources.store import retry_on_conflict
from walletlake.sources.warehouse import Warehouse

CUSTOMER_SEGMENTS = Table(
    "customer_segments",
    {"user_id": "bigint", "segments": "array<string>"},
    key=("user_id",),
)

# Each segment is a SQL predicate over the customer overview columns plus `idle_days` and `days_since_pay`.
STANDARD_SEGMENTS = {
    "young_payers": "age BETWEEN 18 AND 24 AND days_since_pay < 30",
    "active_non_payers": "idle_days < 30 AND last_pay_date IS NULL",
    "lapsed_payers": "days_since_pay BETWEEN 30 AND 180",
    "explorers": "app_count >= 5",
    "voucher_regulars": "used_vouchers >= 2",
    "idle_voucher_holders": "live_vouchers > 0 AND idle_days >= 30",
}


def assign_segments(
    customers_df: DataFrame, definitions: Mapping[str, str], as_of: DateLike
) -> DataFrame:
    """Return each customer's `segments`, sorted by name. All definitions are evaluated in one pass with no shuffle."""
    as_of_date = F.lit(as_date(as_of))
    matched_segments = F.array(
        *(
            F.when(F.expr(condition), name)
            for name, condition in sorted(definitions.items())
        )
    )
    return customers_df.withColumns(
        {
            "idle_days": F.datediff(as_of_date, "last_active_date"),
            "days_since_pay": F.datediff(as_of_date, "last_pay_date"),
        }
    ).select(
        "user_id",
        F.array_compact(matched_segments.cast("array<string>")).alias("segments"),
    )


def move_between_segments(stored: Record, incoming: Record) -> MergeAction:
    """Merge rule that overwrites the stored segments and records which ones the customer `entered` and `left`."""
    old_segments, new_segments = (
        F.coalesce(record["segments"], F.array()) for record in (stored, incoming)
    )
    changes = {
        "entered": F.array_except(new_segments, old_segments),
        "left": F.array_except(old_segments, new_segments),
    }
    return MergeAction(
        {"segments": new_segments}, old_segments != new_segments, changes
    )


def refresh_segments(
    spark: SparkSession,
    data_dir: str,
    as_of: DateLike = START_DATE,
    definitions_file: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Refresh the `customer_segments` store, and return one row per segment membership change.

    `definitions_file` is a JSON file mapping segment names to SQL predicates. If set, it replaces `STANDARD_SEGMENTS`.
    """
    definitions = (
        json.loads(Location(spark, definitions_file).read_text())
        if definitions_file
        else STANDARD_SEGMENTS
    )
    store = Warehouse(spark, data_dir).output(output_dir).store(CUSTOMER_SEGMENTS)
    memberships_df = assign_segments(
        customer_overview(spark, data_dir, as_of), definitions, as_of
    )

    def refresh() -> DataFrame:
        base_version = store.version()
        # Customers known only as voucher holders can drop out of the overview. The full join clears their segments too.
        all_customers_df = memberships_df.join(
            store.read(base_version).select("user_id"), "user_id", "full"
        )
        return store.upsert(
            all_customers_df, move_between_segments, base=base_version
        ).written

    return (
        retry_on_conflict(refresh)
        .unpivot("user_id", ["entered", "left"], "change", "names")
        .select("user_id", F.explode("names").alias("segment"), "change")
    )
