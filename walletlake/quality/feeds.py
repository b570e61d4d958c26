"""Feed quality checks: malformed lines, rejected rows, missing dates, delivery lag and column profiles."""

import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from walletlake.dates import START_DATE, DateLike, as_date, filter_by_batch_date
from walletlake.functions.cells import is_malformed
from walletlake.functions.filters import prevent_inlining, filled
from walletlake.functions.totals import total
from walletlake.records.transactions import succeeded
from walletlake.schemas import (
    CAMPAIGNS,
    FEED_LINES,
    FEEDS,
    GENDERS,
    LOOKUPS,
    PROMOTIONS,
    TRANS_TYPES,
    TRANSACTIONS,
    USERS,
    Feed,
    Table,
)
from walletlake.session import settings
from walletlake.sources.frames import materialize, union_all
from walletlake.sources.inbox import extract_data_lines
from walletlake.sources.warehouse import Warehouse

ACCEPTED = "accepted"

# Maps each storage type used by the column profile to the column types that cast to it losslessly.
_VALUE_SLOTS = {
    "bigint": ("int", "bigint"),
    "timestamp_ntz": ("date", "timestamp_ntz"),
    "string": ("string",),
}

# A profiling task holds its values in memory: a few hundred MB if this many cells are all distinct.
_CELLS_PER_TASK = 2_000_000

# A scan task may buffer its entire shuffle output, at about 100 bytes per distinct cell.
_CELLS_PER_READER = 8_000_000

# Pairs of a feed definition and its rows.
FeedRows = list[tuple[Feed, DataFrame]]


def _read_all_feeds(warehouse: Warehouse) -> FeedRows:
    return [(feed, warehouse.read(feed)) for feed in FEEDS]


def _feed_label(feed: Feed) -> Column:
    return F.lit(feed.label).alias("feed")


def find_malformed_lines(lines: DataFrame, feed: Feed) -> DataFrame:
    """Return the feed's inbox data lines that would parse with lost or shifted values, each with its `problem`."""
    cell_count = F.size("cells")
    data_types = feed.cells.values()
    bad_positions = (
        F.when(is_malformed(F.get("cells", i), dtype), i + 1)
        for i, dtype in enumerate(data_types)
    )
    problem = (
        F.when(cell_count < len(feed.cells), "too_few_cells")
        .when(cell_count > len(feed.cells), "too_many_cells")
        .when(filled("first_bad_cell"), "unreadable_cell")
    )
    return (
        extract_data_lines(lines, feed)
        .withColumn("first_bad_cell", prevent_inlining(F.coalesce(*bad_positions)))
        .select(
            *FEED_LINES.columns,
            cell_count.alias("cells"),
            problem.alias("problem"),
            "first_bad_cell",
        )
        .where(filled("problem"))
    )


def with_rejection_reasons(warehouse: Warehouse) -> FeedRows:
    """Add a `reason` column to every feed: the first validation rule that the row fails, or 'accepted'."""

    def classify(
        feed: Feed, reasons: Column, lookup: Table, unmatched_reason: str
    ) -> tuple[Feed, DataFrame]:
        known_codes = warehouse.lookup(lookup).select(
            *lookup.key, F.lit(True).alias("is_known")
        )
        reason = reasons.when(F.col("is_known").isNull(), unmatched_reason).otherwise(
            ACCEPTED
        )
        rows = warehouse.read(feed).join(known_codes, list(lookup.key), "left")
        return feed, rows.select(reason.alias("reason"), *feed.columns)

    def flag_null(key: str) -> Column:
        return F.when(F.col(key).isNull(), "null_key")

    return [
        classify(USERS, flag_null("user_id"), GENDERS, "unknown_gender"),
        classify(
            TRANSACTIONS,
            flag_null("user_id").when(~succeeded(), "not_successful"),
            TRANS_TYPES,
            "unknown_type",
        ),
        classify(PROMOTIONS, flag_null("voucher_code"), CAMPAIGNS, "unknown_campaign"),
    ]


def build_delivery_calendar(feeds: FeedRows, first_date: DateLike) -> DataFrame:
    """Count rows per feed and calendar date, with the prior 7-day mean and whether all feeds arrived.

    There is only one count per feed and date, so they fit in a single map that is expanded to the full calendar.
    """
    counts = (
        union_all(
            filter_by_batch_date(rows, first_date, None).select(
                _feed_label(feed), "batch_date"
            )
            for feed, rows in feeds
        )
        .groupBy("feed", "batch_date")
        .count()
    )
    delivery_key = F.struct("feed", "batch_date")
    prior_week = Window.partitionBy("feed").orderBy("batch_date").rowsBetween(-7, -1)
    has_rows = (
        F.col("counts")[F.struct(_feed_label(feed), "batch_date")].isNotNull()
        for feed, _ in feeds
    )
    return (
        counts.agg(
            F.map_from_entries(F.collect_list(F.struct(delivery_key, "count"))).alias(
                "counts"
            ),
            F.max("batch_date").alias("last_date"),
        )
        .withColumn(
            "batch_date", F.explode(F.sequence(F.lit(as_date(first_date)), "last_date"))
        )
        .withColumn("feed", F.explode(F.lit([feed.label for feed, _ in feeds])))
        .select(
            "feed",
            "batch_date",
            F.zeroifnull(F.col("counts")[delivery_key]).alias("row_count"),
            F.array_min(F.array(*has_rows)).alias("date_complete"),
        )
        .select(
            "feed",
            "batch_date",
            "row_count",
            F.avg("row_count").over(prior_week).alias("week_before_mean"),
            "date_complete",
        )
    )


def compute_delivery_lags(feeds: FeedRows) -> DataFrame:
    """Count each feed's rows by days between event and delivery, with the cumulative share at each lag."""
    lags = union_all(
        rows.select(
            _feed_label(feed),
            F.datediff("batch_date", F.col(feed.time_column).cast("date")).alias(
                "lag_days"
            ),
        )
        for feed, rows in feeds
    )
    non_null_count = F.sum(F.when(F.col("lag_days").isNotNull(), F.col("row_count")))
    by_feed = Window.partitionBy("feed")
    return (
        lags.groupBy("feed", "lag_days")
        .agg(F.count("*").alias("row_count"))
        .withColumn(
            "cumulative_share",
            non_null_count.over(by_feed.orderBy("lag_days"))
            / non_null_count.over(by_feed),
        )
    )


def _estimate_task_count(feed: Feed, rows: DataFrame, cells_per_task: int) -> int:
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return max(math.ceil(rows.count() * len(feed.cells) / cells_per_task), parallelism)


def _count_cell_values(feed: Feed, rows: DataFrame) -> DataFrame:
    """Unpivot the feed to rows of date, column `position`, value (one column per type) and partial `count`.

    Equal values are pre-aggregated within each Arrow batch, so a frequent value can't skew the shuffle.
    Spark's own partial aggregation would do that too, but it holds every distinct value that its task has read.
    """
    slot_by_type = {
        dtype: slot for slot, data_types in _VALUE_SLOTS.items() for dtype in data_types
    }
    slot_by_column = {name: slot_by_type[dtype] for name, dtype in feed.cells.items()}
    slot_fields = ", ".join(f"{slot} {slot}" for slot in _VALUE_SLOTS)
    schema = StructType.fromDDL(
        f"batch_date date, position int, {slot_fields}, count bigint"
    )
    arrow_schema = to_arrow_schema(schema)

    def count_cells(batches):
        for table in map(pa.table, batches):
            for position, (name, slot) in enumerate(slot_by_column.items()):
                counts = table.group_by(
                    ["batch_date", name], use_threads=False
                ).aggregate([([], "count_all")])
                columns = {
                    field.name: pa.nulls(len(counts), field.type)
                    for field in arrow_schema
                } | {
                    "batch_date": counts["batch_date"],
                    "position": pa.repeat(position, len(counts)),
                    slot: counts[name],
                    "count": counts["count_all"],
                }
                yield from pa.table(columns, arrow_schema).to_batches()

    cast_columns = (F.col(name).cast(slot) for name, slot in slot_by_column.items())
    return rows.select("batch_date", *cast_columns).mapInArrow(count_cells, schema)


def profile_columns(feed: Feed, rows: DataFrame) -> DataFrame:
    """Compute null and exact distinct counts per column and date, using one row count and one scan of the values.

    Cells are repartitioned by value, so a very large date is spread over all tasks. A larger feed gets more tasks,
    not larger ones, regardless of the session's number of shuffle partitions.
    """
    num_partitions = _estimate_task_count(feed, rows, _CELLS_PER_TASK)
    group_keys = ["batch_date", "position", *_VALUE_SLOTS]
    has_value = F.greatest(*map(filled, _VALUE_SLOTS))
    return (
        _count_cell_values(feed, rows)
        .repartition(num_partitions, *group_keys)
        .groupBy(*group_keys)
        .agg(F.sum("count").alias("count"))
        .groupBy(
            _feed_label(feed),
            "batch_date",
            F.lit(list(feed.cells))[F.col("position")].alias("column_name"),
        )
        .agg(
            total("count").alias("row_count"),
            total("count", ~has_value).alias("null_count"),
            F.count_if(has_value).alias("distinct_count"),
        )
    )


def find_unknown_codes(warehouse: Warehouse, feed: Feed) -> DataFrame:
    """Return the feed's codes that are missing from their lookup tables. Rows are counted by code before the join."""
    lookups = {table.key[0]: table for table in LOOKUPS if table.key[0] in feed.columns}
    known_codes = union_all(
        warehouse.lookup(table).select(
            F.lit(name).alias("column_name"), F.col(name).alias("code")
        )
        for name, table in lookups.items()
    )
    return (
        warehouse.read(feed)
        .unpivot("batch_date", list(lookups), "column_name", "code")
        .where(filled("code"))
        .groupBy("column_name", "code")
        .agg(
            F.count("*").alias("row_count"),
            F.min("batch_date").alias("first_date"),
            F.max("batch_date").alias("last_date"),
        )
        .join(known_codes, ["column_name", "code"], "left_anti")
        .select(_feed_label(feed), "*")
    )


def diff_deliveries(feed: Feed, landed: DataFrame, delivered: DataFrame) -> DataFrame:
    """Count rows per date that are in both inputs, only in `landed` and only in `delivered`, including duplicates."""
    is_new = F.col("is_new")
    old_count = F.col("old")
    new_count = F.col("new")
    return (
        union_all(
            [
                landed.withColumn("is_new", F.lit(False)),
                delivered.withColumn("is_new", F.lit(True)),
            ]
        )
        .groupBy(*feed.columns)
        .agg(F.count_if(~is_new).alias("old"), F.count_if(is_new).alias("new"))
        .groupBy(_feed_label(feed), "batch_date")
        .agg(
            F.sum(F.least(old_count, new_count)).alias("rows_kept"),
            F.sum(old_count - F.least(old_count, new_count)).alias("rows_dropped"),
            F.sum(new_count - F.least(old_count, new_count)).alias("rows_added"),
        )
    )


def quarantine_bad_lines(
    spark: SparkSession,
    data_dir: str,
    inbox_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Write every delivered line that doesn't match its feed's schema to the `quarantine` table.

    Each row has the file name, line number, number of `cells`, position of the first unparseable cell, and the
    `problem`, checked in this order: too few cells, too many cells, an unparseable cell.
    """
    warehouse = Warehouse(spark, data_dir)
    lines = warehouse.inbox(inbox_dir).lines
    malformed_lines = union_all(find_malformed_lines(lines, feed) for feed in FEEDS)
    return warehouse.output(output_dir).write_edition(
        "quarantine", malformed_lines, "feed", "batch_date"
    )


def rejected_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write rejected feed rows to the `rejects` table and count all rows by feed, date and reason."""
    warehouse = Warehouse(spark, data_dir)
    classified = union_all(
        rows.select(_feed_label(feed), "*")
        for feed, rows in with_rejection_reasons(warehouse)
    )
    warehouse.output(output_dir).write_edition(
        "rejects", classified.where(F.col("reason") != ACCEPTED), "feed"
    )
    return (
        classified.groupBy("feed", "batch_date", "reason")
        .agg(F.count("*").alias("row_count"))
        .withColumn(
            "share",
            F.col("row_count")
            / F.sum("row_count").over(Window.partitionBy("feed", "batch_date")),
        )
    )


def feed_calendar(
    spark: SparkSession, data_dir: str, first_date: DateLike = START_DATE
) -> DataFrame:
    """Report each feed's daily volume against the prior week, and whether each date has all feeds needed to run."""
    return build_delivery_calendar(
        _read_all_feeds(Warehouse(spark, data_dir)), first_date
    )


def feed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many days late or early each feed delivers its rows."""
    return compute_delivery_lags(_read_all_feeds(Warehouse(spark, data_dir)))


def feed_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls and distinct values per feed, date and column, to detect a bad delivery before it is merged.

    Input splits are sized by cell count, since a small Parquet file can hold very many cells. Spark splits files only
    at execution time, so the profile is materialized here, while that setting is in effect.
    """
    feeds = _read_all_feeds(Warehouse(spark, data_dir))
    min_partitions = max(
        _estimate_task_count(feed, rows, _CELLS_PER_READER) for feed, rows in feeds
    )
    with settings(spark, {"spark.sql.files.minPartitionNum": str(min_partitions)}):
        return materialize(
            union_all(profile_columns(feed, rows) for feed, rows in feeds)
        )


def unknown_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List feed codes missing from the lookup tables. Add them there before reloading rejected rows."""
    warehouse = Warehouse(spark, data_dir)
    return union_all(find_unknown_codes(warehouse, feed) for feed in FEEDS)


def redelivery_preview(
    spark: SparkSession, data_dir: str, inbox_dir: str | None = None
) -> DataFrame:
    """Count the rows that each pending delivery would keep, drop and add, without landing anything.

    Loads never roll back a row's earlier effect on a store, so review dropped rows before landing.
    """
    warehouse = Warehouse(spark, data_dir)
    inbox = warehouse.inbox(inbox_dir)

    def diff_feed(feed: Feed) -> DataFrame:
        dates = inbox.dates(feed)
        landed = warehouse.read(feed).where(F.col("batch_date").isin(dates))
        return diff_deliveries(feed, landed, inbox.read(feed, dates))

    return union_all(map(diff_feed, FEEDS))
