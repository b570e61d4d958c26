"""Streaming ingestion of the text feeds, as an alternative to the daily batch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from walletlake.schemas import FEED_LINES, FEEDS, Feed
from walletlake.sources.frames import union_all
from walletlake.sources.inbox import FileInbox, parse_lines
from walletlake.sources.warehouse import Warehouse
from walletlake.streaming.runner import TriggerConfig, build_table_writer


def summarise_landed_dates(feed: Feed, rows: DataFrame) -> DataFrame:
    """Return the row count, distinct user count and event time range for each batch date."""
    return rows.groupBy(F.lit(feed.label).alias("feed"), "batch_date").agg(
        F.count("*").alias("landed_rows"),
        F.count_distinct(feed.user_column).alias("users"),
        F.min(feed.time_column).alias("first_time"),
        F.max(feed.time_column).alias("last_time"),
    )


def stream_landing(
    spark: SparkSession,
    data_dir: str,
    inbox_dir: str | None = None,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Append each incoming line of the three feeds to the lake exactly once, and summarise each batch date.

    The stream is append-only: redelivering a date adds to its existing rows instead of overwriting them.
    """
    warehouse = Warehouse(spark, data_dir)
    output = warehouse.output(output_dir)

    def read_feed_stream(feed: Feed) -> DataFrame:
        if inbox_dir is None:
            return parse_lines(pace.read(warehouse, FEED_LINES), feed)
        return FileInbox.open(spark, inbox_dir).stream(feed, **pace.source_options)

    pace.run(
        spark,
        [
            build_table_writer(read_feed_stream(feed), output, feed).partitionBy(
                "batch_date"
            )
            for feed in FEEDS
        ],
    )
    return union_all(summarise_landed_dates(feed, output.read(feed)) for feed in FEEDS)
