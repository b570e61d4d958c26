"""Arithmetic on `TIMESTAMP_NTZ` values and batch dates.

`date_trunc` and numeric casts convert through the session time zone, which shifts timestamps that fall in a
daylight-saving gap. These expressions use intervals instead and give the same result in every time zone.
"""

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from walletlake.dates import DateLike, as_date

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"

# Seconds from 0001-01-01, the earliest timestamp Spark supports, to the Unix epoch.
_SECONDS_BEFORE_EPOCH = 62_135_596_800


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from `start` to `end`, truncating any fractional part."""
    return (end - start).cast("bigint")


def epoch_seconds(time: Column) -> Column:
    """Return Unix epoch seconds, rounded down. Counting from year 1 makes pre-1970 timestamps round down too."""
    return (
        seconds_between(F.expr("TIMESTAMP_NTZ '0001-01-01 00:00:00'"), time)
        - _SECONDS_BEFORE_EPOCH
    )


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert seconds since the Unix epoch to a timestamp."""
    return F.expr(_EPOCH) + seconds.cast("interval second")


def from_epoch_micros(micros: Column) -> Column:
    """Convert microseconds since the Unix epoch to a timestamp."""
    return F.timestamp_add("MICROSECOND", micros, F.expr(_EPOCH))


def time_slot(time: Column, length: timedelta) -> Column:
    """Return the index of the tumbling window containing `time`. The window `length` is truncated to seconds."""
    return F.floor(epoch_seconds(time) / int(length.total_seconds()))


def floor_to_hour(time: Column) -> Column:
    """Round `time` down to the start of the hour."""
    return from_epoch_seconds(time_slot(time, timedelta(hours=1)) * 3600)


def start_of_day(day: DateLike) -> Column:
    """Return the timestamp for midnight at the start of `day`."""
    return F.lit(as_date(day)).cast("timestamp_ntz")


def date_array(dates: Iterable[date]) -> Column:
    """Build an array literal from the given dates."""
    date_literals = ", ".join(f"DATE '{day.isoformat()}'" for day in dates)
    return F.expr(f"CAST(array({date_literals}) AS array<date>)")


def latest_batch_date(feed_df: DataFrame) -> Column:
    """Return the feed's latest batch date as a scalar subquery. Reports on the feed use it as their as-of date."""
    return feed_df.agg(F.max("batch_date")).scalar()


def batch_date_bounds(feed_df: DataFrame) -> Column:
    """Return the feed's `oldest` and `newest` batch dates as a struct from a single scalar subquery."""
    return feed_df.agg(
        F.struct(
            F.min("batch_date").alias("oldest"), F.max("batch_date").alias("newest")
        )
    ).scalar()


def build_date_spine(feed_df: DataFrame, column_name: str) -> DataFrame:
    """Return one row per date from the feed's earliest to its latest batch date, including dates with no data."""
    dates_df = feed_df.agg(
        F.sequence(F.min("batch_date"), F.max("batch_date")).alias("dates")
    )
    return dates_df.select(F.explode("dates").alias(column_name))
