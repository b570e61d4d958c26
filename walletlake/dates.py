"""Parsing and validation of date arguments, and filtering by batch date."""

import re
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DateLike = date | str

DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"

# The first date of the daily schedule, and the default for every date argument.
START_DATE = date(2021, 11, 1)


def as_date(value: DateLike) -> date:
    """Parse and validate a date argument. An empty or malformed value would select the wrong partitions."""
    if isinstance(value, date) and not isinstance(value, datetime):
        return value
    if not isinstance(value, str) or not re.fullmatch(DATE_PATTERN, value):
        raise ValueError(f"expected a date as yyyy-MM-dd, got {value!r}")
    try:
        return date.fromisoformat(value)
    except ValueError as error:
        raise ValueError(f"{value!r} is not a real date: {error}") from None


def parse_date_range(
    first_date: DateLike | None, last_date: DateLike | None
) -> tuple[date, date]:
    """Parse and validate an inclusive date range. A bound of `None` leaves that side unbounded."""
    start = date.min if first_date is None else as_date(first_date)
    end = date.max if last_date is None else as_date(last_date)
    if start > end:
        raise ValueError(f"the first date {start} lies after the last date {end}")
    return start, end


def filter_by_batch_date(
    df: DataFrame, first_date: DateLike | None, last_date: DateLike | None
) -> DataFrame:
    """Filter a feed to an inclusive range of batch dates. On lake tables this enables partition pruning."""
    start, end = parse_date_range(first_date, last_date)
    if start == end:
        # A literal date is optimized out of grouping keys, so a single day's rows are shuffled once, by key alone.
        return df.filter(F.col("batch_date") == start).withColumn(
            "batch_date", F.lit(start)
        )
    if first_date is not None:
        df = df.filter(F.col("batch_date") >= start)
    if last_date is not None:
        df = df.filter(F.col("batch_date") <= end)
    return df
