"""Sessionization: group each key's events into sessions, split wherever inactivity exceeds a gap."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from walletlake.functions.times import time_slot


def build_session_fragments(
    events: DataFrame, key: str, time_col: str, gap: timedelta, *aggs: Column
) -> DataFrame:
    """Pre-aggregate events to one span (`session_start`, `session_end`, `aggs`) per key and time slot of length `gap`.

    Events in the same slot always belong to the same session. The number of fragments per key is therefore
    bounded by the time range, regardless of event count, and only fragments are shuffled.
    """
    return (
        events.groupBy(key, time_slot(F.col(time_col), gap).alias("slot"))
        .agg(
            F.min(time_col).alias("session_start"),
            F.max(time_col).alias("session_end"),
            *aggs,
        )
        .drop("slot")
    )


def sessionize_spans(
    spans: DataFrame, key: str, gap: timedelta, sum_cols: Sequence[str]
) -> DataFrame:
    """Add a `session` struct to each span, with its session's start, end and totals of `sum_cols`.

    Spans may be fragments or complete sessions, and may overlap.
    """
    key_window = Window.partitionBy(key).orderBy("session_start")
    previous_max_end = F.max("session_end").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = F.coalesce(
        F.col("session_start") > previous_max_end + F.lit(gap), F.lit(True)
    )
    session_window = Window.partitionBy(key, "opened")
    session = F.struct(
        F.col("opened").alias("session_start"),
        F.max("session_end").over(session_window).alias("session_end"),
        *(F.sum(name).over(session_window).alias(name) for name in sum_cols),
    )
    return (
        spans.withColumn("opened", F.when(is_new_session, F.col("session_start")))
        .withColumn("opened", F.max("opened").over(key_window))
        .select(*spans.columns, session.alias("session"))
    )
