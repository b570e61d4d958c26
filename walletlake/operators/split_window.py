"""Ordered window functions that distribute a hot key across multiple tasks.

`Window.partitionBy(key)` sorts all rows of a key in a single task. Here the caller also supplies a `split_id`:
a number that is non-decreasing in the sort order, such as a time slot. The window runs within each split. A second,
small window over one summary row per split carries state across splits. Keys with a null split ID aren't split
and cost no more than in a regular window.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


@dataclass(frozen=True)
class WindowScan:
    """A window function that can be computed per split and then combined.

    `summarise` takes a split's values and sort key and aggregates them to one value. `over` is the window function,
    applied both to the rows of a split and to the split summaries of a key. `combine` merges the two results.
    """

    value: Column
    summarise: Callable[[Column, Column], Column]
    over: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def sum_before(value: Column) -> WindowScan:
    """Return a scan for the running sum over the key's preceding rows, which is 0 on the first row."""
    return WindowScan(
        value,
        summarise=lambda values, sort_key: F.sum(values),
        over=lambda values, window: F.sum(values).over(_preceding_rows(window)),
        combine=lambda within_split, cross_split: F.zeroifnull(within_split)
        + F.zeroifnull(cross_split),
    )


def _aggregate_over_key(
    value: Column, aggregate: Callable[[Column], Column]
) -> WindowScan:
    unbounded_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
    return WindowScan(
        value,
        summarise=lambda values, sort_key: aggregate(values),
        over=lambda values, window: aggregate(values).over(
            window.rowsBetween(*unbounded_frame)
        ),
        combine=lambda within_split, cross_split: F.coalesce(cross_split, within_split),
    )


def key_total(value: Column) -> WindowScan:
    """Return a scan for the sum over all rows of the key."""
    return _aggregate_over_key(value, F.sum)


def key_minimum(value: Column) -> WindowScan:
    """Return a scan for the minimum over all rows of the key."""
    return _aggregate_over_key(value, F.min)


def previous_non_null(value: Column) -> WindowScan:
    """Return a scan for the last non-null value before each row. Wrap the value in a struct to propagate nulls too."""
    return WindowScan(
        value,
        summarise=lambda values, sort_key: F.max_by(
            values, F.when(values.isNotNull(), sort_key)
        ),
        over=lambda values, window: F.last(values, ignorenulls=True).over(
            _preceding_rows(window)
        ),
        combine=F.coalesce,
    )


def next_value(value: Column) -> WindowScan:
    """Return a scan for the next row's value, which is null on the last row. `value` must never be null."""
    return WindowScan(
        value,
        summarise=F.min_by,
        over=lambda values, window: F.lead(values).over(window),
        combine=F.coalesce,
    )


def split_window(
    df: DataFrame,
    keys: Sequence[str],
    split_id: Column,
    order_by: Sequence[str],
    **scans: WindowScan,
) -> DataFrame:
    """Add one column per scan, equivalent to a window partitioned by non-null `keys` and ascending in `order_by`."""
    split_df = df.withColumn("_piece", split_id)
    split_keys = [*keys, "_piece"]
    within_split_window = Window.partitionBy(*split_keys).orderBy(*order_by)
    cross_split_window = Window.partitionBy(*keys).orderBy("_piece")
    cross_split_df = (
        split_df.filter(F.col("_piece").isNotNull())
        .groupBy(*split_keys)
        .agg(
            *(
                scan.summarise(scan.value, F.struct(*order_by)).alias(name)
                for name, scan in scans.items()
            )
        )
        .select(
            *split_keys,
            *(
                scan.over(F.col(name), cross_split_window).alias(f"_outside_{name}")
                for name, scan in scans.items()
            ),
        )
    )
    result_columns = (
        scan.combine(F.col(f"_inside_{name}"), F.col(f"_outside_{name}")).alias(name)
        for name, scan in scans.items()
    )
    return (
        split_df.withColumns(
            {
                f"_inside_{name}": scan.over(scan.value, within_split_window)
                for name, scan in scans.items()
            }
        )
        .join(cross_split_df, split_keys, "left")
        .select(*df.columns, *result_columns)
    )
