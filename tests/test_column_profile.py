"""Test that column profiling returns exact counts and that per-task memory doesn't grow with feed size."""

import re

import pytest
from pyspark.sql import functions as F

from tests.support import (
    at,
    day,
    create_df,
    get_physical_plan,
    collect_sorted_rows,
    write_tables,
)
from walletlake.quality.feeds import profile_columns, feed_column_profile
from walletlake.schemas import PROMOTIONS
from walletlake.session import settings

FIRST = day("2021-11-01")
SECOND = day("2021-11-02")


def get_single_date_plan(spark, row_count: int) -> str:
    df = spark.range(row_count).select(
        F.col("id").alias("customer_id"),
        F.col("id").cast("string").alias("voucher_code"),
        F.lit("GIVEN").alias("status"),
        (F.col("id") % 5).alias("campaign_id"),
        F.timestamp_micros("id").cast("timestamp_ntz").alias("event_time"),
        F.lit(FIRST).alias("batch_date"),
    )
    return get_physical_plan(profile_columns(PROMOTIONS, df))


def test_shuffle_partitions_scale_linearly_with_row_count(spark):
    def get_partition_count(row_count: int) -> int:
        return int(
            re.findall(
                r"Exchange hashpartitioning\(.*, (\d+)\)",
                get_single_date_plan(spark, row_count),
            )[-1]
        )

    assert get_partition_count(100_000_000) == 10 * get_partition_count(10_000_000)


def test_plan_has_no_aggregate_or_sort_before_shuffle(spark):
    pre_shuffle_plan = get_single_date_plan(spark, 1000).rpartition("Exchange")[2]
    assert not re.search("Aggregate|Sort", pre_shuffle_plan)


def test_small_file_with_many_cells_is_split_across_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        "walletlake.quality.feeds._CELLS_PER_READER", 200, raising=False
    )
    data_dir = write_tables(
        tmp_path,
        voucher_events=[(n, f"V{n}", "GIVEN", 1, None, FIRST) for n in range(1000)],
    )
    tracker = spark.sparkContext.statusTracker()
    previous_job_ids = set(tracker.getJobIdsForGroup())
    with settings(spark, {"spark.sql.files.openCostInBytes": "1"}):
        profile = collect_sorted_rows(feed_column_profile(spark, data_dir))
    jobs = map(tracker.getJobInfo, set(tracker.getJobIdsForGroup()) - previous_job_ids)
    stages = (
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    )
    assert max(stage.numTasks for stage in stages if stage) >= 25
    assert ("promotions", FIRST, "voucher_code", 1000, 0, 1000) in profile
    assert spark.conf.get("spark.sql.files.minPartitionNum", None) is None


@pytest.mark.parametrize("batch_rows", ["1", "4", "10000"])
def test_distinct_counts_are_independent_of_batch_size(spark, batch_rows):
    # Synthetic data: codes that differ only in case, whitespace or Unicode form, and IDs that collide as floats.
    codes = ["V", "v", "V ", "", "\u00e9", "e\u0301", None]
    customer_ids = [2**63 - 1, 2**63 - 2, 0, 0, 0, None, None]
    rows = [
        (customer_id, code, "GIVEN", None, at("2021-11-01 10:00"), FIRST)
        for customer_id, code in zip(customer_ids, codes)
    ]
    rows = [*rows, (0, "V", "V", 0, None, SECOND)] * 20
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows}):
        profile = collect_sorted_rows(
            profile_columns(PROMOTIONS, create_df(spark, PROMOTIONS, rows).coalesce(3))
        )
    assert profile == [
        ("promotions", FIRST, "campaign_id", 140, 140, 0),
        ("promotions", FIRST, "customer_id", 140, 40, 3),
        ("promotions", FIRST, "event_time", 140, 0, 1),
        ("promotions", FIRST, "status", 140, 0, 1),
        ("promotions", FIRST, "voucher_code", 140, 20, 6),
        ("promotions", SECOND, "campaign_id", 20, 0, 1),
        ("promotions", SECOND, "customer_id", 20, 0, 1),
        ("promotions", SECOND, "event_time", 20, 20, 0),
        ("promotions", SECOND, "status", 20, 0, 1),
        ("promotions", SECOND, "voucher_code", 20, 0, 1),
    ]
