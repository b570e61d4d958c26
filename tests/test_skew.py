"""Tests for jobs with hot-key handling, using skewed tables where one account has a third of all rows."""

from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, at, day, run_sql, get_job_sql, write_tables
from walletlake.catalog import JOBS
from walletlake.operators.skew import find_hot_values
from walletlake.schemas import FEEDS, PROMOTION, TABLES, TRANSACTIONS
from walletlake.session import settings
from walletlake.sources.warehouse import Warehouse

HOT_ACCOUNT = 7
ACCOUNT_COLUMNS = [
    *((feed, feed.user_column) for feed in FEEDS),
    (PROMOTION, "customer_id"),
]


@pytest.fixture(scope="module")
def skewed_dir(sample_root, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("skewed")
    column_by_table = {table.name: column for table, column in ACCOUNT_COLUMNS}
    for table in TABLES:
        column = column_by_table.get(table.name)
        skew_clause = (
            f"REPLACE (if(hash({column}) % 3 = 0, {HOT_ACCOUNT}, {column}) AS {column})"
            if column
            else ""
        )
        scale_factor = "sf0.01" if table == TRANSACTIONS else "sf0.1"
        rows = run_sql(
            str(sample_root / scale_factor), f"SELECT * {skew_clause} FROM {table.name}"
        )
        pq.write_table(rows, data_dir / f"{table.name}.parquet")
    return str(data_dir)


def test_hot_account_is_detected_in_every_table(spark, skewed_dir):
    for table, column in ACCOUNT_COLUMNS:
        assert (
            HOT_ACCOUNT
            in find_hot_values(Warehouse(spark, skewed_dir).read(table), column)[0]
        )


@pytest.mark.parametrize(
    "name",
    [
        "profile_history",
        "profile_level_moves",
        "payments_by_level_at_time",
        "voucher_payment_attribution",
        "store_integrity_audit",
        "key_batch_lists",
    ],
)
def test_results_match_reference_sql_on_skewed_data(spark, skewed_dir, name):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_rows_equal(
            JOBS[name](spark, skewed_dir), run_sql(skewed_dir, get_job_sql(name))
        )


BURST_TIMESTAMPS = [
    at("2021-11-01 10:00") + timedelta(seconds=i / 100) for i in range(12_000)
]
EIGHT_PARTITIONS_CONF = {
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def test_attribution_spreads_single_customer_burst_across_partitions(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        wallet_transactions=[
            ("t", 1, HOT_ACCOUNT, ts, 10, 3, 5, 1, day("2021-11-01"))
            for ts in BURST_TIMESTAMPS[::500]
        ],
        voucher_events=[
            (HOT_ACCOUNT, "V", "USED", 1, ts, day("2021-11-01"))
            for ts in BURST_TIMESTAMPS
        ],
    )
    with settings(spark, EIGHT_PARTITIONS_CONF):
        result = (
            JOBS["voucher_payment_attribution"](spark, data_dir)
            .withColumn("task", F.spark_partition_id())
            .toArrow()
        )
    assert_rows_equal(
        result.drop_columns("task"),
        run_sql(data_dir, get_job_sql("voucher_payment_attribution")),
    )
    assert result["task"].to_pandas().value_counts().max() < len(BURST_TIMESTAMPS) / 4


def test_redemption_join_spreads_single_voucher_burst_across_partitions(
    spark, tmp_path
):
    events = [
        *(("GIVEN", ts) for ts in BURST_TIMESTAMPS),
        ("USED", BURST_TIMESTAMPS[-1]),
    ]
    rows = [
        (HOT_ACCOUNT, "V", status, 1, ts, day("2021-11-01")) for status, ts in events
    ]
    data_dir = write_tables(tmp_path, voucher_events=rows)
    with settings(spark, EIGHT_PARTITIONS_CONF):
        result = JOBS["stream_voucher_redemptions"](spark, data_dir, salts=64)
    assert_rows_equal(
        result, run_sql(data_dir, get_job_sql("stream_voucher_redemptions"))
    )
    rows_per_task = [
        pq.read_metadata(file.removeprefix("file://")).num_rows
        for file in result.inputFiles()
    ]
    assert max(rows_per_task) < len(BURST_TIMESTAMPS) / 4
