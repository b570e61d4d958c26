"""Check the physical plan properties that performance at scale depends on."""

import pytest

from tests.support import get_physical_plan
from walletlake.catalog import JOBS
from walletlake.plans.landing import land_transactions
from walletlake.plans.loads import ACTIVITY_LOAD
from walletlake.session import settings
from walletlake.sources.warehouse import Warehouse


@pytest.fixture(autouse=True)
def nothing_is_small(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("voucher_valid_dates", 0),
        ("daily_activity", 1),
        ("demographic_day", 1),
        ("promotion_day", 1),
        ("dedup_transactions", 1),
        ("last_pay_app_gaps", 1),
    ],
)
def test_daily_records_shuffle_at_most_once_after_partial_aggregation(
    spark, sample_dir, name, shuffles
):
    plan = get_physical_plan(JOBS[name](spark, sample_dir))
    assert plan.count("Exchange hashpartitioning") == shuffles
    assert ("partial_" in plan) == bool(shuffles)
    assert "Window" not in plan and "SortMergeJoin" not in plan


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_physical_plan(JOBS["daily_activity"](spark, sample_dir))
    assert "EqualNullSafe(trans_status,1)" in plan
    assert "trans_id" not in plan and "amount" not in plan


def test_single_date_read_uses_partition_pruning(spark, awkward_dir, tmp_path):
    (tmp_path / "trans_types.tsv").write_text("code\tname\n3\tPayment\n")
    land_transactions(spark, awkward_dir, output_dir=str(tmp_path))
    plan = get_physical_plan(
        ACTIVITY_LOAD.summary(
            Warehouse(spark, str(tmp_path)), "2021-11-01", "2021-11-01"
        )
    )
    assert "PartitionFilters: [isnotnull(batch_date" in plan


def test_top_payers_are_limited_before_the_shuffle(spark, sample_dir):
    assert "row_number(), 10, Partial" in get_physical_plan(
        JOBS["top_payers_per_app"](spark, sample_dir)
    )
