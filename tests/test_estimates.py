"""Test sketch-based estimates and control group assignment against exact counts."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_rows_equal,
    day,
    create_df,
    collect_sorted_rows,
    run_sql,
    write_tables,
)
from walletlake.records.sql import COUNTED_ROWS, PAYMENTS
from walletlake.reports.audiences import campaign_holdout_split, assign_control_group
from walletlake.reports.estimates import (
    approx_active_users,
    approx_campaign_overlap,
    approx_payment_quantiles,
    estimate_audience_overlaps,
    estimate_active_users,
    find_heavy_users,
    build_daily_sketches,
)
from walletlake.schemas import CAMPAIGNS, TRANS_TYPES


@pytest.fixture(params=["sf0.1", "awkward"])
def data_dir(request, sample_root, awkward_dir):
    return (
        awkward_dir if request.param == "awkward" else str(sample_root / request.param)
    )


def test_active_user_estimates_are_within_tolerance(spark, data_dir):
    exact_sql = " UNION ALL ".join(
        f"SELECT '{grain}', date_trunc('{grain}', batch_date)::DATE, count(*), count(DISTINCT user_id)"
        f" FROM ({COUNTED_ROWS}) GROUP BY ALL"
        for grain in ("day", "week", "month")
    )
    estimates = collect_sorted_rows(approx_active_users(spark, data_dir))
    for actual, expected in zip(
        estimates, collect_sorted_rows(run_sql(data_dir, exact_sql)), strict=True
    ):
        assert actual[:3] == expected[:3]
        assert actual[3] == pytest.approx(expected[3], rel=0.05, abs=2)


def test_incremental_run_reuses_persisted_sketches(spark, sample_dir, tmp_path):
    approx_active_users(
        spark, sample_dir, last_date="2021-12-10", output_dir=str(tmp_path)
    )
    incremental_df = approx_active_users(
        spark, sample_dir, first_date="2021-12-10", output_dir=str(tmp_path)
    )
    assert_rows_equal(incremental_df, approx_active_users(spark, sample_dir))


def test_empty_redelivery_removes_daily_sketch(spark, tmp_path):
    rows = [("t", 1, n, None, 10, 3, 5, 1, day(f"2021-11-0{n}")) for n in (1, 2)]
    approx_active_users(
        spark,
        write_tables(tmp_path / "old", wallet_transactions=rows),
        output_dir=str(tmp_path),
    )
    rerun_df = approx_active_users(
        spark, write_tables(tmp_path / "new"), "2021-11-02", output_dir=str(tmp_path)
    )
    assert collect_sorted_rows(rerun_df) == [
        (grain, day("2021-11-01"), 1, 1) for grain in ("day", "month", "week")
    ]


def test_sketches_are_within_tolerance_at_high_cardinality(spark):
    transactions_df = spark.range(900_000).selectExpr(
        "id % 500000 AS user_id",
        "1 AS trans_status",
        "3L AS trans_type",
        "DATE '2021-11-01' + int(id % 3) AS batch_date",
    )
    periods = estimate_active_users(
        build_daily_sketches(transactions_df, create_df(spark, TRANS_TYPES))
    ).collect()
    for period in periods:
        assert period.users_estimate == pytest.approx(
            300_000 if period.grain == "day" else 500_000, rel=0.05
        )


def test_quantile_rank_error_is_within_one_percent(spark, data_dir):
    payments_pdf = run_sql(
        data_dir,
        f"SELECT app_id, amount FROM ({PAYMENTS}) WHERE app_id + amount IS NOT NULL",
    ).to_pandas()
    result = approx_payment_quantiles(spark, data_dir).collect()
    assert {
        row.app_id: row.payments for row in result
    } == payments_pdf.app_id.value_counts().to_dict()
    for row in result:
        amounts = payments_pdf.amount[payments_pdf.app_id == row.app_id]
        assert row.p50 <= row.p90 <= row.p99
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert (amounts == estimate).any()
            assert (amounts < estimate).sum() <= (quantile + 0.01) * len(amounts) + 1
            assert (amounts <= estimate).sum() >= (quantile - 0.01) * len(amounts) - 1


def test_campaign_overlaps_are_within_tolerance(spark, data_dir):
    audiences = collect_sorted_rows(
        run_sql(
            data_dir,
            "SELECT campaign_id, list(DISTINCT customer_id) FROM voucher_events JOIN campaigns USING (campaign_id)"
            " WHERE status = 'GIVEN' AND customer_id IS NOT NULL GROUP BY ALL",
        )
    )
    exact_overlaps = [
        (a, b, len({*x, *y}), len({*x} & {*y}))
        for a, x in audiences
        for b, y in audiences
        if a < b
    ]
    for actual, expected in zip(
        collect_sorted_rows(approx_campaign_overlap(spark, data_dir)),
        exact_overlaps,
        strict=True,
    ):
        assert actual[:2] == expected[:2] and 0 <= actual[3] <= actual[2]
        assert actual[2:] == pytest.approx(expected[2:], abs=max(0.05 * expected[2], 2))


def test_overlaps_are_within_tolerance_when_audiences_exceed_sketch_size(spark):
    grants_df = spark.range(400_000).selectExpr(
        "id AS customer_id", "1L AS campaign_id"
    )
    grants_df = grants_df.union(
        spark.range(300_000, 500_000).selectExpr("id", "2L")
    ).withColumn("status", F.lit("GIVEN"))
    (overlap,) = collect_sorted_rows(
        estimate_audience_overlaps(grants_df, create_df(spark, CAMPAIGNS))
    )
    assert overlap[2:] == pytest.approx((500_000, 100_000), abs=25_000)


def test_finds_heavy_users_spread_across_partitions_or_concentrated_in_one(spark):
    user_id = (
        F.when(F.col("id") % 200 == 0, -1)
        .when(F.col("id") < 1100, -2)
        .when(F.col("id") % 500 == 1, -3)
    )
    transactions_df = spark.range(0, 200_000, numPartitions=16).select(
        user_id.otherwise(F.col("id")).alias("user_id")
    )
    assert collect_sorted_rows(find_heavy_users(transactions_df, 0.005)) == [
        (-2, 1094, 200_000),
        (-1, 1000, 200_000),
    ]


def test_control_group_has_exact_size_per_stratum_and_is_evenly_distributed(
    spark, data_dir
):
    users_pdf = campaign_holdout_split(spark, data_dir).toPandas()
    assert (
        len(users_pdf)
        == pq.read_metadata(f"{data_dir}/stored_demographic.parquet").num_rows
    )
    strata = users_pdf.groupby(["gender", "profile_level"], dropna=False).in_control
    assert (strata.sum() == strata.size() // 10).all()
    users_pdf = users_pdf.merge(
        run_sql(data_dir, "SELECT user_id, age FROM stored_demographic").to_pandas()
    )
    quartile_size = len(users_pdf) // 4
    for sort_columns in (
        (["user_id"], ["age", "user_id"]) if quartile_size >= 500 else ()
    ):
        in_control = users_pdf.sort_values(
            sort_columns, na_position="first"
        ).in_control.to_numpy()
        assert (
            abs(
                in_control[: 4 * quartile_size].reshape(4, -1).mean(axis=1)
                - in_control.mean()
            ).max()
            < 0.05
        )


def test_control_group_depends_on_seed_not_row_order(spark):
    users_df = spark.range(1000).selectExpr(
        "id AS user_id", "nullif(id % 3, 0) AS gender"
    )

    def get_assignments(df, seed):
        return collect_sorted_rows(assign_control_group(df, ["gender"], 10, seed))

    assert get_assignments(users_df, "a") == get_assignments(
        users_df.repartition(5).sortWithinPartitions(F.desc("user_id")), "a"
    )
    assert get_assignments(users_df, "a") != get_assignments(users_df, "b")
