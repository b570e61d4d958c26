"""Tests for the on-disk results and idempotency of compaction, erasure and repair."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import (
    assert_rows_equal,
    at,
    day,
    collect_sorted_rows,
    run_sql,
    write_tables,
)
from walletlake.plans import loads, sql
from walletlake.plans.erasure import IncompleteErasureError, erase_customers
from walletlake.plans.repair import repair_after_redelivery
from walletlake.plans.upkeep import compact_in_place, compact_stores
from walletlake.records import activity
from walletlake.reports import lookups
from walletlake.reports import sql as reports_sql
from walletlake.schemas import ACTIVITY, DEMOGRAPHIC, FEEDS, PROMOTION
from walletlake.sources.warehouse import Warehouse

FIRST = day("2021-11-01")
SECOND = day("2021-11-02")
NOON = at("2021-11-01 12:00")


def read_stores(spark, data_dir) -> list[list[tuple]]:
    demographic_df, activity_df, promotion_df = (
        Warehouse(spark, str(data_dir)).records(t)
        for t in (DEMOGRAPHIC, ACTIVITY, PROMOTION)
    )
    return [
        collect_sorted_rows(demographic_df),
        collect_sorted_rows(activity.normalize_sets(activity_df)),
        collect_sorted_rows(promotion_df),
    ]


def list_non_empty_files(directory: Path) -> set[Path]:
    return {
        file
        for file in directory.rglob("part-*.parquet")
        if pq.read_metadata(file).num_rows
    }


def test_compaction_preserves_data_and_is_idempotent(spark, awkward_dir, tmp_path):
    report = collect_sorted_rows(compact_stores(spark, awkward_dir, str(tmp_path)))
    backfill_queries = (
        sql.DEMOGRAPHIC_BACKFILL,
        sql.ACTIVITY_BACKFILL,
        sql.PROMOTION_BACKFILL,
    )
    assert read_stores(spark, tmp_path) == [
        collect_sorted_rows(run_sql(awkward_dir, query)) for query in backfill_queries
    ]
    files = list_non_empty_files(tmp_path)
    assert collect_sorted_rows(compact_stores(spark, awkward_dir, str(tmp_path))) == [
        (*row[:3], row[1], row[1]) for row in report
    ]
    assert list_non_empty_files(tmp_path) == files


def test_compact_in_place_skips_unchanged_stores(spark, awkward_copy):
    outcomes = [
        row[-1]
        for row in collect_sorted_rows(
            loads.activity_daily_load(spark, awkward_copy, output_dir=awkward_copy)
        )
    ]
    rows_before = read_stores(spark, awkward_copy)
    expected_activity = (
        "activity",
        len(outcomes) + outcomes.count("updated"),
        len(outcomes),
    )
    assert collect_sorted_rows(compact_in_place(spark, awkward_copy)) == [
        expected_activity,
        ("demographic", 40, 40),
        ("promotion", 70, 70),
    ]
    assert read_stores(spark, awkward_copy) == rows_before
    assert [store_dir.name for store_dir in Path(awkward_copy).glob("*.store")] == [
        "stored_activity.store"
    ]


@pytest.fixture
def one_request(tmp_path) -> str:
    return write_tables(
        tmp_path / "tables",
        erasure_requests=[(7, FIRST), (None, FIRST)],
        user_updates=[(7, None, 1, 1, NOON, FIRST), (8, None, 1, 1, NOON, SECOND)],
        voucher_events=[
            (customer_id, "V", "USED", 1, NOON, FIRST)
            for customer_id in (7, 8, 8, None)
        ],
        stored_promotion=[("V", None, 1, 7, "USED"), ("W", None, 1, None, "USED")],
    )


def test_erasure_removes_rows_from_all_files_and_is_idempotent(
    spark, one_request, tmp_path
):
    output_dir = tmp_path / "output"
    assert collect_sorted_rows(
        erase_customers(spark, one_request, str(output_dir))
    ) == [
        ("stored_activity", None, 0, 0, 0, 0, 0),
        ("stored_demographic", None, 0, 0, 0, 0, 0),
        ("stored_promotion", None, 2, 1, 1, 1, 0),
        ("user_updates", FIRST, 1, 1, 0, 1, 0),
        ("user_updates", SECOND, 1, 0, 1, 0, 1),
        ("voucher_events", FIRST, 4, 1, 3, 1, 1),
    ]
    files = list_non_empty_files(output_dir)
    rows = [row for file in files for row in pq.ParquetFile(file).read().to_pylist()]
    assert len(rows) == 5 and all(
        row.get("user_id", row.get("customer_id")) != 7 for row in rows
    )
    assert {
        row[3]
        for row in collect_sorted_rows(
            erase_customers(spark, one_request, str(output_dir))
        )
    } == {0}
    assert list_non_empty_files(output_dir) == files


def test_erasure_reports_earlier_versions_without_deleting_them(
    spark, one_request, tmp_path
):
    loads.promotion_backfill(spark, one_request, output_dir=str(tmp_path))
    store = Warehouse(spark, str(tmp_path)).store(PROMOTION)
    with pytest.raises(IncompleteErasureError) as exc_info:
        erase_customers(spark, one_request, str(tmp_path))
    assert exc_info.value.folders == store.version(1).folders
    assert (store.read(store.version(1)).count(), store.read().count()) == (2, 1)


def test_repair_reverts_changes_from_retracted_rows(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "tables",
        user_updates=[(7, None, 1, 1, NOON, SECOND)],
        wallet_transactions=[
            ("a", 1, 7, NOON, 10, 1, 5, 1, FIRST),
            ("b", 1, 7, NOON, 11, 1, 5, 1, SECOND),
        ],
        voucher_events=[(7, "V", "USED", 1, NOON, SECOND)],
        stored_promotion=[("V", NOON, 1, 7, "GIVEN"), ("W", None, None, None, None)],
        feed_lines=[
            (feed.label, SECOND, "corrected.tsv", 1, "header") for feed in FEEDS
        ],
    )
    output_dir = tmp_path / "output"
    assert collect_sorted_rows(
        repair_after_redelivery(spark, data_dir, output_dir=str(output_dir))
    ) == [
        ("activity", "7", "updated", "app_ids,last_active_date"),
        ("demographic", "7", "deleted", None),
        ("promotion", "V", "updated", "status"),
    ]
    promotion_store = Warehouse(spark, str(output_dir)).store(PROMOTION)
    assert promotion_store.rows_in(promotion_store.version().changes).count() == 1
    assert (
        collect_sorted_rows(
            repair_after_redelivery(spark, data_dir, output_dir=str(output_dir))
        )
        == []
    )
    assert read_stores(spark, output_dir) == [
        [],
        [(7, FIRST, None, FIRST, None, 1, None, [], [10])],
        [("V", NOON, 1, 7, "GIVEN"), ("W", None, None, None, None)],
    ]


@pytest.mark.parametrize(
    "name",
    [
        "lookup_stored_users",
        "lookup_stored_vouchers",
        "batched_key_lookup",
        "key_batch_lists",
    ],
)
def test_lookups_filter_by_date_and_read_bucketed_stores(spark, awkward_copy, name):
    for table in (DEMOGRAPHIC, ACTIVITY, PROMOTION):
        Warehouse(spark, awkward_copy).store(table).lay_out()
    date_filter_ctes = ", ".join(
        f"{feed.name} AS (FROM {feed.name} WHERE batch_date = DATE '{SECOND}')"
        for feed in FEEDS
    )
    expected = run_sql(
        awkward_copy,
        f"WITH {date_filter_ctes} FROM ({getattr(reports_sql, name.upper())})",
    )
    assert_rows_equal(
        getattr(lookups, name)(
            spark, awkward_copy, first_date=SECOND, last_date=SECOND
        ),
        expected,
    )
