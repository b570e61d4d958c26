"""Tests for segment membership across successive refreshes."""

import json

from tests.support import day, collect_sorted_rows, write_tables
from walletlake.plans.segments import CUSTOMER_SEGMENTS, refresh_segments
from walletlake.sources.warehouse import Warehouse

PAYMENT_DATE = day("2021-10-30")


def test_refresh_reports_only_membership_changes(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        stored_demographic=[(1, 20, 1, "man", None), (2, None, None, None, None)],
        stored_activity=[
            (
                1,
                PAYMENT_DATE,
                PAYMENT_DATE,
                PAYMENT_DATE,
                PAYMENT_DATE,
                3,
                10,
                [1],
                [10, 11, 12, 13, 14],
            )
        ],
    )

    def refresh(as_of: str) -> list[tuple]:
        return collect_sorted_rows(
            refresh_segments(spark, data_dir, as_of, output_dir=data_dir)
        )

    assert refresh("2021-11-01") == [
        (1, "explorers", "entered"),
        (1, "young_payers", "entered"),
    ]
    assert refresh("2021-11-28") == []
    assert refresh("2021-11-29") == [
        (1, "lapsed_payers", "entered"),
        (1, "young_payers", "left"),
    ]
    assert collect_sorted_rows(
        Warehouse(spark, data_dir).records(CUSTOMER_SEGMENTS)
    ) == [(1, ["explorers", "lapsed_payers"]), (2, [])]


def test_removed_customer_leaves_custom_segment(spark, tmp_path):
    definitions_file = tmp_path / "segments.json"
    definitions_file.write_text(json.dumps({"no_profile": "age IS NULL"}))

    def refresh(customer_id: int) -> list[tuple]:
        data_dir = write_tables(
            tmp_path, stored_promotion=[("V", None, 1, customer_id, "GIVEN")]
        )
        return collect_sorted_rows(
            refresh_segments(
                spark,
                data_dir,
                definitions_file=str(definitions_file),
                output_dir=data_dir,
            )
        )

    assert refresh(customer_id=1) == [(1, "no_profile", "entered")]
    assert refresh(customer_id=2) == [
        (1, "no_profile", "left"),
        (2, "no_profile", "entered"),
    ]
