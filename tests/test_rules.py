"""Test the business rules on hand-written cases with explicit expected values."""

import pytest
from pyspark.sql import functions as F

from tests.support import (
    PAY,
    REVERSAL,
    TOP_UP,
    at,
    day,
    create_df,
    collect_sorted_rows,
    write_tables,
)
from walletlake.functions.cells import parse_cell
from walletlake.operators.merge import merge
from walletlake.plans.loads import ACTIVITY_LOAD, DEMOGRAPHIC_LOAD, PROMOTION_LOAD
from walletlake.quality.feeds import unknown_codes
from walletlake.records import activity, demographic, promotion
from walletlake.records.transactions import decoded_transactions
from walletlake.reports.engagement import compute_weekly_growth
from walletlake.schemas import (
    ACTIVITY,
    CAMPAIGNS,
    GENDERS,
    PROMOTIONS,
    TRANS_TYPES,
    TRANSACTIONS,
    USERS,
)

EARLIER = day("2021-10-20")
TODAY = day("2021-11-01")
LATER = day("2021-11-16")
MORNING = at("2021-11-01 09:00")
NOON = at("2021-11-01 12:00")
EVENING = at("2021-11-01 17:00")


def run_merge(spark, load, stored_rows, feed_rows) -> list[tuple]:
    incoming_df = load.summarise(
        create_df(spark, load.feed, feed_rows), create_df(spark, load.lookup)
    )
    merged_df = merge(
        create_df(spark, load.table, stored_rows), incoming_df, load.table, load.rule
    )
    return collect_sorted_rows(merged_df.select(*load.table.columns, "outcome"))


# The malformed cells are synthetic test data.
CELL_PARSING_CASES = {
    "int": {
        "+7": 7,
        "-007": -7,
        "2147483647": 2**31 - 1,
        **dict.fromkeys(["2147483648", " 1", "1\n", "1.0", "", "-"]),
    },
    "date": {
        "2020-02-29": day("2020-02-29"),
        **dict.fromkeys(["2021-02-29", "2021", "2021-1-1", "2021-01-01 "]),
    },
    "timestamp_ntz": {
        "2021-11-01 09:00:00": MORNING,
        "2021-11-01 09:00:00.000001": at("2021-11-01 09:00:00.000001"),
        **dict.fromkeys(
            [
                "2021-11-01",
                "2021-11-01 24:00:00",
                "2021-11-01 09:00:00.1234567",
                "2021-11-01 09:00:00Z",
            ]
        ),
    },
    "string": {' "a" ': ' "a" ', "NULL": "NULL", "": None},
}


@pytest.mark.parametrize("kind", CELL_PARSING_CASES)
def test_cells_are_parsed_strictly(spark, kind):
    cells_df = spark.createDataFrame(
        [(text,) for text in CELL_PARSING_CASES[kind]], "cell string"
    )
    assert (
        dict(
            collect_sorted_rows(
                cells_df.select("cell", parse_cell(F.col("cell"), kind))
            )
        )
        == CELL_PARSING_CASES[kind]
    )


def test_latest_profile_is_selected_before_gender_lookup(spark):
    birth_date = day("2006-12-31")
    updates = [
        *(
            (1, birth_date, level, 1, time, TODAY)
            for level, time in [(1, MORNING), (2, EVENING), (3, None)]
        ),
        *(
            (2, birth_date, 1, gender, time, TODAY)
            for gender, time in [(1, MORNING), (9, EVENING)]
        ),
        (None, birth_date, 1, 1, NOON, TODAY),
    ]
    records_df = demographic.day_records(
        create_df(spark, USERS, updates), create_df(spark, GENDERS)
    )
    assert collect_sorted_rows(records_df) == [(1, TODAY, 15, 2, "woman", EVENING)]


def test_only_strictly_newer_profile_replaces_timestamped_profile(spark):
    stored_rows = [
        (user_id, 40, 1, "man", time)
        for user_id, time in enumerate([MORNING, NOON, EVENING, None])
    ]
    result = run_merge(
        spark,
        DEMOGRAPHIC_LOAD,
        stored_rows,
        [(user_id, None, None, 1, NOON, TODAY) for user_id in range(5)],
    )
    assert [row[-1] for row in result] == [
        "updated",
        "kept",
        "kept",
        "updated",
        "inserted",
    ]
    assert result[:2] == [
        (0, None, None, "woman", NOON, "updated"),
        (*stored_rows[1], "kept"),
    ]


def test_aggregates_daily_activity(spark):
    transactions = [
        ("a", 1, 1, MORNING, 10, PAY, 5, 2, TODAY),
        ("b", 1, 1, NOON, 11, TOP_UP, 5, 3, TODAY),
        ("c", 0, 1, EVENING, 12, PAY, 5, 4, TODAY),
        ("d", 1, 2, None, None, REVERSAL, 5, 2, TODAY),
        ("e", 1, 3, NOON, 10, 99, 5, 2, TODAY),
    ]
    records_df = activity.build_daily_records(
        create_df(spark, TRANSACTIONS, transactions), create_df(spark, TRANS_TYPES)
    )
    assert collect_sorted_rows(records_df) == [
        (1, TODAY, TODAY, TOP_UP, 10, [2], [10, 11]),
        (2, TODAY, None, REVERSAL, None, [], []),
    ]


def test_merging_activity(spark):
    stored_rows = {
        "loaded after a later date": (
            1,
            LATER,
            LATER,
            LATER,
            LATER,
            TOP_UP,
            15,
            [9],
            [15, 10],
        ),
        "first payment": (2, EARLIER, None, TODAY, None, PAY, None, None, [11]),
        "rerun on unordered sets": (
            3,
            EARLIER,
            EARLIER,
            TODAY,
            TODAY,
            PAY,
            11,
            [5, 2, 2],
            [12, None, 11],
        ),
        "rerun that corrects the type": (
            4,
            TODAY,
            TODAY,
            TODAY,
            TODAY,
            TOP_UP,
            11,
            [2],
            [11],
        ),
    }
    transactions = [
        ("t", 1, user_id, NOON, 11, PAY, 5, 2, TODAY) for user_id in (1, 2, 3, 4)
    ]
    assert run_merge(spark, ACTIVITY_LOAD, stored_rows.values(), transactions) == [
        (1, TODAY, TODAY, LATER, LATER, TOP_UP, 15, [2, 9], [10, 11, 15], "updated"),
        (2, EARLIER, TODAY, TODAY, TODAY, PAY, 11, [2], [11], "updated"),
        (*stored_rows["rerun on unordered sets"], "kept"),
        (4, TODAY, TODAY, TODAY, TODAY, PAY, 11, [2], [11], "updated"),
    ]


def test_voucher_validity(spark):
    cases = {
        "used": ("USED", 1, NOON, NOON, "use_time"),
        "fixed end": ("GIVEN", 1, NOON, at("2021-12-01"), "expire_date"),
        "duration ends first": (
            "GIVEN",
            2,
            at("2021-11-01 10:00:00.750"),
            at("2021-11-06 10:00"),
            "duration",
        ),
        "both end together": (
            "GIVEN",
            2,
            at("2021-12-05 23:59:59.900"),
            at("2021-12-10 23:59:59"),
            "duration",
        ),
        "campaign ends first": (
            "used",
            2,
            at("2021-12-06"),
            at("2021-12-10 23:59:59"),
            "expire_date",
        ),
        "endless campaign": (None, 3, NOON, at("2021-11-01 13:00"), "duration"),
        "no duration": ("GIVEN", 4, NOON, None, "duration"),
    }
    events = [(1, name, *case[:3], TODAY) for name, case in cases.items()] + [
        (1, "unlisted", "GIVEN", 99, NOON, TODAY)
    ]
    result_df = promotion.with_valid_date(
        create_df(spark, PROMOTIONS, events), create_df(spark, CAMPAIGNS)
    )
    expected = sorted((name, *case[3:]) for name, case in cases.items())
    assert (
        collect_sorted_rows(result_df.select("voucher_code", "valid_date", "basis"))
        == expected
    )


def test_voucher_status_only_transitions_from_given_to_used(spark):
    stored_rows = [
        (code, None, 1, 1, status)
        for code, status in zip("ABCD", ["GIVEN", "USED", "USED", "REVOKED"])
    ]
    statuses = zip("ABCDEE", ["USED", "GIVEN", "USED", "USED", "GIVEN", "USED"])
    events = [(2, code, status, 1, NOON, TODAY) for code, status in statuses]
    assert run_merge(spark, PROMOTION_LOAD, stored_rows, events) == [
        ("A", NOON, 1, 2, "USED", "updated"),
        *((*record, "kept") for record in stored_rows[1:]),
        ("E", NOON, 1, 2, "USED", "inserted"),
    ]


def test_weekly_growth_uses_all_stored_dates_and_returns_null_when_ambiguous(spark):
    last_week = day("2021-10-27")
    next_week = day("2021-11-08")
    active_dates = [
        (1, TODAY),
        (2, TODAY),
        (3, TODAY),
        (4, TODAY),
        (1, next_week),
        (5, next_week),
    ]
    transactions_df = create_df(
        spark,
        TRANSACTIONS,
        [
            ("t", 1, user_id, None, 10, PAY, 5, 1, date)
            for user_id, date in active_dates
        ],
    )
    stored_rows = [
        (1, EARLIER, None, last_week, None),
        (2, None, None, EARLIER, None),
        (3, None, None, None, last_week),
        (5, last_week, None, last_week, None),
    ]

    def compute_growth(*extra_rows: tuple) -> list[tuple]:
        stored_df = create_df(
            spark,
            ACTIVITY,
            [(*row, None, None, None, None) for row in (*stored_rows, *extra_rows)],
        )
        return collect_sorted_rows(
            compute_weekly_growth(
                transactions_df, create_df(spark, TRANS_TYPES), stored_df
            )
        )

    assert compute_growth() == [(TODAY, 1, 2, 1, 1, 4), (next_week, 0, 1, 1, 3, 2)]
    assert compute_growth((4, EARLIER, None, LATER, None))[0] == (
        TODAY,
        0,
        None,
        None,
        1,
        4,
    )
    assert compute_growth((6, EARLIER, None, LATER, None))[0] == (
        TODAY,
        1,
        2,
        1,
        None,
        4,
    )


def test_transactions_are_decoded_and_unknown_codes_listed(spark, tmp_path):
    rows = [
        ("paid", 1, 7, NOON, 10, PAY, 5, 1, TODAY),
        ("strange app", 1, None, NOON, 99, TOP_UP, 5, 1, TODAY),
        ("failed", 0, 7, NOON, 99, PAY, 5, 1, LATER),
        ("strange type", 1, 7, NOON, None, 9, 5, 1, EARLIER),
    ]
    folder = write_tables(
        tmp_path, wallet_transactions=rows, user_updates=[(7, None, 1, 8, NOON, TODAY)]
    )
    assert collect_sorted_rows(decoded_transactions(spark, folder)) == [
        (*rows[0], "Payment", " app 3"),
        (*rows[1], "Top-up", None),
    ]
    assert collect_sorted_rows(unknown_codes(spark, folder)) == [
        ("transactions", "app_id", 99, 2, TODAY, LATER),
        ("transactions", "trans_type", 9, 1, EARLIER, EARLIER),
        ("users", "gender", 8, 1, TODAY, TODAY),
    ]
