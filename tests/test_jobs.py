"""End-to-end tests of the batch jobs on real files, covering in-place runs, reruns and failure recovery."""

import gzip
from pathlib import Path

import duckdb
import pytest

from tests.support import (
    LOOKUP_ROWS,
    assert_rows_equal,
    at,
    day,
    collect_sorted_rows,
    run_sql,
)
from walletlake.plans import landing, loads, resume, sql
from walletlake.plans.daily import MissingFeedError, catch_up_run, daily_run
from walletlake.plans.upkeep import superseded_folders
from walletlake.quality.feeds import quarantine_bad_lines, rejected_rows
from walletlake.records import activity
from walletlake.reports.audiences import customer_overview
from walletlake.schemas import ACTIVITY, DEMOGRAPHIC, PROMOTION, TRANSACTIONS, USERS
from walletlake.session import run_concurrently
from walletlake.sources.store import KeyedStore
from walletlake.sources.warehouse import Warehouse

STORES = (DEMOGRAPHIC, ACTIVITY, PROMOTION)


def read_stores(spark, folder) -> list[list[tuple]]:
    demographic_df, activity_df, promotion_df = (
        Warehouse(spark, str(folder)).records(table) for table in STORES
    )
    return [
        collect_sorted_rows(demographic_df),
        collect_sorted_rows(activity.normalize_sets(activity_df)),
        collect_sorted_rows(promotion_df),
    ]


def get_store_versions(spark, folder) -> list[int]:
    return [
        Warehouse(spark, str(folder)).store(table).version().number for table in STORES
    ]


class PipelineHarness:
    """Runs jobs against an inbox of text feeds and a warehouse seeded with only the TSV lookup files."""

    def __init__(self, spark, root: Path):
        self.spark = spark
        self.inbox = root / "in box"
        self.home = root / "warehouse"
        self.home.mkdir()
        for name, rows in LOOKUP_ROWS.items():
            lines = (
                "\t".join("" if value is None else str(value) for value in row)
                for row in rows
            )
            (self.home / f"{name}.tsv").write_text("\n".join(["header", *lines]))

    def deliver(self, date: str, **feeds: list[str]) -> None:
        for feed, lines in feeds.items():
            folder = self.inbox / feed / date
            folder.mkdir(parents=True, exist_ok=True)
            (folder / "part-0.csv").write_text("\n".join(["any\theader", *lines, ""]))

    def run(self, job, *args):
        return collect_sorted_rows(
            job(
                self.spark,
                str(self.home),
                *args,
                inbox_dir=str(self.inbox),
                output_dir=str(self.home),
            )
        )

    def landed(self, feed) -> list[tuple]:
        return collect_sorted_rows(Warehouse(self.spark, str(self.home)).read(feed))


@pytest.fixture
def site(spark, tmp_path):
    # The customers and payments below are synthetic test data.
    harness = PipelineHarness(spark, tmp_path)
    harness.deliver(
        "2021-11-01",
        users=[
            "7\t2006-12-31\t1\t2\t2021-11-01 09:00:00",
            "7\t2006-12-31\t3\t2\t2021-11-01 17:00:00.5",
        ],
        transactions=[
            "a\t1\t7\t2021-11-01 01:00:00\t10\t3\t500\t2",
            "b\t1\t7\t2021-11-01 02:00:00\t11\t1\t900\t5",
        ],
        promotions=["7\tV\tGIVEN\t1\t2021-11-01 08:00:00"],
    )
    return harness


def test_two_daily_runs_end_to_end(spark, site):
    report = site.run(daily_run)
    assert report == [
        ("activity", 2, 1, 1, 0, 1),
        ("demographic", 2, 1, 1, 0, 1),
        ("promotion", 1, 1, 1, 0, 1),
    ]
    site.deliver(
        "2021-11-02",
        users=[],
        transactions=["c\t1\t7\t2021-11-02 01:00:00\t13\t6\t5\t"],
        promotions=["7\tV\tUSED\t1\t2021-11-02 12:00:00"],
    )
    report = site.run(daily_run, "2021-11-02")
    assert report == [
        ("activity", 1, 1, 0, 1, 1),
        ("demographic", 0, 0, 0, 0, 1),
        ("promotion", 1, 1, 0, 1, 1),
    ]
    first_day = day("2021-11-01")
    second_day = day("2021-11-02")
    assert read_stores(spark, site.home) == [
        [(7, 15, 3, "man", at("2021-11-01 17:00:00.500"))],
        [(7, first_day, first_day, second_day, first_day, 6, 10, [2], [10, 11, 13])],
        [("V", at("2021-11-02 12:00"), 1, 7, "USED")],
    ]
    expected_overview = (
        7,
        15,
        "man",
        "checked",
        second_day,
        first_day,
        "Payment reversal",
        " app 3",
        3,
        1,
        0,
    )
    assert collect_sorted_rows(customer_overview(spark, str(site.home))) == [
        expected_overview
    ]


def test_daily_run_is_idempotent(spark, site):
    site.run(daily_run)
    state_before = get_store_versions(spark, site.home), site.landed(TRANSACTIONS)
    assert [row[3:5] for row in site.run(daily_run)] == [(0, 0)] * 3
    assert (
        get_store_versions(spark, site.home),
        site.landed(TRANSACTIONS),
    ) == state_before


def test_missing_feed_fails_before_any_write(site):
    site.deliver("2021-11-02", users=[], promotions=[])
    paths_before = sorted(site.home.rglob("*"))
    with pytest.raises(MissingFeedError, match="transactions"):
        site.run(daily_run, "2021-11-02")
    assert sorted(site.home.rglob("*")) == paths_before


def test_feed_without_lines_counts_as_missing_and_preserves_landed_rows(site):
    site.run(daily_run)
    landed_rows = site.landed(TRANSACTIONS)
    folder = site.inbox / "transactions" / "2021-11-01"
    (folder / "part-0.csv").write_text("")
    (folder / "_uploading").write_text("header\n")
    assert site.run(catch_up_run) == [(day("2021-11-01"), "missing_feed", 0, 0, 0, 0)]
    assert site.run(landing.land_transactions) == []
    assert site.landed(TRANSACTIONS) == landed_rows


def test_resume_loads_late_arriving_dates(spark, site):
    def land_and_resume(*day_numbers: int) -> list[tuple]:
        for day_number in day_numbers:
            date = f"2021-11-0{day_number}"
            site.deliver(
                date,
                users=[f"{day_number}\t\t1\t2"],
                transactions=[f"t\t1\t{day_number}\t\t10\t3"],
                promotions=[f"7\t{day_number}\tGIVEN\t1"],
            )
        for job in (
            landing.land_users,
            landing.land_transactions,
            landing.land_promotions,
        ):
            site.run(job)
        return [
            (store, date.day)
            for store, date in collect_sorted_rows(
                resume.resume_load(spark, *[str(site.home)] * 2)
            )
        ]

    stores = ("activity", "demographic", "promotion")
    assert land_and_resume(1, 3) == [
        (store, day_number) for store in stores for day_number in (1, 3)
    ]
    assert land_and_resume(2, 4) == [
        (store, day_number) for store in stores for day_number in (2, 4)
    ]
    assert [
        [int(record[0]) for record in records]
        for records in read_stores(spark, site.home)
    ] == [[1, 2, 3, 4]] * 3


def test_load_lookup_files_returns_rows_and_requires_all_files(spark, site):
    (site.home / "genders.tsv").write_text('\n1\t "a\\" \n2\t\nx\tNULL\tsurplus\n')
    loaded_rows = collect_sorted_rows(landing.load_lookup_files(spark, str(site.home)))
    assert [row[1:3] for row in loaded_rows if row[0] == "genders"] == [
        (None, "NULL"),
        (1, ' "a\\" '),
        (2, None),
    ]
    assert [row[1:3] for row in loaded_rows if row[0] == "apps"] == LOOKUP_ROWS["apps"]
    assert [
        (row[1], *row[3:]) for row in loaded_rows if row[0] == "campaigns"
    ] == LOOKUP_ROWS["campaigns"]
    with pytest.raises(FileNotFoundError, match="apps.tsv"):
        landing.load_lookup_files(spark, str(site.inbox))


@pytest.mark.parametrize(
    "date",
    [
        "",
        " ",
        None,
        "2021-02-30",
        "20211101",
        "2021-11-1",
        "2021-11-01/..",
        at("2021-11-01"),
    ],
)
def test_rejects_invalid_run_date(site, date):
    with pytest.raises(ValueError):
        site.run(daily_run, date)


def test_rejects_reversed_date_range(site):
    with pytest.raises(ValueError):
        site.run(catch_up_run, "2021-11-05", "2021-11-01")


def test_redelivery_overwrites_only_its_partition_even_when_empty(site):
    site.deliver("2021-11-02", users=["8"])
    site.deliver("2021-11-03", users=["9"])
    site.run(landing.land_users)
    site.deliver("2021-11-01", users=[])
    site.deliver("2021-11-02", users=["5", "5"])
    site.deliver("2021-11-03", users=["1"])
    site.run(landing.land_users, None, "2021-11-02")
    assert [(row[0], row[-1].day) for row in site.landed(USERS)] == [
        (5, 2),
        (5, 2),
        (9, 3),
    ]
    assert duckdb.sql(
        f"SELECT count(*) FROM '{site.home}/user_updates.parquet/*/*.parquet'"
    ).fetchall() == [(3,)]


def test_landing_supports_gzip_and_crlf_line_endings(site):
    folder = site.inbox / "users" / "2021-12-24"
    folder.mkdir()
    (folder / "export.tsv.gz").write_bytes(
        gzip.compress(b"id\r\n4\t\t\t\t2021-12-24 10:00:00\r\n\r\n")
    )
    landed_rows = site.run(landing.land_users, "2021-12-24")
    assert landed_rows == [
        (4, None, None, None, at("2021-12-24 10:00"), day("2021-12-24"))
    ]


def test_merge_retries_after_concurrent_write_conflict(spark, site, monkeypatch):
    site.deliver(
        "2021-11-02", transactions=["c\t1\t7\t2021-11-02 01:00:00\t13\t6\t5\t"]
    )
    site.run(landing.land_transactions)
    original_publish = KeyedStore._publish

    def publish_with_one_conflict(store, *args, **kwargs):
        if store.table == ACTIVITY:
            monkeypatch.setattr(KeyedStore, "_publish", original_publish)
            loads.activity_daily_load(
                spark, str(site.home), "2021-11-02", str(site.home)
            )
        return original_publish(store, *args, **kwargs)

    monkeypatch.setattr(KeyedStore, "_publish", publish_with_one_conflict)
    site.run(daily_run)
    first_day = day("2021-11-01")
    second_day = day("2021-11-02")
    assert read_stores(spark, site.home)[1] == [
        (7, first_day, first_day, second_day, first_day, 6, 10, [2], [10, 11, 13])
    ]
    assert get_store_versions(spark, site.home) == [1, 2, 1]
    [(store, folder, size)] = collect_sorted_rows(
        superseded_folders(spark, str(site.home))
    )
    assert store == ACTIVITY.name and size > 0
    assert (
        folder not in Warehouse(spark, str(site.home)).store(ACTIVITY).version().folders
    )


def test_concurrent_daily_runs_load_all_dates(spark, site):
    dates = [f"2021-12-0{day_number}" for day_number in (1, 2, 3)]
    for app_id, date in enumerate(dates, 10):
        site.deliver(
            date,
            users=[],
            transactions=[f"t\t1\t7\t{date} 01:00:00\t{app_id}\t3\t5\t1"],
            promotions=[],
        )
    run_concurrently(spark, lambda date: site.run(daily_run, date), dates)
    first_day = day(dates[0])
    last_day = day(dates[-1])
    assert read_stores(spark, site.home)[1] == [
        (7, first_day, first_day, last_day, last_day, 3, 12, [1], [10, 11, 12])
    ]
    assert [str(row[-1]) for row in site.landed(TRANSACTIONS)] == dates


def test_reland_dates_is_idempotent(spark, awkward_dir, tmp_path):
    columns = ["feed", "batch_date", "rows_after", "users_after"]
    first_run = collect_sorted_rows(
        landing.reland_dates(spark, awkward_dir, output_dir=str(tmp_path)).select(
            columns
        )
    )
    rerun = landing.reland_dates(spark, awkward_dir, output_dir=str(tmp_path)).toArrow()
    assert collect_sorted_rows(rerun.select(columns)) == first_run
    assert (
        rerun["rows_before"] == rerun["rows_after"]
        and "added" not in rerun["outcome"].to_pylist()
    )


def test_catch_up_run_matches_sequential_daily_runs(spark, awkward_dir, tmp_path):
    report = collect_sorted_rows(
        catch_up_run(spark, awkward_dir, output_dir=str(tmp_path / "together"))
    )
    completed_dates = [row[0] for row in report if row[1] == "done"]
    assert len(completed_dates) == 3
    for date in completed_dates:
        daily_run(spark, awkward_dir, date, output_dir=str(tmp_path / "singly"))
    assert read_stores(spark, tmp_path / "together") == read_stores(
        spark, tmp_path / "singly"
    )


@pytest.mark.parametrize(
    "name", ["demographic_backfill", "activity_backfill", "promotion_backfill"]
)
def test_backfill_supports_split_date_ranges_and_reruns(
    spark, awkward_dir, tmp_path, name
):
    backfill = getattr(loads, name)
    expected = run_sql(awkward_dir, getattr(sql, name.upper()))
    assert collect_sorted_rows(
        backfill(spark, awkward_dir, None, "2021-11-03", str(tmp_path))
    ) != collect_sorted_rows(expected)
    assert_rows_equal(
        backfill(spark, awkward_dir, "2021-11-04", None, str(tmp_path)), expected
    )
    assert_rows_equal(backfill(spark, awkward_dir, output_dir=str(tmp_path)), expected)


@pytest.mark.parametrize(
    "load",
    [loads.activity_daily_load, loads.promotion_daily_load, loads.partial_upsert_ages],
)
def test_load_is_idempotent(spark, awkward_dir, tmp_path, load):
    first_run = collect_sorted_rows(load(spark, awkward_dir, output_dir=str(tmp_path)))
    assert {row[-1] for row in first_run} == {"inserted", "updated", "kept"}
    assert collect_sorted_rows(load(spark, awkward_dir, output_dir=str(tmp_path))) == [
        (*row[:-1], "kept") for row in first_run
    ]


def test_load_resumes_after_one_store_fails_to_publish(
    spark, awkward_dir, tmp_path, monkeypatch
):
    original_publish = KeyedStore._publish

    def fail_activity_publish(store, *args, **kwargs):
        if store.table == ACTIVITY:
            raise OSError("the machine is gone")
        return original_publish(store, *args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(KeyedStore, "_publish", fail_activity_publish)
        resume.resume_load(spark, awkward_dir, str(tmp_path))
    assert get_store_versions(spark, tmp_path) == [1, 0, 1]

    resume.resume_load(spark, awkward_dir, str(tmp_path))
    assert get_store_versions(spark, tmp_path) == [1, 1, 1]
    reference_queries = (
        sql.DEMOGRAPHIC_BACKFILL,
        sql.ACTIVITY_BACKFILL,
        sql.PROMOTION_BACKFILL,
    )
    assert read_stores(spark, tmp_path) == [
        collect_sorted_rows(run_sql(awkward_dir, query)) for query in reference_queries
    ]


def test_rejected_rows_are_written_with_reasons(spark, awkward_dir, tmp_path):
    reported_df = (
        rejected_rows(spark, awkward_dir, str(tmp_path))
        .filter("reason <> 'accepted'")
        .drop("share")
    )
    written_df = (
        spark.read.parquet(str(tmp_path / "rejects.parquet"))
        .groupBy("feed", "batch_date", "reason")
        .count()
    )
    assert collect_sorted_rows(written_df) == collect_sorted_rows(reported_df)


def test_each_quarantine_run_appends_new_version(spark, awkward_dir, tmp_path):
    row_counts = [
        quarantine_bad_lines(spark, awkward_dir, output_dir=str(tmp_path)).count()
        for _ in range(2)
    ]
    version_counts_df = (
        spark.read.parquet(str(tmp_path / "quarantine.parquet"))
        .groupBy("edition")
        .count()
    )
    assert collect_sorted_rows(version_counts_df) == list(enumerate(row_counts, 1))
