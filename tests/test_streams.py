"""Tests that streaming jobs produce the same rows regardless of batching, input order and restarts."""

import random
import shutil
import threading
import time
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    create_arrow_table,
    assert_rows_equal,
    at,
    day,
    collect_sorted_rows,
    run_sql,
    get_job_sql,
    write_tables,
)
from walletlake.catalog import JOBS
from walletlake.plans.landing import land_users
from walletlake.plans.loads import ACTIVITY_LOAD, DEMOGRAPHIC_LOAD, PROMOTION_LOAD
from walletlake.schemas import TRANSACTIONS
from walletlake.session import settings
from walletlake.sources.store import KeyedStore
from walletlake.sources.warehouse import Warehouse
from walletlake.streaming.landing import stream_landing
from walletlake.streaming.runner import TriggerConfig
from walletlake.streaming.transactions import USER_SESSIONS, stream_user_sessions

SOURCES = {
    "stream_landing": "feed_lines",
    "stream_demographic_upsert": "user_updates",
    "stream_activity_upsert": "wallet_transactions",
    "stream_promotion_upsert": "voucher_events",
    "stream_hourly_payments": "wallet_transactions",
    "stream_drop_repeats": "wallet_transactions",
    "stream_user_sessions": "wallet_transactions",
    "stream_voucher_redemptions": "voucher_events",
}


@pytest.fixture(autouse=True)
def few_partitions(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


def remove_last_commit(output_dir: Path) -> None:
    """Delete each checkpoint's latest commit to simulate a crash between writing a batch and committing it."""
    for commits_dir in output_dir.rglob("commits"):
        last_batch_id = max(
            int(entry.name) for entry in commits_dir.iterdir() if entry.name.isdigit()
        )
        for name in (str(last_batch_id), f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)


@pytest.mark.parametrize("name", SOURCES)
def test_out_of_order_batches_match_reference_sql_after_crash(
    spark, awkward_dir, tmp_path, name
):
    source_name = f"{SOURCES[name]}.parquet"
    data_dir = shutil.copytree(
        awkward_dir, tmp_path / "data", ignore=shutil.ignore_patterns(source_name)
    )
    (data_dir / source_name).mkdir()
    rows = pq.read_table(f"{awkward_dir}/{source_name}")
    shuffled_indices = random.Random(2).sample(range(len(rows)), len(rows))

    def run_batches(batch_ids):
        for batch_id in batch_ids:
            pq.write_table(
                rows.take(shuffled_indices[batch_id::4]),
                data_dir / source_name / f"{batch_id}.parquet",
            )
        return JOBS[name](
            spark,
            str(data_dir),
            output_dir=str(tmp_path / "out"),
            pace=TriggerConfig(None, 1, compact_every=3),
        )

    run_batches([0, 1])
    remove_last_commit(tmp_path / "out")
    assert_rows_equal(run_batches([2, 3]), run_sql(awkward_dir, get_job_sql(name)))


def write_source_batch(data_dir: Path, *event_times: str) -> None:
    source_dir = data_dir / "wallet_transactions.parquet"
    source_dir.mkdir(exist_ok=True)
    rows = [
        ("t", 1, 7, at(f"2021-11-01 {event_time}"), 10, 3, 5, 1, day("2021-11-01"))
        for event_time in event_times
    ]
    pq.write_table(create_arrow_table(TRANSACTIONS, rows), source_dir / "_incoming")
    (source_dir / "_incoming").rename(
        source_dir / f"{len(list(source_dir.iterdir()))}.parquet"
    )


def read_sessions(spark, data_dir: Path) -> list[tuple]:
    rows = collect_sorted_rows(
        stream_user_sessions(spark, str(data_dir), output_dir=str(data_dir))
    )
    return [
        (f"{start:%H:%M}", f"{end:%H:%M}", attempts)
        for _, start, end, attempts, _ in rows
    ]


def test_late_events_merge_and_extend_sessions(spark, tmp_path):
    write_source_batch(tmp_path, "10:00", "11:00", "15:00")
    assert read_sessions(spark, tmp_path) == [
        ("10:00", "10:00", 1),
        ("11:00", "11:00", 1),
        ("15:00", "15:00", 1),
    ]
    write_source_batch(tmp_path, "10:30", "14:45")
    assert read_sessions(spark, tmp_path) == [
        ("10:00", "11:00", 3),
        ("14:45", "15:00", 2),
    ]
    write_source_batch(tmp_path, "11:00", "15:31")
    assert read_sessions(spark, tmp_path) == [
        ("10:00", "11:00", 4),
        ("14:45", "15:00", 2),
        ("15:31", "15:31", 1),
    ]


def test_failed_batch_is_applied_exactly_once_after_restart(
    spark, tmp_path, monkeypatch
):
    def fail_publish(*args, **kwargs):
        raise OSError("the disk is gone")

    write_source_batch(tmp_path, "10:00")
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(KeyedStore, "_publish", fail_publish)
        read_sessions(spark, tmp_path)
    assert spark.streams.active == []
    assert read_sessions(spark, tmp_path) == [("10:00", "10:00", 1)]


def test_running_stream_processes_new_files(spark, tmp_path):
    store = Warehouse(spark, str(tmp_path)).store(USER_SESSIONS)

    def wait_for_version(version_number):
        deadline = time.monotonic() + 120
        while store.version().number < version_number and time.monotonic() < deadline:
            time.sleep(0.2)

    write_source_batch(tmp_path, "10:00")
    options = {
        "output_dir": str(tmp_path),
        "pace": TriggerConfig(every="200 milliseconds"),
    }
    job_thread = threading.Thread(
        target=stream_user_sessions, args=(spark, str(tmp_path)), kwargs=options
    )
    job_thread.start()
    try:
        wait_for_version(1)
        write_source_batch(tmp_path, "10:10")
        wait_for_version(2)
    finally:
        for query in spark.streams.active:
            query.stop()
        job_thread.join(60)
    assert [row.attempts for row in store.read().collect()] == [2]


def test_streaming_and_batch_landing_cannot_share_output_dir(
    spark, awkward_dir, tmp_path
):
    for i, (first_job, second_job) in enumerate(
        [(stream_landing, land_users), (land_users, stream_landing)]
    ):
        first_job(spark, awkward_dir, output_dir=str(tmp_path / str(i)))
        with pytest.raises(ValueError):
            second_job(spark, awkward_dir, output_dir=str(tmp_path / str(i)))


TODAY = day("2021-11-01")
MORNING = at("2021-11-01 08:00")
NOON = at("2021-11-01 12:00")

# Per store: an initial row and a late row that can only be resolved by its rank among the streamed rows.
TIE_BREAK_CASES = {
    "demographic": (DEMOGRAPHIC_LOAD, (7, None, 1, 1, NOON), (7, None, 3, 2, NOON)),
    "activity": (
        ACTIVITY_LOAD,
        ("t", 1, 7, NOON, 10, 3, 5, 1),
        ("t", 1, 7, MORNING, 11, 3, 5, 1),
    ),
    "promotion": (
        PROMOTION_LOAD,
        (7, "V", "USED", 1, NOON),
        (8, "V", "USED", 1, MORNING),
    ),
}


def deliver(data_dir: Path, feed, row: tuple) -> None:
    source_path = data_dir / f"{feed.name}.parquet"
    if source_path.is_file():
        source_path.unlink()
        source_path.mkdir()
    pq.write_table(
        create_arrow_table(feed, [(*row, TODAY)]),
        source_path / f"{len(list(source_path.iterdir()))}.parquet",
    )


@pytest.mark.parametrize("name", TIE_BREAK_CASES)
def test_backfill_between_batches_does_not_change_result(spark, tmp_path, name):
    (load, first_row, late_row), stream_job = (
        TIE_BREAK_CASES[name],
        JOBS[f"stream_{name}_upsert"],
    )
    data_dir = write_tables(tmp_path)
    shared_dir = str(tmp_path / "shared")
    deliver(tmp_path, load.feed, first_row)
    stream_job(spark, data_dir, output_dir=shared_dir)
    JOBS[f"{name}_backfill"](spark, data_dir, output_dir=shared_dir)
    deliver(tmp_path, load.feed, late_row)
    assert_rows_equal(
        stream_job(spark, data_dir, output_dir=shared_dir), stream_job(spark, data_dir)
    )


def test_batch_merge_is_retried_after_commit_conflict(spark, tmp_path, monkeypatch):
    load, first_row, _ = TIE_BREAK_CASES["activity"]
    data_dir = write_tables(tmp_path)
    original_publish = KeyedStore._publish
    other_dir = write_tables(
        tmp_path / "other", wallet_transactions=[("t", 1, 8, NOON, 10, 3, 5, 1, TODAY)]
    )
    deliver(tmp_path, load.feed, first_row)

    def publish_with_one_conflict(store, *args, **kwargs):
        monkeypatch.setattr(KeyedStore, "_publish", original_publish)
        JOBS["activity_daily_load"](spark, other_dir, output_dir=data_dir)
        return original_publish(store, *args, **kwargs)

    monkeypatch.setattr(KeyedStore, "_publish", publish_with_one_conflict)
    assert collect_sorted_rows(
        JOBS["stream_activity_upsert"](spark, data_dir, output_dir=data_dir).select(
            "user_id"
        )
    ) == [(7,), (8,)]
