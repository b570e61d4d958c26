"""Test that reading inbox files gives the same results as reading the same lines from a table."""

from itertools import groupby

import pytest

from tests.awkward import generate_edge_case_tables
from tests.support import (
    assert_rows_equal,
    at,
    collect_sorted_rows,
    run_sql,
    get_job_sql,
    write_tables,
)
from walletlake.catalog import JOBS
from walletlake.plans.landing import land_users
from walletlake.schemas import PROMOTIONS
from walletlake.session import settings
from walletlake.sources.warehouse import Warehouse

INBOX_READER_JOBS = [
    "land_users",
    "land_transactions",
    "land_promotions",
    "catch_up_run",
    "stream_landing",
]
INBOX_READER_JOBS += ["quarantine_bad_lines", "redelivery_preview"]


@pytest.fixture(scope="module")
def home(tmp_path_factory):
    """Build a warehouse with `feed_lines` mirrored in `inbox`. Strip carriage returns, which would split file lines."""
    data_dir = tmp_path_factory.mktemp("home")
    tables = generate_edge_case_tables(seed=5)
    lines = sorted(
        (
            feed,
            date,
            "a.tsv" if file_name == "a.tsv" else "late/b 2.tsv",
            line_number,
            line.replace("\r", ""),
        )
        for feed, date, file_name, line_number, line in tables["feed_lines"]
    )
    for (feed, date, file_name), rows in groupby(lines, key=lambda row: row[:3]):
        path = data_dir / "inbox" / feed / str(date) / file_name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text("".join(f"{row[-1]}\n" for row in rows))
    return write_tables(data_dir, **tables | {"feed_lines": lines})


@pytest.mark.parametrize("name", INBOX_READER_JOBS)
def test_files_split_across_partitions_match_sql(spark, home, name):
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1500"}):
        assert_rows_equal(
            JOBS[name](spark, home, inbox_dir=f"{home}/inbox"),
            run_sql(home, get_job_sql(name)),
        )


def test_missing_inbox_directory_raises(spark, home):
    with pytest.raises(FileNotFoundError):
        land_users(spark, home, inbox_dir=f"{home}/inbx")


@pytest.mark.parametrize("name", ["land_promotions", "stream_landing"])
def test_malformed_lines_are_not_dropped(spark, tmp_path, name):
    # The malformed files are synthetic test data.
    files = {
        "blank header": "\n1\tV1\n2\tV2\n",
        "control characters": "id\n\x00\x00\n\x01\t\x02\n \t\n",
        "wide": "id\n3\tV3\tUSED\t4\t2021-11-01 08:00:00" + "\t" * 100_001,
        "empty": "",
    }
    for feed in ("users", "transactions", "promotions"):
        (tmp_path / feed / "2021-11-01").mkdir(parents=True)
    for file_name, content in files.items():
        (tmp_path / "promotions" / "2021-11-01" / file_name).write_text(content)
    JOBS[name](spark, str(tmp_path), inbox_dir=str(tmp_path), output_dir=str(tmp_path))
    assert collect_sorted_rows(
        Warehouse(spark, str(tmp_path)).read(PROMOTIONS).drop("batch_date")
    ) == [
        (None, None, None, None, None),
        (None, "\x02", None, None, None),
        (1, "V1", None, None, None),
        (2, "V2", None, None, None),
        (3, "V3", "USED", 4, at("2021-11-01 08:00")),
    ]
