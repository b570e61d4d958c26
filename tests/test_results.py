"""Compare each job with its reference SQL query on sample data, edge cases and empty input."""

import re

import pytest

from tests.support import assert_rows_equal, get_physical_plan, run_sql, get_job_sql
from walletlake.catalog import JOBS
from walletlake.session import settings

JOBS_WITH_SQL = [name for name in JOBS if get_job_sql(name)]

# These jobs require a feed delivery or text files, or always report on three stores, so they are tested separately.
JOBS_REQUIRING_INPUT = {"daily_run", "load_lookup_files", "compact_in_place"}

# Simulate settings that may differ on a cluster: a DST time zone, shuffle joins and many small partitions.
ADVERSE_SPARK_CONF = {
    "spark.sql.session.timeZone": "America/New_York",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
}


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_sample_data(spark, sample_dir, name):
    expected = run_sql(sample_dir, get_job_sql(name))
    assert len(expected) > 0
    result_df = JOBS[name](spark, sample_dir)
    assert_rows_equal(result_df, expected)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", get_physical_plan(result_df)
    )


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_edge_cases(spark, awkward_dir, name):
    expected = run_sql(awkward_dir, get_job_sql(name))
    assert len(expected) > 0
    with settings(spark, ADVERSE_SPARK_CONF):
        assert_rows_equal(JOBS[name](spark, awkward_dir), expected)


@pytest.mark.parametrize(
    "name", [name for name in JOBS if name not in JOBS_REQUIRING_INPUT]
)
def test_empty_input(spark, empty_dir, name):
    result_df = JOBS[name](spark, empty_dir)
    if name in JOBS_WITH_SQL:
        assert_rows_equal(result_df, run_sql(empty_dir, get_job_sql(name)))
    else:
        assert result_df.count() == 0
