"""Tests for the CLI and the Spark session helpers."""

from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from walletlake.catalog import JOBS
from walletlake.cli import build_parser, main
from walletlake.session import (
    create_scratch_dir,
    settings,
    get_checkpoint_dir,
    run_concurrently,
)


def test_report_accepts_options_and_saves_result(spark, sample_dir, tmp_path):
    main(
        [
            "top_payers_per_app",
            sample_dir,
            "--places",
            "2",
            "--save",
            str(tmp_path / "top"),
        ]
    )
    assert set(pq.read_table(tmp_path / "top")["place"].to_pylist()) == {1, 2}


def test_stream_accepts_trigger_options_and_prints_preview(
    spark, awkward_dir, tmp_path, capsys
):
    main(
        [
            "stream_demographic_upsert",
            awkward_dir,
            "--files-per-batch",
            "1",
            "--output-dir",
            str(tmp_path),
        ]
    )
    assert "updated_time" in capsys.readouterr().out
    assert (tmp_path / "stored_demographic.store").is_dir()


def test_empty_date_is_usage_error(capsys):
    with pytest.raises(SystemExit):
        main(["daily_run", "anywhere", "--run-date", ""])
    assert "--run-date" in capsys.readouterr().err


def test_every_job_parses_with_defaults_and_appears_in_help():
    parser = build_parser()
    for name in JOBS:
        assert parser.parse_args([name, "anywhere"]).job == name
        assert name in parser.format_help()


def test_scratch_dir_is_created_under_checkpoint_dir(spark, tmp_path):
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            assert str(create_scratch_dir(spark)).startswith(f"file:{tmp_path}/")


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_checkpoint_dir(master):
    sc = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=sc))


def test_run_concurrently_propagates_local_properties(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("team", "marketing")
    try:
        assert run_concurrently(spark, sc.getLocalProperty, ["team", "other"]) == [
            "marketing",
            None,
        ]
    finally:
        sc.setLocalProperty("team", None)
