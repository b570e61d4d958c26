"""Helpers for Spark sessions, shared scratch directories and concurrent job submission."""

import tempfile
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from walletlake.sources.files import Location

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

T = TypeVar("T")
R = TypeVar("R")


def build_session(
    app_name: str = "walletlake", local_cores: int | None = None
) -> SparkSession:
    """Get or create a SparkSession. Master and resources come from spark-submit unless `local_cores` is given."""
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        # Capturing the Python call site costs several JVM calls per column expression.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # A larger cache lets jobs with many stages, and streaming micro-batches, reuse generated code.
        .config("spark.sql.codegen.cache.maxEntries", 1000)
    )
    if local_cores:
        builder = (
            builder.master(f"local[{local_cores}]")
            .config("spark.sql.shuffle.partitions", local_cores)
            .config("spark.driver.memory", "8g")
            .config("spark.ui.showConsoleProgress", "false")
        )
    return builder.getOrCreate()


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session config values, restoring the originals on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions, used as a proxy for cluster size."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.split("[")[0] == "local"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, which is shared by all executors and survives executor loss."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
        )
    temp_dir = Location(spark, f"file:{tempfile.gettempdir()}/walletlake-{uuid4().hex}")
    temp_dir.make_temporary()
    spark.sparkContext.setCheckpointDir(str(temp_dir))
    return spark.sparkContext.getCheckpointDir()


def create_scratch_dir(spark: SparkSession) -> Location:
    """Create a scratch directory under the checkpoint directory. It is deleted when the application exits."""
    scratch_dir = (
        Location(spark, get_checkpoint_dir(spark)) / f"walletlake-{uuid4().hex}"
    )
    scratch_dir.make_temporary()
    return scratch_dir


def run_concurrently(
    spark: SparkSession, func: Callable[[T], R], items: Sequence[T]
) -> list[R]:
    """Run `func` on independent items concurrently, so one job's straggler tasks don't leave the cluster idle."""
    with ThreadPoolExecutor(max_workers=len(items) or 1) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
