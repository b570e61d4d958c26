"""Helpers for running Python text processing in Spark tasks with bounded memory."""

import io
import zipfile
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import walletlake
from walletlake.session import create_scratch_dir

BLOCK_BYTES = 2 * 2**20

_ARCHIVE = "walletlake-tasks.zip"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on the executors, once per application, unless it was loaded from an archive."""
    package_dir = Path(walletlake.__file__).parent
    if not package_dir.is_dir() or any(
        name.endswith(_ARCHIVE) for name in spark.sparkContext.listFiles
    ):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    archive_path = create_scratch_dir(spark) / _ARCHIVE
    archive_path.write_bytes(buffer.getvalue())
    spark.sparkContext.addPyFile(str(archive_path))


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def split_into_blocks(
    batch: pa.RecordBatch, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split a batch at row boundaries into blocks of about BLOCK_BYTES text bytes or list elements in `column`."""
    is_list = pa.types.is_list(batch[column].type)
    sizes = (
        pc.list_value_length(batch[column])
        if is_list
        else pc.binary_length(batch[column])
    )
    block_ids = np.cumsum(sizes.fill_null(0).to_numpy(), dtype=np.int64) // BLOCK_BYTES
    for start, end in pairwise(
        [*np.flatnonzero(np.diff(block_ids, prepend=-1)), len(batch)]
    ):
        yield batch.slice(start, end - start)


def map_blocks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Sequence],
    schema: str,
    column: str = "text",
) -> DataFrame:
    """Apply `func` to each block of rows. It must return the output columns in `schema` order."""
    ship_package(df.sparkSession)
    output_schema = arrow_schema(schema)

    def process_partition(batches):
        for batch in batches:
            for block in split_into_blocks(batch, column):
                yield pa.record_batch(list(func(block)), schema=output_schema)
        # Python workers are reused, and the next task may need this memory for non-Arrow allocations.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def to_utf8_bytes(column: pa.Array) -> list[bytes]:
    """Return each text as UTF-8 bytes, empty for null. `bytes.split()` yields the same words as `text.WORD_PATTERN`."""
    return column.fill_null("").cast(pa.large_binary()).to_pylist()


class BoundedCache(dict):
    """Dict that memoizes `compute(key)`. Keys longer than `longest_key` aren't cached, and it is cleared when full."""

    def __init__(self, compute: Callable, capacity: int, longest_key: int = 48):
        super().__init__()
        self._compute = compute
        self._capacity = capacity
        self._longest_key = longest_key

    def __missing__(self, key):
        value = self._compute(key)
        if len(key) <= self._longest_key:
            if len(self) >= self._capacity:
                self.clear()
            self[key] = value
        return value
