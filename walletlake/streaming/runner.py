"""Run checkpointed streaming queries that can be restarted without losing or duplicating rows."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from walletlake.operators.merge import MergeRule
from walletlake.schemas import Table
from walletlake.session import is_local, settings
from walletlake.sources.files import Location
from walletlake.sources.store import KeyedStore, retry_on_conflict
from walletlake.sources.warehouse import Warehouse

_APPLIED_BATCH_KEY = "stream_batch"

# Late data is always accepted, so state is never evicted. RocksDB keeps it on disk and checkpoints only changes.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # With this state format, a join uses one RocksDB instance per partition instead of four.
    "spark.sql.streaming.join.stateFormatVersion": "3",
}

# Process a large backlog in micro-batches of this size, so a restart reprocesses at most one of them.
_MAX_BATCH_BYTES = 2**40

# Between full compactions, merge the store's change sets at this interval, in micro-batches.
_COMPACTION_INTERVAL = 8


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and micro-batch settings for a stream. These do not affect its results.

    If `every` is set to a trigger interval such as "1 minute", the stream runs until stopped; otherwise it
    processes the available data and exits. `files_per_batch` limits the size of a micro-batch. A stream that
    writes to a store compacts it every `compact_every` micro-batches.
    """

    every: str | None = None
    files_per_batch: int | None = None
    compact_every: int = 240

    @property
    def source_options(self) -> dict[str, int]:
        """File source options that limit the size of each micro-batch."""
        if self.files_per_batch:
            return {"maxFilesPerTrigger": self.files_per_batch}
        return {"maxBytesPerTrigger": _MAX_BATCH_BYTES}

    def read(self, warehouse: Warehouse, table: Table) -> DataFrame:
        """Read a table as a stream with the configured micro-batch size limit."""
        return warehouse.stream(table, **self.source_options)

    def run(self, spark: SparkSession, writers: Sequence[DataStreamWriter]) -> None:
        """Run the queries concurrently until all terminate. If one fails, stop the others and raise its error."""
        trigger_options = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        queries = []
        try:
            with settings(spark, _state_settings(spark)):
                for writer in writers:
                    queries.append(writer.trigger(**trigger_options).start())
            while not all([query.awaitTermination(1) for query in queries]):
                pass
        finally:
            for query in queries:
                query.stop()


def _state_settings(spark: SparkSession) -> dict[str, str]:
    """Return defaults for state settings the session hasn't set. A query copies the session config at startup.

    State partitions are never coalesced, so local mode uses the core count instead of Spark's default of 200.
    """
    local_settings = {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
    }
    defaults = _STATE_SETTINGS | local_settings if is_local(spark) else _STATE_SETTINGS
    return {
        name: value
        for name, value in defaults.items()
        if spark.conf.get(name, None) is None
    }


def build_table_writer(
    stream_df: DataFrame, output: Warehouse, table: Table
) -> DataStreamWriter:
    """Build a writer that appends to a Parquet table. The file sink's metadata log ensures exactly-once output."""
    table_dir = Location(output.spark, output.path(table))
    if table_dir.names() and not table_dir.is_stream_output():
        raise ValueError(
            f"{table_dir} already holds files, which a stream's log would hide from readers"
        )
    return stream_df.writeStream.format("parquet").options(
        path=str(table_dir), checkpointLocation=f"{output.root}/{table.name}.checkpoint"
    )


def build_store_writer(
    stream_df: DataFrame,
    store: KeyedStore,
    merge_rule: MergeRule,
    trigger_config: TriggerConfig,
    summarise_batch: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
) -> DataStreamWriter:
    """Build a writer that reduces each micro-batch to one row per key with `summarise_batch`, then upserts it.

    The batch ID is committed together with the records. If Spark replays a committed batch after a crash, it is
    skipped, so even additive merge rules are applied exactly once. The upsert is retried if it conflicts with a
    concurrent write.
    """

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if store.version().progress.get(_APPLIED_BATCH_KEY) == batch_id:
            # Stateful operators commit their state only when the batch is fully consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        retry_on_conflict(
            lambda: store.upsert(
                summarise_batch(batch_df), merge_rule, {_APPLIED_BATCH_KEY: batch_id}
            )
        )
        if (batch_id + 1) % trigger_config.compact_every == 0:
            retry_on_conflict(store.compact)
        elif (batch_id + 1) % _COMPACTION_INTERVAL == 0:
            retry_on_conflict(store.fold_changes)

    return stream_df.writeStream.foreachBatch(upsert_batch).option(
        "checkpointLocation", f"{store.location}/checkpoint"
    )
