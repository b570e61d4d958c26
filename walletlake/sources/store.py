"""A versioned merge-on-read table with one record per key, stored as immutable Parquet directories.

A load writes only its changed records to a new directory, then commits a small version file that lists
the full snapshot and the change sets on top of it. Readers use the latest version file, so they never
see a partial write, and a failed load leaves the store unchanged.

Loads never rewrite unchanged records, so change sets accumulate until `compact` merges them into a new snapshot,
bucketed by key. Later loads and lookups read only the buckets for their keys, and never shuffle the snapshot.
"""

import json
import logging
from bisect import bisect_left
from collections.abc import Callable
from dataclasses import asdict, dataclass, field, replace
from typing import TypeVar
from uuid import uuid4

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from walletlake.operators.latest import max_row_per_key
from walletlake.operators.merge import (
    DELETED,
    INSERTED,
    MergeRule,
    compute_upserts,
    diff_snapshots,
    merge,
    set_columns,
)
from walletlake.schemas import Table
from walletlake.sources.buckets import get_bucket_ids, read_bucketed, write_bucketed
from walletlake.sources.files import Location
from walletlake.sources.frames import empty_frame, union_all

log = logging.getLogger(__name__)

T = TypeVar("T")
Progress = dict[str, int | list[str]]

_VERSION_FILE = "version.json"
_MIN_BUCKETS, _MAX_BUCKETS = 8, 2**16


class ConcurrentLoadError(RuntimeError):
    """Raised when a concurrent load commits first. The failed load changed nothing and is safe to retry."""


def retry_on_conflict(load: Callable[[], T], max_attempts: int = 16) -> T:
    """Run `load`, retrying on commit conflicts. It must re-read any store data it uses on each attempt."""
    for _ in range(max_attempts - 1):
        try:
            return load()
        except ConcurrentLoadError as error:
            log.warning("%s; merging again", error)
    return load()


@dataclass(frozen=True)
class Version:
    """The manifest of one store version: its data directories and the load progress at that point.

    `columns` is the merged schema of all writers so far. `added` is the net change in record count since the snapshot.
    """

    number: int = 0
    snapshot: str | None = None
    buckets: int = 0
    changes: list[str] = field(default_factory=list)
    progress: Progress = field(default_factory=dict)
    columns: dict[str, str] = field(default_factory=dict)
    added: int = 0

    @property
    def folders(self) -> list[str]:
        """The snapshot path followed by the change set paths, oldest first."""
        return [self.snapshot, *self.changes] if self.snapshot else self.changes

    def with_paths(self, convert: Callable[[str], str]) -> "Version":
        """Return a copy of this version with `convert` applied to every path."""
        snapshot = convert(self.snapshot) if self.snapshot else None
        return replace(
            self, snapshot=snapshot, changes=[convert(path) for path in self.changes]
        )


@dataclass(frozen=True)
class UpsertResult:
    """The result of an upsert: the `written` records, the `keys` and `inserted` counts, and the resulting `version`."""

    written: DataFrame
    keys: int
    inserted: int
    version: Version


@dataclass(frozen=True)
class KeyedStore:
    """A keyed store at `location`. Before its first load it is at version `initial`, which is empty by default.

    Other writers may add columns that are not in `table`. Every write preserves them.
    """

    location: Location
    table: Table
    initial: Version = field(default_factory=Version)
    bucket_bytes: int = 128 * 2**20

    def version(self, number: int | None = None) -> Version:
        """Return the version with the given number, or the latest by default."""
        number = self._newest_number() if number is None else number
        if number == 0:
            return self.initial
        version = Version(
            **json.loads((self._version_folder(number) / _VERSION_FILE).read_text())
        )
        return version.with_paths(
            lambda path: f"{self.location}/{path}" if path.startswith("data/") else path
        )

    def read(
        self, version: Version | None = None, around: DataFrame | None = None
    ) -> DataFrame:
        """Read the records as of `version`, the latest by default. Later loads don't affect the returned DataFrame.

        If `around` is given, buckets that cannot contain any of its keys are pruned.
        """
        return self._records(version or self.version(), around).select(
            *self.table.columns
        )

    def snapshot(self, version: Version, around: DataFrame | None = None) -> DataFrame:
        """Read a version's snapshot without applying its change sets."""
        spark = self.location.spark
        schema = self._layout(version)
        if version.buckets:
            bucket_ids = (
                None
                if around is None
                else get_bucket_ids(around, schema, version.buckets)
            )
            return read_bucketed(
                spark, version.snapshot, schema, version.buckets, bucket_ids
            )
        if version.snapshot:
            return spark.read.schema(schema.ddl).parquet(version.snapshot)
        return empty_frame(spark, schema)

    def rows_in(self, paths: list[str]) -> DataFrame:
        """Read all rows in the given data directories, including superseded ones."""
        spark = self.location.spark
        return (
            spark.read.schema(self.table.ddl).parquet(*paths)
            if paths
            else empty_frame(spark, self.table)
        )

    def changed_between(self, from_version: Version, to_version: Version) -> DataFrame:
        """Return the records of `to_version` that are new or updated relative to `from_version`.

        If both versions share a snapshot, only records in the change sets between them are compared.
        """
        if to_version.snapshot == from_version.snapshot:
            to_version = Version(
                changes=[
                    path
                    for path in to_version.changes
                    if path not in from_version.changes
                ]
            )
        return self.preview(
            self.read(to_version), set_columns(*self.table.values), from_version
        ).drop("outcome")

    def preview(
        self, source_df: DataFrame, rule: MergeRule, version: Version | None = None
    ) -> DataFrame:
        """Dry-run `upsert`, returning the records it would write with their `outcome` and the rule's notes."""
        return compute_upserts(
            self._layers(version or self.version(), source_df),
            source_df,
            self.table,
            rule,
        )

    def upsert(
        self,
        source_df: DataFrame,
        rule: MergeRule,
        progress: Progress | None = None,
        base: Version | None = None,
    ) -> UpsertResult:
        """Merge `source_df`, which has one row per key, into the store, writing only the records that change.

        The written records are returned with their `outcome` and the rule's notes. `progress` is committed atomically
        with them, so a restarted job knows exactly what has been applied. If `source_df` was derived from the store,
        pass that version as `base` so that concurrent loads are detected.
        """
        version = base or self.version()
        metrics = Observation()
        schema = self._layout(version)
        if version.buckets:
            # Cache the source because it is used twice: for bucket pruning and for the merge.
            source_df.persist()
        try:
            changes_df = compute_upserts(
                self._layers(version, source_df), source_df, schema, rule, metrics
            )
            path = self._write_changes(changes_df)
        finally:
            if version.buckets:
                source_df.unpersist()
        num_keys, num_inserted, num_changed = map(
            metrics.get.get, ("keys", "inserted", "changed")
        )
        if num_changed:
            num_added = version.added + num_inserted
            version = self._publish(
                version, progress, changes=[*version.changes, path], added=num_added
            )
        elif progress:
            version = self._publish(version, progress)
        written_df = self.location.spark.read.schema(changes_df.schema).parquet(path)
        return UpsertResult(
            written_df.drop(*schema.columns.keys() - self.table.columns.keys()),
            num_keys,
            num_inserted,
            version,
        )

    def rewrite(
        self, source_df: DataFrame, rule: MergeRule, progress: Progress | None = None
    ) -> None:
        """Merge like `upsert`, but write a full new snapshot. This is cheaper when a load touches most keys."""
        version = self.version()
        merged_df = merge(
            self._records(version), source_df, self._layout(version), rule
        )
        self._replace_snapshot(version, merged_df, self._buckets_for(version), progress)

    def revise(self, transform: Callable[[DataFrame], DataFrame]) -> Version:
        """Apply `transform` to all records and write the result as a full new snapshot."""
        version = self.version()
        return self._replace_snapshot(
            version, transform(self._records(version)), self._buckets_for(version)
        )

    def reconcile(self, desired_df: DataFrame, base: Version) -> Version:
        """Update the store from `base` to match `desired_df` exactly, writing only the inserts, updates and deletes."""
        metrics, outcome = Observation(), F.col("outcome")
        net_added = F.count_if(outcome == INSERTED) - F.count_if(outcome == DELETED)
        changes_df = diff_snapshots(self.read(base), desired_df, self.table)
        path = self._write_changes(
            changes_df.observe(
                metrics, F.count("*").alias("changed"), net_added.alias("growth")
            )
        )
        if not metrics.get["changed"]:
            return base
        return self._publish(
            base,
            None,
            changes=[*base.changes, path],
            added=base.added + metrics.get["growth"],
        )

    def compact(self) -> None:
        """Merge the change sets into a new snapshot with one row per key. No-op if there are no change sets."""
        if self.version().changes:
            self.lay_out()

    def lay_out(self) -> None:
        """Rewrite the current records unchanged as a new snapshot, bucketed by key."""
        version = self.version()
        self._replace_snapshot(
            version,
            self._records(version),
            max(self._buckets_for(version), _MIN_BUCKETS),
        )

    def fold_changes(self) -> None:
        """Merge the change sets into one. This is much cheaper than `compact` because the snapshot is not rewritten."""
        version = self.version()
        if len(version.changes) > 1:
            self._publish(
                version, None, changes=[self._write_changes(self._changed(version))]
            )

    def size(self, paths: list[str]) -> int:
        """Return the total size in bytes of the given data directories."""
        return sum(Location(self.location.spark, path).size() for path in paths)

    def superseded(self, keep_versions: int = 1) -> list[str]:
        """List the store's data directories not referenced by its latest versions, including orphans of failed loads.

        Deleting them is left to the operator, and is only safe while no load is writing.
        """
        retained_versions = range(self._newest_number(), 0, -1)[: max(keep_versions, 1)]
        referenced_paths = {
            path
            for number in retained_versions
            for path in self.version(number).folders
        }
        data_dir = self.location / "data"
        return [
            path
            for name in data_dir.names()
            if (path := f"{data_dir}/{name}") not in referenced_paths
        ]

    def _version_folder(self, number: int) -> Location:
        return self.location / f"versions/{number:012d}"

    def _newest_number(self) -> int:
        """Find the latest version by exponential search, as streams create many. Numbers are contiguous from 1."""

        def is_missing(number: int) -> bool:
            return not self._version_folder(number).exists()

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound), True, upper_bound // 2, key=is_missing
        )

    def _layout(self, version: Version) -> Table:
        return self.table.with_columns(**version.columns | self.table.columns)

    def _buckets_for(self, version: Version) -> int:
        """Return a power-of-two bucket count so similarly sized stores join by bucket, or 0 if too small to bucket."""
        required = self.size(version.folders) // self.bucket_bytes
        return max(
            (
                min(2 ** required.bit_length(), _MAX_BUCKETS)
                if required >= _MIN_BUCKETS
                else 0
            ),
            version.buckets,
        )

    def _records(self, version: Version, around: DataFrame | None = None) -> DataFrame:
        snapshot_df = self.snapshot(version, around)
        if not version.changes:
            return snapshot_df
        changes_df = self._changed(version)
        upserts_df = changes_df.filter(F.col("outcome") != DELETED).drop("outcome")
        return snapshot_df.join(
            changes_df, list(self.table.key), "left_anti"
        ).unionByName(upserts_df)

    def _layers(self, version: Version, around: DataFrame) -> list[DataFrame]:
        layers = [self.snapshot(version, around)] if version.snapshot else []
        return [*layers, self._changed(version)] if version.changes else layers

    def _changed(self, version: Version) -> DataFrame:
        """Return the latest record for each key changed since the snapshot, with its `outcome`."""
        schema = self._layout(version).with_columns(outcome="string")
        change_sets = [
            self.location.spark.read.schema(schema.ddl).parquet(path)
            for path in version.changes
        ]
        if len(change_sets) == 1:
            return change_sets[0]
        numbered_df = union_all(
            df.withColumn("change_set", F.lit(index))
            for index, df in enumerate(change_sets)
        )
        return max_row_per_key(
            numbered_df, schema.key, ["change_set", *schema.values]
        ).drop("change_set")

    def _write_changes(self, changes_df: DataFrame) -> str:
        path = f"{self.location}/data/changes-{uuid4().hex}"
        changes_df.write.parquet(path)
        return path

    def _replace_snapshot(
        self,
        version: Version,
        df: DataFrame,
        num_buckets: int,
        progress: Progress | None = None,
    ) -> Version:
        path = f"{self.location}/data/snapshot-{uuid4().hex}"
        schema = self._layout(version)
        df = df.select(*schema.columns)
        if num_buckets:
            write_bucketed(df, path, schema, num_buckets)
        else:
            df.write.parquet(path)
        return self._publish(
            version, progress, snapshot=path, buckets=num_buckets, changes=[], added=0
        )

    def _publish(
        self, base: Version, progress: Progress | None, **overrides
    ) -> Version:
        progress = base.progress | (progress or {})
        columns = self._layout(base).columns
        version = replace(
            base,
            number=base.number + 1,
            progress=progress,
            columns=columns,
            **overrides,
        )
        # Paths inside the store are saved relative to its root, so the whole store can be copied or moved.
        manifest = version.with_paths(
            lambda path: path.removeprefix(f"{self.location}/")
        )
        try:
            self._version_folder(version.number).publish(
                _VERSION_FILE, json.dumps(asdict(manifest))
            )
        except FileExistsError as error:
            raise ConcurrentLoadError(
                f"{self.location} changed during the load"
            ) from error
        log.info("published version %d of %s", version.number, self.location)
        return version
