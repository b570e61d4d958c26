"""Directory-based table storage.

    <root>/<table>.parquet   a Parquet file or directory; landed feeds are partitioned by batch date
    <root>/<table>.tsv       a lookup table stored as TSV instead of Parquet
    <root>/<table>.store     a keyed store, initialised from <table>.parquet if that exists

Jobs read and write the same layout, so every report can run directly on the daily job's output.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from walletlake.schemas import FEED_LINES, Table
from walletlake.session import create_scratch_dir
from walletlake.sources.files import Location
from walletlake.sources.inbox import FileInbox, Inbox, TableInbox, read_delimited
from walletlake.sources.lake import DatePartitionedTable
from walletlake.sources.store import KeyedStore, Version

MAX_BROADCAST_BYTES = 8 * 2**20


class Warehouse:
    """Access to the tables under `root`. Stores that don't exist here yet are initialised from `origin`."""

    def __init__(
        self, spark: SparkSession, root: str, origin: "Warehouse | None" = None
    ):
        self.spark = spark
        self.root = Location(spark, root)
        self.origin = origin

    def output(self, root: str | None) -> "Warehouse":
        """Return the output warehouse at `root`, which may be the input root. If None, use a scratch directory."""
        return Warehouse(
            self.spark,
            str(create_scratch_dir(self.spark)) if root is None else root,
            origin=self,
        )

    def path(self, table: Table) -> str:
        """Return the table's Parquet path, whether or not it exists."""
        return f"{self.root}/{table.name}.parquet"

    def text_file(self, table: Table) -> Location:
        """Return the location of a lookup table stored as TSV."""
        return self.root / f"{table.name}.tsv"

    def read(self, table: Table) -> DataFrame:
        """Read a feed or other Parquet table using its declared schema."""
        return self.spark.read.schema(table.ddl).parquet(self.path(table))

    def stream(self, table: Table, **options: str | int) -> DataFrame:
        """Read the table's existing and newly arriving files as a stream."""
        path = self.path(table)
        # The file source rejects a single file path, but accepts a glob that matches only that file.
        source_path = (
            path
            if Location(self.spark, path).is_folder()
            else f"{self.root}/{{{table.name}.parquet}}"
        )
        return (
            self.spark.readStream.schema(table.ddl)
            .options(**options)
            .parquet(source_path)
        )

    def inbox(self, inbox_dir: str | None) -> Inbox:
        """Return an inbox backed by the files in `inbox_dir`, or by the `FEED_LINES` table if it is None."""
        return (
            TableInbox(self.read(FEED_LINES))
            if inbox_dir is None
            else FileInbox.open(self.spark, inbox_dir)
        )

    def lookup(self, table: Table) -> DataFrame:
        """Read a lookup table, adding a broadcast hint if its files total at most `MAX_BROADCAST_BYTES`."""
        location = Location(self.spark, self.path(table))
        if location.exists():
            lookup_df = self.read(table)
        elif (location := self.text_file(table)).exists():
            lookup_df = read_delimited(self.spark, str(location), table.columns)
        else:
            raise FileNotFoundError(
                f"{self.root} holds neither {table.name}.parquet nor {table.name}.tsv"
            )
        return (
            F.broadcast(lookup_df)
            if location.size() <= MAX_BROADCAST_BYTES
            else lookup_df
        )

    def records(self, table: Table, around: DataFrame | None = None) -> DataFrame:
        """Read a store's current records, optionally pruned to the buckets that can contain the keys in `around`."""
        return self.existing_store(table).read(around=around)

    def existing_store(self, table: Table) -> KeyedStore:
        """Open a store for reading. Raise if it is missing, so a mistyped path isn't treated as an empty store."""
        store = self.store(table)
        if store.initial == Version() and not store.location.exists():
            raise FileNotFoundError(
                f"{self.root} holds neither {table.name}.store nor {table.name}.parquet"
            )
        return store

    def store(self, table: Table) -> KeyedStore:
        """Open a store for writing. A new store is empty unless a Parquet snapshot or `origin` seeds it."""
        if Location(self.spark, self.path(table)).exists():
            initial_version = Version(snapshot=self.path(table))
        elif self.origin:
            initial_version = replace(
                self.origin.store(table).version(), number=0, progress={}
            )
        else:
            initial_version = Version()
        return KeyedStore(self.root / f"{table.name}.store", table, initial_version)

    def lake(self, table: Table) -> DatePartitionedTable:
        """Open a date-partitioned table."""
        return DatePartitionedTable(Location(self.spark, self.path(table)), table)

    def write_edition(
        self, name: str, rows: DataFrame, *partition_by: str
    ) -> DataFrame:
        """Write `rows` to the next `edition` partition of the check results table `name`, and read them back.

        Results reflect the data at the time a check ran, so earlier editions are retained for comparison.
        """
        table_dir = self.root / f"{name}.parquet"
        editions = (int(entry.removeprefix("edition=")) for entry in table_dir.names())
        path = f"{table_dir}/edition={max(editions, default=0) + 1}"
        rows.write.partitionBy(*partition_by).parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path).select(*rows.columns)
