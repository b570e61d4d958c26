"""Parquet tables partitioned by batch date and updated by overwriting whole partitions."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from walletlake.dates import as_date
from walletlake.schemas import Table
from walletlake.sources.files import Location
from walletlake.sources.frames import empty_frame

_PARTITION_PREFIX = "batch_date="


@dataclass(frozen=True)
class DatePartitionedTable:
    """A plain date-partitioned table that any Parquet reader can open."""

    location: Location
    table: Table

    def dates(self) -> list[date]:
        """Return the partition dates in ascending order, including empty partitions."""
        names = self.location.names()
        if not all(name.startswith(_PARTITION_PREFIX) for name in names):
            raise ValueError(f"{self.location} is not partitioned by batch_date")
        return [as_date(name.removeprefix(_PARTITION_PREFIX)) for name in names]

    def read(self, dates: Sequence[date] | None = None) -> DataFrame:
        """Read the whole table, or only the partitions for `dates`, which must exist, without listing the others."""
        spark = self.location.spark
        paths = (
            [str(self.location)]
            if dates is None
            else [self._folder(day) for day in dates]
        )
        if not paths or not self.location.exists():
            return empty_frame(spark, self.table)
        return (
            spark.read.schema(self.table.ddl)
            .option("basePath", str(self.location))
            .parquet(*paths)
        )

    def replace_dates(
        self, df: DataFrame, delivered_dates: Sequence[date] = ()
    ) -> None:
        """Overwrite the date partitions present in `df`, leaving the others unchanged.

        Dynamic partition overwrite only touches dates that have rows. Any of `delivered_dates` whose files are
        unchanged is therefore an empty delivery, and is explicitly overwritten with an empty partition.
        """
        if self.location.is_stream_output():
            raise ValueError(
                f"{self.location} is written by a stream, and readers would miss replaced dates"
            )
        existing_dates = set(self.dates())
        files_before = {
            day: self._files(day) if day in existing_dates else []
            for day in delivered_dates
        }
        (
            df.write.partitionBy("batch_date")
            .option("partitionOverwriteMode", "dynamic")
            .parquet(str(self.location), mode="overwrite")
        )
        for day in delivered_dates:
            if self._files(day) == files_before[day]:
                df.drop("batch_date").limit(0).write.parquet(
                    self._folder(day), mode="overwrite"
                )

    def _folder(self, day: date) -> str:
        return f"{self.location}/{_PARTITION_PREFIX}{day}"

    def _files(self, day: date) -> list[str]:
        return Location(self.location.spark, self._folder(day)).names()
