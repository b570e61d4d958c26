"""Inbox readers for tab-separated feeds, stored as files in date directories or as a table with one row per line.

Cells map to columns by position, because header names differ between senders. No quoting or trimming is
applied. Unparseable cells become null and malformed lines are never dropped, so the lake holds one row
for every delivered line except headers and blank lines.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import cached_property

import numpy as np
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from walletlake.dates import DATE_PATTERN, as_date
from walletlake.functions.cells import parse_cell
from walletlake.functions.filters import prevent_inlining
from walletlake.operators.split_window import split_window, sum_before
from walletlake.schemas import FEED_LINES, FEEDS, Feed
from walletlake.sources.files import Location
from walletlake.sources.frames import empty_frame, union_all

SEPARATOR = "\t"

_DATE_GLOB = "[0-9][0-9][0-9][0-9]-[0-9][0-9]-[0-9][0-9]"


def read_delimited(
    spark: SparkSession, path: str, columns: dict[str, str]
) -> DataFrame:
    """Read a tab-separated file with a header into the typed `columns`."""
    return _with_cells(_skip_headers(spark.read.text(path))).select(
        *_cast_cells(columns)
    )


def _skip_headers(text_df: DataFrame, *extra_columns: Column) -> DataFrame:
    """Drop the first line of each file in a text scan, returning `line` and `extra_columns`.

    Spark's CSV reader is unsuitable: it drops lines it considers blank before looking for the header. A task reads
    each file block in order, so a header is the row where a new file's first block begins. Detecting headers this
    way needs no shuffle and also works for streaming.
    """

    def drop_headers(batches):
        previous_file_id = 0
        for batch in filter(len, batches):
            file_ids = batch["opening_file"].to_numpy()
            is_header = (file_ids != 0) & (
                file_ids != np.append(previous_file_id, file_ids[:-1])
            )
            previous_file_id = file_ids[-1]
            yield batch.filter(~is_header)

    file_id = F.xxhash64("_metadata.file_path").bitwiseOR(1)
    first_block_file_id = (
        F.when(F.col("_metadata.file_block_start") == 0, file_id)
        .otherwise(0)
        .alias("opening_file")
    )
    lines_df = text_df.select(
        F.col("value").alias("line"), *extra_columns, first_block_file_id
    )
    return lines_df.mapInArrow(drop_headers, lines_df.schema).drop("opening_file")


def _with_cells(lines_df: DataFrame) -> DataFrame:
    return lines_df.filter(F.col("line").rlike("[^ \t]")).withColumn(
        "cells", prevent_inlining(F.split("line", SEPARATOR))
    )


def _cast_cells(columns: dict[str, str]) -> list[Column]:
    return [
        parse_cell(F.get("cells", index), dtype).alias(name)
        for index, (name, dtype) in enumerate(columns.items())
    ]


@dataclass(frozen=True)
class FileInbox:
    """An inbox backed by files under `root`.

    Each date directory is named by `prefix`, formatted with the feed label, followed by the date. Lines may end
    in CR, LF or CRLF unless `line_break` specifies the senders' line separator.
    """

    root: Location
    prefix: str = "{feed}/"
    line_break: str | None = None

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "FileInbox":
        """Open an inbox laid out as `<feed>/<yyyy-MM-dd>/<files>`. A missing path raises instead of appearing empty."""
        root = Location(spark, path)
        if not root.is_folder():
            raise FileNotFoundError(f"there is no inbox at {root}")
        return cls(root)

    def dates(self, feed: Feed) -> list[date]:
        """Return the feed's batch dates, ascending, skipping empty directories such as those of pending uploads."""
        parent, _, dir_prefix = self.prefix.format(feed=feed.label).rpartition("/")
        matches = (
            re.fullmatch(f"{re.escape(dir_prefix)}({DATE_PATTERN})", name)
            for name in (self.root / parent).names()
        )
        return [
            as_date(match[1])
            for match in matches
            if match and (self.root / parent / match[0]).has_content()
        ]

    def latest_date(self) -> date | None:
        """Return the latest batch date across all feeds, or None if the inbox is empty."""
        return max((day for feed in FEEDS for day in self.dates(feed)), default=None)

    def read(self, feed: Feed, dates: Sequence[date]) -> DataFrame:
        """Read the feed's files for `dates` into typed rows in a single scan."""
        if not dates:
            return empty_frame(self.root.spark, feed)
        return self._rows(self._text(feed, dates), feed)

    def stream(self, feed: Feed, **options: str | int) -> DataFrame:
        """Read the feed's existing and newly arriving files as a stream of typed rows."""
        reader, [path_glob] = self.root.spark.readStream.options(
            **options
        ), self._folders(feed, [_DATE_GLOB])
        return self._rows(
            reader.text(path_glob, recursiveFileLookup=True, lineSep=self.line_break),
            feed,
        )

    @property
    def lines(self) -> DataFrame:
        """All raw lines with their file names and line numbers, in the inbox table schema."""
        numbered_dfs = (
            self._numbered_lines(feed, dates)
            for feed in FEEDS
            if (dates := self.dates(feed))
        )
        return union_all([empty_frame(self.root.spark, FEED_LINES), *numbered_dfs])

    def _numbered_lines(self, feed: Feed, dates: Sequence[date]) -> DataFrame:
        """Number each file's lines block by block, since large files are split across many tasks."""
        lines_df = self._text(feed, dates).select(
            F.lit(feed.label).alias("feed"),
            self._batch_date(feed),
            self._file_name(feed),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("position"),
            F.col("value").alias("line"),
        )
        file_key = ["batch_date", "file_name"]
        indexed_df = split_window(
            lines_df,
            file_key,
            F.col("block"),
            ["position"],
            before=sum_before(F.lit(1)),
        )
        return indexed_df.withColumn("line_no", F.col("before") + 1).select(
            *FEED_LINES.columns
        )

    def _text(self, feed: Feed, dates: Sequence[date]) -> DataFrame:
        return self.root.spark.read.text(
            self._folders(feed, dates),
            recursiveFileLookup=True,
            lineSep=self.line_break,
        )

    def _rows(self, text_df: DataFrame, feed: Feed) -> DataFrame:
        return _with_cells(_skip_headers(text_df, self._batch_date(feed))).select(
            *_cast_cells(feed.cells), "batch_date"
        )

    def _folders(self, feed: Feed, dates: Sequence[date | str]) -> list[str]:
        return [
            f"{self.root}/{self.prefix.format(feed=feed.label)}{day}" for day in dates
        ]

    def _from_date_on(self, feed: Feed) -> Column:
        return F.substring_index(
            "_metadata.file_path", "/" + self.prefix.format(feed=feed.label), -1
        )

    def _file_name(self, feed: Feed) -> Column:
        """Return the path relative to the date directory, decoding Spark's URI encoding but keeping `+` literal."""
        encoded_path = F.substr(self._from_date_on(feed), F.lit(len("yyyy-MM-dd/") + 1))
        return F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B"))).alias(
            "file_name"
        )

    def _batch_date(self, feed: Feed) -> Column:
        return (
            F.substring(self._from_date_on(feed), 1, len("yyyy-MM-dd"))
            .cast("date")
            .alias("batch_date")
        )


class TableInbox:
    """An inbox backed by a table with one row per raw line."""

    def __init__(self, lines_df: DataFrame):
        self.lines = lines_df

    def dates(self, feed: Feed) -> list[date]:
        """Return the feed's batch dates, ascending, including dates with only a header."""
        return sorted(day for label, day in self._folders if label == feed.label)

    def latest_date(self) -> date | None:
        """Return the latest batch date, or None if the table is empty."""
        return max((day for _, day in self._folders), default=None)

    def read(self, feed: Feed, dates: Sequence[date]) -> DataFrame:
        """Parse the feed's lines for `dates` into typed rows."""
        return parse_lines(
            self.lines.filter(F.col("batch_date").isin(list(dates))), feed
        )

    @cached_property
    def _folders(self) -> list[Row]:
        """Distinct (feed, batch date) pairs: at most four per date, since unknown feeds are grouped together."""
        label = F.when(
            F.col("feed").isin([feed.label for feed in FEEDS]), F.col("feed")
        )
        return self.lines.select(label, "batch_date").distinct().collect()


Inbox = FileInbox | TableInbox


def extract_data_lines(lines_df: DataFrame, feed: Feed) -> DataFrame:
    """Filter an inbox table to the feed's non-header, non-blank lines and split them into `cells`."""
    return _with_cells(
        lines_df.filter((F.col("feed") == feed.label) & (F.col("line_no") > 1))
    )


def parse_lines(lines_df: DataFrame, feed: Feed) -> DataFrame:
    """Parse one feed of a batch or streaming inbox table into typed rows."""
    return extract_data_lines(lines_df, feed).select(
        *_cast_cells(feed.cells), "batch_date"
    )
