"""Long-running loads that can be interrupted at any point and resumed from persisted state.

The three stores are committed separately, so a crash can leave them at different dates. Each store commits
its list of loaded dates atomically with its records. A restart relies only on that list, so it also picks up
late-arriving dates that landed after newer ones were loaded.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from walletlake.dates import DateLike, as_date, filter_by_batch_date
from walletlake.functions.times import date_array
from walletlake.plans.loads import (
    ACTIVITY_LOAD,
    DEMOGRAPHIC_LOAD,
    LOADS,
    PROMOTION_LOAD,
    LoadSpec,
)
from walletlake.session import run_concurrently
from walletlake.sources.frames import listed, union_all
from walletlake.sources.store import KeyedStore, retry_on_conflict
from walletlake.sources.warehouse import Warehouse

_LOADED_DATES = "loaded_dates"


def find_unloaded_dates(
    warehouse: Warehouse,
    store: KeyedStore,
    spec: LoadSpec,
    last_date: DateLike | None = None,
) -> list[date]:
    """Return the non-empty batch dates up to `last_date` that `load_dates` hasn't merged yet, in ascending order."""
    landed_dates = (
        filter_by_batch_date(warehouse.read(spec.feed), None, last_date)
        .agg(F.collect_set("batch_date"))
        .first()[0]
    )
    return sorted(
        set(landed_dates)
        - set(map(as_date, store.version().progress.get(_LOADED_DATES, [])))
    )


def load_dates(
    warehouse: Warehouse, store: KeyedStore, spec: LoadSpec, dates: Sequence[date]
) -> None:
    """Upsert the rows for `dates` in a single load, and mark the dates as loaded in the same store version."""
    feed_df = warehouse.read(spec.feed).filter(F.col("batch_date").isin(list(dates)))
    summary_df = spec.summarise(feed_df, warehouse.lookup(spec.lookup))

    def upsert() -> None:
        base_version = store.version()
        loaded_dates = sorted(
            {*base_version.progress.get(_LOADED_DATES, []), *map(str, dates)}
        )
        store.upsert(summary_df, spec.rule, {_LOADED_DATES: loaded_dates}, base_version)

    retry_on_conflict(upsert)


def load_history(
    warehouse: Warehouse,
    output: Warehouse,
    last_date: DateLike | None = None,
    specs: Sequence[LoadSpec] = LOADS,
) -> DataFrame:
    """Load each store's missing dates up to and including `last_date`, and return the dates loaded."""

    def load_missing_dates(spec: LoadSpec) -> DataFrame:
        store = output.store(spec.table)
        if missing_dates := find_unloaded_dates(warehouse, store, spec, last_date):
            load_dates(warehouse, store, spec, missing_dates)
        loaded_dates_df = listed(
            warehouse.spark, date_array(missing_dates), "batch_date"
        )
        return loaded_dates_df.select(F.lit(spec.name).alias("store"), "batch_date")

    return union_all(run_concurrently(warehouse.spark, load_missing_dates, specs))


def list_record_progress(output: Warehouse) -> DataFrame:
    """Return every key in the three stores, with the column that indicates the record's load progress."""
    progress_cols = (
        (DEMOGRAPHIC_LOAD, "updated_time"),
        (ACTIVITY_LOAD, "last_active_date"),
        (PROMOTION_LOAD, "status"),
    )
    return union_all(
        output.store(spec.table).read().select(*spec.labels(), column)
        for spec, column in progress_cols
    )


def resume_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load and return all landed dates missing from the stores in `output_dir`, including late-arriving ones."""
    warehouse = Warehouse(spark, data_dir)
    return load_history(warehouse, warehouse.output(output_dir))


def resume_after_stop(
    spark: SparkSession,
    data_dir: str,
    stop_date: DateLike = "2021-12-15",
    output_dir: str | None = None,
) -> DataFrame:
    """Simulate a full load failing between two store writes, resume it, and return the stores' keys.

    The first attempt loads only the demographic store, up to `stop_date`. The resumed load receives
    only the data and output directories.
    """
    warehouse = Warehouse(spark, data_dir)
    output = warehouse.output(output_dir)
    load_history(warehouse, output, as_date(stop_date), [DEMOGRAPHIC_LOAD])
    resume_load(spark, data_dir, str(output.root))
    return list_record_progress(output)
