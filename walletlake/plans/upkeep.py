"""Store compaction and maintenance. Loads never compact or delete files, so they don't break concurrent readers."""

from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from walletlake.plans.loads import ACTIVITY_LOAD, LOADS, PROMOTION_LOAD, LoadSpec
from walletlake.plans.resume import load_dates, find_unloaded_dates
from walletlake.records.promotion import GIVEN, USED
from walletlake.schemas import Table
from walletlake.session import run_concurrently
from walletlake.sources.frames import count_by, listed, union_all
from walletlake.sources.store import KeyedStore, retry_on_conflict
from walletlake.sources.warehouse import Warehouse


def compact_in_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the warehouse's three stores to one row per key and report row counts before and after.

    Compaction changes no values and is safe to run alongside loads and readers. Schedule it about once a week.
    """
    warehouse = Warehouse(spark, data_dir)
    return union_all(
        run_concurrently(
            spark,
            lambda load: _build_compaction_report(
                spark, load, **_compact_store(warehouse.existing_store(load.table))
            ),
            LOADS,
        )
    )


def compact_stores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill the three stores' missing dates in monthly batches, then compact and report on each store.

    `advanced` counts the initial records that now have a newer profile, a later active date, or a status changed from
    GIVEN to USED. `rows_before` and `rows_after` count all rows in the current version's files, even superseded ones.
    """
    warehouse = Warehouse(spark, data_dir)
    output = warehouse.output(output_dir)

    def backfill_and_compact(load: LoadSpec) -> DataFrame:
        store = output.store(load.table)
        for _, month_dates in groupby(
            find_unloaded_dates(warehouse, store, load),
            key=lambda day: (day.year, day.month),
        ):
            load_dates(warehouse, store, load, list(month_dates))
        snapshots = _compact_store(store)
        joined = (
            store.read(store.initial)
            .alias("old")
            .join(store.read().alias("new"), list(load.table.key))
        )
        return _build_compaction_report(
            spark,
            load,
            records=store.read(),
            advanced=joined.filter(_has_advanced(load)),
            **snapshots,
        )

    return union_all(run_concurrently(spark, backfill_and_compact, LOADS))


def _compact_store(store: KeyedStore) -> dict[str, DataFrame]:
    previous_version = store.version()
    retry_on_conflict(store.compact)
    return {
        "rows_before": store.rows_in(previous_version.folders),
        "rows_after": store.rows_in(store.version().folders),
    }


def _has_advanced(load: LoadSpec) -> Column:
    if load == PROMOTION_LOAD:
        return (F.col("old.status") == GIVEN) & (F.col("new.status") == USED)
    time_column = "last_active_date" if load == ACTIVITY_LOAD else "updated_time"
    return ~F.col(f"old.{time_column}").eqNullSafe(F.col(f"new.{time_column}"))


def _build_compaction_report(
    spark: SparkSession, load: LoadSpec, **counted: DataFrame
) -> DataFrame:
    labelled = {
        name: rows.select(F.lit(load.name).alias("store"))
        for name, rows in counted.items()
    }
    return count_by(listed(spark, F.lit([load.name]), "store"), **labelled)


def superseded_folders(
    spark: SparkSession, data_dir: str, keep_versions: int = 7
) -> DataFrame:
    """List each store's folders that its latest `keep_versions` versions don't reference, with their sizes.

    They are safe to delete while no load is running. Retain enough versions to cover running reports and the last
    document export.
    """
    warehouse = Warehouse(spark, data_dir)
    store_names = [
        name.removesuffix(".store")
        for name in warehouse.root.names()
        if name.endswith(".store")
    ]
    stores = [warehouse.store(Table(name, columns={})) for name in store_names]
    rows = [
        (store.table.name, folder, store.size([folder]))
        for store in stores
        for folder in store.superseded(keep_versions)
    ]
    return spark.createDataFrame(rows, "store string, folder string, bytes bigint")
