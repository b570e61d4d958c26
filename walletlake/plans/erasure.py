"""Delete customers with erasure requests from the lake and the three stores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from walletlake.functions.filters import filled
from walletlake.functions.times import date_array
from walletlake.functions.totals import total
from walletlake.plans.landing import initialize_lake
from walletlake.plans.loads import LOADS, LoadSpec
from walletlake.schemas import ERASURE_REQUESTS, Feed, Table
from walletlake.session import run_concurrently
from walletlake.sources.files import Location
from walletlake.sources.frames import listed, materialize, union_all
from walletlake.sources.store import retry_on_conflict
from walletlake.sources.warehouse import Warehouse


class IncompleteErasureError(RuntimeError):
    """Raised when erasure succeeded for the lake and stores, but stale `folders` still contain erased customers."""

    def __init__(self, folders: list[str]):
        super().__init__(
            f"the stores no longer use these, but they still hold erased customers: {', '.join(folders)}"
        )
        self.folders = folders


def erase_from_lake(
    output: Warehouse, feed: Feed, customers_df: DataFrame
) -> DataFrame:
    """Delete the given customers by rewriting the affected date partitions, and return counts for every partition."""
    lake = output.lake(feed)
    user_col = feed.user_column
    requests_df = customers_df.toDF(user_col)
    landed_dates = lake.dates()
    erased_counts_df = materialize(
        _count_erasure_rows(
            lake.read().join(requests_df, user_col, "left_semi"),
            user_col,
            "erased",
            "batch_date",
        )
    )
    if affected_dates := erased_counts_df.agg(F.collect_list("batch_date")).first()[0]:
        # Materialize the remaining rows first, because their source files are about to be overwritten.
        remaining_df = materialize(
            lake.read(affected_dates)
            .join(requests_df, user_col, "left_anti")
            .select(*feed.columns)
        )
        lake.replace_dates(remaining_df.hint("rebalance", "batch_date"), affected_dates)
    dates_df = listed(output.spark, date_array(landed_dates), "batch_date")
    return _build_erasure_report(
        feed,
        union_all(
            [
                dates_df,
                erased_counts_df,
                _count_erasure_rows(lake.read(), user_col, "after", "batch_date"),
            ]
        ),
    )


def erase_from_store(
    output: Warehouse, spec: LoadSpec, customers_df: DataFrame
) -> DataFrame:
    """Write a store snapshot that excludes the given customers, if any are present, and return the erasure counts."""
    store = output.store(spec.table)
    user_col = spec.feed.user_column
    requests_df = customers_df.toDF(user_col)
    initial_snapshot = (
        store.revise(lambda df: df).snapshot if store.version().number == 0 else None
    )
    erased_counts_df = materialize(
        _count_erasure_rows(
            store.read().join(requests_df, user_col, "left_semi"), user_col, "erased"
        )
    )
    if (
        not store.rows_in(store.version().folders)
        .join(requests_df, user_col, "left_semi")
        .isEmpty()
    ):
        retry_on_conflict(
            lambda: store.revise(lambda df: df.join(requests_df, user_col, "left_anti"))
        )
        if initial_snapshot:
            Location(output.spark, initial_snapshot).discard()
    counts_df = union_all(
        [erased_counts_df, _count_erasure_rows(store.read(), user_col, "after")]
    )
    return _build_erasure_report(
        spec.table, counts_df.withColumn("batch_date", F.lit(None).cast("date"))
    )


def find_unerased_folders(
    output: Warehouse, spec: LoadSpec, customers_df: DataFrame
) -> list[str]:
    """Return the folders of a store's superseded versions and seed table that contain any of the given customers."""
    store = output.store(spec.table)
    user_col = spec.feed.user_column
    seed_path = output.path(spec.table)
    stale_folders = (
        store.superseded() + [seed_path] * Location(output.spark, seed_path).exists()
    )
    if not stale_folders:
        return []
    user_folders_df = union_all(
        store.rows_in([folder]).select(user_col, F.lit(folder).alias("folder"))
        for folder in stale_folders
    )
    return sorted(
        user_folders_df.join(customers_df.toDF(user_col), user_col, "left_semi")
        .agg(F.collect_set("folder"))
        .first()[0]
    )


def erase_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Delete the customers in `erasure_requests` from the lake and stores, and return erased and remaining counts.

    If the output folder has no lake or stores yet, they are initialized from `data_dir`. Jobs never delete store
    files written by earlier runs. If those older versions contain an erased customer, this job finishes all other
    work and then raises `IncompleteErasureError` with their folders. Delete them and rerun to verify the erasure.
    """
    warehouse = Warehouse(spark, data_dir)
    output = warehouse.output(output_dir)
    customers_df = materialize(
        warehouse.read(ERASURE_REQUESTS)
        .filter(filled("user_id"))
        .select("user_id")
        .distinct()
    )

    def erase(spec: LoadSpec) -> DataFrame:
        initialize_lake(warehouse, output, spec.feed)
        return erase_from_lake(output, spec.feed, customers_df).union(
            erase_from_store(output, spec, customers_df)
        )

    report_df = union_all(run_concurrently(spark, erase, LOADS))
    if unerased_folders := [
        folder
        for spec in LOADS
        for folder in find_unerased_folders(output, spec, customers_df)
    ]:
        raise IncompleteErasureError(unerased_folders)
    return report_df


def _count_erasure_rows(
    rows: DataFrame, user_col: str, suffix: str, *group_cols: str
) -> DataFrame:
    count_exprs = F.count("*").alias(f"rows_{suffix}"), F.count_distinct(
        user_col
    ).alias(f"customers_{suffix}")
    return rows.groupBy(*group_cols).agg(*count_exprs)


def _build_erasure_report(table: Table, counts_df: DataFrame) -> DataFrame:
    metric_cols = ("rows_erased", "rows_after", "customers_erased", "customers_after")
    rows_before = (total("rows_erased") + total("rows_after")).alias("rows_before")
    grouped_by_date = counts_df.groupBy(
        F.lit(table.name).alias("table_name"), "batch_date"
    )
    return grouped_by_date.agg(
        rows_before, *(total(name).alias(name) for name in metric_cols)
    )
