"""Repair the stores after corrected deliveries have overwritten lake partitions.

Merges are monotonic, so reloading a corrected date can't undo the effects of its retracted rows.
A repair instead recomputes the expected state of the stores without those rows, and writes the difference.
"""

from pyspark.sql import DataFrame, SparkSession

from walletlake.operators.merge import diff_snapshots, merge
from walletlake.plans.landing import land_range, initialize_lake
from walletlake.plans.loads import LOADS, LoadSpec
from walletlake.session import run_concurrently
from walletlake.sources.frames import union_all
from walletlake.sources.store import retry_on_conflict
from walletlake.sources.warehouse import Warehouse


def repair_store(warehouse: Warehouse, output: Warehouse, spec: LoadSpec) -> DataFrame:
    """Recompute a store by merging the full lake into its seed records, and report the records that changed.

    This scans the lake once and needs no history of the retracted rows, so an interrupted repair is safe to rerun.
    """
    source_store = warehouse.store(spec.table)
    target_store = output.store(spec.table)

    def reconcile() -> DataFrame:
        base_version = target_store.version()
        summary_df = spec.summarise(
            output.lake(spec.feed).read(), warehouse.lookup(spec.lookup)
        )
        new_version = target_store.reconcile(
            merge(
                source_store.read(source_store.initial),
                summary_df,
                spec.table,
                spec.rule,
            ),
            base_version,
        )
        return diff_snapshots(
            target_store.read(base_version), target_store.read(new_version), spec.table
        )

    return retry_on_conflict(reconcile).select(*spec.labels(), "outcome", "changed")


def repair_after_redelivery(
    spark: SparkSession,
    data_dir: str,
    inbox_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Land corrected folders, revert the effects of the replaced rows on the stores, and return the changes.

    Dates may roll back, sets may shrink, vouchers may revert from USED to GIVEN, and records may be deleted.
    If the output folder has no lake or stores yet, they are initialized from the feed tables in `data_dir`.
    """
    warehouse = Warehouse(spark, data_dir)
    inbox = warehouse.inbox(inbox_dir)
    output = warehouse.output(output_dir)

    def run(spec: LoadSpec) -> DataFrame:
        initialize_lake(warehouse, output, spec.feed)
        if output.store(spec.table).version().number == 0:
            spec.backfill(warehouse, output)
        land_range(inbox, output, spec.feed)
        return repair_store(warehouse, output, spec)

    return union_all(run_concurrently(spark, run, LOADS))
