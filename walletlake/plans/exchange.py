"""Export and import the stores as JSON Lines files for exchange with a document database.

    <root>/documents/<store>/<version>-<id>/   a store's changes between the previous export and this version

Folder names sort by version, so applying the exports in name order rebuilds the store in the target system.
"""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from walletlake.operators.merge import Record, MergeRule, MergeAction, has_changes
from walletlake.plans.loads import LOADS, LoadSpec
from walletlake.schemas import STORE_DOCUMENTS, Table
from walletlake.session import settings, run_concurrently
from walletlake.sources.documents import (
    PARSER_SETTINGS,
    get_latest_field_values,
    parse_documents,
    to_document,
)
from walletlake.sources.files import Location
from walletlake.sources.frames import materialize, union_all
from walletlake.sources.store import KeyedStore, Version, retry_on_conflict
from walletlake.sources.warehouse import Warehouse


def get_last_exported_version(export_dir: Location) -> int | None:
    """Return the latest store version successfully exported to `export_dir`, or None if there is none."""
    completed_exports = (
        name
        for name in reversed(export_dir.names())
        if (export_dir / name / "_SUCCESS").exists()
    )
    return next((int(name.partition("-")[0]) for name in completed_exports), None)


def export_changes(
    store: KeyedStore, export_dir: Location, time_zone: str
) -> DataFrame:
    """Write the records changed since the last export to `export_dir`, and return them in a `document` column."""
    current_version = store.version()
    last_exported = get_last_exported_version(export_dir)
    changed_df = store.changed_between(
        Version() if last_exported is None else store.version(last_exported),
        current_version,
    )
    documents_df = changed_df.select(
        to_document(store.table, time_zone).alias("document")
    )
    if last_exported == current_version.number:
        return documents_df.limit(0)
    path = f"{export_dir}/{current_version.number:012d}-{uuid4().hex}"
    documents_df.write.text(path)
    return export_dir.spark.read.text(path).toDF("document")


def export_documents(
    spark: SparkSession,
    data_dir: str,
    time_zone: str = "UTC",
    output_dir: str | None = None,
) -> DataFrame:
    """Export the three stores as JSON documents. The first export is full and later ones are incremental."""
    warehouse = Warehouse(spark, data_dir)
    export_root = warehouse.output(output_dir).root / "documents"

    def export_store(spec: LoadSpec) -> DataFrame:
        documents_df = export_changes(
            warehouse.existing_store(spec.table), export_root / spec.name, time_zone
        )
        key = F.get_json_object("document", "$._id")
        return documents_df.select(
            F.lit(spec.name).alias("store"), key.alias("record_key"), "document"
        )

    return union_all(run_concurrently(spark, export_store, LOADS))


def _read_exported_files(source: Location) -> DataFrame:
    """Read all lines from the per-store subfolders of `source`, with file and position columns for ordering."""
    store_names = [spec.name for spec in LOADS if spec.name in source.names()]
    if not store_names:
        raise FileNotFoundError(f"{source} has no folder named after a store")
    return union_all(
        source.spark.read.text(str(source / name), recursiveFileLookup=True).select(
            F.lit(name).alias("store"),
            "_metadata.file_path",
            "_metadata.file_block_start",
            F.monotonically_increasing_id().alias("position"),
            F.col("value").alias("document"),
        )
        for name in store_names
    )


def _set_present_fields(table: Table) -> MergeRule:
    def rule(stored: Record, incoming: Record) -> MergeAction:
        values = {
            name: F.when(incoming[name].isNull(), stored[name]).otherwise(
                incoming[name]["value"]
            )
            for name in table.values
        }
        return MergeAction(values, has_changes(stored, values))

    return rule


def import_documents(
    spark: SparkSession,
    data_dir: str,
    documents_dir: str | None = None,
    time_zone: str = "UTC",
    output_dir: str | None = None,
) -> DataFrame:
    """Rebuild the three stores from JSON documents, applying later documents as partial updates.

    Reads database exports from the `store_documents` table by default. If `documents_dir` is set, reads the files
    written there by `export_documents`, whose timestamps may have microsecond precision. Stores that haven't been
    loaded yet start empty. Lines that aren't JSON objects with a valid `_id` go to `rejected_documents` unchanged.
    """
    warehouse = Warehouse(spark, data_dir)
    if documents_dir is None:
        documents_df, order_cols, timestamp_precision = (
            warehouse.read(STORE_DOCUMENTS),
            ["export_no", "doc_no"],
            3,
        )
    else:
        documents_df = _read_exported_files(Location(spark, documents_dir))
        order_cols, timestamp_precision = [
            "file_path",
            "file_block_start",
            "position",
        ], 6
    output = warehouse.output(output_dir)

    def import_store(spec: LoadSpec) -> tuple[DataFrame, DataFrame]:
        store_documents_df = documents_df.filter(F.col("store") == spec.name)
        parsed_df = parse_documents(
            store_documents_df, spec.table, time_zone, timestamp_precision
        )
        parsed_df = materialize(
            parsed_df.withColumn(
                "document", F.when(F.col("key").isNull(), F.col("document"))
            )
        )
        store = KeyedStore(output.store(spec.table).location, spec.table)
        updates_df = get_latest_field_values(parsed_df, spec.table, order_cols)
        retry_on_conflict(
            lambda: store.upsert(updates_df, _set_present_fields(spec.table))
        )
        return spec.listing(store.read()), parsed_df.filter(
            F.col("key").isNull()
        ).select(*documents_df.columns)

    with settings(spark, PARSER_SETTINGS):
        record_dfs, rejected_dfs = zip(*run_concurrently(spark, import_store, LOADS))
    output.write_edition("rejected_documents", union_all(rejected_dfs))
    return union_all(record_dfs)
