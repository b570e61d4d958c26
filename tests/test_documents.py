"""Test JSON export and import of the stores: exact round trips, incremental exports, and files from other tools."""

import json
import re
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import at, day, collect_sorted_rows, write_tables
from walletlake.plans import loads
from walletlake.plans.exchange import export_documents, import_documents
from walletlake.schemas import ACTIVITY, DEMOGRAPHIC, PROMOTION
from walletlake.session import settings
from walletlake.sources.documents import FIELD_NAMES
from walletlake.sources.warehouse import Warehouse


def read_stores(spark, data_dir) -> list[list[tuple]]:
    return [
        collect_sorted_rows(Warehouse(spark, str(data_dir)).records(table))
        for table in (DEMOGRAPHIC, ACTIVITY, PROMOTION)
    ]


def import_lines(spark, data_dir: Path, store: str, *lines: str, **options):
    store_dir = data_dir / "documents" / store
    store_dir.mkdir(parents=True)
    (store_dir / "dump.json").write_text("\n".join(lines))
    return import_documents(
        spark,
        str(data_dir),
        str(data_dir / "documents"),
        output_dir=str(data_dir),
        **options,
    )


def test_export_serializes_record_as_json_document(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        stored_promotion=[('V"1', at("2021-11-01 09:30:00.250"), 4, None, "USED")],
    )
    [(store, key, document)] = collect_sorted_rows(
        export_documents(spark, data_dir, time_zone="+07:00")
    )
    assert (store, key) == ("promotion", 'V"1')
    assert json.loads(document) == {
        "_id": 'V"1',
        "ValidDate": {"$date": "2021-11-01T02:30:00.25Z"},
        "campaignID": 4,
        "customer_id": None,
        "status": "USED",
    }


def test_full_and_incremental_exports_rebuild_stores(spark, awkward_copy, tmp_path):
    def run_export() -> list[tuple]:
        return collect_sorted_rows(
            export_documents(spark, awkward_copy, output_dir=awkward_copy).drop(
                "document"
            )
        )

    def get_pending_changes(*dates: str) -> list[tuple]:
        return collect_sorted_rows(
            loads.pending_changes(spark, awkward_copy, *dates).drop("outcome")
        )

    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        assert len(run_export()) == sum(map(len, read_stores(spark, awkward_copy)))
        assert run_export() == []

        expected = get_pending_changes("2021-11-01", "2021-11-01")
        for load in (
            loads.demographic_daily_load,
            loads.activity_daily_load,
            loads.promotion_daily_load,
        ):
            load(spark, awkward_copy, output_dir=awkward_copy)
        assert run_export() == expected

        expected = get_pending_changes()
        for backfill in (
            loads.demographic_backfill,
            loads.activity_backfill,
            loads.promotion_backfill,
        ):
            backfill(spark, awkward_copy, output_dir=awkward_copy)
        assert run_export() == expected and get_pending_changes() == []

        rebuilt_dir = str(tmp_path / "rebuilt")
        import_documents(
            spark, rebuilt_dir, f"{awkward_copy}/documents", output_dir=rebuilt_dir
        )
    assert read_stores(spark, rebuilt_dir) == read_stores(spark, awkward_copy)


def test_incomplete_export_is_retried(spark, tmp_path):
    data_dir = write_tables(tmp_path, stored_demographic=[(1, 30, 1, "man", None)])
    export_documents(spark, data_dir, output_dir=data_dir)
    next((tmp_path / "documents" / "demographic").rglob("_SUCCESS")).unlink()
    assert export_documents(spark, data_dir, output_dir=data_dir).count() == 1


def test_imports_external_document_with_missing_fields_pre_epoch_date_and_time_zone(
    spark, tmp_path
):
    # Synthetic test document.
    document = {
        "_id": 7,
        "FirstActiveDate": {"$date": {"$numberLong": "-111600000"}},
        "LastActiveDate": {"$date": "2021-10-31T17:00:00.000Z"},
        "appIds": [11, 10],
        "remark": {"any": "thing"},
    }
    report_df = import_lines(
        spark, tmp_path, "activity", json.dumps(document), time_zone="+07:00"
    )
    assert collect_sorted_rows(report_df.select("store", "record_key", "app_ids")) == [
        ("activity", "7", [11, 10])
    ]
    record = (
        7,
        day("1969-12-31"),
        None,
        day("2021-11-01"),
        None,
        None,
        None,
        None,
        [11, 10],
    )
    assert collect_sorted_rows(Warehouse(spark, str(tmp_path)).records(ACTIVITY)) == [
        record
    ]


def parse_json_value(value, dtype: str):
    """Convert a JSON value to the given column type. Raise ValueError or OverflowError if it can't be converted."""
    match dtype, value:
        case (_, None) | ("string", str()):
            return value
        case "array<bigint>", list():
            return [parse_json_value(element, "bigint") for element in value]
        case "int" | "bigint", {"$numberInt": str(digits)} | {
            "$numberLong": str(digits)
        }:
            if len(value) == 1 and re.fullmatch("-?[0-9]+", digits):
                return parse_json_value(int(digits), dtype)
        case "int" | "bigint", int() if not isinstance(value, bool):
            return int.from_bytes(
                value.to_bytes(4 if dtype == "int" else 8, "big", signed=True),
                "big",
                signed=True,
            )
        case "date", _:
            return parse_json_value(value, "timestamp_ntz").date()
        case "timestamp_ntz", {"$date": str(text)} if re.fullmatch(
            r"[-\d]{10}T[:\d]{8}(\.\d{1,3})?Z", text
        ):
            return at(text[:-1])
        case "timestamp_ntz", {"$date": {"$numberLong": _} as millis}:
            return at("1970-01-01") + timedelta(
                milliseconds=parse_json_value(millis, "bigint")
            )
    raise ValueError(value)


def reference_import(documents: list[dict]) -> tuple[list[list[tuple]], list[tuple]]:
    tables = {"demographic": DEMOGRAPHIC, "activity": ACTIVITY, "promotion": PROMOTION}
    stores = {name: {} for name in tables}
    rejected = []

    def try_parse(value, dtype):
        try:
            return (
                json.loads(value) if dtype == "json" else parse_json_value(value, dtype)
            )
        except (ValueError, OverflowError):
            return None

    for row in sorted(documents, key=lambda row: (row["export_no"], row["doc_no"])):
        table = tables[row["store"]]
        fields = try_parse(row["document"], "json")
        key = (
            try_parse(fields.get("_id"), table.columns[table.key[0]])
            if isinstance(fields, dict)
            else None
        )
        if key is None:
            rejected.append(tuple(row.values()))
            continue
        record = stores[row["store"]].setdefault(key, dict.fromkeys(table.values))
        for name in table.values:
            if FIELD_NAMES.get(name, name) in fields:
                record[name] = try_parse(
                    fields[FIELD_NAMES.get(name, name)], table.columns[name]
                )
    return [
        [(key, *store[key].values()) for key in sorted(store)]
        for store in stores.values()
    ], sorted(rejected)


# All documents, including the malformed ones, are synthetic test data.
EDGE_CASE_VALUES = """
    7 -0 7.0 1e2 true "7" null {} [] 2147483648 9223372036854775808 {"$numberInt":"-7"} {"$numberLong":"+7"}
    {"$numberLong":7} {"$numberInt":"7","x":1} [2,null,2,{"$numberLong":"1"}] [1,"2"] [1,[2]] [1.5] "\\u00e9\\"\\n"
    {"$date":"2021-02-28T08:30:00.25Z"} {"$date":"2021-02-30T08:30:00Z"} {"$date":"2021-02-28T08:30:00.1234Z"}
    {"$date":"2021-02-28T08:30:00"} {"$date":5} {"$date":{"$numberLong":"-1"}} {"$date":{"$numberInt":"1"}}
    {"$date":{"$numberLong":"253402300800000"}} {"$date":{"$numberLong":"-9223372036854775808"}}
    {"$date":"0001-01-01T00:00:00Z"}
""".split()
MALFORMED_LINES = [
    "",
    "null",
    '[{"_id":1}]',
    '{"_id":1',
    '{"_id":1} x',
    '{"_id":1}]',
    '{"_id":1},2',
    "{'_id':1}",
]
MALFORMED_LINES += ['{"x":{"_id":1}}', ' {"x":1,"x":2,"_id":0,"Age":3} ', '{"_ID":1}']
MALFORMED_LINES += ['{"_id":1,"age":null}', '{"_id":2,"\\u0061ge":4}']


@pytest.fixture
def odd_documents_dir(tmp_path) -> str:
    fields = ["age", "gender", "updatedTime", "LastPayDate", "lastPayAppId", "appIds"]
    lines = [f'{{"_id":{value}}}' for value in EDGE_CASE_VALUES]
    lines += [
        f'{{"_id":{key},"{field}":{value}}}'
        for key, value in enumerate(EDGE_CASE_VALUES)
        for field in fields
    ]
    rows = [
        (store, line)
        for line in lines + MALFORMED_LINES
        for store in ("demographic", "activity", "promotion")
    ]
    documents = [
        (-index, store, index // 100, line) for index, (store, line) in enumerate(rows)
    ]
    return write_tables(tmp_path / "odd", store_documents=documents)


@pytest.mark.parametrize("source", ["sample_dir", "odd_documents_dir"])
def test_import_matches_sequential_upserts_and_is_idempotent(
    spark, request, tmp_path, source
):
    data_dir = request.getfixturevalue(source)
    records, rejected = reference_import(
        pq.read_table(f"{data_dir}/store_documents.parquet").to_pylist()
    )
    for edition in (1, 2):
        assert import_documents(
            spark, data_dir, output_dir=str(tmp_path)
        ).count() == sum(map(len, records))
        assert read_stores(spark, tmp_path) == records
        assert (
            collect_sorted_rows(
                pq.read_table(
                    tmp_path / f"rejected_documents.parquet/edition={edition}"
                )
            )
            == rejected
        )
    assert Warehouse(spark, str(tmp_path)).store(ACTIVITY).version().number == 1


def test_import_from_directory_without_documents_raises(spark, empty_dir):
    with pytest.raises(FileNotFoundError):
        import_documents(spark, empty_dir, documents_dir=empty_dir)
