"""Helpers for building small test warehouses and comparing Spark results with DuckDB."""

import math
from datetime import date, datetime
from importlib import import_module
from importlib.util import find_spec
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from walletlake.catalog import JOBS
from walletlake.schemas import TABLES, Table

day = date.fromisoformat
at = datetime.fromisoformat

TOP_UP, PAY, REVERSAL = 1, 3, 6

LOOKUP_ROWS = {
    "trans_types": [
        (TOP_UP, "Top-up"),
        (2, "Payment"),
        (PAY, "Payment"),
        (4, None),
        (REVERSAL, "Payment reversal"),
    ],
    "genders": [(1, "woman"), (2, "man"), (3, None), (4, "man")],
    "profile_levels": [(1, "guest"), (2, None), (3, "checked")],
    "apps": [
        (app_id, None if app_id == 12 else f" app {app_id % 7}")
        for app_id in range(10, 18)
    ],
    "campaigns": [
        (1, 1, at("2021-12-01"), 0),
        (2, 2, at("2021-12-10 23:59:59"), 5 * 86400),
        (3, 2, None, 3600),
        (4, None, at("2021-11-20"), None),
        (5, 1, None, 0),
        (6, 3, at("2021-11-03"), 86400),
        (7, 1, at("2022-06-01"), 0),
    ],
}

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<bigint>": pa.list_(pa.int64()),
}


def create_arrow_table(table: Table, rows) -> pa.Table:
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in table.columns.items()}
    )
    return pa.Table.from_pylist(
        [dict(zip(table.columns, row, strict=True)) for row in rows], schema
    )


def create_df(spark, table: Table, rows=None):
    return spark.createDataFrame(
        create_arrow_table(table, LOOKUP_ROWS[table.name] if rows is None else rows),
        table.ddl,
    )


def write_tables(data_dir: Path, **rows) -> str:
    """Write a warehouse with the given rows and the default lookup tables, leaving all other tables empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for table in TABLES:
        pq.write_table(
            create_arrow_table(table, (LOOKUP_ROWS | rows).get(table.name, [])),
            data_dir / f"{table.name}.parquet",
        )
    return str(data_dir)


def run_sql(data_dir: str, sql: str, **extra_tables: pa.Table) -> pa.Table:
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.sql(
                f"CREATE VIEW {table.name} AS FROM '{data_dir}/{table.name}.parquet'"
            )
        for name, arrow_table in extra_tables.items():
            connection.register(name, arrow_table)
        return connection.sql(sql).to_arrow_table()


def get_job_sql(job_name: str) -> str | None:
    """Return the query named after the job from its package's `sql` module, or None if there is none."""
    module_name = f"{JOBS[job_name].__module__.rpartition('.')[0]}.sql"
    return (
        getattr(import_module(module_name), job_name.upper(), None)
        if find_spec(module_name)
        else None
    )


def collect_sorted_rows(result) -> list[tuple]:
    """Collect the rows of a DataFrame or Arrow table as sorted tuples, nulls first."""
    table = result if isinstance(result, pa.Table) else result.toArrow()

    def sort_key(value):
        return value is not None, (
            [sort_key(item) for item in value]
            if isinstance(value, list | tuple)
            else value
        )

    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)


def assert_rows_equal(actual, expected) -> None:
    actual_table, expected_table = (
        result if isinstance(result, pa.Table) else result.toArrow()
        for result in (actual, expected)
    )
    assert actual_table.column_names == expected_table.column_names
    for left, right in zip(actual_table.schema.types, expected_table.schema.types):
        assert getattr(left, "value_type", left) == getattr(right, "value_type", right)
    for left, right in zip(
        collect_sorted_rows(actual_table), collect_sorted_rows(expected_table)
    ):
        matches = (
            a == b or (isinstance(a, float) and b is not None and math.isclose(a, b))
            for a, b in zip(left, right)
        )
        assert all(matches), f"{left} != {right}"
    assert len(actual_table) == len(expected_table)


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
