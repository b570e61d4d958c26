"""Convert store records to and from newline-delimited JSON documents.

The format is relaxed Extended JSON, as used by the import and export tools of document databases: the key
is `_id`, and dates and timestamps are instants, such as `{"$date": "2021-11-01T09:30:00Z"}`. Warehouse
timestamps are timezone-naive, so both conversions take the `time_zone` to interpret them in.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from walletlake.functions.cells import parse_cell
from walletlake.functions.filters import prevent_inlining, filled
from walletlake.functions.times import from_epoch_micros
from walletlake.schemas import Table

# Maps column names to document field names, where they differ.
FIELD_NAMES = {
    "profile_level": "profileLevel",
    "updated_time": "updatedTime",
    "first_active_date": "FirstActiveDate",
    "first_pay_date": "FirstPayDate",
    "last_active_date": "LastActiveDate",
    "last_pay_date": "LastPayDate",
    "last_trans_type": "lastActiveTransactionType",
    "last_pay_app_id": "lastPayAppId",
    "pmc_ids": "pmcIds",
    "app_ids": "appIds",
    "valid_date": "ValidDate",
    "campaign_id": "campaignID",
}

# Without this setting, Spark's parser rejects JSON objects with duplicate keys.
PARSER_SETTINGS = {"spark.sql.variant.allowDuplicateKeys": "true"}

_TIME_TYPES = ("date", "timestamp_ntz")

# Epoch milliseconds from the start of year 1 to the end of year 9999, inclusive.
_MILLIS_RANGE = (-62_135_596_800_000, 253_402_300_799_999)


def to_document(table: Table, time_zone: str = "UTC") -> Column:
    """Serialize a record of `table` as one line of JSON. Nulls are included so that an upsert clears those fields."""
    fields = (
        (
            _to_instant(F.col(name), time_zone) if dtype in _TIME_TYPES else F.col(name)
        ).alias(_document_field_name(table, name))
        for name, dtype in table.columns.items()
    )
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def parse_documents(
    documents_df: DataFrame, table: Table, time_zone: str = "UTC", precision: int = 3
) -> DataFrame:
    """Parse each `document`, adding its `key` and a `fields` struct with the non-key columns of `table`.

    The key is null unless the line is a single JSON object with a valid `_id`. A missing field is null.
    A present field is a struct wrapping its `value`, which is null for a JSON null or a type mismatch.
    Unknown fields are ignored. Timestamps may have up to `precision` fractional-second digits.
    """
    members = F.col("members")

    def parse_field(name: str) -> Column:
        member = members[_document_field_name(table, name)]
        dtype = table.columns[name]
        if dtype in _TIME_TYPES:
            return F.convert_timezone(
                F.lit("UTC"), F.lit(time_zone), _parse_instant(member, precision)
            ).cast(dtype)
        return (
            _text(member)
            if dtype == "string"
            else _ids(member) if "array" in dtype else _parse_integer(member, dtype)
        )

    fields = (
        F.when(
            F.map_contains_key(members, _document_field_name(table, name)),
            F.struct(parse_field(name).alias("value")),
        ).alias(name)
        for name in table.values
    )
    return documents_df.withColumn(
        "members", prevent_inlining(_parse_json_object(F.col("document")))
    ).select(
        *documents_df.columns,
        parse_field(*table.key).alias("key"),
        F.struct(*fields).alias("fields"),
    )


def get_latest_field_values(
    parsed_df: DataFrame, table: Table, order_by: Sequence[str]
) -> DataFrame:
    """For each key, return each field from the latest document that contains it, or null if none does."""

    def latest_value(name: str) -> Column:
        field = F.col("fields")[name]
        return F.max(
            F.when(
                field.isNotNull(), F.struct(*order_by, field["value"].alias("value"))
            )
        ).alias(name)

    return (
        parsed_df.filter(filled("key"))
        .groupBy(F.col("key").alias(*table.key))
        .agg(*map(latest_value, table.values))
    )


def _document_field_name(table: Table, name: str) -> str:
    return "_id" if name in table.key else FIELD_NAMES.get(name, name)


def _to_instant(local_time: Column, time_zone: str) -> Column:
    utc_time = F.convert_timezone(
        F.lit(time_zone), F.lit("UTC"), local_time.cast("timestamp_ntz")
    )
    iso_string = F.concat(F.translate(utc_time.cast("string"), " ", "T"), F.lit("Z"))
    return F.when(local_time.isNotNull(), F.struct(iso_string.alias("$date")))


def _parse_json_object(line: Column) -> Column:
    """Parse a line into a map of its members, or null unless the line is exactly one JSON object.

    Spark's parser ignores trailing content. To detect it, the line is parsed in an array with its digest as a sentinel.
    """
    digest = F.md5(line)
    pair = F.try_parse_json(
        F.concat(F.lit("["), line, F.lit(',"'), digest, F.lit('"]'))
    ).try_cast("array<variant>")
    valid_pairs = F.filter(
        F.array(pair), lambda x: (F.size(x) == 2) & (_text(F.get(x, 1)) == digest)
    )
    return _object_members(F.get(valid_pairs, 0)[0])


def _object_members(value: Column) -> Column:
    return value.try_cast("map<string, variant>")


def _get_sole_member(value: Column, name: str) -> Column:
    """Return the member `name` if it is the object's only member, otherwise null."""
    return F.when(F.size(_object_members(value)) == 1, _object_members(value)[name])


def _text(value: Column) -> Column:
    return F.when(F.schema_of_variant(value) == "STRING", value.try_cast("string"))


def _parse_integer_string(value: Column) -> Column:
    return F.when(_text(value).rlike(r"\A-?[0-9]+\z"), _text(value).try_cast("bigint"))


def _parse_integer(value: Column, dtype: str = "bigint") -> Column:
    unwrapped = _parse_integer_string(
        F.coalesce(
            _get_sole_member(value, "$numberLong"),
            _get_sole_member(value, "$numberInt"),
        )
    )
    return (
        F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))
        .otherwise(unwrapped)
        .try_cast(dtype)
    )


def _ids(value: Column) -> Column:
    """Parse an array of nullable integers. Return null if any element has another type."""
    elements = value.try_cast("array<variant>")
    all_valid = F.forall(
        elements,
        lambda x: x.isNull() | F.is_variant_null(x) | _parse_integer(x).isNotNull(),
    )
    return F.when(all_valid, F.transform(elements, lambda x: _parse_integer(x)))


def _parse_instant(value: Column, precision: int) -> Column:
    """Parse a UTC timestamp from a `$date` holding an ISO 8601 string or `{"$numberLong": "<epoch milliseconds>"}`."""
    iso_string = _text(_get_sole_member(value, "$date"))
    millis = _parse_integer_string(
        _get_sole_member(_get_sole_member(value, "$date"), "$numberLong")
    )
    pattern = rf"\A([0-9-]{{10}}T[0-9:]{{8}}(?:\.[0-9]{{1,{precision:d}}})?)Z\z"
    parsed_time = parse_cell(
        F.translate(F.regexp_extract(iso_string, pattern, 1), "T", " "), "timestamp_ntz"
    )
    return F.when(
        millis.between(*_MILLIS_RANGE), from_epoch_micros(millis * 1000)
    ).otherwise(parsed_time)
