"""Explicit schemas for all tables. No schema is inferred from data, and timestamps have no time zone."""

from dataclasses import dataclass, replace


@dataclass(frozen=True)
class Table:
    """A table definition: its name, ordered columns with their SQL types, and optional primary key."""

    name: str
    columns: dict[str, str]
    key: tuple[str, ...] = ()

    @property
    def ddl(self) -> str:
        """The schema as a DDL string for Spark readers."""
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )

    @property
    def values(self) -> list[str]:
        """The names of the non-key columns."""
        return [name for name in self.columns if name not in self.key]

    def with_columns(self, **columns: str) -> "Table":
        """Return a copy with additional columns, which are read as null from files that lack them."""
        return replace(self, columns=self.columns | columns)


@dataclass(frozen=True, kw_only=True)
class Feed(Table):
    """A source table delivered as date-partitioned text files, under the directory name `label`."""

    label: str
    user_column: str
    time_column: str

    @property
    def cells(self) -> dict[str, str]:
        """The fields of a raw text line, in order. Excludes `batch_date`, which comes from the partition directory."""
        return {
            name: data_type
            for name, data_type in self.columns.items()
            if name != "batch_date"
        }


USERS = Feed(
    "user_updates",
    {
        "user_id": "bigint",
        "birthdate": "date",
        "profile_level": "bigint",
        "gender": "bigint",
        "updated_time": "timestamp_ntz",
        "batch_date": "date",
    },
    label="users",
    user_column="user_id",
    time_column="updated_time",
)
TRANSACTIONS = Feed(
    "wallet_transactions",
    {
        "trans_id": "string",
        "trans_status": "int",
        "user_id": "bigint",
        "transaction_time": "timestamp_ntz",
        "app_id": "bigint",
        "trans_type": "bigint",
        "amount": "int",
        "pmc_id": "bigint",
        "batch_date": "date",
    },
    label="transactions",
    user_column="user_id",
    time_column="transaction_time",
)
PROMOTIONS = Feed(
    "voucher_events",
    {
        "customer_id": "bigint",
        "voucher_code": "string",
        "status": "string",
        "campaign_id": "bigint",
        "event_time": "timestamp_ntz",
        "batch_date": "date",
    },
    label="promotions",
    user_column="customer_id",
    time_column="event_time",
)
FEEDS = (USERS, TRANSACTIONS, PROMOTIONS)

FEED_LINES = Table(
    "feed_lines",
    {
        "feed": "string",
        "batch_date": "date",
        "file_name": "string",
        "line_no": "bigint",
        "line": "string",
    },
    key=("feed", "batch_date", "file_name", "line_no"),
)

DEMOGRAPHIC = Table(
    "stored_demographic",
    {
        "user_id": "bigint",
        "age": "int",
        "profile_level": "bigint",
        "gender": "string",
        "updated_time": "timestamp_ntz",
    },
    key=("user_id",),
)
ACTIVITY = Table(
    "stored_activity",
    {
        "user_id": "bigint",
        "first_active_date": "date",
        "first_pay_date": "date",
        "last_active_date": "date",
        "last_pay_date": "date",
        "last_trans_type": "bigint",
        "last_pay_app_id": "bigint",
        "pmc_ids": "array<bigint>",
        "app_ids": "array<bigint>",
    },
    key=("user_id",),
)
PROMOTION = Table(
    "stored_promotion",
    {
        "voucher_code": "string",
        "valid_date": "timestamp_ntz",
        "campaign_id": "bigint",
        "customer_id": "bigint",
        "status": "string",
    },
    key=("voucher_code",),
)

CAMPAIGNS = Table(
    "campaigns",
    {
        "campaign_id": "bigint",
        "campaign_type": "int",
        "expire_date": "timestamp_ntz",
        "expire_time": "int",
    },
    key=("campaign_id",),
)
TRANS_TYPES = Table(
    "trans_types", {"trans_type": "bigint", "type_name": "string"}, key=("trans_type",)
)
GENDERS = Table(
    "genders", {"gender": "bigint", "gender_name": "string"}, key=("gender",)
)
PROFILE_LEVELS = Table(
    "profile_levels",
    {"profile_level": "bigint", "level_name": "string"},
    key=("profile_level",),
)
APPS = Table("apps", {"app_id": "bigint", "app_name": "string"}, key=("app_id",))
LOOKUPS = (CAMPAIGNS, TRANS_TYPES, GENDERS, PROFILE_LEVELS, APPS)

ERASURE_REQUESTS = Table(
    "erasure_requests", {"user_id": "bigint", "request_date": "date"}
)
STORE_DOCUMENTS = Table(
    "store_documents",
    {"doc_no": "bigint", "store": "string", "export_no": "int", "document": "string"},
    key=("doc_no",),
)

TABLES = (
    *FEEDS,
    FEED_LINES,
    DEMOGRAPHIC,
    ACTIVITY,
    PROMOTION,
    *LOOKUPS,
    ERASURE_REQUESTS,
    STORE_DOCUMENTS,
)
