"""Activity and payment filters, and transaction deduplication."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from walletlake.functions.filters import filled
from walletlake.operators.latest import max_row_per_key
from walletlake.schemas import APPS, TRANS_TYPES, TRANSACTIONS
from walletlake.sources.warehouse import Warehouse

# The status code of a successful transaction, and the exact type name of a payment.
SUCCESS = 1
PAYMENT = "Payment"


def succeeded() -> Column:
    """Return whether a transaction succeeded; false for a null status."""
    return F.col("trans_status").eqNullSafe(SUCCESS)


def counted(transactions: DataFrame, types: DataFrame) -> DataFrame:
    """Filter to user activity (successful, non-null user, known type) and add `is_payment`."""
    payment_flags = types.select(
        "trans_type", F.col("type_name").eqNullSafe(PAYMENT).alias("is_payment")
    )
    return transactions.filter(succeeded() & F.col("user_id").isNotNull()).join(
        payment_flags, "trans_type"
    )


def filter_payment_attempts(transactions: DataFrame, types: DataFrame) -> DataFrame:
    """Return transactions with a payment type, regardless of status or user."""
    return transactions.join(
        types.filter(F.col("type_name") == PAYMENT), "trans_type", "left_semi"
    )


def payments(transactions: DataFrame, types: DataFrame) -> DataFrame:
    """Return successful payments with a non-null user, including redelivered rows."""
    return filter_payment_attempts(
        transactions.filter(succeeded() & F.col("user_id").isNotNull()), types
    )


def deduplicate_deliveries(transactions: DataFrame) -> DataFrame:
    """Deduplicate redelivered rows on all columns except `batch_date`, keeping the earliest batch date."""
    return transactions.groupBy(*TRANSACTIONS.cells).agg(
        F.min("batch_date").alias("batch_date")
    )


def get_distinct_payments(transactions: DataFrame, types: DataFrame) -> DataFrame:
    """Return deduplicated payments, for use in payment counts and amount totals."""
    return deduplicate_deliveries(payments(transactions, types))


def deduplicate_by_transaction_id(transactions: DataFrame) -> DataFrame:
    """Keep one row per transaction id, preferring a success over failed retries, then the latest delivery."""
    order_by = [
        succeeded().alias("succeeded"),
        "batch_date",
        "transaction_time",
        "amount",
        "trans_status",
        "user_id",
        "app_id",
        "trans_type",
        "pmc_id",
    ]
    return max_row_per_key(
        transactions.filter(filled("trans_id")),
        ["trans_id"],
        order_by,
        F.count("*").alias("copies"),
        F.min("batch_date").alias("first_batch_date"),
    ).select(*TRANSACTIONS.columns, "copies", "first_batch_date")


def dedup_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final record for each transaction id, with its delivery count and first batch date."""
    return deduplicate_by_transaction_id(Warehouse(spark, data_dir).read(TRANSACTIONS))


def decoded_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return successful transactions of known types, enriched with type and app names for ad hoc analysis."""
    warehouse = Warehouse(spark, data_dir)
    return (
        warehouse.read(TRANSACTIONS)
        .filter(succeeded())
        .join(warehouse.lookup(TRANS_TYPES), "trans_type")
        .join(warehouse.lookup(APPS), "app_id", "left")
        .select(*TRANSACTIONS.columns, "type_name", "app_name")
    )
