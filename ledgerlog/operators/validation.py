"""Schema and data quality checks that transactions must pass before use in accounting."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, isnull, when, zeroifnull
from pyspark.sql.types import StructType

from ledgerlog import schemas
from ledgerlog.functions.money import CREDIT, DEBIT
from ledgerlog.functions.text import is_non_empty


def require_transaction_columns(transactions: DataFrame) -> None:
    """Raise ``ValueError`` listing all transaction columns that are missing or wrongly typed."""
    actual_types = dict(transactions.dtypes)
    mismatches = [
        f"{field.name} should be {field.dataType.simpleString()} "
        f"but is {actual_types.get(field.name, 'missing')}"
        for field in StructType.fromDDL(schemas.TRANSACTIONS)
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise ValueError(f"Not a transaction table: {'; '.join(mismatches)}")


def _validation_checks() -> dict[str, Column]:
    net = col("amount") - zeroifnull("vat")
    expected_delta = when(col("type") == CREDIT, net).when(col("type") == DEBIT, -net)
    return {
        "missing_id": ~is_non_empty("id"),
        "missing_user": ~is_non_empty("user_id"),
        "missing_request": ~is_non_empty("request_id"),
        "missing_time": isnull("timestamp"),
        "bad_type": isnull("type") | ~col("type").isin(DEBIT, CREDIT),
        "bad_currency": isnull("currency") | ~col("currency").rlike(r"\A[A-Z]{3}\z"),
        "bad_amount": isnull("amount") | (col("amount") < 0),
        "bad_arithmetic": col("new_balance") != col("old_balance") + expected_delta,
    }


def with_rejection_reasons(transactions: DataFrame) -> DataFrame:
    """Add a ``reasons`` column of comma-separated failed check names, empty for valid rows."""
    require_transaction_columns(transactions)
    reasons = (
        when(condition, name) for name, condition in _validation_checks().items()
    )
    return transactions.withColumn("reasons", concat_ws(",", *reasons))
