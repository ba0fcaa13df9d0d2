"""Builders for small test inputs. All users, IDs and log lines are synthetic."""

import gzip
from datetime import UTC, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerlog.schemas import INPUT_TABLES


def utc_time(text: str) -> datetime:
    """A UTC time in 2024, from text such as ``01-31 23:59:59.999``."""
    return datetime.fromisoformat(f"2024-{text}").replace(tzinfo=UTC)


def _to_arrow_table(table_name: str, rows: tuple[dict, ...]) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(INPUT_TABLES[table_name]))

    def coerce(column: str, value):
        data_type = schema.field(column).type
        if value is not None and pa.types.is_decimal(data_type):
            return Decimal(str(value))
        return (
            utc_time(value)
            if isinstance(value, str) and pa.types.is_timestamp(data_type)
            else value
        )

    converted = [
        {column: coerce(column, value) for column, value in row.items()} for row in rows
    ]
    return pa.Table.from_pylist(converted, schema)


def table(spark: SparkSession, table_name: str, *rows: dict) -> DataFrame:
    """Create a DataFrame with an input table's schema. Columns omitted from a row are null."""
    return spark.createDataFrame(_to_arrow_table(table_name, rows))


def append_input_file(source_dir: Path, table_name: str, *rows: dict) -> None:
    """Write rows of an input table as a new Parquet file in a streaming source directory."""
    source_dir.mkdir(exist_ok=True)
    pq.write_table(
        _to_arrow_table(table_name, rows),
        source_dir / f"{len(list(source_dir.iterdir()))}.parquet",
    )


def format_log_record(time: str, request_id: str, level: str, message: str) -> str:
    timestamp = f"{utc_time(time):%Y-%m-%dT%H:%M:%S.%f}"[:-3] + "Z"
    return f"{timestamp} {timestamp}\t{request_id}\t{level}\t{message}\n\n"


def format_transaction_log(time: str, request_id: str, **payload) -> str:
    entries = ",\n".join(f"    {key}: {value!r}" for key, value in payload.items())
    return format_log_record(
        time,
        request_id,
        "INFO",
        f"Sync started {{\n  transaction: {{\n{entries}\n  }}\n}}",
    )


def sync_message(
    user_id: str, subscription_balance: float = 1, payment_balance: float = 2
) -> str:
    return (
        f"Balances differ {{\n  userId: '{user_id}',\n  subscriptionBalance: {subscription_balance},\n"
        f"  paymentBalance: {payment_balance}\n}}"
    )


def format_sync_error_log(
    time: str, request_id: str, user_id: str, *balances: float
) -> str:
    return format_log_record(
        time, request_id, "ERROR", sync_message(user_id, *balances)
    )


def write_file(base_dir: Path, path: str, content: bytes | str) -> None:
    """Write ``content`` to a file, gzipping strings and leaving bytes unchanged."""
    target = base_dir / path
    target.parent.mkdir(parents=True, exist_ok=True)
    target.write_bytes(
        gzip.compress(content.encode()) if isinstance(content, str) else content
    )
