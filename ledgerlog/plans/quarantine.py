"""Validate transactions for accounting and quarantine invalid rows for review."""

from pyspark.sql import DataFrame

from ledgerlog.filesystem import escape_glob
from ledgerlog.operators.validation import with_rejection_reasons
from ledgerlog.session import run_concurrently


def validate_and_quarantine(transactions: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite the ``accepted`` and ``quarantined`` tables in ``output_dir``; return the latter.

    Each input row is written unchanged to exactly one table. Quarantined rows also get ``reasons``.

    Raises:
        ValueError: If a transaction column is missing or has the wrong type.
    """
    spark = transactions.sparkSession
    validated = with_rejection_reasons(transactions)
    accepted = validated.filter("reasons = ''").drop("reasons")
    quarantined = validated.filter("reasons != ''")
    run_concurrently(
        spark,
        lambda: accepted.write.parquet(f"{output_dir}/accepted", mode="overwrite"),
        lambda: quarantined.write.parquet(
            f"{output_dir}/quarantined", mode="overwrite"
        ),
    )
    return spark.read.schema(quarantined.schema).parquet(
        escape_glob(f"{output_dir}/quarantined")
    )
