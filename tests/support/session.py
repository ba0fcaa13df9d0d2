"""SparkSession setup for the tests."""

from pathlib import Path

from pyspark.sql import SparkSession

from ledgerlog.session import build_session


def start_session(base_dir: Path) -> SparkSession:
    """Start a local session in a time zone far from UTC to expose time-zone-dependent code."""
    # Later test directories reuse the active session and must not change its configuration.
    if active_session := SparkSession.getActiveSession():
        return active_session
    spark = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.checkpoint.dir": str(base_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
        }
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark
