"""Write reports as named tables in an output directory, overwriting them on each run."""

import logging
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from ledgerlog.filesystem import escape_glob
from ledgerlog.functions import utc
from ledgerlog.session import run_concurrently

logger = logging.getLogger(__name__)

FILE_FORMATS = ("parquet", "csv")

# Spreadsheet-compatible CSV: header row, doubled quotes, no trimming, full-precision timestamps.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

# Nulls are written as empty fields and empty strings as "". By default the reader parses both as
# null, so set nullValue to a Unicode noncharacter to keep them distinct.
_CSV_READ_OPTIONS = {**_CSV_OPTIONS, "multiLine": "true", "nullValue": chr(0xFFFF)}


def write_report(
    report: DataFrame,
    output_dir: str,
    name: str,
    *,
    file_format: str = "parquet",
    order_by: Sequence[Column | str] = (),
) -> DataFrame:
    """Write a report to ``output_dir/name`` and read it back.

    Creates the output directory if needed and overwrites any report with the same name. Timestamps
    are converted to timezone-naive UTC. With ``order_by``, rows are sorted within each file and
    across files in file name order.
    """
    if file_format not in FILE_FORMATS:
        raise ValueError(
            f"Unknown report format {file_format!r}; use one of {FILE_FORMATS}"
        )
    is_csv = file_format == "csv"
    path = f"{output_dir}/{name}"
    timestamp_columns = [
        column for column, data_type in report.dtypes if data_type == "timestamp"
    ]
    report = report.withColumns(
        {column: utc.to_wall_time(column) for column in timestamp_columns}
    )
    if order_by:
        report = report.orderBy(*order_by)
    report.write.save(
        path, file_format, "overwrite", **(_CSV_OPTIONS if is_csv else {})
    )
    logger.info("Wrote %s", path)
    return report.sparkSession.read.load(
        escape_glob(path),
        file_format,
        report.schema,
        **(_CSV_READ_OPTIONS if is_csv else {}),
    )


def export_report(
    report: DataFrame, output_dir: str, name: str, order_by: Sequence[Column | str] = ()
) -> DataFrame:
    """Write a report in each format (``name.csv``, etc.), overwriting any previous export.

    Returns the union of the written data with a ``file_format`` column. The report is recomputed
    for each format, so checkpoint expensive reports first.
    """

    def export(file_format: str) -> DataFrame:
        written = write_report(
            report,
            output_dir,
            f"{name}.{file_format}",
            file_format=file_format,
            order_by=order_by,
        )
        return written.select(lit(file_format).alias("file_format"), "*")

    exports = run_concurrently(
        report.sparkSession, *(partial(export, fmt) for fmt in FILE_FORMATS)
    )
    return reduce(DataFrame.unionByName, exports)
