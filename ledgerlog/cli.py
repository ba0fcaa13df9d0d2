"""The command line."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, datetime
from functools import partial, wraps

from pyspark.sql import DataFrame, SparkSession

from ledgerlog.evidence.catalogue import PART_BYTES, RecordCatalogue
from ledgerlog.filesystem import is_folder
from ledgerlog.functions.log_format import STANDARD_HEADER
from ledgerlog.plans import investigation
from ledgerlog.plans.audit import run_audit
from ledgerlog.plans.exhibits import fetch_raw_records
from ledgerlog.plans.ingest import ingest_folder
from ledgerlog.plans.ledger_reports import run_ledger_reports
from ledgerlog.plans.log_store import LogStore
from ledgerlog.plans.overdraft_reports import read_payments, run_overdraft_reports
from ledgerlog.plans.parsed_logs import ParsedLogs
from ledgerlog.queries.catalog import get_all_queries
from ledgerlog.queries.inputs import Inputs
from ledgerlog.session import build_session
from ledgerlog.sinks.reports import FILE_FORMATS, write_report
from ledgerlog.sources import log_files
from ledgerlog.streaming.base import await_queries
from ledgerlog.streaming.log_ingest import LogIngest
from ledgerlog.workspace import releasing_scratch

logger = logging.getLogger("ledgerlog")


def _build_read_options(arguments: argparse.Namespace) -> log_files.ReadOptions:
    return log_files.ReadOptions(
        arguments.name_filter, arguments.accept_plain, arguments.header_pattern
    )


def _audit(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Read a logs folder and write the four audit reports."""
    run_audit(
        spark,
        arguments.logs_dir,
        arguments.output_dir,
        signed_numbers=arguments.signed_numbers,
        same_user=arguments.same_user,
        reading=_build_read_options(arguments),
        file_format=arguments.format,
    )


def _store(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Parse a logs folder into record, transaction and error tables that are split by date."""
    records = ingest_folder(
        spark, arguments.logs_dir, arguments.output_dir, _build_read_options(arguments)
    )
    ParsedLogs(spark, arguments.output_dir).replace(records.drop("packing"))


def _ingest(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Add the files that no earlier run handled to record, transaction and error tables."""
    store = LogStore(spark, arguments.output_dir)
    logger.info(
        "Finished run %d",
        store.ingest_new_files(arguments.logs_dir, _build_read_options(arguments)),
    )


def _watch(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Keep record, transaction and error tables filled as files land, until stopped."""
    job = LogIngest(spark, arguments.output_dir, arguments.interval)
    await_queries(job.start(arguments.logs_dir, _build_read_options(arguments)))


def _overdrafts(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Read a logs folder and write the overdraft reports and each affected user's case file."""
    run_overdraft_reports(
        spark,
        arguments.logs_dir,
        arguments.output_dir,
        _build_read_options(arguments),
        arguments.format,
    )


def _open_store(spark: SparkSession, store_dir: str) -> LogStore | ParsedLogs:
    if not is_folder(spark, f"{store_dir}/transactions"):
        raise FileNotFoundError(f"There are no stored transactions in {store_dir}")
    return (LogStore if is_folder(spark, f"{store_dir}/files") else ParsedLogs)(
        spark, store_dir
    )


def _load_payments(
    spark: SparkSession, arguments: argparse.Namespace
) -> tuple[DataFrame, DataFrame]:
    """The transactions and errors of whichever input was named."""
    if arguments.logs_dir:
        folders = arguments.logs_dir, arguments.output_dir
        return read_payments(
            spark, *folders, _build_read_options(arguments), arguments.format
        )
    if arguments.data_dir:
        inputs = Inputs(spark, arguments.data_dir)
        return inputs.transactions, inputs.errors
    store = _open_store(spark, arguments.store_dir)
    return store.read("transactions"), store.read("errors")


def _analyse(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Build the payment history once and write all reports on it, and the case files."""
    run_ledger_reports(
        *_load_payments(spark, arguments), arguments.output_dir, arguments.format
    )


def _index(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Prepare stored logs for search, fetch and compare."""
    store = _open_store(spark, arguments.store_dir)
    tables = map(store.read, ("records", "transactions", "errors"))
    investigation.build_stores(*tables, arguments.output_dir)


def _make_report_command(ask: Callable[..., Mapping[str, DataFrame]]) -> Callable:
    """A command that writes the reports which ``ask`` gives."""

    @wraps(ask)
    def run(spark: SparkSession, arguments: argparse.Namespace) -> None:
        for name, report in ask(spark, arguments.index_dir, arguments.asked).items():
            write_report(
                report, arguments.output_dir, name, file_format=arguments.format
            )

    return run


def _locate(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Catalogue each record's byte range in its raw log file."""
    folders = {"logs": arguments.logs_dir}
    RecordCatalogue.write(spark, folders, arguments.output_dir, arguments.part_bytes)


def _pull(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Write the raw text of the records that lie in a time frame, or match a search, or both."""
    if bool(arguments.matching) != bool(arguments.index_dir):
        raise ValueError("--matching and --index-dir must be given together")
    catalogue = RecordCatalogue.open(spark, arguments.catalogue_dir)
    chosen = None
    if arguments.matching:
        chosen = investigation.search(spark, arguments.index_dir, arguments.matching)[
            "matches"
        ]
    pulled = fetch_raw_records(catalogue, chosen, arguments.since, arguments.until)
    write_report(pulled, arguments.output_dir, "exhibits", file_format=arguments.format)


def _time(text: str) -> datetime:
    time = datetime.fromisoformat(text)
    return time if time.tzinfo else time.replace(tzinfo=UTC)


def _query(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run named queries over a folder of tables and write each result as a report."""
    for name in arguments.names:
        query = get_all_queries()[name]
        if "output_dir" in inspect.signature(query).parameters:
            query = partial(query, output_dir=f"{arguments.output_dir}/{name}_files")
        result = query(spark, arguments.data_dir)
        write_report(result, arguments.output_dir, name, file_format=arguments.format)


def _build_parser() -> argparse.ArgumentParser:
    inputs = {
        "--logs-dir": "folder tree that holds the log files",
        "--store-dir": "output folder of store, ingest or watch",
        "--data-dir": "folder that holds the input tables",
    }
    reading = argparse.ArgumentParser(add_help=False)
    reading.add_argument(
        "--name-filter", default="*.gz", help="glob for log file names (*.gz)"
    )
    reading.add_argument(
        "--accept-plain", action="store_true", help="also read uncompressed files"
    )
    reading.add_argument(
        "--header-pattern", default=STANDARD_HEADER, help="regex with 7 groups"
    )
    logs = argparse.ArgumentParser(add_help=False, parents=[reading])
    logs.add_argument("--logs-dir", required=True, help=inputs["--logs-dir"])
    tables = argparse.ArgumentParser(add_help=False)
    tables.add_argument("--data-dir", required=True, help=inputs["--data-dir"])
    indexed = argparse.ArgumentParser(add_help=False)
    indexed.add_argument("--index-dir", required=True, help="output folder of index")
    reports = argparse.ArgumentParser(add_help=False)
    reports.add_argument(
        "--format", choices=FILE_FORMATS, default="csv", help="report files (csv)"
    )

    parser = argparse.ArgumentParser(
        "ledgerlog", description="Audit a wallet service's logs."
    )
    commands = parser.add_subparsers(required=True)

    def command(
        name: str, run, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        added = commands.add_parser(
            name, parents=parents, help=run.__doc__, description=run.__doc__
        )
        added.add_argument("--output-dir", required=True, help="folder to write to")
        added.set_defaults(run=run)
        return added

    audit = command("audit", _audit, logs, reports)
    audit.add_argument(
        "--signed-numbers", action="store_true", help="keep overdrawn users in"
    )
    audit.add_argument(
        "--same-user", action="store_true", help="blame only the user an error names"
    )
    command("overdrafts", _overdrafts, logs, reports)
    command("store", _store, logs)
    command("ingest", _ingest, logs)
    watch = command("watch", _watch, logs)
    watch.add_argument(
        "--interval", default="1 minute", help="time between looks (1 minute)"
    )
    analyse = command("analyse", _analyse, reading, reports)
    one_input = analyse.add_mutually_exclusive_group(required=True)
    for option, meaning in inputs.items():
        one_input.add_argument(option, help=meaning)
    command("index", _index).add_argument(
        "--store-dir", required=True, help=inputs["--store-dir"]
    )
    search, fetch, compare = (
        command(ask.__name__, _make_report_command(ask), indexed, reports)
        for ask in (investigation.search, investigation.fetch, investigation.compare)
    )
    search.add_argument(
        "asked", nargs="+", metavar="PATTERN", help="Java regular expression"
    )
    fetch.add_argument("asked", nargs="+", metavar="REQUEST", help="request id")
    compare.add_argument(
        "asked", metavar="OTHER", help="output folder of index for the other load"
    )
    locate = command("locate", _locate)
    locate.add_argument("--logs-dir", required=True, help=inputs["--logs-dir"])
    locate.add_argument(
        "--part-bytes", type=int, default=PART_BYTES, help="a part's size (32 MiB)"
    )
    pull = command("pull", _pull, reports)
    pull.add_argument("--catalogue-dir", required=True, help="output folder of locate")
    pull.add_argument(
        "--since", type=_time, help="earliest time, in UTC unless it has a zone"
    )
    pull.add_argument("--until", type=_time, help="time before which the records lie")
    pull.add_argument(
        "--matching", nargs="+", metavar="PATTERN", help="Java regular expression"
    )
    pull.add_argument("--index-dir", help="output folder of index, for --matching")
    query = command("query", _query, tables, reports)
    query.add_argument(
        "names",
        nargs="+",
        choices=get_all_queries(),
        metavar="NAME",
        help="%(choices)s",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logger.setLevel(logging.INFO)
    spark = build_session()
    try:
        with releasing_scratch(spark):
            arguments.run(spark, arguments)
    except (FileNotFoundError, ValueError) as error:
        logger.error("%s", error)
        return 1
    return 0
