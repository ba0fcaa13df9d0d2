"""End-to-end test of the investigation CLI, from raw logs to reports."""

from ledgerlog.cli import main
from tests.support.compare import collect_rows
from tests.support.rows import format_sync_error_log, format_transaction_log, write_file

ERROR = format_sync_error_log("01-01", "r1", "u1")
LOG_BATCHES = {
    "early": format_transaction_log("01-01", "r1", id="t1", userId="u1") + ERROR,
    "late": format_transaction_log("01-02", "r2", id="t2", userId="u2"),
}


def test_investigation_commands_end_to_end(spark, tmp_path):
    def run_cli(command: str, *args: str, **folders: str) -> int:
        options = (
            f"--{name}-dir={tmp_path / folder}" for name, folder in folders.items()
        )
        return main([command, *args, *options])

    def read_report(name: str):
        return spark.read.csv(
            str(tmp_path / "out" / name), header=True, multiLine=True, escape='"'
        )

    assert run_cli("search", "differ", index="early", output="out") == 1
    for batch_name, text in LOG_BATCHES.items():
        write_file(tmp_path / "logs", f"{batch_name}.gz", text)
        assert run_cli("ingest", logs="logs", output="store") == 0
        assert run_cli("index", store="store", output=batch_name) == 0

    assert run_cli("fetch", "r1", index="late", output="out") == 0
    assert sorted(collect_rows(read_report("evidence"), "kind")) == [
        ("error",),
        ("transaction",),
    ]
    assert run_cli("compare", str(tmp_path / "late"), index="early", output="out") == 0
    assert collect_rows(read_report("differences"), "id", "difference") == [
        ("t2", "only_right")
    ]

    assert run_cli("search", "(?i)balances DIFFER", index="late", output="out") == 0
    assert collect_rows(read_report("matches"), "source_file", "record_no") == [
        ("early.gz", "2")
    ]

    assert run_cli("locate", logs="logs", output="catalogue") == 0
    matching_option = "--matching=(?i)balances DIFFER"
    pull_dirs = {"catalogue": "catalogue", "output": "out"}
    assert run_cli("pull", matching_option, **pull_dirs) == 1
    assert run_cli("pull", matching_option, index="late", **pull_dirs) == 0
    columns = "origin", "source_file", "record_no", "original"
    assert collect_rows(read_report("exhibits"), *columns) == [
        ("logs", "early.gz", "2", ERROR)
    ]
    assert (
        run_cli(
            "pull", "--since=2024-01-02", "--until=2024-01-02T04:01+04:00", **pull_dirs
        )
        == 0
    )
    assert collect_rows(read_report("exhibits"), *columns) == [
        ("logs", "late.gz", "1", LOG_BATCHES["late"])
    ]
