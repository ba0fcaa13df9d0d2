"""Tests for alerts on unrepaired balance gaps. All wallet data is synthetic."""

import random
from collections import Counter
from datetime import timedelta
from itertools import groupby

import pyarrow as pa
import pytest

from ledgerlog.session import using_settings
from ledgerlog.sinks.batches import UpsertTable
from ledgerlog.sources.tables import read_table_stream
from ledgerlog.streaming.base import await_queries
from ledgerlog.streaming.gap_alerts import UnrepairedGapAlerts
from ledgerlog.streaming.waiting_room import EVENTS_SCHEMA, NOT_DELAYED, EventBuffer
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.rows import utc_time, append_input_file

HOUR = timedelta(hours=1)
TICK = timedelta(microseconds=1)


def timestamp_at_hour(hours: float, ticks: int = 0):
    return utc_time("01-01") + hours * HOUR + ticks * TICK


def row(user_id: str, event_time, gap, delay: float = 0, **overrides) -> dict:
    timestamps = {"timestamp": event_time, "loaded_at": event_time + delay * HOUR}
    return (
        {"id": "t", "user_id": user_id, "payment_balance": gap, "new_balance": 0}
        | timestamps
        | overrides
    )


@pytest.fixture
def feed(spark, tmp_path):
    """Provide a function that appends input rows, restarts the job and returns it once finished."""

    def run_job(
        *rows: dict, shuffle_partitions: int = 2, **options
    ) -> UnrepairedGapAlerts:
        if rows:
            append_input_file(tmp_path / "inbox", "payment_transactions", *rows)
        job = UnrepairedGapAlerts(spark, str(tmp_path / "store"))
        stream_df = read_table_stream(
            spark, str(tmp_path / "inbox"), "payment_transactions"
        )
        with using_settings(
            spark, {"spark.sql.shuffle.partitions": str(shuffle_partitions)}
        ):
            await_queries(job.start(stream_df, **options))
        return job

    return run_job


def get_state_sizes(job: UnrepairedGapAlerts) -> list[int]:
    """Return the number of buffered events for each state store key."""
    state_df = job.spark.read.load(f"{job.store_dir}/checkpoints/alerts", "statestore")
    serialized_events = collect_rows(state_df, "value.groupState.events")
    return [
        len(pa.ipc.open_stream(events).read_all()) for (events,) in serialized_events
    ]


def compute_expected_alerts(rows: list[dict], grace_period: timedelta) -> list[tuple]:
    on_time_rows = sorted(
        (
            r["user_id"],
            r.get("currency") or "0",
            r["timestamp"],
            r["id"],
            r["payment_balance"],
        )
        for r in rows
        if r["loaded_at"] - r["timestamp"] <= 24 * HOUR
    )
    max_event_time = max(r[2] for r in on_time_rows)
    alerts = []
    for wallet, history in groupby(on_time_rows, lambda r: r[:2]):
        history = [r[2:] for r in history]
        for index, (event_time, opening_id, gap) in enumerate(history):
            due_at = event_time + grace_period
            gaps = [event[2] for event in history[index:] if event[0] <= due_at]
            is_gap_start = gap and not (index and history[index - 1][2])
            if is_gap_start and all(gaps) and due_at + 24 * HOUR < max_event_time:
                alerts.append((*wallet, event_time, opening_id, due_at, gaps[-1]))
    return alerts


def test_idle_wallet_alerts_once_after_watermark_passes_deadline(feed):
    initial_job = feed(
        row("silent", timestamp_at_hour(0), 5, id="opener"),
        row("silent", timestamp_at_hour(48), -0.001),
        row("just in time", timestamp_at_hour(0), 5),
        row("too late", timestamp_at_hour(0), 5),
        row("too late", timestamp_at_hour(48, 1), 0),
        row("clock", timestamp_at_hour(72), 0),
    )
    assert initial_job.read().isEmpty()
    expected = [
        ("silent", "0", timestamp_at_hour(0), "opener", timestamp_at_hour(48), -0.001),
        ("too late", "0", timestamp_at_hour(0), "t", timestamp_at_hour(48), 5.0),
    ]
    for batch in (
        [
            row("just in time", timestamp_at_hour(48), 0, delay=24),
            row("clock", timestamp_at_hour(72, 1), 0),
        ],
        [
            row("silent", timestamp_at_hour(100), 7),
            row("clock", timestamp_at_hour(1000), 0),
        ],
    ):
        job = feed(*batch)
        assert (
            sorted(
                (*alert[:-1], float(alert[-1])) for alert in collect_rows(job.read())
            )
            == expected
        )
    assert get_state_sizes(job) == [1]


@pytest.mark.parametrize(
    "patience", [48 * HOUR, timedelta(seconds=20)], ids=["days", "seconds"]
)
def test_alerts_match_reference_with_out_of_order_and_duplicate_rows(feed, patience):
    rng = random.Random(1)
    rows = [
        row(
            rng.choice(["busy"] * 6 + list("abcdefghijkl")),
            timestamp_at_hour(
                12 * rng.randrange(60), rng.choice([0, 0, 1, 20_000_000, 30_000_000])
            ),
            rng.choice([0, -1, 1, 1, 2]),
            delay=rng.choice([0, 0, 11, 24, 25]),
            id=rng.choice("xyz"),
            currency=rng.choice([None, "0", "AED"]),
        )
        for _ in range(900)
    ]
    rows = sorted(rows + rows[:200], key=lambda r: r["loaded_at"])
    for start, end in [(0, 300), (300, 350), (350, None)]:
        job = feed(
            *rows[start:end], shuffle_partitions=2 + bool(start), patience=patience
        )
    assert len(expected := compute_expected_alerts(rows, patience)) > 50
    assert_same_rows(collect_rows(job.read()), expected)


def test_failure_between_writes_causes_no_loss_or_duplicates(feed, monkeypatch):
    def simulate_failure(*_):
        raise InterruptedError("stopped")

    rejected_rows = row("late", timestamp_at_hour(0), 1, delay=25), row(
        "undated", timestamp_at_hour(0), 1, timestamp=None
    )
    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
        patch.setattr(UpsertTable, "write", simulate_failure)
        feed(
            row("a", timestamp_at_hour(0), 1),
            row("b", timestamp_at_hour(40), 1),
            row("clock", timestamp_at_hour(80), 0),
            *rejected_rows,
        )
    job = feed(
        row("a", timestamp_at_hour(90), 2), row("clock", timestamp_at_hour(500), 0)
    )
    assert sorted(collect_rows(job.read(), "user_id", "due_at")) == [
        ("a", timestamp_at_hour(48)),
        ("b", timestamp_at_hour(88)),
    ]
    assert sorted(collect_rows(job.set_aside.read(), "user_id")) == [
        ("late",),
        ("undated",),
    ]


def test_hot_wallet_with_open_gap_is_spread_across_state_keys(feed):
    state_sizes = get_state_sizes(
        feed(
            *(row("busy", timestamp_at_hour(n / 500), n + 1) for n in range(6000)),
            shuffle_partitions=4,
        )
    )
    assert sum(state_sizes) == 6000 and max(state_sizes) < 6000 / 20


def test_buffer_drops_events_that_cannot_affect_alerts():
    gaps = [0, 0, 3, 3, 0, 0, 4, 4, 5, 5]
    rows = [
        ("u", "0", event_time, "t", gap, NOT_DELAYED)
        for event_time, gap in enumerate(gaps)
    ]
    events = pa.table(list(zip(*rows)), schema=EVENTS_SCHEMA)
    emitted, buffered = EventBuffer(patience=100, stretch=60).advance(
        events, final_until=8
    )
    assert emitted["time"].to_pylist() == [0, 2, 4, 6, 8]
    assert Counter(buffered["time"].to_pylist()) == {9: 1, 106: 1}
