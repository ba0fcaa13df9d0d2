"""Keyed state that buffers wallet rows until no on-time row can precede them.

A state key holds whole *time buckets*: all rows of one wallet in one short interval. Once rows are
finalized, only those that change the gap are emitted. For each row that may open a balance mismatch
not repaired in time within its bucket, the state keeps a *timer* event and emits it once the
watermark reaches its due time. Event-time timeouts trigger keys that receive no further rows.

Times are in microseconds and gaps are in thousandths, both as integers.
"""

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql.streaming.state import GroupState

# Pickle this module by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A timer is a copy of a row, ``delayed`` by the repair timeout. Input rows have ``delayed`` = -1.
EVENTS_SCHEMA = pa.schema(
    {
        "user_id": pa.string(),
        "currency": pa.string(),
        "time": pa.int64(),
        "id": pa.string(),
        "gap": pa.int64(),
        "delayed": pa.int64(),
    }
)
NOT_DELAYED = -1
STATE_SCHEMA = "events binary"


def _get_change_mask(values: pa.ChunkedArray) -> np.ndarray:
    """Return a mask of values that differ from the previous one. The first entry is always true."""
    return np.append(
        True, pc.not_equal(values[1:], values[:-1]).to_numpy(zero_copy_only=False)
    )


def _serialize_events(events: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(use_threads=False)
    with pa.ipc.new_stream(sink, EVENTS_SCHEMA, options=options) as writer:
        writer.write_table(events.combine_chunks())
    return sink.getvalue().to_pybytes()


@dataclass(frozen=True)
class EventBuffer:
    """State update logic that buffers events until the watermark finalizes them.

    Attributes:
        patience: Repair timeout, from the start of a mismatch to its due time.
        stretch: Duration of a time bucket.
    """

    patience: int
    stretch: int

    def _turning_points(self, rows: pa.Table) -> pa.Table:
        """Return the finalized rows that change the gap, plus the timers they require."""
        if not len(rows):
            return rows
        rows = rows.sort_by([(name, "ascending") for name in EVENTS_SCHEMA.names])
        time = rows["time"].to_numpy()
        is_balanced = rows["gap"].to_numpy() == 0
        bucket_key = (
            rows["user_id"],
            rows["currency"],
            pc.divide(rows["time"], self.stretch),
        )
        is_bucket_start = np.any(
            [_get_change_mask(column) for column in bucket_key], axis=0
        )

        start_indices = np.flatnonzero(
            ~is_balanced & (is_bucket_start | np.roll(is_balanced, 1))
        )
        # The first row also starts a bucket, so it serves as a sentinel after the last row.
        boundaries = np.flatnonzero(is_balanced | is_bucket_start)
        end_indices = boundaries.take(
            np.searchsorted(boundaries, start_indices, "right"), mode="wrap"
        )
        is_repaired = ~is_bucket_start[end_indices] & (
            time[end_indices] <= time[start_indices] + self.patience
        )
        start_indices = start_indices[~is_repaired]

        delays = np.full(len(start_indices), self.patience)
        timers = dict(zip(EVENTS_SCHEMA.names, rows.take(start_indices).columns))
        timers |= {"time": time[start_indices] + delays, "delayed": delays}
        gap_changes = rows.filter(is_bucket_start | _get_change_mask(rows["gap"]))
        return pa.concat_tables([gap_changes, pa.table(timers, EVENTS_SCHEMA)])

    def advance(self, events: pa.Table, final_until: int) -> tuple[pa.Table, pa.Table]:
        """Finalize events through ``final_until``; return those to emit and those still pending."""
        is_input_row = events["delayed"].to_numpy() == NOT_DELAYED
        is_final_input_row = is_input_row & (events["time"].to_numpy() <= final_until)
        events = pa.concat_tables(
            [
                events.filter(~is_final_input_row),
                self._turning_points(events.filter(is_final_input_row)),
            ]
        )
        is_final = events["time"].to_numpy() <= final_until
        return events.filter(is_final), events.filter(~is_final)

    def update(
        self, _key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        """Process a key's new rows or timeout. The watermark must use the events' time unit."""
        tables = [
            pa.Table.from_pandas(batch, EVENTS_SCHEMA, False, nthreads=1)
            for batch in batches
        ]
        if state.exists:
            tables.append(pa.ipc.open_stream(pa.py_buffer(state.get[0])).read_all())
        finalized, pending = self.advance(
            pa.concat_tables(tables), state.getCurrentWatermarkMs()
        )
        if len(pending):
            state.update((_serialize_events(pending),))
            # A timeout fires only when the watermark has passed it.
            state.setTimeoutTimestamp(pc.min(pending["time"]).as_py() - 1)
        else:
            state.remove()
        if len(finalized):
            yield finalized.to_pandas(use_threads=False, ignore_metadata=True)
