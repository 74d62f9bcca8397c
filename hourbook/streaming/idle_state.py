"""Executor-side code for idle project detection: a map-side combiner and the state update function.

Dates are days since the Unix epoch and hours are in tenths, so all arithmetic uses integers.
"""

import sys
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence

import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql.streaming.state import GroupState

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CANCELLED, WITHDRAWN = "cancelled", "withdrawn"
STATE_SCHEMA = "start int, days array<int>, tenths array<bigint>, lines array<bigint>, cancelled boolean"
IDLE_STATUS_SCHEMA = """
    project_id bigint, today int, tenths bigint, line_count bigint, first_idle int,
    is_cancelled boolean, announcement string
"""

_DAY_MS = 86_400_000
_MAX_BUFFERED_ROWS = 1_000_000


def sum_within_task(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Sum ``tenths`` and ``lines`` per key before a shuffle, flushing at ``_MAX_BUFFERED_ROWS``."""

    def aggregate_batches(record_batches: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        grouped = pa.Table.from_batches(record_batches).group_by(
            keys, use_threads=False
        )
        sums = grouped.aggregate([("tenths", "sum"), ("lines", "sum")])
        renamed = sums.rename_columns({"tenths_sum": "tenths", "lines_sum": "lines"})
        return renamed.select(record_batches[0].column_names).to_batches()

    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= _MAX_BUFFERED_ROWS:
            yield from aggregate_batches(buffer)
            buffer = []
    if buffer:
        yield from aggregate_batches(buffer)


def update_project_state(
    key: tuple[int], pdf_iter: Iterable[pd.DataFrame], state: GroupState, idle_days: int
) -> Iterator[pd.DataFrame]:
    """Merge a project's new hours, evaluate its status at the watermark, and set its next timeout.

    A late-arriving line can change any past status, so the state keeps daily totals from the first
    day on which the project could be idle. Earlier days are collapsed into one total. The timeout
    fires on the next day on which the status could change without new input.
    """
    watermark_day = state.getCurrentWatermarkMs() // _DAY_MS
    start_day, *state_arrays, was_cancelled = (
        state.get if state.exists else (None, [], [], [], False)
    )
    daily_totals = defaultdict(
        lambda: [0, 0], {day: sums for day, *sums in zip(*state_arrays)}
    )
    for pdf in filter(len, pdf_iter):
        start_day = int(pdf["start"].iloc[0])
        for day, tenths, line_count in (
            pdf[["day", "tenths", "lines"]].to_numpy().tolist()
        ):
            daily_totals[day][0] += tenths
            daily_totals[day][1] += line_count

    deadline_day = start_day + idle_days + 1
    state_entries, tenths, line_count, first_idle_day = [], 0, 0, None
    for day in sorted({start_day, deadline_day, *daily_totals}):
        if day <= watermark_day:
            tenths = tenths + daily_totals[day][0]
            line_count = line_count + daily_totals[day][1]
            if first_idle_day is None and day >= deadline_day and tenths == 0:
                first_idle_day = day
        if day <= min(deadline_day, watermark_day):
            state_entries = [(day, tenths, line_count)]
        else:
            state_entries.append((day, *daily_totals[day]))

    is_cancelled = watermark_day >= deadline_day and tenths == 0
    state.update((start_day, *map(list, zip(*state_entries)), is_cancelled))
    if future_days := [day for day, *_ in state_entries if day > watermark_day]:
        state.setTimeoutTimestamp(future_days[0] * _DAY_MS - 1)
    if watermark_day >= start_day:
        change_type = CANCELLED if is_cancelled else WITHDRAWN
        yield pd.DataFrame(
            {
                "project_id": [key[0]],
                "today": [watermark_day],
                "tenths": [tenths],
                "line_count": [line_count],
                "first_idle": [first_idle_day],
                "is_cancelled": [is_cancelled],
                "announcement": [
                    change_type if is_cancelled != was_cancelled else None
                ],
            }
        )
