"""Per-collection context state for streams.

Stream rows arrive in micro-batches; within a batch, rows of one collection
id come in chunks and in no order. The state function gathers the chunks,
sorts them by ``(seq, pos)``, carries the last write forward (from the state
of earlier batches, then inside the batch) and stores the last write as the
new state. Only observations are emitted. The expiry test is left to Spark,
on the emitted write time.

Rows pass nested payloads as JSON text (``items``, ``payload``) so the
Python side only moves strings; Spark decodes them again afterwards.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupStateTimeout

STATE_SCHEMA = "seq long, pos long, ts_us long, items string"
OUTPUT_SCHEMA = ("seq long, ts_us long, payload string, ctx_seq long, ctx_pos long, "
                 "ctx_ts_us long, ctx_items string, now_ms long")
INPUT_COLUMNS = ["key", "seq", "pos", "ts_us", "is_write", "items", "payload"]


def carry_forward(rows, start):
    """For sorted rows, the latest write strictly before each row.

    ``rows`` holds columns by name, as a DataFrame or a dict of arrays.
    ``start`` is the write carried in (a tuple ``seq, pos, ts_us, items``)
    or None. Returns four arrays aligned with the rows, and the last write.
    """
    w = np.asarray(rows["is_write"], dtype=bool)
    last = np.maximum.accumulate(np.where(w, np.arange(len(w)), -1))
    before = np.concatenate([[-1], last[:-1]]) if len(last) else last
    has = before >= 0
    cols = []
    for i, name in enumerate(["seq", "pos", "ts_us", "items"]):
        vals = np.full(len(w), None if start is None else start[i], dtype=object)
        vals[has] = np.asarray(rows[name])[before[has]]
        cols.append(vals)
    end = start
    if w.any():
        j = int(last[-1])
        end = (int(rows["seq"][j]), int(rows["pos"][j]), int(rows["ts_us"][j]), rows["items"][j])
    return cols, end


def _whole_numbers(values: np.ndarray) -> pd.arrays.IntegerArray:
    """Whole numbers and None as a nullable column."""
    missing = np.equal(values, None).astype(bool)
    return pd.arrays.IntegerArray(np.where(missing, 0, values).astype("int64"), missing)


def _step(key, chunks, state):
    # Most ids have few rows in a micro-batch, so what a group costs counts more than
    # what a row costs: plain arrays are sorted, and one DataFrame is made at the end.
    parts = [[chunk[name].to_numpy() for name in INPUT_COLUMNS[1:]] for chunk in chunks]
    columns = [arrays[0] if len(arrays) == 1 else np.concatenate(arrays) for arrays in zip(*parts)]
    order = np.lexsort((columns[1], columns[0]))
    rows = {name: column[order] for name, column in zip(INPUT_COLUMNS[1:], columns)}
    start = tuple(state.get) if state.exists else None
    (c_seq, c_pos, c_ts, c_items), end = carry_forward(rows, start)
    if end is not None and end != start:
        state.update(end)
    obs = ~rows["is_write"].astype(bool)
    if obs.any():
        yield pd.DataFrame({
            "seq": rows["seq"][obs].astype("int64"),
            "ts_us": rows["ts_us"][obs].astype("int64"),
            "payload": rows["payload"][obs],
            "ctx_seq": _whole_numbers(c_seq[obs]),
            "ctx_pos": _whole_numbers(c_pos[obs]),
            "ctx_ts_us": _whole_numbers(c_ts[obs]),
            "ctx_items": c_items[obs],
            "now_ms": np.full(int(obs.sum()), state.getCurrentProcessingTimeMs(), dtype="int64"),
        }, copy=False)


def _step_processing_time(key, chunks, state):
    """As :func:`_step`, but a write's time is the processing time of the
    micro-batch that stored it, as a running job's clock sees it."""
    now = state.getCurrentProcessingTimeMs()
    def stamped():
        for c in chunks:
            c = c.copy()
            c["ts_us"] = np.where(c["is_write"].to_numpy(dtype=bool), now * 1000, c["ts_us"])
            yield c
    yield from _step(key, stamped(), state)


def stateful_lookup(keyed: DataFrame, clock: str = "arrival") -> DataFrame:
    """Attach to each observation of a keyed stream the latest earlier write
    of its key, held in state across micro-batches.

    ``keyed`` has ``key, seq, pos, ts_us, is_write, items, payload`` (items
    and payload as JSON text). Output: ``seq, ts_us, payload, ctx_seq,
    ctx_pos, ctx_ts_us, ctx_items, now_ms``.
    """
    # Ship this module's code with the function, so executors run the same
    # state logic as the driver without the package being installed there.
    from pyspark import cloudpickle
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    fn = _step if clock == "arrival" else _step_processing_time
    return keyed.select(*INPUT_COLUMNS).groupBy("key").applyInPandasWithState(
        fn, OUTPUT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)
