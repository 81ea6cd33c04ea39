"""The stream state's carry-forward, and seq buckets of the as-of lookup."""

import pandas as pd
from pyspark.sql import functions as F

from fieldnote.operators.asof import Buckets, plan_buckets
from fieldnote.streaming import state
from fieldnote.streaming.state import carry_forward


def frame(rows):
    return pd.DataFrame(rows, columns=["seq", "pos", "ts_us", "is_write", "items"])


def test_carry_forward_within_batch():
    pdf = frame([(1, 0, 10, False, None), (2, 0, 20, True, "[a]"), (2, 1, 20, True, "[b]"),
                 (3, 0, 30, False, None), (4, 0, 40, True, "[]"), (5, 0, 50, False, None)])
    (seq, pos, ts, items), end = carry_forward(pdf, None)
    assert list(seq) == [None, None, 2, 2, 2, 4]
    assert list(pos) == [None, None, 0, 1, 1, 0]
    assert list(items) == [None, None, "[a]", "[b]", "[b]", "[]"]
    assert end == (4, 0, 40, "[]")


def test_carry_forward_from_state():
    pdf = frame([(7, 0, 70, False, None), (8, 0, 80, False, None)])
    start = (3, 2, 30, "[x]")
    (seq, pos, ts, items), end = carry_forward(pdf, start)
    assert list(seq) == [3, 3] and list(items) == ["[x]", "[x]"]
    assert end == start


class Held:
    """The state of one id."""

    def __init__(self):
        self.get, self.exists = None, False

    def update(self, value):
        self.get, self.exists = value, True

    def getCurrentProcessingTimeMs(self):
        return 1


def test_an_id_with_writes_only_makes_no_output():
    """Every DataFrame that the function returns costs time, an empty one too."""
    def rows(*values):
        return pd.DataFrame([("a", *v) for v in values], columns=state.INPUT_COLUMNS)

    held, big = Held(), 2 ** 60 + 1
    assert list(state._step("a", iter([rows((big, 1, 20, True, "[b]", None), (big, 0, 20, True, "[a]", None))]), held)) == []
    assert held.get == (big, 1, 20, "[b]")
    chunks = [rows((big + 3, 0, 50, False, None, "y")), rows((big + 2, 0, 40, True, "[c]", None), (big + 1, 0, 30, False, None, "x"))]
    out, = state._step("a", iter(chunks), held)
    assert list(out["payload"]) == ["x", "y"] and list(out["ctx_seq"]) == [big, big + 2]
    assert list(out["ctx_items"]) == ["[b]", "[c]"] and held.get == (big + 2, 0, 40, "[c]")


def test_buckets_are_monotone(spark):
    df = spark.range(0, 1000).select((F.col("id") * 7 + 100).alias("seq"))
    b = plan_buckets(df, bucket_rows=100)
    assert b.count == 10
    got = [r.b for r in df.select(b.of(F.col("seq")).alias("b")).orderBy("seq").collect()]
    assert got == sorted(got) and got[0] == 0 and got[-1] == b.count - 1
    below = spark.range(1).select(Buckets(100, 7, 3).of(F.lit(5).cast("long")).alias("b"))
    assert below.first().b == -1
