"""Store sizing, snapshot history, repairs and readings against plain loops, on sf0.01
and the odd copy."""

import datetime as dt
import os
import re
from collections import defaultdict

import pytest

from fieldnote.operators import capacity, messages
from fieldnote.plans import pipeline, readings
from fieldnote.sources import tables
from tests import model
from tests.helpers import collection, envelope, observation

UTC = dt.timezone.utc


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, spark, data_dir):
    folder = os.path.join(data_dir, request.param)
    log = tables.obs_log(spark, folder).cache()
    return folder, log, sorted(((r.seq, r.arrival_ts, r.value) for r in log.collect()), key=lambda r: r[0])


def plain(x):
    if isinstance(x, dict):
        return {k: plain(v) for k, v in x.items()}
    if isinstance(x, list):
        return [plain(v) for v in x]
    return x.replace(tzinfo=UTC) if isinstance(x, dt.datetime) and x.tzinfo is None else x


def rows_of(df):
    return [plain(r.asDict(recursive=True)) for r in df.collect()]


def outcomes(rows, ttl, size):
    """A store of writes in order, looked up message by message."""
    store, counts = {}, defaultdict(int)
    for _, ts, value in rows:
        kind, reason, o = model.classify(value)
        if reason:
            continue
        if kind == "collection":
            for e in o["ObsCollection"]:
                key = model.as_text(e["id"])
                store.pop(key, None)
                store[key] = model.micros(ts)
            continue
        key = model.as_text(o["parentCollectionRef"])
        counts["lookups"] += 1
        if key not in store:
            counts["never_written"] += 1
        elif store[key] + ttl * 1_000_000 <= model.micros(ts):
            counts["expired"] += 1
        elif len(store) - 1 - list(store).index(key) >= size:
            counts["evicted"] += 1
        else:
            counts["hits"] += 1
    return {"ttl_seconds": ttl, "max_keys": size} | {n: counts[n] for n in capacity.OUTCOMES}


@pytest.mark.parametrize("bucket_rows", [2_000_000, 400])
def test_store_size(spark, case, bucket_rows):
    _, log, rows = case
    keyed = messages.keyed_messages(log, payload="ids").drop("items", "obs")
    got = capacity.store_outcomes(keyed, [60, 86_400], [3, 10, 100], pipeline.log_buckets(log, bucket_rows))
    want = [outcomes(rows, ttl, size) for ttl in (60, 86_400) for size in (3, 10, 100)]
    assert sorted(map(repr, rows_of(got))) == sorted(map(repr, want))


def test_repaired_documents(spark, case):
    folder, log, rows = case
    docs, found, writes, _ = model.run_log(rows)
    arrivals = {seq: plain(ts) for seq, ts, _ in rows}
    later = defaultdict(dict)
    for w in writes:
        later[w[0]][w[1]] = w  # the last entry of a message counts
    want = {}
    for seq, doc in docs.items():
        following = [w for s, w in sorted(later[found[seq][1]].items()) if s > seq]
        if doc["contextItems"] is None and following and plain(following[0][3]) < arrivals[seq] + dt.timedelta(days=1):
            want[seq] = {"seq": seq, "arrival_ts": arrivals[seq]} | doc | {
                "contextItems": following[0][4], "context_seq": following[0][1]}
    assert {r["seq"]: r for r in rows_of(pipeline.repair_missing_context(log, 60, 86_400, bucket_rows=500))} == want
    assert want


def test_silent_devices(spark, case):
    _, log, rows = case
    arrivals = defaultdict(list)
    for _, ts, value in rows:
        kind, reason, o = model.classify(value)
        if kind == "observation" and not reason and o.get("assetRef") is not None:
            arrivals[model.as_text(o["assetRef"])].append(plain(ts))
    gap, end, want = dt.timedelta(days=3), max(plain(r[1]) for r in rows), []
    for device, times in arrivals.items():
        times.sort()
        want += [(device, a, b) for a, b in zip(times, times[1:]) if b - a > gap]
        want += [(device, times[-1], None)] if end - times[-1] > gap else []
    got = [tuple(r.values()) for r in rows_of(readings.silent_devices(log, 259_200))]
    assert sorted(map(repr, got)) == sorted(map(repr, want))


def instant(text):
    form = r"(\d{4}-\d\d-\d\d)[T ](\d\d:\d\d:\d\d)(?:\.(\d+))?(Z|[+-]\d\d:\d\d)?"
    parts = re.fullmatch(form, text or "", re.ASCII)
    if not parts:
        return None
    day, time, fraction, zone = parts.groups()
    try:
        return dt.datetime.fromisoformat(f"{day}T{time}.{(fraction or '')[:6]:<06}{zone or 'Z'}").astimezone(UTC)
    except ValueError:
        return None


def expected_readings(rows, ttl):
    docs, _, _, _ = model.run_log(rows, ttl)
    seen = set()
    for seq, _, value in rows:
        if seq not in docs or docs[seq]["id"] in seen:
            continue
        o, doc = model.decode_observation(model.classify(value)[2]), docs[seq]
        if o["id"] is not None:
            seen.add(o["id"])
        is_number = re.fullmatch(r"[+-]?\d+(\.\d+)?([eE][+-]?\d+)?", o["value"] or "", re.ASCII)
        yield {"seq": seq, "id": o["id"], "obsCode": o["obsCode"], "parentCollectionRef": o["parentCollectionRef"],
               "assetRef": o["assetRef"], "phen_ts": instant(o["phenTime"]), "reading": float(o["value"]) if is_number else None,
               "valueUoM": o["valueUoM"], "components": doc["components"], "contextItems": doc["contextItems"]}


def test_published_and_daily_readings(spark, case):
    _, log, rows = case
    published = readings.publish_readings(log, 86_400).cache()
    want = {r["seq"]: r for r in expected_readings(rows, 86_400)}
    assert {r["seq"]: r for r in rows_of(published)} == want
    groups = defaultdict(list)
    for r in want.values():
        if r["phen_ts"] is None or r["reading"] is None:
            continue
        codes = sorted(c["componentCode"] for c in r["components"].values() if c["componentCode"] is not None)
        values = {i["value"] for i in r["contextItems"] or [] if i and i["code"] == "CROP"} - {None}
        for value in values or {None}:
            groups[r["phen_ts"].date(), r["obsCode"], r["valueUoM"], tuple(codes), value].append(r["reading"])
    got = {(r["day"], r["obsCode"], r["valueUoM"], tuple(r["qualifiers"]), r["context_value"]):
           (r["readings"], r["min_reading"], r["max_reading"], pytest.approx(r["mean_reading"]))
           for r in rows_of(readings.daily_readings(published, "CROP"))}
    assert {k: (len(v), min(v), max(v), sum(v) / len(v)) for k, v in groups.items()} == got


# Times and numbers made up for the test, right ones first.
TIMES = {"2024-02-29T23:59:59Z": "2024-02-29 23:59:59", "2025-06-01 00:00:00.1234567+02:30": "2025-05-31 21:30:00.123456",
         "2025-06-01T01:02:03": "2025-06-01 01:02:03", "1969-12-31T23:59:59.5-01:00": "1970-01-01 00:59:59.5"}
WRONG_TIMES = ["2025-02-29T00:00:00Z", "2025-13-01T00:00:00Z", "2025-06-01T24:00:00Z", "2025-06-01T10:00:60Z", "2025-06-01",
               "2025-06-01T10:00Z", "2025-06-01  10:00:00", "2025-06-01T10:00:00.Z", "2025-06-01T10:00:00Z\n", "", None,
               "2025-06-01T10:00:00+0200", "25-06-01T10:00:00", " 2025-06-01T10:00:00", "2025-6-1T10:00:00", "٢025-06-01T10:00:00"]
NUMBERS = {"12.70": 12.7, "-0": -0.0, "+1e3": 1000.0, "007": 7.0, "1.5E-2": 0.015}
WRONG_NUMBERS = ["NaN", "Infinity", "1.", ".5", "1,5", "1.5d", " 1", "1\n", "", None, "0x10", "1e", "--1", "١"]


def test_odd_times_and_numbers(spark):
    log = envelope(spark, [(i, observation(id=None, value=v, phenTime=t)) for i, (t, v) in enumerate(
        [(t, "1") for t in [*TIMES, *WRONG_TIMES]] + [("", n) for n in [*NUMBERS, *WRONG_NUMBERS]])])
    got = readings.publish_readings(log).orderBy("seq").selectExpr("cast(phen_ts AS string) AS phen_ts", "reading").collect()
    split = len(TIMES) + len(WRONG_TIMES)
    assert [r.phen_ts for r in got[:split]] == [*TIMES.values()] + [None] * len(WRONG_TIMES)
    assert [r.reading for r in got[split:]] == [*NUMBERS.values()] + [None] * len(WRONG_NUMBERS)


def test_the_first_delivery_of_an_id_counts(spark):
    log = envelope(spark, [(0, observation(id="a", value="1")), (1, observation(id="a", value="2")), (2, collection()),
                           (3, observation(id=None, value="3")), (4, observation(id=None, value="3"))])
    assert sorted(r.reading for r in readings.publish_readings(log).collect()) == [1.0, 3.0, 3.0]
