"""Reports and derived jobs against the pure-Python model, on sf0.01 and the odd copy."""

import datetime as dt
import json
import os
from collections import Counter, defaultdict

import pytest

from fieldnote.plans import jobs
from fieldnote.sources import tables
from tests import model

UTC = dt.timezone.utc


def utc(ts):
    return ts if ts.tzinfo else ts.replace(tzinfo=UTC)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, spark, data_dir):
    folder = os.path.join(data_dir, request.param)
    rows = [(r.seq, utc(r.arrival_ts), r.value) for r in tables.obs_log(spark, folder).collect()]
    return folder, rows


def run(rows, ttl):
    return model.run_log(rows, ttl)


def test_live_and_cap(spark, case):
    folder, rows = case
    _, _, writes, _ = run(rows, 60)
    t = dt.datetime(2025, 6, 15, 12, tzinfo=UTC)
    latest = {}
    for w in writes:
        if utc(w[3]) <= t:
            latest[w[0]] = w
    want = {k for k, w in latest.items() if t < utc(w[3]) + dt.timedelta(seconds=86400)}
    assert {r.id for r in jobs.live_contexts(spark, folder).collect()} == want
    every = {}
    for w in writes:
        every[w[0]] = w
    top = sorted(every.values(), key=lambda w: (w[1], w[2]), reverse=True)[:20]
    assert {r.id for r in jobs.cap_contexts(spark, folder).collect()} == {w[0] for w in top}


def test_coverage_orphans_expired(spark, case):
    folder, rows = case
    ts = {s: t for s, t, _ in rows}
    _, enrich, writes, _ = run(rows, 86400)
    cov = defaultdict(lambda: [0, 0, 0, 0])
    for seq, (oid, ref, w, live) in enrich.items():
        c = cov[utc(ts[seq]).date()]
        c[0] += 1
        c[1] += int(live)
        c[2] += int(w is None)
        c[3] += int(w is not None and not live)
    got = {r.day: [r.observations, r.with_context, r.no_earlier_write, r.expired]
           for r in jobs.enrichment_coverage(spark, folder).collect()}
    assert got == dict(cov)
    _, enrich60, _, _ = run(rows, 60)
    written = defaultdict(list)
    for w in writes:
        written[w[0]].append(w[1])
    want = {s: any(x > s for x in written[ref]) for s, (oid, ref, w, live) in enrich60.items()
            if w is None}
    assert {r.seq: r.written_later for r in jobs.orphan_observations(spark, folder).collect()} \
        == want
    want = {s: (w[0], (utc(ts[s]) - utc(w[2])).total_seconds())
            for s, (oid, ref, w, live) in enrich60.items() if w is not None and not live}
    got = {r.seq: (r.context_seq, r.age_seconds) for r in
           jobs.expired_lookups(spark, folder).collect()}
    assert got.keys() == want.keys()
    for s in want:
        assert got[s][0] == want[s][0] and abs(got[s][1] - want[s][1]) < 1e-6


def test_unreferenced(spark, case):
    folder, rows = case
    _, enrich, writes, _ = run(rows, 60)
    used = {(w[0], w[1]) for _, _, w, live in enrich.values() if live}
    want = {(w[1], w[2]) for w in writes if (w[1], w[2]) not in used}
    got = {(r.seq, r.pos) for r in jobs.unreferenced_contexts(spark, folder).collect()}
    assert got == want


def test_components(spark, case):
    folder, rows = case
    docs, enrich, _, reasons = run(rows, 60)
    comps = {}
    for s, _, v in rows:
        if s in docs:
            comps[s] = model.decode_observation(model.classify(v)[2])["codeComponents"]
    occ, msgs = Counter(), Counter()
    collisions = {}
    for s, cc in comps.items():
        types = [c["componentType"] for c in cc]
        occ.update(types)
        msgs.update(set(types))
        keys = [model.camel(t) for t in types]
        for i, k in enumerate(keys):
            if k in keys[i + 1:]:
                collisions[(s, i)] = "later_component"
            elif k in model.FIXED_AFTER:
                collisions[(s, i)] = "fixed_key"
            elif k == "obsCode":
                collisions[(s, i)] = "replaces_obs_code"
    got = {r.component_type: (r.key, r.messages, r.components) for r in
           jobs.component_type_catalog(spark, folder).collect()}
    assert got == {t: (model.camel(t), msgs[t], occ[t]) for t in occ}
    got = {(r.seq, r.pos): r.cause for r in jobs.component_key_collisions(spark, folder).collect()}
    assert got == collisions


def test_document_keys_and_round_trip(spark, case):
    folder, rows = case
    docs, _, _, _ = run(rows, 60)
    keys = Counter()
    comp = Counter()
    for d in docs.values():
        keys.update(["obsCode"] + model.FIXED_AFTER)
        for k in d["components"]:
            comp[k] += 1
            if k != "obsCode":
                keys[k] += 1
    got = {r.key: (r.documents, r.component_documents) for r in
           jobs.document_keys(spark, folder).collect()}
    assert got == {k: (keys[k], comp[k]) for k in keys}
    encoded = {r.seq: json.loads(r.value) for r in jobs.encode_documents(spark, folder).collect()}
    assert encoded.keys() == docs.keys()
    for s, d in docs.items():
        e = encoded[s]
        for k, v in d["components"].items():
            assert e[k] == v
        if "obsCode" not in d["components"]:
            assert e["obsCode"] == d["obsCode"]
        for k in model.FIXED_AFTER:
            assert e[k] == d[k]
    decoded = {r.seq: r.asDict(recursive=True) for r in
               jobs.decode_documents(spark, folder).collect()}
    for s, d in docs.items():
        assert decoded[s]["components"] == d["components"]
        assert decoded[s]["obsCode"] == d["obsCode"]
        assert decoded[s]["contextItems"] == d["contextItems"]


def test_backfill_and_incremental(spark, case):
    folder, rows = case
    docs, _, _, _ = run(rows, 86400)
    ts = {s: t for s, t, _ in rows}
    t0, t1 = dt.datetime(2025, 6, 10, tzinfo=UTC), dt.datetime(2025, 6, 12, tzinfo=UTC)
    want = {s for s in docs if t0 <= ts[s] < t1}
    got = {r.seq: r.asDict(recursive=True) for r in jobs.backfill_time_range(spark, folder)
           .collect()}
    assert set(got) == want
    assert all(got[s]["contextItems"] == docs[s]["contextItems"] for s in want)
    snap = [(-(1 << 62) + i, utc(r.written_ts), json.dumps({"ObsCollection": [
        {"id": r.id, "contextItems": [None if it is None else it.asDict()
                                      for it in r.contextItems]}]}))
            for i, r in enumerate(tables.context_snapshot(spark, folder).collect())]
    docs_inc, _, _, _ = run(snap + rows, 60)
    got = {r.seq: r.contextItems for r in jobs.process_messages_incremental(spark, folder)
           .collect()}
    assert set(got) == set(docs_inc)
    for s, d in docs_inc.items():
        g = got[s]
        g = None if g is None else [None if it is None else it.asDict() for it in g]
        assert g == d["contextItems"], s


def test_interval_and_rejects(spark, case):
    folder, rows = case
    _, _, _, reasons = run(rows, 60)
    ts = {s: t for s, t, _ in rows}
    kinds = {s: model.classify(v)[0] for s, _, v in rows}
    want = defaultdict(lambda: [0, 0])
    for s in ts:
        if s in reasons:
            continue
        us = model.micros(ts[s])
        start = dt.datetime.fromtimestamp(us // 3_600_000_000 * 3600, UTC)
        want[start][0 if kinds[s] == "observation" else 1] += 1
    got = {utc(r.window_start): [r.transformed_count, r.cache_count]
           for r in jobs.interval_counts(spark, folder).collect()}
    assert got == dict(want)
    rej = Counter((utc(ts[s]).date(), r) for s, r in reasons.items())
    got = {(r.day, r.reason): r.rejected for r in jobs.reject_summary(spark, folder).collect()}
    assert got == dict(rej)


def test_peak_live(spark, case):
    folder, rows = case
    _, _, writes, _ = run(rows, 60)
    ttl = dt.timedelta(seconds=3600)
    instants = sorted({utc(w[3]) for w in writes})
    by_id = defaultdict(list)
    for w in writes:
        by_id[w[0]].append(w)
    want = {}
    for t in instants:
        live = 0
        for ws in by_id.values():
            cand = [w for w in ws if utc(w[3]) <= t]
            if cand:
                w = max(cand, key=lambda w: (w[1], w[2]))
                live += int(t < utc(w[3]) + ttl)
        want[t.date()] = max(want.get(t.date(), 0), live)
    got = {r.day: r.peak_live for r in jobs.peak_live_contexts(spark, folder).collect()}
    assert got == want
