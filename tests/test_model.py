"""Whole-table checks against the pure-Python model, on sf0.01 and the odd copy."""

import datetime as dt
import os

import pytest

from fieldnote.operators import messages
from fieldnote.plans import jobs, pipeline
from fieldnote.sources import tables
from tests import model


def _utc(ts):
    return ts if ts.tzinfo else ts.replace(tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, spark, data_dir):
    folder = os.path.join(data_dir, request.param)
    log = tables.obs_log(spark, folder)
    rows = [(r.seq, r.arrival_ts, r.value) for r in log.collect()]
    return folder, log, rows


def norm(x):
    if isinstance(x, dict):
        return {k: norm(v) for k, v in x.items()}
    if isinstance(x, list):
        return [norm(v) for v in x]
    if isinstance(x, dt.datetime):
        return _utc(x)
    return x


def test_validate_and_route(spark, case):
    folder, log, rows = case
    got = {r.seq: (r.kind, r.reason) for r in messages.parse_messages(log).select(
        "seq", "kind", "reason").collect()}
    want = {s: model.classify(v)[:2] for s, _, v in rows}
    assert got == want


@pytest.mark.parametrize("ttl,bucket_rows", [(60, 2_000_000), (86_400, 500)])
def test_process_messages(spark, case, ttl, bucket_rows):
    folder, log, rows = case
    docs, _, _, _ = model.run_log(rows, ttl)
    got = {r.seq: r.asDict(recursive=True) for r in
           pipeline.process_messages(log, ttl, bucket_rows=bucket_rows).collect()}
    assert set(got) == set(docs)
    for seq, doc in docs.items():
        g = dict(got[seq])
        g.pop("seq"), g.pop("arrival_ts")
        assert norm(g) == norm(doc), seq


def test_enrich_asof(spark, case):
    folder, log, rows = case
    _, enrich, _, _ = model.run_log(rows, 60)
    got = {r.seq: r for r in pipeline.enrich_asof(log, 60, bucket_rows=700).collect()}
    assert set(got) == set(enrich)
    for seq, (oid, ref, w, live) in enrich.items():
        r = got[seq]
        assert (r.id, r.parentCollectionRef) == (oid, ref)
        if live:
            assert (r.context_seq, r.context_pos) == (w[0], w[1])
            assert norm(r.contextItems and [i.asDict() if i else None for i in r.contextItems]) \
                == norm(w[3])
        else:
            assert r.context_seq is None and r.contextItems is None


def test_snapshot_jobs(spark, case):
    folder, log, rows = case
    _, _, writes, _ = model.run_log(rows, 60)
    snap = {r.id: r for r in tables.context_snapshot(spark, folder).collect()}
    got = {r.id: r for r in jobs.upsert_context_snapshot(spark, folder).collect()}
    latest = {}
    for w in writes:
        latest[w[0]] = w
    assert set(got) == set(snap) | set(latest)
    for k, r in got.items():
        if k in latest:
            assert _utc(r.written_ts) == _utc(latest[k][3])
        else:
            assert r.contextItems == snap[k].contextItems
