"""Typed landing jobs against the pure-Python model."""

import datetime as dt
import json
import os

import pytest

from fieldnote.plans import jobs
from fieldnote.sources import tables
from tests import model

UTC = dt.timezone.utc


def utc(ts):
    return ts if ts.tzinfo else ts.replace(tzinfo=UTC)


def as_obs(r):
    d = r.asDict(recursive=True)
    return {k: d[k] for k in ["obsCode", "codeComponents", "valueUoM", "value", "id",
                              "parentCollectionRef", "integrationAccountRef", "assetRef",
                              "xMin", "xMax", "yMin", "yMax", "phenTime", "spatialExtent"]}


def valid_obs(o):
    cc = o["codeComponents"]
    return (cc is not None and all(c is not None and c["componentType"] is not None for c in cc)
            and o["parentCollectionRef"] is not None
            and model.point(o["spatialExtent"]) is not None)


def typed_doc(o, context):
    o = dict(o)
    for k in model.BOX:
        o[k] = 0.0 if o[k] is None else o[k]
    return model.document(o, context)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, spark, data_dir):
    folder = os.path.join(data_dir, request.param)
    obs = tables.obs_landing(spark, folder).collect()
    coll = tables.collection_landing(spark, folder).collect()
    snap = {r.id: [None if i is None else i.asDict() for i in r.contextItems]
            for r in tables.context_snapshot(spark, folder).collect()}
    return folder, obs, coll, snap


def canon(d):
    return json.dumps(d, sort_keys=True, default=str)


def test_transform_and_lookup(spark, case):
    folder, obs, coll, snap = case
    want = sorted(canon(typed_doc(as_obs(r), snap.get(r.parentCollectionRef)))
                  for r in obs if valid_obs(as_obs(r)))
    got = []
    for r in jobs.transform_observations(spark, folder).collect():
        d = r.asDict(recursive=True)
        d.pop("seq"), d.pop("arrival_ts")
        got.append(canon(d))
    assert sorted(got) == want


def test_process_landing(spark, case):
    folder, obs, coll, snap = case
    feed = sorted([(r.seq, 0, r) for r in obs] + [(r.seq, 1, r) for r in coll],
                  key=lambda x: x[0])
    store, want = {}, []
    for seq, kind, r in feed:
        if kind == 1:
            oc = r.ObsCollection
            if oc is None or any(e is None or e.id is None or e.contextItems is None for e in oc):
                continue
            for pos, e in enumerate(oc):
                store[e.id] = (utc(r.arrival_ts), [None if i is None else i.asDict()
                                                   for i in e.contextItems])
            continue
        o = as_obs(r)
        if not valid_obs(o):
            continue
        w = store.get(o["parentCollectionRef"])
        live = w is not None and utc(r.arrival_ts) < w[0] + dt.timedelta(seconds=60)
        want.append(canon(typed_doc(o, w[1] if live else None)))
    got = []
    for r in jobs.process_landing(spark, folder).collect():
        d = r.asDict(recursive=True)
        d.pop("seq"), d.pop("arrival_ts")
        got.append(canon(d))
    assert sorted(got) == sorted(want)


def test_small_landing_jobs(spark, case):
    folder, obs, coll, snap = case
    types = {c.componentType for r in obs for c in (r.codeComponents or [])
             if c is not None and c.componentType is not None}
    got = {r.component_type: r.key for r in jobs.camel_case_keys(spark, folder).collect()}
    assert got == {t: model.camel(t) for t in types}
    got = sorted(canon(r.spatialExtent and r.spatialExtent.asDict())
                 for r in jobs.parse_spatial_extent_job(spark, folder).collect())
    assert got == sorted(canon(model.point(r.spatialExtent)) for r in obs)
    got = sorted(canon(r.spatialExtent and r.spatialExtent.asDict())
                 for r in jobs.parse_spatial_extent_lon_lat(spark, folder).collect())
    assert got == sorted(canon(model.point(r.spatialExtent, "lon_lat")) for r in obs)
    reasons = []
    for r in obs:
        o = as_obs(r)
        cc = o["codeComponents"]
        if model.point(o["spatialExtent"]) is None:
            reasons.append((r.seq, "invalid_spatial_extent"))
        elif cc is None or any(c is None or c["componentType"] is None for c in cc):
            reasons.append((r.seq, "invalid_components"))
        elif o["parentCollectionRef"] is None:
            reasons.append((r.seq, "missing_parent_ref"))
    got = sorted((r.seq, r.reason) for r in jobs.validate_landing(spark, folder).collect()
                 if r.source == "obs_landing")
    assert got == sorted(reasons)
    pivots = {}
    for r in obs:
        o = as_obs(r)
        cc = o["codeComponents"]
        if cc is None or any(c is None or c["componentType"] is None for c in cc):
            continue
        m = {}
        for c in cc:
            m[model.camel(c["componentType"])] = {k: c[k] for k in
                                                  ("componentCode", "selector", "value",
                                                   "valueUoM")}
        pivots.setdefault(r.seq, []).append(canon(m))
    got = {}
    for r in jobs.pivot_components_job(spark, folder).collect():
        got.setdefault(r.seq, []).append(canon(r.asDict(recursive=True)["components"]))
    assert {k: sorted(v) for k, v in got.items()} == {k: sorted(v) for k, v in pivots.items()}
