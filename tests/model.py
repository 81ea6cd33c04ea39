"""A small pure-Python model of the message rules, used as the test oracle.

It decodes each message with the standard ``json`` module and applies the
routing, validation, decoding and enrichment rules one message at a time, in
log order, with a dictionary as the context store.
"""

from __future__ import annotations

import json
import re


class _Dup(Exception):
    pass


def _pairs(pairs):
    seen = set()
    for k, _ in pairs:
        if k in seen:
            raise _Dup(k)
        seen.add(k)
    return dict(pairs)


def _const(name):
    raise ValueError(name)


class Num:
    """A JSON number with its text."""

    def __init__(self, text, is_int):
        self.text = text
        self.is_int = is_int

    @property
    def value(self):
        return float(self.text)


def loads(text):
    return json.loads(text, object_pairs_hook=_pairs, parse_constant=_const,
                      parse_float=lambda t: Num(t, False), parse_int=lambda t: Num(t, True))


def as_text(x):
    if x is None:
        return None
    if isinstance(x, bool):
        return "true" if x else "false"
    if isinstance(x, Num):
        return x.text
    return x


def is_container(x):
    return isinstance(x, (dict, list))


def box(x):
    if x is None:
        return 0.0
    if isinstance(x, Num):
        return x.value
    if isinstance(x, str):
        numeric = re.fullmatch(r"\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*", x)
        return float(x) if numeric else None
    return None


STRING_FIELDS = ["obsCode", "valueUoM", "value", "id", "parentCollectionRef",
                 "integrationAccountRef", "assetRef", "phenTime", "spatialExtent"]
COMP_FIELDS = ["componentCode", "componentType", "selector", "value", "valueUoM"]
BOX = ["xMin", "xMax", "yMin", "yMax"]
FIXED_AFTER = ["contextItems", "valueUoM", "value", "id", "parentCollectionRef",
               "integrationAccountRef", "assetRef", "xMin", "xMax", "yMin", "yMax",
               "phenTime", "spatialExtent"]


def point(text, axis="lat_lon"):
    if text is None:
        return None
    try:
        g = loads(text)
    except Exception:
        return None
    if not isinstance(g, dict):
        return None
    t = g.get("type")
    c = g.get("coordinates")
    if not isinstance(t, str) or not isinstance(c, list) or len(c) < 2:
        return None
    if not all(isinstance(x, Num) for x in c):
        return None
    a, b = c[0].value, c[1].value
    if axis == "lat_lon":
        return {"type": t, "latCoordinates": a, "lonCoordinates": b}
    return {"type": t, "latCoordinates": b, "lonCoordinates": a}


def classify(value):
    """(kind, reason, parsed) of one message text."""
    if value is None:
        return "malformed", "malformed_json", None
    try:
        o = loads(value)
    except Exception:
        return "malformed", "malformed_json", None
    if not isinstance(o, dict):
        return "malformed", "malformed_json", None
    if "ObsCollection" in o:
        oc = o["ObsCollection"]
        if oc is not None and not isinstance(oc, list):
            return "collection", "type_mismatch", o
        if oc is None:
            return "collection", "invalid_collection", o
        mism = False
        inval = False
        for e in oc:
            if e is None:
                inval = True
                continue
            if not isinstance(e, dict):
                mism = True
                continue
            if is_container(e.get("id")):
                mism = True
            ci = e.get("contextItems")
            if ci is not None and not isinstance(ci, list):
                mism = True
            for it in ci if isinstance(ci, list) else []:
                if it is None:
                    continue
                if not isinstance(it, dict):
                    mism = True
                elif is_container(it.get("code")) or is_container(it.get("value")):
                    mism = True
            if e.get("id") is None or ci is None:
                inval = True
        if mism:
            return "collection", "type_mismatch", o
        if inval:
            return "collection", "invalid_collection", o
        return "collection", None, o
    mism = any(is_container(o.get(f)) for f in STRING_FIELDS)
    mism |= any(o.get(f) is not None and box(o.get(f)) is None for f in BOX)
    cc = o.get("codeComponents")
    if cc is not None and not isinstance(cc, list):
        mism = True
    for c in cc if isinstance(cc, list) else []:
        if c is None:
            continue
        if not isinstance(c, dict) or any(is_container(c.get(f)) for f in COMP_FIELDS):
            mism = True
    if mism:
        return "observation", "type_mismatch", o
    if point(as_text(o.get("spatialExtent"))) is None:
        return "observation", "invalid_spatial_extent", o
    if cc is None or any(c is None or c.get("componentType") is None for c in cc):
        return "observation", "invalid_components", o
    if o.get("parentCollectionRef") is None:
        return "observation", "missing_parent_ref", o
    return "observation", None, o


def camel(t):
    if t is None:
        return None
    words = [w for w in t.lower().replace(" ", "_").split("_") if w]
    if not words:
        return t
    return words[0] + "".join(w[:1].upper() + w[1:] for w in words[1:])


def decode_observation(o):
    out = {}
    for f in ["obsCode", "valueUoM", "value", "id", "parentCollectionRef",
              "integrationAccountRef", "assetRef", "phenTime", "spatialExtent"]:
        out[f] = as_text(o.get(f))
    for f in BOX:
        out[f] = box(o.get(f))
    cc = o.get("codeComponents")
    out["codeComponents"] = None if cc is None else [
        None if c is None else {f: as_text(c.get(f)) for f in COMP_FIELDS} for c in cc]
    return out


def document(ob, context, axis="lat_lon"):
    """The typed document of a decoded observation and its context."""
    comps = {}
    for c in ob["codeComponents"]:
        comps[camel(c["componentType"])] = {k: c[k] for k in
                                            ("componentCode", "selector", "value", "valueUoM")}
    comps = {k: v for k, v in comps.items() if k not in FIXED_AFTER}
    return {
        "obsCode": None if "obsCode" in comps else ob["obsCode"],
        "components": comps,
        "contextItems": context,
        "valueUoM": ob["valueUoM"], "value": ob["value"], "id": ob["id"],
        "parentCollectionRef": [ob["parentCollectionRef"]],
        "integrationAccountRef": ob["integrationAccountRef"], "assetRef": ob["assetRef"],
        "xMin": ob["xMin"], "xMax": ob["xMax"], "yMin": ob["yMin"], "yMax": ob["yMax"],
        "phenTime": ob["phenTime"], "spatialExtent": point(ob["spatialExtent"], axis),
    }


def micros(ts):
    """Microseconds since the epoch of an aware or UTC-naive datetime."""
    import datetime as dt
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=dt.timezone.utc)
    delta = ts - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return (delta.days * 86400 + delta.seconds) * 1_000_000 + delta.microseconds


def run_log(rows, ttl_seconds=60, axis="lat_lon"):
    """Process ``(seq, arrival_ts, value)`` rows in seq order.

    Returns (documents by seq, enrichment by seq, writes list, reasons by seq).
    """
    store = {}
    docs, enrich, writes, reasons = {}, {}, [], {}
    for seq, ts, value in sorted(rows, key=lambda r: r[0]):
        kind, reason, o = classify(value)
        if reason is not None:
            reasons[seq] = reason
            continue
        if kind == "collection":
            for pos, e in enumerate(o["ObsCollection"]):
                items = [None if it is None else {"code": as_text(it.get("code")),
                                                  "value": as_text(it.get("value"))}
                         for it in e["contextItems"]]
                w = (seq, pos, ts, items)
                store[as_text(e["id"])] = w
                writes.append((as_text(e["id"]),) + w)
            continue
        ob = decode_observation(o)
        w = store.get(ob["parentCollectionRef"])
        live = w is not None and micros(ts) < micros(w[2]) + ttl_seconds * 1_000_000
        enrich[seq] = (ob["id"], ob["parentCollectionRef"], w, live)
        docs[seq] = document(ob, w[3] if live else None, axis)
    return docs, enrich, writes, reasons
