"""Building small logs for tests."""

from __future__ import annotations

import datetime as dt
import json

from fieldnote import schemas

T0 = dt.datetime(2025, 6, 1, tzinfo=dt.timezone.utc)


def envelope(spark, messages, start=T0):
    """A log from ``(second, message)`` pairs; seq follows list order. A
    message that is not a string is encoded as JSON."""
    rows = []
    for i, (second, msg) in enumerate(messages, start=1):
        text = msg if (msg is None or isinstance(msg, str)) else json.dumps(msg)
        rows.append((i, start + dt.timedelta(seconds=second), text))
    return spark.createDataFrame(rows, schemas.ENVELOPE)


def collection(*entries):
    return {"ObsCollection": [{"id": i, "contextItems": [{"code": c, "value": v} for c, v in items]}
                              for i, items in entries]}


# A reading made up for the tests: a probe that hangs at a depth in a canal and
# reports for a stretch of it, so its box is an area around the point.
OBSERVATION = {
    "id": "canal-88/000417",
    "parentCollectionRef": "canal-88",
    "obsCode": "WATER_TEMPERATURE",
    "value": "8.125",
    "valueUoM": "degC",
    "codeComponents": [
        {"componentType": "SENSOR_DEPTH", "componentCode": "BELOW_SURFACE", "value": "1.5", "valueUoM": "m"},
        {"componentType": "QUALITY_FLAG", "selector": "MANUAL", "value": "2"},
        {"componentType": "PROBE_MODEL", "componentCode": "T-LINE 4"},
    ],
    "spatialExtent": '{"coordinates": [-3.5, 40.25], "type": "Point"}',
    "xMin": -3.75, "yMin": 40.0, "xMax": -3.25, "yMax": 40.5,
    "phenTime": "2025-05-31 23:58:10",
    "assetRef": "0c11fe20",
    "integrationAccountRef": "waterboard",
}


def observation(parent="canal-88", **changes):
    o = json.loads(json.dumps(OBSERVATION))
    o["parentCollectionRef"] = parent
    for k, v in changes.items():
        if v is DROP:
            o.pop(k, None)
        else:
            o[k] = v
    return o


DROP = object()


def rows_by_seq(df):
    return {r["seq"]: r.asDict(recursive=True) for r in df.collect()}
