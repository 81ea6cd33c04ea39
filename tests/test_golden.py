"""The documented example: one collection write, then one observation."""

import json

from pyspark.sql import functions as F

from fieldnote import schemas
from fieldnote.functions.documents import encode_document
from fieldnote.plans import pipeline
from tests.helpers import collection, envelope, observation

EXPECTED = {
    "id": "canal-88/000417",
    "parentCollectionRef": ["canal-88"],
    "contextItems": [{"code": "LINING", "value": "clay"}, {"code": "LOCK", "value": None}],
    "obsCode": "WATER_TEMPERATURE",
    "value": "8.125",
    "valueUoM": "degC",
    "sensorDepth": {"componentCode": "BELOW_SURFACE", "selector": None, "value": "1.5", "valueUoM": "m"},
    "qualityFlag": {"componentCode": None, "selector": "MANUAL", "value": "2", "valueUoM": None},
    "probeModel": {"componentCode": "T-LINE 4", "selector": None, "value": None, "valueUoM": None},
    "spatialExtent": {"type": "Point", "latCoordinates": -3.5, "lonCoordinates": 40.25},
    "xMin": -3.75, "yMin": 40.0, "xMax": -3.25, "yMax": 40.5,
    "phenTime": "2025-05-31 23:58:10",
    "assetRef": "0c11fe20",
    "integrationAccountRef": "waterboard",
}


def encoded(docs):
    return docs.select("seq", encode_document(F.struct(*[F.col(c) for c in
                                                         schemas.DOCUMENT_COLUMNS])).alias("v"))


def test_golden_document(spark):
    log = envelope(spark, [(0, collection(("canal-88", [("LINING", "clay"), ("LOCK", None)]))),
                           (10, observation())])
    docs = pipeline.process_messages(log, 60)
    rows = encoded(docs).collect()
    assert len(rows) == 1
    assert json.loads(rows[0]["v"]) == EXPECTED
