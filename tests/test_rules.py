"""The message rules, one behavior at a time, on small logs built here."""

import json
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from fieldnote.config import Settings
from fieldnote.functions.camel import camel_case_key
from fieldnote.operators import messages
from fieldnote.plans import pipeline
from fieldnote.sources import files
from fieldnote.streaming import jobs as sj
from tests.helpers import DROP, OBSERVATION, collection, envelope, observation, rows_by_seq

# Order and expiry, with a TTL of 60 s: (second, message, expected items).
OBS = "obs"
SEQUENCE = [
    (0, ("obs", "A"), None),
    (0, ("coll", [("A", [("p", "1")])]), "none"),
    (0, ("obs", "A"), [("p", "1")]),
    (59, ("obs", "A"), [("p", "1")]),
    (60, ("obs", "A"), None),
    (70, ("coll", [("A", [("q", "1")]), ("B", []), ("A", [("r", "1"), ("r", "1")])]), "none"),
    (71, ("obs", "A"), [("r", "1"), ("r", "1")]),
    (72, ("obs", "B"), []),
    (120, ("coll", [("A", [("s", "1")])]), "none"),
    (150, ("obs", "A"), [("s", "1")]),
    (150, ("obs", "B"), None),
    (151, ("coll", []), "none"),
]


def sequence_log(spark):
    msgs = []
    for second, (kind, arg), _ in SEQUENCE:
        if kind == "obs":
            msgs.append((second, observation(parent=arg)))
        else:
            msgs.append((second, collection(*arg)))
    return envelope(spark, msgs)


def expected_items():
    out = {}
    for seq, (_, (kind, _), items) in enumerate(SEQUENCE, start=1):
        if kind == "obs":
            out[seq] = None if items is None else [{"code": c, "value": v} for c, v in items]
    return out


@pytest.mark.parametrize("bucket_rows", [1, 2, 5])
def test_order_and_expiry_split_buckets(spark, bucket_rows):
    docs = rows_by_seq(pipeline.process_messages(sequence_log(spark), 60,
                                                 bucket_rows=bucket_rows))
    assert {s: d["contextItems"] for s, d in docs.items()} == expected_items()


def _stream_folder(spark, log, cuts):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    bounds = [0] + list(cuts) + [10 ** 9]
    staged = os.path.join(folder, "in")
    os.makedirs(staged)
    for i in range(len(bounds) - 1):
        part = log.where((F.col("seq") > bounds[i]) & (F.col("seq") <= bounds[i + 1]))
        tmp = os.path.join(folder, f"tmp{i}")
        part.coalesce(1).write.parquet(tmp)
        for p in os.listdir(tmp):
            if p.startswith("part-"):
                target = os.path.join(staged, f"{i:04d}-{p}")
                shutil.copyfile(os.path.join(tmp, p), target)
                os.utime(target, (1_000_000 + i, 1_000_000 + i))
    return folder, staged


@pytest.mark.parametrize("cuts", [(4, 8), (2, 6, 7, 11)])
def test_order_and_expiry_stream(spark, cuts):
    folder, staged = _stream_folder(spark, sequence_log(spark), cuts)
    stream = files.stream_envelopes(spark, staged, max_files_per_trigger=1)
    q = sj.start_files(sj.document_stream(stream, Settings(ttl_seconds=60)),
                       f"{folder}/out", f"{folder}/ck")
    assert q.awaitTermination(300)
    docs = rows_by_seq(spark.read.parquet(f"{folder}/out"))
    assert {s: d["contextItems"] for s, d in docs.items()} == expected_items()
    # a restart on the same checkpoint processes nothing twice
    stream = files.stream_envelopes(spark, staged, max_files_per_trigger=1)
    q = sj.start_files(sj.document_stream(stream, Settings(ttl_seconds=60)),
                       f"{folder}/out", f"{folder}/ck")
    assert q.awaitTermination(300)
    assert spark.read.parquet(f"{folder}/out").count() == len(docs)


def one(spark, message):
    """(kind, reason, document or None) of a log holding one message."""
    log = envelope(spark, [(0, message)])
    r = messages.parse_messages(log).select("kind", "reason").first()
    docs = pipeline.process_messages(log, 60).collect()
    return r["kind"], r["reason"], (docs[0].asDict(recursive=True) if docs else None)


def test_collection_wins_routing(spark):
    msg = dict(observation(), ObsCollection=[])
    assert one(spark, msg)[:2] == ("collection", None)


def test_unknown_and_nested_keys_do_not_route(spark):
    msg = dict(observation(), obscollection=[{"id": "x"}], extra={"ObsCollection": []})
    kind, reason, doc = one(spark, msg)
    assert (kind, reason) == ("observation", None) and doc["id"] == OBSERVATION["id"]


def test_lenient_decoding(spark):
    doc = one(spark, observation(xMin="1.5", value=7, assetRef=DROP, yMin=None))[2]
    assert doc["xMin"] == 1.5 and doc["value"] == "7" and doc["assetRef"] is None
    assert doc["yMin"] == 0.0


def test_float_value_keeps_its_text(spark):
    doc = one(spark, '{"value": 0.0, ' + json.dumps(observation(value=DROP))[1:])[2]
    assert doc["value"] == "0.0"


def test_empty_components(spark):
    doc = one(spark, observation(codeComponents=[]))[2]
    assert doc["components"] == {}


def test_key_collisions(spark):
    comps = [
        {"componentCode": "A", "componentType": "AGG_METHOD", "selector": "MEAN"},
        {"componentCode": "B", "componentType": "agg_method", "selector": "MAX"},
        {"componentCode": "C", "componentType": "OBS_CODE", "selector": "X"},
        {"componentCode": "D", "componentType": "VALUE", "selector": "Y"},
    ]
    doc = one(spark, observation(codeComponents=comps))[2]
    assert set(doc["components"]) == {"aggMethod", "obsCode"}
    assert doc["components"]["aggMethod"]["componentCode"] == "B"
    assert doc["obsCode"] is None and doc["value"] == OBSERVATION["value"]


def test_camel_case(spark):
    types = ["AGGREGATION_PERIOD", "aggregationPeriod", "Aggregation Method", "_QC__FLAG_",
             "DEPTH_10CM", "A B-C", "___", " _ ", None]
    df = spark.createDataFrame([(t,) for t in types], "t string")
    got = [r[0] for r in df.select(camel_case_key(F.col("t"))).collect()]
    assert got == ["aggregationPeriod", "aggregationperiod", "aggregationMethod", "qcFlag",
                   "depth10cm", "aB-c", "___", " _ ", None]


def test_three_coordinates(spark):
    doc = one(spark, observation(spatialExtent='{"type": "Point", "coordinates": [1, 2, 3]}'))[2]
    assert doc["spatialExtent"] == {"type": "Point", "latCoordinates": 1.0, "lonCoordinates": 2.0}


@pytest.mark.parametrize("text,reason", [
    ('{"obsCode": "X"', "malformed_json"),
    ("[1, 2]", "malformed_json"),
    ("{'obsCode': 'X'}", "malformed_json"),
    ('{"id": "a", "id": "b"}', "malformed_json"),
    ('{"a": {"b": 1, "b": 2}}', "malformed_json"),
    ("", "malformed_json"),
    (None, "malformed_json"),
    ('{"a": 1} trailing', "malformed_json"),
])
def test_malformed(spark, text, reason):
    assert one(spark, text)[1] == reason


@pytest.mark.parametrize("message,reason", [
    (observation(xMin="east"), "type_mismatch"),
    (observation(xMin=""), "type_mismatch"),
    (observation(xMin=True), "type_mismatch"),
    (observation(value={"a": 1}), "type_mismatch"),
    (observation(codeComponents="x"), "type_mismatch"),
    ({"ObsCollection": None}, "invalid_collection"),
    ({"ObsCollection": [{"id": "a"}]}, "invalid_collection"),
    ({"ObsCollection": [None]}, "invalid_collection"),
    ({"ObsCollection": "x"}, "type_mismatch"),
    ({"ObsCollection": [{"id": {"x": 1}, "contextItems": []}]}, "type_mismatch"),
    (observation(spatialExtent='{"type": "Point", "coordinates": [1]}'), "invalid_spatial_extent"),
    (observation(spatialExtent='{"type": "LineString", "coordinates": [[1, 2], [3, 4]]}'),
     "invalid_spatial_extent"),
    (observation(spatialExtent="not json"), "invalid_spatial_extent"),
    (observation(spatialExtent=DROP), "invalid_spatial_extent"),
    (observation(codeComponents=DROP), "invalid_components"),
    (observation(codeComponents=[{"componentCode": "A", "selector": "B"}]), "invalid_components"),
    (observation(parentCollectionRef=DROP), "missing_parent_ref"),
    (observation(parentCollectionRef=None), "missing_parent_ref"),
])
def test_reasons(spark, message, reason):
    kind, got, doc = one(spark, message)
    assert got == reason and doc is None


def test_rejected_collection_writes_nothing(spark):
    bad = {"ObsCollection": [{"id": "canal-88", "contextItems": []}, {"id": None,
                                                                     "contextItems": []}]}
    log = envelope(spark, [(0, bad), (1, observation())])
    docs = pipeline.process_messages(log, 60).collect()
    assert len(docs) == 1 and docs[0]["contextItems"] is None


@pytest.mark.parametrize("text", ['{"a":1}}', '{"a":1} {"b":2}', '{"a":1} x}', '{"a":1},{"b":2}', '{"a":1}],[{"b":2}'])
def test_text_after_the_message_is_malformed(spark, text):
    # Corrupted on purpose.
    log = spark.createDataFrame([(1, text)], "seq long, value string").withColumn(
        "arrival_ts", F.timestamp_seconds(F.lit(0)))
    assert messages.parse_messages(log).first()["reason"] == "malformed_json"


def test_numeric_text_and_long_integers(spark):
    from fieldnote.functions import jsonv
    rows = spark.createDataFrame([('{"b":"1.5d","n":12345678901234567890}',), ('{"b":"NaN","n":19.0}',),
                                  ('{"b":" -2e1 ","n":7}',)], "value string")
    v = jsonv.parse(F.col("value"))
    got = rows.select(jsonv.box_value(jsonv.member(v, "b")), jsonv.text(jsonv.member(v, "n"))).collect()
    assert [tuple(r) for r in got] == [(None, "12345678901234567890"), (None, "19.0"), (-20.0, "7")]


def test_strict_stream_stops_at_a_bad_message(spark, tmp_path):
    log = spark.createDataFrame([(1, "{broken")], "seq long, value string").select(
        "seq", F.timestamp_seconds(F.lit(0)).alias("arrival_ts"), "value")
    log.write.parquet(str(tmp_path / "in"))
    stream = files.stream_envelopes(spark, str(tmp_path / "in"), max_files_per_trigger=1)
    query, = sj.start_job(stream, Settings(on_error="fail"), str(tmp_path / "out"), None, str(tmp_path / "checkpoint"))
    with pytest.raises(Exception, match="cannot process message 1"):
        query.awaitTermination()


def test_bare_numbers_keep_their_text(spark):
    # Messages made up for the test; the note only looks like a field.
    sent = ['12.70', '1.270e+01', '-0', '5E3', '19.0', '12345678901234567890.10', '"7.50"', 'true']
    texts = [json.dumps(observation(value=0, note='a "value": 1.50, "id" : 2.0 }')).replace('"value": 0', f'"value" :\t{v}') for v in sent]
    bad = texts[0].replace("12.70", "012.70")
    log = envelope(spark, [(i, t) for i, t in enumerate(texts + [bad])])
    got = {r.seq: r.value for r in messages.decode_observations(log).collect()}
    assert [got[i + 1] for i in range(len(sent))] == [v.strip('"') for v in sent]
    assert len(got) == len(sent)


def test_plain_messages_need_no_closer_look(spark):
    """Messages with the declared fields and types, in any order, skip the general parse;
    repeated names, wrong types and invalid text do not. The messages are made up."""
    component = '{"componentType": "T", "value": "a}b\\u00e9"}'
    plain = ['{"value": "1", "codeComponents": [%s, null], "id": null, "xMin": -0.5}' % component,
             '{"codeComponents":[{"value":"1","selector":"s","componentType":"T"}],"obsCode":"\\"id\\":"}',
             ' {"ObsCollection": [{"contextItems": [{"value": "v", "code": "c"}], "id": "a"}]} ']
    closer = ['{"id": "a", "id": "b"}', '{"id": "a\tb"}', '{"id": "a\\x"}', '{"id": 1}', '{"id": "a"} x', '{"xMin": -0.0}', None,
              '{"codeComponents": [{"value": "}", "selector": "s", "value": "2"}]}', '{"id": "a",}', '{"meta": "a"}']
    rows = [(i, None, text) for i, text in enumerate(plain + closer)]
    log = spark.createDataFrame(rows, "seq long, arrival_ts timestamp, value string")
    staged = messages._stage_parse(log).orderBy("seq").select("_m_plain", "_m_obs.value", "_m_obs.xMin").collect()
    assert [r[0] for r in staged] == [True] * len(plain) + [False] * len(closer)
    assert staged[0][1:] == ("1", -0.5)
    reasons = {r["seq"] - len(plain): r["reason"] for r in messages.parse_messages(log).collect()}
    assert [i for i, r in reasons.items() if r == "malformed_json"] == [0, 1, 2, 4, 6, 7, 8]
