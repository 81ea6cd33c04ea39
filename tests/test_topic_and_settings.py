"""Kafka-shaped records as envelopes, reader options, and settings."""

import datetime as dt

import pytest

from fieldnote.config import Settings
from fieldnote.sources import topic

T = dt.datetime(2025, 6, 1, tzinfo=dt.timezone.utc)


def records(spark, rows):
    # made-up Kafka records for the test: key, value bytes, partition, offset, timestamp
    return spark.createDataFrame(
        [(None, None if v is None else v.encode(), p, o, T + dt.timedelta(seconds=s))
         for v, p, o, s in rows],
        "key binary, value binary, partition int, offset long, timestamp timestamp")


def test_single_partition_envelope(spark):
    env = topic.envelope_of_records(records(spark, [('{"a": 1}', 0, 5, 0), (None, 0, 6, 1),
                                                    ("é", 0, 7, 2)]))
    rows = env.orderBy("seq").collect()
    assert [r.seq for r in rows] == [5, 6, 7]
    assert [r.value for r in rows] == ['{"a": 1}', None, "é"]
    assert env.columns == ["seq", "arrival_ts", "value"]


def test_multi_partition_order(spark):
    env = topic.envelope_of_records(records(spark, [("b", 1, 0, 1), ("a", 0, 0, 1),
                                                    ("c", 0, 1, 2), ("d", 1, 1, 0)]),
                                    partitions=2)
    assert [r.value for r in env.orderBy("seq").collect()] == ["d", "a", "b", "c"]


def test_reader_options():
    opts = topic._reader_options(Settings(input_topic="in", consumer_brokers="k:1"))
    assert opts["subscribe"] == "in" and opts["startingOffsets"] == "earliest"
    assert opts["kafka.bootstrap.servers"] == "k:1"


def test_settings_from_mapping():
    s = Settings.from_mapping({"kafka.inputtopic": "a", "kafka.outputtopic": "b",
                               "cache.expired.period": "30", "cache.keys.maxsize": 5,
                               "unknown": 1})
    assert (s.input_topic, s.output_topic, s.ttl_seconds, s.max_keys) == ("a", "b", 30, 5)
    assert Settings().ttl_seconds == 60 and Settings().max_keys == 1000
    with pytest.raises(ValueError):
        Settings(ttl_seconds=0)
    with pytest.raises(ValueError):
        Settings(axis_order="xy")


def test_output_records_have_a_null_key_and_utf8_bytes(spark):
    records = topic.records_of_texts(spark.createDataFrame([("é",), ("",)], "value string"))
    assert records.dtypes == [("key", "binary"), ("value", "binary")]
    assert [(r["key"], bytes(r["value"])) for r in records.collect()] == [(None, "é".encode()), (None, b"")]
