"""The running job on recorded topic files: order, restarts, freed context, failures."""

import datetime as dt
import json

import pytest

from fieldnote.config import Settings
from fieldnote.sources import storage, topic
from fieldnote.streaming.service import BadMessage, Service, run_file
from tests import model
from tests.helpers import T0, collection, observation

# All messages and records here are made up for the tests.


@pytest.fixture
def folder(spark):
    return storage.run_dir(spark, "test_service")


def record(second, partition, offset, message):
    text = message if isinstance(message, str) else json.dumps(message)
    return (b"some key", text.encode(), partition, offset, T0 + dt.timedelta(seconds=second))


def settings(folder, **changes):
    return Settings(input_folder=f"{folder}/topic", output_folder=f"{folder}/output", checkpoint=f"{folder}/checkpoint",
                    available_now=True, partitions=2).with_(**changes)


def arrive(spark, folder, records):
    spark.createDataFrame(records, topic.RECORD).write.mode("append").parquet(f"{folder}/topic")


def output(spark, folder):
    rows = spark.read.parquet(f"{folder}/output").collect()
    assert {r.key for r in rows} == {None}
    return {d["id"]: d for d in (json.loads(r.value) for r in rows)}


def contexts(spark, folder):
    return {i: d["contextItems"] and d["contextItems"][0]["value"] for i, d in output(spark, folder).items()}


def test_partitions_are_ordered_by_time_even_when_one_is_late(spark, folder):
    arrive(spark, folder, [record(0, 0, 7, collection(("a", [("crop", "old")]))), record(5, 1, 7, observation("a", id="1")),
                           record(10, 0, 9, collection(("a", [("crop", "new")]))), record(10, 1, 8, observation("a", id="2"))])
    Service(spark, settings(folder)).run()
    # A later micro-batch brings a record from before the second write, and one after it.
    arrive(spark, folder, [record(9, 1, 9, observation("a", id="3")), record(69, 1, 10, observation("a", id="4")),
                           record(70, 1, 11, observation("a", id="5"))])
    Service(spark, settings(folder)).run()
    assert contexts(spark, folder) == {"1": "old", "2": "new", "3": "old", "4": "new", "5": None}


def test_expired_context_is_freed(spark, folder):
    arrive(spark, folder, [record(0, 0, 0, collection(("a", []), ("b", [])))])
    service = Service(spark, settings(folder, lateness_seconds=0))
    service.run()
    arrive(spark, folder, [record(59, 0, 1, collection(("b", []))), record(60, 0, 2, observation("b", id="1"))])
    service.run()
    assert [r.key for r in spark.read.parquet(f"{folder}/checkpoint/context/batch=1").collect()] == ["b"]
    arrive(spark, folder, [record(300, 0, 3, observation("b", id="2"))])
    service.run()
    assert spark.read.parquet(f"{folder}/checkpoint/context/batch=2").count() == 0
    assert service.gauges.total == {service.settings.transformed_counter: 2, service.settings.cache_counter: 2}
    assert not storage.is_committed(spark, f"{folder}/checkpoint/context/batch=0")


def test_an_id_with_most_messages_is_split(spark, folder):
    messages = [(i, collection(("hub", [("n", str(i))])) if i % 40 == 3 else observation("hub", id=str(i), value=i))
                for i in range(200)]
    for part in (messages[:90], messages[90:]):
        arrive(spark, folder, [record(i, i % 2, i, m) for i, m in part])
        Service(spark, settings(folder), bucket_rows=10).run()
    docs, *_ = model.run_log([(i, T0 + dt.timedelta(seconds=i), json.dumps(m)) for i, m in messages])
    assert contexts(spark, folder) == {d["id"]: d["contextItems"] and d["contextItems"][0]["value"] for d in docs.values()}


def test_a_bad_message_stops_the_job_again_after_a_restart(spark, folder):
    arrive(spark, folder, [record(0, 0, 0, observation("a", id="1"))])
    Service(spark, settings(folder, partitions=1)).run()
    arrive(spark, folder, [record(3, 0, 3, "[]"), record(4, 0, 4, observation("a", id="2")), record(1, 0, 2, observation(None))])
    for _ in range(2):
        with pytest.raises(BadMessage, match="cannot process message 2: missing_parent_ref"):
            Service(spark, settings(folder, partitions=1)).run()
    assert set(output(spark, folder)) == {"1"}
    rejected = f"{folder}/rejected"
    Service(spark, settings(folder, partitions=1, on_error="quarantine", quarantine_folder=rejected)).run()
    assert set(output(spark, folder)) == {"1", "2"}
    assert {(r.seq, r.reason) for r in spark.read.parquet(rejected).collect()} == {(2, "missing_parent_ref"), (3, "malformed_json")}


def test_settings_file(spark, folder, tmp_path):
    arrive(spark, folder, [record(0, 0, 0, collection(("a", [("crop", "rye")]))), record(1, 0, 1, observation("a", id="1"))])
    path = tmp_path / "job.toml"
    path.write_text(f"""
        available_now = true
        output_folder = "{folder}/output"
        checkpoint = "{folder}/checkpoint"
        input_folder = "{folder}/topic"
        kafka.inputtopic = "readings"
        [cache.expired]
        period = 1
        [kafka_options]
        "kafka.security.protocol" = "SSL"
    """)
    service = run_file(spark, str(path))
    assert (service.settings.input_topic, service.settings.ttl_seconds) == ("readings", 1)
    assert service.settings.kafka_options == {"kafka.security.protocol": "SSL"}
    assert contexts(spark, folder) == {"1": None}
