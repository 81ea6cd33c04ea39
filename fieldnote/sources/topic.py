"""Kafka topics as message logs.

The input topic is read from its earliest offset; each record becomes an
envelope: ``seq`` (the offset for one partition, or a number ordered by
timestamp, partition and offset for several), ``arrival_ts`` (the record
timestamp, the clock of expiry) and ``value`` decoded as UTF-8 text. Keys and
headers are not used. Documents are written with a null key.

The Kafka connector of Spark must be on the classpath for :func:`read_topic`
and :func:`write_topic`; :func:`envelope_of_records` works on any frame with
the Kafka record columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldnote.config import Settings


#: The columns of Kafka records that the job uses.
RECORD = "key binary, value binary, partition int, offset long, timestamp timestamp"


def _reader_options(settings: Settings) -> dict:
    opts = {"kafka.bootstrap.servers": settings.consumer_brokers,
            "subscribe": settings.input_topic,
            "startingOffsets": settings.starting_offsets,
            "groupIdPrefix": settings.group_id_prefix}
    opts.update(settings.kafka_options)
    return opts


def read_topic(spark: SparkSession, settings: Settings, stream: bool = True,
               max_offsets_per_trigger: int | None = None) -> DataFrame:
    """The input topic as raw Kafka records, from the earliest offset."""
    reader = spark.readStream if stream else spark.read
    reader = reader.format("kafka").options(**_reader_options(settings))
    if stream and max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", int(max_offsets_per_trigger))
    return reader.load()


def envelope_of_records(records: DataFrame, partitions: int = 1) -> DataFrame:
    """Kafka records (``value`` binary, ``partition``, ``offset``,
    ``timestamp``) as envelopes.

    With one partition, ``seq`` is the offset. With several, records are
    ordered by timestamp, then partition, then offset, packed into one
    decimal number (each offset keeps its order within its partition).
    """
    value = F.col("value").cast("string")
    if partitions <= 1:
        seq = F.col("offset").cast("long")
    else:
        exact = "decimal(38,0)"
        ms = F.unix_millis("timestamp").cast(exact)
        seq = (ms * F.lit(str(10 ** 24)).cast(exact)
               + F.col("partition").cast(exact) * F.lit(str(10 ** 19)).cast(exact)
               + F.col("offset").cast(exact))
    return records.select(seq.alias("seq"), F.col("timestamp").alias("arrival_ts"),
                          value.alias("value"))


def records_of_texts(documents: DataFrame) -> DataFrame:
    """Document texts (``value``) as Kafka records: a null key, UTF-8 bytes."""
    return documents.select(F.lit(None).cast("binary").alias("key"), F.col("value").cast("binary").alias("value"))


def _writer_options(settings: Settings) -> dict:
    opts = {"kafka.bootstrap.servers": settings.producer_brokers, "topic": settings.output_topic}
    opts.update({k: v for k, v in settings.kafka_options.items() if k.startswith("kafka.")})
    return opts


def write_topic(documents: DataFrame, settings: Settings) -> None:
    """Write ``value`` texts to the output topic, one record each, null key."""
    write_records(records_of_texts(documents), settings)


def write_records(records: DataFrame, settings: Settings) -> None:
    """Write records (``key`` and ``value``) to the output topic."""
    records.write.format("kafka").options(**_writer_options(settings)).save()


def stream_to_topic(documents: DataFrame, settings: Settings, checkpoint: str, available_now: bool = False):
    """Start a stream of document texts into the output topic, named as the
    job. With ``available_now`` it ends after the records present at its start."""
    writer = (records_of_texts(documents).writeStream.format("kafka").options(**_writer_options(settings))
              .queryName(settings.job_name).option("checkpointLocation", checkpoint))
    return (writer.trigger(availableNow=True) if available_now else writer).start()
