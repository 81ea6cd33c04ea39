"""Settings of the enrichment job."""

from __future__ import annotations

import tomllib
from dataclasses import dataclass, field, replace

# Names and defaults the job exposes to its operators: topic names, broker
# addresses, consumer group, counter names, job name, context lifetime and
# the capacity of the bounded context store.
DEFAULT_INPUT_TOPIC = "kafkaInputTopic"
DEFAULT_OUTPUT_TOPIC = "kafkaOutputTopic"
DEFAULT_BROKERS = "localhost:9092"
DEFAULT_GROUP_ID = "consumerGroup"
DEFAULT_STARTING_OFFSETS = "earliest"
JOB_NAME = "ObsDataTransformationJob"
TRANSFORMED_COUNTER = "transformed-event-success-count"
CACHE_COUNTER = "cache-event-success-count"
DEFAULT_TTL_SECONDS = 60
DEFAULT_MAX_KEYS = 1000


@dataclass(frozen=True)
class Settings:
    """Everything the batch and streaming jobs need to know.

    ``ttl_seconds`` is the context lifetime, counted from the arrival time of
    the write; ``axis_order`` is ``"lat_lon"`` to keep the historical labels
    (coordinate 0 is called latCoordinates) or ``"lon_lat"`` for GeoJSON
    order; ``on_error`` is ``"fail"`` (the first bad message stops the job) or
    ``"quarantine"`` (bad messages are set aside with a reason).

    The running job reads ``input_folder`` instead of the topic, and writes
    ``output_folder`` instead of the output topic, where they are given: Parquet
    files with the columns of Kafka records. ``partitions`` is the topic's number of
    partitions; with several, records are ordered by time, partition and offset, and
    may arrive up to ``lateness_seconds`` behind those of other partitions.
    ``checkpoint`` holds the job's progress and context; rejected messages go to
    ``quarantine_folder``. With ``available_now`` the job ends when it has read
    what was there at its start.
    """

    input_topic: str = DEFAULT_INPUT_TOPIC
    output_topic: str = DEFAULT_OUTPUT_TOPIC
    consumer_brokers: str = DEFAULT_BROKERS
    producer_brokers: str = DEFAULT_BROKERS
    group_id_prefix: str = DEFAULT_GROUP_ID
    starting_offsets: str = DEFAULT_STARTING_OFFSETS
    job_name: str = JOB_NAME
    transformed_counter: str = TRANSFORMED_COUNTER
    cache_counter: str = CACHE_COUNTER
    ttl_seconds: int = DEFAULT_TTL_SECONDS
    max_keys: int = DEFAULT_MAX_KEYS
    axis_order: str = "lat_lon"
    on_error: str = "fail"
    kafka_options: dict = field(default_factory=dict)
    partitions: int = 1
    lateness_seconds: int = 60
    input_folder: str | None = None
    output_folder: str | None = None
    quarantine_folder: str | None = None
    checkpoint: str | None = None
    available_now: bool = False

    def __post_init__(self):
        if self.ttl_seconds <= 0:
            raise ValueError("ttl_seconds must be positive")
        if self.axis_order not in ("lat_lon", "lon_lat"):
            raise ValueError("axis_order must be 'lat_lon' or 'lon_lat'")
        if self.on_error not in ("fail", "quarantine"):
            raise ValueError("on_error must be 'fail' or 'quarantine'")

    def with_(self, **changes) -> "Settings":
        return replace(self, **changes)

    @classmethod
    def from_file(cls, path: str) -> "Settings":
        """Build settings from a TOML file with the names of :meth:`from_mapping`,
        dotted or as tables."""
        def flat(table: dict, prefix: str = "") -> dict:
            names = {}
            for name, value in table.items():
                nested = isinstance(value, dict) and name != "kafka_options"
                names |= flat(value, f"{prefix}{name}.") if nested else {prefix + name: value}
            return names

        with open(path, "rb") as file:
            return cls.from_mapping(flat(tomllib.load(file)))

    @classmethod
    def from_mapping(cls, conf: dict) -> "Settings":
        """Build settings from a flat mapping such as a parsed config file.

        Accepts the dotted names the job has always used
        (``kafka.inputtopic``, ``cache.expired.period`` ...) as well as the
        field names of this class.
        """
        aliases = {
            "kafka.inputtopic": "input_topic",
            "kafka.outputtopic": "output_topic",
            "kafka.consumer.broker-servers": "consumer_brokers",
            "kafka.producer.broker-servers": "producer_brokers",
            "cache.expired.period": "ttl_seconds",
            "cache.keys.maxsize": "max_keys",
        }
        known = {f for f in cls.__dataclass_fields__}
        values = {}
        for name, value in conf.items():
            name = aliases.get(name, name)
            if name in known:
                values[name] = value
        for name in ("ttl_seconds", "max_keys"):
            if name in values:
                values[name] = int(values[name])
        return cls(**values)
