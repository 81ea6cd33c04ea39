"""Streaming jobs: the running enrichment, its counters and its sinks.

Sources are a Kafka topic (``sources.topic``) or a folder of envelope files;
both give ``seq, arrival_ts, value``. The plan is the batch plan with the
as-of lookup replaced by keyed state (``streaming.state``): context written
in one micro-batch serves observations of later ones, and a checkpoint keeps
offsets and state across restarts. Streams use no watermark: the job never
drops, holds back or corrects a late message.
"""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

from fieldnote import schemas
from fieldnote.config import Settings
from fieldnote.functions.timecols import MICROS, window_start
from fieldnote.operators import messages
from fieldnote.plans.pipeline import documents
from fieldnote.streaming.state import stateful_lookup

IDS = "struct<id:string,parentCollectionRef:string>"


def counted(parsed: DataFrame, name: str) -> DataFrame:
    """Attach the two message counters to a parsed stream as observed
    metrics named ``name``: one per valid message, before any explode."""
    valid = F.col("reason").isNull()
    return parsed.observe(
        name,
        F.count_if(valid & (F.col("kind") == "observation")).alias("transformed_count"),
        F.count_if(valid & (F.col("kind") == "collection")).alias("cache_count"))


def lookup_stream(envelopes: DataFrame, ttl_seconds: int, payload: str = "observation",
                  clock: str = "arrival", counters: str | None = None,
                  strict: bool = False) -> DataFrame:
    """Observations of a stream with their context: ``seq, arrival_ts, obs,
    context (seq, pos, arrival_ts, items) and live``. With ``strict``, a
    message that cannot be processed fails the stream."""
    parsed = messages.parse_messages(envelopes, keep_internal=True)
    if strict:
        failure = F.raise_error(F.concat(F.lit("cannot process message "), "seq", F.lit(": "), "reason"))
        parsed = parsed.withColumn("reason", F.when(F.col("reason").isNotNull(), failure.cast("string")))
    if counters:
        parsed = counted(parsed, counters)
    keyed = messages.keyed_from_parsed(parsed, payload)
    obs_type = schemas.OBSERVATION.simpleString() if payload == "observation" else IDS
    return lookup_keyed(keyed, ttl_seconds, obs_type, clock)


def lookup_keyed(keyed: DataFrame, ttl_seconds: int, obs_type: str,
                 clock: str = "arrival") -> DataFrame:
    """:func:`lookup_stream` of an already keyed stream (see
    ``operators.messages.keyed_messages``)."""
    flat = keyed.select(
        "key", "seq", F.col("pos").cast("long").alias("pos"),
        F.unix_micros("arrival_ts").alias("ts_us"), "is_write",
        F.to_json("items").alias("items"), F.to_json("obs").alias("payload"))
    looked = stateful_lookup(flat, clock)
    ttl = int(ttl_seconds) * MICROS
    if clock == "arrival":
        live = F.col("ts_us") < F.col("ctx_ts_us") + F.lit(ttl)
    else:
        live = F.col("now_ms") * F.lit(1000) < F.col("ctx_ts_us") + F.lit(ttl)
    context = F.when(F.col("ctx_seq").isNotNull(), F.struct(
        F.col("ctx_seq").alias("seq"), F.col("ctx_pos").cast("int").alias("pos"),
        F.timestamp_micros("ctx_ts_us").alias("arrival_ts"),
        F.from_json("ctx_items", schemas.CONTEXT_ITEMS).alias("items")))
    return looked.select(
        "seq", F.timestamp_micros("ts_us").alias("arrival_ts"),
        F.from_json("payload", obs_type).alias("obs"), context.alias("context"),
        F.coalesce(live, F.lit(False)).alias("live"))


def enrich_stream(envelopes: DataFrame, ttl_seconds: int, clock: str = "arrival") -> DataFrame:
    """The stream form of ``enrich_asof``."""
    e = lookup_stream(envelopes, ttl_seconds, payload="ids", clock=clock)
    used = F.col("live")
    return e.select(
        "seq", F.col("obs.id").alias("id"),
        F.col("obs.parentCollectionRef").alias("parentCollectionRef"),
        F.when(used, F.col("context.items")).alias("contextItems"),
        F.when(used, F.col("context.seq")).alias("context_seq"),
        F.when(used, F.col("context.pos")).alias("context_pos"),
        F.when(used, F.col("context.arrival_ts")).alias("context_arrival_ts"))


def document_stream(envelopes: DataFrame, settings: Settings,
                    counters: str | None = None, strict: bool = False) -> DataFrame:
    """The stream form of ``process_messages``."""
    e = lookup_stream(envelopes, settings.ttl_seconds, counters=counters, strict=strict)
    context = F.when(F.col("live"), F.col("context.items"))
    return documents(e, "obs", context, settings.axis_order)


def reject_stream(envelopes: DataFrame) -> DataFrame:
    """Messages of a stream that cannot be processed, with their reason."""
    p = messages.parse_messages(envelopes).select("seq", "arrival_ts", "value", "reason")
    return messages.keep_rows(p, F.col("reason").isNotNull())


def interval_count_stream(envelopes: DataFrame, width_seconds: int) -> DataFrame:
    """Both counters per arrival-time window, as a streaming aggregation.

    No watermark is set, so no late row is dropped; the state holds one row
    per window, which grows with the time span, not with the data.
    """
    p = messages.parse_messages(envelopes).select("arrival_ts", "kind", "reason")
    valid = messages.keep_rows(p, F.col("reason").isNull())
    return valid.groupBy(window_start(F.col("arrival_ts"), width_seconds).alias(
        "window_start")).agg(
        F.count_if(F.col("kind") == "observation").alias("transformed_count"),
        F.count_if(F.col("kind") == "collection").alias("cache_count"))


def start_files(df: DataFrame, path: str, checkpoint: str, fmt: str = "parquet",
                available_now: bool = True, name: str | None = None) -> StreamingQuery:
    """Write a stream to a file sink (exactly once, through its own log)."""
    writer = (df.writeStream.format(fmt).option("path", path)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def start_job(envelopes: DataFrame, settings: Settings, documents: str | None,
              quarantine: str | None, checkpoint: str, sink: str = "files",
              available_now: bool = True) -> list[StreamingQuery]:
    """The running job: documents to the output (a Kafka topic, or JSON text
    files standing in for it), rejects with their reason to the quarantine
    folder, and the two counters as observed metrics named after the job.

    Documents and rejects are two queries with their own checkpoints under
    ``checkpoint``; file sinks write every record exactly once, the Kafka
    sink at least once. Without a ``quarantine`` folder, ``settings.on_error``
    decides: ``"fail"`` stops the job at a message that cannot be processed,
    any other value leaves such messages out.
    """
    from fieldnote.sources.files import encoded
    from fieldnote.sources.topic import stream_to_topic

    strict = quarantine is None and settings.on_error == "fail"
    docs = encoded(document_stream(envelopes, settings, counters=settings.job_name, strict=strict))
    if sink == "kafka":
        doc_query = stream_to_topic(docs.select("value"), settings, f"{checkpoint}/documents",
                                    available_now)
    else:
        doc_query = start_files(docs.select("value"), documents, f"{checkpoint}/documents",
                                fmt="text", available_now=available_now,
                                name=settings.job_name)
    if quarantine is None:
        return [doc_query]
    rejects = start_files(reject_stream(envelopes), quarantine, f"{checkpoint}/quarantine",
                          available_now=available_now)
    return [doc_query, rejects]


class CounterGauges(StreamingQueryListener):
    """The job's two counters as gauges: each micro-batch adds its observed
    counts, and reading a gauge returns the count since the previous read
    and resets it."""

    def __init__(self, settings: Settings):
        self.settings = settings
        self._lock = threading.Lock()
        self._since_read = {settings.transformed_counter: 0, settings.cache_counter: 0}
        self.total = {settings.transformed_counter: 0, settings.cache_counter: 0}
        self._ended = set()
        self._change = threading.Condition()

    def onQueryStarted(self, event):
        pass

    def onQueryProgress(self, event):
        metrics = event.progress.observedMetrics.get(self.settings.job_name)
        if metrics is None:
            return
        self.add(int(metrics["transformed_count"]), int(metrics["cache_count"]))

    def add(self, transformed: int, cached: int) -> None:
        """Count the observations and collection messages of one micro-batch."""
        with self._lock:
            for name, n in ((self.settings.transformed_counter, transformed),
                            (self.settings.cache_counter, cached)):
                self._since_read[name] += n
                self.total[name] += n

    def onQueryIdle(self, event):
        pass

    def onQueryTerminated(self, event):
        with self._change:
            self._ended.add(str(event.runId))
            self._change.notify_all()

    def wait(self, queries: list[StreamingQuery], seconds: float = 300) -> None:
        """Wait until every event of the ended ``queries`` has been counted."""
        with self._change:
            if not self._change.wait_for(lambda: {str(q.runId) for q in queries} <= self._ended, seconds):
                raise TimeoutError(f"the end of a stream was not reported within {seconds} s")

    def read(self, name: str) -> int:
        """The gauge value: the count since the last read, which is reset."""
        with self._lock:
            value = self._since_read[name]
            self._since_read[name] = 0
            return value
