"""The running job as a service that is started from a settings file.

    python -m fieldnote.streaming.service job.toml

The job follows the input topic, or a folder of recorded topic files, and runs the
batch plan on every micro-batch. Context written earlier comes from a store that
holds the writes that can still serve an observation; expired ones are freed after
each micro-batch. Every version of the store belongs to one micro-batch, so a batch
that is run again after a failure meets the same context and gives the same
documents. An id that many messages cite is split by ranges of the order, as in a
batch run.

A topic with several partitions is ordered by record time, partition and offset.
Partitions may run ahead of each other by ``lateness_seconds``: for so long the store
keeps the writes that later ones replaced, so that a late record still meets the
context of its time.
"""

from __future__ import annotations

import sys

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fieldnote.config import Settings
from fieldnote.functions.timecols import MICROS
from fieldnote.operators import messages
from fieldnote.operators.asof import DEFAULT_BUCKET_ROWS, buckets_over
from fieldnote.plans import pipeline
from fieldnote.sources import storage, topic
from fieldnote.sources.files import encoded
from fieldnote.streaming.jobs import CounterGauges

STORED = ["key", "seq", "pos", "arrival_ts", "items"]


class BadMessage(RuntimeError):
    """The job met a message that it cannot process."""

    def __init__(self, seq, reason: str):
        super().__init__(f"cannot process message {seq}: {reason}")
        self.seq, self.reason = seq, reason


class Service:
    """One run of the job. ``gauges`` counts what it processed."""

    def __init__(self, spark: SparkSession, settings: Settings, bucket_rows: int = DEFAULT_BUCKET_ROWS):
        if not settings.checkpoint:
            raise ValueError("the job needs a checkpoint folder")
        self.spark, self.settings, self.bucket_rows = spark, settings, bucket_rows
        self.gauges = CounterGauges(settings)
        self.bad_message: BadMessage | None = None
        self._stores: list[str] = []

    def start(self) -> StreamingQuery:
        s = self.settings
        if s.input_folder:
            records = self.spark.readStream.schema(topic.RECORD).parquet(s.input_folder)
        else:
            records = topic.read_topic(self.spark, s)
        writer = (topic.envelope_of_records(records, s.partitions).writeStream.queryName(s.job_name)
                  .foreachBatch(self.process).option("checkpointLocation", f"{s.checkpoint}/progress"))
        return (writer.trigger(availableNow=True) if s.available_now else writer).start()

    def run(self) -> None:
        """Run until the stream ends; :class:`BadMessage` if a message stopped it."""
        try:
            self.start().awaitTermination()
        except StreamingQueryException:
            if self.bad_message:
                raise self.bad_message
            raise

    def process(self, batch: DataFrame, batch_id: int) -> None:
        s = self.settings
        decoded = messages.decoded_messages(batch).persist()
        try:
            valid = F.col("reason").isNull()
            facts = decoded.agg(
                F.count_if(valid & (F.col("kind") == "observation")).alias("transformed"),
                F.count_if(valid & (F.col("kind") == "collection")).alias("cached"),
                F.min(F.when(~valid, F.struct("seq", "reason"))).alias("bad"), F.max("arrival_ts").alias("latest"),
                F.min("seq").alias("low"), F.max("seq").alias("high"), F.count("*").alias("rows")).first()
            if facts.bad and s.on_error == "fail":
                self.bad_message = BadMessage(*facts.bad)
                raise self.bad_message
            keyed = self._with_held_context(messages.keyed_units(decoded), batch_id)
            buckets = buckets_over(facts.low, facts.high, facts.rows, self.bucket_rows)
            docs = pipeline.documents_of(pipeline.enrich(keyed, s.ttl_seconds, buckets), s.axis_order)
            self._emit(topic.records_of_texts(encoded(docs)), batch_id)
            if s.quarantine_folder:
                rejects = decoded.where(~valid).select("seq", "arrival_ts", F.col("rejected").alias("value"), "reason")
                rejects.write.mode("overwrite").parquet(f"{s.quarantine_folder}/batch={batch_id}")
            self._hold_context(keyed.where("is_write"), F.lit(facts.latest), batch_id)
            self.gauges.add(facts.transformed, facts.cached)
        finally:
            decoded.unpersist()

    def _emit(self, records: DataFrame, batch_id: int) -> None:
        if self.settings.output_folder:
            records.write.mode("overwrite").parquet(f"{self.settings.output_folder}/batch={batch_id}")
        else:
            topic.write_records(records, self.settings)

    def _store(self, batch_id: int) -> str:
        return f"{self.settings.checkpoint}/context/batch={batch_id}"

    def _with_held_context(self, keyed: DataFrame, batch_id: int) -> DataFrame:
        if batch_id == 0:
            return keyed
        store = self._store(batch_id - 1)
        if not storage.is_committed(self.spark, store):
            raise FileNotFoundError(f"the context of the micro-batch before is missing: {store}")
        held = self.spark.read.schema(keyed.select(STORED).schema).parquet(store).withColumn("is_write", F.lit(True))
        return keyed.unionByName(held, allowMissingColumns=True)

    def _hold_context(self, writes: DataFrame, latest, batch_id: int) -> None:
        """Store the writes that an observation to come can still ask for: those of an
        id from its first unexpired one on, as an expired write hides all before it."""
        lifetime = (self.settings.ttl_seconds + self.settings.lateness_seconds) * MICROS
        alive = F.unix_micros("arrival_ts") + lifetime > F.unix_micros(latest)
        place = F.struct("seq", "pos")
        first = F.min(F.when(alive, place)).over(Window.partitionBy("key"))
        kept = writes.withColumn("_first", first).where(place >= F.col("_first")).select(STORED)
        storage.commit_folder(kept, self._store(batch_id))
        self._stores.append(self._store(batch_id))
        while len(self._stores) > 2:  # the version before may be asked for again
            storage.discard(self.spark, self._stores.pop(0))


def run_file(spark: SparkSession, path: str) -> Service:
    """Run the job that the settings file ``path`` describes; returns it with its counts."""
    service = Service(spark, Settings.from_file(path))
    service.run()
    return service


def main(arguments: list[str]) -> None:
    if len(arguments) != 1:
        raise SystemExit("usage: python -m fieldnote.streaming.service SETTINGS.toml")
    run_file(SparkSession.builder.appName("fieldnote").getOrCreate(), arguments[0])


if __name__ == "__main__":
    main(sys.argv[1:])
