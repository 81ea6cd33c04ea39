"""Streaming enrichment with a bounded context store.

The store keeps at most ``max_keys`` ids: the ones written last. Each
micro-batch is enriched by the batch as-of plan with the store as the writes
made before it; afterwards the batch's writes are merged into the store,
which is cut back to the ``max_keys`` most recent ids and committed as the
version of that batch. A replayed batch reads the previous version again,
so its output and the store are the same as the first time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldnote.config import Settings
from fieldnote.operators import contexts, messages
from fieldnote.plans import pipeline
from fieldnote.sources import storage

STORE_COLUMNS = "id string, contextItems array<struct<code:string,value:string>>, " \
                "seq bigint, pos int, arrival_ts timestamp"


def enrich_batch(batch: DataFrame, store: DataFrame, settings: Settings):
    """(enrich_asof rows of the batch, the next store)."""
    before = store.select("id", "seq", "pos", "arrival_ts", "contextItems")
    e = pipeline.enriched_log(batch, settings.ttl_seconds, payload="ids", before=before)
    used = F.col("live")
    rows = e.select(
        "seq", F.col("obs.id").alias("id"),
        F.col("obs.parentCollectionRef").alias("parentCollectionRef"),
        F.when(used, F.col("context.items")).alias("contextItems"),
        F.when(used, F.col("context.seq")).alias("context_seq"),
        F.when(used, F.col("context.pos")).alias("context_pos"),
        F.when(used, F.col("context.arrival_ts")).alias("context_arrival_ts"))
    writes = messages.explode_collections(batch).unionByName(
        store.select("seq", "pos", "id", "contextItems", "arrival_ts"))
    latest = contexts.latest_contexts(writes)
    return rows, contexts.cap_contexts(latest, settings.max_keys)


def start_capped_enrich(envelopes: DataFrame, settings: Settings, out: str, store: str,
                        checkpoint: str, available_now: bool = True):
    spark = envelopes.sparkSession

    def run(batch: DataFrame, batch_id: int) -> None:
        previous = f"{store}/batch={batch_id - 1}"
        if batch_id > 0:
            if not storage.is_committed(spark, previous):
                raise FileNotFoundError(f"the context store of the batch before is missing: {previous}")
            current = spark.read.parquet(previous)
        else:
            current = spark.createDataFrame([], STORE_COLUMNS)
        batch.persist()
        try:
            rows, nxt = enrich_batch(batch, current, settings)
            rows.write.mode("overwrite").parquet(f"{out}/batch={batch_id}")
            storage.commit_folder(nxt, f"{store}/batch={batch_id}")
        finally:
            batch.unpersist()

    writer = envelopes.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
