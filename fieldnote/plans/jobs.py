"""Runnable jobs over a dataset folder.

Each job takes ``(spark, folder)``: it reads the feed's tables from the
folder, runs one plan with its working parameters, writes what the job
persists under the shared checkpoint folder (``spark.checkpoint.dir``) and
returns the result as a DataFrame. They are what a scheduler calls; the
functions they compose are the library's API.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldnote import schemas
from fieldnote.functions.documents import decode_document, encode_document
from fieldnote.functions.camel import camel_case_key
from fieldnote.functions.components import (keyed_components, pivot_components,
                                            project_components)
from fieldnote.functions.geometry import parse_spatial_extent
from fieldnote.functions.timecols import instant
from fieldnote.operators import capacity, contexts, messages
from fieldnote.plans import pipeline, readings, reports
from fieldnote.sources import files, storage, tables, topic

# Working parameters of the jobs.
TTL_SECONDS = 60
LIVE_AT = "2025-06-15T12:00:00Z"
LIVE_TTL_SECONDS = 86_400
CAP_KEYS = 20
EXPIRE_AT = "2025-06-01T00:00:00Z"
EXPIRE_TTL_SECONDS = 86_400
BACKFILL_RANGE = ("2025-06-10T00:00:00Z", "2025-06-12T00:00:00Z")
BACKFILL_TTL_SECONDS = 86_400
PEAK_TTL_SECONDS = 3_600
INTERVAL_SECONDS = 3_600
COVERAGE_TTL_SECONDS = 86_400
STORE_TTLS = [60, 3_600, 86_400]
STORE_CAPACITIES = [10, 100, 1_000]
REPAIR_WAIT_SECONDS = 86_400
DAILY_TTL_SECONDS = 86_400
DAILY_CONTEXT_CODE = "CROP"
SILENT_GAP_SECONDS = 259_200


# Reference SQL (DuckDB, over views named after the tables) stating what some
# jobs return; the tests compare the jobs with it.
PROJECT_OBSERVATIONS_SQL = """
SELECT seq, obsCode, valueUoM, value, id, integrationAccountRef, assetRef,
       coalesce(xMin, 0.0) AS xMin, coalesce(xMax, 0.0) AS xMax,
       coalesce(yMin, 0.0) AS yMin, coalesce(yMax, 0.0) AS yMax, phenTime
FROM obs_landing
"""

WRAP_PARENT_REF_SQL = """
SELECT seq, id, CASE WHEN parentCollectionRef IS NULL THEN NULL
                     ELSE [parentCollectionRef] END AS parentCollectionRef
FROM obs_landing
"""

EXPIRE_CONTEXT_SNAPSHOT_SQL = """
SELECT id, contextItems, written_ts FROM context_snapshot
WHERE TIMESTAMPTZ '2025-06-01 00:00:00+00' < written_ts + INTERVAL 86400 SECOND
"""

LOOKUP_CONTEXT_SQL = """
SELECT o.seq, o.id, o.parentCollectionRef, s.contextItems
FROM obs_landing o LEFT JOIN context_snapshot s ON o.parentCollectionRef = s.id
"""

PROJECT_COMPONENTS_SQL = """
SELECT seq, id, list_transform(codeComponents, lambda c: CASE WHEN c IS NULL THEN NULL ELSE
       {'componentCode': c.componentCode, 'selector': c.selector, 'value': c.value,
        'valueUoM': c.valueUoM} END) AS components
FROM obs_landing WHERE codeComponents IS NOT NULL
"""

VALIDATE_LANDING_COLLECTIONS_SQL = """
SELECT 'collection_landing' AS source, seq, 'invalid_collection' AS reason
FROM collection_landing
WHERE ObsCollection IS NULL
   OR len(list_filter(ObsCollection, lambda e: e IS NULL OR e.id IS NULL
                                        OR e.contextItems IS NULL)) > 0
"""


def _log(spark: SparkSession, folder: str) -> DataFrame:
    return tables.obs_log(spark, folder)


def _write_read(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


# Messages -------------------------------------------------------------------

def route_messages(spark, folder):
    return messages.route_messages(tables.spread(_log(spark, folder)))


def validate_messages(spark, folder):
    return messages.validate_messages(tables.spread(_log(spark, folder)))


def select_observations(spark, folder):
    return messages.select_observations(tables.spread(_log(spark, folder)))


def decode_observations(spark, folder):
    return messages.decode_observations(tables.spread(_log(spark, folder)))


def decode_collections(spark, folder):
    return messages.decode_collections(tables.spread(_log(spark, folder)))


def explode_collections(spark, folder):
    return messages.explode_collections(tables.spread(_log(spark, folder)))


def topic_source(spark, folder):
    """The stored log as the input topic's envelopes (seq, arrival_ts, value)."""
    return _log(spark, folder)


# Context table ----------------------------------------------------------------

def _writes(spark, folder):
    return messages.explode_collections(tables.spread(_log(spark, folder)))


def latest_contexts(spark, folder):
    return contexts.latest_contexts(_writes(spark, folder))


def live_contexts(spark, folder):
    return contexts.live_contexts(_writes(spark, folder), LIVE_AT, LIVE_TTL_SECONDS)


def cap_contexts(spark, folder):
    return contexts.cap_contexts(contexts.latest_contexts(_writes(spark, folder)), CAP_KEYS)


def context_versions(spark, folder):
    log = _log(spark, folder)
    buckets = pipeline.log_buckets(log)
    return contexts.context_versions(_writes(spark, folder), TTL_SECONDS, buckets)


def upsert_context_snapshot(spark, folder):
    """Merge the log's writes into the stored snapshot and commit the result
    as the next version of the snapshot table."""
    table = storage.table_dir(spark, "context_snapshot", folder)
    nxt = contexts.upsert_snapshot(tables.context_snapshot(spark, folder), _writes(spark, folder))
    storage.commit_table(nxt, table)
    return storage.read_committed(spark, table)


def expire_context_snapshot(spark, folder):
    """Drop expired rows of the stored snapshot and commit the result."""
    table = storage.table_dir(spark, "live_context_snapshot", folder)
    kept = contexts.expire_snapshot(tables.context_snapshot(spark, folder), EXPIRE_AT,
                                    EXPIRE_TTL_SECONDS)
    storage.commit_table(kept, table)
    return storage.read_committed(spark, table)


def context_snapshot_history(spark, folder):
    """Commit a version of the stored snapshot for every day of the log, and list which
    versions hold each write."""
    table = storage.table_dir(spark, "context_history", folder)
    changes, last = contexts.snapshot_changes(tables.context_snapshot(spark, folder), _writes(spark, folder))
    storage.commit_changes(changes, last, table)
    return contexts.version_ranges(*storage.read_changes(spark, table))


def size_context_store(spark, folder):
    """Lookups that would succeed, by lifetime and capacity of the context store."""
    log = _log(spark, folder)
    buckets = pipeline.log_buckets(log)
    keyed = _write_read(messages.keyed_messages(tables.spread(log), payload="ids").drop("items", "obs"),
                        storage.run_dir(spark, "store_size"))
    return capacity.store_outcomes(keyed, STORE_TTLS, STORE_CAPACITIES, buckets)


# Enrichment -------------------------------------------------------------------

def enrich_asof(spark, folder):
    return pipeline.enrich_asof(_log(spark, folder), TTL_SECONDS)


def process_messages(spark, folder):
    """The batch job: documents of the whole log, written as a table."""
    docs = pipeline.process_messages(_log(spark, folder), TTL_SECONDS)
    return _write_read(docs, storage.run_dir(spark, "documents"))


def process_messages_lon_lat(spark, folder):
    docs = pipeline.process_messages(_log(spark, folder), TTL_SECONDS, axis_order="lon_lat")
    return _write_read(docs, storage.run_dir(spark, "documents_lon_lat"))


def process_messages_incremental(spark, folder):
    """Continue from the stored snapshot: documents of the log, and the next
    snapshot committed as the next version of its table."""
    snapshot = tables.context_snapshot(spark, folder)
    log = _log(spark, folder)
    run = storage.run_dir(spark, "incremental")
    docs = pipeline.process_messages(log, TTL_SECONDS,
                                     before=contexts.snapshot_writes(snapshot))
    out = _write_read(docs, f"{run}/documents")
    storage.commit_table(contexts.upsert_snapshot(snapshot, _writes(spark, folder)),
                         storage.table_dir(spark, "next_context_snapshot", folder))
    return out


def repair_missing_context(spark, folder):
    """Corrected documents for observations whose context came later, also written as
    records for the output topic."""
    run = storage.run_dir(spark, "repairs")
    repaired = _write_read(pipeline.repair_missing_context(_log(spark, folder), TTL_SECONDS, REPAIR_WAIT_SECONDS),
                           f"{run}/documents")
    topic.records_of_texts(files.encoded(repaired)).write.parquet(f"{run}/records")
    return repaired


def backfill_time_range(spark, folder):
    """Documents of the observations that arrived in the range, as the full
    run gives them, committed as the next version of the range's table."""
    t0, t1 = BACKFILL_RANGE
    in_range = (F.col("arrival_ts") >= instant(t0)) & (F.col("arrival_ts") < instant(t1))
    part = pipeline.process_messages(_log(spark, folder), BACKFILL_TTL_SECONDS, readings=in_range)
    name = f"range={t0[:10]}_{t1[:10]}"
    table = f"{storage.table_dir(spark, 'backfill', folder)}/{name}"
    storage.commit_table(part, table)
    return storage.read_committed(spark, table)


def encode_documents(spark, folder):
    docs = pipeline.process_messages(_log(spark, folder), TTL_SECONDS)
    return docs.select("seq", encode_document(F.struct(*[F.col(c) for c in
                                                         schemas.DOCUMENT_COLUMNS]))
                       .alias("value"))


def decode_documents(spark, folder):
    encoded = encode_documents(spark, folder)
    return encoded.select("seq", decode_document(F.col("value")).alias("d")).select("seq", "d.*")


def topic_sink(spark, folder):
    """The records written to the output topic: one document text each."""
    return encode_documents(spark, folder).select("value")


def replay_messages(spark, folder):
    """Backfill from stored envelope files: typed documents and JSON lines."""
    run = storage.run_dir(spark, "replay")
    log = files.read_envelopes(spark, tables.table_path(folder, "obs_log"), "parquet")
    docs = pipeline.process_messages(log, TTL_SECONDS)
    files.write_documents(docs, f"{run}/documents", f"{run}/json")
    return spark.read.parquet(f"{run}/documents")


def process_messages_quarantine(spark, folder):
    """Documents as process_messages, plus the quarantine table of rejects."""
    from fieldnote.plans import modes
    run = storage.run_dir(spark, "quarantine")
    return modes.run_quarantine(_log(spark, folder), TTL_SECONDS, f"{run}/documents",
                                f"{run}/quarantine")


def process_messages_strict(spark, folder):
    """The first invalid message stops the job; returns it, or no row."""
    from fieldnote.plans import modes
    run = storage.run_dir(spark, "strict")
    return modes.run_strict(_log(spark, folder), TTL_SECONDS, f"{run}/documents")


# Readings ---------------------------------------------------------------------

def publish_readings(spark, folder):
    """The readings table, written anew."""
    return _write_read(readings.publish_readings(_log(spark, folder), TTL_SECONDS), storage.run_dir(spark, "readings"))


def daily_readings(spark, folder):
    typed = readings.publish_readings(_log(spark, folder), DAILY_TTL_SECONDS)
    return readings.daily_readings(typed, DAILY_CONTEXT_CODE)


def silent_devices(spark, folder):
    return readings.silent_devices(_log(spark, folder), SILENT_GAP_SECONDS)


# Typed landing drops ------------------------------------------------------------

def project_observations(spark, folder):
    land = tables.obs_landing(spark, folder)
    cols = [F.coalesce(F.col(c), F.lit(0.0)).alias(c) if c in schemas.BOX_FIELDS else F.col(c)
            for c in schemas.SCALAR_FIELDS]
    return land.select("seq", *cols)


def project_components_job(spark, folder):
    land = tables.obs_landing(spark, folder)
    return land.where(F.col("codeComponents").isNotNull()).select(
        "seq", "id", project_components(F.col("codeComponents")).alias("components"))


def pivot_components_job(spark, folder):
    land = tables.obs_landing(spark, folder)
    cc = F.col("codeComponents")
    ok = cc.isNotNull() & F.forall(cc, lambda c: c.isNotNull() & c["componentType"].isNotNull())
    keyed = land.where(ok).select("seq", "id", keyed_components(cc).alias("_keyed"))
    return keyed.select("seq", "id", pivot_components(keyed=F.col("_keyed")).alias("components"))


def wrap_parent_ref(spark, folder):
    land = tables.obs_landing(spark, folder)
    ref = F.col("parentCollectionRef")
    return land.select("seq", "id", F.when(ref.isNotNull(), F.array(ref)).alias(
        "parentCollectionRef"))


def camel_case_keys(spark, folder):
    land = tables.obs_landing(spark, folder)
    types = land.select(F.explode("codeComponents").alias("c")).select(
        F.col("c.componentType").alias("component_type")).where(
        F.col("component_type").isNotNull()).distinct()
    return types.select("component_type", camel_case_key(F.col("component_type")).alias("key"))


def parse_spatial_extent_job(spark, folder):
    land = tables.obs_landing(spark, folder)
    return land.select("seq", "id", parse_spatial_extent(F.col("spatialExtent")).alias(
        "spatialExtent"))


def parse_spatial_extent_lon_lat(spark, folder):
    land = tables.obs_landing(spark, folder)
    return land.select("seq", "id", parse_spatial_extent(F.col("spatialExtent"), "lon_lat")
                       .alias("spatialExtent"))


def lookup_context(spark, folder):
    return pipeline.lookup_context(tables.obs_landing(spark, folder),
                                   tables.context_snapshot(spark, folder))


def transform_observations(spark, folder):
    return pipeline.transform_observations(tables.obs_landing(spark, folder),
                                           tables.context_snapshot(spark, folder))


def process_landing(spark, folder):
    return pipeline.process_landing(tables.obs_landing(spark, folder),
                                    tables.collection_landing(spark, folder), TTL_SECONDS)


def validate_landing(spark, folder):
    from fieldnote.plans import modes
    return modes.validate_landing(tables.obs_landing(spark, folder),
                                  tables.collection_landing(spark, folder))


# Reports --------------------------------------------------------------------------

def message_counts(spark, folder):
    return reports.message_counts(_log(spark, folder))


def interval_counts(spark, folder):
    return reports.interval_counts(_log(spark, folder), INTERVAL_SECONDS)


def reject_summary(spark, folder):
    return reports.reject_summary(_log(spark, folder))


def enrichment_coverage(spark, folder):
    return reports.enrichment_coverage(_log(spark, folder), COVERAGE_TTL_SECONDS)


def orphan_observations(spark, folder):
    return reports.orphan_observations(_log(spark, folder))


def expired_lookups(spark, folder):
    return reports.expired_lookups(_log(spark, folder), TTL_SECONDS)


def context_usage(spark, folder):
    return reports.context_usage(_log(spark, folder), TTL_SECONDS)


def unreferenced_contexts(spark, folder):
    return reports.unreferenced_contexts(_log(spark, folder), TTL_SECONDS)


def peak_live_contexts(spark, folder):
    slices = reports.time_slices(_log(spark, folder))
    # The report reads the writes several times, so they are stored: the log is parsed once.
    writes = _write_read(_writes(spark, folder).drop("contextItems"), storage.run_dir(spark, "context_writes"))
    return reports.peak_live_contexts(writes, PEAK_TTL_SECONDS, buckets=slices)


def redelivered_messages(spark, folder):
    return reports.redelivered_messages(tables.spread(_log(spark, folder)))


def component_type_catalog(spark, folder):
    return reports.component_type_catalog(_log(spark, folder))


def component_key_collisions(spark, folder):
    return reports.component_key_collisions(_log(spark, folder))


def distinct_collections_approx(spark, folder):
    return reports.distinct_collections_approx(_log(spark, folder))


def document_keys(spark, folder):
    docs = pipeline.process_messages(_log(spark, folder), TTL_SECONDS)
    return reports.document_keys(docs)
