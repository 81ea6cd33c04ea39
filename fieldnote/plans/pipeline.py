"""The batch pipeline: a bounded message log to enriched documents.

``process_messages`` is the whole job in one plan: scan, parse and validate
every message once, explode valid messages into context writes and
observations, run the as-of lookup on the collection id (one shuffle, split
by seq range so a hot id does not land in one task), keep the observations
and project their documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldnote import schemas
from fieldnote.functions.components import document_components, keyed_components
from fieldnote.functions.geometry import parse_spatial_extent
from fieldnote.functions.timecols import alive
from fieldnote.operators import messages
from fieldnote.operators.asof import DEFAULT_BUCKET_ROWS, Buckets, latest_write, next_write, plan_buckets
from fieldnote.sources.tables import spread


def document_columns(obs: Column, context: Column, axis_order: str = "lat_lon",
                     comps: Column | None = None) -> list[Column]:
    """The document columns (after ``seq, arrival_ts``) of a typed observation
    struct ``obs`` and its context items. ``comps`` may hold the document
    components computed beforehand (see :func:`documents`)."""
    if comps is None:
        comps = document_components(obs["codeComponents"])
    box = [F.coalesce(obs[n], F.lit(0.0)).alias(n) for n in schemas.BOX_FIELDS]
    return [
        F.when(~F.map_contains_key(comps, F.lit("obsCode")), obs["obsCode"]).alias("obsCode"),
        comps.alias("components"),
        context.alias("contextItems"),
        obs["valueUoM"].alias("valueUoM"),
        obs["value"].alias("value"),
        obs["id"].alias("id"),
        F.when(obs["parentCollectionRef"].isNotNull(),
               F.array(obs["parentCollectionRef"])).alias("parentCollectionRef"),
        obs["integrationAccountRef"].alias("integrationAccountRef"),
        obs["assetRef"].alias("assetRef"),
        *box,
        obs["phenTime"].alias("phenTime"),
        parse_spatial_extent(obs["spatialExtent"], axis_order).alias("spatialExtent"),
    ]


def enrich_all(keyed: DataFrame, ttl_seconds: int, buckets: Buckets | None = None
               ) -> DataFrame:
    """Every row of ``keyed`` with ``context``: the latest earlier write of
    its key (``seq, pos, arrival_ts, items``), and ``live``, true when the
    row arrived before that write expired."""
    with_write = latest_write(keyed, ["arrival_ts", "items"], buckets, out="context")
    return with_write.withColumn("live", F.coalesce(
        alive(F.col("context.arrival_ts"), F.col("arrival_ts"), ttl_seconds), F.lit(False)))


def enrich(keyed: DataFrame, ttl_seconds: int, buckets: Buckets | None = None) -> DataFrame:
    """The observation rows of :func:`enrich_all`."""
    return enrich_all(keyed, ttl_seconds, buckets).where(~F.col("is_write"))


def log_buckets(log: DataFrame, bucket_rows: int = DEFAULT_BUCKET_ROWS) -> Buckets:
    return plan_buckets(log.select("seq"), bucket_rows)


def enriched_log(log: DataFrame, ttl_seconds: int = 60, *, payload: str = "observation",
                 bucket_rows: int = DEFAULT_BUCKET_ROWS, before: DataFrame | None = None,
                 writes_too: bool = False, readings: Column | None = None) -> DataFrame:
    """Valid observations of a log with their as-of context.

    ``before`` optionally holds writes made before the log (a context
    snapshot as ``id, seq, pos, arrival_ts, contextItems``). With
    ``writes_too`` the write rows are kept as well (``is_write`` true).
    ``readings`` says which observations are wanted; the others are dropped
    before the shuffle, while every write still counts.
    """
    buckets = log_buckets(log, bucket_rows)
    keyed = messages.keyed_messages(spread(log), payload=payload)
    if readings is not None:
        keyed = keyed.where(F.col("is_write") | readings)
    if before is not None:
        keyed = keyed.unionByName(before.select(
            F.col("id").alias("key"), "seq", "pos", "arrival_ts", F.lit(True).alias("is_write"),
            F.col("contextItems").alias("items"),
            F.lit(None).cast(keyed.schema["obs"].dataType).alias("obs")))
    if writes_too:
        return enrich_all(keyed, ttl_seconds, buckets)
    return enrich(keyed, ttl_seconds, buckets)


def documents(rows: DataFrame, obs: str, context: Column, axis_order: str = "lat_lon",
              keep: tuple[str, ...] = ()) -> DataFrame:
    """Document rows from rows holding a typed observation struct ``obs``, followed by
    the columns to ``keep``.

    The component keys are computed once per row in their own projection,
    then deduplicated and mapped; the last projection assembles the fields.
    """
    keyed = rows.select("seq", "arrival_ts", *keep, F.col(obs).alias("_obs"), context.alias("_ctx"),
                        keyed_components(F.col(obs)["codeComponents"]).alias("_keyed"))
    mapped = keyed.select("seq", "arrival_ts", *keep, "_obs", "_ctx",
                          document_components(keyed=F.col("_keyed")).alias("_comps"))
    return mapped.select("seq", "arrival_ts", *document_columns(
        F.col("_obs"), F.col("_ctx"), axis_order, comps=F.col("_comps")), *keep)


def documents_of(enriched: DataFrame, axis_order: str = "lat_lon") -> DataFrame:
    context = F.when(F.col("live"), F.col("context.items"))
    return documents(enriched, "obs", context, axis_order)


def process_messages(log: DataFrame, ttl_seconds: int = 60, axis_order: str = "lat_lon",
                     bucket_rows: int = DEFAULT_BUCKET_ROWS,
                     before: DataFrame | None = None, readings: Column | None = None) -> DataFrame:
    """One document per valid observation message, with the context in force
    at its arrival. Invalid messages give nothing and write nothing.
    ``before`` and ``readings`` are those of :func:`enriched_log`."""
    return documents_of(enriched_log(log, ttl_seconds, bucket_rows=bucket_rows, before=before,
                                     readings=readings), axis_order)


def repair_missing_context(log: DataFrame, ttl_seconds: int, wait_seconds: int, axis_order: str = "lat_lon",
                           bucket_rows: int = DEFAULT_BUCKET_ROWS) -> DataFrame:
    """Corrected documents of observations that went out without context, from the
    next collection message that writes their parent, named by ``context_seq``. It
    must arrive less than ``wait_seconds`` after the observation; later messages are
    not considered."""
    rows = enriched_log(log, ttl_seconds, bucket_rows=bucket_rows, writes_too=True)
    # Of the entries that one message holds for an id, the last one counts: it comes first here.
    turned = rows.withColumn("pos", -F.col("pos"))
    found = next_write(turned, ["arrival_ts", "items"], log_buckets(log, bucket_rows), out="later")
    late = found.where(~F.col("is_write") & ~F.col("live") & alive(
        F.col("arrival_ts"), F.col("later.arrival_ts"), wait_seconds)).withColumn("context_seq", F.col("later.seq"))
    return documents(late, "obs", F.col("later.items"), axis_order, keep=("context_seq",))


def enrich_asof(log: DataFrame, ttl_seconds: int = 60,
                bucket_rows: int = DEFAULT_BUCKET_ROWS) -> DataFrame:
    """Each valid observation with the write it used: ``seq, id,
    parentCollectionRef, contextItems, context_seq, context_pos,
    context_arrival_ts`` (all four null on a miss or an expired write)."""
    e = enriched_log(log, ttl_seconds, payload="ids", bucket_rows=bucket_rows)
    used = F.col("live")
    return e.select(
        "seq", F.col("obs.id").alias("id"), F.col("obs.parentCollectionRef").alias(
            "parentCollectionRef"),
        F.when(used, F.col("context.items")).alias("contextItems"),
        F.when(used, F.col("context.seq")).alias("context_seq"),
        F.when(used, F.col("context.pos")).alias("context_pos"),
        F.when(used, F.col("context.arrival_ts")).alias("context_arrival_ts"))


# Typed landing drops ---------------------------------------------------------

def landing_observation_valid() -> Column:
    """A typed observation row can be processed: components present with
    types, a parent reference and a valid point."""
    from fieldnote.functions.geometry import spatial_extent_valid
    cc = F.col("codeComponents")
    return (cc.isNotNull() & F.forall(cc, lambda c: c.isNotNull() & c["componentType"].isNotNull())
            & F.col("parentCollectionRef").isNotNull()
            & spatial_extent_valid(F.col("spatialExtent")))


def landing_collection_valid() -> Column:
    oc = F.col("ObsCollection")
    return oc.isNotNull() & F.forall(oc, lambda e: e.isNotNull() & e["id"].isNotNull()
                                     & e["contextItems"].isNotNull())


def _obs_struct() -> Column:
    return F.struct(*[F.col(n).alias(n) for n, _ in schemas.OBSERVATION_FIELDS])


def lookup_context(landing: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Each typed observation with the snapshot's items for its exact parent id.

    The snapshot holds one row per collection id; the join is a plain
    equi-join that Catalyst and adaptive execution plan (a broadcast when the
    measured snapshot is small, a shuffle join otherwise).
    """
    ctx = snapshot.select(F.col("id").alias("_ctx_id"), F.col("contextItems"))
    return landing.select("seq", "id", "parentCollectionRef").join(
        ctx, F.col("parentCollectionRef") == F.col("_ctx_id"), "left").drop("_ctx_id")


def transform_observations(landing: DataFrame, snapshot: DataFrame,
                           axis_order: str = "lat_lon") -> DataFrame:
    """Documents of the valid typed observations, with the snapshot's
    context for their parent and no time or expiry."""
    valid = landing.where(landing_observation_valid())
    ctx = snapshot.select(F.col("id").alias("_ctx_id"), F.col("contextItems").alias("_items"))
    joined = valid.join(ctx, F.col("parentCollectionRef") == F.col("_ctx_id"), "left")
    rows = joined.select("seq", "arrival_ts", _obs_struct().alias("obs"), "_items")
    return documents(rows, "obs", F.col("_items"), axis_order)


def landing_keyed(obs_landing: DataFrame, collection_landing: DataFrame) -> DataFrame:
    """The typed drops as one keyed feed (as :func:`messages.keyed_messages`)."""
    obs = obs_landing.where(landing_observation_valid()).select(
        F.col("parentCollectionRef").alias("key"), "seq", F.lit(0).alias("pos"), "arrival_ts",
        F.lit(False).alias("is_write"),
        F.lit(None).cast(schemas.CONTEXT_ITEMS).alias("items"), _obs_struct().alias("obs"))
    coll = collection_landing.where(landing_collection_valid()).select(
        "seq", "arrival_ts", F.posexplode("ObsCollection").alias("pos", "e"))
    writes = coll.select(
        F.col("e.id").alias("key"), "seq", F.col("pos").cast("int").alias("pos"), "arrival_ts",
        F.lit(True).alias("is_write"), F.col("e.contextItems").alias("items"),
        F.lit(None).cast(schemas.OBSERVATION).alias("obs"))
    return obs.unionByName(writes)


def process_landing(obs_landing: DataFrame, collection_landing: DataFrame,
                    ttl_seconds: int = 60, axis_order: str = "lat_lon",
                    bucket_rows: int = DEFAULT_BUCKET_ROWS) -> DataFrame:
    """Documents of the typed drops, with the context in force at arrival."""
    seqs = obs_landing.select("seq").unionByName(collection_landing.select("seq"))
    buckets = plan_buckets(seqs, bucket_rows)
    keyed = landing_keyed(spread(obs_landing), collection_landing)
    return documents_of(enrich(keyed, ttl_seconds, buckets), axis_order)
