"""The as-of job over the typed landing drops, as two file streams."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldnote import schemas
from fieldnote.plans.pipeline import documents, landing_keyed
from fieldnote.streaming.jobs import lookup_keyed


def landing_document_stream(obs_landing: DataFrame, collection_landing: DataFrame,
                            ttl_seconds: int, axis_order: str = "lat_lon") -> DataFrame:
    """Documents of the typed drops with the context in force at arrival.

    Both streams feed one keyed state; rows are taken in ``seq`` order
    within a micro-batch, so the sources must deliver the feed in seq order
    across micro-batches (files cut on the same seq ranges).
    """
    keyed = landing_keyed(obs_landing, collection_landing)
    e = lookup_keyed(keyed, ttl_seconds, schemas.OBSERVATION.simpleString())
    context = F.when(F.col("live"), F.col("context.items"))
    return documents(e, "obs", context, axis_order)
