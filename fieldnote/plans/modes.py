"""Failure handling: quarantine bad messages, or stop at the first one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldnote.functions.geometry import spatial_extent_valid
from fieldnote.operators import messages
from fieldnote.plans import pipeline
from fieldnote.sources.tables import spread


class InvalidMessageError(RuntimeError):
    """Raised in strict mode by the first message that cannot be processed."""

    def __init__(self, seq: int, reason: str):
        super().__init__(f"message {seq} cannot be processed: {reason}")
        self.seq = seq
        self.reason = reason


def quarantine(log: DataFrame) -> DataFrame:
    """``seq, arrival_ts, value, reason`` of every rejected message; the
    value is kept byte for byte, null included."""
    p = messages.parse_messages(spread(log)).select("seq", "arrival_ts", "value", "reason")
    return messages.keep_rows(p, F.col("reason").isNotNull())


def run_quarantine(log: DataFrame, ttl_seconds: int, documents_path: str,
                   quarantine_path: str) -> DataFrame:
    """Write the documents of the valid messages and the quarantine table;
    return the quarantine. A rejected message is rejected whole: a bad
    collection message writes no context, even for its good entries."""
    pipeline.process_messages(log, ttl_seconds).write.mode("overwrite").parquet(documents_path)
    quarantine(log).write.mode("overwrite").parquet(quarantine_path)
    return log.sparkSession.read.parquet(quarantine_path)


def first_invalid(log: DataFrame):
    """``(seq, reason)`` of the invalid message with the smallest seq, or None."""
    p = messages.parse_messages(spread(log)).select("seq", "reason")
    bad = F.when(F.col("reason").isNotNull(), F.struct("seq", "reason"))
    row = p.agg(F.min_by(bad, F.when(F.col("reason").isNotNull(), F.col("seq"))).alias(
        "first")).first()
    first = row["first"] if row else None
    return None if first is None else (first["seq"], first["reason"])


def run_strict(log: DataFrame, ttl_seconds: int, documents_path: str,
               raise_error: bool = False) -> DataFrame:
    """Stop at the first invalid message (smallest seq) before writing any
    document; otherwise write the documents.

    Returns the report: no row after a clean run, else one row ``seq,
    reason``. With ``raise_error`` the failure is raised as
    :class:`InvalidMessageError` instead.
    """
    spark = log.sparkSession
    bad = first_invalid(log)
    if bad is not None:
        if raise_error:
            raise InvalidMessageError(*bad)
        return spark.createDataFrame([bad], "seq bigint, reason string")
    pipeline.process_messages(log, ttl_seconds).write.mode("overwrite").parquet(documents_path)
    return spark.createDataFrame([], "seq bigint, reason string")


def validate_landing(obs_landing: DataFrame, collection_landing: DataFrame) -> DataFrame:
    """``source, seq, reason`` of typed landing rows that cannot be processed."""
    cc = F.col("codeComponents")
    obs_reason = (F.when(~spatial_extent_valid(F.col("spatialExtent")),
                         F.lit("invalid_spatial_extent"))
                  .when(cc.isNull() | F.exists(cc, lambda c: c.isNull()
                                               | c["componentType"].isNull()),
                        F.lit("invalid_components"))
                  .when(F.col("parentCollectionRef").isNull(), F.lit("missing_parent_ref")))
    obs = obs_landing.select(F.lit("obs_landing").alias("source"), "seq",
                             obs_reason.alias("reason"))
    coll = collection_landing.select(
        F.lit("collection_landing").alias("source"), "seq",
        F.when(~pipeline.landing_collection_valid(), F.lit("invalid_collection")).alias("reason"))
    return obs.unionByName(coll).where(F.col("reason").isNotNull())
