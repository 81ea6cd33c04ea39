"""Message logs and documents stored as files.

Envelopes (``seq, arrival_ts, value``) are read with a fixed schema, never
inferred, from Parquet or JSON lines. Documents are written as a typed
Parquet table and as JSON text lines, the same text that goes to the output
topic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldnote import schemas
from fieldnote.functions.documents import encode_document


def read_envelopes(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Stored envelope files; columns other than the envelope are ignored."""
    reader = spark.read.schema(schemas.ENVELOPE)
    df = reader.parquet(path) if fmt == "parquet" else reader.json(path)
    return df.select("seq", "arrival_ts", "value")


def stream_envelopes(spark: SparkSession, path: str, fmt: str = "parquet",
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """A folder of envelope files as a stream, with the fixed schema."""
    reader = spark.readStream.schema(schemas.ENVELOPE).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.load(path).select("seq", "arrival_ts", "value")


def encoded(docs: DataFrame) -> DataFrame:
    """``seq, value``: each document as its JSON text."""
    return docs.select("seq", encode_document(F.struct(*[F.col(c) for c in
                                                         schemas.DOCUMENT_COLUMNS])).alias(
        "value"))


def write_documents(docs: DataFrame, typed_path: str, json_path: str | None = None) -> None:
    """Write documents as a typed table and, optionally, as JSON text lines.

    The text is rendered from the written table, so the plan that builds the
    documents runs once.
    """
    docs.write.mode("overwrite").parquet(typed_path)
    if json_path:
        typed = docs.sparkSession.read.parquet(typed_path)
        encoded(typed).select("value").write.mode("overwrite").text(json_path)
