"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes the session, the documents that
the step before left, and the folder of the source tables, and returns a
DataFrame; all but the last return the columns of ``documents``. ``run`` applies
them to the stored documents, writing each step's result to the shared folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldnote.llm import language, line_dedup, mixing, packing, simhash
from fieldnote.llm.staging import Scratch


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Set every document's language; those without one are dropped."""
    guess = language.predict(F.col("text"), language.train(docs))
    return (docs.withColumn("_guess", guess)
            .where(F.col("_guess.lang_pred") != language.UNDETERMINED)
            .withColumn("lang", F.col("_guess.lang_pred")).select(docs.columns))


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicate lines, and documents that had no other text."""
    cleaned = line_dedup.drop_near_duplicate_lines(docs)
    return _measured(cleaned.where((F.col("lines_removed") == 0) | (F.trim("text") != "")).select(docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates. Rows without a
    ``doc_id`` stay; different texts that share one stay or go together."""
    groups = simhash.near_duplicates(docs, width=4, max_bits=4)
    kept = groups.where("doc_id = component_id").select("doc_id").distinct()
    first = docs.join(kept, "doc_id", "left_semi").select(docs.columns).dropDuplicates(["doc_id", "text"])
    return first.union(docs.where("doc_id is null"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source by its weight, repeating documents of small ones."""
    whole = docs.select("doc_id", "text", "source", F.struct("*").alias("_whole"))
    taken = mixing.expand(mixing.mix(whole))
    return _measured(taken.select(*["text" if c == "text" else f"_whole.{c}" for c in docs.columns]))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into sequences of 1,024 tokens."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("language", identify_language),
    ("lines", dedup_lines),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    scratch = Scratch(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = scratch.save(stage(spark, docs, sf_dir))
    return docs


def _measured(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long"))
