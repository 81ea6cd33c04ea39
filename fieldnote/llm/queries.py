"""The operators over the stored text and vector tables.

Each function takes the session and the folder of the tables, and returns one
row per document, piece or match with the columns that users join on.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldnote.llm import language, line_dedup, lm, mixing, neighbours, packing, quality, secrets, simhash, token_files
from fieldnote.sources.storage import run_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _held_out(parts: int) -> Column:
    """True for the documents that a model must not learn from."""
    return F.crc32(F.col("doc_id").cast("string")) % parts == 1


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document: fingerprints of four-word
    shingles that differ in at most four bits."""
    found = simhash.near_duplicates(_table(spark, folder, "documents"), width=4, max_bits=4)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def dedup_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that nearly repeat an earlier one."""
    return line_dedup.drop_near_duplicate_lines(_table(spark, folder, "documents"))


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in training sequences of 1,024 tokens."""
    return packing.pack(_table(spark, folder, "documents"),
                        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from two thirds of them."""
    docs = _table(spark, folder, "documents")
    model = language.train(docs.where(~_held_out(3)))
    return (docs.select("doc_id", _held_out(3).alias("held_out"), language.predict(F.col("text"), model).alias("p"))
            .select("doc_id", "held_out", "p.lang_pred", "p.score"))


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document a mix of the sources by weight takes."""
    return mixing.mix(_table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken")


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents to keep, by fixed limits and by likeness to those that
    reviewers labelled good."""
    good = _table(spark, folder, "labels").where("quality = 1")
    return quality.judge(_table(spark, folder, "documents"), good)


def find_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds passwords, keys and random strings."""
    def listed(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    found = secrets.find_secrets(_table(spark, folder, "documents"))
    return (found.withColumn("every", F.sort_array(F.concat("found", "added")))
            .select("doc_id", count("assign"), count("access"), count("hex"),
                    F.sha2(listed("found"), 256).alias("base_sha256"), listed("every").alias("spans")))


def score_texts(spark: SparkSession, folder: str) -> DataFrame:
    """How probable every document is under a language model that learned from
    four fifths of them."""
    docs = _table(spark, folder, "documents")
    scored = lm.score(docs, ~_held_out(5))
    return scored.select("doc_id", _held_out(5).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    vectors = _table(spark, folder, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return neighbours.search(vectors, F.col("id") % 20 == 0, k=20).select(
        F.col("query").alias("query_id"), "rank", F.col("id").alias("vec_id"), "score")


def token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Checksums of every document's token ids, read back from compact files."""
    path = run_dir(spark, "token_ids")
    token_files.write(_table(spark, folder, "documents"), path, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return token_files.read(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
