"""Quality rules: fixed limits, then a comparison with trusted text.

Two multinomials over hashed n-grams are counted, one from trusted documents
and one from the whole corpus. A document's score is the mean over its n-grams
of ``log P(n-gram | trusted) - log P(n-gram | corpus)``, so length does not
matter. A document is kept if the score reaches a fixed threshold; no sampling
is involved, and equal texts always fare alike.

The n-grams are characters at word edges: the last three of a word, and the
last of a word with the first two of the next. They tell prose from markup,
shouting and symbol noise in any language that the trusted documents cover.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldnote.llm.text import constants, words

BUCKETS = 1 << 14
#: Characters that count as symbols.
SYMBOLS = "#*$%&|<>"


def judge(docs: DataFrame, trusted: DataFrame, threshold: float = -0.5, trusted_rows: int = 20_000) -> DataFrame:
    """``docs`` (columns ``doc_id`` and ``text``, others are dropped) with
    the counts of ``measures``, ``base_failed``, ``quality`` and ``kept``.
    ``trusted`` lists in ``doc_id`` documents of good quality; the model learns
    from about ``trusted_rows`` of them, chosen by a hash. A document fails the
    fixed limits with fewer than 50 words, or if over half of its words stand in
    repeated three-word runs; a null or empty text has no words and fails.
    Without trusted documents the score is 0 for every text."""
    weights = constants(_weights(docs, trusted, trusted_rows))
    grams = _grams("words")
    return (measures(docs)
            .withColumn("base_failed", (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")))
            .withColumn("grams", grams)
            .withColumn("quality", F.coalesce(
                F.aggregate("grams", F.lit(0.0), lambda total, g: total + F.get(weights, g))
                / F.nullif(F.size("grams"), F.lit(0)), F.lit(0.0)))
            .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= threshold))
            .drop("words", "grams"))


def measures(docs: DataFrame) -> DataFrame:
    """Per document ``words`` and the counts that the fixed limits use:
    ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines with a
    word that equal an earlier line) and ``n_repeat_words`` (words in
    three-word runs that occur more than once)."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    listed = docs.select("doc_id", text.alias("text"), words(F.col("text")).alias("words"), lines.alias("lines"))
    runs = F.transform("words", lambda w, i: F.struct(
        F.xxhash64(w, F.get("words", i + 1), F.get("words", i + 2)).alias("run"), i.alias("at")))
    sorted_runs = listed.withColumn("runs", F.sort_array(F.slice(
        runs, F.lit(1), F.greatest(F.size("words") - 2, F.lit(0)))))
    repeated = F.filter("runs", lambda r, i: (r["run"] == F.get("runs", i - 1)["run"])
                        | (r["run"] == F.get("runs", i + 1)["run"]))
    covered = F.array_distinct(F.flatten(F.transform(
        repeated, lambda r: F.array(r["at"], r["at"] + 1, r["at"] + 2))))
    return sorted_runs.select(
        "doc_id", "words",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.translate("text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size(covered).cast("long").alias("n_repeat_words"))


def _grams(column: str) -> Column:
    """Bucket numbers of the n-grams of an array of words."""
    def bucket(*parts: Column) -> Column:
        return F.pmod(F.xxhash64(*parts), F.lit(BUCKETS)).cast("int")

    return F.concat(
        F.transform(column, lambda w: bucket(F.right(w, F.lit(3)))),
        F.transform(column, lambda w, i: bucket(
            F.right(w, F.lit(1)), F.lit(" "), F.left(F.get(column, i + 1), F.lit(2)))))


def _weights(docs: DataFrame, trusted: DataFrame, trusted_rows: int) -> list[float]:
    """The log-likelihood ratio of every bucket; there are few, so they may be
    collected."""
    chosen = (trusted.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(trusted_rows)
              .select(F.col("doc_id").alias("_trusted")))
    counts = (docs.join(F.broadcast(chosen), F.col("doc_id") == F.col("_trusted"), "left")
              .select(F.col("_trusted").isNotNull().cast("long").alias("good"), words(F.col("text")).alias("words"))
              .select("good", F.explode(_grams("words")).alias("gram"))
              .groupBy("gram").agg(F.sum("good").alias("good"), F.count("*").alias("all")))
    good, every = [0] * BUCKETS, [0] * BUCKETS
    for row in counts.collect():
        good[row["gram"]], every[row["gram"]] = row["good"], row["all"]
    if not any(good):
        return [0.0] * BUCKETS
    shift = log(sum(every) + BUCKETS) - log(sum(good) + BUCKETS)
    return [log(g + 1) - log(n + 1) + shift for g, n in zip(good, every)]
