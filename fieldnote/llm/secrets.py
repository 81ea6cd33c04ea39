"""Find secrets in texts: fixed patterns, then random-looking strings.

Patterns find assigned passwords and tokens, access keys and long hexadecimal
strings. Two character Markov models find the rest. The model of random strings
learns from strings drawn from the alphabets that keys are written in, and from what
the patterns matched. The model of ordinary identifiers learns from runs of the same
characters that are built like names: words, numbers and separators, as in
``maxRetryCount`` or ``backup/2024-05``. All other runs are unlabelled and teach
nothing, so undiscovered secrets do not pass for ordinary. A run is a secret if the
first model explains it better than the second by a margin.

Spans are counted in code points, with the end exclusive.
"""

from __future__ import annotations

import random
from collections import Counter
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldnote.llm.text import constants

#: Kind, pattern, the group whose length counts, and its least length.
PATTERNS = [
    ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"(AKIA[A-Z0-9]{16,})", 1, 20),
    ("hex", r"([0-9a-f]{24,})", 1, 24),
]
RUN = r"([A-Za-z0-9+/_=-]{16,})"
#: Shorter runs teach the model of identifiers, too.
SAMPLE = r"([A-Za-z0-9+/_=-]{10,})"
PIECE = "(?:(?:[A-Z]?[a-z]{2,})+[0-9]{0,3}|[A-Z]{2,}|[0-9]+)"
ORDINARY = rf"^[+/_=-]*{PIECE}(?:[+/_=-]+{PIECE})*[+/_=-]*$"
#: Alphabets of keys, of each of which so many strings of 40 characters are drawn, and
#: the share of these strings in the model of random ones.
DIGITS, UPPER, LOWER = "0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
ALPHABETS = [DIGITS + UPPER + LOWER, DIGITS + UPPER + LOWER + "+/", DIGITS + UPPER + LOWER + "-_", DIGITS + LOWER, DIGITS + UPPER]
DRAWN, DRAWN_SHARE = 2_000, 0.8
#: Characters that a run may hold, and the size of the character set.
LETTERS, ASCII = 66, 128
SPAN = "array<struct<start:int,kind_no:int,kind:string,end:int,value:string>>"


def find_secrets(docs: DataFrame, margin: float = 12.0) -> DataFrame:
    """``doc_id`` with ``found``, the pattern matches, and ``added``, the runs
    that the Markov models call random by at least ``margin`` nats and that
    overlap no match. Both are arrays of ``start``, ``kind_no``, ``kind``,
    ``end`` and ``value`` by start. A null text has none, and a corpus without
    identifiers of ten characters teaches nothing and adds nothing. One row per row
    of ``docs``."""
    runs = _spans(F.col("text"), "random", len(PATTERNS), RUN, 1, 16)
    scanned = docs.select("doc_id", "text", *[
        _spans(F.col("text"), kind, i, *rule).alias(kind) for i, (kind, *rule) in enumerate(PATTERNS)])
    found = scanned.select("doc_id", F.sort_array(F.concat(*[k for k, *_ in PATTERNS])).alias("found"),
                           runs.alias("runs"))
    free = found.withColumn("runs", F.filter("runs", lambda r: ~F.exists(
        "found", lambda f: (f["start"] < r["end"]) & (r["start"] < f["end"]))))
    weights = constants(_weights(docs, found))
    return free.select("doc_id", "found", F.filter("runs", lambda r: F.aggregate(
        _steps(r["value"]), F.lit(0.0), lambda total, s: total + F.get(weights, s)) >= margin).alias("added"))


def _spans(text: Column, kind: str, number: int, pattern: str, group: int, least: int) -> Column:
    """Leftmost non-overlapping matches whose ``group`` is long enough. A match
    starts after all text between matches and all matches before it."""
    regex = F.lit(pattern)
    parts = F.zip_with(
        F.split(text, pattern), F.arrays_zip(F.regexp_extract_all(text, regex, 0).alias("hit"),
                                             F.regexp_extract_all(text, regex, group).alias("value")),
        lambda gap, m: F.struct(F.length(gap).alias("gap"), F.length(m["hit"]).alias("n"), m["value"].alias("value")))
    none = F.array().cast(SPAN)
    walked = F.aggregate(
        parts, F.struct(F.lit(0).alias("at"), none.alias("spans")),
        lambda state, p: F.struct(
            (state["at"] + p["gap"] + F.coalesce(p["n"], F.lit(0))).alias("at"),
            F.when(F.length(p["value"]) >= least, F.concat(state["spans"], F.array(F.struct(
                (state["at"] + p["gap"]).alias("start"), F.lit(number).alias("kind_no"), F.lit(kind).alias("kind"),
                (state["at"] + p["gap"] + p["n"]).alias("end"), p["value"].alias("value")))))
            .otherwise(state["spans"]).alias("spans")))["spans"]
    return F.when(text.rlike(pattern), walked).otherwise(none)


def _steps(value: Column) -> Column:
    """Each character with the one before it, as one number."""
    return F.transform(F.sequence(F.lit(1), F.length(value) - 1), lambda i: F.ascii(
        F.substring(value, i, F.lit(1))) * ASCII + F.ascii(F.substring(value, i + 1, F.lit(1))))


def _drawn_steps() -> Counter:
    """How often each pair of characters follows each other in random strings."""
    rng, steps = random.Random(11), Counter()
    for alphabet in ALPHABETS:
        for _ in range(DRAWN):
            drawn = rng.choices(alphabet, k=40)
            steps.update(ord(a) * ASCII + ord(b) for a, b in zip(drawn, drawn[1:]))
    return steps


def _weights(docs: DataFrame, found: DataFrame) -> list[float]:
    """The log-likelihood ratio of every pair of ASCII characters; there are
    16,384, so their counts may be collected."""
    matched = found.select(F.lit(0).alias("model"), F.explode("found.value").alias("value"))
    runs = docs.select(F.lit(1).alias("model"), F.explode(F.regexp_extract_all("text", F.lit(SAMPLE), 1)).alias("value"))
    samples = matched.union(runs.where(F.col("value").rlike(ORDINARY)))
    pairs = samples.select("model", F.explode(_steps(F.col("value"))).alias("step")).groupBy("model", "step").count()
    counts = [Counter(), Counter(), _drawn_steps()]
    for model, step, n in pairs.collect():
        counts[model][step] = n
    if not counts[1]:
        return [0.0] * ASCII ** 2
    totals = [Counter(), Counter(), Counter()]
    for total, count in zip(totals, counts):
        for step, n in count.items():
            total[step // ASCII] += n

    def chance(model: int, step: int) -> float:
        return (counts[model][step] + 0.5) / (totals[model][step // ASCII] + 0.5 * LETTERS)

    return [log(DRAWN_SHARE * chance(2, step) + (1 - DRAWN_SHARE) * chance(0, step)) - log(chance(1, step))
            for step in range(ASCII ** 2)]
