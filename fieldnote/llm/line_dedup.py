"""Near-duplicate lines: one line of each group stays in the corpus.

Lines are compared as sets of character shingles, the eight characters at every
position. To find lines worth comparing, each line gets a MinHash sketch, the
smallest value of its shingles under each of many hash functions. Three values form
a band, and lines that share a band meet. Further values, one byte of each, tell
most unlike lines apart at once; what passes is compared by the exact Jaccard
similarity of all shingles. Similar lines are joined to groups, and the first line
of each group by ``(doc_id, line number)`` is kept.

Equal lines are merged before anything is compared, so a line that stands in very
many documents counts once. The lines of a band are sorted by the band that follows,
which brings those that are alike next to each other, and each meets the ``NEAR``
lines before it and the first. This finds most groups. In crowded bands, where that
left out pairs, all lines that are not in one group yet then meet, in blocks, so no
link is lost and no band is gathered in one place.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from fieldnote.llm.components import connected_components
from fieldnote.llm.staging import Scratch

SHINGLE = 8
#: Bands of three values each. Two lines at a similarity of 0.8 share one of them with
#: a probability of 0.986, at 0.9 of 0.9996.
BANDS = 6
#: Values of which one byte is compared, and how many must agree. Two lines at a
#: similarity of 0.8 pass with a probability of 0.99.
CHECKS, AGREE = 8, 4
#: Lines before it that a line of a band meets, and how many of those that pass are compared.
NEAR, PARTNERS = 12, 3
#: Lines of a crowded band that are compared at once with as many others.
BLOCK = 4000
#: Characters of text sketched at a time; a longer document is taken whole.
CHARACTERS = 500_000
#: The multipliers of the hash functions, odd numbers drawn with a fixed seed.
FACTORS = np.random.default_rng(8).integers(0, 2**31, 3 * BANDS + CHECKS, np.uint32) * np.uint32(2) + np.uint32(1)
WHITE = "".join(c for c in map(chr, range(0x3001)) if c.isspace())
PLACE = ["doc_id", "version", "line_no"]


def drop_near_duplicate_lines(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """``docs`` with columns ``doc_id`` and ``text``, and any others, which are
    kept. From each text the lines are removed that nearly repeat a line found
    earlier in the corpus, itself included; ``lines_removed`` (long) tells how
    many. Case and outer white space are ignored. Lines so short that a single
    changed character makes them unlike (under 16 characters at a similarity of
    0.8) go only if they repeat a line exactly; blank lines always stay.

    A null text stays null, and an empty text stays empty. Rows with a null
    ``doc_id`` pass unchanged. Rows that repeat a whole document keep or lose
    the same lines; texts that share a ``doc_id`` are told apart."""
    scratch = Scratch(docs.sparkSession, "line_dedup")
    least = SHINGLE - 1 + math.ceil(round((1 + similarity) / (1 - similarity), 6)) if similarity < 1 else math.inf
    texts = docs.where("doc_id is not null").select("doc_id", F.xxhash64("text").alias("version"), "text")
    schema = texts.select("doc_id", "version").schema.add("line_no", "integer").add("x", "long").add("y", "long").add(
        "bands", ArrayType(LongType())).add("checks", "long")
    lines = scratch.save(texts.mapInPandas(_sketched(least), schema).select(
        *PLACE, F.struct("x", "y").alias("line"), "bands", "checks"))
    kinds = scratch.save(lines.groupBy("line").agg(
        F.min(F.struct(*PLACE)).alias("first"), (F.count("*") > 1).alias("repeated"),
        F.first("bands").alias("bands"), F.first("checks").alias("checks")))
    found = scratch.save(_candidates(kinds))
    pairs, crowded = found.where("band is null").drop("band"), found.where("band is not null").select("band")
    edges = scratch.save(_similar(texts, kinds, pairs, similarity, scratch))
    groups = scratch.save(connected_components(edges, scratch))
    rest = scratch.save(_across_groups(kinds, groups, crowded, scratch).join(pairs, ["line", "other"], "left_anti"))
    if rest.take(1):
        edges = edges.union(_similar(texts, kinds, rest, similarity, scratch))
        groups = scratch.save(connected_components(edges, scratch))
    kept = scratch.save(_kept_places(kinds, groups, scratch))
    extra = lines.select(*PLACE, "line").join(kept, "line").where(F.struct(*PLACE) != F.col("kept"))
    gone = scratch.save(extra.groupBy("doc_id", "version").agg(F.collect_set("line_no").alias("_gone")).select(
        F.col("doc_id").alias("_id"), F.col("version").alias("_version"), "_gone"))
    scratch.discard_earlier()
    left = F.filter(F.split("text", "\n"), lambda line, i: ~F.array_contains("_gone", i))
    return (docs.join(gone, (F.col("doc_id") == F.col("_id")) & (F.xxhash64("text") == F.col("_version")), "left")
            .withColumn("lines_removed", F.coalesce(F.size("_gone"), F.lit(0)).cast("long"))
            .withColumn("text", F.when(F.col("_gone").isNull(), F.col("text")).otherwise(F.array_join(left, "\n")))
            .drop("_id", "_version", "_gone"))


def _normal(line: str) -> str:
    return line.strip(WHITE).lower()


def hashes(text: str) -> np.ndarray:
    """A 64-bit number for the characters of the shingle at every position."""
    value, width, factor = np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.uint64), 1, np.uint64(0x9E3779B97F4A7C15)
    while width < SHINGLE:  # the number of twice as many characters, from those of both halves
        value = value[:-width] * factor + value[width:]
        width = 2 * width
        factor = factor * factor
    return value


def sketch(lines: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The bands and the checks of lines with a shingle at least."""
    value = hashes("\n".join([*lines, ""]))
    value = ((value ^ (value >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(32)).astype(np.uint32)
    lengths = np.array([len(line) for line in lines])
    inside = np.ones(lengths.sum() + len(lines), bool)
    ends = np.cumsum(lengths + 1)
    inside[(ends[:, None] - np.arange(1, SHINGLE + 1)).ravel()] = False
    value = value[inside[:len(value)]]
    starts = np.cumsum(lengths - SHINGLE + 1) - (lengths - SHINGLE + 1)
    least = [np.minimum.reduceat(value * factor, starts).astype(np.uint64) for factor in FACTORS]
    bands = np.stack([((least[i] << np.uint64(32)) + least[i + 1]) * np.uint64(0x94D049BB133111EB) ^
                      (least[i + 2] * np.uint64(0x9E3779B97F4A7C15) + np.uint64(i)) for i in range(0, 3 * BANDS, 3)], 1)
    checks = np.stack([(v >> np.uint64(20)).astype(np.uint8) for v in least[3 * BANDS:]], 1)
    return bands.view(np.int64), np.ascontiguousarray(checks).view(np.int64).ravel()


def _sketched(least: float):
    """Every line that is not blank, with its sketch if it has ``least`` characters."""
    def lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            size = np.cumsum(batch["text"].str.len().fillna(0)) // CHARACTERS
            for _, docs in batch.groupby(size.to_numpy(), sort=False):
                yield _of_texts(docs, least)
    return lines


def _of_texts(docs: pd.DataFrame, least: float) -> pd.DataFrame:
    seen: dict[str, int] = {}
    owner, line_no, number = [], [], []
    for i, text in enumerate(docs["text"]):
        for j, line in enumerate((text or "").split("\n")):
            content = _normal(line)
            if content:
                owner.append(i)
                line_no.append(j)
                number.append(seen.setdefault(content, len(seen)))
    contents = list(seen)
    names = np.frombuffer(b"".join(xxhash.xxh3_128_digest(c.encode()) for c in contents), "<i8").reshape(-1, 2)
    bands, checks = np.full(len(contents), None, object), np.zeros(len(contents), np.int64)
    long = [i for i, content in enumerate(contents) if len(content) >= least]
    if long:
        found, checks[long] = sketch([contents[i] for i in long])
        for i, band in zip(long, found):
            bands[i] = band
    out = docs[["doc_id", "version"]].iloc[owner].reset_index(drop=True)
    out["line_no"] = line_no
    return out.assign(x=names[number, 0], y=names[number, 1], bands=bands[number], checks=checks[number])


def _candidates(kinds: DataFrame) -> DataFrame:
    """Pairs of lines that share a band and look alike, and in rows of their own each
    ``band`` of which some pairs may be missing."""
    following = F.get("bands", (F.col("j") + 1) % BANDS)
    banded = kinds.select("line", "bands", "checks", F.posexplode("bands").alias("j", "band")).select(
        "band", following.alias("next"), "line.x", "line.y", "checks")
    ordered = banded.repartition("band").sortWithinPartitions("band", "next", "x", "y")
    return _pairs(ordered.mapInPandas(_neighbours, "ax bigint, ay bigint, bx bigint, by bigint, band bigint"), "band")


def _pairs(found: DataFrame, *columns: str) -> DataFrame:
    a, b = (F.struct(F.col(f"{n}x").alias("x"), F.col(f"{n}y").alias("y")) for n in "ab")
    return found.distinct().select(a.alias("line"), b.alias("other"), *columns)


def _ordered(pairs: np.ndarray) -> pd.DataFrame:
    """Pairs of names, each pair once and its smaller name first."""
    flip = (pairs[:, 0] > pairs[:, 2]) | ((pairs[:, 0] == pairs[:, 2]) & (pairs[:, 1] > pairs[:, 3]))
    pairs[flip] = pairs[flip][:, [2, 3, 0, 1]]
    return pd.DataFrame(np.unique(pairs, axis=0), columns=["ax", "ay", "bx", "by"])


def _across_groups(kinds: DataFrame, groups: DataFrame, crowded: DataFrame, scratch: Scratch) -> DataFrame:
    """Pairs of lines in crowded bands that look alike and are in different groups."""
    root = F.xxhash64(F.coalesce("root", "line")).alias("root")
    lines = scratch.save(kinds.select("line", "checks", F.explode("bands").alias("band")).join(crowded, "band")
                         .join(groups.withColumnRenamed("node", "line"), "line", "left")
                         .select("band", "line.x", "line.y", "checks", root))
    several = lines.groupBy("band").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"), F.min("root").alias("a"),
                                        F.max("root").alias("b")).where("a != b").select("band", "blocks")
    columns = ["x", "y", "checks", "root", "block"]
    met = (lines.join(several, "band").withColumn("block", F.pmod(F.xxhash64("x", "y"), "blocks"))
           .withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks").cast("long") - 1)))
           .groupBy("band", F.least("block", "with").alias("low"), F.greatest("block", "with").alias("high"))
           .agg(*[F.collect_list(c).alias(c) for c in columns]))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                names, root, block = np.stack([row.x, row.y], 1), np.asarray(row.root), np.asarray(row.block)
                checks = np.asarray(row.checks, np.int64).view(np.uint8).reshape(-1, CHECKS)
                others = np.flatnonzero(block == row.high)
                for some in np.array_split(np.flatnonzero(block == row.low), len(block) // 200 + 1):
                    agree = np.zeros((len(some), len(others)), np.uint8)
                    for i in range(CHECKS):
                        agree += checks[some, i][:, None] == checks[others, i]
                    at, other = np.nonzero((agree >= AGREE) & (root[some][:, None] != root[others]))
                    yield _ordered(np.concatenate([names[some[at]], names[others[other]]], 1))

    return _pairs(met.select("low", "high", *columns).mapInPandas(compare, "ax bigint, ay bigint, bx bigint, by bigint"))


def _neighbours(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For each line, those of its band shortly before it, and the first, that look alike;
    and the bands where others before it may look alike, too."""
    before = np.zeros((0, 5), np.int64)
    for batch in batches:
        rows = np.concatenate([before, batch[["band", "next", "x", "y", "checks"]].to_numpy(np.int64)])
        band, names, checks = rows[:, 0], rows[:, 2:4], np.ascontiguousarray(rows[:, 4:]).view(np.uint8)
        opens = np.concatenate([[True], band[1:] != band[:-1]])
        first = np.maximum.accumulate(np.where(opens, np.arange(len(band)), 0))
        new = np.arange(len(before), len(band))
        partners, found = np.zeros(len(band), np.int64), []
        crowded = [band[new[new - first[new] > NEAR]]]
        for distance in [*range(1, NEAR + 1), 0]:
            other = new - distance if distance else first[new]
            at, other = new[(other >= first[new]) & (other < new)], other[(other >= first[new]) & (other < new)]
            alike = (checks[at] == checks[other]).sum(axis=1) >= AGREE
            enough = (partners[at] >= PARTNERS) & (distance > 0)
            crowded.append(band[at[alike & enough]])
            alike &= ~enough
            at, other = at[alike], other[alike]
            partners[at] += 1
            found.append(np.concatenate([names[at], names[other]], 1))
        yield _ordered(np.concatenate(found)).assign(band=None)
        yield pd.DataFrame({"band": np.unique(np.concatenate(crowded))}).reindex(columns=["ax", "ay", "bx", "by", "band"])
        last = first[-1]
        before = np.concatenate([rows[last:last + 1], rows[max(last + 1, len(rows) - NEAR):]])


@lru_cache(maxsize=256)
def shingles(line: str) -> np.ndarray:
    """The distinct shingles of a line, as numbers."""
    return np.unique(hashes(_normal(line)))


def _similar(texts: DataFrame, kinds: DataFrame, pairs: DataFrame, similarity: float, scratch: Scratch) -> DataFrame:
    """The pairs whose shingle sets are similar enough, as edges."""
    wanted = pairs.select(F.explode(F.array("line", "other")).alias("line")).distinct()
    places = wanted.join(kinds.select("line", "first"), "line").groupBy("first.doc_id", "first.version").agg(
        F.collect_list(F.struct("line", "first.line_no")).alias("wanted"))
    found = F.transform(F.array(F.split("text", "\n")), lambda lines: F.transform("wanted", lambda w: F.struct(
        w["line"].alias("line"), F.get(lines, w["line_no"]).alias("content"))))
    content = scratch.save(texts.join(places, ["doc_id", "version"]).select(
        F.explode(F.get(found, F.lit(0))).alias("w")).select("w.*").dropDuplicates(["line"]))

    @F.pandas_udf("boolean")
    def alike(left: pd.Series, right: pd.Series) -> pd.Series:
        verdicts = []
        for a, b in zip(map(shingles, left), map(shingles, right)):
            shared = len(np.intersect1d(a, b, assume_unique=True))
            verdicts.append(shared >= similarity * (len(a) + len(b) - shared))
        return pd.Series(verdicts, dtype=bool)

    joined = pairs.join(content, "line").join(
        content.select(F.col("line").alias("other"), F.col("content").alias("_content")), "other")
    return joined.where(alike("content", "_content")).select(F.col("line").alias("a"), F.col("other").alias("b"))


def _kept_places(kinds: DataFrame, groups: DataFrame, scratch: Scratch) -> DataFrame:
    """``line`` and ``kept``, the first place of its group, for every line that
    has a near or an exact copy."""
    members = groups.union(groups.select("root", "root").distinct()).toDF("line", "root")
    grouped = scratch.save(members.join(kinds.select("line", "first"), "line"))
    first = grouped.groupBy("root").agg(F.min("first").alias("kept"))
    alone = kinds.where("repeated").join(members, "line", "left_anti").select("line", F.col("first").alias("kept"))
    return grouped.join(first, "root").select("line", "kept").union(alone)
