"""SimHash near-duplicates: documents whose 64-bit fingerprints differ little.

Two fingerprints that differ in at most ``max_bits`` bits agree in at least
``8 - max_bits`` of their eight bytes. An inverted index lists fingerprints by
the bytes they hold at given positions. It is keyed by small sets of positions,
chosen so that any two fingerprints with the guaranteed number of matches meet
in some list; lists stay short however large the corpus. Within a list, the
matching bytes of a pair are tallied, pairs below the guaranteed number are
dropped, and the rest are verified by their bit distance.

A list is searched from member to member: what is near to a member joins its
group and is not compared again, so a dense group of copies costs about one
comparison per member and yields one edge per member, not all pairs. Lists that
one task should not hold are cut into blocks, and every two blocks are searched
together, which loses no link.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldnote.llm.components import connected_components
from fieldnote.llm.staging import Scratch

BYTES = 8
#: Members of a list that are searched at once.
BLOCK = 20_000
#: Shingles hashed at a time, which bounds a worker's memory for any text.
SLICE = 1 << 17
SEED = 42


def _fingerprint(text: str | None, width: int) -> int:
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    width = min(width, len(words))
    joined = b" ".join(words)
    starts = np.cumsum([0] + [len(w) + 1 for w in words]).tolist()
    digest, total = xxhash.xxh64_intdigest, len(words) - width + 1
    ones = np.zeros(64, np.int64)
    for low in range(0, total, SLICE):
        high = min(low + SLICE, total)
        hashes = np.fromiter((digest(joined[a:b - 1], SEED) for a, b in
                              zip(starts[low:high], starts[low + width:high + width])), ">u8", high - low)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big", signed=True)


def fingerprint(text: Column, width: int = 4) -> Column:
    """The SimHash of a text as a long. Words are runs of anything but ASCII
    white space, with A-Z lower-cased; every run of ``width`` words counts,
    repeats included. A shorter text is one shingle; a text without words, or
    null, has fingerprint 0."""

    @F.pandas_udf("long")
    def prints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([_fingerprint(t, width) for t in texts], dtype="int64")

    return prints(text)


def near_duplicates(docs: DataFrame, width: int = 4, max_bits: int = 4) -> DataFrame:
    """One row per row of ``docs`` (columns ``doc_id`` and ``text``): its
    ``doc_id``, ``fingerprint`` and ``component_id``, the smallest ``doc_id``
    that can be reached over links of at most ``max_bits`` (0 to 7) differing
    bits. Rows with a null ``doc_id`` are left out; an empty table gives an
    empty result."""
    scratch = Scratch(docs.sparkSession, "simhash")
    prints = scratch.save(docs.where("doc_id is not null")
                          .select("doc_id", fingerprint(F.col("text"), width).alias("fingerprint")))
    kinds = scratch.save(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("member")))
    edges = _links(kinds, max_bits, scratch)
    groups = connected_components(edges, scratch)
    roots = kinds.join(groups, F.col("member") == F.col("node"), "left").select(
        "fingerprint", F.coalesce("root", "member").alias("component_id"))
    return prints.join(scratch.save(roots), "fingerprint").select("doc_id", "fingerprint", "component_id")


def _position_sets(matches: int) -> list[tuple[int, ...]]:
    """Sets of up to three byte positions such that any ``matches`` positions
    hold one of the sets. Greedy, which is close to the fewest possible."""
    missing = set(combinations(range(BYTES), matches))
    chosen = []
    while missing:
        best = max(combinations(range(BYTES), min(3, matches)),
                   key=lambda s: sum(set(s) <= set(m) for m in missing))
        chosen.append(best)
        missing = {m for m in missing if not set(best) <= set(m)}
    return chosen


def _links(kinds: DataFrame, max_bits: int, scratch: Scratch) -> DataFrame:
    """Edges (``a``, ``b``) that join all near fingerprints to groups."""
    def key(number: int, positions: tuple[int, ...]) -> Column:
        parts = [F.shiftleft(F.shiftrightunsigned("fingerprint", 8 * p).bitwiseAND(255), 8 * i)
                 for i, p in enumerate(positions)]
        return sum(parts, F.lit(number << 24).cast("long"))

    sets = _position_sets(BYTES - max_bits)
    lists = kinds.select("fingerprint", "member",
                         F.explode(F.array(*[key(n, s) for n, s in enumerate(sets)])).alias("key"))
    large = scratch.save(lists.groupBy("key").count().where(F.col("count") > BLOCK)
                         .select("key", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks")))
    block = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int")
    searched = (lists.join(large, "key", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
                .withColumn("block", block)
                .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
                .groupBy("key", F.least("block", "with").alias("low"), F.greatest("block", "with").alias("high"))
                .agg(F.collect_list("fingerprint").alias("prints"), F.collect_list("member").alias("members"))
                .where(F.size("prints") > 1))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [_near(np.asarray(p, np.int64), np.asarray(m, np.int64), max_bits)
                     for p, m in zip(batch["prints"], batch["members"])]
            yield pd.DataFrame(np.concatenate(found), columns=["a", "b"])

    return searched.select("prints", "members").mapInPandas(search, "a long, b long")


def _near(prints: np.ndarray, members: np.ndarray, max_bits: int) -> np.ndarray:
    """Edges that span the groups of near fingerprints in one list."""
    order = np.argsort(members)
    prints, members = prints[order].view(np.uint64), members[order]
    left, edges = np.arange(len(prints)), []
    while len(left) > 1:
        waiting, left = [left[0]], left[1:]
        while waiting and len(left):
            at = waiting.pop()
            differing = prints[left] ^ prints[at]
            matches = (differing.view(np.uint8).reshape(-1, BYTES) == 0).sum(axis=1)
            near = (matches >= BYTES - max_bits) & (np.bitwise_count(differing) <= max_bits)
            if near.any():
                found = left[near]
                edges.append(np.stack([members[found], np.full(len(found), members[at])], axis=1))
                waiting.extend(found.tolist())
                left = left[~near]
    return np.concatenate(edges) if edges else np.zeros((0, 2), np.int64)
