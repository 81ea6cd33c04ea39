"""How often a bounded context store would answer, for many settings at once.

A store of ``n`` keys forgets an id once ``n`` other ids were written after it. The
number of distinct ids written since an id's last write, its distance, decides this
for every capacity in one pass: the lookup succeeds if the distance is below ``n``.

Messages are split by ranges of their order. Each range first meets the latest
writes of the ranges before it, as many as the largest capacity, and then counts on
its own with a sorted list of that length. A task reads its rows as they come, so
neither a busy id nor a long range has to fit in memory.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldnote.functions.timecols import MICROS
from fieldnote.operators.asof import Buckets, latest_write

OUTCOMES = ["lookups", "never_written", "expired", "evicted", "hits"]
RESULT = "ttl_seconds long, max_keys long, " + ", ".join(f"{name} long" for name in OUTCOMES)
PLACE = ["bucket", "seq", "pos"]


class Recency:
    """The ids written last, at most ``size``, and how many were written since."""

    def __init__(self, size: int):
        self.size, self.clock = size, 0
        self.times: list[int] = []
        self.last: dict[str, int] = {}
        self.keys: dict[int, str] = {}

    def write(self, key: str) -> None:
        if key in self.last:
            old = self.last[key]
            del self.times[bisect_left(self.times, old)], self.keys[old]
        self.clock += 1
        self.last[key] = self.clock
        self.keys[self.clock] = key
        self.times.append(self.clock)
        if len(self.times) > self.size:
            del self.last[self.keys.pop(self.times.pop(0))]

    def distance(self, key: str) -> int:
        """Ids written after the last write of ``key``; ``size`` if it is forgotten."""
        if key not in self.last:
            return self.size
        return len(self.times) - 1 - bisect_left(self.times, self.last[key])


def _carry(size: int):
    """Before each bucket, the ids written last in all buckets before it."""
    def carried(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        recent: dict[str, tuple] = {}
        at = None
        for batch in batches:
            for bucket, rows in batch.groupby("bucket", sort=True):
                if at is not None and bucket != at:
                    recent = dict(sorted(recent.items(), key=lambda r: r[1])[-size:])
                    yield pd.DataFrame([(bucket, key, *place) for key, place in recent.items()],
                                       columns=["bucket", "key", "seq", "pos"])
                at = bucket
                for key, seq, pos in zip(rows["key"], rows["seq"], rows["pos"]):
                    if key is not None:
                        recent[key] = (seq, pos)
    return carried


def store_outcomes(keyed: DataFrame, ttls: list[int], capacities: list[int], buckets: Buckets) -> DataFrame:
    """One row per pair of ``ttls`` (seconds) and ``capacities``: all lookups, and how
    many fall in each outcome, the first that applies.

    ``keyed`` holds writes and lookups (``key, seq, pos, arrival_ts, is_write``), with
    one order for all. An id never written, or whose latest write expired, is no loss
    of a small store. Rows of one bucket are read by one task, in order; a last task
    reads the largest capacity times the number of buckets."""
    size = max(capacities)
    placed = latest_write(keyed.select("key", "seq", "pos", "arrival_ts", "is_write"), ["arrival_ts"], buckets).select(
        "key", "seq", "pos", "is_write", buckets.of(F.col("seq")).alias("bucket"),
        (F.unix_micros("arrival_ts") - F.unix_micros("write.arrival_ts")).alias("age"))
    writes = keyed.where("is_write").groupBy(buckets.of(F.col("seq")).alias("bucket"), "key").agg(
        F.max(F.struct("seq", "pos")).alias("at")).select("bucket", "key", "at.*")
    newest = writes.withColumn("_n", F.row_number().over(
        Window.partitionBy("bucket").orderBy(F.desc("seq"), F.desc("pos")))).where(F.col("_n") <= size).drop("_n")
    # Every bucket, also one without writes, starts from what was written before it.
    starts = newest.unionByName(keyed.sparkSession.range(buckets.count).select(
        F.col("id").cast("int").alias("bucket"), F.lit(None).cast("string").alias("key"), F.lit(0).alias("seq"),
        F.lit(0).alias("pos"))).repartition(1).sortWithinPartitions(*PLACE)
    before = starts.mapInPandas(_carry(size), "bucket int, key string, seq long, pos int").where("key IS NOT NULL")
    rows = placed.unionByName(before.withColumn("is_write", F.lit(True)), allowMissingColumns=True)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        recency, at = Recency(size), None
        for batch in batches:
            distances = np.zeros(len(batch), np.int64)
            for i, (bucket, key, is_write) in enumerate(zip(batch["bucket"], batch["key"], batch["is_write"])):
                if bucket != at:
                    recency, at = Recency(size), bucket
                if is_write:
                    recency.write(key)
                else:
                    distances[i] = recency.distance(key)
            lookups = ~batch["is_write"].to_numpy(bool)
            age, distances = batch["age"].to_numpy(float)[lookups], distances[lookups]
            never = np.isnan(age)
            found = []
            for ttl in ttls:
                expired = ~never & (age >= ttl * MICROS)
                for capacity in capacities:
                    evicted = ~never & ~expired & (distances >= capacity)
                    counts = [len(age), never.sum(), expired.sum(), evicted.sum()]
                    found.append((ttl, capacity, *counts, counts[0] - sum(counts[1:])))
            yield pd.DataFrame(found, columns=["ttl_seconds", "max_keys", *OUTCOMES])

    counted = rows.repartition("bucket").sortWithinPartitions(*PLACE).mapInPandas(count, RESULT)
    return counted.groupBy("ttl_seconds", "max_keys").agg(*[F.sum(n).alias(n) for n in OUTCOMES])
