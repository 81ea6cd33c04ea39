"""The as-of lookup: for every reading, the latest earlier write of its key.

Input rows carry ``key``, ``seq``, ``pos``, ``is_write`` and the write's
fields. For each row the operator finds the write with the same key that
comes last in ``(seq, pos)`` order before it. This is a running "last
non-null" per key, which a Spark window computes after one shuffle on the key.

A single key can hold a large share of all rows (a network hub is cited by
one message in ten), and a window keyed by collection id alone would put all
of them in one task. The rows are therefore split into ``(key, bucket)``
groups, where the bucket is a range of ``seq``:

1. one shuffle on ``(key, bucket)``; a window gives the latest write inside
   the bucket;
2. the same shuffle output (reused, not recomputed) is aggregated to the last
   write of every ``(key, bucket)``. That table has at most one row per key
   and bucket; a window over it, keyed by ``key`` and ordered by bucket,
   gives the write carried into each bucket from earlier ones;
3. rows with no write earlier in their bucket take the carried write,
   through a join on ``(key, bucket)`` whose large side is already
   partitioned.

Buckets are sized from the row count and the ``seq`` range, which a cheap
aggregate of the ``seq`` column gives, so that even a key holding every row
is cut into groups of about ``bucket_rows``. When the whole input fits in one
bucket the operator is a single window.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_ROWS = 2_000_000


@dataclass(frozen=True)
class Buckets:
    """``seq`` ranges: bucket = (seq - low) div width; seq below low gives -1."""

    low: int
    width: int
    count: int

    def of(self, seq: Column) -> Column:
        exact = "decimal(38,0)"
        low = F.lit(str(self.low)).cast(exact)
        offset = seq.cast(exact) - low
        return F.when(seq.cast(exact) < low, F.lit(-1)).otherwise(
            F.floor(offset / F.lit(str(self.width)).cast(exact)).cast("int"))


def buckets_over(low, high, rows: int, bucket_rows: int = DEFAULT_BUCKET_ROWS) -> Buckets:
    """Buckets for so many rows whose ``seq`` lies between ``low`` and ``high``."""
    if not rows or low is None:
        return Buckets(0, 1, 1)
    count = max(1, -(-int(rows) // max(1, bucket_rows)))
    return Buckets(int(low), max(1, -(-(int(high) - int(low) + 1) // count)), count)


def plan_buckets(seqs: DataFrame, bucket_rows: int = DEFAULT_BUCKET_ROWS) -> Buckets:
    """Choose buckets from a frame with a ``seq`` column (one small job)."""
    row = seqs.agg(F.min("seq").alias("lo"), F.max("seq").alias("hi"),
                   F.count(F.lit(1)).alias("n")).first()
    return buckets_over(row["lo"], row["hi"], row["n"], bucket_rows)


def latest_write(rows: DataFrame, write_fields: list[str], buckets: Buckets | None = None,
                 out: str = "write") -> DataFrame:
    """Add ``out``: the latest write before each row with the same key.

    ``rows`` needs ``key, seq, pos, is_write`` and the ``write_fields`` (taken
    from write rows). ``out`` is ``struct(seq, pos, <write_fields>)`` of the
    latest write with a smaller ``(seq, pos)``, or null. The write rows
    themselves are kept; filter them afterwards if only readers matter.
    """
    def write_struct() -> Column:
        return F.when(F.col("is_write"), F.struct(
            F.col("seq").alias("seq"), F.col("pos").alias("pos"),
            *[F.col(c).alias(c) for c in write_fields]))

    before = Window.unboundedPreceding, -1
    if buckets is None or buckets.count <= 1:
        w = Window.partitionBy("key").orderBy("seq", "pos").rowsBetween(*before)
        return rows.withColumn(out, F.last(write_struct(), ignorenulls=True).over(w))

    keyed = rows.withColumn("bucket", buckets.of(F.col("seq"))).repartition("key", "bucket")
    w = Window.partitionBy("key", "bucket").orderBy("seq", "pos").rowsBetween(*before)
    inside = keyed.withColumn("_inside", F.last(write_struct(), ignorenulls=True).over(w))
    order = F.when(F.col("is_write"), F.struct("seq", "pos"))
    # The readers of a bucket are its rows that are not writes. Counting them
    # as whole rows makes this branch need every column the main branch
    # needs, so both read the same shuffle output instead of scanning twice.
    whole_row = F.struct(*[F.col(c) for c in rows.columns])
    per_bucket = keyed.groupBy("key", "bucket").agg(
        F.max_by(write_struct(), order).alias("_last"),
        F.count(F.when(~F.col("is_write"), whole_row)).alias("_readers"))
    wb = Window.partitionBy("key").orderBy("bucket").rowsBetween(*before)
    carried = (per_bucket.withColumn("_carry", F.last("_last", ignorenulls=True).over(wb))
               .where((F.col("_readers") > 0) & F.col("_carry").isNotNull())
               .select("key", "bucket", "_carry"))
    joined = inside.join(carried, ["key", "bucket"], "left")
    return joined.withColumn(out, F.coalesce("_inside", "_carry")).drop(
        "_inside", "_carry", "bucket")


def next_write(rows: DataFrame, write_fields: list[str], buckets: Buckets | None = None,
               out: str = "next") -> DataFrame:
    """Add ``out``: the earliest write after each row with the same key.

    The mirror image of :func:`latest_write`, with the same bucketing.
    """
    flipped = rows.withColumn("seq", -F.col("seq")).withColumn("pos", -F.col("pos"))
    mirrored = None
    if buckets is not None and buckets.count > 1:
        hi = buckets.low + buckets.width * buckets.count - 1
        mirrored = Buckets(-hi, buckets.width, buckets.count)
    res = latest_write(flipped, write_fields, mirrored, out)
    res = res.withColumn(out, F.when(F.col(out).isNotNull(), F.col(out).withField(
        "seq", -F.col(out)["seq"]).withField("pos", -F.col(out)["pos"])))
    return res.withColumn("seq", -F.col("seq")).withColumn("pos", -F.col("pos"))
