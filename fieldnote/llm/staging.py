"""Intermediate tables of one run, kept where every executor can read them.

Iterative operators cut their lineage by writing a table under the shared
folder and reading it back. Such a table survives the loss of an executor, and
its size is known to the next plan. The shuffle files of its write are deleted at
once, as they would otherwise stay until the driver happens to collect its garbage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldnote.sources.storage import discard, run_dir

CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Scratch:
    """Tables written during one run of an operator, in a new folder."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.root = run_dir(spark, name)
        self._count = 0

    def save(self, df: DataFrame) -> DataFrame:
        """Write ``df`` and return the written table."""
        path = f"{self.root}/{self._count:04d}"
        self._count += 1
        before = self.spark.conf.get(CLEAN_UP, "false")
        self.spark.conf.set(CLEAN_UP, "true")
        try:
            df.write.parquet(path)
        finally:
            self.spark.conf.set(CLEAN_UP, before)
        return self.spark.read.schema(df.schema).parquet(path)

    def discard_earlier(self) -> None:
        """Delete the tables of this run but the last, once nothing reads them any more."""
        for i in range(self._count - 1):
            discard(self.spark, f"{self.root}/{i:04d}")
