"""The stored tables of the feed.

A dataset folder holds one Parquet table per name: ``obs_log`` (the raw
message log: ``seq, arrival_ts, msg_key, value``), ``obs_landing`` and
``collection_landing`` (typed drops of the same feed) and
``context_snapshot`` (the context table persisted between runs).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def spread(df: DataFrame) -> DataFrame:
    """Give a thin scan enough partitions to use every core.

    A scan with fewer input splits than the cluster's default parallelism (a
    small file, or one row group) is redistributed round-robin; a wide scan
    keeps its file splits, so large inputs pay no extra shuffle.
    """
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def obs_log(spark: SparkSession, folder: str) -> DataFrame:
    """The message log as an envelope: ``seq, arrival_ts, value``."""
    return read_table(spark, folder, "obs_log").select("seq", "arrival_ts", "value")


def obs_landing(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "obs_landing")


def collection_landing(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "collection_landing")


def context_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "context_snapshot")
