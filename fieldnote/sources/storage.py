"""Where jobs write: the shared checkpoint folder and committed tables.

Jobs write their outputs under the folder the cluster names in
``spark.checkpoint.dir``, so every executor and a restarted driver see them.
A table that must change in one step (the context snapshot) is written as a
new numbered version; a small ``_COMMITTED`` marker, written last, makes the
version visible. Readers take the highest committed version, so they see the
old table or the new one, never a mix.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MARKER = "_COMMITTED"


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the session names none, a folder under the session's warehouse
    directory is registered as the checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = f"{warehouse.rstrip('/')}/_checkpoints"
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    return root.rstrip("/")


def table_dir(spark: SparkSession, name: str, dataset: str) -> str:
    """The lasting folder of table ``name`` for one ``dataset`` (its path)."""
    return f"{shared_root(spark)}/{name}/{hashlib.sha256(dataset.encode()).hexdigest()[:16]}"


def run_dir(spark: SparkSession, name: str) -> str:
    """A new folder for one run of job ``name`` under the shared root."""
    return f"{shared_root(spark)}/{name}/{uuid.uuid4().hex}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _committed_versions(spark: SparkSession, table: str) -> list[int]:
    p, fs = _fs(spark, table)
    if not fs.exists(p):
        return []
    versions = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if name.startswith("v") and name[1:].isdigit():
            marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), MARKER)
            if fs.exists(marker):
                versions.append(int(name[1:]))
    return sorted(versions)


def commit_table(df: DataFrame, table: str) -> str:
    """Write ``df`` as the next version of ``table`` and commit it; returns
    the version folder."""
    spark = df.sparkSession
    done = _committed_versions(spark, table)
    version = (done[-1] + 1) if done else 0
    folder = f"{table.rstrip('/')}/v{version:06d}"
    df.write.mode("overwrite").parquet(folder)
    marker, fs = _fs(spark, f"{folder}/{MARKER}")
    fs.create(marker, False).close()
    return folder


def commit_changes(changes: DataFrame, last_version: int, table: str) -> int:
    """Append the versions of ``changes`` (by its column ``version``) that ``table``
    does not have yet, up to ``last_version``; returns how many that were.

    Committed versions are never written again, so a repeated run adds none and
    readers of earlier versions always see the same rows."""
    spark = changes.sparkSession
    done = _committed_versions(spark, table)
    new = range(done[-1] + 1 if done else 0, last_version + 1)
    if new:
        changes.where(F.col("version") >= new[0]).write.mode("overwrite").parquet(f"{table}/changes/from={new[0]:06d}")
        marker, fs = _fs(spark, f"{table}/v{last_version:06d}/{MARKER}")  # commits all new versions at once
        fs.create(marker, False).close()
    return len(new)


def read_changes(spark: SparkSession, table: str) -> tuple[DataFrame, int]:
    """The changes of all committed versions, and the number of the last one."""
    last = _committed_versions(spark, table)[-1]
    return spark.read.parquet(f"{table}/changes").drop("from").where(F.col("version") <= last), last


def current_version(spark: SparkSession, table: str) -> str | None:
    done = _committed_versions(spark, table)
    if not done:
        return None
    return f"{table.rstrip('/')}/v{done[-1]:06d}"


def read_committed(spark: SparkSession, table: str) -> DataFrame:
    folder = current_version(spark, table)
    if folder is None:
        raise FileNotFoundError(f"no committed version of {table}")
    return spark.read.parquet(folder)


def commit_folder(df: DataFrame, folder: str) -> None:
    """Write ``df`` to ``folder`` and mark it committed."""
    df.write.mode("overwrite").parquet(folder)
    marker, fs = _fs(df.sparkSession, f"{folder}/{MARKER}")
    fs.create(marker, True).close()


def discard(spark: SparkSession, folder: str) -> None:
    """Delete a folder that the caller wrote during this run."""
    path, fs = _fs(spark, folder)
    fs.delete(path, True)


def is_committed(spark: SparkSession, folder: str) -> bool:
    marker, fs = _fs(spark, f"{folder}/{MARKER}")
    return bool(fs.exists(marker))
