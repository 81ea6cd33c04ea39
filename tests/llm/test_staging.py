"""What saving an intermediate table leaves behind."""

import time

from pyspark.sql import functions as F

from fieldnote.llm.staging import CLEAN_UP, Scratch


def test_saved_tables_leave_no_shuffle_files(spark):
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffled():
        return {name for name in disk.getAllFiles().mkString("\n").split("\n") if "/shuffle_" in name}

    def new_files(run):
        before = shuffled()
        run()
        end = time.time() + 5
        while shuffled() - before and time.time() < end:
            time.sleep(0.1)
        return shuffled() - before

    counts, setting = spark.range(1000).groupBy((F.col("id") % 10).alias("k")).count(), spark.conf.get(CLEAN_UP)
    assert new_files(lambda: counts.write.format("noop").mode("overwrite").save())
    assert not new_files(lambda: Scratch(spark, "test_staging").save(counts))
    assert spark.conf.get(CLEAN_UP) == setting
