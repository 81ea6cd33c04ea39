"""Physical plan checks of the batch pipeline."""

from pyspark.sql import functions as F

from fieldnote.operators import messages
from fieldnote.plans import jobs, pipeline, readings
from fieldnote.sources import tables


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def executed_nodes(df):
    """Names of the nodes that ran, with the row count of every scan."""
    df.write.format("noop").mode("overwrite").save()
    found = []

    def walk(p):
        name = p.nodeName()
        if "Scan" in name:
            found.append((name.strip(), p.metrics().apply("numOutputRows").value()))
        else:
            found.append((name, None))
        if name.endswith("QueryStage"):
            walk(p.plan())
        for i in range(p.children().size()):
            walk(p.children().apply(i))

    plan = df._jdf.queryExecution().executedPlan()
    walk(plan.finalPhysicalPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan)
    return found


def test_single_scan_pruned_columns_no_python(spark, sf001):
    log = tables.obs_log(spark, sf001)
    text = plan_text(pipeline.process_messages(log, 60))
    assert text.count("FileScan parquet") == 1
    assert "ReadSchema: struct<seq:bigint,arrival_ts:timestamp,value:string>" in text
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas"):
        assert python_node not in text


def test_split_keys_reuse_the_shuffle(spark, sf001):
    """With hot keys split into buckets, the per-bucket summary reads the
    same shuffle as the main window: the log is scanned and parsed once."""
    log = tables.obs_log(spark, sf001)
    nodes = executed_nodes(pipeline.process_messages(log, 60, bucket_rows=300))
    scans = [n for n in nodes if n[0].startswith("Scan")]
    assert len(scans) == 1 and scans[0][1] == log.count()
    assert any(n[0] == "ReusedExchange" for n in nodes)


def test_one_bucket_is_one_window(spark, sf001):
    log = tables.obs_log(spark, sf001)
    text = plan_text(pipeline.process_messages(log, 60))
    assert "SortMergeJoin" not in text and "BroadcastHashJoin" not in text
    assert text.count("Window") >= 1


def test_unwanted_readings_are_dropped_before_the_shuffle(spark, sf001):
    log = tables.obs_log(spark, sf001)
    wanted = F.col("arrival_ts") < F.lit("2025-06-03").cast("timestamp")
    text = plan_text(pipeline.process_messages(log, 60, readings=wanted))
    shuffle = text.index("Exchange hashpartitioning(key")
    assert text.index("2025-06-03", shuffle) < text.index("Generate", shuffle)


def test_only_possible_collection_messages_are_parsed_for_writes(spark):
    sent = '{"%s": [{"id": "a", "contextItems": []}]}'
    rows = [(1, sent % "ObsCollection"), (2, sent % "\\u004fbsCollection"), (3, sent % "obsCollection"), (4, None)]
    log = spark.createDataFrame(rows, "seq long, value string").withColumn("arrival_ts", F.timestamp_micros(F.lit(0)))
    writes = messages.explode_collections(log)
    assert sorted(r.seq for r in writes.collect()) == [1, 2]
    assert sorted(r.seq for r in messages.decode_collections(log).collect()) == [1, 2]
    assert "Contains(value" in plan_text(writes)


def test_peak_live_contexts_parses_the_log_once(spark, sf001):
    """The report reads its writes several times, and stored ones need no parse."""
    assert "obs_log.parquet" not in plan_text(jobs.peak_live_contexts(spark, sf001))


def test_the_time_of_a_reading_is_matched_once(spark):
    texts = spark.createDataFrame([("2025-06-01T01:02:03.1234567-00:30",), ("2025-02-30T00:00:00Z",)], "t string")
    typed = texts.select(F.unix_micros(readings.instant_of(F.col("t"))).alias("us"))
    assert [r.us for r in typed.collect()] == [1748741523123456, None]
    assert plan_text(typed).count("[0-9]{4}-[0-9]{2}") == 1


def test_daily_readings_type_each_reading_once(spark, sf001):
    typed = readings.publish_readings(tables.obs_log(spark, sf001))
    text = plan_text(readings.daily_readings(typed, "CROP"))
    assert text.count("[0-9]{4}-[0-9]{2}") == 1
