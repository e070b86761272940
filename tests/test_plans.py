"""Physical plan shape: pruned scans, partition filters, partial aggregation, no Python evaluation."""

from __future__ import annotations

import contextlib
import datetime as dt
import io

from pyspark.sql import functions as F

from telemetra import schemas
from telemetra.operators import decode, rollups
from telemetra.operators.joins import lookup_join
from telemetra.sinks.store import HubStore
from tests.builders import U, channels, messages, things


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def _msgs(spark):
    return messages(spark, [(1, f"{U}/6", '{"value":1}'), (2, f"{U}/6", '{"value":"x"}')])


def test_decode_runs_on_the_jvm(spark):
    registry = decode.Registry(things(spark), channels(spark))
    plan = _plan(rollups.daily_means(decode.decode_readings(_msgs(spark), registry)))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF"):
        assert python_node not in plan
    # Partial aggregation before the only shuffle.
    assert plan.count("HashAggregate") >= 2


def test_topic_split_reads_only_needed_columns(spark, tmp_path):
    path = str(tmp_path / "m")
    _msgs(spark).write.parquet(path)
    df = spark.read.schema(schemas.MESSAGES).parquet(path)
    plan = _plan(decode.split_topic(df).select("msg_id", "thing_uuid", "sensor_id"))
    assert "ReadSchema: struct<msg_id:bigint,topic:string>" in plan


def test_stored_readings_prune_by_day(spark, scratch):
    store = HubStore(spark, scratch)
    rows = [(1, dt.datetime(2024, 1, 1), 4, dt.datetime(2024, 1, 1), 1.0, None)]
    store.readings_table.write(spark.createDataFrame(rows, schemas.READINGS).withColumn("read_date", F.to_date("dtread")))
    plan = _plan(store.readings().filter(F.col("read_date") == F.lit(dt.date(2024, 1, 1))))
    assert "PartitionFilters: [isnotnull(read_date" in plan
    assert "read_date#" in plan and "= 2024-01-01" in plan


def test_decode_stays_in_one_codegen_stage(spark):
    """Scan, payload generators, filters, join and partial mean share one generated-code stage."""
    registry = decode.Registry(things(spark), channels(spark))
    df = rollups.daily_means(decode.decode_readings(_msgs(spark), registry))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        buf = io.StringIO()
        with contextlib.redirect_stdout(buf):
            df.explain()
        plan = buf.getvalue()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    stages = {
        line.split("*(")[1].split(")")[0]
        for line in plan.splitlines()
        if "*(" in line and ("Generate inline" in line or "partial_avg" in line or "BroadcastHashJoin" in line)
    }
    assert len(stages) == 1
    assert sum("Generate inline" in line and "*(" in line for line in plan.splitlines()) == 2


def test_shuffled_lookup_reads_the_fact_once(spark, tmp_path):
    """Frequent keys are found ahead, so the join doesn't run its fact again for each use of them."""
    path = str(tmp_path / "fact")
    spark.range(100).select("id", (F.col("id") % 3).alias("k")).write.parquet(path)
    dim = spark.createDataFrame([(0, "a"), (1, "b"), (None, "c")], "k long, name string")
    spark.conf.set("telemetra.hotKeyRows", "34")
    spark.conf.set("telemetra.saltBuckets", "4")
    try:
        joined = lookup_join(spark.read.parquet(path), dim, ["k"], "left", fits=False)
        assert _plan(joined).count("Location: InMemoryFileIndex") == 1
        found = {(r["name"], r["n"]) for r in joined.groupBy("name").agg(F.count("id").alias("n")).collect()}
        assert found == {("a", 34), ("b", 33), (None, 33)}
    finally:
        spark.conf.unset("telemetra.hotKeyRows")
        spark.conf.unset("telemetra.saltBuckets")
