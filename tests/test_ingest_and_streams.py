"""Ingest laws on hand-built deliveries: balance, reruns, replay, streaming restarts and batch sizes."""

from __future__ import annotations

import contextlib
import datetime as dt
import io

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from telemetra import schemas
from telemetra.operators import decode
from telemetra.plans.ingest import ingest_batch, replay
from telemetra.sinks.store import HubStore, KeyConflict
from tests.builders import U, UPPER, X, channels, things

D = dt.datetime


def _deliveries(spark):
    rows = []
    payloads = [
        ('{"dt":"20240115103000","value":42}', f"{U}/6"),
        ('{"value":"closed"}', f"{U}/16"),
        ('{"value":1}', f"{U}/7"),
        ('{"value":1}', f"{X}/6"),
        ("{'value':1}", f"{U}/6"),
        ('{"dt":"20240230000000","value":1}', f"{U}/6"),
        ('{"value":-3}', f"{UPPER}/06"),
        ('{"dt":"20240110000000","value":5}', f"{U}/6"),
    ]
    for day in range(1, 11):
        for i, (payload, topic) in enumerate(payloads):
            msg_id = day * 100 + i
            rows.append((msg_id, D(2024, 1, day, 12, i), topic, payload, i % 3, i % 2 == 0))
    # An exact redelivery: same row twice.
    rows.append(rows[0])
    return spark.createDataFrame(rows, schemas.MESSAGES)


def _base_connections(spark):
    return spark.createDataFrame([(1, D(2023, 1, 1), 0, True, f"{U}/6")], schemas.CONNECTIONS)


def _registry(spark):
    return decode.Registry(things(spark), channels(spark))


def _sorted(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_balance_rerun_and_replay(spark, scratch):
    messages = _deliveries(spark)
    registry = _registry(spark)
    store = HubStore(spark, scratch, base_connections=_base_connections(spark))
    ingest_batch(store, messages, registry, "b1")
    n = messages.count()
    archived, rejected = store.payloads.read().count(), store.rejects.read().count()
    assert archived + rejected == n
    readings = _sorted(store.readings(), ["msg_id", "id_thingsensor", "value", "message"])
    assert readings == _sorted(decode.decode_readings(messages, registry), ["msg_id", "id_thingsensor", "value", "message"])
    conns = store.connections()
    assert conns.groupBy("qos", "retained", "topic").count().filter("count > 1").count() == 0
    assert conns.filter(F.col("id") == 1).count() == 1
    # Rerunning the batch replaces it: nothing doubles.
    ingest_batch(store, messages, registry, "b1")
    assert store.payloads.read().count() == archived
    assert store.rejects.read().count() == rejected
    assert store.connections().count() == conns.count()
    assert _sorted(store.readings(), ["msg_id", "id_thingsensor", "value", "message"]) == readings
    # Replaying the archive with the same registry gives the same readings.
    assert _sorted(replay(store, registry), ["msg_id", "id_thingsensor", "value", "message"]) == readings


def test_replay_moves_payloads_once(spark, scratch):
    """Two devices share a uuid, so that one payload yields a reading for each."""
    twins = things(spark).union(things(spark, [(9, D(2023, 1, 1), "twin", U, False)]))
    registry = decode.Registry(twins, channels(spark).union(channels(spark, [(90, D(2023, 1, 1), 9, 6)])))
    store = HubStore(spark, scratch, base_connections=_base_connections(spark))
    ingest_batch(store, _deliveries(spark), registry, "b1")
    readings = _sorted(store.readings(), ["msg_id", "id_thingsensor", "value", "message"])
    spark.conf.set("telemetra.broadcastLimitBytes", "0")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        replayed = replay(store, decode.Registry(registry.things, registry.channels))
        plan = replayed._jdf.queryExecution().optimizedPlan().toString()
        assert _sorted(replayed, ["msg_id", "id_thingsensor", "value", "message"]) == readings
    finally:
        spark.conf.unset("telemetra.broadcastLimitBytes")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    # Payloads are decoded behind the join with their connections' channels, and no join follows.
    assert "Join" not in plan.split("Generate inline")[0]


def _land(messages, folder, parts, slots=None):
    """Write deliveries as ``parts`` files in arrival order, one file per write (only ``slots`` if given)."""
    ordered = messages.withColumn("_slot", F.ntile(parts).over(Window.orderBy("dt", "msg_id")))
    for slot in slots or range(1, parts + 1):
        ordered.filter(F.col("_slot") == slot).drop("_slot").coalesce(1).write.mode("append").parquet(folder)


def test_replay_recovers_readings_of_later_channels(spark, scratch):
    from telemetra.plans.ingest import recover_unread_payloads

    # Thing 2 exists from the start; its sensor 6 channel is registered on 2024-01-05.
    th = things(spark, [(2, D(2023, 1, 1), "sensor", U, False)])
    ch = channels(spark, [(4, D(2024, 1, 5), 2, 6)])
    rows = [(d, D(2024, 1, d, 12), f"{U}/6", '{"value":%d}' % d, 1, False) for d in range(1, 9)]
    messages = spark.createDataFrame(rows, schemas.MESSAGES)
    store = HubStore(spark, scratch)
    ingest_batch(store, messages, decode.Registry(th, ch, live=True), "b1")
    assert sorted(r.msg_id for r in store.readings().collect()) == [5, 6, 7, 8]
    recovered = recover_unread_payloads(store, decode.Registry(th, ch))
    assert sorted((r.msg_id, r.value) for r in recovered.collect()) == [(d, float(d)) for d in range(1, 5)]


def test_busy_day_spreads_over_several_files(spark, scratch):
    import glob

    rows = [(i, D(2024, 1, 1, 12), 4, D(2024, 1, 1, 12), 1.0, None) for i in range(40)] * 3
    df = spark.createDataFrame(rows, schemas.READINGS).withColumn("read_date", F.to_date("dtread"))
    # Small shuffles are merged by adaptive execution; keep them apart to see the buckets.
    spark.conf.set("telemetra.rowsPerFile", "30")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        store = HubStore(spark, scratch)
        store.readings_table.write(df, "b1", expected_rows=len(rows))
    finally:
        spark.conf.unset("telemetra.rowsPerFile")
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    files = glob.glob(f"{scratch}/readings/data/read_date=2024-01-01/*.parquet")
    assert len(files) >= 2
    assert store.readings().count() == len(rows)


def test_quiet_days_stay_in_one_file_in_a_large_write(spark, scratch):
    import glob

    rows = [(i, D(2024, 1, 1 + i % 10, 12), 4, D(2024, 1, 1 + i % 10, 12), 1.0, None) for i in range(120)]
    df = spark.createDataFrame(rows, schemas.READINGS).withColumn("read_date", F.to_date("dtread"))
    spark.conf.set("telemetra.rowsPerFile", "30")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        HubStore(spark, scratch).readings_table.write(df, "b1", expected_rows=len(rows))
    finally:
        spark.conf.unset("telemetra.rowsPerFile")
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert len(glob.glob(f"{scratch}/readings/data/*/*.parquet")) == 10


def test_one_day_of_a_rollup_has_several_writers(spark, scratch):
    rows = spark.range(60_000, numPartitions=8).select(
        F.col("id").alias("id_thingsensor"), F.lit(2024).alias("year"), F.lit(1).alias("month"), F.lit(1).alias("day"), F.rand(1).alias("value"), F.lit(D(2024, 1, 2)).alias("dt")
    )
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "100k")
    try:
        store = HubStore(spark, scratch)
        store.store_rollup(store.daily, rows, ["id_thingsensor", "year", "month", "day"])
        with pytest.raises(KeyConflict):
            store.store_rollup(store.daily, rows.limit(1), ["id_thingsensor", "year", "month", "day"])
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    assert len(spark.read.parquet(store.daily.data_path).inputFiles()) > 1
    assert store.daily.read().count() == 60_000
