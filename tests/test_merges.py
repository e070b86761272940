"""Merging devices registered twice: the store ends up as a fresh ingest with the merged registry would leave it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from telemetra import schemas
from telemetra.operators import decode
from telemetra.plans import merges
from telemetra.plans.closes import backfill
from telemetra.sinks.store import HubStore
from tests.builders import U, UPPER, X, messages

T = dt.datetime(2023, 1, 1)


def _tables(spark):
    return {
        "things": spark.createDataFrame([(7, T, "b", UPPER, False), (2, T, "a", U, False), (3, T, "c", X, False)], schemas.THINGS),
        # 10, 11 and 12 are one channel; 13 moves to device 2; 14 and 15 name a device that doesn't exist.
        "channels": spark.createDataFrame(
            [(12, T, 7, 6), (10, T, 2, 6), (11, T, 7, 6), (13, T, 7, 16), (14, T, 99, 6), (15, T, 99, 6), (16, T, 3, 6)], schemas.CHANNELS
        ),
        "account_things": spark.createDataFrame([(1, T, 5, 7), (2, T, 6, 2), (3, T, 6, 3)], schemas.ACCOUNT_THINGS),
        "channel_params": spark.createDataFrame(
            [(1, T, 12, "gain", "1"), (2, T, 10, "gain", "2"), (3, T, 10, "Gain", "3"), (4, T, 13, "gain", "4")], schemas.CHANNEL_PARAMS
        ),
    }


def _filled(spark, root, deliveries, tables):
    store = HubStore(spark, root)
    readings = decode.decode_readings(deliveries, decode.Registry(tables["things"], tables["channels"]))
    store.readings_table.write(readings.withColumn("read_date", F.to_date("dtread")), "landed")
    backfill(store)
    return store


def _content(store):
    means = [store.daily.read().drop("dt"), store.monthly.read().drop("dt"), store.yearly.read().drop("dt")]
    return [sorted(map(str, df.collect())) for df in (store.readings(), *means)]


def test_merged_store_equals_a_fresh_one(spark, scratch):
    rows = [(1, f"{U}/6", '{"value":1}'), (2, f"{U}/6", '{"value":4}'), (3, f"{U}/16", '{"value":"on"}'), (4, f"{X}/6", '{"value":2}')]
    deliveries = messages(spark, [rows[0], *rows])  # the first one came twice and counts twice
    tables = _tables(spark)
    store = _filled(spark, f"{scratch}/old", deliveries, tables)
    assert store.readings().count() == 3 * 3 + 1 + 1

    left, gone = merges.merge_registry(store, tables)
    assert {name: sorted(map(tuple, rows.collect())) for name, rows in gone.items()} == {
        "things": [(7, 2)],
        "channels": [(11, 10), (12, 10), (15, 14)],
        "account_things": [(2, 1)],
        "channel_params": [(2, 1)],
    }
    assert all(not rows.count() for rows in merges.merge_registry(store, left)[1].values())

    fresh = _content(_filled(spark, f"{scratch}/new", deliveries, left))
    for _ in range(2):
        merges.merge_stored(store, gone["channels"])
        assert _content(store) == fresh
