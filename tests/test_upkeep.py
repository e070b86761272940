"""Freeing space after closes, adding late readings to stored means, and the table of latest readings."""

from __future__ import annotations

import datetime as dt
import itertools

import pytest
from pyspark.sql import functions as F

from telemetra import schemas
from telemetra.operators import decode
from telemetra.plans import closes
from telemetra.plans.upkeep import repair_late
from telemetra.sinks.store import HubStore
from tests.builders import U, channels, things

D = dt.datetime
NIGHT = D(2024, 1, 2)


def load(store, rows, batch):
    """Store readings given as (msg_id, arrival, channel, own time, value)."""
    df = store.spark.createDataFrame([(*r, None) for r in rows], schemas.READINGS)
    store.readings_table.write(df.withColumn("read_date", F.to_date("dtread")), batch)


def as_they_lie(store):
    """Message ids in the files of the readings, whatever the commit log says."""
    return sorted(r["msg_id"] for r in store.spark.read.parquet(store.readings_table.data_path).collect())


def test_closed_days_leave_the_files(spark, scratch):
    store = HubStore(spark, scratch)
    in_time = [(1, D(2024, 1, 1, 9), 4, D(2024, 1, 1, 9), 1.0), (1, D(2024, 1, 1, 9), 5, D(2024, 1, 1, 9), 1.0)]
    load(store, in_time + [(2, D(2024, 1, 2, 9), 4, D(2024, 1, 2, 9), 3.0)], "a")
    load(store, [(3, D(2024, 1, 3, 9), 4, D(2024, 1, 2, 8), 5.0), (4, D(2024, 1, 3, 9), 4, D(2024, 1, 3, 9), 7.0)], "b")
    closes.close_days(store, dt.date(2024, 1, 1), dt.date(2024, 1, 3))
    assert as_they_lie(store) == [1, 1, 2, 3, 4]
    expected = [(dt.date(2024, 1, 1), 2, 2, 0), (dt.date(2024, 1, 2), 2, 1, 1), (dt.date(2024, 1, 3), 1, 0, 1)]
    for _ in range(2):
        assert sorted(map(tuple, store.reclaim().collect())) == expected
        assert as_they_lie(store) == [3, 4] == sorted(r["msg_id"] for r in store.readings().collect())
    assert store.daily.read().count() == 3
    # A delivery that was on its way while its day closed is stored and seen, although it arrived before midnight.
    load(store, [(5, D(2024, 1, 1, 23), 4, D(2024, 1, 1, 23), 9.0)], "c")
    assert sorted(r["msg_id"] for r in store.readings().collect()) == [3, 4, 5]
    assert (dt.date(2024, 1, 1), 3, 2, 1) in map(tuple, store.reclaim().collect())


def test_a_repeated_batch_does_not_bring_purged_readings_back(spark, scratch):
    store = HubStore(spark, scratch)
    rows = [(1, D(2024, 1, 1, 9), 4, D(2024, 1, 1, 9), 1.0)]
    load(store, rows, "a")
    closes.close_days(store, dt.date(2024, 1, 1), dt.date(2024, 1, 2))
    load(store, rows, "a")
    assert store.readings().count() == 0
    store.reclaim()
    assert as_they_lie(store) == []


def test_late_readings_repair_their_periods_only(spark, scratch):
    store = HubStore(spark, scratch)
    load(store, [
        (1, D(2023, 12, 30, 9), 4, D(2023, 12, 30, 9), 2.0),
        (2, D(2023, 12, 30, 10), 4, D(2023, 12, 30, 10), 4.0),
        (3, D(2023, 12, 31, 9), 4, D(2023, 12, 31, 9), 9.0),
        (4, D(2023, 12, 30, 9), 5, D(2023, 12, 30, 9), 8.0),
        (5, D(2024, 1, 2, 9), 4, D(2023, 12, 30, 11), 9.0),
        (6, D(2024, 1, 2, 9), 4, D(2023, 12, 30, 12), None),
        (7, D(2024, 1, 2, 9), 6, D(2023, 12, 31, 12), 1.0),
        (8, D(2024, 1, 2, 9), 6, D(2024, 1, 1, 12), 3.0),
        (9, D(2024, 1, 9, 9), 4, D(2023, 12, 30, 11), 99.0),
    ], "a")
    as_of = dt.date(2024, 1, 5)
    closes.scheduled_closes(store, dt.date(2023, 12, 30), as_of)
    untouched = store.daily.read().filter("id_thingsensor = 5 OR day = 31 AND id_thingsensor = 4").collect()
    expected = {
        ("day", 4, 2023, 12, 30, 2, 3.0, 5.0),
        ("day", 6, 2023, 12, 31, 1, None, 1.0),
        ("day", 6, 2024, 1, 1, 1, None, 3.0),
        ("month", 4, 2023, 12, None, 2, 6.0, 7.0),
        ("month", 6, 2023, 12, None, 1, None, 1.0),
        ("year", 4, 2023, None, None, 2, 6.0, 7.0),
        ("year", 6, 2023, None, None, 1, None, 1.0),
    }
    assert set(map(tuple, repair_late(store, as_of).collect())) == expected
    tables = (store.daily, store.monthly, store.yearly)
    repaired = [sorted(map(str, t.read().collect())) for t in tables]
    assert set(map(str, untouched)) <= set(repaired[0])
    assert {(r["id_thingsensor"], r["value"]) for r in store.yearly.read().collect()} == {(4, 7.0), (5, 8.0), (6, 1.0)}
    again = {(*r[:6], r[7]) for r in map(tuple, repair_late(store, as_of).collect())}
    assert again == {(*r[:6], r[7]) for r in expected}
    # Not even the time of storing changes.
    assert [sorted(map(str, t.read().collect())) for t in tables] == repaired


def test_repair_after_a_backfill_counts_nothing_twice(spark, scratch):
    store = HubStore(spark, scratch)
    load(store, [(1, D(2024, 1, 1, 9), 4, D(2024, 1, 1, 9), 1.0), (2, D(2024, 1, 2, 9), 4, D(2024, 1, 1, 9), 4.0)], "a")
    closes.backfill(store)
    assert [r["value"] for r in repair_late(store, dt.date(2024, 1, 5)).collect()] == [2.5]
    assert [r["value"] for r in store.daily.read().collect()] == [2.5]


def deliveries(spark):
    """Made-up deliveries of two channels: ties, a late one, a clock running ahead, a redelivery and a text."""
    rows = []
    for msg_id, hour, own, value, topic in [
        (1, 9, "20240115080000", "1", "6"), (2, 10, "20240115093000", "2", "6"), (3, 11, "20240115070000", "3", "6"),
        (4, 12, "20240116000000", "4", "6"), (5, 13, "20240115093000", "5", "6"), (6, 13, "20240115093000", "6", "6"),
        (6, 13, "20240115093000", "6", "6"), (7, 9, "20240115080000", '"open"', "16"), (8, 10, "20240115090000", "null", "16"),
    ]:
        rows.append((msg_id, D(2024, 1, 15, hour), f"{U}/{topic}", f'{{"dt":"{own}","value":{value}}}', 1, False))
    return rows
