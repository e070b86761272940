"""Checks of the stored tables: planted faults, write by write and all at once."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from telemetra import schemas
from telemetra.plans.integrity import check_new_writes, findings, within_ranges
from telemetra.sinks.store import HubStore
from tests.builders import T0, channels

#: Writes of payloads (id, connection), readings (message, channel) and days (channel, day, month).
WRITES = [
    ([(1, 7), (2, 7), (2, 7)], [(1, 1), (1, 2), (2, 1)], [(1, 1, 1), (2, 31, 12)]),
    ([(3, 8), (900, None), (None, 7)], [(1, 2), (3, 99), (50, 1), (51, 1), (None, 1)], [(1, 1, 1), (1, 32, 1), (1, 2, 13)]),
    ([(1, 7), (51, 7)], [(50, 2), (1, 2), (3, None)], [(99, 5, 5)]),
]
EXPECTED = {
    ("payloads", "unique", "id", "1", 2),
    ("payloads", "unique", "id", "2", 2),
    ("payloads", "reference", "id_connection", "8", 1),
    ("readings", "unique", "msg_id,id_thingsensor", "1,2", 3),
    ("readings", "reference", "msg_id", "50", 2),
    ("readings", "reference", "id_thingsensor", "99", 1),
    ("daily", "unique", "id_thingsensor,day,month,year", "1,1,1,2024", 2),
    ("daily", "reference", "id_thingsensor", "99", 1),
    ("daily", "range", "day", "32", 1),
    ("daily", "range", "month", "13", 1),
}


def write(store, payloads, readings, days):
    spark, date = store.spark, dt.date(2024, 1, 1 + store.readings().count() % 5)
    archived = spark.createDataFrame([(i, T0, c, "{}") for i, c in payloads], schemas.PAYLOADS)
    store.payloads.write(archived.withColumn("arrival_date", F.lit(date)))
    decoded = spark.createDataFrame([(m, T0, c, T0, 1.0, None) for m, c in readings], schemas.READINGS)
    store.readings_table.write(decoded.withColumn("read_date", F.lit(date)))
    store.daily.write(spark.createDataFrame([(T0, c, 2024, month, day, 1.0) for c, day, month in days], schemas.DAILY))


@pytest.mark.parametrize("each", [True, False])
def test_every_fault_is_found_once(spark, scratch, each):
    """The message of reading 51 is stored one write later, so it's an orphan only for a while."""
    connections = spark.createDataFrame([(7, T0, 1, False, "t")], schemas.CONNECTIONS)
    store = HubStore(spark, scratch, base_connections=connections)
    for rows in WRITES:
        write(store, *rows)
        if each:
            check_new_writes(store, channels(spark))
    before = store.readings().count(), store.payloads.read().count()
    for _ in range(2):
        check_new_writes(store, channels(spark))
        found = [tuple(r) for r in findings(store, channels(spark)).collect()]
        assert sorted(found) == sorted(EXPECTED)
    assert before == (store.readings().count(), store.payloads.read().count())


def test_ranges_follow_the_values(spark):
    values = spark.createDataFrame([(v,) for v in [None, 5, 6, 7, 10_000, 10_002]], "v long")
    kept = spark.range(0, 20_000).filter(within_ranges(values, "v", "id"))
    assert sorted(r["id"] for r in kept.collect()) == [5, 6, 7, 10_000, 10_001, 10_002]
    assert spark.range(3).filter(within_ranges(values.filter("v IS NULL"), "v", "id")).count() == 0
