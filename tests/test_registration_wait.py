"""Deliveries that wait for their device: any interleaving and restart gives the same result."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from telemetra import schemas
from telemetra.operators import decode
from telemetra.sinks.store import HubStore
from telemetra.streaming import waiting
from tests.builders import channels

START = dt.datetime(2024, 1, 1)
# Made-up device ids, with the days on which each is registered.
REGISTERED = {"a": [0], "b": [5, 3], "c": [20], "d": []}
UUIDS = {name: name * 8 + "-0000-4000-8000-000000000000" for name in REGISTERED}


def _things():
    rows = [(days, name) for name, all_days in REGISTERED.items() for days in all_days]
    # The last registration moves the time on past every wait but that of the last day's delivery.
    return [(i + 1, START + dt.timedelta(days=d), n, UUIDS[n].upper(), False) for i, (d, n) in enumerate(sorted(rows))]


def _messages():
    arrivals = [(day, name) for day in (1, 4, 13, 20, 21) for name in REGISTERED]
    rows = [(i, START + dt.timedelta(days=d), f"{UUIDS[n]}/6", '{"value":1}', 0, False) for i, (d, n) in enumerate(arrivals)]
    return [rows[0], *rows]  # the first one came twice


def _expected(longest):
    out = []
    for msg_id, arrival, topic, *_ in _messages():
        name = topic[0]
        since = min((START + dt.timedelta(days=d) for d in REGISTERED[name]), default=None)
        if since is not None and since <= arrival:
            out.append((msg_id, arrival, "known", arrival))
        elif since is not None and since - arrival <= longest:
            out.append((msg_id, arrival, "waited", since))
        else:
            out.append((msg_id, arrival, "expired", None))
    return sorted(out, key=str)


def _land(spark, folder, rows, schema, first):
    """One file for each row, with rising times so that the stream takes them in this order."""
    os.makedirs(folder, exist_ok=True)
    for i, row in enumerate(rows, first):
        path = f"{folder}/{i:03}.parquet"
        spark.createDataFrame([row], schema).toPandas().to_parquet(path, coerce_timestamps="us", index=False)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))


@pytest.mark.parametrize(
    ("messages_at_once", "things_at_once", "longest"), [(7, 1, 7), (30, 9, 0)]
)
def test_interleaving_and_restarts_change_nothing(spark, scratch, messages_at_once, things_at_once, longest):
    store = HubStore(spark, f"{scratch}/store", base_connections=spark.createDataFrame([], schemas.CONNECTIONS))
    room = waiting.WaitingRoom(store, dt.timedelta(days=longest))
    registry = decode.Registry(
        spark.createDataFrame(_things(), schemas.THINGS), channels(spark, [(i, START, i, 6) for i in range(1, 5)])
    )

    def run():
        messages = spark.readStream.schema(schemas.MESSAGES).option("maxFilesPerTrigger", messages_at_once).parquet(f"{scratch}/messages")
        things = spark.readStream.schema(schemas.THINGS).option("maxFilesPerTrigger", things_at_once).parquet(f"{scratch}/things")
        waiting.start_waiting_ingest(messages, things, room, lambda: registry, f"{scratch}/checkpoint").awaitTermination()

    landed, registered = _messages(), _things()
    _land(spark, f"{scratch}/messages", landed[:12], schemas.MESSAGES, 0)
    _land(spark, f"{scratch}/things", registered[:2], schemas.THINGS, 0)
    run()
    _land(spark, f"{scratch}/messages", landed[12:], schemas.MESSAGES, 12)
    _land(spark, f"{scratch}/things", registered[2:], schemas.THINGS, 2)
    run()
    room.admit(None, registry, "end")
    room.admit(None, registry, "end")

    expected = _expected(dt.timedelta(days=longest))
    assert sorted(map(tuple, room.admissions.read().collect()), key=str) == expected
    admitted = sorted(e[0] for e in expected if e[2] != "expired")
    assert sorted(r.id for r in store.payloads.read().collect()) == admitted
    assert sorted(r.msg_id for r in room.expired.read().collect()) == sorted(e[0] for e in expected if e[2] == "expired")
