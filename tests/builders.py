"""Small hand-built tables for rule tests: a registry of three things and messages on it.

The uuids, names and payloads are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from telemetra import schemas

U = "abcdef00-0000-4000-8000-000000000002"
UPPER = U.upper()
X = "99999999-0000-4000-8000-000000000099"
T0 = dt.datetime(2024, 1, 15, 12, 0, 0)


def ts(y, mo, d, h=0, mi=0, s=0):
    return dt.datetime(y, mo, d, h, mi, s)


def things(spark: SparkSession, rows=None) -> DataFrame:
    rows = rows or [
        (1, ts(2023, 1, 1), "hub", "abcdef00-0000-4000-8000-000000000001", False),
        (2, ts(2023, 1, 1), "sensor", U, False),
        (3, ts(2023, 1, 1), "relay", "abcdef00-0000-4000-8000-000000000003", True),
    ]
    return spark.createDataFrame(rows, schemas.THINGS)


def channels(spark: SparkSession, rows=None) -> DataFrame:
    rows = rows or [
        (1, ts(2023, 1, 1), 1, 1),
        (2, ts(2023, 1, 1), 1, 2),
        (3, ts(2023, 1, 1), 1, 3),
        (4, ts(2023, 1, 1), 2, 6),
        (5, ts(2023, 1, 1), 2, 16),
        (6, ts(2023, 1, 1), 3, 15),
    ]
    return spark.createDataFrame(rows, schemas.CHANNELS)


def messages(spark: SparkSession, rows) -> DataFrame:
    """Rows of (msg_id, topic, payload) or full six-column tuples; arrival defaults to T0."""
    full = []
    for r in rows:
        if len(r) == 3:
            full.append((r[0], T0, r[1], r[2], 1, False))
        else:
            full.append(tuple(r))
    return spark.createDataFrame(full, schemas.MESSAGES)
