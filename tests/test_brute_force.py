"""Queries without exact SQL, checked against brute-force results over the sf0.01 tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import ROUND_HALF_UP, Decimal

import duckdb
import pytest

from telemetra.functions.formula import is_safe_formula
from telemetra.plans import ingest, readings, registry
from telemetra.plans.duckdb_sql import with_deliveries

TABLES = ["messages", "sensors", "sensor_units", "things", "channels", "connections"]


@pytest.fixture(scope="module")
def tables(data_root):
    folder = os.path.join(data_root, "sf0.01")
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con, folder


def _evaluate(formula, pv):
    if not is_safe_formula(formula):
        raise ValueError(formula)
    # The formula passed the arithmetic-only check, so only pv, numbers and + - * / remain.
    return eval(formula, {"__builtins__": {}}, {"pv": pv})


def _round(x, places):
    if places is None:
        return x
    return float(Decimal(repr(x)).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP))


def test_convert_units(spark, tables):
    con, folder = tables
    # Start from the same daily means: engines may differ in their last bit, which
    # would flip a half-way rounding and test the means instead of the conversion.
    daily = readings.daily_average(spark, folder).collect()
    sensor_of = dict(con.execute("SELECT id, id_sensor FROM channels").fetchall())
    units = {}
    for sensor, unit, formula, precision in con.execute("SELECT id_sensor, name, expression, precision FROM sensor_units").fetchall():
        units.setdefault(sensor, []).append((unit, formula, precision))
    expected = {}
    for r in daily:
        for unit, formula, precision in units.get(sensor_of[r.id_thingsensor], []):
            out = None if r.value is None or formula is None else _round(float(_evaluate(formula, r.value)), precision)
            expected[(r.id_thingsensor, r.year, r.month, r.day, unit)] = out
    got = {
        (r.id_thingsensor, r.year, r.month, r.day, r.unit_name): r.value
        for r in registry.convert_units(spark, folder).collect()
    }
    assert got.keys() == expected.keys()
    for key, value in expected.items():
        if value is None:
            assert got[key] is None, key
        else:
            assert math.isclose(got[key], value, rel_tol=1e-9, abs_tol=1e-9), (key, got[key], value)


def test_approximate_active_channels(spark, tables):
    con, folder = tables
    exact = dict(
        con.execute(
            "SELECT CAST(timezone('UTC', dtread) AS DATE), count(DISTINCT id_thingsensor) FROM ("
            + readings.DECODE_READINGS_SQL
            + ") GROUP BY 1"
        ).fetchall()
    )
    got = {r.read_date: r.n_channels for r in readings.approx_active_channels_per_day(spark, folder).collect()}
    assert got.keys() == exact.keys()
    for day, n in exact.items():
        assert got[day] == n if n < 100 else abs(got[day] - n) <= 0.05 * n


def test_connection_upsert_laws(spark, tables):
    con, folder = tables
    rows = ingest.connection_upsert(spark, folder).collect()
    keys = [(r.qos, r.retained, r.topic) for r in rows]
    assert len(keys) == len(set(keys))
    assert len({r.id for r in rows}) == len(rows)
    by_id = {r.id: r for r in rows}
    for cid, first, qos, retained, topic in con.execute("SELECT id, dt, qos, retained, topic FROM connections").fetchall():
        kept = by_id[cid]
        assert (kept.qos, kept.retained, kept.topic) == (qos, retained, topic)
        assert kept.dt == first.astimezone(dt.timezone.utc).replace(tzinfo=None)
    usage = con.execute(readings.CONNECTION_USAGE_SQL).fetchall()
    new_keys = {(q, rt, t): first for q, rt, t, _n, first, _last, is_new in usage if is_new}
    by_key = {(r.qos, r.retained, r.topic): r for r in rows}
    for key, first in new_keys.items():
        assert by_key[key].dt == first.astimezone(dt.timezone.utc).replace(tzinfo=None)
    assert len(rows) == con.execute("SELECT count(*) FROM connections").fetchone()[0] + len(new_keys)


def test_join_connection_law(spark, tables):
    _, folder = tables
    joined = ingest.join_connection(spark, folder)
    messages = spark.read.parquet(os.path.join(folder, "messages.parquet"))
    own = messages.select(messages["msg_id"].alias("id"), "qos", "retained", "topic").distinct()
    assert joined.join(own, ["id", "qos", "retained", "topic"], "left_anti").count() == 0


def test_approximate_active_things(spark, tables):
    con, folder = tables
    exact_sql = with_deliveries(
        """SELECT CAST(timezone('UTC', c.dt) AS DATE) AS arrival_date, count(DISTINCT k.id_thing)
           FROM classified c JOIN thing_keys k ON k.thing_uuid = c.thing_uuid
           WHERE c.outcome IN ('ok', 'no_channel') GROUP BY 1"""
    )
    exact = dict(con.execute(exact_sql).fetchall())
    got = {r.arrival_date: r.n_things for r in readings.approx_active_things_per_day(spark, folder).collect()}
    assert got.keys() == exact.keys()
    for day, n in exact.items():
        assert got[day] == n if n < 100 else abs(got[day] - n) <= 0.05 * n
