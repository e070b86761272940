"""Integrity checks on planted violations, unit formulas, conversion, and small reports."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from telemetra import schemas
from telemetra.functions import formula
from telemetra.operators import catalog, quality, registry
from tests.builders import U, channels, messages, things

T = dt.datetime(2023, 1, 1)


def _accounts(spark):
    rows = [
        (1, T, 1, "ana", "Sao Paulo", "SP", "BR", True),
        (2, T, 1, "ANA", "Sao Paulo", "SP", "BRA", True),
        (3, T, 9, "bob", "x" * 51, "NY", "us", None),
    ]
    return spark.createDataFrame(rows, schemas.ACCOUNTS)


def _plans(spark):
    return spark.createDataFrame([(1, T, "free", True, False, 1, 0.0, 0.0, True)], schemas.PLANS)


def test_planted_violations(spark):
    ch = channels(spark, [(1, T, 1, 1), (2, T, 99, 1), (3, T, 1, 1)])
    th = things(spark, [(1, T, "a", U, False), (2, T, "b", U.upper(), None)])
    account_things = spark.createDataFrame([(1, T, 1, 1), (2, T, 2, 1)], schemas.ACCOUNT_THINGS)
    sensors = spark.createDataFrame([(1, T, "temperature")], schemas.SENSORS)
    tables = {
        "plans": _plans(spark),
        "accounts": _accounts(spark),
        "things": th,
        "channels": ch,
        "account_things": account_things,
        "sensors": sensors,
    }
    unique = {(r.table_name, r.key_columns, r.key_value, r.n_rows) for r in quality.check_unique(tables).collect()}
    assert unique == {("things", "uuid", U, 2), ("account_things", "id_thing", "1", 2)}
    refs = {(r.table_name, r.column_name, r.row_id, r.missing_value) for r in quality.check_references(tables).collect()}
    assert refs == {("accounts", "id_plan", 3, 9), ("channels", "id_thing", 2, 99)}
    domains = {(r.table_name, r.row_id, r.column_name, r.rule) for r in quality.check_domains(tables).collect()}
    assert domains == {
        ("accounts", 2, "country", "too_long"),
        ("accounts", 3, "city", "too_long"),
        ("accounts", 3, "status", "not_null"),
        ("things", 2, "isrelay", "not_null"),
    }
    held = {(r.table_name, r.id) for r in registry.quarantine(tables).collect()}
    assert ("things", 1) in held and ("things", 2) in held and ("accounts", 1) not in held


@pytest.mark.parametrize(
    "text, ok",
    [
        ("pv", True),
        ("pv * 9 / 5 + 32", True),
        ("(pv - 273.15) * 9 / 5 + 32", True),
        ("(pv / 1024) / 1024", True),
        ("pv * -1", True),
        ("pv--1", True),
        ("(" * 60 + "pv" + ")" * 60, True),
        ("pv ** 2", False),
        ("pv // 2", False),
        ("1.2.3 * pv", False),
        ("2pv", False),
        (".5 * pv", True),
        ("pv +", False),
        ("(pv", False),
        ("pv)", False),
        ("pv pv", False),
        ("sqrt(pv)", False),
        ("pv; drop", False),
        ("", False),
    ],
)
def test_formula_check(spark, text, ok):
    got = spark.createDataFrame([(text,)], "e string").select(formula.formula_ok(F.col("e"), [text])).first()[0]
    assert got is ok
    assert formula.is_safe_formula(text) is ok


@pytest.mark.parametrize(
    "text, pv, expected",
    [
        ("pv--1", 20.0, 21.0),
        ("1/3.0*pv", 20.0, 1 / 3.0 * 20.0),
        ("pv/(60*60*24*365*100)", 1.0, 1.0 / (60 * 60 * 24 * 365 * 100)),
        ("100/pv", 0.0, None),
        ("-(pv - 2) * 007", 1.0, 7.0),
    ],
)
def test_formulas_are_ordinary_arithmetic(spark, text, pv, expected):
    row = spark.createDataFrame([(text, pv)], "e string, pv double")
    assert row.select(formula.evaluate(F.col("e"), ["pv", text])).first()[0] == expected


def _catalog_folder(spark, folder, units):
    spark.createDataFrame([(1, T, "temperature")], schemas.SENSORS).write.parquet(f"{folder}/sensors.parquet")
    spark.createDataFrame(units, schemas.SENSOR_UNITS).write.parquet(f"{folder}/sensor_units.parquet")
    return str(folder)


@pytest.mark.parametrize(
    "problem, unit",
    [
        ("bad_formula", (2, T, 1, "odd", "o", 1, False, "pv +")),
        ("missing_sensor", (2, T, 9, "odd", "o", 1, False, "pv")),
        ("default_count", (2, T, 1, "odd", "o", 1, True, "pv")),
    ],
)
def test_a_faulty_catalog_is_refused(spark, tmp_path, problem, unit):
    from telemetra.plans.registry import catalog_load

    folder = _catalog_folder(spark, tmp_path, [(1, T, 1, "celsius", "C", 1, True, "pv"), unit])
    with pytest.raises(catalog.CatalogError, match=f"'{problem}': 1"):
        catalog_load(spark, folder)


def test_load_file_may_omit_columns(spark, tmp_path):
    from telemetra.sources.tables import SchemaMismatch, read_load_file

    things(spark).drop("isrelay", "dt").write.parquet(f"{tmp_path}/things.parquet")
    filled = registry.apply_defaults(read_load_file(spark, str(tmp_path), "things"), "things", schemas.THINGS)
    assert {r.isrelay for r in filled.collect()} == {False} and filled.filter("dt IS NULL").count() == 0
    channels(spark).withColumn("id_thing", F.col("id_thing").cast("string")).write.parquet(f"{tmp_path}/channels.parquet")
    with pytest.raises(SchemaMismatch):
        read_load_file(spark, str(tmp_path), "channels")


def test_convert_units_and_defaults(spark):
    sensors = spark.createDataFrame([(1, T, "temperature"), (2, T, "door")], schemas.SENSORS)
    units = spark.createDataFrame(
        [
            (1, T, 1, "celsius", "C", 2, True, "pv"),
            (2, T, 1, "kelvin", "K", 2, False, "pv + 273.15"),
            (3, T, 1, "fahrenheit", "F", 1, False, "pv * 9 / 5 + 32"),
            (4, T, 2, "open or closed", None, None, True, None),
        ],
        schemas.SENSOR_UNITS,
    )
    chans = channels(spark, [(10, T, 1, 1), (11, T, 1, 2), (12, T, 1, 77)])
    daily = spark.createDataFrame(
        [(10, 2024, 1, 1, 20.0), (11, 2024, 1, 1, None), (12, 2024, 1, 1, 5.0)],
        "id_thingsensor bigint, year int, month int, day int, value double",
    )
    got = {(r.id_thingsensor, r.unit_name): r.value for r in catalog.convert_units(daily, chans, units).collect()}
    assert got == {(10, "celsius"): 20.0, (10, "kelvin"): 293.15, (10, "fahrenheit"): 68.0, (11, "open or closed"): None}
    assert catalog.unit_default_check(sensors, units).count() == 0
    assert {r.id for r in catalog.catalog_rows(sensors, units).filter("formula_ok").collect()} == {1, 2, 3, 4}


def test_apply_defaults_fills_only_absent_columns(spark):
    file_rows = spark.createDataFrame([(1, T, "u1", "c", "SP", "BR")], "id bigint, dt timestamp, username string, city string, state string, country string")
    filled = registry.apply_defaults(file_rows, "accounts", schemas.ACCOUNTS).first()
    assert filled.id_plan == 1 and filled.status is True
    explicit = spark.createDataFrame([(2, T, "n", U, None)], schemas.THINGS)
    assert registry.apply_defaults(explicit, "things", schemas.THINGS).first().isrelay is None


def test_registry_load_balances(spark, small_dir):
    from telemetra.plans.registry import registry_load

    rows = registry_load(spark, small_dir).collect()
    assert len(rows) == 8
    for r in rows:
        assert r.n_rows == r.n_loaded + r.n_quarantined
