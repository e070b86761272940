"""Mean-of-means rollups, nightly closes, conflicts, skips and purges on hand-built readings."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from telemetra import schemas
from telemetra.operators import rollups
from telemetra.plans import closes
from telemetra.sinks.store import HubStore, KeyConflict

D = dt.datetime


def _readings(spark, rows):
    """(id_thingsensor, dtread, value, message[, arrival]) -> readings rows."""
    out = []
    for i, r in enumerate(rows):
        channel, dtread, value, message = r[:4]
        arrival = r[4] if len(r) > 4 else dtread
        out.append((i, arrival, channel, dtread, value, message))
    return spark.createDataFrame(out, schemas.READINGS)


ROWS = [
    (4, D(2024, 1, 1, 0, 0, 0), 10.0, None),
    (4, D(2024, 1, 1, 12, 0, 0), 20.0, None),
    (4, D(2024, 1, 1, 13, 0, 0), None, "-5"),
    (4, D(2024, 1, 1, 23, 59, 59), 30.0, None),
    (4, D(2024, 1, 2, 0, 0, 0), 100.0, None),
    (4, D(2024, 2, 29, 8, 0, 0), 30.0, None),
    (3, D(2024, 1, 1, 9, 0, 0), None, "boot"),
]


def test_means_of_means(spark):
    daily = rollups.daily_means(_readings(spark, ROWS))
    got = {(r.id_thingsensor, r.year, r.month, r.day): r.value for r in daily.collect()}
    assert got[(4, 2024, 1, 1)] == pytest.approx(20.0)
    assert got[(4, 2024, 1, 2)] == pytest.approx(100.0)
    assert got[(4, 2024, 2, 29)] == pytest.approx(30.0)
    assert got[(3, 2024, 1, 1)] is None
    monthly = {(r.id_thingsensor, r.month): r.value for r in rollups.monthly_means(daily).collect()}
    assert monthly[(4, 1)] == pytest.approx(60.0)
    assert monthly[(4, 2)] == pytest.approx(30.0)
    assert monthly[(3, 1)] is None
    yearly = {r.id_thingsensor: r.value for r in rollups.yearly_means(rollups.monthly_means(daily)).collect()}
    assert yearly[4] == pytest.approx(45.0)
    assert yearly[3] is None


def test_period_filter_february_includes_leap_day(spark):
    rows = ROWS + [(4, D(2024, 3, 1, 0, 0, 0), 1.0, None), (4, D(2024, 2, 1, 0, 0, 0), 1.0, None)]
    got = rollups.period_filter(_readings(spark, rows), "month", 2024, 2).select("dtread").collect()
    assert sorted(r.dtread for r in got) == [D(2024, 2, 1), D(2024, 2, 29, 8)]


def _store(spark, scratch, rows):
    store = HubStore(spark, scratch)
    store.readings_table.write(_readings(spark, rows).withColumn("read_date", F.to_date("dtread")), "b1")
    return store


def test_close_day_purges_logs_and_refuses_rerun(spark, scratch):
    late = (4, D(2024, 1, 1, 6, 0, 0), 99.0, None, D(2024, 1, 3, 0, 0, 0))
    store = _store(spark, scratch, ROWS + [late])
    out = closes.close_day(store, dt.date(2024, 1, 2))
    got = {r.id_thingsensor: r.value for r in out.collect()}
    assert got == {4: pytest.approx(20.0), 3: None}
    remaining = store.readings().collect()
    # Five readings of 1 January arrived before the close; the late one stays.
    assert len(remaining) == 3
    assert any(r.value == 99.0 for r in remaining)
    assert [r.command for r in store.job_log.read().collect()] == ["DailyAverageDataInsert(1,1,2024)"]
    with pytest.raises(KeyConflict):
        closes.close_day(store, dt.date(2024, 1, 2))
    assert store.daily.read().count() == 2


def test_close_days_matches_night_by_night_and_skips_on_rerun(spark, scratch):
    late = (4, D(2024, 1, 1, 6, 0, 0), 99.0, None, D(2024, 1, 3, 0, 0, 0))
    rows = ROWS + [late]
    one = _store(spark, scratch + "/one", rows)
    for day in range(2, 4):
        closes.close_day(one, dt.date(2024, 1, day))
    many = _store(spark, scratch + "/many", rows)
    closes.close_days(many, dt.date(2024, 1, 1), dt.date(2024, 1, 3))
    def key(r):
        return (r.id_thingsensor, r.year, r.month, r.day, r.value)

    assert sorted(map(key, one.daily.read().collect())) == sorted(map(key, many.daily.read().collect()))
    assert sorted(r.msg_id for r in one.readings().collect()) == sorted(r.msg_id for r in many.readings().collect())
    closes.close_days(many, dt.date(2024, 1, 1), dt.date(2024, 1, 3))
    assert many.daily.read().count() == one.daily.read().count()


def test_rollup_store_skip_mode_adds_only_missing(spark, scratch):
    store = HubStore(spark, scratch)
    daily = rollups.daily_means(_readings(spark, ROWS)).withColumn("dt", F.current_timestamp())
    first = daily.filter(F.col("day") == 1)
    store.store_rollup(store.daily, first, closes.DAILY_KEY)
    with pytest.raises(KeyConflict):
        store.store_rollup(store.daily, daily, closes.DAILY_KEY)
    store.store_rollup(store.daily, daily, closes.DAILY_KEY, on_conflict="skip")
    assert store.daily.read().count() == daily.count()


def test_purge_is_by_date_alone(spark, scratch):
    store = _store(spark, scratch, ROWS)
    days = spark.createDataFrame([(dt.date(2024, 1, 1), None)], "read_date date, cutoff timestamp")
    store.purge(days)
    left = sorted(r.dtread for r in store.readings().collect())
    assert left == [D(2024, 1, 2), D(2024, 2, 29, 8)]


def test_late_and_future_readings(spark):
    rows = [
        (1, D(2024, 1, 1, 23, 0, 0), 1.0, None, D(2024, 1, 3, 1, 0, 0)),
        (1, D(2024, 1, 1, 10, 0, 0), 1.0, None, D(2024, 1, 1, 23, 0, 0)),
        (1, D(2024, 1, 5, 0, 0, 1), 1.0, None, D(2024, 1, 4, 23, 59, 59)),
    ]
    readings = _readings(spark, rows)
    late = rollups.late_readings(readings).collect()
    assert [(r.msg_id, r.days_late) for r in late] == [(0, 2)]
    future = rollups.future_dated_readings(readings).collect()
    assert [(r.msg_id, r.lead_seconds) for r in future] == [(2, 2)]


def test_scheduled_closes_log_every_period(spark, scratch):
    store = _store(spark, scratch, ROWS)
    closes.scheduled_closes(store, dt.date(2024, 1, 1), dt.date(2024, 3, 1))
    commands = [r.command for r in store.job_log.read().collect()]
    assert commands.count("DailyAverageDataInsert(29,2,2024)") == 1
    assert len([c for c in commands if c.startswith("Daily")]) == 60
    assert sorted(c for c in commands if c.startswith("Monthly")) == ["MonthlyAverageDataInsert(1,2024)", "MonthlyAverageDataInsert(2,2024)"]
    monthly = {(r.id_thingsensor, r.month): r.value for r in store.monthly.read().collect()}
    assert monthly[(4, 1)] == pytest.approx(60.0)
    assert not [c for c in commands if c.startswith("Yearly")]


def test_rerun_of_closes_adds_no_log_row_and_no_late_channel(spark, small_dir):
    _, store = closes.readings_store(spark, small_dir, "rerun")
    start, as_of = dt.date(2024, 1, 10), dt.date(2024, 1, 12)
    for _ in range(2):
        closes.close_days(store, start, as_of, "skip")
    assert store.job_log.read().count() == 2
    closed = store.daily.read().count()
    closes.backfill(store)
    assert store.daily.read().filter("year = 2024 AND month = 1 AND day IN (10, 11)").count() == closed
