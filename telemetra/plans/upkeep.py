"""Upkeep of the stored tables after the periodic closes: freeing space and adding late readings.

The nightly close averages what has arrived and removes it.  Two things remain
to be done: the removed readings still take up space in the files, and readings
that arrive after the close are in no mean.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.operators import rollups
from telemetra.plans.closes import DAILY_KEY, MONTHLY_KEY, YEARLY_KEY, close_days, scheduled_closes
from telemetra.plans.duckdb_sql import with_deliveries
from telemetra.plans.ingest import readings_store
from telemetra.sinks.store import CommittedTable, HubStore

#: Means that differ by less than this part of their size are the same; only the order of a sum changed.
SAME = 1e-12


def first_day(store: HubStore, as_of: _dt.date) -> _dt.date:
    """The earliest date of a stored reading (or the day before ``as_of``, if that is earlier)."""
    earliest = store.readings().agg(F.min("read_date").alias("day")).first()["day"]
    last = as_of - _dt.timedelta(days=1)
    return min(earliest or last, last)


def reclaim_closed_days(spark: SparkSession, tables_dir: str, as_of: _dt.date = _dt.date(2025, 3, 1)) -> DataFrame:
    """Close every day before ``as_of``, then free the space of the readings that the closes removed."""
    _, store = readings_store(spark, tables_dir, "reclaim_closed_days")
    close_days(store, first_day(store, as_of), as_of)
    return store.reclaim()


def _changed() -> Column:
    """Whether a period's new mean differs from the stored one, or none was stored."""
    same = F.col("value").eqNullSafe(F.col("stored_value")) | (F.abs(F.col("value") - F.col("stored_value")) <= SAME * F.abs("value"))
    return F.col("_new") | ~F.coalesce(same, F.lit(False))


def _repair(store: HubStore, level: str, table: CommittedTable, keys: list[str], means: DataFrame) -> DataFrame:
    """Put ``means`` (``keys``, ``value``, ``n_late``) into ``table``; returns its rows of the repair log.

    Stored rows whose mean stays the same aren't touched.
    """
    stored = table.read().select(*keys, F.col("value").alias("stored_value"), F.lit(False).alias("_new"))
    compared = means.join(stored, keys, "left").withColumn("_new", F.coalesce("_new", F.lit(True))).withColumn("level", F.lit(level))
    periods = [F.col(c) if c in keys else F.lit(None).cast("int").alias(c) for c in ("year", "month", "day")]
    kept = [c for c in ("total", "n_values") if c in means.columns]
    found = store.noted(compared.select("level", "id_thingsensor", *periods, "n_late", "stored_value", "value", _changed().alias("changed"), *kept))
    table.update(found.filter("changed").withColumn("dt", F.current_timestamp()), keys)
    return found


def repair_late(store: HubStore, as_of: _dt.date) -> DataFrame:
    """Add the late readings that arrived before ``as_of`` to the means of the periods that had closed by then.

    A day's stored total of timely values and the total of its late ones give its
    new mean, so purged readings aren't needed.  Only the months and years that
    hold a repaired day are averaged again.  Returns one row for each channel and
    period with late readings.
    """
    due = (F.col("read_date") < F.lit(as_of)) & (F.col("dt") < F.lit(_dt.datetime(as_of.year, as_of.month, as_of.day)))
    late = rollups.late_parts(store.readings().filter(due))
    rows = store.daily.rows()
    base = (store.daily.empty().withColumns({"total": F.lit(0.0), "n_values": F.lit(0)}) if rows is None else rows).select(*DAILY_KEY, "total", "n_values")
    joined = late.join(base, DAILY_KEY, "left")
    total = F.coalesce("total", F.lit(0.0)) + F.coalesce("late_total", F.lit(0.0))
    number = F.coalesce("n_values", F.lit(0)) + F.col("late_values")
    days = _repair(store, "day", store.daily, DAILY_KEY, joined.withColumn("value", F.when(number > 0, total / number)))

    month_end = F.add_months(F.make_date("year", "month", F.lit(1)), 1)
    touched = days.filter(month_end <= F.lit(as_of)).groupBy(*MONTHLY_KEY).agg(F.sum("n_late").alias("n_late"))
    months = _repair(store, "month", store.monthly, MONTHLY_KEY, rollups.monthly_means(store.daily.read()).join(touched, MONTHLY_KEY))

    touched = days.filter(F.col("year") < as_of.year).groupBy(*YEARLY_KEY).agg(F.sum("n_late").alias("n_late"))
    years = _repair(store, "year", store.yearly, YEARLY_KEY, rollups.yearly_means(store.monthly.read()).join(touched, YEARLY_KEY))
    return days.drop("total", "n_values").unionByName(months).unionByName(years).drop("changed")


def late_data_repair(spark: SparkSession, tables_dir: str, as_of: _dt.date = _dt.date(2025, 3, 1)) -> DataFrame:
    """Close every day, month and year that ended by ``as_of``, then repair their means with late readings."""
    _, store = readings_store(spark, tables_dir, "late_data_repair", arrived_before=_dt.datetime(as_of.year, as_of.month, as_of.day))
    scheduled_closes(store, first_day(store, as_of), as_of)
    return repair_late(store, as_of)


# DuckDB SQL stating the same result over the same tables; the tests compare them.

RECLAIMED_DAYS_SQL = with_deliveries(
    """SELECT read_date, count(*) AS n_readings, count(*) FILTER (gone) AS n_deleted, count(*) FILTER (NOT gone) AS n_left
       FROM (SELECT CAST(timezone('UTC', dtread) AS DATE) AS read_date,
                    CAST(timezone('UTC', dt) AS DATE) <= CAST(timezone('UTC', dtread) AS DATE)
                    AND dtread < TIMESTAMPTZ '2025-03-01 00:00:00+00' AS gone
             FROM readings)
       GROUP BY read_date"""
)
