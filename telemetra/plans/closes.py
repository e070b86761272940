"""Period closes: nightly, monthly and yearly rollups, catch-up, backfill and purge.

The nightly close of day D (run at ``as_of`` = D+1 00:00 UTC) averages the
stored readings dated D, stores one daily row per channel, then deletes every
stored reading dated D and logs the command.  Readings dated D that arrive
later stay stored and are never averaged; future-dated readings wait for their
own day.  The monthly and yearly closes average the level below, unweighted.
A period that is already stored makes a close fail with no effect, unless the
caller asks to skip stored keys (for retries).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.operators import rollups
from telemetra.plans.ingest import readings_store
from telemetra.plans.duckdb_sql import with_deliveries
from telemetra.sinks.store import HubStore

#: Job log commands, as the scheduled closes record them: day, month and year without zero padding.
DAILY_COMMAND = "DailyAverageDataInsert({day},{month},{year})"
MONTHLY_COMMAND = "MonthlyAverageDataInsert({month},{year})"
YEARLY_COMMAND = "YearlyAverageDataInsert({year})"

DAILY_KEY = ["id_thingsensor", "year", "month", "day"]
MONTHLY_KEY = ["id_thingsensor", "year", "month"]
YEARLY_KEY = ["id_thingsensor", "year"]


def _midnight(day: _dt.date) -> _dt.datetime:
    return _dt.datetime(day.year, day.month, day.day)


def _previous_month(as_of: _dt.date) -> tuple[int, int]:
    first = as_of.replace(day=1) - _dt.timedelta(days=1)
    return first.year, first.month


def _stamp(rows: DataFrame) -> DataFrame:
    return rows.withColumn("dt", F.current_timestamp())


def _log_one(store: HubStore, command: str) -> None:
    store.log(store.spark.range(1).select(F.lit(command).alias("command")))


def _log_new(store: HubStore, commands: list[str]) -> None:
    """Log the commands that no earlier run has logged."""
    listed = store.spark.createDataFrame([(c,) for c in commands], "command string")
    store.log(listed.join(store.job_log.read(), "command", "left_anti"))


def close_day(store: HubStore, as_of: _dt.date, on_conflict: str = "error") -> DataFrame:
    """Roll up day ``as_of - 1`` from readings that arrived before ``as_of``; purge that day; log."""
    day = as_of - _dt.timedelta(days=1)
    cutoff = _midnight(as_of)
    present = store.readings().filter((F.col("read_date") == F.lit(day)) & (F.col("dt") < F.lit(cutoff)))
    daily = _stamp(rollups.daily_parts(present))
    this_day = (F.col("year") == day.year) & (F.col("month") == day.month) & (F.col("day") == day.day)
    store.store_rollup(store.daily, daily, DAILY_KEY, on_conflict, period=this_day)
    store.purge(store.spark.range(1).select(F.lit(day).alias("read_date"), F.lit(cutoff).alias("cutoff")))
    _log_one(store, DAILY_COMMAND.format(day=day.day, month=day.month, year=day.year))
    return store.daily.read().filter(
        (F.col("year") == day.year) & (F.col("month") == day.month) & (F.col("day") == day.day)
    )


def close_days(store: HubStore, start: _dt.date, as_of: _dt.date, on_conflict: str = "skip") -> DataFrame:
    """The nightly close for every day from ``start`` to ``as_of - 1``, as one job.

    Equal to running :func:`close_day` night by night: day D averages readings
    dated D that arrived before D+1 and were not purged, then purges exactly
    those.  Days already stored are skipped, so a rerun after a stop adds
    nothing and loses nothing.  One log row per day closed.
    """
    spark = store.spark
    readings = store.readings().filter((F.col("read_date") >= F.lit(start)) & (F.col("read_date") < F.lit(as_of)))
    daily = _stamp(rollups.on_time_daily_parts(readings, start, as_of))
    store.store_rollup(store.daily, daily, DAILY_KEY, on_conflict)
    days = spark.sql(
        f"SELECT explode(sequence(DATE'{start.isoformat()}', DATE'{(as_of - _dt.timedelta(days=1)).isoformat()}')) AS read_date"
    )
    command = F.format_string(
        DAILY_COMMAND.format(day="%d", month="%d", year="%d"), F.dayofmonth("read_date"), F.month("read_date"), F.year("read_date")
    )
    # A day already logged was closed and purged by an earlier run.
    fresh = days.withColumn("command", command).join(store.job_log.read().select("command").distinct(), "command", "left_anti")
    store.purge(fresh.select("read_date", F.to_timestamp(F.date_add("read_date", 1)).alias("cutoff")))
    store.log(fresh.orderBy("read_date").select("command"))
    return store.daily.read().filter(
        (F.make_date("year", "month", "day") >= F.lit(start)) & (F.make_date("year", "month", "day") < F.lit(as_of))
    )


def close_month(store: HubStore, as_of: _dt.date, on_conflict: str = "error") -> DataFrame:
    """Store the unweighted mean of last month's stored daily means per channel; log."""
    year, month = _previous_month(as_of)
    daily = store.daily.read().filter((F.col("year") == year) & (F.col("month") == month))
    monthly = _stamp(rollups.monthly_means(daily))
    this_month = (F.col("year") == year) & (F.col("month") == month)
    store.store_rollup(store.monthly, monthly, MONTHLY_KEY, on_conflict, period=this_month)
    _log_one(store, MONTHLY_COMMAND.format(month=month, year=year))
    return store.monthly.read().filter((F.col("year") == year) & (F.col("month") == month))


def close_year(store: HubStore, as_of: _dt.date, on_conflict: str = "error") -> DataFrame:
    """Store the unweighted mean of last year's stored monthly means per channel; log."""
    year = as_of.year - 1
    monthly = store.monthly.read().filter(F.col("year") == year)
    yearly = _stamp(rollups.yearly_means(monthly))
    store.store_rollup(store.yearly, yearly, YEARLY_KEY, on_conflict, period=F.col("year") == year)
    _log_one(store, YEARLY_COMMAND.format(year=year))
    return store.yearly.read().filter(F.col("year") == year)


def _months_of(year: int) -> list[tuple[int, int]]:
    return [(year, m) for m in range(1, 13)]


def close_previous_day(spark: SparkSession, tables_dir: str, as_of: _dt.date = _dt.date(2024, 3, 1)) -> DataFrame:
    """Nightly close at ``as_of`` over deliveries that arrived before it."""
    _, store = readings_store(spark, tables_dir, "close_previous_day", arrived_before=_midnight(as_of))
    return close_day(store, as_of)


def close_previous_month(spark: SparkSession, tables_dir: str, as_of: _dt.date = _dt.date(2024, 3, 1)) -> DataFrame:
    """Monthly close at ``as_of``, after the nightly closes of every day of that month."""
    _, store = readings_store(spark, tables_dir, "close_previous_month", arrived_before=_midnight(as_of))
    year, month = _previous_month(as_of)
    close_days(store, _dt.date(year, month, 1), as_of.replace(day=1))
    return close_month(store, as_of)


def close_previous_year(spark: SparkSession, tables_dir: str, as_of: _dt.date = _dt.date(2025, 1, 1)) -> DataFrame:
    """Yearly close at ``as_of``, after the nightly and monthly closes of that year."""
    _, store = readings_store(spark, tables_dir, "close_previous_year", arrived_before=_midnight(as_of))
    year = as_of.year - 1
    close_days(store, _dt.date(year, 1, 1), _dt.date(year + 1, 1, 1))
    daily = store.daily.read().filter(F.col("year") == year)
    store.store_rollup(store.monthly, _stamp(rollups.monthly_means(daily)), MONTHLY_KEY, "skip")
    store.log(
        spark.createDataFrame([(MONTHLY_COMMAND.format(month=m, year=y),) for y, m in _months_of(year)], "command string")
    )
    return close_year(store, as_of)


def day_close_catchup(
    spark: SparkSession, tables_dir: str, start: _dt.date = _dt.date(2023, 11, 1), as_of: _dt.date = _dt.date(2025, 3, 1)
) -> DataFrame:
    """Nightly closes for every day from ``start`` up to ``as_of``; the daily store afterwards."""
    _, store = readings_store(spark, tables_dir, "day_close_catchup", arrived_before=_midnight(as_of))
    return close_days(store, start, as_of)


def scheduled_closes(store: HubStore, start: _dt.date, as_of: _dt.date) -> None:
    """Every close the schedule would have run from ``start`` up to ``as_of``, in order of level.

    Nightly closes for each day, then the monthly close for each month that
    ended, then the yearly close for each year that ended, each logged.
    """
    close_days(store, start, as_of)
    months = []
    y, m = start.year, start.month
    while _dt.date(y + (m == 12), m % 12 + 1, 1) <= as_of:
        months.append((y, m))
        y, m = y + (m == 12), m % 12 + 1
    if months:
        daily = store.daily.read().filter(
            F.make_date("year", "month", F.lit(1)).between(F.lit(_dt.date(*months[0], 1)), F.lit(_dt.date(*months[-1], 1)))
        )
        store.store_rollup(store.monthly, _stamp(rollups.monthly_means(daily)), MONTHLY_KEY, "skip")
        _log_new(store, [MONTHLY_COMMAND.format(month=m, year=y) for y, m in months])
    years = [year for year in range(start.year, as_of.year) if _dt.date(year, 1, 1) >= start.replace(month=1, day=1)]
    if years:
        monthly = store.monthly.read().filter(F.col("year").isin(years))
        store.store_rollup(store.yearly, _stamp(rollups.yearly_means(monthly)), YEARLY_KEY, "skip")
        _log_new(store, [YEARLY_COMMAND.format(year=year) for year in years])


def job_log(
    spark: SparkSession, tables_dir: str, start: _dt.date = _dt.date(2023, 11, 1), as_of: _dt.date = _dt.date(2025, 3, 1)
) -> DataFrame:
    """The job log after every scheduled close from ``start`` to ``as_of`` ran over the data."""
    _, store = readings_store(spark, tables_dir, "job_log", arrived_before=_midnight(as_of))
    scheduled_closes(store, start, as_of)
    return store.job_log.read()


def backfill(store: HubStore) -> DataFrame:
    """Store day, month and year means for every period in the stored readings, skipping stored periods."""

    def add(table, rows: DataFrame, keys: list[str]) -> None:
        period = [k for k in keys if k != "id_thingsensor"]
        store.store_rollup(table, _stamp(rows.join(table.read().select(*period).distinct(), period, "left_anti")), keys, "skip")

    add(store.daily, rollups.daily_parts(store.readings()), DAILY_KEY)
    add(store.monthly, rollups.monthly_means(store.daily.read()), MONTHLY_KEY)
    add(store.yearly, rollups.yearly_means(store.monthly.read()), YEARLY_KEY)
    null_int = F.lit(None).cast("int")
    d = store.daily.read().select(F.lit("day").alias("level"), "id_thingsensor", "year", "month", "day", "value")
    m = store.monthly.read().select(F.lit("month").alias("level"), "id_thingsensor", "year", "month", null_int.alias("day"), "value")
    y = store.yearly.read().select(
        F.lit("year").alias("level"), "id_thingsensor", "year", null_int.alias("month"), null_int.alias("day"), "value"
    )
    return d.unionByName(m).unionByName(y)


def rollup_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day, month and year means for every period in the data, stored level by level."""
    _, store = readings_store(spark, tables_dir, "rollup_backfill")
    return backfill(store)


def rollup_sink(spark: SparkSession, tables_dir: str, day: _dt.date = _dt.date(2024, 2, 29)) -> DataFrame:
    """Store one day's means into an empty daily store and read them back."""
    _, store = readings_store(spark, tables_dir, "rollup_sink")
    rows = _stamp(rollups.daily_means(store.readings(), day))
    store.store_rollup(store.daily, rows, DAILY_KEY, "error")
    return store.daily.read()


def purge_rolled_up_days(
    spark: SparkSession, tables_dir: str, first: _dt.date = _dt.date(2024, 1, 1), last: _dt.date = _dt.date(2024, 1, 31)
) -> DataFrame:
    """Stored readings left after purging every reading dated ``first`` to ``last``."""
    _, store = readings_store(spark, tables_dir, "purge_rolled_up_days")
    days = spark.sql(f"SELECT explode(sequence(DATE'{first.isoformat()}', DATE'{last.isoformat()}')) AS read_date")
    store.purge(days.withColumn("cutoff", F.lit(None).cast("timestamp")))
    return store.readings().drop("read_date")


# DuckDB SQL stating the same results over the same tables; the tests compare them.

READINGS_AFTER_JANUARY_PURGE_SQL = with_deliveries(
    """SELECT msg_id, dt, id_thingsensor, dtread, value, message FROM readings
       WHERE CAST(timezone('UTC', dtread) AS DATE) NOT BETWEEN DATE '2024-01-01' AND DATE '2024-01-31'"""
)

_ON_TIME_DAILY = """on_time AS (
    SELECT id_thingsensor, d, avg(value) AS value
    FROM (SELECT id_thingsensor, CAST(timezone('UTC', dtread) AS DATE) AS d, value, CAST(timezone('UTC', dt) AS DATE) AS a
          FROM readings)
    WHERE a <= d AND d >= DATE '{start}' AND d < DATE '{end}'
    GROUP BY id_thingsensor, d
)"""


def _on_time(start: str, end: str, select: str) -> str:
    """The delivery CTEs, the on-time daily means of ``[start, end)``, then ``select``."""
    ctes = with_deliveries("SELECT 1").rsplit("\nSELECT 1", 1)[0]
    return ctes + ",\n" + _ON_TIME_DAILY.format(start=start, end=end) + "\n" + select


CLOSE_PREVIOUS_DAY_SQL = with_deliveries(
    """SELECT id_thingsensor, 2024 AS year, 2 AS month, 29 AS day, avg(value) AS value FROM readings
       WHERE CAST(timezone('UTC', dtread) AS DATE) = DATE '2024-02-29' AND dt < TIMESTAMPTZ '2024-03-01 00:00:00+00'
       GROUP BY id_thingsensor"""
)

CLOSE_PREVIOUS_MONTH_SQL = _on_time(
    "2024-02-01", "2024-03-01",
    "SELECT id_thingsensor, 2024 AS year, 2 AS month, avg(value) AS value FROM on_time GROUP BY id_thingsensor",
)

CLOSE_PREVIOUS_YEAR_SQL = _on_time(
    "2024-01-01", "2025-01-01",
    """SELECT id_thingsensor, 2024 AS year, avg(value) AS value
       FROM (SELECT id_thingsensor, month(d) AS m, avg(value) AS value FROM on_time GROUP BY id_thingsensor, m)
       GROUP BY id_thingsensor""",
)

DAY_CLOSE_CATCHUP_SQL = _on_time(
    "2023-11-01", "2025-03-01",
    "SELECT id_thingsensor, year(d) AS year, month(d) AS month, day(d) AS day, value FROM on_time",
)

_ALL_DAILY = """all_daily AS (
    SELECT id_thingsensor, year(d) AS year, month(d) AS month, day(d) AS day, avg(value) AS value
    FROM (SELECT id_thingsensor, CAST(timezone('UTC', dtread) AS DATE) AS d, value FROM readings)
    GROUP BY id_thingsensor, d
)"""

ROLLUP_BACKFILL_SQL = (
    with_deliveries("SELECT 1").rsplit("\nSELECT 1", 1)[0]
    + ",\n"
    + _ALL_DAILY
    + """,
all_monthly AS (SELECT id_thingsensor, year, month, avg(value) AS value FROM all_daily GROUP BY id_thingsensor, year, month)
SELECT 'day' AS level, id_thingsensor, year, month, day, value FROM all_daily
UNION ALL
SELECT 'month', id_thingsensor, year, month, CAST(NULL AS INTEGER), value FROM all_monthly
UNION ALL
SELECT 'year', id_thingsensor, year, CAST(NULL AS INTEGER), CAST(NULL AS INTEGER), avg(value) FROM all_monthly GROUP BY id_thingsensor, year"""
)

ROLLUP_SINK_SQL = (
    with_deliveries("SELECT 1").rsplit("\nSELECT 1", 1)[0]
    + ",\n"
    + _ALL_DAILY
    + "\nSELECT id_thingsensor, year, month, day, value FROM all_daily WHERE year = 2024 AND month = 2 AND day = 29"
)
