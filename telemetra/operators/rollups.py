"""Daily, monthly and yearly means per channel, and the period filters they use.

Each level is the unweighted mean of the level below: a month is the mean of
its daily means, a year the mean of its monthly means.  ``AVG`` skips NULLs,
so a channel with only text readings on a day gets a row whose value is NULL,
and a day with no reading gets no row.  ``DataFrame.rollup`` would average raw
readings at every level and is therefore not used.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemetra.schemas import READING_COLUMNS


def read_date(readings: DataFrame) -> Column:
    """UTC date of ``dtread``; the stored partition column when there is one (prunes files)."""
    return F.col("read_date") if "read_date" in readings.columns else F.to_date("dtread")


def with_read_date(readings: DataFrame) -> DataFrame:
    if "read_date" in readings.columns:
        return readings
    return readings.withColumn("read_date", F.to_date("dtread"))


def daily_parts(readings: DataFrame) -> DataFrame:
    """:func:`daily_means` with the ``total`` and the number (``n_values``) of the values that arrived in time.

    Late values can be added to these at any time, again and again, without counting one twice.
    """
    in_time = F.when(F.to_date("dt") <= F.col("read_date"), F.col("value"))
    grouped = with_read_date(readings).groupBy("id_thingsensor", "read_date").agg(
        F.avg("value").alias("value"), F.sum(in_time).alias("total"), F.count(in_time).alias("n_values")
    )
    return grouped.select(
        "id_thingsensor",
        F.year("read_date").alias("year"),
        F.month("read_date").alias("month"),
        F.dayofmonth("read_date").alias("day"),
        "value",
        "total",
        "n_values",
    )


def daily_means(readings: DataFrame, day: _dt.date | None = None) -> DataFrame:
    """``id_thingsensor, year, month, day, value``: mean of each channel's readings per UTC day."""
    dated = with_read_date(readings)
    if day is not None:
        dated = dated.filter(F.col("read_date") == F.lit(day))
    return daily_parts(dated).drop("total", "n_values")


def monthly_means(daily: DataFrame, year: int | None = None, month: int | None = None) -> DataFrame:
    """``id_thingsensor, year, month, value``: unweighted mean of the daily means."""
    if year is not None:
        daily = daily.filter(F.col("year") == F.lit(year))
    if month is not None:
        daily = daily.filter(F.col("month") == F.lit(month))
    return daily.groupBy("id_thingsensor", "year", "month").agg(F.avg("value").alias("value"))


def yearly_means(monthly: DataFrame, year: int | None = None) -> DataFrame:
    """``id_thingsensor, year, value``: unweighted mean of the monthly means."""
    if year is not None:
        monthly = monthly.filter(F.col("year") == F.lit(year))
    return monthly.groupBy("id_thingsensor", "year").agg(F.avg("value").alias("value"))


def period_bounds(kind: str, year: int, month: int | None = None, day: int | None = None) -> tuple[_dt.date, _dt.date]:
    """First day of the period and first day after it."""
    if kind == "day":
        start = _dt.date(year, month, day)
        return start, start + _dt.timedelta(days=1)
    if kind == "month":
        start = _dt.date(year, month, 1)
        end = _dt.date(year + (month == 12), month % 12 + 1, 1)
        return start, end
    if kind == "year":
        return _dt.date(year, 1, 1), _dt.date(year + 1, 1, 1)
    raise ValueError(f"period kind must be day, month or year, not {kind!r}")


def period_filter(readings: DataFrame, kind: str = "month", year: int = 2024, month: int | None = 2, day: int | None = None) -> DataFrame:
    """Readings whose UTC date of ``dtread`` falls in one day, month or year, columns unchanged."""
    start, end = period_bounds(kind, year, month, day)
    d = read_date(readings)
    return readings.filter((d >= F.lit(start)) & (d < F.lit(end)))


def late_readings(readings: DataFrame) -> DataFrame:
    """Readings that arrived on a later UTC date than their event date, with ``days_late``."""
    arrival_date, event_date = F.to_date("dt"), F.to_date("dtread")
    return readings.filter(arrival_date > event_date).select(
        *READING_COLUMNS, F.datediff(arrival_date, event_date).alias("days_late")
    )


def future_dated_readings(readings: DataFrame) -> DataFrame:
    """Readings whose event time is after their arrival, with whole ``lead_seconds``."""
    lead = F.floor((F.unix_micros("dtread") - F.unix_micros("dt")) / F.lit(1_000_000)).cast("bigint")
    return readings.filter(F.col("dtread") > F.col("dt")).select(*READING_COLUMNS, lead.alias("lead_seconds"))


def rollup_coverage(daily: DataFrame) -> DataFrame:
    """Per channel and month: days with a daily row, days with a value, and calendar days."""
    counts = daily.groupBy("id_thingsensor", "year", "month").agg(
        F.count(F.lit(1)).alias("days_with_rows"), F.count("value").alias("days_with_value")
    )
    first = F.make_date(F.col("year"), F.col("month"), F.lit(1))
    return counts.withColumn("days_in_month", F.dayofmonth(F.last_day(first)))


def on_time_daily_parts(readings: DataFrame, first_day: _dt.date | None = None, end_day: _dt.date | None = None) -> DataFrame:
    """Daily means as the nightly close stores them: only readings that arrived before the next midnight.

    Equivalent to running the close each night for every day in
    ``[first_day, end_day)``; later (late) readings are left out.
    """
    dated = with_read_date(readings).filter(F.to_date("dt") <= F.col("read_date"))
    if first_day is not None:
        dated = dated.filter(F.col("read_date") >= F.lit(first_day))
    if end_day is not None:
        dated = dated.filter(F.col("read_date") < F.lit(end_day))
    return daily_parts(dated)


def late_parts(readings: DataFrame) -> DataFrame:
    """``id_thingsensor, year, month, day, late_total, late_values, n_late`` of the readings that arrived after their day."""
    late = with_read_date(readings).filter(F.to_date("dt") > F.col("read_date"))
    grouped = late.groupBy("id_thingsensor", "read_date").agg(
        F.sum("value").alias("late_total"), F.count("value").alias("late_values"), F.count(F.lit(1)).alias("n_late")
    )
    day = {"year": F.year("read_date"), "month": F.month("read_date"), "day": F.dayofmonth("read_date")}
    return grouped.withColumns(day).drop("read_date")


def signed_means(readings: DataFrame) -> DataFrame:
    """Day, month and year means with and without numbers below zero.

    ``readings`` are decoded with ``signed``.  Returns ``level, id_thingsensor,
    year, month, day, value, unsigned_value``.
    """
    columns = ["value", "unsigned_value"]
    means = [F.avg(c).alias(c) for c in columns]
    numbers = with_read_date(readings).withColumn("unsigned_value", F.when(F.col("message").isNull(), F.col("value")))
    daily = numbers.groupBy("id_thingsensor", "read_date").agg(*means)
    daily = daily.select("id_thingsensor", F.year("read_date").alias("year"), F.month("read_date").alias("month"), F.dayofmonth("read_date").alias("day"), *columns)
    monthly = daily.groupBy("id_thingsensor", "year", "month").agg(*means)
    yearly = monthly.groupBy("id_thingsensor", "year").agg(*means)
    # Sums of opposite signs leave rounding dust where the mean is 0.
    clean = [F.when(F.abs(c) < 1e-9, 0.0).otherwise(F.col(c)).alias(c) for c in columns]
    none = F.lit(None).cast("int")
    levels = [("day", daily, "month", "day"), ("month", monthly, "month", none), ("year", yearly, none, none)]
    out = [
        df.select(F.lit(level).alias("level"), "id_thingsensor", "year", (F.col(m) if isinstance(m, str) else m).alias("month"), (F.col(d) if isinstance(d, str) else d).alias("day"), *clean)
        for level, df, m, d in levels
    ]
    return out[0].unionByName(out[1]).unionByName(out[2])
