"""Decode, classification and rollup reports over a folder of tables."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.operators import decode, reports, rollups
from telemetra.plans.inputs import Tables
from telemetra.plans.duckdb_sql import with_deliveries
from telemetra.schemas import MESSAGE_COLUMNS


def message_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed delivery, read with the fixed message schema, values unchanged."""
    return Tables(spark, tables_dir).messages.select(*MESSAGE_COLUMNS)


def topic_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``msg_id, topic, thing_uuid, sensor_id`` for every delivery."""
    return reports.topic_keys(Tables(spark, tables_dir).messages)


def payload_validate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``msg_id, payload, is_json, is_object`` for every delivery."""
    decoded = decode.decorate(Tables(spark, tables_dir).messages)
    return decoded.select("msg_id", "payload", "is_json", "is_object")


def _json_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decode.decorate(Tables(spark, tables_dir).messages).filter(F.col("is_json"))


def event_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``msg_id, dt, dtread, time_ok`` for every delivery whose payload is JSON."""
    return _json_deliveries(spark, tables_dir).select("msg_id", "dt", "dtread", "time_ok")


def numeric_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``msg_id, value, number_ok`` for every delivery whose payload is JSON."""
    return _json_deliveries(spark, tables_dir).select("msg_id", "value", "number_ok")


def text_message(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``msg_id, message, too_long`` for every delivery whose payload is JSON."""
    return _json_deliveries(spark, tables_dir).select("msg_id", "message", "too_long")


def classified(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return decode.classify(t.messages, t.registry)


def reject_routing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deliveries that cannot be stored, with the outcome that stops them."""
    return decode.rejects(classified(spark, tables_dir))


def known_thing_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deliveries whose topic names a registered thing."""
    t = Tables(spark, tables_dir)
    return decode.known_thing_filter(t.messages, t.registry)


def decode_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One reading per ``ok`` delivery and matching channel."""
    t = Tables(spark, tables_dir)
    return decode.decode_readings(t.messages, t.registry)


def daily_average(spark: SparkSession, tables_dir: str, day: _dt.date | None = None) -> DataFrame:
    """Mean reading per channel and UTC day of event time (one day, or all)."""
    return rollups.daily_means(decode_readings(spark, tables_dir), day)


def monthly_average(spark: SparkSession, tables_dir: str, year: int | None = None, month: int | None = None) -> DataFrame:
    """Unweighted mean of daily means per channel and month."""
    return rollups.monthly_means(daily_average(spark, tables_dir), year, month)


def yearly_average(spark: SparkSession, tables_dir: str, year: int | None = None) -> DataFrame:
    """Unweighted mean of monthly means per channel and year."""
    return rollups.yearly_means(monthly_average(spark, tables_dir), year)


def period_filter(
    spark: SparkSession, tables_dir: str, kind: str = "month", year: int = 2024, month: int | None = 2, day: int | None = None
) -> DataFrame:
    """Readings of one UTC day, month or year (by default February 2024)."""
    return rollups.period_filter(decode_readings(spark, tables_dir), kind, year, month, day)


def late_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings that arrived after their day closed, with ``days_late``."""
    return rollups.late_readings(decode_readings(spark, tables_dir))


def future_dated_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings whose event time lies after their arrival, with ``lead_seconds``."""
    return rollups.future_dated_readings(decode_readings(spark, tables_dir))


def rollup_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per channel and month, days feeding the monthly mean and days with numbers."""
    return rollups.rollup_coverage(daily_average(spark, tables_dir))


def message_outcome_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deliveries per UTC arrival date and outcome."""
    return reports.outcome_counts(classified(spark, tables_dir))


def ingest_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per arrival date: every delivery archived or rejected, and the readings made."""
    return reports.reconciliation(classified(spark, tables_dir))


def duplicate_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Content delivered more than once, by redelivery or resend."""
    return reports.duplicate_deliveries(Tables(spark, tables_dir).messages)


def channel_fanout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Thing and sensor pairs registered as several channels."""
    t = Tables(spark, tables_dir)
    return reports.channel_fanout(decode.classify(t.messages, t.registry), t.registry)


def unknown_thing_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unregistered uuid prefixes that are publishing."""
    t = Tables(spark, tables_dir)
    return reports.unknown_thing_topics(t.messages, t.registry)


def unattached_sensor_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Thing and sensor pairs that publish without a channel."""
    t = Tables(spark, tables_dir)
    return reports.unattached_sensor_topics(decode.classify(t.messages, t.registry), t.registry)


def connection_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored deliveries per connection key, marking keys new to the connection archive."""
    t = Tables(spark, tables_dir)
    return reports.connection_usage(decode.classify(t.messages, t.registry), t.connections)


def silent_channels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registered channels that produced no reading."""
    t = Tables(spark, tables_dir)
    return reports.silent_channels(decode.decode_readings(t.messages, t.registry), t.registry)


def thing_last_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored delivery count and last arrival of every registered thing."""
    t = Tables(spark, tables_dir)
    return reports.thing_last_seen(decode.classify(t.messages, t.registry), t.registry)


def top_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten busiest topics by deliveries."""
    return reports.top_topics(Tables(spark, tables_dir).messages)


def approx_active_channels_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct channels reporting per UTC day of event time."""
    return reports.active_channels_per_day(decode_readings(spark, tables_dir))


def approx_active_things_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct registered things with stored deliveries per arrival day."""
    t = Tables(spark, tables_dir)
    return reports.active_things_per_day(decode.classify(t.messages, t.registry), t.registry)


# DuckDB SQL stating the same results over the same tables; the tests compare each
# report with an independent implementation.  Dates are taken in UTC.

MESSAGE_SOURCE_SQL = "SELECT msg_id, dt, topic, payload, qos, retained FROM messages"

TOPIC_SPLIT_SQL = with_deliveries("SELECT msg_id, topic, thing_uuid, sensor_id FROM topics")

PAYLOAD_VALIDATE_SQL = with_deliveries("SELECT msg_id, payload, is_json, coalesce(is_object, false) AS is_object FROM decoded")

EVENT_TIME_SQL = with_deliveries("SELECT msg_id, dt, dtread, time_ok FROM decoded WHERE is_json")

NUMERIC_VALUE_SQL = with_deliveries("SELECT msg_id, value, number_ok FROM decoded WHERE is_json")

TEXT_MESSAGE_SQL = with_deliveries(
    "SELECT msg_id, message, coalesce(length(message) > 256, false) AS too_long FROM decoded WHERE is_json"
)

REJECT_ROUTING_SQL = with_deliveries(
    "SELECT msg_id, dt, topic, payload, qos, retained, outcome FROM classified WHERE outcome NOT IN ('ok', 'no_channel')"
)

KNOWN_THING_FILTER_SQL = with_deliveries(
    "SELECT msg_id, dt, topic, payload, qos, retained FROM topics WHERE thing_uuid IN (SELECT thing_uuid FROM thing_keys)"
)

DECODE_READINGS_SQL = with_deliveries("SELECT msg_id, dt, id_thingsensor, dtread, value, message FROM readings")

PERIOD_FILTER_SQL = with_deliveries(
    """SELECT msg_id, dt, id_thingsensor, dtread, value, message FROM readings
       WHERE CAST(timezone('UTC', dtread) AS DATE) BETWEEN DATE '2024-02-01' AND DATE '2024-02-29'"""
)

LATE_READINGS_SQL = with_deliveries(
    """SELECT msg_id, dt, id_thingsensor, dtread, value, message,
              CAST(date_diff('day', CAST(timezone('UTC', dtread) AS DATE), CAST(timezone('UTC', dt) AS DATE)) AS INTEGER) AS days_late
       FROM readings WHERE CAST(timezone('UTC', dt) AS DATE) > CAST(timezone('UTC', dtread) AS DATE)"""
)

FUTURE_DATED_READINGS_SQL = with_deliveries(
    """SELECT msg_id, dt, id_thingsensor, dtread, value, message,
              (epoch_us(dtread) - epoch_us(dt)) // 1000000 AS lead_seconds
       FROM readings WHERE dtread > dt"""
)

DAILY_AVERAGE_SQL = with_deliveries(
    """SELECT id_thingsensor, year(d) AS year, month(d) AS month, day(d) AS day, avg(value) AS value
       FROM (SELECT id_thingsensor, CAST(timezone('UTC', dtread) AS DATE) AS d, value FROM readings)
       GROUP BY id_thingsensor, d"""
)

MONTHLY_AVERAGE_SQL = (
    "WITH daily AS (" + DAILY_AVERAGE_SQL + ")\n"
    "SELECT id_thingsensor, year, month, avg(value) AS value FROM daily GROUP BY id_thingsensor, year, month"
)

YEARLY_AVERAGE_SQL = (
    "WITH monthly AS (" + MONTHLY_AVERAGE_SQL + ")\n"
    "SELECT id_thingsensor, year, avg(value) AS value FROM monthly GROUP BY id_thingsensor, year"
)

ROLLUP_COVERAGE_SQL = with_deliveries(
    """SELECT id_thingsensor, year, month, count(*) AS days_with_rows, count(has_value) AS days_with_value,
              CAST(day(last_day(make_date(year, month, 1))) AS INTEGER) AS days_in_month
       FROM (SELECT id_thingsensor, year(d) AS year, month(d) AS month, d,
                    CASE WHEN count(value) > 0 THEN 1 END AS has_value
             FROM (SELECT id_thingsensor, CAST(timezone('UTC', dtread) AS DATE) AS d, value FROM readings)
             GROUP BY id_thingsensor, d)
       GROUP BY id_thingsensor, year, month"""
)

MESSAGE_OUTCOME_COUNTS_SQL = with_deliveries(
    """SELECT CAST(timezone('UTC', dt) AS DATE) AS arrival_date, outcome, count(*) AS n_deliveries
       FROM classified GROUP BY ALL"""
)

INGEST_RECONCILIATION_SQL = with_deliveries(
    """SELECT arrival_date, n_deliveries, n_archived, n_rejected, n_readings,
              n_deliveries = n_archived + n_rejected AS balanced
       FROM (SELECT CAST(timezone('UTC', dt) AS DATE) AS arrival_date, count(*) AS n_deliveries,
                    count(*) FILTER (WHERE outcome IN ('ok', 'no_channel')) AS n_archived,
                    count(*) FILTER (WHERE outcome NOT IN ('ok', 'no_channel')) AS n_rejected,
                    coalesce(sum(n_channels) FILTER (WHERE outcome = 'ok'), 0) AS n_readings
             FROM classified GROUP BY 1)"""
)

DUPLICATE_DELIVERIES_SQL = """
SELECT topic, payload, count(*) AS n_deliveries, count(DISTINCT msg_id) AS n_ids, min(dt) AS first_dt, max(dt) AS last_dt
FROM messages GROUP BY topic, payload HAVING count(*) >= 2
"""

CHANNEL_FANOUT_SQL = with_deliveries(
    """SELECT p.id_thing, p.id_sensor, p.n_channels, coalesce(o.n_ok, 0) AS n_ok
       FROM (SELECT id_thing, id_sensor, count(*) AS n_channels FROM channels GROUP BY ALL HAVING count(*) >= 2) p
       LEFT JOIN (SELECT k.id_thing, c.sensor_id AS id_sensor, count(*) AS n_ok
                  FROM classified c JOIN thing_keys k ON k.thing_uuid = c.thing_uuid
                  WHERE c.outcome = 'ok' GROUP BY ALL) o
              ON o.id_thing = p.id_thing AND o.id_sensor = p.id_sensor"""
)

UNKNOWN_THING_TOPICS_SQL = with_deliveries(
    """SELECT thing_uuid AS thing_key, count(*) AS n_deliveries, count(DISTINCT topic) AS n_topics,
              min(dt) AS first_dt, max(dt) AS last_dt
       FROM classified WHERE outcome = 'unknown_thing' GROUP BY thing_uuid"""
)

UNATTACHED_SENSOR_TOPICS_SQL = with_deliveries(
    """SELECT k.id_thing, c.sensor_id, count(*) AS n_deliveries, min(c.dt) AS first_dt, max(c.dt) AS last_dt
       FROM classified c JOIN thing_keys k ON k.thing_uuid = c.thing_uuid
       WHERE c.outcome = 'no_channel' GROUP BY k.id_thing, c.sensor_id"""
)

CONNECTION_USAGE_SQL = with_deliveries(
    """SELECT u.qos, u.retained, u.topic, u.n_deliveries, u.first_dt, u.last_dt,
              NOT EXISTS (SELECT 1 FROM connections k WHERE k.qos = u.qos AND k.retained = u.retained AND k.topic = u.topic) AS is_new
       FROM (SELECT qos, retained, topic, count(*) AS n_deliveries, min(dt) AS first_dt, max(dt) AS last_dt
             FROM classified WHERE outcome IN ('ok', 'no_channel') GROUP BY qos, retained, topic) u"""
)

SILENT_CHANNELS_SQL = with_deliveries(
    """SELECT c.id AS id_thingsensor, c.id_thing, c.id_sensor, c.dt FROM channels c
       WHERE c.id_thing IN (SELECT id FROM things)
         AND c.id NOT IN (SELECT id_thingsensor FROM readings)"""
)

THING_LAST_SEEN_SQL = with_deliveries(
    """SELECT k.id_thing, coalesce(s.n, 0) AS n_deliveries, s.last_dt
       FROM thing_keys k
       LEFT JOIN (SELECT thing_uuid, count(*) AS n, max(dt) AS last_dt FROM classified
                  WHERE outcome IN ('ok', 'no_channel') GROUP BY thing_uuid) s ON s.thing_uuid = k.thing_uuid"""
)

TOP_TOPICS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n_deliveries DESC, topic ASC) AS INTEGER) AS rank, topic, n_deliveries
FROM (SELECT topic, count(*) AS n_deliveries FROM messages GROUP BY topic)
ORDER BY n_deliveries DESC, topic ASC LIMIT 10
"""


def thing_registration_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Things with deliveries before their registration: count, first such arrival, first ok after."""
    t = Tables(spark, tables_dir)
    live = decode.Registry(t.things, t.channels, live=True)
    return reports.registration_gaps(decode.classify(t.messages, live), live)
