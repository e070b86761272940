"""Explicit schemas for every table the hub reads or writes.

Nothing is inferred: readers pass these to ``spark.read.schema`` and writers
select columns in this order.  Times are UTC ``timestamp`` values.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object, bool]) -> StructType:
    return StructType([StructField(name, dtype, nullable) for name, dtype, nullable in fields])


#: A broker delivery as landed: stable delivery id, arrival time, topic, raw payload text.
MESSAGES = _schema(
    ("msg_id", LongType(), True),
    ("dt", TimestampType(), True),
    ("topic", StringType(), True),
    ("payload", StringType(), True),
    ("qos", IntegerType(), True),
    ("retained", BooleanType(), True),
)
MESSAGE_COLUMNS = [f.name for f in MESSAGES.fields]
#: Columns a delivery must carry to be processed at all.
MESSAGE_REQUIRED = ["msg_id", "dt", "topic", "payload", "qos", "retained"]

PLANS = _schema(
    ("id", LongType(), True),
    ("dt", TimestampType(), True),
    ("name", StringType(), True),
    ("ispublic", BooleanType(), True),
    ("istrigger", BooleanType(), True),
    ("retation", IntegerType(), True),
    ("vlhour", DoubleType(), True),
    ("vltrigger", DoubleType(), True),
    ("visible", BooleanType(), True),
)
SENSORS = _schema(("id", LongType(), True), ("dt", TimestampType(), True), ("name", StringType(), True))
SENSOR_UNITS = _schema(
    ("id", LongType(), True),
    ("dt", TimestampType(), True),
    ("id_sensor", LongType(), True),
    ("name", StringType(), True),
    ("initial", StringType(), True),
    ("precision", ShortType(), True),
    ("isdefault", BooleanType(), True),
    ("expression", StringType(), True),
)
THINGS = _schema(
    ("id", LongType(), True),
    ("dt", TimestampType(), True),
    ("name", StringType(), True),
    ("uuid", StringType(), True),
    ("isrelay", BooleanType(), True),
)
CHANNELS = _schema(
    ("id", LongType(), True),
    ("dt", TimestampType(), True),
    ("id_thing", LongType(), True),
    ("id_sensor", LongType(), True),
)
CHANNEL_PARAMS = _schema(
    ("id", LongType(), True),
    ("dt", TimestampType(), True),
    ("id_thingsensor", LongType(), True),
    ("key", StringType(), True),
    ("value", StringType(), True),
)
ACCOUNTS = _schema(
    ("id", LongType(), True),
    ("dt", TimestampType(), True),
    ("id_plan", LongType(), True),
    ("username", StringType(), True),
    ("city", StringType(), True),
    ("state", StringType(), True),
    ("country", StringType(), True),
    ("status", BooleanType(), True),
)
ACCOUNT_THINGS = _schema(
    ("id", LongType(), True),
    ("dt", TimestampType(), True),
    ("id_account", LongType(), True),
    ("id_thing", LongType(), True),
)
#: Settings and free labels of devices, and labels of channels.
THING_PARAMS = _schema(
    ("id", LongType(), True),
    ("dt", TimestampType(), True),
    ("id_thing", LongType(), True),
    ("key", StringType(), True),
    ("value", StringType(), True),
)
THING_TAGS = _schema(
    ("id", LongType(), True), ("dt", TimestampType(), True), ("id_thing", LongType(), True), ("name", StringType(), True)
)
CHANNEL_TAGS = _schema(
    ("id", LongType(), True), ("dt", TimestampType(), True), ("id_thingsensor", LongType(), True), ("name", StringType(), True)
)
CONNECTIONS = _schema(
    ("id", LongType(), True),
    ("dt", TimestampType(), True),
    ("qos", IntegerType(), True),
    ("retained", BooleanType(), True),
    ("topic", StringType(), True),
)

#: Every table of the registry, the catalog and the connection archive, by name.
TABLES = {
    "messages": MESSAGES,
    "plans": PLANS,
    "sensors": SENSORS,
    "sensor_units": SENSOR_UNITS,
    "things": THINGS,
    "channels": CHANNELS,
    "channel_params": CHANNEL_PARAMS,
    "accounts": ACCOUNTS,
    "account_things": ACCOUNT_THINGS,
    "connections": CONNECTIONS,
}

# Tables the hub writes.
PAYLOADS = _schema(
    ("id", LongType(), True),
    ("dt", TimestampType(), True),
    ("id_connection", LongType(), True),
    ("payload", StringType(), True),
)
READINGS = _schema(
    ("msg_id", LongType(), True),
    ("dt", TimestampType(), True),
    ("id_thingsensor", LongType(), True),
    ("dtread", TimestampType(), True),
    ("value", DoubleType(), True),
    ("message", StringType(), True),
)
READING_COLUMNS = [f.name for f in READINGS.fields]
DAILY = _schema(
    ("dt", TimestampType(), True),
    ("id_thingsensor", LongType(), True),
    ("year", IntegerType(), True),
    ("month", IntegerType(), True),
    ("day", IntegerType(), True),
    ("value", DoubleType(), True),
)
#: Sum and number of the values that a day's mean was first made of, so that late ones can be added.
DAILY_PARTS = (StructField("total", DoubleType(), True), StructField("n_values", LongType(), True))
MONTHLY = _schema(
    ("dt", TimestampType(), True),
    ("id_thingsensor", LongType(), True),
    ("year", IntegerType(), True),
    ("month", IntegerType(), True),
    ("value", DoubleType(), True),
)
YEARLY = _schema(
    ("dt", TimestampType(), True),
    ("id_thingsensor", LongType(), True),
    ("year", IntegerType(), True),
    ("value", DoubleType(), True),
)
JOB_LOG = _schema(("dt", TimestampType(), True), ("command", StringType(), True))
REJECTS = StructType(MESSAGES.fields + [StructField("outcome", StringType(), True)])
#: When each device id was first registered, as the stream of registrations told it.
REGISTRATIONS = _schema(("thing_uuid", StringType(), True), ("registered", TimestampType(), True))
#: What became of each delivery that may have waited for its device.
ADMISSIONS = _schema(
    ("msg_id", LongType(), True), ("dt", TimestampType(), True), ("outcome", StringType(), True), ("admitted_at", TimestampType(), True)
)
#: Landed lines that are no delivery, with the path of their file.
MISFIT_LINES = _schema(("line", StringType(), True), ("file", StringType(), True))
#: Logical deletes of stored readings: every reading dated ``read_date`` that
#: arrived before ``cutoff`` is gone.
PURGES = _schema(("read_date", DateType(), True), ("cutoff", TimestampType(), True), ("dt", TimestampType(), True))
#: How many readings of a date the purges up to ``purged_at`` removed from the files.
RECLAIMS = _schema(("read_date", DateType(), True), ("purged_at", TimestampType(), True), ("n_deleted", LongType(), True))
#: Key values that break a rule of the stored tables, as found in one write (``source``).
FINDINGS = _schema(
    ("table_name", StringType(), True),
    ("rule", StringType(), True),
    ("column_names", StringType(), True),
    ("key_value", StringType(), True),
    ("n_rows", LongType(), True),
    ("source", StringType(), True),
)
#: Writes whose rows have been checked.
CHECKED = _schema(("table_name", StringType(), True), ("source", StringType(), True))
