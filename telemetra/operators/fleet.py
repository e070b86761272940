"""Reports about the fleet: outages, usage per account, alarms."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from telemetra.operators import decode
from telemetra.operators.joins import lookup_join
from telemetra.operators.rollups import with_read_date

#: Parameter keys that set a channel's alarm limits, with the kind of alarm each raises.
ALARM_KEYS = {"alarm_high": "high", "alarm_low": "low"}
_DECIMAL = r"\A-?[0-9]+(\.[0-9]+)?\z"


def outages(classified: DataFrame, things: DataFrame, shortest: _dt.timedelta) -> DataFrame:
    """``id_thing, from_dt, to_dt, silent_seconds`` for every silence longer than ``shortest``.

    ``to_dt`` is NULL while an outage is still going on at the latest arrival.
    Arrivals are first reduced to the earliest and latest of each time slot as
    long as ``shortest``, which no outage fits into, so a busy thing's deliveries
    never meet in one task.
    """
    width = int(shortest.total_seconds() * 1_000_000)
    latest = classified.agg(F.max("dt")).first()[0]
    slot = F.floor(F.unix_micros("dt") / F.lit(width))
    heard = decode.stored(classified).groupBy("thing_uuid", slot.alias("slot")).agg(F.min("dt").alias("first"), F.max("dt").alias("last"))
    following = F.lead("first").over(Window.partitionBy("thing_uuid").orderBy("slot"))
    until = F.coalesce("to_dt", F.lit(latest))
    silent = F.unix_micros(until) - F.unix_micros("from_dt")
    gaps = heard.select("thing_uuid", F.col("last").alias("from_dt"), following.alias("to_dt")).filter(silent > width)
    uuids = things.select(F.lower("uuid").alias("thing_uuid"), F.col("id").alias("id_thing"))
    return gaps.join(uuids, "thing_uuid").select("id_thing", "from_dt", "to_dt", F.floor(silent / 1_000_000).cast("bigint").alias("silent_seconds"))


def account_usage(classified: DataFrame, registry: decode.Registry, accounts: DataFrame, account_things: DataFrame) -> DataFrame:
    """Things heard, deliveries, payload bytes and readings per owner and month of arrival.

    A thing belongs to the account of its ``account_things`` row with the smallest
    id; things without an existing owner are counted under a NULL account.
    """
    month = [F.year("dt").alias("year"), F.month("dt").alias("month")]
    per_topic = decode.stored(classified).groupBy("thing_uuid", "sensor_id", *month).agg(
        F.count(F.lit(1)).alias("n_deliveries"),
        F.sum(F.octet_length("payload")).alias("n_payload_bytes"),
        F.count(F.when(F.col("outcome") == "ok", 1)).alias("n_ok"),
    )
    keys = ["id_thing", "year", "month"]
    heard = per_topic.join(registry.thing_keys(), "thing_uuid").groupBy(*keys).agg(F.sum("n_deliveries").alias("n_deliveries"), F.sum("n_payload_bytes").alias("n_payload_bytes"))
    read = per_topic.join(registry.channel_map(), ["thing_uuid", "sensor_id"]).groupBy(*keys).agg(F.sum("n_ok").alias("n_readings"))
    first = account_things.groupBy("id_thing").agg(F.min_by("id_account", "id").alias("id"))
    owners = first.join(accounts.select("id").distinct(), "id").select("id_thing", F.col("id").alias("id_account"))
    used = heard.join(read, keys, "left").join(owners, "id_thing", "left")
    return used.groupBy("id_account", "year", "month").agg(
        F.count(F.lit(1)).alias("n_things"),
        F.sum("n_deliveries").alias("n_deliveries"),
        F.sum("n_payload_bytes").alias("n_payload_bytes"),
        F.sum(F.coalesce("n_readings", F.lit(0))).alias("n_readings"),
    )


def plain_decimals(channel_params: DataFrame, kind: Column) -> DataFrame:
    """``id_thingsensor, kind, number`` of parameters: of repeated kinds the row with the smallest id holds.

    Kinds whose value is no plain decimal number are left out.
    """
    first = channel_params.groupBy("id_thingsensor", kind.alias("kind")).agg(F.min_by("value", "id").alias("text"))
    return first.filter(F.col("text").rlike(_DECIMAL)).select("id_thingsensor", "kind", F.col("text").cast("double").alias("number"))


def alarm_limits(channel_params: DataFrame) -> DataFrame:
    """``id_thingsensor, kind, limit_value`` of every alarm limit that is set."""
    kind = F.coalesce(*[F.when(F.col("key") == key, kind) for key, kind in ALARM_KEYS.items()])
    return plain_decimals(channel_params.filter(kind.isNotNull()), kind).withColumnRenamed("number", "limit_value")


def threshold_alarms(readings: DataFrame, channel_params: DataFrame) -> DataFrame:
    """Every unbroken run of a channel's readings beyond one of its alarm limits.

    ``readings`` are decoded with ``signed``.  Runs are found within each channel
    and day first; only a day's first and last run can go on in a neighbouring
    day, so only those are brought together per channel.
    """
    numbers = with_read_date(readings).filter(F.col("value").isNotNull()).select("id_thingsensor", "read_date", "dtread", "dt", "msg_id", "value")
    limited = lookup_join(numbers, alarm_limits(channel_params), "id_thingsensor")
    beyond = F.when(F.col("kind") == "high", F.col("value") > F.col("limit_value")).otherwise(F.col("value") < F.col("limit_value"))
    channel = ["id_thingsensor", "kind", "limit_value"]
    at = F.struct("dtread", "dt", "msg_id")
    in_day = Window.partitionBy(*channel, "read_date").orderBy("at")

    def runs(starts: Column, window) -> Column:
        return F.sum(F.when(starts, 1).otherwise(0)).over(window.rowsBetween(Window.unboundedPreceding, 0))

    marked = limited.select(*channel, "read_date", at.alias("at"), "value", beyond.alias("beyond"))
    changed = marked.withColumn("new", ~F.col("beyond").eqNullSafe(F.lag("beyond").over(in_day)))
    daily = changed.withColumn("run", runs(F.col("new"), in_day)).groupBy(*channel, "read_date", "run", "beyond").agg(
        F.min("at").alias("first"), F.max("at").alias("last"), F.count(F.lit(1)).alias("n"), F.max("value").alias("most"), F.min("value").alias("least")
    )
    day = Window.partitionBy(*channel, "read_date")
    edge = daily.withColumn("edge", (F.col("run") == 1) | (F.col("run") == F.max("run").over(day)))
    inner = edge.filter("NOT edge AND beyond")
    across = Window.partitionBy(*channel).orderBy("first")
    goes_on = F.col("beyond") & F.lag("beyond").over(across) & (F.lag("read_date").over(across) != F.col("read_date"))
    joined = edge.filter("edge").withColumn("new", ~F.coalesce(goes_on, F.lit(False)))
    joined = joined.withColumn("episode", runs(F.col("new"), across)).filter("beyond").groupBy(*channel, "episode").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("n").alias("n"), F.max("most").alias("most"), F.min("least").alias("least")
    )
    columns = [*channel, "first", "last", "n", "most", "least"]
    return inner.select(*columns).unionByName(joined.select(*columns)).select(
        "id_thingsensor", "kind", F.col("first.msg_id").alias("start_msg_id"), "limit_value",
        F.col("first.dtread").alias("start_dtread"), F.col("last.dtread").alias("end_dtread"), F.col("n").alias("n_readings"),
        F.when(F.col("kind") == "high", F.col("most")).otherwise(F.col("least")).alias("peak"),
    )
