"""Ingest landed deliveries: gate, classify, upsert connections, archive, store readings and rejects.

One batch is classified once (persisted for the four writes that read it),
and every write is a commit tagged with the batch id, so rerunning a batch
replaces its output instead of adding to it.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.operators import connections as conn
from telemetra.operators import decode
from telemetra.operators.joins import lookup_join
from telemetra.plans.inputs import Tables
from telemetra.plans.duckdb_sql import with_deliveries
from telemetra.schemas import MESSAGE_COLUMNS
from telemetra.session import run_dir
from telemetra.sinks.store import HubStore

#: Batch id used when a whole landed table is ingested at once.
LANDED_BATCH = "landed"
#: What the writes of an ingest need of a classified delivery.
CLASSIFIED_COLUMNS = [*MESSAGE_COLUMNS, "outcome", "dtread", "value", "message", "channels", "existing"]


def ingest_batch(store: HubStore, messages: DataFrame, registry: decode.Registry, batch: str) -> None:
    """Ingest one batch of deliveries into ``store``."""
    existing = store.connections(exclude_batch=batch)
    told = conn.with_existing(decode.classify(messages, registry, conn.by_device(existing)))
    classified = told.select(*CLASSIFIED_COLUMNS).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        n = classified.count()
        store.new_connections.write(conn.assign_ids(conn.new_connection_keys(classified), existing), batch)

        archived = conn.with_connection_ids(decode.stored(classified), store.new_connections.read())
        store.payloads.write(
            archived.select(
                F.col("msg_id").alias("id"), "dt", "id_connection", "payload", F.to_date("dt").alias("arrival_date")
            ),
            batch,
            expected_rows=n,
        )
        store.rejects.write(decode.rejects(classified).withColumn("arrival_date", F.to_date("dt")), batch, n)

        readings = decode.readings_from_classified(classified, registry)
        store.readings_table.write(readings.withColumn("read_date", F.to_date("dtread")), batch, n)
    finally:
        classified.unpersist()


def ingested_store(spark: SparkSession, tables_dir: str, name: str, arrived_before=None) -> tuple[Tables, HubStore]:
    """A fresh store holding the ingest of ``tables_dir``'s messages (optionally only earlier arrivals)."""
    t = Tables(spark, tables_dir)
    store = HubStore(spark, run_dir(spark, name), base_connections=t.connections)
    messages = t.messages
    if arrived_before is not None:
        messages = messages.filter(F.col("dt") < F.lit(arrived_before))
    ingest_batch(store, messages, t.registry, LANDED_BATCH)
    return t, store


def readings_store(spark: SparkSession, tables_dir: str, name: str, arrived_before=None) -> tuple[Tables, HubStore]:
    """A fresh store holding only the readings of ``tables_dir``'s messages (optionally earlier arrivals).

    The period closes, purges and backfills read nothing but stored readings,
    so they skip the archive, reject and connection writes of a full ingest.
    """
    t = Tables(spark, tables_dir)
    store = HubStore(spark, run_dir(spark, name), base_connections=t.connections)
    messages = t.messages
    if arrived_before is not None:
        messages = messages.filter(F.col("dt") < F.lit(arrived_before))
    readings = decode.decode_readings(messages, t.registry).withColumn("read_date", F.to_date("dtread"))
    store.readings_table.write(readings, LANDED_BATCH, expected_rows=messages.count())
    return t, store


def batch_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole ingest of the landed messages; returns the readings written, with ``read_date``."""
    _, store = ingested_store(spark, tables_dir, "batch_ingest")
    return store.readings()


def reading_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings stored by event date, read back; rewriting the batch leaves them unchanged."""
    _, store = ingested_store(spark, tables_dir, "reading_sink")
    return store.readings()


def connection_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The connection archive after the upsert: existing rows unchanged plus one row per new key."""
    _, store = ingested_store(spark, tables_dir, "connection_upsert")
    return store.connections().select("id", "dt", "qos", "retained", "topic")


def payload_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored delivery's raw payload with its connection id and arrival time."""
    _, store = ingested_store(spark, tables_dir, "payload_archive")
    return store.payloads.read().select("id", "dt", "id_connection", "payload")


def archived_with_connections(store: HubStore) -> DataFrame:
    """All archived payloads with the ``qos, retained, topic`` of their connection."""
    keys = store.connections().select(F.col("id").alias("id_connection"), "qos", "retained", "topic")
    return lookup_join(store.payloads.read(), keys, "id_connection")


def join_connection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``id, id_connection, qos, retained, topic`` for every archived payload."""
    _, store = ingested_store(spark, tables_dir, "join_connection")
    return archived_with_connections(store).select("id", "id_connection", "qos", "retained", "topic")


def replay(store: HubStore, registry: decode.Registry, payload_ids: DataFrame | None = None) -> DataFrame:
    """Re-derive readings from the archive, for all payloads or those in ``payload_ids`` (column ``id``)."""
    archived = store.payloads.read().select("id", "dt", "id_connection", "payload")
    if payload_ids is not None:
        archived = archived.join(payload_ids.select("id").distinct(), "id", "left_semi")
    return decode.decode_archived(archived, store.connections(), registry)


def replay_after_registration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings recovered by replaying payloads archived without a channel, once channels are registered.

    Ingest gates each delivery against the registry as it was on arrival, so a
    delivery whose channel was registered later is archived as ``no_channel``.
    Replaying exactly those payloads against today's registry yields the
    readings that were missed.
    """
    t = Tables(spark, tables_dir)
    store = HubStore(spark, run_dir(spark, "replay_after_registration"), base_connections=t.connections)
    ingest_batch(store, t.messages, decode.Registry(t.things, t.channels, live=True), LANDED_BATCH)
    return recover_unread_payloads(store, t.registry)


def recover_unread_payloads(store: HubStore, registry: decode.Registry) -> DataFrame:
    """Readings that archived payloads without any stored reading yield under ``registry``."""
    # Purged readings count as read: recovery must not bring them back.
    decoded_ids = store.readings_table.read().select(F.col("msg_id").alias("id"))
    without_reading = store.payloads.read().select("id").join(decoded_ids, "id", "left_anti")
    # Written down, so that the joins of the replay don't search the archive again.
    return replay(store, registry, store.noted(without_reading))


def replay_decode(spark: SparkSession, tables_dir: str, payload_ids: DataFrame | None = None) -> DataFrame:
    """Readings re-derived from the payload archive of a batch ingest (or from its ``payload_ids``), with the current registry."""
    t, store = ingested_store(spark, tables_dir, "replay_decode")
    return replay(store, t.registry, payload_ids)


# DuckDB SQL stating the same results over the same tables; the tests compare them.

STORED_READINGS_SQL = with_deliveries(
    """SELECT msg_id, dt, id_thingsensor, dtread, value, message, CAST(timezone('UTC', dtread) AS DATE) AS read_date
       FROM readings"""
)

REPLAYED_READINGS_SQL = with_deliveries("SELECT msg_id, dt, id_thingsensor, dtread, value, message FROM readings")
