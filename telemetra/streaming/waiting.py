"""Ingest that holds deliveries of unregistered devices until the registration comes.

Deliveries and registrations are two streams, each in order of its own time.  A
delivery is

* ``known`` if its device was registered by its arrival,
* ``waited`` if the registration came later, but within the longest wait,
* ``expired`` if it came later still or never.

How far the registrations have been read, not the clock of the deliveries, says when
waiting is over.  So the result doesn't depend on how the two streams interleave.

Held deliveries are appended to a table once and never rewritten.  Which of them are
still undecided follows from the registrations read before a micro-batch, so a
repeated micro-batch finds the same ones, and only the arrival dates that can
still hold some are read.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, StructField, StructType

from telemetra import schemas
from telemetra.functions import topic as topic_fn
from telemetra.operators import decode
from telemetra.operators.joins import lookup_join
from telemetra.plans.ingest import ingest_batch
from telemetra.sinks.store import CommittedTable, HubStore
from telemetra.streaming.jobs import batch_tag

LONGEST_WAIT = _dt.timedelta(days=7)


class WaitingRoom:
    """The tables that admission keeps beside the hub's own in ``store``."""

    def __init__(self, store: HubStore, longest_wait: _dt.timedelta = LONGEST_WAIT):
        self.store, self.wait = store, F.lit(longest_wait)
        spark, root = store.spark, store.root
        dated = StructType([*schemas.MESSAGES.fields, StructField("arrival_date", DateType())])
        self.registrations = CommittedTable(spark, root, "registrations", schemas.REGISTRATIONS)
        self.held = CommittedTable(spark, root, "held", dated, ("arrival_date",))
        self.admissions = CommittedTable(spark, root, "admissions", schemas.ADMISSIONS)
        self.expired = CommittedTable(spark, root, "expired", schemas.MESSAGES)

    def first_registrations(self, exclude_batch: str | None = None) -> DataFrame:
        return self.registrations.read(exclude_batch).groupBy("thing_uuid").agg(F.min("registered").alias("registered"))

    def undecidable_from(self, exclude_batch: str | None = None) -> Column:
        """The earliest arrival whose device may still be registered in time; NULL before the first registration."""
        latest = self.registrations.read(exclude_batch).agg(F.unix_micros(F.max("registered"))).first()[0]
        return F.timestamp_micros(F.lit(latest).cast("bigint")) - self.wait

    def undecided(self, batch: str) -> DataFrame:
        """Deliveries that earlier micro-batches held and could not decide since."""
        start = self.undecidable_from(batch)
        open_dates = start.isNull() | (F.col("arrival_date") >= F.to_date(start))
        held = self.held.read(batch).filter(open_dates & (start.isNull() | (F.col("dt") >= start)))
        keyed = held.select(*schemas.MESSAGE_COLUMNS).withColumn("thing_uuid", topic_fn.thing_uuid("topic"))
        return lookup_join(keyed, self.first_registrations(batch).select("thing_uuid"), ["thing_uuid"], "left_anti")

    def judged(self, deliveries: DataFrame, closing: bool) -> DataFrame:
        """``deliveries`` with ``outcome`` (NULL while undecided) and ``admitted_at``."""
        over = F.lit(True) if closing else F.coalesce(F.col("dt") < self.undecidable_from(), F.lit(False))
        told = lookup_join(deliveries, self.first_registrations(), ["thing_uuid"], "left")
        registered, arrival = F.col("registered"), F.col("dt")
        outcome = F.when(registered <= arrival, "known").when(registered <= arrival + self.wait, "waited").when(registered.isNotNull() | over, "expired")
        admitted_at = F.when(F.col("outcome") == "known", arrival).when(F.col("outcome") == "waited", registered)
        return told.withColumn("outcome", outcome).withColumn("admitted_at", admitted_at)

    def admit(self, fresh: DataFrame | None, registry: decode.Registry, batch: str) -> None:
        """Decide ``fresh`` and held deliveries as far as the registrations read allow.

        Admitted ones are ingested with their own arrival time, expired ones set
        aside.  Without ``fresh`` both streams have ended and nothing stays undecided.
        """
        waiting = self.undecided(batch).withColumn("fresh", F.lit(False))
        if fresh is not None:
            keyed = fresh.select(*schemas.MESSAGE_COLUMNS).withColumn("thing_uuid", topic_fn.thing_uuid("topic"))
            waiting = waiting.unionByName(keyed.withColumn("fresh", F.lit(True)))
        judged = self.judged(waiting, closing=fresh is None).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            self.held.write(judged.filter("fresh AND outcome IS NULL").withColumn("arrival_date", F.to_date("dt")), batch)
            self.expired.write(judged.filter("outcome = 'expired'"), batch)
            self.admissions.write(judged.filter("outcome IS NOT NULL"), batch)
            admitted = judged.filter("outcome IN ('known', 'waited')").select(*schemas.MESSAGE_COLUMNS)
            ingest_batch(self.store, admitted, registry, batch)
        finally:
            judged.unpersist()


def start_waiting_ingest(
    messages: DataFrame,
    things: DataFrame,
    room: WaitingRoom,
    registry_loader: Callable[[], decode.Registry],
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Ingest the stream ``messages`` into the room's store, each delivery once the stream ``things`` names its device."""
    named = things.select("dt", F.lower("uuid").alias("thing_uuid"), F.lit(True).alias("registration"))
    both = messages.withColumn("registration", F.lit(False)).unionByName(named, allowMissingColumns=True)
    tag = batch_tag("waiting", checkpoint)

    def process(batch: DataFrame, batch_id: int) -> None:
        new = batch.filter("registration").select("thing_uuid", F.col("dt").alias("registered"))
        room.registrations.write(new, f"{tag}-{batch_id}")
        room.admit(batch.filter("NOT registration"), registry_loader(), f"{tag}-{batch_id}")

    writer = both.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()
