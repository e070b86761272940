"""Gate, classify and decode deliveries against the device registry.

Every delivery gets exactly one outcome, the first that applies:

=============  ==================================================================
unknown_thing  the topic's first 36 characters match no registered uuid (any case)
bad_json       the payload is not one strict JSON document
bad_topic      no integer sensor id follows the uuid
no_channel     no channel joins a matching thing to that sensor id
bad_time       payload ``dt`` is present but not a real ``yyyyMMddHHmmss`` time
bad_number     payload ``value`` is digits and dots but no number
too_long       the text reading exceeds 256 characters
ok             stored, with one reading per matching channel
=============  ==================================================================

``ok`` and ``no_channel`` deliveries are archived; the rest are rejects.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetra.functions import payload as payload_fn
from telemetra.functions import topic as topic_fn
from telemetra.operators.joins import fits_broadcast, lookup_join
from telemetra.schemas import MESSAGE_COLUMNS, READING_COLUMNS

#: Outcomes in the order they are tested.
OUTCOMES = ("unknown_thing", "bad_json", "bad_topic", "no_channel", "bad_time", "bad_number", "too_long", "ok")
#: Outcomes whose deliveries are archived.
STORED_OUTCOMES = ("ok", "no_channel")
#: Outcomes routed to the reject table.
REJECT_OUTCOMES = tuple(o for o in OUTCOMES if o not in STORED_OUTCOMES)


@dataclass(frozen=True)
class Registry:
    """The two registry tables ingest needs, reduced to their join keys.

    With ``live`` a delivery sees only things and channels registered by its
    arrival time (the registry as it was at that moment); otherwise it sees
    the registry as given.
    """

    things: DataFrame
    channels: DataFrame
    live: bool = False
    _fits: dict = field(default_factory=dict, compare=False, repr=False)

    def things_fit(self) -> bool:
        """Whether the thing keys -- an upper bound of every per-uuid dimension -- fit a broadcast."""
        if "things" not in self._fits:
            self._fits["things"] = fits_broadcast(self.thing_keys())
        return self._fits["things"]

    def channels_fit(self) -> bool:
        """Whether the channel map -- an upper bound of every per-pair dimension -- fits a broadcast."""
        if "channels" not in self._fits:
            self._fits["channels"] = fits_broadcast(self.channel_map())
        return self._fits["channels"]

    def thing_keys(self) -> DataFrame:
        """``thing_uuid, id_thing, thing_since`` per thing (several things may share a uuid)."""
        return self.things.select(
            F.lower("uuid").alias("thing_uuid"), F.col("id").alias("id_thing"), F.col("dt").alias("thing_since")
        )

    def known_uuids(self) -> DataFrame:
        """Distinct lower-cased uuids of registered things, with the earliest registration."""
        return self.thing_keys().groupBy("thing_uuid").agg(F.min("thing_since").alias("known_since"))

    def channel_map(self) -> DataFrame:
        """``thing_uuid, sensor_id, id_thing, id_sensor, id_thingsensor`` for every channel of an existing thing.

        ``sensor_id`` is ``id_sensor`` as the int a topic carries (NULL if it cannot be one).
        """
        return (
            self.channels.select(F.col("id").alias("id_thingsensor"), "id_thing", "id_sensor", F.col("dt").alias("channel_since"))
            .join(self.thing_keys(), "id_thing")
            .select(
                "thing_uuid",
                F.col("id_sensor").try_cast("int").alias("sensor_id"),
                "id_thing",
                "id_sensor",
                "id_thingsensor",
                F.greatest("thing_since", "channel_since").alias("active_since"),
            )
        )

    def attached_pairs(self) -> DataFrame:
        """``(thing_uuid, sensor_id)`` pairs that channels form, with ``n_channels`` forming each."""
        return (
            self.channel_map()
            .filter(F.col("sensor_id").isNotNull())
            .groupBy("thing_uuid", "sensor_id")
            .agg(F.count(F.lit(1)).alias("n_channels"), F.min("active_since").alias("attached_since"))
        )

    def devices(self) -> DataFrame:
        """``thing_uuid, known_since, by_sensor`` per known uuid; ``by_sensor`` maps a sensor id to the channels it forms.

        One join to these rows tells all that the registry knows about a delivery.
        """
        channel = F.struct("id_thingsensor", "active_since")
        pairs = self.channel_map().filter(F.col("sensor_id").isNotNull()).groupBy("thing_uuid", "sensor_id").agg(F.collect_list(channel).alias("channels"))
        by_sensor = F.map_from_entries(F.collect_list(F.struct("sensor_id", "channels")))
        return self.known_uuids().join(pairs.groupBy("thing_uuid").agg(by_sensor.alias("by_sensor")), "thing_uuid", "left")

    def seen_at(self, since: str, arrival: str = "dt") -> F.Column:
        """Whether a registry row with start time ``since`` is visible to a delivery arriving at ``arrival``."""
        present = F.col(since).isNotNull()
        if self.live:
            present = present & (F.col(since) <= F.col(arrival))
        return F.coalesce(present, F.lit(False))


def split_topic(messages: DataFrame) -> DataFrame:
    """Add ``thing_uuid`` and ``sensor_id`` computed from ``topic``."""
    return messages.withColumns(
        {"thing_uuid": topic_fn.thing_uuid("topic"), "sensor_id": topic_fn.sensor_id("topic")}
    )


def decorate(messages: DataFrame, signed: bool = False) -> DataFrame:
    """Deliveries with topic keys and every decoded payload column."""
    return payload_fn.decode_payload(split_topic(messages), signed=signed)


def outcome_column() -> F.Column:
    """The outcome of a decorated delivery that carries ``known`` and ``attached`` flags."""
    return (
        F.when(~F.col("known"), F.lit("unknown_thing"))
        .when(~F.col("is_json"), F.lit("bad_json"))
        .when(F.col("sensor_id").isNull(), F.lit("bad_topic"))
        .when(~F.col("attached"), F.lit("no_channel"))
        .when(~F.col("time_ok"), F.lit("bad_time"))
        .when(~F.col("number_ok"), F.lit("bad_number"))
        .when(F.col("too_long"), F.lit("too_long"))
        .otherwise(F.lit("ok"))
    )


def classify(messages: DataFrame, registry: Registry, told: DataFrame | None = None) -> DataFrame:
    """Every delivery, once, decorated and with its ``outcome`` and the ``channels`` it belongs to.

    Columns of ``told`` (one row per ``thing_uuid``) come along for registered things.

    One left join against distinct uuids, so no delivery is duplicated here.
    Payloads are decoded behind it, so a join that shuffles moves only what landed.
    """
    split = split_topic(messages)
    fits, devices = registry.things_fit() and registry.channels_fit(), registry.devices()
    if told is not None:
        # Maps and arrays are measured by their text.
        texts = [F.to_json(c).alias(c) for c in told.columns if c != "thing_uuid"]
        fits, devices = fits and fits_broadcast(told.select("thing_uuid", *texts)), devices.join(told, "thing_uuid", "left")
    joined = lookup_join(split, devices, ["thing_uuid"], "left", fits=fits)
    matched = joined.withColumn("channels", F.try_element_at("by_sensor", F.col("sensor_id"))).drop("by_sensor")
    flagged = matched.withColumn("attached_since", F.array_min(F.col("channels")["active_since"])).withColumns(
        {
            "known": registry.seen_at("known_since"),
            "attached": registry.seen_at("attached_since"),
            "n_channels": F.coalesce(F.array_size("channels").cast("long"), F.lit(0)),
        }
    )
    decorated = payload_fn.decode_payload(flagged.drop("known_since", "attached_since"))
    return decorated.withColumn("outcome", outcome_column())


def readings_from_classified(classified: DataFrame, registry: Registry) -> DataFrame:
    """One reading per ``ok`` delivery of :func:`classify` and channel, without another join."""
    each = classified.filter(F.col("outcome") == "ok").withColumn("_channel", F.explode("channels"))
    if registry.live:
        each = each.filter(F.col("_channel.active_since") <= F.col("dt"))
    return each.withColumn("id_thingsensor", F.col("_channel.id_thingsensor")).select(*READING_COLUMNS)


def known_thing_filter(messages: DataFrame, registry: Registry) -> DataFrame:
    """Deliveries whose topic names a registered thing, each once, columns unchanged."""
    keyed = messages.withColumn("thing_uuid", topic_fn.thing_uuid("topic"))
    known = registry.known_uuids().select("thing_uuid")
    return lookup_join(keyed, known, ["thing_uuid"], "left_semi", fits=registry.things_fit()).select(*MESSAGE_COLUMNS)


def rejects(classified: DataFrame) -> DataFrame:
    """Deliveries that cannot be stored: the six message columns and ``outcome``."""
    return classified.filter(F.col("outcome").isin(*REJECT_OUTCOMES)).select(*MESSAGE_COLUMNS, "outcome")


def stored(classified: DataFrame) -> DataFrame:
    """Deliveries that are archived (``ok`` or ``no_channel``)."""
    return classified.filter(F.col("outcome").isin(*STORED_OUTCOMES))


def readable() -> F.Column:
    """Whether a decoded payload yields a reading for every channel it belongs to."""
    return F.col("is_json") & F.col("time_ok") & F.col("number_ok") & ~F.col("too_long")


def readings_from_decorated(decorated: DataFrame, registry: Registry, key_frame: DataFrame | None = None) -> DataFrame:
    """One reading per deliverable delivery and matching channel (a pair registered twice gives two).

    Only deliveries that can be ``ok`` reach the join: JSON, a sensor id, a good
    time, a good number and a short enough text.  The inner join to the channel
    map then requires a registered thing with that sensor attached.
    """
    candidates = decorated.filter(F.col("sensor_id").isNotNull() & readable())
    channels = registry.channel_map().select("thing_uuid", "sensor_id", "id_thingsensor", "active_since")
    joined = lookup_join(
        candidates, channels, ["thing_uuid", "sensor_id"], "inner", key_frame=key_frame, fits=registry.channels_fit()
    )
    if registry.live:
        joined = joined.filter(F.col("active_since") <= F.col("dt"))
    return joined.select(*READING_COLUMNS)


def decode_readings(messages: DataFrame, registry: Registry, signed: bool = False) -> DataFrame:
    """Readings ``msg_id, dt, id_thingsensor, dtread, value, message`` of every ``ok`` delivery.

    With ``signed``, readings below zero have their number in ``value`` beside their text in ``message``.
    """
    keys = split_topic(messages).select("thing_uuid", "sensor_id")
    return readings_from_decorated(decorate(messages, signed), registry, key_frame=keys)


def connection_channels(connections: DataFrame, registry: Registry) -> DataFrame:
    """``id_connection, id_thingsensor, active_since`` for every channel that the topic of a connection reaches."""
    keyed = split_topic(connections.select(F.col("id").alias("id_connection"), "topic")).drop("topic")
    channels = registry.channel_map().select("thing_uuid", "sensor_id", "id_thingsensor", "active_since")
    joined = lookup_join(keyed, channels, ["thing_uuid", "sensor_id"], fits=registry.channels_fit())
    return joined.select("id_connection", "id_thingsensor", "active_since")


def decode_archived(archived: DataFrame, connections: DataFrame, registry: Registry) -> DataFrame:
    """Readings of archived payloads (``id, dt, id_connection, payload``), as :func:`decode_readings` gives them for deliveries.

    The channels are found for each connection, not for each payload, so payloads
    meet connections and registry in one join and are decoded behind it.
    """
    reached = connection_channels(connections, registry)
    channels = reached.groupBy("id_connection").agg(F.collect_list(F.struct("id_thingsensor", "active_since")).alias("channels"))
    joined = lookup_join(archived, channels, "id_connection", fits=fits_broadcast(reached))
    decoded = payload_fn.decode_payload(joined).filter(readable()).withColumn("_channel", F.explode("channels"))
    if registry.live:
        decoded = decoded.filter(F.col("_channel.active_since") <= F.col("dt"))
    return decoded.withColumns({"msg_id": F.col("id"), "id_thingsensor": F.col("_channel.id_thingsensor")}).select(*READING_COLUMNS)
