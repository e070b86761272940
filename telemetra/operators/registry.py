"""Registry jobs: defaults for omitted columns, name lookups, topics and quarantine."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetra.operators import quality
from telemetra.operators.joins import sized

#: Values a column takes when a load file omits it entirely.  Ids and times
#: have their own rules (:func:`apply_defaults`).
COLUMN_DEFAULTS = {
    "plans": {"ispublic": True, "istrigger": False, "retation": 1, "vlhour": 0.0, "vltrigger": 0.0, "visible": True},
    "accounts": {"id_plan": 1, "status": True},
    "things": {"isrelay": False},
    "sensor_units": {"isdefault": False},
}


def apply_defaults(df: DataFrame, table: str, schema) -> DataFrame:
    """``df`` with every column of ``schema`` it lacks filled with that column's default.

    Only absent columns are filled: an explicit NULL in a present column stays
    NULL (and is reported by the domain check).  An absent ``dt`` is the load
    time, an absent ``uuid`` a new random uuid; other absent columns are NULL.
    """
    defaults = COLUMN_DEFAULTS.get(table, {})
    out = df
    for field in schema.fields:
        if field.name in df.columns:
            continue
        if field.name in defaults:
            value = F.lit(defaults[field.name]).cast(field.dataType)
        elif field.name == "dt":
            value = F.current_timestamp()
        elif field.name == "uuid":
            value = F.expr("uuid()")
        else:
            value = F.lit(None).cast(field.dataType)
        out = out.withColumn(field.name, value)
    return out.select(*[f.name for f in schema.fields])


def resolve_sensor_names(load_rows: DataFrame, sensors: DataFrame, name_column: str = "sensor_name") -> DataFrame:
    """``load_rows`` with ``id_sensor``: the sensor whose name equals the text exactly, else NULL."""
    names = sensors.select(F.col("name").alias(name_column), F.col("id").alias("id_sensor"))
    return load_rows.join(sized(names), name_column, "left")


def topic_directory(things: DataFrame, channels: DataFrame) -> DataFrame:
    """The topic every channel of an existing thing publishes on: ``<uuid>/<sensor id>``."""
    uuids = things.select(F.col("id").alias("id_thing"), F.lower("uuid").alias("uuid"))
    return channels.join(sized(uuids), "id_thing").select(
        F.col("id").alias("id_thingsensor"),
        "id_thing",
        "id_sensor",
        F.concat_ws("/", "uuid", F.col("id_sensor").cast("string")).alias("topic"),
    )


def default_channel(things: DataFrame, channels: DataFrame) -> DataFrame:
    """One channel per thing with channels: the one with the smallest id."""
    first = channels.groupBy("id_thing").agg(F.min(F.struct("id", "id_sensor")).alias("c"))
    uuids = things.select(F.col("id").alias("id_thing"), F.lower("uuid").alias("uuid"))
    return first.join(uuids, "id_thing").select(
        "id_thing", "uuid", F.col("c.id").alias("id_thingsensor"), F.col("c.id_sensor").alias("id_sensor")
    )


def quarantine(tables: dict[str, DataFrame]) -> DataFrame:
    """``table_name, id, rule`` for every row that breaks a key, reference or domain rule.

    All rows sharing a duplicated key are quarantined; parents are taken as given.
    """
    parts = []
    for table, df in tables.items():
        for columns, fold_case in quality.UNIQUE_KEYS.get(table, []):
            keyed = df.filter(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in columns]))
            key_exprs = [(F.lower(F.col(c)) if fold_case else F.col(c)).alias(f"_k{i}") for i, c in enumerate(columns)]
            with_keys = keyed.select("id", *key_exprs)
            key_names = [f"_k{i}" for i in range(len(columns))]
            dupes = with_keys.groupBy(*key_names).agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select(*key_names)
            parts.append(
                with_keys.join(dupes, key_names, "left_semi").select(
                    F.lit(table).alias("table_name"), "id", F.lit("unique").alias("rule")
                )
            )
    refs = quality.check_references(tables)
    parts.append(refs.select("table_name", F.col("row_id").alias("id"), F.lit("reference").alias("rule")))
    doms = quality.check_domains(tables)
    parts.append(doms.select("table_name", F.col("row_id").alias("id"), "rule"))
    return reduce(DataFrame.unionByName, parts)


def split_loaded(table: str, df: DataFrame, quarantined: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows of ``table`` that load (uuids lower-cased) and rows that are quarantined."""
    bad_ids = quarantined.filter(F.col("table_name") == table).select("id").distinct()
    loaded = df.join(bad_ids, "id", "left_anti")
    held = df.join(bad_ids, "id", "left_semi")
    if table == "things":
        loaded = loaded.withColumn("uuid", F.lower("uuid"))
    return loaded.select(*df.columns), held
