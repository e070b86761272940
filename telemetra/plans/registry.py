"""Registry and catalog jobs over a table folder: checks, audit, loads, lookups and topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra import schemas
from telemetra.operators import catalog, decode, quality, registry, rollups
from telemetra.operators.joins import lookup_join, sized
from telemetra.plans.inputs import Tables
from telemetra.plans.duckdb_sql import with_deliveries
from telemetra.session import configure, run_dir
from telemetra.sinks.store import CommittedTable
from telemetra.sources.tables import read_load_file

#: Tables the registry checks cover.
CHECKED_TABLES = (
    "plans",
    "accounts",
    "things",
    "account_things",
    "sensors",
    "sensor_units",
    "channels",
    "channel_params",
    "connections",
)
#: Tables a registry load brings in.
REGISTRY_TABLES = CHECKED_TABLES[:-1]


def _tables(spark: SparkSession, tables_dir: str, names=CHECKED_TABLES) -> dict[str, DataFrame]:
    t = Tables(spark, tables_dir)
    return {n: t.read(n) for n in names}


def check_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every primary or unique key value held by more than one row."""
    return quality.check_unique(_tables(spark, tables_dir))


def check_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row whose foreign key points to a missing parent."""
    return quality.check_references(_tables(spark, tables_dir, REGISTRY_TABLES))


def check_domains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULLs in required columns and text longer than its column allows."""
    return quality.check_domains(_tables(spark, tables_dir))


def integrity_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Violation counts per table and rule; the violation details are written alongside."""
    tables = _tables(spark, tables_dir)
    root = run_dir(spark, "integrity_audit")
    details = {
        "unique": (quality.check_unique(tables), quality.UNIQUE_COLUMNS),
        "reference": (quality.check_references({k: v for k, v in tables.items() if k != "connections"}), quality.REFERENCE_COLUMNS),
        "domain": (quality.check_domains(tables), quality.DOMAIN_COLUMNS),
    }
    stored = {}
    for name, (df, _) in details.items():
        table = CommittedTable(spark, root, f"violations_{name}", df.schema)
        table.write(df)
        stored[name] = table.read()
    return quality.audit_counts(stored["unique"], stored["reference"], stored["domain"])


def unit_default_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sensors without exactly one default unit."""
    t = Tables(spark, tables_dir)
    return catalog.unit_default_check(t.sensors, t.sensor_units)


def catalog_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check and store the sensor and unit catalog; fails on a bad formula, missing sensor or default count."""
    t = Tables(spark, tables_dir)
    problems = catalog.catalog_problems(t.sensors, t.sensor_units)
    if any(problems.values()):
        raise catalog.CatalogError(f"catalog refused: {problems}")
    root = run_dir(spark, "catalog_load")
    sensors = CommittedTable(spark, root, "sensors", schemas.SENSORS)
    units = CommittedTable(spark, root, "sensor_units", schemas.SENSOR_UNITS)
    sensors.write(t.sensors)
    units.write(t.sensor_units)
    return catalog.catalog_rows(sensors.read(), units.read())


def convert_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every daily mean in every unit of its sensor."""
    t = Tables(spark, tables_dir)
    daily = rollups.daily_means(decode.decode_readings(t.messages, t.registry))
    return catalog.convert_units(daily, t.channels, t.sensor_units)


def topic_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The topic of every channel of an existing thing."""
    t = Tables(spark, tables_dir)
    return registry.topic_directory(t.things, t.channels)


def default_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One channel per thing: the one with the smallest id."""
    t = Tables(spark, tables_dir)
    return registry.default_channel(t.things, t.channels)


def join_thing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``msg_id, thing_uuid, id_thing`` for every delivery and thing sharing its uuid."""
    t = Tables(spark, tables_dir)
    keyed = decode.split_topic(t.messages).select("msg_id", "thing_uuid")
    things = t.registry.thing_keys().drop("thing_since")
    return lookup_join(keyed, things, "thing_uuid").select("msg_id", "thing_uuid", "id_thing")


def join_sensor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``msg_id, id_sensor, sensor_name`` for every delivery naming a catalog sensor."""
    t = Tables(spark, tables_dir)
    keyed = decode.split_topic(t.messages).filter(F.col("sensor_id").isNotNull())
    names = t.sensors.select(F.col("id").alias("id_sensor"), F.col("name").alias("sensor_name"))
    return keyed.join(sized(names), keyed["sensor_id"] == names["id_sensor"]).select("msg_id", "id_sensor", "sensor_name")


def join_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``msg_id, id_thing, id_sensor, id_thingsensor`` for every delivery and matching channel."""
    t = Tables(spark, tables_dir)
    keyed = decode.split_topic(t.messages).select("msg_id", "thing_uuid", "sensor_id")
    channel_map = t.registry.channel_map().drop("active_since")
    return lookup_join(keyed, channel_map, ["thing_uuid", "sensor_id"]).select(
        "msg_id", "id_thing", "id_sensor", "id_thingsensor"
    )


def load_registry(spark: SparkSession, tables: dict[str, DataFrame], root: str) -> DataFrame:
    """Quarantine bad rows, store the rest, and count both per table."""
    quarantined_table = CommittedTable(
        spark, root, "quarantine", schemas._schema(("table_name", schemas.StringType(), True), ("id", schemas.LongType(), True), ("rule", schemas.StringType(), True))
    )
    quarantined_table.write(registry.quarantine(tables))
    quarantined = quarantined_table.read()
    counts = []
    for name, df in tables.items():
        loaded, _held = registry.split_loaded(name, df, quarantined)
        target = CommittedTable(spark, root, name, df.schema)
        target.write(loaded)
        stored = target.read()
        given = df.select(F.lit(1).alias("_given"), F.lit(0).alias("_loaded"))
        kept = stored.select(F.lit(0).alias("_given"), F.lit(1).alias("_loaded"))
        totals = given.unionByName(kept).agg(
            F.sum("_given").cast("bigint").alias("n_rows"), F.sum("_loaded").cast("bigint").alias("n_loaded")
        )
        counts.append(
            totals.select(
                F.lit(name).alias("table_name"),
                F.coalesce("n_rows", F.lit(0)).alias("n_rows"),
                F.coalesce("n_loaded", F.lit(0)).alias("n_loaded"),
                F.coalesce(F.col("n_rows") - F.col("n_loaded"), F.lit(0)).alias("n_quarantined"),
            )
        )
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def registry_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bulk-load the registry and catalog with defaults; quarantine rows that break a rule."""
    configure(spark)
    tables = {n: registry.apply_defaults(read_load_file(spark, tables_dir, n), n, schemas.TABLES[n]) for n in REGISTRY_TABLES}
    return load_registry(spark, tables, run_dir(spark, "registry_load"))


# DuckDB SQL stating the same results over the same tables; the tests compare them.


def _unique_sql() -> str:
    parts = []
    for table, keys in quality.UNIQUE_KEYS.items():
        for columns, fold_case in keys:
            texts = [f"lower({c})" if fold_case else f"CAST({c} AS VARCHAR)" for c in columns]
            not_null = " AND ".join(f"{c} IS NOT NULL" for c in columns)
            parts.append(
                f"SELECT '{table}' AS table_name, '{','.join(columns)}' AS key_columns, "
                f"concat_ws(',', {', '.join(texts)}) AS key_value, count(*) AS n_rows "
                f"FROM {table} WHERE {not_null} GROUP BY {', '.join(texts)} HAVING count(*) > 1"
            )
    return "\nUNION ALL\n".join(parts)


def _references_sql() -> str:
    parts = [
        f"SELECT '{child}' AS table_name, '{column}' AS column_name, id AS row_id, CAST({column} AS BIGINT) AS missing_value "
        f"FROM {child} WHERE {column} IS NOT NULL AND {column} NOT IN (SELECT id FROM {parent} WHERE id IS NOT NULL)"
        for child, column, parent in quality.FOREIGN_KEYS
    ]
    return "\nUNION ALL\n".join(parts)


def _domains_sql() -> str:
    parts = []
    for table in CHECKED_TABLES:
        optional = quality.OPTIONAL_COLUMNS.get(table, set())
        for field in schemas.TABLES[table].fields:
            if field.name not in optional:
                parts.append(
                    f"SELECT '{table}' AS table_name, id AS row_id, '{field.name}' AS column_name, 'not_null' AS rule "
                    f"FROM {table} WHERE {field.name} IS NULL"
                )
        for column, limit in quality.MAX_LENGTHS.get(table, {}).items():
            parts.append(
                f"SELECT '{table}' AS table_name, id AS row_id, '{column}' AS column_name, 'too_long' AS rule "
                f"FROM {table} WHERE length({column}) > {limit}"
            )
    return "\nUNION ALL\n".join(parts)


CHECK_UNIQUE_SQL = _unique_sql()
CHECK_REFERENCES_SQL = _references_sql()
CHECK_DOMAINS_SQL = _domains_sql()

INTEGRITY_AUDIT_SQL = f"""
SELECT table_name, 'unique' AS rule, count(*) AS n_violations FROM ({CHECK_UNIQUE_SQL}) GROUP BY table_name
UNION ALL
SELECT table_name, 'reference' AS rule, count(*) AS n_violations FROM ({CHECK_REFERENCES_SQL}) GROUP BY table_name
UNION ALL
SELECT table_name, rule, count(*) AS n_violations FROM ({CHECK_DOMAINS_SQL}) GROUP BY table_name, rule
"""

UNIT_DEFAULT_CHECK_SQL = """
SELECT s.id AS id_sensor, s.name, coalesce(d.n, 0) AS n_defaults
FROM sensors s LEFT JOIN (SELECT id_sensor, count(*) FILTER (WHERE isdefault) AS n FROM sensor_units GROUP BY id_sensor) d
       ON d.id_sensor = s.id
WHERE coalesce(d.n, 0) <> 1
"""

TOPIC_DIRECTORY_SQL = """
SELECT c.id AS id_thingsensor, c.id_thing, c.id_sensor, lower(t.uuid) || '/' || CAST(c.id_sensor AS VARCHAR) AS topic
FROM channels c JOIN things t ON t.id = c.id_thing
"""

DEFAULT_CHANNEL_SQL = """
SELECT c.id_thing, lower(t.uuid) AS uuid, c.id AS id_thingsensor, c.id_sensor
FROM channels c JOIN things t ON t.id = c.id_thing
WHERE c.id = (SELECT min(c2.id) FROM channels c2 WHERE c2.id_thing = c.id_thing)
"""

JOIN_THING_SQL = with_deliveries(
    "SELECT t.msg_id, t.thing_uuid, k.id_thing FROM topics t JOIN thing_keys k ON k.thing_uuid = t.thing_uuid"
)

JOIN_SENSOR_SQL = with_deliveries(
    "SELECT t.msg_id, s.id AS id_sensor, s.name AS sensor_name FROM topics t JOIN sensors s ON s.id = t.sensor_id"
)

JOIN_CHANNEL_SQL = with_deliveries(
    """SELECT t.msg_id, m.id_thing, m.id_sensor, m.id_thingsensor
       FROM topics t JOIN channel_map m ON m.thing_uuid = t.thing_uuid AND m.id_sensor = t.sensor_id"""
)

REGISTRY_LOAD_SQL = (
    "WITH violations AS (\n"
    + "\nUNION ALL\n".join(
        [
            f"SELECT '{table}' AS table_name, id FROM {table} WHERE ("
            + " OR ".join(
                f"(lower({columns[0]}) IN (SELECT lower({columns[0]}) FROM {table} GROUP BY 1 HAVING count(*) > 1))"
                if fold_case
                else "(" + ", ".join(columns) + ") IN (SELECT (" + ", ".join(columns) + f") FROM {table} WHERE "
                + " AND ".join(f"{c} IS NOT NULL" for c in columns)
                + " GROUP BY ALL HAVING count(*) > 1)"
                for columns, fold_case in quality.UNIQUE_KEYS[table]
            )
            + ")"
            for table in REGISTRY_TABLES
        ]
        + ["SELECT table_name, row_id AS id FROM (" + _references_sql() + ")"]
        + ["SELECT table_name, row_id AS id FROM (" + _domains_sql() + ") WHERE table_name <> 'connections'"]
    )
    + "\n)\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{t}' AS table_name, count(*) AS n_rows, "
        f"count(*) FILTER (WHERE id NOT IN (SELECT id FROM violations WHERE table_name = '{t}')) AS n_loaded, "
        f"count(*) FILTER (WHERE id IN (SELECT id FROM violations WHERE table_name = '{t}')) AS n_quarantined FROM {t}"
        for t in REGISTRY_TABLES
    )
)
