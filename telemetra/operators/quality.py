"""Table-wide integrity checks: keys, references and column domains.

A relational store refuses a bad row on insert.  Here the registry arrives in
bulk, so the same rules run as jobs that return every violating row.  Each
check is one scan per table (keys and domains) or one anti join per foreign
key, and violations from all tables are unioned.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Unique keys per table: (key columns, whether text compares case-insensitively).
UNIQUE_KEYS: dict[str, list[tuple[tuple[str, ...], bool]]] = {
    "plans": [(("id",), False), (("name",), False)],
    "accounts": [(("id",), False), (("username",), False)],
    "things": [(("id",), False), (("uuid",), True)],
    "account_things": [(("id",), False), (("id_thing",), False)],
    "sensors": [(("id",), False), (("name",), False)],
    "sensor_units": [(("id",), False), (("name",), False)],
    "channels": [(("id",), False)],
    "channel_params": [(("id",), False), (("id_thingsensor", "key"), False)],
    "connections": [(("id",), False), (("qos", "retained", "topic"), False)],
}

#: Foreign keys: (child table, column, parent table); parents are referenced by ``id``.
FOREIGN_KEYS = [
    ("accounts", "id_plan", "plans"),
    ("account_things", "id_account", "accounts"),
    ("account_things", "id_thing", "things"),
    ("channels", "id_thing", "things"),
    ("channels", "id_sensor", "sensors"),
    ("channel_params", "id_thingsensor", "channels"),
    ("sensor_units", "id_sensor", "sensors"),
]

#: Columns that may be NULL; every other column is required.
OPTIONAL_COLUMNS = {"sensor_units": {"initial", "precision", "expression"}}

#: Longest text allowed per column, in characters.
MAX_LENGTHS = {
    "plans": {"name": 30},
    "accounts": {"username": 20, "city": 50, "state": 2, "country": 2},
    "things": {"name": 30},
    "sensors": {"name": 50},
    "sensor_units": {"name": 50, "initial": 5, "expression": 50},
    "channel_params": {"key": 20, "value": 10},
    "connections": {"topic": 256},
}

UNIQUE_COLUMNS = ["table_name", "key_columns", "key_value", "n_rows"]
REFERENCE_COLUMNS = ["table_name", "column_name", "row_id", "missing_value"]
DOMAIN_COLUMNS = ["table_name", "row_id", "column_name", "rule"]


def _key_text(df: DataFrame, column: str, fold_case: bool) -> Column:
    c = F.col(column)
    if fold_case:
        c = F.lower(c)
    return c.cast("string")


def duplicate_keys(table: str, df: DataFrame) -> DataFrame:
    """Every key value of ``table`` held by two or more rows (a NULL in a key never counts)."""
    parts = []
    for columns, fold_case in UNIQUE_KEYS[table]:
        keyed = df.filter(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in columns]))
        texts = [_key_text(keyed, c, fold_case).alias(f"_k{i}") for i, c in enumerate(columns)]
        counted = keyed.select(*texts).groupBy(*[f"_k{i}" for i in range(len(columns))]).agg(
            F.count(F.lit(1)).alias("n_rows")
        )
        parts.append(
            counted.filter(F.col("n_rows") > 1).select(
                F.lit(table).alias("table_name"),
                F.lit(",".join(columns)).alias("key_columns"),
                F.concat_ws(",", *[F.col(f"_k{i}") for i in range(len(columns))]).alias("key_value"),
                "n_rows",
            )
        )
    return reduce(DataFrame.unionByName, parts)


def check_unique(tables: dict[str, DataFrame]) -> DataFrame:
    """``table_name, key_columns, key_value, n_rows`` for every duplicated key value."""
    return reduce(DataFrame.unionByName, [duplicate_keys(t, tables[t]) for t in UNIQUE_KEYS if t in tables])


def dangling_references(child_table: str, child: DataFrame, column: str, parent: DataFrame) -> DataFrame:
    """Rows of ``child`` whose non-null ``column`` matches no ``parent.id``."""
    parent_ids = parent.select(F.col("id").alias(column)).filter(F.col(column).isNotNull()).distinct()
    missing = child.filter(F.col(column).isNotNull()).join(parent_ids, column, "left_anti")
    return missing.select(
        F.lit(child_table).alias("table_name"),
        F.lit(column).alias("column_name"),
        F.col("id").alias("row_id"),
        F.col(column).cast("bigint").alias("missing_value"),
    )


def check_references(tables: dict[str, DataFrame]) -> DataFrame:
    """``table_name, column_name, row_id, missing_value`` for every dangling foreign key."""
    parts = [
        dangling_references(child, tables[child], column, tables[parent])
        for child, column, parent in FOREIGN_KEYS
        if child in tables and parent in tables
    ]
    return reduce(DataFrame.unionByName, parts)


def domain_violations(table: str, df: DataFrame) -> DataFrame:
    """One row per row and column of ``table`` that is NULL where required or too long."""
    optional = OPTIONAL_COLUMNS.get(table, set())
    limits = MAX_LENGTHS.get(table, {})
    checks = []
    for column in df.columns:
        if column not in optional:
            checks.append(F.struct(F.lit(column).alias("column_name"), F.lit("not_null").alias("rule"), F.col(column).isNull().alias("hit")))
        if column in limits:
            too_long = F.coalesce(F.char_length(F.col(column)) > F.lit(limits[column]), F.lit(False))
            checks.append(F.struct(F.lit(column).alias("column_name"), F.lit("too_long").alias("rule"), too_long.alias("hit")))
    hits = F.filter(F.array(*checks), lambda x: x["hit"])
    return (
        df.select(F.col("id").alias("row_id"), F.explode(hits).alias("v"))
        .select(F.lit(table).alias("table_name"), "row_id", F.col("v.column_name").alias("column_name"), F.col("v.rule").alias("rule"))
    )


def check_domains(tables: dict[str, DataFrame]) -> DataFrame:
    """``table_name, row_id, column_name, rule`` for every NULL or over-long value."""
    return reduce(DataFrame.unionByName, [domain_violations(t, df) for t, df in tables.items()])


def audit_counts(unique: DataFrame, references: DataFrame, domains: DataFrame) -> DataFrame:
    """``table_name, rule, n_violations`` for every table and rule with a violation."""
    u = unique.groupBy("table_name").agg(F.count(F.lit(1)).alias("n_violations")).withColumn("rule", F.lit("unique"))
    r = references.groupBy("table_name").agg(F.count(F.lit(1)).alias("n_violations")).withColumn("rule", F.lit("reference"))
    d = domains.groupBy("table_name", "rule").agg(F.count(F.lit(1)).alias("n_violations"))
    cols = ["table_name", "rule", "n_violations"]
    return u.select(*cols).unionByName(r.select(*cols)).unionByName(d.select(*cols))
