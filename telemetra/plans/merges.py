"""Merge devices and channels that were registered twice, with everything stored from them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from telemetra.operators.joins import lookup_join
from telemetra.operators.merging import merged_rows, redirected
from telemetra.plans.closes import DAILY_KEY, MONTHLY_KEY, YEARLY_KEY, backfill
from telemetra.plans.ingest import readings_store
from telemetra.schemas import READING_COLUMNS
from telemetra.sinks.store import CommittedTable, HubStore

CHANNEL = "id_thingsensor"
#: For each table in the order of merging: the columns that no two rows may share, and those that name rows of a table merged before.
MERGES = {
    "things": ({"uuid": F.lower}, {}),
    "channels": ({"id_thing": F.col, "id_sensor": F.col}, {"id_thing": "things"}),
    "account_things": ({"id_thing": F.col}, {"id_thing": "things"}),
    "channel_params": ({CHANNEL: F.col, "key": F.col}, {CHANNEL: "channels"}),
}


def merge_registry(store: HubStore, tables: dict[str, DataFrame]) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    """The merged ``tables`` and, for each, the rows merged away (``id, kept_id``); both are written down in ``store``."""
    left, gone = {}, {}
    for name, (keys, references) in MERGES.items():
        rows = tables[name]
        for column, parent in references.items():
            rows = redirected(rows, column, gone[parent])
        gone[name] = store.noted(merged_rows(rows, {column: form(column) for column, form in keys.items()}))
        left[name] = store.noted(lookup_join(rows, gone[name].select("id"), ["id"], "left_anti"))
    return left, gone


def move_rows(table: CommittedTable, merged: DataFrame, same: list[str]) -> None:
    """Move the stored rows of ``merged`` channels to the survivors, each only once.

    A delivery on a doubled channel was stored for each registration.  Rows that
    agree in ``same`` are therefore one, but where a single channel holds several
    such rows (a delivery that came twice), that many stay.  Only partitions that hold
    rows of merged channels are rewritten, so a second run changes nothing.
    """
    rows = table.rows()
    if rows is None:
        return
    survivors = merged.select(F.col("id").alias(CHANNEL), "kept_id")
    touched = lookup_join(rows, survivors, [CHANNEL], "left_semi").select(*table.partition_by).distinct()
    if touched.isEmpty():
        return
    family = survivors.unionByName(survivors.select(F.col("kept_id").alias(CHANNEL), "kept_id").distinct())
    placed = lookup_join(rows.filter(table.in_partitions(touched)), family, [CHANNEL], "left")
    copy = F.row_number().over(Window.partitionBy(CHANNEL, *same).orderBy("commit"))
    place = F.row_number().over(Window.partitionBy("kept_id", *same, "copy").orderBy(CHANNEL))
    moved = placed.filter("kept_id IS NOT NULL").withColumn("copy", copy).withColumn("place", place).filter("place = 1")
    moved = moved.withColumn(CHANNEL, F.col("kept_id")).drop("copy", "place")
    table.replace_partitions(placed.filter("kept_id IS NULL").unionByName(moved))


def merge_stored(store: HubStore, merged: DataFrame) -> None:
    """Move readings and day, month and year means of ``merged`` channels to the survivors."""
    levels = {store.readings_table: READING_COLUMNS, store.daily: DAILY_KEY, store.monthly: MONTHLY_KEY, store.yearly: YEARLY_KEY}
    for table, columns in levels.items():
        move_rows(table, merged, [c for c in columns if c != CHANNEL])


def merge_duplicate_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row merged away, after the registry, the readings and the means of a full store have been merged."""
    t, store = readings_store(spark, tables_dir, "merge_duplicate_devices")
    backfill(store)
    _, gone = merge_registry(store, {name: t.read(name) for name in MERGES})
    merge_stored(store, gone["channels"])
    return reduce(DataFrame.unionByName, [rows.select(F.lit(name).alias("table_name"), "id", "kept_id") for name, rows in gone.items()])


# DuckDB SQL stating the same result over the same tables; the tests compare them.

MERGED_ROWS_SQL = """
WITH t AS (SELECT id, min(id) OVER (PARTITION BY lower(uuid)) AS kept_id FROM things),
c AS (SELECT c.id, min(c.id) OVER (PARTITION BY coalesce(t.kept_id, c.id_thing), c.id_sensor) AS kept_id FROM channels c LEFT JOIN t ON t.id = c.id_thing),
a AS (SELECT a.id, min(a.id) OVER (PARTITION BY coalesce(t.kept_id, a.id_thing)) AS kept_id FROM account_things a LEFT JOIN t ON t.id = a.id_thing),
p AS (SELECT p.id, min(p.id) OVER (PARTITION BY coalesce(c.kept_id, p.id_thingsensor), p.key) AS kept_id
      FROM channel_params p LEFT JOIN c ON c.id = p.id_thingsensor)
SELECT 'things' AS table_name, * FROM t WHERE id > kept_id UNION ALL SELECT 'channels', * FROM c WHERE id > kept_id
UNION ALL SELECT 'account_things', * FROM a WHERE id > kept_id UNION ALL SELECT 'channel_params', * FROM p WHERE id > kept_id
"""
