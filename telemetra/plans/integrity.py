"""Keys, references and ranges of the stored payloads, readings and means, checked write by write.

A relational store refuses a doubled or orphaned row.  Here each new write is
checked once, against all that is stored, without reading all of it:

* the new rows come from files of their own, which the commit id picks out;
* a row with the same key as a new one lies in the same range of ids, or in the
  same year and month.  Stored rows outside the ranges and partitions that the new
  ones touch are skipped by the files' statistics and folders.

Findings go to a table of the store; the checked tables stay as they are.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.operators.joins import lookup_join
from telemetra.plans.closes import backfill
from telemetra.plans.duckdb_sql import with_deliveries
from telemetra.plans.ingest import ingested_store
from telemetra.sinks.store import CommittedTable, HubStore

#: Ranges of ids that a check asks for; more would make the condition long, fewer would read more than needed.
RANGES = 64


@dataclass(frozen=True)
class Rules:
    """What holds for one stored table."""

    unique: tuple[str, ...]
    #: Column to the table whose ``id`` it names.
    references: dict[str, str]
    #: Column to its smallest and largest value.
    limits: dict[str, tuple[int, int]]


_DAY, _MONTH, _CHANNEL = {"day": (1, 31)}, {"month": (1, 12)}, {"id_thingsensor": "channels"}
RULES = {
    "payloads": Rules(("id",), {"id_connection": "connections"}, {}),
    "readings": Rules(("msg_id", "id_thingsensor"), {"msg_id": "payloads", **_CHANNEL}, {}),
    "daily": Rules(("id_thingsensor", "day", "month", "year"), _CHANNEL, _DAY | _MONTH),
    "monthly": Rules(("id_thingsensor", "month", "year"), _CHANNEL, _MONTH),
    "yearly": Rules(("id_thingsensor", "year"), _CHANNEL, {}),
}


def _tables(store: HubStore) -> dict[str, CommittedTable]:
    return {"payloads": store.payloads, "readings": store.readings_table, "daily": store.daily, "monthly": store.monthly, "yearly": store.yearly}


def within_ranges(values: DataFrame, column: str, asked: str) -> Column:
    """Condition on column ``asked`` that keeps every value of ``values.column`` and few others, as plain comparisons."""
    least, most = values.agg(F.min(column), F.max(column)).first()
    if least is None:
        return F.lit(False)
    width = (most - least) // RANGES + 1
    part = F.floor((F.col(column) - F.lit(least)) / F.lit(width))
    ranges = values.filter(F.col(column).isNotNull()).groupBy(part.alias("part")).agg(F.min(column).alias("a"), F.max(column).alias("b"))
    return reduce(or_, [F.col(asked).between(r["a"], r["b"]) for r in ranges.collect()])  # at most RANGES rows


def _finding(table: str, rule: str, columns: tuple[str, ...], source: Column) -> list[Column]:
    texts = [F.col(c).cast("string") for c in columns]
    return [
        F.lit(table).alias("table_name"),
        F.lit(rule).alias("rule"),
        F.lit(",".join(columns)).alias("column_names"),
        F.concat_ws(",", *texts).alias("key_value"),
        F.col("n_rows"),
        source.alias("source"),
    ]


def doubled(name: str, table: CommittedTable, stored: DataFrame, new: DataFrame, commits: list[str]) -> DataFrame:
    """Keys of new rows that more than one stored row holds, with the number of all those rows."""
    keys = RULES[name].unique
    near = table.in_partitions(new) if "year" in keys else within_ranges(new, keys[0], keys[0])
    full = reduce(and_, [F.col(c).isNotNull() for c in keys])
    fresh = F.count_if(F.col("commit").isin(commits))
    held = stored.filter(near & full).groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows"), fresh.alias("fresh"))
    return held.filter("n_rows > 1 AND fresh > 0").select(*_finding(name, "unique", keys, F.lit(None).cast("string")))


def without_parent(store: HubStore, values: DataFrame, column: str, parent: str, channels: DataFrame) -> DataFrame:
    """Rows of ``values`` whose ``column`` isn't null and names no row of ``parent``."""
    named = values.filter(F.col(column).isNotNull())
    if parent == "payloads":
        parents = store.payloads.read().filter(within_ranges(named, column, "id"))
    else:
        parents = {"channels": channels, "connections": store.connections()}[parent]
    return lookup_join(named, parents.select(F.col("id").alias(column)).distinct(), [column], "left_anti")


def check_new_writes(store: HubStore, channels: DataFrame) -> None:
    """Check what was stored since the last check, and add what breaks a rule to the store's findings.

    A check that was stopped can be repeated: the same write gives the same findings, which count once.
    """
    for name, table in _tables(store).items():
        stored, rules = store.rows(table), RULES[name]
        if stored is None:
            continue
        done = store.checked.read().filter(F.col("table_name") == name).select(F.col("source").alias("commit"))
        commits = [r["commit"] for r in table.live_commits().join(done, "commit", "left_anti").select("commit").collect()]  # one row a write
        if not commits:
            continue
        new = stored.filter(F.col("commit").isin(commits))
        found = [doubled(name, table, stored, new, commits)]
        for column, parent in rules.references.items():
            values = new.groupBy(column, "commit").agg(F.count(F.lit(1)).alias("n_rows"))
            orphans = without_parent(store, values, column, parent, channels)
            found.append(orphans.select(*_finding(name, "reference", (column,), F.col("commit"))))
        for column, (least, most) in rules.limits.items():
            outside = new.filter(~F.col(column).between(least, most)).groupBy(column, "commit").agg(F.count(F.lit(1)).alias("n_rows"))
            found.append(outside.select(*_finding(name, "range", (column,), F.col("commit"))))
        store.findings.write(reduce(DataFrame.unionByName, found))
        store.checked.write(store.spark.createDataFrame([(name, c) for c in commits], store.checked.schema))


def findings(store: HubStore, channels: DataFrame) -> DataFrame:
    """``table_name, rule, column_names, key_value, n_rows`` of everything found that still holds.

    An orphan whose parent was stored later is none any more.
    """
    names = ["table_name", "rule", "column_names", "key_value"]
    each = store.findings.read().groupBy(*names, "source").agg(F.max("n_rows").alias("n_rows"))
    total = store.noted(each.groupBy(*names).agg(F.sum("n_rows").alias("n_rows")))
    out = total.filter("rule <> 'reference'")
    for name, rules in RULES.items():
        for column, parent in rules.references.items():
            mine = total.filter((F.col("rule") == "reference") & (F.col("table_name") == name) & (F.col("column_names") == column))
            valued = mine.withColumn(column, F.col("key_value").cast("bigint"))
            out = out.unionByName(without_parent(store, valued, column, parent, channels).drop(column))
    return out.select(*names, "n_rows")


def stored_integrity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Doubled, orphaned and impossible rows in all that an ingest and a backfill of the messages store."""
    t, store = ingested_store(spark, tables_dir, "stored_integrity")
    backfill(store)
    check_new_writes(store, t.channels)
    return findings(store, t.channels)


# DuckDB SQL stating the same result over the same tables; the tests compare them.
# Only redelivered messages break a rule there: ingest stores no orphan and no impossible date.

STORED_INTEGRITY_SQL = with_deliveries(
    """SELECT 'payloads' AS table_name, 'unique' AS rule, 'id' AS column_names, CAST(msg_id AS VARCHAR) AS key_value, count(*) AS n_rows
       FROM classified WHERE outcome IN ('ok', 'no_channel') GROUP BY msg_id HAVING count(*) > 1
       UNION ALL
       SELECT 'readings', 'unique', 'msg_id,id_thingsensor', concat_ws(',', msg_id, id_thingsensor), count(*)
       FROM readings GROUP BY msg_id, id_thingsensor HAVING count(*) > 1"""
)
