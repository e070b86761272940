"""Rows registered twice: which one survives, and what pointed to the others."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemetra.operators.joins import lookup_join


def merged_rows(rows: DataFrame, keys: dict[str, Column]) -> DataFrame:
    """``id, kept_id`` for every row that shares its ``keys`` with a row of smaller id.

    Rows with a NULL in a key share it with none.
    """
    keyed = rows.select("id", *[key.alias(name) for name, key in keys.items()])
    doubled = keyed.groupBy(*keys).agg(F.min("id").alias("kept_id"), F.max("id").alias("last_id")).filter("kept_id < last_id")
    return lookup_join(keyed, doubled.drop("last_id"), list(keys)).filter("id > kept_id").select("id", "kept_id")


def redirected(rows: DataFrame, column: str, merged: DataFrame) -> DataFrame:
    """``rows`` with ``column`` pointing to the survivor wherever it named a merged row."""
    survivors = merged.select(F.col("id").alias(column), "kept_id")
    return lookup_join(rows, survivors, [column], "left").withColumn(column, F.coalesce("kept_id", column)).select(*rows.columns)
