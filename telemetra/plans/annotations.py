"""Bulk load of device parameters, device tags and channel tags.

Every row of a load file is judged by all rules at once.  Good rows are stored with
the time of the load; the others are set aside with the rules that they break, so
that they can be mended and loaded again.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import and_, or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from telemetra import schemas
from telemetra.operators.joins import lookup_join
from telemetra.operators.registry import apply_defaults
from telemetra.session import configure
from telemetra.sinks.store import CommittedTable


@dataclass(frozen=True)
class Annotation:
    """One kind of load file; no two of its rows may share their owner and ``name``."""

    schema: StructType
    owner: str
    parent: str
    name: str
    longest: dict[str, int]


ANNOTATIONS = {
    "thing_params": Annotation(schemas.THING_PARAMS, "id_thing", "things", "key", {"key": 20, "value": 10}),
    "thing_tags": Annotation(schemas.THING_TAGS, "id_thing", "things", "name", {"name": 30}),
    "channel_tags": Annotation(schemas.CHANNEL_TAGS, "id_thingsensor", "channels", "name", {"name": 30}),
}


def judge(rows: DataFrame, kind: Annotation, parents: DataFrame) -> DataFrame:
    """``rows`` with ``rules``, the broken ones in alphabetical order joined by commas, or NULL."""
    key = [kind.owner, kind.name]
    shared = rows.filter(reduce(and_, [F.col(c).isNotNull() for c in key])).groupBy(*key).agg(F.count(F.lit(1)).alias("_n"))
    shared = shared.filter("_n > 1").select(*key, F.lit(True).alias("_shared"))
    known = parents.select(F.col("id").alias(kind.owner), F.lit(True).alias("_known")).distinct()
    met = lookup_join(lookup_join(rows, known, [kind.owner], "left"), shared, key, "left")
    broken = {
        "not_null": reduce(or_, [F.col(f.name).isNull() for f in kind.schema.fields]),
        "reference": F.col(kind.owner).isNotNull() & F.col("_known").isNull(),
        "too_long": reduce(or_, [F.char_length(c) > most for c, most in kind.longest.items()]),
        "unique": F.col("_shared"),
    }
    rules = F.concat_ws(",", *[F.when(hit, F.lit(rule)) for rule, hit in broken.items()])
    return met.withColumn("rules", F.when(rules != "", rules)).select(*rows.columns, "rules")


def load_annotations(files: dict[str, DataFrame], parents: dict[str, DataFrame], root: str) -> DataFrame:
    """Store the good rows of ``files`` under ``root`` and set the others aside in ``<name>_quarantine``.

    Files may omit ``dt``, which becomes the time of the load.  Returns
    ``table_name, id, loaded, rules`` for every row.
    """
    outcome = []
    for name, file in files.items():
        kind, spark = ANNOTATIONS[name], configure(file.sparkSession)
        judged = judge(apply_defaults(file, name, kind.schema), kind, parents[kind.parent])
        loaded = CommittedTable(spark, root, name, kind.schema)
        held = CommittedTable(spark, root, f"{name}_quarantine", StructType([*kind.schema.fields, StructField("rules", StringType())]))
        loaded.write(judged.filter("rules IS NULL"))
        held.write(judged.filter("rules IS NOT NULL"))
        outcome.append(loaded.read().select(F.lit(name).alias("table_name"), "id", F.lit(True).alias("loaded"), F.lit(None).cast("string").alias("rules")))
        outcome.append(held.read().select(F.lit(name).alias("table_name"), "id", F.lit(False).alias("loaded"), "rules"))
    return reduce(DataFrame.unionByName, outcome)
