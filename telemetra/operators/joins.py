"""Join a large fact DataFrame to a registry dimension.

A dimension is broadcast only after measuring it: one pass counts its rows
and sums their bytes.  Under the budget (``telemetra.broadcastLimitBytes``,
64 MiB by default) the fact side is joined in place with no shuffle.

Over the budget the join shuffles, and a hot key -- one gateway may send a
third of all deliveries -- would land in one task.  So the keys holding at
least ``telemetra.hotKeyRows`` fact rows are found first (a key-only
aggregation), fact rows of those keys are spread over
``telemetra.saltBuckets`` salt values, and only the dimension rows of hot
keys are copied once per salt value.  The hot keys are found once and kept as
plain rows, since a fact that comes from other joins would run again for each use.  Results are exactly those of the plain
join for inner, left, semi and anti joins.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BooleanType, ByteType, IntegerType, ShortType, StringType, VariantType

from telemetra.session import broadcast_limit

#: Per-row overhead assumed for a broadcast hash relation entry.
_ROW_OVERHEAD = 24


def _row_bytes(df: DataFrame) -> Column:
    parts = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, StringType):
            parts.append(F.coalesce(F.octet_length(c), F.lit(0)) + F.lit(8))
        elif isinstance(field.dataType, (BooleanType, ByteType)):
            parts.append(F.lit(1))
        elif isinstance(field.dataType, (ShortType, IntegerType)):
            parts.append(F.lit(4))
        else:
            parts.append(F.lit(8))
    total = F.lit(_ROW_OVERHEAD)
    for p in parts:
        total = total + p
    return total


def measured_bytes(df: DataFrame) -> int:
    """Size of ``df`` in bytes as a hash relation would hold it (one pass over it)."""
    row = df.agg(F.sum(_row_bytes(df)).alias("b")).first()
    return int(row["b"] or 0)


def fits_broadcast(df: DataFrame, limit: int | None = None) -> bool:
    """True when ``df`` measures within the broadcast budget."""
    budget = broadcast_limit(df.sparkSession) if limit is None else limit
    return measured_bytes(df) <= budget


def sized(dim: DataFrame, limit: int | None = None) -> DataFrame:
    """``dim`` with a broadcast hint if it measures within the budget, else unchanged."""
    return F.broadcast(dim) if fits_broadcast(dim, limit) else dim


HOT_KEY_ROWS_KEY = "telemetra.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 2_000_000
SALT_BUCKETS_KEY = "telemetra.saltBuckets"
DEFAULT_SALT_BUCKETS = 64


def hot_keys(key_frame: DataFrame, keys: list[str], min_rows: int) -> DataFrame:
    """Key values held by at least ``min_rows`` rows of ``key_frame`` (partial counts before the shuffle)."""
    counts = key_frame.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    hot = counts.filter(F.col("_n") >= min_rows).select(*keys)
    return key_frame.sparkSession.createDataFrame(hot.toArrow(), hot.schema)  # at most one row for each min_rows rows


def spread(df: DataFrame, buckets: int) -> Column:
    """A bucket for each row from its own values, so a retried task deals its rows out as it did before."""
    plain = [F.col(f"`{f.name}`") for f in df.schema.fields if isinstance(f.dataType, AtomicType) and not isinstance(f.dataType, VariantType)]
    return F.pmod(F.xxhash64(*plain), F.lit(buckets))


def salted_join(fact: DataFrame, dim: DataFrame, keys: list[str], how: str, hot: DataFrame, buckets: int) -> DataFrame:
    """Shuffle join with the rows of ``hot`` keys spread over ``buckets`` salt values."""
    flag = sized(hot.withColumn("_hot", F.lit(True)))
    # Keys with a NULL match nothing, so those rows may go to any task.
    matchless = reduce(or_, [F.col(k).isNull() for k in keys])
    salted_fact = fact.join(flag, keys, "left").withColumn(
        "_salt", F.when(F.col("_hot") | matchless, spread(fact, buckets)).otherwise(F.lit(0))
    ).drop("_hot")
    copies = F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(buckets - 1))).otherwise(F.array(F.lit(0)))
    salted_dim = dim.join(flag, keys, "left").withColumn("_salt", F.explode(copies)).drop("_hot")
    return salted_fact.join(salted_dim, keys + ["_salt"], how).drop("_salt")


def lookup_join(
    fact: DataFrame,
    dim: DataFrame,
    on,
    how: str = "inner",
    key_frame: DataFrame | None = None,
    limit: int | None = None,
    fits: bool | None = None,
) -> DataFrame:
    """Join ``fact`` to dimension ``dim``: broadcast if ``dim`` measures small, else a salted shuffle join.

    ``key_frame`` holds the fact's join keys for hot-key detection; pass a
    cheap projection when ``fact`` is expensive to compute.  ``fits`` is a
    decision already made from a measured upper bound of ``dim``.
    """
    if fits is None:
        fits = fits_broadcast(dim, limit)
    if fits:
        return fact.join(F.broadcast(dim), on, how)
    if fact.isStreaming:
        # A stream cannot be counted ahead of time; Spark plans a stream-static
        # join per micro-batch (ingest's foreachBatch batches take the salted path).
        return fact.join(dim, on, how)
    keys = [on] if isinstance(on, str) else list(on)
    conf = fact.sparkSession.conf
    min_rows = int(conf.get(HOT_KEY_ROWS_KEY, str(DEFAULT_HOT_KEY_ROWS)))
    buckets = int(conf.get(SALT_BUCKETS_KEY, str(DEFAULT_SALT_BUCKETS)))
    hot = hot_keys((key_frame if key_frame is not None else fact).select(*keys), keys, min_rows)
    return salted_join(fact, dim, keys, how, hot, buckets)
