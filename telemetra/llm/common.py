"""Small helpers shared by the corpus operators: tables, stored steps, sampling."""

from __future__ import annotations

import ctypes
import gc
import math
from collections.abc import Iterable, Iterator
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from telemetra.session import run_dir

#: Characters that separate words (ASCII white space), as a regular expression class.
SPACE = r"[ \t-\r]"


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``tables_dir``."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def stored(df: DataFrame, name: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write ``df`` once into the shared checkpoint folder and read it back.

    Later steps then neither recompute it nor depend on an executor that may be lost.
    """
    path = run_dir(df.sparkSession, name)
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def id_text_hash(id_col: str) -> Column:
    """CRC-32 of an id written as text; a null id counts as empty text."""
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit("")).cast("binary"))


def text_or_empty(text_col: str) -> Column:
    return F.coalesce(F.col(text_col), F.lit(""))


def bounded_sample(df: DataFrame, label: str, per_label: int, order: Column) -> DataFrame:
    """At most ``per_label`` rows of each ``label``, those smallest by ``order``.

    A first pass counts the rows of each label, so that only about twice the
    wanted number reaches the ranking, whatever the size of a label.  ``order``
    must be a hash in the range of a signed 64-bit integer.
    """
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("_rows"))
    share = F.least(F.lit(1.0), (F.lit(2.0 * per_label) + 100) / F.col("_rows"))
    spread = (F.col("_order").cast("double") / F.lit(2.0**64)) + 0.5
    near = (
        df.withColumn("_order", order)
        .join(F.broadcast(counts.orderBy(F.desc("_rows")).limit(MAX_LABELS)), label)
        .filter(spread <= share)
    )
    rank = F.row_number().over(Window.partitionBy(label).orderBy("_order"))
    return near.withColumn("_rank", rank).filter(F.col("_rank") <= per_label).drop("_rank", "_rows", "_order")


def unused(name: str, taken: Iterable[str]) -> str:
    """``name``, lengthened until no column in ``taken`` has it (in whatever case)."""
    lower = {c.lower() for c in taken}
    while name.lower() in lower:
        name += "_"
    return name


T = TypeVar("T")


def released(results: Iterator[T]) -> Iterator[T]:
    """Pass on a task's results, then hand the memory that they took back to the system.

    Python workers outlive their tasks; without this they would hold on to it
    while later stages need it.
    """
    try:
        yield from results
    finally:
        gc.collect()
        pa.default_memory_pool().release_unused()
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
        if trim:
            trim(0)


#: Labels that a sampled model may tell apart.
MAX_LABELS = 500


def chi_square_quantile(p: float, dims: int) -> float:
    """Wilson-Hilferty approximation of a chi-square quantile."""
    from statistics import NormalDist

    a = 2 / (9 * dims)
    return dims * (1 - a + NormalDist().inv_cdf(p) * math.sqrt(a)) ** 3
