"""Places and running values over a whole table in one order, without a task that sees all rows.

The table is cut into ranges of the order.  Each range is sorted and added up by
itself; what the ranges before it add is one small row a range.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from telemetra.llm.common import released, stored

#: Bits of monotonically_increasing_id that number the rows of a partition.
_ROW_BITS = 33


def placed(df: DataFrame, order: list[Column]) -> DataFrame:
    """``df`` with ``place``, each row's number (from 1) in ``order``."""
    ranges = df.repartitionByRange(*order).sortWithinPartitions(*order)
    marked = stored(ranges.withColumn("_at", F.monotonically_increasing_id()), "ranges")
    part = F.shiftright("_at", _ROW_BITS)
    sizes = marked.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("n")).orderBy("part").collect()  # one row a range
    before = dict(zip([r["part"] for r in sizes], accumulate([r["n"] for r in sizes], initial=0), strict=False))
    starts = df.sparkSession.createDataFrame(list(before.items()), "_part bigint, _start bigint")
    row = F.col("_at").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    found = marked.withColumn("_part", part).join(F.broadcast(starts), "_part")
    return found.withColumn("place", F.col("_start") + row + 1).drop("_part", "_start", "_at")


#: How running values are joined, and how a part is taken out again.
_JOINED = {"sum": (np.add, np.subtract), "xor": (np.bitwise_xor, np.bitwise_xor)}


def running(df: DataFrame, group: str, order: list[str], columns: list[str], by: str = "sum") -> DataFrame:
    """``df`` with the ``bigint`` columns joined ``by`` sum or xor from the first row of each ``group`` on, in ``order``.

    ``group`` is an integer without nulls.  A group may be larger than any task:
    its values are carried from range to range.
    """
    join, part_from = _JOINED[by]
    none = np.zeros(len(columns), dtype=np.uint64)
    shape = StructType(df.schema.fields + [StructField("_part", LongType()), StructField("_row", LongType()), StructField("_leads", LongType())])
    names = df.columns

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, rows, first, last = TaskContext.get().partitionId(), 0, None, None
        tail = none.copy()
        for batch in batches:
            if not len(batch):
                continue
            groups = batch[group].to_numpy(zero_copy_only=False)
            first = groups[0] if first is None else first
            fresh = np.append(groups[0] != last, groups[1:] != groups[:-1])
            segment = np.cumsum(fresh) - 1 + (not fresh[0])
            starts = np.flatnonzero(fresh)
            out = {name: batch[name] for name in names}
            for k, name in enumerate(columns):
                run = join.accumulate(batch[name].to_numpy(zero_copy_only=False).view(np.uint64))
                lead = np.append(np.uint64(0), run)[starts]
                if not fresh[0]:
                    lead = np.append(part_from(none[k], tail[k]), lead)
                run = part_from(run, lead[segment])
                tail[k] = run[-1]
                out[name] = pa.array(run.view(np.int64))
            last = groups[-1]
            out["_part"] = pa.array(np.full(len(batch), part, dtype=np.int64))
            out["_row"] = pa.array(np.arange(rows, rows + len(batch)))
            rows += len(batch)
            out["_leads"] = pa.array((groups == first).astype(np.int64))
            yield pa.RecordBatch.from_pydict(out)

    ranges = df.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    within = stored(ranges.mapInArrow(lambda batches: released(added(batches)), shape), "running")
    ends = within.groupBy("_part").agg(F.min(group).alias("first"), F.max(group).alias("last"), F.max_by(F.array(*columns), "_row").alias("tail"))
    carries, last, tail = {}, None, none
    for row in ends.orderBy("_part").collect():  # one row a range
        carries[row["_part"]] = tail if row["first"] == last else none
        own = np.array(row["tail"], dtype=np.int64).view(np.uint64)
        tail = join(own, carries[row["_part"]]) if row["first"] == row["last"] else own
        last = row["last"]
    table = np.zeros((max(carries, default=0) + 1, len(columns)), dtype=np.uint64)
    for part, carry in carries.items():
        table[part] = carry

    def carried(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leads = batch["_leads"].to_numpy(zero_copy_only=False).astype(np.uint64)
            extra = table[batch["_part"].to_numpy(zero_copy_only=False)] * leads[:, None]
            out = {name: batch[name] for name in names}
            for k, name in enumerate(columns):
                out[name] = pa.array(join(batch[name].to_numpy(zero_copy_only=False).view(np.uint64), extra[:, k]).view(np.int64))
            yield pa.RecordBatch.from_pydict(out)

    return within.mapInArrow(carried, df.schema)
