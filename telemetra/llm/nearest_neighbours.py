"""Nearest neighbours by cosine: an int8 block matrix join with error bounds.

Queries and candidates are dealt into blocks, and a task multiplies one block
of each.  Unit vectors are rounded to 8-bit integers; the product of two
rounded vectors misses their cosine by no more than their rounding errors
allow.  Only pairs whose upper bound reaches the k-th best lower bound are
computed again in double precision, so the answer is exact.  The best of each
tile are merged per query.

Equal vectors are joined before the search.  Ties go to smaller ids, so beside
its first ``k + 1`` ids no copy of a vector can reach a result.

Defined results for odd rows: vectors that are null, zero, or hold a null or a
non-finite number take no part, as query or as candidate; rows repeated whole
count once; queries only meet vectors of their own length; an empty table gives
an empty result.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from telemetra.llm.common import stored

#: Vectors in a block of queries and in a block of candidates.
QUERY_BLOCK = 2048
CANDIDATE_BLOCK = 16384
#: Queries multiplied at once within a tile.
ROWS = 256


def _rounded(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """8-bit integers, their scale, and the length of what rounding took, for unit vectors."""
    scale = np.abs(unit).max(axis=1) / 127
    whole = np.rint(unit / scale[:, None]).astype(np.int8)
    return whole, scale, np.linalg.norm(unit - whole * scale[:, None], axis=1)


def cosines(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Cosine of each pair of rows in double precision, whatever stands beside them."""
    return (left * right).sum(axis=1) / np.sqrt((left * left).sum(axis=1) * (right * right).sum(axis=1))


def best_in_tile(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query, the rows of the tile that may be among its ``k`` nearest, with their cosines."""
    unit_q = queries / np.linalg.norm(queries, axis=1)[:, None]
    unit_v = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    (q8, q_scale, q_lost), (v8, v_scale, v_lost) = _rounded(unit_q), _rounded(unit_v)
    # Products of 8-bit integers are whole numbers that 32-bit floats hold exactly up to about 1000 dimensions.
    kind = np.float32 if queries.shape[1] * 127 * 127 < 2**24 else np.float64
    v_wide = v8.astype(kind).T
    for a in range(0, len(queries), ROWS):
        near = (q8[a : a + ROWS].astype(kind) @ v_wide) * q_scale[a : a + ROWS, None] * v_scale
        error = q_lost[a : a + ROWS, None] + v_lost * (1 + q_lost[a : a + ROWS, None]) + 1e-6
        near[query_ids[a : a + ROWS, None] == ids] = -np.inf
        low = near - error
        edge = np.partition(low, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(low), -np.inf)
        for row in range(len(near)):
            rows = np.flatnonzero((near[row] + error[row] >= edge[row]) & np.isfinite(near[row]))
            score = cosines(np.broadcast_to(queries[a + row], (len(rows), queries.shape[1])), vectors[rows])
            best = heapq.nsmallest(k, zip(-score, ids[rows], rows, strict=True))
            yield a + row, np.array([b[1] for b in best], dtype=np.int64), np.array([-b[0] for b in best])


def nearest(df: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``query_id, rank, id_col, score``: the ``k`` nearest other rows of every query row, nearest first."""
    wide = F.col(vector_col).cast("array<double>")
    whole = F.forall(wide, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(wide, lambda x: x != 0)
    rows = df.filter(F.col(id_col).isNotNull() & F.coalesce(whole, F.lit(False))).select(
        F.col(id_col).cast("long").alias("id"), wide.alias("v"), F.size(wide).alias("dims"), is_query.alias("asks")
    )
    rows = rows.withColumn("hash", F.xxhash64("v"))
    rank = F.row_number().over(Window.partitionBy("dims", "hash", "v").orderBy("id"))
    candidates = stored(rows.dropDuplicates(["id", "hash"]).withColumn("copy", rank).filter(F.col("copy") <= k + 1).drop("copy"), "vectors")
    queries = stored(rows.filter("asks").dropDuplicates(["id", "hash"]), "questions")
    across, down = -(-queries.count() // QUERY_BLOCK), -(-candidates.count() // CANDIDATE_BLOCK)

    def dealt(side: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        every = F.explode(F.sequence(F.lit(0), F.lit(max(others, 1) - 1)))
        return side.select("id", "v", "dims", F.pmod(F.xxhash64("id", F.lit(3)), F.lit(max(blocks, 1))).cast("int").alias(own), every.alias(other))

    def tile(left: pa.Table, right: pa.Table) -> pa.Table:
        out = []
        if len(left) and len(right):
            q, v = (np.array(t["v"].combine_chunks().flatten()).reshape(len(t), -1) for t in (left, right))
            q_ids, ids = left["id"].to_numpy(), right["id"].to_numpy()
            for row, found, score in best_in_tile(q, q_ids, v, ids, k):
                out.append(pd.DataFrame({"query_id": q_ids[row], "id": found, "score": score}))
        frame = pd.concat(out) if out else pd.DataFrame({"query_id": [], "id": [], "score": []})
        return pa.Table.from_pandas(frame, schema=pa.schema([("query_id", pa.int64()), ("id", pa.int64()), ("score", pa.float64())]), preserve_index=False)

    keys = ["dims", "q", "c"]
    tiles = dealt(queries, "q", across, "c", down).groupBy(*keys).cogroup(dealt(candidates, "c", down, "q", across).groupBy(*keys))
    found = tiles.applyInArrow(tile, "query_id long, id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    merged = found.groupBy("query_id", "id").agg(F.max("score").alias("score")).withColumn("rank", F.row_number().over(order))
    return merged.filter(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_col), "score")
