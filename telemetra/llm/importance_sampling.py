"""Draw the documents that most resemble a target collection, by importance resampling.

Every run of one to ``longest`` consecutive words is a feature, and its CRC-32
picks one of ``buckets`` buckets.  A bucket's gain compares its share of the
target's features with its share of all documents' features.  A document's weight
is the mean gain of its features; with Gumbel noise added, the highest scores
are a sample in proportion to the weights, drawn without replacement.

The CRCs are computed for many features at once.  The distinct features of a
portion of texts are grouped by their length in bytes.  The features of one
length form a matrix of bytes, and each column of it moves the CRCs of all its
rows one byte on; the results are then put back in the features' order.

The texts are read twice: once for the counts of the buckets, which is all that
leaves a task, and once for the weights.

Defined results for odd rows: a null text has no words; a text without features
weighs 0; a null id counts as empty text where the noise is drawn and comes
first among equal scores; rows that share an id share their noise and are drawn
one by one; an empty table, or one too small for the share, draws nothing.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemetra.llm.common import released, stored, text_or_empty
from telemetra.llm.near_duplicates import portions
from telemetra.llm.ordering import placed

#: Longer features are few, so each of them goes through zlib by itself.
LONGEST_COLUMN = 256


def crc_table() -> np.ndarray:
    """What the reflected polynomial of CRC-32 makes of each byte."""
    value = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        value = (value >> np.uint32(1)) ^ np.where(value & np.uint32(1), np.uint32(0xEDB88320), np.uint32(0))
    return value


def crc32_of(features: pa.Array) -> np.ndarray:
    """CRC-32 of the UTF-8 bytes of every string in ``features``."""
    edges = np.frombuffer(features.buffers()[1], dtype=np.int32)[features.offset : features.offset + len(features) + 1]
    data = np.frombuffer(features.buffers()[2] or b"", dtype=np.uint8)
    sizes, starts, step = np.diff(edges), edges[:-1], crc_table()
    out = np.zeros(len(features), dtype=np.uint32)
    for size in np.unique(sizes):
        rows = np.flatnonzero(sizes == size)
        if size > LONGEST_COLUMN:
            out[rows] = [zlib.crc32(data[starts[r] : starts[r] + size]) for r in rows]
            continue
        matrix = data[starts[rows][:, None] + np.arange(size)]
        crc = np.full(len(rows), 0xFFFFFFFF, dtype=np.uint32)
        for column in matrix.T:
            crc = step[(crc ^ column) & np.uint32(0xFF)] ^ (crc >> np.uint32(8))
        out[rows] = ~crc
    return out


def _word_bytes() -> np.ndarray:
    """For each byte: itself in lower case if words have it (digits, letters, all beyond ASCII), else 0."""
    kept = np.arange(256, dtype=np.uint8)
    kept[ord("A") : ord("Z") + 1] += 32
    letters = (kept >= ord("a")) & (kept <= ord("z"))
    digits = (kept >= ord("0")) & (kept <= ord("9"))
    return np.where(letters | digits | (kept >= 128), kept, 0).astype(np.uint8)


def words_of(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Words of all texts, and the number of words in each text."""
    texts = texts.fill_null("")
    edges = np.frombuffer(texts.buffers()[1], dtype=np.int32)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)[edges[0] : edges[-1]]
    edges = edges - edges[0]
    kept = _word_bytes()[data]
    inside = kept > 0
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    # A word never runs on from one text into the next.
    heads = edges[:-1][np.diff(edges) > 0]
    starts[heads] = inside[heads]
    at = np.flatnonzero(starts)
    offsets = np.append(np.cumsum(inside) - inside, inside.sum())[np.append(at, len(data))].astype(np.int32)
    flat = pa.StringArray.from_buffers(len(at), pa.py_buffer(offsets), pa.py_buffer(kept[inside]))
    return flat, np.diff(np.searchsorted(at, edges))


def bucketed(texts: pa.Array, buckets: int, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number and bucket of every feature, and the number of words in each text."""
    flat, sizes = words_of(texts)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    room = np.cumsum(sizes)[owner] - np.arange(len(owner))
    owners, found = [], []
    for run in range(1, longest + 1):
        at = np.flatnonzero(room >= run)
        parts = [flat.take(pa.array(at + k)) for k in range(run)]
        features = (parts[0] if run == 1 else pa.compute.binary_join_element_wise(*parts, " ")).dictionary_encode()
        crcs = crc32_of(features.dictionary) % np.uint32(buckets)
        owners.append(owner[at])
        found.append(crcs[features.indices.to_numpy(zero_copy_only=False)].astype(np.int64))
    return np.concatenate(owners), np.concatenate(found), sizes


def bucket_counts(df: DataFrame, text_col: str, buckets: int, longest: int) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for whole in batches:
            for batch in portions(whole):
                total += np.bincount(bucketed(batch["text"], buckets, longest)[1], minlength=buckets)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["bucket", "n"])

    texts = df.select(F.col(text_col).alias("text"))
    sums = texts.mapInArrow(lambda batches: released(counted(batches)), "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n"))
    counts = np.zeros(buckets, dtype=np.int64)
    for row in sums.collect():  # one row for each bucket
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio between the smoothed shares of ``target`` and ``source``, rounded down."""
    size, s_all, t_all = len(source), int(source.sum()), int(target.sum())
    return np.array(
        [
            math.floor(1000 * math.log((t + 1) * (s_all + size) / ((s + 1) * (t_all + size))))
            for s, t in zip(source.tolist(), target.tolist(), strict=True)
        ],
        dtype=np.int64,
    )


def _weighed(gains: np.ndarray, longest: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in portions(whole):
                owner, bucket, sizes = bucketed(batch["text"], len(gains), longest)
                n = np.bincount(owner, minlength=len(batch))
                total = np.zeros(len(batch), dtype=np.int64)
                np.add.at(total, owner, gains[bucket])
                weight = np.where(n > 0, total // np.maximum(n, 1), 0)
                yield pa.RecordBatch.from_arrays([batch["id"], pa.array(sizes), pa.array(n), pa.array(weight)], ["id", "n_words", "n_features", "weight"])

    return lambda batches: released(weigh(batches))


def gumbel_noise(id_col: str, seed: int) -> Column:
    """Thousandths of standard Gumbel noise that an id and ``seed`` fix, rounded down."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))).cast("binary"), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / F.lit(4294967296.0)
    return F.floor(F.lit(-1000.0) * F.log(-F.log(uniform))).cast("bigint")


def resample(
    df: DataFrame,
    target: DataFrame,
    percent: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    buckets: int = 10_000,
    longest: int = 2,
    least_words: int = 20,
    seed: int = 0,
) -> DataFrame:
    """``id, n_features, weight, score, rank`` for every row of ``df``.

    Of the rows with ``least_words`` words or more, ``percent`` in a hundred are
    drawn: those with the highest scores, ties to the smaller id.  ``rank``
    counts them from 1 and is null elsewhere.  ``target`` has its texts in
    ``text_col`` too.
    """
    gains = bucket_gains(bucket_counts(df, text_col, buckets, longest), bucket_counts(target, text_col, buckets, longest))
    rows = df.select(F.col(id_col).alias("id"), text_or_empty(text_col).alias("text"))
    shape = f"id {rows.schema['id'].dataType.simpleString()}, n_words bigint, n_features bigint, weight bigint"
    scored = rows.mapInArrow(_weighed(gains, longest), shape).withColumn("score", F.col("weight") + gumbel_noise("id", seed))
    scored = stored(scored.withColumn("enough", F.col("n_words") >= least_words), "scores")
    drawn = scored.filter("enough").count() * percent // 100
    order = [F.desc("enough"), F.desc("score"), F.asc("id"), F.desc("n_features"), F.desc("weight")]
    rank = F.when(F.col("enough") & (F.col("place") <= drawn), F.col("place"))
    return placed(scored, order).select("id", "n_features", "weight", "score", rank.alias("rank"))
