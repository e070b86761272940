"""Documents whose SimHash fingerprints lie close together, found with vantage-point trees.

A fingerprint has 64 bits, each the majority among the hashes of a text's
shingles.  Two fingerprints link when they differ in ``radius`` bits or fewer,
and components are the groups that links connect.

1. Equal fingerprints are one from the start, however many texts have them.
2. Fingerprints that differ in 3 bits differ in 1 bit at most within one half.  So
   there are two trees, one for each half, and each needs a reach of 1 only.
3. A tree starts as one shard.  A shard with too many members gets a vantage
   point, one of its members, and falls apart into shells of equal Hamming
   distance from it.  By the triangle inequality, what lies within reach of a
   fingerprint is in its own shell or a neighbouring one, so it also visits
   those, as a guest.  This goes on until every shard is small.
4. Each shard compares its members with one another and with its guests, over all
   64 bits.  It returns no more links than it has rows, which connect the same
   fingerprints as all pairs would.

Every step is a join or a partial aggregation over stored tables; no task sees
more than a shard.

Defined results for odd rows: null and empty texts, and those of white space
only, have the fingerprint 0, which links like any other; a text with fewer words
than a shingle is one shingle; rows without an id take part and never name a
component that has an id; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemetra.llm.common import released, stored
from telemetra.llm.near_duplicates import components, portions
from telemetra.llm.shingles import words
from telemetra.operators.joins import lookup_join

SEED = 42
#: Members of a shard that one task compares with each other.
SHARD = 1000
_BITS = np.arange(64, dtype=np.uint64)
_HALF = (1 << 32) - 1


def fingerprints(texts: pa.Array, shingle: int) -> np.ndarray:
    """SimHash of every text: a bit is 1 if more than half of its shingles' hashes have it."""
    flat, sizes = words(texts)
    out = np.zeros(len(sizes), dtype=np.uint64)
    if not len(flat):
        return out
    # One string of all words; a shingle is a slice of it.
    data = pa.compute.binary_join(pa.ListArray.from_arrays(pa.array([0, len(flat)], pa.int32()), flat), " ")[0].as_buffer().to_pybytes()
    ends = np.cumsum(pa.compute.binary_length(flat).to_numpy(zero_copy_only=False).astype(np.int64) + 1) - 1
    starts = np.append(0, ends[:-1] + 1)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    first = np.cumsum(sizes) - sizes
    place = np.arange(len(owner)) - first[owner]
    at = np.flatnonzero(place <= np.maximum(sizes[owner] - shingle, 0))
    to = ends[at + np.minimum(shingle, sizes[owner[at]]) - 1]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(data[a:b], SEED) for a, b in zip(starts[at].tolist(), to.tolist(), strict=True)], dtype=np.uint64)
    full = np.flatnonzero(sizes)
    heads = np.searchsorted(at, first[full])
    n = np.diff(np.append(heads, len(at)))
    for bit in _BITS:
        ones = np.add.reduceat((hashes >> bit) & np.uint64(1), heads).astype(np.int64)
        out[full] |= (2 * ones > n).astype(np.uint64) << bit
    return out


def _fingerprinted(shingle: int):
    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in portions(whole):
                yield pa.RecordBatch.from_arrays([batch["id"], pa.array(fingerprints(batch["text"], shingle).view(np.int64))], ["id", "word"])

    return lambda batches: released(mark(batches))


def turned(word: Column) -> Column:
    """A fingerprint with its halves exchanged."""
    return F.shiftleft(word, 32).bitwiseOR(F.shiftrightunsigned(word, 32))


def apart(a: str, b: str) -> Column:
    """In how many bits of their lower halves two fingerprints differ."""
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b)).bitwiseAND(F.lit(_HALF)))


def split_shards(rows: DataFrame) -> DataFrame:
    """``tree, shard, word, guest`` with every shard small enough for one task, or alike in its lower halves.

    Of two neighbouring shells, only the nearer one's members visit the other.
    A guest differs from those it may link to in exactly one bit of the lower
    half, so from then on it never stays in its own shell.
    """
    done = None
    while True:
        own = ~F.col("guest")
        vantage = F.min_by(F.when(own, F.col("word")), F.when(own, F.xxhash64("word", "shard")))
        half = F.when(own, F.col("word").bitwiseAND(F.lit(_HALF)))
        shards = rows.groupBy("shard").agg(F.count_if(own).alias("members"), vantage.alias("vantage"), (F.min(half) < F.max(half)).alias("differ"))
        large = stored(shards.filter((F.col("members") > SHARD) & F.col("differ")).select("shard", "vantage"), "vantage-points")
        small = lookup_join(rows, large, ["shard"], "left_anti")
        done = small if done is None else done.unionByName(small)
        if large.isEmpty():
            return done
        met = lookup_join(rows, large, ["shard"]).withColumn("far", apart("word", "vantage"))
        steps = F.when(F.col("guest"), F.array(F.lit(-1), F.lit(1))).otherwise(F.array(F.lit(0), F.lit(1)))
        shells = met.withColumn("step", F.explode(steps))
        shell = F.xxhash64("shard", "vantage", F.col("far") + F.col("step"))
        rows = stored(shells.select("tree", shell.alias("shard"), "word", (F.col("guest") | (F.col("step") == 1)).alias("guest")), "shells")


def _spanning(members: np.ndarray, others: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs that connect the same fingerprints as all pairs within ``radius`` of ``members`` and ``others``."""
    everyone = np.append(members, others)
    root = np.arange(len(everyone))
    near = []
    for a in range(0, len(everyone), 500):
        i, j = np.nonzero(np.bitwise_count(everyone[a : a + 500, None] ^ members[None, :]) <= radius)
        near.append(np.stack([i + a, j]))
    left, right = np.concatenate(near, axis=1)
    while True:
        least = np.minimum(root[left], root[right])
        before = root.copy()
        # Lower the roots of both ends, then let every fingerprint follow its root.
        for end in (left, right):
            np.minimum.at(root, before[end], least)
            np.minimum.at(root, end, least)
        root = root[root]
        if (root == before).all():
            break
    led = np.flatnonzero(root != np.arange(len(root)))
    return everyone[led], everyone[root[led]]


def shard_links(shards: DataFrame, radius: int) -> DataFrame:
    """Links (``node, leader``) that connect what the pairs within ``radius`` in each shard connect.

    Shards that couldn't fall apart, and guests beyond a shard's size, are dealt
    out in blocks, so that each task compares a bounded number of rows.
    """
    sizes = shards.groupBy("shard").agg(F.count_if(~F.col("guest")).alias("members"), F.count(F.lit(1)).alias("all"))
    blocks = [F.ceil(F.col(n) / SHARD).cast("int").alias(b) for n, b in (("members", "columns"), ("all", "rows"))]
    alive = stored(sizes.filter("members > 0 AND all > 1").select("shard", *blocks), "shard-sizes")
    met = lookup_join(shards, alive, ["shard"])

    def numbered(blocks: str) -> Column:
        return F.pmod(F.xxhash64("word"), F.col(blocks)).cast("int")

    def every(blocks: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(blocks) - 1))

    asked = met.withColumns({"row": numbered("rows"), "asks": F.lit(True)}).withColumn("column", every("columns"))
    told = met.filter("NOT guest").withColumns({"column": numbered("columns"), "asks": F.lit(False)}).withColumn("row", every("rows"))
    single = (F.col("rows") == 1) & F.col("asks") & ~F.col("guest")
    dealt = asked.filter(~single).unionByName(told).select("tree", "shard", "row", "column", "word", "asks")

    def compare(block: pa.Table) -> pa.Table:
        word = block["word"].to_numpy().view(np.uint64)
        asks = block["asks"].to_numpy()
        node, leader = _spanning(word[~asks], word[asks], radius)
        tree = np.full(len(node), block["tree"][0].as_py(), dtype=np.int32)
        return pa.table({"tree": tree, "node": node.view(np.int64), "leader": leader.view(np.int64)})

    return dealt.groupBy("shard", "row", "column").applyInArrow(compare, "tree int, node bigint, leader bigint").filter("node <> leader")


def near_fingerprints(fingerprints: DataFrame, radius: int = 3) -> DataFrame:
    """``node, label`` of every fingerprint (distinct, column ``word``) that links to another one."""
    if radius > 3:
        raise ValueError("fingerprints that differ in more than 3 bits may differ in 2 bits of either half")
    trees = [fingerprints.select(F.lit(tree).alias("tree"), F.lit(tree).cast("bigint").alias("shard"), word.alias("word"), F.lit(False).alias("guest")) for tree, word in enumerate([F.col("word"), turned(F.col("word"))])]
    links = stored(shard_links(split_shards(trees[0].union(trees[1])), radius), "links")
    return components(links.select(*[F.when(F.col("tree") == 1, turned(F.col(end))).otherwise(F.col(end)).alias(end) for end in ("node", "leader")]))


def group_fingerprints(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, radius: int = 3) -> DataFrame:
    """``id, fingerprint, component_id`` for every row of ``df``; a component has the smallest id among its rows."""
    rows = df.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    shape = f"id {rows.schema['id'].dataType.simpleString()}, word bigint"
    marked = stored(rows.mapInArrow(_fingerprinted(shingle), shape), "fingerprints")
    least = stored(marked.groupBy("word").agg(F.min("id").alias("least")), "distinct-fingerprints")
    labels = near_fingerprints(least.select("word"), radius).withColumnRenamed("node", "word")
    classes = stored(least.join(labels, "word", "left").withColumn("label", F.coalesce("label", "word")), "labels")
    named = classes.join(classes.groupBy("label").agg(F.min("least").alias("component_id")), "label").select("word", "component_id")
    fingerprint = F.lower(F.lpad(F.hex("word"), 16, "0"))
    return lookup_join(marked, named, ["word"], fits=False).select("id", fingerprint.alias("fingerprint"), "component_id")
