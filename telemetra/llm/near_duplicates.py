"""Near-duplicate documents by ProbMinHash, banding and exact verification.

Two texts are near duplicates when the Jaccard similarity of their five-word
shingles is ``SIMILARITY`` or more; classes are the connected groups.

1. Equal texts are one node from the start, however many copies there are.
2. ProbMinHash signs each text: every shingle sends exponential arrivals to the
   registers, and a register keeps its earliest shingle.  Arrivals later than the
   last register's are never drawn.  All shingles weigh the same, however often
   they repeat, so registers agree with the chance of the similarity in step 4.
3. Texts that agree in a band of registers share a bucket.  A bucket's members
   are compared with its leader, not with each other.  The leader is the member
   whose buckets are fullest, which in a group of edited copies is the text
   they were made from.  Members unlike the leader go on with more leaders
   (twice as many each time) until none is left.
4. Each comparison takes the whole shingle sets.  It is left out only where the
   shingles that no other text has already rule the similarity out.  Links are
   joined into classes with alternating star contraction.
5. A text that left a bucket with one leader may still link others to it.  So in
   every bucket that holds more than one class, all members of different classes
   are compared, and the classes that they link become one.  Here a text stands as
   its differences from the bucket's fullest text, which are few and tell as much.

Every step is a join or a partial aggregation over stored tables, so a group
holding a third of all rows spreads over tasks, and a lost executor costs a
retry.

Defined results for odd rows: null and empty texts count as equal texts; texts
of fewer than five words are alike only if all words are equal; rows that share
an id are judged by their texts; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from telemetra.llm.common import released, stored, text_or_empty
from telemetra.llm.shingles import HASH_BITS, mixed, shingle_sets
from telemetra.operators.joins import lookup_join, sized

SIMILARITY = 0.8
#: A pair at the least similarity shares a bucket with a chance of 1 - (1 - 0.8^5)^24, or 99.99%.
BANDS = 24
BAND_ROWS = 5
#: Members of a bucket that one task compares with as many others.
BLOCK = 1000
REGISTERS = BANDS * BAND_ROWS


def signatures(text: np.ndarray, shingle: np.ndarray, texts: int) -> np.ndarray:
    """ProbMinHash registers of ``texts`` shingle sets (0 in every register of an empty set)."""
    total = np.bincount(text, minlength=texts)
    registers = np.full(texts * REGISTERS, np.iinfo(np.uint64).max, dtype=np.uint64)
    pending = total > 0
    # By this time, all registers of a text have had an arrival with a chance of 98%; the rest take another turn.
    until = np.divide(REGISTERS * (np.log(REGISTERS) + 4), total, out=np.zeros(texts), where=pending)
    while pending.any():
        at = np.flatnonzero(pending[text])
        clock, turn = np.zeros(len(at)), 0
        while len(at):
            turn += 1
            drawn = mixed(shingle[at] + np.uint64(turn << HASH_BITS))
            clock += -np.log(((drawn >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53)
            early = clock <= until[text[at]]
            at, clock, drawn = at[early], clock[early], drawn[early]
            place = text[at] * REGISTERS + (mixed(drawn) % np.uint64(REGISTERS)).astype(np.int64)
            # Positive floats sort like their bits, so one number holds the time and the shingle.
            arrival = clock.astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32)
            np.minimum.at(registers, place, arrival | (mixed(shingle[at]) >> np.uint64(32)))
        filled = (registers.reshape(texts, REGISTERS) != np.iinfo(np.uint64).max).all(axis=1)
        pending &= ~filled
        until[pending] *= 2
    registers[np.repeat(total == 0, REGISTERS)] = 0
    return (registers & np.uint64(0xFFFFFFFF)).reshape(texts, REGISTERS)


def band_keys(registers: np.ndarray) -> np.ndarray:
    keys = np.tile(np.arange(1, BANDS + 1, dtype=np.uint64), (len(registers), 1))
    for k in range(BAND_ROWS):
        keys = mixed(keys * np.uint64(0x9E3779B97F4A7C15) + registers.reshape(-1, BANDS, BAND_ROWS)[:, :, k])
    return keys.view(np.int64)


def _listed(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), pa.array(values))


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in portions(whole):
            text, shingle, _ = shingle_sets(batch["text"])
            keys = band_keys(signatures(text, shingle, len(batch)))
            sizes = np.bincount(text, minlength=len(batch))
            short = (mixed(shingle) >> np.uint64(32)).astype(np.uint32).view(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["v1"], batch["v2"], pa.array(sizes), _listed(keys.ravel(), np.full(len(batch), BANDS)), _listed(short, sizes)],
                ["id", "v1", "v2", "size", "bands", "shingles"],
            )


def portions(batch: pa.RecordBatch, text_bytes: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """Slices of ``batch`` with about ``text_bytes`` of text each, which bounds the memory of a step."""
    sizes = pa.compute.fill_null(pa.compute.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes) // text_bytes
    edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(batch)]
    for a, b in zip(edges, edges[1:], strict=False):
        if b > a:
            yield batch.slice(a, b - a)


def _side_by_side(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """``pairs`` (node, leader) with the ``shingles`` of the node and those of its leader, ``_led``."""
    named = sized(pairs.select(F.explode(F.array("node", "leader")).alias("node")).distinct())
    needed = sets.join(named, "node", "left_semi")
    led = lookup_join(pairs, needed.select(F.col("node").alias("leader"), F.col("shingles").alias("_led")), ["leader"], fits=False)
    return led.join(needed, "node")


def _similar(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """``pairs`` (node, leader) with ``alike``: whether the shingle sets reach the similarity."""
    both = F.size(F.array_intersect("shingles", "_led"))
    alike = both >= SIMILARITY * (F.size("shingles") + F.size("_led") - both)
    return _side_by_side(pairs, sets).select("node", "leader", alike.alias("alike"))


def with_shared(buckets: DataFrame, sets: DataFrame) -> DataFrame:
    """``buckets`` with ``shared``: how many shingles of a node other nodes have too.

    Nodes with too few of them resemble no other and are left out.
    """
    nodes = sized(buckets.select("node").distinct())
    spread = sets.join(nodes, "node", "left_semi").select("node", F.explode("shingles").alias("shingle"))
    alone = spread.groupBy("shingle").agg(F.count(F.lit(1)).alias("n"), F.min("node").alias("node")).filter("n = 1")
    own = stored(alone.groupBy("node").agg(F.count(F.lit(1)).alias("own")), "own")
    found = lookup_join(buckets, own, ["node"], "left").withColumn("shared", F.col("size") - F.coalesce("own", F.lit(0)))
    return found.drop("own").filter(F.col("shared") >= SIMILARITY * F.col("size"))


def may_be_similar() -> Column:
    """Whether two nodes (``size``, ``shared`` and ``_size``, ``_shared``) could reach the similarity."""
    most = F.least("shared", "_shared")
    return most >= SIMILARITY * (F.col("size") + F.col("_size") - most)


def linked(buckets: DataFrame, sets: DataFrame) -> DataFrame:
    """Links between nodes that share a bucket of ``buckets`` (bucket, node, size, shared, fullness)."""
    links, leaders = None, 1
    while True:
        best = [F.desc("fullness"), F.xxhash64("node"), F.col("node")]
        ranked = buckets.withColumn("_rank", F.row_number().over(Window.partitionBy("bucket").orderBy(*best)))
        heads = ranked.filter(F.col("_rank") <= leaders).select("bucket", F.col("node").alias("leader"), F.col("size").alias("_size"), F.col("shared").alias("_shared"))
        met = lookup_join(buckets, heads, ["bucket"], fits=False).filter("node <> leader")
        met = stored(met.select("bucket", "node", "leader", "size", "shared", "fullness", may_be_similar().alias("near")), "met")
        judged = stored(_similar(met.filter("near").select("node", "leader").distinct(), sets), "judged")
        found = judged.filter("alike").select("node", "leader")
        links = found if links is None else links.union(found)
        # What no leader of its bucket resembles goes on; leaders have met every member of theirs.
        heads = heads.select("bucket", F.col("leader").alias("node"))
        rest = (
            met.join(judged, ["node", "leader"], "left")
            .groupBy("bucket", "node", "size", "shared", "fullness")
            .agg(F.max(F.coalesce("alike", F.lit(False))).alias("done"))
            .filter("NOT done")
            .join(heads, ["bucket", "node"], "left_anti")
            .drop("done")
        )
        crowded = rest.groupBy("bucket").count().filter("count > 1").select("bucket")
        buckets = stored(rest.join(crowded, "bucket", "left_semi"), "buckets")
        if buckets.isEmpty():
            return links
        leaders *= 2


def with_differences(members: DataFrame, sets: DataFrame) -> DataFrame:
    """``members`` of buckets that hold several classes, with ``differs``.

    These are the shingles that either the text or its bucket's fullest text
    has, but not both: few in a group of edited copies.
    """
    top = F.max(F.struct("fullness", "node")).alias("top")
    tops = members.groupBy("bucket").agg(F.min("label").alias("a"), F.max("label").alias("b"), top)
    tops = tops.filter("a <> b").select("bucket", F.col("top.node").alias("leader"))
    placed = stored(lookup_join(members, tops, ["bucket"], fits=False), "placed")
    differs = F.concat(F.array_except("shingles", "_led"), F.array_except("_led", "shingles"))
    met = _side_by_side(placed.select("node", "leader").distinct(), sets).select("node", "leader", differs.alias("differs"))
    return placed.join(met, ["node", "leader"]).drop("leader", "fullness")


def links_across(buckets: DataFrame, labels: DataFrame, sets: DataFrame) -> DataFrame:
    """Links between nodes of different classes (``node, label``) that share a bucket.

    The members outside a bucket's largest class, its guests, meet all others.
    Two texts differ in the shingles in which just one of them differs from the
    bucket's fullest text, so the join itself tells links from other pairs.
    """
    members = lookup_join(buckets.select("bucket", "node", "size", "shared", "fullness"), labels, ["node"], "left", fits=False)
    members = stored(members.withColumn("label", F.coalesce("label", "node")), "members")
    members = stored(with_differences(members, sets), "differences")
    sizes = members.groupBy("bucket", "label").agg(F.count(F.lit(1)).alias("n"))
    several = sizes.groupBy("bucket").agg(F.sum("n").alias("all"), F.max(F.struct("n", "label")).alias("home")).filter("all > home.n")
    blocks = [F.ceil(F.col(n) / BLOCK).cast("int").alias(b) for n, b in (("all", "rows"), ("guests", "columns"))]
    several = several.withColumn("guests", F.expr("all - home.n")).select("bucket", F.col("home.label").alias("home"), *blocks)
    met = stored(lookup_join(members, several, ["bucket"], fits=False), "mixed")

    def numbered(blocks: str) -> Column:
        return F.pmod(F.xxhash64("node"), F.col(blocks)).cast("int")

    def every(blocks: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(blocks) - 1))

    hosts = met.withColumn("row", numbered("rows")).withColumn("column", every("columns"))
    guests = met.filter("label <> home").withColumn("column", numbered("columns")).withColumn("row", every("rows"))
    others = {"node": "leader"} | {c: f"_{c}" for c in ("label", "size", "shared", "differs")}
    guests = guests.select("bucket", "row", "column", *[F.col(c).alias(name) for c, name in others.items()])
    once = (F.col("label") == F.col("home")) | (F.col("node") < F.col("leader"))
    apart = F.size("differs") + F.size("_differs") - 2 * F.size(F.array_intersect("differs", "_differs"))
    # Sets a and b have (a + b - apart) / 2 shingles in common and (a + b + apart) / 2 in all.
    total = F.col("size") + F.col("_size")
    alike = total - apart >= SIMILARITY * (total + apart)
    pairs = hosts.join(guests, ["bucket", "row", "column"]).filter((F.col("label") != F.col("_label")) & once & may_be_similar() & alike)
    return pairs.select("node", "leader").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node, label`` for every linked node; the label is the smallest node of its connected group.

    Alternating large-star and small-star steps shorten all paths to stars.
    """

    def star(edges: DataFrame, large: bool) -> DataFrame:
        both = edges.union(edges.select("b", "a")) if large else edges
        least = both.groupBy("a").agg(F.min("b").alias("_m")).withColumn("m", F.least("a", "_m")).drop("_m")
        met = lookup_join(both, least, ["a"], fits=False)
        if large:
            moved = met.filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        else:
            moved = met.select(F.col("b").alias("a"), F.col("m").alias("b")).union(least.select("a", F.col("m").alias("b")))
        return moved.filter("a <> b").distinct()

    def mark(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    edges = stored(links.select(F.greatest("node", "leader").alias("a"), F.least("node", "leader").alias("b")).distinct(), "links")
    before = mark(edges)
    while before[0]:
        edges = stored(star(stored(star(edges, True), "stars"), False), "stars")
        after = mark(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("a").alias("node"), F.col("b").alias("label"))


def joined_classes(buckets: DataFrame, sets: DataFrame) -> DataFrame:
    """``node, label`` for every node that resembles another one in a bucket (bucket, node, size, fullness)."""
    buckets = stored(with_shared(buckets, sets), "buckets")
    links = linked(buckets, sets)
    across = stored(links_across(buckets, components(links), sets), "across")
    return components(links.union(across))


def text_key(text_col: str = "text") -> list[Column]:
    """Two 64-bit hashes that together tell texts apart."""
    return [F.xxhash64(text_or_empty(text_col)), F.xxhash64(text_or_empty(text_col), F.lit(1))]


def group_near_duplicates(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, v1, v2, label, class_id, class_rows`` for every row of ``df``.

    ``label`` tells classes apart.  ``class_id`` is the smallest id of the row's
    class, which other classes may share or lack; ``class_rows`` is the number of
    rows in the class, and ``v1, v2`` are the row's :func:`text_key`.
    """
    v1, v2 = text_key(text_col)
    rows = df.select(F.col(id_col).alias("id"), v1.alias("v1"), v2.alias("v2"), F.col(text_col).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    shape = f"id {id_type}, v1 bigint, v2 bigint, size bigint, bands array<bigint>, shingles array<int>"
    # The row number is stored with the row, so it stays the same from here on.
    signed = stored(rows.mapInArrow(lambda batches: released(_signed(batches)), shape).withColumn("row", F.monotonically_increasing_id()), "signatures")
    nodes = stored(signed.groupBy("v1", "v2").agg(F.min("row").alias("node"), F.min("id").alias("least"), F.count(F.lit(1)).alias("copies")), "nodes")
    firsts = signed.filter("size > 0").join(nodes.select(F.col("node").alias("row")), "row", "left_semi")
    banded = firsts.select(F.col("row").alias("node"), "size", F.explode("bands").alias("bucket"))
    full = banded.groupBy("bucket").agg(F.count(F.lit(1)).alias("members")).filter("members > 1")
    buckets = stored(lookup_join(banded, full, ["bucket"], fits=False), "buckets")
    central = buckets.groupBy("node").agg(F.sum("members").alias("fullness"))
    sets = signed.select(F.col("row").alias("node"), "shingles")
    labels = joined_classes(buckets.drop("members").join(central, "node"), sets)
    classes = stored(nodes.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node")), "classes")
    named = classes.groupBy("label").agg(F.min("least").alias("class_id"), F.sum("copies").alias("class_rows"))
    named = classes.join(named, "label").select("v1", "v2", "label", "class_id", "class_rows")
    return lookup_join(signed.select("id", "v1", "v2"), named, ["v1", "v2"], fits=False)
