"""Prefix tree of conversations, with what sharing its prefixes would save.

A node stands for a sequence of turns that some conversations begin with.

1. Two running hashes over a conversation's turns name its prefixes.  Rows with
   equal names form a node; the smallest conversation in it gives it its id.
2. A subtree of one conversation is a chain: it has one leaf and saves nothing.
   Every other node gets an enter and an exit arc.  The arcs are strung into an
   Euler tour: from a node to its first child, from child to child, and back.
3. The tour is ranked by pointer jumping: each round adds what the next arc knows
   and links to where that one leads, so a round doubles the distance covered.
   Summed along the way are the leaves and savings from an arc to the tour's end.
4. What a subtree holds lies between its node's two arcs, so it is the difference
   of the two sums.

No step gathers a conversation, the children of a node or the members of a node in
one task: order comes from ranges, and long sibling lists are strung in pieces.
Only a digest over many ids is by nature read in one go; it is fed with ready text.

Defined results for odd rows: turns with a null number come first; null roles and
texts count as empty ones; turns of one number are ordered by a hash of what they
say; a repeated row is a further turn; turns without a conversation are left out;
an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telemetra.llm.common import stored
from telemetra.llm.ordering import running
from telemetra.operators.joins import lookup_join

#: Ids that are joined into one piece of text before they go to a digest.
RUN = 1000


def prefixes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """``conv_id, depth, chars, k1, k2`` and the parent's ``p1, p2`` for every prefix of every conversation.

    The two hashes name a prefix; both are 0 for the empty one.
    """
    said = [F.coalesce(F.col(c), F.lit("")) for c in ("role", "text")]
    hashed = turns.filter("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("bigint").alias("conv_id"),
        "turn",
        F.xxhash64(*said).alias("h1"),
        F.xxhash64(F.lit(1), *said).alias("h2"),
        F.char_length(said[1]).cast("bigint").alias("chars"),
        F.lit(1).cast("bigint").alias("depth"),
    )
    numbered = running(stored(hashed, "turns"), "conv_id", ["turn", "h1", "h2"], ["depth"])
    # A turn counts together with its place, so the order of turns matters to their sum.
    own = numbered.select("conv_id", "depth", "chars", *[F.xxhash64("depth", F.lit(k), "h1", "h2").alias(f"h{k}") for k in (1, 2)])
    named = running(own.withColumns({"k1": F.col("h1"), "k2": F.col("h2")}), "conv_id", ["depth"], ["k1", "k2"], by="xor")
    parents = {f"p{k}": F.col(f"k{k}").bitwiseXOR(F.col(f"h{k}")) for k in (1, 2)}
    zero = F.lit(0).cast("bigint")
    names = ["conv_id", "depth", "chars", "k1", "k2", "p1", "p2"]
    empty = conversations.filter("conv_id IS NOT NULL").select(F.col("conv_id").cast("bigint").alias("conv_id")).distinct()
    return named.withColumns(parents).select(names).union(empty.select("conv_id", *[zero.alias(c) for c in names[1:]]))


def tree_of(rows: DataFrame) -> DataFrame:
    """Nodes of the tree that :func:`prefixes` spans, numbered and with their ``parent``."""
    name = ["depth", "k1", "k2"]
    nodes = rows.groupBy(*name).agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), *[F.min(c).alias(c) for c in ("chars", "p1", "p2")]
    )
    nodes = stored(nodes.withColumn("node", F.monotonically_increasing_id()), "nodes")
    above = nodes.select((F.col("depth") + 1).alias("depth"), F.col("k1").alias("p1"), F.col("k2").alias("p2"), F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return stored(lookup_join(nodes, above, ["depth", "p1", "p2"], "left").drop("p1", "p2"), "tree")


def siblings(shared: DataFrame) -> DataFrame:
    """``node, parent, following, leads``: the next child of the same parent, and whether a node is the first.

    The children of one parent are strung in as many pieces as a piece has
    children, then piece to piece.
    """
    below = shared.filter("parent IS NOT NULL").select("node", "parent")
    many = below.groupBy("parent").agg(F.ceil(F.sqrt(F.count(F.lit(1)))).alias("pieces"))
    dealt = lookup_join(below, many, ["parent"]).withColumn("piece", F.pmod(F.xxhash64("node"), F.col("pieces")))
    dealt = stored(dealt.drop("pieces"), "siblings")
    within = Window.partitionBy("parent", "piece").orderBy("node")
    between = Window.partitionBy("parent").orderBy("piece")
    heads = dealt.groupBy("parent", "piece").agg(F.min("node").alias("head"))
    heads = heads.withColumns({"then": F.lead("head").over(between), "leads": F.row_number().over(between) == 1})
    strung = lookup_join(dealt.withColumn("following", F.lead("node").over(within)), heads, ["parent", "piece"])
    return strung.select("node", "parent", F.coalesce("following", "then").alias("following"), (F.col("leads") & (F.col("node") == F.col("head"))).alias("leads"))


def tour_sums(tree: DataFrame, children: DataFrame) -> DataFrame:
    """``node, n_leaves, saved_tokens`` of every subtree with more than one conversation, from an Euler tour."""
    shared = stored(tree.filter("n_convs > 1 OR depth = 0").join(children, "node", "left"), "shared")
    strung = stored(siblings(shared), "strung")
    first = strung.filter("leads").select(F.col("parent").alias("node"), F.col("node").alias("child"))
    linked = shared.join(first, "node", "left").join(strung.select("node", "following"), "node", "left")
    leaves = F.coalesce("n_single", F.lit(0)) + F.when(F.col("n_children").isNull(), 1).otherwise(0)
    enter, leave = F.col("node") * 2, F.col("node") * 2 + 1
    none = F.lit(0).cast("bigint")
    arcs = linked.select(
        F.inline(
            F.array(
                F.struct(enter.alias("arc"), F.coalesce(F.col("child") * 2, leave).alias("next"), leaves.alias("leaves"), ((F.col("n_convs") - 1) * F.col("chars")).alias("saved")),
                F.struct(leave.alias("arc"), F.coalesce(F.col("following") * 2, F.col("parent") * 2 + 1).alias("next"), none.alias("leaves"), none.alias("saved")),
            )
        )
    )
    arcs = stored(arcs, "arcs")
    while not arcs.filter("next IS NOT NULL").isEmpty():
        ahead = arcs.select(F.col("arc").alias("next"), F.col("next").alias("_next"), F.col("leaves").alias("_leaves"), F.col("saved").alias("_saved"))
        met = lookup_join(arcs, ahead, ["next"], "left")
        sums = [(F.col(c) + F.coalesce(f"_{c}", F.lit(0))).alias(c) for c in ("leaves", "saved")]
        arcs = stored(met.select("arc", F.col("_next").alias("next"), *sums), "arcs")
    sign = F.when(F.col("arc") % 2 == 0, 1).otherwise(-1)
    return arcs.groupBy(F.shiftright("arc", 1).alias("node")).agg(F.sum(sign * F.col("leaves")).alias("n_leaves"), F.sum(sign * F.col("saved")).alias("saved_tokens"))


def member_digests(ends: DataFrame) -> DataFrame:
    """``node, digest``: SHA-256 of the comma-joined ``conv_id`` values of each node, in ascending order."""

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(batch["node"].to_pylist(), batch["conv_id"].to_pylist(), strict=True)
            out = []
            for node, run in groupby(rows, key=lambda row: row[0]):
                ids = [conv for _, conv in run]
                out += [(node, ids[a], ",".join(map(str, ids[a : a + RUN]))) for a in range(0, len(ids), RUN)]
            yield pa.RecordBatch.from_pydict({k: [row[i] for row in out] for i, k in enumerate(("node", "first", "ids"))}, _RUNS)

    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        for batch in batches:
            done = []
            for own, ids in zip(batch["node"].to_pylist(), batch["ids"].to_pylist(), strict=True):
                if own == node:
                    digest.update(b"," + ids.encode())
                    continue
                if digest:
                    done.append((node, digest.hexdigest()))
                node, digest = own, hashlib.sha256(ids.encode())
            yield pa.RecordBatch.from_pydict({"node": [n for n, _ in done], "digest": [d for _, d in done]}, _DIGESTS)
        if digest:
            yield pa.RecordBatch.from_pydict({"node": [node], "digest": [digest.hexdigest()]}, _DIGESTS)

    runs = ends.repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id").mapInArrow(joined, "node bigint, first bigint, ids string")
    return runs.repartition("node").sortWithinPartitions("node", "first").mapInArrow(digested, "node bigint, digest string")


_RUNS = pa.schema([("node", pa.int64()), ("first", pa.int64()), ("ids", pa.string())])
_DIGESTS = pa.schema([("node", pa.int64()), ("digest", pa.string())])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each node of the tree that ``turns`` (``conv_id, turn, role, text``) span.

    ``conversations`` (``conv_id``) names those that may have no turn.  Returns
    ``conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves, saved_tokens,
    ends_sha256``: a node is named by its smallest conversation and its depth;
    ``saved_tokens`` counts the characters that its subtree stores once instead
    of once for each conversation, and ``ends_sha256`` digests the conversations
    that end there.
    """
    rows = stored(prefixes(turns, turns if conversations is None else conversations), "prefixes")
    tree = tree_of(rows)
    children = tree.filter("parent IS NOT NULL").groupBy(F.col("parent").alias("node"))
    children = stored(children.agg(F.count(F.lit(1)).alias("n_children"), F.count_if(F.col("n_convs") == 1).alias("n_single")), "children")
    last = rows.groupBy("conv_id").agg(F.max(F.struct("depth", "k1", "k2")).alias("end")).select("conv_id", "end.*")
    ends = lookup_join(last, tree.select("depth", "k1", "k2", "node"), ["depth", "k1", "k2"]).select("node", "conv_id")
    found = tree.join(children, "node", "left").join(tour_sums(tree, children), "node", "left").join(member_digests(stored(ends, "ends")), "node", "left")
    return found.select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        F.coalesce("n_children", F.lit(0)).alias("n_children"),
        F.coalesce("n_leaves", F.lit(1)).alias("n_leaves"),
        F.coalesce("saved_tokens", F.lit(0)).alias("saved_tokens"),
        F.coalesce("digest", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
    )
