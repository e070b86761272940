"""Hashed maximum-entropy language model: trained and scored on the corpus itself.

A word's chance depends on the words before it through hashed features: the
last word, the one before it (a skip), and both together.  The softmax is
factored into classes within classes: a Huffman tree whose every fork is a choice
between two.  The ``PLACES`` most frequent words are leaves of their own.  All
others are dealt by hash over further leaves, more for a larger vocabulary, and
share the chance of their leaf by their exact counts.  So the context tells about
every word.

1. Tasks count the words of their texts, and Spark sums them over the corpus.
2. In each round, tasks start from the shared weights, follow the gradient over
   their own texts, and Spark averages the weights they reach.
3. Texts are scored in numpy batches.  The counts of common words are shared with
   every task; those of all other words come through a join.  No task holds all
   words, nor more text than one portion.

Defined results for odd rows: a null or empty text is one closing token; texts
share context with no other text; repeated rows get equal scores; with nothing
to learn from all words are equally unknown; an empty table gives an empty
result.
"""

from __future__ import annotations

import copy
import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetra.llm.common import released, stored
from telemetra.llm.near_duplicates import portions
from telemetra.llm.shingles import mixed, word_hashes, words

#: Most frequent words with a leaf of their own.
PLACES = 1 << 12
#: Words that share a leaf otherwise, about.
LEAF_WORDS = 1 << 10
#: Hashed weights.
BUCKETS = 1 << 18
#: Passes in which tasks exchange weights; together they cover the training texts once.
ROUNDS = 2
RATE = 0.5
#: Larger values make the first steps of a feature smaller.
DAMPING = 5
BATCH = 16384
#: Text handled at once, in bytes.
PORTION = 8_000_000
#: Most frequent words whose counts every task holds; the others are joined.
COMMON = 1 << 17
#: The token that closes a text; no word holds white space.
END = "\n"

_BLOCK = 1 << 14


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Tokens of all texts as places in their vocabulary, the number in each text, and the vocabulary."""
    flat, sizes = words(texts)
    # The closing token goes behind the last word of each text.
    ends = np.cumsum(sizes + 1) - 1
    coded = pa.concat_arrays([flat.cast(pa.string()), pa.array([END])]).dictionary_encode()
    place = coded.indices.to_numpy()
    tokens = np.full(int(sizes.sum()) + len(sizes), place[-1], dtype=np.int32)
    inner = np.ones(len(tokens), dtype=bool)
    inner[ends] = False
    tokens[inner] = place[:-1]
    return tokens, sizes + 1, coded.dictionary


def word_counts(texts: DataFrame) -> DataFrame:
    """``word, count`` of every token in the column ``text``."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _joined(batches):
            tokens, _, vocabulary = _tokens(batch["text"])
            yield pa.RecordBatch.from_arrays([vocabulary, pa.array(np.bincount(tokens, minlength=len(vocabulary)))], ["word", "n"])

    parts = texts.select("text").mapInArrow(lambda batches: released(counted(batches)), "word string, n long")
    return parts.groupBy("word").agg(F.sum("n").alias("count"))


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches put together or cut until each holds about ``PORTION`` bytes of text."""
    held: list[pa.RecordBatch] = []
    size = 0
    for whole in batches:
        for batch in portions(whole, PORTION):
            held.append(batch)
            size += batch.nbytes
            if size >= PORTION:
                yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]
                held, size = [], 0
    if held:
        yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]


class MaxentModel:
    """Hashed weights, and the tree of choices that leads to each word.

    ``common`` are the most frequent words with their counts.
    """

    def __init__(self, common: pa.Table, total: int, vocabulary: int):
        self.common = pa.array(common["word"].to_pylist(), pa.string())
        self.counts = common["count"].to_numpy().astype(np.int64)
        self.total, self.vocabulary = total, vocabulary
        self.places = min(PLACES, len(self.counts))
        self.shared = 1 << max(0, vocabulary // LEAF_WORDS).bit_length()
        self.weights = np.zeros(BUCKETS, dtype=np.float32)

    def leaves(self, vocabulary: pa.Array) -> np.ndarray:
        """The shared leaf that each word has unless it has one of its own."""
        return ((word_hashes(vocabulary) >> np.uint64(20)) % np.uint64(self.shared)).astype(np.int64)

    def grow(self, totals: np.ndarray, sizes: np.ndarray) -> None:
        """Build the tree; ``totals`` and ``sizes`` are the tokens and distinct words that hash to each shared leaf."""
        own = self.counts[: self.places]
        if self.places:
            at = self.leaves(self.common[: self.places])
            totals = totals - np.bincount(at, own, len(totals))
            sizes = sizes - np.bincount(at, minlength=len(sizes))
        self.shared_totals = totals + 0.5 * (sizes + 1)
        mass = [*own.tolist(), *self.shared_totals.tolist()]
        n = len(mass)
        above, second, odds = np.full(2 * n - 1, -1), np.zeros(2 * n - 1, dtype=bool), np.zeros(2 * n - 1, dtype=np.float32)
        heap = [(m, k) for k, m in enumerate(mass)]
        heapq.heapify(heap)
        for fork in range(n, 2 * n - 1):
            (a, left), (b, right) = heapq.heappop(heap), heapq.heappop(heap)
            above[[left, right]], second[right], odds[fork] = fork, True, math.log(b / a)
            heapq.heappush(heap, (a + b, fork))
        # Forks above each leaf, from the lowest up, and the choice made there.
        self.odds, self.path, node = odds, [], np.arange(n)
        while (above[node] >= 0).any():
            self.path.append((above[node], second[node]))
            node = np.where(above[node] >= 0, above[node], node)

    def contexts(self, tokens: np.ndarray, sizes: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """Hashes of the three features before each token; texts begin with no words before them."""
        padded = np.concatenate([np.zeros(2, dtype=np.uint64), hashes[tokens]])
        place = np.arange(len(tokens)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        last = np.where(place > 0, padded[1:-1], np.uint64(1))
        skip = np.where(place > 1, padded[:-2], np.uint64(1))
        return np.stack([mixed(last), mixed(skip + np.uint64(7)), mixed(last * np.uint64(31) + skip)]).astype(np.uint32)

    def steps(self, target: np.ndarray, features: np.ndarray, learn: bool) -> np.ndarray:
        """Natural log chance of each target leaf, learning on the way."""
        chance = np.zeros(len(target))
        seen = np.zeros(BUCKETS, dtype=np.float32)
        for a in range(0, len(target), BATCH):
            leaf, hashed, inner = target[a : a + BATCH], features[:, a : a + BATCH], np.arange(a, min(a + BATCH, len(target)))
            for above, second in self.path:
                fork = above[leaf]
                deep = fork >= 0
                if not deep.all():
                    leaf, hashed, inner, fork = leaf[deep], hashed[:, deep], inner[deep], fork[deep]
                # The upper bits of a product with an odd number depend on all bits of the feature.
                rows = ((hashed * (2 * fork.astype(np.uint32) + np.uint32(1))) >> np.uint32(33 - BUCKETS.bit_length())).astype(np.int64)
                sign = np.where(second[leaf], np.float32(1), np.float32(-1))
                wrong = 1 / (1 + np.exp(sign * (self.odds[fork] + self.weights[rows].sum(axis=0))))
                chance[inner] += np.log1p(-np.minimum(wrong, np.float32(1 - 1e-6)))
                if learn:
                    for row in rows:
                        # A feature's step shrinks as it is seen more often.
                        np.add.at(seen, row, np.float32(1))
                        np.add.at(self.weights, row, RATE * sign * wrong / (seen[row] ** np.float32(0.75) + DAMPING))
        return chance

    def targets(self, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Each word's leaf, and its number among the common words (-1: none)."""
        found = pc.index_in(vocabulary, value_set=self.common).fill_null(-1).to_numpy(zero_copy_only=False).astype(np.int64)
        own = (found >= 0) & (found < self.places)
        return np.where(own, found, self.places + self.leaves(vocabulary)), found


def _common(counts: DataFrame) -> pa.Table:
    """The most frequent words with their counts, ``COMMON`` at most; words with equal counts are all in or all out."""
    least, n = None, 0
    for r in sorted(counts.groupBy("count").agg(F.count(F.lit(1)).alias("words")).collect(), reverse=True):
        n += r["words"]
        if n > COMMON:
            break
        least = r["count"]
    table = counts.filter(F.col("count") >= F.lit(least)).toArrow()
    return table.sort_by([("count", "descending"), ("word", "ascending")])


def train(texts: DataFrame, counts: DataFrame) -> MaxentModel:
    """Learn from the column ``text`` of ``texts``, spread over the rounds by ``id``; ``counts`` are those of its words."""
    spark = texts.sparkSession
    total = counts.agg(F.sum("count"), F.count(F.lit(1))).first()
    model = MaxentModel(_common(counts), int(total[0] or 0), int(total[1]))

    def dealt(batches: Iterator[pa.RecordBatch], model: MaxentModel = model) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, model.shared), dtype=np.int64)
        for batch in batches:
            leaf = model.leaves(batch["word"])
            np.add.at(sums[0], leaf, batch["count"].to_numpy())
            np.add.at(sums[1], leaf, 1)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(model.shared)), pa.array(sums[0]), pa.array(sums[1])], ["leaf", "total", "size"])

    sums = np.zeros((2, model.shared))
    for r in counts.mapInArrow(dealt, "leaf long, total long, size long").groupBy("leaf").agg(F.sum("total"), F.sum("size")).collect():
        sums[:, r[0]] = r[1:]
    model.grow(*sums)
    for turn in range(ROUNDS):
        shared = spark.sparkContext.broadcast(model)

        def learnt(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            own = copy.copy(shared.value)
            # A plain copy of an array that was sent here keeps np.add.at from its fast path.
            own.weights = own.weights.astype(np.float32)
            seen = 0
            for batch in _joined(batches):
                tokens, sizes, vocabulary = _tokens(batch["text"])
                own.steps(own.targets(vocabulary)[0][tokens], own.contexts(tokens, sizes, word_hashes(vocabulary)), learn=True)
                seen += len(tokens)
            if seen:
                moved = (own.weights - shared.value.weights) * np.float32(seen)
                blocks = range(0, len(moved), _BLOCK)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(list(blocks), pa.int32()), pa.array([seen] * len(blocks), pa.int64()), pa.array([moved[b : b + _BLOCK].tobytes() for b in blocks], pa.binary())],
                    ["block", "seen", "moved"],
                )

        def summed(table: pa.Table) -> pa.Table:
            moved = sum(np.frombuffer(m.as_buffer(), dtype=np.float32) for m in table["moved"])
            return pa.table({"block": table["block"][:1], "seen": pa.array([pc.sum(table["seen"]).as_py()], pa.int64()), "moved": pa.array([moved.tobytes()], pa.binary())})

        shape = "block int, seen long, moved binary"
        part = texts.filter(F.pmod(F.xxhash64("id"), F.lit(ROUNDS)) == turn).select("text")
        moves = part.mapInArrow(lambda batches, learnt=learnt: released(learnt(batches)), shape).withColumn("some", F.spark_partition_id())
        # Sums of up to 64 tasks first, then of those, so that no task gathers the moves of all.
        level = stored(moves, "moves")
        tasks = level.select("some").distinct().count()
        while tasks > 64:
            level = level.withColumn("some", F.floor(F.col("some") / 64)).groupBy("block", "some").applyInArrow(lambda key, t: summed(t).append_column("some", pa.array([key[1].as_py()], pa.int64())), f"{shape}, some long")
            tasks = -(-tasks // 64)
        for r in level.groupBy("block").applyInArrow(summed, shape).collect():
            moved = np.frombuffer(r["moved"], dtype=np.float32) / r["seen"]
            model.weights[r["block"] : r["block"] + len(moved)] += moved
    return model


def score_texts(df: DataFrame, trains: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, trains, n_tokens, n_known, train_tokens, base_score, score`` for every row of ``df``.

    The model learns from the rows that the boolean column ``trains`` marks.
    ``base_score`` is the smoothed unigram log10 chance of the text, ``score`` the
    model's.
    """
    rows = df.select(F.col(id_col).alias("id"), F.col(trains).alias("trains"), F.col(text_col).alias("text"))
    learns = rows.filter("trains").select("id", "text")
    counts = stored(word_counts(learns), "counts")
    model = train(learns, counts)
    shared = df.sparkSession.sparkContext.broadcast(model)
    kind = df.schema[id_col].dataType.simpleString()

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in _joined(batches):
            tokens, sizes, vocabulary = _tokens(batch["text"])
            target, found = model.targets(vocabulary)
            chance = model.steps(target[tokens], model.contexts(tokens, sizes, word_hashes(vocabulary)), learn=False) / math.log(10)
            # What a word's count adds to both scores; for words that aren't common it comes later.
            common = found >= 0
            count = np.log10(np.append(model.counts, 0)[found] + 0.5)
            leaf = target - model.places
            within = np.where(leaf >= 0, count - np.log10(model.shared_totals[np.maximum(leaf, 0)]), 0.0)
            base = count - math.log10(model.total + 0.5 * (model.vocabulary + 1))
            starts = np.cumsum(sizes) - sizes
            known, base, score = (np.add.reduceat(x, starts) for x in (common[tokens].astype(np.int64), base[tokens], chance + within[tokens]))
            rare = ~common[tokens]
            edges = np.append(0, np.cumsum(rare))[np.append(starts, len(tokens))]
            others = pa.ListArray.from_arrays(pa.array(edges, pa.int32()), vocabulary.take(pa.array(tokens[rare])))
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["trains"], pa.array(sizes), pa.array(known), pa.array(base), pa.array(score), others],
                ["id", "trains", "n_tokens", "n_known", "base_score", "score", "others"],
            )

    shape = f"id {kind}, trains boolean, n_tokens long, n_known long, base_score double, score double, others array<string>"
    partly = stored(rows.mapInArrow(lambda batches: released(scored(batches)), shape).withColumn("row", F.monotonically_increasing_id()), "partly")
    # Unseen words count 0; the closing token and all common words are settled already.
    found = partly.select("row", F.explode("others").alias("word")).join(counts, "word")
    added = found.groupBy("row").agg(F.count(F.lit(1)).alias("_known"), F.sum(F.log10((F.col("count") + 0.5) / 0.5)).alias("_added"))
    more = F.coalesce("_added", F.lit(0.0))
    return partly.join(added, "row", "left").select(
        F.col("id").alias(id_col),
        F.col("trains").alias(trains),
        "n_tokens",
        (F.col("n_known") + F.coalesce("_known", F.lit(0))).alias("n_known"),
        F.lit(model.total).cast("long").alias("train_tokens"),
        (F.col("base_score") + more).alias("base_score"),
        (F.col("score") + more).alias("score"),
    )
