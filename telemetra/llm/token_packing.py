"""Pack documents into training sequences of one length with little padding.

The tokens of every text fill whole sequences as far as they go; what remains
of each document is cut from one roll of ``LENGTH`` tokens like stock in a
workshop.  A histogram of the remaining lengths (a few hundred sizes, however
many documents there are) is all that the planner sees:

1. a linear program over patterns (how many pieces of which size share a
   sequence) is solved by column generation, where a knapsack over the dual
   prices finds each new pattern;
2. the solution is rounded down, and pieces left over are packed by first fit
   in falling size;
3. pieces are ranked within their size by counting ranks over hash shards, and
   a piece's rank decides its sequence.

Defined results for odd rows: a null or empty text is one closing token;
repeated rows and rows that share an id are packed one by one; an empty table
gives an empty result.
"""

from __future__ import annotations

import re
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telemetra.llm.common import released, stored
from telemetra.llm.near_duplicates import portions
from telemetra.operators.joins import lookup_join

LENGTH = 4096
#: Token that closes each document.
END = 2
#: Sizes are counted in this many tokens, and above ``EXACT`` units in steps of ``STEP``.
UNIT = 8
EXACT = 40
STEP = 1.02
#: The linear program ends when its waste is within this share of the best possible.
GAP = 0.003
#: Distinct words remembered by a tokenizing process.
REMEMBERED = 200_000
#: Rows that share a rank shard, on average.
SHARD_ROWS = 50_000

_LATIN = "a-zß-öø-ÿ"
#: Characters beyond ASCII text and Latin-1 letters; a text with any is tokenized word by word.
_FOREIGN = re.compile(rf"[^\t-\r -~A-ZÀ-ÖØ-Þ{_LATIN}]|<\|")
#: The tokenizer's own split of lower-case text, for the other characters.
_PARTS = re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|[{_LATIN}]+|[0-9]|[^\s{_LATIN}0-9]+")


class WordTokenizer(dict):
    """Token ids (little-endian 32-bit) of the parts that the tokenizer merges within.

    A byte-pair tokenizer never merges across its split, so each distinct part is
    tokenized once and remembered.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        # The names that byte-level vocabularies give to bytes: printable ones stand for themselves.
        printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
        others = [b for b in range(256) if b not in printable]
        self.byte_names = {b: 256 + n for n, b in enumerate(others)}

    def __missing__(self, part: str | bytes) -> bytes:
        if isinstance(part, bytes):
            ids = self.tokenizer.encode(part.decode(), add_special_tokens=False).ids
        else:
            named = part if part.isascii() else part.encode().decode("latin-1").translate(self.byte_names)
            ids = [t.id for t in self.tokenizer.model.tokenize(named)]
        packed = self[part] = struct.pack(f"<{len(ids)}I", *ids)
        return packed

    def encode(self, text: str) -> bytes:
        if not _FOREIGN.search(text):
            ids = b"".join(map(self.__getitem__, _PARTS.findall(text.lower())))
        elif "<|" in text:  # a special token's name may touch anything
            found = self.tokenizer.encode(text, add_special_tokens=False).ids
            ids = struct.pack(f"<{len(found)}I", *found)
        else:
            ids = b"".join(map(self.__getitem__, text.encode().split()))
        if len(self) > REMEMBERED:
            self.clear()
        return ids


_TOKENIZERS: dict[str, WordTokenizer] = {}


def _tokenizer(path: str) -> WordTokenizer:
    """One tokenizer per process, kept from task to task; the words that it remembers go when a task ends."""
    if path not in _TOKENIZERS:
        _TOKENIZERS[path] = WordTokenizer(path)
    return _TOKENIZERS[path]


def tokenized_pieces(df: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, start, length, ids_crc32, doc_tokens``: each document cut into full sequences and a remainder."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(tokenizer_path)
        encode = tokenizer.encode
        end = struct.pack("<I", END)
        for whole in batches:
            for batch in portions(whole):
                rows, start, length, crc, tokens = [], [], [], [], []
                for row, text in enumerate(batch["text"].to_pylist()):
                    ids = memoryview(encode(text or "") + end)
                    for at in range(0, len(ids), 4 * LENGTH):
                        piece = ids[at : at + 4 * LENGTH]
                        rows.append(row)
                        start.append(at // 4)
                        length.append(len(piece) // 4)
                        crc.append(zlib.crc32(piece))
                        tokens.append(len(ids) // 4)
                numbers = [pa.array(x, pa.int64()) for x in (start, length, crc, tokens)]
                yield pa.RecordBatch.from_arrays([batch["id"].take(pa.array(rows, pa.int64())), *numbers], ["id", "start", "length", "ids_crc32", "doc_tokens"])
        # Later stages run in the same process and need the memory.
        tokenizer.clear()

    rows = df.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(lambda batches: released(cut(batches)), f"id {kind}, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint")


def size_classes(length: int = LENGTH) -> np.ndarray:
    """Piece sizes, in units, that the planner tells apart: exact at first, then growing by ``STEP``."""
    most = length // UNIT
    sizes = list(range(1, min(EXACT, most) + 1))
    while sizes[-1] < most:
        sizes.append(min(most, max(sizes[-1] + 1, int(sizes[-1] * STEP))))
    return np.array(sizes)


def _best_pattern(sizes: np.ndarray, prices: np.ndarray, rest: np.ndarray) -> np.ndarray:
    """Unbounded knapsack by dynamic programming: the pattern worth most at ``prices``.

    ``rest[space, k]`` is the space left beside size ``k``, or -1 if it does not fit.
    """
    room = len(rest) - 1
    worth = np.zeros(room + 2)
    worth[-1] = -np.inf
    choice = np.full(room + 1, -1)
    most = 0.0
    for space in range(1, room + 1):
        values = worth[rest[space]]
        values += prices
        k = values.argmax()
        if values[k] > most + 1e-12:
            most, choice[space] = values[k], k
        worth[space] = most
    pattern, space = np.zeros(len(sizes)), room
    while space > 0:
        if choice[space] < 0:
            space -= 1
        else:
            pattern[choice[space]] += 1
            space -= sizes[choice[space]]
    return pattern


def plan_patterns(sizes: np.ndarray, demand: np.ndarray, room: int) -> list[tuple[np.ndarray, int]]:
    """Patterns and how often each is cut, meeting ``demand`` pieces of every size exactly.

    Revised simplex on the covering program: the basis starts with patterns of
    one size each, and a priced-out pattern enters until the bound from the
    prices shows that the waste is within ``GAP`` of the least.
    """
    used = np.flatnonzero(demand)
    size, left = sizes[used], demand[used].astype(np.int64)
    plan: list[tuple[np.ndarray, int]] = []

    def add(pattern: np.ndarray, times: int) -> None:
        full = np.zeros(len(sizes), dtype=np.int64)
        full[used] = pattern
        plan.append((full, int(times)))

    if not len(used):
        return plan
    basis = np.diag((room // size).astype(float))
    inverse = np.diag(1 / np.diag(basis))
    least = (size @ left) / room
    rest = np.maximum(np.arange(room + 1)[:, None] - size, -1)
    for turn in range(60 * len(size)):
        prices = np.maximum(inverse.sum(axis=0), 0)
        pattern = _best_pattern(size, prices, rest)
        change, amounts = inverse @ pattern, np.maximum(inverse @ left, 0)
        # No solution needs fewer sequences than the material fills.  Nor does any beat the prices
        # divided by the best pattern's value, which no pattern exceeds.
        least = max(least, (prices @ left) / max(pattern @ prices, 1))
        if amounts.sum() <= (1 + GAP) * least:
            break
        leaving = int(np.where(change > 1e-9, amounts / np.where(change > 1e-9, change, 1), np.inf).argmin())
        basis[:, leaving] = pattern
        if turn % 200 == 199:
            inverse = np.linalg.inv(basis)
        else:
            row = inverse[leaving] / change[leaving]
            inverse -= np.outer(change, row)
            inverse[leaving] = row
    for column, amount in zip(basis.T, np.floor(np.maximum(np.linalg.solve(basis, left), 0) + 1e-9), strict=True):
        pattern = np.rint(column).astype(np.int64)
        held = pattern > 0
        times = int(min(amount, (left[held] // pattern[held]).min()))
        if times > 0:
            add(pattern, times)
            left = left - times * pattern
    while left.any():
        pattern, space = np.zeros(len(size), dtype=np.int64), room
        for k in range(len(size) - 1, -1, -1):
            pattern[k] = min(left[k], space // size[k])
            space -= int(pattern[k] * size[k])
        held = pattern > 0
        times = int((left[held] // pattern[held]).min())
        add(pattern, times)
        left = left - times * pattern
    return plan


def _slots(plan: list[tuple[np.ndarray, int]], first: int) -> pd.DataFrame:
    """For each size and pattern: the first rank it takes, the pieces per sequence, and its first sequence."""
    taken = np.zeros(len(plan[0][0]) if plan else 0, dtype=np.int64)
    rows = []
    for pattern, times in plan:
        for k in np.flatnonzero(pattern):
            rows.append((int(k), int(taken[k]), int(pattern[k]), first))
        taken += pattern * times
        first += times
    return pd.DataFrame(rows, columns=["size_class", "from_rank", "each", "from_sequence"])


def pack_sequences(df: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every piece of every document with its place: ``id_col, start, length, ids_crc32, doc_tokens, sequence_id, offset``."""
    spark = df.sparkSession
    sizes = size_classes()
    edges = F.array(*[F.lit(int(s)) for s in sizes])
    units = F.ceil(F.col("length") / UNIT).cast("int")
    # The smallest class that is large enough; the row number is stored with the row.
    at = F.when(units <= EXACT, units - 1).otherwise(F.size(F.filter(edges, lambda s: s < units)))
    pieces = tokenized_pieces(df, tokenizer_path, id_col, text_col)
    pieces = stored(pieces.withColumns({"size_class": at.cast("int"), "row": F.monotonically_increasing_id()}), "pieces")
    counts = {r["size_class"]: r["count"] for r in pieces.groupBy("size_class").count().collect()}
    demand = np.array([counts.get(k, 0) for k in range(len(sizes))], dtype=np.int64)
    slots = _slots(plan_patterns(sizes, demand, LENGTH // UNIT), 0)

    shards = int(max(1, -(-demand.sum() // SHARD_ROWS)))
    sharded = pieces.withColumn("shard", F.pmod(F.xxhash64("row"), F.lit(shards)).cast("int"))
    before = Window.partitionBy("size_class").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    passed = sharded.groupBy("size_class", "shard").count().select("size_class", "shard", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("passed"))
    within = F.row_number().over(Window.partitionBy("size_class", "shard").orderBy("row")) - 1
    ranked = lookup_join(sharded.withColumn("within", within), passed, ["size_class", "shard"]).withColumn("rank", F.col("within") + F.col("passed"))

    # The plan has a few entries for each size, so every piece looks its own up by rank.
    by_size = {k: g for k, g in slots.groupby("size_class")}
    entries = [(int(k), [(int(a), int(b), int(c)) for a, b, c in g[["from_rank", "each", "from_sequence"]].itertuples(index=False)]) for k, g in by_size.items()]
    lookup = spark.createDataFrame(entries, "size_class int, slots array<struct<from_rank:bigint,each:bigint,from_sequence:bigint>>")
    slot = F.element_at(F.filter("slots", lambda s: s.from_rank <= F.col("rank")), -1)
    placed = ranked.join(F.broadcast(lookup), "size_class").withColumn("slot", slot)
    sequence = F.col("slot.from_sequence") + F.floor((F.col("rank") - F.col("slot.from_rank")) / F.col("slot.each"))
    earlier = Window.partitionBy("sequence_id").orderBy(F.desc("length"), "row").rowsBetween(Window.unboundedPreceding, -1)
    return placed.withColumn("sequence_id", sequence.cast("bigint")).select(
        F.col("id").alias(id_col), "start", "length", "ids_crc32", "doc_tokens", "sequence_id", F.coalesce(F.sum("length").over(earlier), F.lit(0)).alias("offset")
    )
