"""SentencePiece encoding and decoding, word by word.

The tokenizer's own normaliser prepares a text.  A word is then written as the
first longest pieces whose neighbours merging would keep apart; characters that
no piece covers are written as bytes.  Byte-pair merging gives exactly the one
sequence whose neighbours all pass that test, so the ids are the tokenizer's own.

No piece reaches from a letter into the space mark behind it.  A text is
therefore written word by word, and the pieces of words seen before are remembered.

Defined results for odd rows: a null text counts as empty, and an empty text
has no ids; repeated rows get equal results; an empty table gives an empty
result.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetra.llm.common import released
from telemetra.llm.near_duplicates import portions

#: The mark that stands for a space.
MARK = "▁"
#: Words and neighbours remembered by a process.
REMEMBERED = 300_000

_WORD = re.compile(f"{MARK}*[^{MARK}]+|{MARK}+")


class PieceTransducer:
    """Normaliser, pieces and byte fallback of one byte-pair vocabulary file."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.processor = model = SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        plain = [i for i in range(size) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        self.pieces = {model.id_to_piece(i): i for i in plain}
        self.scores = {piece: model.get_score(i) for piece, i in self.pieces.items()}
        self.bytes = {int(model.id_to_piece(i)[3:5], 16): i for i in range(size) if model.is_byte(i)}
        self.longest = max(map(len, self.pieces))
        self.written = [b""] * size
        for piece, i in self.pieces.items():
            self.written[i] = piece.replace(MARK, " ").encode()
        for value, i in self.bytes.items():
            self.written[i] = bytes([value])
        self.paths: dict[str, bytes] = {}
        self.apart: dict[tuple[str, str], bool] = {}

    def merged(self, text: str) -> list[str]:
        """What byte-pair merging makes of a short text: the best-scored neighbours join first, leftmost of equals."""
        parts = list(text)
        while len(parts) > 1:
            best, at = max(((self.scores.get(a + b, -np.inf), -k) for k, (a, b) in enumerate(zip(parts, parts[1:], strict=False))))
            if best == -np.inf:
                break
            parts[-at : 2 - at] = [parts[-at] + parts[1 - at]]
        return parts

    def follows(self, last: str, piece: str) -> bool:
        """Whether ``piece`` may stand behind ``last`` at no cost (at the start, ``last`` is empty)."""
        key = last, piece
        known = self.apart.get(key)
        if known is None:
            known = self.apart[key] = self.merged(last + piece) == ([last, piece] if last else [piece])
        return known

    def shortest_path(self, word: str) -> bytes:
        """Ids (little-endian 32-bit) on the one path of finite weight through ``word``."""
        # The piece that ends at each place; every beginning of a word has one path as well.
        ending = [""] * (len(word) + 1)
        for end in range(1, len(word) + 1):
            for start in range(max(0, end - self.longest), end):
                piece = word[start:end]
                # A single character always has an arc, through its bytes if need be.
                if (piece in self.pieces or end - start == 1) and (start == 0 or ending[start]) and self.follows(ending[start], piece):
                    ending[end] = piece
                    break
        ids: list[int] = []
        end = len(word)
        while end:
            piece = ending[end]
            found = self.pieces.get(piece)
            ids += [found] if found is not None else [self.bytes[b] for b in reversed(piece.encode())]
            end -= len(piece)
        return struct.pack(f"<{len(ids)}i", *reversed(ids))

    def encode(self, text: str) -> bytes:
        out = []
        for word in _WORD.findall(self.processor.normalize(text)):
            ids = self.paths.get(word)
            if ids is None:
                ids = self.shortest_path(word)
                if len(word) <= 64:
                    self.paths[word] = ids
            out.append(ids)
        if len(self.paths) > REMEMBERED:
            self.paths.clear()
        if len(self.apart) > REMEMBERED:
            self.apart.clear()
        return b"".join(out)

    def decode(self, ids: list[int]) -> str:
        """The transducer run backwards; the space that normalising put in front goes."""
        text = b"".join(map(self.written.__getitem__, ids)).decode("utf-8", "replace")
        return text.removeprefix(" ")


_TRANSDUCERS: dict[str, PieceTransducer] = {}


def transducer(path: str) -> PieceTransducer:
    """One compiled transducer per process, kept from task to task."""
    if path not in _TRANSDUCERS:
        _TRANSDUCERS[path] = PieceTransducer(path)
    return _TRANSDUCERS[path]


def encode_pieces(df: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, ids, n_ids, restored`` for every row: ``restored`` tells whether decoding gives the text back.

    Only a text that itself holds the space mark is not restored: the mark becomes a space.
    """

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = transducer(model_path)
        for whole in batches:
            for batch in portions(whole, 2_000_000):
                ids, restored = [], []
                for text in batch["text"].to_pylist():
                    found = np.frombuffer(own.encode(text or ""), dtype="<i4")
                    ids.append(found)
                    restored.append(own.decode(found.tolist()) == (text or ""))
                sizes = np.array([len(x) for x in ids], dtype=np.int64)
                lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), pa.array(np.concatenate(ids)))
                yield pa.RecordBatch.from_arrays([batch["id"], lists, pa.array(sizes), pa.array(restored)], ["id", "ids", "n_ids", "restored"])

    rows = df.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(lambda batches: released(encoded(batches)), f"id {kind}, ids array<int>, n_ids long, restored boolean").withColumnRenamed("id", id_col)


def decode_pieces(df: DataFrame, model_path: str, ids_col: str = "ids") -> DataFrame:
    """``df`` with ``text``, the text behind its piece ids (null for null ids)."""
    @F.pandas_udf("string")
    def decoded(rows: pd.Series) -> pd.Series:
        own = transducer(model_path)
        return pd.Series([None if ids is None else own.decode(list(ids)) for ids in rows], dtype=object)

    return df.withColumn("text", decoded(ids_col))
