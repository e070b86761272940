"""Language identification by cross-parsing entropy.

A suffix automaton of a sample of labelled text is built for each language.  A
text is parsed against every automaton into phrases, each the longest string
that occurs in the language's sample.  A language whose sample resembles the
text needs few phrases for it, so the one that needs the fewest wins.

The automata are small and bounded by ``SAMPLE_CHARS`` per language, so they
travel with the tasks; every text is parsed whole, many pieces at a time, with
one table lookup per character and language.

Defined results for odd rows: a null text, or one without a letter, is
``und`` with score 0; ties go to the language that comes first by name;
repeated rows get equal results; with no labelled text at all every row is
``und``; an empty table gives an empty result.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemetra.llm.common import bounded_sample, released, text_or_empty

#: Labelled documents sampled for each language, and characters taken from each
#: (a piece that starts at a place set by the document's hash).
SAMPLE_DOCUMENTS = 400
SAMPLE_PIECE = 250
#: Longest text behind one automaton.
SAMPLE_CHARS = SAMPLE_DOCUMENTS * SAMPLE_PIECE
#: Letters told apart; rarer ones count as one unknown letter.
ALPHABET = 62
#: Pieces of a text parsed side by side have this many characters.
PIECE = 256
#: Evidence of one phrase less, as a power of e, in the score.
PHRASE_WEIGHT = 0.7

UNDETERMINED = "und"
_GAP, _UNKNOWN = 0, 1


class LanguageModel:
    """One suffix automaton per language over a common alphabet."""

    def __init__(self, samples: dict[str, str]):
        self.languages = sorted(samples)
        letters = Counter(ch for text in samples.values() for ch in text.lower() if ch.isalpha())
        self.codes = {ch: i + 2 for i, (ch, _) in enumerate(sorted(letters.items(), key=lambda x: (-x[1], x[0]))[:ALPHABET])}
        self.width = len(self.codes) + 2
        self.tables = [_transitions(self.encode(samples[name]), self.width) for name in self.languages]
        self._chars: np.ndarray | None = None

    def encode(self, text: str) -> np.ndarray:
        """Codes of the letters of ``text``; any run of other characters is one gap."""
        points = np.frombuffer(text.encode("utf-32-le", "replace"), dtype=np.uint32)
        codes = self._code_points()[np.minimum(points, 0xFFFF)]
        if (points > 0xFFFF).any():
            codes[points > 0xFFFF] = [_UNKNOWN if chr(p).isalpha() else _GAP for p in points[points > 0xFFFF]]
        return codes[(codes != _GAP) | np.append(True, codes[:-1] != _GAP)] if len(codes) else codes

    def _code_points(self) -> np.ndarray:
        if getattr(self, "_chars", None) is None:
            lower = (chr(p).lower()[:1] for p in range(0x10000))
            self._chars = np.array([self.codes.get(ch, _UNKNOWN if ch.isalpha() else _GAP) for ch in lower], dtype=np.uint8)
        return self._chars

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_chars": None}

    def phrases(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Phrases that each text needs in each language, and the letters of each text."""
        encoded = [self.encode(t) for t in texts]
        sizes = np.array([len(e) for e in encoded], dtype=np.int64)
        letters = np.array([np.count_nonzero(e) for e in encoded], dtype=np.int64)
        pieces = -(-sizes // PIECE)
        owner = np.repeat(np.arange(len(texts)), pieces)
        padded = np.zeros(int(pieces.sum()) * PIECE, dtype=np.uint8)
        starts = np.cumsum(pieces) - pieces
        for start, e in zip(starts, encoded, strict=True):
            padded[start * PIECE : start * PIECE + len(e)] = e
        lengths = np.full(len(owner), PIECE)
        last = pieces > 0
        lengths[(starts + pieces - 1)[last]] = (sizes - (pieces - 1) * PIECE)[last]
        # Longest pieces first: the pieces still being parsed are then a prefix at every step.
        order = np.argsort(-lengths, kind="stable")
        symbols = np.ascontiguousarray(padded.reshape(-1, PIECE)[order].T)
        active = np.searchsorted(-lengths[order], -np.arange(PIECE), side="left")
        counts = np.empty((len(texts), len(self.languages)))
        for k, table in enumerate(self.tables):
            state = np.zeros(len(owner), dtype=np.int32)
            ended = np.zeros(len(owner), dtype=np.int32)
            for symbol, n in zip(symbols, active, strict=True):
                if not n:
                    break
                at = table[state[:n] + symbol[:n]]
                ended[:n] += at & 1
                state[:n] = at >> 1
            counts[:, k] = np.bincount(owner[order], weights=ended, minlength=len(texts))
        return counts, letters

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language, score (0 to 1) and letters per phrase of each text.

        Phrases are normalised by the text itself: all languages parse the same
        characters, so fewer phrases mean a longer average match.
        """
        if not self.languages or not texts:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts)), np.zeros(len(texts))
        counts, letters = self.phrases(texts)
        best = counts.argmin(axis=1)
        fewest = counts[np.arange(len(texts)), best]
        score = 1 / np.exp(-PHRASE_WEIGHT * np.minimum(counts - fewest[:, None], 500)).sum(axis=1)
        known = letters > 0
        names = [self.languages[b] if k else UNDETERMINED for b, k in zip(best, known, strict=True)]
        return names, np.where(known, score, 0.0), np.where(known, letters / np.maximum(fewest, 1), 0.0)


def _transitions(text: np.ndarray, width: int) -> np.ndarray:
    """Suffix automaton of ``text`` as one flat table for greedy parsing.

    Entry ``state + symbol`` (states count in steps of ``width``) holds the next
    state shifted left by one.  Its lowest bit says that the symbol could not
    extend the current phrase, so that a new phrase began with it.
    """
    following: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for symbol in text.tolist():
        new = len(following)
        following.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and symbol not in following[at]:
            following[at][symbol] = new
            at = link[at]
        if at >= 0:
            target = following[at][symbol]
            if length[at] + 1 == length[target]:
                link[new] = target
            else:
                copy = len(following)
                following.append(dict(following[target]))
                length.append(length[at] + 1)
                link.append(link[target])
                while at >= 0 and following[at].get(symbol) == target:
                    following[at][symbol] = copy
                    at = link[at]
                link[target] = link[new] = copy
        last = new
    root = np.ones(width, dtype=np.int32)
    for symbol, target in following[0].items():
        root[symbol] = target * width * 2 + 1
    table = np.tile(root, (len(following), 1))
    for state, targets in enumerate(following):
        if targets and state:  # from the root, every symbol begins a phrase
            table[state, list(targets)] = np.fromiter(targets.values(), dtype=np.int32) * (2 * width)
    return table.ravel()


def fit_languages(labelled: DataFrame, text_col: str = "text", label_col: str = "lang") -> LanguageModel:
    """Learn the languages of ``labelled`` from a bounded sample of each one's documents."""
    text = F.col(text_col)
    rows = labelled.filter(text.isNotNull() & F.col(label_col).isNotNull() & text.rlike(r"\p{L}"))
    place = F.pmod(F.xxhash64(text, F.lit(7)), F.greatest(F.char_length(text) - SAMPLE_PIECE, F.lit(1))) + 1
    pieces = rows.select(F.col(label_col).alias("label"), F.xxhash64(text).alias("order"), F.substring(text, place.cast("int"), F.lit(SAMPLE_PIECE)).alias("piece"))
    # One text counts once, however often it was copied.
    sample = bounded_sample(pieces.dropDuplicates(["label", "order"]), "label", SAMPLE_DOCUMENTS, F.col("order"))
    texts: dict[str, list[str]] = {}
    for row in sorted(sample.collect(), key=lambda r: (r["label"], r["order"])):
        texts.setdefault(row["label"], []).append(row["piece"])
    return LanguageModel({label: " ".join(parts) for label, parts in texts.items()})


def identify_languages(df: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """``df`` with ``lang_pred``, ``score`` (0 to 1) and ``letters_per_phrase``, which replace columns of those names."""
    shared = df.sparkSession.sparkContext.broadcast(model)

    def parsed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            parts = [shared.value.predict(part.to_pylist()) for part in _portions(texts)]
            columns = [[x for part in parts for x in part[k]] for k in range(3)]
            yield pa.StructArray.from_arrays([pa.array(columns[0], pa.string()), *[pa.array(c, pa.float64()) for c in columns[1:]]], ["lang_pred", "score", "letters_per_phrase"])

    @F.arrow_udf("lang_pred string, score double, letters_per_phrase double")
    def identified(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return released(parsed(batches))

    made = ("lang_pred", "score", "letters_per_phrase")
    keep: list[Column] = [F.col(f"`{c}`") for c in df.columns if c not in made]
    return df.select(*keep, identified(text_or_empty(text_col)).alias("_parsed")).select(*keep, "_parsed.*")


def _portions(texts: pa.Array, text_bytes: int = 2_000_000) -> Iterator[pa.Array]:
    """Consecutive slices with about ``text_bytes`` of text, which bounds the memory of a step."""
    part = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False)) // text_bytes
    edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(texts)]
    for a, b in zip(edges, edges[1:], strict=False):
        if b > a:
            yield texts.slice(a, b - a)
