"""Licence notices and identifier expressions in documents.

An Aho-Corasick automaton finds all licence phrases of a text in one pass over
its words.  Where an identifier tag stands, the expression behind it is parsed
with a shunting yard (``with`` binds before ``and``, ``and`` before ``or``) and
evaluated: an ``and`` binds its user to both sides, an ``or`` leaves a choice.

Words are runs of characters other than ASCII white space, punctuation and
control characters, with A-Z in lower case; phrases match whole words only.

Defined results for odd rows: a null or empty text has no words, finds and
labels, and a score of 0; an expression that cannot be parsed yields the
identifiers that it names; repeated rows get equal results; an empty table
gives an empty result.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Phrases that every scan looks for, with their labels.
BASE_PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
#: Further phrases: common notices and the titles of licences.
NOTICE_PHRASES = {
    "apache license": "apache",
    "mit license": "mit",
    "permission is hereby granted free of charge": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "bsd license": "bsd",
    "mozilla public license": "mpl",
    "lesser general public license": "lgpl",
    "affero general public license": "agpl",
    "eclipse public license": "epl",
    "creative commons attribution": "cc-by",
    "creative commons zero": "cc0",
    "public domain": "public-domain",
    "cc by sa": "cc-by-sa",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
}
#: Words of an identifier tag; an expression follows it.
TAG = "spdx license identifier"
#: Identifier beginnings whose terms ask nothing but a notice.
PERMISSIVE = ("mit", "apache", "bsd", "isc", "cc0", "cc-by-4", "cc-by-3", "unlicense", "zlib", "0bsd")

#: Everything that does not belong to a word becomes a space; A-Z become a-z.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))
_EXPRESSION = re.compile(r"spdx-license-identifier:[ \t]*([^\r\n]*)", re.IGNORECASE)
_TOKEN = re.compile(r"[()]|[A-Za-z0-9][A-Za-z0-9.+:-]*")
_BINDS = {"or": 1, "and": 2, "with": 3}


def parse_expression(text: str) -> list[str] | None:
    """Postfix form of the licence expression at the start of ``text``, or None if there is none.

    The expression ends where no operator continues it, so prose behind it is no error.
    """
    out: list[str] = []
    waiting: list[str] = []
    value_next = True
    for token in _TOKEN.findall(text):
        word = token.lower()
        if value_next:
            if word == "(":
                waiting.append(word)
            elif word == ")" or word in _BINDS:
                return None
            else:
                out.append(word.rstrip(".:"))
                value_next = False
        elif word in _BINDS:
            while waiting and waiting[-1] != "(" and _BINDS[waiting[-1]] >= _BINDS[word]:
                out.append(waiting.pop())
            waiting.append(word)
            value_next = True
        elif word == ")" and "(" in waiting:
            while waiting[-1] != "(":
                out.append(waiting.pop())
            waiting.pop()
        else:
            break
    if value_next or "(" in waiting:
        return None
    return out + waiting[::-1]


def evaluate_expression(postfix: list[str]) -> bool:
    """Whether some choice the expression leaves asks for nothing but a notice."""
    values: list[bool] = []
    for token in postfix:
        if token not in _BINDS:
            values.append(token.startswith(PERMISSIVE) and not token.startswith(("cc-by-nc", "cc-by-nd", "cc-by-sa")))
            continue
        right, left = values.pop(), values.pop()
        # An exception only ever loosens the licence before it.
        values.append(left if token == "with" else left and right if token == "and" else left or right)
    return values[0]


def _automaton():
    import ahocorasick

    found = ahocorasick.Automaton()
    for phrase, label in (NOTICE_PHRASES | BASE_PHRASES | {TAG: ""}).items():
        found.add_word(f" {phrase} ", (label, len(phrase.split()), phrase in BASE_PHRASES, len(phrase) + 1))
    found.make_automaton()
    return found


def scan_text(text: str, automaton) -> tuple[int, list[tuple[str, int, int, bool]], list[tuple[str, bool]]]:
    """Words in ``text``, its finds (label, first word, words, whether a base phrase), and its expressions (text, permissive)."""
    words = text.encode("utf-8", "surrogatepass").translate(_FOLD).split(b" ")
    words = [w for w in words if w]
    line = b" ".join([b"", *words, b""]).decode("latin-1")
    finds, expressions, place, seen, tagged = [], [], 0, 0, False
    for end, (label, size, base, width) in sorted(automaton.iter(line), key=lambda hit: hit[0] - hit[1][3]):
        start = end - width
        place += line.count(" ", seen, start)
        seen = start
        tagged |= not label
        if label:
            finds.append((label, place, size, base))
    for found in _EXPRESSION.finditer(text) if tagged else ():
        postfix = parse_expression(found[1])
        if postfix:
            expressions.append((" ".join(postfix), evaluate_expression(postfix)))
            finds += [(name, -1, 0, False) for name in postfix if name not in _BINDS]
    return len(words), finds, expressions


def scan_licenses(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, n_words, finds, expressions`` for every row of ``df``.

    ``finds`` are structs of label, place (the first word's number from 0, or -1
    inside an expression), words, and base (one of the base phrases);
    ``expressions`` hold the postfix form and whether it permits free use.
    """
    kind = df.schema[id_col].dataType.simpleString()
    fields = "finds array<struct<label:string,place:bigint,words:int,base:boolean>>, expressions array<struct<postfix:string,permissive:boolean>>"
    find = pa.list_(pa.struct([("label", pa.string()), ("place", pa.int64()), ("words", pa.int32()), ("base", pa.bool_())]))
    expression = pa.list_(pa.struct([("postfix", pa.string()), ("permissive", pa.bool_())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _automaton()
        for batch in batches:
            counts, finds, expressions = [], [], []
            for text in batch["text"]:
                n, found, parsed = scan_text(text.as_py() or "", automaton)
                counts.append(n)
                finds.append([dict(zip(("label", "place", "words", "base"), f, strict=True)) for f in found])
                expressions.append([{"postfix": p, "permissive": free} for p, free in parsed])
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(counts, pa.int64()), pa.array(finds, find), pa.array(expressions, expression)], ["id", "n_words", "finds", "expressions"]
            )

    rows = df.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(scan, f"id {kind}, n_words bigint, {fields}").withColumnRenamed("id", id_col)


def license_digest(scanned: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Counts, places, labels and a score (0: no sign of a licence, 1: an identifier expression) of each scan."""
    base = F.filter("finds", lambda f: f.base)
    places = F.transform(base, lambda f: f.place)

    def joined(finds: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(finds, lambda f: f.label))), ",")

    return scanned.select(
        id_col,
        "n_words",
        F.size(base).cast("long").alias("n_base"),
        F.array_min(places).alias("first_word"),
        F.array_max(places).alias("last_word"),
        joined(base).alias("base_labels"),
        joined(F.col("finds")).alias("labels"),
        F.when(F.size("expressions") > 0, 1.0).otherwise(1 - F.pow(F.lit(0.4), F.size("finds"))).alias("score"),
    )
