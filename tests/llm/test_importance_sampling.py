"""Importance resampling against a plain loop over all texts."""

import hashlib
import math
import re
import zlib

import pyarrow as pa
import pytest

from telemetra.llm.importance_sampling import crc32_of, resample, words_of
from tests.llm.conftest import SCHEMA, prose

WORD = re.compile(r"[0-9a-z\x80-\U0010ffff]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(ord("A"), ord("Z") + 1)})


def words(text):
    return WORD.findall((text or "").translate(LOWER))


def drawn(rows, target, percent, buckets, longest, least_words, seed):
    def features(text):
        found = words(text)
        return [zlib.crc32(" ".join(found[i : i + n]).encode()) % buckets for n in range(1, longest + 1) for i in range(len(found) - n + 1)]

    source, wanted = [0] * buckets, [0] * buckets
    for counts, texts in ((source, [r[1] for r in rows]), (wanted, target)):
        for text in texts:
            for b in features(text):
                counts[b] += 1
    gain = [
        math.floor(1000 * math.log((t + 1) * (sum(source) + buckets) / ((s + 1) * (sum(wanted) + buckets)))) for s, t in zip(source, wanted, strict=True)
    ]
    out = []
    for doc_id, text, *_ in rows:
        found = features(text)
        weight = sum(gain[b] for b in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        out.append([doc_id, len(found), weight, score, None, len(words(text)) >= least_words])
    chosen = sorted((r for r in out if r[5]), key=lambda r: (-r[3], r[0] is not None, r[0] or 0, -r[1]))
    for rank, row in enumerate(chosen[: len(chosen) * percent // 100], 1):
        row[4] = rank
    return [tuple(r[:5]) for r in out]


def test_words_stay_within_their_text():
    texts = pa.array(["ab", "Cd-É9", None, "", "  ", "x y"])
    flat, sizes = words_of(texts)
    assert flat.to_pylist() == ["ab", "cd", "É9", "x", "y"]
    assert sizes.tolist() == [1, 2, 0, 0, 0, 2]
    assert words_of(texts.slice(1, 1))[0].to_pylist() == ["cd", "É9"]


def test_crcs_equal_zlib_at_every_length():
    texts = ["", "a", "ab", "é", "x" * 255, "x" * 257, "y" * 5000, "ab"]
    assert crc32_of(pa.array(texts)).tolist() == [zlib.crc32(t.encode()) for t in texts]


@pytest.mark.parametrize("longest", [1, 2])
def test_equals_a_plain_loop(spark, odd_rows, longest):
    rows = odd_rows + [(100 + i, " ".join(prose(i % 7, 15 + i)), "en", "a", 0.5, 1) for i in range(40)]
    target = [" ".join(prose(3, 80)), None, ""]
    args = {"percent": 30, "buckets": 500, "longest": longest, "least_words": 20, "seed": 7}
    found = resample(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([(t,) for t in target], "text string"), **args)

    def order(row):
        return [(v is not None, v or 0) for v in row]

    assert sorted(map(tuple, found.collect()), key=order) == sorted(drawn(rows, target, **args), key=order)


def test_empty_tables(spark, empty, odd):
    assert resample(empty, empty, percent=50).count() == 0
    assert resample(odd, empty, percent=50).count() == odd.count()
