"""Fingerprint components against a comparison of all pairs."""

import random

import numpy as np
import pyarrow as pa
import xxhash

from telemetra.llm import fingerprints
from tests.llm.conftest import SCHEMA, prose


def simhash(text, shingle=3):
    words = (text or "").lower().split()
    runs = [" ".join(words[i : i + shingle]) for i in range(max(1, len(words) - shingle + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(values, radius=3):
    """For each value, the smallest of the values that chains of close pairs lead to."""
    left, found = set(values), {}
    while left:
        start = min(left)
        group, edge = {start}, [start]
        left.discard(start)
        while edge:
            near = {v for v in left if (v ^ edge[-1]).bit_count() <= radius}
            edge.pop()
            left -= near
            group |= near
            edge += near
        found |= dict.fromkeys(group, start)
    return found


def test_fingerprints_equal_a_plain_loop():
    texts = ["a", "a b", "A b c d", None, "", " \t", "é ☃ x y", *[" ".join(prose(i, 50 * i)) for i in range(5)]]
    assert fingerprints.fingerprints(pa.array(texts), 3).tolist() == [simhash(t) for t in texts]


def test_trees_lose_no_link(spark, monkeypatch):
    """Random fingerprints, a dense ball, chains, and many with one half in common, in shards of ten."""
    monkeypatch.setattr(fingerprints, "SHARD", 10)
    rng = random.Random(5)
    values = {rng.getrandbits(64) for _ in range(150)}
    for _ in range(60):
        value = rng.choice(sorted(values))
        for bit in rng.sample(range(64), rng.randint(1, 4)):
            value ^= 1 << bit
        values.add(value)
    values |= {0xABCD1234_00000000 | rng.getrandbits(6) for _ in range(40)} | {0, 2**64 - 1}
    signed = [(int(np.uint64(v).astype(np.int64)),) for v in values]
    labels = dict(map(tuple, fingerprints.near_fingerprints(spark.createDataFrame(signed, "word long")).collect()))
    found, expected = {}, {}
    for (word,), value in zip(signed, values, strict=True):
        found.setdefault(labels.get(word, word), set()).add(value)
    for value, least in components(values).items():
        expected.setdefault(least, set()).add(value)
    assert sorted(map(sorted, found.values())) == sorted(map(sorted, expected.values()))


def test_odd_rows_and_empty_tables(spark, odd, odd_rows, empty):
    least = components({simhash(r[1]) for r in odd_rows})
    ids = {}
    for doc_id, text, *_ in odd_rows:
        ids.setdefault(least[simhash(text)], []).append(doc_id)
    expected = [(r[0], f"{simhash(r[1]):016x}", min(i for i in ids[least[simhash(r[1])]] if i is not None)) for r in odd_rows]
    assert sorted(map(str, map(tuple, fingerprints.group_fingerprints(odd).collect()))) == sorted(map(str, expected))
    assert fingerprints.group_fingerprints(empty).count() == 0
    unnamed = spark.createDataFrame([(None, "a b c", None, None, None, None)], SCHEMA)
    assert fingerprints.group_fingerprints(unnamed).first()["component_id"] is None
