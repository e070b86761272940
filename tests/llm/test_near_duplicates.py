import itertools
import random

import pyarrow as pa
from tests.llm.conftest import SCHEMA, prose

from telemetra.llm.near_duplicates import SIMILARITY, band_keys, components, group_near_duplicates, joined_classes, signatures
from telemetra.llm.shingles import shingle_sets


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}


def classes_by_brute_force(rows):
    label = {i: i for i, _ in rows}
    sets = {i: shingles(t) for i, t in rows}
    for a, b in itertools.combinations(sorted(label), 2):
        if len(sets[a] & sets[b]) >= SIMILARITY * len(sets[a] | sets[b]):
            low, high = sorted((label[a], label[b]))
            label = {i: low if x == high else x for i, x in label.items()}
    return label


def test_classes_equal_brute_force(spark):
    rng = random.Random(5)
    rows = [(i, " ".join(prose(i, rng.randint(3, 200)))) for i in range(60)]
    number = itertools.count(100)
    for i in (3, 7, 11):  # exact copies, light edits and heavy edits of the same texts
        words = rows[i][1].split()
        for edits in [0] * 5 + [1] * 12 + [len(words) // 8] * 5:
            copy = list(words)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = "edited"
            rows.append((next(number), " ".join(copy)))
    df = spark.createDataFrame([(i, t, None, None, None, None) for i, t in rows], SCHEMA)
    assert {r["id"]: r["class_id"] for r in group_near_duplicates(df).collect()} == classes_by_brute_force(rows)


def test_odd_rows(odd, empty):
    found = group_near_duplicates(odd).collect()
    assert len(found) == odd.count()
    sizes = sorted((r["id"] or 0, r["class_rows"]) for r in found)
    # The repeated row is one class; so are the null and the empty text.
    assert (1, 2) in sizes and (2, 2) in sizes and (3, 2) in sizes and (5, 1) in sizes
    assert group_near_duplicates(empty).count() == 0


def test_long_chains_are_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101)], "node long, leader long")
    labels = {r["node"]: r["label"] for r in components(links).collect()}
    assert labels == {i: 0 for i in range(1, 41)} | {101: 100}


def test_similar_texts_share_a_bucket_however_often_a_passage_repeats():
    texts = []
    for i in range(100):
        words, passage = prose(i, 404), prose(1000 + i, 86)
        texts += [" ".join(words), " ".join(words + passage * 200)]
    text, shingle, _ = shingle_sets(pa.array(texts))
    keys = band_keys(signatures(text, shingle, len(texts)))
    for a, b in zip(range(0, 200, 2), range(1, 200, 2), strict=True):
        one, other = set(shingle[text == a]), set(shingle[text == b])
        assert len(one & other) >= SIMILARITY * len(one | other)
        assert (keys[a] == keys[b]).any()


def test_texts_are_linked_by_one_that_left_with_another_leader(spark):
    # 1 resembles 0 and 2, but 0 and 2 are too far apart; 3 only shares the bucket.
    sizes = {0: range(100), 1: range(88), 2: range(78), 3: range(50, 150)}
    sets = spark.createDataFrame([(n, list(s)) for n, s in sizes.items()], "node long, shingles array<int>")
    buckets = spark.createDataFrame([(7, n, len(s), 10 - n) for n, s in sizes.items()], "bucket long, node long, size long, fullness long")
    assert {r["node"]: r["label"] for r in joined_classes(buckets, sets).collect()} == {1: 0, 2: 0}
