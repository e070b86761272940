"""Nearest neighbours, SentencePiece ids and packing."""

import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tests.llm.conftest import prose

from telemetra.llm.nearest_neighbours import nearest
from telemetra.llm.sentence_pieces import PieceTransducer, decode_pieces, encode_pieces
from telemetra.llm.token_packing import LENGTH, pack_sequences, plan_patterns, size_classes

TEXTS = ["", " ", "a  b ", "Hello world!!! 1234", "x\ty\n", "日本語 ☃ 👍🏽", "don't we'll", "é É ß ÿ", "<|endoftext|>x", "ΑΣ ΑΣ.", "=" * 70, " ".join(prose(9, 300))]


def test_nearest_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(300, 8))
    vectors[50:120] = vectors[50]  # many copies of one vector: ties go to smaller ids
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1050, [0.0] * 8), (1100, [float("nan")] * 8), (1150, [None] + [1.0] * 7), (7, rows[7][1])]
    got = nearest(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>"), F.col("vec_id") % 50 == 0).collect()
    exact = vectors.astype(np.float32).astype(float)
    unit = exact / np.linalg.norm(exact, axis=1)[:, None]
    for q in range(0, 300, 50):
        near = np.round(unit @ unit[q], 12)
        want = [i for i in np.lexsort((np.arange(300), -near)) if i != q][:5]
        assert [r["vec_id"] for r in sorted((r for r in got if r["query_id"] == q), key=lambda r: r["rank"])] == want
    assert {r["query_id"] for r in got} == set(range(0, 300, 50))


def test_pieces_equal_the_tokenizer(spark, tokenizer_dir, odd):
    path = os.path.join(tokenizer_dir, "piece_bpe_32k.model")
    own = PieceTransducer(path)
    for text in TEXTS:
        ids = np.frombuffer(own.encode(text), dtype="<i4").tolist()
        assert ids == own.processor.encode(text)
        assert own.decode(ids) == text
    encoded = encode_pieces(odd, path)
    assert encoded.filter("restored").count() == odd.count()
    assert decode_pieces(encoded, path).filter("text IS NULL").count() == 0


def test_packing_is_a_partition_of_the_tokens(spark, tokenizer_dir, odd_rows):
    from tokenizers import Tokenizer

    path = os.path.join(tokenizer_dir, "word_bpe_49k.json")
    plain = Tokenizer.from_file(path)
    rows = [(r[0], r[1]) for r in odd_rows] + [(100 + i, t) for i, t in enumerate(TEXTS)]
    pieces = pack_sequences(spark.createDataFrame(rows, "doc_id long, text string"), path).collect()
    want = []
    for number, text in rows:
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 2], dtype="<u4")
        want += [(number or -1, a, zlib.crc32(ids[a : a + LENGTH].tobytes()), len(ids)) for a in range(0, len(ids), LENGTH)]
    assert sorted((r["doc_id"] or -1, r["start"], r["ids_crc32"], r["doc_tokens"]) for r in pieces) == sorted(want)
    ends = {}
    for r in sorted(pieces, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends.get(r["sequence_id"], 0)
        ends[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(ends.values()) <= LENGTH


@pytest.mark.parametrize("seed", range(3))
def test_patterns_meet_demand_with_little_waste(seed):
    sizes, room = size_classes(), 512
    demand = np.bincount(np.random.default_rng(seed).integers(0, len(sizes), 5000), minlength=len(sizes))
    plan = plan_patterns(sizes, demand, room)
    assert (sum(pattern * times for pattern, times in plan) == demand).all()
    assert all(pattern @ sizes <= room for pattern, _ in plan)
    assert sum(times for _, times in plan) <= 1.02 * (demand @ sizes) / room + 2
