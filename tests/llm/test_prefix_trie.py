"""The prefix tree of conversations against a dictionary of all their prefixes."""

import hashlib
import random

import pytest

from telemetra.llm import prefix_trie
from telemetra.llm.ordering import placed, running

TURNS = "conv_id long, turn long, role string, text string, node long, parent long"


def expected_nodes(conversations):
    members = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    out = []
    for prefix, convs in members.items():
        below = [p for p in members if p[: len(prefix)] == prefix]
        leaves = [p for p in below if not any(len(q) == len(p) + 1 and q[: len(p)] == p for q in below)]
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(prefix))
        saved = sum((len(members[p]) - 1) * len(p[-1][1]) for p in below if p)
        parent = min(members[prefix[:-1]]) if prefix else None
        children = sum(len(p) == len(prefix) + 1 for p in below)
        out.append((min(convs), len(prefix), parent, len(convs), children, len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(map(str, out))


@pytest.mark.parametrize("run", [2, 1000])
def test_equals_all_prefixes(spark, monkeypatch, run):
    """Made-up chats with shared openings, whole copies, a long one and some without turns."""
    monkeypatch.setattr(prefix_trie, "RUN", run)
    rng = random.Random(2)
    chats = {c: [(rng.choice(["user", "bot"]), rng.choice(["a", "bb", ""])) for _ in range(rng.randint(0, 5))] for c in range(60)}
    chats[70] = [("user", "long")] * 120
    chats[71] = chats[70][:100] + [("user", "other")]
    rows = [(c, t, role, text, 1, 2) for c, turns in chats.items() for t, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in chats] + [(None,), (3,)], "conv_id long")
    found = prefix_trie.prefix_trie(spark.createDataFrame(rows, TURNS), ids)
    assert sorted(str(tuple(r)) for r in found.collect()) == expected_nodes(chats)


def test_odd_rows(spark):
    """Null turns come first, null texts are empty, turns without a conversation are left out."""
    rows = [(1, 5, "user", "b", 0, 0), (1, None, None, None, 0, 0), (2, 0, "", "", 0, 0), (None, 0, "user", "x", 0, 0)]
    found = prefix_trie.prefix_trie(spark.createDataFrame(rows, TURNS))
    assert sorted(str(tuple(r)) for r in found.collect()) == expected_nodes({1: [("", ""), ("user", "b")], 2: [("", "")]})
    assert prefix_trie.prefix_trie(spark.createDataFrame([], TURNS)).count() == 0


def test_values_carried_from_range_to_range(spark):
    """One group spans many ranges; both kinds of running value and the places hold across them."""
    rng = random.Random(1)
    rows = [(0 if i < 300 else rng.randint(1, 5), i, rng.getrandbits(63), 1) for i in range(400)]
    df = spark.createDataFrame(rows, "g long, at long, v long, n long").repartition(7)
    found = {r["at"]: (r["v"], r["n"]) for r in running(running(df, "g", ["at"], ["n"]), "g", ["at"], ["v"], by="xor").collect()}
    value, count = {}, {}
    for g, at, v, _ in rows:
        value[g], count[g] = value.get(g, 0) ^ v, count.get(g, 0) + 1
        assert found[at] == (value[g], count[g])
    assert {r["at"]: r["place"] for r in placed(df, [df["at"].desc()]).collect()} == {at: 400 - at for at in range(400)}
