import re
from collections import Counter

from tests.llm.conftest import SCHEMA, prose

from telemetra.llm.quality_rules import judge_quality


def brute_force(text):
    text = text or ""
    words = [w for w in re.split(r"[ \t-\r]+", text) if w]
    lines = [x for x in text.split("\n") if re.search(r"[^ \t-\r]", x)]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(8)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_statistics_equal_brute_force(spark, odd_rows):
    a = prose(3, 50)
    texts = [" ".join(a + a[:12]), "\n".join(["one two"] * 9 + [" ", " "]), "a|b <c> # $ %%", " ".join(["same"] * 30), " ".join(a[:9] + ["x"] + a[:9] + a[1:9])]
    rows = odd_rows + [(100 + i, t, "en", "a", None, None) for i, t in enumerate(texts)]
    got = judge_quality(spark.createDataFrame(rows, SCHEMA)).collect()

    def key(r):
        return r[0] is None, r[0] or 0, r[1]

    want = sorted(((r[0], *brute_force(r[1])) for r in rows), key=key)
    names = ("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert sorted((tuple(r[n] for n in names) for r in got), key=key) == want
    for r in got:
        assert r["base_failed"] == (r["n_words"] < 20 or 100 * r["n_repeat_words"] > 30 * r["n_words"])
        assert not (r["base_failed"] and r["kept"])


def test_outliers_go_and_ordinary_texts_stay(spark):
    rows = [(i, " ".join(prose(i, 80)), "en", "a", None, None) for i in range(400)]
    rows += [(1000 + i, " ".join(w + "###" for w in prose(i, 80)), "en", "a", None, None) for i in range(30)]
    kept = {r["doc_id"] for r in judge_quality(spark.createDataFrame(rows, SCHEMA)).filter("kept").collect()}
    assert kept == set(range(400))


def test_empty_table(empty):
    assert judge_quality(empty).count() == 0
