"""Language, licences, page texts, quality scores and the language model."""

import math
import random
import time
from collections import Counter

import pytest
from pyspark.sql import functions as F
from tests.llm.conftest import SCHEMA, prose

from telemetra.llm import html_text, language_id, language_model, license_scan, quality_model


@pytest.fixture(scope="module")
def languages(spark):
    rows = [(i, " ".join(prose(1000 + i, 40, "abcde" if i % 2 else "defgh")), "left" if i % 2 else "right", None, None, None) for i in range(200)]
    return spark.createDataFrame(rows, SCHEMA)


def test_held_out_languages_are_told_apart(languages, odd, empty):
    model = language_id.fit_languages(languages.filter("doc_id < 150"))
    found = language_id.identify_languages(languages.filter("doc_id >= 150"), model)
    assert found.filter("lang = lang_pred AND score > 0.5").count() == 50
    strange = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in language_id.identify_languages(odd, model).collect()}
    assert strange[2] == strange[3] == strange[6] == ("und", 0.0)
    assert strange[5][0] in ("left", "right")
    assert language_id.identify_languages(empty, language_id.fit_languages(empty)).count() == 0


def test_phrases_are_longest_matches():
    model = language_id.LanguageModel({"a": "abracadabra", "b": "xyz"})
    # abracad | bra in the first sample; the other knows none of the letters.
    counts, letters = model.phrases(["abracadbra"])
    assert letters.tolist() == [10]
    assert counts.tolist() == [[2, 10]]


def test_automata_have_room_for_the_letters_in_use_only():
    model = language_id.LanguageModel({"a": "abracadabra", "b": "xyz"})
    # Eight letters, the gap and the unknown letter; "xyz" has four states.
    assert len(model.tables[1]) == 4 * 10


def test_license_places_and_expressions(spark, odd, empty):
    rows = [
        (1, "A work, CC-BY 4.0. All Rights\nReserved; cc by cc by", None, None, None, None),
        (2, "x SPDX-License-Identifier: (MIT OR GPL-2.0) AND Apache-2.0 rest", None, None, None, None),
        (3, "general public licenses", None, None, None, None),
    ]
    got = {r["doc_id"]: r for r in license_scan.license_digest(license_scan.scan_licenses(spark.createDataFrame(rows, SCHEMA))).collect()}
    assert tuple(got[1])[1:6] == (13, 4, 2, 11, "cc-by,reserved")
    assert got[2]["labels"] == "apache-2.0,gpl-2.0,mit" and got[2]["n_base"] == 0 and got[2]["first_word"] is None
    assert got[3]["labels"] == "" and got[3]["score"] == 0
    assert license_scan.license_digest(license_scan.scan_licenses(odd)).count() == odd.count()
    assert license_scan.scan_licenses(empty).count() == 0


@pytest.mark.parametrize(
    ("text", "postfix", "free"),
    [
        ("MIT", "mit", True),
        ("GPL-2.0 WITH Classpath-exception AND MIT", "gpl-2.0 classpath-exception with mit and", False),
        ("GPL-3.0 OR MIT AND BSD-3-Clause", "gpl-3.0 mit bsd-3-clause and or", True),
        ("(GPL-3.0 OR MIT) AND LGPL-2.1", "gpl-3.0 mit or lgpl-2.1 and", False),
    ],
)
def test_license_expressions(text, postfix, free):
    parsed = license_scan.parse_expression(text)
    assert " ".join(parsed) == postfix
    assert license_scan.evaluate_expression(parsed) is free


@pytest.mark.parametrize("text", ["", "AND", "(MIT", "MIT OR", "()"])
def test_broken_license_expressions(text):
    assert license_scan.parse_expression(text) is None


def test_site_templates_go_and_shared_passages_stay(spark):
    page = "<html><body><div><span>Our {}site</span></div><article><h1>T{}</h1><p>Same passage.<p>Text &amp; {}<br>more</article><div id=comments>x</div></body></html>"
    rows = [(i, "http://a.example/x", page.format("", i, i)) for i in range(9)] + [(9, "http://b.example/", page.format("own ", 9, 9)), (10, None, None), (11, "no address", "plain")]
    got = {r["page_id"]: r["text"] for r in html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[3] == "T3\nSame passage.\nText & 3 more"
    assert got[9] == "Our own site\nT9\nSame passage.\nText & 9 more"
    assert got[10] == "" and got[11] == "plain"


def test_copies_of_an_article_keep_their_text(spark):
    page = "<body><div>Our site</div>{}<div class=body><p>Text {}</p></div><div>Thanks for reading</div>{}</body>"
    rows = []
    for host, start, end in (("a", "<article>", "</article>"), ("b", "", "")):
        # Eight addresses of one article, and six other articles.
        rows += [(f"{host}{i}", f"http://{host}.example/{i}", page.format(start, max(i, 7), end)) for i in range(14)]
    got = {r["page_id"]: r["text"] for r in html_text.extract_text(spark.createDataFrame(rows, "page_id string, url string, html string")).collect()}
    assert got == {f"{host}{i}": f"Text {max(i, 7)}" for host in "ab" for i in range(14)}


def test_parts_of_an_article_stay_and_asides_in_it_go():
    html = (
        '<nav>x</nav><article><section id="social-history">A</section><p id="search-results">B</p><div class="related-work">C</div>'
        '<div class="related">x</div><div class="ad-slot">x</div><ul id=comments><li>x</ul></article>'
    )
    assert html_text.main_text(html, set()) == "A\nB\nC"


def test_broken_tags():
    assert html_text.main_text("<a title=it's>hello</a> <b class=\"x>y\">there</b><p>x < 3 & y<a href='z", set()) == "hello there\nx < 3 & y"
    start = time.monotonic()
    for piece in ("<a ", '<a x="', "<a x='y", "<!", "<script></script "):
        html_text.main_text(piece * (1_000_000 // len(piece)), set())
    assert time.monotonic() - start < 10


def test_templates_equal_a_plain_count(spark):
    """Blocks beside the article go if their text stands on five pages of the site or more; columns keep their names."""
    rng = random.Random(4)
    pages = [[f"Part {rng.choice([k, k % 3])}" for k in range(rng.randint(0, 9))] for _ in range(40)]
    on = Counter(part for parts in pages for part in set(parts))
    rows = [(i, "http://a.example/", "".join(f"<div>{p}</div>" for p in parts) + f"<article><p>Text {i}</article>", "own") for i, parts in enumerate(pages)]
    found = html_text.extract_text(spark.createDataFrame(rows, "_host long, url string, html string, template string")).collect()
    assert min(on.values()) < html_text.LEAST_PAGES <= max(on.values())
    expected = {i: "\n".join([*[p for p in parts if on[p] < html_text.LEAST_PAGES], f"Text {i}"]) for i, parts in enumerate(pages)}
    assert {r["_host"]: r["text"] for r in found} == expected
    assert {r["template"] for r in found} == {"own"}


def test_quality_scores_of_held_out_texts(spark, odd):
    rng = random.Random(2)
    rows = [(i, " ".join(prose(i, rng.randint(30, 90))) if i % 3 else " ".join(w.upper() + "!!" for w in prose(i, 60)), None, None, None, None) for i in range(600)]
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(600)] + [(None, 1), (1, None)], "doc_id long, quality int")
    measured = quality_model.text_statistics(spark.createDataFrame(rows, SCHEMA))
    model = quality_model.fit_quality(measured.filter("doc_id < 400"), labels)
    scored = quality_model.score_quality(measured.filter("doc_id >= 400"), model)
    assert scored.filter((F.col("score") >= 0.7) == (F.col("doc_id") % 3 > 0)).count() == 200
    strange = quality_model.score_quality(quality_model.text_statistics(odd), model)
    assert strange.filter("score BETWEEN 0 AND 1").count() == odd.count()


def test_language_model_counts_and_gain(spark, odd_rows, empty):
    rng = random.Random(3)
    follows = {w: rng.choices(range(50), k=2) for w in range(50)}
    rows = list(odd_rows)
    for i in range(300):
        at, words = rng.randrange(50), []
        for _ in range(80):
            at = rng.choice(follows[at])
            words.append(f"w{at}")
        rows.append((100 + i, " ".join(words), None, None, None, None))
    df = spark.createDataFrame(rows, SCHEMA).withColumn("trains", F.coalesce(F.col("doc_id") % 5 != 1, F.lit(True)))
    got = language_model.score_texts(df, "trains").collect()
    tokens = [((r[1] or "").lower().split() + [None]) for r in rows]
    counts = Counter(w for r, t in zip(rows, tokens, strict=True) if r[0] is None or r[0] % 5 != 1 for w in t)
    total = sum(counts.values())
    want = sorted(sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in t) for t in tokens)
    assert sorted(r["base_score"] for r in got) == pytest.approx(want)
    assert {r["train_tokens"] for r in got} == {total}
    held_out = [r for r in got if not r["trains"] and r["doc_id"] > 100]
    # Each word has two successors, which the context tells and plain counts don't.
    assert sum(r["score"] for r in held_out) > 0.9 * sum(r["base_score"] for r in held_out)
    assert language_model.score_texts(empty.withColumn("trains", F.lit(True)), "trains").count() == 0


def test_language_model_tells_infrequent_words_by_context(spark):
    rng = random.Random(5)
    n_words = 3 * language_model.PLACES // 2
    follower = rng.sample(range(n_words), n_words)
    rows = []
    for i in range(600):
        at, words = rng.randrange(n_words), []
        for _ in range(200):
            at = follower[at]
            words.append(f"w{at}")
        rows.append((i, " ".join(words), i % 5 != 1))
    df = spark.createDataFrame(rows, "doc_id long, text string, trains boolean")
    got = language_model.score_texts(df, "trains").filter("NOT trains").collect()
    # All words are equally frequent, and each has one successor.
    assert sum(r["score"] for r in got) > 0.85 * sum(r["base_score"] for r in got)


def test_language_model_counts_words_beyond_the_common_ones(spark, monkeypatch):
    rows = [(i, f"a b a r{i} R{i // 2}", i % 5 != 1) for i in range(40)]
    df = spark.createDataFrame(rows, "doc_id long, text string, trains boolean").repartition(3)
    want = {r["doc_id"]: r for r in language_model.score_texts(df, "trains").collect()}
    monkeypatch.setattr(language_model, "COMMON", 3)
    got = {r["doc_id"]: r for r in language_model.score_texts(df, "trains").collect()}
    for i, row in got.items():
        assert row["n_known"] == want[i]["n_known"]
        assert row["base_score"] == pytest.approx(want[i]["base_score"])
