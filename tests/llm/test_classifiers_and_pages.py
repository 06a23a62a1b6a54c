"""Held-out accuracy of the classifiers, page text, and the pipeline's stages.

Texts and pages are made up for the tests.
"""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from activity_metrics.llm import html_text, language, toxicity
from activity_metrics.llm.near_duplicates import without_near_duplicates
from activity_metrics.llm.mixing import mixed_documents
from activity_metrics.llm.pii import without_personal_data

WORDS = {
    "en": "the house was near a river and they would often walk there with friends".split(),
    "de": "das haus stand nahe am fluss und sie gingen oft mit freunden dorthin spazieren".split(),
    "fr": "la maison était près de la rivière et ils y allaient souvent avec des amis".split(),
}


def _docs(spark, n=600):
    rnd = random.Random(4)
    rows = []
    for i in range(n):
        lang = rnd.choice(list(WORDS))
        toxic = int(rnd.random() < 0.3)
        words = rnd.choices(WORDS[lang], k=rnd.randint(15, 200))
        for _ in range(len(words) // 8 + 1 if toxic else 0):
            words.insert(rnd.randrange(len(words)), rnd.choice(["blorgface", "snivelwit", "grumblenoz"]))
        rows.append((i, " ".join(words), lang, toxic, "clash"))
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int, score string")


ODD = [(1001, None), (1002, ""), (1003, "1234 !?"), (1004, "été " * 30_000), (None, "the house")]


def test_language(spark):
    docs = _docs(spark)
    learned = language.learn_dictionaries(docs.filter("doc_id % 4 != 0"))
    found = language.predict_languages(docs.filter("doc_id % 4 = 0"), learned).join(docs.drop("score"), "doc_id").collect()
    assert sum(r["lang"] == r["lang_pred"] for r in found) >= 0.98 * len(found)
    odd = {r["doc_id"]: r for r in language.predict_languages(spark.createDataFrame(ODD, "doc_id long, text string"), learned).collect()}
    assert [odd[i]["lang_pred"] for i in (1001, 1002, 1003, 1004)] == ["und", "und", "und", "fr"]
    assert all(0 <= r["score"] <= 1 for r in odd.values())
    assert language.learn_dictionaries(docs.limit(0)) == {}


def test_toxicity(spark):
    docs = _docs(spark)
    model = toxicity.learn_toxicity(docs.filter("doc_id % 4 != 0"))
    found = toxicity.score_toxicity(docs.filter("doc_id % 4 = 0"), model).join(docs.drop("score"), "doc_id").collect()
    assert sum(r["toxic"] == r["predicted"] for r in found) >= 0.97 * len(found)
    odd = spark.createDataFrame(ODD, "doc_id long, text string")
    assert [r["predicted"] for r in toxicity.score_toxicity(odd, model).collect()] == [0] * len(ODD)
    assert toxicity.without_toxic(odd, model).count() == len(ODD)
    nothing = toxicity.learn_toxicity(docs.filter("toxic = 0"))
    assert toxicity.score_toxicity(docs, nothing).agg(F.max("predicted")).first()[0] == 0


PAGE = """<!DOCTYPE html><html><head><title>T</title><script>var a="</p><p>no";</script></head><body>
<nav><ul><li><a href="/a">Home<li><a href="/b">News</ul></nav><div class="ad">Buy now, only today, a very good offer</div>
<{main}><h1>A &lt;title&gt; &amp; more</h1><p>First   paragraph {i} with <b>bold</b> words,<br>going on for a while.
<p>Second paragraph has some more words to read.</p><aside>Read also this</aside></{main}><footer>&copy; 2020 Example</footer></body></html>"""
TEXT = "A <title> & more\nFirst paragraph {i} with bold words, going on for a while.\nSecond paragraph has some more words to read."


def test_pages(spark):
    rows = [(i, "u", PAGE.replace("{i}", str(i)).replace("{main}", "article" if i % 5 else "div"), "clash") for i in range(200)]
    rows += [(900, None, None, None), (901, "u", "", None), (902, "u", "<p <<a>> </div", None), (903, "u", "<div>" * 30_000, None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    found = {r["page_id"]: r for r in html_text.extract_text(pages, html_text.learn_pages(pages)).collect()}
    assert len(found) == len(rows)
    for i in range(200):
        assert found[i]["text"] == TEXT.replace("{i}", str(i))
        assert found[i]["n_chars"] == len(found[i]["text"])
    assert found[900]["text"] == found[901]["text"] == found[903]["text"] == ""


PARTS = """<html><head><script>for(var i=0;i<n;i++){if(a<b)document.write("<p>no</p>")}</script><style>a<b{}</style></head>
<body class="page with-sidebar"><form id="all"><div class="cookie-consent"><p>This site uses cookies, please accept them all now.</p></div>
<{main} class="story"><header><h1>Above</h1><p>By a writer</p></header><p>The article has a first paragraph of some length.</p>
<script>if (x <y) { z("</p>") }</script><aside><p>Something else that is worth reading today.</p></aside>
<p>And it has a second one, which is as long as the first.</p><p>A third paragraph ends the article about nothing.</p>
<form action="/s"><p>Leave your address here for more news.</p></form></{main}>
<section id="comments"><div class="item"><p>A reader says that all of this is wrong, and says so at length.</p><p>And once more.</p></div></section>
<div class="right sidebar"><p>Old stories of the last year and the years before.</p></div></form></body></html>"""


def test_parts_with_unknown_names_are_left_out(spark):
    rows = [(i, "u", PAGE.replace("{i}", str(i)).replace("{main}", "article")) for i in range(200)]
    model = html_text.learn_pages(spark.createDataFrame(rows, "page_id long, url string, html string"))
    expected = ("The article has a first paragraph of some length.\nAnd it has a second one, which is as long as the first.\n"
                "A third paragraph ends the article about nothing.")
    for main in ("article", "main", "div"):
        assert html_text.main_text(PARTS.replace("{main}", main), model) == expected
    assert html_text.main_text("<script>a<b</script><svg/><article><p>Some words of an article.</p></article>", model) == "Some words of an article."


def test_marginals_are_exact():
    """Sum-product against the sum over all states of a small tree."""
    import itertools

    import numpy as np
    page = "<div class=x><p>some text here</p><div><a>link</a><p>words</p></div></div>"
    nodes, _ = html_text.parse(page)
    model = html_text.PageModel({"tag p": 1.2, "tag a": -2.0, "name x": 0.7}, np.log([[0.8, 0.2], [0.3, 0.7]]), -0.4)
    weight = np.zeros((len(nodes), 2))
    for states in itertools.product((0, 1), repeat=len(nodes)):
        log = -0.4 * states[0]
        for node, state in zip(nodes, states):
            log += state * sum(model.odds.get(f, 0) for f in html_text.features(node))
            log += model.edges[states[node.parent], state] if node.parent >= 0 else 0
        for i, state in enumerate(states):
            weight[i, state] += np.exp(log)
    assert model.marginals(nodes) == pytest.approx(weight[:, 1] / weight.sum(axis=1))


def test_document_stages(spark):
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    text = "one two three four five six seven eight nine ten"
    docs = spark.createDataFrame([
        (3, text, "en", "a", 1), (2, text, "en", "b", 1), (2, text, "en", "b", 1), (4, "mail me at a@b.example", None, None, None),
        (5, None, None, "a", None), (None, "x", None, "a", 1)], schema)
    kept = without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"] for r in kept.collect()), key=str) == [2, 4, 5, None]
    clean = {r["doc_id"]: r for r in without_personal_data(docs).collect()}
    assert clean[4]["text"] == "mail me at [EMAIL]" and clean[4]["n_chars"] == len(clean[4]["text"])
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns and mixed.filter("text is null").count() == 0
    words = mixed.select(F.sum(F.size(F.split("text", " ")))).first()[0]
    assert abs(words - 42) <= 3
