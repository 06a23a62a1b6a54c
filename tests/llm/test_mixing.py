"""The mix against a plain computation of targets, and its promises on odd rows."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import functions as F

from activity_metrics.llm.mixing import first_words, mix_sources, mixed_documents, word_count

SCHEMA = "doc_id long, text string, source string, size string, target string"


def _rows():
    sizes = {"a": [5000, 1, 0, 300], "b": [40], "c": [9000, 800], "é": [100] * 30, None: [2500], "": [700]}
    rows, i = [], 0
    for source, counts in sizes.items():
        for n in counts:
            rows.append((i, "wörd\t " * n, source, "clash", None))
            i += 1
    return rows + [(i, None, "a", None, None), (i, None, "a", None, None)]


def _plain_targets(totals, weights=(1, 2, 3)):
    order = sorted(totals, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % 3] for i, s in enumerate(order)}
    full, left = set(), sum(totals.values())
    while True:
        share = left / sum(weight[s] for s in order if s not in full)
        above = {s for s in order if s not in full and share * weight[s] > 3 * totals[s]}
        if not above:
            return {s: 3 * totals[s] if s in full else share * weight[s] for s in order}
        full |= above
        left = sum(totals.values()) - sum(3 * totals[s] for s in full)


def test_mix_meets_targets(spark):
    docs = spark.createDataFrame(_rows(), SCHEMA)
    parts = mix_sources(docs, keep_rows=True).select("*", F.col("row.source").alias("source")).collect()
    totals, taken, per_doc, targets = defaultdict(int), defaultdict(int), defaultdict(int), {}
    for p in parts:
        if p["pass"] == 0:
            totals[p["source"]] += p["size"]
        taken[p["source"]] += p["taken"]
        per_doc[p["doc_id"]] += p["taken"]
        targets[p["source"]] = p["target"]
        assert per_doc[p["doc_id"]] <= 3 * p["size"]
        assert (p["slot"] is None) == (p["taken"] == 0)
    expected = _plain_targets(totals)
    for source, target in expected.items():
        assert abs(targets[source] - target) < 1e-6 * max(1, target)
        assert abs(taken[source] - target) <= 1
    assert sum(1 for p in parts if p["pass"] == 0) == len(_rows())


def test_mixed_documents_are_whole(spark):
    docs = spark.createDataFrame(_rows(), SCHEMA)
    texts = {i: text for i, text, *_ in _rows()}
    rows = mixed_documents(docs).collect()
    taken = mix_sources(docs).filter("taken > 0")
    assert taken.filter("taken < size").count() > 0
    assert len(rows) == taken.count()
    assert all(r["text"] == texts[r["doc_id"]] for r in rows)


def test_same_mix_again_and_empty_table(spark):
    docs = spark.createDataFrame(_rows(), SCHEMA)
    once = lambda n: sorted(map(tuple, mix_sources(docs.repartition(n)).select("doc_id", "pass", "taken", "slot").fillna(-1).collect()))
    assert once(1) == once(5)
    assert mix_sources(docs.limit(0)).count() == 0
    wordless = spark.createDataFrame([(1, " \n", "a"), (None, None, None)], "doc_id long, text string, source string")
    assert [r["taken"] for r in mix_sources(wordless).collect()] == [0, 0]


def test_words(spark):
    df = spark.createDataFrame([(" a\tb  c\n",), ("",), (None,), ("x " * 20000,)], "text string")
    row = df.select(word_count().alias("n"), first_words(F.col("text"), F.lit(2)).alias("t")).collect()
    assert [r["n"] for r in row] == [3, 0, 0, 20000]
    assert row[0]["t"] == " a\tb"
    assert len(df.select(first_words(F.col("text"), F.lit(19999)).alias("t")).collect()[3]["t"]) == 2 * 19999 - 1
