"""Groups of near duplicates against a comparison of all pairs."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest

from activity_metrics.llm import near_duplicates as N
from activity_metrics.llm.components import connected_components


def _shingles(text, words):
    own = (text or "").lower().split()
    if not own:
        return frozenset()
    return frozenset(tuple(own[i:i + words]) for i in range(max(1, len(own) - words + 1)))


def _plain_groups(rows, words, percent):
    sets = [(i, _shingles(t, words)) for i, t in rows]
    parent = {i: i for i, _ in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for x, (i, a) in enumerate(sets):
        for j, b in sets[:x]:
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((root(i), root(j)))
                parent[high] = low
    return {i: (len(s), root(i)) for i, s in sets}


def _rows(seed):
    rnd = random.Random(seed)
    word = lambda: f"w{rnd.randint(0, 400)}"
    rows = [None, "", " \n", "one", "ONE", "one two", "one  two", "x y z", "very long " * 9000, "very long " * 8999]
    for size in (8, 12, 20, 25, 60, 150, 700):
        for _ in range(3):
            base = [word() for _ in range(size)]
            for edits in range(12):  # chains in which only neighbours are linked, and branches
                rows.append(" ".join(base))
                if edits % 4:
                    base = base[:]
                for _ in range(1 + size // 80):
                    base[rnd.randrange(size)] = word()
    rows += rows[20:40]
    order = list(range(len(rows)))
    rnd.shuffle(order)
    return list(zip(order, rows))


@pytest.mark.parametrize("words,percent,tile", [(3, 90, 512), (5, 80, 4)])
def test_groups_match_all_pairs(spark, monkeypatch, words, percent, tile):
    monkeypatch.setattr(N, "TILE", tile)
    monkeypatch.setattr(N, "SKETCH_TILE", tile)
    rows = _rows(words)
    docs = spark.createDataFrame([(i, t, 1, "clash") for i, t in rows],
                                 "doc_id long, text string, keys int, component_id string").repartition(4)
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"])
             for r in N.near_duplicate_groups(docs, words=words, percent=percent).collect()}
    assert found == _plain_groups(rows, words, percent)


def test_repeated_and_missing_ids(spark):
    docs = spark.createDataFrame([(5, "a b c d"), (5, "q r s t"), (5, "a b c d"), (None, "a b c d"), (3, "q r s t"),
                                  (9, None)], "doc_id long, text string")
    found = sorted(((r["doc_id"], r["component_id"]) for r in N.near_duplicate_groups(docs).collect()), key=str)
    assert found == [(3, 3), (5, 3), (5, 3), (5, 3), (9, 9), (None, None)]
    assert N.near_duplicate_groups(docs.limit(0)).count() == 0


def test_one_document_of_each_group_stays(spark):
    ten = "one two three four five six seven eight nine ten"
    other = "a different text that has nothing to do with the first one at all"
    docs = spark.createDataFrame([
        (7, ten, "b", {"k": 1}), (7, other, "a", {}), (9, ten + " eleven", "c", None), (8, f"x {other}", "c", None),
        (7, ten, "a", {"k": 2}), (None, ten, "a", None), (None, "no id", "a", None), (3, None, "n", None), (4, "", None, None),
        # five of seven shingles are shared: less than four fifths
        (2, "one two three four five six seven eight nine ZERO", "d", None)],
        "doc_id long, text string, key string, extra map<string,int>")
    kept = N.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    found = {(r["doc_id"], r["text"], r["key"]) for r in kept.collect()}
    assert found == {(7, ten, "a"), (7, other, "a"), (None, "no id", "a"), (3, None, "n"), (4, "", None),
                     (2, "one two three four five six seven eight nine ZERO", "d")} and kept.count() == 6
    assert N.without_near_duplicates(docs.limit(0)).count() == 0


def test_components(spark):
    chain = [(i, i + 1) for i in range(1, 60)] + [(100, 90), (95, 100), (7, 7)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(chain, "a long, b long"), "t").collect()}
    assert found == {**{i: 1 for i in range(1, 61)}, 90: 90, 95: 90, 100: 90}


def test_common_passages_bring_no_texts_together(spark):
    rnd = random.Random(3)
    passages = [" ".join(f"p{i}x{j}" for j in range(12)) for i in range(5)]
    # each text has two passages that many others have, and as much of its own
    rows = [" ".join([*rnd.sample(passages, 2), *(f"own{i}x{j}" for j in range(24))]) for i in range(200)]
    rows += [rows[0] + " more", passages[0], passages[0] + " more"]
    texts = spark.createDataFrame([(t,) for t in rows], "text string").repartition(3)
    found = N.meetings(texts, 10_000, 5, 80)
    alike = {node for s in N.shingle_sets([rows[i] for i in (0, -3, -2, -1)], 5)
             for node in N.band_nodes(len(s), N._digest(s, N._FACTORS[60]), N.SizeBands(80))}
    met = {r["node"] for r in found.collect()}
    assert met and met <= alike


def test_few_texts_are_turned_into_strings_at_once():
    batch = pa.RecordBatch.from_pydict({"text": ["some words"] * (2 * N.TEXTS_AT_ONCE + 5)})
    assert [len(rows) for rows in N._slices(iter([batch]))] == [N.TEXTS_AT_ONCE, N.TEXTS_AT_ONCE, 5]
