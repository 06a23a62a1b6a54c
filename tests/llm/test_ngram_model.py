"""Exact single-word scores, filter counts and the model's worth on new text."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from activity_metrics.llm import ngram_model as M
from activity_metrics.llm.words import word_hashes


def _texts():
    rnd = random.Random(5)
    words = ["the", "of", "Rain", "café", "on", "tin", "roof"] + [f"w{i}" for i in range(300)]
    draw = lambda: words[min(int(rnd.expovariate(0.05)), len(words) - 1)]
    phrase = "a passage that many texts share word for word"
    return [" ".join(draw() for _ in range(rnd.randint(1, 60))) + ("\n" + phrase if i % 3 == 0 else "")
            for i in range(300)] + [None, "", " \t\n", "x" * 10_000, "the " * 5000]


def _tokens(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lowered) + [None]


@pytest.fixture(scope="module")
def scored(spark):
    texts = _texts()
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, gram int").repartition(3)
    model = M.train(docs.filter("doc_id % 10 != 0"))
    return texts, model, {r["doc_id"]: r for r in M.score_texts(docs, model).collect()}


def test_base_score_is_exact(scored):
    texts, _, rows = scored
    counts = Counter(t for i, text in enumerate(texts) if i % 10 for t in _tokens(text))
    total, distinct = sum(counts.values()), len(counts)
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        own = _tokens(text)
        base = sum(math.log10((counts[t] + 0.1) / (total + 0.1 * (distinct + 1))) for t in own)
        assert rows[i]["n_tokens"] == len(own) and rows[i]["train_tokens"] == total
        assert rows[i]["n_known"] == sum(counts[t] > 0 for t in own)
        assert math.isclose(rows[i]["base_score"], base, rel_tol=1e-9)


def test_model_beats_single_words_on_held_out_text(scored):
    texts, _, rows = scored
    held_out = [rows[i] for i in range(0, len(texts), 10)]
    assert sum(r["score"] for r in held_out) > sum(r["base_score"] for r in held_out)
    assert all(r["score"] <= 0 for r in rows.values())


def _pair_counts(texts):
    words, starts = M.tokens([t for i, t in enumerate(texts) if i % 10])
    return np.unique(M.pairs(words, starts), return_counts=True)


def test_filter_counts(scored):
    texts, model, _ = scored
    grams, n = _pair_counts(texts)
    found = model.frequent_pairs(grams)
    assert (abs(found - n) > 0.15 * n).mean() <= 0.02
    assert (n == 1).sum() > 100 and (found[n == 1] == 1).mean() > 0.98 and (found >= 1).all()
    unseen = model.frequent_pairs(word_hashes([f"unseen{i}" for i in range(2000)])[0])
    assert (unseen > 0).mean() < 0.02


def test_filter_has_room_for_all_entries():
    for entries in (1, 10 ** 6, 10 ** 9, 10 ** 12):
        assert M.segments_for(entries) * M.SEGMENT_BITS >= M.BITS_PER_ENTRY * entries


def test_ngrams_looked_up_in_segments_give_the_same_scores(spark, scored, monkeypatch):
    texts, _, rows = scored
    monkeypatch.setattr(M, "FREQUENT", 50)
    monkeypatch.setattr(M, "SLICE_BYTES", 3000)
    monkeypatch.setattr(M, "segments_for", lambda entries: 3)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    model = M.train(docs.filter("doc_id % 10 != 0"))
    assert 0 < len(model.words) < 50 and model.least > 100
    grams, n = _pair_counts(texts)
    assert (model.frequent_pairs(grams[n < model.least / 2]) == 0).all()
    assert (model.frequent_pairs(grams[n >= model.least]) > 0).all()
    found = M.score_texts(docs, model).collect()
    assert len(found) == len(texts)
    # other segments hold other false entries
    off = [abs(r["score"] - rows[r["doc_id"]]["score"]) > 1e-3 * abs(r["score"]) for r in found]
    assert sum(off) <= 0.02 * len(off)
    for r in found:
        assert r["n_known"] == rows[r["doc_id"]]["n_known"]
        assert math.isclose(r["base_score"], rows[r["doc_id"]]["base_score"], rel_tol=1e-9)


def test_score_of_a_text_by_hand(spark):
    docs = spark.createDataFrame([(1, "a b a b"), (2, "b c")], "doc_id long, text string")
    row = M.score_texts(docs.limit(0).union(spark.createDataFrame([(7, "A b x")], docs.schema)), M.train(docs)).first()
    # 8 tokens with the ends: a 2, b 3, c 1, end 2; one word is seen once
    new = 1 / 9
    single = {"a": (1 - new) * 2 / 8, "b": (1 - new) * 3 / 8, "x": new / 5, "end": (1 - new) * 2 / 8}
    after = {"a": 1 / 2, "b": 2 / 2, "x": 0, "end": 0}
    assert math.isclose(row["score"], sum(math.log10(0.8 * single[t] + 0.2 * after[t]) for t in single), rel_tol=1e-9)


def test_registered_scores_hold_out_a_tenth(spark, tmp_path):
    docs = [(i, f"word{i % 7} of {i}") for i in range(60)] + [(None, None)]
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    rows = M.document_scores(spark, str(tmp_path)).collect()
    assert len(rows) == len(docs)
    held_out = {i for i in range(60) if zlib.crc32(str(i).encode()) % 10 == 0}
    assert {r["doc_id"] for r in rows if r["held_out"]} == held_out
    assert all(r["train_tokens"] == sum(len((t or "").split()) + 1 for i, t in docs if i not in held_out) for r in rows)
    assert all(r["n_known"] == r["n_tokens"] for r in rows if not r["held_out"])


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a b"), (None, None)], "doc_id long, text string")
    model = M.train(docs.limit(0))
    rows = M.score_texts(docs, model).collect()
    assert sorted(r["n_tokens"] for r in rows) == [1, 3]
    assert all(r["n_known"] == 0 for r in rows)
    assert M.score_texts(docs.limit(0), model).count() == 0


def test_words_across_pieces(monkeypatch):
    texts = ["Alpha beta", None, "beta\x0bALPHA \x1cx", "é" * 50, ""]
    whole = word_hashes(texts)
    monkeypatch.setattr("activity_metrics.llm.words.PIECE", 3)
    cut = word_hashes(texts)
    assert (whole[0] == cut[0]).all() and (whole[1] == cut[1]).all()
    assert whole[1].tolist() == [0, 2, 2, 5, 6, 6]
    assert whole[0][0] == whole[0][3] and whole[0][1] == whole[0][2]
