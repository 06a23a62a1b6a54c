"""Divergence of sources against exact sums over all terms."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from activity_metrics.llm import source_divergence as S

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def _plain(rows, least, top):
    docs = [(lang or "", source or "", TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))) for lang, source, text in rows]
    held, counts = defaultdict(Counter), defaultdict(Counter)
    for lang, source, terms in docs:
        held[lang].update(set(terms))
        counts[lang, source].update(terms)
    found = set()
    for lang, source in counts:
        kept = [t for t, n in held[lang].items() if n >= least]
        sources = {s: c for (l, s), c in counts.items() if l == lang}

        def shares(c):
            total = sum(c[t] for t in kept)
            return {t: 1 + 10 ** 9 * (c[t] + 1) // (total + len(kept)) for t in kept}

        own, whole = shares(sources[source]), shares(sum(sources.values(), Counter()))
        pairs = [(-sum((own[t] - q) ** 2 // q for t, q in shares(c).items()), s.encode(), s) for s, c in sources.items() if s != source]
        terms = [(-((own[t] - whole[t]) ** 2 // whole[t]), t.encode(), t) for t in kept if sources[source][t] and own[t] > whole[t]]
        for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
            found |= {(lang, source, part, item, -value, rank) for rank, (value, _, item) in enumerate(items, 1)}
    return found


@pytest.mark.parametrize("terms,size,held", [(8192, 32 << 20, 8_000_000), (16, 2000, 50)])
def test_values_match_plain_sums(spark, monkeypatch, terms, size, held):
    for name, value in (("SHARD_TERMS", terms), ("BROADCAST_BYTES", size), ("SLOTS_HELD", held)):
        monkeypatch.setattr(S, name, value)
    rnd = random.Random(terms)
    word = lambda: rnd.choice(["w", "\u00c9t", "x"]) + "abcdefghij"[int(rnd.paretovariate(0.6)) % 10] + rnd.choice("abcde")
    rows = [(rnd.choice(["en", "de", None]), rnd.choice(["a", "b", "\u00e9", "Z", None]), " ".join(word() for _ in range(rnd.randint(0, 40))))
            for _ in range(300)]
    rows += [("en", "empty", None), ("en", "a", "Wa1wa;wa"), ("fr", "a", "seul"), ("fr", "b", None), ("en", "b", "wa " * 30_000), rows[0], rows[0]]
    docs = spark.createDataFrame([(l, s, t, 1, "x") for l, s, t in rows], "lang string, source string, text string, n int, term string")
    found = {(r["lang"], r["source"], r["part"], r["item"], r["value"], r["rank"]) for r in S.source_divergence(docs.repartition(3), top_terms=9).collect()}
    assert found == _plain(rows, 3, 9)
    assert S.source_divergence(docs.limit(0)).count() == 0


def test_shares_are_exact_for_large_counts():
    import numpy as np
    counts, total = np.array([0, 7, 10 ** 14]), 3 * 10 ** 14
    assert S.shares(counts, total, 11).tolist() == [1 + 10 ** 9 * (c + 1) // (total + 11) for c in counts.tolist()]


def test_slots_are_dense_and_checked():
    terms = [f"t{i}".encode() for i in range(5000)]
    perfect = S.PerfectHash(terms)
    assert sorted(perfect.slots(terms, S.hashes_of(terms)).tolist()) == list(range(5000))
    others = [f"u{i}".encode() for i in range(5000)]
    assert set(perfect.slots(others, S.hashes_of(others)).tolist()) == {-1}
