"""How far the sources of each language differ in their words.

A first pass counts in how many documents each term occurs, and keeps the terms of
enough documents.  A second pass counts the kept terms by source.  For that, each
language's terms are dealt into shards, each with a minimal perfect hash: a function
that gives every kept term a slot of its own, from 0 on and without gaps.  Tasks count
into one array of slots for each source.  As the function gives other terms a slot
too, the term stored there is compared first.

Perfect hashes are broadcast up to a bound.  A larger vocabulary takes several second
passes, each with its own part of the shards.
"""

from __future__ import annotations

import pickle
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from activity_metrics.llm.words import scrambled
from activity_metrics.sources.tables import read_table
from activity_metrics.workspace import written

# About so many terms share a perfect hash; a task compares all sources on them.
SHARD_TERMS = 8192
# Bytes of terms that are broadcast at once.
BROADCAST_BYTES = 32 << 20
# Slots that a task holds before it passes its counts on.
SLOTS_HELD = 8_000_000
# ASCII other than letters ends a term; A-Z are lowered.
_TERMS = bytes(ord(chr(b).lower()) if b < 128 and chr(b).isalpha() else b if b > 127 else 32 for b in range(256))


def terms_of(text: str) -> list[bytes]:
    """All terms of a text in UTF-8, repeats included."""
    return text.encode("utf-8", "replace").translate(_TERMS).split()


def hashes_of(terms: list[bytes]) -> np.ndarray:
    """What Spark's ``xxhash64`` gives for each term."""
    return np.array([xxhash.xxh64_intdigest(t, 42) for t in terms], np.uint64).view(np.int64)


class PerfectHash:
    """A slot for each of a fixed set of terms.

    Every level is a row of bits, and a bit is set where a single one of the terms
    left over falls.  A term's slot is the number of bits set before its own.
    """

    def __init__(self, terms: list[bytes]) -> None:
        left, self._levels, self._ranks, used = hashes_of(terms), [], [], 0
        while len(left):
            if len(self._levels) == 100:
                raise ValueError("different terms have the same hash")
            at = self._places(left, len(self._levels), 2 * len(left))
            single = np.bincount(at, minlength=2 * len(left)) == 1
            self._levels.append(single)
            self._ranks.append((np.cumsum(single) - 1 + used).astype(np.int32))
            used += int(single.sum())
            left = left[~single[at]]
        order = np.argsort(self._slots(hashes_of(terms)))
        self.terms = [terms[i] for i in order]

    @staticmethod
    def _places(hashes: np.ndarray, level: int, size: int) -> np.ndarray:
        return (scrambled(hashes.view(np.uint64) + np.uint64(level + 1)) % np.uint64(size)).astype(np.int64)

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        slots, left = np.full(len(hashes), -1), np.arange(len(hashes))
        for level, (single, ranks) in enumerate(zip(self._levels, self._ranks)):
            at = self._places(hashes[left], level, len(single))
            hit = single[at]
            slots[left[hit]] = ranks[at[hit]]
            left = left[~hit]
        return slots

    def slots(self, terms: list[bytes], hashes: np.ndarray) -> np.ndarray:
        """Each term's slot, or -1 if it isn't one of the set."""
        slots = self._slots(hashes)
        return np.array([s if s >= 0 and self.terms[s] == t else -1 for s, t in zip(slots.tolist(), terms)], np.int64)


def _count_documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """In how many documents of a batch each term occurs."""
    for batch in batches:
        found = defaultdict(Counter)
        for lang, text in zip(batch["lang"], batch["text"]):
            found[lang].update(set(terms_of(text)))
        rows = [(lang, term.decode(), n) for lang, counts in found.items() for term, n in counts.items()]
        yield pd.DataFrame(rows, columns=["lang", "term", "docs"])


def _count_terms(shared):
    """``lang, source, shard, slot, n``: how often each broadcast term occurs in a source."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shards = {(lang, shard): pickle.loads(perfect) for lang, shard, perfect, _ in shared.value}
        parts = {row[0]: row[3] for row in shared.value}
        held: dict[tuple, np.ndarray] = {}

        def rows() -> Iterator[pd.DataFrame]:
            for (lang, source, shard), slots in held.items():
                used = np.flatnonzero(slots)
                yield pd.DataFrame({"lang": lang, "source": source, "shard": shard, "slot": used, "n": slots[used]})
            held.clear()

        for batch in batches:
            found = defaultdict(Counter)
            for lang, source, text in zip(batch["lang"], batch["source"], batch["text"]):
                found[lang, source].update(terms_of(text))
            for (lang, source), counts in found.items():
                terms, n = list(counts), np.array(list(counts.values()), np.int64)
                hashes = hashes_of(terms)
                of_shard = hashes % parts.get(lang, 1)
                for shard in np.unique(of_shard).tolist():
                    if (perfect := shards.get((lang, shard))) is None:
                        continue
                    own = np.flatnonzero(of_shard == shard)
                    slots = perfect.slots([terms[i] for i in own], hashes[own])
                    place = held.setdefault((lang, source, shard), np.zeros(len(perfect.terms), np.int64))
                    place[slots[slots >= 0]] += n[own][slots >= 0]
            if sum(map(len, held.values())) > SLOTS_HELD:
                yield from rows()
        yield from rows()

    return count


def shares(counts: np.ndarray, total: int, distinct: int) -> np.ndarray:
    """1 and the whole billionths of ``(counts + 1) / (total + distinct)``, exact beyond 64 bits."""
    left, out = counts + 1, np.zeros_like(counts)
    for _ in range(3):
        left = left * 1000
        out, left = out * 1000 + left // (total + distinct), left % (total + distinct)
    return out + 1


def excess(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Squared difference over the second share, in whole numbers."""
    return (p - q) * (p - q) // q


def _build(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    perfect = PerfectHash([t.encode() for t in rows["term"]])
    return pd.DataFrame({"lang": [key[0]], "shard": [key[1]], "perfect": [pickle.dumps(perfect)], "parts": [rows["parts"].iloc[0]]})


def _compare(top: int):
    def compare(key: tuple, cells: pd.DataFrame, shard: pd.DataFrame) -> pd.DataFrame:
        """Sums over a shard's terms for each pair of sources, and the terms that stand out in each source."""
        terms = pickle.loads(shard["perfect"].iloc[0]).terms if len(shard) else []
        is_source = (cells["slot"] < 0).to_numpy()
        sources, cells = cells[is_source].sort_values("source"), cells[~is_source]
        names, totals, distinct = sources["source"].to_numpy(), sources["total"].tolist(), int(sources["distinct"].iloc[0])
        counts = np.zeros((len(names), len(terms)), np.int64)
        counts[np.searchsorted(names, cells["source"]), cells["slot"]] = cells["n"]
        own = np.stack([shares(row, total, distinct) for row, total in zip(counts, totals)])
        whole = shares(counts.sum(axis=0), sum(totals), distinct)
        alphabetical = np.empty(len(terms), np.int64)
        alphabetical[sorted(range(len(terms)), key=terms.__getitem__)] = np.arange(len(terms))
        found = []
        for i, name in enumerate(names):
            others = np.arange(len(names)) != i
            found.append(pd.DataFrame({"source": name, "part": "pair", "item": names[others],
                                       "value": excess(own[i], own[others]).sum(axis=1)}))
            more = np.flatnonzero((counts[i] > 0) & (own[i] > whole))
            value = excess(own[i][more], whole[more])
            first = np.lexsort((alphabetical[more], -value))[:top]
            found.append(pd.DataFrame({"source": name, "part": "term", "value": value[first],
                                       "item": np.array([terms[j].decode() for j in more[first]], dtype=object)}))
        return pd.concat(found).assign(lang=key[0])

    return compare


def source_divergence(docs: DataFrame, *, least_docs: int = 3, top_terms: int = 200) -> DataFrame:
    """``lang, source, part, item, value, rank``: what tells each source from the rest of its language.

    Only terms in at least ``least_docs`` documents of a language count.  A term's
    share in a source is measured in billionths, with 1 added to every count, and
    compared by squared difference over the other share.  Rows of the part ``pair``
    give the sum over all terms against each other source; rows of the part ``term``
    the ``top_terms`` terms more frequent in the source than in its language.

    Null texts, languages and sources count as empty ones.  Sources without any
    term are compared too.  Repeated rows count each time; other columns don't
    matter.  Since every pair of sources is reported, a language should have
    thousands of them at most.
    """
    docs = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")))
    kept = written(docs.select("lang", "text").mapInPandas(_count_documents, "lang string, term string, docs long")
                   .groupBy("lang", "term").agg(F.sum("docs").alias("docs")).filter(F.col("docs") >= least_docs), "kept-terms")
    sizes = kept.groupBy("lang").agg(F.count("*").alias("distinct"), F.expr(f"1 + count(*) div {SHARD_TERMS}").alias("parts"))
    shards = written(kept.join(sizes, "lang").withColumn("shard", F.pmod(F.xxhash64("term"), "parts"))
                     .groupBy("lang", "shard").applyInPandas(_build, "lang string, shard long, perfect binary, parts long"), "perfect-hashes")

    rounds = 1 + (shards.agg(F.sum(F.length("perfect"))).first()[0] or 0) // BROADCAST_BYTES
    counts = None
    for i in range(rounds):
        own = shards.filter(F.pmod(F.xxhash64("lang", "shard"), F.lit(rounds)) == i).collect()
        shared = docs.sparkSession.sparkContext.broadcast([tuple(row) for row in own])
        found = docs.mapInPandas(_count_terms(shared), "lang string, source string, shard long, slot long, n long")
        counts = found if counts is None else counts.unionByName(found)
    counts = written(counts.groupBy("lang", "source", "shard", "slot").agg(F.sum("n").alias("n")), "source-counts")

    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sources = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(sizes, "lang", "left")
    nothing = F.lit(0).cast("long")
    heads = sources.select(
        "lang", F.explode(F.sequence(nothing, F.coalesce("parts", F.lit(1)) - 1)).alias("shard"), "source",
        (nothing - 1).alias("slot"), nothing.alias("n"), F.coalesce("total", nothing).alias("total"), F.coalesce("distinct", nothing).alias("distinct"))
    cells = heads.unionByName(counts.withColumns({"total": nothing, "distinct": nothing}))
    values = (cells.groupBy("lang", "shard").cogroup(shards.groupBy("lang", "shard"))
              .applyInPandas(_compare(top_terms), "lang string, source string, part string, item string, value long")
              .groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value")))
    place = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item"))
    return values.withColumn("rank", place).filter((F.col("part") == "pair") | (F.col("rank") <= top_terms))


def document_source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the sources of ``documents`` differ within each language."""
    return source_divergence(read_table(spark, data_dir, "documents"))
