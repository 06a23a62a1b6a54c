"""The best documents for each of many queries, ranked by their terms.

Documents are reduced to the queries' terms once, and later steps read only these
short vectors.  A task gathers vectors into trees: with a document's terms put in
order of their frequency, documents that begin alike share a path, and thereby a
subtree.  Every subtree knows the highest count of each term and the lowest length
factor below it, which bound the score of its documents.  A query walks the tree depth
first, best subtree first, and leaves out what can't reach its list.

Tasks return their own lists, as long as the final ones, so what is merged depends on
the queries and tasks, not on how many documents a query matches.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from activity_metrics.sources.tables import read_table
from activity_metrics.workspace import written

# Queries are handled in blocks of about so many characters; only a block is broadcast.
BLOCK_CHARACTERS = 2_000_000
# Counts that a tree holds, documents times terms, and documents too few to split.
TREE_CELLS = 12_000_000
TREE_DOCS = 8192
LEAF = 64
# ASCII other than letters and digits ends a term; A-Z are lowered.
_TERMS = bytes(ord(chr(b).lower()) if b < 128 and chr(b).isalnum() else b if b > 127 else 32 for b in range(256))


def terms_of(text: str | None) -> list[bytes]:
    """All terms of a text in UTF-8, repeats included."""
    return (text or "").encode("utf-8", "replace").translate(_TERMS).split()


def _restrict(words: list[bytes]):
    """Documents as ``doc_id, n, terms, counts`` over the given terms; texts without any term are left out."""
    number = {w: i for i, w in enumerate(words)}

    def restrict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc, text in zip(batch["doc_id"], batch["text"]):
                if own := terms_of(text):
                    counts = Counter(map(number.get, own))
                    counts.pop(None, None)
                    found = sorted(counts)
                    rows.append((doc, len(own), found, [counts[t] for t in found]))
            yield pd.DataFrame(rows, columns=["doc_id", "n", "terms", "counts"])

    return restrict


@dataclass
class Ranking:
    """Queries and the corpus figures that weigh their terms; terms are numbered by falling frequency."""

    queries: list[tuple[object, np.ndarray]]
    renumbered: np.ndarray
    weights: np.ndarray
    docs: int
    length: int
    k: int


@dataclass
class Subtree:
    """Rows ``low`` to ``high`` of a tree's sorted documents, and its parts by number."""

    low: int
    high: int
    children: list[int]


def grow(paths: np.ndarray) -> list[Subtree]:
    """All subtrees over sorted documents, the whole tree first.

    A row of ``paths`` has a document's terms by falling frequency.  Neighbouring
    branches of few documents are kept together.
    """
    nodes: list[Subtree] = []
    pending = [(0, len(paths), 0, None)]
    while pending:
        low, high, depth, parent = pending.pop()
        if parent is not None:
            parent.children.append(len(nodes))
        node = Subtree(low, high, [])
        nodes.append(node)
        if high - low <= LEAF:
            continue
        while depth < paths.shape[1] and paths[low, depth] == paths[high - 1, depth]:
            depth += 1
        if depth == paths.shape[1]:
            continue
        own, begin = paths[low:high, depth], low
        ends = [*(np.flatnonzero(own[1:] != own[:-1]) + low + 1).tolist(), high]
        for end, next_end in zip(ends, [*ends[1:], None]):
            if next_end is None or next_end - begin > LEAF:
                pending.append((begin, end, depth, node))
                begin = end
    return nodes


def gain(counts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """What a term's count adds for each unit of its weight."""
    return 1_000_000_000 * counts // np.maximum(1000 * counts + 20 * lengths[:, None], 1)


class Tree:
    """A block of documents as a tree with bounds."""

    def __init__(self, rows: pd.DataFrame, ranking: Ranking) -> None:
        counts = np.zeros((len(rows), len(ranking.weights)), np.int64)
        at = np.repeat(np.arange(len(rows)), rows["terms"].str.len())
        counts[at, ranking.renumbered[np.concatenate(rows["terms"].to_list()).astype(np.int64)]] = np.concatenate(rows["counts"].to_list())
        # documents that share their most frequent terms become neighbours
        absent = ~np.packbits(counts > 0, axis=1)
        order = np.argsort(absent.view(f"S{absent.shape[1]}").ravel(), kind="stable")
        counts, self.ids = counts[order], rows["doc_id"].to_numpy(np.int64)[order]
        lengths = 50 + 50 * rows["n"].to_numpy(np.int64)[order] * ranking.docs // ranking.length
        row, term = np.nonzero(counts)
        step = np.arange(len(row)) - np.searchsorted(row, row)
        paths = np.full((len(rows), step.max() + 2), counts.shape[1])
        paths[row, step] = term
        self.gains, self.nodes = gain(counts, lengths), grow(paths)
        self.bounds = gain(np.array([counts[n.low:n.high].max(axis=0) for n in self.nodes]),
                           np.array([lengths[n.low:n.high].min() for n in self.nodes]))

    def search(self, terms: np.ndarray, weights: np.ndarray, ids: np.ndarray, scores: np.ndarray,
               k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` best of the given hits and this tree's documents."""
        bounds = self.bounds[:, terms] @ weights
        pending = [0]
        while pending:
            number = pending.pop()
            node = self.nodes[number]
            if bounds[number] < (scores[-1] if len(scores) == k else 1):
                continue
            if node.children:
                pending += sorted(node.children, key=bounds.__getitem__)
                continue
            own = self.gains[node.low:node.high, terms] @ weights
            better = own >= (scores[-1] if len(scores) == k else 1)
            ids = np.concatenate([ids, self.ids[node.low:node.high][better]])
            scores = np.concatenate([scores, own[better]])
            best = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[best], scores[best]
        return ids, scores


def _search(shared):
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ranking = shared.value
        none = np.zeros(0, np.int64)
        best = [(none, none)] * len(ranking.queries)
        size = min(TREE_DOCS, max(LEAF, TREE_CELLS // max(1, len(ranking.weights))))
        for batch in batches:
            for start in range(0, len(batch), size):
                tree = Tree(batch.iloc[start:start + size], ranking)
                for i, (_, terms) in enumerate(ranking.queries):
                    best[i] = tree.search(terms, ranking.weights[terms], *best[i], ranking.k)
        for (query, _), (ids, scores) in zip(ranking.queries, best):
            yield pd.DataFrame({"item_id": query, "doc_id": ids, "score": scores})

    return search


def _search_block(docs: DataFrame, items: list, k: int) -> DataFrame:
    queries: dict[object, set[bytes]] = {}
    for row in items:  # rows with one id are one query
        queries.setdefault(row["item_id"], set()).update(terms_of(row["text"]))
    words = sorted(set().union(*queries.values()))
    vectors = written(docs.mapInPandas(_restrict(words), "doc_id long, n long, terms array<int>, counts array<long>"), "term-vectors")
    total = vectors.agg(F.count("*").alias("docs"), F.sum("n").alias("length")).first()
    holding = dict(vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    found = np.array([holding.get(i, 0) for i in range(len(words))], np.int64)
    order = np.argsort(-found, kind="stable")
    renumbered = np.empty(len(words), np.int64)
    renumbered[order] = np.arange(len(words))
    weights = np.floor(1000 * np.log((2 * total["docs"] + 2) / (2 * found[order] + 1))).astype(np.int64)
    number = {w: renumbered[i] for i, w in enumerate(words)}
    ranking = Ranking([(i, np.array([number[w] for w in own], np.int64)) for i, own in queries.items() if own],
                      renumbered, weights, total["docs"], total["length"] or 1, k)
    shared = docs.sparkSession.sparkContext.broadcast(ranking)
    return vectors.filter(F.size("terms") > 0).mapInPandas(_search(shared), "item_id long, doc_id long, score long")


def ranked_documents(docs: DataFrame, items: DataFrame, *, k: int = 50) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` best rows of ``docs`` for each query of ``items``.

    Both have a whole-number id (``doc_id``, ``item_id``) and a ``text``; other columns
    don't matter.  Scores are whole numbers above 0: a rarer term weighs more, further
    occurrences add less and less, and long texts need more of them.  Equal scores are
    ranked by id.  Null texts have no terms and are neither found nor counted; queries
    without a hit have no rows.  Repeated document rows are ranked each on their own;
    query rows with the same id are one query with the terms of all.  Rows whose id is
    null take no part.
    """
    docs = docs.select("doc_id", "text").filter("doc_id is not null")
    items = items.select("item_id", "text").filter("item_id is not null")
    characters = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + characters // BLOCK_CHARACTERS
    block = F.pmod(F.xxhash64("item_id"), F.lit(blocks))
    lists = None
    for i in range(blocks):
        found = _search_block(docs, items.filter(block == i).collect(), k)
        lists = found if lists is None else lists.unionByName(found)
    place = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return lists.select("item_id", place.alias("rank"), "doc_id", "score").filter(F.col("rank") <= k)


def benchmark_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifty ``documents`` that match each ``benchmark`` item best."""
    return ranked_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
