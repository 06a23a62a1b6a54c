"""Exact top-k search by tiled matrix products.

Queries and candidates are dealt into blocks by a hash of their id.  Every
(query block, candidate block) pair is one tile: a matrix product, a partial
selection of the k best per query, and then a merge of the tiles' lists.  Tile
size is fixed, so a task's memory doesn't grow with the table.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from activity_metrics.llm import vectors as V
from activity_metrics.sources.tables import read_table

BLOCK = 4096
LONGEST = 2 ** 63 - 1


def _quantised(vectors: pd.Series, scale: float) -> np.ndarray:
    return np.floor(V.matrix(vectors) * scale)


def _inner_products(q: np.ndarray, x: np.ndarray):
    """Functions giving the score matrix of some queries, and exact scores of pairs."""
    if q.shape[1] * np.abs(q).max() * np.abs(x).max() < 2.0 ** 53:  # sums are exact in doubles
        return lambda rows: q[rows] @ x.T, lambda r, c: (q[r] * x[c]).sum(axis=1).astype(np.int64)

    def exact(r, c):
        sums = (sum(int(a) * int(b) for a, b in zip(q[i], x[j])) for i, j in zip(r, c))
        return np.array([max(-LONGEST, min(LONGEST, s)) for s in sums], dtype=np.int64)

    return lambda rows: np.nan_to_num(q[rows] @ x.T), exact


def _score_tile(k: int, scale: float):
    def score(queries: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"query_id": [], "id": [], "score": []}, dtype="int64")]
        for size, own in queries.groupby(queries["vector"].str.len()):
            others = candidates[candidates["vector"].str.len() == size]
            if len(others):
                products, exact = _inner_products(_quantised(own["vector"], scale),
                                                  _quantised(others["vector"], scale))
                found.append(V.best_in_tile(own["id"].to_numpy(), others["id"].to_numpy(),
                                            products, exact, k))
        group = candidates["block"].iloc[0] // 64 if len(candidates) else 0
        return pd.concat(found).assign(tile_group=int(group))

    return score


def exact_top_k(vectors: DataFrame, queries: DataFrame, *, id_col: str = "vec_id",
                vector_col: str = "embedding", k: int = 5, scale: float = 256.0) -> DataFrame:
    """``query_id, rank, id, score``: each query's ``k`` largest inner products.

    ``queries`` and ``vectors`` both have ``id_col`` (an integer) and
    ``vector_col``.  Components are taken as ``floor(scale * x)`` and the score
    is their integer inner product (held within 64 bits).  Ties go to the
    smaller id, and a query never finds its own id.  Vectors that are null,
    empty or hold null or non-finite components take no part, vectors of
    different length aren't compared, an id given several times counts once,
    and an empty table gives an empty result.  Other columns are ignored.
    """
    blocks = 1 + vectors.count() // BLOCK
    query_blocks = 1 + queries.count() // BLOCK
    dealt = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    candidates = (V.usable_vectors(vectors, id_col, vector_col)
                  .withColumn("block", dealt(blocks)).withColumn("query_block", every(query_blocks)))
    asked = (V.usable_vectors(queries, id_col, vector_col)
             .withColumn("query_block", dealt(query_blocks)).withColumn("block", every(blocks)))
    found = (asked.groupBy("query_block", "block")
             .cogroup(candidates.groupBy("query_block", "block"))
             .applyInPandas(_score_tile(k, scale), "query_id long, id long, score long, tile_group int"))
    return V.merge_best(found, k, "tile_group")


def embedding_top_five(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best inner products in ``embeddings`` of every fiftieth vector."""
    table = read_table(spark, data_dir, "embeddings")
    return (exact_top_k(table, table.filter(F.col("vec_id") % 50 == 0))
            .select("query_id", "rank", F.col("id").alias("vec_id"), "score"))
