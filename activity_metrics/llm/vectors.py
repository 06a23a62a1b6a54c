"""What both vector searches share: usable vectors, tile scoring and the merge
of the best lists found in separate tiles."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_vectors(df: DataFrame, id_col: str, vector_col: str, *, nonzero: bool = False) -> DataFrame:
    """``id``, ``vector`` (doubles): one row per id.

    Rows whose id or vector is null, whose vector is empty or holds null, NaN
    or infinite components (or only zeros, with ``nonzero``) are left out.  An
    id given several times keeps the vector that is first in array order.
    """
    vector = F.col(vector_col).cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    keep = F.col(id_col).isNotNull() & (F.size(vector) > 0) & finite
    if nonzero:
        keep &= F.exists(vector, lambda x: x != 0)
    return (df.filter(keep).select(F.col(id_col).alias("id"), vector.alias("vector"))
            .groupBy("id").agg(F.min("vector").alias("vector")))


def matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy()).astype(np.float64)


def best_in_tile(query_ids: np.ndarray, ids: np.ndarray, approximate, exact, k: int) -> pd.DataFrame:
    """``query_id, id, score``: the ``k`` best candidates of each query within one tile.

    ``approximate(rows)`` gives the score matrix of a slice of queries against
    all candidates, good to a relative 1e-9; ``exact(rows, columns)`` gives the
    final score of single pairs.  Everything that may tie with the k-th best is
    rescored, so ties are settled by id and not by rounding.
    """
    found = []
    step = max(1, 4_000_000 // max(1, len(ids)))
    for start in range(0, len(query_ids), step):
        rows = np.arange(start, min(start + step, len(query_ids)))
        scores = approximate(rows)
        scores[query_ids[rows][:, None] == ids[None, :]] = -np.inf
        if len(ids) > k:
            least = np.partition(scores, len(ids) - k, axis=1)[:, len(ids) - k]
        else:
            least = np.full(len(rows), -np.finfo(float).max)
        least = np.maximum(least - 1e-9 * np.maximum(1, np.abs(least)), -np.finfo(float).max)
        r, c = np.nonzero(scores >= least[:, None])
        score = exact(rows[r], c)
        order = np.lexsort((ids[c], -score, r))
        r, c, score = r[order], c[order], score[order]
        first = np.searchsorted(r, r, side="left")
        top = np.arange(len(r)) - first < k
        found.append(pd.DataFrame({"query_id": query_ids[rows][r[top]], "id": ids[c[top]],
                                   "score": score[top]}))
    return pd.concat(found) if found else pd.DataFrame({"query_id": [], "id": [], "score": []})


def merge_best(found: DataFrame, k: int, tile_group: str) -> DataFrame:
    """Merge per-tile lists into ``query_id, rank, id, score`` in two levels.

    Lists are first merged within each ``tile_group`` and then per query, so no
    task holds more than a few groups' lists of one query.  A candidate found
    in several tiles counts once.
    """
    best = F.slice(F.array_sort(F.collect_set(F.struct((-F.col("score")).alias("cost"), F.col("id")))), 1, k)
    level = found.groupBy("query_id", tile_group).agg(best.alias("best"))
    level = level.select("query_id", F.inline("best"))
    level = level.withColumn("score", -F.col("cost"))
    return (level.groupBy("query_id").agg(best.alias("best"))
            .select("query_id", F.posexplode("best").alias("position", "hit"))
            .select("query_id", (F.col("position") + 1).cast("int").alias("rank"),
                    F.col("hit.id").alias("id"), (-F.col("hit.cost")).alias("score")))
