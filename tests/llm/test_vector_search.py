"""Vector searches against brute force, and odd rows."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from activity_metrics.llm.exact_search import exact_top_k
from activity_metrics.llm.lsh_search import HASHED, _hashed, _in_buckets, nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>, id string, score string"


def _table(spark, n=400, d=16, seed=3):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(12, d))
    x = (centres[rng.integers(0, 12, n)] + 0.4 * rng.normal(size=(n, d))).astype(np.float32)
    x[50] = x[51] = x[52]  # ties
    rows = [(i, [float(v) for v in x[i]], "clash", "clash") for i in range(n)]
    odd = [(n + 50, None, None, None), (n + 100, [], None, None), (None, [1.0] * d, None, None),
           (n + 150, [float("nan")] * d, None, None), (n + 200, [None] * d, None, None),
           (n + 250, [float("inf")] + [0.0] * (d - 1), None, None), (n + 1, [1.0, 2.0], None, None)]
    return spark.createDataFrame(rows + odd + rows[:3], SCHEMA), x.astype(float)


def _collected(df):
    found = {}
    for r in df.orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["id"], r["score"]))
    return found


def test_exact_matches_brute_force(spark):
    table, x = _table(spark)
    found = _collected(exact_top_k(table, table.filter(F.col("vec_id") % 50 == 0)))
    q = np.floor(256 * x).astype(np.int64)
    assert set(found) == set(range(0, len(x), 50))
    for i, hits in found.items():
        ranked = sorted((-int(q[i] @ q[j]), j) for j in range(len(x)) if j != i)[:5]
        assert hits == [(j, -s) for s, j in ranked]


def test_exact_with_few_candidates_and_large_values(spark):
    table = spark.createDataFrame([(0, [3e15, 1.0]), (1, [3e15, 2.0]), (2, [1e300, 0.0])],
                                  "vec_id long, embedding array<double>")
    found = _collected(exact_top_k(table, table.filter("vec_id = 0"), scale=1e-6))
    assert [i for i, _ in found[0]] == [2, 1]
    assert found[0][1][1] == 3_000_000_000 ** 2


def test_neighbours_recall_and_scores(spark):
    table, x = _table(spark)
    found = _collected(nearest_neighbours(table, table.filter(F.col("vec_id") % 50 == 0)))
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    right = total = 0
    for i in range(0, len(x), 50):
        ranked = sorted((-(unit[i] @ unit[j]), j) for j in range(len(x)) if j != i)[:5]
        hits = found[i]
        right += len({j for _, j in ranked} & {j for j, _ in hits})
        total += 5
        assert all(math.isclose(s, unit[i] @ unit[j], abs_tol=1e-12) for j, s in hits)
        assert [(-s, j) for j, s in hits] == sorted((-s, j) for j, s in hits)
    assert right / total >= 0.9
    assert [j for j, _ in found[50]][:2] == [51, 52]


def test_neighbours_of_small_tables_are_complete(spark):
    x = np.random.default_rng(4).normal(size=(6, 64))
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(20 + i, [1.0, float(i)]) for i in range(3)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = _collected(nearest_neighbours(table, table))
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    for i in range(6):
        assert [j for j, _ in found[i]] == [j for _, j in sorted((-(unit[i] @ unit[j]), j) for j in range(6) if j != i)]
    assert [j for j, _ in found[20]] == [21, 22]


def test_empty_and_zero_vectors(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>")
    zero = spark.createDataFrame([(0, [0.0, 0.0]), (50, [0.0, 1.0])], "vec_id long, embedding array<float>")
    assert exact_top_k(empty, empty).count() == 0
    assert nearest_neighbours(empty, empty).count() == 0
    assert nearest_neighbours(zero, zero).count() == 0
    assert _collected(exact_top_k(zero, zero)) == {0: [(50, 0)], 50: [(0, 0)]}


def test_hashed_queries_are_never_broadcast(spark):
    table, _ = _table(spark, n=60)
    queries = (table.filter("vec_id < 20").select(F.col("vec_id").alias("id"), F.col("embedding").cast("array<double>").alias("vector"))
               .groupBy("id").agg(F.min("vector").alias("vector")))
    hashed = queries.mapInPandas(_hashed(8, 12), HASHED)
    buckets = hashed.groupBy("size", "hash_table", "axis").agg(F.lit(1).alias("parts"))
    found = _in_buckets(hashed, buckets)
    assert found.count() == 20 * 8 * 12
    found.collect()
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "BuildRight" in plan and "BuildLeft" not in plan and "SortMergeJoin" not in plan
