"""Exact duplicates against a plain grouping by text."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from activity_metrics.llm.exact_dedup import DOCUMENT_COPIES_SQL, document_copies, exact_duplicates, seen_contents
from tests.oracle import assert_same

SCHEMA = "doc_id long, text string, digest string, place int"
ROWS = [(1, "same", "x", 1), (2, "same", None, 2), (9, "Same", "x", 1), (3, None, None, None), (4, "", "x", 0),
        (5, "same ", "x", 1), (6, "word " * 50_000, "x", 1), (7, "word " * 50_000, "x", 1), (8, "é", "x", 1),
        (2, "same", "x", 1), (None, "same", "x", 1), (None, "alone", "x", 1)]


def _expected(rows):
    ids, sizes = defaultdict(list), Counter(r[1] or "" for r in rows)
    for i, text, *_ in rows:
        ids[text or ""].append(i)
    largest = {t: max((i for i in own if i is not None), default=None) for t, own in ids.items()}
    return Counter((i, largest[t or ""], sizes[t or ""]) for i, t, *_ in rows)


def test_groups_match_texts(spark, scratch):
    spark.createDataFrame(ROWS, SCHEMA).repartition(3).write.parquet(f"{scratch}/docs")
    for digest in (None, lambda text: F.length(text).cast("string")):  # the second one makes different texts clash
        found = exact_duplicates(spark, f"{scratch}/docs", **({"digest": digest} if digest else {})).collect()
        assert Counter((r["doc_id"], r["keep_id"], r["group_size"]) for r in found) == _expected(ROWS)
        kept = [r for r in found if r["kept"]]
        assert len(kept) == len({r[1] or "" for r in ROWS})
        assert all(r["doc_id"] == r["keep_id"] for r in kept)


def test_later_files_continue_the_state(spark, scratch):
    docs, state = f"{scratch}/docs", f"{scratch}/state"
    spark.createDataFrame(ROWS[:4], SCHEMA).coalesce(1).write.parquet(docs)
    assert seen_contents(spark, docs, state).agg(F.sum("group_size")).first()[0] == 4
    spark.createDataFrame(ROWS[4:], SCHEMA).coalesce(1).write.mode("append").parquet(docs)
    found = exact_duplicates(spark, docs, state_dir=state).collect()
    assert Counter((r["doc_id"], r["keep_id"], r["group_size"]) for r in found) == _expected(ROWS)


def test_empty_table(spark, scratch):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{scratch}/docs")
    assert exact_duplicates(spark, f"{scratch}/docs").count() == 0


def test_documents(spark, data_root):
    for folder in ("sf0.01", "odd"):
        assert_same(document_copies(spark, os.path.join(data_root, folder)), os.path.join(data_root, folder), DOCUMENT_COPIES_SQL)
