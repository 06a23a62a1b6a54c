"""Spans against a plain left-to-right search, and the bootstrap by context.

All identifiers here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from activity_metrics.llm import pii

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


LONG = [lambda n: "a" * n, lambda n: "1" * n, lambda n: "1 " * n, lambda n: "a@" + "b." * n,
        lambda n: "+" + "1-" * n, lambda n: "1." * n]


def _luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def _plain_spans(text):
    keep = {
        "email": lambda m: True, "ip": lambda m: all(int(p) <= 255 for p in m.split(".")),
        "card": lambda m: 12 <= len(d := re.sub("[^0-9]", "", m)) <= 19 and _luhn(d),
        "phone": lambda m: 9 <= len(re.sub("[^0-9]", "", m)) <= 15,
    }
    spans = [(m.start(), rank, m.end(), kind) for rank, (kind, p) in enumerate(PLAIN.items())
             for m in re.finditer(p, text or "") if keep[kind](m[0])]
    return ",".join(f"{k}:{s}:{e}" for s, _, e, k in sorted(spans))


def _texts():
    rnd = random.Random(2)
    parts = ["a.b@c.de", "x@y", "é😀 ", "+1 (456) 555-2186", "4111 1111 1111 1111", "4111-1111-1111-1112", "1.2.3.4", "1.2.3.4.5.6.7.8",
             "999.1.2.3.4", "010.000.00.255", "0000000000000000", "5", "-", " ", "@", ".", "+", "12", "a@b.co_x@y.com", "\n", "%", "words here"]
    texts = ["".join(rnd.choice(parts) for _ in range(rnd.randint(1, 9))) for _ in range(1500)]
    return texts + [None, "", *(long(1000) for long in LONG)]


def test_spans_match_a_plain_search(spark):
    texts = _texts()
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, known string")
    rows = docs.select("doc_id", pii.known_identifiers(F.coalesce("text", F.lit(""))).alias("known")).select(
        "doc_id", pii.as_text("known").alias("spans")).collect()
    assert {r["doc_id"]: r["spans"] for r in rows} == {i: _plain_spans(t) for i, t in enumerate(texts)}


def test_long_runs_take_linear_time(spark):
    docs = spark.createDataFrame([(long(100_000),) for long in LONG], "text string")
    sizes = [len(r["known"]) for r in docs.select(pii.known_identifiers(F.col("text")).alias("known")).collect()]
    assert sizes == [0, 0, 0, 1, 0, 25_000]


def test_contexts_reveal_unknown_identifiers(spark):
    texts = [f"please write to user{i}@mail.example soon, ref {i}" for i in range(60)]
    texts = [t.replace(".example", f".example{i}.org") for i, t in enumerate(texts)]
    texts += ["please write to (someone@localhost), soon", "the part number 12345678 fits", None]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    rows = {r["doc_id"]: r for r in pii.find_personal_data(docs, keep_rows=True).select(
        "*", pii.as_text("found").alias("spans"), pii.masked(F.col("row.text"), F.col("found")).alias("masked")).collect()}
    assert len(rows) == len(texts)
    start = texts[60].index("someone")
    assert rows[60]["spans"] == f"context:{start}:{start + len('someone@localhost')}"
    assert rows[60]["masked"] == "please write to ([CONTEXT]), soon"
    assert rows[0]["masked"] == "please write to [EMAIL] soon, ref 0"
    assert rows[61]["spans"] == "" and rows[61]["masked"] == texts[61]
    assert rows[62]["masked"] is None


@pytest.mark.parametrize("size", [40, 4000])
def test_recall_and_precision_at_any_size(spark, size):
    """Labelled secrets, account numbers in groups and harmless numbers, all made up."""
    rnd = random.Random(size)
    digits = lambda n: "".join(rnd.choice("0123456789") for _ in range(n))
    texts, expected = [], {}
    for i in range(size):
        kind = 2 if i % 40 == 2 else (0, 1, 1, 3)[i % 4]  # few numbers of an unknown form among known ones
        if kind == 0:
            name, value = rnd.choice(["token", "API_KEY", "password", "client-secret"]), f"x{digits(3)}f{digits(9)}"
            text = f'été {name} = "{value}" and on'
        elif kind == 1:
            value = f"+1 (555) {digits(3)}-{digits(4)}"
            text = f"my callback {value} today"
        elif kind == 2:
            value = f"{digits(3)} {digits(3)} {digits(2)} {digits(2)}"
            text = f"my callback {value}, thanks"
        else:
            value, text = None, f"part {digits(8)} costs {digits(3)} {digits(4)} crowns; a token: nothing, password = ask"
        texts.append(text)
        if value:
            expected[i] = {(text.index(value), text.index(value) + len(value))}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = pii.find_personal_data(docs).collect()
    found = {r["doc_id"]: {(s["start"], s["end"]) for s in r["found"]} for r in rows if r["found"]}
    hits = sum(found.get(i) == spans for i, spans in expected.items())
    assert hits == len(expected) and set(found) == set(expected)


def test_empty_table(spark):
    assert pii.find_personal_data(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_table(spark, sf_small):
    rows = pii.document_personal_data(spark, sf_small).collect()
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{sf_small}/documents.parquet").select("doc_id", "text").collect()}
    assert len(rows) == len(texts)
    for r in rows:
        expected = _plain_spans(texts[r["doc_id"]])
        assert r["base_sha256"] == hashlib.sha256(expected.encode()).hexdigest()
        assert set(filter(None, expected.split(","))) <= set(r["spans"].split(","))
        assert r["n_email"] == expected.count("email:")
        assert r["n_spans"] == len(list(filter(None, r["spans"].split(","))))
        assert ('token = "' in (texts[r["doc_id"]] or "")) <= ("secret:" in r["spans"])
