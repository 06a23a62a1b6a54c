"""Toxicity by compression distance.

Texts are read in short windows: pieces of up to eight bytes that start at a
word's beginning.  Each window is compressed with a dictionary of toxic text
and with one of ordinary text.  How short the window gets under either, for its
length, tells how much likelier it is in toxic text; these odds are learned from
labelled rows.  A text's score comes from its clearly toxic windows per word.

A window is far too short for zstandard's block headers, so every byte is
written as eight fixed random bytes first: copying one more letter from a
dictionary then saves eight bytes.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from activity_metrics.llm.compression import bounded_sample, dictionary_compressor, fold
from activity_metrics.sources.tables import read_table
from activity_metrics.workspace import written

WINDOW = 8
SHORTEST_PIECE = 5
# Windows count as clearly toxic from these log-odds on.
CLEARLY_TOXIC = 1.5
REMEMBERED = 400_000
# Whole rows are judged and handed on in small lots, so few texts are held twice.
TEXTS_AT_ONCE = 512
_WIDE = np.random.default_rng(0).integers(0, 2 ** 63, 256, dtype=np.uint64)
_BREAKS = bytes(32 if chr(b) in "\t\n\v\f\r.,;:!?\"()" else b for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").lower().translate(_BREAKS).split()


def windows_of(word: bytes) -> list[bytes]:
    """The windows of a word, which is read with the space before it."""
    word = b" " + word
    return [word[i:i + WINDOW] for i in range(0, len(word), WINDOW)]


@dataclass
class ToxicityModel:
    """Dictionaries, log-odds of each kind of window, and the final calibration."""

    toxic: bytes
    ordinary: bytes
    odds: dict[int, float]
    slope: float = 0.0
    offset: float = -10.0


class _WindowKinds(dict):
    """Window -> number made of its length and its sizes under both dictionaries."""

    def __init__(self, toxic: bytes, ordinary: bytes) -> None:
        wide = lambda b: _WIDE[np.frombuffer(b, np.uint8)].tobytes()
        make = lambda content: dictionary_compressor(wide(content), 8 * WINDOW, zstandard.STRATEGY_BTOPT, 5)
        self._wide, self._toxic, self._ordinary = wide, make(toxic), make(ordinary)

    def __missing__(self, window: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        text = self._wide(window)
        toxic = len(self._toxic.compress(text))
        gain = min(30, max(-5, len(self._ordinary.compress(text)) - toxic))
        self[window] = kind = (len(window) * 1000 + toxic) * 100 + gain + 5
        return kind


class _WordLevels(dict):
    """Word -> summed log-odds of its clearly toxic windows."""

    def __init__(self, model: ToxicityModel) -> None:
        self._kinds, self._odds = _WindowKinds(model.toxic, model.ordinary), model.odds

    def __missing__(self, word: bytes) -> float:
        if len(self) >= REMEMBERED:
            self.clear()
        odds = (self._odds.get(self._kinds[w], 0.0) for w in windows_of(word))
        self[word] = level = sum(o for o in odds if o >= CLEARLY_TOXIC)
        return level

    def of_text(self, text: str | None) -> float:
        words = words_of(text)
        return sum(map(self.__getitem__, words)) / max(1, len(words))


def _pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Beginnings of words (``start``) and windows (``window``) with counts by class."""
    for batch in batches:
        starts, totals = {0: Counter(), 1: Counter()}, Counter()
        texts, windows = Counter(), Counter()
        for text, toxic in zip(batch["text"], batch["toxic"]):
            seen: Counter = Counter()
            own = Counter(words_of(text))
            for word, n in own.items():
                n = min(n, 3)  # one text repeating a word says little about its class
                totals[toxic] += n
                word = b" " + word + b" "
                for end in range(SHORTEST_PIECE, min(WINDOW, len(word)) + 1):
                    seen[word[:end]] += n
            starts[toxic].update(seen)
            if toxic:
                texts.update(seen.keys())
            else:
                windows.update({w for word in own for w in windows_of(word)})
        rows = [("start", p, starts[1][p], starts[0][p], texts[p]) for p in starts[0].keys() | starts[1].keys()]
        rows += [("window", w, 0, n, 0) for w, n in windows.items()]
        rows.append(("total", b"", totals[1], totals[0], 0))
        yield pd.DataFrame(rows, columns=["kind", "piece", "toxic", "ordinary", "texts"])


def _choose_pieces(pieces: DataFrame) -> tuple[bytes, bytes]:
    """Contents of the toxic and the ordinary dictionary, best pieces last."""
    total = pieces.filter("kind = 'total'").first()
    if total is None or not total["toxic"] or not total["ordinary"]:
        return b"", b""
    share = F.col("toxic") / total["toxic"]
    odds = share / ((F.col("ordinary") + 1) / total["ordinary"])
    ranked = (pieces.filter("kind = 'start' and texts >= 3").filter(odds > 4)
              .select("piece", (share * F.log(odds)).alias("weight"))
              .orderBy(F.desc("weight"), F.desc(F.length("piece")), "piece").limit(2000).collect())
    toxic: list[bytes] = []
    for row in ranked:
        piece = bytes(row["piece"])
        if row["weight"] < 0.05 * ranked[0]["weight"] or len(toxic) == 200:
            break
        if not any(piece.startswith(t) or t.startswith(piece) for t in toxic):
            toxic.append(piece)
    # ordinary text: its most frequent windows, and those that resemble toxic ones
    frequent = pieces.filter("kind = 'window' and ordinary > 1").orderBy(F.desc("ordinary"), "piece")
    parts = {t[i:i + 5] for t in toxic for i in range(len(t) - 4)}
    alike = F.exists(F.array(*(F.lit(p) for p in sorted(parts))), lambda p: F.contains(F.col("piece"), p))
    take = lambda rows: [bytes(r["piece"]) for r in rows.limit(500).collect()]
    ordinary = take(frequent) + (take(frequent.filter(alike)) if parts else [])
    return b"".join(reversed(toxic)), b"".join(reversed(ordinary))


def _count_kinds(toxic: bytes, ordinary: bytes):
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kinds = _WindowKinds(toxic, ordinary)
        for batch in batches:
            counts = {0: Counter(), 1: Counter()}
            for text, label in zip(batch["text"], batch["toxic"]):
                own = Counter(kinds[w] for word in words_of(text) for w in windows_of(word))
                counts[label].update({k: min(n, 5) for k, n in own.items()})
            yield pd.DataFrame([(k, counts[1][k], counts[0][k]) for k in counts[0].keys() | counts[1].keys()],
                               columns=["kind", "toxic", "ordinary"])

    return count


def _levels(model: ToxicityModel, docs: DataFrame, keep: str, schema: str) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        levels = _WordLevels(shared.value)
        for batch in batches:
            yield pd.DataFrame({keep: batch[keep], "level": [levels.of_text(t) for t in batch["text"]]})

    return docs.select(keep, "text").mapInPandas(measure, schema)


def _calibrate(levels: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve through labelled levels (Newton's method)."""
    scale = max(levels.std(), 1e-9)
    x, w = np.column_stack([levels / scale, np.ones(len(levels))]), np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (toxic - p) - 0.01 * w
        w += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(2), slope)
        w = np.clip(w, -100, 100)
    return float(w[0] / scale), float(w[1])


def learn_toxicity(labelled: DataFrame, *, rows_per_class: int = 3000) -> ToxicityModel:
    """Fit on rows with ``doc_id, text, toxic`` (0 or 1).

    The fit uses about ``rows_per_class`` rows of each class, or all there are.
    Rows with nulls are left out; without rows of both classes the model calls
    nothing toxic.
    """
    rows = (labelled.select("doc_id", "text", F.col("toxic").cast("int").alias("toxic"))
            .filter("doc_id is not null and text is not null and toxic in (0, 1)"))
    sample = written(bounded_sample(rows, "doc_id", "toxic", rows_per_class).repartition(12, "doc_id"),
                     "toxicity-sample")
    pieces = written(sample.mapInPandas(_pieces, "kind string, piece binary, toxic long, ordinary long, texts long")
                     .groupBy("kind", "piece").agg(*(F.sum(c).alias(c) for c in ("toxic", "ordinary", "texts"))),
                     "toxicity-pieces")
    toxic, ordinary = _choose_pieces(pieces)
    model = ToxicityModel(toxic, ordinary, {})
    if not toxic:
        return model
    kinds = (sample.mapInPandas(_count_kinds(toxic, ordinary), "kind int, toxic long, ordinary long")
             .groupBy("kind").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary")).toPandas())
    share = (kinds["toxic"] + 0.5) / kinds["toxic"].sum() / ((kinds["ordinary"] + 2) / kinds["ordinary"].sum())
    model.odds = dict(zip(kinds["kind"].tolist(), np.log(share).tolist()))
    levels = _levels(model, sample, "toxic", "toxic int, level double").toPandas()
    model.slope, model.offset = _calibrate(levels["level"].to_numpy(), levels["toxic"].to_numpy())
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, *, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """``doc_id, score, predicted``: one row per input row, from its whole text.

    Null and empty texts get the score of a text without toxic windows.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    steep, offset = F.lit(model.slope), F.lit(model.offset)
    score = 1 / (1 + F.exp(-(steep * F.col("level") + offset)))
    return (_levels(model, rows, "doc_id", "doc_id long, level double")
            .select("doc_id", score.alias("score"), (score >= 0.5).cast("int").alias("predicted")))


def without_toxic(docs: DataFrame, model: ToxicityModel, *, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose whole text isn't called toxic, with all columns."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        levels = _WordLevels(own)
        for batch in batches:
            for start in range(0, len(batch), TEXTS_AT_ONCE):
                rows = batch.slice(start, TEXTS_AT_ONCE)
                texts = rows.column(text_col).to_pylist()
                yield rows.filter(pa.array([own.slope * levels.of_text(t) + own.offset < 0 for t in texts], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)


def labelled_documents(docs: DataFrame, labels: DataFrame, *, rows_per_class: int = 3000) -> DataFrame:
    """Labelled texts to learn from, without the fifth of the ids that is held out.

    About ``rows_per_class`` labels of each class are chosen before any text is
    read, or all of a smaller class.  An id with both labels counts as toxic.
    """
    known = (labels.filter(F.col("toxic").isNotNull() & (fold("doc_id", 5) != 0))
             .groupBy("doc_id").agg(F.max("toxic").alias("toxic")))
    chosen = written(bounded_sample(known, "doc_id", "toxic", rows_per_class), "toxicity-labels")
    return written(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), "labelled-documents")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every text of ``documents``, learned from ``labels``."""
    docs = read_table(spark, data_dir, "documents")
    model = learn_toxicity(labelled_documents(docs, read_table(spark, data_dir, "labels")))
    return score_toxicity(docs, model).select(
        "doc_id", F.coalesce(fold("doc_id", 5) == 0, F.lit(False)).alias("held_out"), "score", "predicted")
