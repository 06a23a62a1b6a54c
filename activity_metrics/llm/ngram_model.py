"""Score text with an n-gram model held in a log-frequency Bloom filter.

Counts of words and word pairs are taken over all training texts.  Words keep
their exact counts.  Pairs go into a filter that holds no counts: a pair is entered
once for every step of a logarithmic scale that its count reaches, and its count is
read back by probing upwards for the first step that isn't there.

The filter of the frequent pairs has a bounded size and is broadcast to the
workers.  The filter of all pairs grows with the corpus and stays in segments, and
so do the exact counts of rare words.  Slices of texts send what the broadcast part
doesn't hold to the segments, each n-gram once, and get the counts back.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from activity_metrics.llm.compression import fold
from activity_metrics.llm.words import scrambled, word_hashes
from activity_metrics.sources.tables import read_table
from activity_metrics.workspace import written

# The filter is built in segments of this many bits, one task each.
SEGMENT_BITS = 1 << 24
PROBES = 4
# With four probes, an absent entry seems to be there in about 0.7 % of all cases.
BITS_PER_ENTRY = 12
# The end of a text, counted as a word.
END = np.uint64(0x5851F42D4C957F2D)
# Words and pairs at least this frequent are broadcast: there can be at most as
# many of either as this number says.
FREQUENT = 1_000_000
PAIR_WEIGHT = 0.2
# Neighbouring texts are worked on together up to this size; a longer text is one slice.
SLICE_BYTES = 6_000_000


def count_steps() -> np.ndarray:
    """Counts at which the logarithmic scale has a step: about ten per cent apart."""
    steps = [1]
    while steps[-1] < 1 << 50:
        steps.append(max(steps[-1] + 1, int(steps[-1] * 1.1)))
    return np.array(steps, dtype=np.int64)


STEPS = count_steps()


def tokens(texts: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes with an end after each text, and each text's first position."""
    hashes, starts = word_hashes(texts)
    out = np.insert(hashes, starts[1:], END)
    return out, starts + np.arange(len(starts))


def pairs(words: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Hash of every token with the one before it; a text begins after an end."""
    before = np.concatenate([[END], words[:-1]])
    before[starts[:-1]] = END
    return scrambled(before * np.uint64(0xD6E8FEB86659FD93) + words)


def slice_starts(sizes: np.ndarray) -> list[int]:
    """Where slices of neighbouring texts with these sizes begin, and the end of the last."""
    return np.append(np.unique(np.cumsum(sizes) // SLICE_BYTES, return_index=True)[1], len(sizes)).tolist()


def _texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.Series]:
    for batch in batches:
        starts = slice_starts(batch["text"].str.len().fillna(0).to_numpy(np.int64)) if len(batch) else []
        for a, b in zip(starts[:-1], starts[1:]):
            yield batch["text"].iloc[a:b]


def _count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found = [tokens(texts)[0] for texts in _texts([batch])]
        if found:
            words, n = np.unique(np.concatenate(found), return_counts=True)
            yield pd.DataFrame({"gram": words.view(np.int64), "n": n})


def by_segment(grams: np.ndarray, segments: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The order that sorts n-grams by segment, the segments met, and where each begins."""
    segment = grams.view(np.int64) % segments
    order = np.argsort(segment, kind="stable")
    met, starts = np.unique(segment[order], return_index=True)
    return order, met, np.append(starts, len(grams))


def marks_of(grams: np.ndarray) -> np.ndarray:
    """What tells the n-grams of one segment apart: half of their hashes.

    Two of a segment's n-grams are confused far less often than by the filter.
    """
    return (grams >> np.uint64(32)).astype(np.uint32)


def _packed(values: np.ndarray, starts: np.ndarray) -> list[bytes]:
    return [values[a:b].tobytes() for a, b in zip(starts[:-1], starts[1:])]


def _blocks(grams: np.ndarray, segments: int, **columns: np.ndarray) -> pd.DataFrame:
    """One row for each segment of the n-grams, with their values in these columns."""
    order, met, starts = by_segment(grams, segments)
    return pd.DataFrame({"segment": met} | {name: _packed(values[order], starts) for name, values in columns.items()})


def _count_pairs(segments: int):
    """Counts of word pairs in parts of the texts, in one row for each segment."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [pairs(*tokens(texts)) for texts in _texts([batch])]
            if found:
                grams, n = np.unique(np.concatenate(found), return_counts=True)
                yield _blocks(grams, segments, marks=marks_of(grams), n=n.astype(np.int32))

    return count


def _pack_words(segments: int):
    """Exact word counts in one row for each segment."""

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                words = batch["gram"].to_numpy(np.int64).view(np.uint64)
                yield _blocks(words, segments, words=words, n=batch["n"].to_numpy(np.int64)).assign(bits=None)

    return pack


def _bits(marks: np.ndarray, step: int) -> np.ndarray:
    """Bit positions, within its segment, of each n-gram's entry for a step: a row per probe."""
    seed = scrambled(marks + np.uint64((step + 1) * 0x2545F4914F6CDD1D & 0xFFFFFFFFFFFFFFFF))
    second = scrambled(seed) | np.uint64(1)
    return np.stack([(seed + second * np.uint64(i)) & np.uint64(SEGMENT_BITS - 1) for i in range(PROBES)]).astype(np.int64)


def filter_segment(marks: np.ndarray, reached: np.ndarray) -> bytes:
    """A segment of the filter that holds n-grams with the steps that they reach."""
    bits = np.zeros(SEGMENT_BITS, np.uint8)
    for step in range(int(reached.max(initial=0))):
        bits[_bits(marks[reached > step], step).ravel()] = 1
    return np.packbits(bits).tobytes()


def _build_segment(least: int):
    """A segment of the filter from partial counts of all its pairs, and its pairs with ``least`` occurrences."""

    def build(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        marks, where = np.unique(np.frombuffer(b"".join(rows["marks"]), np.uint32), return_inverse=True)
        counts = np.bincount(where, np.frombuffer(b"".join(rows["n"]), np.int32))
        reached = np.searchsorted(STEPS, counts, side="right").astype(np.int16)
        often = counts >= least
        return pd.DataFrame({"segment": [key[0]], "bits": [filter_segment(marks, reached)],
                             "marks": [marks[often].tobytes()], "steps": [reached[often].tobytes()]})

    return build


def segments_for(entries: int) -> int:
    """Segments of a filter with room for so many entries."""
    return max(1, -(-entries * BITS_PER_ENTRY // SEGMENT_BITS))


def steps_reached(marks: np.ndarray, bits: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """How many steps the filter holds for each n-gram, whose segment begins at a bit.

    Steps are tried from the lowest on, so one false answer shifts a count by one
    step instead of making a rare n-gram a frequent one.
    """
    reached, active, step = np.zeros(len(marks), np.int16), np.arange(len(marks)), 0
    while active.size and step < len(STEPS):
        at = _bits(marks[active], step) + begins[active]
        active = active[((bits[at >> 3] >> (7 - (at & 7)).astype(np.uint8)) & 1).all(axis=0)]
        step += 1
        reached[active] = step
    return reached


def count_at(reached: np.ndarray) -> np.ndarray:
    """The middle of the counts that reach so many steps."""
    above = STEPS[np.minimum(reached, len(STEPS) - 1)]
    return np.where(reached > 0, (STEPS[np.maximum(reached - 1, 0)] + above - 1) / 2, 0.0)


def pair_keys(segment: np.ndarray, marks: np.ndarray) -> np.ndarray:
    """A hash of each pair from its segment and its mark there."""
    return scrambled((segment.astype(np.uint64) << np.uint64(32)) | marks)


@dataclass
class NgramModel:
    """Totals of the training texts, what is broadcast of their n-grams, and the rest.

    ``words`` and ``word_counts`` are the frequent words, ``filter`` holds the pairs
    that occur ``least`` times or more.  ``stored`` has the filter of all pairs and
    the exact counts of the other words, by segment.
    """

    stored: DataFrame | None
    segments: int
    total: int
    distinct: int
    once: int
    words: np.ndarray
    word_counts: np.ndarray
    filter: np.ndarray
    least: int

    def frequent_words(self, words: np.ndarray) -> np.ndarray:
        """Exact counts of frequent words, 0 for others."""
        if not len(self.words):
            return np.zeros(len(words), np.int64)
        signed = words.view(np.int64)
        place = np.minimum(np.searchsorted(self.words, signed), len(self.words) - 1)
        return np.where(self.words[place] == signed, self.word_counts[place], 0)

    def frequent_pairs(self, grams: np.ndarray) -> np.ndarray:
        """Approximate counts of frequent pairs from the broadcast filter, 0 for others."""
        keys = pair_keys(grams.view(np.int64) % self.segments, marks_of(grams))
        begins = keys.view(np.int64) % (len(self.filter) * 8 // SEGMENT_BITS) * SEGMENT_BITS
        reached = steps_reached(marks_of(keys), self.filter, begins)
        return np.where(reached >= np.searchsorted(STEPS, self.least, side="right"), count_at(reached), 0)

    def log_probabilities(self, word: np.ndarray, before: np.ndarray, pair: np.ndarray) -> np.ndarray:
        """log10 of tokens' probabilities from the counts of each, of the one before it, and of both.

        Seen words share what the words seen once leave over; unseen ones share the
        rest as if there were as many as seen ones.  A word pair's own frequency has
        a fixed weight beside the single word's.
        """
        if not self.total:
            return np.zeros(len(word))
        new = max(self.once, 1) / (self.total + 1)
        single = np.where(word > 0, (1 - new) * word / self.total, new / (self.distinct + 1))
        return np.log10((1 - PAIR_WEIGHT) * single + PAIR_WEIGHT * np.minimum(pair / np.maximum(before, 1), 1))


def broadcast_filter(keys: np.ndarray, reached: np.ndarray) -> np.ndarray:
    """The filter of the frequent pairs, all segments in a row."""
    segments = segments_for(int(reached.sum(dtype=np.int64)))
    own = keys.view(np.int64) % segments
    return np.frombuffer(b"".join(filter_segment(marks_of(keys[own == i]), reached[own == i]) for i in range(segments)), np.uint8)


def train(texts: DataFrame) -> NgramModel:
    """The model of all rows' ``text``.

    Null texts count as empty ones; each text counts one end.  Repeated rows count
    as often as they occur, and other columns are left alone.
    """
    words = written(texts.select("text").mapInPandas(_count_words, "gram long, n long")
                    .groupBy("gram").agg(F.sum("n").alias("n")), "word-counts")
    sizes = words.groupBy("n").agg(F.count("*").alias("grams")).toPandas().astype("int64")
    total, distinct = int((sizes["n"] * sizes["grams"]).sum()), int(sizes["grams"].sum())
    once = int(sizes.loc[sizes["n"] == 1, "grams"].sum())
    least = max(1, -(-total // FREQUENT))
    frequent = words.filter(F.col("n") >= least).toPandas().sort_values("gram")
    # there are as many pairs as words, and a pair has at most as many entries as occurrences
    segments = segments_for(total)
    built = written(texts.select("text").mapInPandas(_count_pairs(segments), "segment int, marks binary, n binary").groupBy("segment")
                    .applyInPandas(_build_segment(least), "segment int, bits binary, marks binary, steps binary"), "ngram-filter")
    often = built.filter(F.length("marks") > 0).select("segment", "marks", "steps").toPandas()
    keys = pair_keys(np.repeat(often["segment"].to_numpy(np.int64), often["marks"].str.len().to_numpy(np.int64) // 4),
                     np.frombuffer(b"".join(often["marks"]), np.uint32))
    rare = words.filter(F.col("n") < least).mapInPandas(_pack_words(segments), "segment int, bits binary, words binary, n binary")
    stored = rare.unionByName(built.select("segment", "bits"), allowMissingColumns=True)
    return NgramModel(stored, segments, total, distinct, once, frequent["gram"].to_numpy(np.int64), frequent["n"].to_numpy(np.int64),
                      broadcast_filter(keys, np.frombuffer(b"".join(often["steps"]), np.int16)), least)


class Slice:
    """The n-grams of some texts, with the counts that the broadcast part of a model knows."""

    def __init__(self, texts: pd.Series, model: NgramModel) -> None:
        tokens_, self.starts = tokens(texts)
        self.words, self.word = np.unique(tokens_, return_inverse=True)
        self.pairs, self.pair = np.unique(pairs(tokens_, self.starts), return_inverse=True)
        self.word_counts, self.pair_counts = model.frequent_words(self.words), model.frequent_pairs(self.pairs)
        self.rare_words, self.rare_pairs = np.flatnonzero(self.word_counts == 0), np.flatnonzero(self.pair_counts == 0)

    def questions(self, segments: int) -> pd.DataFrame:
        """The n-grams to look up, in one row for each segment and kind."""
        words, grams = self.words[self.rare_words], self.pairs[self.rare_pairs]
        return pd.concat([_blocks(words, segments, asked=words).assign(pair=False),
                          _blocks(grams, segments, asked=marks_of(grams)).assign(pair=True)])

    def learn(self, answers: pd.DataFrame, segments: int) -> None:
        """Fill in the counts that came back for the questions."""
        answers = answers.sort_values("segment")
        words, steps = (np.frombuffer(b"".join(answers.loc[answers["pair"] == pair, "found"]), kind)
                        for pair, kind in ((False, np.int64), (True, np.int16)))
        self.word_counts[self.rare_words[by_segment(self.words[self.rare_words], segments)[0]]] = words
        self.pair_counts[self.rare_pairs[by_segment(self.pairs[self.rare_pairs], segments)[0]]] = count_at(steps)

    def before(self) -> np.ndarray:
        """Count of the token before each one; a text begins after an end."""
        counts = self.word_counts[self.word]
        before = np.concatenate([[0], counts[:-1]])
        before[self.starts[:-1]] = self.word_counts[np.searchsorted(self.words, END)]
        return before


def _answer(asked: pd.DataFrame, stored: pd.DataFrame) -> pd.DataFrame:
    """Exact counts of words and filter steps of pairs that slices of texts sent to a segment."""
    bits = stored["bits"].dropna()
    known = stored[stored["words"].notna()]
    words, n = (np.frombuffer(b"".join(known[c]), np.int64) for c in ("words", "n"))
    order = np.argsort(words)
    words, n = np.append(words[order], 0), np.append(n[order], 0)

    def found(row: tuple) -> bytes:
        if row.pair:
            marks = np.frombuffer(row.asked, np.uint32)
            if bits.empty:
                return np.zeros(len(marks), np.int16).tobytes()
            return steps_reached(marks, np.frombuffer(bits.iloc[0], np.uint8), np.zeros(len(marks), np.int64)).tobytes()
        grams = np.frombuffer(row.asked, np.int64)
        place = np.searchsorted(words[:-1], grams)
        return np.where(words[place] == grams, n[place], 0).tobytes()

    return asked[["text_slice", "segment", "pair"]].assign(found=[found(row) for row in asked.itertuples()])


def _pack_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Slices of neighbouring rows, compressed, each in one row with a number of its own."""
    at = TaskContext.get().partitionId() << 33
    for batch in batches:
        starts = slice_starts(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False)) if len(batch) else []
        for a, b in zip(starts[:-1], starts[1:]):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
                stream.write_batch(batch.slice(a, b - a))
            yield pa.RecordBatch.from_pydict({"text_slice": pa.array([at], pa.int64()), "rows": pa.array([sink.getvalue().to_pybytes()], pa.binary())})
            at += 1


def score_texts(docs: DataFrame, model: NgramModel) -> DataFrame:
    """``doc_id, n_tokens, n_known, train_tokens, base_score, score`` of every row.

    ``base_score`` is the exact single-word log10 probability with 0.1 added to
    every count; ``score`` is the model's.  Null and empty texts consist of an end
    alone.  Repeated rows are scored each, and other columns are left out.
    """
    shared, segments = docs.sparkSession.sparkContext.broadcast(replace(model, stored=None)), model.segments
    slices = docs.select("doc_id", "text").mapInArrow(_pack_texts, "text_slice long, rows binary").groupBy("text_slice")

    def unpacked(rows: pd.DataFrame) -> pa.Table:
        return pa.ipc.open_stream(rows["rows"].iloc[0]).read_all()

    def ask(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        return Slice(unpacked(rows)["text"].to_pandas(), shared.value).questions(segments).assign(text_slice=key[0])

    def score(rows: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        docs_, own = unpacked(rows), shared.value
        texts = Slice(docs_["text"].to_pandas(), own)
        texts.learn(answers, segments)
        counts = texts.word_counts[texts.word]
        size = np.diff(texts.starts)
        text = np.repeat(np.arange(len(size)), size)
        base = np.log10((counts + 0.1) / (own.total + 0.1 * (own.distinct + 1)))
        logs = own.log_probabilities(counts, texts.before(), texts.pair_counts[texts.pair])
        return pd.DataFrame({
            "doc_id": pd.Series(docs_["doc_id"].to_pylist(), dtype="Int64"), "n_tokens": size,
            "n_known": np.bincount(text[counts > 0], minlength=len(size)), "train_tokens": own.total,
            "base_score": np.bincount(text, base, len(size)), "score": np.bincount(text, logs, len(size))})

    answers = (slices.applyInPandas(ask, "text_slice long, segment int, pair boolean, asked binary")
               .groupBy("segment").cogroup(model.stored.groupBy("segment"))
               .applyInPandas(_answer, "text_slice long, segment int, pair boolean, found binary"))
    return slices.cogroup(answers.groupBy("text_slice")).applyInPandas(
        score, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model scores of all ``documents``, learned from nine tenths of them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(fold("doc_id", 10) == 0, F.lit(False))
    return score_texts(docs, train(docs.filter(~held_out))).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
