"""Language identification by compression.

Every language has a dictionary of sample text.  A text is cut into windows,
each window is compressed with each language's dictionary, and the language
whose dictionary gives the fewest bytes over the whole text wins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from activity_metrics.llm.compression import bounded_sample, dictionary_compressor, fold, plain_letters
from activity_metrics.sources.tables import read_table

WINDOW = 2048
LETTER = regex.compile(r"\p{L}")
UNKNOWN = "und"


def learn_dictionaries(labelled: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                       lang_col: str = "lang", rows_per_language: int = 300,
                       characters_per_row: int = 300) -> dict[str, bytes]:
    """Sample text of each language, most frequent language first.

    Fitted on about ``rows_per_language`` rows of each language with a passage
    of ``characters_per_row`` from each, so its size doesn't grow with the data.
    Rows without text or language are left out.
    """
    rows = (labelled.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
            .filter("id is not null and lang is not null and length(text) > 0"))
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    start = F.pmod(F.xxhash64("id", "lang"), F.greatest(F.length("text") - characters_per_row, F.lit(1))) + 1
    passages = (bounded_sample(rows, "id", "lang", rows_per_language)
                .select("lang", "id", F.substring("text", start.cast("int"), F.lit(characters_per_row)).alias("text")))
    texts: dict[str, list] = {lang: [] for lang in sorted(counts, key=lambda x: (-counts[x], x))}
    for row in passages.collect():
        texts[row["lang"]].append((row["id"], row["text"]))
    return {lang: b" ".join(plain_letters(t) for _, t in sorted(own)) for lang, own in texts.items()}


def predict_languages(docs: DataFrame, dictionaries: dict[str, bytes], *, id_col: str = "doc_id",
                      text_col: str = "text", least_margin: float = 0.01) -> DataFrame:
    """``doc_id, lang_pred, score, accepted`` for each row's whole text.

    ``score`` (0 to 1) is the winner's share when each language weighs less by
    the bytes it needs more.  ``accepted`` is false when the second-best
    language needs less than ``least_margin`` more bytes, relative to the best.
    Texts that are null or have no letter give ``und``, 0 and false, as do all
    texts when no language was learned.  Ties go to the more frequent language.
    """
    shared = docs.sparkSession.sparkContext.broadcast(dictionaries)

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = list(shared.value)
        compressors = [dictionary_compressor(shared.value[n], WINDOW, zstandard.STRATEGY_LAZY, 4) for n in names]

        def classify(text: str | None) -> tuple[str, float, bool]:
            if not names or not text or not LETTER.search(text):
                return UNKNOWN, 0.0, False
            letters = plain_letters(text)
            windows = [letters[i:i + WINDOW] for i in range(0, len(letters), WINDOW)]
            sizes = np.array([sum(len(c.compress(w)) for w in windows) for c in compressors], dtype=float)
            best = int(sizes.argmin())
            more = np.sort(sizes - sizes[best])
            score = 1 / np.exp(-more / (1 + 0.01 * sizes[best])).sum()
            return names[best], float(score), bool(len(more) == 1 or more[1] >= least_margin * sizes[best])

        for batch in batches:
            found = [classify(t) for t in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "lang_pred": [f[0] for f in found],
                                "score": [f[1] for f in found], "accepted": [f[2] for f in found]})

    return (docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
            .mapInPandas(predict, "doc_id long, lang_pred string, score double, accepted boolean"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every text of ``documents``, learned from three quarters of them."""
    docs = read_table(spark, data_dir, "documents")
    held_out = fold("doc_id", 4) == 2
    dictionaries = learn_dictionaries(docs.filter(~held_out))
    return (predict_languages(docs, dictionaries)
            .select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", "score", "accepted"))
