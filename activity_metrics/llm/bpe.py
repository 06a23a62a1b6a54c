"""Byte-pair encoding by dynamic programming over prefixes, and decoding.

Every prefix of a word has exactly one encoding, so it has exactly one last
token.  An automaton lists the tokens that end at each position; the right one
is the token that fits behind the last token of the prefix before it.  Two
tokens fit when no merge rule would have joined them across their boundary.
Following the stored tokens backwards from the word's end gives the ids that
applying the merge rules in order would give, in one pass over the word.

The vocabulary file is the JSON of the ``tokenizers`` library with a BPE model
with word ends, byte-level symbols, and text that is brought to NFC and lower
case.  Which characters are letters follows the ``regex`` package, whose Unicode
version may know more letters than that library does.
"""

from __future__ import annotations

import hashlib
import json
import os
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import ahocorasick
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession

from activity_metrics.sources.tables import read_table

# Words whose encoding a worker remembers.
REMEMBERED_WORDS = 400_000
# A word's last symbol is told from the same symbol inside a word by this offset.
LAST = 0x10000


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


class _Remembered(dict):
    """Encodings of words seen before; it starts afresh when it is full."""

    def __init__(self, encode) -> None:
        self._encode = encode

    def __missing__(self, word: str) -> list[int]:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[word] = ids = self._encode(word)
        return ids


class BytePairCodec:
    """Encodes and decodes text with one vocabulary file."""

    def __init__(self, definition: bytes) -> None:
        parsed = json.loads(definition)
        model = parsed["model"]
        self._end = model["end_of_word_suffix"]
        vocabulary = model["vocab"]
        self._special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        self._text = {i: t for t, i in chain(vocabulary.items(), self._special.items())}
        self._special_pattern = regex.compile("(" + "|".join(map(regex.escape, self._special)) + ")")
        self._pieces = regex.compile(parsed["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self._bytes = byte_symbols()

        # order of each merge, and the two halves of the token that it makes
        self._merged: dict[tuple[int, int], int] = {}
        self._halves: dict[int, tuple[int, int]] = {}
        self._made: dict[int, int] = {}
        for order, pair in enumerate(model["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            a, b = vocabulary[left], vocabulary[right]
            whole = vocabulary[left + right]
            self._merged[a, b] = order
            if whole not in self._made:
                self._made[whole], self._halves[whole] = order, (a, b)
        self._fits: dict[tuple[int, int], bool] = {}
        self._words = _Remembered(self.encode_word)

        self._endings = ahocorasick.Automaton()
        reachable: set[int] = set()
        for token in [i for i in vocabulary.values() if i not in self._made] + sorted(self._made, key=self._made.get):
            halves = self._halves.get(token)
            if halves and not (halves[0] in reachable and halves[1] in reachable
                               and self._compatible(*halves, before=self._made[token])):
                continue  # the merge rules never arrive at this token
            symbols = self._symbols(self._text[token])
            if symbols:
                reachable.add(token)
                self._endings.add_word(symbols, (token, len(symbols)))
        self._endings.make_automaton()

    def _symbols(self, token: str) -> str:
        if token.endswith(self._end) and len(token) > len(self._end):
            token = token[:-len(self._end)]
            return token[:-1] + chr(ord(token[-1]) + LAST)
        return token

    def _compatible(self, left: int, right: int, before: int | None = None) -> bool:
        """Whether no merge joins the tokens, looking at the merges in reverse.

        Taking back the later of the two tokens' last merges shows the pair that
        stood at the boundary then; had that pair an earlier merge, it would
        have been joined instead.  Of equal merges, the left one came first.
        """
        made, merged = self._made, self._merged
        latest = len(merged) if before is None else before
        left_first = True  # an equal merge at the boundary would have come later
        while True:
            order = merged.get((left, right))
            if order is not None and (order < latest or order == latest and not left_first):
                return False
            a, b = made.get(left, -1), made.get(right, -1)
            if a < 0 and b < 0:
                return True
            left_first = a > b
            if left_first:
                latest, left = a, self._halves[left][1]
            else:
                latest, right = b, self._halves[right][0]

    def encode_word(self, word: str) -> list[int]:
        """Ids of one piece of text that the splitting pattern gave."""
        symbols = "".join(map(self._bytes.__getitem__, word.encode()))
        symbols = symbols[:-1] + chr(ord(symbols[-1]) + LAST)
        fits = self._fits
        last: list[tuple[int, int] | None] = [None] * len(symbols)
        for end, found in self._endings.iter(symbols):
            if last[end] is not None:
                continue
            start = end - found[1]
            if start >= 0:
                before = last[start]
                if before is None:
                    continue
                pair = (before[0], found[0])
                fit = fits.get(pair)
                if fit is None:
                    if len(fits) > 2_000_000:
                        fits.clear()
                    fit = fits[pair] = self._compatible(*pair)
                if not fit:
                    continue
            last[end] = found
        ids, end = [], len(symbols) - 1
        while end >= 0:
            token, length = last[end]
            ids.append(token)
            end -= length
        ids.reverse()
        return ids

    def encode(self, text: str) -> list[int]:
        """Ids of a text; the special tokens' own strings give their ids."""
        words, ids = self._words, []
        for part in self._special_pattern.split(text):
            if part in self._special:
                ids.append(self._special[part])
                continue
            # lower case letter by letter: a final sigma has no form of its own
            part = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
            ids.extend(chain.from_iterable(map(words.__getitem__, self._pieces.findall(part))))
        return ids

    def decode(self, ids: list[int]) -> str:
        """The tokens' strings joined by spaces, special tokens included."""
        return " ".join(map(self._text.__getitem__, ids))


@lru_cache(maxsize=2)
def codec(definition: bytes) -> BytePairCodec:
    return BytePairCodec(definition)


def _definition(path: str | None) -> bytes:
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), "rb") as file:
        return file.read()


def encode_documents(docs: DataFrame, vocabulary: str | None = None, *, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """``doc_id, token_ids``: the whole text of each row as token ids.

    ``vocabulary`` is a vocabulary file that the caller can read (default:
    ``word_bpe_49k.json`` in ``TOKENIZER_DIR``); its bytes go to the tasks.
    Null and empty texts give an empty list, every input row gives one output
    row, and other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(_definition(vocabulary))

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = codec(shared.value)
        for batch in batches:
            for start in range(0, len(batch), 256):
                rows = batch.iloc[start:start + 256]
                yield pd.DataFrame({"doc_id": rows["doc_id"], "token_ids": [own.encode(t or "") for t in rows["text"]]})

    return (docs.select(docs[id_col].alias("doc_id"), docs[text_col].alias("text"))
            .mapInPandas(encode, "doc_id long, token_ids array<int>"))


def decode_documents(encoded: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """``doc_id, text`` of rows with ``doc_id, token_ids``; a null list gives an empty text."""
    shared = encoded.sparkSession.sparkContext.broadcast(_definition(vocabulary))

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = codec(shared.value)
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "text": [
                own.decode([] if ids is None else ids) for ids in batch["token_ids"]]})

    return encoded.select("doc_id", "token_ids").mapInPandas(decode, "doc_id long, text string")


def round_trip_digests(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256`` of each document.

    Encodes and decodes in one pass, so neither ids nor decoded text leave the
    task.  The first digest is of the decimal ids joined by single spaces, the
    second of the decoded text in UTF-8.  Rows are treated as in
    ``encode_documents``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(_definition(vocabulary))

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = codec(shared.value)
        sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
        for batch in batches:
            rows = []
            for text in batch["text"]:
                ids = own.encode(text or "")
                rows.append((len(ids), sha(" ".join(map(str, ids))), sha(own.decode(ids))))
            counts, id_digests, text_digests = zip(*rows) if rows else ((), (), ())
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n_tokens": counts,
                                "ids_sha256": id_digests, "decoded_sha256": text_digests})

    return docs.select("doc_id", "text").mapInPandas(
        digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def document_token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of every text of ``documents``."""
    return round_trip_digests(read_table(spark, data_dir, "documents"))
