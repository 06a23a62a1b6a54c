"""Exact Jaccard join of texts on word shingles, by their rarest shared shingles.

Linked texts share most of their shingles.  So a text that shares few with any
other text has no links, and is set apart before texts are compared.  It takes
one count of all shingles, which are dealt by hash and travel in packed arrays.
The counts also order the shingles: of two linked texts, the rarest shingles of
one, as many as may be missing in the other and one more, hold one at least that
is among the rarest of the other too.  Texts of about the same size are joined on
these.  Passages that many texts share are common, so they bring nothing together
unless a text consists of little else.

What is wanted are the groups of linked texts, so no list of all pairs is ever
made.  Texts with the same set count once, and texts that share a rare shingle are
gathered into clusters.  Within a cluster, longer sketches of whole sets are compared
first.  They are a small part of the texts' size, and what they leave together is
groups of texts that are about as alike as asked for.  Only these texts are then
fetched and compared exactly.  A task that compares part of a cluster reports only
links that join texts not joined yet.

Shingles are matched where they are chosen as far as possible: of all texts in a
slice with the same one, one goes on to meet those of other slices.  A shingle that
very many texts share is thus a few rows, not a hot key.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from activity_metrics.llm.components import connected_components
from activity_metrics.llm.words import scrambled, word_hashes
from activity_metrics.sources.tables import read_table
from activity_metrics.workspace import written

CHECK_BITS = 1024
# Sets of one cluster whose sketches a task compares with as many others, and bytes of sketches.
SKETCH_TILE = 16_384
SKETCH_TILE_BYTES = 32 << 20
# Only texts whose shortened row number is that of a candidate travel to be compared.  There
# are at most so many short numbers, so broadcasting them is safe at any size.
SHORT_IDS = 1 << 20
# Texts of one cluster, and shingles in them, that a task compares with as many others.
TILE = 4096
TILE_SHINGLES = 2_000_000
TEXTS_AT_ONCE = 512
# A slice of texts ends at so many shingles or texts.
SLICE_SHINGLES = 2_000_000
SLICE_TEXTS = 50_000
# Parts that shingles are dealt into to be counted: so many at least, and so many shingles in each.
PARTS = 64
PART_SHINGLES = 8_000_000
_FACTORS = np.random.default_rng(11).integers(1, 2 ** 63, 64, dtype=np.uint64) | np.uint64(1)


def shingle_sets(texts: Iterable[str | None], words: int) -> list[np.ndarray]:
    """Sorted hashes of each text's distinct runs of ``words`` words.

    A shorter text has its whole word sequence as the only one.
    """
    hashes, starts = word_hashes(texts)
    runs = np.zeros(max(0, len(hashes) - words + 1), np.uint64)
    for i in range(words):
        runs += hashes[i:i + len(runs)] * _FACTORS[i]
    runs = scrambled(runs)
    sets = []
    for begin, end in zip(starts[:-1], starts[1:]):
        if end - begin >= words:
            sets.append(np.unique(runs[begin:end - words + 1]))
        elif end > begin:
            whole = (hashes[begin:end] * _FACTORS[:end - begin]).sum(dtype=np.uint64) + np.uint64(end - begin)
            sets.append(scrambled(np.array([whole])))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets


class SizeBands:
    """Bands of set sizes in which linked sets meet."""

    def __init__(self, percent: int) -> None:
        self._percent = percent
        lows = [1]
        while lows[-1] < 1 << 40:
            lows.append(max(lows[-1] + 1, int(lows[-1] * 1.35)))
        self._lows = np.array(lows)

    def most_different(self, sizes: int | np.ndarray) -> int | np.ndarray:
        """Shingles in which two linked sets of so many together can differ."""
        return sizes * (100 - self._percent) // (100 + self._percent)

    def of(self, size: int) -> Iterator[int]:
        """The bands in which a set looks for partners.

        A pair meets in the band of its larger set.  A band whose sets must be
        equal to be linked is left out: equal sets are found before.
        """
        own = int(np.searchsorted(self._lows, size, side="right")) - 1
        for band in (own, own + 1):
            if band == own or 100 * size >= self._percent * self._lows[band]:
                if self.most_different(2 * (int(self._lows[band + 1]) - 1)):
                    yield band


def band_nodes(size: int, digest: int, bands: SizeBands) -> list[int]:
    """What stands for a set in each band where it looks for partners.

    Clusters are made band by band, so that passages which many texts share
    can't chain short texts to long ones.
    """
    numbers = np.array(list(bands.of(size)), dtype=np.uint64)
    own = np.array([digest]).view(np.uint64)
    return scrambled(own + (numbers + np.uint64(1)) * _FACTORS[57]).view(np.int64).tolist()


def _digest(shingles: np.ndarray, factor: np.uint64) -> int:
    """A number that stands for a whole set."""
    return int(scrambled(shingles * factor).sum(dtype=np.uint64).view(np.int64))


def sketch(shingles: np.ndarray) -> bytes:
    """Parity bits of a whole set, three to six for each shingle."""
    bits = max(64, 1 << (3 * len(shingles) - 1).bit_length())
    slots = (shingles >> np.uint64(20)) & np.uint64(bits - 1)
    return np.packbits((np.bincount(slots.astype(np.int64), minlength=bits) & 1).astype(np.uint8), bitorder="little").tobytes()


def folded(sketches: list[bytes]) -> np.ndarray:
    """Sketches as rows of equal length: the halves of longer ones are laid over each other."""
    width = min(map(len, sketches)) // 8
    return np.stack([np.bitwise_xor.reduce(np.frombuffer(s, np.uint64).reshape(-1, width), axis=0) for s in sketches])


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Few texts at a time, so that only these are turned into Python's own strings."""
    for batch in batches:
        for start in range(0, len(batch), TEXTS_AT_ONCE):
            yield batch.slice(start, TEXTS_AT_ONCE)


PROFILE = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("digest", pa.int64()),
                     ("nodes", pa.list_(pa.int64())), ("check", pa.int64()), ("sketch", pa.binary())])
DEALT = pa.schema([("part", pa.int64()), ("slice", pa.int64()), ("shingles", pa.binary()), ("owners", pa.binary()), ("times", pa.binary())])


def _profile(words: int, percent: int):
    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bands = SizeBands(percent)
        for rows in _slices(batches):
            sets = shingle_sets(rows["text"].to_pylist(), words)
            digests = [_digest(s, _FACTORS[60]) for s in sets]
            yield pa.RecordBatch.from_pydict({
                "doc_id": rows["doc_id"], "n_shingles": [len(s) for s in sets], "digest": digests,
                "nodes": [band_nodes(len(s), d, bands) if len(s) else [] for s, d in zip(sets, digests)],
                "check": [_digest(s, _FACTORS[61]) for s in sets],
                "sketch": [sketch(s) if len(s) else None for s in sets]}, PROFILE)

    return profile


def matched(keys: np.ndarray, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The same meetings of ``nodes`` on equal ``keys`` in fewer rows.

    Each key keeps one node.  The others meet that node on a key of the two,
    once for all the keys that they share.
    """
    order = np.argsort(keys, kind="stable")
    keys, nodes = keys[order], nodes[order]
    first = np.concatenate([[True], keys[1:] != keys[:-1]])[:len(keys)]
    kept = nodes[first]
    leader = kept[np.cumsum(first) - 1]
    apart = leader != nodes
    leader, other = leader[apart], nodes[apart]
    pair, at = np.unique(scrambled(leader * _FACTORS[58] + other * _FACTORS[59]), return_index=True)
    return np.concatenate([keys[first], pair, pair]), np.concatenate([kept, leader[at], other[at]])


def _deal(words: int, parts: int):
    def dealt(sets: dict[int, np.ndarray]) -> pa.RecordBatch:
        """A slice of sets: a row for each part of its shingles, and one with digests and sizes."""
        digests, sizes = np.array(list(sets)), np.array([len(s) for s in sets.values()])
        name = int(scrambled(digests.view(np.uint64) + np.arange(len(sets), dtype=np.uint64)).sum(dtype=np.uint64) >> np.uint64(1))
        shingles = np.concatenate(list(sets.values()))
        part = (((shingles >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)).astype(np.uint16)
        order = np.argsort(part, kind="stable")
        cuts = np.cumsum(np.bincount(part, minlength=parts))[:-1]
        values = np.split(shingles.astype(np.uint32)[order], cuts)
        owners = np.split(np.repeat(np.arange(len(sets), dtype=np.uint16), sizes)[order], cuts)
        return pa.RecordBatch.from_pydict({
            "part": [-1 - name, *range(parts)], "slice": [name] * (parts + 1), "shingles": [x.tobytes() for x in (digests, *values)],
            "owners": [x.tobytes() for x in (sizes, *owners)], "times": [None] * (parts + 1)}, DEALT)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets, held = {}, 0
        for batch in _slices(batches):
            for shingles in shingle_sets(batch["text"].to_pylist(), words):
                if len(shingles):
                    sets[_digest(shingles, _FACTORS[60])] = shingles
                    held += len(shingles)
                if held >= SLICE_SHINGLES or len(sets) >= SLICE_TEXTS:
                    yield dealt(sets)
                    sets, held = {}, 0
        if sets:
            yield dealt(sets)

    return deal


def _count(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    """The shingles of a part that occur several times, with how often; rows about slices pass."""
    if key[0] < 0:
        return rows
    values = [np.frombuffer(b, np.uint32) for b in rows["shingles"]]
    every = np.concatenate(values)
    order = np.argsort(every)
    ordered = every[order]
    runs = np.diff(np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1], [True]])))
    times = np.empty(len(every), np.uint16)
    times[order] = np.repeat(np.minimum(runs, 65_535), runs)
    found = []
    for value, owner, n in zip(values, rows["owners"], np.split(times, np.cumsum([len(v) for v in values])[:-1])):
        several = n > 1
        found.append([x[several].tobytes() for x in (value, np.frombuffer(owner, np.uint16), n)])
    return rows[["part", "slice"]].assign(**dict(zip(("shingles", "owners", "times"), map(list, zip(*found)))))


def _choose(percent: int):
    bands = SizeBands(percent)

    def choose(rows: pd.DataFrame) -> pd.DataFrame:
        """The rarest shingles of a slice's sets, as far as linked sets must share one of them."""
        about, rows = rows[rows["part"] < 0].iloc[0], rows[rows["part"] >= 0]
        digests, sizes = np.frombuffer(about["shingles"], np.int64), np.frombuffer(about["owners"], np.int64)
        values, owners, times = (np.frombuffer(b"".join(rows[c]), kind) for c, kind in
                                 (("shingles", np.uint32), ("owners", np.uint16), ("times", np.uint16)))
        part = np.repeat(rows["part"].to_numpy(np.uint64), rows["shingles"].str.len() // 4)
        shared, least = np.bincount(owners, minlength=len(sizes)), -(-percent * sizes // 100)
        likely = (shared >= least)[owners]
        values, owners, times, part = values[likely], owners[likely], times[likely], part[likely]
        shingles = (part << np.uint64(32)) | values
        order = np.lexsort((shingles, times, owners))
        shingles, owners = shingles[order], owners[order]
        # shingles that no other text has are the rarest, and come before those listed here
        place = np.arange(len(owners)) - np.searchsorted(owners, owners) + (sizes - shared)[owners]
        first = place <= (sizes - least)[owners]
        shingles, owners = shingles[first], owners[first]
        keys, nodes = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)]
        own, starts = np.unique(owners, return_index=True)
        for i, begin, end in zip(own, starts, [*starts[1:], len(owners)]):
            for band, node in zip(bands.of(int(sizes[i])), band_nodes(int(sizes[i]), int(digests[i]), bands)):
                keys.append(scrambled(shingles[begin:end] + np.array([band], np.uint64) * _FACTORS[63]))
                nodes.append(np.full(end - begin, node).view(np.uint64))
        key, node = matched(np.concatenate(keys), np.concatenate(nodes))
        return pd.DataFrame({"key": key.view(np.int64), "node": node.view(np.int64)})

    return choose


def meetings(texts: DataFrame, shingles: int, words: int, percent: int) -> DataFrame:
    """``key, node``: sets that share a key in a band may be linked.

    ``shingles`` is about how many the column ``text`` has in all.
    """
    parts = min(65_535, max(PARTS, shingles // PART_SHINGLES))
    dealt = "part long, slice long, shingles binary, owners binary, times binary"
    return (texts.select("text").mapInArrow(_deal(words, parts), dealt)
            .groupBy("part").applyInPandas(_count, dealt)
            .groupBy("slice").applyInPandas(_choose(percent), "key long, node long"))


def _compare_sketches(percent: int):
    bands = SizeBands(percent)

    def compare(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        """Links between sets of a tile whose sketches allow one; with two blocks, only those across."""
        rows = rows.sort_values(["block", "first_id"])
        ids, block, sizes = (rows[c].to_numpy() for c in ("first_id", "block", "n_shingles"))
        sketches, group, links = folded(rows["sketch"].to_list()), np.arange(len(ids)), []
        across = int(np.searchsorted(block, block[0], side="right")) if key[1] != key[2] else 0
        for i in range(across or len(ids)):
            start = max(i + 1, across)
            differ = np.bitwise_count(sketches[start:] ^ sketches[i]).sum(axis=1)
            for j in np.flatnonzero(differ <= bands.most_different(sizes[start:] + sizes[i])) + start:
                if group[i] != group[j]:
                    group[group == group[j]] = group[i]
                    links.append((ids[i], ids[j]))
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    return compare


def _tiles(clusters: DataFrame, blocks: Column, id_col: str) -> DataFrame:
    """Each row of a ``cluster`` once for every other block that its own ``block`` is compared with."""
    sizes = clusters.groupBy("cluster").agg((1 + F.floor(blocks)).cast("int").alias("blocks"))
    return (clusters.join(sizes, "cluster").withColumn("block", F.pmod(F.xxhash64(id_col), "blocks").cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other")).drop("other", "blocks"))


def _compare(words: int, percent: int):
    bands = SizeBands(percent)

    def compare(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        """Links that join the tile's texts; with two blocks, only those across."""
        rows = rows.sort_values("doc_id")
        sets = shingle_sets(rows["text"], words)
        ids, block = rows["doc_id"].to_numpy(), rows["block"].to_numpy()
        sizes = np.array([len(s) for s in sets])
        sketch = np.stack([np.packbits((np.bincount((s % np.uint64(CHECK_BITS)).astype(np.int64), minlength=CHECK_BITS)
                                        & 1).astype(np.uint8)).view(np.uint64) for s in sets])
        group = np.arange(len(ids))
        links = []
        for i in range(len(ids) - 1):
            others = np.flatnonzero(group[i + 1:] != group[i]) + i + 1
            if key[1] != key[2]:
                others = others[block[others] != block[i]]
            differ = np.bitwise_count(sketch[others] ^ sketch[i]).sum(axis=1)
            for j in others[differ <= bands.most_different(sizes[others] + sizes[i])]:
                if group[i] != group[j]:
                    common = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                    if 100 * common >= percent * (sizes[i] + sizes[j] - common):
                        group[group == group[j]] = group[i]
                        links.append((ids[i], ids[j]))
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    return compare


def near_duplicate_groups(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                          words: int = 3, percent: int = 90) -> DataFrame:
    """``doc_id, n_shingles, component_id``: one row per input row.

    Two texts are linked when ``100 * common >= percent * all`` holds for their
    sets of distinct ``words``-word shingles, white space and the case of A-Z
    aside.  ``component_id`` is the smallest id that a chain of links reaches.
    Texts that are null or without words have no shingles and no links; rows
    with the same id and words count as linked; a row without id has no group.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    profile = written(texts.mapInArrow(
        _profile(words, percent), "doc_id long, n_shingles long, digest long, nodes array<long>, check long, sketch binary"), "shingles")

    # texts with the same set: the smallest id stands for all
    same = ["digest", "check", "n_shingles"]
    usable = profile.filter("n_shingles > 0 and doc_id is not null")
    classes = written(usable.groupBy(same).agg(
        F.min("doc_id").alias("first_id"), F.min("nodes").alias("nodes"), F.min("sketch").alias("sketch")), "shingle-classes")
    member = usable.select("doc_id", *same).join(classes, same)

    # sets that share a rare shingle in a band belong to one cluster of that band
    before = F.lag("node").over(Window.partitionBy("key").orderBy("node"))
    total = profile.agg(F.coalesce(F.sum("n_shingles"), F.lit(0))).first()[0]
    met = (meetings(texts.filter("doc_id is not null"), total, words, percent)
           .select(F.col("node").alias("a"), before.alias("b")).filter("a != b"))
    clusters = written(connected_components(met, "clusters")
                       .join(classes.select("first_id", "n_shingles", "sketch", F.explode("nodes").alias("node")), "node")
                       .select("first_id", F.col("component").alias("cluster"), "n_shingles", "sketch"), "clusters")
    tiles = F.greatest((F.count("*") - 1) / SKETCH_TILE, F.sum(F.length("sketch")) / SKETCH_TILE_BYTES)
    alike = (_tiles(clusters, tiles, "first_id").groupBy("cluster", "low", "high")
             .applyInPandas(_compare_sketches(percent), "a long, b long"))

    # sets that their sketches leave together are compared in full
    likely = (connected_components(alike, "alike").join(classes.select(F.col("first_id").alias("node"), "n_shingles"), "node")
              .select(F.col("node").alias("doc_id"), F.col("component").alias("cluster"), "n_shingles"))
    tiles = F.greatest((F.count("*") - 1) / TILE, F.sum("n_shingles") / TILE_SHINGLES)
    candidates = written(_tiles(likely, tiles, "doc_id").drop("n_shingles"), "candidates")
    short = F.pmod(F.xxhash64("doc_id"), F.lit(SHORT_IDS)).alias("short")
    fetched = (texts.withColumn("short", short)
               .join(F.broadcast(candidates.select(short).distinct()), "short", "left_semi").drop("short"))
    links = (fetched.join(candidates, "doc_id").select("doc_id", "cluster", "block", "low", "high", "text")
             .groupBy("cluster", "low", "high").applyInPandas(_compare(words, percent), "a long, b long"))

    # an id with several texts links them
    several = member.groupBy("doc_id").agg(F.min("first_id").alias("a"), F.max("first_id").alias("last")).filter("a < last")
    repeated = member.join(several, "doc_id").select("a", F.col("first_id").alias("b"))
    groups = connected_components(links.unionByName(repeated), "near-duplicates")

    grouped = (classes.join(groups, classes["first_id"] == groups["node"], "left")
               .select(*same, F.coalesce("component", "first_id").alias("component_id")))
    return (profile.select("doc_id", *same).join(grouped, same, "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id")))


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group: the one with the smallest id.

    Texts are linked when their sets of five-word shingles have a similarity of
    0.8 or more.  Id and text together tell documents apart, so different texts
    with one id are judged each on its own.  Of rows with the same id and text one
    stays, the smallest by its other columns (maps aside).  Rows without an id come
    last in their group.
    """
    key = F.xxhash64("doc_id", "text")
    groups = near_duplicate_groups(docs.select(key.alias("doc_id"), "text"), words=5, percent=80)
    ids = docs.select(key.alias("key"), F.col("doc_id").alias("id"))
    first = (groups.select(F.col("doc_id").alias("key"), "component_id").distinct().join(ids.distinct(), "key")
             .groupBy("component_id").agg(F.min(F.struct(F.col("id").isNull(), "id", "key")).alias("first"))
             .select(F.col("first.key").alias("key")))
    rank = [F.col(f"`{name}`") for name, kind in docs.dtypes if name != "text" and "map<" not in kind and kind != "variant"]
    return (docs.select(key.alias("key"), F.struct("*").alias("row"), F.struct(*rank).alias("rank")).join(first, "key", "left_semi")
            .groupBy("key").agg(F.min_by("row", "rank").alias("row")).select("row.*"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate ``documents``."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))
