"""Mix sources to target weights with a low-discrepancy schedule.

Each source's documents are shuffled and laid end to end, again and again, and
the resulting stream is cut into blocks of equal word counts.  The mix is a
sequence of slots.  Slot ``i`` has the point ``frac(i * golden ratio)``, which
falls into one source's stretch of the cumulative weights, so any run of slots
holds every source close to its share.  The n-th slot of a source takes its n-th
block, until the source has given its target.

Sums along a source and ranks of slots are taken in two levels (within chunks of
bounded size, then over chunks), so a source with a third of all documents is
spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from activity_metrics.sources.tables import read_table
from activity_metrics.workspace import written

GOLDEN = 0.6180339887498949
BLOCK_WORDS = 1024
CHUNK = 8192
GRID = 4096


def word_count(text: str = "text") -> Column:
    """Number of words (runs without white space) of a text; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most_repeats: int = 3) -> DataFrame:
    """One row per source with the words it has and the words it should give.

    ``sizes`` has ``source`` and ``size``.  Sources in code point order, null
    last, get ``weights`` in turn and share the words of all sources by them.  A
    target stops at ``most_repeats`` times what its source has, and the rest is
    shared again among the others.  ``low`` and ``high`` bound each source's
    stretch of the cumulative targets, scaled to 1.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("source_rows"))
    order = Window.orderBy(F.asc_nulls_last("source"))
    turn = F.element_at(F.array(*map(F.lit, weights)), (F.col("source_id") % len(weights) + 1).cast("int"))
    sources = (totals.withColumn("source_id", F.row_number().over(order) - 1).withColumn("weight", turn)
               .withColumn("most", F.col("source_size") * most_repeats)
               .withColumn("fills_at", F.col("most") / F.col("weight")))
    # by the share per unit of weight at which each source is full: those before
    # a row are full, and the row is if an equal share of the rest exceeds it
    filling = Window.orderBy("fills_at", "source_id")
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    rest = filling.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0))
    sources = sources.withColumn("level", left / F.sum("weight").over(rest))
    level = F.min(F.when(F.col("fills_at") >= F.col("level"), F.struct("fills_at", "level"))).over(everything)["level"]
    sources = sources.withColumn(
        "target", F.least(F.col("most").cast("double"), F.coalesce(F.col("weight") * level, F.col("most").cast("double"))))
    running = F.sum("target").over(Window.orderBy("source_id"))
    whole = F.greatest(F.sum("target").over(everything), F.lit(1.0))
    return sources.select(
        "source", "source_id", "source_size", "source_rows", "target", F.round("target").cast("long").alias("words"),
        ((running - F.col("target")) / whole).alias("low"), (running / whole).alias("high"))


def schedule(spark: SparkSession, sources: DataFrame, slots: int) -> DataFrame:
    """``source_id, block, slot``: which slot of the mix takes a source's n-th block."""
    points = (spark.range(slots).withColumnRenamed("id", "slot")
              .withColumn("point", (F.col("slot") + 1) * GOLDEN % 1.0)
              .withColumn("cell", F.floor(F.col("point") * GRID).cast("int")))
    cells = F.sequence(F.floor(F.col("low") * GRID).cast("int"), F.floor(F.col("high") * GRID).cast("int"))
    stretches = sources.select("source_id", "low", "high", F.explode(cells).alias("cell"))
    drawn = (points.join(stretches, "cell").filter("point >= low and point < high")
             .select("source_id", "slot", F.floor(F.col("slot") / (8 * CHUNK)).alias("chunk")))
    chunks = drawn.groupBy("source_id", "chunk").count()
    before = Window.partitionBy("source_id").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.select("source_id", "chunk", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("earlier"))
    rank = F.row_number().over(Window.partitionBy("source_id", "chunk").orderBy("slot")) - 1
    return (drawn.withColumn("rank", rank).join(chunks, ["source_id", "chunk"])
            .select("source_id", (F.col("rank") + F.col("earlier")).alias("block"), "slot"))


def laid_end_to_end(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """``rows`` (``row, doc_id, source, size``) with the word of their source's
    shuffled stream at which they begin (``start``) and a key of their own."""
    mixed = F.pmod(F.xxhash64("doc_id", F.lit("mix")), F.lit(1 << 30))
    chunk = F.floor(mixed / float(1 << 30) * (1 + F.floor(F.col("source_rows") / CHUNK)))
    placed = (rows.join(sources, rows["source"].eqNullSafe(sources["source"])).drop("source")
              .withColumn("chunk", chunk).withColumn("mixed", mixed))
    chunks = placed.groupBy("source_id", "chunk").agg(F.sum("size").alias("chunk_size"))
    before = Window.partitionBy("source_id").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.select("source_id", "chunk", F.coalesce(F.sum("chunk_size").over(before), F.lit(0)).alias("earlier"))
    within = Window.partitionBy("source_id", "chunk").orderBy("mixed", "doc_id", "size")
    return (placed.withColumn("place", F.row_number().over(within))
            .withColumn("until", F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, 0)))
            .join(chunks, ["source_id", "chunk"])
            .withColumn("start", F.col("earlier") + F.col("until") - F.col("size")))


def mix_sources(docs: DataFrame, *, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text",
                keep_rows: bool = False, weights: tuple[int, ...] = (1, 2, 3), most_repeats: int = 3) -> DataFrame:
    """Each document's part in the mix, one row per pass over it.

    Gives ``doc_id, size, source_size, target, pass, taken, slot``: the mix takes
    ``taken`` words from the document's beginning in its ``pass``-th reading,
    from ``slot`` on.  Documents that the mix doesn't reach, and those without
    words or text, have one row with ``taken`` 0 and no slot.  With
    ``keep_rows`` the input row comes along as ``row``.  Every row counts,
    repeated ones too; null ids and null sources are values like any other.
    """
    spark = docs.sparkSession
    columns = [F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"), word_count(text_col).alias("size")]
    if keep_rows:
        rows = docs.select(F.struct("*").alias("row"), *columns)
        sizes = written(docs.select(*columns[1:]), "mix-sizes")
    else:
        rows = sizes = written(docs.select(*columns), "mix-sizes")
    sources = written(source_targets(sizes, weights, most_repeats), "mix-sources")
    slots = sources.agg(F.sum(F.ceil(F.col("words") / BLOCK_WORDS))).first()[0] or 0

    passes = F.explode(F.sequence(F.lit(0), F.lit(most_repeats)))
    read = laid_end_to_end(rows, sources).withColumn("pass", passes)
    begins = F.col("start") + F.col("pass") * F.col("source_size")
    taken = F.greatest(F.lit(0), F.least(F.col("size"), F.col("words") - begins))
    read = (read.withColumn("taken", taken).filter("taken > 0 or pass = 0")
            .withColumn("block", F.when(F.col("taken") > 0, F.floor(begins / BLOCK_WORDS))))
    # the schedule may end a few blocks before a source has given its target;
    # those come last
    plan = schedule(spark, sources, slots)
    late = F.when(F.col("block").isNotNull(), F.col("block") + slots)
    return (read.join(plan, ["source_id", "block"], "left")
            .select(*(["row"] if keep_rows else []), "doc_id", "size", "source_size", "target", "pass",
                    F.col("taken").cast("long").alias("taken"), F.coalesce("slot", late).alias("slot"),
                    "source_id", "chunk", "place"))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix itself: rows of ``docs`` in the order of their slots.

    A document that is read several times has as many rows.  All are whole: a
    source may exceed its target by a part of the last document taken from it.
    """
    parts = mix_sources(docs, keep_rows=True).filter("taken > 0")
    changed = {"n_chars": F.length("row.text").cast("long")}
    ordered = parts.repartitionByRange("slot", "source_id", "place").sortWithinPartitions("slot", "source_id", "place")
    return ordered.select(*(changed.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix of all ``documents`` takes from each."""
    parts = mix_sources(read_table(spark, data_dir, "documents"))
    return (parts.groupBy("source_id", "chunk", "place", "doc_id", "size", "source_size", "target")
            .agg(F.sum("taken").alias("taken"))
            .select("doc_id", "size", "source_size", "target", "taken"))


def first_words(text: Column, words: Column) -> Column:
    """The text up to the end of its ``words``-th word."""
    pattern = F.concat(F.lit(r"^(?:[\x20\x09-\x0D]*+[^\x20\x09-\x0D]++){"), words.cast("string"), F.lit("}+"))
    return F.call_function("regexp_extract", text, pattern, F.lit(0))
