"""Personal data in text: patterns of well-known identifiers, and more found by context.

E-mail addresses, IP addresses, card and phone numbers are recognised by their
form, and secrets by the name they are assigned to.  They are the seeds of a
bootstrap: the words next to them become lexical patterns, a pattern is trusted as far as the identifiers it surrounds are known,
and an unknown identifier is trusted as far as its patterns are.  After a few
rounds over this graph, identifiers in trusted contexts are reported as well.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from activity_metrics.sources.tables import read_table
from activity_metrics.workspace import written

# Each pattern finds what a left-to-right search for the plain form in the
# comment finds, but starts only where such a match can start and never tries a
# shorter repetition, so long runs take linear time.
PATTERNS = {
    # [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    # [0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    # [0-9]([\x20-]?[0-9])+ with 12 to 19 digits
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){11,18}+(?![\x20-]?[0-9])",
    # \+[0-9][\x20().0-9-]+[0-9]
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = list(PATTERNS)
# What is assigned to a name such as `token` or `api_key`: eight characters or more, one of them a digit.
SECRET_NAME = r"(?i:token|secret|passw(?:or)?d|api[_-]?key|access[_-]?key)[\"']?\x20?[:=]\x20?[\"']?"
SECRET = SECRET_NAME + r"(?=[^\s\"',;0-9]*+[0-9])[^\s\"',;]{8,}+"
# Kinds by rank: those known by form, and the two that are added to them.
ALL_KINDS = [*KINDS, "secret", "context"]
# What looks like an identifier: a word with an @ or six digits, or as many in groups of two or more.
IDENTIFIER = (r"(?<![^\x20\x09-\x0D])(?:(?=(?:\x20?[0-9]){6})[0-9]{2,}+(?:\x20[0-9]{2,}+)++"
              r"|[^\x20\x09-\x0D@]*+@|(?:[^\x20\x09-\x0D0-9]*+[0-9]){6})[^\x20\x09-\x0D]*+")


def located(text: Column, pattern: str) -> Column:
    """All matches in order: ``start`` and ``end`` in code points, ``value``, and
    the text ``before`` and ``after`` up to the neighbouring matches."""
    between, found = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    lengths = F.zip_with(found, F.slice(between, F.lit(1), F.size(found)), lambda value, before: F.struct(
        F.length(before).alias("before"), F.length(value).alias("own")))

    # the running position is kept as text: appending to an array would copy it
    # element by element for every match
    def step(state: Column, match: Column) -> Column:
        start = state["at"] + match["before"]
        return F.struct((start + match["own"]).alias("at"), F.concat(state["starts"], start, F.lit(" ")).alias("starts"))

    starts = F.split(F.aggregate(lengths, F.struct(F.lit(0).alias("at"), F.lit("").alias("starts")), step)["starts"], " ")
    matches = F.zip_with(found, F.slice(starts, F.lit(1), F.size(found)), lambda value, start: F.struct(
        start.cast("int").alias("start"), (start.cast("int") + F.length(value)).alias("end"), value.alias("value")))
    none = F.expr("cast(array() as array<struct<start:int,end:int,value:string>>)")
    return F.when(F.regexp_like(text, F.lit(pattern)), matches).otherwise(none)


def passes_luhn(digits: Column) -> Column:
    """Whether a string of digits has a valid check digit."""
    places = F.sequence(F.lit(1), F.length(digits))

    def worth(i: Column) -> Column:
        digit = F.substring(F.reverse(digits), i, F.lit(1)).cast("int")
        return F.when(i % 2 == 1, digit).otherwise(digit * 2 - F.when(digit > 4, 9).otherwise(0))

    return F.aggregate(places, F.lit(0), lambda total, i: total + worth(i)) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        part = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
        return value.rlike(rf"^{part}(?:\.{part}){{3}}$")
    if kind == "card":
        return passes_luhn(digits)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def known_identifiers(text: Column) -> Column:
    """The spans of all four kinds by start, then kind (``rank``)."""
    spans = []
    for rank, kind in enumerate(KINDS):
        valid = F.filter(located(text, PATTERNS[kind]), lambda m: _valid(kind, m["value"]))
        spans.append(F.transform(valid, lambda m: F.struct(
            m["start"].alias("start"), F.lit(rank).alias("rank"), m["end"].alias("end"))))
    return F.sort_array(F.concat(*spans))


def labelled_secrets(text: Column) -> Column:
    """The spans of values that are assigned to the name of a secret."""
    def value(m: Column) -> Column:
        name = F.length(F.regexp_extract(m["value"], f"^{SECRET_NAME}", 0))
        return F.struct((m["start"] + name).alias("start"), F.lit(ALL_KINDS.index("secret")).alias("rank"), m["end"].alias("end"))

    return F.transform(located(text, SECRET), value)


def _candidates(text: Column) -> Column:
    """The spans of words and groups of digits that look like identifiers, without punctuation around them."""
    def stripped(m: Column) -> Column:
        start = m["start"] + F.length(F.regexp_extract(m["value"], r"^[\"'(\[<{]*+", 0))
        value = F.regexp_extract(m["value"], r"^[\"'(\[<{]*+(.*?)[\"')\]>}.,;:!?]*$", 1)
        return F.struct(start.alias("start"), (start + F.length(value)).alias("end"))

    return F.filter(F.transform(located(text, IDENTIFIER), stripped), lambda m: m["start"] < m["end"])


def _in_context(text: Column, spans: Column, known: bool) -> Column:
    """The ``value`` of each span and the words to its left and right.

    Of a neighbouring word, the 40 characters nearest to the span count.
    """
    word = lambda part, form: F.lower(F.regexp_extract(part, form, 1))

    def item(m: Column) -> Column:
        left = F.substring(text, F.greatest(m["start"] - 39, F.lit(1)), F.least(m["start"], F.lit(40)))
        right = F.substring(text, m["end"] + 1, F.lit(40))
        return F.struct(m["start"].alias("start"), m["end"].alias("end"),
                        F.substring(text, m["start"] + 1, m["end"] - m["start"]).alias("value"),
                        word(left, r"([^\s\"'(\[<{]+)[\s\"'(\[<{]*$").alias("left"), word(right, r"^[\"')\]>}.,;:!?]*\s*(\S+)").alias("right"),
                        F.lit(known).alias("known"))

    return F.transform(spans, item)


def trusted_by_context(items: DataFrame, *, rounds: int = 3, least_support: int = 5,
                       least_trust: float = 0.9) -> DataFrame:
    """Rows of ``items`` that aren't ``known`` but stand in trusted contexts.

    ``items`` has ``item`` (a key), ``value``, ``left``, ``right`` and ``known``.
    A pattern is a word on one side, or the words on both; its trust is the mean
    trust of the distinct identifiers it surrounds, of which at least
    ``least_support`` must be trusted.  An unknown identifier has the trust of
    its best pattern.
    """
    sides = F.array(F.concat(F.lit("l "), "left"), F.concat(F.lit("r "), "right"),
                    F.concat(F.lit("b "), "left", F.lit(" "), "right"))
    graph = written(items.select("value", "known", F.explode(sides).alias("pattern")).groupBy("value", "pattern")
                    .agg(F.max("known").alias("known")), "pii-graph")
    trust = F.when(F.col("known"), 1.0)
    scored = graph.withColumn("trust", trust.otherwise(0.0))
    for _ in range(rounds):
        patterns = (scored.groupBy("pattern")
                    .agg(F.avg("trust").alias("pattern_trust"), F.sum((F.col("trust") >= least_trust).cast("int")).alias("support"))
                    .filter(F.col("support") >= least_support).select("pattern", "pattern_trust"))
        values = graph.filter("not known").join(patterns, "pattern").groupBy("value").agg(F.max("pattern_trust").alias("best"))
        scored = written(graph.join(values, "value", "left")
                         .withColumn("trust", trust.otherwise(F.coalesce("best", F.lit(0.0)))).drop("best"), "pii-trust")
    found = scored.filter(~F.col("known") & (F.col("trust") >= least_trust)).select("value").distinct()
    return items.filter("not known").join(found, "value", "left_semi")


def find_personal_data(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                       keep_rows: bool = False) -> DataFrame:
    """``doc_id, known, found``: spans of each row's whole text.

    ``known`` has the identifiers recognised by form, ``found`` those, secrets
    assigned to a telling name and what is trusted by context.  A span has
    ``start`` and ``end`` in code points (end exclusive) and ``rank``, the place
    of its kind in ``ALL_KINDS``.  Null and empty texts have none.  Every input row gives one
    row; ``keep_rows`` adds it as ``row``.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    row = [F.struct("*").alias("row")] if keep_rows else []
    read = docs.select(*row, F.col(id_col).alias("doc_id"), text.alias("text"), known_identifiers(text).alias("known"),
                       labelled_secrets(text).alias("secrets"), _candidates(text).alias("candidates"))
    seeds = F.concat("known", "secrets")
    unknown = F.filter("candidates", lambda c: ~F.exists(seeds, lambda s: (s["start"] < c["end"]) & (s["end"] > c["start"])))
    items = F.concat(_in_context(F.col("text"), seeds, True), _in_context(F.col("text"), unknown, False))
    read = written(read.select(*(["row"] if keep_rows else []), "doc_id", "known", "secrets", items.alias("items"),
                               F.monotonically_increasing_id().alias("place")), "pii-spans")
    items = read.select("place", F.explode("items").alias("i")).select("place", "i.*")
    span = F.struct("start", F.lit(ALL_KINDS.index("context")).alias("rank"), "end")
    more = trusted_by_context(items).groupBy("place").agg(F.collect_list(span).alias("more"))
    found = F.sort_array(F.when(F.col("more").isNull(), seeds).otherwise(F.concat(seeds, "more")))
    return read.join(more, "place", "left").select(*(["row"] if keep_rows else []), "doc_id", "known", found.alias("found"))


def as_text(spans: str) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, ALL_KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(names, s["rank"] + 1), s["start"], s["end"])), ",")


def masked(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets."""
    names = F.array(*(F.lit(f"[{k.upper()}]") for k in ALL_KINDS))

    def step(state: Column, span: Column) -> Column:
        before = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        out = F.concat(state["out"], before, F.element_at(names, span["rank"] + 1))
        inside = span["start"] < state["at"]  # part of what was replaced already
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), F.when(inside, state["out"]).otherwise(out).alias("out"))

    end = F.aggregate(spans, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), step)
    return F.when(F.size(spans) > 0, F.concat(end["out"], F.substring(text, end["at"] + 1, F.length(text)))).otherwise(text)


def without_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with every identifier in ``text`` masked and ``n_chars`` to match."""
    text = masked(F.col("row.text"), F.col("found"))
    found = find_personal_data(docs, keep_rows=True).withColumn("clean", text)
    changed = {"text": F.col("clean"), "n_chars": F.length("clean").cast("long")}
    return found.select(*(changed.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every text of ``documents``."""
    found = find_personal_data(read_table(spark, data_dir, "documents"))
    counts = [F.size(F.filter("known", lambda s: s["rank"] == rank)).cast("long").alias(f"n_{kind}")
              for rank, kind in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(as_text("known"), 256).alias("base_sha256"), as_text("found").alias("spans"),
                        F.size("found").cast("long").alias("n_spans"))
