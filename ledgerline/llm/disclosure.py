"""Finding and hiding personal data, and words that give it away.

Mail addresses, IP addresses, card numbers and phone numbers are found by
pattern.  Then the whole corpus tells which other words disclose one of them: a
word that keeps standing next to the same address or number, and hardly anywhere
else, identifies it.  The gain in information is measured as pointwise mutual
information between the word and the entity, in bits.  Words over the thresholds
become spans like the others, and all spans are replaced by their kind.

Everything is built-in Spark SQL.  Positions are code points, end exclusive.

Defined cases: null text is read as empty text and stays null when hidden; spans
of different kinds may overlap, and the one that starts first hides the rest;
repeated copies of one passage count as one piece of evidence, and copies of one
text as one document.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.session import materialize

# Possessive repetition (++) gives the same matches as the plain one, as nothing
# that follows could use what it gives back, and needs no stack on long runs.
# A mail address starts a run of its characters, or right after the last match.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
CLUES = {"email": "@", "ip": ".", "card": "", "phone": "+"}  # a text without it holds none
SPAN = "struct<kind:string,start:int,end:int,value:string>"
WORD = r"[\p{L}\p{N}]{3,}"
CONTEXT_WORDS = 4


@dataclass(frozen=True)
class Limits:
    """When a word discloses an entity."""

    passages: int = 2  # different passages in which both stand close together
    share: float = 0.8  # of the documents with the word, those where it stands by the entity
    bits: float = 6.0  # information that the word gives about the entity


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Every second digit from the right is doubled, and its own digits added."""
    places = F.sequence(F.lit(1), F.length(digits))

    def value(i: Column) -> Column:
        digit = F.substring(F.reverse(digits), i, F.lit(1)).cast("int")
        return F.when(i % 2 == 1, digit).when(digit < 5, digit * 2).otherwise(digit * 2 - 9)

    return F.aggregate(places, F.lit(0), lambda total, i: total + value(i)) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    count = F.length(_digits(value))
    if kind == "ip":
        part = F.regexp_replace(value, r"(^|\.)0+(?=[0-9])", "$1")
        return F.forall(F.split(part, r"\."), lambda p: (F.length(p) <= 3) & (p.cast("int") <= 255))
    if kind == "card":
        return F.when(count.between(16, 19), _luhn(_digits(value))).otherwise(False)
    return count.between(8, 15) if kind == "phone" else F.lit(True)


def located(text: Column, pattern: Column, kind: str) -> Column:
    """All matches with their positions: what stands between matches tells how far
    each is from the start."""
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    gaps = F.split(text, pattern, -1)

    def step(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["gap"])
        end = start + F.length(pair["value"])
        span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), pair["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    pairs = F.zip_with(found, F.slice(gaps, F.lit(1), F.size(found)), lambda value, gap: F.struct(value.alias("value"), gap.alias("gap")))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans"))
    return F.when(F.size(found) > 0, F.aggregate(pairs, start, step, lambda state: state["spans"])).otherwise(start["spans"])


def personal_spans(text: Column, kind: str) -> Column:
    """Spans of one kind whose value passes its check."""
    spans = F.filter(located(text, F.lit(PATTERNS[kind]), kind), lambda s: _valid(kind, s["value"]))
    holds = F.contains(text, F.lit(CLUES[kind])) if CLUES[kind] else text.rlike("[0-9]")
    return F.when(holds, spans).otherwise(F.array().cast(f"array<{SPAN}>"))


def disclosing_words(found: DataFrame, limits: Limits) -> DataFrame:
    """``word``: those that disclose some entity.  ``found`` has ``text`` and ``base``."""
    texts = found.select(F.coalesce("text", F.lit("")).alias("text"), "base").withColumn("digest", F.md5("text"))
    entity = texts.where(F.size("base") > 0).select("digest", "text", F.explode("base").alias("span")).select(
        "digest",
        F.concat_ws(":", "span.kind", F.lower("span.value")).alias("entity"),
        F.substring(F.col("text"), F.greatest(F.col("span.start") - 79, F.lit(1)), F.least(F.col("span.start"), F.lit(80))).alias("before"),
        F.substring(F.col("text"), F.col("span.end") + 1, F.lit(80)).alias("after"),
    )
    words = lambda side: F.regexp_extract_all(F.lower(side), F.lit(WORD), F.lit(0))
    near = F.concat(F.slice(F.reverse(words("before")), 1, CONTEXT_WORDS), F.slice(words("after"), 1, CONTEXT_WORDS))
    # Copies of one text count once, here and in all counts of documents below.
    mentions = materialize(entity.select("digest", "entity", near.alias("words")).distinct(), "mentions")
    # Equal surroundings are copies of one passage.
    passages = mentions.select("entity", "words").distinct()
    pairs = passages.select("entity", F.explode(F.array_distinct("words")).alias("word")).groupBy("entity", "word").agg(F.count("*").alias("passages"))
    beside = mentions.select("digest", "entity", F.explode("words").alias("word"))
    together = beside.groupBy("entity", "word").agg(F.countDistinct("digest").alias("together"))
    # A word stands in no fewer documents than it does beside all entities, which
    # rules out common words before the whole corpus is counted.
    least = beside.groupBy("word").agg(F.countDistinct("digest").alias("least"))
    pairs = pairs.where(F.col("passages") >= limits.passages).join(together, ["entity", "word"]).join(least, "word")
    pairs = materialize(pairs.where(F.col("together") / F.col("least") >= limits.share).select("entity", "word", "together"), "disclosure-pairs")
    if pairs.isEmpty():
        return pairs.select("word")
    often = mentions.groupBy("entity").agg(F.countDistinct("digest").alias("entity_documents"))
    each = texts.select("digest", F.explode(F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(WORD), F.lit(0)))).alias("word"))
    counts = each.join(pairs.select("word").distinct(), "word", "left_semi").groupBy("word").agg(F.countDistinct("digest").alias("documents"))
    total = texts.select("digest").distinct().count()
    share = F.col("together") / F.col("documents")
    bits = F.log2(share * total / F.col("entity_documents"))
    return pairs.join(often, "entity").join(counts, "word").where((share >= limits.share) & (bits >= limits.bits)).select("word").distinct()


def find_personal_data(df: DataFrame, text: str = "text", limits: Limits = Limits()) -> DataFrame:
    """Add ``base``, the spans found by pattern (by kind, then start), and
    ``spans``, these and the disclosing words (kind ``term``)."""
    whole = F.coalesce(F.col(text), F.lit(""))
    found = df.withColumn("base", F.concat(*[personal_spans(whole, kind) for kind in PATTERNS]))
    telling = materialize(disclosing_words(found.select(F.col(text).alias("text"), "base"), limits), "disclosing-words")
    none = F.array().cast(f"array<{SPAN}>")
    if telling.isEmpty():
        return found.withColumn("spans", F.col("base"))
    # Texts meet the words they hold by a digest; only those texts are read again.
    digest = F.md5(whole)
    held = df.select(digest.alias("_digest"), F.explode(F.array_distinct(F.regexp_extract_all(F.lower(whole), F.lit(WORD), F.lit(0)))).alias("word"))
    held = held.join(telling, "word").groupBy("_digest").agg(F.array_sort(F.collect_set("word")).alias("_telling"))
    pattern = F.concat(F.lit(r"(?iu)(?<![\p{L}\p{N}])(?:"), F.array_join("_telling", "|"), F.lit(r")(?![\p{L}\p{N}])"))
    terms = F.when(F.col("_telling").isNotNull(), located(whole, pattern, "term")).otherwise(none)
    outside = F.filter(terms, lambda t: ~F.exists("base", lambda b: (t["start"] < b["end"]) & (b["start"] < t["end"])))
    joined = found.withColumn("_digest", digest).join(held, "_digest", "left")
    return joined.withColumn("spans", F.concat("base", outside)).drop("_digest", "_telling")


def hide(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in angle brackets."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))

    def step(state: Column, span: Column) -> Column:
        piece = F.concat(F.substring(text, state["at"] + 1, span["start"] - state["at"]), F.lit("<"), span["kind"], F.lit(">"))
        skip = span["start"] < state["at"]
        return F.struct(
            F.greatest(state["at"], span["end"]).alias("at"),
            F.when(skip, state["parts"]).otherwise(F.concat(state["parts"], F.array(piece))).alias("parts"),
        )

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    done = F.aggregate(ordered, start, step, lambda s: F.concat(F.array_join(s["parts"], ""), F.substring(text, s["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, done).otherwise(text)


def span_list(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
