"""Finding and sanitising personal data in a corpus."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelmart.llm.lineage import keep_result
from panelmart.llm.words import document_key, words
from panelmart.sources.tables import read_table


class Kind(NamedTuple):
    name: str
    pattern: str
    sign: str  # a text without this substring holds none


# Kinds in the order in which spans that start together are listed.  Possessive quantifiers and the look-behinds
# accept the same matches as plain ones, in time linear in the text.
KINDS = [
    Kind("email", r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@"),
    Kind("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", "."),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", ""),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", "+"),
]
# Words, and addresses as one piece so that the words inside them are passed over.
SPOKEN = (
    r"(?<![A-Za-z0-9._%+-])(?:[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)++"
    r"|[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]++"
)
BYTE = r"0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"


def passes_luhn(digits: Column) -> Column:
    """Whether a digit string's check digit is right."""
    numbers = F.reverse(F.filter(F.split(digits, ""), lambda d: d != "").cast("array<int>"))
    doubled = F.transform(numbers, lambda d, i: F.when(i % 2 == 0, d).when(d > 4, d * 2 - 9).otherwise(d * 2))
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + d) % 10 == 0


def is_personal(kind: Column, value: Column) -> Column:
    """Whether a match of a kind's pattern is one of that kind."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    return (
        F.when(kind == "ip", value.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$"))
        .when(kind == "card", F.length(digits).between(14, 19) & passes_luhn(digits))
        .when(kind == "phone", F.length(digits).between(10, 15))
        .otherwise(True)
    )


def located(found: DataFrame, by: Sequence[str]) -> DataFrame:
    """Every match of a pattern with its place: (``by``..., kind, value, before, start, end), in code points, end exclusive.

    ``found`` has arrays of the matches, (value, kind), and of the gaps around
    them.  A match stands where the matches and gaps before it end; ``before``
    is the gap just before it.
    """
    pieces = found.where(F.size("matches") > 0).select(*by, F.posexplode(F.arrays_zip("matches", "gaps")))
    pieces = pieces.where(F.col("col.matches").isNotNull()).select(*by, "pos", "col.matches.*", F.col("col.gaps").alias("before"))
    # The same text under the same id may come in several rows; its matches then share their places.
    pieces = pieces.dropDuplicates([*by, "pos"])
    end = F.sum(F.length("before") + F.length("value")).over(Window.partitionBy(*by).orderBy("pos"))
    return pieces.withColumn("end", end).withColumn("start", F.col("end") - F.length("value")).drop("pos")


def matches_of(kind: Kind) -> Column:
    """All matches of a kind's pattern in ``text``; null where the text can hold none."""
    return F.regexp_extract_all(F.when(F.contains("text", F.lit(kind.sign)), F.col("text")), F.lit(kind.pattern), F.lit(0))


def personal_spans(docs: DataFrame) -> DataFrame:
    """Every piece of personal data: (key, rank, kind, value, start, end); ``rank`` orders kinds."""
    def found(rank: int, kind: Kind) -> Column:
        return F.struct(
            F.lit(rank).alias("rank"),
            F.transform(matches_of(kind), lambda v: F.struct(v.alias("value"), F.lit(kind.name).alias("kind"))).alias("matches"),
            F.split(F.when(F.contains("text", F.lit(kind.sign)), F.col("text")), kind.pattern, -1).alias("gaps"),
        )

    searched = docs.select(document_key().alias("key"), F.explode(F.array(*[found(i, k) for i, k in enumerate(KINDS)])).alias("in"))
    return located(searched.select("key", "in.*"), ["key", "rank"]).drop("before").where(is_personal(F.col("kind"), F.col("value")))


def texts_with_data(docs: DataFrame) -> DataFrame:
    """The texts that hold personal data, as (key, text), each once."""
    held = [F.exists(matches_of(k), lambda v: is_personal(F.lit(k.name), v)) for k in KINDS]
    return docs.where(reduce(or_, held)).select(document_key().alias("key"), "text").dropDuplicates(["key"])


def spoken_terms(texts: DataFrame) -> DataFrame:
    """The words of each text in lower case, as (key, term, places, is_name), without those with digits or under three letters.

    A name is written with a capital wherever it stands, at least once within a
    sentence.
    """
    pieces = F.transform(F.regexp_extract_all("text", F.lit(SPOKEN), F.lit(0)), lambda v: F.struct(v.alias("value")))
    spoken = located(texts.select("key", pieces.alias("matches"), F.split("text", SPOKEN, -1).alias("gaps")), ["key"])
    spoken = spoken.withColumn("term", F.lower("value")).where(F.col("term").rlike("^[^0-9@]{3,}$"))
    initial = F.substring("value", 1, 1)
    opens = (F.col("start") == F.length("before")) | F.col("before").rlike(r"[.!?:\n]")
    return spoken.groupBy("key", "term").agg(
        F.collect_list(F.struct("start", "end")).alias("places"),
        (F.every(initial != F.lower(initial)) & F.some(~opens)).alias("is_name"),
    )


def revealing_terms(docs: DataFrame, spans: DataFrame, generalise: float, remove: float) -> DataFrame:
    """Words that give away personal data of their document, as spans of kind ``generalise`` or ``remove``.

    The information that a term t carries about an entity e is
    log2(p(t, e) / (p(t) p(e))), over whole documents; the entity itself has
    log2(1 / p(e)).  A term that discloses at least the share ``remove`` of that
    is to be removed, from ``generalise`` on it is to be generalised, wherever
    it stands in a document with the entity.  Words with digits and those
    under three letters are left out.

    p(e | t) is estimated as if one more document with t held e as often as any
    document does.  So a term seen once with an entity is judged too, but
    with more caution than one that keeps occurring with it.  As any rare word
    may stand beside an entity once, one that does so in a single text must
    also be written as a name.
    """
    held = spans.select("key", F.struct("kind", "value").alias("entity")).distinct()
    # Entities of the same documents are disclosed alike, so they are judged as one.
    alike = held.groupBy("entity").agg(F.count("key").alias("n_entity"), F.bit_xor(F.xxhash64("key")).alias("holders"))
    entities = held.join(alike, "entity").select("key", "n_entity", "holders").distinct()

    terms = spoken_terms(keep_result(texts_with_data(docs)))
    spread = docs.select(F.explode(F.array_distinct(words(F.lower("text")))).alias("term"))
    spread = spread.groupBy("term").agg(F.count(F.lit(1)).alias("n_term"))
    pair = ["term", "n_entity", "holders"]
    text = F.col("key.text_hash")
    met = terms.join(entities.where("n_entity > 1"), "key").groupBy(*pair).agg(
        F.count(F.lit(1)).alias("n_both"), (F.min(text) != F.max(text)).alias("in_texts")
    )

    total = F.lit(float(docs.count()))
    chance = F.col("n_entity") / total
    # Even a term that stands with every occurrence of the entity discloses too little if it is more frequent than this.
    most = (total + 1) * F.pow(chance, F.lit(generalise)) * (1 + 1e-9)
    pairs = terms.join(spread, "term").join(entities, "key").where(F.col("n_term") + 1 <= most).join(met, pair, "left")
    pairs = pairs.where(F.col("is_name") | F.col("in_texts"))
    shared_bits = F.log2((F.coalesce("n_both", F.lit(1)) + chance) / (F.col("n_term") + 1) / chance)
    disclosed = F.when(chance < 1, shared_bits / -F.log2(chance)).otherwise(F.lit(0.0))
    told = pairs.groupBy("key", "term").agg(F.max(disclosed).alias("disclosed"), F.any_value("places").alias("places"))
    kind = F.when(F.col("disclosed") >= remove, "remove").otherwise("generalise").alias("kind")
    told = told.where(F.col("disclosed") >= generalise).select("key", kind, F.inline("places"))
    return told.withColumn("rank", F.lit(len(KINDS)))


def find_personal_data(
    docs: DataFrame, keep: Sequence[str] = ("doc_id",), generalise: float = 0.8, remove: float = 0.95
) -> DataFrame:
    """Personal data of every row and the words that reveal it, as (doc, spans).

    ``doc`` is a struct of the columns named in ``keep``.  ``spans`` is an array
    of (start, rank, end, kind) in that order; places count code points from 0,
    the end is exclusive.  Kinds are those of ``KINDS``, and ``generalise`` and
    ``remove`` for other words by how much they disclose (see
    ``revealing_terms``).

    Null and empty texts have no spans.  Repeated rows each get the same spans.
    Spans of different kinds may overlap.
    """
    spans = keep_result(personal_spans(docs))
    place = F.struct("start", "rank", "end", "kind")
    every = spans.select("key", place.alias("span")).unionByName(
        revealing_terms(docs, spans, generalise, remove).select("key", place.alias("span"))
    )
    listed = every.groupBy("key").agg(F.array_sort(F.collect_set("span")).alias("spans"))
    named = docs.select(F.struct(*keep).alias("doc"), document_key().alias("key"))
    return named.join(listed, "key", "left").select("doc", F.coalesce("spans", F.array()).alias("spans"))


def sanitise(found: DataFrame) -> DataFrame:
    """Texts without the data found: ``find_personal_data`` with ``text`` kept, plus the column ``clean_text``.

    Each span gives way to its kind in brackets, a generalised word to
    ``[term]``, and a removed word to nothing.  Where spans overlap, the first
    one's mark stands for both.
    """
    text = F.col("doc.text")

    def step(done: Column, span: Column) -> Column:
        begin = F.greatest(span["start"], done["at"])
        mark = F.when(span["start"] < done["at"], "").when(span["kind"] == "remove", "").when(
            span["kind"] == "generalise", "[term]"
        ).otherwise(F.concat(F.lit("["), span["kind"], F.lit("]")))
        gap = F.substring(text, done["at"] + 1, begin - done["at"])
        return F.struct(
            F.concat(done["parts"], F.array(gap, mark)).alias("parts"), F.greatest(span["end"], done["at"]).alias("at")
        )

    start = F.struct(F.array().cast("array<string>").alias("parts"), F.lit(0).cast("bigint").alias("at"))
    clean = F.aggregate(
        "spans", start, step, lambda done: F.concat(F.array_join(done["parts"], ""), F.substring(text, done["at"] + 1, F.length(text)))
    )
    return found.withColumn("clean_text", clean)


def personal_data_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number, places and digest of the personal data of every document."""
    found = find_personal_data(read_table(spark, data_dir, "documents"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(name: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == name)).cast("long").alias(f"n_{name}")

    base = F.filter("spans", lambda s: s["rank"] < len(KINDS))
    return found.select(
        "doc.doc_id", *[number(k.name) for k in KINDS], F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans")
    )
