"""Finding benchmark passages in a corpus."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelmart.llm.lineage import keep_result
from panelmart.llm.words import ascii_lower, corpus_counts, document_key, words
from panelmart.session import broadcast_if_small
from panelmart.sources.tables import read_table

# Windows broadcast at a time: some tens of MB.
WINDOWS_PER_BLOCK = 200_000


def item_windows(items: DataFrame, length: int) -> DataFrame:
    """Each distinct run of ``length`` consecutive words of the items, as (phrase, size, item_ids).

    An item of fewer words is one window; one without words has none.
    """
    spoken = items.select("item_id", words(ascii_lower(F.col("text"))).alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - F.lit(length - 1), F.lit(1)))
    runs = spoken.select("item_id", "words", F.explode(starts).alias("start")).select(
        "item_id", F.slice("words", F.col("start"), F.lit(length)).alias("run")
    )
    return (
        runs.groupBy(F.array_join("run", " ").alias("phrase"))
        .agg(F.max(F.size("run")).alias("size"), F.collect_set("item_id").alias("item_ids"))
    )


def rarest_words(windows: DataFrame, docs: DataFrame) -> DataFrame:
    """Add to each window its ``word`` that the corpus uses least, and the word's ``offset`` in it."""
    placed = windows.select("phrase", F.posexplode(F.split("phrase", " ")).alias("offset", "lowered"))
    placed = placed.select("phrase", "offset", F.lower("lowered").alias("word"))
    counts = corpus_counts(docs, placed.select("word").distinct())
    rarest = placed.join(counts, "word").groupBy("phrase").agg(F.min(F.struct("n", "word", "offset")).alias("rarest"))
    return windows.join(rarest, "phrase").select("*", "rarest.word", "rarest.offset").drop("rarest")


def find_windows(docs: DataFrame, windows: DataFrame, per_block: int = WINDOWS_PER_BLOCK) -> DataFrame:
    """Every place where a window's words stand in a text, as (key, start, end, item_ids), words counted from 0.

    A window can only stand where its rarest word does, so only that word is
    joined.  Where it meets one, its offset gives the one possible start; the
    window must fit into the text there, and its words must be equal.  All of
    this happens in the scan, before any shuffle.  Windows are broadcast in
    blocks of at most about ``per_block``, with a scan for each block.
    """
    spoken = docs.select(document_key().alias("key"), words(F.col("text")).alias("words"))
    spoken = spoken.select("key", "words", F.posexplode("words").alias("position", "raw"))
    start = F.col("position") - F.col("offset")
    fits = (start >= 0) & (start + F.col("size") <= F.size("words"))
    there = F.slice("words", F.greatest(start, F.lit(0)) + 1, F.col("size"))
    blocks = max(1, -(-windows.count() // per_block))
    found = []
    for block in range(blocks):
        part = windows.where(F.pmod(F.xxhash64("phrase"), F.lit(blocks)) == block)
        found.append(
            spoken.join(F.broadcast(part), F.lower("raw") == F.col("word"))
            .where(fits & (ascii_lower(F.array_join(there, " ")) == F.col("phrase")))
            .select("key", start.alias("start"), (start + F.col("size")).alias("end"), "item_ids")
        )
    return reduce(DataFrame.unionByName, found)


def contamination(
    docs: DataFrame, items: DataFrame, keep: Sequence[str] = ("doc_id",), length: int = 13, one_in: int = 20
) -> DataFrame:
    """How much of each document repeats benchmark items, as (doc, key, n_words, n_hit, item_ids, contaminated).

    ``doc`` is a struct of the columns named in ``keep``.  Documents are
    compared with every run of ``length`` item words, A to Z in lower case.  A
    document word inside any such run is hit, once however many runs cover it.
    A document is contaminated if at least one word in ``one_in`` is hit.

    Null and empty texts and items have no words and match nothing.  Items
    without an id still hit words but are not listed.  Repeated rows each get
    the same result.  Without items, no document is contaminated.
    """
    windows = keep_result(rarest_words(keep_result(item_windows(items, length)), docs))
    before = Window.partitionBy("key").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    reached = F.greatest("start", F.coalesce(F.max("end").over(before), F.lit(0)))
    hits = (
        find_windows(docs, windows)
        .distinct()
        .withColumn("fresh", F.greatest(F.col("end") - reached, F.lit(0)))
        .groupBy("key")
        .agg(F.sum("fresh").alias("n_hit"), F.array_distinct(F.flatten(F.collect_set("item_ids"))).alias("item_ids"))
    )
    counted = docs.select(
        F.struct(*keep).alias("doc"), document_key().alias("key"), F.size(words(F.col("text"))).cast("long").alias("n_words")
    )
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    return counted.join(hits, "key", "left").select(
        "doc", "key", "n_words", n_hit.alias("n_hit"), F.coalesce("item_ids", F.array()).alias("item_ids"),
        ((n_hit > 0) & (n_hit * one_in >= F.col("n_words"))).alias("contaminated"),
    )


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that are not contaminated, as they are."""
    found = contamination(docs, items).where("contaminated").select("key").distinct()
    keyed = docs.select(F.struct(*docs.columns).alias("doc"), document_key().alias("key"))
    return keyed.join(broadcast_if_small(found), "key", "left_anti").select("doc.*")


def contamination_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document the words that it shares with benchmark items, and the verdict."""
    found = contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    listed = F.array_join(F.array_sort(F.col("item_ids").cast("array<string>")), ",")
    return found.select(
        "doc.doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(listed, 256).alias("items_sha256"), "contaminated",
    )
