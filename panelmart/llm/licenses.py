"""Finding license statements in a corpus."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import add
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelmart.llm.lineage import keep_result
from panelmart.llm.words import BETWEEN_WORDS, ascii_lower, corpus_counts, document_key, words
from panelmart.sources.tables import read_table

# Phrases that settle a label wherever they stand.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}


class Template(NamedTuple):
    wording: str
    names: str  # words that tell the license from others; a statement has all of them


# Usual wordings of license statements; a text block that holds most of one's words gets its label.
TEMPLATES = {
    "apache-2.0": Template("Licensed under the Apache License, Version 2.0", "apache 2"),
    "mit": Template("Released under the MIT License", "mit"),
    "mit-permission": Template(
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software", "permission granted"
    ),
    "bsd": Template(
        "Redistribution and use in source and binary forms, with or without modification, are permitted", "redistribution permitted"
    ),
    "mpl-2.0": Template("This Source Code Form is subject to the terms of the Mozilla Public License", "mozilla"),
    "gpl-notice": Template("This work is licensed under the GNU General Public License", "gnu general"),
    "cc-notice": Template("This work is licensed under a Creative Commons Attribution License", "creative commons"),
    "public-domain": Template("This is free and unencumbered software released into the public domain", "public domain"),
}


def template_tokens(docs: DataFrame, templates: Mapping[str, Template], threshold: float) -> DataFrame:
    """The tokens that must be joined to miss no block, as (token, label, tokens, names, needed, room).

    A block that holds ``needed`` of a template's n distinct words must hold one
    of any n - needed + 1 of them.  Taking the words that the corpus uses least
    leaves the fewest blocks to compare.  ``room`` is the length of a block, in
    which the template's words make up the threshold.
    """
    spark = docs.sparkSession
    listed = spark.createDataFrame([(label, *t) for label, t in templates.items()], "label string, wording string, names string")
    spoken = words(ascii_lower(F.col("wording")))
    sets = listed.select(
        "label", F.array_distinct(spoken).alias("tokens"), words(ascii_lower(F.col("names"))).alias("names"),
        F.ceil(F.size(spoken) / F.lit(threshold)).cast("int").alias("room"),
    )
    sets = sets.withColumn("needed", F.ceil(F.size("tokens") * F.lit(threshold)).cast("int"))
    tokens = sets.select("label", F.explode("tokens").alias("word"))
    counts = corpus_counts(docs, tokens.select("word").distinct())
    ranked = tokens.join(counts, "word").groupBy("label").agg(F.array_sort(F.collect_list(F.struct("n", "word"))).alias("ranked"))
    prefix = F.slice("ranked", F.lit(1), F.size("tokens") - F.col("needed") + 1)
    return sets.join(ranked, "label").select(F.explode(prefix["word"]).alias("token"), "label", "tokens", "names", "needed", "room")


def similar_blocks(docs: DataFrame, templates: Mapping[str, Template], threshold: float) -> DataFrame:
    """Blocks with a template's names and at least ``threshold`` of its distinct words, as (key, label, containment).

    A block is any run of words about as long as the template.
    """
    prefix = keep_result(template_tokens(docs, templates, threshold))
    room, rare = prefix.agg(F.coalesce(F.max("room"), F.lit(1)), F.collect_set("token")).first()
    rare = F.array(*[F.lit(token) for token in rare]).cast("array<string>")
    # Texts are compared in stretches that overlap by a block, so that every block lies within one.
    step = 4 * room
    spoken = docs.select(document_key().alias("key"), words(ascii_lower(F.col("text"))).alias("spoken"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("spoken"), F.lit(1)), F.lit(step))
    stretches = spoken.select("key", F.explode(F.transform(starts, lambda s: F.slice("spoken", s, F.lit(step + room - 1)))).alias("words"))
    met = stretches.select("key", "words", F.explode(F.array_intersect("words", rare)).alias("token")).join(F.broadcast(prefix), "token")
    met = met.where((F.size(F.array_intersect("tokens", "words")) >= F.col("needed")) & (F.size(F.array_except("names", "words")) == 0))

    def shared(start: Column) -> Column:
        block = F.slice("words", start, F.col("room"))
        return F.when(F.size(F.array_except("names", block)) == 0, F.size(F.array_intersect("tokens", block))).otherwise(0)

    # The fullest block begins with a word of the template and where enough words are left.
    places = F.sequence(F.lit(1), F.size("words") - F.col("needed") + 1)
    places = F.filter(places, lambda s: F.array_contains("tokens", F.element_at("words", s)))
    best = met.select("key", "label", "tokens", "needed", F.array_max(F.transform(places, shared)).alias("shared"))
    return best.where(F.col("shared") >= F.col("needed")).select("key", "label", (F.col("shared") / F.size("tokens")).alias("containment"))


def phrase_places(text: Column, phrases: Sequence[str]) -> tuple[Column, Column, Column, list[Column]]:
    """Places of the phrases in a text: their number, first and last start in words, and each phrase's number.

    ``text`` has every word between two spaces of its own, so that neighbouring
    phrases don't share one.
    """
    def count_words(part: Column) -> Column:
        return F.floor((F.length(part) - F.length(F.replace(part, F.lit(" "), F.lit("")))) / 2)

    number, first, last = [], [], []
    for phrase in phrases:
        spaced = " " + phrase.replace(" ", "  ") + " "
        here = F.length(text) - F.length(F.replace(text, F.lit(spaced), F.lit("")))
        number.append((here / len(spaced)).cast("long"))
        found = F.contains(text, F.lit(spaced))
        first.append(F.when(found, count_words(F.substring_index(text, spaced, 1))))
        behind = count_words(F.substring_index(text, spaced, -1))
        last.append(F.when(found, count_words(text) - behind - len(phrase.split())))
    return reduce(add, number), F.least(*first), F.greatest(*last), number


def license_scan(
    docs: DataFrame,
    keep: Sequence[str] = ("doc_id",),
    phrases: Mapping[str, str] = PHRASES,
    templates: Mapping[str, Template] = TEMPLATES,
    threshold: float = 0.8,
) -> DataFrame:
    """License statements of every row: (doc, n_words, n_phrases, first_word, last_word, phrase_labels, labels, score).

    ``doc`` is a struct of the columns named in ``keep``.  Phrases count wherever
    their words stand consecutively, A to Z in lower case; ``first_word`` and
    ``last_word`` are the smallest and largest start, words counted from 0.
    ``labels`` adds every template of which some block of the text, whatever its
    line breaks, holds the names and at least ``threshold`` of the distinct words.  The score is 1 with a phrase, else the
    greatest such share, else 0.

    Null and empty texts have no words and no labels.  Repeated rows each get
    the same result.
    """
    similar = similar_blocks(docs, templates, threshold).groupBy("key")
    similar = similar.agg(F.collect_set("label").alias("similar"), F.max("containment").alias("containment"))
    wrapped = F.concat(F.lit(" "), F.regexp_replace(ascii_lower(F.coalesce("text", F.lit(""))), BETWEEN_WORDS, "  "), F.lit(" "))
    # Separators at either end leave an empty word there, which its two spaces show.
    text = F.regexp_replace(F.regexp_replace(wrapped, r"^ {2,}", " "), r" {2,}$", " ")
    spaced = docs.select(F.struct(*keep).alias("doc"), document_key().alias("key"), text.alias("spaced"))
    total, first, last, each = phrase_places(F.col("spaced"), list(phrases))
    labels = F.array_compact(F.array(*[F.when(n > 0, F.lit(label)) for n, label in zip(each, phrases.values())]))
    n_words = F.when(F.col("spaced") == " ", 0).otherwise(
        F.floor((F.length("spaced") - F.length(F.replace("spaced", F.lit(" "), F.lit("")))) / 2)
    )
    based = spaced.select(
        "doc", "key", n_words.cast("long").alias("n_words"), total.alias("n_phrases"), first.cast("long").alias("first_word"),
        last.cast("long").alias("last_word"), F.array_sort(F.array_distinct(labels)).alias("phrase_labels"),
    )
    return based.join(similar, "key", "left").select(
        "doc", "n_words", "n_phrases", "first_word", "last_word", "phrase_labels",
        F.array_sort(F.array_union("phrase_labels", F.coalesce("similar", F.array()))).alias("labels"),
        F.when(F.col("n_phrases") > 0, 1.0).otherwise(F.coalesce("containment", F.lit(0.0))).alias("score"),
    )


def license_scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and statements of every document."""
    found = license_scan(read_table(spark, data_dir, "documents"))
    return found.select(
        "doc.doc_id", "n_words", F.col("n_phrases").alias("n_base"), "first_word", "last_word",
        F.array_join("phrase_labels", ",").alias("base_labels"), F.array_join("labels", ",").alias("labels"), "score",
    )
