"""Words of a text and how often they occur in a corpus, as built-in column expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelmart.session import broadcast_if_small

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# A word is a run of ASCII letters and digits and of every character beyond ASCII.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
SPACES = " \t\n\x0b\f\r"
BETWEEN_TOKENS = r"[\x20\x09-\x0D]+"


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z and leave every other letter as it is."""
    return F.translate(text, UPPER, UPPER.lower())


def words(text: Column) -> Column:
    """The words of a text in their own case; a null or empty text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), BETWEEN_WORDS), "")


def token_count(text: Column) -> Column:
    """Number of runs of characters other than white space; null and empty texts have none."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACES))
    return F.when(trimmed == "", 0).otherwise(F.size(F.split(trimmed, BETWEEN_TOKENS))).cast("long")


def corpus_counts(docs: DataFrame, vocabulary: DataFrame, once_per_text: bool = False) -> DataFrame:
    """How often each ``word`` of ``vocabulary`` occurs in all texts, as (word, n); absent words count 0.

    With ``once_per_text``, the number of texts that hold the word.

    The vocabulary, already in lower case, is joined in place while it is small
    enough to broadcast, and counts are combined before the shuffle, so what
    moves is at most one row per word and task.
    """
    spoken = F.array_distinct(words(F.lower("text"))) if once_per_text else words(F.col("text"))
    spoken = docs.select(F.explode(spoken).alias("raw")).select(F.lower("raw").alias("word"))
    found = spoken.join(broadcast_if_small(vocabulary), "word").groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return vocabulary.join(found, "word", "left").select("word", F.coalesce("n", F.lit(0)).alias("n"))


def document_key() -> Column:
    """Names a document by its id and text, so that a null or repeated id still finds its own rows."""
    return F.struct(F.col("doc_id"), F.xxhash64("text").alias("text_hash"))
