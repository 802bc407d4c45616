"""Removing passages that occur in an earlier document too."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelmart.llm.hashes import BASE, WORD_BYTE, TextHashes, powers, scramble
from panelmart.llm.lineage import keep_result
from panelmart.llm.words import document_key
from panelmart.sources.tables import read_table

# Bytes that end a unit: line ends and the ends of sentences.
UNIT_END = np.array([b in b"\n.!?" for b in range(256)])
# Longer sentences are cut further, at words whose hash is the least of those within REACH words.
LONG_SENTENCE = 16
REACH = 5
# So many of the most frequent units are joined in place; each of the rest has under 1/HOT_UNITS of all rows.
HOT_UNITS = 10_000
UNITS = "doc_id bigint, text_hash bigint, number int, start int, end int, n_words int, opens boolean, closes boolean, digest bigint"


def split_characters(hashes: TextHashes, data: np.ndarray) -> None:
    """Make each character a word in scripts without spaces: Chinese, Japanese, Thai and Lao."""
    lead = np.flatnonzero((data >= 0xE0) & (data <= 0xE9))
    if len(lead):
        thai = (data[lead] == 0xE0) & (data[lead + 1] >= 0xB8) & (data[lead + 1] <= 0xBB)
        lead = lead[thai | (data[lead] >= 0xE3)]
    if not len(lead):
        return
    # Each is three bytes long; where another word's byte stands on both sides of a cut, one word ends and one begins.
    cuts = np.setdiff1d(np.union1d(lead, lead + 3), np.union1d(hashes.starts, hashes.ends))
    hashes.starts, hashes.ends = np.union1d(hashes.starts, cuts), np.union1d(hashes.ends, cuts)


def changes(values: np.ndarray) -> np.ndarray:
    """For each value, whether it is the first or differs from the one before."""
    changed = np.ones(len(values), dtype=bool)
    np.not_equal(values[1:], values[:-1], out=changed[1:])
    return changed


def least_nearby(words: np.ndarray) -> np.ndarray:
    """For each word, whether its hash is less than those of all words within REACH."""
    least = np.ones(len(words), dtype=bool)
    for i in range(1, min(REACH + 1, len(words))):
        least[:-i] &= words[:-i] < words[i:]
        least[i:] &= words[i:] < words[:-i]
    return least


def text_units(text: str | None) -> dict[str, np.ndarray]:
    """The units of a text: their places in code points, words, digests, and whether they open or close a line.

    Units are the sentences of each line.  Long ones are cut further, at places
    that depend only on the words near them, so a passage is cut alike wherever
    it stands.  A digest covers the words alone, A to Z in lower case, so units
    that differ in spacing and punctuation are equal.
    """
    data = np.frombuffer((text or "").encode(), dtype=np.uint8)
    hashes = TextHashes(text, WORD_BYTE)
    split_characters(hashes, data)
    starts, ends, words = hashes.starts, hashes.ends, hashes.words()
    begins = changes(np.cumsum(UNIT_END[data], dtype=np.int64)[starts])
    line = np.cumsum(data == 10, dtype=np.int64)[starts]
    sentence = np.cumsum(begins) - 1
    long = np.bincount(sentence) > LONG_SENTENCE
    if long.any():
        begins |= long[sentence] & least_nearby(words)
    first = np.flatnonzero(begins)
    n_words = np.diff(first, append=len(starts))
    opens = changes(line[first])
    place = np.arange(len(starts)) - np.repeat(first, n_words)
    weighed = words * powers(max(10, int(n_words.max(initial=1)).bit_length()), BASE)[place]
    points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    return {
        "number": np.arange(len(first)),
        "start": points[starts[first]],
        "end": points[ends[first + n_words - 1]],
        "n_words": n_words,
        "opens": opens,
        "closes": np.append(opens, True)[1 : len(first) + 1],
        "digest": scramble(np.add.reduceat(weighed, first) if len(first) else weighed).view(np.int64),
    }


def corpus_units(docs: DataFrame) -> DataFrame:
    """One row for every unit of every text."""
    def split(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for i in range(0, len(frame), 200):  # long texts have many units
                part = frame.iloc[i : i + 200]
                units = [text_units(text) for text in part["text"]]
                sizes = [len(u["number"]) for u in units]
                found = {name: np.concatenate([u[name] for u in units]) for name in units[0]}
                ids = part["doc_id"].astype("Int64").repeat(sizes).array
                yield pd.DataFrame({"doc_id": ids, "text_hash": part["text_hash"].repeat(sizes).array, **found})

    return docs.select(document_key().alias("key"), "text").select("key.*", "text").mapInPandas(split, UNITS)


def repeated_passages(docs: DataFrame, least_words: int = 20, least_line: int = 10) -> DataFrame:
    """Passages to remove because an earlier document has them: (doc_id, text_hash, start, end, n_words, first_doc_ids).

    Texts are cut into units (see ``text_units``).  Of equal units the one in
    the smallest doc_id, and there the first, is kept.  Later ones that follow
    each other form a passage.  It is returned if it has at least
    ``least_words`` words, or ``least_line`` and a whole line among them;
    shorter ones are everyday phrases.  Where a repeat begins or ends within a
    sentence, its first or last few words may stay.  In scripts without spaces
    characters count as words.  Places are code points of the original text, the
    end exclusive, and ``first_doc_ids`` are the documents that keep the units.

    Documents without an id rank last.  Rows repeated with id and text are one
    document.  Null and empty texts have no units.
    """
    units = corpus_units(docs)
    rank = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash", "number")
    kept = keep_result(units.groupBy("digest").agg(F.min(rank).alias("kept"), F.count(F.lit(1)).alias("n")).where("n > 1"))
    hot = F.broadcast(kept.orderBy(F.desc("n"), "digest").limit(HOT_UNITS).select("digest", F.col("kept").alias("hot")))
    # Units already joined are spread over all tasks of the second join, where they need no match.
    spread = F.when(F.col("hot").isNull(), F.col("digest")).otherwise(F.xxhash64("text_hash", "number"))
    found = units.join(hot, "digest", "left").withColumn("digest", spread).join(kept.drop("n"), "digest", "left")
    found = found.withColumn("kept", F.coalesce("hot", "kept")).drop("hot")
    text = ["doc_id", "text_hash"]
    # Units of repeated rows are equal in all of these columns; the digest has already brought them together.
    later = found.where(rank != F.col("kept")).select(
        "digest", *text, "number", "start", "end", "n_words", "opens", "closes", F.col("kept.doc_id").alias("first_doc_id")
    ).distinct().drop("digest")
    run = F.col("number") - F.row_number().over(Window.partitionBy(*text).orderBy("number"))
    passages = later.withColumn("run", run).groupBy(*text, "run").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.sum("n_words").alias("n_words"),
        F.array_sort(F.collect_set("first_doc_id")).alias("first_doc_ids"),
        F.min(F.when(F.col("opens"), F.col("number"))).alias("opens"), F.max(F.when(F.col("closes"), F.col("number"))).alias("closes"),
    )
    has_line = F.coalesce(F.col("opens") <= F.col("closes"), F.lit(False))
    long_enough = F.col("n_words") >= F.when(has_line, min(least_line, least_words)).otherwise(least_words)
    return passages.where(long_enough).drop("run", "opens", "closes")


@F.pandas_udf(T.StringType())
def without(text: pd.Series, spans: pd.Series) -> pd.Series:
    """Texts without the stretches named by their sorted (start, end)."""
    def cut(whole: str, gone: np.ndarray) -> str:
        edges = [0, *(place for span in gone for place in (span["start"], span["end"])), len(whole)]
        return "".join(whole[a:b] for a, b in zip(edges[::2], edges[1::2]))

    return pd.Series([whole if gone is None else cut(whole, gone) for whole, gone in zip(text, spans)], dtype=object)


def remove_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """The documents with the given passages cut out of their texts, and all their columns and rows."""
    gone = passages.groupBy(F.struct("doc_id", "text_hash").alias("key")).agg(
        F.array_sort(F.collect_list(F.struct("start", "end"))).alias("spans")
    )
    row = docs.select(F.struct("*").alias("row"), document_key().alias("key"))
    same = row["key.doc_id"].eqNullSafe(gone["key.doc_id"]) & (row["key.text_hash"] == gone["key.text_hash"])
    return row.join(gone, same, "left").select(F.col("row").withField("text", without("row.text", "spans")).alias("row")).select("row.*")


def repeated_passages_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every passage that a document repeats from an earlier one."""
    return repeated_passages(read_table(spark, data_dir, "documents")).drop("text_hash")
