"""SimHash fingerprints of documents and the search for near ones."""

from __future__ import annotations

import hashlib
import zlib

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelmart.llm.hashes import WORD_BYTE, TextHashes, scramble, shingles
from panelmart.llm.lineage import keep_result
from panelmart.sources.tables import read_table

BITS = 128
COMPARED = T.StructType(
    [T.StructField("n_chars", T.LongType())]
    + [T.StructField(name, T.StringType()) for name in ("edited_sha256", "fingerprint", "edited_fingerprint")]
)
# Documents in id order are handled in blocks of about this many, but in no more than MOST_BLOCKS.
BLOCK_ROWS = 2000
MOST_BLOCKS = 10_000


def simhash(text: str | None) -> str:
    """A text's fingerprint: 128 bits in hex that are the closer, the more terms two texts share.

    Terms are pairs of neighbouring words, hashed to 128 bits.  Each of a
    term's occurrences votes for the bits set in its hash and against the
    others.  A text without words votes for none.
    """
    terms = shingles(TextHashes(text, WORD_BYTE).words(), 2)
    votes = np.zeros(BITS, dtype=np.int64)
    for i in range(0, len(terms), 4096):  # very long texts take no more memory than others
        part = terms[i : i + 4096]
        both = np.stack([part, scramble(part + np.uint64(1))], axis=1)
        votes += np.unpackbits(both.view(np.uint8), axis=1).sum(axis=0, dtype=np.int32)
    return np.packbits(2 * votes > len(terms)).tobytes().hex()


@F.pandas_udf(T.BinaryType())
def packed(text: pd.Series) -> pd.Series:
    """Texts compressed, so that moving them takes half the space."""
    return text.map(lambda t: zlib.compress((t or "").encode(), 1))


def edit(text: str, following: str) -> str:
    """A text whose last quarter of code points gives way to as many from the start of another, or to all of it."""
    quarter = len(text) // 4
    return text[: len(text) - quarter] + following[:quarter]


@F.pandas_udf(COMPARED)
def compared(text: pd.Series, following: pd.Series) -> pd.DataFrame:
    """Digest and fingerprints of packed texts, edited with the packed ones that follow them."""
    rows = []
    for own, other in zip(text, following):
        whole = zlib.decompress(own).decode()
        changed = edit(whole, zlib.decompress(other).decode() if other else "")
        digest = hashlib.sha256(changed.encode()).hexdigest()
        rows.append((len(whole), digest, simhash(whole), simhash(changed)))
    return pd.DataFrame(rows, columns=["n_chars", "edited_sha256", "fingerprint", "edited_fingerprint"])


def distance(a: Column, b: Column) -> Column:
    """Number of bits in which two fingerprints differ."""
    def quarter(i: int) -> Column:
        halves = [F.conv(F.substring(x, 8 * i + 1, 8), 16, 10).cast("long") for x in (a, b)]
        return F.bit_count(halves[0].bitwiseXOR(halves[1]))

    return quarter(0) + quarter(1) + quarter(2) + quarter(3)


def likeness(a: Column, b: Column) -> Column:
    """Share of bits in which two fingerprints agree."""
    return F.lit(1.0) - distance(a, b) / F.lit(float(BITS))


def near_fingerprints(prints: DataFrame, queries: DataFrame, radius: int = 3) -> DataFrame:
    """Every fingerprint within ``radius`` bits of each query, as (query, fingerprint, distance).

    Both inputs have a column ``fingerprint``; equal ones count once.  Of
    radius + 1 pieces of a fingerprint, one must be equal in a near one, so
    there is one table for each piece, joined on that piece.  A pair that
    several tables find is kept by the first.
    """
    width = BITS // 4 // (radius + 1)

    def pieces(name: str) -> Column:
        each = [F.substring(name, i * width + 1, width) for i in range(radius + 1)]
        return F.posexplode(F.array(*each)).alias("table", "piece")

    asked = queries.select(F.col("fingerprint").alias("query")).dropna().distinct().select("query", pieces("query"))
    stored = prints.select("fingerprint").dropna().distinct().select("fingerprint", pieces("fingerprint"))
    met = asked.join(stored, ["table", "piece"])
    first = F.array_position(
        F.array(*[F.substring("query", i * width + 1, width) == F.substring("fingerprint", i * width + 1, width) for i in range(radius + 1)]),
        True,
    )
    near = met.where(first == F.col("table") + 1).withColumn("distance", distance(F.col("query"), F.col("fingerprint")))
    return near.where(F.col("distance") <= radius).select("query", "fingerprint", "distance")


def with_next_text(docs: DataFrame) -> DataFrame:
    """Each document beside the one that follows by ascending id, as (block, last, place, doc_id, packed, next_packed).

    After the last comes the first.  Ids are cut into ranges; the first
    document of a range is also put at the end of the range before, marked
    ``last``, so that every range finds its followers by itself.
    """
    least = -(1 << 63)  # rows without an id come first
    rows = docs.select(F.coalesce("doc_id", F.lit(least)).alias("id"), "doc_id", packed("text").alias("packed"))
    blocks = int(min(MOST_BLOCKS, max(1, docs.count() // BLOCK_ROWS)))
    ranges = rows.select("id").repartitionByRange(blocks, "id").groupBy(F.spark_partition_id()).agg(F.min("id").alias("first"))
    firsts = np.array(sorted({row["first"] for row in ranges.collect()}), dtype=np.int64)

    @F.pandas_udf("array<int>")
    def blocks_of(ids: pd.Series) -> pd.Series:
        own = np.searchsorted(firsts, ids.to_numpy(), side="right") - 1
        opens = firsts[own] == ids.to_numpy()
        return pd.Series([[b, (b - 1) % len(firsts)] if first else [b] for b, first in zip(own, opens)])

    placed = rows.select("*", F.posexplode(blocks_of("id")).alias("last", "block"))
    following = Window.partitionBy("block").orderBy("last", "id", "packed")
    return placed.select("*", F.lead("packed").over(following).alias("next_packed"), F.row_number().over(following).alias("place"))


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprints of documents, of edited versions and of the documents that follow.

    The edited text has its last quarter of code points replaced by as many
    from the start of the next document, or by all of it.  Returns (doc_id,
    n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited,
    near_next).

    A null text counts as an empty one, and texts without words share one
    fingerprint.  Rows with the same id follow each other in text order; of
    several first rows only one follows the last.
    """
    rows = with_next_text(docs)
    printed = rows.select("block", "last", "place", "doc_id", compared("packed", "next_packed").alias("c"))
    printed = printed.select("block", "last", "place", "doc_id", "c.*")
    following = Window.partitionBy("block").orderBy("place")
    return printed.withColumn("next", F.lead("fingerprint").over(following)).where("last = 0").select(
        "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next")).alias("near_next"),
    )


def count_near(prints: DataFrame, every: int = 50, radius: int = 3) -> DataFrame:
    """Adds ``n_near``: how many other documents have a fingerprint within ``radius`` bits.

    It is counted for documents whose id is divisible by ``every``, against all
    documents, and null for the rest.  Equal fingerprints are searched once.
    """
    asked = F.coalesce(F.col("doc_id") % every == 0, F.lit(False))
    copies = prints.groupBy("fingerprint").agg(F.count(F.lit(1)).alias("n_copies"), F.max(asked).alias("asked"))
    near = near_fingerprints(copies, copies.where("asked"), radius).join(copies, "fingerprint")
    near = near.groupBy(F.col("query").alias("fingerprint")).agg((F.sum("n_copies") - 1).alias("n_near"))
    return prints.join(near, "fingerprint", "left").select(*prints.columns, F.when(asked, F.col("n_near")).alias("n_near"))


def fingerprint_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents, how they withstand an edit, and for a fiftieth of them the number of near ones."""
    return count_near(keep_result(edited_fingerprints(read_table(spark, data_dir, "documents"))))
