"""Whitening of embeddings: their main directions, each scaled to a deviation of one.

The directions come from a Golub-Kahan-Lanczos bidiagonalisation of the
centred rows X.  Every step multiplies X with one vector and the transposed X
with the result, in one pass over the rows, which Spark spreads over all
tasks.  What comes back has one number per dimension, so the driver handles
nothing that grows with the number of rows.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelmart.llm.lineage import keep_result
from panelmart.llm.vectors import usable_vectors
from panelmart.sources.tables import read_table

COMPONENTS = 8
# Numbers held by one stored block of rows.
BLOCK_VALUES = 1 << 18
# Parts of the largest deviation that count as none, for a direction and for what a component may be off.
NOTHING = 1e-10
EXACT = 1e-14


@dataclass
class Whitening:
    """Main directions of a set of vectors: unit ``components`` in rows, by falling variance."""

    rows: int
    sums: list
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float

    def apply(self, vectors: DataFrame, vector: str, name: str) -> DataFrame:
        """Add ``name``: each ``vector`` on the components, centred and divided by their deviations."""
        mean, scaled = centre(self.sums, self.rows), self.components.T / np.sqrt(self.variances)

        @F.pandas_udf("array<double>")
        def projected(column: pd.Series) -> pd.Series:
            return pd.Series(list((np.stack(column) - mean) @ scaled)) if len(column) else pd.Series([], dtype=object)

        return vectors.withColumn(name, projected(vector))


def centre(sums: list, rows: int) -> np.ndarray:
    return np.array([s / rows for s in sums], dtype=np.float64)


def centred_blocks(vectors: DataFrame, vector: str, mean: np.ndarray) -> DataFrame:
    """The centred vectors packed into blocks, stored once for all passes over them."""
    step = max(1, BLOCK_VALUES // len(mean))

    def pack(batches):
        for batch in batches:
            for i in range(0, len(batch), step):
                block = np.stack(batch[vector].iloc[i : i + step]) - mean
                yield pd.DataFrame({"block": [block.tobytes()], "squares": [float(np.vdot(block, block))]})

    return keep_result(vectors.select(vector).mapInPandas(pack, "block binary, squares double"))


def sum_over_blocks(blocks: DataFrame, size: int, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``part`` over all blocks of rows of ``size`` numbers; tasks send one partial sum each."""

    def work(batches):
        total = 0
        for batch in batches:
            for block in batch["block"]:
                total = total + part(np.frombuffer(block).reshape(-1, size))
        if np.ndim(total):
            yield pd.DataFrame({"place": np.arange(len(total)), "value": total})

    sums = blocks.select("block").mapInPandas(work, "place int, value double").groupBy("place").agg(F.sum("value").alias("value"))
    return np.array([r["value"] for r in sorted(sums.collect())])


def without(directions: list[np.ndarray], vector: np.ndarray) -> np.ndarray:
    """``vector`` less its parts along orthonormal ``directions``, taken out twice against rounding."""
    for _ in range(2 if directions else 0):
        vector = vector - np.array(directions).T @ (np.array(directions) @ vector)
    return vector


def bidiagonalise(blocks: DataFrame, size: int, total: float, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest singular values of the stored rows X and their right singular vectors, in rows.

    Left vectors are as long as the table and never stored: each is X times a
    short ``source``, and its products with later ones follow from X transposed times it,
    which is short too.  Steps end when the wanted values are exact and too
    little of ``total``, the sum of all squared singular values, is left for another one as large.
    """
    random = np.random.default_rng(0)
    right, sources, images, diagonal, above = [], [], [], [], []
    vector, link = random.standard_normal(size), 0.0
    vector /= np.linalg.norm(vector)
    while len(right) < size:
        source = vector
        for _ in range(2 if images else 0):
            source = source - np.array(sources).T @ (np.array(images) @ source)
        image = sum_over_blocks(blocks, size, lambda x, s=source: _there_and_back(x, s))
        length = np.sqrt(image[-1])
        if length <= NOTHING * np.sqrt(total):
            length, source, image = 0.0, np.zeros(size), np.zeros(size)
        else:
            source, image = source / length, image[:-1] / length
        right.append(vector)
        sources.append(source)
        images.append(image)
        diagonal.append(length)
        above.append(link)
        left, values, turned = np.linalg.svd(np.diag(diagonal) + np.diag(above[1:], 1))
        rest = without(right, image)
        link = np.linalg.norm(rest)
        if len(right) >= wanted:
            off = link * np.abs(left[-1, :wanted]).max()
            unseen = total - sum(values**2)
            if off <= EXACT * values[0] and unseen < values[wanted - 1] ** 2:
                break
        if link <= NOTHING * np.sqrt(total):
            # All that this start leads to is found: go on from another one.
            rest, link = without(right, random.standard_normal(size)), 0.0
        vector = without(right, rest / np.linalg.norm(rest)) if len(right) < size else rest
    return values[:wanted], (turned @ np.array(right))[:wanted]


def _there_and_back(block: np.ndarray, vector: np.ndarray) -> np.ndarray:
    product = block @ vector
    return np.append(product @ block, product @ product)


def fit_whitening(vectors: DataFrame, vector: str, size: int, components: int = COMPONENTS) -> Whitening | None:
    """Learn the main directions of all ``vectors``, which are finite and have ``size`` components.

    Directions without any variance are left out, so fewer than ``components``
    may come back.  None for no vectors.  Sums of whole numbers are exact.
    """
    totals = vectors.select(F.posexplode(vector).alias("place", "value")).groupBy("place")
    totals = sorted(totals.agg(F.sum("value").alias("sum"), F.count(F.lit(1)).alias("n")).collect())
    if not totals:
        return None
    rows, sums = totals[0]["n"], [t["sum"] for t in totals]
    blocks = centred_blocks(vectors, vector, centre(sums, rows))
    total = blocks.agg(F.sum("squares")).first()[0]
    if total == 0:
        return Whitening(rows, sums, np.empty((0, size)), np.empty(0), np.empty(0), 0.0)
    values, found = bidiagonalise(blocks, size, total, min(components, size))
    some = values > NOTHING * np.sqrt(total)
    values, found = values[some], found[some]
    variances = values**2 / rows
    scaled = found.T / np.sqrt(variances)

    def spread(block: np.ndarray) -> np.ndarray:
        white = block @ scaled
        return (white.T @ white).ravel()

    covariance = sum_over_blocks(blocks, size, spread).reshape(len(found), -1) / rows
    error = float(np.abs(covariance - np.eye(len(found))).max())
    return Whitening(rows, sums, found, variances, values**2 / total, error)


WHITENED = T.StructType(
    [
        T.StructField("vec_id", T.LongType()),
        T.StructField("component", T.IntegerType()),
        T.StructField("n", T.LongType()),
        T.StructField("deviation", T.LongType()),
        T.StructField("whitened", T.DoubleType()),
        T.StructField("explained", T.DoubleType()),
        T.StructField("identity_error", T.DoubleType()),
    ]
)


def whitened_components(rows: DataFrame) -> DataFrame:
    """Every embedding on the main directions of all, one row per vector and component.

    Embeddings are first rounded to whole steps of 1/1024, so that sums over
    any number of rows are exact.  ``deviation`` is n squared times a vector's
    squared distance from the mean, null beyond the range of a long;
    ``explained`` is a component's share of all variance, and
    ``identity_error`` how far the whitened covariance is from the identity.

    Null vectors and those with null or non-finite components are left out.
    Repeated rows count and come back each.  Directions without variance are no
    components, so equal vectors alone give no rows, and neither does an empty table.
    """
    usable, size = usable_vectors(rows.select("vec_id", "embedding"), "embedding")
    # Spark may compute these before it leaves out infinite components.
    steps = F.transform("embedding", lambda c: F.try_add(F.floor(1024 * c.cast("double")), F.lit(100_000)))
    whole = usable.select("vec_id", steps.alias("steps"))
    fit = fit_whitening(whole, "steps", size) if size else None
    if fit is None or not len(fit.components):
        return rows.sparkSession.createDataFrame([], WHITENED)
    apart = F.zip_with("steps", F.lit(fit.sums), lambda x, s: F.try_subtract(F.try_multiply(F.lit(fit.rows), x), s))
    squares = F.transform(apart, lambda a: F.try_multiply(a, a))
    deviation = F.aggregate(squares, F.lit(0).cast("long"), lambda total, s: F.try_add(total, s))
    white = fit.apply(whole.withColumn("deviation", deviation), "steps", "white")
    out = white.select("vec_id", "deviation", F.posexplode("white").alias("place", "whitened"))
    return out.select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(fit.rows).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(F.lit(fit.explained.tolist()), F.col("place")).alias("explained"),
        F.lit(fit.identity_error).alias("identity_error"),
    )


def whitened_components_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return whitened_components(read_table(spark, data_dir, "embeddings"))
