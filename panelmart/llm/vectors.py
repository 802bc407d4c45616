"""Which rows of an embedding table take part in work on vectors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_finite(vector: Column) -> Column:
    """Whether a vector has components and none of them is null, infinite or not a number."""
    whole = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(vector) > 0) & whole, F.lit(False))


def usable_vectors(rows: DataFrame, vector: str) -> tuple[DataFrame, int]:
    """The rows with a finite ``vector``, and its number of components.

    Where lengths differ, the most common one counts, then the smallest, and other rows take no part.
    Without any usable row the length is 0.
    """
    whole = rows.where(is_finite(F.col(vector)))
    lengths = whole.groupBy(F.size(vector).alias("length")).count()
    first = lengths.orderBy(F.desc("count"), "length").first()
    length = first["length"] if first else 0
    return whole.where(F.size(vector) == length), length
