"""Aggregates with warehouse semantics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def int_avg(c) -> Column:
    """Average of whole numbers, truncated toward zero to a whole number.

    A warehouse average of an integer column stays an integer; ``F.avg``
    would return a double.
    """
    c = F.col(c) if isinstance(c, str) else c
    total = F.sum(c)
    n = F.count(c)
    return F.when(n > 0, F.call_function("div", total, n))
