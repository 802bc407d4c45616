"""Turning points of a series: peaks and troughs that reverse by at least a threshold.

The walk is path-dependent (each confirmation changes what the next step
looks for), so it runs per series in a grouped pandas function.  A group is
one area's monthly series, bounded by the spine (one row per month), never by
the data volume.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship this module's code with the task, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TURN_SCHEMA = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("turn_date", T.DateType()),
        T.StructField("turn_type", T.StringType()),
        T.StructField("rate", T.DoubleType()),
    ]
)


def _reaches(diff: float, threshold: float) -> bool:
    # Rates carry two decimals; rounding keeps 5.22 - 4.22 from falling short of 1.0.
    return round(diff, 6) >= threshold


def confirmed_turns(dates, values, threshold: float) -> list[tuple]:
    """Walk one ordered series and return its confirmed (date, 'peak'|'trough', value) points."""
    out = []
    if len(values) == 0:
        return out
    lo_i = hi_i = 0
    direction = 0
    cand = 0
    for i in range(1, len(values)):
        v = values[i]
        if direction == 0:
            if v < values[lo_i]:
                lo_i = i
            if v > values[hi_i]:
                hi_i = i
            if _reaches(v - values[lo_i], threshold):
                out.append((dates[lo_i], "trough", values[lo_i]))
                direction, cand = 1, i
            elif _reaches(values[hi_i] - v, threshold):
                out.append((dates[hi_i], "peak", values[hi_i]))
                direction, cand = -1, i
        elif direction == 1:
            if v > values[cand]:
                cand = i
            elif _reaches(values[cand] - v, threshold):
                out.append((dates[cand], "peak", values[cand]))
                direction, cand = -1, i
        else:
            if v < values[cand]:
                cand = i
            elif _reaches(v - values[cand], threshold):
                out.append((dates[cand], "trough", values[cand]))
                direction, cand = 1, i
    return out


def turning_points(df: DataFrame, key_col: str, date_col: str, value_col: str, threshold: float = 1.0) -> DataFrame:
    """Confirmed peaks and troughs per key, computed with ``applyInPandas``."""

    def walk(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("d")
        turns = confirmed_turns(list(pdf["d"]), [float(x) for x in pdf["v"]], threshold)
        k = pdf["k"].iloc[0] if len(pdf) else None
        return pd.DataFrame(
            [(k, d, t, v) for d, t, v in turns], columns=["key", "turn_date", "turn_type", "rate"]
        )

    base = df.where(F.col(value_col).isNotNull()).select(
        F.col(key_col).cast("string").alias("k"), F.col(date_col).alias("d"), F.col(value_col).cast("double").alias("v")
    )
    return base.groupBy("k").applyInPandas(walk, TURN_SCHEMA)
