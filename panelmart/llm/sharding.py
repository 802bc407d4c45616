"""Cutting a corpus into shards of nearly equal size that keep equal texts together."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelmart.llm.order import number_rows
from panelmart.sources.tables import read_table

# Texts are put in order by their hash and summed in this many atomic groups.
GROUPS = 1 << 14
# Parts in which a shard's rows are numbered.
PARTS = 4096


def shards_needed(ends: np.ndarray, capacity: int) -> int:
    """How many shards a greedy packing of consecutive groups takes; ``ends`` are running totals of their sizes."""
    shards, start = 0, 0
    while start < ends[-1]:
        start = ends[np.searchsorted(ends, start + capacity, side="right") - 1]
        shards += 1
    return shards


def smallest_capacity(sizes: Sequence[int], shards: int) -> int:
    """The least capacity at which consecutive groups fit into ``shards`` shards, by binary search."""
    ends = np.cumsum(np.asarray(sizes, dtype=np.int64))
    low, high = max(int(max(sizes)), -(-int(ends[-1]) // shards)), int(ends[-1])
    while low < high:
        middle = (low + high) // 2
        if shards_needed(ends, middle) <= shards:
            high = middle
        else:
            low = middle + 1
    return low


def cut_points(sizes: Sequence[int], shards: int) -> list[int]:
    """First group of every shard but the first, so that no shard exceeds the smallest feasible capacity.

    Where the capacity leaves a choice, a shard ends at the group boundary
    nearest to an equal share of what is left.  Shards may stay empty when
    there are fewer groups than shards.
    """
    if not len(sizes):
        return [0] * (shards - 1)
    ends = np.concatenate([[0], np.cumsum(np.asarray(sizes, dtype=np.int64))])
    capacity = smallest_capacity(sizes, shards)
    earliest = [len(sizes)]  # where the last shards may begin at the earliest and still hold the rest
    for _ in range(shards - 1):
        earliest.append(int(np.searchsorted(ends, ends[earliest[-1]] - capacity, side="left")))
    cuts, at = [], 0
    for left in range(shards, 1, -1):
        share = ends[at] + (ends[-1] - ends[at]) / left
        nearest = int(np.searchsorted(ends, share))
        if nearest > at and share - ends[nearest - 1] < ends[min(nearest, len(sizes))] - share:
            nearest -= 1
        latest = int(np.searchsorted(ends, ends[at] + capacity, side="right")) - 1
        at = min(max(nearest, earliest[left - 1], at), latest)
        cuts.append(at)
    return cuts


def assign_shards(docs: DataFrame, shards: int, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Give every row its shard and its slot there, as (doc, size, text_crc32, shard, slot).

    ``doc`` is a struct of the columns named in ``keep``, so other columns of
    any name can travel along.  A row's size is its text's UTF-8 bytes plus 1.
    Texts are ordered by hash and summed into atomic groups; the smallest
    feasible capacity over these consecutive groups is found by binary search,
    and the groups are cut there.  Equal texts share a hash and so a shard.
    Slots count a shard's rows from 0 without gaps.

    A null text counts as an empty one.  Repeated rows each get a slot of
    their own.  An empty table gives an empty result.  Only the groups' sizes,
    a fixed number of them, come to the driver.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(
        F.struct(*keep).alias("doc"),
        F.col("doc_id").alias("_id"),
        (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.pmod(F.xxhash64(text), F.lit(GROUPS)).cast("int").alias("_group"),
        F.pmod(F.xxhash64("doc_id"), F.lit(PARTS)).cast("int").alias("_part"),
    )
    groups = sorted(rows.groupBy("_group").agg(F.sum("size")).collect())
    cuts = cut_points([size for _, size in groups], shards)
    first = [groups[c][0] if c < len(groups) else GROUPS for c in cuts]
    shard = sum(((F.col("_group") >= g).cast("int") for g in first), F.lit(0))
    numbered = number_rows(rows.withColumn("shard", shard), "shard", "_part", [F.col("_id"), F.col("text_crc32")], "slot")
    return numbered.select("doc", "size", "text_crc32", "shard", F.col("slot").cast("long").alias("slot"))


def write_shards(assigned: DataFrame, path: str) -> None:
    """Write what ``assign_shards`` returned as one folder per shard, files in slot order."""
    flat = assigned.select("doc.*", "shard", "slot")
    flat.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def balanced_shards_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 16 shards of nearly equal bytes."""
    placed = assign_shards(read_table(spark, data_dir, "documents"), 16)
    return placed.select(
        "doc.doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
