"""Joining documents whose sets of word shingles are similar."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelmart.llm.components import connected_components
from panelmart.llm.hashes import TextHashes, scramble, shingles
from panelmart.llm.lineage import keep_result
from panelmart.llm.words import document_key
from panelmart.session import broadcast_if_small
from panelmart.sources.tables import read_table

WORDS = 5
# Sets are similar if their intersection has at least this percentage of their union.
PERCENT = 80
# Shingles that one task compares at a time.
REGION_SHINGLES = 4_000_000
# Regions of fewer sets are compared without pivots.
SMALL_REGION = 64


def shingle_set(text: str | None) -> np.ndarray:
    """The distinct shingles of a text, as sorted hashes."""
    return np.unique(shingles(TextHashes(text).words(), WORDS))


def least_shared(size: int) -> int:
    """How many shingles a set of this size shares at least with any similar one."""
    return -(-PERCENT * size // 100)


def first_shared(size: int) -> int:
    """How many shared shingles the first filter looks for in a set of this size."""
    return 1 + size // 10


def digest(shingle: np.ndarray) -> int:
    """One number for a whole set."""
    return int(scramble(shingle + np.uint64(len(shingle))).sum(dtype=np.uint64).astype(np.int64))


def set_sizes(docs: DataFrame) -> DataFrame:
    """Every document's number of shingles and digest, as (key, size, digest, probes, enough).

    ``probes`` and ``enough`` are the bounds used by ``candidates``.
    """
    def measure(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            sets = [shingle_set(text) for text in frame.pop("text")]
            sizes = [len(s) for s in sets]
            yield frame.assign(
                size=sizes,
                digest=[digest(s) for s in sets],
                probes=[n - least_shared(n) + first_shared(n) for n in sizes],
                enough=[first_shared(least_shared(n)) for n in sizes],
            )

    flat = docs.select(document_key().alias("key"), "text").select("key.*", "text")
    kinds = "doc_id bigint, text_hash bigint, size bigint, digest bigint, probes bigint, enough bigint"
    return flat.mapInPandas(measure, kinds).select(F.struct("doc_id", "text_hash").alias("key"), "size", "digest", "probes", "enough")


def candidates(docs: DataFrame, sizes: DataFrame) -> DataFrame:
    """The distinct sets that may be similar to another one, as (digest, key, size).

    Similar sets share ``least_shared`` s of the greater size.  In hash order,
    the first k shared shingles stand among the first n - s + k of each.  Only
    these are compared: a set is dropped when too few of them occur in any
    other set.  Each shingle is reduced to two of its owners before it moves,
    so frequent ones cost no more than rare ones.
    """
    def probe(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for i in range(0, len(frame), 500):
                sets = [shingle_set(text) for text in frame["text"].iloc[i : i + 500]]
                parts = [s[: len(s) - least_shared(len(s)) + first_shared(len(s))] for s in sets]
                owner = np.repeat(np.array([digest(s) for s in sets], dtype=np.int64), [len(p) for p in parts])
                yield pd.DataFrame({"shingle": np.concatenate(parts).view(np.int64), "digest": owner})

    probes = docs.select("text").mapInPandas(probe, "shingle bigint, digest bigint")
    owners = probes.groupBy("shingle").agg(F.min("digest").alias("digest"), F.max("digest").alias("other"))
    alone = owners.where("digest = other").groupBy("digest").agg(F.count(F.lit(1)).alias("alone"))
    sets = sizes.where("size > 0").groupBy("digest", "size", "probes", "enough").agg(F.min("key").alias("key"))
    shared = F.least("probes", "size") - F.coalesce("alone", F.lit(0))
    return sets.join(alone, "digest", "left").where(shared >= F.col("enough")).select("digest", "key", "size")


def full_sets(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """All shingles of the chosen sets, as (digest, size, shingles), from one document each."""
    def collect(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            sets = [shingle_set(text).view(np.int64) for text in frame["text"]]
            yield pd.DataFrame({"digest": frame["digest"], "size": [len(s) for s in sets], "shingles": sets})

    texts = docs.select(document_key().alias("key"), "text").join(broadcast_if_small(chosen.select("key", "digest")), "key")
    texts = texts.select("digest", "text")
    return texts.mapInPandas(collect, "digest bigint, size bigint, shingles array<bigint>").dropDuplicates(["digest"])


def regions(sets: DataFrame) -> DataFrame:
    """Sets that a chain of shared rare shingles connects, as (digest, region).

    Sets in different regions can't be similar: of a set's shingles, ordered
    from rare to frequent, one of the first n - s + 1 would have to be shared.
    """
    each = sets.select("digest", "size", F.explode("shingles").alias("shingle"))
    owners = each.groupBy("shingle").agg(F.count(F.lit(1)).alias("owners"), F.min("digest").alias("pivot")).where("owners > 1")
    shared = each.join(owners, "shingle").groupBy("digest", "size").agg(
        F.array_sort(F.collect_list(F.struct("owners", "shingle", "pivot"))).alias("shared")
    )
    alone = F.col("size") - F.size("shared")
    first = F.col("size") - F.ceil(F.col("size") * F.lit(PERCENT) / 100) + 1 - alone
    rare = shared.where(first > 0).select("digest", F.explode(F.slice("shared", F.lit(1), first.cast("int"))).alias("s"))
    rare = keep_result(rare.select("digest", "s.shingle"))
    pivots = rare.groupBy("shingle").agg(F.min("digest").alias("b"), F.max("digest").alias("c")).where("b <> c")
    edges = rare.join(pivots, "shingle").select(F.col("digest").alias("a"), "b").distinct()
    return connected_components(edges).select(F.col("node").alias("digest"), F.col("component").alias("region"))


class Region:
    """Sets of shingles with an index from shingle to owners."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(s) for s in sets])
        every = np.concatenate(sets)
        order = np.argsort(every, kind="stable")
        self.shingles, self.owners = every[order], np.repeat(np.arange(len(sets)), self.sizes)[order]
        self.sets = sets

    def shared_with(self, i: int) -> np.ndarray:
        """How many shingles each set shares with set ``i``."""
        left = np.searchsorted(self.shingles, self.sets[i], side="left")
        right = np.searchsorted(self.shingles, self.sets[i], side="right")
        lengths = right - left
        at = np.arange(lengths.sum()) + np.repeat(left - np.cumsum(lengths) + lengths, lengths)
        return np.bincount(self.owners[at], minlength=len(self.sets))

    def distance(self, i: int) -> tuple[np.ndarray, np.ndarray]:
        """Jaccard distance of set ``i`` to every set, and which ones are similar to it."""
        shared = self.shared_with(i)
        union = self.sizes + self.sizes[i] - shared
        return 1 - shared / union, 100 * shared >= PERCENT * union


def similar_groups(sets: list[np.ndarray]) -> np.ndarray:
    """For each set the index of one set of its group; groups are what links of similar sets connect.

    Pivots cut the sets into Voronoi regions.  A set within half a distance of
    its nearest pivot is at home there; sets far from all pivots form a region
    of their own.  Similar sets are at most 0.2 apart, so by the triangle
    inequality a region misses no link if it also takes in the sets up to 0.2
    beyond its border.  Regions are joined in the same way, until they are
    small or pivots no longer divide them.  Then sets are compared one by one
    with all others, but only those outside of the largest group so far: links
    inside a group don't change it.
    """
    whole, group = Region(sets), np.arange(len(sets))
    reach, border = 1 - PERCENT / 100 + 1e-9, 0.5

    def link(i: int, others: np.ndarray) -> None:
        met = np.unique(np.append(group[others], group[i]))
        if len(met) > 1:
            group[np.isin(group, met)] = met[0]

    def compare(members: np.ndarray, region: Region) -> None:
        open_ = np.ones(len(members), dtype=bool)
        while True:
            names, sizes = np.unique(group[members], return_counts=True)
            left = np.flatnonzero(open_ & (group[members] != names[sizes.argmax()]))
            if not len(left):
                return
            for i in left[: max(1, len(left) // 8)]:
                link(members[i], members[region.distance(i)[1]])
                open_[i] = False

    pending = [np.arange(len(sets))]
    while pending:
        members = pending.pop()
        region = whole if len(members) == len(sets) else Region([sets[i] for i in members])
        if len(members) <= SMALL_REGION:
            compare(members, region)
            continue
        pivots = np.linspace(0, len(members) - 1, int(np.sqrt(len(members)))).astype(int)
        measured = [region.distance(i) for i in pivots]
        for i, (_, near) in zip(pivots, measured):
            link(members[i], members[near])
        far = np.stack([d for d, _ in measured])
        nearest, home = far.min(axis=0), far.argmin(axis=0)
        parts = [np.flatnonzero(nearest > border - reach)] if (nearest > border).any() else []
        for p in np.unique(home[nearest <= border]):
            parts.append(np.flatnonzero(far[p] <= border + reach))
        if sum(len(p) for p in parts) > 1.5 * len(members) or max(len(p) for p in parts) == len(members):
            compare(members, region)
        else:
            pending.extend(members[p] for p in parts if len(p) > 1)
    return group


def similar_links(sets: DataFrame, placed: DataFrame) -> DataFrame:
    """Links (a, b) of digests that connect every group of similar sets.

    A region is joined in one task, or if it is too large for that, in one task
    for each pair of its blocks.
    """
    within = sets.join(placed, "digest")
    blocks = placed.join(sets.select("digest", "size"), "digest").groupBy("region").agg(
        F.ceil(F.sum("size") / REGION_SHINGLES).cast("int").alias("blocks")
    )
    own = F.pmod(F.xxhash64("digest"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    tasks = within.join(blocks, "region").withColumn("own", own).withColumn("other", other).select(
        "region", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "digest", "shingles"
    )

    def join(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("digest")
        names = frame["digest"].to_numpy()
        group = similar_groups(list(frame["shingles"]))
        linked = group != np.arange(len(group))
        return pd.DataFrame({"a": names[linked], "b": names[group[linked]]})

    return tasks.groupBy("region", "i", "j").applyInPandas(join, "a bigint, b bigint")


def similar_documents(docs: DataFrame) -> DataFrame:
    """The group of similar documents that each one belongs to, as (key, n_shingles, component_id, is_first).

    Words are runs of characters other than white space, A to Z in lower case.
    A document's set holds its distinct runs of five words, or all of its words
    if they are fewer.  Two documents are linked if their sets' intersection has
    at least 80 % of the union, and a group is what links connect.  Its name is
    its smallest doc_id; that document is marked as the first.

    Null texts and texts without words have no shingles and stay alone.
    Repeated rows each get their group.  Documents without an id take part, and
    a group of nothing else has no name.
    """
    sizes = keep_result(set_sizes(docs))
    sets = keep_result(full_sets(docs, keep_result(candidates(docs, sizes))))
    links = keep_result(similar_links(sets, keep_result(regions(sets))))
    groups = connected_components(links).select(F.col("node").alias("digest"), "component")
    ranked = F.struct(F.col("key.doc_id").isNull().alias("no_id"), "key")
    named = sizes.where("size > 0").groupBy("digest").agg(F.min(ranked).alias("first"))
    named = keep_result(named.join(groups, "digest", "left").withColumn("component", F.coalesce("component", "digest")))
    least = named.groupBy("component").agg(F.min("first").alias("first"))
    firsts = named.select("digest", "component").join(least, "component").select("digest", F.col("first.key").alias("first"))
    result = ["key", F.col("size").alias("n_shingles"), F.col("first.doc_id").alias("component_id"), (F.col("key") == F.col("first")).alias("is_first")]
    similar = sizes.where("size > 0").join(firsts, "digest").select(*result)
    return similar.unionByName(sizes.where("size = 0").withColumn("first", F.col("key")).select(*result))


def keep_first_documents(docs: DataFrame) -> DataFrame:
    """The documents without near duplicates: of each group of similar ones the first stays.

    Rows repeated with id and text stay once; everything else about a row is kept.
    """
    repeats = similar_documents(docs).where("not is_first").select("key").distinct()
    keyed = docs.select(F.struct(*docs.columns).alias("doc"), document_key().alias("key"))
    return keyed.join(broadcast_if_small(repeats), "key", "left_anti").dropDuplicates(["key"]).select("doc.*")


def similar_documents_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents."""
    found = similar_documents(read_table(spark, data_dir, "documents"))
    return found.select("key.doc_id", "n_shingles", "component_id")
