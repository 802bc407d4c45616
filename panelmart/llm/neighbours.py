"""Approximate nearest neighbours by cosine, found through a few random projections.

Vectors of length one are projected on a few random directions.  Squared
distances between projections, divided by the true ones, follow a chi-square
distribution; so once the best matches of a query are nearer than the next
projections allow with a set confidence, its search ends.

A kd-tree over the projections yields them by rising distance.  Its upper
levels spread the vectors over cells, each searched by one task; its lower
levels are built within a cell.  A query first searches its own cell and then
only those that its matches so far don't rule out.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelmart.llm.lineage import keep_result
from panelmart.llm.vectors import usable_vectors
from panelmart.sources.tables import read_table

DIRECTIONS = 10  # an even number, as ``chi_square`` needs
CONFIDENCE = 0.98
# The upper levels of the tree are fitted on so many vectors at most; all are then placed in them.
FIT_ROWS = 20_000
CELL_ROWS = 50_000
LEAF_ROWS = 128
QUERIES_AT_ONCE = 4096


def chi_square(x: float, degrees: int) -> float:
    """Probability that a chi-square variable with an even number of degrees of freedom is at most ``x``."""
    return 1 - math.exp(-x / 2) * sum((x / 2) ** i / math.factorial(i) for i in range(degrees // 2))


def reach(confidence: float, degrees: int) -> float:
    """The value that a chi-square variable does not exceed with probability ``confidence``."""
    low, high = 0.0, 1000.0
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (middle, high) if chi_square(middle, degrees) < confidence else (low, middle)
    return high


REACH = reach(CONFIDENCE, DIRECTIONS)


def units(vectors: pd.Series) -> np.ndarray:
    """Vectors in rows, in double precision, scaled to length one."""
    rows = np.stack(vectors).astype(np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def project(rows: np.ndarray) -> np.ndarray:
    return rows @ np.random.default_rng(0).standard_normal((rows.shape[1], DIRECTIONS))


class KdTree:
    """A space halved ``depth`` times, each part at the median of the widest coordinate of its points."""

    def __init__(self, points: np.ndarray, depth: int):
        self.depth, inner = depth, 2**depth - 1
        self.axes, self.cuts = np.zeros(inner, dtype=np.int64), np.full(inner, np.inf)
        low, high = (np.full((2 * inner + 1, points.shape[1]), x) for x in (-np.inf, np.inf))
        groups = {0: points}
        for node in range(inner):
            own, left, right = groups.pop(node), 2 * node + 1, 2 * node + 2
            if len(own):
                self.axes[node] = np.ptp(own, axis=0).argmax()
                self.cuts[node] = np.median(own[:, self.axes[node]])
            axis, cut = self.axes[node], self.cuts[node]
            over = own[:, axis] > cut
            groups[left], groups[right] = own[~over], own[over]
            low[[left, right]], high[[left, right]] = low[node], high[node]
            high[left, axis] = low[right, axis] = cut
        self.low, self.high = low[inner:], high[inner:]

    def leaves(self, points: np.ndarray) -> np.ndarray:
        """The number of the leaf that holds each point."""
        node = np.zeros(len(points), dtype=np.int64)
        for _ in range(self.depth):
            node = 2 * node + 1 + (points[np.arange(len(points)), self.axes[node]] > self.cuts[node])
        return node - len(self.cuts)

    def distances(self, points: np.ndarray) -> np.ndarray:
        """Squared distance of each point from each leaf's part of the space."""
        total = np.zeros((len(points), len(self.low)))
        for axis, value in enumerate(points.T):
            value = value[:, None]
            total += np.maximum(np.maximum(self.low[:, axis] - value, value - self.high[:, axis]), 0) ** 2
        return total


class Cell:
    """The vectors of one cell, ready for searches."""

    def __init__(self, rows: pd.DataFrame):
        rows = rows.sort_values("id", ignore_index=True)
        self.ids, self.rows = rows["id"].to_numpy(), units(rows["vector"])
        points = project(self.rows)
        self.tree = KdTree(points, max(0, math.ceil(math.log2(len(rows) / LEAF_ROWS))))
        leaf = self.tree.leaves(points)
        self.members = np.split(np.argsort(leaf, kind="stable"), np.searchsorted(np.sort(leaf), np.arange(1, len(self.tree.low))))

    def search(self, queries: np.ndarray, limits: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and cosines of the ``count`` best matches of each query, best first; ties by id.

        Leaves are taken by rising projected distance.  A query stops when the
        next one is too far for a match better than its worst so far, or than
        ``limits``, the squared distance of its worst match elsewhere.
        """
        far = self.tree.distances(project(queries))
        turns = np.argsort(far, axis=1, kind="stable")
        # Places are in id order, so the smaller place wins a tie; -1 stands for no match yet.
        place, score = np.full((len(queries), count), -1), np.full((len(queries), count), -np.inf)
        limits = limits.copy()
        for leaf in turns.T:
            going = far[np.arange(len(queries)), leaf] <= REACH * limits + 1e-9
            if not going.any():
                break
            for k in np.unique(leaf[going]):
                who, members = np.flatnonzero(going & (leaf == k)), self.members[k]
                # Rounded, so that equal vectors tie wherever they stand.
                new = np.round(queries[who] @ self.rows[members].T, 12)
                scores = np.hstack([score[who], new])
                places = np.hstack([place[who], np.broadcast_to(members, new.shape)])
                best = np.lexsort((places, -scores), axis=1)[:, :count]
                score[who], place[who] = np.take_along_axis(scores, best, 1), np.take_along_axis(places, best, 1)
                limits[who] = np.minimum(limits[who], np.maximum(2 - 2 * score[who, -1], 0))
        return place, (queries[:, None, :] * self.rows[place]).sum(axis=2)


def search_cells(cells: DataFrame, queries: DataFrame, count: int) -> DataFrame:
    """Each query (cell, query, vector, limit) with its best matches in that cell, ``ids`` and ``scores``, and their limit."""
    columns = ["query", "vector", "limit", "ids", "scores"]

    def work(rows: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if not len(asked) or not len(rows):
            none = pd.Series([[]] * len(asked), index=asked.index, dtype=object)
            return asked.assign(ids=none, scores=none)[columns]
        cell, parts = Cell(rows), []
        for i in range(0, len(asked), QUERIES_AT_ONCE):
            part = asked.iloc[i : i + QUERIES_AT_ONCE]
            place, score = cell.search(units(part["vector"]), part["limit"].to_numpy(), count)
            worst = np.where(place[:, -1] >= 0, np.maximum(2 - 2 * score[:, -1], 0), np.inf)
            parts.append(
                part.assign(
                    limit=np.minimum(part["limit"], worst),
                    ids=[cell.ids[p[p >= 0]] for p in place],
                    scores=[s[p >= 0] for p, s in zip(place, score)],
                )[columns]
            )
        return pd.concat(parts)

    kind = queries.schema["vector"].dataType.simpleString()
    schema = f"query bigint, vector {kind}, limit double, ids array<bigint>, scores array<double>"
    return cells.groupBy("cell").cogroup(queries.groupBy("cell")).applyInPandas(work, schema)


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, count: int = 5) -> DataFrame:
    """For every query its ``count`` nearest vectors by cosine, as (query_id, rank, id, score).

    Both tables hold (id, vector), all vectors being of one length, finite and not
    zero.  A row with the query's id is never its neighbour.  Ties go to the smaller id, and a query has
    fewer neighbours only if there are no more vectors.

    Of equal vectors only the ``count`` + 1 smallest ids can be neighbours, so
    only those are searched, and equal queries are searched for once.
    """
    copies = Window.partitionBy("vector").orderBy("id")
    kept = vectors.withColumn("_copy", F.row_number().over(copies)).where(F.col("_copy") <= count + 1).drop("_copy")
    kept = keep_result(kept.select("id", "vector"))
    sample = kept.orderBy(F.xxhash64("id")).limit(FIT_ROWS).select("vector").toPandas()
    if not len(sample):
        return vectors.sparkSession.createDataFrame([], "query_id bigint, rank int, id bigint, score double")
    wanted = max(kept.count() / CELL_ROWS, 2 * vectors.sparkSession.sparkContext.defaultParallelism)
    tree = KdTree(project(units(sample["vector"])), math.ceil(math.log2(wanted)))

    def home(batches):
        for batch in batches:
            if len(batch):
                yield batch.assign(cell=tree.leaves(project(units(batch["vector"]))))

    def elsewhere(batches):
        for batch in batches:
            for i in range(0, len(batch), QUERIES_AT_ONCE):
                part = batch.iloc[i : i + QUERIES_AT_ONCE]
                points = project(units(part["vector"]))
                near = tree.distances(points) <= REACH * part["limit"].to_numpy()[:, None] + 1e-9
                near[np.arange(len(part)), tree.leaves(points)] = False
                which, cell = np.nonzero(near)
                yield part.iloc[which].assign(cell=cell)

    kind = kept.schema["vector"].dataType.simpleString()
    cells = kept.mapInPandas(home, f"id bigint, vector {kind}, cell int")
    asked = queries.groupBy("vector").agg(F.min("id").alias("query")).withColumn("limit", F.lit(float("inf")))
    columns = f"query bigint, vector {kind}, limit double"
    asked = asked.select("query", "vector", "limit").mapInPandas(home, f"{columns}, cell int")
    first = keep_result(search_cells(cells, asked, count + 1))
    others = first.select("query", "vector", "limit").mapInPandas(elsewhere, f"{columns}, cell int")
    found = first.unionByName(search_cells(cells, others, count + 1))
    found = found.select("query", F.inline(F.arrays_zip(F.col("ids").alias("id"), F.col("scores").alias("score"))))
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id"))
    best = found.withColumn("place", place).where(F.col("place") <= count + 1).groupBy("query")
    best = best.agg(F.sort_array(F.collect_list(F.struct("place", "id", "score"))).alias("matches"))
    best = first.select("query", "vector").join(best, "query").select("vector", "matches")
    own = queries.select(F.col("id").alias("query_id"), "vector").join(best, "vector")
    others = F.slice(F.filter("matches", lambda m: m["id"] != F.col("query_id")), 1, count)
    out = own.select("query_id", F.posexplode(others).alias("place", "match"))
    return out.select("query_id", (F.col("place") + 1).alias("rank"), "match.id", "match.score")


def embedding_neighbours(rows: DataFrame, every: int = 50, count: int = 5) -> DataFrame:
    """The nearest embeddings of every row whose vec_id is divisible by ``every``.

    Null and zero vectors, and those with null or non-finite components, take no
    part, neither as queries nor as neighbours; an empty table gives no rows.
    Rows that share a vec_id are searched for once each and may show up as neighbours of others repeatedly.
    """
    named = rows.select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    usable, _ = usable_vectors(named, "vector")
    usable = usable.where(F.exists("vector", lambda x: x != 0))
    found = nearest_neighbours(usable, usable.where(F.col("id") % every == 0), count)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def embedding_neighbours_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return embedding_neighbours(read_table(spark, data_dir, "embeddings"))
