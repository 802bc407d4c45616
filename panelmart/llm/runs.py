"""Runs: stretches of a text in which a sequence of words repeats itself back to back.

Boilerplate, broken scrapes and looping generators leave such runs.  They are
found exactly, in time linear in the text: every run has a Lyndon root, a
longest Lyndon word of the text under the order of words or its reverse.  Each
such word is extended to both sides as far as its period holds.  How far is
read from two suffix trees, of the text and of its reversal, as the depth of
the lowest common ancestor of two leaves.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelmart.llm.hashes import TextHashes, shingles

WORD = re.compile(r"[^\x20\x09-\x0D]+")
# Shorter runs are left alone, however often they repeat.
MIN_WORDS = 12
FOUND = T.StructType(
    [
        T.StructField("runs", T.ArrayType(T.StructType([T.StructField(n, T.LongType()) for n in ("start", "length", "period")]))),
        T.StructField("collapsed", T.StringType()),
    ]
)


def suffix_tree(symbols: list[int]) -> tuple[list, list, list, list]:
    """Ukkonen's suffix tree of ``symbols``, whose last one occurs only once.

    Returns for every node where the label of the edge to it starts and ends,
    its children by first symbol (None for a leaf), and the suffix a leaf stands for.
    """
    size = len(symbols)
    starts, ends, children, suffixes, links = [0], [0], [{}], [-1], [0]

    def add(start, end, below, suffix):
        starts.append(start)
        ends.append(end)
        children.append(below)
        suffixes.append(suffix)
        links.append(0)
        return len(starts) - 1

    node = edge = length = waiting = 0
    for i, symbol in enumerate(symbols):
        waiting += 1
        unlinked = 0
        while waiting:
            if not length:
                edge = i
            first = symbols[edge]
            child = children[node].get(first)
            if child is None:
                children[node][first] = add(i, size, None, i - waiting + 1)
                reached = node
            else:
                span = ends[child] - starts[child]
                if length >= span:
                    edge, length, node = edge + span, length - span, child
                    continue
                middle = starts[child] + length
                if symbols[middle] == symbol:
                    length += 1
                    if unlinked:
                        links[unlinked] = node
                    break
                reached = add(starts[child], middle, {symbols[middle]: child}, -1)
                children[node][first] = reached
                starts[child] = middle
                children[reached][symbol] = add(i, size, None, i - waiting + 1)
            if unlinked:
                links[unlinked] = reached
            unlinked = reached
            waiting -= 1
            if node == 0 and length:
                length -= 1
                edge = i - waiting + 1
            else:
                node = links[node]
    return starts, ends, children, suffixes


class CommonPrefixes:
    """How many symbols two suffixes share from their start, each answered in constant time.

    A tour through the suffix tree, children in symbol order, notes the depth
    at which it turns between one leaf and the next.  The lowest common ancestor of two leaves
    is the least such depth between them; a table holds the least of every
    stretch whose length is a power of two.
    """

    def __init__(self, symbols: list[int]):
        starts, ends, children, suffixes = suffix_tree([*symbols, -1])
        leaves, turns, turn = [], [], None
        stack = [(0, 0)]
        while stack:
            node, depth = stack.pop()
            if turn is None:
                turn = depth
            below = children[node]
            if below is None:
                leaves.append(suffixes[node])
                turns.append(turn)
                turn = None
            else:
                depth += ends[node] - starts[node]
                stack.extend((below[s], depth) for s in sorted(below, reverse=True))
        self.rank = np.empty(len(leaves), dtype=np.int64)
        self.rank[leaves] = np.arange(len(leaves))
        self._least = [np.array(turns, dtype=np.int32)]
        while 2 << (len(self._least) - 1) <= len(turns):
            half, last = 1 << (len(self._least) - 1), self._least[-1]
            self._least.append(np.minimum(last[:-half], last[half:]))

    def shared(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Symbols shared by the suffixes that start at ``a`` and, elsewhere, at ``b``."""
        first, last = np.sort([self.rank[a], self.rank[b]], axis=0)
        level = np.frexp(last - first)[1] - 1
        out = np.empty(len(first), dtype=np.int64)
        for k in np.unique(level):
            at = level == k
            out[at] = np.minimum(self._least[k][first[at] + 1], self._least[k][last[at] + 1 - (1 << k)])
        return out


def lyndon_roots(rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First word and end of the longest Lyndon word from every place, under both orders of words.

    It ends where the next smaller suffix starts, or in the reverse order the next greater one.
    """
    ranks, smaller, greater, found = rank.tolist(), [], [], []
    for i in range(len(ranks) - 1, -1, -1):
        own = ranks[i]
        for stack, sign in ((smaller, 1), (greater, -1)):
            while stack and sign * ranks[stack[-1]] > sign * own:
                stack.pop()
            if stack:
                found.append((i, stack[-1]))
            stack.append(i)
    first, end = np.array(found, dtype=np.int64).reshape(-1, 2).T
    return first, end


def runs_of(symbols: list[int], min_length: int = MIN_WORDS) -> np.ndarray:
    """Every run of at least ``min_length`` symbols as (start, length, smallest period), by start and period."""
    size = len(symbols)
    after, before = CommonPrefixes(symbols), CommonPrefixes(symbols[::-1])
    first, end = lyndon_roots(after.rank)
    period = end - first
    left = before.shared(size - first, size - end)
    length = left + period + after.shared(first, end)
    runs = np.stack([first - left, length, period], axis=1)[length >= np.maximum(min_length, 2 * period)]
    runs = np.unique(runs, axis=0)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def repeating_stretches(text: str | None, min_length: int) -> list[tuple[int, int]]:
    """Where in a text, in words, runs of ``min_length`` words can lie.

    Each word of a run lies in a sequence of half that length that the text
    holds twice.  Most texts have none, and need no suffix tree.
    """
    half = min_length // 2
    words = TextHashes(text).words()
    if len(words) < min_length:
        return []
    _, which, copies = np.unique(shingles(words, half), return_inverse=True, return_counts=True)
    edges = np.zeros(len(words) + 1, dtype=np.int64)
    again = np.flatnonzero(copies[which] > 1)
    np.add.at(edges, again, 1)
    np.add.at(edges, again + half, -1)
    inside = (np.cumsum(edges[:-1]) > 0).view(np.int8)
    bounds = np.flatnonzero(np.diff(inside, prepend=np.int8(0), append=np.int8(0))).tolist()
    return [(a, b) for a, b in zip(bounds[::2], bounds[1::2]) if b - a >= min_length]


def text_runs(text: str | None, min_length: int = MIN_WORDS) -> tuple[list[dict], str]:
    """A text's runs, and its words without the repeats: of each run, only its first period stays."""
    words = WORD.findall(text or "")
    found, dropped = [], np.zeros(len(words) + 1, dtype=np.int64)
    for a, b in repeating_stretches(text, min_length):
        numbers: dict[str, int] = {}
        runs = runs_of([numbers.setdefault(w, len(numbers)) for w in words[a:b]], min_length)
        runs[:, 0] += a
        np.add.at(dropped, runs[:, 0] + runs[:, 2], 1)
        np.add.at(dropped, runs[:, 0] + runs[:, 1], -1)
        found += [{"start": s, "length": n, "period": p} for s, n, p in runs.tolist()]
    if found:
        words = [w for w, d in zip(words, np.cumsum(dropped)) if not d]
    return found, " ".join(words)


@F.pandas_udf(FOUND)
def found_runs(text: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([text_runs(t) for t in text], columns=["runs", "collapsed"])


def find_runs(docs: DataFrame) -> DataFrame:
    """Every document with its ``runs`` and its ``collapsed`` text, in place of columns of these names.

    A run is a stretch of at least twelve words, and of at least two periods,
    that no neighbouring word extends.  ``runs`` holds its first word, counted
    from 0, its length and its smallest period, in words, by start and period.
    ``collapsed`` is the text with one space between words and each run cut to its first
    period.  A null, empty or blank text has no runs and collapses to an
    empty one.  Every row is handled on its own, so repeated rows give
    repeated results.
    """
    found = docs.withColumn("runs", found_runs("text"))
    return found.withColumns({"collapsed": F.col("runs.collapsed"), "runs": F.col("runs.runs")})


def run_digests(docs: DataFrame) -> DataFrame:
    """One row per document: how many runs it has, its longest one, and digests of all and of the collapsed text.

    Of several longest runs the one with the smallest start, then period,
    counts; a document without runs has nulls there.  ``exponent_milli`` says
    how often the longest run repeats, in thousandths.
    """
    found = find_runs(docs.select("doc_id", "text"))
    longest = F.array_max(
        F.transform("runs", lambda r: F.struct(r["length"], (-r["start"]).alias("before"), (-r["period"]).alias("within")))
    )
    as_line = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = found.withColumn("_longest", longest)
    length, start, period = F.col("_longest.length"), -F.col("_longest.before"), -F.col("_longest.within")
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        start.alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.floor(1000 * length / period).alias("exponent_milli"),
        F.sha2(F.array_join(as_line, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
