"""Scoring texts for toxicity with a classifier that needs no clean examples."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelmart.llm.hashes import WORD_BYTE, TextHashes
from panelmart.sources.tables import read_table

# Terms are hashed to this many numbers.
TERMS = 1 << 20
# A word counts in full and by its first bytes, so that stems are learned too.
STEMS = (4, 5, 6, 7, 8, 9)
# Texts count as toxic from this score on.
TOXIC = 0.7


def term_weights(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct terms of a text and their weights, damped for repeats and for long texts."""
    hashes = TextHashes(text, WORD_BYTE)
    every = np.concatenate([hashes.words(), *[hashes.prefixes(n) for n in STEMS]])
    terms, counts = np.unique(every % np.uint64(TERMS), return_counts=True)
    return terms.astype(np.int64), np.log1p(counts) / np.sqrt(1 + np.log1p(len(hashes.starts)))


class Classifier(NamedTuple):
    """A logistic model over terms; terms not listed weigh nothing."""

    terms: np.ndarray
    weights: np.ndarray
    bias: float

    def scorer(self) -> Callable[[str | None], float]:
        """A function from a text to the probability that it is positive."""
        dense = np.zeros(TERMS)
        dense[self.terms] = self.weights

        def score(text: str | None) -> float:
            terms, values = term_weights(text)
            return float(0.5 * (1 + np.tanh(0.5 * (dense[terms] @ values + self.bias))))

        return score


class Examples:
    """Texts as sparse rows over a list of terms; other terms are not kept."""

    def __init__(self, texts: list[str | None], terms: np.ndarray):
        place = np.full(TERMS, -1)
        place[terms] = np.arange(len(terms))
        columns, values = [], []
        for text in texts:
            found, weights = term_weights(text)
            known = place[found] >= 0
            columns.append(place[found[known]])
            values.append(weights[known])
        self.size, self.width = len(texts), len(terms)
        self.row = np.repeat(np.arange(len(texts)), [len(c) for c in columns])
        self.column, self.value = np.concatenate(columns), np.concatenate(values)

    def outputs(self, weights: np.ndarray, bias: float) -> np.ndarray:
        return np.bincount(self.row, self.value * weights[self.column], self.size) + bias

    def gradient(self, by_output: np.ndarray) -> np.ndarray:
        return np.bincount(self.column, self.value * by_output[self.row], self.width)


def texts_with(texts: list[str | None]) -> np.ndarray:
    """For each term the number of texts that hold it."""
    counts = np.zeros(TERMS, dtype=np.int64)
    for text in texts:
        counts[term_weights(text)[0]] += 1
    return counts


def telling_terms(positive: list[str | None], unlabelled: list[str | None], prior: float, support: int, ratio: float) -> np.ndarray:
    """Terms found in ``support`` positive texts and at least ``ratio`` times as often there as in negative ones.

    Of the unlabelled texts a share ``prior`` is positive; what those leave of a
    term's frequency is its frequency in negative texts.  Terms whose frequencies
    differ by less than two standard errors may be there by chance and are left out.
    """
    in_positive, in_unlabelled = texts_with(positive), texts_with(unlabelled)
    often, overall = in_positive / len(positive), in_unlabelled / len(unlabelled)
    in_negative = (overall - prior * often) / (1 - prior)
    error = np.sqrt(often * (1 - often) / len(positive) + overall * (1 - overall) / len(unlabelled))
    return np.flatnonzero((in_positive >= support) & (often >= ratio * in_negative) & (often - overall >= 2 * error))


def fit(
    positive: list[str | None], unlabelled: list[str | None], prior: float, support: int = 3, ratio: float = 3.0,
    steps: int = 400, rate: float = 0.1, shrink: float = 1e-5,
) -> Classifier:
    """Learn from positive and unlabelled texts, of which a share ``prior`` is positive.

    The risk of calling the unlabelled texts negative, less the part that the
    positives among them cause, estimates the risk on true negatives.  It can't
    be below zero; once it is, the model has begun to memorise, and the steps go
    back up that term until it is not.  Gradients are taken over all examples
    and followed with momentum and a rate for each weight.

    In the end the bias is lowered where more than the share ``prior`` of the
    unlabelled texts would count as toxic.
    """
    prior = min(max(prior, 1e-6), 1 - 1e-6)
    bias = np.log(prior / (1 - prior))
    if not positive or not unlabelled:
        return Classifier(np.zeros(0, dtype=np.int64), np.zeros(0), float(bias))
    terms = telling_terms(positive, unlabelled, prior, support, ratio)
    p, u = Examples(positive, terms), Examples(unlabelled, terms)
    model = np.append(np.zeros(len(terms)), bias)
    mean, square = np.zeros_like(model), np.zeros_like(model)
    for step in range(1, steps + 1):
        at_p, at_u = (e.outputs(model[:-1], model[-1]) for e in (p, u))
        chance_p, chance_u = (0.5 * (1 + np.tanh(0.5 * z)) for z in (at_p, at_u))
        negative_risk = np.logaddexp(0, at_u).mean() - prior * np.logaddexp(0, at_p).mean()
        if negative_risk >= 0:
            by_p, by_u = prior * (chance_p - 1) - prior * chance_p, chance_u
        else:
            by_p, by_u = prior * chance_p, -chance_u
        by_p, by_u = by_p / p.size, by_u / u.size
        slope = np.append(p.gradient(by_p) + u.gradient(by_u) + shrink * model[:-1], by_p.sum() + by_u.sum())
        mean = 0.9 * mean + 0.1 * slope
        square = 0.999 * square + 0.001 * slope**2
        model -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-9)
    most = np.log(TOXIC / (1 - TOXIC)) - np.quantile(u.outputs(model[:-1], 0.0), 1 - prior)
    return Classifier(terms, model[:-1], float(min(model[-1], most)))


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept for evaluation: a third of them, by a checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def texts_of(docs: DataFrame, ids: DataFrame, most: int) -> list[str | None]:
    """Texts of at most ``most`` of the given ids, chosen by a hash of the id."""
    chosen = ids.dropna().distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    found = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").collect()
    return [row["text"] for row in sorted(found, key=lambda row: (row["doc_id"], row["text"] or ""))]


def train(docs: DataFrame, labels: DataFrame, most_positive: int = 3000, most_unlabelled: int = 9000) -> Classifier:
    """Fit a classifier to toxic documents and to documents of any kind, none of them held out.

    At most ``most_positive`` and ``most_unlabelled`` documents are used; these
    bounds hold for any size of the corpus.  The share of toxic documents is
    taken from the labels.
    """
    known = labels.select("doc_id", "toxic").where(~held_out(F.col("doc_id")) & F.col("toxic").isNotNull())
    share = known.agg(F.avg("toxic")).first()[0]
    positive = texts_of(docs, known.where("toxic = 1").select("doc_id"), most_positive)
    unlabelled = texts_of(docs, docs.select("doc_id").where(~held_out(F.col("doc_id"))), most_unlabelled)
    return fit(positive, unlabelled, share or 0.0)


def toxicity_score(model: Classifier) -> Callable[..., Column]:
    """A column function that gives a text's probability of being toxic."""
    context = SparkSession.getActiveSession().sparkContext
    shared = context.broadcast(model)

    @F.pandas_udf(T.DoubleType())
    def score(text: pd.Series) -> pd.Series:
        return text.map(shared.value.scorer()).astype(float)

    return score


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that a classifier trained on them does not call toxic, as they are."""
    score = toxicity_score(train(docs, labels))
    return docs.select(F.struct(*docs.columns).alias("doc"), score("text").alias("score")).where(F.col("score") < TOXIC).select("doc.*")


def toxicity_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, by a model that has seen no held-out label.

    Null and empty texts get the score of a text without any telling word.
    """
    docs = read_table(spark, data_dir, "documents")
    score = toxicity_score(train(docs, read_table(spark, data_dir, "labels")))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC).cast("int"))
