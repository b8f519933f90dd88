"""Scoring texts for quality with trusted good texts and unlabelled ones.

Nobody has to label bad texts.  A linear model over simple measures of a text (shares of
characters, repeated words and lines, lengths) minimises the non-negative unbiased risk:
unlabelled texts count as bad, less the share of good ones among them.  That share is
estimated first, from the texts that look most like the trusted ones: where almost only
good texts are left, unlabelled and trusted texts thin out at a ratio equal to it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PIECE = 1 << 20
BINS = 10
LETTERS = [*range(65, 91)], [*range(97, 123)], [*range(48, 58)], [*range(128, 192)]  # capitals, small letters, digits, continuation bytes
SIGNS = [c for c in range(9, 127) if not chr(c).isalnum()]


def _byte_counts(text: str) -> np.ndarray:
    counts = np.zeros(256)
    for start in range(0, len(text), PIECE):
        counts += np.bincount(np.frombuffer(text[start:start + PIECE].encode(), np.uint8), minlength=256)
    return counts


def measures(text: str) -> np.ndarray:
    """Shares of kinds of characters and single signs, and how long and how repetitive words and lines are."""
    counts, words = _byte_counts(text), text.split()
    lines = [line for line in text.split("\n") if line.strip()]
    n_words, n_lines = max(len(words), 1), max(len(lines), 1)
    shares = np.append([counts[kind].sum() for kind in LETTERS], counts[SIGNS]) / max(counts.sum(), 1)
    return np.append(shares, [
        np.log1p(len(words)), len(text) / n_words, len(words) / n_lines, len(set(lines)) / n_lines,
        len(set(words)) / n_words ** 0.75, len(set(zip(words, words[1:]))) / n_words, len(set(zip(words, words[1:], words[2:]))) / n_words])


@F.arrow_udf(T.ArrayType(T.FloatType()))
def _measures(texts: pa.Array) -> pa.Array:
    return pa.array((measures(text).astype(np.float32) for text in texts.to_pylist()), pa.list_(pa.float32()))


@dataclass(frozen=True)
class QualityModel:
    """Bin edges of every measure, a weight for every bin, the intercept and the estimated share of good texts."""

    edges: np.ndarray
    weights: np.ndarray
    intercept: float
    prior: float

    def scores(self, rows: np.ndarray) -> np.ndarray:
        return _sigmoid(self.weights[_bins(rows, self.edges)].sum(axis=1) + self.intercept)


def _bins(rows: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """The number of each measure's bin; bins of different measures have different numbers."""
    return (rows[:, :, None] > edges[None]).sum(axis=2) + np.arange(len(edges)) * (edges.shape[1] + 1)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_positive_unlabelled(positive: np.ndarray, unlabelled: np.ndarray, n_features: int, prior: float, steps: int = 400, penalty: float = 1e-3) -> tuple[np.ndarray, float]:
    """Weights of 0/1 features, given as numbers per row, that minimise the non-negative risk.

    The risk is prior * E+[loss(good)] + max(0, Eu[loss(bad)] - prior * E+[loss(bad)]) with the
    logistic loss.  When its second term falls below zero, a step undoes that term alone.
    """
    weights, slopes, scales = np.zeros(n_features + 1), np.zeros(n_features + 1), np.zeros(n_features + 1)
    spread = lambda rows, error: np.append(np.bincount(rows.ravel(), weights=np.repeat(error, rows.shape[1]), minlength=n_features), error.sum()) / len(rows)
    for step in range(1, steps + 1):
        good, other = (weights[rows].sum(axis=1) + weights[-1] for rows in (positive, unlabelled))
        bad_risk = np.logaddexp(0, other).mean() - prior * np.logaddexp(0, good).mean()
        bad_slope = spread(unlabelled, _sigmoid(other)) - prior * spread(positive, _sigmoid(good))
        slope = prior * spread(positive, _sigmoid(good) - 1) + bad_slope if bad_risk >= 0 else -bad_slope
        slope[:-1] += penalty * weights[:-1]
        slopes, scales = 0.9 * slopes + 0.1 * slope, 0.99 * scales + 0.01 * slope ** 2
        weights = weights - 0.02 * (slopes / (1 - 0.9 ** step)) / (np.sqrt(scales / (1 - 0.99 ** step)) + 1e-8)
    return weights[:-1], float(weights[-1])


def estimate_prior(positive: np.ndarray, unlabelled: np.ndarray, least_share: float = 0.05) -> float:
    """The share of good rows among unlabelled ones, from scores that are higher for good rows.

    For each threshold, the share of unlabelled rows above it over that of good rows is at
    least the prior, and close to it where few bad rows are left.  The smallest ratio counts,
    with a margin for chance, over thresholds that ``least_share`` of the good rows pass.
    """
    thresholds = np.quantile(positive, np.linspace(0, 1 - least_share, 50))
    above = lambda scores: 1 - np.searchsorted(np.sort(scores), thresholds) / len(scores)
    margin = np.sqrt(1 / len(positive)) + np.sqrt(1 / len(unlabelled))
    ratios, passed = above(unlabelled) / above(positive), above(positive)
    return float(np.clip(ratios[np.argmin((above(unlabelled) + margin) / passed)], 0.01, 0.99))


def _sample(docs: DataFrame, ids: DataFrame, most: int, id_col: str, text_col: str) -> np.ndarray:
    """Measures of the documents of at most ``most`` of the ids, chosen by their hash."""
    chosen = ids.select(F.col(id_col).alias("chosen")).where("chosen is not null").orderBy(F.xxhash64("chosen"), "chosen").limit(most)
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    rows = texts.join(F.broadcast(chosen), F.col("id") == F.col("chosen")).select("id", _measures("text").alias("measures")).toArrow()
    found = pa.compute.list_flatten(rows.column("measures")).to_numpy().reshape(len(rows), -1 if len(rows) else len(measures("")))
    return found[np.lexsort((*found.T, rows.column("id").to_numpy()))]


def fit_quality(docs: DataFrame, good: DataFrame, max_rows: int = 10_000, id_col: str = "doc_id", text_col: str = "text") -> QualityModel:
    """A model learned from at most ``max_rows`` trusted documents and as many unlabelled ones.

    ``good`` holds the ids of trusted documents; null ids are ignored and a repeated id counts as
    often as it comes.  Only measures of the two samples reach the Spark driver.  The prior is
    estimated on one half of the samples with weights learned from the other, and a score of one
    half is put where that share of the unlabelled documents passes.  Without trusted documents,
    every score is one half.
    """
    positive, unlabelled = (_sample(docs, ids, max_rows, id_col, text_col) for ids in (good, docs))
    if not len(positive):
        return QualityModel(np.zeros((positive.shape[1], BINS - 1)), np.zeros(positive.shape[1] * BINS), 0.0, 0.5)
    edges = np.quantile(unlabelled, np.linspace(0, 1, BINS + 1)[1:-1], axis=0).T
    good_rows, other_rows = _bins(positive, edges), _bins(unlabelled, edges)
    n_features, priors = edges.size + len(edges), []
    for half in (0, 1) if len(positive) > 1 and len(unlabelled) > 1 else ():
        weights, _ = fit_positive_unlabelled(good_rows[half::2], other_rows[half::2], n_features, 0.5)
        priors.append(estimate_prior(*(weights[rows[1 - half::2]].sum(axis=1) for rows in (good_rows, other_rows))))
    prior = float(np.mean(priors or [0.5]))
    weights, _ = fit_positive_unlabelled(good_rows, other_rows, n_features, prior)
    return QualityModel(edges, weights, -float(np.quantile(weights[other_rows].sum(axis=1), 1 - prior)), prior)


def quality_score(text: Column, model: QualityModel, spark: SparkSession) -> Column:
    """Probability from 0 to 1 that a text is good; null texts score as empty ones."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf(T.DoubleType())
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(shared.value.scores(np.array([measures(text) for text in texts.to_pylist()], np.float32)))

    return score(F.coalesce(text, F.lit("")))
