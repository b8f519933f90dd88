"""Scoring texts for toxicity by weak supervision.

Many weak voters look at each text of a bounded sample, labelled or not: terms (whole
words and word beginnings) and a few patterns.  Labels only choose the terms.  A
generative model learns from the votes alone how often each voter fires on toxic and on
clean texts, and how strongly voters repeat each other.  Its posterior labels train a
linear classifier over words and word beginnings, which then scores every document.
"""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LETTERS = re.compile(r"[^\W\d_]+")
PATTERNS = {
    "shouting": re.compile(r"\b[A-Z]{4,}\W+[A-Z]{4,}\b"),
    "exclaiming": re.compile(r"!{2,}"),
    "addressing": re.compile(r"(?i)\byou(?:'re| are)\b"),
}
PREFIXES = (4, 5, 6)
FEATURES = 1 << 20


def _number(name: str) -> int:
    return zlib.crc32(name.encode()) % FEATURES


def _word_features(word: str) -> list[int]:
    return [_number(word), *(_number(f"{word[:n]}*") for n in PREFIXES if len(word) > n)]


def _pattern_features(text: str) -> list[int]:
    return [_number(f"~{name}") for name, pattern in PATTERNS.items() if pattern.search(text)]


@F.arrow_udf(T.ArrayType(T.IntegerType()))
def _features(texts: pa.Array) -> pa.Array:
    return pa.array(([*_pattern_features(t), *(f for word in set(LETTERS.findall(t.lower())) for f in _word_features(word))] for t in texts.to_pylist()), pa.list_(pa.int32()))


@dataclass(frozen=True)
class ToxicityModel:
    """Weight of each feature and the intercept of a logistic model."""

    weights: np.ndarray
    intercept: float


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def mine_voters(features: np.ndarray, owners: np.ndarray, labels: np.ndarray, most: int, least_rows: int = 5, least_precision: float = 0.8) -> np.ndarray:
    """Features that fire mostly on toxic rows, those with the widest lead first."""
    toxic = np.bincount(features, weights=labels[owners], minlength=FEATURES)
    clean = np.bincount(features, minlength=FEATURES) - toxic
    found = np.flatnonzero((toxic >= least_rows) & (toxic > least_precision * (toxic + clean)))
    return found[np.argsort(clean[found] - toxic[found], kind="stable")][:most]


def posterior_labels(votes: np.ndarray, start: np.ndarray, rounds: int = 20, silence: float = 0.5) -> np.ndarray:
    """Probability that each row is toxic, from a 0/1 matrix of votes (rows by voters).

    Expectation maximisation over each voter's rate of firing on toxic and on clean
    rows; the share of toxic rows stays that of ``start``, and so do rows without votes.
    Voters whose votes correlate beyond what the class explains share their weight: one
    with k exact copies counts 1 / (k + 1).  A silent voter counts ``silence`` times what
    the model gives it, since many are silent on all texts of other languages.
    """
    belief, voted = start.astype(float), votes.any(axis=1)
    prior = np.log(start.mean() / (1 - start.mean()))
    for _ in range(rounds):
        toxic, clean = belief.sum(), (1 - belief).sum()
        fires = (belief @ votes + 0.5) / (toxic + 1), ((1 - belief) @ votes + 0.5) / (clean + 1)
        rest = votes - np.outer(belief, fires[0]) - np.outer(1 - belief, fires[1])
        spread = np.sqrt((rest ** 2).sum(axis=0)) + 1e-9
        share = 1 / np.maximum(1, ((rest.T @ rest / np.outer(spread, spread)) ** 2).sum(axis=1))
        fired, silent = np.log(fires[0] / fires[1]), silence * np.log((1 - fires[0]) / (1 - fires[1]))
        belief = np.where(voted, _sigmoid(prior + votes @ (share * fired) + (share * silent).sum()), start)
    return belief


def _fit_linear(features: np.ndarray, owners: np.ndarray, labels: np.ndarray, most: int = 20_000, rounds: int = 300, penalty: float = 1e-3) -> ToxicityModel:
    """Logistic regression on soft labels over the features that tell them apart best."""
    count = np.bincount(features, minlength=FEATURES)
    surplus = np.abs(np.bincount(features, weights=labels[owners] - labels.mean(), minlength=FEATURES)) / np.sqrt(count + 1)
    chosen = np.argsort(-surplus, kind="stable")[:most]
    place = np.full(FEATURES, -1)
    place[chosen] = np.arange(len(chosen))
    inside = place[features] >= 0
    columns, rows = place[features[inside]], owners[inside].astype(np.int64)
    weights, momentum, scale = np.zeros(len(chosen) + 1), np.zeros(len(chosen) + 1), np.zeros(len(chosen) + 1)
    for step in range(1, rounds + 1):
        error = _sigmoid(np.bincount(rows, weights=weights[columns], minlength=len(labels)) + weights[-1]) - labels
        slope = np.append(np.bincount(columns, weights=error[rows], minlength=len(chosen)), error.sum()) / len(labels)
        slope[:-1] += penalty * weights[:-1]
        momentum, scale = 0.9 * momentum + 0.1 * slope, 0.99 * scale + 0.01 * slope ** 2
        weights = weights - 0.05 * (1 - step / (rounds + 1)) * (momentum / (1 - 0.9 ** step)) / (np.sqrt(scale / (1 - 0.99 ** step)) + 1e-8)
    everywhere = np.zeros(FEATURES, dtype=np.float32)
    everywhere[chosen] = weights[:-1]
    return ToxicityModel(everywhere, float(weights[-1]))


def _sample(docs: DataFrame, ids: DataFrame, most: int, id_col: str, text_col: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature numbers, the row of each, and the labels, for at most ``most`` rows of ``[_id, _label]`` chosen by a hash."""
    chosen = ids.where("_id is not null and _label is not null").orderBy(F.xxhash64("_id"), "_id", "_label").limit(most)
    texts = docs.select(F.col(id_col).alias("_doc"), F.coalesce(text_col, F.lit("")).alias("_text"))
    rows = texts.join(F.broadcast(chosen), F.col("_doc") == F.col("_id")).select("_id", "_label", _features("_text").alias("features")).toArrow()
    rows = rows.sort_by([("_id", "ascending"), ("_label", "ascending")])
    owners = np.repeat(np.arange(len(rows), dtype=np.int32), pa.compute.list_value_length(rows.column("features")).to_numpy())
    return pa.compute.list_flatten(rows.column("features")).to_numpy(), owners, rows.column("_label").to_numpy()


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = 8000, max_voters: int = 200, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> ToxicityModel:
    """A model learned from at most ``max_rows`` labelled rows and as many of all ``docs``, chosen by a hash of their ids.

    ``labels`` holds ids and 0/1 labels, which choose the voters and are not seen after that;
    rows with a null are ignored.  Only feature numbers of the samples reach the Spark driver.
    A repeated document or label counts as often as it comes.  Without labelled rows, every
    score is one half.
    """
    known, known_owners, truth = _sample(docs, labels.select(F.col(id_col).alias("_id"), F.col(label_col).cast("double").alias("_label")), max_rows, id_col, text_col)
    if not len(truth):
        return ToxicityModel(np.zeros(FEATURES, dtype=np.float32), 0.0)
    others, other_owners, unseen = _sample(docs, docs.select(F.col(id_col).alias("_id"), F.lit(0.0).alias("_label")), max_rows, id_col, text_col)
    features, owners, n_rows = np.concatenate([known, others]), np.concatenate([known_owners, other_owners + len(truth)]), len(truth) + len(unseen)
    terms = mine_voters(known, known_owners, truth, max_voters)
    voters = np.unique(np.concatenate([terms, [_number(f"~{name}") for name in PATTERNS]]).astype(np.int64))
    place = np.full(FEATURES, -1)
    place[voters] = np.arange(len(voters))
    fired = place[features] >= 0
    votes = np.zeros((n_rows, len(voters)))
    votes[owners[fired], place[features[fired]]] = 1
    # To begin with, any term that fires makes a text suspect.
    start = np.where(votes[:, place[terms]].any(axis=1), 0.9, 0.05)
    return _fit_linear(features, owners, posterior_labels(votes, start))


def toxicity(text: Column, model: ToxicityModel, spark: SparkSession) -> Column:
    """Probability from 0 to 1 that a text is toxic; null texts score as empty ones."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf(T.DoubleType())
    def score(texts: pa.Array) -> pa.Array:
        weights, known, sums = shared.value.weights, {}, []
        for text in texts.to_pylist():
            total = shared.value.intercept + float(weights[_pattern_features(text)].sum())
            for word in set(LETTERS.findall(text.lower())):
                weight = known.get(word)
                if weight is None:
                    weight = known[word] = float(weights[_word_features(word)].sum())
                total += weight
            sums.append(total)
        return pa.array(_sigmoid(np.array(sums, dtype=float)))

    return score(F.coalesce(text, F.lit("")))
