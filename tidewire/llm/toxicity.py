"""Toxicity by non-negative positive-unlabelled learning.

Confirmed toxic documents are few, and the rest of the corpus is unlabelled
rather than clean.  The classifier therefore minimises the risk estimator of
Kiryo et al., "Positive-Unlabeled Learning with Non-Negative Risk Estimator":
the share of toxic text (the class prior) corrects what unlabelled text says
about clean text, and the corrected part may not fall below zero.  Features are
the words of a text and their beginnings, which catches inflected forms.
"""

from __future__ import annotations

import string
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from tidewire.llm.text import hash_share, text_or_empty

PREFIXES = (4, 5, 6)
# A feature must occur in this many confirmed documents, whatever their share, so that
# toxic wording of a rare language counts too, and this many times as often in them as in
# unlabelled text.
MIN_DOCS, MIN_RATIO = 3, 5.0
STEPS, DECAY = 2000, 0.01  # the decay is shared among the confirmed documents


@dataclass
class Classifier:
    """Weight of each feature that a text has, and the bias."""

    weights: dict[str, float]
    bias: float

    def score(self, text: str) -> float:
        """Probability that the text is toxic; 0 if nothing could be learned."""
        if not self.weights:
            return 0.0
        weight = self.weights.get
        return 1 / (1 + np.exp(-self.bias - sum(weight(f, 0.0) for f in features(text))))


@dataclass
class Incidence:
    """Sparse matrix of zeros and ones: the row and column of each one."""

    rows: np.ndarray
    columns: np.ndarray
    shape: tuple[int, int]

    def __len__(self) -> int:
        return self.shape[0]

    def __matmul__(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, vector[self.columns], self.shape[0])

    @property
    def T(self) -> Incidence:
        return Incidence(self.columns, self.rows, self.shape[::-1])

    @classmethod
    def of(cls, found: list[list[int]], width: int) -> Incidence:
        """A row for each list of columns."""
        rows = np.repeat(np.arange(len(found)), [len(f) for f in found])
        return cls(rows, np.array([k for f in found for k in f], dtype=int), (len(found), width))


def features(text: str) -> set[str]:
    """Words without case and outer punctuation, and their beginnings marked by a dash."""
    words = {w.strip(string.punctuation) for w in set(text.lower().split())}
    return words.union(*[{w[:n] + "-" for w in words if len(w) > n} for n in PREFIXES])


def train(
    toxic: np.ndarray | Incidence, unlabelled: np.ndarray | Incidence, prior: float
) -> tuple[np.ndarray, float]:
    """Weights and bias of a logistic classifier with the non-negative risk.

    The inputs have a row for each text and a column for each feature.
    """
    x = toxic, unlabelled
    w, last = np.zeros((2, toxic.shape[1] + 1))  # the bias comes last
    # Plain gradient steps with momentum: features gain weight by how much they explain.
    rate = 1 / max(prior * _curvature(x[0]) + _curvature(x[1]), 1e-9)
    for step in range(STEPS):
        ahead = w + step / (step + 3) * (w - last)
        p, u = [1 / (1 + np.exp(-np.clip(m @ ahead[:-1] + ahead[-1], -30, 30))) for m in x]
        # Toxic text taken as toxic, and unlabelled text, less its toxic share, taken as clean.
        risk = -np.log1p(-u).mean() + prior * np.log1p(-p).mean()
        by_text = (-prior / len(p) * np.ones(len(p)), u / len(u)) if risk >= 0 else (prior * p / len(p), -u / len(u))
        slope = sum(_pull(m, e) for m, e in zip(x, by_text))
        slope[:-1] += DECAY / len(p) * ahead[:-1]
        w, last = ahead - rate * slope, w
    return w[:-1], float(w[-1])


def _pull(x: np.ndarray | Incidence, by_text: np.ndarray) -> np.ndarray:
    """The slope of each weight and of the bias from those of the texts."""
    return np.append(x.T @ by_text, by_text.sum())


def _curvature(x: np.ndarray | Incidence) -> float:
    """Largest curvature of the logistic loss over the rows, by power iteration."""
    v = np.ones(x.shape[1] + 1) / np.sqrt(x.shape[1] + 1)
    for _ in range(20):
        v = _pull(x, x @ v[:-1] + v[-1]) / len(x)
        size = np.linalg.norm(v)
        v /= max(size, 1e-12)
    return size / 4


def learn(
    docs: DataFrame,
    labels: DataFrame,
    sample_docs: int = 4000,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> Classifier:
    """Fit on about ``sample_docs`` confirmed and ``sample_docs`` unlabelled documents.

    The class prior is the share of toxic documents among the labelled ones.
    """
    judged = labels.agg(F.count(label_col), F.count(F.when(F.col(label_col) == 1, 1))).first()
    if not judged[1]:
        return Classifier({}, 0.0)
    share = hash_share(F.col(id_col), F.lit(1))
    confirmed = (
        labels.where((F.col(label_col) == 1) & (share < sample_docs / judged[1]))
        .select(id_col, F.lit(True).alias("confirmed"))
        .distinct()
    )
    texts = docs.select(id_col, text_or_empty(text_col).alias("text")).join(
        F.broadcast(confirmed), id_col, "left"  # about sample_docs ids
    )
    unlabelled = hash_share(F.col(id_col)) < sample_docs / max(1, docs.count())
    sample = texts.select("text", F.coalesce("confirmed", F.lit(False)).alias("confirmed"), unlabelled.alias("unlabelled"))
    sample = sample.where("confirmed or unlabelled").checkpoint()

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen = Counter(), Counter()
            for text, a, b in zip(batch["text"], batch["confirmed"], batch["unlabelled"]):
                found = features(text)
                for counter, counts in zip(seen, (a, b)):
                    if counts:
                        counter.update(found)
            yield pd.DataFrame([(f, n, seen[1][f]) for f, n in seen[0].items()], columns=["feature", "toxic", "other"])
            rest = [(f, 0, n) for f, n in seen[1].items() if f not in seen[0]]
            yield pd.DataFrame(rest, columns=["feature", "toxic", "other"])

    n_toxic, n_other = sample.agg(F.count_if("confirmed"), F.count_if("unlabelled")).first()
    if not n_toxic or not n_other:
        return Classifier({}, 0.0)
    ratio = (F.col("toxic") / n_toxic) / ((F.col("other") + 1) / n_other)
    chosen = (
        sample.mapInPandas(count, "feature string, toxic long, other long")
        .groupBy("feature")
        .agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
        .where((F.col("toxic") >= MIN_DOCS) & (ratio >= min(MIN_RATIO, 0.5 * judged[0] / judged[1])))
        .orderBy("feature")
    )
    place = {r.feature: k for k, r in enumerate(chosen.collect())}

    @F.pandas_udf("array<int>")
    def columns(texts: pd.Series) -> pd.Series:
        return pd.Series([[place[f] for f in features(t) if f in place] for t in texts], dtype=object)

    rows = sample.select("confirmed", "unlabelled", columns("text").alias("found")).collect()
    toxic, other = [Incidence.of([r.found for r in rows if r[kind]], len(place)) for kind in ("confirmed", "unlabelled")]
    weights, bias = train(toxic, other, judged[1] / judged[0])
    return Classifier({f: float(weights[k]) for f, k in place.items()}, bias)


def score_toxicity(
    docs: DataFrame, classifier: Classifier, threshold: float = 0.7, text_col: str = "text"
) -> DataFrame:
    """Every document with the toxicity of its whole text.

    Adds ``score`` (0 to 1; null and empty texts get the score of a text
    without known words) and ``predicted`` (1 from ``threshold`` on); columns of
    these names are replaced.  An empty table gives an empty table.
    """

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([classifier.score(t) for t in texts], dtype=float)

    return docs.withColumn("score", score(text_or_empty(text_col))).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int")
    )
