"""Text quality by regularised quadratic discriminant analysis.

Each text becomes a few statistics (length, word shape, shares of character classes, repetition),
transformed so that they are roughly normal. Each class gets a mean and a covariance, shrunk
towards the covariance of all rows, which keeps it invertible and steady with few labels. The
score compares the two log densities. The Cholesky factors that give the Mahalanobis distances
are computed once and sent along with the model.

Null and empty texts have the statistics of an empty text. Learning uses at most ``most`` labelled
rows per class, chosen by a hash of the id; every whole text is scored.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from retail_marts.llm.common import whole_text
from retail_marts.llm.toxicity import labelled_sample

SHRINKAGE = 0.1


def _class_of_byte() -> np.ndarray:
    """0 lower case and non-ASCII, 1 upper case, 2 digit, 3 white space, 4 sentence marks, 5 other."""
    kind = np.full(256, 5)
    for code in range(256):
        c = chr(code)
        if code >= 128 or "a" <= c <= "z":
            kind[code] = 0
        elif "A" <= c <= "Z":
            kind[code] = 1
        elif c.isdigit():
            kind[code] = 2
        elif c.isspace():
            kind[code] = 3
        elif c in ".,;:'\"-?()":
            kind[code] = 4
    return kind


_KIND = _class_of_byte()


def text_statistics(text: str) -> list[float]:
    """The transformed statistics of one text."""
    raw = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    kinds = np.bincount(_KIND[raw], minlength=6) if len(raw) else np.zeros(6)
    words, lines = text.split(), text.split("\n")

    def logit(part: float, whole: float) -> float:
        return float(np.log((part + 0.5) / (whole - part + 0.5)))

    n = len(raw)
    return [float(np.log1p(n)), float(np.log((n + 1) / (len(words) + 1))),
            float(np.log((len(words) + 1) / len(lines))),
            logit(len(set(words)), len(words)), logit(len(set(lines)), len(lines)),
            *(logit(kinds[k], n) for k in (1, 2, 3, 4, 5))]


@F.arrow_udf(ArrayType(DoubleType()))
def _statistics(texts: pa.Array) -> pa.Array:
    return pa.array([text_statistics(t or "") for t in texts.to_pylist()], pa.list_(pa.float64()))


@dataclass
class QualityModel:
    """Per class (0, 1): log prior, mean, inverse Cholesky factor and half log determinant."""

    priors: list[float]
    means: list[np.ndarray]
    factors: list[np.ndarray]
    halves: list[float]

    def score(self, rows: np.ndarray) -> np.ndarray:
        logs = [p - h - 0.5 * (((rows - m) @ f.T) ** 2).sum(axis=1)
                for p, m, f, h in zip(self.priors, self.means, self.factors, self.halves)]
        return 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -40, 40)))


def fit(rows: np.ndarray, label: np.ndarray, shares: list[float]) -> QualityModel:
    """Fit both classes. A class without rows takes the mean of all, so its share alone decides."""
    width = len(text_statistics(""))
    rows = rows.reshape(-1, width)
    pooled = (np.cov(rows.T, bias=True) if len(rows) > 1 else np.eye(width)) + 1e-3 * np.eye(width)
    model = QualityModel([], [], [], [])
    for c in (0, 1):
        own = rows[label == c]
        spread = np.cov(own.T, bias=True) if len(own) > 1 else pooled
        trust = (1 - SHRINKAGE) * len(own) / (len(own) + width)
        root = np.linalg.cholesky(trust * spread + (1 - trust) * pooled)
        model.priors.append(float(np.log(max(shares[c], 1e-9))))
        model.means.append(own.mean(axis=0) if len(own) else rows.mean(axis=0) if len(rows) else np.zeros(width))
        model.factors.append(np.linalg.inv(root))
        model.halves.append(float(np.log(np.diag(root)).sum()))
    return model


def fit_quality(docs: DataFrame, labels: DataFrame, most: int = 10_000) -> QualityModel:
    """Learn from the documents that ``labels`` (doc_id, quality) marks."""
    counts = dict(labels.where("quality IN (0, 1)").groupBy("quality").count().collect())
    total = sum(counts.values()) or 1
    sample = labelled_sample(labels, "quality", {0: most, 1: most})
    found = (docs.select("doc_id", whole_text().alias("text")).join(F.broadcast(sample), "doc_id")
             .select("label", _statistics("text").alias("statistics")).toArrow())
    rows = found["statistics"].combine_chunks().flatten().to_numpy()
    return fit(rows, found["label"].to_numpy(), [counts.get(0, 0) / total, counts.get(1, 0) / total])


def quality_scorer(docs: DataFrame, model: QualityModel) -> Callable[[Column], Column]:
    """A column function that gives the probability that a text is of high quality."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf(DoubleType())
    def score(texts: pa.Array) -> pa.Array:
        rows = np.array([text_statistics(t or "") for t in texts.to_pylist()]).reshape(len(texts), -1)
        return pa.array(shared.value.score(rows) if len(rows) else [], pa.float64())

    return score
