"""Toxicity scores from character n-grams.

A linear classifier over the character n-grams that occur in a text. Each feature is scaled by
its naive Bayes log-count ratio between the two classes, so the logistic fit starts from what the
counts already say and gives rare neutral n-grams almost no weight. Presence counts, not
frequency, so long clean texts do not add up to a high score.

Features are hashed. Null and empty texts score by the bias alone. Repeated rows score alike.
Every whole text is scored; only the fit uses a sample, of at most ``max_toxic`` and
``max_clean`` labelled rows, chosen by a hash of the id.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType

from retail_marts.llm.common import stored, whole_text

BITS = 18
ORDER = 5
SIGNIFICANT = 5
CHUNK = 1 << 20  # characters hashed at once


def ngram_features(text: str) -> np.ndarray:
    """Hashes of the distinct character n-grams of a text, in lower case with single spaces."""
    text = f" {' '.join(text.lower().split())} "
    found = []
    for start in range(0, max(1, len(text) - ORDER + 1), CHUNK):
        part = text[start:start + CHUNK + ORDER - 1].encode("utf-32-le", "surrogatepass")
        codes = np.frombuffer(part, np.uint32).astype(np.uint64)
        if len(codes) < ORDER:
            continue
        hashes = np.zeros(len(codes) - ORDER + 1, np.uint64)
        for i in range(ORDER):
            hashes = hashes * np.uint64(0x100000001B3) + codes[i:i + len(hashes)]
        mixed = (hashes * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - BITS)
        found.append(np.unique(mixed.astype(np.int32)))
    return np.unique(np.concatenate(found)) if found else np.zeros(0, np.int32)


@dataclass
class ToxicityModel:
    weights: np.ndarray
    bias: float

    def score(self, text: str) -> float:
        margin = float(self.weights[ngram_features(text)].sum()) + self.bias
        return float(1 / (1 + np.exp(-np.clip(margin, -40, 40))))


def log_count_ratios(clean: np.ndarray, bad: np.ndarray, sizes: tuple[int, int]) -> np.ndarray:
    """Smoothed log ratio of each n-gram's share of toxic and of clean texts, from its counts in both.

    N-grams in fewer than three texts, or whose two shares differ by less than ``SIGNIFICANT``
    standard errors, get 0: with few labelled texts most differences are chance.
    """
    share = (clean + bad) / sum(sizes)
    error = np.sqrt(share * (1 - share) * (1 / sizes[0] + 1 / sizes[1])) + 1e-9
    ratios = np.log((bad + 1) / (sizes[1] + 2)) - np.log((clean + 1) / (sizes[0] + 2))
    difference = np.abs(bad / sizes[1] - clean / sizes[0])
    return np.where((clean + bad >= 3) & (difference >= SIGNIFICANT * error), ratios, 0.0)


def fit(toxic: np.ndarray, row: np.ndarray, column: np.ndarray, ratios: np.ndarray, steps: int = 150,
        rate: float = 0.02, penalty: float = 1e-5) -> ToxicityModel:
    """Logistic regression on the scaled features, both classes weighing the same (Adam steps).

    ``toxic`` has a label per text; text ``row[i]`` has the n-gram ``column[i]``.
    """
    value = ratios[column]
    share = np.where(toxic == 1, 0.5 / np.sum(toxic == 1), 0.5 / np.sum(toxic == 0))
    w = np.zeros((1 << BITS) + 1)  # the bias comes last
    mean, square = np.zeros_like(w), np.zeros_like(w)
    for _ in range(steps):
        margin = np.bincount(row, w[column] * value, len(toxic)) + w[-1]
        error = (1 / (1 + np.exp(-np.clip(margin, -40, 40))) - toxic) * share
        slope = np.append(np.bincount(column, error[row] * value, 1 << BITS) + penalty * w[:-1],
                          error.sum())
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        w -= rate * mean / (np.sqrt(square) + 1e-8)
    return ToxicityModel(w[:-1] * ratios, float(w[-1]))


@F.arrow_udf(ArrayType(IntegerType()))
def _features(texts: pa.Array) -> pa.Array:
    return pa.array([ngram_features(t or "") for t in texts.to_pylist()], pa.list_(pa.int32()))


def labelled_sample(labels: DataFrame, label: str, rows_per_class: dict[int, int]) -> DataFrame:
    """A bounded sample of labelled ids, the same at each run; ids with two labels are left out."""
    clear = (labels.dropna(subset=["doc_id", label]).groupBy("doc_id")
             .agg(F.min(label).alias("label"), F.max(label).alias("other"))
             .where("label = other").select("doc_id", "label"))
    parts = [clear.where(F.col("label") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(n)
             for c, n in rows_per_class.items()]
    return parts[0].unionByName(parts[1])


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_toxic: int = 3000,
                 max_clean: int = 6000) -> ToxicityModel:
    """Train on a bounded sample of the documents that ``labels`` (doc_id, toxic) marks.

    N-grams are counted by Spark; only the counts, and which text has which of the significant
    n-grams, come to the driver. With labels of one class only, every text gets that class.
    """
    labelled = labelled_sample(labels, "toxic", {1: max_toxic, 0: max_clean})
    sample = stored(docs.select("doc_id", whole_text().alias("text")).join(F.broadcast(labelled), "doc_id")
                    .select(F.monotonically_increasing_id().alias("row"), "label", _features("text").alias("features")))
    texts = sample.select("row", "label").orderBy("row").toArrow()
    toxic, rows = texts["label"].to_numpy().astype(int), texts["row"].to_numpy()
    if len(set(toxic.tolist())) < 2:
        return ToxicityModel(np.zeros(1 << BITS), 40.0 if toxic.sum() else -40.0)
    ngrams = sample.select("row", "label", F.explode("features").alias("ngram"))
    counted = ngrams.groupBy("ngram").agg(F.sum("label").alias("bad"), F.count(F.lit(1)).alias("both")).toArrow()
    bad, both = np.zeros(1 << BITS), np.zeros(1 << BITS)
    bad[counted["ngram"].to_numpy()], both[counted["ngram"].to_numpy()] = counted["bad"], counted["both"]
    ratios = log_count_ratios(both - bad, bad, (int(np.sum(toxic == 0)), int(np.sum(toxic == 1))))
    telling = docs.sparkSession.createDataFrame(
        pa.table({"ngram": pa.array(np.flatnonzero(ratios), pa.int32())}))
    held = ngrams.join(F.broadcast(telling), "ngram").select("row", "ngram").toArrow()
    return fit(toxic, np.searchsorted(rows, held["row"].to_numpy()), held["ngram"].to_numpy(), ratios)


def toxicity_scorer(docs: DataFrame, model: ToxicityModel) -> Callable[[Column], Column]:
    """A column function that gives the probability that a text is toxic."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf(DoubleType())
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = shared.value
        for texts in batches:
            yield pa.array([own.score(t.as_py() or "") for t in texts], pa.float64())

    return score
