"""Scores of texts: language model, toxicity and quality, on small made-up corpora."""

from __future__ import annotations

import math
from collections import Counter

import pytest

from retail_marts.llm import lm_scoring
from retail_marts.llm.lm_scoring import BACKOFF, backoff_scores
from retail_marts.llm.quality import fit_quality, quality_scorer
from retail_marts.llm.toxicity import fit_toxicity, toxicity_scorer

ODD = [(None, "a b"), (1, None), (2, ""), (3, "   "), (4, "a b"), (4, "a b"), (5, "a b c a b"), (6, "zz")]


def corpus(spark, rows):
    return spark.createDataFrame([(i, t, 1.0) for i, t in rows], "doc_id long, text string, score double")


@pytest.mark.parametrize("hot_share", [lm_scoring.HOT_SHARE, 1])  # 1: no pair is hot
@pytest.mark.parametrize("common_share", [lm_scoring.COMMON_SHARE, 4])
def test_backoff_scores_equal_a_plain_count(spark, monkeypatch, common_share, hot_share):
    monkeypatch.setattr(lm_scoring, "HOT_SHARE", hot_share)
    monkeypatch.setattr(lm_scoring, "COMMON_SHARE", common_share)  # 4: most words are rare
    texts = [(t or "").lower().split() for _, t in ODD]
    pairs = [Counter(zip([None, *w[:-1]], w)) if w else Counter() for w in texts]
    both = sum(pairs, Counter())
    first, alone = Counter(), Counter()
    for (a, b), n in both.items():
        first[a] += n
        alone[b] += n
    want = []
    for (i, _), own in zip(ODD, pairs):
        logs = [n * math.log10((both[p] - n) / (first[p[0]] - n) if both[p] > n
                               else BACKOFF * max(alone[p[1]] - n, 1) / sum(both.values())) for p, n in own.items()]
        size = sum(own.values())
        want.append((str(i), size, round(sum(logs) / size, 9) if size else None))
    got = [(str(r.doc_id), r.n_words, None if r.score is None else round(r.score, 9))
           for r in backoff_scores(corpus(spark, ODD)).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


@pytest.mark.parametrize("fit, scorer, label", [(fit_toxicity, toxicity_scorer, "toxic"),
                                                (fit_quality, quality_scorer, "quality")])
def test_classifiers_learn_a_clear_difference(spark, fit, scorer, label):
    # Made-up texts: label 1 has an insult in capitals, label 0 does not.
    rows = [(i, f"nice day number {i} in town" if i % 2 else f"YOU GRUMBLEFACE {i} {i}") for i in range(200)]
    docs = corpus(spark, rows)
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(100)] + [(150, None), (None, 1)],
                                   f"doc_id long, {label} int")
    score = scorer(docs, fit(docs, labels))
    got = {r.doc_id: r.value for r in docs.select("doc_id", score("text").alias("value")).collect()}
    assert all((got[i] > 0.5) == (i % 2 == 0) for i in range(100, 200))
    odd = corpus(spark, ODD)
    assert all(0 <= r.value <= 1 for r in odd.select(score("text").alias("value")).collect())
    assert fit(docs.limit(0), labels.limit(0)) is not None
