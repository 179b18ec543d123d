"""Hard negatives, vector near copies and periodic runs against brute-force versions."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from retail_marts.llm import embedding_duplicates as near
from retail_marts.llm import hard_negatives as hard
from retail_marts.llm.embedding_duplicates import embedding_duplicates
from retail_marts.llm.hard_negatives import hard_negatives
from retail_marts.llm.periodic_runs import periodic_runs, run_digests

VECTORS = "id long, label int, vector array<float>, tile string, low int"  # two columns the jobs also use
ODD = [(None, 1, [1.0, 0.0]), (900, None, [1.0, 0.0]), (901, 1, None), (902, 1, [1.0, None]),
       (903, 1, [math.nan, 1.0]), (904, 1, [math.inf, 1.0]), (905, 1, []), (906, 2, [0.0, 0.0]), (907, 2, [1.0])]


def vectors(spark, rows):
    return spark.createDataFrame([(*r, "x", 1) for r in rows], VECTORS)


def padded(vector, width):
    return np.array([*vector, *[0.0] * (width - len(vector))], np.float32).astype(float)


def usable(vector):
    return vector is not None and all(x is not None and math.isfinite(x) for x in vector)


@pytest.mark.parametrize("leaf", [256, 4])  # 4: trees of several levels
def test_hard_negatives_equal_a_full_search(spark, monkeypatch, leaf):
    monkeypatch.setattr(hard, "LEAF", leaf)
    monkeypatch.setattr(hard, "TILE_ROOTS", 4)
    rng = np.random.default_rng(leaf)
    rows = [(i, int(rng.integers(3)), [round(float(x), 1) for x in rng.normal(size=4)]) for i in range(200)]
    rows += [(300, 7, [1.0, 1.0, 1.0, 1.0]), (310, 8, [0.5, 1.0, 1.0, 1.0]), (311, 8, [0.5, 1.0, 1.0, 1.0]), *ODD]
    got = hard_negatives(vectors(spark, [*rows, rows[10]]), F.col("id") % 10 == 0).collect()
    known = [(i, label, np.floor(padded(v, 4) * 256)) for i, label, v in rows
             if i is not None and label is not None and usable(v)]
    want = []
    for i, label, v in (r for r in known if r[0] % 10 == 0):
        scored = sorted((-int(v @ w), j, other) for j, other, w in known if j != i)
        for p, positive, _ in [s for s in scored if s[2] == label][:5]:
            fits = [(-s, j) for s, j, other in scored if other != label and -80 * p <= -100 * s <= -100 * p][:5]
            want += [(i, positive, rank, j, -p, s) for rank, (s, j) in enumerate(fits, 1)]
    assert sorted(map(tuple, got)) == sorted(want) and len(want) > 50
    assert hard_negatives(vectors(spark, ODD[:4]), F.col("id") > 0).count() == 0


@pytest.mark.parametrize("block", [2048, 7])  # 7: groups and buckets are dealt into many blocks
def test_vector_copies_equal_a_full_comparison(spark, monkeypatch, block):
    monkeypatch.setattr(near, "BLOCK", block)
    rng = np.random.default_rng(block)
    centres = rng.normal(size=(12, 16))
    rows = [(i, 0, (centres[i % 12] + rng.normal(size=16) * 0.12 * (i % 3)).tolist()) for i in range(240)]
    rows += [(500 + i, 0, rng.normal(size=16).tolist()) for i in range(60)]
    rows += [(700, 0, rows[5][2]), (701, 0, [3 * x for x in rows[5][2]]), *ODD]
    got = {r.id: (r.n_links, r.component_id, r.kept) for r in embedding_duplicates(vectors(spark, rows)).collect()}
    known = [(i, padded(v, 16)) for i, _, v in rows if i is not None and usable(v) and any(v)]
    unit = np.array([v / np.linalg.norm(v) for _, v in known])
    linked = unit @ unit.T >= 0.95
    lowest = np.array([i for i, _ in known])
    for _ in known:
        lowest = np.where(linked, lowest, 10_000).min(axis=1)
    want = {i: (0, i, True) for i, _, _ in rows}
    want |= {i: (int(n) - 1, int(low), i == low) for (i, _), n, low in zip(known, linked.sum(axis=1), lowest)}
    assert got == want and max(n for n, _, _ in want.values()) > 10
    assert embedding_duplicates(vectors(spark, [])).count() == 0


def all_runs(words):
    """Every stretch of 24 words or three periods that no neighbour extends, with its smallest period."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        same = [i >= period and words[i] == words[i - period] for i in range(len(words))] + [False]
        start = None
        for i, s in enumerate(same):
            if s and start is None:
                start = i
            if not s and start is not None:
                if i - start + period >= max(24, 3 * period):
                    found.setdefault((start - period, i), period)
                start = None
    return sorted((a, b - a, p) for (a, b), p in found.items())


def test_periodic_runs_equal_a_search_of_all_periods(spark):
    rng = random.Random(3)
    texts = [None, "", " \n ", "a\x85b " * 30, "tick tock " * 40_000, "ä ö " * 24 + "end"]
    for _ in range(150):
        words = []
        for _ in range(rng.randint(1, 5)):
            period = [str(rng.randint(0, rng.choice([1, 40]))) for _ in range(rng.choice([1, 2, 3, 7, 8, 9, 16, 33]))]
            words += (period * rng.randint(1, 7))[:rng.randint(1, 150)]
        texts.append(rng.choice([" ", "\t", " \r\n"]).join(words))
    docs = spark.createDataFrame([*enumerate(texts), (None, texts[8])], "doc_id long, text string")
    docs = docs.withColumn("runs", F.lit("a column of the same name"))
    found = periodic_runs(docs)
    got = {r.doc_id: r for r in found.collect()}
    for i, text in [*enumerate(texts), (None, texts[8])]:
        words = (text or "").encode().split()
        runs = [(0, 80_000, 2)] if i == 4 else all_runs(words)
        gone = {w for start, length, period in runs for w in range(start + period, start + length)}
        assert [tuple(r) for r in got[i].runs] == runs
        assert got[i].collapsed.encode() == b" ".join(w for n, w in enumerate(words) if n not in gone)
    most = {r.doc_id: r for r in run_digests(found).collect()}
    assert (most[4].n_runs, most[4].start, most[4].period, most[4].exponent_milli) == (1, 0, 2, 40_000_000)
    assert most[0].start is None and most[0].n_runs == 0 and len(most[0].runs_sha256) == 64
    assert periodic_runs(docs.limit(0)).count() == 0
