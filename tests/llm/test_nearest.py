"""Nearest neighbours against brute force, on vectors made up for the test."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickscope.llm.nearest import find_neighbours

SCHEMA = "vec_id long, embedding array<float>, rank string"


def _search(spark, rows, every=1, k=10):
    df = spark.createDataFrame([(i, v, "own column") for i, v in rows], SCHEMA).repartition(3)
    found = defaultdict(list)
    for r in sorted(find_neighbours(df, F.col("id") % every == 0, k).collect(), key=lambda r: (r.query_id, r.rank)):
        found[r.query_id].append((r.vec_id, r.score))
        assert r.rank == len(found[r.query_id])
    return found


def _plain(rows, query, k=10):
    x = np.array([v for _, v in rows], dtype=np.float32).astype(np.float64)
    own = x[[i for i, _ in rows].index(query)]
    distances = np.sqrt(((x - own) ** 2).sum(axis=1))
    return [(i, d) for d, i in sorted((d, i) for d, (i, _) in zip(distances, rows, strict=True) if i != query)[:k]]


@pytest.mark.parametrize("clusters", [0, 40])
def test_recall_on_loose_and_clustered_vectors(spark, clusters):
    rng = np.random.default_rng(clusters)
    x = rng.normal(size=(6000, 16))
    if clusters:
        x = x * 0.05 + rng.normal(size=(clusters, 16))[rng.integers(0, clusters, 6000)]
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    found = _search(spark, rows, every=100)
    assert len(found) == 60
    hits = 0
    for query, got in found.items():
        expected = dict(_plain(rows, query))
        hits += sum(i in expected for i, _ in got)
        assert all(s == pytest.approx(expected[i], abs=1e-12) for i, s in got if i in expected)
    assert hits >= 0.95 * 600


def test_copies_ties_and_odd_vectors(spark):
    line = [(i, [float(i % 7), 1.0]) for i in range(1, 60)]
    odd = [(100, None), (101, [0.0, 0.0]), (102, [math.nan, 1.0]), (103, [math.inf, 1.0]), (104, [1.0]), (105, [None, 1.0]),
           (None, [1.0, 1.0]), line[0]]
    found = _search(spark, line + odd)
    assert {q: got for q, got in found.items()} == {q: _plain(line, q) for q, _ in line}


def test_fewer_rows_than_neighbours(spark):
    assert _search(spark, [(1, [1.0, 0.0]), (2, [0.0, 1.0])]) == {1: [(2, math.sqrt(2))], 2: [(1, math.sqrt(2))]}
    assert _search(spark, [(1, [1.0, 0.0])]) == {} == _search(spark, [])
