"""Whitened vectors against NumPy and exact integers."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from curvelab.llm import whitening


def whitened(spark, rows, components=8, parts=5):
    table = spark.createDataFrame(rows, "id bigint, v array<double>").repartition(parts)
    vectors = table.select("id", whitening.fixed_point(F.col("v")).alias("x"), F.lit(1).alias("X1"))
    return whitening.whiten(vectors, components).collect()


@pytest.mark.parametrize("block", [whitening.BLOCK_VALUES, 70])
def test_against_numpy(spark, monkeypatch, block):
    monkeypatch.setattr(whitening, "BLOCK_VALUES", block)
    rng = random.Random(3)
    good = [(i, [rng.gauss(0, 1 + j) + (j == 2) * i / 50 for j in range(6)]) for i in range(300)]
    good += [(7, good[7][1])] * 3 + [(None, [0.5] * 6)]
    odd = [(900, None), (901, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (902, [float("nan")] * 6), (903, [float("inf")] * 6), (904, []), (905, [1e300] * 6), (906, [1.0, 2.0])]
    got = whitened(spark, good + odd, 4)
    x = np.array([[math.floor(1024 * c) + 100_000 for c in v] for _, v in good])
    n, sums = len(x), x.sum(0)
    centred = x - sums / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    want = {}
    for (i, _), row, c in zip(good, x, centred):
        deviation = sum((n * int(a) - int(s)) ** 2 for a, s in zip(row, sums))
        for k in range(4):
            want.setdefault((i, k + 1), []).append((deviation, abs(c @ vectors[:, -1 - k]) / math.sqrt(values[-1 - k]), values[-1 - k] / values.sum()))
    assert len(got) == 4 * n
    for r in got:
        deviation, size, share = want[r.id, r.component][0]
        assert (r.n, r.deviation) == (n, deviation)
        assert abs(r.whitened) == pytest.approx(size, abs=1e-9) and r.explained == pytest.approx(share)
        assert r.identity_error < 1e-9
    table = {(r.id, r.component): r.whitened for r in got}
    y = np.array([[table[i, k] for k in range(1, 5)] for i, _ in good])
    assert np.abs(y.T @ y / n - np.eye(4)).max() < 1e-9


def test_without_variance(spark):
    assert whitened(spark, [(1, None)]) == []
    alone = whitened(spark, [(1, [0.1, 0.2])])
    assert [tuple(r) for r in alone] == [(1, k, 1, 0, None, None, None) for k in (1, 2)]
    line = whitened(spark, [(i, [float(i), 1.0]) for i in range(4)])
    assert {(r.component, r.explained) for r in line} == {(1, 1.0), (2, 0.0)}
    assert all((r.whitened is None) == (r.component == 2) and r.identity_error < 1e-9 for r in line)


def test_deviations_beyond_64_bits(spark):
    rows = whitened(spark, [(i, [4e8 * (i == 0), float(i)]) for i in range(40)], 1)
    x = [(math.floor(1024 * 4e8 * (i == 0)) + 100_000, 1024 * i + 100_000) for i in range(40)]
    sums = [sum(c) for c in zip(*x)]
    for r in rows:
        exact = sum((40 * a - s) ** 2 for a, s in zip(x[r.id], sums))
        assert r.deviation == (exact if exact < 1 << 63 else None)
