"""Best matches against scoring and sorting everything."""

import math
import random

import pytest

from curvelab.llm.vector_search import top_vectors, usable_vectors


def expected(rows, queries, k):
    scaled = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows]
    out = []
    for q in sorted(set(queries)):
        v = min(v for i, v in rows if i == q)
        v = [math.floor(1024 * x) for x in v]
        scores = sorted((-sum(a * b for a, b in zip(v, w)), i) for i, w in scaled if i != q and len(w) == len(v))
        out += [(q, n, i, -s) for n, (s, i) in enumerate(scores[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("k,block", [(10, 4096), (3, 4), (500, 4096)])
def test_against_sorting(spark, k, block):
    rng = random.Random(k)
    rows = [(i, [rng.uniform(-1, 1) for _ in range(6)]) for i in range(300)]
    rows += [(1000 + i, rows[7][1]) for i in range(60)] + [(7, rows[7][1])] * 2 + [(2000, [5e4] * 6), (2001, [1.0, 2.0]), (2010, [1.0, 0.5]), (2020, [0.0] * 6)]
    odd = [(3000, None), (3001, [1.0, None]), (None, [1.0] * 6), (3002, [float("nan")] * 6), (3010, [float("inf")] * 6), (3020, [])]
    vectors = usable_vectors(spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>").repartition(7))
    got = top_vectors(vectors, vectors.where("id % 10 = 0 or id = 7"), k, query_block=block).collect()
    queries = [i for i, _ in rows if i % 10 == 0 or i == 7]
    assert sorted((r.query_id, r["rank"], r.vec_id, r.score) for r in got) == expected(rows, queries, k)


def test_nothing_to_search(spark):
    vectors = usable_vectors(spark.createDataFrame([(100, [1.0])], "vec_id bigint, embedding array<double>"))
    assert top_vectors(vectors, vectors).collect() == []
    assert top_vectors(vectors.where("false"), vectors.where("false")).collect() == []
