"""Known answers of the generators, vocabulary, encoders and measures."""

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from curvelab.functions import algebra, catalog
from curvelab.operators import evaluation, generators, series
from curvelab.operators.sweeps import epoch_grid


def answer(df, **where):
    cond = F.lit(True)
    for k, v in where.items():
        cond = cond & (F.col(k) == v)
    rows = df.filter(cond).collect()
    assert len(rows) == 1, rows
    return rows[0]["answer"]


def test_modular_tables(spark):
    t = generators.modular_arithmetic_table(spark, ["+", "-", "*"], 97)
    assert t.count() == 3 * 9409
    assert answer(t, op="+", a=3, b=95) == 1
    assert answer(t, op="-", a=3, b=95) == 5
    assert answer(t, op="*", a=3, b=95) == 91
    row = t.filter((F.col("op") == "+") & (F.col("a") == 3) & (F.col("b") == 95)).first()
    assert row["text"] == "<|eos|> 3 + 95 = 1 <|eos|>" and row["eq_id"] == 3 * 97 + 95
    d = generators.modular_division_table(spark, 97)
    assert d.count() == 9312
    assert d.filter((F.col("a") == 1) & (F.col("b") == 2)).first()["answer"] == 49


def test_power_polynomial_parity_mixed(spark):
    pw = generators.power_sum_table(spark, ["**2+", "**3+"], 97)
    assert answer(pw, op="**2+", a=10, b=5) == 8
    assert answer(pw, op="**3+", a=10, b=5) == 35
    poly = generators.polynomial_table(spark, list(catalog.POLYNOMIAL_TOKENS.values()), 97)
    got = {r["task"]: r["answer"] for r in poly.filter((F.col("a") == 10) & (F.col("b") == 5)).collect()}
    assert got == {"quad1": 28, "quad2": 78, "quad3": 88, "cube1": 80, "cube2": 91}
    par = generators.parity_table(spark, ["+*", "+-"], 97)
    assert answer(par, op="+*", a=4, b=5) == 9 and answer(par, op="+-", a=4, b=5) == 9
    assert answer(par, op="+*", a=3, b=5) == 15 and answer(par, op="+-", a=3, b=5) == 95
    mix = generators.mixed_division_table(spark, 97)
    assert answer(mix, a=1, b=3) == 65 and answer(mix, a=1, b=4) == 94


def test_large_modulus_is_exact(spark):
    p = 2_999_999_929
    big = spark.range(1).select(F.lit(p - 1).cast("bigint").alias("a"), F.lit(p - 2).cast("bigint").alias("b"))
    from curvelab.functions.algebra import binary_answer

    got = big.select(binary_answer("**3+", F.col("a"), F.col("b"), p).alias("x")).first()["x"]
    assert got == ((p - 1) ** 3 + p - 2) % p


def test_permutations(spark):
    for op, want in (("s5", "13024"), ("s5conj", "03214"), ("s5aba", "23104")):
        t = generators.permutation_table(spark, op, 5)
        assert t.count() == 14400
        assert t.filter((F.col("a") == "12034") & (F.col("b") == "01324")).first()["answer"] == want
    s5 = generators.permutation_table(spark, "s5", 5)
    per_a = s5.groupBy("a").agg(F.count_distinct("answer").alias("n")).agg(F.min("n")).first()[0]
    assert per_a == 120
    ident = s5.filter(F.col("a") == "01234").filter(F.col("b") != F.col("answer")).count()
    assert ident == 0


@pytest.mark.parametrize("k", [1, 4, 8, 9])
def test_first_and_last_list_of_any_length(spark, k):
    ranks = spark.createDataFrame([(0,), (math.perm(97, k) - 1,)], "rank bigint")
    first, last = (r[0] for r in ranks.orderBy("rank").select(algebra.k_permutation_of_rank(F.col("rank"), 97, k)).collect())
    assert first == list(range(k)) and last == list(range(96, 96 - k, -1))


def test_k_permutations_and_lists(spark):
    k = generators.k_permutations(spark, 97, (2, 3))
    assert k.filter(F.col("k") == 2).count() == 9312
    assert k.filter(F.col("k") == 3).count() == 884640
    small = generators.k_permutations(spark, 4, (2,)).orderBy("eq_id").collect()
    import itertools

    assert [list(r["values"]) for r in small] == [list(x) for x in itertools.permutations(range(4), 2)]
    lists = generators.list_tasks(spark, ["sort"], 5, (3,))
    row = lists.filter(F.col("eq_id") == 59).first()
    assert list(row["answer"]) == sorted(row["values"])
    assert row["text"] == "<|eos|> sort " + " ".join(map(str, row["values"])) + " = " + " ".join(
        map(str, sorted(row["values"]))
    ) + " <|eos|>"


def test_vocabulary():
    toks = catalog.vocabulary_tokens()
    assert len(toks) == 239
    assert toks[0] == "<|eos|>" and toks[1] == "=" and toks[6] == "+"
    assert toks[22] == "0" and toks[118] == "96" and toks[119] == "01234" and toks[238] == "43210"


def test_epoch_grids():
    g = epoch_grid("geometric", 50000)
    i = g.index(99)
    assert g[i + 1: i + 4] == [100, 102, 104]
    assert all(b == max(math.floor(1.02 * a), a + 1) for a, b in zip(g, g[1:]))
    n, seen = 40608, []
    for _ in range(2):
        n = max(math.floor(1.02 * n), n + 1)
        seen.append(n)
    assert seen == [41420, 42248]
    assert epoch_grid("pow2", 10) == [0, 1, 2, 4, 8]
    s = epoch_grid("strided")
    assert s[:12] == list(range(11)) + [12] and s[-1] == 10000 and 5000 in s and 5050 in s


def test_equal_logits_loss(spark):
    preds = spark.createDataFrame(
        [(1, 0, "val", 0, 0, 5, [0.0] * 239)],
        "run_id bigint, epoch bigint, split string, example_id bigint, pos int, target int, logits array<float>",
    )
    ce = evaluation.answer_cross_entropy(preds).first()
    assert ce["loss"] == pytest.approx(math.log(239))
    assert ce["perplexity"] == pytest.approx(239)


def _matrix_rows(spark, mats):
    rows = []
    for run, step, name, m in mats:
        for i, r in enumerate(m):
            rows.append((run, step, name, 1, "linear", i, [float(x) for x in r]))
    return spark.createDataFrame(
        rows, "run_id bigint, step bigint, param string, param_idx int, kind string, row_idx int, vals array<float>"
    )


def test_moving_average_and_bins(spark):
    rows = [
        (1, e, "val", e, None, None, float(v), None, None, None, None, None, None, 1)
        for e, v in enumerate([1, 2, 3, 4])
    ]
    from curvelab.sources.train_log import CLEAN_SCHEMA

    clean = spark.createDataFrame(rows, CLEAN_SCHEMA)
    got = sorted(r["value"] for r in series.moving_average(clean, "val_accuracy", 2).collect())
    assert got == [1.5, 2.5, 3.5]


def _py_expected(op, left, right, p=97):
    """Plain-Python answers of every equation task, or None off the domain."""
    mix = "(x._value//y)if(y._value%2==1)else(x-y)_mod_97"
    if op in ("sort", "reverse", "copy"):
        vals = left.split(" ")
        if op == "sort":
            return " ".join(str(v) for v in sorted(int(x) for x in vals))
        return " ".join(reversed(vals)) if op == "reverse" else " ".join(vals)
    if op in ("s5", "s5conj", "s5aba"):
        a, b = [int(ch) for ch in left], [int(ch) for ch in right]
        if sorted(a) != list(range(5)) or sorted(b) != list(range(5)):
            return None
        inv = [a.index(i) for i in range(5)]
        c = {"s5": [b[a[i]] for i in range(5)],
             "s5conj": [inv[b[a[i]]] for i in range(5)],
             "s5aba": [a[b[a[i]]] for i in range(5)]}[op]
        return "".join(str(v) for v in c)
    x, y = int(left), int(right)
    if not (0 <= x < p and 0 <= y < p):
        return None
    rules = {
        "+": lambda: x + y, "-": lambda: x - y, "*": lambda: x * y,
        "/": lambda: x * pow(y, p - 2, p) if y else None,
        "**2+": lambda: x ** 2 + y, "**3+": lambda: x ** 3 + y,
        "x**2+y**2_mod_97": lambda: x ** 2 + y ** 2,
        "x**2+y**2+x*y_mod_97": lambda: x ** 2 + y ** 2 + x * y,
        "x**2+y**2+x*y+x_mod_97": lambda: x ** 2 + y ** 2 + x * y + x,
        "x**3+x*y_mod_97": lambda: x ** 3 + x * y,
        "x**3+x*y**2+y_mod_97": lambda: x ** 3 + x * y ** 2 + y,
        "+*": lambda: x + y if x % 2 == 0 else x * y,
        "+-": lambda: x + y if x % 2 == 0 else x - y,
        mix: lambda: x * pow(y, p - 2, p) if y % 2 == 1 else x - y,
    }
    v = rules[op]()
    return None if v is None else str(v % p)


def test_project_trajectories_match_numpy_pca(spark):
    from curvelab.operators.projection import project_trajectories

    rng = np.random.default_rng(4)
    rows = []
    # Group (1, train): 30 examples over 6 epochs, epoch 50 missing one loss.
    for ex in range(30):
        for e in (0, 10, 20, 30, 40, 50):
            loss = None if (e == 50 and ex == 3) else float(rng.gamma(2.0) * (1 + ex % 4) / (1 + e / 10))
            rows.append((1, e, "train", ex, loss))
    # Group (2, val): one epoch only, so y is NULL.
    rows += [(2, 0, "val", ex, float(ex)) for ex in range(5)]
    scores = spark.createDataFrame(rows, "run_id bigint, epoch bigint, split string, example_id bigint, loss double")
    got = {(r["run_id"], r["split"], r["example_id"]): (r["x"], r["y"]) for r in project_trajectories(scores).collect()}

    mat = np.array([[r[4] for r in rows if r[0] == 1 and r[3] == ex and r[1] != 50] for ex in range(30)])
    centred = mat - mat.mean(axis=0)
    vals, vecs = np.linalg.eigh(np.cov(centred, rowvar=False))
    axes = []
    for k in np.argsort(vals)[::-1][:2]:
        v = vecs[:, k]
        axes.append(v if v[np.argmax(np.abs(v))] > 0 else -v)
    proj = centred @ np.array(axes).T
    for ex in range(30):
        gx, gy = got[(1, "train", ex)]
        assert gx == pytest.approx(proj[ex, 0], rel=1e-6, abs=1e-9)
        assert gy == pytest.approx(proj[ex, 1], rel=1e-6, abs=1e-9)
    for ex in range(5):
        gx, gy = got[(2, "val", ex)]
        assert gx == pytest.approx(ex - 2.0) and gy is None


def test_project_trajectories_over_many_epochs(spark):
    from curvelab.operators import projection

    # Two groups of unlike size, one with more epochs than trial axes.
    rng, shapes = np.random.default_rng(9), {(1, "train"): (60, 45), (2, "val"): (4, 3)}
    data = {g: rng.gamma(2.0, size=(n, 1)) * np.exp(-np.arange(m) / (5 + rng.random((n, 1)) * 20)) + rng.normal(0, 0.05, (n, m)) for g, (n, m) in shapes.items()}
    rows = [(r, e * 3, s, i, float(x)) for (r, s), mat in data.items() for i, row in enumerate(mat) for e, x in enumerate(row)]
    scores = spark.createDataFrame(rows, "run_id bigint, epoch bigint, split string, example_id bigint, loss double")
    got = {(r.run_id, r.split, r.example_id): (r.x, r.y) for r in projection.project_trajectories(scores).collect()}
    for (run, split), mat in data.items():
        centred = mat - mat.mean(axis=0)
        _, _, axes = np.linalg.svd(centred, full_matrices=False)
        signs = [np.sign(v[np.argmax(np.abs(v))]) for v in axes[:2]]
        for i, want in enumerate(centred @ axes[:2].T * signs):
            assert got[run, split, i] == pytest.approx(tuple(want), abs=1e-8)


def _weight_rows(mats: dict):
    rows = []
    for (run, step), layers in mats.items():
        for idx, (name, m) in enumerate(layers.items()):
            for r, vals in enumerate(m):
                rows.append((run, step, name, idx, "linear", r, [float(v) for v in vals]))
    return rows
