"""Series operators against plain-Python versions on small built series,
with spans small enough that every group crosses several buckets."""

import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from curvelab.operators import ordering, series
from curvelab.sources.train_log import CLEAN_SCHEMA


def clean_rows(spark, runs: dict[int, list]):
    rows = []
    for run, values in runs.items():
        for e, v in enumerate(values):
            rows.append((run, e * 3, "val", e * 3 + 1, None, None, v, None, None, None, None, None, None, 1))
    return spark.createDataFrame(rows, CLEAN_SCHEMA)


def py_turning_points(y, k):
    """{(position, kind)} from the definition, directions from raw values."""
    n = len(y)
    m = n - k + 1
    if n <= k:
        return set()
    d = [0] + [int(np.sign(y[j + k - 1] - y[j - 1])) for j in range(1, m)]
    d[0] = d[1]
    bps = [0] + [j for j in range(1, m) if d[j] != d[j - 1]] + [n - 1]
    out = set()
    for i in range(2, len(bps)):
        low, high = bps[i - 2], bps[i]
        falling = d[low + 1] < 0
        out.add((low + int((np.argmin if falling else np.argmax)(y[low:high])), "min" if falling else "max"))
    return out


@pytest.mark.parametrize("scale", [1.0, 1e-12])
@pytest.mark.parametrize("k", [1, 2, 3, 5])
def test_turning_points(spark, k, scale):
    rng = random.Random(k)
    runs = {
        1: [rng.choice([1.0, 2.0, 3.0]) for _ in range(40)],
        2: [math.sin(i / 3) for i in range(60)],
        3: [5.0] * 12,
        4: [1.0, 2.0, 3.0, 2.0, 1.0, 2.0, 3.0],
        5: [1.0, 2.0],
    }
    runs = {run: [v * scale for v in y] for run, y in runs.items()}
    got = {}
    for r in series.turning_points(clean_rows(spark, runs), "val_accuracy", k).collect():
        assert r["value"] == runs[r["run_id"]][r["epoch"] // 3]
        got.setdefault(r["run_id"], set()).add((r["epoch"] // 3, r["kind"]))
    for run, y in runs.items():
        assert got.get(run, set()) == py_turning_points(y, k), run


def test_turning_points_of_runs_in_many_buckets(spark):
    rng = random.Random(3)
    noisy = [float(rng.randrange(50)) for _ in range(9000)]
    runs = {1: noisy, 2: [float(-abs(i - 8500)) for i in range(13000)], 3: [*noisy[:4095], *map(float, range(9000)), *noisy[:200]], 4: [1.0] * 4096 + [2.0, 1.0]}
    for k in (1, 4):
        points = series.turning_points(clean_rows(spark, runs), "val_accuracy", k)
        plan = points._jdf.queryExecution().executedPlan().toString()
        # Extrema are taken where the rows already are, not again from shuffled rows.
        assert "SortAggregate" not in plan
        rows = points.collect()
        for run, y in runs.items():
            got = [(r["epoch"] // 3, r["kind"]) for r in rows if r["run_id"] == run]
            assert len(got) == len(set(got)) and set(got) == py_turning_points(y, k), (run, k)


def test_ordinal_and_prefix_cross_buckets(spark):
    rng = random.Random(1)
    rows = [(g, rng.randrange(0, 200), float(rng.random())) for g in range(3) for _ in range(150)]
    df = spark.createDataFrame(rows, "g int, o bigint, v double")
    out = ordering.with_ordinal(df, ["g"], ["o", "v"], out="n", span=8).collect()
    pdf = pd.DataFrame(rows, columns=["g", "o", "v"]).sort_values(["g", "o", "v"])
    pdf["n"] = pdf.groupby("g").cumcount() + 1
    want = sorted(map(tuple, pdf[["g", "o", "v", "n"]].values.tolist()))
    got = sorted((r["g"], r["o"], r["v"], r["n"]) for r in out)
    assert got == [(int(a), int(b), c, int(d)) for a, b, c, d in want]
    pre = ordering.with_prefix(df, ["g"], "o", F.col("v"), "max", "m", strict=True, span=8).collect()
    for r in pre:
        prior = [v for g, o, v in rows if g == r["g"] and o < r["o"]]
        assert r["m"] == (max(prior) if prior else None)


def test_framed_matches_pandas(spark):
    rows = [(g, i, float((i * 7) % 11)) for g in range(2) for i in range(57)]
    df = spark.createDataFrame(rows, "g int, pos bigint, y double")
    out = ordering.framed(
        df, ["g"], "pos", 3, 2,
        {"s": lambda w: F.sum("y").over(w.rowsBetween(-3, 2))},
        span=5,
    ).collect()
    for r in out:
        ys = [y for g, i, y in rows if g == r["g"] and r["pos"] - 3 <= i <= r["pos"] + 2]
        assert r["s"] == pytest.approx(sum(ys))


def dense_rows(spark, runs: dict[str, list[tuple]]):
    rows = []
    for run, values in runs.items():
        for i, (epoch, ph, acc) in enumerate(values):
            rows.append((f"/logs/{run}/{run}.csv", i + 2, run, epoch, epoch, None, None, acc, None, ph))
    return spark.createDataFrame(
        rows,
        "file_path string, line_no int, run_name string, epoch bigint, step bigint, "
        "train_accuracy double, train_loss double, val_accuracy double, val_loss double, phdim_0 double",
    )


def test_rolling_median_and_iqr(spark):
    values = [(e, float(v), 50.0) for e, v in enumerate([0, 1, 4, 9, 16, 25])]
    dense = dense_rows(spark, {"r": values})
    med = series.rolling_median(dense.withColumn("q25", F.lit(0.0)), 4).orderBy("epoch").collect()
    assert [r["median"] for r in med] == [0.5, 1, 2.5, 6.5, 12.5, 16]
    rng = np.random.default_rng(2)
    vals = list(rng.normal(3, 0.2, 40)) + [40.0]
    dense = dense_rows(spark, {"r": [(e, float(v), 50.0) for e, v in enumerate(vals)]})
    kept = series.iqr_filter(dense).collect()
    q25, q75 = np.quantile(vals, [0.25, 0.75])
    lo, hi = q25 - 1.5 * (q75 - q25), q75 + 1.5 * (q75 - q25)
    assert sorted(r["phdim_0"] for r in kept) == sorted(v for v in vals if lo <= v <= hi)


def test_equal_count_bins_sizes(spark):
    dense = dense_rows(spark, {"r": [(e, 1.0, 2.0) for e in range(45)], "short": [(e, 1.0, 2.0) for e in range(9)]})
    bins = series.equal_count_bins(dense).orderBy("bin").collect()
    assert [b["n_rows"] for b in bins] == [12, 11, 11, 11]
    assert all(b["run_name"] == "r" for b in bins)


def brute_tau(x, y):
    n = len(x)
    s = 0
    n1 = n2 = 0
    for i in range(n):
        for j in range(i + 1, n):
            dx = np.sign(x[i] - x[j])
            dy = np.sign(y[i] - y[j])
            s += dx * dy
            n1 += dx != 0
            n2 += dy != 0
    return s / math.sqrt(n1 * n2) if n1 and n2 else None


@pytest.mark.parametrize("seed", [0, 1, 2])
def test_kendall_tau_matches_pairs(spark, seed):
    rng = np.random.default_rng(seed)
    n = 37
    x = rng.integers(0, 6, n).astype(float)
    y = (x + rng.integers(0, 3, n)).astype(float)
    bins = spark.createDataFrame(
        [("r", i, 10, i, i, float(a), float(b)) for i, (a, b) in enumerate(zip(x, y))],
        "run_name string, bin int, n_rows int, first_epoch bigint, last_epoch bigint, "
        "mean_phdim_0 double, mean_val_accuracy double",
    )
    row = series.kendall_tau(bins).first()
    assert row["n_bins"] == n
    assert row["tau"] == pytest.approx(brute_tau(x, y))
    assert 0 <= row["p_value"] <= 1


def test_stopping_point_patience(spark):
    runs = {1: [10.0, 20.0] + [15.0] * 6, 2: [50.0, 99.0, 99.5]}
    clean = clean_rows(spark, runs)
    got = {r["run_id"]: r for r in series.stopping_point(clean, 98.0, patience=3).collect()}
    assert got[1]["reason"] == "patience" and got[1]["stop_epoch"] == 4 * 3
    assert got[2]["reason"] == "threshold" and got[2]["stop_epoch"] == 3


def test_positions_follow_order_across_partitions(spark):
    # One group holds most rows, with many equal values, so it spreads over
    # several range partitions and ties fall on partition edges.
    rng = np.random.default_rng(7)
    rows = [("hot", int(i), float(v)) for i, v in enumerate(rng.integers(0, 20, 3000))]
    rows += [("cold", int(i), float(v)) for i, v in enumerate(rng.normal(size=25))]
    df = spark.createDataFrame(rows, "g string, id int, v double").repartition(6)
    got = ordering.with_position(df, ["g"], ["v", "id"], out="pos").collect()
    for g in ("hot", "cold"):
        mine = sorted((r["pos"], r["v"], r["id"]) for r in got if r["g"] == g)
        want = sorted(((r[2], r[1]) for r in rows if r[0] == g))
        assert [(v, i) for _, v, i in mine] == want
        assert [p for p, _, _ in mine] == list(range(len(want)))


def test_group_quantiles_match_numpy(spark):
    rng = np.random.default_rng(3)
    hot = [float(v) for v in rng.integers(0, 7, 2001)]
    small = [2.5]
    pair = [1.0, 4.0]
    rows = [("hot", v) for v in hot] + [("one", v) for v in small] + [("two", v) for v in pair]
    rows.append(("two", None))
    df = spark.createDataFrame(rows, "g string, v double")
    qs = {"p05": 0.05, "q25": 0.25, "med": 0.5, "q75": 0.75, "top": 1.0}
    got = {r["g"]: r for r in ordering.group_quantiles(df, ["g"], "v", qs).collect()}
    for g, vals in (("hot", hot), ("one", small), ("two", pair)):
        assert got[g]["n"] == len(vals)
        for name, q in qs.items():
            assert got[g][name] == pytest.approx(float(np.quantile(vals, q)))


def brute_tau_p(x, y):
    n = len(x)
    s = sum(
        np.sign(x[i] - x[j]) * np.sign(y[i] - y[j]) for i in range(n) for j in range(i + 1, n)
    )
    tx = pd.Series(x).value_counts().to_numpy()
    ty = pd.Series(y).value_counts().to_numpy()
    n0 = n * (n - 1) / 2
    n1 = (tx * (tx - 1) / 2).sum()
    n2 = (ty * (ty - 1) / 2).sum()
    var = (n * (n - 1) * (2 * n + 5) - (tx * (tx - 1) * (2 * tx + 5)).sum()
           - (ty * (ty - 1) * (2 * ty + 5)).sum()) / 18
    var += (tx * (tx - 1)).sum() * (ty * (ty - 1)).sum() / (2 * n * (n - 1))
    var += (tx * (tx - 1) * (tx - 2)).sum() * (ty * (ty - 1) * (ty - 2)).sum() / (9 * n * (n - 1) * (n - 2))
    return s / math.sqrt((n0 - n1) * (n0 - n2)), math.erfc(abs(s) / math.sqrt(2 * var))


@pytest.mark.parametrize("block_bits", [0, 3, 16])
def test_kendall_tau_many_levels_and_runs(spark, block_bits):
    rng = np.random.default_rng(11)
    runs = {
        "long": (rng.integers(0, 40, 301).astype(float), None),
        "tied": (np.repeat([1.0, 2.0, 3.0], 5), None),
        "flat": (np.ones(6), None),
        "single": (np.array([1.0]), None),
    }
    rows = []
    expect = {}
    for name, (x, _) in runs.items():
        y = x * 0.5 + rng.integers(0, 10, len(x)) if name != "flat" else rng.normal(size=len(x))
        rows += [(name, i, 10, i, i, float(a), float(b)) for i, (a, b) in enumerate(zip(x, y))]
        expect[name] = (x, y)
    bins = spark.createDataFrame(
        rows,
        "run_name string, bin int, n_rows int, first_epoch bigint, last_epoch bigint, "
        "mean_phdim_0 double, mean_val_accuracy double",
    )
    got = {r["run_name"]: r for r in series.kendall_tau(bins, block_bits=block_bits).collect()}
    for name in ("long", "tied"):
        tau, p = brute_tau_p(*expect[name])
        assert got[name]["n_bins"] == len(expect[name][0])
        assert got[name]["tau"] == pytest.approx(tau)
        assert got[name]["p_value"] == pytest.approx(p)
    assert got["flat"]["tau"] is None and got["flat"]["p_value"] is None
    assert got["single"]["n_bins"] == 1 and got["single"]["tau"] is None


def test_positions_put_null_values_last(spark):
    # Odd rows: NULL order values spread through a group over several partitions.
    rows = [("g", i, None if i % 7 == 0 else float(i % 11)) for i in range(200)]
    df = spark.createDataFrame(rows, "g string, id int, v double").repartition(5)
    got = sorted(
        (r["pos"], r["v"], r["id"])
        for r in ordering.with_position(df, ["g"], ["v", "id"], out="pos").collect()
    )
    assert [p for p, _, _ in got] == list(range(200))
    values = [v for _, v, _ in got]
    n_null = sum(1 for r in rows if r[2] is None)
    assert values[-n_null:] == [None] * n_null
    assert values[:-n_null] == sorted(v for v in values if v is not None)


def test_kendall_tau_of_small_values_and_short_runs(spark):
    values = [(e, (e * 7 % 31) * 1e-12, float(e % 13) * 1e-12) for e in range(200)]
    large = [(e, x * 1e12, y * 1e12) for e, x, y in values]
    dense = dense_rows(spark, {"small": values, "large": large, "short": values[:6]})
    got = {r["run_name"]: r for r in series.kendall_tau(series.equal_count_bins(dense), runs=dense).collect()}
    assert got["small"]["tau"] == pytest.approx(got["large"]["tau"], abs=0.05) and got["small"]["tau"] is not None
    assert (got["short"]["n_bins"], got["short"]["tau"], got["short"]["p_value"]) == (0, None, None)
