"""Epoch batches, training sets of a sweep, its status and what its settings do."""

import datetime

import pytest

from curvelab.operators import sweeps, training_sets
from curvelab.sources.run_configs import parse_run_configs

CONFIG = "n_layers: 2\nn_heads: 4\nd_model: 128\ntrain_data_pct: {share}\nmath_operator: '{op}'\n{more}"


def run_table(spark, rows):
    """Launched runs made up for the test: (run_id, share, operator, more lines)."""
    made = [(i, f"/runs/r{i}/", None if op is None else CONFIG.format(share=share, op=op, more=more)) for i, share, op, more in rows]
    return spark.createDataFrame(made, "run_id bigint, run_dir string, hparams string")


def test_training_sets(spark):
    runs = run_table(spark, [
        (1, 30, "+", ""), (2, 55.5, "+_noisy_40", ""), (3, 50, "s5", ""), (4, 100, "+", ""), (5, 50, "sort", ""), (6, 50, None, ""), (7, "x", "/", ""), (8, 10, "/", ""),
    ])
    configs = parse_run_configs(runs)
    reasons = {r.run_id: r.reason for r in configs.select("run_id", training_sets.unusable_reason().alias("reason")).collect()}
    assert [i for i, reason in sorted(reasons.items()) if reason] == [4, 5, 6, 7] and "lists" in reasons[5]
    rows = training_sets.training_sets(configs).cache()
    sizes = {(r.run_id, r.split): r["count"] for r in rows.groupBy("run_id", "split").count().collect()}
    assert sizes == {(1, "train"): 2823, (1, "val"): 6586, (2, "train"): 5222, (2, "val"): 4187, (3, "train"): 7200, (3, "val"): 7200, (8, "train"): 931, (8, "val"): 8381}
    plus = [r for r in rows.where("run_id in (1, 2)").collect()]
    for r in plus:
        a, op, b = r.question.split(" ")
        assert op == "+" and int(r.true_answer) == (int(a) + int(b)) % 97 and r.eq_id == int(a) * 97 + int(b)
        assert r.noisy == (r.run_id == 2 and r["rank"] < 40) and (r.noisy or r.answer == r.true_answer)
    assert sum(r.answer != r.true_answer for r in plus) > 30
    small, large = ({r.eq_id for r in plus if r.run_id == i and r.split == "train"} for i in (1, 2))
    assert small < large


def test_sweep_status_and_setting_effects(spark):
    runs = run_table(spark, [
        (1, 30, "+", "max_steps: 500\nanneal: TRUE"), (2, 30, "+", "max_epochs: 10\nanneal: true"), (3, 30, "+", "max_epochs: ten\nnote: null"),
        (4, 30, "-", "share: 0\nshare: 0.0"), (5, 50, None, ""), (6, 30, "+", "max_steps: 499"),
    ])
    at = datetime.datetime(2026, 1, 1)
    clean = spark.createDataFrame(
        [(1, 3, 400, at), (1, 4, 499, at), (2, 9, 20, at), (3, 9, 20, at), (4, 70, 700, at), (6, 2, 499, at), (9, 1, 1, at)],
        "run_id bigint, epoch bigint, step bigint, logged_at timestamp",
    )
    stops = spark.createDataFrame(
        [(1, None, None, None), (2, None, None, None), (4, 60, 600, "threshold"), (3, 5, 10, "patience"), (6, 1, 15, "threshold"), (9, 1, 1, "threshold")],
        "run_id bigint, stop_epoch bigint, stop_step bigint, reason string",
    )
    status = {r.run_id: (r.state, r.last_epoch, r.last_step) for r in sweeps.sweep_status(clean, runs, stops).collect()}
    assert status == {
        1: ("unfinished", 4, 499), 2: ("limit", 9, 20), 3: ("patience", 9, 20), 4: ("generalized", 70, 700),
        5: ("not started", None, None), 6: ("generalized", 2, 499),
    }
    effects = {(r.setting, r.value): tuple(r)[2:] for r in sweeps.setting_effects(runs, stops).collect()}
    assert effects["anneal", "true"] == (2, 0, 0.0, None, None)
    assert effects["n_layers", "2"] == (5, 2, 40.0, 30.5, 307.5)
    assert effects["share", "0.0"] == (1, 1, 100.0, 60.0, 600.0)
    assert ("share", "0") not in effects and not any(k == "note" for k, _ in effects)
