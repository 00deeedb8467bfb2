"""Readers of the raw tables on small rows built here, odd rows included."""

import math

from pyspark.sql import functions as F
from curvelab.sources import run_configs, sinks
from curvelab.sources.train_log import clean_train_log


def test_run_config_parsing(spark):
    # Made-up configuration texts for the test.
    text = "# comment\r\nn_layers: 2\r\nn_heads: '4'\nd_model: \"128\"\n\ntrain_data_pct: 50.5\n" \
           "math_operator: '**3+_noisy_100'\nanneal_lr: False\nmax_epochs: null\nwarmup_steps: ten\n" \
           "weight_decay: 1.0\nn_layers: 3\n"
    runs = spark.createDataFrame(
        [(1, "s3a://bucket-x/data//L-2_H-4_D-128_T-50_DROP-0_SD--1_WU-10_LR-1p0/", text, None),
         (2, "/data/x", None, None),
         (3, "/data/y", "n_heads: 4\n", None)],
        "run_id bigint, run_dir string, hparams string, launched_at timestamp",
    )
    rows = {r["run_id"]: r for r in run_configs.parse_run_configs(runs).collect()}
    r = rows[1]
    assert r["run_name"] == "L-2_H-4_D-128_T-50_DROP-0_SD--1_WU-10_LR-1p0"
    assert (r["n_layers"], r["n_heads"], r["d_model"]) == (3, 4, 128)
    assert r["train_data_pct"] == 50.5 and r["math_operator"] == "**3+" and r["noise_count"] == 100
    assert r["anneal_lr"] is False and r["max_epochs"] is None and r["warmup_steps"] is None
    assert r["extra"] == {"weight_decay": "1.0"} and r["valid"]
    assert not rows[2]["valid"] and not rows[3]["valid"]
    dims = {d["run_id"]: d for d in run_configs.run_dimensions(runs).collect()}
    assert dims[1]["seed"] == -1 and dims[1]["architecture"] == "L-2_H-4_D-128" and dims[1]["train_pct"] == 50.0
    labels = {x["run_id"]: x for x in run_configs.run_labels(runs).collect()}
    assert labels[1]["dataset_name"] == "cubepoly_noise-100"
    assert labels[2]["label"] is None


def test_clean_log_rules(spark):
    nan = float("nan")
    cols = ["run_id", "epoch", "step", "logged_at", "train_loss", "train_accuracy", "val_loss", "val_accuracy"]
    rows = [
        (1, 0, 10, "2026-01-05 00:00:00", 2.0, 10.0, None, None),
        (1, 0, 10, "2026-01-05 00:00:00", 2.0, 10.0, None, None),  # an exact copy
        (1, 0, 12, "2026-01-05 01:00:00", 1.5, nan, None, None),  # a restart re-logs epoch 0
        (1, 1, 20, "2026-01-05 02:00:00", 1.0, 30.0, 1.2, 25.0),  # a dense row is both sides
        (1, 2, 30, "2026-01-05 03:00:00", None, None, None, None),  # neither side
    ]
    raw = spark.createDataFrame(rows, ",".join(f"{c} {t}" for c, t in zip(cols, ["bigint"] * 3 + ["string"] + ["double"] * 4)))
    raw = raw.withColumn("logged_at", F.to_timestamp("logged_at"))
    out = {(r["epoch"], r["side"]): r for r in clean_train_log(raw).collect()}
    assert set(out) == {(0, "train"), (1, "train"), (1, "val")}
    assert out[(0, "train")]["loss"] == 1.5 and out[(0, "train")]["accuracy"] is None
    assert out[(0, "train")]["step"] == 12 and out[(0, "train")]["n_copies"] == 3
    assert out[(1, "val")]["accuracy"] == 25.0


def test_dense_csv_round_trip(spark, sf001, tmp_dir):
    raw = spark.read.parquet(f"{sf001}/train_log.parquet")
    dense = sinks.dense_log(clean_train_log(raw))
    sinks.write_dense_csv(dense, tmp_dir)
    back = sinks.read_dense_csv(spark, tmp_dir)
    assert back.count() == dense.count()
    assert back.exceptAll(dense.select(*back.columns)).count() == 0
