"""Written tables: what a rewrite replaces, and where malformed rows go."""

import os

from curvelab.operators import generators
from curvelab.plans import evaluation_jobs
from curvelab.sources.sinks import write_output_store

SCHEMA = "run_id bigint, epoch bigint, split string, example_id bigint, pos int, target int, logits array<float>, loss double, accuracy double"


def test_rewrite_replaces_a_whole_epoch(spark, tmp_dir):
    row = lambda run, epoch, split, example, loss: (run, epoch, split, example, 0, 1, [0.5], loss, 100.0)
    read = lambda: sorted((r.run_id, r.epoch, r.split, r.example_id, r.loss) for r in evaluation_jobs.read_output_store(spark, tmp_dir + "/s").collect())
    first = [row(1, 0, "train", e, 1.0) for e in range(5)] + [row(1, 0, "val", 9, 1.0), row(1, 1, "val", 9, 1.0), row(2, 0, "val", 9, 1.0)]
    write_output_store(spark.createDataFrame(first, SCHEMA), tmp_dir + "/s")
    assert len(read()) == 8
    write_output_store(spark.createDataFrame([row(1, 0, "train", 3, 2.0)], SCHEMA), tmp_dir + "/s")
    assert read() == [(1, 0, "train", 3, 2.0), (1, 1, "val", 9, 1.0), (2, 0, "val", 9, 1.0)]


def test_malformed_images_go_to_quarantine(spark, tmp_dir):
    good, short = [[1] * 28] * 28, [[1] * 28] * 27
    images = spark.createDataFrame([(1, good, 3), (2, short, 3), (3, None, 3)], "image_id bigint, pixels array<array<int>>, label int")
    images.write.parquet(os.path.join(tmp_dir, "images.parquet"))
    kept = evaluation_jobs.image_features(spark, tmp_dir, tmp_dir + "/bad").collect()
    assert [r.image_id for r in kept] == [1]
    assert sorted(r.image_id for r in spark.read.parquet(tmp_dir + "/bad").collect()) == [2, 3]


def test_ids_split_exactly_at_a_large_modulus(spark):
    p = 2_999_999_929
    pairs = generators.residue_pairs(spark.range(p * p - 2, p * p), p).collect()
    assert [(r.a, r.b) for r in pairs] == [(p - 1, p - 2), (p - 1, p - 1)]
