"""Jobs over scored predictions, batch outputs, classifier outputs and
sharpness probes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curvelab.operators import evaluation as E
from curvelab.operators.projection import project_trajectories as project
from curvelab.session import scratch_path
from curvelab.sources.sinks import write_output_store
from curvelab.sources.tables import read_table


def predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "predictions")


def example_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loss and exact-match accuracy of every scored example."""
    return E.example_scores(predictions(spark, data_dir))


def exact_match_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of examples answered exactly right, per run, epoch and split."""
    return E.exact_match_accuracy(example_scores(spark, data_dir))


def answer_cross_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean answer-token cross-entropy and perplexity per run, epoch and split."""
    return E.answer_cross_entropy(predictions(spark, data_dir))


def margin_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentiles of the true-token logit margin per run, epoch and split."""
    return E.margin_percentile(predictions(spark, data_dir))


def decode_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted and true answer text of every scored example."""
    return E.decode_predictions(predictions(spark, data_dir))


def loss_trajectories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Epoch-ordered loss and accuracy vectors per example."""
    return E.loss_trajectories(example_scores(spark, data_dir))


def project_trajectories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two principal-component coordinates of each example's loss trajectory."""
    return project(example_scores(spark, data_dir))


def slice_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics of equation slices and their complements per epoch."""
    return E.slice_metrics(example_scores(spark, data_dir))


def operand_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loss and accuracy per operand pair for grid plots."""
    return E.operand_grid(example_scores(spark, data_dir))


def output_store(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Store predictions with their example's scores, partitioned by split,
    epoch and run so epoch and split queries prune and one run's epoch can
    be replaced alone; returns the stored table."""
    out = out or scratch_path(spark, "outputs")
    write_output_store(E.scored_predictions(predictions(spark, data_dir)), out, arranged=True)
    return read_output_store(spark, out)


def read_output_store(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).filter("example_id is not null").select(
        F.col("run_id").cast("bigint"), F.col("epoch").cast("bigint"), "split",
        "example_id", "pos", "target", "logits", "loss", "accuracy",
    )


def epoch_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch outputs rolled up to epoch metrics."""
    return E.epoch_metrics(read_table(spark, data_dir, "batch_metrics"))


def classifier_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Squared error and top-1 accuracy of image classifiers per epoch."""
    return E.classifier_metrics(
        read_table(spark, data_dir, "image_outputs"), read_table(spark, data_dir, "images")
    )


def image_classifier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per classifier run: accuracy curve summary and best epoch."""
    return E.classifier_report(classifier_metrics(spark, data_dir))


def image_features(spark: SparkSession, data_dir: str, quarantine: str | None = None) -> DataFrame:
    """Flat scaled pixels and one-hot labels of well-formed images; the others
    are written to ``quarantine`` with a reason."""
    images = read_table(spark, data_dir, "images")
    E.malformed_images(images).write.mode("overwrite").parquet(quarantine or scratch_path(spark, "image_quarantine"))
    return E.image_features(images)


def sharpness_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sharpness score of each checkpoint from probe losses."""
    return E.sharpness_scores(read_table(spark, data_dir, "probe_losses"))


def checkpoint_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """One checkpoint file per run folder and epoch."""
    return E.checkpoint_catalog(read_table(spark, data_dir, "probe_losses"))
