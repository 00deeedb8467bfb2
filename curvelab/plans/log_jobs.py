"""Jobs over per-run series: the sparse metric log and dense classifier logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curvelab.functions.schedule import dimension_penalty as penalty_of
from curvelab.operators import series, sweeps
from curvelab.operators.ordering import with_ordinal
from curvelab.plans.sweep_jobs import clean_log, configs, raw_log
from curvelab.session import scratch_path
from curvelab.sources import dense_logs, sinks
from curvelab.sources.tables import read_table


def moving_average(
    spark: SparkSession, data_dir: str, metric: str = "val_accuracy", k: int = 5
) -> DataFrame:
    """Full-frame moving average of one logged metric per run."""
    return series.moving_average(clean_log(spark, data_dir), metric, k)


def turning_points(
    spark: SparkSession, data_dir: str, metric: str = "val_accuracy", k: int = 5
) -> DataFrame:
    """Local minima and maxima between direction changes of the smoothed curve."""
    return series.turning_points(clean_log(spark, data_dir), metric, k)


def stopping_point(
    spark: SparkSession, data_dir: str, threshold: float = 98.0, patience: int = 50000
) -> DataFrame:
    """Epoch and step at which each run generalized or ran out of patience."""
    return series.stopping_point(clean_log(spark, data_dir), threshold, patience)


def sweep_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which launched runs are finished and why, and which are left to run."""
    clean = clean_log(spark, data_dir)
    return sweeps.sweep_status(clean, read_table(spark, data_dir, "runs"), series.stopping_point(clean))


def setting_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each value of each setting, how many runs generalized and how fast."""
    stops = series.stopping_point(clean_log(spark, data_dir))
    return sweeps.setting_effects(read_table(spark, data_dir, "runs"), stops)


def metric_log_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of duplicates, re-logged epochs, late rows and NaN per run."""
    return sweeps.metric_log_quality(raw_log(spark, data_dir), read_table(spark, data_dir, "runs"))


def learning_rate_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scheduled learning rate beside the logged one at each train row."""
    return sweeps.learning_rate_column(clean_log(spark, data_dir), configs(spark, data_dir))


def export_dense_logs(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write each run's clean log as a dense headed CSV log, one folder per run,
    and return what was written."""
    out = out or scratch_path(spark, "dense_csv")
    sinks.write_dense_csv(sinks.dense_log(clean_log(spark, data_dir)), out)
    return sinks.read_dense_csv(spark, out)


def log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "log_lines")


def parsed_dense_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return dense_logs.parse_dense_logs(log_lines(spark, data_dir))


def ingest_dense_logs(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Parse raw dense CSV lines by header name; write the parsed table
    partitioned by run and the rejected lines to a quarantine table."""
    out = out or scratch_path(spark, "dense_logs")
    lines = log_lines(spark, data_dir)
    dense_logs.write_dense_logs(dense_logs.parse_dense_logs(lines), f"{out}/logs")
    dense_logs.quarantined_lines(lines).write.mode("overwrite").parquet(f"{out}/quarantine")
    return dense_logs.read_dense_logs(spark, f"{out}/logs")


def concat_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """All fragments of each run's dense log as one epoch-ordered series."""
    rows = parsed_dense_logs(spark, data_dir)
    frags = rows.groupBy("run_name").agg(
        F.count_distinct("file_path").cast("int").alias("n_fragments")
    )
    seq = with_ordinal(rows, ["run_name"], series.DENSE_ORDER, out="seq")
    return seq.join(frags, "run_name").select(
        "run_name", "seq", "file_path", "line_no", "n_fragments",
        "epoch", "step", "train_accuracy", "train_loss", "val_accuracy", "val_loss", "phdim_0",
    )


def dimension_penalty(
    spark: SparkSession,
    data_dir: str,
    kind: str = "L1",
    eps: float = 0.5,
    target: float = 4.0,
) -> DataFrame:
    """Logged losses plus the topological-dimension penalty."""
    rows = parsed_dense_logs(spark, data_dir)
    pen = penalty_of(F.col("phdim_0"), kind, eps, target)
    return rows.select(
        "file_path", "line_no", "epoch",
        pen.alias("penalty"),
        (F.col("train_loss") + pen).alias("penalized_train_loss"),
        (F.col("val_loss") + pen).alias("penalized_val_loss"),
    )


def iqr_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dimension values within 1.5 interquartile ranges, per run."""
    return series.iqr_filter(parsed_dense_logs(spark, data_dir))


def rolling_median(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Centred rolling median of the filtered dimension series, per run."""
    return series.rolling_median(series.iqr_filter(parsed_dense_logs(spark, data_dir)), k)


def equal_count_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consecutive equal-count bins of each run's series with their means."""
    return series.equal_count_bins(parsed_dense_logs(spark, data_dir))


def kendall_tau(spark: SparkSession, data_dir: str, target: str = "val_accuracy") -> DataFrame:
    """Kendall's tau-b between binned dimension and a validation metric."""
    if target not in ("val_accuracy", "val_loss"):
        raise ValueError("target must be 'val_accuracy' or 'val_loss'")
    dense = parsed_dense_logs(spark, data_dir)
    runs = dense.filter(F.col("phdim_0").isNotNull() & (F.col("phdim_0") >= 0) & F.col(target).isNotNull())
    return series.kendall_tau(series.equal_count_bins(dense, target), target, runs=runs)
