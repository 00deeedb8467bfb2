"""Jobs over a sweep's metric log and run configurations.

Each job reads the raw tables under ``data_dir`` and returns a DataFrame;
parameters have the defaults used in day-to-day analysis.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curvelab.operators import sweeps
from curvelab.session import cut_lineage, scratch_path
from curvelab.sources import run_configs, train_log
from curvelab.sources.tables import read_table


def raw_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "train_log")


def clean_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return train_log.clean_train_log(raw_log(spark, data_dir))


def configs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed run configurations, one row per run, materialized once.

    A filter on ``valid`` would otherwise be pushed below the projection and
    repeat the text parse once per required setting; every job that joins
    configurations also reads them from several branches.
    """
    return cut_lineage(run_configs.parse_run_configs(read_table(spark, data_dir, "runs")))


def ingest_train_log(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Clean the raw metric log into one row per run, epoch and side.

    Writes the clean table partitioned by run (and the rows with neither
    loss to a quarantine table beside it) and returns the written table.
    """
    out = out or scratch_path(spark, "clean_train_log")
    raw = raw_log(spark, data_dir)
    train_log.write_clean_log(train_log.clean_train_log(raw), f"{out}/metrics")
    train_log.quarantined_rows(raw).write.mode("overwrite").parquet(f"{out}/quarantine")
    return train_log.read_clean_log(spark, f"{out}/metrics")


def ingest_run_configs(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Parse run configurations; valid and invalid runs go to separate tables.

    Returns every run, with its ``valid`` flag.
    """
    out = out or scratch_path(spark, "run_configs")
    parsed = configs(spark, data_dir)
    run_configs.write_run_configs(parsed, f"{out}/runs", f"{out}/quarantine")
    cols = [c for c in parsed.columns]
    good = spark.read.parquet(f"{out}/runs").select(*cols)
    bad = spark.read.parquet(f"{out}/quarantine").select(*cols)
    return good.unionByName(bad)


def run_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Architecture, train share and seed from each run's folder name."""
    return run_configs.run_dimensions(read_table(spark, data_dir, "runs"))


def run_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Architecture label and dataset name of each run."""
    return run_configs.run_labels(read_table(spark, data_dir, "runs"))


def best_within_budget(
    spark: SparkSession, data_dir: str, by: str = "epoch", budget: int = 50
) -> DataFrame:
    """Best accuracy per architecture and train share within a budget."""
    if by == "epoch" and budget > 0:
        # Epoch is a key of the clean log, so raw rows past the budget
        # cannot change any clean row within it; the cut reaches the scan.
        raw = raw_log(spark, data_dir)
        clean = train_log.clean_train_log(raw.filter(F.col("epoch") <= budget))
        return sweeps.best_within_budget(
            clean, configs(spark, data_dir), by, budget, seen=train_log.logged_runs(raw)
        )
    return sweeps.best_within_budget(
        clean_log(spark, data_dir), configs(spark, data_dir), by, budget
    )


def budget_sweep(
    spark: SparkSession, data_dir: str, by: str = "epoch", max_budget: float = 100000
) -> DataFrame:
    """Best accuracy within each budget of the geometric ladder."""
    return sweeps.budget_sweep(
        clean_log(spark, data_dir), configs(spark, data_dir), by, max_budget
    )


def run_extrema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Max and min of each metric per architecture and train share."""
    return sweeps.run_extrema(clean_log(spark, data_dir), configs(spark, data_dir))


def filter_runs(spark: SparkSession, data_dir: str, limits: dict | None = None) -> DataFrame:
    """Valid runs inside architecture and train-share limits."""
    return sweeps.filter_runs(configs(spark, data_dir), limits)


def metric_curves(
    spark: SparkSession, data_dir: str, by: str = "epoch", budget: int = 0
) -> DataFrame:
    """Long (x, y) curves of five metrics per run."""
    return sweeps.metric_curves(clean_log(spark, data_dir), by, budget)


def complete_runs(spark: SparkSession, data_dir: str, required: int = 50) -> DataFrame:
    """Runs with enough train and validation rows, and the rejects."""
    raw = raw_log(spark, data_dir)
    return sweeps.complete_runs(raw, train_log.clean_train_log(raw), required)


def align_train_val(spark: SparkSession, data_dir: str) -> DataFrame:
    """The i-th train row of each run beside its i-th validation row."""
    return sweeps.align_train_val(clean_log(spark, data_dir))


def latest_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each train row with the latest validation accuracy as of its step."""
    return sweeps.latest_validation(clean_log(spark, data_dir))


def sample_epochs(spark: SparkSession, data_dir: str, grid: str = "geometric") -> DataFrame:
    """Clean rows thinned to a named epoch grid."""
    return sweeps.sample_epochs(clean_log(spark, data_dir), grid)


def most_interesting_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per architecture, the generalizing run with the highest loss peak."""
    return sweeps.most_interesting_run(clean_log(spark, data_dir), configs(spark, data_dir))


def sweep_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and validity checks per architecture."""
    return sweeps.sweep_summary(clean_log(spark, data_dir), configs(spark, data_dir))


def updates_axis(
    spark: SparkSession, data_dir: str, dataset_rows: int = 9409, batch_size: int = 97
) -> DataFrame:
    """Optimizer-update axis for each validation row."""
    return sweeps.updates_axis(
        clean_log(spark, data_dir), configs(spark, data_dir), dataset_rows, batch_size
    )


def generalization_delay(
    spark: SparkSession,
    data_dir: str,
    train_threshold: float = 99.0,
    val_threshold: float = 99.0,
) -> DataFrame:
    """Epochs between fitting the training data and generalizing."""
    raw = raw_log(spark, data_dir)
    return sweeps.generalization_delay(
        raw, train_log.clean_train_log(raw), configs(spark, data_dir),
        train_threshold, val_threshold,
    )
