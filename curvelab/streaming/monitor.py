"""Live monitoring of runs from the streamed metric log.

The epochs of a run are cut into blocks.  A stored block holds the current
validation accuracy of each of its epochs and a summary: its epochs and its
record highs.  A micro-batch puts its rows into the blocks they belong to and
writes only those, however long a run has been logged, and late or logged-again
rows correct their own block.  Counts, best epochs and stopping points of a run
follow from the summaries of its blocks.

Runs that have reached a stopping point and have no stop event yet get one.
Summaries and events are written under the micro-batch id, so a replayed batch
rewrites the same rows.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curvelab.operators.series import stopping_point
from curvelab.sources.train_log import VAL, null_nan
from curvelab.streaming import batch_store

#: Epochs of one run that share a stored row.
BLOCK_EPOCHS = 1024
EVENT_SCHEMA = "run_id bigint, stop_epoch bigint, stop_reason string, batch_id bigint"
SUMMARY_SCHEMA = (
    "run_id bigint, block bigint, n_rows bigint, latest_epoch bigint, latest_accuracy double, "
    "epochs array<bigint>, records array<struct<place: bigint, epoch: bigint, accuracy: double>>"
)


def monitor_table(clean: DataFrame, threshold: float = 98.0, patience: int = 50000) -> DataFrame:
    """Per run with validation rows: counts, latest and best accuracy, stop."""
    val = clean.filter(F.col("side") == VAL)
    per_run = val.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_val_rows"),
        F.max(F.struct("epoch", "accuracy")).alias("_latest"),
        F.max("accuracy").alias("best_val_accuracy"),
    )
    best_epoch = (
        val.join(per_run.select("run_id", "best_val_accuracy"), "run_id")
        .filter(F.col("accuracy") == F.col("best_val_accuracy"))
        .groupBy("run_id")
        .agg(F.min("epoch").alias("best_epoch"))
    )
    stops = stopping_point(clean, threshold, patience).select(
        "run_id", F.col("stop_epoch"), F.col("reason").alias("stop_reason")
    )
    return (
        per_run.join(best_epoch, "run_id", "left")
        .join(stops, "run_id", "left")
        .select(
            "run_id",
            "n_val_rows",
            F.col("_latest.epoch").alias("latest_epoch"),
            F.col("_latest.accuracy").alias("latest_val_accuracy"),
            "best_val_accuracy",
            "best_epoch",
            "stop_epoch",
            "stop_reason",
        )
    )


def validation_checks(batch: DataFrame) -> DataFrame:
    """The validation rows of a raw log, with the block that each belongs to."""
    accuracy = F.col("val_accuracy") if "val_accuracy" in batch.columns else F.lit(None)
    return batch.where(null_nan(F.col("val_loss")).isNotNull() & F.col("epoch").isNotNull()).select(
        "run_id", F.expr(f"epoch div {BLOCK_EPOCHS}").alias("block"), F.col("epoch").cast("bigint").alias("epoch"),
        F.coalesce(F.unix_micros(F.col("logged_at").cast("timestamp")), F.lit(-(1 << 62))).alias("logged_at"),
        null_nan(accuracy.cast("double")).alias("accuracy"),
    )


def block_updates(checks: DataFrame) -> DataFrame:
    """One row per block of ``checks``: its current checks and their summary.

    The row logged last counts for an epoch, and of rows logged at the same time
    the largest accuracy.
    """
    # Dealt by block, so that the epochs, the records and the blocks need no further shuffle.
    current = checks.repartition("run_id", "block").groupBy("run_id", "block", "epoch").agg(
        F.max(F.struct("logged_at", "accuracy")).alias("last")
    ).select("run_id", "block", "epoch", "last.*")
    before = Window.partitionBy("run_id", "block").orderBy("epoch").rowsBetween(Window.unboundedPreceding, -1)
    placed = current.withColumns({
        "place": F.count("accuracy").over(before),
        "best": F.coalesce(F.max("accuracy").over(before), F.lit(float("-inf"))),
    })
    checked, record = F.col("accuracy").isNotNull(), F.col("accuracy") > F.col("best")
    return placed.groupBy("run_id", "block").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.max("epoch").alias("latest_epoch"),
        F.max_by("accuracy", "epoch").alias("latest_accuracy"),
        F.sort_array(F.collect_list(F.when(checked, F.col("epoch")))).alias("epochs"),
        F.sort_array(F.collect_list(F.when(record, F.struct("place", "epoch", "accuracy")))).alias("records"),
        F.collect_list(F.struct("epoch", "logged_at", "accuracy")).alias("checks"),
    )


def _stored_checks(spark: SparkSession, store: str, new: DataFrame, batch_id: int) -> DataFrame | None:
    """What batches before ``batch_id`` stored of the blocks that ``new`` has rows for."""
    rows = batch_store.read_rows(spark, store, before=batch_id)
    if rows is None:
        return None
    touched = new.select("run_id", "block").distinct()
    low, high = touched.agg(F.min("run_id"), F.max("run_id")).first()
    near = rows.select("run_id", "block", "version", "checks").where(F.col("run_id").between(low, high) | F.col("run_id").isNull())
    same_block = near["run_id"].eqNullSafe(touched["run_id"]) & (near["block"] == touched["block"])
    return _latest_blocks(near.join(touched, same_block, "left_semi")).select("run_id", "block", F.inline("checks"))


def _latest_blocks(rows: DataFrame) -> DataFrame:
    """The last summary of each block."""
    newest = rows.groupBy("run_id", "block").agg(F.max_by(F.struct(*rows.columns), "version").alias("s"))
    return newest.select("s.*")


def summarize_runs(blocks: DataFrame, threshold: float = 98.0, patience: int = 50000) -> DataFrame:
    """:func:`monitor_table` from the summaries of all blocks of the runs.

    A run has few blocks, so windows over them are short.  A record high of a
    block is one of the run if it exceeds all blocks before.
    """
    before = Window.partitionBy("run_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    checks = F.size("epochs").cast("bigint")
    placed = blocks.withColumn("_start", F.coalesce(F.sum(checks).over(before), F.lit(0))).withColumn(
        "_best", F.max(F.try_element_at("records", F.lit(-1))["accuracy"]).over(before)
    )
    per_run = blocks.groupBy("run_id").agg(
        F.sum("n_rows").alias("n_val_rows"), F.max(F.struct("latest_epoch", "latest_accuracy")).alias("_latest"), F.sum(checks).alias("_checks")
    )
    records = placed.select("run_id", "_start", "_best", F.inline("records")).select(
        "run_id", "_best", (F.col("_start") + F.col("place")).alias("pos"), "epoch", "accuracy"
    ).where(F.col("_best").isNull() | (F.col("accuracy") > F.col("_best")))
    following = F.lead("pos").over(Window.partitionBy("run_id").orderBy("pos"))
    waits = records.withColumn("_next", following).join(per_run.select("run_id", "_checks"), "run_id")
    ended = F.col("pos") + patience < F.coalesce("_next", "_checks")
    highs = waits.groupBy("run_id").agg(
        F.max("accuracy").alias("best_val_accuracy"), F.max("epoch").alias("best_epoch"),
        F.min(F.when(F.col("accuracy") > threshold, F.col("epoch"))).alias("_reached"),
        F.min(F.when(ended, F.col("pos") + patience)).alias("_pos"),
    )
    at = F.col("_pos") - F.col("_start")
    gave_up = placed.join(highs.where("_pos is not null").select("run_id", "_pos"), "run_id").where((at >= 0) & (at < checks)).select(
        "run_id", F.get("epochs", at.cast("int")).alias("_gave_up")
    )
    return per_run.join(highs, "run_id", "left").join(gave_up, "run_id", "left").select(
        "run_id", "n_val_rows", F.col("_latest.latest_epoch").alias("latest_epoch"),
        F.col("_latest.latest_accuracy").alias("latest_val_accuracy"), "best_val_accuracy", "best_epoch",
        F.coalesce("_reached", "_gave_up").alias("stop_epoch"),
        F.when(F.col("_reached").isNotNull(), "threshold").when(F.col("_gave_up").isNotNull(), "patience").alias("stop_reason"),
    )


def run_table(spark: SparkSession, store: str, runs: DataFrame | None = None) -> DataFrame:
    """:func:`monitor_table` as of the last micro-batch, of all runs or of ``runs``."""
    rows = batch_store.read_rows(spark, store, runs)
    return summarize_runs(spark.createDataFrame([], SUMMARY_SCHEMA) if rows is None else _latest_blocks(rows.drop("checks")))


def _events(spark: SparkSession, store: str, skip_batch: int) -> DataFrame:
    try:
        ev = spark.read.parquet(f"{store}/events")
    except AnalysisException:
        return spark.createDataFrame([], EVENT_SCHEMA)
    return ev.filter(F.col("batch_id") != skip_batch)


def process_batch(batch: DataFrame, batch_id: int, store: str) -> None:
    """Store the blocks that one micro-batch of the raw log changes, then emit
    stop events of newly stopped runs."""
    spark, batch_id = batch.sparkSession, int(batch_id)
    checks = validation_checks(batch)
    stored = _stored_checks(spark, store, checks, batch_id)
    updates = block_updates(checks if stored is None else checks.unionByName(stored))
    batch_store.write_batch(updates.withColumn("version", F.lit(batch_id)), batch_id, store, _latest_blocks, ["run_id", "block"])
    # What was written is read again: the updates themselves would be computed twice.
    touched = spark.read.parquet(f"{store}/batches/batch_id={batch_id}").select("run_id").distinct()
    stopped = run_table(spark, store, touched).where("stop_epoch is not null")
    new = stopped.join(_events(spark, store, batch_id).select("run_id"), "run_id", "left_anti").select(
        "run_id", "stop_epoch", "stop_reason", F.lit(batch_id).cast("bigint").alias("batch_id")
    )
    new.write.mode("overwrite").parquet(f"{store}/events/batch_id={batch_id}")


def monitor_stream(stream: DataFrame, store: str, checkpoint: str, available_now: bool = True):
    """Start monitoring a raw metric-log stream; see :func:`run_table`."""
    writer = stream.writeStream.foreachBatch(lambda df, bid: process_batch(df, bid, store)).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def stop_events(spark: SparkSession, store: str) -> DataFrame:
    """One stop event per run, as emitted."""
    return _events(spark, store, -1)
