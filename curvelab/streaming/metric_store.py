"""Streaming upsert of the metric log into the clean metrics table.

Each micro-batch is reduced to one partial row per (run_id, epoch, side):
the row count and, for every column, the value of the latest-logged row as
a (logged_at, value) pair.  The partial rows go to a
:mod:`curvelab.streaming.batch_store`.  The clean table is the merge of all
partial rows: counts add up and the pairs take their maximum, which is exactly
the batch cleaning rule because both operations are associative.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curvelab.sources.train_log import CLEAN_SCHEMA, SIDE_COLUMNS, explode_sides
from curvelab.streaming import batch_store

KEY = ["run_id", "epoch", "side"]
_VALUES = ["step", *SIDE_COLUMNS]


def partial_rows(raw: DataFrame) -> DataFrame:
    """Per key: row count, latest logged_at and (logged_at, value) maxima."""
    sides = explode_sides(raw)
    return sides.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("n"),
        F.max("logged_at").alias("logged_at"),
        *[F.max(F.struct(F.col("logged_at").alias("t"), F.col(c).alias("v"))).alias(f"p_{c}") for c in _VALUES],
    )


def fold_partials(parts: DataFrame) -> DataFrame:
    """One partial row per key."""
    return parts.groupBy(*KEY).agg(
        F.sum("n").alias("n"),
        F.max("logged_at").alias("logged_at"),
        *[F.max(f"p_{c}").alias(f"p_{c}") for c in _VALUES],
    )


def merge_partials(parts: DataFrame) -> DataFrame:
    """Combine partial rows into the clean table."""
    merged = fold_partials(parts)
    cols: list[Column] = [
        F.col("run_id"), F.col("epoch"), F.col("side"),
        F.col("p_step.v").alias("step"),
        F.col("logged_at"),
        *[F.col(f"p_{c}.v").alias(c) for c in SIDE_COLUMNS],
        F.col("n").cast("int").alias("n_copies"),
    ]
    return merged.select(*cols)


def write_batch(batch: DataFrame, batch_id: int, store: str) -> None:
    """Write one micro-batch's partial rows, replacing a replay of the same batch."""
    batch_store.write_batch(partial_rows(batch), batch_id, store, fold_partials, ["run_id", "epoch"])


def current_table(spark: SparkSession, store: str, runs: DataFrame | None = None) -> DataFrame:
    """The clean metrics table as of the last stored micro-batch, whole or of
    the ``run_id`` values in ``runs``."""
    parts = batch_store.read_rows(spark, store, runs)
    if parts is None:
        return spark.createDataFrame([], CLEAN_SCHEMA)
    return merge_partials(parts).select(*CLEAN_SCHEMA.names)


def upsert_stream(stream: DataFrame, store: str, checkpoint: str, available_now: bool = True):
    """Start the streaming upsert of a raw metric-log stream into ``store``."""
    writer = (
        stream.writeStream.foreachBatch(lambda df, bid: write_batch(df, bid, store))
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
