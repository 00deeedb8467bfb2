"""Streaming jobs over the metric log and weight snapshots.

Each job reads its table as a file stream, runs it to the end of the
available input (``availableNow``), and returns the state it maintains.
The store and the streaming checkpoint live under the cluster's
``spark.checkpoint.dir``; pass ``store`` and ``checkpoint`` to resume an
earlier run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curvelab.session import scratch_path
from curvelab.sources.tables import table_path
from curvelab.streaming import metric_store, monitor, topology


#: Size of the files that one micro-batch takes.  Every batch starts several Spark
#: jobs, so batches follow the amount of data, not the number of files.
BATCH_BYTES = 128 << 20


def table_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``<data_dir>/<name>.parquet``, one file or a folder of files,
    as a file stream.  A missing table fails here."""
    path = table_path(data_dir, name)
    schema = spark.read.parquet(path).schema
    # A pattern, because a stream takes a plain path for a folder.
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", BATCH_BYTES)
        .parquet(f"{path[:-1]}[{path[-1]}]")
    )


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_metric_upsert(
    spark: SparkSession, data_dir: str, store: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Upsert the streamed metric log into the clean metrics table."""
    store = store or scratch_path(spark, "metric_store")
    checkpoint = checkpoint or f"{store}/_checkpoint"
    _run(metric_store.upsert_stream(table_stream(spark, data_dir, "train_log"), store, checkpoint))
    return metric_store.current_table(spark, store)


def stream_run_monitor(
    spark: SparkSession, data_dir: str, store: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Latest and best validation accuracy and stop point of every live run."""
    store = store or scratch_path(spark, "run_monitor")
    checkpoint = checkpoint or f"{store}/_checkpoint"
    _run(monitor.monitor_stream(table_stream(spark, data_dir, "train_log"), store, checkpoint))
    return monitor.run_table(spark, store)


def _stream_windows(spark: SparkSession, data_dir: str, w: int, alpha: float, store: str | None, checkpoint: str | None, dimension: bool) -> DataFrame:
    store = store or scratch_path(spark, "trajectory_topology")
    checkpoint = checkpoint or f"{store}/_checkpoint"
    stream = table_stream(spark, data_dir, "snapshots")
    _run(topology.topology_stream(stream, store, checkpoint, w, alpha, dimension=dimension))
    topology.finish_windows(spark, store, w, alpha, dimension)
    return topology.emitted_windows(spark, store)


def stream_trajectory_topology(
    spark: SparkSession, data_dir: str, w: int = 50, alpha: float = 1.0, store: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Lifetime sum of each trailing window of streamed snapshots, once each."""
    return _stream_windows(spark, data_dir, w, alpha, store, checkpoint, False).select("run_id", "end_snap", "n_points", "e_alpha")


def stream_trajectory_dimension(
    spark: SparkSession, data_dir: str, w: int = 50, alpha: float = 1.0, store: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Persistent-homology dimension and lifetime sum of each trailing window of
    streamed snapshots, once each, to follow how complex a live run's path is."""
    return _stream_windows(spark, data_dir, w, alpha, store, checkpoint, True).select("run_id", "end_snap", "e_alpha", "n_sizes", "dimension")
