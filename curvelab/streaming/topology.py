"""Trailing-window topology of weight snapshots as they stream in.

Vectors are long, so a stored chunk is read only for distances that are not
known yet.  Each micro-batch leaves three kinds of rows:

* the chunks themselves, under the micro-batch id;
* an index row per chunk, which tells what has arrived and in which batch;
* the distances between snapshots that share a window and were not both
  measured before.  For a run that is logged in order these are the distances
  of its new snapshots to the W - 1 before each.

A snapshot counts once it has as many chunks as the run's snapshots have (known
once some snapshot's short last chunk has arrived); windows are only formed
over each run's leading run of complete snapshots.  Windows that were not emitted
are measured from the stored distances and written under the batch id, so a
replay rewrites the same windows.  Snapshots that arrive in order give each
window once.  One that arrives after later snapshots changes the members of
windows around it; those are measured again and replace what was emitted.  When
the input has ended, ``finish_windows`` emits what could not count as complete
before: runs whose last chunks are all full, and what follows a missing chunk.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curvelab.operators.topology import CHUNK, MEASURE_SCHEMA, band_distances, measure_windows, snapshot_positions, trailing_windows
from curvelab.session import cut_lineage
from curvelab.streaming import batch_store

#: Batch id of the windows emitted after the end of the input.
FINAL = -1
OUT_SCHEMA = f"{MEASURE_SCHEMA}, members_hash bigint, batch_id bigint"
DISTANCE_SCHEMA = "run_id bigint, snap_i bigint, snap_j bigint, dist double"
SNAPSHOT = ["run_id", "snap_idx"]


def complete_prefix(index: DataFrame, chunk_size: int = CHUNK) -> DataFrame:
    """(run_id, snap_idx) of each run's snapshots up to (not including) its
    first incomplete one.

    ``index`` has a row per chunk: ``run_id``, ``snap_idx``, ``chunk`` and
    ``n_values``.  A snapshot's last chunk is the one shorter than
    ``chunk_size``; the run's chunk count is taken from any snapshot whose last
    chunk has arrived, and a snapshot is complete when it holds that many chunks.
    Until some snapshot of a run shows its last chunk, nothing of the run
    counts as complete.
    """
    per_snap = index.groupBy(*SNAPSHOT).agg(
        F.count_distinct("chunk").alias("_n"), F.max(F.when(F.col("n_values") < chunk_size, F.col("chunk") + 1)).alias("_last")
    )
    expected = per_snap.groupBy("run_id").agg(F.max("_last").alias("_want"))
    status = per_snap.join(expected, "run_id")
    missing = F.col("_want").isNull() | (F.col("_n") < F.col("_want"))
    first_gap = status.groupBy("run_id").agg(F.min(F.when(missing, F.col("snap_idx"))).alias("_gap"))
    return status.join(first_gap, "run_id").filter("_gap is null or snap_idx < _gap").select(*SNAPSHOT)


def _fold_index(rows: DataFrame) -> DataFrame:
    """One row per chunk; a chunk that came again is read from its first batch."""
    return rows.groupBy(*SNAPSHOT, "chunk").agg(F.min("n_values").alias("n_values"), F.min("version").alias("version"))


def _fold_distances(rows: DataFrame) -> DataFrame:
    return rows.dropDuplicates(["run_id", "snap_i", "snap_j"])


def process_batch(batch: DataFrame, batch_id: int, store: str, w: int, alpha: float, dimension: bool = True) -> None:
    """Store one micro-batch of chunks and emit the windows it completes."""
    spark, batch_id = batch.sparkSession, int(batch_id)
    batch.write.mode("overwrite").parquet(f"{store}/chunks/batch_id={batch_id}")
    arrived = spark.read.parquet(f"{store}/chunks/batch_id={batch_id}").select(
        *SNAPSHOT, "chunk", F.size("vals").alias("n_values"), F.lit(batch_id).cast("bigint").alias("version")
    )
    batch_store.write_batch(arrived, batch_id, f"{store}/index", _fold_index, SNAPSHOT)
    touched = spark.read.parquet(f"{store}/index/batches/batch_id={batch_id}").select("run_id").distinct()
    index = cut_lineage(_fold_index(batch_store.read_rows(spark, f"{store}/index", touched)))
    _emit(spark, complete_prefix(index), index, touched, batch_id, store, w, alpha, dimension)


def finish_windows(spark: SparkSession, store: str, w: int = 50, alpha: float = 1.0, dimension: bool = True) -> None:
    """Emit the windows that are left, taking all stored snapshots as complete."""
    rows = batch_store.read_rows(spark, f"{store}/index")
    if rows is not None:
        index = cut_lineage(_fold_index(rows))
        _emit(spark, index.select(*SNAPSHOT).distinct(), index, None, FINAL, store, w, alpha, dimension)


def stored_chunks(spark: SparkSession, store: str, index: DataFrame, wanted: DataFrame) -> DataFrame:
    """The chunks of the ``wanted`` snapshots, from the batches that hold them."""
    places = index.join(wanted, SNAPSHOT, "left_semi")
    batches = [r.version for r in places.select("version").distinct().collect()]
    if not batches:
        return spark.createDataFrame([], "run_id bigint, snap_idx bigint, chunk int, vals array<float>")
    chunks = spark.read.parquet(*[f"{store}/chunks/batch_id={b}" for b in sorted(batches)])
    low, high = wanted.agg(F.min("snap_idx"), F.max("snap_idx")).first()
    return chunks.filter(F.col("snap_idx").between(low, high)).join(wanted, SNAPSHOT, "left_semi").dropDuplicates([*SNAPSHOT, "chunk"])


def _emit(
    spark: SparkSession, ready: DataFrame, index: DataFrame, touched: DataFrame | None, batch_id: int, store: str, w: int, alpha: float, dimension: bool
) -> None:
    """Measure the windows of the ``ready`` snapshots that no other batch has emitted."""
    # Small tables (one row per snapshot or window) are checkpointed so the
    # plans built on them stay small.
    pos = cut_lineage(snapshot_positions(ready))
    emitted = _read_windows(spark, store).filter(F.col("batch_id") != batch_id)
    if touched is not None:
        emitted = emitted.join(touched, "run_id", "left_semi")
    made_of = ["run_id", "end_snap", "members_hash"]
    windows = trailing_windows(ready, w, pos=pos).withColumn("members_hash", F.xxhash64("members"))
    pending = cut_lineage(windows.join(emitted.select(*made_of), made_of, "left_anti"))
    out = f"{store}/windows/batch_id={batch_id}"
    if batch_id == FINAL and pending.isEmpty():
        # Nothing is left, and what an earlier end of the input left is outdated.
        spark.createDataFrame([], OUT_SCHEMA).drop("batch_id").write.mode("overwrite").parquet(out)
        return
    # The members of pending windows lie in one stretch of each run, whose
    # snapshots are numbered anew.
    members = pending.select("run_id", F.explode("members").alias("snap_idx")).join(pos, SNAPSHOT)
    first = members.groupBy("run_id").agg(F.min("pos").alias("_first"))
    stretch = pos.join(first, "run_id").filter("pos >= _first").select(*SNAPSHOT, (F.col("pos") - F.col("_first")).alias("pos"))

    known = batch_store.read_rows(spark, f"{store}/distances", touched, None if batch_id == FINAL else batch_id)
    known = spark.createDataFrame([], DISTANCE_SCHEMA) if known is None else _fold_distances(known)
    ends = known.select("run_id", F.col("snap_i").alias("snap_idx")).union(known.select("run_id", "snap_j")).distinct()
    stretch = cut_lineage(stretch.join(ends.withColumn("_old", F.lit(True)), SNAPSHOT, "left").select(
        *SNAPSHOT, "pos", F.col("_old").isNull().alias("is_new")
    ))
    near = stretch.filter("is_new").select("run_id", F.explode(F.sequence(F.col("pos") - (w - 1), F.col("pos") + (w - 1))).alias("pos")).distinct()
    wanted = cut_lineage(stretch.join(near, ["run_id", "pos"], "left_semi").select(*SNAPSHOT, "pos", "is_new"))
    chunks = stored_chunks(spark, store, index, wanted.select(*SNAPSHOT))
    fresh = band_distances(chunks, w, wanted).select("run_id", "snap_i", "snap_j", "dist")
    if batch_id == FINAL:
        fresh = cut_lineage(fresh)
    else:
        batch_store.write_batch(fresh, batch_id, f"{store}/distances", _fold_distances, ["run_id", "snap_i"])
        fresh = spark.read.parquet(f"{store}/distances/batches/batch_id={batch_id}")

    at = lambda side: stretch.select("run_id", F.col("snap_idx").alias(f"snap_{side}"), F.col("pos").alias(f"pos_{side}"))
    edges = known.unionByName(fresh.select(*known.columns)).join(at("i"), ["run_id", "snap_i"]).join(at("j"), ["run_id", "snap_j"])
    measured = measure_windows(edges.filter(F.col("pos_j") - F.col("pos_i") < w), stretch, w, alpha, dimension=dimension)
    new = measured.join(pending.select(*made_of), ["run_id", "end_snap"])
    new.write.mode("overwrite").parquet(out)


def topology_stream(
    stream: DataFrame, store: str, checkpoint: str, w: int = 50, alpha: float = 1.0,
    available_now: bool = True, dimension: bool = True,
):
    writer = stream.writeStream.foreachBatch(
        lambda df, bid: process_batch(df, bid, store, w, alpha, dimension)
    ).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _read_windows(spark: SparkSession, store: str) -> DataFrame:
    try:
        return spark.read.parquet(f"{store}/windows")
    except AnalysisException:
        return spark.createDataFrame([], OUT_SCHEMA)


def emitted_windows(spark: SparkSession, store: str) -> DataFrame:
    """The latest measures of every window: ``run_id``, ``end_snap``,
    ``n_points``, ``e_alpha``, and ``n_sizes`` and ``dimension`` if they were asked for."""
    order = F.struct(F.col("batch_id") == FINAL, "batch_id")
    measures = F.struct("n_points", "e_alpha", "n_sizes", "dimension")
    latest = _read_windows(spark, store).groupBy("run_id", "end_snap").agg(F.max_by(measures, order).alias("_m"))
    return latest.select("run_id", "end_snap", "_m.*")
