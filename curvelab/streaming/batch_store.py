"""Rows that micro-batches leave behind, folded so that readers stay fast.

The rows of batch ``b`` go to ``<store>/batches/batch_id=b`` with overwrite, so
a micro-batch replayed after a restart replaces its own earlier output instead
of adding to it.  Every ``FOLD`` batches, the rows of the last ``FOLD`` batches
are folded into one table, every ``FOLD`` such tables into a larger one, and so
on: ``<store>/base/from=a/upto=b`` holds the batches from a to b - 1.  So a row is
written again once per level, not at every fold, and readers take fewer than
``FOLD`` tables of each level, however long the stream runs.  A fold is written
before the batch that it ends at, so it is complete once that batch is there, and
a replay need not write it again.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Batches between two folds.
FOLD = 16


def write_batch(rows: DataFrame, batch_id: int, store: str, fold: Callable[[DataFrame], DataFrame], order: list[str]) -> None:
    """Write the rows of one micro-batch, replacing those of a replay.

    ``fold`` merges the rows of several batches.  Folded rows are laid out in
    ``order``, so that a reader of few keys skips most of the files.  Batch ids
    count up from 0 without gaps, as a streaming query numbers them.
    """
    spark, batch_id = rows.sparkSession, int(batch_id)
    if batch_id and batch_id % FOLD == 0 and last_batch(spark, store) < batch_id:
        start = batch_id - _span(batch_id)
        parts = spark.read.parquet(*_parts(store, start, batch_id))
        fold(parts).repartitionByRange(*order).write.mode("overwrite").parquet(f"{store}/base/from={start}/upto={batch_id}")
    rows.write.mode("overwrite").parquet(f"{store}/batches/batch_id={batch_id}")


def _span(batch_id: int) -> int:
    """How many batches the fold that ends at ``batch_id`` takes together."""
    span = FOLD
    while batch_id % (span * FOLD) == 0:
        span *= FOLD
    return span


def _parts(store: str, start: int, end: int) -> list[str]:
    """The folders that together hold the batches from ``start`` to ``end`` - 1,
    of those that are there before batch ``end`` is written."""
    folded = end - 1 - (end - 1) % FOLD
    recent = [f"{store}/batches/batch_id={k}" for k in range(max(start, folded), end)]
    parts = []
    while folded > start:
        before = folded - _span(folded)
        parts.append(f"{store}/base/from={before}/upto={folded}")
        folded = before
    return parts[::-1] + recent


def last_batch(spark: SparkSession, store: str) -> int:
    """The id of the last stored batch, from the file listing; -1 without any."""
    try:
        files = spark.read.parquet(f"{store}/batches").inputFiles()
    except AnalysisException:
        return -1
    return max((int(x) for f in files for x in re.findall(r"/batch_id=(\d+)/", f)), default=-1)


def read_rows(spark: SparkSession, store: str, runs: DataFrame | None = None, before: int | None = None) -> DataFrame | None:
    """The rows of all stored batches, or of those ``before`` one; of all runs
    or of the ``run_id`` values in ``runs``.  None when there are no batches.

    A batch that is written again must not read what it replaces, so it reads
    the rows ``before`` itself.
    """
    last = last_batch(spark, store)
    if before is not None:
        last = min(last, before - 1)
    if last < 0:
        return None
    rows = spark.read.parquet(*_parts(store, 0, last + 1))
    if runs is not None:
        low, high = runs.agg(F.min("run_id"), F.max("run_id")).first()
        rows = rows.filter(F.col("run_id").between(low, high)).join(runs, "run_id", "left_semi")
    return rows
