"""Writers that hand results to other tools: dense CSV logs and the
partitioned store of scored predictions."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from curvelab.session import cut_lineage
from curvelab.sources.train_log import TRAIN, VAL

DENSE_HEADER = [
    "epoch",
    "step",
    "train_accuracy",
    "train_loss",
    "val_accuracy",
    "val_loss",
    "phdim_0",
]

DENSE_SCHEMA = T.StructType(
    [
        T.StructField("epoch", T.LongType()),
        T.StructField("step", T.LongType()),
        *[T.StructField(c, T.DoubleType()) for c in DENSE_HEADER[2:]],
        T.StructField("run_id", T.LongType()),
    ]
)


def dense_log(clean: DataFrame) -> DataFrame:
    """One row per (run_id, epoch) on either side of the clean log."""
    t = clean.filter(F.col("side") == TRAIN).select(
        "run_id", "epoch",
        F.col("step").alias("_ts"),
        F.col("accuracy").alias("train_accuracy"),
        F.col("loss").alias("train_loss"),
        "phdim_0",
    )
    v = clean.filter(F.col("side") == VAL).select(
        "run_id", "epoch",
        F.col("step").alias("_vs"),
        F.col("accuracy").alias("val_accuracy"),
        F.col("loss").alias("val_loss"),
    )
    return t.join(v, ["run_id", "epoch"], "full").select(
        "run_id", "epoch", F.coalesce("_ts", "_vs").alias("step"),
        "train_accuracy", "train_loss", "val_accuracy", "val_loss", "phdim_0",
    )


def write_dense_csv(dense: DataFrame, path: str) -> None:
    """One folder of headed CSV files per run (``run_id=<id>``), rows in
    epoch order, empty cells for NULL; replaces earlier output of the same
    runs.  Range partitioning lets a long run be written by several tasks,
    each file in epoch order after the one before it."""
    (
        dense.repartitionByRange("run_id", "epoch")
        .sortWithinPartitions("run_id", "epoch")
        .select(*DENSE_HEADER, "run_id")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("header", True)
        .option("nullValue", "")
        .partitionBy("run_id")
        .csv(path)
    )


def read_dense_csv(spark: SparkSession, path: str) -> DataFrame:
    return (
        spark.read.schema(DENSE_SCHEMA)
        .option("header", True)
        .csv(path)
        .select("run_id", *DENSE_HEADER)
    )


STORE_SLICE = ["split", "epoch", "run_id"]


def write_output_store(scored: DataFrame, path: str, arranged: bool = False) -> None:
    """Store scored predictions partitioned by split, epoch and run.

    Readers of one epoch and split prune to its folders.  Writing a run's epoch
    replaces all of it: a split that it had before and that ``scored`` lacks
    is overwritten by one row without an example, which reading leaves out.
    Other runs and epochs stay as they were.  Rows are dealt by example too, so
    one large slice is written by several tasks; ``arranged`` says that they
    are already range-partitioned in that order.
    """
    try:
        stored = scored.sparkSession.read.parquet(path).select(*STORE_SLICE).distinct()
    except AnalysisException:
        stored = None
    if stored is not None:
        slices = cut_lineage(scored.select(*STORE_SLICE).distinct())
        gone = stored.join(slices, ["epoch", "run_id"], "left_semi").join(slices, STORE_SLICE, "left_anti")
        scored = scored.unionByName(cut_lineage(gone), allowMissingColumns=True)
    (
        (scored if arranged else scored.repartitionByRange(*STORE_SLICE, "example_id"))
        .sortWithinPartitions(*STORE_SLICE, "example_id", "pos")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*STORE_SLICE)
        .parquet(path)
    )
