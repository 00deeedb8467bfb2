"""The sparse metric log a trainer appends to, and its clean long form.

A raw row carries up to sixteen metrics.  Train rows have ``train_loss``,
validation rows have ``val_loss``; a dense row can be both.  Restarts re-log
epochs, copies of rows appear, NaN marks missing values and some rows
arrive late.  :func:`clean_train_log` turns this into one row per
(run_id, epoch, side) in a single partial-then-final aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TRAIN = "train"
VAL = "val"

METRICS = [
    "train_loss",
    "train_accuracy",
    "train_perplexity",
    "learning_rate",
    "val_loss",
    "val_accuracy",
    "val_perplexity",
    "full_train_loss",
    "full_train_acc",
    "phdim_0",
    "e_alpha",
    "len_train_ds",
    "len_val_ds",
    "batches_per_epoch",
    "time_per_epoch",
    "fwd_time_in_epoch",
]

# Clean column -> raw column on the train side and on the validation side.
SIDE_COLUMNS = {
    "loss": ("train_loss", "val_loss"),
    "accuracy": ("train_accuracy", "val_accuracy"),
    "perplexity": ("train_perplexity", "val_perplexity"),
    "learning_rate": ("learning_rate", None),
    "phdim_0": ("phdim_0", None),
    "e_alpha": ("e_alpha", None),
    "full_train_loss": (None, "full_train_loss"),
    "full_train_acc": (None, "full_train_acc"),
}

CLEAN_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("epoch", T.LongType()),
        T.StructField("side", T.StringType()),
        T.StructField("step", T.LongType()),
        T.StructField("logged_at", T.TimestampType()),
        *[T.StructField(name, T.DoubleType()) for name in SIDE_COLUMNS],
        T.StructField("n_copies", T.IntegerType()),
    ]
)


def null_nan(c: Column) -> Column:
    """NaN becomes NULL; other values pass."""
    return F.when(~F.isnan(c), c)


def with_nulls_for_nan(raw: DataFrame) -> DataFrame:
    """NaN metrics become NULL; metric columns a log lacks are added as NULL."""
    present = [m for m in METRICS if m in raw.columns]
    missing = [F.lit(None).cast("double").alias(m) for m in METRICS if m not in raw.columns]
    return raw.select(
        *[null_nan(F.col(c)).alias(c) if c in present else F.col(c) for c in raw.columns],
        *missing,
    )


def sides_of(train_loss: Column, val_loss: Column) -> Column:
    """The sides a raw row belongs to, as an array of 'train'/'val'."""
    return F.array_compact(
        F.array(
            F.when(train_loss.isNotNull(), F.lit(TRAIN)),
            F.when(val_loss.isNotNull(), F.lit(VAL)),
        )
    )


def explode_sides(raw: DataFrame) -> DataFrame:
    """One row per raw row and side, with the side's metrics under clean names."""
    df = with_nulls_for_nan(raw)
    df = df.withColumn("side", F.explode(sides_of(F.col("train_loss"), F.col("val_loss"))))
    is_train = F.col("side") == TRAIN
    cols = []
    for name, (tcol, vcol) in SIDE_COLUMNS.items():
        tv = F.col(tcol) if tcol else F.lit(None).cast("double")
        vv = F.col(vcol) if vcol else F.lit(None).cast("double")
        cols.append(F.when(is_train, tv).otherwise(vv).alias(name))
    return df.select("run_id", "epoch", "side", "step", "logged_at", *cols)


def clean_train_log(raw: DataFrame) -> DataFrame:
    """One row per (run_id, epoch, side): the latest logged row wins.

    Among rows tied on the latest ``logged_at`` each metric takes its
    largest non-NULL value.  ``n_copies`` counts every input row for the
    key, exact copies included.  Exact copies need no separate distinct:
    they cannot change a maximum.

    Each value is the maximum of a (logged_at, value) pair, which states
    the rule in one aggregation; Spark runs it sort-based.  Splitting it
    into per-time maxima and ``max_by`` (hash-based) was measured slower,
    since a key holds about one row and a hash map of near-unique keys
    spills to the same sort.
    """
    sides = explode_sides(raw)

    def latest(c: str) -> Column:
        return F.max(F.struct(F.col("logged_at"), F.col(c)))[c]

    return sides.groupBy("run_id", "epoch", "side").agg(
        latest("step").alias("step"),
        F.max("logged_at").alias("logged_at"),
        *[latest(name).alias(name) for name in SIDE_COLUMNS],
        F.count(F.lit(1)).cast("int").alias("n_copies"),
    )


def logged_runs(raw: DataFrame) -> DataFrame:
    """One row per run_id having at least one train or validation row.

    Reads three columns of the raw log, so it is far cheaper than taking
    the distinct runs of the clean log.
    """
    has_side = null_nan(F.col("train_loss")).isNotNull() | null_nan(F.col("val_loss")).isNotNull()
    return raw.filter(has_side).select("run_id").distinct()


def quarantined_rows(raw: DataFrame) -> DataFrame:
    """Raw rows that are neither train nor validation rows."""
    df = with_nulls_for_nan(raw)
    return df.filter(F.col("train_loss").isNull() & F.col("val_loss").isNull()).withColumn(
        "reason", F.lit("no train_loss and no val_loss")
    )


def side(clean: DataFrame, which: str) -> DataFrame:
    """The rows of one side of a clean log."""
    return clean.filter(F.col("side") == which)


def write_clean_log(clean: DataFrame, path: str) -> None:
    """Write the clean log partitioned by run.

    Rows are clustered by (run_id, epoch) so each run's files are written
    by few tasks; dynamic partition overwrite replaces exactly the runs in
    ``clean``, so a rerun over the same input gives the same table.
    """
    (
        clean.repartitionByRange("run_id", "epoch")
        .sortWithinPartitions("run_id", "epoch", "side")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("run_id")
        .parquet(path)
    )


def read_clean_log(spark, path: str) -> DataFrame:
    return spark.read.schema(CLEAN_SCHEMA).parquet(path).select(*CLEAN_SCHEMA.names)
