"""Jobs that generate the equation tables of the tasks a sweep trains on.

Each job builds only the operators that some run's configuration names,
so a sweep's datasets can be regenerated from its run table alone.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curvelab.functions.catalog import (
    LIST_TOKENS,
    MIX_TOKEN,
    MODULAR_TOKENS,
    OPERATORS,
    PARITY_TOKENS,
    POLYNOMIAL_TOKENS,
    POWER_TOKENS,
    operator_names,
)
from curvelab.operators import generators as G
from curvelab.operators import training_sets
from curvelab.plans.sweep_jobs import configs
from curvelab.session import cut_lineage, scratch_path
from curvelab.sources.equations import vocabulary


def modular_arithmetic_table(spark: SparkSession, data_dir: str, p: int = 97) -> DataFrame:
    """a op b mod p for the named operators among '+', '-', '*'."""
    table = G.modular_arithmetic_table(spark, MODULAR_TOKENS, p)
    return G.keep_named(table, configs(spark, data_dir), MODULAR_TOKENS)


def modular_division_table(spark: SparkSession, data_dir: str, p: int = 97) -> DataFrame:
    """(b*c mod p) / b = c, when some run trains on division."""
    return G.keep_named(G.modular_division_table(spark, p), configs(spark, data_dir), ["/"], by_op=False)


def power_sum_table(spark: SparkSession, data_dir: str, p: int = 97) -> DataFrame:
    """a^2 + b and a^3 + b mod p, for the named operators."""
    table = G.power_sum_table(spark, POWER_TOKENS, p)
    return G.keep_named(table, configs(spark, data_dir), POWER_TOKENS)


def polynomial_table(spark: SparkSession, data_dir: str, p: int = 97) -> DataFrame:
    """The five polynomial tasks mod p, for the named ones."""
    tokens = list(POLYNOMIAL_TOKENS.values())
    table = G.polynomial_table(spark, tokens, p)
    return G.keep_named(table, configs(spark, data_dir), tokens)


def parity_table(spark: SparkSession, data_dir: str, p: int = 97) -> DataFrame:
    """Parity-switched tasks '+*' and '+-', for the named ones."""
    table = G.parity_table(spark, PARITY_TOKENS, p)
    return G.keep_named(table, configs(spark, data_dir), PARITY_TOKENS)


def mixed_division_table(spark: SparkSession, data_dir: str, p: int = 97) -> DataFrame:
    """x / y for odd y, else x - y, mod p, when some run trains on it."""
    table = G.mixed_division_table(spark, p)
    return G.keep_named(table, configs(spark, data_dir), [MIX_TOKEN], by_op=False)


def _permutations(spark: SparkSession, data_dir: str, op: str, degree: int) -> DataFrame:
    table = G.permutation_table(spark, op, degree)
    return G.keep_named(table, configs(spark, data_dir), [op], by_op=False)


def permutation_compose(spark: SparkSession, data_dir: str, degree: int = 5) -> DataFrame:
    """Every product c[i] = b[a[i]] of two permutations."""
    return _permutations(spark, data_dir, "s5", degree)


def permutation_conjugate(spark: SparkSession, data_dir: str, degree: int = 5) -> DataFrame:
    """Every conjugation c[i] = a^-1[b[a[i]]]."""
    return _permutations(spark, data_dir, "s5conj", degree)


def permutation_aba(spark: SparkSession, data_dir: str, degree: int = 5) -> DataFrame:
    """Every product c[i] = a[b[a[i]]]."""
    return _permutations(spark, data_dir, "s5aba", degree)


def k_permutations(
    spark: SparkSession, data_dir: str, m: int = 97, ks: tuple[int, ...] = (2, 3)
) -> DataFrame:
    """Ordered lists of k distinct values, when some run trains on a list task."""
    lists = G.k_permutations(spark, m, ks)
    return G.keep_named(lists, configs(spark, data_dir), LIST_TOKENS, by_op=False)


def list_tasks(
    spark: SparkSession, data_dir: str, m: int = 97, ks: tuple[int, ...] = (2, 3)
) -> DataFrame:
    """sort, reverse and copy equations for the named list tasks."""
    table = G.list_tasks(spark, LIST_TOKENS, m, ks)
    return G.keep_named(table, configs(spark, data_dir), LIST_TOKENS)


def named_equations(spark: SparkSession, data_dir: str, p: int = 97, degree: int = 5) -> DataFrame:
    """(dataset, eq_id, text) for every task some run trains on.

    List datasets hold the lists of every size, shorter lists first.
    """
    names = operator_names()
    sizes = (2, 3)
    list_offset = F.lit(0).cast("bigint")
    start = 0
    for k in sizes:
        list_offset = F.when(F.col("k") == k, F.lit(start).cast("bigint")).otherwise(list_offset)
        start += math.perm(p, k)
    parts = [
        modular_arithmetic_table(spark, data_dir, p).select(names[F.col("op")].alias("dataset"), "eq_id", "text"),
        modular_division_table(spark, data_dir, p).select(F.lit(OPERATORS["/"]).alias("dataset"), "eq_id", "text"),
        power_sum_table(spark, data_dir, p).select(names[F.col("op")].alias("dataset"), "eq_id", "text"),
        polynomial_table(spark, data_dir, p).select(names[F.col("op")].alias("dataset"), "eq_id", "text"),
        parity_table(spark, data_dir, p).select(names[F.col("op")].alias("dataset"), "eq_id", "text"),
        mixed_division_table(spark, data_dir, p).select(F.lit(OPERATORS[MIX_TOKEN]).alias("dataset"), "eq_id", "text"),
        *[
            _permutations(spark, data_dir, op, degree).select(F.lit(OPERATORS[op]).alias("dataset"), "eq_id", "text")
            for op in ("s5", "s5conj", "s5aba")
        ],
        list_tasks(spark, data_dir, p, sizes).select(
            names[F.col("op")].alias("dataset"), (F.col("eq_id") + list_offset).alias("eq_id"), "text"
        ),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def export_equation_files(
    spark: SparkSession, data_dir: str, out: str | None = None, p: int = 97, degree: int = 5
) -> DataFrame:
    """Write the equation data files of every task the sweep trains on.

    Lines go to ``{out}/data/dataset=<name>/`` as text, one equation per
    line in enumeration order (part files follow that order), and the
    vocabulary, one token per line in id order, to ``{out}/tokens``.  Rows
    are range-partitioned on (dataset, eq_id), so a large table is written
    by many tasks.  Returns the written lines as (dataset, line_no, text),
    line numbers from 1.
    """
    out = out or scratch_path(spark, "equation_files")
    # Sampling for the range partitioning, the write and the returned frame
    # would each regenerate every table; they read one materialized copy.
    lines = cut_lineage(named_equations(spark, data_dir, p, degree))
    (
        lines.repartitionByRange("dataset", "eq_id")
        .sortWithinPartitions("dataset", "eq_id")
        .select("dataset", "text")
        .write.mode("overwrite")
        .partitionBy("dataset")
        .text(f"{out}/data")
    )
    (
        vocabulary(spark, p, degree)
        .repartitionByRange("token_id")
        .sortWithinPartitions("token_id")
        .select("token")
        .write.mode("overwrite")
        .text(f"{out}/tokens")
    )
    return lines.select("dataset", (F.col("eq_id") + 1).alias("line_no"), "text")


def sweep_training_sets(
    spark: SparkSession, data_dir: str, out: str | None = None, seed: int = 0, p: int = 97, degree: int = 5
) -> DataFrame:
    """The training and validation equations of every run of the sweep.

    Runs whose configuration gives none, and runs on lists, go to
    ``{out}/quarantine`` with the reason.
    """
    out = out or scratch_path(spark, "training_sets")
    runs = configs(spark, data_dir)
    unusable = runs.withColumn("reason", training_sets.unusable_reason()).filter(F.col("reason").isNotNull())
    unusable.write.mode("overwrite").parquet(f"{out}/quarantine")
    return training_sets.training_sets(runs, seed, p, degree)
