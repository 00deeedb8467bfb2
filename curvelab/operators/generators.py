"""Generators of the equation tables of every task.

Each table enumerates all operand pairs (or lists) from ``spark.range``,
so the work is split across tasks by range partitions with no shuffle and
no join: the pair index is decoded arithmetically into operands.  With a
large modulus (p = 100,003 gives 10^10 rows per task) the same code
scales by raising ``spark.range``'s partition count.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curvelab.functions import algebra
from curvelab.functions.catalog import (
    EOS,
    LIST_TOKENS,
    MIX_TOKEN,
    MODULAR_TOKENS,
    PARITY_TOKENS,
    POLYNOMIAL_TOKENS,
    POWER_TOKENS,
)


def equation_text(*parts: Column) -> Column:
    """'<|eos|> part part ... <|eos|>' with single spaces."""
    return F.concat_ws(" ", F.lit(EOS), *parts, F.lit(EOS))


def _pairs(spark: SparkSession, p: int, partitions: int | None = None) -> DataFrame:
    """All ordered residue pairs (a, b), eq_id = a * p + b."""
    algebra.check_modulus(p)
    return residue_pairs(spark.range(0, p * p, numPartitions=partitions) if partitions else spark.range(p * p), p)


def residue_pairs(ids: DataFrame, p: int) -> DataFrame:
    """The operands that each ``id`` stands for, by exact integer division."""
    return ids.select(
        F.col("id").alias("eq_id"),
        F.expr(f"id div {p}").alias("a"),
        F.pmod(F.col("id"), F.lit(p).cast("bigint")).alias("b"),
    )


def _binary(spark: SparkSession, ops: list[str], p: int) -> DataFrame:
    """Rows (op, eq_id, a, b, answer, text) for residue operators ``ops``."""
    if not ops:
        return spark.createDataFrame(
            [], "op string, eq_id bigint, a bigint, b bigint, answer bigint, text string"
        )
    pairs = _pairs(spark, p)
    answer = F.lit(None).cast("bigint")
    for op in ops:
        answer = F.when(F.col("op") == op, algebra.binary_answer(op, F.col("a"), F.col("b"), p)).otherwise(answer)
    out = pairs.withColumn("op", F.explode(F.array(*[F.lit(o) for o in ops]))).withColumn(
        "answer", answer
    )
    return out.select(
        "op", "eq_id", "a", "b", "answer",
        equation_text(
            F.col("a").cast("string"), F.col("op"), F.col("b").cast("string"),
            F.lit("="), F.col("answer").cast("string"),
        ).alias("text"),
    )


def modular_arithmetic_table(spark: SparkSession, ops: list[str], p: int = 97) -> DataFrame:
    """a op b mod p for op in '+', '-', '*' over all ordered pairs."""
    ops = [o for o in MODULAR_TOKENS if o in ops]
    return _binary(spark, ops, p)


def power_sum_table(spark: SparkSession, ops: list[str], p: int = 97) -> DataFrame:
    """a^2 + b ('**2+') and a^3 + b ('**3+') mod p."""
    ops = [o for o in POWER_TOKENS if o in ops]
    return _binary(spark, ops, p)


def parity_table(spark: SparkSession, ops: list[str], p: int = 97) -> DataFrame:
    """a + b for even a, else a * b ('+*') or a - b ('+-'), mod p."""
    ops = [o for o in PARITY_TOKENS if o in ops]
    return _binary(spark, ops, p)


def polynomial_table(spark: SparkSession, ops: list[str], p: int = 97) -> DataFrame:
    """The five two-variable polynomial tasks mod p."""
    chosen = [t for t, tok in POLYNOMIAL_TOKENS.items() if tok in ops]
    tasks = F.create_map(*[F.lit(x) for t in chosen for x in (POLYNOMIAL_TOKENS[t], t)])
    out = _binary(spark, [POLYNOMIAL_TOKENS[t] for t in chosen], p)
    if not chosen:
        return out.withColumn("task", F.lit(None).cast("string")).select(
            "task", "op", "eq_id", "a", "b", "answer", "text"
        )
    return out.select(tasks[F.col("op")].alias("task"), "op", "eq_id", "a", "b", "answer", "text")


def mixed_division_table(spark: SparkSession, p: int = 97) -> DataFrame:
    """x * y^-1 for odd y, else x - y, mod a prime p."""
    out = _binary(spark, [MIX_TOKEN], p)
    return out.select("eq_id", "a", "b", "answer", "text")


def modular_division_table(spark: SparkSession, p: int = 97) -> DataFrame:
    """(b * c mod p) / b = c for every c and nonzero b; eq_id = c*(p-1) + (b-1)."""
    algebra.check_modulus(p)
    ids = spark.range(p * (p - 1))
    c = F.expr(f"id div {p - 1}")
    b = F.pmod(F.col("id"), F.lit(p - 1).cast("bigint")) + 1
    df = ids.select(F.col("id").alias("eq_id"), c.alias("answer"), b.alias("b"))
    df = df.withColumn("a", algebra.mulmod(F.col("b"), F.col("answer"), p))
    return df.select(
        "eq_id", "a", "b", "answer",
        equation_text(
            F.col("a").cast("string"), F.lit("/"), F.col("b").cast("string"),
            F.lit("="), F.col("answer").cast("string"),
        ).alias("text"),
    )


def permutation_table(spark: SparkSession, op: str, degree: int = 5) -> DataFrame:
    """Every ordered pair of permutations of 0..degree-1 and its product
    under ``op`` ('s5' compose, 's5conj' conjugate, 's5aba' a b a)."""
    if not 1 <= degree <= 10:
        raise ValueError("degree must be between 1 and 10")
    n = math.factorial(degree)
    ids = spark.range(n * n)
    a = algebra.k_permutation_of_rank(F.expr(f"id div {n}"), degree, degree)
    b = algebra.k_permutation_of_rank(F.pmod(F.col("id"), F.lit(n).cast("bigint")), degree, degree)
    df = ids.select(F.col("id").alias("eq_id"), a.alias("_a"), b.alias("_b"))
    df = df.withColumn("_c", algebra.PERMUTATION_OPS[op](F.col("_a"), F.col("_b")))
    a_t, b_t, c_t = (algebra.permutation_text(F.col(c)) for c in ("_a", "_b", "_c"))
    return df.select(
        "eq_id",
        a_t.alias("a"),
        b_t.alias("b"),
        c_t.alias("answer"),
        equation_text(a_t, F.lit(op), b_t, F.lit("="), c_t).alias("text"),
    )


def k_permutations(spark: SparkSession, m: int = 97, ks: tuple[int, ...] = (2, 3)) -> DataFrame:
    """All ordered lists of k distinct values from 0..m-1, lexicographic."""
    parts = []
    for k in ks:
        count = math.perm(m, k)
        parts.append(
            spark.range(count).select(
                F.lit(k).alias("k"),
                F.col("id").alias("eq_id"),
                algebra.k_permutation_of_rank(F.col("id"), m, k).alias("values"),
            )
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def list_tasks(
    spark: SparkSession, ops: list[str], m: int = 97, ks: tuple[int, ...] = (2, 3)
) -> DataFrame:
    """sort, reverse and copy equations over every k-permutation."""
    chosen = [o for o in LIST_TOKENS if o in ops]
    lists = k_permutations(spark, m, ks)
    if not chosen:
        return spark.createDataFrame(
            [],
            "op string, k int, eq_id bigint, values array<int>, answer array<int>, text string",
        )
    df = lists.withColumn("op", F.explode(F.array(*[F.lit(o) for o in chosen])))
    answer = F.lit(None).cast("array<int>")
    for op in chosen:
        answer = F.when(F.col("op") == op, algebra.list_answer(op, F.col("values"))).otherwise(answer)
    df = df.withColumn("answer", answer)
    return df.select(
        "op", "k", "eq_id", "values", "answer",
        equation_text(
            F.col("op"), spaced(F.col("values")), F.lit("="), spaced(F.col("answer"))
        ).alias("text"),
    )


def spaced(values: Column) -> Column:
    """An int array as space-separated decimal text."""
    return F.array_join(F.transform(values, lambda v: v.cast("string")), " ")


def keep_named(table: DataFrame, configs: DataFrame, tokens: list[str], by_op: bool = True) -> DataFrame:
    """Rows of ``table`` for operators that some run names.

    With ``by_op`` the table's ``op`` column must be a named operator;
    otherwise the whole table is kept when any of ``tokens`` is named.  The
    named operators are the runs' distinct base operators restricted to
    ``tokens`` (at most twenty rows, so the broadcast is bounded).
    """
    named = (
        configs.select(F.col("math_operator").alias("_op"))
        .filter(F.col("_op").isin(tokens))
        .distinct()
    )
    if by_op:
        return table.join(F.broadcast(named), table["op"] == named["_op"], "left_semi")
    any_named = named.select(F.lit(1).alias("_key")).distinct()
    tagged = table.withColumn("_key", F.lit(1))
    return tagged.join(F.broadcast(any_named), "_key", "left_semi").drop("_key")


__all__ = [
    "modular_arithmetic_table",
    "modular_division_table",
    "power_sum_table",
    "polynomial_table",
    "parity_table",
    "mixed_division_table",
    "permutation_table",
    "k_permutations",
    "list_tasks",
    "keep_named",
]
