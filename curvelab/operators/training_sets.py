"""Training and validation equations of each run, from its configuration."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curvelab.functions.catalog import LIST_TOKENS, MIX_TOKEN, MODULAR_TOKENS, OPERATORS, PARITY_TOKENS, POLYNOMIAL_TOKENS, POWER_TOKENS
from curvelab.operators import generators as G
from curvelab.operators.datasets import HASH_SPAN
from curvelab.operators.ordering import with_ordinal
from curvelab.session import cut_lineage

TWO_OPERAND_TOKENS = [op for op in OPERATORS if op not in LIST_TOKENS]
#: Equations that are sent to every task; more are joined by shuffle.
BROADCAST_ROWS = 500_000


def two_operand_equations(spark: SparkSession, p: int = 97, degree: int = 5) -> DataFrame:
    """``op``, ``eq_id``, ``question`` and ``answer`` of every task with two operands."""
    tables = [
        G.modular_arithmetic_table(spark, MODULAR_TOKENS, p),
        G.modular_division_table(spark, p).withColumn("op", F.lit("/")),
        G.power_sum_table(spark, POWER_TOKENS, p),
        G.polynomial_table(spark, list(POLYNOMIAL_TOKENS.values()), p),
        G.parity_table(spark, PARITY_TOKENS, p),
        G.mixed_division_table(spark, p).withColumn("op", F.lit(MIX_TOKEN)),
        *[G.permutation_table(spark, op, degree).withColumn("op", F.lit(op)) for op in ("s5", "s5conj", "s5aba")],
    ]
    out = None
    for table in tables:
        rows = table.select(
            "op", "eq_id", F.concat_ws(" ", F.col("a").cast("string"), "op", F.col("b").cast("string")).alias("question"),
            F.col("answer").cast("string").alias("answer"),
        )
        out = rows if out is None else out.unionByName(rows)
    return out


def unusable_reason() -> Column:
    """Why a run's configuration gives no training set; NULL if it does."""
    share = F.col("train_data_pct")
    return (
        F.when(~F.col("valid"), F.lit("no usable configuration"))
        .when(~((share > 0) & (share < 100)), F.lit("train share outside 0 to 100"))
        .when(~F.col("math_operator").isin(list(OPERATORS)), F.lit("unknown operator"))
        .when(F.col("math_operator").isin(LIST_TOKENS), F.lit("operator on lists, not on two operands"))
    )


def training_sets(configs: DataFrame, seed: int = 0, p: int = 97, degree: int = 5) -> DataFrame:
    """Every equation of the operator of each usable run of ``configs``.

    All runs of an operator share one shuffled order, so a run with a larger
    train share trains on all that one with a smaller share does.  The first
    ``noise_count`` equations get the answer of a random one.
    """
    spark = configs.sparkSession
    usable = configs.filter(unusable_reason().isNull()).select(
        "run_id", F.col("math_operator").alias("op"), "train_data_pct", F.coalesce("noise_count", F.lit(0)).alias("_noisy")
    )
    known = G.keep_named(two_operand_equations(spark, p, degree), configs, TWO_OPERAND_TOKENS)
    keyed = known.withColumn("_h", F.xxhash64(F.lit(int(seed)), "op", "eq_id"))
    ranked = cut_lineage(with_ordinal(keyed, ["op"], ["_h", "eq_id"], out="rank", start=0, span=HASH_SPAN).drop("_h"))
    sizes = ranked.groupBy("op").agg(F.count(F.lit(1)).alias("_n"))
    donor = F.pmod(F.xxhash64(F.lit(int(seed)), F.lit("donor"), "op", "rank"), F.col("_n"))
    drawn = ranked.select("op", F.col("rank").alias("_donor"), F.col("answer").alias("_drawn"))
    equations = cut_lineage(ranked.join(sizes, "op").withColumn("_donor", donor).join(drawn, ["op", "_donor"]).drop("_donor"))
    if equations.count() <= BROADCAST_ROWS:
        equations = F.broadcast(equations)
    # A run is a short row that gives thousands: spread runs before the join.
    spread = usable.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "run_id")
    rank, noisy = F.col("rank"), F.col("rank") < F.col("_noisy")
    n_train = F.bround(F.col("_n") * F.col("train_data_pct") / 100, 0)
    return spread.join(equations, "op").select(
        "run_id", "eq_id", "question", F.col("answer").alias("true_answer"),
        F.when(noisy, F.col("_drawn")).otherwise(F.col("answer")).alias("answer"),
        noisy.alias("noisy"), rank.cast("bigint").alias("rank"),
        F.when(rank < n_train, "train").otherwise("val").alias("split"),
    )
