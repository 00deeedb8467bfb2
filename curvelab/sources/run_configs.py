"""Run configurations: raw ``hparams`` YAML text and folder names -> typed rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curvelab.functions import catalog
from curvelab.functions.text import (
    base_operator,
    config_entries,
    entry_value,
    last_path_segment,
    name_fields,
    noise_count,
    to_boolean,
)

# Typed configuration columns and their Spark types.
CONFIG_COLUMNS = {
    "n_layers": "int",
    "n_heads": "int",
    "d_model": "int",
    "train_data_pct": "double",
    "math_operator": "string",
    "operand_length": "int",
    "batchsize": "double",
    "random_seed": "int",
    "dropout": "double",
    "max_lr": "double",
    "warmup_steps": "int",
    "anneal_lr": "boolean",
    "anneal_lr_steps": "int",
    "max_epochs": "int",
}

REQUIRED = ["n_layers", "n_heads", "d_model", "train_data_pct", "math_operator"]

ARCHITECTURE = ["n_layers", "n_heads", "d_model"]


def parse_run_configs(runs: DataFrame) -> DataFrame:
    """One typed configuration row per run.

    ``valid`` is false when the text is missing or a required setting is
    NULL; such runs are kept here and separated by :func:`valid_runs` /
    :func:`invalid_runs`.
    """
    entries = config_entries(F.col("hparams"))
    df = runs.select("run_id", "run_dir", "hparams", entries.alias("_e"))
    cols = []
    for name, kind in CONFIG_COLUMNS.items():
        raw = entry_value(F.col("_e"), name)
        if name == "math_operator":
            cols.append(base_operator(raw).alias(name))
            cols.append(noise_count(raw).alias("noise_count"))
        elif kind == "boolean":
            cols.append(to_boolean(raw).alias(name))
        elif kind == "string":
            cols.append(raw.alias(name))
        else:
            cols.append(raw.try_cast(kind).alias(name))
    known = F.array(*[F.lit(k) for k in CONFIG_COLUMNS])
    extra = F.map_from_entries(
        F.filter(F.col("_e"), lambda e: ~F.array_contains(known, e["key"]))
    )
    parsed = df.select(
        "run_id",
        last_path_segment(F.col("run_dir")).alias("run_name"),
        *cols,
        extra.alias("extra"),
        F.col("hparams").isNotNull().alias("_has_text"),
    )
    valid = F.col("_has_text")
    for name in REQUIRED:
        valid = valid & F.col(name).isNotNull()
    return parsed.withColumn("valid", F.coalesce(valid, F.lit(False))).drop("_has_text")


def valid_runs(configs: DataFrame) -> DataFrame:
    return configs.filter(F.col("valid"))


def invalid_runs(configs: DataFrame) -> DataFrame:
    return configs.filter(~F.col("valid")).withColumn(
        "reason",
        F.when(F.col("extra").isNull(), F.lit("no configuration text")).otherwise(
            F.lit("missing required setting")
        ),
    )


def raw_config_values(runs: DataFrame) -> DataFrame:
    """The unquoted text of every setting, keyed by run (for labels)."""
    return runs.select(
        "run_id", "hparams", config_entries(F.col("hparams")).alias("entries")
    )


def run_dimensions(runs: DataFrame) -> DataFrame:
    """Architecture, train share and seed read from each run's folder name."""
    name = last_path_segment(F.col("run_dir"))
    df = runs.select("run_id", name.alias("name")).withColumn(
        "_f", name_fields(F.col("name"))
    )
    def field(key: str):
        return entry_value(F.col("_f"), key)

    parts = F.split(F.col("name"), "_")
    architecture = F.when(
        F.size(parts) >= 3, F.array_join(F.slice(parts, 1, 3), "_")
    )
    return df.select(
        "run_id",
        "name",
        architecture.alias("architecture"),
        field("L").try_cast("int").alias("n_layers"),
        field("H").try_cast("int").alias("n_heads"),
        field("D").try_cast("int").alias("d_model"),
        field("T").try_cast("double").alias("train_pct"),
        field("SD").try_cast("int").alias("seed"),
    )


def run_labels(runs: DataFrame) -> DataFrame:
    """Architecture label and dataset name of each run from its settings."""
    e = F.col("entries")

    def raw(key: str):
        return entry_value(e, key)

    label = F.concat(
        F.lit("L-"), raw("n_layers"),
        F.lit("_H-"), raw("n_heads"),
        F.lit("_D-"), raw("d_model"),
        F.lit("_B-"), raw("batchsize"),
        F.lit("_S-"), raw("random_seed"),
        F.lit("_DR-"), raw("dropout"),
    )
    op = raw("math_operator")
    base_name = catalog.operator_names()[base_operator(op)]
    k = noise_count(op)
    length = raw("operand_length")
    dataset = F.concat(
        base_name,
        F.when(length.isNotNull(), F.concat(F.lit("_length-"), length)).otherwise(F.lit("")),
        F.when(k > 0, F.concat(F.lit("_noise-"), k.cast("string"))).otherwise(F.lit("")),
    )
    return raw_config_values(runs).select(
        "run_id",
        F.when(F.col("hparams").isNotNull(), label).alias("label"),
        F.when(F.col("hparams").isNotNull(), dataset).alias("dataset_name"),
    )


def write_run_configs(configs: DataFrame, path: str, quarantine_path: str) -> None:
    """Write valid runs to ``path`` and invalid runs to ``quarantine_path``."""
    valid_runs(configs).write.mode("overwrite").parquet(path)
    invalid_runs(configs).write.mode("overwrite").parquet(quarantine_path)
