"""Questions asked of a whole sweep of runs, over the clean metric log.

Inputs are the clean long log of :func:`curvelab.sources.train_log.clean_train_log`
(one row per run, epoch and side) and the parsed configurations of
:func:`curvelab.sources.run_configs.parse_run_configs`.  Aggregations are
first reduced to one row per run, so joins to the configurations touch a
run-sized table and never the log itself.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curvelab.functions.schedule import scheduled_lr
from curvelab.functions.text import entry_value
from curvelab.operators.ordering import group_quantiles, with_ordinal, with_prefix
from curvelab.session import cut_lineage
from curvelab.sources.run_configs import ARCHITECTURE, parse_run_configs, raw_config_values, valid_runs
from curvelab.sources.train_log import METRICS, TRAIN, VAL, null_nan, sides_of

GROUP = [*ARCHITECTURE, "train_data_pct"]


def _x(by: str) -> Column:
    if by not in ("epoch", "step"):
        raise ValueError("by must be 'epoch' or 'step'")
    return F.col(by)


def best_within_budget(
    clean: DataFrame,
    configs: DataFrame,
    by: str = "epoch",
    budget: int = 50,
    seen: DataFrame | None = None,
) -> DataFrame:
    """Best train and validation accuracy per architecture and train share
    over rows with ``by <= budget`` (no limit when ``budget <= 0``).

    ``seen`` (one row per run with clean rows) lets a caller pass a clean
    log already cut to the budget: runs are then counted from ``seen``.
    """
    within = _x(by) <= F.lit(budget) if budget > 0 else F.lit(True)
    per_run = clean.groupBy("run_id").agg(
        F.max(F.when(within & (F.col("side") == TRAIN), F.col("accuracy"))).alias("bt"),
        F.max(F.when(within & (F.col("side") == VAL), F.col("accuracy"))).alias("bv"),
    )
    if seen is not None:
        per_run = seen.join(per_run, "run_id", "left")
    runs = valid_runs(configs).select("run_id", *GROUP)
    return (
        per_run.join(runs, "run_id")
        .groupBy(*GROUP)
        .agg(
            F.max("bt").alias("best_train_accuracy"),
            F.max("bv").alias("best_val_accuracy"),
            F.count(F.lit(1)).alias("n_runs"),
        )
    )


def budget_ladder(max_budget: float) -> list[tuple[int, int]]:
    """(i, budget) for budget = round(2^(i/10)) half away from zero,
    i = 0..166, while 2^(i/10) <= max_budget; first i of each budget."""
    seen: dict[int, int] = {}
    for i in range(167):
        v = 2 ** (i / 10)
        if v > max_budget:
            break
        b = int(math.floor(v + 0.5))
        seen.setdefault(b, i)
    return [(i, b) for b, i in seen.items()]


def _ladder_value(i: Column) -> Column:
    """round(2^(i/10)), half away from zero, as bigint."""
    return F.floor(F.pow(F.lit(2.0), i / 10.0) + 0.5).cast("bigint")


def covering_budget(x: Column, max_budget: float) -> Column:
    """The smallest ladder budget >= x, or NULL when x lies beyond the ladder.

    round(2^(i/10)) >= x exactly when 2^(i/10) >= x - 0.5, so the first
    step is ceil(10 log2(x - 0.5)); one step either side is checked to
    absorb rounding in the logarithm.
    """
    guess = F.when(x <= 1, F.lit(0)).otherwise(
        F.ceil(F.lit(10.0) * F.log2(x.cast("double") - 0.5))
    ).cast("int")
    lower = F.greatest(guess - 1, F.lit(0))
    step = (
        F.when(_ladder_value(lower) >= x, lower)
        .when(_ladder_value(guess) >= x, guess)
        .otherwise(guess + 1)
    )
    ok = (step <= 166) & (F.pow(F.lit(2.0), step / 10.0) <= F.lit(float(max_budget)))
    return F.when(ok, _ladder_value(step))


def budget_sweep(
    clean: DataFrame, configs: DataFrame, by: str = "epoch", max_budget: float = 100000
) -> DataFrame:
    """:func:`best_within_budget` at every budget of the ladder, in one pass.

    Each row is assigned to the smallest budget that covers it, maxima are
    taken per (run, budget), and a running maximum over the ladder turns
    them into "best within budget" values.
    """
    ladder = budget_ladder(max_budget)
    budgets = sorted(b for _, b in ladder)
    if not budgets:
        raise ValueError("max_budget must be at least 1")
    arr = F.array(*[F.lit(b).cast("bigint") for b in budgets])
    covering = covering_budget(_x(by), max_budget)
    tagged = clean.select(
        "run_id",
        "side",
        "accuracy",
        covering.alias("budget"),
    )
    # Rows beyond the ladder keep a NULL budget here so that the same
    # aggregate also lists every run with clean rows.
    all_budgets = tagged.groupBy("run_id", "budget").agg(
        F.max(F.when(F.col("side") == TRAIN, F.col("accuracy"))).alias("bt"),
        F.max(F.when(F.col("side") == VAL, F.col("accuracy"))).alias("bv"),
    )
    per_run_budget = all_budgets.filter(F.col("budget").isNotNull())
    runs = valid_runs(configs).select("run_id", *GROUP)
    groups = all_budgets.select("run_id").distinct().join(runs, "run_id").select(*GROUP).distinct()
    grid = groups.select(*GROUP, F.explode(arr).alias("budget"))
    cells = (
        per_run_budget.join(runs, "run_id")
        .groupBy(*GROUP, "budget")
        .agg(F.max("bt").alias("bt"), F.max("bv").alias("bv"))
    )
    w = Window.partitionBy(*GROUP).orderBy("budget").rowsBetween(
        Window.unboundedPreceding, 0
    )
    return (
        grid.join(cells, [*GROUP, "budget"], "left")
        .select(
            *GROUP,
            "budget",
            F.max("bt").over(w).alias("best_train_accuracy"),
            F.max("bv").over(w).alias("best_val_accuracy"),
        )
    )


EXTREMA_METRICS = {
    "train_loss": (TRAIN, "loss"),
    "train_accuracy": (TRAIN, "accuracy"),
    "val_loss": (VAL, "loss"),
    "val_accuracy": (VAL, "accuracy"),
}


def _long_metrics(clean: DataFrame, metrics: dict[str, tuple[str, str]]) -> DataFrame:
    """Unpivot clean side rows to (run_id, epoch, step, metric, value), non-NULL."""
    items = [
        F.when(F.col("side") == s, F.struct(F.lit(m).alias("metric"), F.col(c).alias("value")))
        for m, (s, c) in metrics.items()
    ]
    return (
        clean.select("run_id", "epoch", "step", F.explode(F.array_compact(F.array(*items))).alias("_m"))
        .select("run_id", "epoch", "step", "_m.metric", "_m.value")
        .filter(F.col("value").isNotNull())
    )


def run_extrema(clean: DataFrame, configs: DataFrame) -> DataFrame:
    """Max and min of four metrics per architecture and train share."""
    per_run = (
        _long_metrics(clean, EXTREMA_METRICS)
        .groupBy("run_id", "metric")
        .agg(F.max("value").alias("mx"), F.min("value").alias("mn"))
    )
    runs = valid_runs(configs).select("run_id", *GROUP)
    return (
        per_run.join(runs, "run_id")
        .groupBy(*GROUP, "metric")
        .agg(
            F.max("mx").alias("max_value"),
            F.min("mn").alias("min_value"),
            F.count(F.lit(1)).alias("n_runs"),
        )
    )


DEFAULT_LIMITS = {
    "n_layers": (0, 1024),
    "n_heads": (0, 1204),
    "d_model": (0, 2048),
    "train_data_pct": (0, 100),
}


def filter_runs(configs: DataFrame, limits: dict | None = None) -> DataFrame:
    """Valid runs inside inclusive limits, merged over the defaults."""
    merged = dict(DEFAULT_LIMITS)
    for key, bounds in (limits or {}).items():
        if key not in DEFAULT_LIMITS:
            raise ValueError(f"no limit can be set on {key}")
        lo, hi = bounds
        if hi < lo:
            raise ValueError(f"limit on {key} has max < min")
        merged[key] = (lo, hi)
    cond = F.lit(True)
    for key, (lo, hi) in merged.items():
        cond = cond & F.col(key).between(lo, hi)
    return valid_runs(configs).filter(cond).select(
        "run_id", "run_name", "n_layers", "n_heads", "d_model", "train_data_pct"
    )


CURVE_METRICS = {
    "train_loss": (TRAIN, "loss"),
    "train_accuracy": (TRAIN, "accuracy"),
    "learning_rate": (TRAIN, "learning_rate"),
    "val_loss": (VAL, "loss"),
    "val_accuracy": (VAL, "accuracy"),
}


def metric_curves(clean: DataFrame, by: str = "epoch", budget: int = 0) -> DataFrame:
    """Long (x, y) curves per run and metric; the larger epoch wins a shared step."""
    long = _long_metrics(clean, CURVE_METRICS).withColumn("x", _x(by))
    if budget > 0:
        long = long.filter(F.col("x") <= budget)
    # A metric has one clean row per epoch: by epoch there is nothing to merge,
    # and by step max_by is exact (and hash-aggregatable).
    if by == "epoch":
        return long.select("run_id", "metric", "x", F.col("value").alias("y"))
    return long.groupBy("run_id", "metric", "x").agg(F.max_by("value", "epoch").alias("y"))


def side_ordinals(clean: DataFrame, which: str) -> DataFrame:
    """Rows of one side numbered 1.. by epoch within each run."""
    rows = clean.filter(F.col("side") == which)
    return with_ordinal(rows, ["run_id"], ["epoch"], out="ordinal")


def complete_runs(raw: DataFrame, clean: DataFrame, required: int = 50) -> DataFrame:
    """Runs with at least ``required`` clean rows on each side."""
    counts = clean.groupBy("run_id").agg(
        F.count(F.when(F.col("side") == TRAIN, 1)).alias("n_train"),
        F.count(F.when(F.col("side") == VAL, 1)).alias("n_val"),
    )
    kth = (
        side_ordinals(clean, TRAIN)
        .filter(F.col("ordinal") == required)
        .select("run_id", F.col("epoch").alias("_kth"))
    )
    all_runs = raw.select("run_id").distinct()
    out = (
        all_runs.join(counts, "run_id", "left")
        .join(kth, "run_id", "left")
        .select(
            "run_id",
            F.coalesce("n_train", F.lit(0)).alias("n_train"),
            F.coalesce("n_val", F.lit(0)).alias("n_val"),
        "_kth",
        )
    )
    complete = (F.col("n_train") >= required) & (F.col("n_val") >= required)
    return out.select(
        "run_id",
        "n_train",
        "n_val",
        complete.alias("complete"),
        F.when(complete, F.col("_kth")).alias("last_kept_epoch"),
    )


def align_train_val(clean: DataFrame) -> DataFrame:
    """The i-th train row of a run beside its i-th validation row.

    Both sides are numbered in one pass and meet in an aggregation.
    """
    rows = clean.select("run_id", "side", "epoch", "loss", "accuracy")
    numbered = with_ordinal(rows, ["run_id", "side"], ["epoch"], out="ordinal")
    row = F.struct("epoch", "loss", "accuracy")
    both = numbered.groupBy("run_id", "ordinal").agg(
        F.max(F.when(F.col("side") == TRAIN, row)).alias("t"),
        F.max(F.when(F.col("side") == VAL, row)).alias("v"),
    )
    return both.filter(F.col("t").isNotNull() & F.col("v").isNotNull()).select(
        "run_id", "ordinal", F.col("t.epoch").alias("train_epoch"), F.col("v.epoch").alias("val_epoch"),
        F.col("t.loss").alias("train_loss"), F.col("t.accuracy").alias("train_accuracy"),
        F.col("v.loss").alias("val_loss"), F.col("v.accuracy").alias("val_accuracy"),
    )


def latest_validation(clean: DataFrame, span: int = 1 << 16) -> DataFrame:
    """As-of join: each train row gets the latest validation accuracy logged
    at a smaller or equal step (larger epoch first on equal steps)."""
    val = F.struct(
        F.col("step").alias("s"), F.col("epoch").alias("e"), F.col("accuracy").alias("a")
    )
    is_val = (F.col("side") == VAL) & F.col("accuracy").isNotNull()
    events = clean.filter((F.col("side") == TRAIN) | is_val).select(
        "run_id", "epoch", "step", "side", "accuracy",
        F.when(is_val, val).alias("_val"),
    )
    marked = with_prefix(events, ["run_id"], "step", F.col("_val"), "max", "_latest", span=span)
    return marked.filter(F.col("side") == TRAIN).select(
        "run_id",
        "epoch",
        "step",
        F.col("accuracy").alias("train_accuracy"),
        F.col("_latest")["e"].alias("latest_val_epoch"),
        F.col("_latest")["a"].alias("latest_val_accuracy"),
    )


def epoch_grid(name: str, limit: int = (1 << 63) - 1) -> list[int]:
    """The epochs of a named sampling grid, up to ``limit``."""
    if name == "geometric":
        out, n = [], 0
        while n <= limit:
            out.append(n)
            n = max(int(math.floor(1.02 * n)), n + 1)
        return out
    if name == "pow2":
        out, n = [0], 1
        while n <= limit:
            out.append(n)
            n *= 2
        return out
    if name == "log31":
        return sorted({int(math.floor(9999 ** (i / 31))) for i in range(1, 32)})
    if name == "strided":
        out = list(range(0, 11))
        for stride, bound in ((2, 200), (10, 5000), (50, 10000)):
            n = out[-1]
            while n + stride <= bound:
                n += stride
                out.append(n)
        return out
    raise ValueError(f"unknown grid {name!r}")


def sample_epochs(clean: DataFrame, grid: str = "geometric") -> DataFrame:
    """Clean rows whose epoch lies on a named grid (a broadcast of fewer than
    three thousand epochs)."""
    spark = clean.sparkSession
    epochs = spark.createDataFrame([(e,) for e in epoch_grid(grid)], "epoch bigint")
    return clean.join(F.broadcast(epochs), "epoch", "left_semi").select(
        "run_id", "epoch", "side", "loss", "accuracy"
    )


def most_interesting_run(clean: DataFrame, configs: DataFrame) -> DataFrame:
    """Per architecture, the generalizing run with the highest validation loss peak."""
    per_run = (
        clean.filter(F.col("side") == VAL)
        .groupBy("run_id")
        .agg(
            F.max("accuracy").alias("best_val_accuracy"),
            F.max("loss").alias("peak_val_loss"),
        )
        .join(valid_runs(configs).select("run_id", *ARCHITECTURE), "run_id")
    )
    arch = Window.partitionBy(*ARCHITECTURE)
    flagged = per_run.withColumn(
        "_any95", F.max((F.col("best_val_accuracy") >= 95).cast("int")).over(arch)
    ).withColumn("_top", F.max("best_val_accuracy").over(arch))
    cands = flagged.filter(
        F.when(F.col("_any95") == 1, F.col("best_val_accuracy") >= 95).otherwise(
            F.col("best_val_accuracy") == F.col("_top")
        )
    )
    return (
        cands.withColumn("_peak", F.max("peak_val_loss").over(arch))
        .filter(F.col("peak_val_loss") == F.col("_peak"))
        .select(*ARCHITECTURE, "run_id", "best_val_accuracy", "peak_val_loss")
    )


def sweep_summary(clean: DataFrame, configs: DataFrame) -> DataFrame:
    """Run, train-share and length counts per architecture, with checks."""
    per_run = (
        clean.groupBy("run_id")
        .agg(
            F.count(F.when(F.col("side") == VAL, 1)).alias("n_val"),
            F.count(F.when(F.col("side") == TRAIN, 1)).alias("n_train"),
        )
        .join(valid_runs(configs).select("run_id", *GROUP), "run_id")
    )
    out = per_run.groupBy(*ARCHITECTURE).agg(
        F.count(F.lit(1)).alias("n_runs"),
        F.count_distinct("train_data_pct").alias("n_train_pcts"),
        F.min("n_val").alias("min_val_rows"),
        F.max("n_val").alias("max_val_rows"),
        F.bool_and((F.col("n_val") > 0) & (F.col("n_train") > 0)).alias("all_sides"),
    )
    return out.select(
        *ARCHITECTURE, "n_runs", "n_train_pcts", "min_val_rows", "max_val_rows",
        (F.col("min_val_rows") == F.col("max_val_rows")).alias("equal_lengths"),
        "all_sides",
    )


def updates_axis(
    clean: DataFrame, configs: DataFrame, dataset_rows: int = 9409, batch_size: int = 97
) -> DataFrame:
    """Optimizer-update counts for each validation row: i * ceil(n_train / B)."""
    runs = valid_runs(configs).select(
        "run_id",
        F.bround(F.lit(dataset_rows) * F.col("train_data_pct") / 100, 0)
        .cast("bigint")
        .alias("_n_train"),
    )
    rows = side_ordinals(clean, VAL).join(runs, "run_id")
    per_update = F.ceil(F.col("_n_train") / F.lit(batch_size)).cast("bigint")
    return rows.select(
        "run_id", "epoch", "ordinal",
        (F.col("ordinal") * per_update).alias("updates"),
        F.col("loss").alias("val_loss"),
        F.col("accuracy").alias("val_accuracy"),
    )


def generalization_delay(
    raw: DataFrame,
    clean: DataFrame,
    configs: DataFrame,
    train_threshold: float = 99.0,
    val_threshold: float = 99.0,
) -> DataFrame:
    """Epochs between fitting the training data and generalizing, per run."""
    per_run = clean.groupBy("run_id").agg(
        F.min(
            F.when(
                (F.col("side") == TRAIN) & (F.col("accuracy") >= train_threshold),
                F.struct("epoch", "step"),
            )
        ).alias("_fit"),
        F.min(
            F.when(
                (F.col("side") == VAL) & (F.col("accuracy") >= val_threshold),
                F.struct("epoch", "step"),
            )
        ).alias("_gen"),
    )
    runs = configs.select("run_id", "train_data_pct", "math_operator")
    return (
        raw.select("run_id").distinct()
        .join(per_run, "run_id", "left")
        .join(runs, "run_id", "left")
        .select(
            "run_id", "train_data_pct", "math_operator",
            F.col("_fit.epoch").alias("fit_epoch"),
            F.col("_fit.step").alias("fit_step"),
            F.col("_gen.epoch").alias("generalize_epoch"),
            F.col("_gen.step").alias("generalize_step"),
            (F.col("_gen.epoch") - F.col("_fit.epoch")).alias("delay_epochs"),
        )
    )


def metric_log_quality(raw: DataFrame, runs: DataFrame) -> DataFrame:
    """Per run, the dirt in the raw log: copies, re-logged epochs, late rows,
    NaN values, and whether the run is known."""
    present = [m for m in METRICS if m in raw.columns]
    has_nan = F.lit(False)
    for m in present:
        has_nan = has_nan | F.coalesce(F.isnan(F.col(m)), F.lit(False))
    counts = raw.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(has_nan, 1)).alias("n_nan"),
    )
    distinct = raw.distinct()
    n_distinct = distinct.groupBy("run_id").agg(F.count(F.lit(1)).alias("_nd"))
    relogged = (
        distinct.select(
            "run_id", "epoch",
            F.explode(sides_of(null_nan(F.col("train_loss")), null_nan(F.col("val_loss")))).alias("side"),
        )
        .groupBy("run_id", "epoch", "side")
        .agg(F.count(F.lit(1)).alias("_n"))
        .filter(F.col("_n") >= 2)
        .groupBy("run_id")
        .agg(F.count(F.lit(1)).alias("n_relogged"))
    )
    late = (
        with_prefix(
            raw.select("run_id", "epoch", "logged_at"),
            ["run_id"], "epoch", F.col("logged_at"), "max", "_seen", strict=True,
        )
        .filter(F.col("logged_at") < F.col("_seen"))
        .groupBy("run_id")
        .agg(F.count(F.lit(1)).alias("n_late"))
    )
    known = runs.select("run_id").distinct().withColumn("known", F.lit(True))
    return (
        counts.join(n_distinct, "run_id")
        .join(relogged, "run_id", "left")
        .join(late, "run_id", "left")
        .join(known, "run_id", "left")
        .select(
            "run_id",
            "n_rows",
            (F.col("n_rows") - F.col("_nd")).alias("n_exact_duplicates"),
            F.coalesce("n_relogged", F.lit(0)).alias("n_relogged"),
            F.coalesce("n_late", F.lit(0)).alias("n_late"),
            "n_nan",
            F.coalesce("known", F.lit(False)).alias("known"),
        )
    )


SCHEDULE_DEFAULTS = {
    "max_lr": 1e-3,
    "warmup_steps": 10,
    "anneal_lr": False,
    "anneal_lr_steps": 100000,
}


def learning_rate_column(clean: DataFrame, configs: DataFrame) -> DataFrame:
    """The scheduled learning rate at each train row beside the logged one."""
    runs = valid_runs(configs).select(
        "run_id",
        *[
            F.coalesce(F.col(k), F.lit(v)).alias(k)
            for k, v in SCHEDULE_DEFAULTS.items()
        ],
    )
    rows = clean.filter(F.col("side") == TRAIN).join(runs, "run_id")
    lr = scheduled_lr(
        F.col("step"), F.col("max_lr"), F.col("warmup_steps"),
        F.col("anneal_lr"), F.col("anneal_lr_steps"),
    )
    return rows.select(
        "run_id", "epoch", "step",
        lr.alias("scheduled_lr"),
        F.col("learning_rate").alias("logged_lr"),
        (lr - F.col("learning_rate")).alias("difference"),
    )


def sweep_status(clean: DataFrame, runs: DataFrame, stops: DataFrame) -> DataFrame:
    """Where every launched run stands.

    ``stops`` is the result of ``stopping_point``.  A run without clean rows is
    ``not started``; one that stopped has the reason; one that reached its
    limit of epochs or steps is at its ``limit``, any other ``unfinished``.
    """
    entries = F.col("entries")
    limits = raw_config_values(runs).select(
        "run_id",
        F.coalesce(entry_value(entries, "max_epochs").try_cast("bigint"), F.lit(100_000)).alias("_epochs"),
        F.coalesce(entry_value(entries, "max_steps").try_cast("bigint"), F.lit(1_000_000)).alias("_steps"),
    )
    last = clean.groupBy("run_id").agg(
        F.max("epoch").alias("last_epoch"), F.max("step").alias("last_step"), F.max("logged_at").alias("last_logged_at")
    )
    at_limit = (F.col("last_epoch") + 1 >= F.col("_epochs")) | (F.col("last_step") >= F.col("_steps"))
    state = (
        F.when(F.col("last_epoch").isNull(), "not started")
        .when(F.col("reason") == "threshold", "generalized")
        .when(F.col("reason") == "patience", "patience")
        .when(at_limit, "limit")
        .otherwise("unfinished")
    )
    return (
        parse_run_configs(runs).select("run_id", "run_name", "valid")
        .join(limits, "run_id", "left").join(last, "run_id", "left")
        .join(stops.select("run_id", "reason"), "run_id", "left")
        .select("run_id", "run_name", "valid", state.alias("state"), "last_epoch", "last_step", "last_logged_at")
    )


def setting_effects(runs: DataFrame, stops: DataFrame) -> DataFrame:
    """How many runs with each value of each setting generalized, and when.

    ``stops`` is the result of ``stopping_point``; runs outside it do not
    count.  Values are compared as text, true and false in lower case.
    """
    value = F.col("_e.value")
    settings = raw_config_values(runs).select("run_id", F.explode("entries").alias("_e")).select(
        "run_id", F.col("_e.key").alias("setting"),
        F.when(F.lower(value).isin("true", "false"), F.lower(value)).otherwise(value).alias("value"),
    ).filter(F.col("value").isNotNull())
    keys = ["setting", "value"]
    counted = cut_lineage(settings.join(stops, "run_id"))
    generalized = F.col("reason") == "threshold"
    totals = counted.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_runs"), F.count(F.when(generalized, 1)).alias("n_generalized")
    )
    stopped = counted.filter(generalized).select(
        *keys, F.explode(F.create_map(F.lit("epoch"), "stop_epoch", F.lit("step"), "stop_step")).alias("_axis", "_at")
    ).withColumn("_at", F.col("_at").cast("double"))
    middle = group_quantiles(stopped, [*keys, "_axis"], "_at", {"median": 0.5}).groupBy(*keys).agg(
        F.max(F.when(F.col("_axis") == "epoch", F.col("median"))).alias("median_epoch"),
        F.max(F.when(F.col("_axis") == "step", F.col("median"))).alias("median_step"),
    )
    return totals.join(middle, keys, "left").select(
        *keys, "n_runs", "n_generalized", (100.0 * F.col("n_generalized") / F.col("n_runs")).alias("generalized_pct"),
        "median_epoch", "median_step",
    )
