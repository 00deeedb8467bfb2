"""Per-run series statistics: smoothing, turning points, stopping points,
outlier filtering, rolling medians, equal-count bins and rank correlation.

Series are ordered within a run by an integer key (epoch).  Positions come
from :func:`curvelab.operators.ordering.with_ordinal`, bounded frames from
:func:`curvelab.operators.ordering.framed` and running values from
:func:`curvelab.operators.ordering.with_prefix`, so a very long run is
spread over many tasks.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType

from curvelab.operators.ordering import (
    framed,
    group_quantiles,
    with_ordinal,
    with_position,
    with_prefix,
)
from curvelab.session import cut_lineage
from curvelab.sources.train_log import TRAIN, VAL

SERIES_METRICS = {
    "train_loss": (TRAIN, "loss"),
    "train_accuracy": (TRAIN, "accuracy"),
    "val_loss": (VAL, "loss"),
    "val_accuracy": (VAL, "accuracy"),
}


def metric_series(clean: DataFrame, metric: str) -> DataFrame:
    """(run_id, pos, epoch, y): one side's non-NULL metric, positions 0.. by epoch."""
    if metric not in SERIES_METRICS:
        raise ValueError(f"metric must be one of {sorted(SERIES_METRICS)}")
    side, col = SERIES_METRICS[metric]
    rows = clean.filter((F.col("side") == side) & F.col(col).isNotNull()).select(
        "run_id", "epoch", F.col(col).alias("y")
    )
    return with_ordinal(rows, ["run_id"], ["epoch"], out="pos", start=0)


def _moving(series: DataFrame, k: int) -> DataFrame:
    """Full-frame forward means: (run_id, pos, epoch, y, avg) for pos + k - 1 < n."""
    if k < 1:
        raise ValueError("k must be at least 1")
    out = framed(
        series,
        ["run_id"],
        "pos",
        0,
        k - 1,
        {
            "avg": lambda w: F.avg("y").over(w.rowsBetween(0, k - 1)),
            "_cnt": lambda w: F.count("y").over(w.rowsBetween(0, k - 1)),
        },
    )
    return out.filter(F.col("_cnt") == k).drop("_cnt")


def moving_average(clean: DataFrame, metric: str = "val_accuracy", k: int = 5) -> DataFrame:
    """Mean of positions i..i+k-1 of a run's series, full frames only."""
    return _moving(metric_series(clean, metric), k).select(
        "run_id", F.lit(metric).alias("metric"), "epoch", F.col("avg").alias("value")
    )


def turning_points(clean: DataFrame, metric: str = "val_accuracy", k: int = 5) -> DataFrame:
    """Local minima and maxima of the raw series between direction changes of
    its moving average.

    The average of ``k`` values steps in the direction of Y[j+k-1] - Y[j-1],
    so the raw values give the direction exactly.  Breakpoints are the first
    position, every change of direction and the last position; a point is the
    extremum between a breakpoint and the one after the next: the first
    minimum if the average falls after the breakpoint, else the first maximum.

    Each stretch between neighbouring breakpoints is reduced to its extrema in
    every bucket of positions that it crosses, where the rows already are.  Only
    these parts are shuffled to put two stretches together.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    series = metric_series(clean, metric)
    ahead, behind = (lambda w, n: F.lead("y", n).over(w)), (lambda w, n: F.lag("y", n).over(w))
    steps = framed(
        series, ["run_id"], "pos", 2, k,
        {
            "_next": lambda w: F.signum(ahead(w, k) - F.col("y")),
            "_own": lambda w: F.signum((ahead(w, k - 1) if k > 1 else F.col("y")) - behind(w, 1)),
            "_last": lambda w: F.signum((ahead(w, k - 2) if k > 2 else F.col("y") if k == 2 else behind(w, 1)) - behind(w, 2)),
            "_more": lambda w: ahead(w, 1).isNotNull(),
        },
        bucket="bucket",
    )
    change = F.coalesce((F.col("pos") >= 2) & (F.col("_own") != F.col("_last")), F.lit(False))
    changes = F.sum(change.cast("bigint")).over(Window.partitionBy("run_id", "bucket").orderBy("pos"))
    # The last position ends the last stretch without belonging to it.
    inside = lambda *point: F.when(F.col("_more"), F.struct(*point))
    # Written once: the numbers of the stretches and their extrema both start here.
    parts = cut_lineage(
        steps.withColumn("part", changes).groupBy("run_id", "bucket", "part").agg(
            F.min_by("_next", "pos").alias("_dir"),
            F.min(inside("y", "pos", "epoch")).alias("_lo"),
            F.max(inside("y", (-F.col("pos")).alias("npos"), "epoch")).alias("_hi"),
        )
    )
    buckets = parts.groupBy("run_id", "bucket").agg(F.max("part").alias("_n"))
    earlier = with_prefix(buckets, ["run_id"], "bucket", F.col("_n"), "sum", "_earlier", strict=True).drop("_n")
    stretches = parts.join(earlier, ["run_id", "bucket"]).select(
        "run_id", (F.col("_earlier") + F.col("part")).alias("seg"), "_dir", "_lo", "_hi",
        ((F.col("part") > 0) | (F.col("bucket") == 0)).alias("_starts"),
    )

    def point(w):
        """The extremum of a stretch and the next one, where a stretch starts that has a next one."""
        both = w.rangeBetween(0, 1)
        low, high = F.min("_lo").over(both), F.max("_hi").over(both)
        return F.when(
            F.col("_starts") & (F.max("seg").over(both) > F.col("seg")),
            F.when(F.col("_dir") < 0, F.struct(low["epoch"].alias("epoch"), low["y"].alias("value"), F.lit("min").alias("kind")))
            .otherwise(F.struct(high["epoch"].alias("epoch"), high["y"].alias("value"), F.lit("max").alias("kind"))),
        )

    points = framed(
        stretches, ["run_id"], "seg", 1, 1,
        {"_point": point, "_previous": lambda w: F.max("_point").over(w.rangeBetween(-1, -1))},
    )
    # A point in the stretch that two neighbours share can be the extremum of both.
    return points.filter(F.col("_point").isNotNull() & ~F.col("_point").eqNullSafe(F.col("_previous"))).select(
        "run_id", F.lit(metric).alias("metric"), "_point.*"
    )


def stopping_point(
    clean: DataFrame, threshold: float = 98.0, patience: int = 50000
) -> DataFrame:
    """Where each run would stop: the first validation check strictly above
    ``threshold``, else the check at which ``patience`` consecutive checks
    brought no strictly higher accuracy."""
    val = clean.filter((F.col("side") == VAL) & F.col("accuracy").isNotNull()).select(
        "run_id", "epoch", "step", "accuracy"
    )
    pos = with_ordinal(val, ["run_id"], ["epoch"], out="pos", start=0)
    best_before = with_prefix(
        pos, ["run_id"], "pos", F.col("accuracy"), "max", "_prev_best", strict=True
    )
    improved = best_before.withColumn(
        "_imp",
        F.when(
            F.col("_prev_best").isNull() | (F.col("accuracy") > F.col("_prev_best")),
            F.col("pos"),
        ),
    )
    since = with_prefix(improved, ["run_id"], "pos", F.col("_imp"), "max", "_last_imp")
    flagged = since.withColumn("_wait", F.col("pos") - F.col("_last_imp"))
    per_run = flagged.groupBy("run_id").agg(
        F.min(F.when(F.col("accuracy") > threshold, F.struct("epoch", "step"))).alias("_t"),
        F.min(F.when(F.col("_wait") >= patience, F.struct("epoch", "step"))).alias("_p"),
        F.max("accuracy").alias("best_val_accuracy"),
    )
    stop = F.coalesce(F.col("_t"), F.col("_p"))
    return per_run.select(
        "run_id",
        stop["epoch"].alias("stop_epoch"),
        stop["step"].alias("stop_step"),
        F.when(F.col("_t").isNotNull(), F.lit("threshold"))
        .when(F.col("_p").isNotNull(), F.lit("patience"))
        .alias("reason"),
        "best_val_accuracy",
    )


DENSE_ORDER = ["epoch", "file_path", "line_no"]


def iqr_filter(dense: DataFrame, column: str = "phdim_0") -> DataFrame:
    """Rows whose value lies within 1.5 interquartile ranges of the run's
    quartiles (linear interpolation)."""
    rows = dense.filter(F.col(column).isNotNull())
    q = group_quantiles(rows, ["run_name"], column, {"q25": 0.25, "q75": 0.75}).drop("n")
    iqr = F.col("q75") - F.col("q25")
    return (
        rows.join(q, "run_name")
        .filter(
            (F.col(column) >= F.col("q25") - 1.5 * iqr)
            & (F.col(column) <= F.col("q75") + 1.5 * iqr)
        )
        .select("run_name", "file_path", "line_no", "epoch", column, "q25", "q75")
    )


def rolling_median(kept: DataFrame, k: int = 5, column: str = "phdim_0") -> DataFrame:
    """Centred rolling median over rows i - k//2 .. i + (k-1)//2, cut at the ends."""
    if k < 1:
        raise ValueError("k must be at least 1")
    pos = with_ordinal(kept, ["run_name"], DENSE_ORDER, out="pos", start=0)
    before, after = k // 2, (k - 1) // 2
    out = framed(
        pos,
        ["run_name"],
        "pos",
        before,
        after,
        {"median": lambda w: F.percentile(column, 0.5).over(w.rowsBetween(-before, after))},
    )
    return out.select("run_name", "file_path", "line_no", "epoch", column, "median")


def _ordered_mean(column: str):
    """Mean of a bin's 10 to 19 values, added in position order, so that equal
    bins have equal means whatever order their rows arrive in."""
    values = F.array_sort(F.collect_list(F.struct("pos", F.col(column).alias("v"))))
    return F.aggregate(values, F.lit(0.0), lambda total, x: total + x["v"]) / F.count(F.lit(1))


def equal_count_bins(
    dense: DataFrame, target: str = "val_accuracy", column: str = "phdim_0"
) -> DataFrame:
    """floor(n/10) consecutive bins per run, sizes differing by at most one,
    larger bins first; the mean of ``column`` and ``target`` in each."""
    rows = dense.filter(
        F.col(column).isNotNull() & (F.col(column) >= 0) & F.col(target).isNotNull()
    )
    pos = with_ordinal(rows, ["run_name"], DENSE_ORDER, out="pos", start=0)
    n = pos.groupBy("run_name").agg(F.count(F.lit(1)).alias("_n"))
    sized = pos.join(n, "run_name").filter(F.col("_n") >= 10)
    base = F.expr("_n div (_n div 10)")
    extra = F.expr("_n % (_n div 10)")
    cut = extra * (base + 1)
    bin_ = F.when(F.col("pos") < cut, F.expr("pos div (_n div (_n div 10) + 1)")).otherwise(
        extra + F.floor((F.col("pos") - cut) / base)
    )
    return (
        sized.withColumn("bin", bin_.cast("int"))
        .groupBy("run_name", "bin")
        .agg(
            F.count(F.lit(1)).cast("int").alias("n_rows"),
            F.min_by("epoch", "pos").alias("first_epoch"),
            F.max_by("epoch", "pos").alias("last_epoch"),
            _ordered_mean(column).alias(f"mean_{column}"),
            _ordered_mean(target).alias(f"mean_{target}"),
        )
    )


@pandas_udf(DoubleType())
def _two_sided_normal_p(s: pd.Series, var: pd.Series) -> pd.Series:
    """P(|Z| >= |s| / sqrt(var)) for a standard normal Z; NULL without a positive variance."""
    out = [
        math.erfc(abs(a) / math.sqrt(2.0 * v)) if v == v and v > 0 and a == a else None
        for a, v in zip(s, var)
    ]
    return pd.Series(out, dtype="float64")


def _pairs(c):
    return F.expr(f"cast({c} as bigint) * ({c} - 1) div 2")


def concordance(y: np.ndarray) -> int:
    """The sum of sign(y[j] - y[i]) over all i < j, counted in log2(n) steps:
    in each, the right half of every block looks itself up in the left half."""
    n, at, total, width = len(y), np.arange(len(y)), 0, 1
    rank = np.unique(y, return_inverse=True)[1]
    while width < n:
        group, right = at // (2 * width), at // width % 2 == 1
        key = group * n + rank
        left, asked, first = np.sort(key[~right]), key[right], group[right] * n
        less, upto, start = (np.searchsorted(left, v, side) for v, side in ((asked, "left"), (asked, "right"), (first, "left")))
        total += int((less + upto - 2 * start - width).sum())
        width *= 2
    return total


def _block_concordance(rows: pd.DataFrame) -> pd.DataFrame:
    y = rows.sort_values("_px")["_y"].to_numpy(np.float64)
    return pd.DataFrame({"run_name": [rows["run_name"].iloc[0]], "_inside": [concordance(y)]})


def _across_blocks(px: DataFrame, block_bits: int) -> DataFrame:
    """Concordant less discordant pairs of bins in different blocks, per run.

    At level l each block of 2^(l+1) consecutive bins splits into a left and a
    right half; every pair of bins meets in exactly one such block.  For a bin
    in a right half, running counts of the left half's bins in y order give
    how many have a smaller and how many a larger y.  Each level is one
    bucketed running sum; the work is O(n log n) rows per run.
    """
    both = cut_lineage(with_position(px, ["run_name"], ["_y", "_x", "bin"], out="_py"))
    y_ties = both.groupBy("run_name", "_y").agg(F.min("_py").alias("_ylo"), F.max("_py").alias("_yhi"))
    levels = F.sequence(F.lit(block_bits), F.length(F.bin(F.col("n_bins") - 1)) - 1)
    per_level = (
        both.join(y_ties, ["run_name", "_y"])
        .select("run_name", "_px", "_py", "_ylo", "_yhi", F.explode(levels).alias("_lvl"))
        .withColumn("_block", F.expr("shiftright(_px, _lvl + 1)"))
        .withColumn("_half", F.expr("shiftright(_px, _lvl) & 1"))
    )
    block_keys = ["run_name", "_lvl", "_block"]
    one = F.lit(1).cast("bigint")
    zero = F.lit(0).cast("bigint")
    left = per_level.filter(F.col("_half") == 0).select(
        *block_keys, (2 * F.col("_py")).alias("_o"), one.alias("_w"), F.lit(False).alias("_ask")
    )
    right = per_level.filter(F.col("_half") == 1)
    # A right-half bin asks for the left-half bins with y below its own
    # (order < 2*ylo) and with y at most its own (order <= 2*yhi).
    asks = right.select(
        *block_keys, (2 * F.col("_ylo") - 1).alias("_o"), zero.alias("_w"), F.lit(True).alias("_ask")
    ).unionByName(
        right.select(*block_keys, (2 * F.col("_yhi")).alias("_o"), zero.alias("_w"), F.lit(True).alias("_ask"))
    )
    counted = with_prefix(left.unionByName(asks), block_keys, "_o", F.col("_w"), "sum", "_below")
    hits = counted.groupBy("run_name").agg(
        F.sum(F.when(F.col("_ask"), F.col("_below"))).alias("_hits")
    )
    halves = per_level.groupBy(*block_keys).agg(
        F.sum(1 - F.col("_half")).alias("_l"), F.sum("_half").alias("_r")
    )
    cross = halves.groupBy("run_name").agg(F.sum(F.col("_l") * F.col("_r")).alias("_cross"))
    return hits.join(cross, "run_name").select("run_name", (F.col("_hits") - F.col("_cross")).alias("_inside"))


def kendall_tau(
    bins: DataFrame, target: str = "val_accuracy", column: str = "phdim_0", runs: DataFrame | None = None, block_bits: int = 16
) -> DataFrame:
    """Kendall's tau-b between the bin means of ``column`` and ``target``,
    per run, with a two-sided tie-corrected normal-approximation p-value.

    ``runs`` lists runs (``run_name``) that get a row even without bins.  Bins
    are numbered by (x, y) order, and concordant pairs are counted like the
    inversions of a merge sort.  Pairs inside a block of 2^``block_bits``
    consecutive bins are counted in one task; :func:`_across_blocks` counts the
    others, so no run's bins ever sit in one task.  Pairs tied in x were
    counted by their y order and are taken back out with the tie counts.
    """
    xcol, ycol = f"mean_{column}", f"mean_{target}"
    keys = ["run_name"]
    pts = bins.select(
        "run_name",
        "bin",
        F.col(xcol).alias("_x"),
        F.col(ycol).alias("_y"),
    )
    # The points feed several branches and a range sampling; they are a
    # tenth of the log, so they are materialized once instead of re-derived
    # from the raw lines by each branch.
    pts = cut_lineage(pts)
    px = with_position(pts, keys, ["_x", "_y", "bin"], out="_px")
    sizes = pts.groupBy("run_name").agg(F.count(F.lit(1)).alias("n_bins"))
    counted = (
        px.withColumn("_block", F.shiftright("_px", block_bits)).select("run_name", "_block", "_px", "_y")
        .groupBy("run_name", "_block").applyInPandas(_block_concordance, "run_name string, _inside bigint")
    )
    long_runs = sizes.filter(F.col("n_bins") > 1 << block_bits)
    if not long_runs.isEmpty():
        counted = counted.union(_across_blocks(px.join(long_runs, "run_name"), block_bits))
    pairs = counted.groupBy("run_name").agg(F.sum("_inside").alias("_signs"))
    if runs is not None:
        sizes = runs.select("run_name").distinct().join(sizes, "run_name", "left").na.fill(0, ["n_bins"])

    def tie_terms(groups: DataFrame, t: str, tag: str) -> DataFrame:
        td = F.col(t).cast("double")
        return groups.groupBy("run_name").agg(
            F.sum(_pairs(t)).alias(f"_n{tag}"),
            F.sum(td * (td - 1) * (2 * td + 5)).alias(f"_v{tag}"),
            F.sum(td * (td - 1)).alias(f"_a{tag}"),
            F.sum(td * (td - 1) * (td - 2)).alias(f"_b{tag}"),
        )

    y_ties = pts.groupBy("run_name", "_y").agg(F.count(F.lit(1)).alias("_t"))
    x_ties = pts.groupBy("run_name", "_x").agg(F.count(F.lit(1)).alias("_t"))
    xy_ties = pts.groupBy("run_name", "_x", "_y").agg(F.count(F.lit(1)).alias("_t"))
    stats = (
        sizes.join(tie_terms(x_ties, "_t", "x"), "run_name", "left")
        .join(tie_terms(y_ties, "_t", "y"), "run_name", "left")
        .join(xy_ties.groupBy("run_name").agg(F.sum(_pairs("_t")).alias("_nxy")), "run_name", "left")
        .join(pairs, "run_name", "left")
        .na.fill(0)
    )
    n = F.col("n_bins").cast("double")
    n0 = _pairs("n_bins")
    s = F.col("_signs") - (F.col("_nx") - F.col("_nxy"))
    fx, fy = n0 - F.col("_nx"), n0 - F.col("_ny")
    defined = (F.col("n_bins") >= 2) & (fx > 0) & (fy > 0)
    tau = F.when(defined, s / F.sqrt(fx.cast("double") * fy.cast("double")))
    var = (n * (n - 1) * (2 * n + 5) - F.col("_vx") - F.col("_vy")) / 18.0
    var = var + F.when(n > 1, F.col("_ax") * F.col("_ay") / (2.0 * n * (n - 1))).otherwise(0.0)
    var = var + F.when(
        n > 2, F.col("_bx") * F.col("_by") / (9.0 * n * (n - 1) * (n - 2))
    ).otherwise(0.0)
    out = stats.select(
        "run_name",
        F.lit(target).alias("target"),
        F.col("n_bins").cast("int").alias("n_bins"),
        tau.alias("tau"),
        F.when(defined, s.cast("double")).alias("_s"),
        F.when(defined, var).alias("_var"),
    )
    return out.select(
        "run_name",
        "target",
        "n_bins",
        "tau",
        F.when(F.col("tau").isNotNull(), _two_sided_normal_p("_s", "_var")).alias("p_value"),
    )
