"""Ordered-series primitives that never put a whole group into one task.

A window ``partitionBy(run_id).orderBy(epoch)`` sends every row of a run to
one task.  Sweeps routinely contain a run that logged far longer than the
others (a third of all rows is a realistic share), so the jobs here cut each
group into buckets of consecutive order values, work inside the buckets with
ordinary bounded windows, and carry what a bucket needs from the buckets
before it through a small per-bucket table.  The per-bucket tables hold one
row per (group, bucket), so their windows are small.

All helpers require the leading order column to be an integer.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curvelab.session import cut_lineage

DEFAULT_SPAN = 4096

_BUCKET = "_bucket"


_LAST_BUCKET = 1 << 62


def _bucket_of(col_name: str, span: int) -> Column:
    # Truncating division is monotone, which is all the bucketing needs;
    # NULL order values form the last bucket.
    return F.coalesce(F.expr(f"`{col_name}` div {int(span)}"), F.lit(_LAST_BUCKET))


def with_ordinal(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    out: str = "ordinal",
    start: int = 1,
    span: int = DEFAULT_SPAN,
) -> DataFrame:
    """Add ``out``: the row number of each row within ``keys`` in ``order``.

    Equal to ``row_number() over (partition by keys order by order)`` (plus
    ``start - 1``, NULLs last) when ``order`` is a total order, but computed per bucket
    of ``span`` consecutive values of ``order[0]``: local row numbers, then
    an offset from the counts of the earlier buckets.
    """
    keys = list(keys)
    tmp = df.withColumn(_BUCKET, _bucket_of(order[0], span))
    local = tmp.withColumn(
        "_local",
        F.row_number().over(
            Window.partitionBy(*keys, _BUCKET).orderBy(*[F.col(c).asc_nulls_last() for c in order])
        ),
    )
    counts = tmp.groupBy(*keys, _BUCKET).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*keys).orderBy(_BUCKET).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = counts.select(
        *keys, _BUCKET, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off")
    )
    return (
        local.join(offsets, [*keys, _BUCKET])
        .withColumn(out, (F.col("_off") + F.col("_local") + (start - 1)).cast("bigint"))
        .drop(_BUCKET, "_local", "_off")
    )


_COMBINE = {
    "max": lambda a, b: F.greatest(a, b),
    "min": lambda a, b: F.least(a, b),
    "sum": lambda a, b: F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0)),
}


def with_prefix(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    value: Column,
    agg: str,
    out: str,
    strict: bool = False,
    span: int = DEFAULT_SPAN,
) -> DataFrame:
    """Add ``out``: ``agg`` of ``value`` over the rows of the same group whose
    ``order_col`` is ``<=`` (or, with ``strict``, ``<``) the row's own.

    ``agg`` is ``max``, ``min`` or ``sum``; ``value`` may be a struct for
    ``max``/``min``.  NULL values are ignored; a row with no qualifying rows
    gets NULL (0 for ``sum``).
    """
    keys = list(keys)
    fn = {"max": F.max, "min": F.min, "sum": F.sum}[agg]
    tmp = df.withColumn(_BUCKET, _bucket_of(order_col, span)).withColumn("_v", value)
    frame = (
        Window.partitionBy(*keys, _BUCKET)
        .orderBy(order_col)
        .rangeBetween(Window.unboundedPreceding, -1 if strict else 0)
    )
    local = tmp.withColumn("_within", fn("_v").over(frame))
    totals = local.groupBy(*keys, _BUCKET).agg(fn("_v").alias("_tot"))
    before = Window.partitionBy(*keys).orderBy(_BUCKET).rowsBetween(
        Window.unboundedPreceding, -1
    )
    carry = totals.select(*keys, _BUCKET, fn("_tot").over(before).alias("_carry"))
    combined = _COMBINE[agg](F.col("_within"), F.col("_carry"))
    if agg == "sum":
        combined = combined.cast(tmp.schema["_v"].dataType)
    return (
        local.join(carry, [*keys, _BUCKET])
        .withColumn(out, combined)
        .drop(_BUCKET, "_v", "_within", "_carry")
    )


def framed(
    df: DataFrame,
    keys: Sequence[str],
    pos_col: str,
    before: int,
    after: int,
    columns: dict[str, Callable[[Window], Column]],
    span: int = DEFAULT_SPAN,
    bucket: str | None = None,
) -> DataFrame:
    """Evaluate window expressions whose frames reach at most ``before`` rows
    back and ``after`` rows ahead along a dense 0-based position ``pos_col``.

    Each bucket of positions receives copies of the ``before`` rows that end
    the previous bucket and the ``after`` rows that start the next one, so
    every frame is complete inside one bucket.  ``columns`` maps an output
    name to a function of the bucket's ``WindowSpec`` (partitioned and
    ordered; callers add the frame).  If rows share positions, frames must be
    ranges of positions.  Returns the rows of ``df`` with the new columns.

    ``bucket`` names a column that keeps the number of the bucket.  The result is
    dealt out by ``keys`` and bucket, so work per bucket needs no further shuffle.
    """
    keys = list(keys)
    size = max(int(span), 2 * (before + after) + 1)
    home = F.expr(f"`{pos_col}` div {size}")
    offset = F.expr(f"`{pos_col}` % {size}")
    copies = F.array(
        F.lit(0),
        F.when(offset >= size - before, F.lit(1)),
        F.when(offset < after, F.lit(-1)),
    )
    halo = (
        df.withColumn("_home", home)
        .withColumn("_shift", F.explode(F.array_compact(copies)))
        .withColumn(_BUCKET, F.col("_home") + F.col("_shift"))
    )
    spec = Window.partitionBy(*keys, _BUCKET).orderBy(pos_col)
    for name, make in columns.items():
        halo = halo.withColumn(name, make(spec))
    rows = halo.filter(F.col("_shift") == 0).drop("_home", "_shift")
    return rows.withColumnRenamed(_BUCKET, bucket) if bucket else rows.drop(_BUCKET)


_PART = "_part"


def with_position(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    out: str = "position",
) -> DataFrame:
    """Add ``out``: the 0-based position of each row within ``keys`` in
    ``order`` (ascending, NULLs last), for order columns of any sortable type.

    The rows are range-partitioned on ``keys`` and ``order`` together, so a
    large group spreads over many partitions and partition ids increase
    along the order.  Row numbers are taken inside each (group, partition);
    a table with one row per (group, partition) carries the counts of the
    partitions before.  The partition assignment is checkpointed, so the
    rows are written once.  Ties in ``order`` get distinct, arbitrary positions;
    callers that need reproducible positions end ``order`` with a unique
    column.
    """
    keys = list(keys)
    order = list(order)
    sort_cols = [F.col(c).asc_nulls_last() for c in [*keys, *order]]
    # The row numbers and the partition counts are two branches of the plan;
    # each would rerun the range exchange, whose sampled bounds need not
    # repeat.  The assignment is written once to the checkpoint folder, so
    # both branches, and any recomputation after a lost executor, see it.
    ranged = cut_lineage(
        df.repartitionByRange(*sort_cols).withColumn(_PART, F.spark_partition_id())
    )
    local = ranged.withColumn(
        "_local",
        F.row_number().over(
            Window.partitionBy(*keys, _PART).orderBy(*[F.col(c).asc_nulls_last() for c in order])
        ),
    )
    counts = ranged.groupBy(*keys, _PART).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*keys).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        *keys, _PART, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off")
    )
    return (
        local.join(offsets, [*keys, _PART])
        .withColumn(out, (F.col("_off") + F.col("_local") - 1).cast("bigint"))
        .drop(_PART, "_local", "_off")
    )


def group_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    quantiles: dict[str, float],
    weight: str | None = None,
) -> DataFrame:
    """Exact quantiles of ``value`` per group with linear interpolation
    between order statistics (position q * (n - 1)), NULL values ignored.
    A row counts once, or as often as its column ``weight`` says.

    Unlike ``percentile``, no group's values are held in one buffer.  Rows
    are first counted per distinct value, so ties cost one row however many
    they are; the distinct values are range-partitioned, and only the two
    around each wanted position are kept.  Returns one row per group with
    ``n`` and one column per name in ``quantiles``.
    """
    keys = list(keys)
    counted = df.filter(F.col(value).isNotNull()).groupBy(*keys, value).agg(
        (F.sum(weight) if weight else F.count(F.lit(1))).alias("_w")
    )
    # Written once, because the sampled range bounds need not repeat.
    ranged = cut_lineage(
        counted.repartitionByRange(*keys, value).withColumn(_PART, F.spark_partition_id())
    )
    before = Window.partitionBy(*keys).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*keys)
    parts = (
        ranged.groupBy(*keys, _PART).agg(F.sum("_w").alias("_in_part"))
        .withColumn("_off", F.coalesce(F.sum("_in_part").over(before), F.lit(0)))
        .withColumn("n", F.sum("_in_part").over(whole))
    )
    wanted = []
    for name, q in quantiles.items():
        h = F.lit(float(q)) * (F.col("n") - 1)
        lo = F.floor(h).cast("bigint")
        hi = F.least(lo + 1, F.col("n") - 1)
        for side, at in enumerate((lo, hi)):
            wanted.append(
                F.struct(
                    F.lit(name).alias("_q"), F.lit(side).alias("_side"),
                    (at - F.col("_off")).alias("_pos"), (h - lo).alias("_frac"),
                )
            )
    marks = parts.select(*keys, _PART, "n", "_in_part", F.explode(F.array(*wanted)).alias("_m")).select(
        *keys, _PART, "n", "_in_part", "_m.*"
    ).filter((F.col("_pos") >= 0) & (F.col("_pos") < F.col("_in_part")))
    upto = F.sum("_w").over(Window.partitionBy(*keys, _PART).orderBy(value))
    picked = (
        ranged.withColumn("_end", upto).join(marks, [*keys, _PART])
        .filter((F.col("_pos") < F.col("_end")) & (F.col("_pos") >= F.col("_end") - F.col("_w")))
        .groupBy(*keys, "n", "_q", "_frac")
        .agg(
            F.max(F.when(F.col("_side") == 0, F.col(value))).alias("_vlo"),
            F.max(F.when(F.col("_side") == 1, F.col(value))).alias("_vhi"),
        )
    )
    interp = F.col("_vlo") + F.col("_frac") * (F.col("_vhi") - F.col("_vlo"))
    interp = F.when(F.col("_frac") == 0, F.col("_vlo")).otherwise(interp)
    return picked.groupBy(*keys, "n").agg(
        *[F.max(F.when(F.col("_q") == name, interp)).alias(name) for name in quantiles]
    )
