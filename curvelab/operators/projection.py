"""Principal-component maps of per-example loss trajectories.

For each (run, split) the examples' loss vectors over the epochs that every
example has are centred per epoch.  The two axes of largest variance are found by
subspace iteration: a few trial axes are multiplied by the covariance, one join
and sum over the epochs and one over the examples, until the best two no longer
change.  Neither the examples of a group nor the products of its epochs are ever
held together, only the trial axes, ``TRIAL_AXES`` numbers per epoch.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curvelab.session import cut_lineage

GROUP = ["run_id", "split"]
#: More trial axes than epochs give the exact axes at once; more axes than two
#: make the iteration converge in fewer rounds.
TRIAL_AXES = 16
_TRIAL_SCHEMA = "run_id bigint, split string, epoch bigint, q array<double>"


def _kept_values(scores: DataFrame) -> DataFrame:
    """(run_id, split, example_id, epoch, loss) at epochs every example has."""
    n_examples = scores.groupBy(*GROUP).agg(
        F.count_distinct("example_id").alias("_n_ex")
    )
    per_epoch = scores.groupBy(*GROUP, "epoch").agg(F.count("loss").alias("_n_loss"))
    kept = (
        per_epoch.join(n_examples, GROUP)
        .filter(F.col("_n_loss") == F.col("_n_ex"))
        .select(*GROUP, "epoch")
    )
    return scores.select(*GROUP, "example_id", "epoch", "loss").join(kept, [*GROUP, "epoch"])


def _first_trial(group: pd.DataFrame) -> pd.DataFrame:
    """Orthonormal trial axes to begin with, the same on every run."""
    group = group.sort_values("epoch")
    n = len(group)
    q = np.eye(n) if n <= TRIAL_AXES else np.linalg.qr(np.random.default_rng(n).standard_normal((n, TRIAL_AXES)))[0]
    return group[[*GROUP, "epoch"]].assign(q=list(q))


def _next_trial(group: pd.DataFrame) -> pd.DataFrame:
    """Better trial axes from the last ones, ``q``, and their products with the
    covariance, ``y``; the best two axes within them and how far the covariance
    still turns these.

    An axis is signed so that its entry of largest magnitude is positive (the
    first such on ties).
    """
    group = group.sort_values("epoch")
    q, y = np.stack(group["q"]), np.stack(group["y"])
    inner = q.T @ y
    values, turn = np.linalg.eigh((inner + inner.T) / 2)
    values, turn = values[::-1], turn[:, ::-1]
    axes, moved = q @ turn[:, :2], y @ turn[:, :2]
    change = np.linalg.norm(moved - axes * values[:2], axis=0).max()
    peak = np.abs(axes).argmax(0)
    axes = axes * np.where(axes[peak, np.arange(axes.shape[1])] < 0, -1.0, 1.0)
    return group[[*GROUP, "epoch"]].assign(
        q=list(np.linalg.qr(y @ turn)[0]), axes=list(axes), change=change / values[0] if values[0] > 0 else 0.0
    )


def _sums(weights: Column) -> list[Column]:
    """Sums of ``c`` times each of an array of weights, NULL beyond its end."""
    return [F.sum(F.col("c") * F.get(weights, F.lit(k))).alias(f"_{k}") for k in range(TRIAL_AXES)]


def _summed() -> Column:
    """The sums that :func:`_sums` names, as one array."""
    return F.array_compact(F.array(*[F.col(f"_{k}") for k in range(TRIAL_AXES)]))


def _main_axes(centred: DataFrame, tolerance: float, max_rounds: int) -> DataFrame:
    """(run_id, split, epoch, axes): the weights of an epoch in the top axes."""
    epochs = centred.select(*GROUP, "epoch").distinct()
    trial = cut_lineage(epochs.groupBy(*GROUP).applyInPandas(_first_trial, _TRIAL_SCHEMA))
    for _ in range(max_rounds):
        along = centred.join(trial, [*GROUP, "epoch"]).groupBy(*GROUP, "example_id").agg(*_sums(F.col("q")))
        along = along.select(*GROUP, "example_id", _summed().alias("u"))
        product = centred.join(along, [*GROUP, "example_id"]).groupBy(*GROUP, "epoch").agg(*_sums(F.col("u")))
        both = trial.select(*GROUP, "epoch", "q").join(product.select(*GROUP, "epoch", _summed().alias("y")), [*GROUP, "epoch"])
        trial = cut_lineage(both.groupBy(*GROUP).applyInPandas(_next_trial, f"{_TRIAL_SCHEMA}, axes array<double>, change double"))
        if (trial.agg(F.max("change")).first()[0] or 0.0) <= tolerance:
            break
    return trial.select(*GROUP, "epoch", "axes")


def project_trajectories(scores: DataFrame, tolerance: float = 1e-10, max_rounds: int = 100) -> DataFrame:
    """Two principal-component coordinates of each example's loss trajectory.

    The axes are found to ``tolerance``, relative to the largest variance.  If
    many variances are nearly equal, the search ends after ``max_rounds``.
    """
    # Scores are read by every step below.
    scores = cut_lineage(scores.select(*GROUP, "example_id", "epoch", "loss"))
    values = _kept_values(scores)
    means = values.groupBy(*GROUP, "epoch").agg(F.avg("loss").alias("_mu"))
    centred = cut_lineage(values.join(means, [*GROUP, "epoch"]).select(
        *GROUP, "example_id", "epoch", (F.col("loss") - F.col("_mu")).alias("c")
    ))
    axes = _main_axes(centred, tolerance, max_rounds)
    proj = centred.join(axes, [*GROUP, "epoch"]).groupBy(*GROUP, "example_id").agg(
        *[F.sum(F.col("c") * F.get("axes", F.lit(k))).alias(name) for k, name in enumerate("xy")]
    )
    examples = scores.select(*GROUP, "example_id").distinct()
    return examples.join(proj, [*GROUP, "example_id"], "left").select(*GROUP, "example_id", "x", "y")
