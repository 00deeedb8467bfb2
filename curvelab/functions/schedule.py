"""Training-schedule formulas as column expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def scheduled_lr(
    step: Column, max_lr: Column, warmup: Column, anneal: Column, anneal_steps: Column
) -> Column:
    """Linear warm-up to ``max_lr``, then constant or cosine-annealed to a
    tenth of it over ``anneal_steps`` steps."""
    warm = max_lr * step / F.greatest(warmup, F.lit(1))
    low = max_lr / 10
    t = F.least(F.lit(1.0), (step - warmup) / anneal_steps)
    cosine = low + (max_lr - low) * (1 + F.cos(F.lit(math.pi) * t)) / 2
    return F.when(step <= warmup, warm).when(anneal, cosine).otherwise(max_lr)


def dimension_penalty(dim: Column, kind: str = "L1", eps: float = 0.5, target: float = 4.0) -> Column:
    """eps * |dim - target| (L1) or eps * (dim - target)^2 (L2); 0 without a dimension."""
    if kind == "L1":
        pen = F.lit(eps) * F.abs(dim - F.lit(target))
    elif kind == "L2":
        pen = F.lit(eps) * F.pow(dim - F.lit(target), 2)
    else:
        raise ValueError("kind must be 'L1' or 'L2'")
    return F.coalesce(pen, F.lit(0.0))
