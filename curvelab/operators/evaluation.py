"""Scoring of model outputs: per-token and per-example loss and accuracy,
epoch roll-ups, answer decoding, equation slices, classifier metrics and
sharpness scores.

Logit arrays are reduced to a few numbers per row before any shuffle, so
only small rows cross the network.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curvelab.functions.vocabulary import token_of_id
from curvelab.operators.ordering import group_quantiles

EXAMPLE_KEYS = ["run_id", "epoch", "split", "example_id"]
GROUP_KEYS = ["run_id", "epoch", "split"]


def _has_nan(values: Column) -> Column:
    return F.exists(values, lambda x: F.isnan(x))


def first_argmax(values: Column) -> Column:
    """0-based index of the first maximum, NULL if any value is NaN."""
    return F.when(
        ~_has_nan(values), (F.array_position(values, F.array_max(values)) - 1).cast("int")
    )


def token_loss(logits: Column, target: Column, top: Column | None = None) -> Column:
    """log-sum-exp of the logits minus the target's logit (nats), with the
    maximum subtracted first; NULL if any logit is NaN.  ``top`` may pass
    the row's maximum logit, computed once outside the element loop."""
    m = (top if top is not None else F.array_max(logits)).cast("double")
    lse = m + F.log(F.aggregate(logits, F.lit(0.0), lambda acc, x: acc + F.exp(x.cast("double") - m)))
    return F.when(~_has_nan(logits), lse - F.try_element_at(logits, target + 1).cast("double"))


def token_scores(predictions: DataFrame) -> DataFrame:
    """One small row per prediction row: loss, right, predicted id, margin."""
    logits, target, top = F.col("logits"), F.col("target"), F.col("_top")
    pred = F.when(~F.col("_nan"), (F.array_position(logits, top) - 1).cast("int"))
    others = F.filter(logits, lambda x, i: i != target)
    margin = F.when(
        ~F.col("_nan"),
        F.try_element_at(logits, target + 1).cast("double") - F.array_max(others).cast("double"),
    )
    prepared = predictions.select(
        *EXAMPLE_KEYS, "pos", "target", "logits",
        F.array_max("logits").alias("_top"),
        _has_nan(F.col("logits")).alias("_nan"),
    )
    return prepared.select(
        *EXAMPLE_KEYS, "pos", "target",
        token_loss(logits, target, top).alias("loss"),
        F.coalesce(pred == target, F.lit(False)).alias("right"),
        pred.alias("predicted_id"),
        margin.alias("margin"),
    )


def example_scores(predictions: DataFrame) -> DataFrame:
    """Per example: mean token loss (NULL if any is NULL) and exact-match accuracy."""
    tokens = token_scores(predictions)
    return tokens.groupBy(*EXAMPLE_KEYS).agg(
        F.count(F.lit(1)).cast("int").alias("n_positions"),
        F.when(F.count("loss") == F.count(F.lit(1)), F.avg("loss")).alias("loss"),
        F.when(F.bool_and("right"), F.lit(100.0)).otherwise(F.lit(0.0)).alias("accuracy"),
    )


def scored_predictions(predictions: DataFrame) -> DataFrame:
    """Every prediction row with its example's loss and accuracy.

    Rows are range-partitioned in the order a partitioned writer wants, which
    also keeps an example together, so logits are shuffled once.
    """
    order = ["split", "epoch", "run_id", "example_id"]
    logits = F.col("logits")
    rows = predictions.repartitionByRange(*order).withColumn("_top", F.array_max(logits))
    example = Window.partitionBy(*order)
    loss = token_loss(logits, F.col("target"), F.col("_top"))
    right = F.coalesce(first_argmax(logits) == F.col("target"), F.lit(False))
    rows = rows.withColumn("_loss", loss).withColumn("_right", right)
    whole = F.count("_loss").over(example) == F.count(F.lit(1)).over(example)
    return (
        rows.withColumn("loss", F.when(whole, F.avg("_loss").over(example)))
        .withColumn("accuracy", F.when(F.bool_and("_right").over(example), F.lit(100.0)).otherwise(F.lit(0.0)))
        .drop("_top", "_loss", "_right")
    )


def exact_match_accuracy(scores: DataFrame) -> DataFrame:
    return scores.groupBy(*GROUP_KEYS).agg(
        F.count(F.lit(1)).alias("n_examples"),
        F.avg("accuracy").alias("accuracy"),
    )


def answer_cross_entropy(predictions: DataFrame) -> DataFrame:
    tokens = token_scores(predictions)
    out = tokens.groupBy(*GROUP_KEYS).agg(
        F.count("loss").alias("n_tokens"),
        F.avg("loss").alias("loss"),
    )
    return out.withColumn("perplexity", F.exp("loss"))


def margin_percentile(predictions: DataFrame) -> DataFrame:
    """5th percentile, minimum and median of the true-token logit margin."""
    tokens = token_scores(predictions).filter(F.col("margin").isNotNull())
    # The 0-quantile is the minimum (position 0, nothing to interpolate).
    q = group_quantiles(
        tokens,
        GROUP_KEYS,
        "margin",
        {"margin_p05": 0.05, "margin_min": 0.0, "margin_median": 0.5},
    )
    return q.select(
        *GROUP_KEYS,
        F.col("n").alias("n_tokens"),
        "margin_p05",
        "margin_min",
        "margin_median",
    )


def decode_predictions(predictions: DataFrame, p: int = 97, degree: int = 5) -> DataFrame:
    """Predicted answer tokens as text beside the true answer text."""
    tokens = token_scores(predictions)
    per_example = tokens.groupBy(*EXAMPLE_KEYS).agg(
        F.array_sort(F.collect_list(F.struct("pos", "predicted_id", "target"))).alias("_t")
    )
    pred_ids = F.transform(F.col("_t"), lambda s: s["predicted_id"])
    true_ids = F.transform(F.col("_t"), lambda s: s["target"])

    def word(i: Column) -> Column:
        return token_of_id(i, p, degree)

    predicted = F.when(
        F.forall(pred_ids, lambda i: i.isNotNull()),
        F.array_join(F.transform(pred_ids, word), " "),
    )
    true_answer = F.array_join(F.transform(true_ids, word), " ")
    return per_example.select(
        *EXAMPLE_KEYS,
        predicted.alias("predicted"),
        true_answer.alias("true_answer"),
        (predicted == true_answer).alias("matches"),
    )


def loss_trajectories(scores: DataFrame) -> DataFrame:
    """Epoch-ordered loss and accuracy vectors per example."""
    grouped = scores.groupBy("run_id", "split", "example_id").agg(
        F.array_sort(F.collect_list(F.struct("epoch", "loss", "accuracy"))).alias("_t")
    )
    return grouped.select(
        "run_id", "split", "example_id",
        F.transform("_t", lambda s: s["epoch"]).alias("epochs"),
        F.transform("_t", lambda s: s["loss"]).alias("losses"),
        F.transform("_t", lambda s: s["accuracy"]).alias("accuracies"),
    )


def operands(modulus: int = 97) -> list[Column]:
    """a and b of an example of a binary table: example_id = a * p + b."""
    return [
        F.floor(F.col("example_id") / modulus).cast("int").alias("a"),
        F.pmod(F.col("example_id"), F.lit(modulus)).cast("int").alias("b"),
    ]


def operand_grid(scores: DataFrame, modulus: int = 97) -> DataFrame:
    return scores.select(*GROUP_KEYS, *operands(modulus), "loss", "accuracy")


def slice_metrics(scores: DataFrame, modulus: int = 97) -> DataFrame:
    """Loss, accuracy and perplexity for three slices and their complements."""
    base = scores.select(*EXAMPLE_KEYS, *operands(modulus), "loss", "accuracy")
    train = scores.filter(F.col("split") == "train").select(
        "run_id", "epoch", F.col("example_id").alias("_swapped")
    ).distinct()
    swapped = (F.col("b") * modulus + F.col("a")).cast("bigint")
    flagged = base.withColumn("_swapped", swapped).join(
        train.withColumn("_seen", F.lit(True)), ["run_id", "epoch", "_swapped"], "left"
    )
    slices = F.array(
        F.struct(F.lit("zero").alias("slice"), ((F.col("a") == 0) | (F.col("b") == 0)).alias("in_slice")),
        F.struct(F.lit("diagonal").alias("slice"), (F.col("a") == F.col("b")).alias("in_slice")),
        F.struct(F.lit("comm").alias("slice"), F.coalesce(F.col("_seen"), F.lit(False)).alias("in_slice")),
    )
    long = flagged.select(*GROUP_KEYS, "loss", "accuracy", F.inline(slices))
    out = long.groupBy(*GROUP_KEYS, "slice", "in_slice").agg(
        F.count(F.lit(1)).alias("n_examples"),
        F.avg("loss").alias("loss"),
        F.avg("accuracy").alias("accuracy"),
    )
    return out.withColumn("perplexity", F.exp("loss"))


def epoch_metrics(batches: DataFrame) -> DataFrame:
    """Batch outputs rolled up to epochs, weighted by batch rows."""
    rows = batches.distinct()
    n = F.col("n_rows")
    out = rows.groupBy("run_id", "epoch", "split").agg(
        F.count(F.lit(1)).cast("int").alias("n_batches"),
        F.sum(n).cast("bigint").alias("n_rows"),
        (F.sum(F.when(F.col("loss").isNotNull(), n * F.col("loss")))
         / F.sum(F.when(F.col("loss").isNotNull(), n))).alias("loss"),
        (F.sum(n * F.col("accuracy")) / F.sum(n)).alias("accuracy"),
        F.min(F.struct("batch_id", "learning_rate"))["learning_rate"].alias("learning_rate"),
        F.sum("fwd_seconds").alias("fwd_seconds"),
    )
    return out.select(
        "run_id", "epoch", "split", "n_batches", "n_rows", "loss", "accuracy",
        F.exp("loss").alias("perplexity"), "learning_rate", "fwd_seconds",
    )


N_CLASSES = 10


def classifier_metrics(outputs: DataFrame, images: DataFrame) -> DataFrame:
    """Squared error against one-hot labels and top-1 accuracy per run and epoch."""
    labels = images.select("image_id", "label").filter(
        F.col("label").between(0, N_CLASSES - 1)
    )
    rows = outputs.join(labels, "image_id")
    out = F.transform(F.col("outputs"), lambda x: x.cast("double"))
    sq = F.aggregate(
        F.transform(out, lambda x, i: F.pow(x - F.when(i == F.col("label"), 1.0).otherwise(0.0), 2)),
        F.lit(0.0),
        lambda acc, x: acc + x,
    )
    right = (first_argmax(out) == F.col("label")).cast("int")
    per = rows.select("run_id", "epoch", sq.alias("_sq"), F.coalesce(right, F.lit(0)).alias("_r"))
    agg = per.groupBy("run_id", "epoch").agg(
        F.count(F.lit(1)).alias("n_images"),
        F.sum("_sq").alias("_tot"),
        F.sum("_r").alias("_right"),
    )
    return agg.select(
        "run_id", "epoch", "n_images",
        (F.col("_tot") / (N_CLASSES * F.col("n_images"))).alias("mse"),
        (100.0 * F.col("_right") / F.col("n_images")).alias("accuracy"),
    )


def classifier_report(metrics: DataFrame) -> DataFrame:
    """Per classifier run: epochs, best epoch and final metrics."""
    return metrics.groupBy("run_id").agg(
        F.count(F.lit(1)).cast("int").alias("n_epochs"),
        F.min("epoch").alias("first_epoch"),
        F.max("epoch").alias("last_epoch"),
        F.max("accuracy").alias("best_accuracy"),
        F.min(F.struct((-F.col("accuracy")).alias("na"), F.col("epoch")))["epoch"].alias("best_epoch"),
        F.max(F.struct("epoch", "accuracy"))["accuracy"].alias("final_accuracy"),
        F.max(F.struct("epoch", "mse"))["mse"].alias("final_mse"),
        F.max("n_images").alias("n_images_max"),
    )


IMAGE_SIDE = 28


def image_shape_ok() -> Column:
    px = F.col("pixels")
    return (F.size(px) == IMAGE_SIDE) & F.forall(px, lambda r: F.size(r) == IMAGE_SIDE)


def image_features(images: DataFrame) -> DataFrame:
    """Flat scaled pixels and one-hot labels of well-formed images."""
    ok = images.filter(F.coalesce(image_shape_ok(), F.lit(False)))
    features = F.transform(F.flatten("pixels"), lambda v: v.cast("double") / 255.0)
    one_hot = F.when(
        F.col("label").between(0, N_CLASSES - 1),
        F.transform(
            F.sequence(F.lit(0), F.lit(N_CLASSES - 1)),
            lambda i: F.when(i == F.col("label"), 1.0).otherwise(0.0),
        ),
    )
    return ok.select("image_id", features.alias("features"), one_hot.alias("one_hot"))


def malformed_images(images: DataFrame) -> DataFrame:
    return images.filter(~F.coalesce(image_shape_ok(), F.lit(False))).select(
        "image_id", F.lit("image is not 28 rows of 28 values").alias("reason")
    )


def sharpness_scores(probes: DataFrame) -> DataFrame:
    """Sharpness of each checkpoint from losses at unperturbed (probe 0) and
    perturbed weights: phi = 100 (Lmax - L0) / (1 + L0), and the descent
    form 100 (L0 - Lmin) / (1 - L0)."""
    rows = probes.distinct().filter(~F.isnan("loss"))
    per_probe = rows.groupBy("checkpoint", "probe_id").agg(
        F.avg("loss").alias("_l"), F.min("seed").alias("_seed")
    )
    per_ckpt = per_probe.groupBy("checkpoint").agg(
        F.min("_seed").alias("seed"),
        F.count(F.when(F.col("probe_id") != 0, 1)).cast("int").alias("n_probes"),
        F.max(F.when(F.col("probe_id") == 0, F.col("_l"))).alias("l0"),
        F.max(F.when(F.col("probe_id") != 0, F.col("_l"))).alias("lmax"),
        F.min(F.when(F.col("probe_id") != 0, F.col("_l"))).alias("lmin"),
        F.max((F.col("probe_id") == 0).cast("int")).alias("_has0"),
    )
    seeds = probes.groupBy("checkpoint").agg(F.min("seed").alias("_all_seed"))
    out = per_ckpt.filter(F.col("_has0") == 1).join(seeds, "checkpoint")
    return out.select(
        "checkpoint",
        F.col("_all_seed").alias("seed"),
        "n_probes", "l0", "lmax", "lmin",
        (100 * (F.col("lmax") - F.col("l0")) / (1 + F.col("l0"))).alias("phi"),
        F.when(1 - F.col("l0") != 0, 100 * (F.col("l0") - F.col("lmin")) / (1 - F.col("l0"))).alias(
            "phi_descent"
        ),
    )


_CKPT = r"(^|/)(epoch=([0-9]+)\.ckpt|epoch=([0-9]+)-step=[0-9]+\.ckpt|epoch_([0-9]+)\.ckpt)$"


def checkpoint_catalog(names: DataFrame) -> DataFrame:
    """One checkpoint per run folder and epoch; 'epoch=N.ckpt' wins."""
    df = names.select("checkpoint").distinct().filter(F.col("checkpoint").rlike(_CKPT))
    n = F.concat(
        F.regexp_extract("checkpoint", _CKPT, 3),
        F.regexp_extract("checkpoint", _CKPT, 4),
        F.regexp_extract("checkpoint", _CKPT, 5),
    ).cast("bigint")
    canonical = F.regexp_extract("checkpoint", _CKPT, 3) != ""
    run_path = F.substring_index(F.col("checkpoint"), "/checkpoints/", 1)
    tagged = df.select(
        run_path.alias("run_path"),
        n.alias("epoch"),
        "checkpoint",
        canonical.alias("_canon"),
    )
    out = tagged.groupBy("run_path", "epoch").agg(
        F.min(F.struct((~F.col("_canon")).alias("_nc"), F.col("checkpoint")))["checkpoint"].alias(
            "checkpoint"
        ),
        F.count_distinct("checkpoint").cast("int").alias("n_names"),
    )
    return out.select("run_path", "epoch", "checkpoint", "n_names")
