"""Training losses as column expressions, averaged over rows per group.

For a logit ``z`` and label ``y``: ``L(y) = w*y*sp(-z) + (1-y)*sp(z)`` with
``sp`` the overflow-free softplus and ``w`` the positive-class weight.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.functions import sigmoid, softplus

FOCAL_EPS = 1e-6
MIN_IMPROVEMENT = 1e-4


def _c(v) -> Column:
    if isinstance(v, Column):
        return v
    return F.col(v) if isinstance(v, str) else F.lit(v)


def weighted_log_loss(z, y, pos_weight=1.0) -> Column:
    """Per-row class-weighted binary cross-entropy on logits."""
    z, y, w = _c(z), _c(y).cast("double"), _c(pos_weight)
    return w * y * softplus(-z) + (F.lit(1.0) - y) * softplus(z)


def smoothed_log_loss(z, y, smoothing, pos_weight=1.0) -> Column:
    """:func:`weighted_log_loss` with the label moved towards 1/2."""
    e = _c(smoothing)
    y_s = _c(y).cast("double") * (F.lit(1.0) - e) + e / 2
    return weighted_log_loss(z, y_s, pos_weight)


def focal_loss(z, y, alpha, gamma, pos_weight=1.0, eps: float = FOCAL_EPS) -> Column:
    """Per-row focal loss: ``a_t * (1 - p_t)^gamma * L(y)``."""
    z, yc = _c(z), _c(y).cast("double")
    p = sigmoid(z)
    p_t = F.when(yc == 1, p).otherwise(F.lit(1.0) - p)
    p_t = F.least(F.greatest(p_t, F.lit(eps)), F.lit(1.0 - eps))
    a_t = F.when(yc == 1, _c(alpha)).otherwise(F.lit(1.0) - _c(alpha))
    return a_t * F.pow(F.lit(1.0) - p_t, _c(gamma)) * weighted_log_loss(z, yc, pos_weight)


def epoch_losses(preds: DataFrame, keys: Sequence[str], pos_weight=1.0) -> DataFrame:
    """Mean bce, smoothed and focal loss per group, plus ``loss`` chosen by
    ``loss_kind``. ``preds`` carries ``logit``, ``y`` and the run settings
    ``smoothing``, ``focal_alpha``, ``focal_gamma`` and ``loss_kind``."""
    valid = preds.filter(F.col("logit").isNotNull() & F.col("y").isNotNull())
    z, y = F.col("logit"), F.col("y")
    agg = valid.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(weighted_log_loss(z, y, pos_weight)).alias("bce"),
        F.avg(smoothed_log_loss(z, y, F.col("smoothing"), pos_weight)).alias("smoothed"),
        F.avg(focal_loss(z, y, F.col("focal_alpha"), F.col("focal_gamma"), pos_weight))
        .alias("focal"),
        F.first("loss_kind").alias("_kind"))
    loss = (F.when(F.col("_kind") == "focal", F.col("focal"))
            .when(F.col("_kind") == "smoothed_bce", F.col("smoothed"))
            .otherwise(F.col("bce")))
    return agg.withColumn("loss", loss).drop("_kind")


def best_epoch(val_losses: DataFrame, key: str = "run_id", epoch: str = "epoch",
               loss: str = "loss", min_improvement: float = MIN_IMPROVEMENT) -> DataFrame:
    """Walk epochs in order; an epoch improves when its loss is finite and
    below ``best - min_improvement``. The last improving epoch wins, else the
    last epoch. Returns ``best_epoch``, ``best_loss`` and ``epochs_seen``."""
    entries = F.array_sort(F.collect_list(F.struct(F.col(epoch).alias("e"),
                                                   F.col(loss).alias("l"))))
    per_run = val_losses.groupBy(key).agg(entries.alias("_hist"))
    init = F.struct(F.lit(float("inf")).alias("best"), F.lit(None).cast("int").alias("ep"),
                    F.lit(None).cast("double").alias("bl"))

    def step(acc, e):
        finite = e["l"].isNotNull() & ~F.isnan(e["l"]) & (F.abs(e["l"]) < F.lit(float("inf")))
        better = finite & (e["l"] < acc["best"] - F.lit(min_improvement))
        return F.when(better, F.struct(e["l"].alias("best"), e["e"].alias("ep"),
                                       e["l"].alias("bl"))).otherwise(acc)

    walked = F.aggregate("_hist", init, step)
    last = F.element_at("_hist", -1)
    return per_run.select(
        key,
        F.coalesce(walked["ep"], last["e"]).alias("best_epoch"),
        F.when(walked["ep"].isNotNull(), walked["bl"]).otherwise(last["l"]).alias("best_loss"),
        F.size("_hist").cast("long").alias("epochs_seen"))
