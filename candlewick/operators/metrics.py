"""Classification, ranking and trading metrics over scored predictions.

Every function takes a predictions DataFrame and the group keys, so many runs,
epochs and splits are measured in one job. Inputs need ``y`` (0/1), a
probability column and, for trading, ``ret`` and an order column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions import sigmoid
from candlewick.operators import series

SHARPE_MIN_STD = 1e-8


def unique_predictions(preds: DataFrame) -> DataFrame:
    """Drop repeated deliveries: rows with one ``pred_id`` are identical."""
    return preds.dropDuplicates(["pred_id"])


def with_probability(preds: DataFrame, logit: str = "logit", out: str = "prob") -> DataFrame:
    """``prob`` = logistic function of the logit (NULL for a NULL logit)."""
    return preds.withColumn(out, sigmoid(F.col(logit)))


def threshold_class(prob, thr) -> Column:
    """Class 1 when ``prob >= thr``; NULL for a NULL probability."""
    prob = F.col(prob) if isinstance(prob, str) else prob
    thr = F.col(thr) if isinstance(thr, str) else F.lit(thr)
    return F.when(prob.isNotNull(), (prob >= thr).cast("int"))


def confusion_counts(df: DataFrame, keys: Sequence[str], y: str = "y",
                     y_pred: str = "y_pred") -> DataFrame:
    """n, tp, fp, fn, tn per group (rows with NULL y or y_pred excluded)."""
    yc, pc = F.col(y), F.col(y_pred)
    valid = df.filter(yc.isNotNull() & pc.isNotNull())
    return valid.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if((yc == 1) & (pc == 1)).alias("tp"),
        F.count_if((yc == 0) & (pc == 1)).alias("fp"),
        F.count_if((yc == 1) & (pc == 0)).alias("fn"),
        F.count_if((yc == 0) & (pc == 0)).alias("tn"))


def rates_from_counts(tp="tp", fp="fp", fn="fn", tn="tn") -> dict[str, Column]:
    """accuracy, balanced accuracy, F1 and MCC from confusion counts.

    Balanced accuracy averages the recalls of the classes present; F1 and MCC
    are 0 on a zero denominator.
    """
    tp, fp, fn, tn = (F.col(c).cast("double") for c in (tp, fp, fn, tn))
    n = tp + fp + fn + tn
    pos, neg = tp + fn, tn + fp
    rec1 = F.when(pos > 0, tp / pos)
    rec0 = F.when(neg > 0, tn / neg)
    bal = (F.when((pos > 0) & (neg > 0), (rec1 + rec0) / 2)
           .when(pos > 0, rec1).when(neg > 0, rec0))
    f1_den = 2 * tp + fp + fn
    mcc_den = (tp + fp) * (tp + fn) * (tn + fp) * (tn + fn)
    return {
        "accuracy": F.when(n > 0, (tp + tn) / n),
        "balanced_accuracy": bal,
        "f1": F.when(f1_den > 0, 2 * tp / f1_den).otherwise(F.lit(0.0)),
        "mcc": F.when(mcc_den > 0, (tp * tn - fp * fn) / F.sqrt(mcc_den)).otherwise(F.lit(0.0)),
    }


def classification_metrics(df: DataFrame, keys: Sequence[str], y: str = "y",
                           y_pred: str = "y_pred") -> DataFrame:
    """Confusion counts and the four rates per group."""
    counts = confusion_counts(df, keys, y, y_pred)
    return counts.withColumns(rates_from_counts())


def roc_auc(df: DataFrame, keys: Sequence[str], score: str = "prob", y: str = "y",
            block_rows: int = series.DEFAULT_BLOCK_ROWS,
            bucket_rows: int = series.DEFAULT_BUCKET_ROWS) -> DataFrame:
    """Exact ROC-AUC per group with ties counted half.

    Rows are reduced to distinct scores with their positive and negative
    counts; the negatives below each score come from a blocked running sum,
    so no group is sorted in a single task.
    """
    keys = list(keys)
    valid = df.filter(F.col(y).isNotNull() & F.col(score).isNotNull())
    per_score = valid.groupBy(*keys, F.col(score).alias("_s")).agg(
        F.count_if(F.col(y) == 1).alias("_pos"), F.count_if(F.col(y) == 0).alias("_neg"))
    numbered = series.number_rows(per_score, keys, ["_s"], pos_col="_p",
                                  rows_per_bucket=bucket_rows)
    cum = series.running_sum(numbered, keys, "_neg", "_neg_upto", pos_col="_p",
                             block_rows=block_rows)
    contrib = F.col("_pos") * (F.col("_neg_upto") - F.col("_neg") + 0.5 * F.col("_neg"))
    return _auc_from_contributions(cum, keys, contrib)


def _auc_from_contributions(df: DataFrame, keys, contrib: Column) -> DataFrame:
    agg = df.groupBy(*keys).agg(F.sum("_pos").alias("positives"),
                                F.sum("_neg").alias("negatives"),
                                F.sum(contrib).alias("_wins"))
    pairs = F.col("positives").cast("double") * F.col("negatives").cast("double")
    return agg.select(*keys, F.col("positives").cast("long"), F.col("negatives").cast("long"),
                      F.when(pairs > 0, F.col("_wins") / pairs).alias("auc"))


# Score quantiles that cut the approximate AUC's cells.
APPROX_AUC_CELLS = 500


def approx_roc_auc(df: DataFrame, keys: Sequence[str], score: str = "prob", y: str = "y",
                   cells: int = APPROX_AUC_CELLS) -> DataFrame:
    """ROC-AUC from counts between score quantiles, wherever the scores lie.

    A group's scores are cut at its own quantiles, and each cut value is a cell
    by itself, so a frequent score never shares one. Only pairs within an open
    cell are taken as ties. The more frequent class has at most ``2 / cells`` of
    its rows in such a cell (and as much again by the sketch's rank error), so
    the AUC is off by ``2 / cells`` at most.
    """
    keys = list(keys)
    valid = df.filter(F.col(y).isNotNull() & F.col(score).isNotNull())
    cuts = valid.groupBy(*keys).agg(F.array_distinct(F.percentile_approx(
        score, [k / cells for k in range(cells + 1)], 4 * cells)).alias("_cuts"))
    below_score = F.size(F.filter("_cuts", lambda cut: cut < F.col(score)))
    cell = 2 * below_score + F.array_contains("_cuts", F.col(score)).cast("int")
    per_cell = valid.join(cuts, keys).groupBy(*keys, cell.alias("_c")).agg(
        F.count_if(F.col(y) == 1).alias("_pos"), F.count_if(F.col(y) == 0).alias("_neg"))
    w = Window.partitionBy(*keys).orderBy("_c").rowsBetween(Window.unboundedPreceding, -1)
    below = F.coalesce(F.sum("_neg").over(w), F.lit(0))
    contrib = F.col("_pos") * (below + 0.5 * F.col("_neg"))
    return _auc_from_contributions(per_cell.withColumn("_contrib", contrib), keys,
                                   F.col("_contrib"))


def safe_metrics(df: DataFrame, keys: Sequence[str], groups: DataFrame, thr=0.5,
                 score: str = "prob", y: str = "y", auc: DataFrame | None = None) -> DataFrame:
    """Metrics that degrade gracefully, for every group listed in ``groups``.

    No valid rows: all NULL. One class: accuracy only. Otherwise accuracy,
    balanced accuracy, F1, MCC and ROC-AUC. ``thr`` is a number or a column
    of ``df``.
    """
    keys = list(keys)
    valid = df.filter(F.col(y).isNotNull() & F.col(score).isNotNull())
    scored = valid.withColumn("_pred", threshold_class(score, thr))
    counts = confusion_counts(scored, keys, y, "_pred").withColumns(rates_from_counts())
    if auc is None:
        auc = roc_auc(valid, keys, score=score, y=y)
    out = groups.select(*keys).distinct().join(counts, keys, "left").join(
        auc.select(*keys, "auc"), keys, "left")
    n = F.coalesce(F.col("n"), F.lit(0)).cast("long")
    both = ((F.col("tp") + F.col("fn")) > 0) & ((F.col("tn") + F.col("fp")) > 0)
    return out.select(
        *keys, n.alias("n"),
        F.when(n > 0, F.col("accuracy")).alias("acc"),
        F.when(both, F.col("balanced_accuracy")).alias("bal"),
        F.when(both, F.col("f1")).alias("f1"),
        F.when(both, F.col("mcc")).alias("mcc"),
        F.when(both, F.col("auc")).alias("roc"))


def long_short_pnl(df: DataFrame, keys: Sequence[str], order: Sequence[str], thr=0.5,
                   cost="cost", prob: str = "prob", ret: str = "ret",
                   block_rows: int = series.DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Position (+1 when ``prob >= thr``, else -1) and its profit after costs.

    Rows with a NULL probability or return are left out. ``pnl = position*ret
    - |position - previous position| * cost``, the first previous position
    being 0: entry pays one cost, a flip pays two.
    """
    keys = list(keys)
    thr_c = F.col(thr) if isinstance(thr, str) else F.lit(thr)
    cost_c = F.col(cost) if isinstance(cost, str) else F.lit(cost)
    valid = df.filter(F.col(prob).isNotNull() & F.col(ret).isNotNull())
    positioned = valid.withColumn(
        "position", F.when(F.col(prob) >= thr_c, F.lit(1)).otherwise(F.lit(-1)))
    numbered = series.number_rows(positioned, keys, list(order), pos_col="_tpos")
    halo = series.with_halo(numbered, pos_col="_tpos", before=1, block_rows=block_rows)
    w = series.block_window(keys, "_tpos")
    prev = F.lag("position", 1, 0).over(w)
    first = F.col("_tpos") == 0
    change = F.abs(F.col("position") - F.when(first, F.lit(0)).otherwise(prev))
    pnl = F.col("position") * F.col(ret) - change * cost_c
    return series.core_rows(halo.withColumn("pnl", pnl)).drop("_tpos")


def trade_statistics(pnl_rows: DataFrame, keys: Sequence[str], ret: str = "ret") -> DataFrame:
    """Mean, population deviation, Sharpe (NULL when the deviation is at most
    1e-8) and hit rate (sign of the return equals the position) per group."""
    hit = (F.signum(F.col(ret)) == F.col("position")).cast("double")
    agg = pnl_rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.avg("pnl").alias("mean"),
        F.stddev_pop("pnl").alias("std"), F.avg(hit).alias("hit_rate"))
    sharpe = F.when(F.col("std") > SHARPE_MIN_STD, F.col("mean") / F.col("std"))
    return agg.select(*keys, "n", "mean", "std", sharpe.alias("sharpe"), "hit_rate")
