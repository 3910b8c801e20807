"""Evaluation jobs over scored predictions, each a function of
``(spark, data_folder)``.

``data_folder`` holds ``predictions``, ``runs`` and ``training_log`` (and,
for the price reports, the bar tables). Predictions delivered twice count
once; probabilities are the logistic function of the logit.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.operators import calibration, losses, metrics, thresholds
from candlewick.operators.equity import equity_curve
from candlewick.operators.smoothing import centred_smooth
from candlewick.plans.ingest import bars_from_folder
from candlewick.session import fresh_dir, materialize, read_partitioned, read_table
from candlewick.sources.sinks import write_prediction_logs

log = logging.getLogger(__name__)

GROUP = ["run_id", "epoch", "split"]
RUN_SETTINGS = ["run_id", "loss_kind", "focal_alpha", "focal_gamma", "smoothing", "cost",
                "calibrate", "threshold_metric", "use_pos_weight", "study_id"]


def prepare_predictions(preds: DataFrame) -> DataFrame:
    """Unique predictions with their probability, written once and read back."""
    cols = preds.select("pred_id", "run_id", "epoch", "split", "asset", "ts", "logit", "y",
                        "ret")
    return materialize(metrics.with_probability(metrics.unique_predictions(cols)),
                       "predictions")


def predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Unique predictions with their probability."""
    return prepare_predictions(read_table(spark, folder, "predictions"))


def runs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "runs").select(*RUN_SETTINGS)


def threshold_predictions(spark: SparkSession, folder: str, thr: float = 0.5) -> DataFrame:
    """Class of every scored row at threshold ``thr``."""
    return predictions(spark, folder).select(
        "pred_id", "run_id", "epoch", "split", "ts", "prob",
        metrics.threshold_class("prob", thr).alias("y_pred"))


def _labelled(spark, folder) -> DataFrame:
    return predictions(spark, folder).filter(F.col("logit").isNotNull() & F.col("y").isNotNull())


def classification_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Confusion counts and rates per run, epoch and split at 0.5."""
    rows = _labelled(spark, folder).withColumn("y_pred", metrics.threshold_class("prob", 0.5))
    return metrics.classification_metrics(rows, GROUP).select(
        *GROUP, "n", "tp", "fp", "fn", "tn", "accuracy", "balanced_accuracy", "f1", "mcc")


def roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Exact ROC-AUC per run, epoch and split."""
    return metrics.roc_auc(_labelled(spark, folder), GROUP)


def approx_roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Lattice ROC-AUC per run, epoch and split for very large prediction sets."""
    return metrics.approx_roc_auc(_labelled(spark, folder), GROUP)


def safe_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Gracefully degrading metrics for every run, epoch and split present."""
    preds = predictions(spark, folder)
    rows = preds.filter(F.col("logit").isNotNull() & F.col("y").isNotNull())
    return metrics.safe_metrics(rows, GROUP, preds.select(*GROUP), thr=0.5)


def _with_cost(spark, folder, preds: DataFrame) -> DataFrame:
    return preds.join(runs(spark, folder).select("run_id", "cost"), "run_id")


def long_short_pnl(spark: SparkSession, folder: str) -> DataFrame:
    """Long-short position and profit after costs per scored row, in time order."""
    rows = _with_cost(spark, folder, predictions(spark, folder).filter(
        F.col("logit").isNotNull()))
    pnl = metrics.long_short_pnl(rows, GROUP, ["ts", "pred_id"], thr=0.5)
    return pnl.select("pred_id", "run_id", "epoch", "split", "ts", "position", "pnl")


def trade_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Mean, deviation, Sharpe and hit rate of the long-short profit."""
    rows = _with_cost(spark, folder, predictions(spark, folder).filter(
        F.col("logit").isNotNull()))
    pnl = metrics.long_short_pnl(rows, GROUP, ["ts", "pred_id"], thr=0.5)
    return metrics.trade_statistics(pnl, GROUP)


def long_flat_pnl(spark: SparkSession, folder: str) -> DataFrame:
    """Exported long-or-flat signal at 0.5 and its cost-free profit."""
    rows = predictions(spark, folder).filter(F.col("logit").isNotNull())
    long_signal = (F.col("prob") >= 0.5).cast("int")
    log_return = F.coalesce(F.col("ret"), F.lit(0.0))
    return rows.select("pred_id", "run_id", "ts", long_signal.alias("long_signal"),
                       log_return.alias("log_return"),
                       (long_signal * log_return).alias("pnl_signal"))


def epoch_losses(spark: SparkSession, folder: str, pos_weight: float = 1.0) -> DataFrame:
    """Weighted, smoothed, focal and training loss per run, epoch and split."""
    rows = predictions(spark, folder).join(runs(spark, folder), "run_id")
    return losses.epoch_losses(rows, GROUP, pos_weight=pos_weight).select(
        *GROUP, "n", "bce", "smoothed", "focal", "loss")


def _test_epochs(preds: DataFrame) -> DataFrame:
    return (preds.filter(F.col("split") == "test").groupBy("run_id")
            .agg(F.max("epoch").alias("test_epoch")))


def best_epoch_by_val_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Best epoch per run by validation loss with the minimum-improvement rule."""
    preds = predictions(spark, folder)
    rows = preds.filter(F.col("split") == "val").join(runs(spark, folder), "run_id")
    val = losses.epoch_losses(rows, GROUP, pos_weight=1.0)
    best = losses.best_epoch(val)
    return best.join(_test_epochs(preds), "run_id", "left").select(
        "run_id", F.col("best_epoch").cast("int"), "best_loss", "epochs_seen",
        F.col("test_epoch").cast("int"))


def chosen_epoch(preds: DataFrame) -> DataFrame:
    """Per run, the epoch of its test rows, else its largest epoch."""
    latest = preds.groupBy("run_id").agg(F.max("epoch").alias("_last"))
    return (latest.join(_test_epochs(preds), "run_id", "left")
            .select("run_id", F.coalesce("test_epoch", "_last").alias("chosen_epoch")))


def _chosen_rows(preds: DataFrame) -> DataFrame:
    chosen = chosen_epoch(preds)
    return (preds.join(chosen, "run_id")
            .filter((F.col("epoch") == F.col("chosen_epoch"))
                    & F.col("split").isin("val", "test") & F.col("logit").isNotNull())
            .drop("chosen_epoch"))


def calibration_knots(preds: DataFrame) -> DataFrame:
    """Isotonic knots per run from its chosen epoch's validation rows."""
    points = _chosen_rows(preds).filter((F.col("split") == "val") & F.col("y").isNotNull())
    return calibration.isotonic_knots(points, ["run_id"], x="prob", y="y")


def calibration_map(spark: SparkSession, folder: str) -> DataFrame:
    """Per run, the non-decreasing map from validation probability to label."""
    return calibration_knots(predictions(spark, folder)).select(
        "run_id", "prob", "weight", "value")


def calibrated(preds: DataFrame, run_table: DataFrame) -> DataFrame:
    """Chosen-epoch validation and test rows with ``prob_cal``."""
    rows = _chosen_rows(preds).join(run_table.select("run_id", "calibrate"), "run_id")
    knots = calibration_knots(preds).join(
        run_table.filter("calibrate").select("run_id"), "run_id")
    knots = materialize(knots, "calibration-knots")
    mapped = calibration.apply_isotonic(rows, knots, ["run_id"], row_key="pred_id",
                                        x="prob", out="_mapped")
    return materialize(mapped.withColumn("prob_cal", F.coalesce("_mapped", "prob"))
                       .drop("_mapped"), "calibrated")


def calibrate_probs(spark: SparkSession, folder: str) -> DataFrame:
    """Calibrated validation and test probabilities of each run."""
    out = calibrated(predictions(spark, folder), runs(spark, folder))
    return out.select("pred_id", "run_id", "split", "ts", "prob", "prob_cal")


def _sweep_inputs(spark, folder):
    return _sweep_inputs_from(predictions(spark, folder), runs(spark, folder))


def _sweep_inputs_from(preds: DataFrame, run_table: DataFrame):
    cal = calibrated(preds, run_table)
    val = cal.filter(F.col("split") == "val")
    return run_table, cal, val


def threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Score of each of the 91 candidate thresholds per run."""
    run_table, _cal, val = _sweep_inputs(spark, folder)
    return thresholds.threshold_sweep(val, run_table, prob="prob_cal")


def select_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """Decision threshold per run, with the 0.5 fallbacks."""
    run_table, _cal, val = _sweep_inputs(spark, folder)
    sweep = thresholds.threshold_sweep(val, run_table, prob="prob_cal")
    return thresholds.select_threshold(sweep, val)


def evaluation_table(spark: SparkSession, folder: str) -> DataFrame:
    """The evaluation report per run with test rows (lazy)."""
    return evaluation_from(predictions(spark, folder), runs(spark, folder))


def evaluation_from(preds: DataFrame, run_table: DataFrame, cal: DataFrame | None = None) -> DataFrame:
    """The evaluation report from prepared predictions and run settings; ``cal``
    are the same predictions as :func:`calibrated` gives them, if at hand."""
    cal = calibrated(preds, run_table) if cal is None else cal
    val = cal.filter(F.col("split") == "val")
    sweep = thresholds.threshold_sweep(val, run_table, prob="prob_cal")
    chosen = thresholds.select_threshold(sweep, val).select("run_id", "thr")
    test = (cal.filter((F.col("split") == "test") & F.col("y").isNotNull())
            .join(chosen, "run_id", "left")
            .withColumn("thr", F.coalesce("thr", F.lit(thresholds.FALLBACK_THRESHOLD))))
    test_groups = cal.filter(F.col("split") == "test").select("run_id").distinct()
    safe = metrics.safe_metrics(test, ["run_id"], test_groups, thr="thr", score="prob_cal")
    test_loss_rows = (preds.filter(F.col("split") == "test")
                      .join(_test_epochs(preds), "run_id")
                      .filter(F.col("epoch") == F.col("test_epoch"))
                      .join(run_table, "run_id"))
    loss = losses.epoch_losses(test_loss_rows, ["run_id"], pos_weight=1.0).select(
        "run_id", "loss")
    traded = metrics.long_short_pnl(test.join(run_table.select("run_id", "cost"), "run_id"),
                                    ["run_id"], ["ts", "pred_id"], thr="thr", prob="prob_cal")
    stats = metrics.trade_statistics(traded, ["run_id"]).select(
        "run_id", "sharpe", F.col("mean").alias("pnl_mean"))
    return (test_groups.join(_test_epochs(preds), "run_id")
            .join(chosen, "run_id", "left")
            .join(safe, "run_id", "left").join(loss, "run_id", "left")
            .join(stats, "run_id", "left")
            .select("run_id", F.col("test_epoch").cast("int"),
                    F.coalesce("n", F.lit(0)).cast("long").alias("n_test"),
                    F.coalesce("thr", F.lit(thresholds.FALLBACK_THRESHOLD)).alias("thr"),
                    "acc", "bal", "f1", "mcc", "roc", "loss", "sharpe", "pnl_mean"))


def run_evaluation_job(spark: SparkSession, folder: str, out_dir: str) -> dict:
    """Write the report table (one row per run with test rows) and report the
    runs without test rows instead of failing."""
    path = f"{out_dir}/evaluation_report"
    evaluation_table(spark, folder).write.mode("overwrite").parquet(path)
    preds = predictions(spark, folder)
    without = (runs(spark, folder).select("run_id")
               .join(preds.filter(F.col("split") == "test").select("run_id").distinct(),
                     "run_id", "left_anti").orderBy("run_id").collect())
    missing = [r["run_id"] for r in without]
    if missing:
        log.warning("runs without test predictions: %s", missing)
    return {"evaluation_report": path, "runs_without_test": missing}


def evaluation_report(spark: SparkSession, folder: str) -> DataFrame:
    """Run the evaluation job into a fresh shared folder and return the report."""
    result = run_evaluation_job(spark, folder, fresh_dir(spark, "evaluation"))
    return spark.read.parquet(result["evaluation_report"])


def dedup_training_log(spark: SparkSession, folder: str) -> DataFrame:
    """Per run and epoch, the latest training-log line; counts of re-logs."""
    logs = read_table(spark, folder, "training_log").select(
        "log_id", "run_id", "epoch", "train_loss", "lr", "logged_at")
    latest = logs.groupBy("run_id", "epoch").agg(
        F.max_by(F.struct("train_loss", "lr", "logged_at"),
                 F.struct("logged_at", "log_id")).alias("_v"),
        (F.count(F.lit(1)) - 1).alias("relogged"))
    last = logs.groupBy("run_id").agg(F.max("epoch").alias("last_epoch"))
    return latest.join(last, "run_id").select(
        "run_id", "epoch", "_v.train_loss", "_v.lr", "_v.logged_at",
        F.col("relogged").cast("long"), F.col("last_epoch").cast("int"))


HISTORY_METRICS = ["train_loss", "val_loss", "val_acc", "val_bal", "val_f1", "val_mcc",
                   "val_roc"]


def history_table(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Per run, epoch and metric: the value and its centred smoothing."""
    preds = predictions(spark, folder)
    val = preds.filter(F.col("split") == "val")
    train = dedup_training_log(spark, folder).select("run_id", "epoch", "train_loss")
    val_loss = losses.epoch_losses(val.join(runs(spark, folder), "run_id"),
                                   ["run_id", "epoch"], pos_weight=1.0).select(
        "run_id", "epoch", F.col("loss").alias("val_loss"))
    safe = metrics.safe_metrics(
        val.filter(F.col("logit").isNotNull() & F.col("y").isNotNull()),
        ["run_id", "epoch"], val.select("run_id", "epoch"), thr=0.5).select(
        "run_id", "epoch", F.col("acc").alias("val_acc"), F.col("bal").alias("val_bal"),
        F.col("f1").alias("val_f1"), F.col("mcc").alias("val_mcc"),
        F.col("roc").alias("val_roc"))
    epochs = train.select("run_id", "epoch").unionByName(val.select("run_id", "epoch")).distinct()
    wide = (epochs.join(train, ["run_id", "epoch"], "left")
            .join(val_loss, ["run_id", "epoch"], "left")
            .join(safe, ["run_id", "epoch"], "left"))
    long = wide.select("run_id", "epoch", F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
        for m in HISTORY_METRICS])).alias("m")).select(
        "run_id", F.col("epoch").cast("int"), "m.metric", "m.value")
    return centred_smooth(long, ["run_id", "metric"], ["epoch"], "value", "smoothed", k=k)


def metric_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write the history table partitioned by run and return it."""
    path = f"{fresh_dir(spark, 'history')}/metric_history"
    (history_table(spark, folder).write.mode("overwrite")
     .partitionBy("run_id").parquet(path))
    return read_partitioned(spark, path, run_id="bigint").select("run_id", "epoch", "metric", "value", "smoothed")


def _test_report_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Calibrated test rows with the run's chosen threshold."""
    run_table, cal, val = _sweep_inputs(spark, folder)
    sweep = thresholds.threshold_sweep(val, run_table, prob="prob_cal")
    chosen = thresholds.select_threshold(sweep, val).select("run_id", "thr")
    return (cal.filter(F.col("split") == "test").join(chosen, "run_id", "left")
            .withColumn("thr", F.coalesce("thr", F.lit(thresholds.FALLBACK_THRESHOLD))))


def strategy_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Each run's test predictions played at its tuned threshold, bar by bar."""
    rows = materialize(_test_report_rows(spark, folder).filter(F.col("y").isNotNull())
                       .join(runs(spark, folder).select("run_id", "cost"), "run_id"), "test-rows")
    trades = materialize(metrics.long_short_pnl(rows, ["run_id"], ["ts", "pred_id"], thr="thr", prob="prob_cal"),
                         "trades")
    return equity_curve(trades, ["run_id"], ["ts", "pred_id"]).select(
        "pred_id", "run_id", "ts", "position", "pnl", "equity", "hold", "drawdown", "changes")


def threshold_from_candidates(spark: SparkSession, folder: str,
                              candidates: Sequence[float] | None = None) -> DataFrame:
    """Decision threshold per run among the caller's candidates, by default
    among all that make a difference."""
    run_table, _cal, val = _sweep_inputs(spark, folder)
    return thresholds.best_candidate(val, run_table, candidates)


def _with_target_close(spark: SparkSession, folder: str, rows: DataFrame) -> DataFrame:
    bars = bars_from_folder(spark, folder).select(
        "asset", "ts", F.col("close").alias("target_close"))
    return rows.join(bars, ["asset", "ts"], "left")


def price_signal_overlay(spark: SparkSession, folder: str, k: int = 7) -> DataFrame:
    """Table behind the test price chart of every run."""
    rows = _with_target_close(spark, folder, _test_report_rows(spark, folder))
    counts = rows.groupBy("run_id").agg(F.count(F.lit(1)).alias("_rows"),
                                        F.min("target_close").alias("min_close"),
                                        F.max("target_close").alias("max_close"))
    smooth = centred_smooth(rows, ["run_id"], ["ts", "pred_id"], "target_close",
                            "_smooth", k=k)
    return smooth.join(counts, "run_id").select(
        "run_id", "ts", F.col("target_close").alias("close"),
        F.when(F.col("_rows") < k, F.col("target_close")).otherwise(F.col("_smooth"))
        .alias("close_smooth"),
        "min_close", "max_close", (F.col("prob_cal") >= F.col("thr")).alias("marker"))


def prediction_log(spark: SparkSession, folder: str) -> DataFrame:
    """Test prediction log rows of every run (lazy)."""
    rows = _with_target_close(spark, folder, _test_report_rows(spark, folder))
    log_return = F.coalesce(F.col("ret"), F.lit(0.0))
    long_signal = (F.col("prob_cal") >= 0.5).cast("int")
    return rows.select(
        "run_id", "asset", F.col("ts").alias("timestamp"), "target_close",
        F.col("y").alias("y_true"), (F.col("prob_cal") >= F.col("thr")).cast("int").alias("y_pred"),
        F.col("prob_cal").alias("prob"), log_return.alias("log_return"),
        long_signal.alias("long_signal"), (long_signal * log_return).alias("pnl_signal"))


def export_prediction_log(spark: SparkSession, folder: str) -> DataFrame:
    """Write one CSV per run into a fresh shared folder and return the rows."""
    rows = materialize(prediction_log(spark, folder), "prediction-log")
    write_prediction_logs(rows, f"{fresh_dir(spark, 'prediction-logs')}")
    return rows.drop("asset")
