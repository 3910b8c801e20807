"""Settling stored predictions against today's bars.

A prediction is stored before its outcome is known, and revised bars can change
outcomes that were known. Settling looks each outcome up anew.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.operators import metrics, series
from candlewick.plans.panel import StudyPanel
from candlewick.session import fresh_dir, materialize, read_table

log = logging.getLogger(__name__)

TOLERANCE = 1e-6


def next_returns(returns: DataFrame) -> DataFrame:
    """``(asset, ts, ret_now)``: the one-bar return of the bar after each bar of the same asset."""
    numbered = series.with_halo(series.number_rows(returns.select("asset", "ts", "ret1"), ["asset"], ["ts"]), after=1)
    following = F.lead("ret1").over(series.block_window(["asset"]))
    return series.core_rows(numbered.withColumn("ret_now", following)).select("asset", "ts", "ret_now")


def settle(preds: DataFrame, outcomes: DataFrame, margins: DataFrame) -> DataFrame:
    """Each prediction once, with ``ret_now``, ``y_now`` and ``state``.

    ``outcomes`` are today's (asset, ts, ret_now), ``margins`` each run's
    neutral margin (run_id, margin_tau). ``state`` is ``open`` without an
    outcome, ``filled`` where none was recorded, ``changed`` where the recorded
    return differs, else ``same``. Neutral moves have no label.
    """
    now, tau, then = F.col("ret_now"), F.col("margin_tau"), F.col("ret")
    label = F.when(tau > 0, F.when(now > tau, 1).when(now < -tau, 0)).when(tau.isNotNull() & now.isNotNull(), (now > 0).cast("int"))
    state = (F.when(now.isNull(), "open").when(then.isNull() | F.isnan(then), "filled")
             .when(F.abs(then - now) > TOLERANCE, "changed").otherwise("same"))
    return (metrics.unique_predictions(preds).join(outcomes, ["asset", "ts"], "left").join(margins, "run_id", "left")
            .withColumns({"y_now": label.cast("int"), "state": state}).drop("margin_tau"))


def write_settled(spark: SparkSession, folder: str, out_dir: str) -> dict:
    """Write the settled predictions, ready for the evaluation jobs, and what changed; log the rows per run and state.

    Open predictions keep their recorded label and return.
    """
    paths = {name: f"{out_dir}/{name}" for name in ("predictions", "changes", "counts")}
    ctx, preds = StudyPanel(spark, folder), read_table(spark, folder, "predictions")
    margins = read_table(spark, folder, "runs").select("run_id", "study_id").join(ctx.studies.select("study_id", "margin_tau"), "study_id")
    settled = materialize(settle(preds, next_returns(ctx.returns), margins.select("run_id", "margin_tau")), "settled")
    still_open = F.col("state") == "open"
    settled.withColumns({"y": F.when(still_open, F.col("y")).otherwise(F.col("y_now")),
                         "ret": F.when(still_open, F.col("ret")).otherwise(F.col("ret_now"))}).select(preds.columns).write.parquet(paths["predictions"])
    settled.select("pred_id", "run_id", "asset", "ts", "ret_now", "y_now", "state").write.parquet(paths["changes"])
    settled.groupBy("run_id", "state").count().write.parquet(paths["counts"])
    for row in spark.read.parquet(paths["counts"]).groupBy("state").agg(F.sum("count").alias("n"), F.count(F.lit(1)).alias("runs")).collect():
        log.info("%s predictions of %s runs are %s", row["n"], row["runs"], row["state"])
    return paths


def settle_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored prediction with its outcome by today's bars."""
    return spark.read.parquet(write_settled(spark, folder, fresh_dir(spark, "settlement"))["changes"])
