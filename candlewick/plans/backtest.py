"""Walk-forward backtest: judge each year by a model that knows earlier years only.

For every study and test year, the year before is the validation year and all
years before that are training years. Scaler, volatility-regime cuts and model
come from the training years, calibration and threshold from the validation
year. Such a pair of study and test year is called a fold here. All folds are
scaled, fitted and evaluated together; a fold's id stands in the ``study_id``
column of the operators that it goes through.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candlewick.operators import fitting, panel
from candlewick.operators import samples as S
from candlewick.plans import evaluation
from candlewick.plans.comparison import log_loss_settings
from candlewick.plans.samples import SampleBuilder
from candlewick.session import fresh_dir, materialize

log = logging.getLogger(__name__)

COST = 0.0005
REGIMES = ("low", "mid", "high")


def yearly_folds(ends: DataFrame) -> DataFrame:
    """Per study and year with a window end: window ends of the test, validation and training years, and their classes."""
    years = materialize(ends.groupBy("study_id", F.year("ts").alias("year")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("y_up").alias("ups")), "years")
    earlier = years.select("study_id", F.col("year").alias("before"), F.col("n").alias("m"), F.col("ups").alias("u"))
    val, train = F.col("before") == F.col("year") - 1, F.col("before") < F.col("year") - 1
    total = lambda when, column: F.coalesce(F.sum(F.when(when, F.col(column))), F.lit(0))
    folds = years.join(earlier, "study_id").groupBy("study_id", F.col("year").alias("test_year"), F.col("n").alias("n_test"), (F.col("ups") / F.col("n")).alias("pos_rate")).agg(
        total(val, "m").alias("n_val"), total(train, "m").alias("n_train"), total(train, "u").alias("train_ups"))
    sound = (F.col("n_val") > 0) & (F.col("train_ups") > 0) & (F.col("train_ups") < F.col("n_train"))
    return folds.withColumn("sound", sound).withColumn("fold", F.col("study_id") * 10_000 + F.col("test_year"))


def in_folds(rows: DataFrame, folds: DataFrame) -> DataFrame:
    """Each row once for every fold that may know it, with its ``split``; ``study_id`` becomes the fold's id.

    A row serves its own year's test, the next year's validation and all later trainings.
    """
    age = F.col("test_year") - F.year("ts")
    split = F.when(age == 0, "test").when(age == 1, "val").otherwise("train")
    known = rows.join(folds.select("study_id", "fold", "test_year"), "study_id").filter(age >= 0)
    return known.withColumn("split", split).drop("study_id", "test_year").withColumnRenamed("fold", "study_id")


def fold_rows(builder: SampleBuilder, folds: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Every fold's sample rows with volatility regimes cut by its training years, and the names of their features."""
    volatility = in_folds(builder.volatility, folds)
    cuts = materialize(panel.regime_cutoffs(volatility.filter("split = 'train'")), "fold-cuts")
    regimes = panel.volatility_regime(volatility.drop("split"), cuts)
    targets = folds.join(builder.studies.select("study_id", "target"), "study_id").select(F.col("fold").alias("study_id"), "target")
    name = lambda kind: F.concat("target", F.lit(f"_regime_{kind}"))
    flags = F.map_from_arrays(F.array(*map(name, REGIMES)), F.array(*[F.col(f"regime_{kind}") for kind in REGIMES]))
    own = regimes.join(targets, "study_id").select("study_id", "ts", flags.alias("flags"))
    rows = in_folds(builder.axis_rows, folds).join(own, ["study_id", "ts"], "left")
    others = F.map_filter("features", lambda key, _: ~F.array_contains(F.map_keys("flags"), key))
    rows = rows.withColumn("features", F.when(F.col("flags").isNull(), F.col("features")).otherwise(F.map_concat(others, "flags"))).drop("flags")
    names = builder.names.join(folds.select("study_id", "fold"), "study_id").select(F.col("fold").alias("study_id"), "idx", "feature")
    return materialize(rows, "fold-rows"), names


def scaled_folds(rows: DataFrame, names: DataFrame) -> DataFrame:
    """Rows scaled by their fold's training years, with the features that have a value there."""
    scaler = materialize(S.robust_scaler(rows.filter("split = 'train'"), names), "fold-scaler")
    place = F.row_number().over(Window.partitionBy("study_id").orderBy("idx")) - 1
    known = names.join(scaler.filter("n > 0").select("study_id", "feature"), ["study_id", "feature"]).withColumn("idx", place)
    return S.scale_rows(rows, S.scaler_arrays(scaler, known))


def write_backtest(builder: SampleBuilder, out_dir: str, kind: str = "linear", cost: float = COST) -> dict:
    """Write the yearly results and the scored test windows (time, label, return, calibrated probability)."""
    paths = {name: f"{out_dir}/{name}" for name in ("report", "test_windows")}
    folds = materialize(yearly_folds(builder.ends), "folds")
    sound = folds.filter("sound")
    rows, names = fold_rows(builder, sound)
    windows = sound.join(builder.studies.select("study_id", "window"), "study_id").select(F.col("fold").alias("study_id"), "window")
    ends = F.when(F.col("y_up").isNotNull(), F.col("split"))
    examples = scaled_folds(rows, names).join(windows, "study_id").select(
        F.col("study_id").cast("string").alias("group"), "pos", ends.alias("split"), "ts", "x", F.col("y_up").alias("y"),
        F.col("logret_next").alias("ret"), "window")
    blocks = fitting.series_blocks(examples)
    fits = sound.select(F.col("fold").cast("string").alias("fit"), F.col("fold").cast("string").alias("group"), F.lit(kind).alias("kind"),
                        F.array().cast("array<int>").alias("dropped"), log_loss_settings().alias("settings"))
    held_out = blocks.filter("split <> 'train'")
    scored = fitting.score_models(held_out, fitting.fit_models(blocks, fits)).select(
        F.concat_ws("/", "fit", F.unix_micros("ts")).alias("pred_id"), F.col("fit").cast("long").alias("run_id"), F.lit(1).alias("epoch"),
        "split", F.lit(None).cast("string").alias("asset"), "ts", "logit", "y", "ret")
    settings = log_loss_settings()
    runs = sound.select(F.col("fold").alias("run_id"), *[settings[c].alias(c) for c in ("loss_kind", "focal_alpha", "focal_gamma", "smoothing")],
                        F.lit(cost).alias("cost"), F.lit(True).alias("calibrate"), F.lit("balanced_accuracy").alias("threshold_metric"),
                        F.lit(False).alias("use_pos_weight"), "study_id")
    preds = evaluation.prepare_predictions(scored)
    cal = evaluation.calibrated(preds, runs)
    report = evaluation.evaluation_from(preds, runs, cal).drop("n_test", "loss", "test_epoch").withColumnRenamed("run_id", "fold")
    folds.join(report, "fold", "left").select(
        "study_id", "test_year", *[F.col(c).cast("long").alias(c) for c in ("n_train", "n_val", "n_test")],
        "pos_rate", "thr", "acc", "bal", "f1", "mcc", "roc", "sharpe", "pnl_mean").write.parquet(paths["report"])
    cal.filter("split = 'test'").join(runs.select("run_id", "study_id"), "run_id").select(
        "study_id", "ts", "y", "ret", "prob_cal").write.parquet(paths["test_windows"])
    without = folds.filter("not sound").groupBy("study_id").agg(F.array_sort(F.collect_list("test_year")).alias("years"))
    for row in without.orderBy("study_id").limit(20).collect():
        log.warning("study %s: no model for %s (no validation year, or training years without both classes)", row["study_id"], row["years"])
    return paths


def walk_forward_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Each study's results for every test year, by models of earlier years."""
    return spark.read.parquet(write_backtest(SampleBuilder(spark, folder), fresh_dir(spark, "backtest"))["report"])
