"""Jobs that fit several models of a study and compare them on held-out windows.

Each public query takes ``(spark, data_folder)``. All models of all studies are
fitted together (see :mod:`candlewick.operators.fitting`).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candlewick.operators import fitting, metrics
from candlewick.operators import samples as S
from candlewick.operators.indicators import FEATURE_COLUMNS
from candlewick.plans.models import sample_blocks, study_blocks
from candlewick.plans.samples import SampleBuilder
from candlewick.session import fresh_dir, materialize, read_table

#: The plain log loss with small weights, for models that no run's settings describe.
LOG_LOSS = {"loss_kind": "bce", "focal_alpha": 0.5, "focal_gamma": 0.0, "smoothing": 0.0, "pos_weight": 1.0, "ridge": 0.1}


def log_loss_settings() -> Column:
    return F.struct(*[F.lit(value).alias(name) for name, value in LOG_LOSS.items()])


def validation_results(scored: DataFrame) -> DataFrame:
    """(fit, n_val, val_loss, val_auc) on the labelled ``val`` windows; the AUC is null with one class."""
    val = materialize(scored.filter((F.col("split") == "val") & F.col("y").isNotNull()), "scored-validation")
    auc = metrics.roc_auc(val, ["fit"], score="logit").select("fit", F.col("auc").alias("val_auc"))
    return val.groupBy("fit").agg(F.count(F.lit(1)).alias("n_val"), F.avg("loss").alias("val_loss")).join(auc, "fit", "left")


def run_fits(builder: SampleBuilder, runs: DataFrame, kinds: Mapping[str, fitting.Kind]) -> DataFrame:
    """One model to fit for each run and kind, with the run's own loss settings."""
    balance = S.class_balance(builder.time_rows, ["study_id", "split"]).unionByName(
        S.class_balance(builder.random_ends, ["study_id", "split"]))
    weights = balance.filter(F.col("split") == "train").select("study_id", "pos_weight")
    weight = F.when(F.col("use_pos_weight"), F.coalesce("pos_weight", F.lit(1.0))).otherwise(F.lit(1.0))
    settings = F.struct(*[F.col(c).alias(c) for c in ("loss_kind", "focal_alpha", "focal_gamma", "smoothing")], weight.alias("pos_weight"))
    return (runs.join(weights, "study_id", "left")
            .select("run_id", F.col("study_id").cast("string").alias("group"), settings.alias("settings"),
                    F.explode(F.array(*map(F.lit, kinds))).alias("kind"), F.array().cast("array<int>").alias("dropped"))
            .withColumn("fit", F.concat_ws("/", "run_id", "kind")))


def write_comparison(builder: SampleBuilder, out_dir: str, kinds: Mapping[str, fitting.Kind] = fitting.KINDS,
                     loss: fitting.Loss = fitting.run_loss) -> dict:
    """Fit every kind of model for every run, and write the comparison and each run's chosen model.

    ``kinds`` and ``loss`` may be a caller's own. The model with the lowest
    validation loss is chosen, ties going to the first name.
    """
    spark, paths = builder.spark, {name: f"{out_dir}/{name}" for name in ("comparison", "chosen")}
    runs = read_table(spark, builder.folder, "runs")
    blocks = sample_blocks(builder)
    fits = run_fits(builder, runs, kinds)
    fitted = fitting.fit_models(blocks, fits.drop("run_id"), kinds, loss)
    results = fitted.join(validation_results(fitting.score_models(blocks, fitted, kinds, loss)), "fit", "left")
    place = F.row_number().over(Window.partitionBy("run_id").orderBy(F.col("val_loss").asc_nulls_last(), "kind"))
    ranked = materialize(results.join(fits.select("fit", "run_id"), "fit").withColumn("chosen", place == 1), "compared-models")
    ranked.select("run_id", F.col("kind").alias("model"), "n_train", F.coalesce("n_val", F.lit(0)).cast("long").alias("n_val"),
                  "train_loss", "val_loss", "val_auc", "chosen").write.parquet(paths["comparison"])
    ranked.filter("chosen").select("run_id", *fitted.columns).write.parquet(paths["chosen"])
    return paths


def score_with_chosen(windows: DataFrame, chosen: DataFrame, kinds: Mapping[str, fitting.Kind] = fitting.KINDS) -> DataFrame:
    """(run_id, split, ts, logit, y, ret): windows scored with each run's chosen model, as the comparison stored it."""
    scored = fitting.score_models(study_blocks(windows), chosen.drop("run_id"), kinds)
    return scored.join(chosen.select("fit", "run_id"), "fit").select("run_id", "split", "ts", "logit", "y", "ret")


def compare_models(spark: SparkSession, folder: str) -> DataFrame:
    """Each run's models, fitted with the run's own loss and compared on its validation windows."""
    return spark.read.parquet(write_comparison(SampleBuilder(spark, folder), fresh_dir(spark, "model-comparison"))["comparison"])


def left_out_features(studies: DataFrame, names: DataFrame) -> DataFrame:
    """(study_id, left_out, dropped, features): for nobody ('') and each member but the target, the features that go with it.

    These are the member's own columns, by their full names, and its
    correlations with the target. ``features`` counts those that stay.
    """
    members = studies.select("study_id", "target", F.explode(F.array_distinct("members")).alias("member"))
    columns = F.array(*map(F.lit, FEATURE_COLUMNS))
    own = F.transform(columns, lambda c: F.concat(F.col("member"), F.lit("_"), c))
    with_target = F.transform(F.array(F.lit("corr30"), F.lit("corr90")), lambda c: F.concat_ws("_", "target", "member", c))
    gone = members.filter("member <> target").select("study_id", F.col("member").alias("left_out"), F.explode(F.concat(own, with_target)).alias("feature"))
    dropped = gone.join(names, ["study_id", "feature"]).groupBy("study_id", "left_out").agg(F.array_sort(F.collect_set("idx")).alias("dropped"))
    cases = members.filter("member <> target").select("study_id", F.col("member").alias("left_out")).union(studies.select("study_id", F.lit("")))
    sizes = names.groupBy("study_id").agg(F.count(F.lit(1)).alias("n"))
    return cases.join(dropped, ["study_id", "left_out"], "left").join(sizes, "study_id").select(
        "study_id", "left_out", F.coalesce("dropped", F.array().cast("array<int>")).alias("dropped"),
        (F.col("n") - F.coalesce(F.size("dropped"), F.lit(0))).cast("int").alias("features"))


def measure_left_out(builder: SampleBuilder, kind: str = "linear") -> DataFrame:
    """Refit each study's model without one member's features at a time.

    The stored windows stay as they are; a model just doesn't see the dropped features.
    """
    cases = materialize(left_out_features(builder.studies, builder.names), "left-out").withColumn("fit", F.concat_ws("/", "study_id", "left_out"))
    blocks = sample_blocks(builder)
    fits = cases.select("fit", F.col("study_id").cast("string").alias("group"), F.lit(kind).alias("kind"), "dropped",
                        log_loss_settings().alias("settings"))
    fitted = fitting.fit_models(blocks, fits)
    results = fitted.select("fit", "n_train").join(validation_results(fitting.score_models(blocks, fitted)), "fit", "left").join(cases, "fit")
    results = materialize(results, "ablation")
    whole = results.filter("left_out = ''").select("study_id", F.col("val_loss").alias("whole_loss"))
    return results.join(whole, "study_id").select(
        "study_id", "left_out", "features", "n_train", F.coalesce("n_val", F.lit(0)).cast("long").alias("n_val"), "val_loss", "val_auc",
        (F.col("val_loss") - F.col("whole_loss")).alias("delta"))


def member_ablation(spark: SparkSession, folder: str) -> DataFrame:
    """How much worse each study's validation loss gets without each other member."""
    return measure_left_out(SampleBuilder(spark, folder))
