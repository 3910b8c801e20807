"""The whole study pipeline, from raw export lines to evaluation reports.

Stages run in order and each writes its outputs under one output folder:

1. ``ingest``: bar table (by asset) and file audit;
2. ``panel``: labelled panel (by study) and feature list, from the stored bars;
3. ``samples``: windows (by study and split), scaler and class statistics, from the stored panel, and the
   same windows in blocks that hold a scaled row about once for each split, for the next two stages;
4. ``models``: one fitted classifier per study and the candidate table;
5. ``scores``: every window scored, as predictions of each of the study's runs;
6. ``evaluation``: the evaluation report per run.

A stage whose folder already holds a completion marker is skipped and its
output read back, so a job stopped half-way resumes from the first
unfinished stage.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.plans import evaluation, ingest, models, panel, samples
from candlewick.session import fresh_dir, read_partitioned, read_table
from candlewick.streaming.ingest_stream import _table_exists

log = logging.getLogger(__name__)

STAGES = ["ingest", "panel", "samples", "models", "scores", "evaluation"]
DONE = "_STAGE_DONE"


def _done(spark: SparkSession, out_dir: str, stage: str) -> bool:
    return _table_exists(spark, f"{out_dir}/{stage}/{DONE}")


def _mark(spark: SparkSession, out_dir: str, stage: str) -> None:
    spark.createDataFrame([(stage,)], "stage string").write.mode("overwrite").json(
        f"{out_dir}/{stage}/{DONE}")


def run_study_job(spark: SparkSession, folder: str, out_dir: str) -> dict:
    """Run (or resume) every stage for every study; returns output paths."""
    paths = {s: f"{out_dir}/{s}" for s in STAGES}
    runners = {
        "ingest": lambda: ingest.run_ingest_job(spark, folder, paths["ingest"]),
        "panel": lambda: _panel_stage(spark, folder, paths),
        "samples": lambda: _sample_stage(spark, folder, paths),
        "models": lambda: _fit_stage(spark, paths),
        "scores": lambda: _score_stage(spark, folder, paths),
        "evaluation": lambda: _evaluation_stage(spark, folder, paths),
    }
    for stage in STAGES:
        if _done(spark, out_dir, stage):
            log.info("stage %s already complete; skipped", stage)
            continue
        runners[stage]()
        _mark(spark, out_dir, stage)
    return paths


def _panel_stage(spark: SparkSession, folder: str, paths: dict) -> None:
    pieces = panel.StudyPanel(spark, folder, bars=ingest.read_bars(spark, f"{paths['ingest']}/bars"))
    panel.write_panel(pieces, paths["panel"])
    pieces.feature_list().write.mode("overwrite").parquet(f"{paths['panel']}/feature_list")


def _sample_stage(spark: SparkSession, folder: str, paths: dict) -> None:
    stored = panel.read_panel(spark, f"{paths['panel']}/labelled_panel")
    names = spark.read.parquet(f"{paths['panel']}/feature_list")
    builder = samples.SampleBuilder(spark, folder, panel_rows=stored, names=names)
    samples.write_samples(builder, paths["samples"])
    kept = _windows(spark, paths).select(F.col("study_id").cast("string").alias("group")).distinct()
    models.sample_blocks(builder).join(F.broadcast(kept), "group", "left_semi").write.mode("overwrite").parquet(f"{paths['samples']}/blocks")


def _windows(spark: SparkSession, paths: dict) -> DataFrame:
    return read_partitioned(spark, f"{paths['samples']}/windows", study_id="bigint", split="string").select(
        "study_id", "ts", "split", "x", "y", "ret")


def _fit_stage(spark: SparkSession, paths: dict) -> None:
    candidates = models.fit_blocks(spark, spark.read.parquet(f"{paths['samples']}/blocks"), f"{paths['models']}/fitted")
    candidates.write.mode("overwrite").parquet(f"{paths['models']}/candidates")


def _score_stage(spark: SparkSession, folder: str, paths: dict) -> None:
    candidates = spark.read.parquet(f"{paths['models']}/candidates")
    scored = models.score_blocks(spark, spark.read.parquet(f"{paths['samples']}/blocks"), candidates)
    studies = read_table(spark, folder, "studies").select("study_id", F.col("target").alias("asset"))
    run_table = read_table(spark, folder, "runs").select("run_id", "study_id")
    held_out = scored.filter(F.col("split").isin("val", "test"))
    preds = (held_out.join(studies, "study_id").join(run_table, "study_id")
             .select(F.concat_ws("/", "run_id", "split", F.unix_micros("ts")).alias("pred_id"), "run_id",
                     F.lit(1).alias("epoch"), "split", "asset", "ts", "logit", "y", "ret"))
    preds.write.mode("overwrite").parquet(f"{paths['scores']}/predictions")


def _evaluation_stage(spark: SparkSession, folder: str, paths: dict) -> None:
    preds = evaluation.prepare_predictions(spark.read.parquet(f"{paths['scores']}/predictions"))
    report = evaluation.evaluation_from(preds, evaluation.runs(spark, folder))
    report.write.mode("overwrite").parquet(f"{paths['evaluation']}/report")


def study_end_to_end(spark: SparkSession, folder: str) -> DataFrame:
    """Run every study end to end into a fresh shared folder; returns the
    evaluation report of the study's own fitted models, one row per run."""
    paths = run_study_job(spark, folder, fresh_dir(spark, "study"))
    return spark.read.parquet(f"{paths['evaluation']}/report")
