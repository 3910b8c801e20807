"""Scoring every study's windows with models that were trained elsewhere.

A saved model is one JSON file in the folder ``study_id=N``: ``features``,
``center`` and ``scale`` say how its inputs are scaled, and ``network`` is
text that only its own loader understands (weights, or a file in base64).
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.functions import sigmoid
from candlewick.operators import fitting
from candlewick.plans.samples import SampleBuilder

MODEL_FILE = "features array<string>, center array<double>, scale array<double>, network string"

#: Windows (window, time, feature) -> logits.
Predict = Callable[[np.ndarray], np.ndarray]


def read_models(spark: SparkSession, path: str) -> DataFrame:
    """``(study_id, features, center, scale, network)`` of every saved file below ``path``."""
    files = spark.read.schema("value string, study_id long").text(path, wholetext=True)
    return files.select("study_id", F.from_json("value", MODEL_FILE).alias("m")).select("study_id", "m.*")


@lru_cache(maxsize=4)
def _loaded(load: Callable[[str], Predict], network: str) -> Predict:
    """A model as a Python worker keeps it from one task to the next."""
    return load(network)


def scaled_inputs(rows: DataFrame, files: DataFrame) -> DataFrame:
    """Rows with ``x``: the file's features in its order, scaled; missing and non-finite values are 0."""

    def one(name, i):
        value = F.try_divide(F.try_element_at("features", name) - F.element_at("center", i + 1), F.element_at("scale", i + 1))
        return F.when(F.abs(value) < float("inf"), value).otherwise(F.lit(0.0))

    own = files.select("study_id", F.col("features").alias("inputs"), "center", "scale")
    return rows.join(own, "study_id").withColumn("x", F.transform("inputs", one)).drop("inputs", "center", "scale")


def score_saved_models(builder: SampleBuilder, files: DataFrame, load: Callable[[str], Predict]) -> DataFrame:
    """``(study_id, ts, logit, prob, y, ret)`` of the window at every eligible end.

    ``load`` turns a file's ``network`` into a function on windows. Define it
    in a module that the workers can import, and each worker loads a model
    once. Studies without a saved model give no rows.
    """
    end = F.when(F.col("y_up").isNotNull(), F.lit("all"))
    rows = scaled_inputs(builder.axis_rows, files).join(builder.studies.select("study_id", "window"), "study_id").select(
        F.col("study_id").cast("string").alias("group"), "pos", end.alias("split"), "ts", "x", F.col("y_up").alias("y"),
        F.col("logret_next").alias("ret"), "window")
    networks = files.select(F.col("study_id").cast("string").alias("group"), "network")

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ret = np.frombuffer(row["ret"], np.float64)
                yield pa.record_batch({
                    "study_id": pa.array([int(row["group"])] * row["n"], pa.int64()), "ts": np.frombuffer(row["ts"], np.int64),
                    "logit": pa.array(_loaded(load, row["network"])(fitting.block_windows(row)), pa.float64()),
                    "y": np.frombuffer(row["y"], np.int8).astype(np.int32), "ret": pa.array(ret, mask=np.isnan(ret))})

    scored = fitting.series_blocks(rows).join(networks, "group").mapInArrow(score, "study_id long, ts long, logit double, y int, ret double")
    return scored.select("study_id", F.timestamp_micros("ts").alias("ts"), "logit", sigmoid(F.col("logit")).alias("prob"), "y", "ret")


def write_scores(builder: SampleBuilder, models_path: str, load: Callable[[str], Predict], out_dir: str) -> str:
    """Score all studies with the models below ``models_path`` and write the scored windows; returns their path."""
    path = f"{out_dir}/scored_windows"
    score_saved_models(builder, read_models(builder.spark, models_path), load).write.parquet(path)
    return path
