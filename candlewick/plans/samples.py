"""Sample jobs: splits, scaling, windows and class balance per study.

Each public function takes ``(spark, data_folder)``. Random-mode studies
(``sample_mode`` true) split eligible window ends at random with exact sizes,
fit the scaler on rows weighted by training-window coverage and cut windows
from the whole axis; chronological studies split rows by date, fit on the
training rows and cut windows inside each split.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.operators import panel, series
from candlewick.operators import samples as S
from candlewick.plans.panel import StudyPanel
from candlewick.session import fresh_dir, materialize, read_partitioned

log = logging.getLogger(__name__)


class SampleBuilder(StudyPanel):
    """The panel pieces plus every sample-stage table, built lazily."""

    @cached_property
    def panel_rows(self) -> DataFrame:
        return self.axis_rows.drop("pos")

    #: Features that scaler and windows leave out, by name.
    drop_features: Sequence[str] = ()

    @cached_property
    def names(self) -> DataFrame:
        names = self.feature_list()
        return materialize(panel.without_features(names, self.drop_features) if self.drop_features else names, "feature-list")

    @cached_property
    def axis_rows(self) -> DataFrame:
        """The labelled panel with positions. They are counted before the wide rows are put together, unless these are stored already."""
        if "panel_rows" in vars(self):
            return materialize(S.sample_axis(self.panel_rows), "sample-axis")
        return materialize(self.labelled(S.sample_axis(self.labels), "pos"), "sample-axis")

    def _mode(self, random: bool) -> DataFrame:
        return self.studies.filter(F.col("sample_mode") == F.lit(random))

    @cached_property
    def random_studies(self) -> DataFrame:
        return self._mode(True)

    @cached_property
    def time_studies(self) -> DataFrame:
        return self._mode(False)

    @cached_property
    def ends(self) -> DataFrame:
        return S.eligible_ends(self.axis_rows, self.studies)

    @cached_property
    def random_ends(self) -> DataFrame:
        ends = self.ends.join(self.random_studies.select("study_id"), "study_id")
        split = S.random_split(ends, self.random_studies)
        empty_train = (split.groupBy("study_id")
                       .agg(F.count_if(F.col("split") == "train").alias("_t"))
                       .filter(F.col("_t") == 0).select("study_id"))
        failed = [r["study_id"] for r in empty_train.collect()]
        if failed:
            log.warning("random-split studies with an empty train split: %s", failed)
        return materialize(split.join(empty_train, "study_id", "left_anti"), "random-split")

    @cached_property
    def coverage(self) -> DataFrame:
        axis = self.axis_rows.join(self.random_studies.select("study_id"), "study_id")
        return materialize(S.coverage_weights(axis, self.random_ends, self.random_studies),
                           "coverage")

    @cached_property
    def time_rows(self) -> DataFrame:
        rows = self.axis_rows.join(self.time_studies.select("study_id"), "study_id")
        split = S.time_split(rows, self.time_studies)
        present = split.groupBy("study_id").agg(F.countDistinct("split").alias("_k"))
        bad = (self.time_studies.select("study_id").join(present, "study_id", "left")
               .filter(F.coalesce(F.col("_k"), F.lit(0)) < len(S.SPLITS)).select("study_id"))
        failed = [r["study_id"] for r in bad.collect()]
        if failed:
            log.warning("chronological studies with an empty split: %s", failed)
        return materialize(split.join(bad, "study_id", "left_anti"), "time-split")

    @cached_property
    def time_scaler(self) -> DataFrame:
        train = self.time_rows.filter(F.col("split") == "train")
        names = self.names.join(self.time_studies.select("study_id"), "study_id")
        return materialize(S.robust_scaler(train, names), "scaler-time")

    @cached_property
    def random_scaler(self) -> DataFrame:
        weighted = self.axis_rows.join(self.coverage.select("study_id", "ts", "weight"),
                                       ["study_id", "ts"]).filter(F.col("weight") > 0)
        names = self.names.join(self.random_studies.select("study_id"), "study_id")
        return materialize(S.robust_scaler(weighted, names, weight="weight"), "scaler-random")

    @cached_property
    def scaler(self) -> DataFrame:
        return self.time_scaler.unionByName(self.random_scaler)

    @cached_property
    def scaled(self) -> DataFrame:
        arrays = S.scaler_arrays(self.scaler, self.names)
        return materialize(S.scale_rows(self.axis_rows, arrays).drop("features"), "scaled")

    def cut_sliding(self) -> DataFrame:
        """Windows inside each split of the chronological studies."""
        rows = (self.time_rows.select("study_id", "split", "ts", "y_up", "logret_next")
                .join(self.scaled.select("study_id", "ts", "x"), ["study_id", "ts"]))
        numbered = series.number_rows(rows, ["study_id", "split"], ["ts"], pos_col="_q")
        cut = S.windows_by_length(numbered, self.time_studies, ["study_id", "split"], "_q")
        return cut.filter(F.col("xs").isNotNull() & F.col("y_up").isNotNull()).select(
            "study_id", "split", "ts", F.col("xs").alias("x"),
            F.col("y_up").cast("int").alias("y"), F.col("logret_next").alias("ret"))

    def cut_indexed(self) -> DataFrame:
        """Windows at the chosen ends of the random-mode studies.

        Splits and labels join the single rows, so no finished window is shuffled.
        """
        ends = self.random_ends.select("study_id", "ts", "split", "y_up", "logret_next")
        rows = (self.scaled.select("study_id", "ts", "pos", "x")
                .join(self.random_studies.select("study_id"), "study_id")
                .join(ends, ["study_id", "ts"], "left"))
        cut = S.windows_by_length(rows, self.random_studies, ["study_id"], "pos")
        return cut.filter(F.col("split").isNotNull()).select(
            "study_id", "ts", "pos", "split", F.col("xs").alias("x"),
            F.col("y_up").cast("int").alias("y"), F.col("logret_next").alias("ret"))

    @cached_property
    def sliding(self) -> DataFrame:
        return materialize(self.cut_sliding(), "sliding-windows")

    @cached_property
    def indexed(self) -> DataFrame:
        return materialize(self.cut_indexed(), "indexed-windows")

    def short_splits(self) -> DataFrame:
        """``(study_id, split, rows)`` of the chronological splits that are too short for a window."""
        rows = self.time_rows.groupBy("study_id", "split").agg(F.count(F.lit(1)).alias("rows"))
        return rows.join(self.time_studies.select("study_id", "window"), "study_id").filter("rows < window").drop("window")

    def class_weights(self) -> DataFrame:
        train = self.sliding.filter(F.col("split") == "train")
        studies = self.time_studies.select("study_id")
        weights = S.inverse_class_weights(train, ["study_id"])
        both = studies.select("study_id", F.explode(F.array(F.lit(0), F.lit(1))).alias("y"))
        return both.join(weights, ["study_id", "y"], "left").select(
            "study_id", "y", F.coalesce("count", F.lit(0)).cast("long").alias("count"),
            F.coalesce("weight", F.lit(0.0)).alias("weight"))


def split_by_time(spark: SparkSession, folder: str) -> DataFrame:
    """Chronological studies' labelled rows assigned to date-range splits."""
    return SampleBuilder(spark, folder).time_rows.select(
        "study_id", "split", "ts", "y_up", "logret_next")


def eligible_window_ends(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled rows that can end a full window, per study."""
    b = SampleBuilder(spark, folder)
    ends = b.ends
    none = b.studies.select("study_id").join(ends.select("study_id").distinct(), "study_id",
                                             "left_anti").collect()
    if none:
        log.warning("studies without an eligible window end: %s", [r["study_id"] for r in none])
    return ends.select("study_id", "ts", "pos", F.col("y_up").cast("int"))


def split_random(spark: SparkSession, folder: str) -> DataFrame:
    """Seeded exact-size random split of random-mode studies' window ends."""
    return SampleBuilder(spark, folder).random_ends.select("study_id", "ts", "pos", "split")


def window_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Training windows covering each sample-axis row (the scaler weight)."""
    return SampleBuilder(spark, folder).coverage


def class_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, positives and positive weight per chronological split."""
    return S.class_balance(SampleBuilder(spark, folder).time_rows, ["study_id", "split"])


def class_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Inverse-frequency class weights over chronological training windows."""
    return SampleBuilder(spark, folder).class_weights()


def robust_scale_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Exact robust scaling statistics on chronological training rows."""
    return SampleBuilder(spark, folder).time_scaler.select(
        "study_id", "feature", "n", "center", "scale", "fill")


def robust_scale_fit_weighted(spark: SparkSession, folder: str) -> DataFrame:
    """Exact robust scaling statistics on random-mode stacked training windows."""
    return SampleBuilder(spark, folder).random_scaler.select(
        "study_id", "feature", "n", "center", "scale", "fill")


def approx_robust_scale_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch-based robust scaling statistics for very large training sets."""
    b = SampleBuilder(spark, folder)
    train = b.time_rows.filter(F.col("split") == "train")
    names = b.names.join(b.time_studies.select("study_id"), "study_id")
    return S.robust_scaler(train, names, approximate=True).select(
        "study_id", "feature", "n", "q10", "center", "q90", "scale")


def scale_and_impute(spark: SparkSession, folder: str) -> DataFrame:
    """Scaled, imputed feature vectors of every sample-axis row."""
    return SampleBuilder(spark, folder).scaled.select("study_id", "ts", "x")


def sliding_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Stride-one windows inside each chronological split."""
    b = SampleBuilder(spark, folder)
    short = b.short_splits().orderBy("study_id", "split").collect()
    if short:
        log.warning("splits with fewer rows than a window: %s", [tuple(r) for r in short])
    return b.sliding


def indexed_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Windows at the random-mode ends, history from the whole axis."""
    return SampleBuilder(spark, folder).indexed


def balanced_resample(spark: SparkSession, folder: str) -> DataFrame:
    """Class-balanced draws with replacement of chronological training windows."""
    b = SampleBuilder(spark, folder)
    train = b.sliding.filter(F.col("split") == "train").select("study_id", "ts", "y")
    return S.balanced_draws(train, b.class_weights(), b.time_studies)


def write_samples(b: SampleBuilder, out_dir: str) -> dict:
    """Write windows (partitioned by study and split), scaler statistics and
    class statistics; studies with an empty split or no window are reported
    and left out."""
    partial = materialize(b.random_ends.groupBy("study_id").agg(F.countDistinct("split").alias("_k"))
                          .filter(F.col("_k") < len(S.SPLITS)).select("study_id"), "studies-with-an-empty-split")
    windows = (b.cut_indexed().select("study_id", "ts", "split", "x", "y", "ret").join(partial, "study_id", "left_anti")
               .unionByName(b.cut_sliding().select("study_id", "ts", "split", "x", "y", "ret")))
    paths = {k: f"{out_dir}/{k}" for k in ("windows", "scaler", "class_stats")}
    (windows.sortWithinPartitions("study_id", "split", "ts")
     .write.mode("overwrite").partitionBy("study_id", "split").parquet(paths["windows"]))
    b.scaler.select("study_id", "feature", "center", "scale", "fill").write.mode(
        "overwrite").parquet(paths["scaler"])
    stats = (S.class_balance(b.time_rows, ["study_id", "split"])
             .unionByName(S.class_balance(b.random_ends, ["study_id", "split"])))
    stats.write.mode("overwrite").parquet(paths["class_stats"])
    written = read_partitioned(b.spark, paths["windows"], study_id="bigint", split="string")
    with_windows = written.select("study_id").distinct()
    failed = [r["study_id"] for r in
              b.studies.select("study_id").join(with_windows, "study_id", "left_anti").collect()]
    if failed:
        log.warning("studies without sample windows: %s", failed)
    return {**paths, "failed_studies": failed}


def training_samples(spark: SparkSession, folder: str, drop_features: Sequence[str] = ()) -> DataFrame:
    """Run the sample job into a fresh shared folder and return the windows,
    which leave out the features named in ``drop_features``."""
    result = write_samples(SampleBuilder(spark, folder, drop_features=drop_features), fresh_dir(spark, "samples"))
    return read_partitioned(spark, result["windows"], study_id="bigint", split="string").select(
        "study_id", "ts", "split", "x", "y", "ret")
