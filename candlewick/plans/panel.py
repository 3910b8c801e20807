"""Study panel jobs, each a function of ``(spark, data_folder)``.

``data_folder`` holds the bar tables and ``studies``. Intermediate tables
that feed several steps (bars, features, the panel axis) are written once to
the shared folder and read back.
"""

from __future__ import annotations

import logging
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.functions import log_ratio
from candlewick.operators import indicators, panel, relations, series
from candlewick.plans.ingest import bars_from_folder
from candlewick.session import fresh_dir, materialize, read_partitioned, read_table

log = logging.getLogger(__name__)

STUDY_COLUMNS = ["study_id", "target", "members", "window", "margin_tau", "neutral_policy",
                 "sample_mode", "train_ratio", "val_ratio", "test_ratio", "train_start",
                 "train_end", "val_start", "val_end", "test_start", "test_end", "seed"]


def one_bar_returns(bars: DataFrame) -> DataFrame:
    """``(asset, ts, ret1)`` for every bar, on the blocked asset axis."""
    numbered = series.number_rows(bars.select("asset", "ts", "close"), ["asset"], ["ts"])
    halo = series.with_halo(numbered, before=1)
    w = series.block_window(["asset"])
    out = halo.withColumn("ret1", log_ratio(F.col("close"), F.lag("close", 1).over(w)))
    return series.core_rows(out).select("asset", "ts", "ret1")


class StudyPanel:
    """Lazily built, materialised pieces of every study's panel.

    ``ready`` holds pieces that an earlier job has stored, or settings, by
    attribute name; such pieces are used instead of being built again.
    """

    def __init__(self, spark: SparkSession, folder: str, **ready):
        self.spark = spark
        self.folder = folder
        for name, piece in ready.items():
            setattr(self, name, piece)

    @cached_property
    def studies(self) -> DataFrame:
        return read_table(self.spark, self.folder, "studies").select(*STUDY_COLUMNS)

    @cached_property
    def bars(self) -> DataFrame:
        return bars_from_folder(self.spark, self.folder)

    @cached_property
    def returns(self) -> DataFrame:
        return materialize(one_bar_returns(self.bars), "returns")

    @cached_property
    def member_bars(self) -> DataFrame:
        """The bars of the assets that are in a study."""
        return self.bars.join(panel.study_members(self.studies).select("asset").distinct(), "asset", "left_semi")

    @cached_property
    def member_returns(self) -> DataFrame:
        """:attr:`returns` of the assets that are in a study."""
        return materialize(one_bar_returns(self.member_bars), "member-returns")

    @cached_property
    def features(self) -> DataFrame:
        """The feature table of the assets that are in a study."""
        return materialize(indicators.asset_features(self.member_bars), "features")

    @cached_property
    def axis(self) -> DataFrame:
        return materialize(panel.panel_axis(self.studies, self.bars), "panel-axis")

    @cached_property
    def correlations(self) -> DataFrame:
        return materialize(panel.rolling_correlation(self.axis, self.studies, self.member_returns),
                           "correlations")

    @cached_property
    def volatility(self) -> DataFrame:
        return materialize(panel.target_volatility(self.axis, self.studies, self.member_returns),
                           "volatility")

    @cached_property
    def cutoffs(self) -> DataFrame:
        return panel.regime_cutoffs(self.volatility)

    @cached_property
    def regimes(self) -> DataFrame:
        return panel.volatility_regime(self.volatility, self.cutoffs)

    @cached_property
    def forward(self) -> DataFrame:
        return panel.forward_return(self.axis)

    @cached_property
    def labels(self) -> DataFrame:
        return materialize(panel.direction_label(self.forward, self.studies), "labels")

    def feature_maps(self, at: DataFrame | None = None) -> DataFrame:
        """``(study_id, ts, features)`` of every panel row, or of the rows (study_id, ts) in ``at``."""
        pieces = [self.features, self.correlations, self.regimes]
        if at is not None:
            pieces = [pieces[0].join(at.select("ts").distinct(), "ts", "left_semi"),
                      *(piece.join(at, ["study_id", "ts"], "left_semi") for piece in pieces[1:])]
        return panel.feature_maps(self.studies, *pieces)

    def labelled(self, labels: DataFrame | None = None, *more: str) -> DataFrame:
        """The labelled panel: one row per kept (study, ts) with the feature map.

        ``labels`` are :attr:`labels` with further columns, ``more`` those of them to keep.
        """
        return (self.labels if labels is None else labels).join(self.feature_maps(), ["study_id", "ts"], "left").select(
            "study_id", "ts", F.coalesce("features", F.create_map().cast(
                "map<string,double>")).alias("features"),
            *panel.TARGET_COLUMNS, *more)

    def feature_list(self) -> DataFrame:
        return panel.feature_names(self.studies, self.features)


def align_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Full outer alignment of each study's members on exact bar times."""
    axis = StudyPanel(spark, folder).axis
    return axis.select("study_id", "ts", "row_pos", "n_present", "present", "main_close")


def rolling_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Rolling 30/90-row correlations of the target's returns with each member's."""
    return StudyPanel(spark, folder).correlations


def related_assets(spark: SparkSession, folder: str) -> DataFrame:
    """The assets whose returns move most closely with each study's target."""
    ctx = StudyPanel(spark, folder)
    return relations.related_assets(ctx.returns, ctx.studies.select("target"))


def regime_cutoffs(spark: SparkSession, folder: str) -> DataFrame:
    """Exact 0.33 / 0.66 quantiles of the target's rolling volatility."""
    ctx = StudyPanel(spark, folder)
    cut = ctx.cutoffs
    return ctx.studies.select("study_id").join(cut, "study_id", "left").select(
        "study_id", F.coalesce("n", F.lit(0)).cast("long").alias("n"), "q33", "q66")


def approx_regime_cutoffs(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch-based regime cut-offs for very long panels."""
    ctx = StudyPanel(spark, folder)
    cut = panel.regime_cutoffs(ctx.volatility, approximate=True)
    return ctx.studies.select("study_id").join(cut, "study_id", "left").select(
        "study_id", F.coalesce("n", F.lit(0)).cast("long").alias("n"), "q33", "q66")


def volatility_regime(spark: SparkSession, folder: str) -> DataFrame:
    """Low / middle / high volatility flags of every panel row."""
    return StudyPanel(spark, folder).regimes.select(
        "study_id", "ts", "vol30", "regime_low", "regime_mid", "regime_high")


def forward_return(spark: SparkSession, folder: str) -> DataFrame:
    """Target close now and on the next panel row, with the returns between."""
    return StudyPanel(spark, folder).forward.select(
        "study_id", "ts", "close_t", "close_t1", "ret_next", "logret_next")


def direction_label(spark: SparkSession, folder: str) -> DataFrame:
    """Up / down / neutral label of each usable panel row."""
    return StudyPanel(spark, folder).labels.select("study_id", "ts", "logret_next", "y_up")


def feature_list(spark: SparkSession, folder: str) -> DataFrame:
    """Ordered model input features per study."""
    return StudyPanel(spark, folder).feature_list()


def write_panel(ctx: StudyPanel, out_dir: str) -> dict:
    """Write the labelled panel partitioned by study. A study whose target
    has no bars is reported and left out instead of failing the others."""
    with_bars = ctx.bars.select(F.col("asset").alias("target")).distinct()
    failed = [r["study_id"] for r in
              ctx.studies.join(with_bars, "target", "left_anti").select("study_id").collect()]
    if failed:
        log.warning("studies whose target has no bars: %s", failed)
    path = f"{out_dir}/labelled_panel"
    (ctx.labelled().hint("rebalance", "study_id").sortWithinPartitions("study_id", "ts")
     .write.mode("overwrite").partitionBy("study_id").parquet(path))
    return {"labelled_panel": path, "failed_studies": failed}


def labelled_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Run the panel job into a fresh shared folder and return the panel."""
    return read_panel(spark, write_panel(StudyPanel(spark, folder), fresh_dir(spark, "panel"))["labelled_panel"])


def read_panel(spark: SparkSession, path: str) -> DataFrame:
    """The labelled panel as :func:`write_panel` stored it."""
    return read_partitioned(spark, path, study_id="bigint").select(
        "study_id", "ts", "features", *panel.TARGET_COLUMNS)
